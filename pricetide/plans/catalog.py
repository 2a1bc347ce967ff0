"""Look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetide.plans import (
    archive,
    history,
    loads,
    market,
    models,
    prices,
    quality,
    stocks,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            prices,
            loads,
            archive,
            quality,
            history,
            market,
            stocks,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }
