"""Column expressions for reshaping listing fields and detecting price outliers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    lit,
    map_from_entries,
    reverse,
    size,
    when,
)

# Prices within this tolerance of a bound count as equal to it, so summation order cannot affect comparisons.
PRICE_TOLERANCE = 1e-6


def attributes_to_map(entries: Column) -> Column:
    """Convert ``[{id, value_name}]`` to a map of the last value per id, dropping null ids but keeping null values."""
    ids = entries["id"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(ids), entry["id"]) == size(entries) - index

    # Spark runs lambdas without codegen, so skip the filter in the common case of no null or duplicate ids.
    has_valid_keys = size(array_except(ids, array(lit(None)))) == size(entries)
    return map_from_entries(
        when(has_valid_keys, entries).otherwise(F.filter(entries, is_last_occurrence))
    )


def outlier_bounds(
    centre: Column, deviation: Column, multiplier: float
) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds. Both are null if the deviation is null, e.g. for a single price."""
    return centre - multiplier * deviation, centre + multiplier * deviation


def is_below(price: Column, bound: Column) -> Column:
    return price < bound - PRICE_TOLERANCE


def is_above(price: Column, bound: Column) -> Column:
    return price > bound + PRICE_TOLERANCE


def is_outlier(
    price: Column, centre: Column, deviation: Column, multiplier: float
) -> Column:
    """Check whether the price is outside the outlier bounds. Returns false if the price or bounds are null."""
    lower, upper = outlier_bounds(centre, deviation, multiplier)
    return coalesce(is_below(price, lower) | is_above(price, upper), lit(False))
