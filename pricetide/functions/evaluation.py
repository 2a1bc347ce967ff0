"""Helpers to control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, even if several downstream filters reference it.

    Predicate pushdown inlines a plain projection into each filter, but does not inline a generator.
    """
    return explode(array(expression))
