"""Column expressions for calendar dates."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import date_format, trunc, unix_date, when


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats or invalid dates."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def format_iso_date(date: Column | str) -> Column:
    """Format the date as a ``yyyy-MM-dd`` string."""
    return date_format(date, "yyyy-MM-dd")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def calendar_window(
    partition_key: str, start: int, end: int, date_col: str = "search_date"
) -> WindowSpec:
    """Build a range window from ``start`` to ``end`` calendar days after the current row; negative looks back."""
    return (
        Window.partitionBy(partition_key)
        .orderBy(unix_date(date_col))
        .rangeBetween(start, end)
    )
