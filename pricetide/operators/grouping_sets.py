"""Expand grouping sets into rows, so that skew-safe aggregations can run over several levels at once."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, explode, lit, when

# Maps each level's name to the columns it groups by.
Levels = Mapping[str, tuple[str, ...]]


def _dimensions(levels: Levels) -> list[str]:
    return list(dict.fromkeys(name for names in levels.values() for name in names))


def expand_groupings(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row once per ``level``, setting dimensions outside that level's grouping set to null."""
    masked_dimensions = {
        name: when(
            col("level").isin(
                [level for level, names in levels.items() if name in names]
            ),
            col(name),
        )
        for name in _dimensions(levels)
    }
    return df.withColumn("level", explode(lit(list(levels)))).withColumns(
        masked_dimensions
    )


def distinct_counts(
    df: DataFrame, keys: Iterable[str], levels: Levels, count_cols: Mapping[str, str]
) -> DataFrame:
    """Compute exact distinct counts per ``keys`` and level, deduplicating rows before expanding the grouping sets."""
    keys, dimensions = list(keys), _dimensions(levels)
    distinct_df = df.select(*keys, *dimensions, *count_cols.values()).distinct()
    count_exprs = (
        count_distinct(column).alias(name) for name, column in count_cols.items()
    )
    return (
        expand_groupings(distinct_df, levels)
        .groupBy(*keys, "level", *dimensions)
        .agg(*count_exprs)
    )
