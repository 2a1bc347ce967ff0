"""Column profiling for any table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import NumericType

from pricetide.operators.group_stats import Quantile, Stats, aggregate
from pricetide.operators.summary import sample_std


def profile_columns(df: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Return each column's ``data_type``, non-null count (``n_filled``) and row count (``n_rows``) per group."""
    keys = list(keys)
    dtypes = {name: data_type for name, data_type in df.dtypes if name not in keys}
    counts_df = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), array(*map(count, dtypes)).alias("n_filled")
    )
    labelled_df = counts_df.withColumns(
        {"column_name": lit(list(dtypes)), "data_type": lit(list(dtypes.values()))}
    )
    profile_df = labelled_df.select(
        *keys, "n_rows", inline(arrays_zip("column_name", "data_type", "n_filled"))
    )
    return profile_df.select(*keys, "column_name", "data_type", "n_rows", "n_filled")


def describe_numeric(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column per group."""
    keys = list(keys)
    columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    stats = {name: _description(name) for name in columns}
    numeric_df = df.select(*keys, *(col(name).cast("double") for name in columns))
    wide_df = aggregate(
        numeric_df,
        keys,
        {
            f"{name}_{label}": stat
            for name in columns
            for label, stat in stats[name].items()
        },
    )
    stat_structs = [
        struct(
            lit(name).alias("column_name"),
            *(col(f"{name}_{label}").alias(label) for label in stats[name]),
        )
        for name in columns
    ]
    return wide_df.select(*keys, inline(array(*stat_structs)))


def _description(column: str) -> Stats:
    return {
        "count": count(column),
        "mean": avg(column),
        "std": sample_std(column),
        "min": F.min(column),
        "p25": Quantile(column, 0.25),
        "p50": Quantile(column, 0.5),
        "p75": Quantile(column, 0.75),
        "max": F.max(column),
    }
