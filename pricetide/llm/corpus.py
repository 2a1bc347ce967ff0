"""Internal representation of a document table that isolates caller columns from operator columns."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.llm.text import blocks

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["id", "digest"]
_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_other_columns(df: DataFrame, *excluded_columns: str) -> Column:
    """Pack all columns except ``excluded_columns`` into a struct named ``rest``."""
    escaped_names = (
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_columns
    )
    return struct(*(f"`{name}`" for name in escaped_names)).alias("rest")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """``id``, ``digest``, ``text``, and all other columns in the struct ``rest``.

    Id and digest are never null, and tell apart different texts that share a ``doc_id``. A missing id sorts last.
    """
    text = col("text").cast("string")
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(text).alias("digest"),
        text.alias("text"),
        pack_other_columns(docs, "text"),
    )


def restore_columns(
    keyed_docs: DataFrame, docs: DataFrame, *added_columns: str
) -> DataFrame:
    """Unpack ``keyed_docs`` into the original columns of ``docs``, followed by ``added_columns``."""
    original_columns = [
        name for name in docs.columns if name.lower() not in added_columns
    ]
    return keyed_docs.select(
        *(
            name if name.lower() == "text" else col("rest")[name].alias(name)
            for name in original_columns
        ),
        *added_columns,
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *required_columns: str
) -> DataFrame:
    """Apply ``transform`` and return its rows and text with exactly the columns of ``docs``, dropping any it adds."""
    return restore_columns(
        transform(
            to_keyed_rows(docs).select(
                *(f"rest.{name}" for name in ("doc_id", *required_columns)),
                "text",
                "rest",
            )
        ),
        docs,
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    keep_columns: list[str],
    sized_by: str = "text",
) -> DataFrame:
    """Return ``keep_columns`` plus the columns in ``schema``, derived by ``compute`` from each small Arrow block."""
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, sized_by):
            values = compute(block)
            columns = [block[name] for name in keep_columns] + [
                pa.array(values[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(columns, names=keep_columns + arrow_schema.names)

    return df.mapInArrow(
        append_columns,
        StructType([df.schema[name] for name in keep_columns] + computed_schema.fields),
    )
