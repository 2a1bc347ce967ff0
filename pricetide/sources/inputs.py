"""Readers for the input tables in a data directory, each stored as a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.operators.listings import flatten_listings

BYTES_PER_BATCH = 64 * 2**30

INPUT_TABLES = {
    "watchlist": schemas.WATCHLIST,
    "search_pages": schemas.SEARCH_RESPONSE,
    "raw_listings": schemas.RAW_LISTING,
    "stored_products": schemas.PRODUCT,
    "archive_files": schemas.ARCHIVE_FILE,
    "title_labels": schemas.TITLE_LABEL,
    "tickers": schemas.TICKER,
    "series_payloads": schemas.SERIES_PAYLOAD,
    "stored_bars": schemas.STORED_BAR,
}


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema of input table ``name``."""
    return spark.read.schema(schemas.ddl(INPUT_TABLES[name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return read_files(spark, f"{data_dir}/{name}.parquet", name)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten ``raw_listings``."""
    return flatten_listings(read_table(spark, data_dir, "raw_listings"))


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` using the schema of input table ``name``.

    A backlog is processed in micro-batches of bounded size, so a restart reprocesses at most one of them.
    """
    batch_size = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(schemas.ddl(INPUT_TABLES[name]))
        .options(**batch_size)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    # A streaming source must be a directory or a glob; this glob matches the table even if it is a single file.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", name)
