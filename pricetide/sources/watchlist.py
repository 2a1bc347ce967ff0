"""Reader for the manually maintained watchlist: UTF-8 files that each contain a JSON array of products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    input_file_name,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
)

from pricetide.functions.json_text import parse_payload
from pricetide.schemas import WATCHLIST, struct_of

# Maps column names to JSON field names. The entry ID is optional and usually derived from the entry's position.
JSON_FIELD_NAMES = {
    "entry_id": "entryId",
    "search_terms": "searchTerms",
    "keywords": "keywords",
    "product_category": "category",
    "product_name": "name",
}

_ENTRIES_SCHEMA = f"array<{struct_of({field: WATCHLIST[name] for name, field in JSON_FIELD_NAMES.items()})}>"
_IDS_PER_FILE = 10**9


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist from a single file, or from a directory of files in file name order.

    An empty or malformed file, or a type mismatch, fails the job instead of silently dropping products or keywords.
    """
    files_df = spark.read.text(path, wholetext=True)
    paths = sorted(files_df.inputFiles())
    file_col = input_file_name()
    if files_df.count() < len(paths):
        raise ValueError(
            f"Not a JSON array of watchlist entries: a file at {path} is empty"
        )
    entries = coalesce(
        parse_payload(
            regexp_replace("value", r"\A\uFEFF", ""), _ENTRIES_SCHEMA, exact_types=True
        ),
        raise_error(
            concat(lit("Not a JSON array of watchlist entries: "), col("file"))
        ),
    )
    first_id = (
        array_position(lit(paths).cast("array<string>"), file_col) - 1
    ) * _IDS_PER_FILE + 1
    return (
        files_df.withColumns({"file": file_col, "first_id": first_id})
        .select("first_id", posexplode(entries).alias("place", "entry"))
        .select(
            "first_id",
            "place",
            *(
                col("entry")[field].alias(name)
                for name, field in JSON_FIELD_NAMES.items()
            ),
        )
        .withColumn("entry_id", coalesce("entry_id", col("first_id") + col("place")))
        .select(*WATCHLIST)
    )
