"""Partitioned tables with atomic loads.

Appending to a plain directory can leave a date partially loaded, and overwriting a partition deletes
the old rows before the new ones are in place. To avoid both, Spark writes each load to a new
directory, and the load is then committed by publishing a small index of the table's data paths::

    products/load=3f9c.../search_date=2025-04-01/part-00000.parquet
    products/_index/0000000002.json

Files are never overwritten or deleted. An interrupted load is never committed, and a DataFrame keeps
returning the snapshot of the table from which it was read.
"""

import datetime
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, trunc

from pricetide.filesystem import Folder
from pricetide.operators.skew import join_null_safe
from pricetide.schemas import Columns, ddl

_WRITE_OPTIONS = {"json": {"compression": "gzip"}, "parquet": {"compression": "zstd"}}
# Spark's directory name for null values of a partition column.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning, clustering and file format.

    The table is partitioned by ``date_column``, optionally truncated to a ``period`` such as 'month'.
    Without a date column it has a single partition. Rows with a null date are rejected, unless ``period``
    is set and ``undated`` names a partition for them. Files hold contiguous, sorted ranges of ``cluster_by``,
    so reads and updates of a single key can skip the other files.
    """

    columns: Columns
    date_column: str | None = None
    period: str | None = None
    cluster_by: tuple[str, ...] = ()
    format: str = "parquet"
    undated: str | None = None

    @property
    def partition_by(self) -> str:
        """The partition column name used in directory paths."""
        return self.period or self.date_column or "rows"

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition value."""
        if self.date_column is None:
            return lit("all")
        if self.period is None:
            return col(self.date_column)
        return coalesce(
            trunc(self.date_column, self.period).cast("string"), lit(self.undated)
        )


def _to_storage_schema(df: DataFrame, layout: Layout) -> DataFrame:
    typed_df = df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in layout.columns.items()
        )
    )
    return typed_df.withColumn(layout.partition_by, layout.partition)


def repartition_for_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition rows for the layout, producing evenly sized files regardless of key skew."""
    df = _to_storage_schema(df, layout)
    # Rebalancing evens out file sizes without a sampling pass, but ignores keys when splitting a partition.
    if (
        layout.cluster_by
        or df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true"
    ):
        return df.repartitionByRange(
            layout.partition_by, *layout.cluster_by, spark_partition_id()
        )
    return df.hint("rebalance", *([layout.partition_by] if layout.date_column else []))


def write_clustered(
    df: DataFrame, path: str, layout: Layout, arranged: bool = False
) -> None:
    """Write rows to a new directory, partitioned and sorted according to the layout.

    Set ``arranged`` to skip repartitioning when an earlier shuffle has already clustered the rows by date and key.
    """
    df = (
        _to_storage_schema(df, layout)
        if arranged
        else repartition_for_layout(df, layout)
    )
    sorted_df = df.sortWithinPartitions(layout.partition_by, *layout.cluster_by)
    writer = sorted_df.write.options(**_WRITE_OPTIONS.get(layout.format, {}))
    writer.save(path, layout.format, partitionBy=layout.partition_by)


def _index_path(version: int) -> str:
    return f"_index/{version:010d}.json"


def _partition_folder(piece: str) -> str:
    return "/".join(piece.split("/")[:2])


def _partition_value(piece: str) -> str:
    return _partition_folder(piece).rpartition("=")[2]


class Table:
    """A snapshot of a table taken when this instance was created, plus the instance's own commits.

    The index lists *pieces*: relative paths to either a partition directory written by one load, or a file
    remaining in a partially replaced directory. A missing table reads as empty. Writes use optimistic
    concurrency: if another writer commits first, a load raises ``FileExistsError`` instead of using stale state.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark, self.layout = spark, layout
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.version = self._latest_version()
        self._pieces: list[str] = []
        if self.exists:
            index = json.loads(self._folder.read_text(_index_path(self.version)))
            if index["columns"] != dict(layout.columns):
                raise ValueError(
                    f"{self.path} was created with other columns: {ddl(index['columns'])}"
                )
            self._pieces = index["pieces"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def is_empty(self) -> bool:
        return not self._pieces

    def loaded_dates(self) -> set[datetime.date]:
        """Return the dates in a date-partitioned table without scanning any data."""
        return {
            datetime.date.fromisoformat(_partition_value(piece))
            for piece in self._pieces
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows of ``df`` map to. There is at most one per date."""
        if self.is_empty:
            return set()
        values = df.select(self.layout.partition.cast("string")).distinct().collect()
        return {value for (value,) in values} & set(map(_partition_value, self._pieces))

    def pieces(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the relative data paths of the given partitions (all by default)."""
        return [
            piece
            for piece in self._pieces
            if partitions is None or _partition_value(piece) in partitions
        ]

    def pieces_matching(
        self, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the files in the given partitions that contain a null-safe match for any row of ``keys``."""
        if not (pieces := self.pieces(partitions)):
            return []
        column = self.layout.partition_by
        df = self._scan(pieces).withColumn("file", col("_metadata.file_name"))
        matches = (
            join_null_safe(df, keys, keys.columns, "semi")
            .select("load", column, "file")
            .distinct()
            .collect()
        )
        return [f"load={load}/{column}={value}/{file}" for load, value, file in matches]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        return self.read_pieces(self.pieces(partitions))

    def read_pieces(self, pieces: Collection[str]) -> DataFrame:
        if pieces:
            return self._scan(pieces).select(*self.layout.columns)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in self.layout.columns.items()
        )
        return self.spark.range(1).selectExpr(*null_exprs).filter(lit(False))

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        self._publish(self._pieces)

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append rows, matching columns by name and dropping any extra columns."""
        self.replace((), df, arranged)

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        self.replace(self._pieces, df, arranged)

    def replace(
        self, pieces: Collection[str], df: DataFrame, arranged: bool = False
    ) -> None:
        """Atomically replace ``pieces`` with ``df``, which may be derived from them."""
        load = f"load={uuid.uuid4().hex}"
        write_clustered(df, f"{self.path}/{load}", self.layout, arranged)
        new_pieces = self._written_by(load)
        if _NULL_PARTITION in map(_partition_value, new_pieces):
            raise ValueError(
                f"Rows without a {self.layout.date_column} cannot be loaded into {self.path}"
            )
        partial_folders = (
            set(map(_partition_folder, pieces))
            .difference(pieces)
            .intersection(self._pieces)
        )
        files = {file for folder in partial_folders for file in self._files_in(folder)}
        self._publish(
            sorted(
                files.union(self._pieces, new_pieces).difference(
                    pieces, partial_folders
                )
            )
        )

    def compact(self) -> None:
        """Compact each partition that spans multiple pieces into a single directory."""
        counts = Counter(map(_partition_value, self._pieces))
        if pieces := self.pieces(
            {partition for partition, n in counts.items() if n > 1}
        ):
            self.replace(pieces, self.read_pieces(pieces))

    def retired_paths(
        self, unused_for: datetime.timedelta = datetime.timedelta(0)
    ) -> list[str]:
        """Return the paths unreferenced for at least ``unused_for``, which a retention policy can delete.

        Choose a retention period longer than the longest-running load or query.
        """
        cutoff = datetime.datetime.now(datetime.timezone.utc) - unused_for
        referenced = set()
        for version in range(self.version, 0, -1):
            referenced.update(
                json.loads(self._folder.read_text(_index_path(version)))["pieces"]
            )
            if self._folder.modified(_index_path(version)) <= cutoff:
                break
        loads = [name for name in self._folder.names(".") if name.startswith("load=")]
        folders = {
            piece
            for load in loads
            if self._folder.modified(load) <= cutoff
            for piece in self._written_by(load)
        }
        partial_folders = set(map(_partition_folder, referenced)) - referenced
        files = {
            file
            for folder in folders & partial_folders
            for file in self._files_in(folder)
        }
        return [
            f"{self.path}/{piece}"
            for piece in sorted((folders | files) - referenced - partial_folders)
        ]

    def _scan(self, pieces: Collection[str]) -> DataFrame:
        schema = ddl(
            {
                "load": "string",
                self.layout.partition_by: "string",
                **self.layout.columns,
            }
        )
        reader = self.spark.read.options(basePath=self.path, mode="FAILFAST")
        return reader.load(
            [f"{self.path}/{piece}" for piece in pieces], self.layout.format, schema
        )

    def _written_by(self, load: str) -> list[str]:
        prefix = f"{self.layout.partition_by}="
        return [
            f"{load}/{name}"
            for name in self._folder.names(load)
            if name.startswith(prefix)
        ]

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._folder.names(folder)
            if name.startswith("part-")
        ]

    def _latest_version(self) -> int:
        """Find the latest version by binary search. Versions are consecutive, and a stream can create many."""
        bound = 1
        while self._folder.has(_index_path(bound)):
            bound *= 2
        return bisect_left(
            range(1, bound),
            True,
            key=lambda version: not self._folder.has(_index_path(version)),
        )

    def _publish(self, pieces: list[str]) -> None:
        if self.exists and pieces == self._pieces:
            return
        index = {"columns": dict(self.layout.columns), "pieces": pieces}
        self._folder.publish_text(_index_path(self.version + 1), json.dumps(index))
        self.version, self._pieces = self.version + 1, pieces
