"""Pack fixed-width records into binary rows for shuffles where one row per record would exceed the corpus size."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.llm.arrays import flag_run_starts
from pricetide.llm.text import as_binary, to_utf8_bytes

PACKED = "shard int, kind int, records binary"
RECORDS_IN_MEMORY = 400_000


def coalesce_arrays(pieces: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into batches large enough to be worth pre-aggregating before a shuffle."""
    buffer, n_buffered = [], 0
    for piece in pieces:
        buffer.append(piece)
        n_buffered += len(piece)
        if n_buffered >= RECORDS_IN_MEMORY:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def pack(records: np.ndarray, shard_ids: np.ndarray, kind: int = 0) -> pa.RecordBatch:
    """Serialise records into one ``PACKED`` row per non-empty shard."""
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order].astype(np.int32)
    shard_starts = np.flatnonzero(flag_run_starts(shard_ids))
    payloads = as_binary(
        records.take(order).view(np.uint8),
        np.r_[shard_starts, len(records)] * records.itemsize,
    )
    kinds = np.full(len(shard_starts), kind, np.int32)
    return pa.record_batch(
        {
            "shard": shard_ids[shard_starts],
            "kind": kinds,
            "records": payloads.cast(pa.binary()),
        }
    )


def unpack(batch: pa.RecordBatch, dtype: np.dtype, kind: int = 0) -> np.ndarray:
    """Deserialise the records of the given ``kind`` from ``PACKED`` rows."""
    return to_utf8_bytes(
        batch["records"].filter(batch["kind"].to_numpy() == kind)
    ).symbols.view(dtype)


def shard_count(spark: SparkSession, records: float) -> int:
    """Return a multiple of the task count that limits each shard to about ``RECORDS_IN_MEMORY`` records."""
    return task_count(spark) * max(
        math.ceil(records / RECORDS_IN_MEMORY / task_count(spark)), 1
    )


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by the integer column ``key``, yielding an iterator of batch slices per group."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_starts = np.flatnonzero(flag_run_starts(batch[key].to_numpy())).tolist()
        return (
            batch[start:stop] for start, stop in pairwise([*run_starts, len(batch)])
        )

    return (
        group
        for _, group in groupby(
            chain.from_iterable(map(split_by_key, batches)),
            lambda rows: rows[key][0].as_py(),
        )
    )


def for_each_shard(
    packed_df: DataFrame, process_shard: Callable, schema: str
) -> DataFrame:
    """Call ``process_shard`` once per shard, with rows sorted by kind. Each task processes its shards sequentially."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(process_shard, groups(batches, "shard")))

    n_tasks = task_count(packed_df.sparkSession)
    partitioned_df = packed_df.repartitionById(n_tasks, col("shard") % n_tasks)
    return partitioned_df.sortWithinPartitions("shard", "kind").mapInArrow(
        process_partition, schema
    )


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
    """Convert a structured array to an Arrow batch with one row per record."""
    return pa.record_batch(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )
