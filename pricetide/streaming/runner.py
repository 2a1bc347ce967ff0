"""Shared helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.session import checkpoint
from pricetide.sinks.loading import replace_keys
from pricetide.sinks.warehouse import Warehouse


def start_stream(
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch of new or updated rows.

    ``every`` is the trigger interval, such as '5 minutes'; if None, the query processes the available data
    and stops. Spark replays an unfinished batch after a restart, so ``process_batch`` must be idempotent.
    """
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start_upsert_stream(
    name: str, agg_df: DataFrame, key: str, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Spark's state counts each row once and emits cumulative totals."""

    def upsert(batch_df: DataFrame) -> None:
        table = warehouse[name]
        # AQE is disabled in a stateful stream's session. The union rebinds the batch to the table's session.
        updates_df = table.read_pieces([]).unionByName(checkpoint(batch_df))
        replace_keys(table, updates_df, updates_df.select(key))

    return start_stream(name, agg_df, upsert, warehouse, every)
