"""Incrementally update the bars table as payloads arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.jobs.stock_bars import load_daily_bars
from pricetide.sinks.warehouse import Warehouse
from pricetide.streaming.runner import start_stream


def stream_daily_bars(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start upserting into ``bars``. Each bar stores its ``payload_id``, so an older payload cannot overwrite it."""
    return start_stream(
        "bars",
        payloads,
        lambda batch_df: load_daily_bars(batch_df, warehouse),
        warehouse,
        every,
    )
