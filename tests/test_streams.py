"""Test that each stream matches a single batch run despite split or out-of-order input and mid-batch failures."""

import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricetide.operators.summary import price_analysis
from pricetide.sources.inputs import INPUT_TABLES, stream_files
from pricetide.streaming.bars import stream_daily_bars
from pricetide.streaming.offers import stream_latest_offers, stream_price_drops
from pricetide.streaming.price_history import stream_price_history
from pricetide.streaming.responses import stream_fetch_health, stream_listings
from tests.builders import (
    NOON,
    arrow_table,
    bar,
    day,
    listings,
    page,
    payload,
    raw_rows,
    response,
    result,
    values,
    watchlist,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def feeder(spark, tmp_path, stop_before_publishing):
    """Return a factory for functions that write input files and run a stream until it has processed them."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def make_feeder(input_name, start_query):
        def ingest(*batches, fail_on=None):
            for rows in batches:
                pq.write_table(
                    arrow_table(INPUT_TABLES[input_name], rows),
                    input_dir / f"{next(file_ids)}.parquet",
                )
            if fail_on:
                stop_before_publishing(fail_on)
                with pytest.raises(
                    StreamingQueryException, match="stopped before publishing"
                ):
                    ingest()
            start_query(
                stream_files(spark, str(input_dir), input_name, files_per_batch=1)
            ).awaitTermination()

        return ingest

    return make_feeder


def test_late_row_restores_outlier_without_rewriting_other_dates(feeder, warehouse):
    ingest = feeder(
        "raw_listings", lambda df: stream_price_history(df, watchlist(), warehouse)
    )
    rows = raw_rows(
        result(search_date=day(1)),
        *(result(price) for price in (10, 10, 10, 10, 14, 14)),
    )
    ingest(rows[:-1])
    assert values(warehouse["products"].read(), "price") == [10] * 4 + [10_000]
    other_date_files = warehouse["products"].read([str(day(1))]).inputFiles()

    ingest(rows[3:] + rows[-1:], fail_on="summary")
    assert values(warehouse["products"].read(), "price") == [10] * 4 + [14, 14, 10_000]
    assert_same_rows(
        warehouse["summary"].read(), price_analysis(listings(*rows), watchlist())
    )
    assert warehouse["products"].read([str(day(1))]).inputFiles() == other_date_files


def test_listings_stream_handles_out_of_order_pages(feeder, warehouse):
    ingest = feeder("search_pages", lambda df: stream_listings(df, warehouse))
    ingest([response(page(60, 2), 50, fetch_id=2)])
    assert warehouse["listings"].is_empty

    ingest(
        [response(page(60, 3), fetch_id=3), response("{oops", fetch_id=9)],
        fail_on="listings",
    )
    assert values(warehouse["listings"].read(), "pos") == [0, 1, 2, 50, 51]

    ingest([response(page(1, 2), fetch_id=5)], [response(page(60, 3), fetch_id=1)])
    assert values(warehouse["listings"].read(), "pos", "fetch_id") == [(0, 5)]
    assert values(warehouse["response_quarantine"].read(), "fetch_id") == [9]


def test_older_payload_does_not_overwrite_newer_bars(feeder, warehouse):
    ingest = feeder("series_payloads", lambda df: stream_daily_bars(df, warehouse))
    ingest([payload(2, {"2025-03-03": bar("2"), "junk": bar()})], fail_on="bars")
    ingest([payload(1, {"2025-03-03": bar("1"), "2025-03-04": bar("3")})])
    assert values(warehouse["bars"].read(), "close_price", "payload_id") == [
        (2, 2),
        (3, 1),
    ]
    assert warehouse["bar_quarantine"].read().count() == 1


def test_late_rows_are_counted_without_replacing_latest_offer(feeder, warehouse):
    ingest = feeder("raw_listings", lambda df: stream_latest_offers(df, warehouse))
    first_row, latest_row, tied_row, oldest_row, null_id_row = raw_rows(
        result(7, search_date=day(1)),
        result(None, title=None, search_date=day(9), search_terms="a"),
        result(9, search_date=day(9), search_terms="b"),
        result(5),
        result(id=None),
    )
    ingest([first_row])
    ingest([latest_row, null_id_row], [tied_row, oldest_row], fail_on="latest_offers")
    assert values(warehouse["latest_offers"].read(), "*") == [
        ("L1", day(9), "a", None, None, day(0), 4, 5)
    ]


def test_responses_count_in_four_sliding_windows_regardless_of_lateness(
    feeder, warehouse
):
    ingest = feeder("search_pages", lambda df: stream_fetch_health(df, warehouse))
    ingest(
        [
            response(page(0, 0)),
            response(None, status=429, fetched_at=NOON + datetime.timedelta(days=40)),
        ]
    )
    ingest([response("{oops"), response(None, status=None)], fail_on="fetch_health")

    windows = values(warehouse["fetch_health"].read(), "*")
    assert windows[:4] == [
        (NOON - datetime.timedelta(minutes=offset), 3, 1, 1, 0, 1)
        for offset in (45, 30, 15, 0)
    ]
    assert [window[1:] for window in windows[4:]] == [(1, 0, 0, 1, 0)] * 4


def test_late_prices_insert_update_and_delete_alerts(feeder, warehouse):
    ingest = feeder("raw_listings", lambda df: stream_price_drops(df, warehouse))

    def make_rows(n, **prices):
        return raw_rows(
            *(
                result(price, id=listing_id, search_date=day(n))
                for listing_id, price in prices.items()
            )
        )

    ingest(
        make_rows(0, added=100, changed=100, withdrawn=100, kept=100, tenth=100)
        + make_rows(5, added=100, changed=50, withdrawn=85, kept=50, tenth=90)
    )
    assert values(warehouse["price_drops"].read(), "id") == [
        "changed",
        "kept",
        "withdrawn",
    ]
    ingest(make_rows(2, added=200, changed=95, withdrawn=92), fail_on="price_drops")
    alerts = values(
        warehouse["price_drops"].read(), "id", "previous_date", "previous_price"
    )
    assert alerts == [
        ("added", day(2), 200),
        ("changed", day(2), 95),
        ("kept", day(0), 100),
    ]
