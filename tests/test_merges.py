import random
from datetime import timedelta
from pathlib import Path

import pytest

from pricetide.jobs.listing_prices import merge_price_versions
from pricetide.jobs.seller_directory import FROM_LISTINGS, FROM_PRODUCTS, merge_sellers
from pricetide.sinks.warehouse import Warehouse
from pricetide.streaming.offers import process_price_batch
from tests.builders import day, listings, product, products, result, values
from tests.comparison import assert_same_rows


def test_late_arriving_data_splits_price_version(warehouse, stop_before_publishing):
    on_time_rows = [result(10, search_date=day(n)) for n in (0, 1, 4)]
    merge_price_versions(
        listings(*on_time_rows, result(99), result(None), result(3, id="other")),
        warehouse,
    )
    late_df = listings(result(8, search_date=day(2)))
    stop_before_publishing("price_versions")
    with pytest.raises(InterruptedError):
        merge_price_versions(late_df, warehouse)
    merge_price_versions(late_df, warehouse)

    assert values(warehouse["price_versions"].read(), "*") == [
        ("L1", 1, 10, day(0), day(1), day(2), 2),
        ("L1", 2, 8, day(2), day(2), day(4), 1),
        ("L1", 3, 10, day(4), day(4), None, 1),
        ("other", 1, 3, day(0), day(0), None, 1),
    ]


def test_keeps_latest_seller_record_regardless_of_merge_order(warehouse):
    listings_df = listings(
        result(seller={"id": 7}, search_date=day(3)),
        result(seller=None),
        result(seller_id=8),
    )
    products_df = products(
        *(
            product(seller_id="7", seller_nickname="ZZZ", search_date=day(n))
            for n in (0, 3)
        )
    )
    for df, precedence in (
        (listings_df, FROM_LISTINGS),
        (products_df, FROM_PRODUCTS),
        (listings_df, FROM_LISTINGS),
    ):
        merge_sellers(df, precedence, warehouse)

    assert values(warehouse["sellers"].read().drop("precedence"), "*") == [
        ("7", None, None, "North", day(0), day(3)),
        ("8", "SHOP", "good", "North", day(0), day(0)),
    ]


def test_out_of_order_batches_match_single_batch(spark, tmp_path):
    rng = random.Random(1)
    dates = [day(rng.randrange(70)) for _ in range(60)]
    rows = [
        result(rng.choice([5, 9, 10]), id=rng.choice("abcd"), search_date=date)
        for date in dates
    ]
    rows.sort(
        key=lambda row: row["search_date"] + timedelta(days=rng.choice([0, 0, 0, 30]))
    )
    incremental = Warehouse(spark, tmp_path / "piecewise")
    full_load = Warehouse(spark, tmp_path / "whole")
    for warehouse, batch in [
        (full_load, rows),
        *((incremental, rows[n : n + 25]) for n in (0, 20, 45)),
    ]:
        merge_price_versions(listings(*batch), warehouse)
        process_price_batch(listings(*batch), warehouse, 0.9)
    for table_name in "price_versions", "price_drops":
        assert_same_rows(incremental[table_name].read(), full_load[table_name].read())


def test_on_time_batch_does_not_read_or_rewrite_closed_partitions(warehouse):
    def merge_daily_prices(prices_by_day: dict) -> None:
        batch = listings(
            *(result(price, search_date=day(n)) for n, price in prices_by_day.items())
        )
        merge_price_versions(batch, warehouse)
        process_price_batch(batch, warehouse, 0.9)

    merge_daily_prices({0: 30, 1: 20, 2: 20})
    history_files = {
        file: file.read_bytes()
        for file in Path(warehouse.root).glob("*/*/*=2025-*/*.parquet")
    }
    # Deliberately corrupt these files so that any attempt to read them fails.
    for file in history_files:
        file.write_bytes(b"not parquet")
    merge_daily_prices({3: 20, 4: 10})
    for file, content in history_files.items():
        file.write_bytes(content)

    assert len(history_files) == 8
    assert values(
        warehouse["price_versions"].read(), "version", "price", "valid_to", "n_dates"
    ) == [
        (1, 30, day(1), 1),
        (2, 20, day(4), 3),
        (3, 10, None, 1),
    ]
    alerts = values(warehouse["price_drops"].read(), "search_date", "previous_date")
    assert alerts == [(day(1), day(0)), (day(4), day(3))]
