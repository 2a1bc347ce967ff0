"""Test how often jobs shuffle their largest columns and how the output is partitioned."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, monotonically_increasing_id

from pricetide.analytics.sellers import seller_concentration
from pricetide.jobs.price_history import backfill_price_history
from pricetide.operators.cleaning import (
    candidate_listings,
    clean_listings,
    search_bucket,
)
from pricetide.operators.keys import latest_per_key
from pricetide.operators.listings import to_product_rows
from pricetide.operators.skew import TASK_ROWS_SETTING
from pricetide.plans import prices
from pricetide.session import checkpoint
from pricetide.streaming.price_history import process_candidate_batch
from tests.builders import (
    day,
    entry,
    listings,
    page,
    product,
    products,
    raw,
    response,
    responses,
    result,
    values,
    watchlist,
)
from tests.settings import session_settings, force_shuffle_joins


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the shuffles in each write or checkpoint, and return a function that looks up their plans by column."""
    exchanges = []

    def collect_exchanges(node) -> None:
        if node.nodeName() == "Exchange":
            exchanges.append((set(node.schema().fieldNames()), node.treeString()))
        for n in range(node.children().size()):
            collect_exchanges(node.children().apply(n))

    def spy_on(cls, method_name: str, get_df) -> None:
        def wrapper(self, *args, original=getattr(cls, method_name), **kwargs):
            plan = get_df(self)._jdf.queryExecution().executedPlan()
            collect_exchanges(
                plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    spy_on(DataFrameWriter, "save", lambda writer: writer._df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda column: [plan for columns, plan in exchanges if column in columns]


def test_cleaning_with_snapshot_shuffles_full_rows_once(spark, tmp_path, shuffles):
    raw(result(), result(search_date=day(1))).write.parquet(
        f"{tmp_path}/raw_listings.parquet"
    )
    watchlist().write.parquet(f"{tmp_path}/watchlist.parquet")
    assert prices.clean_listings(spark, str(tmp_path)).count() == 2
    assert len(shuffles("title")) == 1


def test_on_time_micro_batch_shuffles_full_rows_once(warehouse, shuffles):
    process_candidate_batch(
        to_product_rows(candidate_listings(listings(result(), result()), watchlist())),
        warehouse,
    )
    assert warehouse["products"].read().count() == 2 and len(shuffles("title")) == 1


def test_extraction_joins_response_bodies_once(spark, tmp_path, shuffles):
    responses(response(page(2, 2)), response("{oops")).write.parquet(
        f"{tmp_path}/search_pages.parquet"
    )
    assert prices.extract_listings(spark, str(tmp_path)).count() == 2
    # Exclude the quarantine shuffles, which carry only invalid response bodies.
    assert sum("isnotnull(reason" not in plan for plan in shuffles("body")) == 1


def test_buckets_per_date_scale_with_row_share(spark):
    df = spark.range(30_000).selectExpr(
        f"date_add('{day(0)}', int(if(id % 3 = 0, 0, id % 100))) AS search_date"
    )
    df = df.withColumn("search_terms", monotonically_increasing_id().cast("string"))
    bucket_counts = dict(
        df.groupBy("search_date").agg(count_distinct(search_bucket(df))).collect()
    )
    assert bucket_counts.pop(day(0)) == 16 and set(bucket_counts.values()) == {1}


def test_late_row_rewrites_only_its_bucket(spark, warehouse):
    searches = [f"search {n}" for n in range(60)]
    watchlist_df = watchlist(*map(entry, searches))

    def run_batch(*results: dict) -> set[str]:
        process_candidate_batch(
            to_product_rows(candidate_listings(listings(*results), watchlist_df)),
            warehouse,
        )
        return set(warehouse["products"].read().inputFiles())

    with force_shuffle_joins(spark):
        files_before = run_batch(*(result(search_terms=terms) for terms in searches))
    files_after = run_batch(result(search_terms="search 7", pos=999))
    assert (
        len(files_before) >= 6
        and len(files_before - files_after) == 1
        and warehouse["products"].read().count() == 61
    )


def test_seller_concentration_partitions_scale_with_row_count(spark):
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        report = seller_concentration(
            products(*(product(search_terms=str(n)) for n in range(5 * n_tasks)))
        )
    assert (
        report.rdd.getNumPartitions() == n_tasks
        and report.filter("hhi = 1").count() == 5 * n_tasks
    )


def test_backfill_shuffles_full_rows_once(warehouse, shuffles):
    backfill_price_history(
        listings(result(), result(search_date=day(1))), watchlist(), warehouse
    )
    assert warehouse["products"].read().count() == 2 and len(shuffles("title")) == 1


@pytest.mark.parametrize(("hot_rows", "n_branches"), [(100, 1), (10, 2), (5, 2)])
def test_watchlist_too_large_to_broadcast_adds_no_shuffle(
    spark, shuffles, monkeypatch, hot_above, hot_rows, n_branches
):
    lamps = [
        result(price, search_date=day(n))
        for price in (9, 10, 10, 10, 11, 500)
        for n in (0, 1)
    ]
    df = listings(*lamps, result(search_terms="bulb"), result(search_terms="unwatched"))
    watchlist_df = watchlist(entry(), entry("bulb"), entry("bulb", ["pack"]))
    monkeypatch.setattr("pricetide.operators.cleaning.MAX_BROADCAST_ROWS", 2)
    hot_above(hot_rows)
    with force_shuffle_joins(spark):
        cleaned_df = checkpoint(clean_listings(df, watchlist_df, arranged=True))
    assert cleaned_df.count() == 12 and values(cleaned_df, "*") == values(
        clean_listings(df, watchlist_df), "*"
    )
    assert len(shuffles("title")) == n_branches


def test_cleaning_by_search_preserves_parallelism_with_prepartitioned_watchlist(spark):
    df = listings(*[result()] * 200)
    watchlist_df = latest_per_key(
        watchlist(entry(), entry()), ["search_terms"], "entry_id"
    )
    with force_shuffle_joins(spark), session_settings(spark, {TASK_ROWS_SETTING: "5"}):
        assert (
            clean_listings(df, watchlist_df, by_search=True).rdd.getNumPartitions()
            >= 40
        )
