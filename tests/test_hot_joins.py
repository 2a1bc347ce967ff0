"""Test joins skewed on a search, currency, listing or group, with Spark's own join optimizations disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from pricetide.analytics import searches
from pricetide.models import fair_price, variants
from pricetide.models.store import ModelFolder
from pricetide.operators.skew import salted_join
from tests.builders import listings, raw, result, values
from tests.settings import force_shuffle_joins


@pytest.fixture
def salted(spark, hot_above, monkeypatch):
    """Force salted joins by treating keys with over 100 rows as hot and limiting broadcasts to three rows."""
    hot_above(100)
    monkeypatch.setattr("pricetide.operators.skew.MAX_BROADCAST_ROWS", 3)
    with force_shuffle_joins(spark):
        yield


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_matches_unsalted_join(spark, salted, how):
    df = spark.range(1200).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(20).selectExpr("id AS key", "-id AS value")
    expected = df.join(lookup_df, "key", how)
    actual = salted_join(df, lookup_df, ["key"], xxhash64("id"), how)
    assert actual.columns == expected.columns and values(
        actual, *expected.columns
    ) == values(expected, *expected.columns)


def test_fair_price_prediction_avoids_skew_on_hot_search_and_currency(
    spark, tmp_path, salted
):
    rare_rows = [
        result(50.0, search_terms=f"rare {n}", currency_id=f"C{n}") for n in range(4)
    ]
    df = listings(*(result(100.0 + n % 3, seller_id=n) for n in range(400)), *rare_rows)
    model_folder = ModelFolder(spark, tmp_path / "model")
    fair_price.train_fair_prices(df, model_folder)
    predictions = fair_price.predict_fair_prices(df, model_folder)
    assert values(predictions, "predicted_price") == pytest.approx(
        [50] * 4 + [101] * 400, rel=0.05
    )
    assert max_partition_fraction(predictions) < 0.4


def test_resolves_variants_and_fills_missing_makers_for_hot_search(salted):
    def make_attributes(**attributes: str) -> list[dict]:
        return [{"id": name, "value_name": value} for name, value in attributes.items()]

    rows = [
        result(id=f"S{n}", attributes=make_attributes(MAKER=f"make{n}", MODEL=f"a{n}"))
        for n in range(5)
    ]
    rows += [result(id=f"T{n}", title="Lamp A1", attributes=[]) for n in range(150)]
    rows += [result(id=f"U{n}", title="Lamp Z9", attributes=[]) for n in range(150)]
    rows += [result(search_terms=f"rare {n}", title=None) for n in range(4)]
    variant_counts = (
        variants.resolve_listing_variants(raw(*rows)).groupBy("maker", "model").count()
    )
    declared_variants = [(f"make{n}", f"a{n}", 151 if n == 1 else 1) for n in range(5)]
    assert values(variant_counts, "maker", "model", "count") == [
        ("lux", None, 4),
        *declared_variants,
        (None, "z9", 150),
    ]


def test_hot_listing_connects_searches_without_partition_skew(salted):
    rows = [result(id="everywhere", search_terms=f"a{n:03d}") for n in range(400)]
    rows = raw(
        *rows, *(result(id=f"L{n // 2}", search_terms=f"b{n}") for n in range(9))
    )
    assert (
        max_partition_fraction(
            searches._shared_listings(rows.select("id", "search_terms"))
        )
        < 0.4
    )
    groups = searches.product_groups(rows).groupBy("group_name", "group_size").count()
    expected_pairs = [(f"b{n}", 2, 2) for n in (0, 2, 4, 6)]
    assert values(groups, "group_name", "group_size", "count") == [
        ("a000", 400, 400),
        *expected_pairs,
        ("b8", 1, 1),
    ]
