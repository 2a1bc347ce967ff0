"""Check each model against its quality threshold, using DuckDB to compute metrics on held-out input data."""

import duckdb
import pytest

from pricetide.plans import models


@pytest.fixture
def measure(spark, tables):
    def compute_metrics(plan, sql: str) -> tuple:
        with duckdb.connect() as connection:
            for table_name in (
                "raw_listings",
                "stored_products",
                "title_labels",
                "pair_labels",
            ):
                connection.read_parquet(
                    f"{tables}/sf0.01/{table_name}.parquet"
                ).create_view(table_name)
            connection.register("result", plan(spark, str(tables / "sf0.01")).toArrow())
            return connection.sql(sql).fetchall()[0]

    return compute_metrics


def test_bundle_classifier_meets_auc_threshold(measure):
    sql = """
    WITH later AS (SELECT l.is_bundle, score FROM title_labels l JOIN result USING (title)
        WHERE labelled_on >= '2025-05-01')
    SELECT avg((1 + sign(a.score - b.score)) / 2) FROM later a, later b WHERE a.is_bundle AND NOT b.is_bundle"""
    assert measure(models.bundle_title_classifier, sql)[0] >= 0.9


def test_predicted_title_categories_match_search_categories(measure):
    sql = """
    WITH truth AS (
        SELECT title, list(product_category) AS categories FROM (SELECT DISTINCT title, search_terms FROM raw_listings)
        JOIN (SELECT DISTINCT search_terms, product_category FROM stored_products) USING (search_terms) GROUP BY ALL)
    SELECT count(*), avg(list_contains(categories, product_category)::INT) FROM result JOIN truth USING (title)"""
    n_titles, accuracy = measure(models.title_category_classifier, sql)
    assert n_titles >= 200 and accuracy >= 0.95


def test_fair_price_model_beats_search_median_baseline(measure):
    sql = """
    WITH usual AS (SELECT search_terms, median(price) AS median FROM raw_listings
        WHERE price > 0 AND search_date < '2025-05-06' GROUP BY ALL)
    SELECT avg(abs(ln(predicted_price / price))) / avg(abs(ln(median / price)))
    FROM result JOIN usual USING (search_terms)"""
    assert measure(models.fair_price_model, sql)[0] <= 0.6


def test_forecast_error_is_near_naive_baseline_and_intervals_are_calibrated(measure):
    sql = """
    WITH actual AS (SELECT search_terms, search_date AS forecast_date, median(price) AS price
        FROM stored_products GROUP BY ALL)
    SELECT avg(abs(ln(forecast / price))) / avg(abs(ln(last_price / price))), avg((price BETWEEN lower AND upper)::INT)
    FROM result JOIN actual USING (search_terms, forecast_date) WHERE price > 0"""
    relative_error, coverage = measure(models.price_forecast, sql)
    assert relative_error <= 1.15 and 0.65 <= coverage <= 0.95


def test_variants_match_manually_labelled_pairs(measure):
    sql = """
    SELECT avg((((a.maker, a.model) IS NOT DISTINCT FROM (b.maker, b.model)) = same_product)::INT) FROM pair_labels p
    JOIN result a ON (a.search_terms, a.listing) = (p.search_terms, id_a)
    JOIN result b ON (b.search_terms, b.listing) = (p.search_terms, id_b)"""
    assert measure(models.listing_variants, sql)[0] >= 0.85
