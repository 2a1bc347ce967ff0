"""Check that every plan with a SQL equivalent returns the same rows as its DuckDB reference query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from pricetide.plans.catalog import all_plans
from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_same_rows, run_sql

_REPORT_MODULES = ("quality", "history", "market")

PLANS = all_plans()
STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if find_spec(f"{plan.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(spark, tables, name):
    """Compare results at the smallest scale factor for which the reference query returns rows."""
    for data_dir in (str(tables / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")):
        if (expected := run_sql(STATEMENTS[name], data_dir)).num_rows:
            break
    assert expected.num_rows
    assert_same_rows(PLANS[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.mark.parametrize(
    "name",
    [name for name in STATEMENTS if PLANS[name].__module__.endswith(_REPORT_MODULES)],
)
def test_report_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_same_rows(
        PLANS[name](spark, awkward_dir), run_sql(STATEMENTS[name], awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_analysis",
        "filter_funnel",
        "price_rollup",
        "price_rolling_stats",
        "clean_listings",
        "stream_price_history",
        "regional_prices",
        "keyword_suggestions",
        "perk_premiums",
        "seller_concentration",
    ],
)
def test_plan_matches_reference_sql_with_hot_keys(spark, tables, hot_above, name):
    hot_above(10)
    data_dir = str(tables / "sf0.001")
    assert_same_rows(PLANS[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir))
