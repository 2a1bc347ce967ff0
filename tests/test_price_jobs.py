import pytest
from pricetide.jobs.price_history import backfill_price_history, run_price_history
from pricetide.jobs.price_tasks import (
    TASKS,
    PriceRun,
    fetch_and_load_prices,
    run_remaining_tasks,
    run_task,
)
from pricetide.operators.cleaning import CleaningRules, clean_listings
from tests.builders import (
    day,
    entry,
    listings,
    page,
    product,
    products,
    response,
    responses,
    result,
    values,
    watchlist,
    write_watchlist_file,
)


def test_daily_job_reports_constraint_violations_and_loads_each_date_once(
    warehouse, tmp_path
):
    results = [
        result(500, free=True, title="ñ" * 129),
        result(700),
        result(title="Pack"),
    ]
    responses_df = responses(
        response(page(3, results)),
        response("{oops", 50),
        response(page(1, 1), search_date=day(1)),
    )
    watchlist_path = write_watchlist_file(tmp_path, "lamp")
    run_price_history(
        watchlist_path,
        responses_df,
        warehouse,
        [day(0)],
        CleaningRules(free_shipping_threshold=100),
    )

    assert values(warehouse["summary"].read(), "*") == [
        (day(0), "lamp", 2, 600, 600, 500)
    ]
    violations = warehouse["product_violations"].read().filter("n_rows > 0")
    assert values(violations, "column_name", "rule", "n_rows") == [
        ("title", "max_bytes", 1)
    ]
    assert values(warehouse["filtered_snapshots"].read(), "pos") == [0, 1]
    assert warehouse["response_quarantine"].read().count() == 1

    run_price_history(watchlist_path, responses_df, warehouse)
    assert values(warehouse["products"].read(), "price") == [500, 700, 10_000]
    assert values(warehouse["summary"].read(), "search_date", "count") == [
        (day(0), 2),
        (day(1), 1),
    ]


def test_tasks_retry_and_resume_between_product_and_summary_loads(
    warehouse, tmp_path, stop_before_publishing
):
    responses_df = responses(response(page(2, 2)))
    run = PriceRun(
        write_watchlist_file(tmp_path, "lamp"),
        responses_df,
        warehouse,
        f"{tmp_path}/run",
        retry_pause_seconds=0,
    )
    with pytest.raises(RuntimeError, match="before summarise"):
        run_task(run, "load_products")

    # Products load, but recording task completion fails three times; the summary load exhausts its retries.
    stop_before_publishing("load_products", times=3)
    stop_before_publishing("summary", times=4)
    with pytest.raises(InterruptedError, match="summary"):
        run_remaining_tasks(run)
    assert [run.output(name).exists for name in TASKS] == [True] * 5 + [False]

    assert run_remaining_tasks(run) == ["load_summary"]
    assert warehouse["products"].read().count() == 2
    assert values(warehouse["summary"].read(), "count") == [2]
    assert run_remaining_tasks(run) == []


def test_backfill_skips_loaded_dates_per_table(warehouse, stop_before_publishing):
    df = listings(*(result(search_date=day(n)) for n in (0, 1, 1, 2)))
    stop_before_publishing("summary")
    with pytest.raises(InterruptedError):
        backfill_price_history(df, watchlist(), warehouse, day(1), day(1))

    assert values(
        backfill_price_history(df, watchlist(), warehouse, first_date=day(1)), "*"
    ) == [
        ("products", day(1), 2, "skipped", 2),
        ("products", day(2), 1, "loaded", 1),
        ("summary", day(1), 1, "loaded", 1),
        ("summary", day(2), 1, "loaded", 1),
    ]


class InMemoryTable:
    """Minimal in-memory implementation of the target table interface."""

    def __init__(self):
        self.rows = []

    def loaded_dates(self):
        return {row.search_date for row in self.rows}

    def append(self, df, arranged=False):
        self.rows += df.collect()
