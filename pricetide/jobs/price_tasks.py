"""The price job, split into six tasks that an orchestrator can run individually.

Tasks share state only through a run folder. Each task writes its output there as a table. The table
becomes visible only when fully written, so it also serves as the task's completion marker.
"""

import datetime
import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetide import schemas
from pricetide.jobs.extract import extract_listings
from pricetide.jobs.fetch import Marketplace
from pricetide.jobs.price_history import load_run_responses
from pricetide.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_listings
from pricetide.operators.summary import summarise_prices
from pricetide.session import checkpoint, create_scratch_folder
from pricetide.sinks.loading import LoadTarget, guarded_append
from pricetide.sinks.snapshots import write_snapshots
from pricetide.sinks.table import Layout, Table
from pricetide.sinks.warehouse import Warehouse
from pricetide.sources.watchlist import read_watchlist

log = logging.getLogger(__name__)

_LOAD_REPORT_FIELDS = {"batch": "date", "batch_rows": "bigint", "outcome": "string"}


@dataclass(frozen=True)
class PriceRun:
    """Inputs and targets for one run. Reuse ``run_folder`` to resume a run; use a new folder for each new run.

    ``source`` is a response log or the marketplace to fetch from. The warehouse stores responses, snapshots
    and quarantined records, as well as the product and summary tables unless ``target`` is set.
    """

    watchlist_path: str
    source: DataFrame | Marketplace
    warehouse: Warehouse
    run_folder: str
    run_dates: Collection[datetime.date] | None = None
    rules: CleaningRules = DEFAULT_RULES
    retries: int = 3
    retry_pause_seconds: float = 120
    target: LoadTarget | None = None

    def output(self, task_name: str) -> Table:
        return Table(
            self.warehouse.spark,
            f"{self.run_folder}/{task_name}",
            Layout(TASKS[task_name].columns),
        )


def read_watchlist_task(run: PriceRun) -> DataFrame:
    """Snapshot the watchlist so that later edits to the file cannot affect a resumed run."""
    return read_watchlist(run.warehouse.spark, run.watchlist_path)


def extract_task(run: PriceRun) -> DataFrame:
    """Fetch any missing responses and flatten the run's responses into listings, with snapshots and quarantine."""
    responses = load_run_responses(
        run.source, run.output("read_watchlist").read(), run.run_dates, run.warehouse
    )
    listings, _ = extract_listings(responses, run.warehouse)
    return listings


def filter_task(run: PriceRun) -> DataFrame:
    """Filter the listings to comparable product rows and snapshot them."""
    listings = run.output("extract").read()
    products = checkpoint(
        clean_listings(listings, run.output("read_watchlist").read(), run.rules)
    )
    write_snapshots(run.warehouse, "filtered", products, listings)
    return products


def summarise_task(run: PriceRun) -> DataFrame:
    """Summarise the product rows per date and search."""
    return summarise_prices(run.output("filter").read())


def load_products_task(run: PriceRun) -> DataFrame:
    """Append the dates missing from the product table and return a per-date load report."""
    return guarded_append(
        (run.target or run.warehouse)["products"], run.output("filter").read()
    )


def load_summary_task(run: PriceRun) -> DataFrame:
    """Append the dates missing from the summary table and return a per-date load report."""
    return guarded_append(
        (run.target or run.warehouse)["summary"], run.output("summarise").read()
    )


@dataclass(frozen=True)
class Task:
    work: Callable[[PriceRun], DataFrame]
    columns: schemas.Columns


TASKS = {
    "read_watchlist": Task(read_watchlist_task, schemas.WATCHLIST),
    "extract": Task(extract_task, schemas.FLAT_LISTING),
    "filter": Task(filter_task, schemas.CLEANED_LISTING),
    "summarise": Task(summarise_task, schemas.PRICE_SUMMARY),
    "load_products": Task(load_products_task, _LOAD_REPORT_FIELDS),
    "load_summary": Task(load_summary_task, _LOAD_REPORT_FIELDS),
}


def run_task(run: PriceRun, task_name: str) -> bool:
    """Run a task with retries. Return True if it ran, or False if it was already complete."""
    if run.output(task_name).exists:
        return False
    upstream_tasks = list(TASKS)[: list(TASKS).index(task_name)]
    if upstream_tasks and not run.output(upstream_tasks[-1]).exists:
        raise RuntimeError(
            f"Task {task_name} cannot start before {upstream_tasks[-1]} is done"
        )
    for retries_left in range(run.retries, -1, -1):
        try:
            run.output(task_name).overwrite(TASKS[task_name].work(run))
            break
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "Task %s failed; retries left: %d",
                task_name,
                retries_left,
                exc_info=True,
            )
            time.sleep(run.retry_pause_seconds)
    return True


def run_remaining_tasks(run: PriceRun) -> list[str]:
    """Run the pending tasks in order and return their names."""
    return [task_name for task_name in TASKS if run_task(run, task_name)]


def fetch_and_load_prices(
    watchlist_path: str,
    run_dates: Collection[datetime.date],
    marketplace: Marketplace,
    warehouse: Warehouse,
    target: LoadTarget | None = None,
    **options,
) -> None:
    """Run the pipeline end to end, retrying any task that fails. ``options`` are passed to ``PriceRun``.

    Reruns are idempotent: landed responses are not fetched again and no date is loaded twice.
    """
    run_folder = create_scratch_folder(warehouse.spark, "run")
    run_remaining_tasks(
        PriceRun(
            watchlist_path,
            marketplace,
            warehouse,
            run_folder,
            run_dates,
            target=target,
            **options,
        )
    )
