import os
from pathlib import Path

import pytest

from pricetide.operators.skew import HOT_KEY_SETTING
from pricetide.session import build_session
from pricetide.sinks.table import Table
from pricetide.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # Python workers must be able to import the package regardless of pytest's working directory.
    paths = [str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory that contains the input tables at several scales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the input tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def hot_above(spark):
    """Yield a function that sets the row count above which a key is treated as a hot key."""
    yield lambda threshold: spark.conf.set(HOT_KEY_SETTING, str(threshold))
    spark.conf.unset(HOT_KEY_SETTING)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes a table's next loads fail after writing their files but before committing."""

    def inject_failure(name: str, times: int = 1) -> None:
        original_publish = Table._publish
        remaining_failures = iter(range(times))

        def failing_publish(table, pieces):
            if (
                table.path.endswith(f"/{name}")
                and next(remaining_failures, None) is not None
            ):
                raise InterruptedError(f"stopped before publishing {name}")
            original_publish(table, pieces)

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
