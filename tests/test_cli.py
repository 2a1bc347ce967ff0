import pytest

from pricetide.cli import main
from pricetide.schemas import TICKER
from tests.builders import (
    bar,
    page,
    payload,
    payloads,
    product,
    products,
    raw,
    response,
    responses,
    result,
    values,
    write_watchlist_file,
)


def test_daily_job_accepts_dates_and_threshold(warehouse, tmp_path):
    responses(
        response(page(2, [result(500, free=True), result(50, free=True)]))
    ).write.parquet(f"{tmp_path}/pages")
    input_args = [
        "--watchlist",
        write_watchlist_file(tmp_path, "lamp"),
        "--responses",
        f"{tmp_path}/pages",
    ]
    main(
        [
            "run",
            "--warehouse",
            warehouse.root,
            *input_args,
            "--dates",
            "2025-03-03",
            "--free-shipping-threshold",
            "100",
        ]
    )
    assert values(warehouse["summary"].read(), "count", "min") == [(1, 500)]


def test_stock_job_accepts_payload_source(warehouse, tmp_path, capsys):
    payloads(payload(1, {"2025-03-03": bar("3")})).write.parquet(f"{tmp_path}/payloads")
    main(["bars", "--warehouse", warehouse.root, "--payloads", f"{tmp_path}/payloads"])
    assert values(warehouse["bars"].read(), "close_price") == [3]
    assert "split_coef" in capsys.readouterr().out


def test_report_does_not_overwrite_existing_output(spark, tmp_path):
    raw(result(), result()).write.parquet(f"{tmp_path}/raw_listings.parquet")
    command = [
        "report",
        "top_sellers",
        "--data-dir",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    main(command)
    assert values(spark.read.parquet(f"{tmp_path}/out"), "*") == [(7, 2)]
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_price_stream_reads_watchlist_file(warehouse, tmp_path):
    raw(result(100), result(title="Pack")).write.parquet(f"{tmp_path}/inbox")
    input_args = [
        "--watchlist",
        write_watchlist_file(tmp_path, "lamp"),
        "--source",
        f"{tmp_path}/inbox",
    ]
    main(["stream-prices", "--warehouse", warehouse.root, *input_args])
    assert values(warehouse["products"].read(), "price") == [100]


def test_files_superseded_by_relabel_are_listed_after_retention_period(
    warehouse, tmp_path, capsys
):
    warehouse["products"].append(products(product()))
    main(
        [
            "relabel",
            "--warehouse",
            warehouse.root,
            "--watchlist",
            write_watchlist_file(tmp_path, "lamp"),
        ]
    )
    assert (
        values(warehouse["products"].read(), "product_name") == ["Lamp"]
        and "Lamp" in capsys.readouterr().out
    )
    for retention_days, n_paths in ("7", 0), ("0", 1):
        main(
            [
                "retired",
                "products",
                "--warehouse",
                warehouse.root,
                "--unused-days",
                retention_days,
            ]
        )
        assert len(capsys.readouterr().out.splitlines()) == n_paths
