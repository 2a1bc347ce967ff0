"""Test data builders. Each provides defaults, so tests specify only the relevant values."""

import datetime
import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide import schemas
from pricetide.operators.listings import flatten_listings

NOON = datetime.datetime(2025, 3, 3, 12)


def day(n: int) -> datetime.date:
    """Return the date ``n`` days after the base date, which is a Monday."""
    return NOON.date() + datetime.timedelta(days=n)


def arrow_table(columns: schemas.Columns, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.ddl(columns)))
    )


def make_df(columns: schemas.Columns, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(
        arrow_table(columns, rows), schemas.ddl(columns)
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls last: scalars for a single column, tuples for multiple columns."""
    rows = sorted(
        df.select(*columns).collect(),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def result(price=10_000.0, *, rate=20.0, free=False, seller_id=7, **members) -> dict:
    """Build a search result that passes the comparability filters by default."""
    return {
        "id": "L1",
        "title": "Lamp",
        "condition": "new",
        "currency_id": "PES",
        "price": price,
        "original_price": None,
        "installments": {"quantity": 6, "rate": rate},
        "tags": ["bright"],
        "attributes": [{"id": "MAKER", "value_name": "Lux"}],
        "seller": {
            "id": seller_id,
            "nickname": "SHOP",
            "seller_reputation": {"level_id": "good"},
        },
        "address": {"state_id": "N", "state_name": "North"},
        "shipping": {
            "store_pick_up": False,
            "free_shipping": free,
            "logistic_type": "post",
        },
    } | members


def raw_rows(*results: dict) -> list[dict]:
    key = {"search_date": day(0), "search_terms": "lamp", "landed_at": NOON}
    return [key | {"pos": pos} | fields for pos, fields in enumerate(results)]


def raw(*results: dict) -> DataFrame:
    return make_df(schemas.RAW_LISTING, raw_rows(*results))


def listings(*results: dict) -> DataFrame:
    return flatten_listings(raw(*results))


def entry(search_terms="lamp", keywords=(), **labels) -> dict:
    defaults = {"product_category": "light", "product_name": "Lamp"}
    return {"search_terms": search_terms, "keywords": keywords} | defaults | labels


def watchlist(*entries: dict) -> DataFrame:
    return make_df(
        schemas.WATCHLIST,
        ({"entry_id": n} | row for n, row in enumerate(entries or [entry()], 1)),
    )


def write_watchlist_file(folder, *searches: str) -> str:
    entries = [
        {
            "searchTerms": terms,
            "keywords": ["pack"],
            "category": "light",
            "name": "Lamp",
        }
        for terms in searches
    ]
    (folder / "watchlist.json").write_text(json.dumps(entries), encoding="utf-8")
    return str(folder / "watchlist.json")


def page(primary_results, results) -> str:
    """Build a JSON response body. If ``results`` is an integer, generate that many results."""
    results = (
        [result(id=f"L{n}") for n in range(results)]
        if isinstance(results, int)
        else results
    )
    paging = {"total": 999, "primary_results": primary_results}
    return json.dumps({"site_id": "S", "paging": paging, "results": results})


def response(body, page_offset=0, **columns) -> dict:
    key = {
        "search_date": day(0),
        "search_terms": "lamp",
        "page_offset": page_offset,
        "fetched_at": NOON,
    }
    return key | {"status": 200, "body": body} | columns


def responses(*rows: dict) -> DataFrame:
    return make_df(
        schemas.SEARCH_RESPONSE, ({"fetch_id": n} | row for n, row in enumerate(rows))
    )


def product(price=100.0, **columns) -> dict:
    string_defaults = {
        name: "x" for name, dtype in schemas.PRODUCT.items() if dtype == "string"
    }
    terms = {
        "installments_quantity": 6,
        "installments_rate": 20.0,
        "shipping_pick_up": False,
        "shipping_free": False,
    }
    key = {"id": "L1", "search_date": day(0), "search_terms": "lamp"}
    return (
        string_defaults
        | terms
        | key
        | {"price": price, "tags": None, "attributes": None}
        | columns
    )


def products(*rows: dict) -> DataFrame:
    return make_df(schemas.PRODUCT, rows)


def bar(close="10.5", volume="100", n_values=8) -> dict:
    """Build a payload bar whose field order differs from the alphabetical order of its field names."""
    return dict(
        zip(
            "zyxwvutsr"[:n_values],
            ["10", "11", "9", close, "10.25", volume, "0.0", "1.0", "0"],
        )
    )


def payload(payload_id: int, series: dict, **columns) -> dict:
    body = json.dumps({"Time Series (Daily)": series})
    return {
        "payload_id": payload_id,
        "symbol": "ACME",
        "fetched_at": NOON,
        "status": 200,
        "body": body,
    } | columns


def payloads(*rows: dict) -> DataFrame:
    return make_df(schemas.SERIES_PAYLOAD, rows)


def stored_bar(n: int, close, symbol="ACME", dividend=0, split=1, **columns) -> dict:
    prices = {
        name: Decimal(str(close))
        for name in schemas.STORED_BAR_VALUES
        if name.endswith("_price")
    }
    corporate_actions = {
        "dividend_amount": Decimal(str(dividend)),
        "split_coef": Decimal(str(split)),
    }
    return (
        {"symbol": symbol, "bar_date": day(n), "volume": 100}
        | prices
        | corporate_actions
        | columns
    )


def stored_bars(*rows: dict) -> DataFrame:
    return make_df(schemas.STORED_BAR, rows)
