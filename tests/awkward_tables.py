"""Random synthetic tables with edge cases for reports: nested nulls, ties, duplicates and unusual strings."""

import datetime
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from pricetide.sources.inputs import INPUT_TABLES
from tests.builders import (
    NOON,
    arrow_table,
    bar,
    day,
    entry,
    payload,
    product,
    result,
    stored_bar,
)

# The last two sort differently by code point and by UTF-16 code unit.
SEARCHES = [
    "a b",
    "A  b",
    "a b ",
    "",
    " ",
    "ñ/%+:.",
    "null",
    "q'\"\\",
    "\U0001f525 x",
    "\uff5e x",
]
WORDS = [
    "Pack",
    "a",
    "b",
    "dúo",
    "du\u0301o",
    "X2",
    "\U0001f525",
    "l\nb",
    "t\tb",
    'q"',
    "\\",
    "Ñ",
    "",
    "é" * 90,
]
KEYWORDS = ["pack", "dúo", " x ?2", "^a", "b$", "Pack", "\\\\", None]
BOUNDARY_PRICES = [0.0, -5.0, 1.0, 4000.0, 7999.99, 8000.0, 1111111.0]


class EdgeCaseRowGenerator(random.Random):
    def holed(self, value):
        """Return the value with nulls randomly injected at any nesting level."""
        if self.random() < 0.06:
            return None
        if isinstance(value, dict):
            return {
                name: self.holed(field_value) for name, field_value in value.items()
            }
        return list(map(self.holed, value)) if isinstance(value, list) else value

    def words(self) -> list[str]:
        return self.choices(WORDS, k=self.randrange(4))

    def offer(self) -> dict:
        price = (
            self.choice(BOUNDARY_PRICES)
            if self.random() < 0.2
            else round(self.gauss(9000, 2500), 2)
        )
        return {
            "id": f"i{self.randrange(40)}",
            "title": " ".join(self.words()),
            "price": price,
        }

    def places(self):
        """Yield listing keys, varying the number of dates per search and of results per date."""
        for terms in SEARCHES:
            for n in self.sample(range(45), self.choice([1, 15, 40])):
                for pos in self.sample(range(999), self.choice([1, 2, 5, 12])):
                    yield {"search_terms": terms, "search_date": day(n), "pos": pos}

    def raw_listing(self) -> dict:
        fields = result(
            rate=self.choice([0.0] + [5.0] * 6),
            free=self.random() < 0.4,
            seller_id=self.choice([0, -1, 9, 10, 2**62]),
            condition=self.choice(["new"] * 8 + ["used", "New", ""]),
            currency_id=self.choice(["PES"] * 9 + ["DOL"]),
            original_price=self.offer()["price"],
            tags=self.words(),
            attributes=[
                {"id": self.choice("aA"), "value_name": word} for word in self.words()
            ],
            **self.offer(),
        )
        return (self.holed(fields) or {}) | {
            "landed_at": NOON + datetime.timedelta(days=self.randrange(44, 48))
        }

    def stored_product(self) -> dict:
        return product(
            seller_id=self.choice(["9", "10", ""]),
            seller_reputation=self.choice([None, "", "unrated", "5"]),
            address_state_id=self.choice(["", "A"]),
            product_category=self.choice(SEARCHES[-3:]),
            shipping_free=self.random() < 0.4,
            tags=self.holed(json.dumps(self.holed(self.words()))),
            attributes=self.holed(
                json.dumps(
                    self.holed({self.choice("aA"): word for word in self.words()})
                )
            ),
            **self.offer(),
        )


def write_edge_case_tables(data_dir: Path) -> str:
    rng = EdgeCaseRowGenerator(10)
    watchlist_terms = [*SEARCHES[1:], "a b ", "a b ", None, "never run"]
    closes = ["999.9995", "0.99949", "-3.00005", "007.10", "", None]
    tables = {
        "watchlist": [
            entry(terms, rng.holed(rng.choices(KEYWORDS, k=n % 3)), entry_id=7 * n - 20)
            for n, terms in enumerate(watchlist_terms)
        ],
        "raw_listings": [key | rng.raw_listing() for key in rng.places()],
        "stored_products": [
            row
            for key in rng.places()
            for row in [rng.stored_product() | key] * rng.choice([1, 1, 3])
        ],
        "series_payloads": [
            payload(1, {str(day(n)): bar(close) for n, close in enumerate(closes)})
        ],
        "stored_bars": [stored_bar(0, 1, "")] * 2,
    }
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
