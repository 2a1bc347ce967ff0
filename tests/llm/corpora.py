"""Small synthetic test corpora. Some texts are deliberately malformed."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "rest",
    "spans",
    "start",
    "node",
    "size",
    "rank",
    "odd.name",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (None, "a text that has lost its id"),
    (None, None),
    (9004, "one id"),
    (9004, "with two different texts, née ÉCOLE 😀 nul\x00byte no break"),
    (9005, "a row that was loaded twice over\nword for word"),
    (9005, "a row that was loaded twice over\nword for word"),
    (-7, "x" * 300 + " " + "x" * 299 + "y"),
]


def generate_prose(rng: random.Random, n_words: int) -> list[str]:
    """Generate synthetic words, mixing in stop words and punctuation to resemble real prose."""
    syllables = "ba de ki lo mu né ra so ti vu wen xor".split()

    def generate_word() -> str:
        stem = (
            rng.choice(["the", "of", "a", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        return stem + rng.choice([""] * 8 + [",", "."])

    return [generate_word() for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def generate_rows_with_duplicates(seed: int) -> list[tuple]:
    """Generate exact and near duplicates, a passage shared by a third of the texts, repetitive texts and edge cases."""
    rng = random.Random(seed)
    passage = generate_prose(rng, 30)
    original = generate_prose(rng, 120)
    texts = [generate_prose(rng, rng.randrange(60)) for _ in range(40)]
    texts += [
        generate_prose(rng, rng.randrange(4))
        + passage
        + generate_prose(rng, rng.randrange(4))
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(20)]
    texts += [
        ["echo"] * 4000,
        generate_prose(rng, 9) * 3,
        passage[:3],
        passage[3:6],
        passage[:6],
    ]
    return [
        *enumerate(rng.choice([" ", " ", "\n", "  "]).join(words) for words in texts),
        *EDGE_CASE_ROWS,
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, plus ``CONFLICTING_COLUMNS`` set to their own names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that any unselected ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.collect()
    passthrough_columns = [
        name
        for name in CONFLICTING_COLUMNS
        if "odd.name" in df.columns and name not in columns
    ]
    assert all(row[name] == name for row in rows for name in passthrough_columns)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, list)]),
    )


def find_flagged_spans(flags: list[bool]) -> list[tuple[int, int]]:
    boundaries = [
        index
        for index, pair in enumerate(zip([False, *flags], [*flags, False]))
        if pair[0] != pair[1]
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
