import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from pricetide.operators import group_stats, skew
from pricetide.operators.group_stats import (
    Quantile,
    aggregate,
    median,
    with_group_stats,
)
from pricetide.operators.sequences import with_previous
from pricetide.operators.skew import Skew
from tests.builders import make_df, values
from tests.settings import force_shuffle_joins

FRACTIONS = (0, 0.25, 0.5, 0.9, 1)
_random = random.Random(1)
GROUPS = {
    "spread": [_random.lognormvariate(5, 2) for _ in range(6000)],
    "narrow": [1e6 + _random.random() * 1e-3 for _ in range(2001)],
    "copies": [7.0] * 3000 + [1.0, 9.0],
    "halves": [-1.0, 1.0] * 500,
    "mostly null": [None] * 400 + [1.0, 2.0, 10.0],
    "all null": [None] * 300,
    "small": [1.0, 2.0, 3.0, 10.0],
    "lone": [5.0],
    None: [float(n) for n in range(700)],
}


def make_grouped_df(groups):
    rows = ({"key": key, "x": x} for key, xs in groups.items() for x in xs)
    return make_df({"key": "string", "x": "double"}, rows).repartition(8)


@pytest.mark.parametrize("limit, broadcast_rows", [(10**6, 100), (100, 100), (100, 2)])
def test_quantiles_are_exact_on_every_code_path(
    spark, hot_above, monkeypatch, limit, broadcast_rows
):
    hot_above(limit)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    stats = {f"q{n}": Quantile("x", fraction) for n, fraction in enumerate(FRACTIONS)}
    actual = aggregate(
        make_grouped_df(GROUPS), ["key"], {"n": count("*")} | stats
    ).collect()

    assert len(actual) == len(GROUPS)
    for key, n, *quantiles in actual:
        non_null = [x for x in GROUPS[key] if x is not None]
        assert n == len(GROUPS[key])
        assert quantiles == (
            pytest.approx(np.quantile(non_null, FRACTIONS), rel=1e-14)
            if non_null
            else [None] * 5
        )


def test_quantile_bracket_covers_small_fraction_of_hot_group(spark):
    df = spark.range(250_000).selectExpr("'hot' AS key", "sin(id) AS x")
    ((low, high),) = group_stats._brackets(
        df, ["key"], {"m": median("x")}, 250_000
    ).first()["_brackets"]
    assert df.filter(col("x").between(low, high)).count() <= 8 * 500


def test_raises_when_quantile_is_outside_bracket(spark, hot_above, monkeypatch):
    hot_above(10)
    bad_brackets = make_df(
        {"key": "string", "_brackets": "array<array<double>>"},
        [{"key": "a", "_brackets": [[80.0, 90.0]]}],
    )
    monkeypatch.setattr(group_stats, "_brackets", lambda *_: bad_brackets)
    with pytest.raises(Exception, match="bracket missed"):
        aggregate(
            make_grouped_df({"a": map(float, range(100))}), ["key"], {"m": median("x")}
        ).collect()


@pytest.mark.parametrize(
    "attach",
    [
        lambda df: with_group_stats(df, ["key"], {"m": median("x")}),
        lambda df: Skew.measure(df, ["key"]).join(
            df, df.groupBy("key").agg(F.max("x").alias("m")), ["key"]
        ),
    ],
    ids=["group statistics", "salted join"],
)
def test_duplicate_rows_of_hot_key_span_partitions(
    spark, hot_above, monkeypatch, attach
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    hot_above(2000)
    df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id % 500) AS key", "1.0D AS x"
    )
    with force_shuffle_joins(spark):
        partition_stats = (
            attach(df)
            .groupBy(spark_partition_id())
            .agg(count_if(col("key") == -1), F.sum("m"))
            .collect()
        )

    assert sum(total for _, _, total in partition_stats) == 60_000
    assert max(n_hot_rows for _, n_hot_rows, _ in partition_stats) < 30_000 / 2


@pytest.mark.parametrize("limit", [1000, 7])
def test_previous_row_is_found_across_segments(spark, hot_above, limit):
    hot_above(limit)
    steps = {"hot": [n**3 for n in range(60)], "cold": [5, 6]}
    df = make_df(
        {"key": "string", "step": "bigint"},
        ({"key": k, "step": s} for k in steps for s in steps[k]),
    )
    expected = sorted(
        (key, s, previous)
        for key in steps
        for previous, s in zip([None, *steps[key]], steps[key])
    )
    assert (
        values(with_previous(df, ["key"], "step", []), "key", "step", "previous.step")
        == expected
    )
