"""Daily price forecasts per search.

Daily prices are modelled as a random walk, so the forecast is the last price adjusted by a drift
shared by all searches. The prediction interval uses the search's own volatility, calibrated to
reach the target coverage on all historical changes over the same horizon.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    element_at,
    exp,
    explode,
    explode_outer,
    least,
    lit,
    log,
    max_by,
    sequence,
    sqrt,
    struct,
    when,
)

from pricetide.models.store import ModelFolder
from pricetide.operators.group_stats import Quantile, aggregate, median
from pricetide.operators.summary import daily_prices
from pricetide.session import checkpoint

# Fallback for horizons with no history: the 80% quantile of a half-normal distribution divided by its mean.
_DEFAULT_SPREAD = 1.6


def forecast_prices(
    prices: DataFrame,
    cutoff: datetime.date,
    days: int = 7,
    coverage: float = 0.8,
    min_dates: int = 14,
    min_volatility: float = 0.005,
    max_step: float = 0.25,
) -> DataFrame:
    """Forecast the ``days`` after ``cutoff`` from the positive daily ``prices`` on or before it.

    A search's volatility is its mean absolute daily log change, plus ``min_volatility`` because a constant price
    may still change. Each change is capped at ``max_step`` so that a placeholder price does not inflate volatility.
    """
    history = prices.filter((col("price") > 0) & (col("search_date") <= cutoff))
    date_window = Window.partitionBy("search_terms").orderBy("search_date")
    previous_prices = collect_list(struct("search_date", "price")).over(
        date_window.rowsBetween(-days, -1)
    )
    changes = (
        history.withColumn("earlier", previous_prices)
        .withColumn("earlier", explode_outer("earlier"))
        .withColumn("gap", datediff("search_date", "earlier.search_date"))
        .withColumn("change", log(col("price") / col("earlier.price")))
        .withColumn("step", F.abs("change") / sqrt("gap"))
    )
    capped_step = when(col("step") > max_step, max_step).otherwise(col("step"))
    volatility = coalesce(
        avg(capped_step).over(Window.partitionBy("search_terms")), lit(0.0)
    )
    changes = checkpoint(changes.withColumn("volatility", volatility + min_volatility))

    horizon_changes = changes.filter("gap IS NOT NULL").selectExpr(
        f"least(gap, {days}) AS horizon",
        "step / volatility AS spread",
        "change / gap AS drift",
    )
    stats = {"spread": Quantile("spread", coverage), "drift": median("drift")}
    horizon_stats = aggregate(horizon_changes, ["horizon"], stats).collect()
    drift = (
        max(horizon_stats, key=lambda row: row.horizon).drift if horizon_stats else 0.0
    )
    spread_by_horizon = {row.horizon: row.spread for row in horizon_stats}
    spreads = lit(
        [
            spread_by_horizon.get(horizon, _DEFAULT_SPREAD)
            for horizon in range(1, days + 1)
        ]
    )

    forecast_dates = sequence(date_add(lit(cutoff), 1), date_add(lit(cutoff), days))
    gap = datediff("forecast_date", "last_date")
    forecast = col("last_price") * exp(drift * gap)
    interval_factor = exp(
        element_at(spreads, least(gap, lit(days))) * col("volatility") * sqrt(gap)
    )
    return (
        changes.groupBy("search_terms")
        .agg(
            count_distinct("search_date").alias("n_dates"),
            F.max("search_date").alias("last_date"),
            max_by("price", "search_date").alias("last_price"),
            F.max("volatility").alias("volatility"),
        )
        .filter(col("n_dates") >= min_dates)
        .withColumn("forecast_date", explode(forecast_dates))
        .withColumns(
            {
                "forecast": forecast,
                "lower": forecast / interval_factor,
                "upper": forecast * interval_factor,
            }
        )
        .select(
            "search_terms", "forecast_date", "last_price", "forecast", "lower", "upper"
        )
    )


def forecast_quality(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row with interval coverage and the mean absolute log error of the model and last-price baseline."""
    actuals = prices.filter("price > 0").withColumnRenamed(
        "search_date", "forecast_date"
    )
    return forecasts.join(actuals, ["search_terms", "forecast_date"]).selectExpr(
        "count(*) AS n_rows",
        "avg(abs(ln(forecast / price))) AS model_error",
        "avg(abs(ln(last_price / price))) AS baseline_error",
        "avg(int(price BETWEEN lower AND upper)) AS coverage",
    )


def backtest_forecast(
    products: DataFrame, cutoff: datetime.date, folder: ModelFolder
) -> DataFrame:
    """Forecast the week after ``cutoff``, evaluate it against the product table, and save the ``quality`` metrics."""
    prices = checkpoint(daily_prices(products))
    forecasts = checkpoint(forecast_prices(prices, cutoff))
    folder.report_quality(forecast_quality(forecasts, prices))
    return forecasts
