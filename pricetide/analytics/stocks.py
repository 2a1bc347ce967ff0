"""Reports on stock bars.

Stored bars are deduplicated first. That leaves one row per symbol and date, so the size of a symbol's window
partition is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    covar_samp,
    desc,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    product,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    var_samp,
    when,
)

from pricetide.operators.bars import daily_bars
from pricetide.operators.sequences import with_previous
from pricetide.schemas import BAR_KEY, BAR_VALUES, STORED_BAR
from pricetide.session import checkpoint

# Common ratios for stock splits and reverse splits.
SPLIT_RATIOS = (
    1.5,
    2.0,
    2.5,
    3.0,
    4.0,
    5.0,
    6.0,
    7.0,
    8.0,
    10.0,
    15.0,
    20.0,
    25.0,
    30.0,
    40.0,
    50.0,
    100.0,
)

# Growth differences below this threshold are floating-point rounding error.
_GROWTH_EPSILON = 1e-12
_TROUGH_TOLERANCE = 1e-9


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("bar_date")


def _to_ticks(amount: Column) -> Column:
    """Scale a four-place decimal to an exact integer-valued double, so equal ratios give identical quotients."""
    return (amount * 10_000).cast("double")


def with_growth(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and split, and add ``growth``: the total return since the previous bar."""
    valid_bars = bars.filter("close_price > 0 AND split_coef > 0")
    deduplicated = valid_bars.select(
        *BAR_KEY, "close_price", "dividend_amount", "split_coef"
    ).distinct()
    total_value = _to_ticks(col("close_price") + col("dividend_amount")) * _to_ticks(
        col("split_coef")
    )
    return deduplicated.withColumn(
        "growth",
        total_value / (_to_ticks(lag("close_price").over(_symbol_window())) * 10_000),
    )


def bar_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated ``rule``."""
    rules = {
        "high_below_low": "high_price < low_price",
        "open_outside": "open_price NOT BETWEEN low_price AND high_price",
        "close_outside": "close_price NOT BETWEEN low_price AND high_price",
        "price_not_positive": "least(open_price, high_price, low_price, close_price, adj_close_price) <= 0",
        "negative_volume": "volume < 0",
        "negative_dividend": "dividend_amount < 0",
        "bad_split": "split_coef <= 0",
    }
    violations = array(
        *(when(expr(condition), name) for name, condition in rules.items())
    )
    return (
        bars.select(*BAR_KEY, explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
        .distinct()
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days after each symbol's first bar. A trading day is a date with any bar."""
    trading_days = bars.agg(sort_array(collect_set("bar_date")).alias("days"))
    calendar = trading_days.select(
        "days", posexplode("days").alias("day", "bar_date")
    ).selectExpr(
        "bar_date",
        "day",
        "get(days, day - 1) AS day_before",
        "get(days, day + 1) AS day_after",
        "element_at(days, -1) AS last_day",
        "size(days) AS n_trading_days",
    )
    next_day = lead("day").over(_symbol_window())
    gaps = (
        bars.select(*BAR_KEY)
        .distinct()
        # Safe to broadcast: the calendar has one row per date, regardless of table size.
        .join(broadcast(calendar), "bar_date")
        .select(
            "symbol",
            col("day_after").alias("gap_start"),
            coalesce(lead("day_before").over(_symbol_window()), "last_day").alias(
                "gap_end"
            ),
            (coalesce(next_day, "n_trading_days") - col("day") - 1)
            .cast("bigint")
            .alias("n_days"),
            next_day.isNull().alias("still_open"),
        )
    )
    return gaps.filter("n_days > 0")


def bar_price_breaks(
    bars: DataFrame,
    min_ratio: float = 1.4,
    spike_tolerance: float = 0.1,
    split_tolerance: float = 0.04,
) -> DataFrame:
    """Detect price moves not explained by recorded splits or dividends, and classify their likely ``cause``.

    A 'spike' reverts on the next bar, and the reversal is not reported. A move from a symbol's first bar or
    to its last is 'unconfirmed', as no other bar confirms that price level. An 'unrecorded_split' is
    close to one of the ``SPLIT_RATIOS``, with stable prices before and after. Anything else is a 'jump'.
    """
    growth = col("growth")
    magnitude = greatest("growth", 1 / col("growth"))
    is_reverted = coalesce(
        F.abs(growth * lead("growth").over(_symbol_window()) - 1) <= spike_tolerance,
        lit(False),
    )
    prev_is_lasting = lag("is_lasting").over(_symbol_window())
    next_is_lasting = lead("is_lasting").over(_symbol_window())
    is_split = exists(
        lit(list(SPLIT_RATIOS)),
        lambda ratio: F.abs(magnitude / ratio - 1) <= split_tolerance,
    )
    cause = (
        when(col("is_spike"), "spike")
        .when(prev_is_lasting.isNull() | next_is_lasting.isNull(), "unconfirmed")
        .when(is_split & ~prev_is_lasting & ~next_is_lasting, "unrecorded_split")
        .otherwise("jump")
    )
    return (
        with_growth(bars)
        .filter("growth > 0")
        .withColumn("is_spike", (magnitude > min_ratio) & is_reverted)
        .withColumn(
            "is_break",
            (magnitude > min_ratio) & ~lag("is_spike", 1, False).over(_symbol_window()),
        )
        .withColumn("is_lasting", col("is_break") & ~col("is_spike"))
        .withColumn("cause", cause)
        .filter("is_break")
        .select(*BAR_KEY, "growth", "cause")
    )


def bar_indicators(bars: DataFrame, n: int = 20) -> DataFrame:
    """Compute growth, plus the moving average close and rolling volatility over the last ``n`` bars."""
    rolling_window = _symbol_window().rowsBetween(1 - n, 0)
    is_constant = F.min("growth").over(rolling_window) == F.max("growth").over(
        rolling_window
    )
    volatility = when(is_constant, 0.0).otherwise(
        stddev_samp("growth").over(rolling_window)
    )
    mean_close = avg(col("close_price").cast("double")).over(rolling_window)
    return with_growth(bars).select(
        *BAR_KEY,
        "growth",
        when(count("*").over(rolling_window) == n, mean_close).alias(f"mean_close_{n}"),
        when(count("growth").over(rolling_window) == n, volatility).alias(
            f"volatility_{n}"
        ),
    )


def bars_resampled(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to longer periods, without validation or price adjustment."""
    period_starts = (
        struct(lit(p).alias("period"), trunc("bar_date", p).alias("period_start"))
        for p in periods
    )
    return (
        bars.select(*STORED_BAR)
        .distinct()
        .select("*", inline(array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            min_by("open_price", "bar_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "bar_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("dividend_amount")
            .cast(STORED_BAR["dividend_amount"])
            .alias("dividend_amount"),
            count("*").alias("n_bars"),
        )
    )


def bars_back_adjusted(bars: DataFrame) -> DataFrame:
    """Back-adjust each symbol's prices for all subsequent splits and dividends."""
    price_fields = ("open", "high", "low", "close")
    valid_bars = bars.filter(
        "close_price > 0 AND split_coef > 0 AND dividend_amount >= 0"
    )
    close = col("close_price")
    split = col("split_coef").cast("double")
    daily_factor = _to_ticks(close) / (
        _to_ticks(close + col("dividend_amount")) * split
    )
    future_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("bar_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        valid_bars.select(
            *BAR_KEY,
            *(f"{name}_price" for name in price_fields),
            daily_factor.alias("step"),
        )
        .distinct()
        .withColumn("factor", coalesce(product("step").over(future_window), lit(1.0)))
        .selectExpr(
            *BAR_KEY,
            "factor",
            *(f"double({name}_price) * factor AS adj_{name}" for name in price_fields),
        )
    )


def bar_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's total return and maximum drawdown."""
    cumulative_window = _symbol_window().rowsBetween(Window.unboundedPreceding, 0)
    is_trough = col("ratio") <= col("worst_ratio") + _TROUGH_TOLERANCE
    return (
        with_growth(bars)
        .withColumn(
            "wealth", product(coalesce("growth", lit(1.0))).over(cumulative_window)
        )
        .withColumn("ratio", col("wealth") / F.max("wealth").over(cumulative_window))
        .withColumn("worst_ratio", F.min("ratio").over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            max_by("wealth", "bar_date").alias("final_wealth"),
            F.min("ratio").alias("worst_ratio"),
            F.min(when(is_trough, col("bar_date"))).alias("trough_date"),
        )
    )


def symbol_betas(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each symbol's beta and correlation against the market (the mean growth of all symbols)."""
    growth = with_growth(bars).filter("growth IS NOT NULL")
    market = growth.groupBy("bar_date").agg(avg("growth").alias("market"))

    def has_variance(column: str) -> Column:
        return F.max(column) - F.min(column) > _GROWTH_EPSILON

    covariance = covar_samp("growth", "market")
    beta = when(
        has_variance("growth"), try_divide(covariance, var_samp("market"))
    ).otherwise(0.0)
    correlation = try_divide(covariance, stddev_samp("growth") * stddev_samp("market"))
    return (
        # Safe to broadcast: the market average has one row per date, regardless of the number of symbols.
        growth.join(broadcast(market), "bar_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            when(has_variance("market"), beta).alias("beta"),
            when(has_variance("market") & has_variance("growth"), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("n_days") >= min_days)
    )


def bar_revisions(payloads: DataFrame) -> DataFrame:
    """Return one row per field that changed since the previous payload containing the same bar."""
    bars = checkpoint(
        daily_bars(payloads).withColumnRenamed("date", "bar_date").drop("bar_id")
    )
    bars_with_previous = with_previous(bars, BAR_KEY, "payload_id", BAR_VALUES)
    stack_args = ", ".join(
        f"'{name}', double(previous.{name}), double({name}), previous.{name} != {name}"
        for name in BAR_VALUES
    )
    changes = bars_with_previous.filter("previous IS NOT NULL").selectExpr(
        *BAR_KEY,
        "payload_id",
        "previous.payload_id AS previous_payload_id",
        f"stack({len(BAR_VALUES)}, {stack_args}) AS (field, old_value, new_value, differs)",
    )
    return changes.filter("differs").select(
        *BAR_KEY, "payload_id", "field", "previous_payload_id", "old_value", "new_value"
    )
