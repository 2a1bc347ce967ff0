"""Price time series reports. ``products`` are rows of the product table.

Rows are aggregated to one per key and date before any window is applied, so window partition
size is bounded by the number of dates, even for hot keys.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    flatten,
    lag,
    lead,
    lit,
    log,
    min_by,
    product,
    regr_slope,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from pricetide.functions.dates import calendar_window, week_start
from pricetide.operators.group_stats import aggregate, median, quantile_of_sorted
from pricetide.operators.grouping_sets import distinct_counts, expand_groupings
from pricetide.operators.keys import union_all
from pricetide.operators.skew import Skew, join_null_safe
from pricetide.operators.summary import daily_prices
from pricetide.schemas import SEARCH_DAY
from pricetide.session import checkpoint


def _date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("search_date")


def price_daily_change(products: DataFrame) -> DataFrame:
    """Compare each search's daily price with the price on its previous recorded date."""
    window = _date_window("search_terms")
    return (
        daily_prices(products)
        .withColumn("previous_date", lag("search_date").over(window))
        .withColumn("previous_price", lag("price").over(window))
        .withColumn("gap_days", datediff("search_date", "previous_date"))
        .withColumn("price_ratio", try_divide("price", "previous_price"))
    )


def price_calendar(products: DataFrame) -> DataFrame:
    """Forward-fill each search's daily price through the table's latest date, with the price's age in days."""
    max_date = products.agg(F.max("search_date")).scalar()
    valid_to = coalesce(date_sub("next_date", 1), max_date)
    return (
        daily_prices(products)
        .withColumn("next_date", lead("search_date").over(_date_window("search_terms")))
        .withColumn("holds_until", valid_to)
        .withColumn("calendar_date", explode(sequence("search_date", "holds_until")))
        .select(
            "search_terms",
            "calendar_date",
            "price",
            col("search_date").alias("observed_date"),
        )
        .withColumn("age_days", datediff("calendar_date", "observed_date"))
    )


def price_rolling_stats(
    products: DataFrame, short_days: int = 7, long_days: int = 30
) -> DataFrame:
    """Compute the rolling count, mean and exact median of listing prices, and the minimum over a longer window.

    Medians cannot be merged from daily aggregates. Non-skewed searches therefore use a window over daily price
    arrays, which needs one shuffle. Only hot searches replicate each price to every date whose window includes it.
    """
    prices = products.select(*SEARCH_DAY, "price")
    skew = Skew.measure(products, ["search_terms"])
    short_window, long_window = (
        calendar_window("search_terms", 1 - days, 0) for days in (short_days, long_days)
    )
    rolling_min = F.min(F.min("price")).over(long_window).alias("low")
    rolling = (
        skew.ordinary_rows(prices)
        .repartition("search_terms")
        .groupBy(*SEARCH_DAY)
        .agg(
            F.sum(count("price")).over(short_window).alias("count"),
            F.sum(F.sum("price")).over(short_window).alias("total"),
            sort_array(
                flatten(collect_list(collect_list("price")).over(short_window))
            ).alias("prices"),
            rolling_min,
        )
        .withColumns(
            {
                "mean": try_divide("total", "count"),
                "median": quantile_of_sorted("prices", 0.5),
            }
        )
    )
    stats = {"count": count("price"), "mean": avg("price"), "median": median("price")}
    if not skew.is_even:
        hot = skew.hot_rows(prices)
        window_end = explode(
            array(*(date_add("search_date", days) for days in range(short_days)))
        )
        hot_stats = aggregate(
            hot.withColumn("search_date", window_end),
            SEARCH_DAY,
            stats,
            skew,
            are_copies=True,
        )
        rolling = union_all(
            rolling,
            hot_stats.join(hot.groupBy(*SEARCH_DAY).agg(rolling_min), list(SEARCH_DAY)),
        )
    stat_cols = (col(name).alias(f"{name}_{short_days}d") for name in stats)
    return rolling.select(
        *SEARCH_DAY, *stat_cols, col("low").alias(f"min_{long_days}d")
    )


def price_rollup(products: DataFrame) -> DataFrame:
    """Roll up weekly listing counts, seller counts and price statistics by search, by category and overall."""
    levels = {
        "search": ("product_category", "search_terms"),
        "category": ("product_category",),
        "all": (),
    }
    keys = ["week_start", "level", "product_category", "search_terms"]
    weekly = products.withColumn("week_start", week_start("search_date"))
    stats = {
        "n_rows": count("*"),
        "mean": avg("price"),
        "median": median("price"),
        "min": F.min("price"),
    }
    by_level = expand_groupings(weekly, levels).select(*keys, "price")
    skew = Skew.measure(weekly, ["week_start"]).refine(by_level, keys)
    price_stats = aggregate(by_level, keys, stats, skew, are_copies=True)
    supply_counts = distinct_counts(
        weekly, ["week_start"], levels, {"n_listings": "id", "n_sellers": "seller_id"}
    )
    report = join_null_safe(price_stats, supply_counts, keys, "inner")
    return report.select(
        *keys, "n_rows", "n_listings", "n_sellers", "mean", "median", "min"
    )


def category_price_index(products: DataFrame) -> DataFrame:
    """Compute a chained geometric price index per category from items priced on consecutive recorded dates.

    Each search is assigned to its latest category for all dates.
    """
    priced = products.filter("price > 0")
    category_dates = priced.groupBy("search_terms", "product_category").agg(
        F.max("search_date").alias("last_date")
    )
    latest_categories = category_dates.groupBy("search_terms").agg(
        min_by(
            "product_category", struct(-unix_date("last_date"), "product_category")
        ).alias("product_category")
    )
    item_window = _date_window("search_terms", "id")
    log_changes = (
        priced.groupBy("search_terms", "id", "search_date")
        .agg(F.min("price").alias("price"))
        .withColumn("since", lag("search_date").over(item_window))
        .withColumn("change", log(col("price") / lag("price").over(item_window)))
        .groupBy(*SEARCH_DAY, "since")
        .agg(count("*").alias("n"), F.sum("change").alias("change"))
        .join(latest_categories, "search_terms")
        .groupBy("product_category", "search_date", "since")
        .agg(F.sum("n").alias("n"), F.sum("change").alias("change"))
    )
    # `since` is never later than the category's previous date, so only the row with the latest `since` can match.
    latest = log_changes.groupBy("product_category", "search_date").agg(
        F.max(struct("since", "n", "change")).alias("step")
    )
    category_window = _date_window("product_category")
    is_consecutive = col("step.since") == lag("search_date").over(category_window)
    return latest.select(
        "product_category",
        "search_date",
        when(is_consecutive, col("step.n")).otherwise(0).alias("n_matched"),
        when(is_consecutive, exp(col("step.change") / col("step.n")))
        .otherwise(1.0)
        .alias("link"),
    ).withColumn("price_index", 100 * product("link").over(category_window))


def price_trends(products: DataFrame) -> DataFrame:
    """Fit a log-linear least-squares trend to each search's daily price."""
    day = unix_date("search_date")
    log_price = log("price")
    trends = (
        daily_prices(products)
        .filter("price > 0")
        .groupBy("search_terms")
        .agg(
            count("*").alias("n_dates"),
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
            exp(30 * regr_slope(log_price, day)).alias("factor_30d"),
            exp(
                avg(log_price) + regr_slope(log_price, day) * (F.max(day) - avg(day))
            ).alias("fitted_price"),
        )
    )
    return trends.filter("n_dates >= 2")


def record_low_alerts(
    products: DataFrame, days: int = 30, min_history_dates: int = 7
) -> DataFrame:
    """Return listings priced below their search's minimum over the preceding ``days``."""
    priced = products.filter("price > 0").select(*SEARCH_DAY, "id", "price")
    lookback = calendar_window("search_terms", -days, -1)
    record_low_days = (
        priced.groupBy(*SEARCH_DAY)
        .agg(F.min("price").alias("low"))
        .withColumns(
            {
                "previous_low": F.min("low").over(lookback),
                "history_dates": count("*").over(lookback),
            }
        )
        .filter(
            (col("history_dates") >= min_history_dates)
            & (col("low") < col("previous_low"))
        )
    )
    return (
        Skew.measure(priced, SEARCH_DAY)
        .join(priced, record_low_days, SEARCH_DAY)
        .filter("price < previous_low")
        .groupBy(*SEARCH_DAY, "id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("price", "previous_low", "history_dates")
            )
        )
    )


def price_jumps(
    products: DataFrame, days: int = 14, min_dates: int = 5, min_ratio: float = 1.15
) -> DataFrame:
    """Detect daily prices outside the range of the preceding ``days`` and far from that period's median.

    A jump indicates either a real market change or bad listings starting to pass the cleaning rules.
    """
    prior_prices = sort_array(
        collect_list("price").over(calendar_window("search_terms", -days, -1))
    )
    return (
        daily_prices(products)
        .filter("price > 0")
        .withColumn("earlier", prior_prices)
        .filter(size("earlier") >= min_dates)
        .filter("price NOT BETWEEN array_min(earlier) AND array_max(earlier)")
        .withColumn("usual_price", quantile_of_sorted("earlier", 0.5))
        .withColumn("price_ratio", col("price") / col("usual_price"))
        .filter(~col("price_ratio").between(1 / min_ratio, min_ratio))
        .drop("earlier")
    )


def implied_exchange_rates(listings: DataFrame) -> DataFrame:
    """Estimate weekly exchange rates to the most common currency from median prices within the same search.

    No job converts currencies, so a foreign-currency listing looks like an outlier. These rates quantify the gap.
    """
    priced = listings.filter("price > 0 AND currency_id IS NOT NULL")
    join_keys = ["week_start", "search_terms"]
    weekly = priced.select(
        week_start("search_date").alias("week_start"),
        "search_terms",
        "currency_id",
        "price",
    )
    prices = checkpoint(
        aggregate(
            weekly,
            [*join_keys, "currency_id"],
            {"n": count("*"), "price": median("price")},
        )
    )
    currency_counts = prices.groupBy("currency_id").agg(F.sum("n").alias("n"))
    main_currency = currency_counts.agg(
        min_by("currency_id", struct(-col("n"), "currency_id"))
    ).first()[0]
    prices = prices.withColumn("main_currency", lit(main_currency).cast("string"))
    main_prices = prices.filter("currency_id = main_currency").select(
        *join_keys, col("price").alias("main_price")
    )
    keys = ["week_start", "currency_id", "main_currency"]
    foreign_prices = prices.filter("currency_id != main_currency")
    rates = checkpoint(
        foreign_prices.join(main_prices, join_keys).selectExpr(
            *keys, "main_price / price AS rate"
        )
    )
    return aggregate(rates, keys, {"n_searches": count("*"), "rate": median("rate")})
