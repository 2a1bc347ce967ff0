"""Fair price model for listings.

The prediction is the product of three factors: the search's median price, a currency factor, and a
ridge regression of the residual log price on condition, perks, seller and title tokens. The first
two are joined lookup tables, so the in-memory model does not grow with the number of searches.
"""

import datetime
import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    lit,
    log,
    sqrt,
    xxhash64,
)

from pricetide.functions.text import tokenise_title
from pricetide.models.store import ModelFolder
from pricetide.operators.group_stats import aggregate, median
from pricetide.operators.skew import Skew
from pricetide.schemas import LISTING_KEY
from pricetide.session import checkpoint

_FEATURE_COLUMNS = ("condition", "shipping_free", "interest_free", "seller_id")
_SEARCH = ["search_terms"]
_CURRENCY = ["currency_id"]


def _prepare_listings(listings: DataFrame) -> DataFrame:
    return listings.withColumn("interest_free", col("installments_rate") == 0).fillna(
        "", ["currency_id"]
    )


def _feature_terms() -> Column:
    """Build an array of ``name=value`` features and the title tokens that are not in the search terms."""
    features = array(
        *(
            concat_ws("=", lit(name), col(name).cast("string"))
            for name in _FEATURE_COLUMNS
        )
    )
    tokens = array_except(
        tokenise_title(coalesce("title", lit(""))), tokenise_title("search_terms")
    )
    return concat(features, tokens)


def train_fair_prices(
    listings: DataFrame,
    folder: ModelFolder,
    n_features: int = 2**16,
    outlier_ratio: float = 6,
    max_iterations: int = 200,
) -> None:
    """Fit the model to all flat listings with a positive price, and save it.

    An offer priced a factor of ``outlier_ratio`` above or below the currency-adjusted median gets half weight.
    More extreme offers get less, so that placeholder prices such as 1 or 1111111 do not distort the fit.
    """
    priced = _prepare_listings(listings.filter("price > 0"))
    search_skew = Skew.measure(priced, _SEARCH)
    medians = aggregate(
        priced.select(*_SEARCH, "price"),
        _SEARCH,
        {"search_median": median("price")},
        search_skew,
    )
    folder.save_table("searches", medians)

    # The same offer appears on many dates; aggregating its rows reduces the size of the training set.
    offer_key = (*_SEARCH, "title", *_CURRENCY, *_FEATURE_COLUMNS)
    offers = priced.groupBy(*offer_key).agg(
        avg(log("price")).alias("log_price"), sqrt(count("*")).alias("weight")
    )
    offers = search_skew.join(
        offers, folder.load_table("searches"), _SEARCH, xxhash64(*offer_key)
    )
    offers = checkpoint(
        offers.withColumn("excess", col("log_price") - log("search_median"))
    )
    currency_skew = Skew.measure(offers, _CURRENCY)
    offsets = aggregate(
        offers.select(*_CURRENCY, "excess"),
        _CURRENCY,
        {"offset": median("excess")},
        currency_skew,
    )
    folder.save_table("currencies", offsets)

    training_df = (
        currency_skew.join(
            offers, folder.load_table("currencies"), _CURRENCY, xxhash64(*offer_key)
        )
        .select(
            _feature_terms().alias("terms"),
            "weight",
            (col("excess") - col("offset")).alias("label"),
        )
        .withColumn(
            "weight",
            col("weight") / (1 + F.pow(col("label") / math.log(outlier_ratio), 6)),
        )
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
        ),
        LinearRegression(
            weightCol="weight", regParam=0.02, maxIter=max_iterations, tol=1e-4
        ),
    ]
    folder.fit_pipeline(stages, training_df)


def predict_fair_prices(listings: DataFrame, folder: ModelFolder) -> DataFrame:
    """Add ``predicted_price`` and the baseline ``search_median``, dropping searches not seen in training."""
    prepared = _prepare_listings(listings)
    salt = xxhash64(*LISTING_KEY)
    # Rebalance for parallelism: scoring costs far more than reading, and recent dates tend to span few files.
    joined = prepared.hint("rebalance")
    joined = Skew.measure(prepared, _SEARCH).join(
        joined, folder.load_table("searches"), _SEARCH, salt
    )
    joined = Skew.measure(prepared, _CURRENCY).join(
        joined, folder.load_table("currencies"), _CURRENCY, salt, "left"
    )
    predicted_price = col("search_median") * exp(
        coalesce("offset", lit(0.0)) + col("prediction")
    )
    scored = folder.load_pipeline().transform(
        joined.withColumn("terms", _feature_terms())
    )
    return scored.select(
        *listings.columns, "search_median", predicted_price.alias("predicted_price")
    )


def fair_price_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of the search-median baseline."""

    def mean_abs_log_error(column: str) -> Column:
        return avg(F.abs(log(col(column) / col("price"))))

    return predictions.agg(
        count("*").alias("n_rows"),
        mean_abs_log_error("predicted_price").alias("model_error"),
        mean_abs_log_error("search_median").alias("baseline_error"),
    )


def backtest_fair_prices(
    listings: DataFrame, cutoff: datetime.date, folder: ModelFolder
) -> DataFrame:
    """Train on the dates before ``cutoff``, predict the remaining dates, and save the ``quality`` metrics.

    Return an empty DataFrame if there are no positive prices to train on.
    """
    training_df = listings.filter((col("search_date") < cutoff) & (col("price") > 0))
    if training_df.isEmpty():
        return training_df.select(
            *LISTING_KEY, "price", col("price").alias("predicted_price")
        )
    train_fair_prices(training_df, folder)
    scored = predict_fair_prices(
        listings.filter((col("search_date") >= cutoff) & (col("price") > 0)), folder
    )
    predictions = checkpoint(
        scored.select(*LISTING_KEY, "price", "predicted_price", "search_median")
    )
    folder.report_quality(fair_price_quality(predictions))
    return predictions.drop("search_median")
