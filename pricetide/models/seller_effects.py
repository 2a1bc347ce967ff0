"""Estimate each seller's markup, controlling for the price level of each search.

The model is ``log price = level(search) + effect(seller)``, with a ridge penalty on the effects.
Given the effects, each level is a simple mean, which leaves one linear system in the effects alone.
It is solved by preconditioned conjugate gradients, using the variant that needs one pass over the
observations per iteration (Chronopoulos and Gear, 1989). Vectors are stored as DataFrame columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from pricetide.operators.group_stats import aggregate, median
from pricetide.operators.skew import Skew
from pricetide.session import checkpoint_to_parquet


def seller_price_effects(
    products: DataFrame, penalty: float = 2.0, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each seller's ``markup``, a multiplier whose logarithm is within ``tolerance`` of the optimum."""
    keys = ["search_terms", "seller_id"]
    prices = aggregate(
        products.filter("price > 0").select(*keys, "price"),
        keys,
        {"price": median("price")},
    )
    observations = checkpoint_to_parquet(prices.select(*keys, log("price").alias("y")))
    search_skew = Skew.measure(observations, ["search_terms"])
    seller_skew = Skew.measure(observations, ["seller_id"])

    def sum_search_means(values: DataFrame) -> DataFrame:
        """For each seller, sum the per-search means of ``value`` and the seller's weights in those means."""
        means = values.groupBy("search_terms").agg(
            avg("value").alias("mean"), (1 / count("*")).alias("share")
        )
        return (
            search_skew.join(observations, means, ["search_terms"])
            .groupBy("seller_id")
            .agg(
                count("*").alias("n_searches"),
                F.sum("y").alias("sum_y"),
                F.sum("mean").alias("sum_means"),
                F.sum("share").alias("sum_shares"),
            )
        )

    def with_matrix_vector_product(state: DataFrame) -> DataFrame:
        """Add the preconditioned residual ``z`` and its product with the system matrix, ``a_z``."""
        state = state.withColumn("z", col("residual") / col("diagonal"))
        values = seller_skew.join(
            observations, state.selectExpr("seller_id", "z AS value"), ["seller_id"]
        )
        joined = state.join(
            sum_search_means(values).select("seller_id", "sum_means"), "seller_id"
        )
        a_z = (col("n_searches") + penalty) * col("z") - col("sum_means")
        return checkpoint_to_parquet(joined.withColumn("a_z", a_z).drop("sum_means"))

    state = sum_search_means(observations.withColumn("value", col("y"))).select(
        "seller_id",
        "n_searches",
        (col("n_searches") + penalty - col("sum_shares")).alias("diagonal"),
        (col("sum_y") - col("sum_means")).alias("residual"),
        *(lit(0.0).alias(name) for name in ("effect", "direction", "a_direction")),
    )
    prev_r_dot_z = alpha = None
    while True:
        state = with_matrix_vector_product(state)
        r_dot_z, z_dot_az, max_residual = state.selectExpr(
            "sum(residual * z)", "sum(a_z * z)", "max(abs(residual))"
        ).first()
        # The matrix is a graph Laplacian plus the penalty, so each effect's error is at most max_residual / penalty.
        if max_residual is None or max_residual <= tolerance * penalty:
            return state.select(
                "seller_id", "n_searches", exp("effect").alias("markup")
            )
        beta = r_dot_z / prev_r_dot_z if alpha else 0.0
        alpha = r_dot_z / (z_dot_az - (beta * r_dot_z / alpha if alpha else 0.0))
        prev_r_dot_z = r_dot_z
        state = state.withColumns(
            {
                "direction": col("z") + beta * col("direction"),
                "a_direction": col("a_z") + beta * col("a_direction"),
            }
        ).withColumns(
            {
                "effect": col("effect") + alpha * col("direction"),
                "residual": col("residual") - alpha * col("a_direction"),
            }
        )
