"""Bundle and product category classifiers that use only the listing title."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    regexp_replace,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricetide.functions.text import tokenise_title
from pricetide.models.store import ModelFolder
from pricetide.operators.skew import Skew
from pricetide.session import checkpoint


def _bundle_tokens() -> Column:
    """Return the distinct title tokens with numbers normalised, so that 'x2' and 'x6' map to the same feature."""
    return array_distinct(tokenise_title(regexp_replace("title", r"\d+", "0")))


def train_bundle_model(
    labels: DataFrame,
    folder: ModelFolder,
    n_features: int = 2**16,
    max_iterations: int = 200,
) -> None:
    """Fit and save a logistic regression on all non-null labels, including duplicate and conflicting ones."""
    training_df = labels.dropna(subset=["title", "is_bundle"]).select(
        _bundle_tokens().alias("terms"), col("is_bundle").cast("double").alias("label")
    )
    # Unstandardised features are regularised equally, so a rare brand name cannot overfit a mislabelled row.
    classifier = LogisticRegression(
        family="binomial",
        regParam=1 / max(training_df.count(), 1),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    folder.fit_pipeline([hashing_tf, classifier], training_df)


def score_bundles(titles: DataFrame, folder: ModelFolder) -> DataFrame:
    """Predict ``score`` and ``is_bundle`` for each distinct title using the saved model."""
    terms = (
        titles.select("title").dropna().distinct().withColumn("terms", _bundle_tokens())
    )
    scored = (
        folder.load_pipeline()
        .transform(terms)
        .select("title", vector_to_array("probability")[1].alias("score"))
    )
    return scored.withColumn("is_bundle", col("score") >= 0.5)


def evaluate_bundle_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, precision and recall of the scores against the non-null ``labels``."""
    ground_truth = labels.dropna(subset=["title", "is_bundle"]).select(
        "title", col("is_bundle").alias("truth")
    )
    labelled_scores = ground_truth.join(scores, "title").withColumn(
        "label", col("truth").cast("double")
    )
    true_positives = count_if(col("truth") & col("is_bundle"))
    has_both_classes = bool_or("truth") & ~bool_and("truth")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        labelled_scores
    )
    return labelled_scores.agg(
        count("*").alias("n_labels"),
        when(has_both_classes, auc).alias("area_under_roc"),
        try_divide(true_positives, count_if("is_bundle")).alias("precision"),
        try_divide(true_positives, count_if("truth")).alias("recall"),
    )


def classify_bundles(
    labels: DataFrame, listings: DataFrame, cutoff: datetime.date, folder: ModelFolder
) -> DataFrame:
    """Train on the labels before ``cutoff``, score all titles, and save ``quality`` metrics on the held-out labels."""
    train_bundle_model(labels.filter(col("labelled_on") < cutoff), folder)
    scores = checkpoint(
        score_bundles(listings.select("title").union(labels.select("title")), folder)
    )
    folder.report_quality(
        evaluate_bundle_scores(scores, labels.filter(col("labelled_on") >= cutoff))
    )
    return scores


def _explode_title_tokens(titles: DataFrame) -> DataFrame:
    return titles.withColumn("word", explode(array_distinct(tokenise_title("title"))))


def train_category_model(
    products: DataFrame, folder: ModelFolder, smoothing: float = 0.02
) -> None:
    """Fit a naive Bayes model and save it as two tables, so that it scales to any number of words and categories.

    Titles are deduplicated per category, so listing duration has no effect. P(word | category) is interpolated
    with the overall P(word), which gets weight ``smoothing``. All categories that never contained a word thus
    share one baseline probability and need no row. The others store ``evidence``, the log ratio to that baseline.
    """
    titles = checkpoint(
        products.select("title", "product_category").dropna().distinct()
    )
    if not (n_titles := titles.count()):
        raise ValueError(f"There are no examples to train {folder.path} on")
    counts = checkpoint(
        _explode_title_tokens(titles).groupBy("word", "product_category").count()
    )
    category_totals = counts.groupBy("product_category").agg(
        F.sum("count").alias("category_words")
    )
    priors = titles.groupBy("product_category").agg(
        (count("*") / n_titles).alias("prior")
    )
    folder.save_table(
        "categories", priors.join(category_totals, "product_category", "left")
    )

    marginals = counts.groupBy("word").agg(
        (F.sum("count") / counts.agg(F.sum("count")).scalar()).alias("overall")
    )
    joined = Skew.measure(counts, ["product_category"]).join(
        counts, folder.load_table("categories"), ["product_category"]
    )
    log_ratio = log1p(
        (1 - smoothing)
        * col("count")
        / col("category_words")
        / (smoothing * col("overall"))
    )
    words = joined.join(marginals, "word").select(
        "word", "product_category", "prior", log_ratio.alias("evidence")
    )
    folder.save_table("words", words)


def score_categories(titles: DataFrame, folder: ModelFolder) -> DataFrame:
    """Predict ``product_category`` and its ``confidence`` for each distinct title using the saved model.

    Titles with no words in the model's vocabulary fall back to the most common category.
    """
    titles = checkpoint(titles.select("title"))
    fallback = (
        folder.load_table("categories")
        .orderBy(desc("prior"), "product_category")
        .first()
    )
    tokens = _explode_title_tokens(titles)
    candidates = (
        Skew.measure(tokens, ["word"])
        .join(tokens, folder.load_table("words"), ["word"], salt=xxhash64("title"))
        .repartition("title")
        .groupBy("title", "product_category", "prior")
        # Round to make the sum order-independent, so titles that differ only in case get the same score.
        .agg(F.round(log("prior") + F.sum("evidence"), 9).alias("merit"))
        .withColumn("best", F.max("merit").over(Window.partitionBy("title")))
    )
    unmatched_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("best"))
    scored = candidates.groupBy("title").agg(
        F.min(struct(-col("merit"), "product_category"))["product_category"].alias(
            "product_category"
        ),
        F.round(1 / (F.sum(exp(col("merit") - col("best"))) + unmatched_mass), 9).alias(
            "confidence"
        ),
    )
    return titles.join(scored, "title", "left").fillna(
        {"product_category": fallback[0], "confidence": fallback.prior}
    )


def classify_new_titles(
    products: DataFrame, listings: DataFrame, folder: ModelFolder
) -> DataFrame:
    """Train on the product table, and predict a category for each listing title that is not in it."""
    train_category_model(products, folder)
    known_titles = products.select("title").distinct()
    return score_categories(
        listings.select("title")
        .dropna()
        .distinct()
        .join(known_titles, "title", "anti"),
        folder,
    )
