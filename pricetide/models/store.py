"""Model persistence. Each model is saved to a new folder, along with its tables and quality report."""

import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from pricetide.session import checkpoint

log = logging.getLogger(__name__)


class ModelFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    def fit_pipeline(
        self, stages: list[Estimator | Transformer], training_df: DataFrame
    ) -> None:
        """Fit and save a pipeline, logging a warning if it reaches the iteration limit.

        The training data is checkpointed because fitting reads it many times.
        """
        training_df = checkpoint(training_df)
        if training_df.isEmpty():
            raise ValueError(f"There are no examples to train {self.path} on")
        model = Pipeline(stages=stages).fit(training_df)
        if (iterations := model.stages[-1].summary.totalIterations) >= stages[
            -1
        ].getMaxIter():
            log.warning(
                "The fit of %s stopped after %d iterations without converging",
                self.path,
                iterations,
            )
        model.save(f"{self.path}/pipeline")

    def load_pipeline(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/pipeline")

    def save_table(self, name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{name}")

    def report_quality(self, metrics: DataFrame) -> None:
        """Save one row of metrics as the ``quality`` table, and log it."""
        self.save_table("quality", metrics)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Quality of %s: %s",
                self.path,
                self.load_table("quality").first().asDict(),
            )

    def load_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")
