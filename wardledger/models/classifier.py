"""Train, save and evaluate binary classifiers."""

import logging
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit, var_pop

from wardledger.concurrency import run_concurrently
from wardledger.sources.datasets import open_dataset, writing_dataset
from wardledger.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, with an intercept and weights keyed by feature name."""

    intercept: float
    weights: dict[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability, rounded to six decimals to hide float summation-order noise."""
        terms = [features[name] * weight for name, weight in self.weights.items()]
        log_odds = sum(terms, lit(self.intercept))
        return F.round(1 / (1 + exp(-log_odds)), 6)


@dataclass(frozen=True)
class Predictions:
    """Model predictions with their ground-truth labels.

    Attributes:
        rows: One row per example.
        outcome: Name of the boolean label column.
        probability: Name of the predicted probability column.
        baseline: A simple ranking score that the model should outperform.
    """

    rows: DataFrame
    outcome: str
    probability: str
    baseline: Column

    def quality(self) -> dict[str, float | None]:
        """Compute ROC AUC and mean squared error, each with a baseline for comparison.

        The baseline AUC uses the ``baseline`` score, and the baseline MSE uses the best constant
        prediction. Undefined metrics are None.
        """
        label = col(self.outcome).cast("double")
        metrics = self.rows.agg(
            count("*").alias("cases"),
            avg((col(self.probability) - label) ** 2).alias("mse"),
            var_pop(label).alias("baseline_mse"),
        ).first()
        score_cols = {
            "auc": col(self.probability),
            "baseline_auc": self.baseline.cast("double"),
        }

        def compute_auc(metric_name: str) -> float | None:
            scores = self.rows.select(
                score_cols[metric_name].alias("rawPrediction"), label.alias("label")
            )
            return (
                BinaryClassificationEvaluator(numBins=0).evaluate(scores)
                if metrics.baseline_mse
                else None
            )

        return metrics.asDict() | run_concurrently(compute_auc, score_cols)


def train(
    examples: DataFrame, features: Mapping[str, Column], label_col: str
) -> LogisticModel:
    """Fit a logistic regression of the boolean ``label_col`` on ``features``, which must be non-null.

    Iteratively reweighted least squares converges to the optimum in a few passes, so the model does
    not depend on how the examples are partitioned. If the data does not contain both classes, the
    result is an intercept-only model.
    """
    columns = {**features, "label": col(label_col).cast("double")}
    with temporary_folder(examples.sparkSession, "training") as scratch_dir:
        labelled = materialize(
            examples.withColumns(columns).select(*columns), "examples", scratch_dir
        )
        num_rows, num_positives = labelled.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_rows):
            return LogisticModel(
                math.log((num_positives + 1) / (num_rows - num_positives + 1)), {}
            )
        vectors = labelled.select(
            array_to_vector(array(*features)).alias("features"), "label"
        )
        # L2 regularisation acts as a fixed prior on the weights, so it weakens as the row count grows.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=4 / num_rows
        ).fit(vectors)
    return LogisticModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def save_run(
    model: LogisticModel, predictions: Predictions, output_dir: str
) -> DataFrame:
    """Save and return the predictions, recording the ``model`` and its ``quality`` in the manifest."""
    with writing_dataset(
        predictions.rows.sparkSession, output_dir, {"model": asdict(model)}
    ) as writer:
        saved_predictions = writer.add("predictions", predictions.rows)
        writer.properties["quality"] = replace(
            predictions, rows=saved_predictions
        ).quality()
    log.info("quality of the model in %s: %s", output_dir, writer.properties["quality"])
    return saved_predictions


def load_model(spark: SparkSession, model_dir: str) -> LogisticModel:
    """Load the model that `save_run` wrote to ``model_dir``."""
    return LogisticModel(**open_dataset(spark, model_dir).properties["model"])
