"""A document quality classifier trained by co-training, based on Blum and Mitchell (COLT 1998).

One classifier uses text features and the other page metadata. Both are first fitted on the labelled
documents. In every round, each scores all unlabelled documents, and its confident predictions become
pseudo-labels for the other. Tasks emit only fixed-size aggregates. Finally, the two calibrated views are
blended, with weights learned on labelled documents held out from the training of both.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct, when

from wardledger.llm.arrays import as_numpy, list_array, release_memory, text_slices
from wardledger.llm.examples import lot, get_valid_labels
from wardledger.llm.frames import make_text_udf, working_tables
from wardledger.llm.logistic import (
    fit_logistic,
    sigmoid,
    compute_step_statistics,
    solve_weights,
    with_intercept,
)
from wardledger.llm.quality_features import (
    CATEGORY_BUCKETS,
    PAGE_NUMERIC_FEATURES,
    TEXT_FEATURES,
    page_features,
    page_metadata,
    text_features,
)
from wardledger.shipping import ship_package

# One in this many labelled documents is held out for calibrating and blending the views.
CALIBRATION_STRIDE = 4
RIDGE_PENALTY = 1.0
# Lower bound on the standard deviation, so that standardisation does not inflate near-constant features.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class CoTrainingSettings:
    """Hyperparameters for co-training the two views.

    Attributes:
        exchanges: Number of pseudo-label exchange rounds. Each takes one pass over the features.
        confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
        pseudo_weight: Maximum total weight of the pseudo-labels, relative to that of the true labels.
        max_labelled: Maximum number of labelled documents to randomly sample and collect for fitting.
    """

    exchanges: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.25
    max_labelled: int = 20_000


class LabelledExamples(NamedTuple):
    """The feature matrix and labels for one view."""

    features: np.ndarray
    labels: np.ndarray


class PseudoLabelStatistics(NamedTuple):
    """The number of ``documents`` pseudo-labelled by the other view and their `compute_step_statistics`."""

    documents: int
    sums: np.ndarray


@dataclass(frozen=True)
class View:
    """A linear classifier on standardised features, with a calibration slope and intercept."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "View":
        """Fit an uncalibrated view on labelled rows."""
        scaling_features = (
            features if len(features) else np.zeros((1, features.shape[1]))
        )
        view = cls(
            scaling_features.mean(axis=0),
            scaling_features.std(axis=0).clip(MIN_SPREAD),
            np.empty(0),
            np.array([1.0, 0.0]),
        )
        return replace(
            view,
            weights=fit_logistic(
                view.inputs(features), labels, RIDGE_PENALTY, steps=40
            ),
        )

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return with_intercept((features - self.centre) / self.spread)

    def taught(
        self,
        examples: LabelledExamples,
        pseudo_label_stats: PseudoLabelStatistics,
        pseudo_weight: float,
    ) -> "View":
        """Return this view after one optimisation step on the true labels and the other view's pseudo-labels."""
        weight = min(
            1,
            pseudo_weight * len(examples.labels) / max(pseudo_label_stats.documents, 1),
        )
        labelled_stats = compute_step_statistics(
            self.inputs(examples.features), examples.labels, self.weights
        )
        return replace(
            self,
            weights=solve_weights(
                labelled_stats + weight * pseudo_label_stats.sums, RIDGE_PENALTY
            ),
        )

    def calibrated_on(self, features: np.ndarray, labels: np.ndarray) -> "View":
        """Return this view calibrated by Platt scaling on held-out rows."""
        calibration_inputs = with_intercept(self.inputs(features) @ self.weights)
        return replace(
            self,
            calibration=fit_logistic(
                calibration_inputs, labels, RIDGE_PENALTY, prior=np.array([1.0, 0.0])
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of good quality."""
        return with_intercept(self.inputs(features) @ self.weights) @ self.calibration


@dataclass(frozen=True)
class QualityModel:
    """The text view, the page view, and the weights that blend their log odds.

    ``pseudo_labels`` records the number of pseudo-labels that each view received in each round.
    """

    views: tuple[View, View]
    blend: np.ndarray
    pseudo_labels: tuple[tuple[int, int], ...]

    def score(self, documents: DataFrame) -> Column:
        """Return the probabilities of good quality as a struct of ``score``, ``text_score`` and ``page_score``.

        A null or blank text has no content and gets a ``score`` of 0. Other nulls are treated as regular
        values, and every row is scored independently, including duplicates.
        """

        @arrow_udf("array<double>")
        def predict_probabilities(texts: pa.Array, page: pa.Array) -> pa.Array:
            release_memory()
            text_vectors = pa.concat_arrays(
                [text_features(texts[rows]) for rows in text_slices(texts)]
            )
            logits = _view_logits(
                self.views, _extract_view_features(text_vectors, page)
            )
            scores = sigmoid(
                np.column_stack([with_intercept(logits) @ self.blend, logits])
            )
            return list_array(scores.ravel(), np.full(len(texts), 3))

        ship_package(documents.sparkSession)
        probabilities = predict_probabilities("text", page_metadata(documents.columns))
        score = when(col("text").rlike(r"\S"), probabilities[0]).otherwise(0.0)
        return struct(
            score.alias("score"),
            probabilities[1].alias("text_score"),
            probabilities[2].alias("page_score"),
        )

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents scoring at least ``min_score``, leaving their columns unchanged."""
        return documents.filter(self.score(documents)["score"] >= min_score)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train a model on ``documents``, given ``labels`` (``doc_id``, ``quality`` 0 or 1) for a subset.

    Documents with null or conflicting labels are treated as unlabelled. If no document is labelled,
    every text scores 0.5, so that nothing is rejected without evidence.
    """
    text_vectors = make_text_udf(documents.sparkSession, text_features, "array<float>")(
        "text"
    )
    page = page_metadata(documents.columns)
    with working_tables(documents.sparkSession, "quality") as store:
        features = store(
            documents.select(
                "doc_id", text_vectors.alias("content"), page.alias("page")
            ),
            "features",
        )
        labelled = features.join(
            get_valid_labels(labels, "quality", features), "doc_id", "left"
        )
        labelled = store(labelled, "labelled")
        training_sets, calibration_sets = _sample_examples(
            labelled, settings.max_labelled
        )
        views = [
            View.fit(*examples).calibrated_on(*holdout)
            for examples, holdout in zip(training_sets, calibration_sets)
        ]

        unlabelled = labelled.filter("label IS NULL").select("content", "page")
        pseudo_label_counts = []
        for _ in range(settings.exchanges):
            pseudo_label_stats = _exchange_pseudo_labels(unlabelled, views, settings)
            views = [
                view.taught(examples, stats, settings.pseudo_weight).calibrated_on(
                    *holdout
                )
                for view, examples, stats, holdout in zip(
                    views, training_sets, pseudo_label_stats, calibration_sets
                )
            ]
            pseudo_label_counts.append(
                tuple(stats.documents for stats in pseudo_label_stats)
            )

    logits = with_intercept(
        _view_logits(views, [examples.features for examples in calibration_sets])
    )
    blend_weights = fit_logistic(
        logits,
        calibration_sets[0].labels,
        RIDGE_PENALTY,
        prior=np.array([1.0, 0.0, 0.0]),
    )
    return QualityModel(tuple(views), blend_weights, tuple(pseudo_label_counts))


def _sample_examples(
    labelled: DataFrame, limit: int
) -> tuple[list[LabelledExamples], list[LabelledExamples]]:
    """Sample labelled rows and split them into training and calibration sets for each view."""
    sample = (
        labelled.filter("label IS NOT NULL")
        .withColumn(
            "calibrates", pmod(lot("calibration"), lit(CALIBRATION_STRIDE)) == 0
        )
        .orderBy(lot("quality"))
        .limit(limit)
        .toArrow()
    )
    features = _extract_view_features(
        sample["content"].combine_chunks(), sample["page"].combine_chunks()
    )
    labels = sample["label"].to_numpy()
    is_calibration = sample["calibrates"].to_numpy()
    training_sets = [
        LabelledExamples(rows[~is_calibration], labels[~is_calibration])
        for rows in features
    ]
    return training_sets, [
        LabelledExamples(rows[is_calibration], labels[is_calibration])
        for rows in features
    ]


def _extract_view_features(text_vectors: pa.Array, page: pa.Array) -> list[np.ndarray]:
    metadata = as_numpy(page.flatten()).reshape(
        -1, PAGE_NUMERIC_FEATURES + len(CATEGORY_BUCKETS)
    )
    return [
        as_numpy(text_vectors.flatten()).reshape(-1, TEXT_FEATURES).astype(float),
        page_features(metadata),
    ]


def _view_logits(views: list[View], features: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([view.logits(rows) for view, rows in zip(views, features)])


def _exchange_pseudo_labels(
    unlabelled: DataFrame, views: list[View], settings: CoTrainingSettings
) -> list[PseudoLabelStatistics]:
    """Compute each view's statistics on the other's pseudo-labels, in one pass over the unlabelled data."""
    partial_sums = unlabelled.mapInArrow(
        partial(_compute_partition_statistics, tuple(views), settings.confidence),
        "cell long, sum double",
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    sizes = [len(view.weights) for view in views]
    flat_stats = np.zeros(sum(1 + size * (size + 1) for size in sizes))
    flat_stats[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
    stats_per_view = np.split(flat_stats, [1 + sizes[0] * (sizes[0] + 1)])
    return [
        PseudoLabelStatistics(round(stats[0]), stats[1:].reshape(size, -1))
        for stats, size in zip(stats_per_view, sizes)
    ]


def _compute_partition_statistics(
    views: tuple[View, View], confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums for `_exchange_pseudo_labels` as sparse (index, sum) rows."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> np.ndarray:
        features = _extract_view_features(batch["content"], batch["page"])
        stats = []
        for view, rows, other_view_probs in zip(
            views, features, sigmoid(_view_logits(views, features)).T[::-1]
        ):
            is_confident = (
                np.maximum(other_view_probs, 1 - other_view_probs) >= confidence
            )
            stats += [
                [is_confident.sum()],
                compute_step_statistics(
                    view.inputs(rows[is_confident]),
                    other_view_probs[is_confident].round(),
                    view.weights,
                ).ravel(),
            ]
        return np.concatenate(stats)

    sums = np.atleast_1d(sum(map(compute_batch_statistics, batches), 0.0))
    yield pa.record_batch({"cell": np.flatnonzero(sums), "sum": sums[sums != 0]})
