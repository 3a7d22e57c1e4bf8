"""Toxicity scoring using a bidirectional GRU with attention pooling, applied to every window of each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from wardledger.llm.examples import lot, get_valid_labels
from wardledger.llm.frames import make_text_udf, working_tables
from wardledger.llm.logistic import fit_logistic, sigmoid, with_intercept
from wardledger.llm.toxicity_network import (
    PEAKS,
    ToxicityNetwork,
    Windows,
    split_words,
    pool_window_logits,
)
from wardledger.llm.toxicity_training import train_network

# Hold out every nth example from network training to calibrate how window scores are pooled per text.
CALIBRATION_STRIDE = 5
# The prior for calibration is max pooling: a text gets the score of its most toxic window.
MAX_POOLING_WEIGHTS = np.eye(PEAKS + 2)[0]


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training the network on a bounded sample on the driver.

    Attributes:
        max_per_class: Maximum number of documents randomly sampled from each class (toxic and clean).
        max_bytes: Maximum total size of the collected text. Documents are never truncated.
        epochs: Number of passes over all windows in the sample to mine training examples.
    """

    max_per_class: int = 3000
    max_bytes: int = 20 << 20
    epochs: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A window-scoring network and the pooling weights that combine a text's top window scores."""

    network: ToxicityNetwork
    pooling: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        toxic_rate: float,
        settings: TrainingSettings,
    ) -> "ToxicityModel":
        """Train on pre-shuffled texts. ``toxic_rate`` is the fraction of the full corpus that is toxic."""
        is_holdout = np.arange(1, len(texts) + 1) % CALIBRATION_STRIDE == 0
        network = train_network(
            split_words(texts.filter(~is_holdout)),
            labels[~is_holdout],
            settings.epochs,
            settings.seed,
        )
        pooling = _fit_pooling(
            _pooling_features(network, texts.filter(is_holdout)), labels[is_holdout]
        )
        # Correct the intercept, since oversampling the minority class shifts all log odds by a constant.
        sample_toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
        pooling[-1] += np.log(toxic_rate / (1 - toxic_rate)) - np.log(
            sample_toxic_rate / (1 - sample_toxic_rate)
        )
        return cls(network, pooling)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it is null or has no words."""
        features = _pooling_features(self.network, texts)
        return np.where(features[:, PEAKS] > 0, sigmoid(features @ self.pooling), 0.0)

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return `probabilities` as a column. Scores depend only on the text, so duplicates score the same."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark,
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
        )(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on a sample of the ``documents`` that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null and conflicting labels are ignored, and texts are deduplicated. If there are no toxic
    examples, no text is classified as toxic. Other columns are ignored.
    """
    with working_tables(documents.sparkSession, "toxicity") as store:
        valid_labels = store(get_valid_labels(labels, "toxic", documents), "labels")
        toxic_rate = valid_labels.agg(
            (count_if(col("label") == 1) + 1) / (count("*") + 2)
        ).first()[0]
        clean, toxic = (
            valid_labels.filter(col("label") == label).orderBy(lot("toxicity"))
            for label in (0, 1)
        )
        sampled_labels = clean.limit(settings.max_per_class).union(
            toxic.limit(settings.max_per_class)
        )
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .filter(octet_length("text").between(1, settings.max_bytes))
            .groupBy("text")
            .agg(F.round(avg("label")).alias("label"))
            .withColumns({"lot": xxhash64("text"), "size": octet_length("text")})
        )
        examples = store(examples, "examples")
        sizes = examples.select("lot", "size").toArrow().sort_by("lot")
        over_budget_keys = sizes["lot"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > settings.max_bytes
        ]
        sample = (
            (
                examples.filter(col("lot") < int(over_budget_keys[0]))
                if len(over_budget_keys)
                else examples
            )
            .toArrow()
            .sort_by("lot")
        )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        toxic_rate,
        settings,
    )


def _fit_pooling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the pooling weights by logistic regression, with the length feature mean-centered.

    Without centering, length would act as a second intercept when all texts are of similar length,
    and its weight would dominate the window scores of a much longer text.
    """
    feature_offsets = np.zeros(features.shape[1])
    feature_offsets[PEAKS] = features[:, PEAKS].sum() / max(len(features), 1)
    weights = fit_logistic(features - feature_offsets, labels, 1.0, MAX_POOLING_WEIGHTS)
    return np.append(weights[:-1], weights[-1] - weights @ feature_offsets)


def _pooling_features(network: ToxicityNetwork, texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    windows = Windows.over(words)
    return with_intercept(
        pool_window_logits(network.window_logits(words, windows), windows, len(texts))
    )
