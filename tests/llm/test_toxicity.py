"""Test the toxicity network's gradients against finite differences, and its scores on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import documents, prose, table, words
from wardledger.llm.frames import read_corpus_table
from wardledger.llm.gru import ForwardPass, init_weights
from wardledger.llm.queries import toxicity_scores
from wardledger.llm.toxicity import ToxicityModel, TrainingSettings, fit_toxicity_model
from wardledger.llm.toxicity_network import Windows, split_words


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", toxic="int32")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    grad_logits = rng.normal(size=4)
    grad_weights, grad_inputs = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(grad_logits)
    loss = ForwardPass(weights, inputs, mask).logits @ grad_logits
    for values, gradient in [
        *((weights[name], grad_weights[name]) for name in weights),
        (inputs, grad_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, inputs, mask).logits @ grad_logits - loss
            ) / 1e-7
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-4)
            values[index] -= 1e-7


def test_windows_cover_all_words_without_crossing_documents():
    sizes = [0, 1, 31, 32, 33, 56, 57, 1000]
    tokenized = split_words(
        pa.array(
            [
                " ".join(f"t{doc_id}w{i}" for i in range(size))
                for doc_id, size in enumerate(sizes)
            ]
        )
    )
    windows = Windows.over(tokenized)
    codes, mask = windows.read(tokenized, slice(None))
    assert set(codes[mask]) == set(range(sum(sizes)))
    assert (tokenized.owners()[codes] == windows.owners).all()


@pytest.mark.parametrize(
    "toxic, clean",
    [("you grub", "grub you"), ("snark{}", "plain{}")],
    ids=["the order of words", "the spelling of unseen words"],
)
def test_network_learns_word_order_and_subword_features(toxic, clean):
    # The insults are synthetic test data.
    rng = random.Random(15)
    filler = words(rng, 50)
    targets = np.arange(2000) % 2
    phrases = [
        (toxic if label else clean).format(rng.randrange(10**9)) for label in targets
    ]
    texts = pa.array(
        [
            " ".join(
                [
                    *rng.choices(filler, k=rng.randint(0, 12)),
                    phrase,
                    *rng.choices(filler, k=8),
                ]
            )
            for phrase in phrases
        ]
    )
    model = ToxicityModel.fit(
        texts[:1500], targets[:1500], 0.5, TrainingSettings(epochs=8)
    )
    assert ((model.probabilities(texts[1500:]) >= 0.5) == targets[1500:]).mean() > 0.95


def test_unseen_inflection_shares_stem_embedding():
    # The insult is synthetic, and each inflected form occurs only once.
    rng = random.Random(17)
    filler = words(rng, 50)
    targets = np.arange(100) % 4 == 0
    insults = [
        f"gröbel{number}" if toxic else "" for number, toxic in enumerate(targets)
    ]
    texts = pa.array(
        [" ".join([*rng.choices(filler, k=200), insult]) for insult in insults]
    )
    model = ToxicityModel.fit(texts, targets.astype(float), 0.25, TrainingSettings())
    word_index, *stem_indices = model.network.form_rows(
        split_words(pa.array(["Gröbelhaft"])).spellings
    ).ravel()
    assert word_index == 0 and all(stem_indices)
    toxic_score, clean_score = model.probabilities(
        pa.array([" ".join([*filler, "Gröbelhaft"]), " ".join(filler)])
    )
    assert clean_score < 0.5 <= toxic_score


def test_held_out_accuracy(spark, large_dir):
    scored = (
        toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        scored.predicted[scored.toxic == 1].mean() > 0.9
        and scored.predicted[scored.toxic == 0].mean() < 0.01
    )


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark):
    rng = random.Random(16)
    rows = [
        (n, f"{prose(rng, 40)} {'Grub!' * (n % 4 == 0)} {prose(rng, 40)}")
        for n in range(400)
    ]
    labels_df = labels(
        spark,
        [
            *((n, int(n % 4 == 0)) for n in range(400)),
            (1, 1),
            (500, 1),
            (502, None),
            (None, 1),
        ],
    )
    long_text = prose(rng, 100_000)
    edge_cases = [
        (500, None),
        (501, ""),
        (502, "?!"),
        (None, "a grub"),
        (None, "a grub"),
        (503, long_text),
        (504, f"{long_text} GRUB"),
    ]
    model = fit_toxicity_model(documents(spark, rows + edge_cases), labels_df)
    scores = dict(
        documents(spark, edge_cases)
        .select("text", model.score(spark, "text"))
        .collect()
    )
    assert scores[None] == scores[""] == scores["?!"] == 0
    assert scores[long_text] < 0.5 <= min(scores["a grub"], scores[f"{long_text} GRUB"])

    untrained_model = fit_toxicity_model(documents(spark, rows), labels(spark, []))
    assert untrained_model.probabilities(pa.array(["a grub"])) < 0.5
