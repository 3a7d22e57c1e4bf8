"""Test the quality classifier on held-out and unlabeled documents."""

import random

import pytest
from pyspark.sql.functions import avg

from tests.comparison import collect_row_counts
from tests.llm.made_up import documents, prose, table, words
from wardledger.llm.frames import read_corpus_table
from wardledger.llm.quality import CoTrainingSettings, fit_quality_model


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


def test_held_out_accuracy_and_calibration(spark, large_dir):
    corpus, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(corpus, labels_df.where("doc_id % 3 > 0"))
    held_out_df = corpus.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    scored = held_out_df.select(
        "quality", model.score(held_out_df)["score"].alias("score")
    ).toPandas()
    accepted = scored.score >= 0.5
    assert (
        accepted[scored.quality == 1].mean() > 0.99
        and accepted[scored.quality == 0].mean() < 0.05
    )
    assert scored.score.mean() == pytest.approx(scored.quality.mean(), abs=0.02)


def test_text_view_learns_unlabeled_low_quality_pattern_from_page_view(spark):
    rng = random.Random(12)
    variants = [("library", " "), ("farm", " | "), ("farm", "7 ")]
    rows = [
        (n, variants[n % 3][1].join(words(rng, 60)), variants[n % 3][0])
        for n in range(1500)
    ]
    corpus = table(spark, rows, doc_id="int64", text="string", source="string")
    labels_df = labels(spark, [(n, 1 - n % 3) for n in range(600) if n % 3 < 2])
    unlabeled_df = corpus.where("doc_id % 3 = 2")
    baseline, co_trained = (
        fit_quality_model(corpus, labels_df, CoTrainingSettings(exchanges=n))
        for n in (0, 3)
    )
    baseline_score, co_trained_score = unlabeled_df.select(
        [
            avg(model.score(unlabeled_df)["text_score"])
            for model in (baseline, co_trained)
        ]
    ).first()
    assert co_trained_score < 0.1 and co_trained_score < baseline_score / 2
    assert (
        len(co_trained.pseudo_labels) == 3 and min(co_trained.pseudo_labels[-1]) > 500
    )


def test_only_blank_texts_are_rejected_with_edge_case_rows_and_invalid_labels(spark):
    rows = [
        (1, "a", None, None),
        (1, "a", None, None),
        (None, "b", "", -5),
        (2, prose(random.Random(13), 200_000), "x", 1),
    ]
    corpus = table(
        spark,
        [*rows, (3, None, "x", 0), (4, " \n", "x", 2)],
        doc_id="int64",
        text="string",
        lang="string",
        n_chars="int64",
    )
    model = fit_quality_model(
        corpus, labels(spark, [(1, 0), (1, 1), (2, None), (None, 0), (99, 0)])
    )
    assert collect_row_counts(model.keep_good(corpus)) == collect_row_counts(
        corpus.where("doc_id IS NULL OR doc_id < 3")
    )


def test_single_class_labels_keep_all_documents(spark):
    rng = random.Random(14)
    corpus = documents(spark, [(n, prose(rng, 30)) for n in range(40)])
    assert (
        fit_quality_model(corpus, labels(spark, [(n, 1) for n in range(20)]))
        .keep_good(corpus)
        .count()
        == 40
    )
