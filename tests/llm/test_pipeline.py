"""Test the corpus pipeline per stage and end to end."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_minhash import brute_force_clusters
from tests.llm.test_pii import plain_spans, token_spans
from tests.llm.test_queries import column_by_id
from wardledger.llm.tokens import read_tokenizer
from wardledger.shipping import ship_package
from wardledger.sources.files import list_names
from wardledger.sources.scratch import shared_folder


def test_each_stage_processes_previous_stage_output(spark, small_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, folder):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert docs.filter("n_chars != length(text)").isEmpty()
            stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
            return stage(session, docs, folder)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    ship_package(spark)
    existing_names = set(list_names(spark, shared_folder(spark)))
    pieces = corpus_pipeline.run(spark, small_dir).orderBy("start").collect()
    assert len(set(list_names(spark, shared_folder(spark))) - existing_names) == 1
    raw, filtered, deduplicated, decontaminated, masked = stage_inputs

    quality = column_by_id(small_dir, "labels", "quality")
    assert filtered.items() < raw.items()
    assert (
        np.mean(
            [(doc_id in filtered) == bool(label) for doc_id, label in quality.items()]
        )
        > 0.95
    )
    assert (
        set(deduplicated)
        == {
            doc_id
            for doc_id, _, _, kept in brute_force_clusters(filtered.items(), 5)
            if kept
        }
        != set(filtered)
    )
    benchmark_items = column_by_id(small_dir, "benchmark", "text").values()
    assert (
        decontaminated
        == {
            i: text
            for i, text in deduplicated.items()
            if not any(item in text for item in benchmark_items)
        }
        != deduplicated
    )
    assert set(masked) == set(decontaminated) and not any(
        map(plain_spans, masked.values())
    )
    assert not any(map(token_spans, masked.values()))
    pii_doc_ids = {
        i
        for i, text in decontaminated.items()
        if plain_spans(text) or token_spans(text)
    }
    assert (
        {i for i in decontaminated if masked[i] != decontaminated[i]}
        == pii_doc_ids
        != set()
    )

    tokenizer = Tokenizer.from_str(read_tokenizer())
    packed = {
        i: np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == i), "<u4"
        )
        for i in raw
    }
    assert {
        i: tokenizer.decode(ids[:-1].tolist()) for i, ids in packed.items() if len(ids)
    } == masked
