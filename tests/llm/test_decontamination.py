"""Test fuzzy matching against a dynamic-programming edit distance, using synthetic benchmark items."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import collect_row_counts
from tests.llm.made_up import documents, prose, table
from wardledger.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaked_items,
)
from wardledger.llm.item_index import ItemIndex
from wardledger.llm.myers import min_edit_distance, min_edit_distances

QUESTION = "Which of the seven harbours freezes first in winter, and why?"


def reference_edit_distance(pattern, text):
    characters = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_length, character in enumerate(pattern, 1):
        row = np.append(
            prefix_length, np.minimum(row[1:] + 1, row[:-1] + (characters != character))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def benchmark(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_myers_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)
    prefix = pattern[:64]
    match_masks = np.array(
        [
            [sum(1 << i for i, c in enumerate(prefix) if c == text_char)]
            for text_char in text
        ],
        np.uint64,
    )
    assert min_edit_distances(match_masks, np.array([len(prefix)])) == [
        reference_edit_distance(prefix, text)
    ]


@pytest.mark.parametrize("edit_percent", [0, 2, 10, 25])
def test_finds_all_matches_within_max_edit_distance(edit_percent):
    rng = random.Random(edit_percent)

    def random_text(length):
        return "".join(rng.choices("abcdeéд ", k=length))

    items = [" ".join(random_text(rng.randint(25, 160)).split()) for _ in range(6)] + [
        "ab" * 20
    ]
    texts = []
    for item in items * 12:
        edited = list(item)
        for _ in range(max(0, len(item) * edit_percent // 100 + rng.randint(-2, 3))):
            i = rng.randrange(len(edited))
            edited[i : i + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
        texts.append(
            random_text(rng.choice([0, 30]))
            + "".join(edited)
            + random_text(rng.choice([0, 30]))
        )
    texts += [items[0][:20], items[0][20:], "ab" * 300]

    results = ItemIndex(range(len(items)), pa.array(items), edit_percent, 16).search(
        pa.array(texts)
    )
    for text, leaks in zip(texts, results):
        distances = [
            (i, reference_edit_distance(item, re.sub(" +", " ", text).strip()))
            for i, item in enumerate(items)
        ]
        assert sorted(leaks) == [
            (i, distance)
            for i, distance in distances
            if distance <= len(items[i]) * edit_percent // 100
        ]
    assert 10 < sum(map(bool, results)) < len(texts)


@pytest.mark.parametrize("block_bytes", [2 << 20, 100])
def test_finds_leaks_with_edge_case_documents_and_benchmark_items(spark, block_bytes):
    rng = random.Random(9)
    null_id_text = prose(rng, 20)
    benchmark_df = benchmark(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, QUESTION.upper()),
            (None, null_id_text),
            (3, None),
            (4, ""),
            (5, "why"),
        ],
    )
    cases = {
        f"{prose(rng, 100_000)} {QUESTION}": [(1, 0), (2, 0)],
        "WHICH of the seven harbors\nfreezes first -- in winters and why": [
            (1, 2),
            (2, 2),
        ],
        f"«{null_id_text}»": [(None, 0)],
        "Which of the seven harbours is the prettiest, and why?": [],
        "": [],
        None: [],
    }
    leaks = find_leaked_items(
        col("text"), benchmark_df, LeakSettings(block_bytes=block_bytes)
    )
    actual = documents(spark, list(enumerate(cases))).select("text", leaks).collect()
    assert {text: list(map(tuple, leaks)) for text, leaks in actual} == cases


def test_preserves_uncontaminated_rows(spark):
    input_df = documents(
        spark,
        [(1, "clean"), (1, "clean"), (None, None), (None, QUESTION), (2, QUESTION)],
    )
    assert collect_row_counts(
        drop_contaminated(input_df, benchmark(spark, [(1, QUESTION)]))
    ) == collect_row_counts(input_df.filter("text IS NULL OR text = 'clean'"))
    assert collect_row_counts(
        drop_contaminated(input_df, benchmark(spark, []))
    ) == collect_row_counts(input_df)
    assert collect_row_counts(
        drop_contaminated(input_df, benchmark(spark, [(1, "?")]))
    ) == collect_row_counts(input_df)


def test_rejects_benchmark_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        find_leaked_items(
            col("text"), benchmark(spark, [(1, QUESTION)]), LeakSettings(max_bytes=10)
        )
