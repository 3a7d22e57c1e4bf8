"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_row_counts, session_settings
from tests.llm.made_up import components, documents, prose, words
from wardledger.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wardledger.llm.shingles import EMPTY_BIN, ShingleSets, symmetric_difference_size


def brute_force_clusters(rows, shingle_size):
    tokens_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    shingles = {
        i: {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for i, tokens in tokens_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return Counter(
        (i, len(shingles[i]), root, i == root)
        for i, root in components(list(shingles), edges).items()
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for word in words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


@pytest.fixture(scope="module")
def tangled_rows():
    """Build edit chains, near-threshold clusters and templated texts, so star pairing alone misses edges."""
    rng, texts = random.Random(1), []
    for _ in range(3):
        current = words(rng, 120)
        for _ in range(25):
            texts.append(current := apply_random_edits(rng, current, rng.randint(1, 4)))
    original = words(rng, 100)
    template = words(rng, 70)
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(80)]
    texts += [template + words(rng, rng.randint(4, 30)) for _ in range(60)]
    texts = [" ".join(text) for text in texts] + [
        "Same old text, again and again."
    ] * 120
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É a b c",
        "é a b c",
        "a\xa0b",
        "a b",
        "x " * 3000,
        "x x x x",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


def test_clusters_match_brute_force(spark, tangled_rows):
    clusters_df = near_duplicate_groups(
        documents(spark, tangled_rows), MinHashSettings(shingle_words=4)
    )
    assert collect_row_counts(clusters_df) == brute_force_clusters(tangled_rows, 4)


def test_small_tiles_and_shuffle_joins_do_not_affect_results(spark, tangled_rows):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters_df = near_duplicate_groups(
            documents(spark, tangled_rows), MinHashSettings(tile_shingles=4000)
        )
    assert collect_row_counts(clusters_df) == brute_force_clusters(tangled_rows, 5)


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    rng = random.Random(2)
    doc_a = words(rng, 104)
    doc_b = words(rng, 104)
    long_doc = words(rng, 60_000)
    texts = [
        doc_a,
        doc_a[:84],
        doc_b,
        doc_b[:83],
        long_doc,
        long_doc[:-50],
        long_doc[:30_000] + words(rng, 30_000),
    ]
    clusters_df = near_duplicate_groups(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert [row.component_id for row in clusters_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_deduplicates_repeated_ids_and_keeps_all_null_ids(spark):
    text = prose(random.Random(3), 30)
    input_df = documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (None, text),
            (None, text),
            (3, "a"),
            (3, "b"),
            (4, None),
        ],
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert collect_row_counts(deduped_df.select("doc_id", "text")) == {
        (1, text): 1,
        (None, text): 2,
        (3, "b"): 1,
        (4, None): 1,
    }


@pytest.mark.parametrize("size", [6, 60, 6000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng = random.Random(size)
    pools = [words(rng, size) for _ in range(40)]
    texts = [
        " ".join(part)
        for pool in pools
        for part in (pool[: 2 * size // 3], pool[size // 3 :])
    ]
    shingles = ShingleSets.of_texts(pa.array(texts), 1)
    signatures = shingles.signatures(160)
    parities = shingles.parities(8)
    diff_sizes = np.array(
        [
            symmetric_difference_size(shingles[i], shingles[i + 1])
            for i in range(0, 80, 2)
        ]
    )
    total_sizes = shingles.sizes[0::2] + shingles.sizes[1::2]
    assert EMPTY_BIN not in signatures
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        np.mean((total_sizes - diff_sizes) / (total_sizes + diff_sizes)), abs=0.04
    )
    assert (
        np.bitwise_count(parities[0::2] ^ parities[1::2]).sum(axis=1) <= diff_sizes
    ).all()
