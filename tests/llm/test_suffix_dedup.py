"""Test the loser tree merge against sorting, and substring deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import documents, prose
from wardledger.llm.loser_tree import merge_runs
from wardledger.llm.suffix_dedup import SuffixSettings, remove_repeated_bytes
from wardledger.llm.suffixes import (
    Suffixes,
    common_prefix_lengths,
    front_code,
    merge_front_coded,
    union_spans,
    repeated_spans,
    restore_prefixes,
)


def brute_force_dedup(texts, window_size):
    """Return the original size, removed spans and remaining bytes for each ``doc_id``."""
    seen, results = set(), {}
    for doc_id, data in sorted(texts.items()):
        windows, removed = (
            [
                data[offset : offset + window_size]
                for offset in range(len(data) - window_size + 1)
            ],
            [False] * len(data),
        )
        for offset, window in enumerate(windows):
            if window in seen:
                removed[offset : offset + window_size] = [True] * window_size
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = (
            len(data),
            tuple((run[0], run[-1] + 1) for run in runs),
            kept_bytes,
        )
    return results


def collect_dedup_results(df):
    return Counter(
        (row.doc_id, (row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept)))
        for row in df.collect()
    )


@given(
    st.lists(
        st.lists(
            st.tuples(*[st.sampled_from([0, 1, 255])] * 5), min_size=1, max_size=8
        ),
        min_size=1,
        max_size=11,
    )
)
@settings(deadline=None)
def test_loser_tree_merges_without_reading_common_prefixes(runs):
    runs = [np.array(sorted(run), np.uint8) for run in runs]
    keys = np.vstack(runs)
    lcp = np.concatenate([common_prefix_lengths(run) for run in runs])
    corrupted_keys = np.where(np.arange(5) < lcp[:, None], 77, keys)
    order, merged_lcp = merge_runs(
        corrupted_keys, lcp, np.array([len(run) for run in runs])
    )
    assert sorted(order) == list(range(len(keys))) and keys[order].tolist() == sorted(
        keys.tolist()
    )
    assert merged_lcp.tolist() == common_prefix_lengths(keys[order]).tolist()


@given(
    st.lists(st.text("\0ab", min_size=9, max_size=60), min_size=1, max_size=6),
    st.integers(2, 9),
    st.booleans(),
)
@settings(deadline=None, max_examples=200)
def test_sparse_suffixes_find_all_duplicate_windows(texts, window_size, detach):
    texts, runs, spans = dict(enumerate(text.encode() for text in texts)), [], []
    pieces = [
        (doc_id, 0, np.frombuffer(data, np.uint8)) for doc_id, data in texts.items()
    ]
    for batch in filter(None, (pieces[0::2], pieces[1::2])):
        suffixes = Suffixes.of_pieces(batch, window_size)
        run, batch_spans = suffixes.detach(
            (suffixes.route_hashes() % 2 == 0) & detach
        ).sorted_once()
        runs.append(front_code(run))
        spans.append(batch_spans)
        assert (
            restore_prefixes(*merge_front_coded(runs[-1:], window_size)).keys
            == run.keys
        ).all()
    actual = union_spans(
        np.concatenate([*spans, repeated_spans(*merge_front_coded(runs, window_size))])
    )
    expected = [
        (doc_id, *span)
        for doc_id, (_, removed, _) in brute_force_dedup(texts, window_size).items()
        for span in removed
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"task_suffixes": 1500, "fan_out": 4}],
    ids=["one pass", "three passes"],
)
def test_suffix_dedup_matches_brute_force(spark, sizes):
    rng = random.Random(4)
    source = prose(rng, 400).replace("e", "é")
    line = prose(rng, 8)
    long_text = prose(rng, 50_000)
    starts = [rng.randrange(2000) for _ in range(200)]
    texts = [
        prose(rng, 5) + source[start : start + rng.randint(40, 70)] + prose(rng, 5)
        for start in starts
    ]
    # Repeating one line in many different contexts creates a skewed anchor (hot key).
    texts += [
        f"{prose(rng, 4)} {line[:40]}{rng.choice('ab') * 9}{prose(rng, 4)}"
        for _ in range(1500)
    ]
    texts += [
        source,
        source,
        long_text,
        long_text[100_000:180_000],
        "a" * 5000,
        "a" * 50,
        "a" * 49,
        "\0" * 60,
        "\0" * 70,
        "",
        None,
    ]
    texts += [source[:30], source[30:60]]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    result_df = remove_repeated_bytes(documents(spark, rows), SuffixSettings(**sizes))
    assert collect_dedup_results(result_df) == Counter(
        brute_force_dedup({i: (text or "").encode() for i, text in rows}, 50).items()
    )


def test_duplicate_ids_count_once_and_null_id_rows_are_unchanged(spark):
    text = "x" * 60
    result_df = remove_repeated_bytes(
        documents(spark, [(1, text), (1, text), (None, text), (2, text), (2, "a")])
    )
    unchanged = 60, (), text.encode()
    assert collect_dedup_results(result_df) == Counter(
        [(1, unchanged), (None, unchanged), (2, (60, ((0, 60),), b""))]
    )
