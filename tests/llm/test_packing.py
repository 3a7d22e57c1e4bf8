"""Test subset sums against brute force, token IDs against the tokenizer, and packing round trips."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import collect_row_counts
from tests.llm.made_up import documents, prose, table
from wardledger.llm.bin_slack import closest_subset_sum, plan_packing_patterns
from wardledger.llm.packing import assemble_sequences, tokenize_into_chunks, pack_chunks
from wardledger.llm.tokens import UNSAFE_CHARACTER_PATTERN, Encoder, read_tokenizer

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)


def total(histogram):
    return sum(length * count for length, count in histogram.items())


@given(HISTOGRAMS, st.integers(0, 70))
def test_closest_subset_sum_is_optimal(available, capacity):
    sums = [
        total(dict(zip(available, counts)))
        for counts in product(*(range(n + 1) for n in available.values()))
    ]
    subset = closest_subset_sum(available, capacity)
    assert subset <= Counter(available) and total(subset) == max(
        value for value in sums if value <= capacity
    )


@given(HISTOGRAMS)
def test_plan_uses_every_chunk_exactly_once(histogram):
    plan = list(plan_packing_patterns(histogram, 30))
    assert all(total(pattern) <= 30 for pattern, _ in plan)
    assert sum(
        (pattern for pattern, num_sequences in plan for _ in range(num_sequences)),
        Counter(),
    ) == +Counter(histogram)


def test_plan_for_billions_of_chunks_has_few_patterns_and_little_padding():
    histogram = {length: int(1e9 * math.exp(-length / 150)) for length in range(1, 513)}
    plan = list(plan_packing_patterns(histogram, 512))
    assert len(plan) < 4 * 512
    assert 512 * sum(num_sequences for _, num_sequences in plan) < 1.0001 * total(
        histogram
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(10)
    tokenizer_json = read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    characters = pa.array(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    safe_chars = characters.filter(
        pc.invert(pc.match_substring_regex(characters, UNSAFE_CHARACTER_PATTERN))
    ).to_pylist()
    texts = [
        "".join(f"a{c}'s {c}1{c}!  {c}" for c in safe_chars[i : i + 200])
        for i in range(0, len(safe_chars), 200)
    ]
    texts += [
        "".join(
            rng.choices(
                ["'s", "'", " ", "\n", "\xa0", "the", "é", "0", "!", "-", "a"], k=40
            )
        )
        for _ in range(500)
    ]
    texts += [
        "",
        "a <|endoftext|> b",
        "x" * 50_000,
        " " * 50_000,
        "\xa0 " * 20_000,
        "ᏣᎳᎩ 𞤀𞤣 \U000e0100",
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoder = Encoder(tokenizer_json)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert [
        next(encoder.encode(pa.array([text]))).tolist() for text in texts[-40:]
    ] == expected[-40:]


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = random.Random(11), 96
    rows = [(doc_id, prose(rng, rng.randint(0, 40))) for doc_id in range(400)] + [
        (400 + n, "all alike") for n in range(200)
    ]
    rows += [(-1, None), (-2, prose(rng, 20_000)), (None, "no id")]
    packed_df = pack_chunks(
        tokenize_into_chunks(documents(spark, rows + rows[:5]), capacity=capacity),
        capacity,
    )
    sequences = assemble_sequences(packed_df, capacity, pad_id=7).collect()
    chunks_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for chunk in sequence.pieces:
            assert (
                chunk.offset == offset
                and chunk.start not in chunks_by_doc[chunk.doc_id]
            )
            chunks_by_doc[chunk.doc_id][chunk.start] = ids[
                offset : (offset := offset + chunk.length)
            ]
        assert offset == sequence.n_tokens <= capacity
        assert ids[offset:] == (
            [] if offset.bit_count() == 1 else [7] * (capacity - offset)
        )

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    assert {
        doc_id: sum((chunks[start] for start in sorted(chunks)), [])
        for doc_id, chunks in chunks_by_doc.items()
    } == expected
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.01 * sum(map(len, expected.values())) / capacity


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    rows = [(doc_id % 90 or None, 0, 1 + doc_id % 9) for doc_id in range(300)]
    chunks_df, reversed_df = (
        table(spark, input_rows, doc_id="int64", start="int64", length="int64")
        for input_rows in (rows, rows[::-1])
    )
    packed_rows = collect_row_counts(pack_chunks(chunks_df, 16))
    assert len(packed_rows) == len(rows) and packed_rows == collect_row_counts(
        pack_chunks(reversed_df.repartition(5), 16)
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(chunks_df, 8)
