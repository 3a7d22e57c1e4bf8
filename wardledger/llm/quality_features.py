"""Feature extraction for the two views of the quality classifier: text content and page metadata."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    split,
    transform,
    xxhash64,
)

from wardledger.llm.arrays import (
    Words,
    as_numpy,
    changes,
    list_array,
    mix64,
    run_bounds,
    utf8_bytes,
)

# Byte classes whose ratios are used as features. All other bytes, including non-ASCII, form a final class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    *string.punctuation,
)
NGRAM_LENGTHS = (2, 3, 6)
TEXT_FEATURES = len(BYTE_CLASSES) + 1 + len(NGRAM_LENGTHS) + 10

PAGE_NUMERIC_FEATURES = 7
CATEGORY_BUCKETS = {"source": 64, "lang": 16}
PAGE_FEATURES = PAGE_NUMERIC_FEATURES + sum(CATEGORY_BUCKETS.values())


def text_features(texts: pa.Array) -> pa.Array:
    """Compute byte-class, word-shape and repetition features over each full text."""
    words = Words.split(texts)
    text_indices = words.owners()
    word_counts = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / word_counts

    vocabulary = words.spellings
    lengths = as_numpy(pc.utf8_length(vocabulary))
    stripped_words = pc.utf8_trim(vocabulary, string.punctuation)
    word_features = (
        np.minimum(lengths, 40) / 40,
        lengths <= 3,
        lengths > 24,
        as_numpy(pc.utf8_is_upper(vocabulary)) & (lengths > 1),
        ~as_numpy(pc.utf8_is_alpha(stripped_words)),
        lengths - as_numpy(pc.utf8_length(stripped_words)) > 1,
    )
    ratios = [mean_per_text(feature[words.codes]) for feature in word_features]

    # Put the text index in the high bits, so that sorting only reorders words or n-grams within each text.
    text_keys = text_indices << 32
    bounds = run_bounds(np.sort(text_keys | words.codes))
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, text_indices[bounds[:-1]], np.diff(bounds) - 1)
    distinct_counts = np.bincount(text_indices[bounds[:-1]], minlength=len(texts))
    ratios += [
        max_word_repeats / word_counts,
        1 - np.log1p(distinct_counts) / np.log1p(word_counts),
        1 / word_counts,
    ]
    ratios.append(mean_per_text(~changes(text_keys | words.codes)))
    ratios += [
        mean_per_text(~changes(np.sort(text_keys | hashes)))
        for hashes in _ngram_hashes(words)
    ]

    # The square root transform expands small ratios, where most of the variation lies.
    features = np.sqrt(
        np.column_stack([_byte_class_ratios(texts), *ratios]).clip(0), dtype=np.float32
    )
    return list_array(features.ravel(), np.full(len(texts), TEXT_FEATURES))


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1)
    for class_index, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_index
    data, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    class_counts = np.bincount(
        np.repeat(np.arange(len(texts)) * n_classes, sizes) + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    return class_counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None]


def _ngram_hashes(words: Words) -> list[np.ndarray]:
    """For each length in `NGRAM_LENGTHS`, return a 32-bit hash of the n-gram starting at every word."""
    max_length = max(NGRAM_LENGTHS)
    positions = np.arange(len(words.codes)) + max_length * words.owners()
    padded = np.zeros(len(positions) + max_length * (len(words.counts) + 1), np.uint64)
    padded[positions] = words.hashes()[words.codes]
    hashes = np.zeros(len(padded) - max_length, np.uint64)
    hashes_by_length = []
    for offset in range(max_length):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
        if offset + 1 in NGRAM_LENGTHS:
            hashes_by_length.append((hashes[positions] >> 32).astype(np.int64))
    return hashes_by_length


def page_metadata(columns: list[str]) -> Column:
    """Build an array of page size and line statistics, followed by the source and language hash buckets.

    No word content is used. ``n_chars``, ``source`` and ``lang`` are treated as null if not in ``columns``.
    """

    def col_or_null(name: str) -> Column:
        return col(name) if name in columns else lit(None)

    def compute_layout_features(line_lengths: Column) -> Column:
        def line_ratio(predicate) -> Column:
            return F.size(F.filter(line_lengths, predicate)) / F.size(line_lengths)

        n_chars = greatest(coalesce(col_or_null("n_chars"), length("text")), lit(0))
        sizes = (
            n_chars,
            F.size(line_lengths),
            array_max(line_lengths),
            array_min(line_lengths),
        )
        distinct_length_ratio = F.size(array_distinct(line_lengths)) / F.size(
            line_lengths
        )
        return array(
            *map(log1p, sizes),
            distinct_length_ratio,
            line_ratio(lambda n: n < 40),
            line_ratio(lambda n: n > 400)
        )

    line_lengths = transform(
        split(coalesce("text", lit("")), "\n"), lambda line: octet_length(line)
    )
    buckets = [
        pmod(xxhash64(col_or_null(name).cast("string")), lit(n))
        for name, n in CATEGORY_BUCKETS.items()
    ]
    return concat(
        transform(array(line_lengths), compute_layout_features)[0], array(*buckets)
    ).cast("array<float>")


def page_features(metadata: np.ndarray) -> np.ndarray:
    """Convert rows of `page_metadata` to features by one-hot encoding the category buckets."""
    buckets = metadata[:, PAGE_NUMERIC_FEATURES:].astype(np.int64).T
    one_hot = [
        np.eye(size)[bucket] for size, bucket in zip(CATEGORY_BUCKETS.values(), buckets)
    ]
    return np.hstack([metadata[:, :PAGE_NUMERIC_FEATURES], *one_hot])
