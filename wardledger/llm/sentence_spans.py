"""Passage deduplication using a sliding window of sentences.

A span of consecutive sentences starts at every sentence. All spans are hashed and joined across the
corpus. The first occurrence of each, by ``doc_id`` and then position, is kept, and every sentence covered
by a later occurrence is removed.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, collect_list, count

from wardledger.llm.arrays import as_numpy, text_slices
from wardledger.llm.frames import deduplicate_by_id, stored, working_tables
from wardledger.operators.skew import lookup_join
from wardledger.shipping import ship_package

# A sentence ends at a line break, at a full-width terminator, or at a terminator followed by whitespace.
SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*\s)\s*""")
DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_sentences": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class SpanSettings:
    """Window size settings for the spans that start at each sentence.

    Attributes:
        sentences: Number of sentences in a span.
        min_chars: A span with fewer characters is extended with more sentences, since a few very short
            sentences can repeat by chance. If the text ends first, no span is emitted.
        enough_chars: If fewer sentences reach this many characters, they are emitted in addition to the
            full span, so that a passage of one or two very long sentences is also detected.
    """

    sentences: int = 3
    min_chars: int = 60
    enough_chars: int = 200

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 0 <= self.min_chars <= self.enough_chars:
            raise ValueError(
                "a span needs a sentence, and min_chars must not exceed enough_chars"
            )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that joining them restores the input."""
    starts = [
        0,
        *(
            match.end()
            for match in SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
        ),
    ]
    return [
        text[start:end]
        for start, end in zip(starts, [*starts[1:], len(text)])
        if start < end
    ]


def sentence_spans(
    sentences: list[str], settings: SpanSettings
) -> Iterator[tuple[int, int, str]]:
    """Yield each span's start and exclusive stop sentence index, and its case- and whitespace-normalised text."""
    normalised = [" ".join(sentence.lower().split()) for sentence in sentences]
    offsets = [0, *accumulate(map(len, normalised))]
    for start in range(len(normalised)):
        min_stop = bisect_left(offsets, offsets[start] + settings.min_chars, start + 1)
        early_stop = bisect_left(
            offsets, offsets[start] + settings.enough_chars, start + 1
        )
        full_stop = max(min_stop, start + settings.sentences)
        for stop in (early_stop, full_stop) if early_stop < full_stop else (full_stop,):
            if stop <= len(normalised):
                yield start, stop, " ".join(normalised[start:stop])


def remove_repeated_spans(
    documents: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, the deduplicated ``text``, ``n_sentences`` and ``n_removed``.

    Spans are computed on the original input and compared by 128-bit hash, ignoring case and whitespace.
    Duplicates within a document are removed too. The remaining text is preserved byte for byte.

    A null text stays null, and null or blank texts have no sentences. Rows with the same id are
    deduplicated, keeping the maximum text. Rows with a null id are excluded from matching and keep their
    full text. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_id(documents, "doc_id", "text")
    ship_package(spark)
    with working_tables(spark, "sentence-spans") as store:
        schema = (
            "doc_id long, high long, low long, first int, stop int, seen_above boolean"
        )
        spans = store(
            documents.dropna().mapInArrow(partial(_hash_spans, settings), schema),
            "spans",
        )
        distinct_doc_spans = spans.filter("NOT seen_above")
        first_occurrences = distinct_doc_spans.groupBy("high", "low").agg(
            F.min("doc_id").alias("owner"), count("*").alias("documents")
        )
        first_occurrences = store(
            first_occurrences.filter("documents > 1").drop("documents"), "owners"
        )
        cross_doc_duplicates = lookup_join(
            distinct_doc_spans,
            first_occurrences,
            ["high", "low"],
            "inner",
            spread_by=["doc_id"],
        ).filter("doc_id > owner")
        repeats = (
            cross_doc_duplicates.drop("owner")
            .unionByName(spans.filter("seen_above"))
            .groupBy("doc_id")
            .agg(collect_list(array("first", "stop")).alias("repeats"))
        )
        repeats = stored(repeats, "repeated-spans")
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "text string, n_sentences long, n_removed long"
    )
    joined = documents.join(repeats, "doc_id", "left")
    return joined.select(
        "doc_id", remove_spans_udf("text", "repeats").alias("cut")
    ).select("doc_id", "cut.*")


def _hash_spans(
    settings: SpanSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash every span and flag those that occur earlier in the same document."""
    for sub_batch in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        digests, span_metadata = [], []
        for doc_id, text in zip(
            sub_batch["doc_id"].to_pylist(), sub_batch["text"].to_pylist()
        ):
            seen = set()
            for start, stop, span in sentence_spans(split_sentences(text), settings):
                digest = xxhash.xxh3_128_digest(span)
                digests.append(digest)
                span_metadata += doc_id, start, stop, digest in seen
                seen.add(digest)
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        doc_ids, starts, stops, seen_in_doc = (
            np.array(span_metadata, np.int64).reshape(-1, 4).T
        )
        columns = [
            doc_ids,
            high,
            low,
            starts.astype(np.int32),
            stops.astype(np.int32),
            seen_in_doc.astype(bool),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "high", "low", "first", "stop", "seen_above"]
        )


def _remove_spans_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    sub_batches = (
        map(_remove_spans, texts[rows].to_pylist(), repeats[rows])
        for rows in text_slices(texts)
    )
    return pa.concat_arrays(
        [pa.array(list(sub_batch), DEDUP_RESULT_TYPE) for sub_batch in sub_batches]
    )


def _remove_spans(
    text: str | None, repeats: pa.ListScalar
) -> tuple[str | None, int, int]:
    if not text or text.isspace():
        return text, 0, 0
    sentences = split_sentences(text)
    if not repeats.is_valid:
        return text, len(sentences), 0
    for start, stop in as_numpy(repeats.values.flatten()).reshape(-1, 2).tolist():
        sentences[start:stop] = [""] * (stop - start)
    return "".join(sentences), len(sentences), sentences.count("")
