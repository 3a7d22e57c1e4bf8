"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the suffixes of its own texts, range-partitions them and emits one front-coded run per
range. A loser tree merges each range's runs and yields the longest common prefix (LCP) of adjacent
suffixes, which is used to find duplicates. Based on Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (IPDPS 2020). Hash collisions cannot affect the result: hashes
only select and partition the representative suffixes, while equality is checked on the bytes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from wardledger.llm.arrays import (
    as_numpy,
    iter_groups,
    list_array,
    mix64,
    run_bounds,
    struct_array,
    text_slices,
    utf8_bytes,
)
from wardledger.llm.frames import (
    deduplicate_by_id,
    shuffle_partitions,
    stored,
    working_tables,
)
from wardledger.llm.suffixes import (
    MAX_WINDOW,
    SPAN_DTYPE,
    Suffixes,
    anchor_length,
    front_code,
    merge_front_coded,
    union_spans,
    repeated_spans,
    restore_prefixes,
)
from wardledger.shipping import ship_package

# Extract suffixes from this many bytes at a time, so the working set fits in the CPU cache.
CHUNK_BYTES = 1 << 17
# Approximate number of suffixes sampled per range to choose boundaries. Only affects load balance.
SAMPLES_PER_RANGE = 256
# Number of hash slots used to flag skewed anchors. Bounds the data that is collected and broadcast.
CROWDED_SLOTS = 1 << 22
RUN_SCHEMA = "range long, run binary, spans binary"


@dataclass(frozen=True)
class SuffixSettings:
    """Duplicate threshold and sort partitioning settings. Only ``min_bytes`` affects the result.

    Attributes:
        min_bytes: Minimum length of a duplicate substring to remove.
        task_suffixes: Approximate number of suffixes a task sorts or merges at once (about 300 bytes each).
        fan_out: Maximum number of ranges a sorted run is split into. A corpus with more ranges than this
            is merged in multiple passes to keep runs long.
    """

    min_bytes: int = 50
    task_suffixes: int = 400_000
    fan_out: int = 8192

    def __post_init__(self) -> None:
        if (
            not 2 <= self.min_bytes <= MAX_WINDOW
            or self.task_suffixes < 1
            or self.fan_out < 2
        ):
            raise ValueError(
                f"min_bytes must be from 2 to {MAX_WINDOW}, and the sizes positive"
            )


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns each suffix to a range.

    Attributes:
        passes: Number of shuffle passes. Each pass splits every range into ``fan_out`` subranges.
        splitters: Anchor strings used as range boundaries in the first pass. Later passes, and the
            windows of skewed anchors, are hash-partitioned.
        crowded: Hash slots of skewed anchors, each frequent enough to fill much of a range.
    """

    settings: SuffixSettings
    passes: int
    fan_out: int
    splitters: np.ndarray
    crowded: np.ndarray

    def relieve(self, suffixes: Suffixes) -> Suffixes:
        """Split suffixes with skewed anchors into individual windows."""
        if len(self.crowded) == 0:
            return suffixes
        return suffixes.detach(np.isin(_slots(suffixes), self.crowded))

    def runs(
        self, suffixes: Suffixes, spans: np.ndarray, parent: int, pass_no: int
    ) -> pa.RecordBatch:
        """Partition sorted suffixes of range ``parent`` into front-coded runs, forwarding known ``spans``."""
        range_ids = (
            mix64(suffixes.route_hashes() + np.uint64(pass_no)) % self.fan_out
        ).astype(np.int64)
        if pass_no == 0:
            splitter_range_ids = np.searchsorted(
                self.splitters, suffixes.anchor_strings()
            )
            range_ids = np.where(
                suffixes.places["detached"], range_ids, splitter_range_ids
            )
        order = range_ids.argsort(kind="stable")
        bounds = run_bounds(range_ids[order])
        return pa.record_batch(
            {
                "range": parent * self.fan_out + range_ids[order[bounds[:-1]]],
                "run": [
                    front_code(suffixes.take(order[start:stop]))
                    for start, stop in pairwise(bounds)
                ],
                "spans": [
                    part.tobytes() for part in np.array_split(spans, len(bounds) - 1)
                ],
            }
        )


def remove_repeated_bytes(
    documents: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a lower ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, as ``[start, end)``)
    and ``kept``, the remaining bytes. Texts are treated as UTF-8 bytes, so a span can split a character.
    Matches use the original input and never cross document boundaries. Repeats within a document are kept.

    Null text is treated as empty. Rows with the same id are deduplicated, keeping the maximum text.
    Rows with a null id are excluded from matching and left intact. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = deduplicate_by_id(documents, "doc_id", "text").select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("bytes")
    )
    eligible_texts = texts.filter(
        col("doc_id").isNotNull() & (length("bytes") >= settings.min_bytes)
    )
    # The collected list is bounded because a document has at most one span per byte.
    spans_by_doc = (
        _find_repeated_spans(eligible_texts, settings)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("span").alias("found"))
    )
    remove_spans = arrow_udf(
        _remove_spans_batch, "spans array<struct<start: long, end: long>>, kept binary"
    )
    return (
        texts.join(stored(spans_by_doc, "repeated-bytes"), "doc_id", "left")
        .select(
            "doc_id",
            length("bytes").cast("long").alias("n_bytes"),
            remove_spans("bytes", "found").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _find_repeated_spans(texts: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Return (``doc_id``, ``span``) rows covering all duplicates, with spans packed as ``start << 32 | end``."""
    partitioner = _build_partitioner(texts, settings)
    broadcast_partitioner = texts.sparkSession.sparkContext.broadcast(partitioner)
    num_tasks = shuffle_partitions(texts)

    def shuffle_runs(runs: DataFrame, merges_per_range: int) -> DataFrame:
        merge_id = col("range") * merges_per_range + pmod(
            xxhash64("run"), lit(merges_per_range)
        )
        shuffled = runs.withColumn("merge", merge_id).repartitionById(
            num_tasks, (col("merge") % num_tasks).cast("int")
        )
        return shuffled.sortWithinPartitions("merge")

    runs = texts.mapInArrow(
        partial(_build_initial_runs, broadcast_partitioner), RUN_SCHEMA
    )
    for pass_no in range(1, partitioner.passes):
        shuffled_runs = shuffle_runs(
            runs, partitioner.fan_out ** (partitioner.passes - pass_no)
        )
        runs = shuffled_runs.mapInArrow(
            partial(_repartition_runs, broadcast_partitioner, pass_no), RUN_SCHEMA
        )
    return shuffle_runs(runs, 1).mapInArrow(
        partial(_resolve_final_spans, settings.min_bytes), "doc_id long, span long"
    )


def _build_partitioner(texts: DataFrame, settings: SuffixSettings) -> RangePartitioner:
    """Derive the range count from the corpus size, and the range boundaries from evenly spaced samples."""
    window = settings.min_bytes
    snippet_bytes = 4 * settings.min_bytes
    bytes_per_suffix = (window - anchor_length(window) + 2) / 2
    total_bytes = texts.agg(F.sum(length("bytes"))).first()[0] or 0
    num_ranges = max(
        math.ceil(total_bytes / bytes_per_suffix / settings.task_suffixes),
        shuffle_partitions(texts),
        2,
    )
    num_passes = math.ceil(math.log(num_ranges, settings.fan_out))
    fan_out = math.ceil(num_ranges ** (1 / num_passes))

    stride = max(
        snippet_bytes,
        int(
            total_bytes
            * (snippet_bytes - window)
            / bytes_per_suffix
            / (num_ranges * SAMPLES_PER_RANGE)
        ),
    )
    # An anchor is skewed if it fills half a range, after allowing for hash collisions in its slot.
    skew_threshold = (
        SAMPLES_PER_RANGE // 2 + 2 * num_ranges * SAMPLES_PER_RANGE // CROWDED_SLOTS
    )
    with working_tables(texts.sparkSession, "suffix-sample") as store:
        sample = store(_sample_suffixes(texts, window, snippet_bytes, stride), "sample")
        anchor_sample = (
            sample.orderBy("lot")
            .limit(fan_out * SAMPLES_PER_RANGE // 2)
            .select("anchor")
            .toArrow()
        )
        skewed_slots = (
            sample.groupBy("slot")
            .count()
            .filter(col("count") > skew_threshold)
            .toArrow()
        )
    anchors = np.sort(
        np.array(
            anchor_sample["anchor"].to_pylist() or [b""], f"S{anchor_length(window)}"
        )
    )
    splitters = anchors[np.arange(1, fan_out) * len(anchors) // fan_out]
    return RangePartitioner(
        settings, num_passes, fan_out, splitters, skewed_slots["slot"].to_numpy()
    )


def _sample_suffixes(
    texts: DataFrame, window: int, snippet_bytes: int, stride: int
) -> DataFrame:
    """Sample a snippet every ``stride`` bytes. Return each suffix's ``anchor``, ``slot`` and random key ``lot``."""
    first_start = pmod(xxhash64("doc_id"), lit(stride)) + 1
    last_start = length("bytes") - window + 1
    starts = sequence(first_start, last_start.cast("long"), lit(stride).cast("long"))
    snippets = transform(
        starts, lambda start: substring("bytes", start.cast("int"), snippet_bytes)
    )
    return (
        texts.filter(first_start <= last_start)
        .select("doc_id", explode(snippets).alias("bytes"))
        .mapInArrow(
            partial(_build_sample_batches, window),
            "anchor binary, slot int, text binary",
        )
        # Suffixes are deduplicated before the shuffle, so deduplicate the sample too.
        .distinct()
        .select("anchor", "slot", xxhash64("text").alias("lot"))
    )


def _slots(suffixes: Suffixes) -> np.ndarray:
    return (suffixes.route_hashes() % CROWDED_SLOTS).astype(np.int32)


def _iter_suffix_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Suffixes]:
    """Yield the suffixes of all texts in chunks. Long texts are split so each window is in exactly one segment."""
    segments, size = [], 0
    for batch in batches:
        data, offsets = utf8_bytes(batch["bytes"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            for offset in range(start, end - window + 1, CHUNK_BYTES):
                content = data[offset : min(end, offset + CHUNK_BYTES + window - 1)]
                segments.append((doc_id, offset - start, content))
                size += len(content)
                if size >= CHUNK_BYTES:
                    yield Suffixes.of_pieces(segments, window)
                    segments, size = [], 0
    if segments:
        yield Suffixes.of_pieces(segments, window)


def _build_sample_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_suffix_chunks(batches, window):
        texts = [row.tobytes() for row in np.hstack([chunk.keys, chunk.contexts])]
        yield pa.record_batch(
            {
                "anchor": chunk.anchor_strings().tolist(),
                "slot": _slots(chunk),
                "text": texts,
            }
        )


def _build_initial_runs(
    shared_layout: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitioner: RangePartitioner = shared_layout.value
    chunks = map(
        partitioner.relieve,
        _iter_suffix_chunks(batches, partitioner.settings.min_bytes),
    )

    def fill_sort_buffer(first: Suffixes) -> Suffixes:
        parts, size = [first], len(first)
        while size < partitioner.settings.task_suffixes and (
            chunk := next(chunks, None)
        ):
            parts.append(chunk)
            size += len(chunk)
        return Suffixes.joined(parts)

    return (
        partitioner.runs(*fill_sort_buffer(first).sorted_once(), parent=0, pass_no=0)
        for first in chunks
    )


def _merge_group_runs(
    group: pa.RecordBatch, window: int
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Return a group's merged run, LCP array and forwarded spans. The order is deterministic across retries."""
    spans = union_spans(np.frombuffer(b"".join(group["spans"].to_pylist()), SPAN_DTYPE))
    return *merge_front_coded(sorted(group["run"].to_pylist()), window), spans


def _repartition_runs(
    shared_layout: Broadcast, pass_no: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitioner: RangePartitioner = shared_layout.value
    for group in iter_groups(batches, "merge"):
        run, lcp, known_spans = _merge_group_runs(group, partitioner.settings.min_bytes)
        suffixes, new_spans = restore_prefixes(run, lcp).sorted_once()
        yield partitioner.runs(
            suffixes,
            np.concatenate([known_spans, new_spans]),
            group["range"][0].as_py(),
            pass_no,
        )


def _resolve_final_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def resolve_group(group: pa.RecordBatch) -> pa.RecordBatch:
        run, lcp, known_spans = _merge_group_runs(group, window)
        spans = np.concatenate([known_spans, repeated_spans(run, lcp)])
        packed = spans["start"].astype(np.int64) << 32 | spans["end"]
        return pa.record_batch({"doc_id": spans["doc_id"].copy(), "span": packed})

    return map(resolve_group, iter_groups(batches, "merge"))


def _remove_spans_batch(texts: pa.Array, found: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans_slice(texts[rows], found[rows]) for rows in text_slices(texts)]
    )


def _remove_spans_slice(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Return each text's merged spans and the bytes that remain after removing them."""
    packed = as_numpy(found.flatten())
    spans = np.empty(len(packed), SPAN_DTYPE)
    spans["doc_id"] = np.repeat(
        np.arange(len(texts)), as_numpy(found.value_lengths().fill_null(0))
    )
    spans["start"], spans["end"] = packed >> 32, packed & 0xFFFFFFFF
    spans = union_spans(spans)
    starts = spans["start"].tolist()
    ends = spans["end"].tolist()
    bounds = np.searchsorted(spans["doc_id"], np.arange(len(texts) + 1))
    remaining_bytes = [
        b"".join(
            text[start:end]
            for start, end in zip([0, *ends[low:high]], [*starts[low:high], None])
        )
        for text, (low, high) in zip(texts.to_pylist(), pairwise(bounds.tolist()))
    ]
    span_structs = struct_array(
        start=pa.array(starts, pa.int64()), end=pa.array(ends, pa.int64())
    )
    return struct_array(
        spans=list_array(span_structs, np.diff(bounds)),
        kept=pa.array(remaining_bytes, pa.binary()),
    )
