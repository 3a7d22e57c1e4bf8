"""A sparse suffix array for finding all occurrences of every fixed-length window.

A window's *anchor* is the position of its minimizer, the k-gram with the smallest hash. Equal windows
have their anchors at the same offset, and adjacent windows usually share one, so only suffixes starting
at anchors are sorted (about one in eighteen for 50-byte windows). Each suffix is truncated at the end
of its last window and stores the preceding context back to the start of its first window. Two windows
are equal if and only if their suffixes and contexts match over the extent of the window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from wardledger.llm.arrays import changes, mix64, lengths_to_offsets, run_bounds, spread
from wardledger.llm.loser_tree import merge_runs

# A suffix's start position, the backward and forward extent of its windows, and whether it is a single
# window split from a skewed anchor.
POSITION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("back", "u1"),
        ("forward", "u1"),
        ("detached", "?"),
    ]
)
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("end", "<u4")])
MAX_WINDOW = 250
COMPARISON_BATCH_SIZE = 1 << 14


def anchor_length(window: int) -> int:
    """Return the k-gram length used to select a window's anchor."""
    return max(1, window // 3)


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes, one per row. ``keys`` and the reversed ``contexts`` are zero-padded to fixed widths."""

    keys: np.ndarray
    contexts: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    @property
    def window(self) -> int:
        return self.keys.shape[1]

    def take(self, rows: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.keys.take(rows, axis=0),
            self.contexts.take(rows, axis=0),
            self.places.take(rows),
        )

    def cut(self, start: int, stop: int) -> "Suffixes":
        return Suffixes(
            self.keys[start:stop], self.contexts[start:stop], self.places[start:stop]
        )

    @classmethod
    def joined(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        columns = zip(*((part.keys, part.contexts, part.places) for part in parts))
        return cls(*map(np.concatenate, columns))

    @classmethod
    def of_pieces(
        cls, segments: Sequence[tuple[int, int, np.ndarray]], window: int
    ) -> "Suffixes":
        """Extract anchored suffixes from ``(doc_id, offset, bytes)`` segments of at least ``window`` bytes."""
        doc_ids, doc_offsets, contents = zip(*segments)
        num_candidates = window - anchor_length(window) + 1
        offsets = lengths_to_offsets([len(content) for content in contents])
        padding = np.zeros(window, np.uint8)
        padded = np.concatenate([padding, *contents, padding])

        anchors = _find_anchors(
            padded[window:-1], anchor_length(window), num_candidates
        )
        anchors[(offsets[1:, None] - np.arange(1, window)).ravel()] = -1
        bounds = run_bounds(anchors)
        is_valid = anchors[bounds[:-1]] >= 0
        first_window = bounds[:-1][is_valid]
        last_window = bounds[1:][is_valid] - 1
        starts = anchors[first_window]

        segment_ids = np.searchsorted(offsets, starts, side="right") - 1
        positions = np.zeros(len(starts), POSITION_DTYPE)
        positions["doc_id"], positions["start"] = (
            np.array(doc_ids)[segment_ids],
            starts + (doc_offsets - offsets[:-1])[segment_ids],
        )
        positions["back"], positions["forward"] = (
            starts - first_window,
            last_window + window - starts,
        )
        keys = sliding_window_view(padded, window)[starts + window]
        contexts = sliding_window_view(padded[::-1].copy(), num_candidates - 1)[
            len(padded) - window - starts
        ]
        return cls(
            keys * _prefix_mask(positions["forward"], window),
            contexts * _prefix_mask(positions["back"], num_candidates - 1),
            positions,
        )

    def anchor_strings(self) -> np.ndarray:
        """Return the anchor k-gram at the start of each suffix."""
        return _as_strings(self.keys[:, : anchor_length(self.window)])

    def route_hashes(self) -> np.ndarray:
        """Return partitioning hashes, which are equal for all suffixes that may share a window."""
        hashes = _row_hashes(self.keys[:, : anchor_length(self.window)])
        is_detached = self.places["detached"]
        hashes[is_detached] = _row_hashes(self.keys[is_detached])
        return hashes

    def detach(self, is_skewed: np.ndarray) -> "Suffixes":
        """Explode each suffix flagged by ``is_skewed`` into one row per window, to partition them independently."""
        if not is_skewed.any():
            return self
        skewed = self.take(np.flatnonzero(is_skewed))
        window = self.window
        context_lengths = skewed.places["back"].astype(np.int64)
        rows, window_offsets = spread(
            context_lengths + skewed.places["forward"] - window + 1
        )
        back = context_lengths[rows] - window_offsets
        texts = np.hstack([skewed.contexts[:, ::-1], skewed.keys])
        keys = sliding_window_view(texts, window, axis=1)[
            rows, skewed.contexts.shape[1] - back
        ]
        positions = skewed.places[rows]
        positions["start"] = positions["start"] - back
        positions["back"], positions["forward"], positions["detached"] = 0, window, True
        windows = Suffixes(
            keys, np.zeros((len(rows), skewed.contexts.shape[1]), np.uint8), positions
        )
        return Suffixes.joined([self.take(np.flatnonzero(~is_skewed)), windows])

    def sorted_once(self) -> tuple["Suffixes", np.ndarray]:
        """Sort the suffixes, dropping those that occur under a lower ``doc_id`` with the same context and extent.

        All windows of the dropped suffixes are known duplicates, so their spans are returned as well.
        """
        order, bounds = self._order_and_copies()
        is_duplicate = _has_earlier_document(bounds, self.places["doc_id"][order])
        duplicates = self.places[order[is_duplicate]]
        return self.take(order[~is_duplicate]), _build_spans(
            duplicates, duplicates["back"], duplicates["forward"]
        )

    def _order_and_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort indices and the boundaries of each group of equal suffixes in that order."""
        extents = self.places["back"], self.places["forward"]
        sort_keys = _as_strings(np.column_stack([self.keys, self.contexts, *extents]))
        order = sort_keys.argsort(kind="stable")
        is_boundary = np.ones(len(self) + 1, bool)
        for start in range(0, len(self), COMPARISON_BATCH_SIZE):
            batch = sort_keys[order[start : start + COMPARISON_BATCH_SIZE + 1]]
            is_boundary[start + 1 : start + len(batch)] = batch[1:] != batch[:-1]
        return order, np.flatnonzero(is_boundary)


def front_code(run: Suffixes) -> bytes:
    """Compress a sorted run, omitting the prefix that each key shares with the previous key."""
    positions, window = run.places, run.window
    lcp = common_prefix_lengths(run.keys)
    tails = run.keys[
        _prefix_mask(positions["forward"], window) & ~_prefix_mask(lcp, window)
    ]
    # Contexts are stored in reading order, so that they compress together with the tails.
    contexts = run.contexts[_prefix_mask(positions["back"], run.contexts.shape[1])][
        ::-1
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [len(run).to_bytes(4, "little")]
    for section in (
        lcp,
        positions.view(np.uint8).reshape(len(run), -1).T,
        np.concatenate([tails, contexts]),
    ):
        chunks += [
            compressor.compress(section.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def merge_front_coded(
    runs: Sequence[bytes], window: int
) -> tuple[Suffixes, np.ndarray]:
    """Merge front-coded runs and return the merged run with its longest common prefix (LCP) array.

    The result is still front-coded. Use `restore_prefixes` to reconstruct the full keys.
    """
    lengths = np.array([int.from_bytes(run[:4], "little") for run in runs])
    count = lengths.sum()
    context_width = window - anchor_length(window)
    keys = np.zeros((count, window), np.uint8)
    contexts = np.zeros((count, context_width), np.uint8)
    unmerged = Suffixes(keys, contexts, np.empty(count, POSITION_DTYPE))
    lcp = np.empty(count, np.uint8)
    for run, start, length in zip(runs, lengths_to_offsets(lengths), lengths):
        data = np.frombuffer(
            zstandard.ZstdDecompressor().decompressobj().decompress(run[4:]), np.uint8
        )
        run_lcp, byte_planes, text = np.split(
            data, [length, length * (1 + POSITION_DTYPE.itemsize)]
        )
        part, lcp[start : start + length] = unmerged.cut(start, start + length), run_lcp
        part.places.view(np.uint8).reshape(length, -1)[:] = byte_planes.reshape(
            -1, length
        ).T
        tail_mask = _prefix_mask(part.places["forward"], window) & ~_prefix_mask(
            run_lcp, window
        )
        part.keys[tail_mask], context_bytes = np.split(
            text, [np.count_nonzero(tail_mask)]
        )
        part.contexts[_prefix_mask(part.places["back"], context_width)] = context_bytes[
            ::-1
        ]
    order, lcp = merge_runs(keys, lcp, lengths)
    return unmerged.take(order), lcp


def restore_prefixes(run: Suffixes, lcp: np.ndarray) -> Suffixes:
    """Reconstruct the full keys of a front-coded run."""
    rows = np.arange(len(run))
    columns = [
        run.keys[np.maximum.accumulate(rows * (lcp <= offset)), offset]
        for offset in range(run.window)
    ]
    return Suffixes(np.column_stack(columns), run.contexts, run.places)


def repeated_spans(run: Suffixes, lcp: np.ndarray) -> np.ndarray:
    """Return the spans of windows that also occur under a lower ``doc_id``, given a sorted run and its LCP array."""
    window = run.window
    forward = np.minimum(_max_neighbour_prefix(lcp), run.places["forward"])
    rows = np.flatnonzero(forward + run.places["back"] >= window)
    if len(rows) == 0:
        return np.empty(0, SPAN_DTYPE)
    lcp = np.minimum.reduceat(lcp[: rows[-1] + 1], np.append(0, rows[:-1] + 1))
    positions = run.places[rows]
    contexts = run.contexts[rows]
    forward = forward[rows]

    # Sort the contexts within each anchor group to compute backward match lengths.
    anchor_ids = np.cumsum(lcp < anchor_length(window))
    context_order = _as_strings(
        np.hstack([anchor_ids.astype(">u4").view(np.uint8).reshape(-1, 4), contexts])
    ).argsort(kind="stable")
    context_lcp = common_prefix_lengths(contexts[context_order]) * ~changes(anchor_ids)
    context_rank = np.argsort(context_order)
    back = np.minimum(
        _max_neighbour_prefix(context_lcp)[context_rank], positions["back"]
    )

    removed_back, removed_forward = np.zeros((2, len(rows)), np.uint8)
    for offset in range(contexts.shape[1] + 1):
        candidates = np.flatnonzero((back >= offset) & (forward >= window - offset))
        key_groups = np.cumsum(lcp < window - offset)
        context_groups = np.cumsum(context_lcp < offset)
        group_ids = (
            key_groups[candidates] << 32 | context_groups[context_rank[candidates]]
        )
        order = group_ids.argsort(kind="stable")
        duplicates = candidates[order][
            _has_earlier_document(
                run_bounds(group_ids[order]), positions["doc_id"][candidates[order]]
            )
        ]
        removed_back[duplicates] = offset
        removed_forward[duplicates] = np.maximum(
            removed_forward[duplicates], window - offset
        )
    has_match = removed_forward > 0
    return _build_spans(
        positions[has_match], removed_back[has_match], removed_forward[has_match]
    )


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.uint8)


def union_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document and return them in sorted order."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    doc_offsets = np.cumsum(changes(spans["doc_id"])) << 33
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    group_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(-1, running_max_end)[:-1]
    )
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _find_anchors(data: np.ndarray, length: int, num_candidates: int) -> np.ndarray:
    """For each position, locate the ``length``-byte minimizer among the next ``num_candidates`` k-grams."""
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32).take(data)
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * np.uint32(0x9E3779B1) + hashes[step:]
        hashes ^= hashes >> 15
        covered += step
    ranks = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    return ranks & (1 << 31) - 1


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask selecting the first ``lengths`` columns of each row."""
    return np.tri(width + 1, width, -1, dtype=bool).take(lengths, axis=0)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = mix64(hashes + word)
    return hashes


def _max_neighbour_prefix(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], 0), dtype=np.int64)


def _has_earlier_document(bounds: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag rows whose group, delimited by ``bounds``, contains a lower ``doc_id``."""
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
    )


def _build_spans(
    positions: np.ndarray, back: np.ndarray, forward: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(positions), SPAN_DTYPE)
    spans["doc_id"], spans["start"], spans["end"] = (
        positions["doc_id"],
        positions["start"] - back,
        positions["start"] + forward,
    )
    return union_spans(spans)
