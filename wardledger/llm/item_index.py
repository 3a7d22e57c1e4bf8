"""Approximate matching of test items in texts using pigeonhole filtering.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so every occurrence contains at least one
exact piece. An Aho-Corasick automaton finds all exact piece matches. Most hits are false positives, and
the same principle filters them cheaply: if an item's pieces are grouped, some group of ``g`` pieces has
at most ``g - 1`` edits. Each hit's group is therefore checked first, in one machine word and vectorised
across hits, and the full item is verified only if that passes. Neither filter has false negatives.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wardledger.llm.arrays import as_numpy, lengths_to_offsets, slices_by_size, spread
from wardledger.llm.myers import WORD_BITS, min_edit_distance, min_edit_distances

HIT_BATCH_SIZE = 8192
PIECES_PER_GROUP = 3
SPACE = ord(" ")
# The group filter compares only the low bits of each character, which can only add false positives.
ALPHABET_SIZE = 128

# Per piece: item index, end offset in the item, group index, end offset in the group,
# and the group's length and maximum edit count.
PIECE_DTYPE = np.dtype(
    [
        (name, np.int32)
        for name in ("item", "item_end", "group", "group_end", "length", "budget")
    ]
)


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point table that keeps letters, marks and digits and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = SPACE
    is_word_char = pc.match_substring_regex(
        pa.array(code_points.view("<U1")), r"[\pL\pM\pN]"
    )
    return np.where(as_numpy(is_word_char), code_points, SPACE).astype("<u4")


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of punctuation and whitespace into one space.

    Returns the concatenated code points and the offset of each text. Null texts are treated as empty.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    code_points = _build_normalization_table().take(
        np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le"), "<u4")
    )
    is_extra_space = code_points == SPACE
    is_extra_space[1:] &= code_points[:-1] == SPACE
    offsets = lengths_to_offsets([len(text) + 1 for text in lowered])
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class ItemIndex:
    """Search index for test items that allows up to ``edit_percent`` edits per hundred characters.

    Items are deduplicated after normalisation. Items shorter than ``min_chars`` are skipped.
    """

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: pa.Array,
        edit_percent: int,
        min_chars: int,
    ):
        code_points, offsets = normalise_texts(texts)
        joined_text = code_points.tobytes().decode("utf-32-le")
        ids_by_text = defaultdict(set)
        for item_id, (start, end) in zip(item_ids, pairwise(offsets)):
            if len(item := joined_text[start:end].strip()) >= min_chars:
                ids_by_text[item].add(item_id)
        self._items = [
            (item, ids, len(item) * edit_percent // 100)
            for item, ids in ids_by_text.items()
        ]

        postings_by_piece, groups = defaultdict(list), []
        for item_idx, (item, _, max_edits) in enumerate(self._items):
            bounds = [
                len(item) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            for group in np.array_split(
                np.arange(max_edits + 1), -(-(max_edits + 1) // PIECES_PER_GROUP)
            ):
                start = bounds[group[0]]
                end = min(bounds[group[-1] + 1], bounds[group[0]] + WORD_BITS)
                for piece in group:
                    posting = (
                        item_idx,
                        bounds[piece + 1],
                        len(groups),
                        bounds[piece + 1] - start,
                        end - start,
                        len(group) - 1,
                    )
                    postings_by_piece[item[bounds[piece] : bounds[piece + 1]]].append(
                        posting
                    )
                groups.append(item[start:end])

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings_by_piece):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._first_use = lengths_to_offsets(
            [len(postings) for postings in postings_by_piece.values()]
        )
        self._uses = np.array(
            [
                posting
                for postings in postings_by_piece.values()
                for posting in postings
            ],
            PIECE_DTYPE,
        )
        self._group_places = np.zeros(len(groups) * ALPHABET_SIZE, np.uint64)
        group_indices, positions = spread(
            np.array([len(group) for group in groups], np.int64)
        )
        symbols = (
            np.frombuffer("".join(groups).encode("utf-32-le"), "<u4") % ALPHABET_SIZE
        )
        np.bitwise_or.at(
            self._group_places,
            group_indices * ALPHABET_SIZE + symbols,
            np.uint64(1) << positions.astype(np.uint64),
        )

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, int]]]:
        """For each text, return ``(item_id, distance)`` for every item that matches within its edit limit."""
        code_points, offsets = normalise_texts(texts)
        joined_text = code_points.tobytes().decode("utf-32-le")
        candidates = defaultdict(set)
        for row, item, start in self._suspects(joined_text, code_points, offsets):
            candidates[row, item].add(start)

        matches = [[] for _ in range(len(texts))]
        for (row, item_idx), starts in candidates.items():
            item, item_ids, max_edits = self._items[item_idx]
            distance = max_edits + 1
            for low, high in _candidate_ranges(sorted(starts), len(item), max_edits):
                window = joined_text[
                    max(low, offsets[row]) : min(high, offsets[row + 1] - 1)
                ]
                distance = min(distance, min_edit_distance(item, window))
                if distance == 0:
                    break
            if distance <= max_edits:
                matches[row] += [(item_id, distance) for item_id in item_ids]
        return matches

    def _suspects(
        self, joined_text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated item start) for each hit that passes the group filter."""
        hits = self._automaton.iter(joined_text) if self._items else iter(())
        padding = (
            WORD_BITS
            + 2 * PIECES_PER_GROUP
            + int(self._uses["group_end"].max(initial=0))
        )
        symbols = np.pad((code_points % ALPHABET_SIZE).astype(np.uint8), padding)
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, HIT_BATCH_SIZE)), np.int64
            )
        ):
            last_positions = hit_batch[0::2]
            piece_ids = hit_batch[1::2]
            posting_counts = self._first_use[piece_ids + 1] - self._first_use[piece_ids]
            for chunk in slices_by_size(posting_counts, HIT_BATCH_SIZE):
                hit_idx, positions = spread(posting_counts[chunk])
                ends = last_positions[chunk][hit_idx] + 1
                postings = self._uses.take(
                    self._first_use[piece_ids[chunk]][hit_idx] + positions
                )
                windows = sliding_window_view(
                    symbols, (postings["length"] + 2 * postings["budget"]).max()
                )
                hit_windows = windows[
                    padding + ends - postings["group_end"] - postings["budget"]
                ]
                match_masks = self._group_places.take(
                    hit_windows.T.copy()
                    + postings["group"].astype(np.int64) * ALPHABET_SIZE
                )
                is_candidate = (
                    min_edit_distances(match_masks, postings["length"])
                    <= postings["budget"]
                )
                ends = ends[is_candidate]
                postings = postings[is_candidate]
                rows = np.searchsorted(offsets, ends) - 1
                yield from zip(
                    rows.tolist(),
                    postings["item"].tolist(),
                    (ends - postings["item_end"]).tolist(),
                )


def _candidate_ranges(
    starts: list[int], item_length: int, max_edits: int
) -> list[list[int]]:
    """Return the text ranges an item could span if it begins near one of the sorted ``starts``."""
    ranges: list[list[int]] = []
    for start in starts:
        if not ranges or start - max_edits > ranges[-1][0] + item_length:
            ranges.append([start - max_edits, 0])
        ranges[-1][1] = start + item_length + max_edits
    return ranges
