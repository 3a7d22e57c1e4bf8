"""Word shingles and their MinHash signatures, computed with one-permutation hashing.

Each shingle is hashed once and assigned to a signature bin, and each bin keeps its minimum hash. An empty
bin copies the first non-empty bin in its own random probe sequence. This is the optimal densification
scheme from Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (ICML 2017).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.arrays import (
    Words,
    changes,
    mix64,
    lengths_to_offsets,
    spread,
    utf8_bytes,
)

EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """One sorted set of 64-bit shingle hashes per text, concatenated in ``hashes`` with lengths ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles after ASCII lowercasing. A shorter text yields one shingle."""
        words = Words.split(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        text_indices, positions = spread(counts)
        # Zero-pad each text so that a short text still fills one shingle.
        padded = np.zeros(len(words.codes) + width * len(counts), np.uint64)
        padded[np.arange(len(words.codes)) + width * words.owners()] = words.hashes()[
            words.codes
        ]
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for step in range(width):
            window_hashes = mix64(
                window_hashes + padded[step : step + len(window_hashes)]
            )
        hashes = window_hashes[
            lengths_to_offsets(words.counts + width)[text_indices] + positions
        ]
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        is_distinct = changes(hashes) | (positions == 0)
        return cls(
            hashes[is_distinct],
            np.bincount(text_indices[is_distinct], minlength=len(counts)),
        )

    @classmethod
    def from_binary(cls, column: pa.Array) -> "ShingleSets":
        """Deserialize sets written by `to_binary`."""
        data, offsets = utf8_bytes(column)
        return cls(data.view("<u8"), np.diff(offsets) // 8)

    def to_binary(self) -> pa.Array:
        """Serialize each set to a binary value."""
        return pa.array(
            [self[index].tobytes() for index in range(len(self.sizes))], pa.binary()
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self._offsets[index] : self._offsets[index + 1]]

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def signatures(self, bins: int) -> np.ndarray:
        """Return one MinHash signature per set. The fraction of matching bins estimates Jaccard similarity."""
        sparse = np.full(len(self.sizes) * bins, EMPTY_BIN)
        np.minimum.at(
            sparse,
            self._owners() * bins + (self.hashes % bins).astype(np.int64),
            self.hashes,
        )
        sparse = sparse.reshape(-1, bins)
        dense = sparse.copy()
        rows, empty_bins = np.nonzero((sparse == EMPTY_BIN) & (self.sizes > 0)[:, None])
        probe_order = (
            mix64(np.arange(1, bins * bins + 1, dtype=np.uint64))
            .reshape(bins, bins)
            .argsort(axis=0)
        )
        for probe_bins in probe_order:
            dense[rows, empty_bins] = fill_values = sparse[rows, probe_bins[empty_bins]]
            rows = rows[fill_values == EMPTY_BIN]
            empty_bins = empty_bins[fill_values == EMPTY_BIN]
        return dense

    def band_keys(self, num_bands: int, band_size: int) -> np.ndarray:
        """Return one LSH bucket key per set and band. Keys are salted by band to keep bands separate."""
        signatures = self.signatures(num_bands * band_size).reshape(
            -1, num_bands, band_size
        )
        keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for position in range(band_size):
            keys = mix64(keys + signatures[:, :, position])
        return keys.view(np.int64)

    def parities(self, num_words: int) -> np.ndarray:
        """Return a parity bitmap of ``num_words`` 64-bit words per set, in which each shingle flips one bit.

        Common shingles cancel out, so the Hamming distance is a lower bound on the symmetric difference size.
        """
        bitmaps = np.zeros(len(self.sizes) * num_words, np.uint64)
        word_indices = self._owners() * num_words + (
            (self.hashes >> 6) % num_words
        ).astype(np.int64)
        np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (self.hashes & 63))
        return bitmaps.reshape(-1, num_words)


def symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values that occur in exactly one of two sorted, non-empty sets."""
    intersection_size = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return len(left) + len(right) - 2 * intersection_size
