"""NumPy and Arrow helpers for processing record batches within a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in slices of roughly this size to bound the memory used by temporary arrays.
SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most their last item."""
    for start, stop in pairwise(
        run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of roughly ``limit`` bytes each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def release_memory() -> None:
    """Release unused pool memory. Workers are reused across tasks and would retain their peak allocations."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to NumPy, copying only if its layout requires it."""
    return column.to_numpy(zero_copy_only=False)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per value of ``key``. The input must be sorted by ``key``."""

    def iter_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = as_numpy(batch[key])
            for start, stop in pairwise(run_bounds(keys).tolist()):
                yield keys[start], batch.slice(start, stop - start)

    for _, group in groupby(iter_chunks(), key=lambda pair: pair[0]):
        chunks = [chunk for _, chunk in group]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        spellings: The vocabulary of distinct words.
        codes: The flattened words of all texts, as indices into ``spellings``.
        counts: The number of words in each text.
    """

    spellings: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        non_empty = pc.greater(pc.binary_length(words), 0)
        row_ids = as_numpy(word_lists.value_parent_indices().filter(non_empty))
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            as_numpy(encoded.indices),
            np.bincount(row_ids, minlength=len(texts)),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        vocabulary = as_numpy(self.spellings.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
