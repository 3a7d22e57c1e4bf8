"""K-way merge of sorted string runs using an LCP-aware loser tree.

Each node stores the length of the longest common prefix (LCP) of its loser and the string that beat it.
When two strings' LCPs are both relative to the last string output, the one with the longer LCP sorts
first, so most comparisons read no string data. Ties are resolved starting at the first unknown byte.
Based on Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (Algorithmica, 2017).
"""

from array import array

import numpy as np

from wardledger.llm.arrays import lengths_to_offsets

EXHAUSTED = -1


def merge_runs(
    keys: np.ndarray, lcps: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of ``keys`` in sorted order, and each row's LCP length with its predecessor.

    Args:
        keys: Concatenated sorted, non-empty runs, with one row of bytes per string. The prefix that
            a row shares with its predecessor is never read, so front-coded rows need not be decoded.
        lcps: Length of that prefix for each row; 0 for the first row of a run.
        run_lengths: Number of rows in each run.
    """
    num_rows, width = keys.shape
    if len(run_lengths) <= 1:
        return np.arange(num_rows), lcps
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    # Append the run id so that rows from different runs never compare equal and the merge is stable.
    tagged_keys = np.hstack(
        [
            keys,
            run_ids.astype(">u4").view(np.uint8).reshape(num_rows, 4),
            np.zeros((num_rows, 1), np.uint8),
        ]
    )
    tagged_lcps = np.where(lcps == width, width + 4, lcps.astype(np.int64))
    # Offset-value coding: pack the LCP length and the next byte so that smaller strings get larger codes.
    codes = tagged_lcps << 8 | 255 - tagged_keys[np.arange(num_rows), tagged_lcps]
    run_starts = lengths_to_offsets(run_lengths)[:-1]
    run_heads = list(zip(run_starts.tolist(), codes[run_starts].tolist()))
    codes[run_starts] = EXHAUSTED
    successor_codes = memoryview(np.append(codes, EXHAUSTED))
    order, merged_codes = _run_tournament(
        tagged_keys.tobytes(),
        tagged_keys.shape[1],
        successor_codes,
        memoryview(run_ids),
        run_heads,
    )
    return np.asarray(order), np.minimum(np.asarray(merged_codes) >> 8, width).astype(
        lcps.dtype
    )


def _run_tournament(
    key_bytes: bytes,
    width: int,
    codes: memoryview,
    run_ids: memoryview,
    run_heads: list[tuple[int, int]],
) -> tuple[array, array]:
    """Merge all rows through the loser tree. Return the sorted row indices and their codes at output."""
    num_leaves = len(run_heads)
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(num_leaves, 2 * num_leaves)
    ]
    # Initialise the tree with sentinels that sort before any string. Each run's first row displaces one.
    losers = [None] * num_leaves
    loser_codes = [(1 << 24) + node for node in range(num_leaves)]
    order, merged_codes = array("q"), array("q")
    winner = None
    for _ in range(len(run_ids) + num_leaves - 1):
        if winner is None:
            winner, code = run_heads.pop()
            path = paths[run_ids[winner]]
        else:
            path = paths[run_ids[winner]]
            winner += 1
            code = codes[winner]
        for node in path:
            loser_code = loser_codes[node]
            if loser_code < code:
                continue
            if loser_code > code:
                winner, losers[node] = losers[node], winner
                code, loser_codes[node] = loser_code, code
            elif code != EXHAUSTED:
                winner_offset = winner * width
                loser_offset = losers[node] * width
                pos = (code >> 8) + 1
                while key_bytes[winner_offset + pos] == key_bytes[loser_offset + pos]:
                    pos += 1
                if key_bytes[loser_offset + pos] < key_bytes[winner_offset + pos]:
                    winner, losers[node], loser_offset = (
                        losers[node],
                        winner,
                        winner_offset,
                    )
                loser_codes[node] = pos * 256 + 255 - key_bytes[loser_offset + pos]
        if winner is not None:
            order.append(winner)
            merged_codes.append(code)
    return order, merged_codes
