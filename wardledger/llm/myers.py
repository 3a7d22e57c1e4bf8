"""Bit-parallel edit distance between a pattern and the best-matching substring of a text.

Based on Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming"
(JACM 1999). The DP table is computed one column at a time. Each column is stored as two bit vectors,
which mark the rows with positive and negative vertical deltas.
"""

import numpy as np

WORD_BITS = 64


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    The pattern must be non-empty and has no length limit.
    """
    char_masks: dict[str, int] = {}
    for pos, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << pos
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_plus, v_minus = row_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        v_plus, v_minus, h_plus, h_minus = _next_column(
            char_masks.get(character, 0), v_plus & row_mask, v_minus
        )
        distance += (h_plus >> last_row & 1) - (h_minus >> last_row & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def min_edit_distances(
    match_masks: np.ndarray, pattern_lengths: np.ndarray
) -> np.ndarray:
    """Compute `min_edit_distance` for a batch of pattern-text pairs.

    Patterns are limited to `WORD_BITS` characters. ``match_masks[j, i]`` has a bit set for each position
    in pattern ``i`` that matches character ``j`` of its text.
    """
    last_row = (pattern_lengths - 1).astype(np.uint64)
    v_minus = np.zeros(len(pattern_lengths), np.uint64)
    v_plus = ~v_minus
    distances = pattern_lengths.astype(np.uint64)
    min_distances = distances.copy()
    for match_mask in match_masks:
        v_plus, v_minus, h_plus, h_minus = _next_column(match_mask, v_plus, v_minus)
        distances += h_plus >> last_row & 1
        distances -= h_minus >> last_row & 1
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)


def _next_column(match_mask, v_plus, v_minus):
    """Return the next column's vertical (+1, -1) and horizontal (+1, -1) delta bit vectors."""
    diagonal_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
    h_plus = v_minus | ~(diagonal_zero | v_plus)
    h_minus = v_plus & diagonal_zero
    h_plus_shifted = h_plus << 1
    return (
        h_minus << 1 | ~(diagonal_zero | h_plus_shifted),
        h_plus_shifted & diagonal_zero,
        h_plus,
        h_minus,
    )
