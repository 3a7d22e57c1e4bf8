"""Minimum bin slack (MBS) bin packing over a histogram of item lengths.

Each bin is seeded with the longest remaining item, then filled with the multiset of remaining lengths
that comes closest to its capacity (Fleszar and Hindi, 2002). The pattern is reused while enough items
remain, so the running time depends on the capacity rather than the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (item count per length) that cover ``histogram``, each with its bin count."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = closest_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def closest_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the item counts whose total length is closest to ``capacity`` without exceeding it.

    Uses an integer bitset in which bit ``s`` is set if the sum ``s`` is reachable. Lengths are tried in
    the given order and later ones are used only when needed, which saves short items for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        # Binary splitting: groups of 1, 2, 4, ... items can represent any count in O(log count) steps.
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
