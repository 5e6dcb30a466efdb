"""Multikey quicksort (Bentley and Sedgewick, 1997) for strings stored in a single buffer."""

import numpy as np

# Number of bytes compared as one symbol. Repeats are long, so wide symbols eliminate most passes.
SYMBOL_BYTES = 40


def substring_view(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view of a byte array in which element ``i`` is the ``length``-byte string starting at offset ``i``."""
    return np.ndarray(max(len(data) - length + 1, 0), f"S{length}", data, strides=(1,))


def multikey_ranks(
    data: np.ndarray, starts: np.ndarray, length: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Rank each ``length``-byte string at ``starts`` by how many strings sort before it. Equal strings share a rank.

    If ``groups`` is given, strings are ordered by group first. Each pass splits every unsorted partition three ways
    around a random pivot symbol, and only strings that match the pivot advance to the next symbol. Partitions are
    identified by their start position in the sort order, so no strings are moved.
    """
    ranks = (
        np.zeros(len(starts), np.int64)
        if groups is None
        else np.searchsorted(np.sort(groups), groups)
    )
    width = min(SYMBOL_BYTES, length)
    symbols = substring_view(data, width)
    unsorted = np.random.default_rng(0).permutation(
        np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    )
    depth = np.zeros(len(unsorted), np.int64)
    pivot_by_partition = np.empty(len(starts), np.int64)
    while n_unsorted := len(unsorted):
        partition = ranks[unsorted]
        pivot_by_partition[partition] = np.arange(n_unsorted)
        pivot = pivot_by_partition[partition]
        symbol = symbols[starts[unsorted] + np.minimum(depth, length - width)]
        pivot_symbol = symbol[pivot]
        is_equal = symbol == pivot_symbol
        bucket = 3 * pivot + is_equal + 2 * (symbol > pivot_symbol)

        bucket_sizes = np.bincount(bucket, minlength=3 * n_unsorted)
        bucket_offsets = np.cumsum(bucket_sizes) - bucket_sizes
        ranks[unsorted] = partition + bucket_offsets[bucket] - bucket_offsets[3 * pivot]
        depth += width * is_equal
        is_active = (bucket_sizes[bucket] > 1) & (depth < length)
        unsorted = unsorted[is_active]
        depth = depth[is_active]
    return ranks
