"""Block-max WAND (Ding and Suel, 2011): find all inverted index entries whose query score reaches a threshold.

Blocks are fixed ranges of entry ids, so they align across posting lists. Queries traverse the index as a batch, each
with its own cursors, so every step can be vectorized with NumPy.

Long queries contain most common terms, whose posting lists cover nearly every entry and allow little pruning.
``TieredIndex`` skips these terms, lowers the threshold by their maximum contribution, then rescores the candidates.
"""

from typing import NamedTuple

import numpy as np

from cardmill.llm.batches import expand_row_indices, find_run_starts, split_by_size

BLOCK_ENTRIES = 16

# Maximum fraction of the threshold that an entry's common terms may contribute. Any value below 1 gives equal results.
COMMON_SHARE = 0.7

_POSTING_BITS = 32
_SCORING_BATCH_SIZE = 1 << 20


def _suffix_max_by_group(weights: np.ndarray, *group_keys: np.ndarray) -> np.ndarray:
    """Return the suffix maximum of ``weights`` within each run of equal ``group_keys``."""
    group_starts = find_run_starts(*group_keys)
    group_offsets = np.repeat(
        np.arange(len(group_starts))[::-1], np.diff(group_starts, append=len(weights))
    ) * (weights.max(initial=0) + 1)
    return np.maximum.accumulate((weights + group_offsets)[::-1])[::-1] - group_offsets


class InvertedIndex(NamedTuple):
    """An index of (term, entry, integer weight) postings, numbered in entry order.

    ``list_max`` and ``block_max`` are upper bounds on the weights from a posting to the end of its list and block.
    ``lists`` holds posting ids grouped by term, and ``list_keys`` holds the sorted keys used to seek within them.
    ``heads`` maps each term to its first posting or -1, and ends with a -1 sentinel for out-of-range terms.
    """

    term: np.ndarray
    entry: np.ndarray
    weight: np.ndarray
    list_max: np.ndarray
    block_max: np.ndarray
    lists: np.ndarray
    list_keys: np.ndarray
    heads: np.ndarray
    n_entries: int

    @classmethod
    def of(
        cls, term: np.ndarray, entry: np.ndarray, weight: np.ndarray
    ) -> "InvertedIndex":
        order = np.lexsort((term, entry))
        term, entry, weight = (
            column[order].astype(np.int64) for column in (term, entry, weight)
        )
        lists = np.argsort(term, kind="stable")
        n_entries = int(entry.max(initial=-1)) + 1
        list_max = np.empty_like(weight)
        block_max = np.empty_like(weight)
        list_max[lists] = _suffix_max_by_group(weight[lists], term[lists])
        block_max[lists] = _suffix_max_by_group(
            weight[lists], term[lists], entry[lists] // BLOCK_ENTRIES
        )
        heads = np.full(term.max(initial=-1) + 2, -1)
        first_postings = lists[find_run_starts(term[lists])]
        heads[term[first_postings]] = first_postings
        return cls(
            term,
            entry,
            weight,
            list_max,
            block_max,
            lists,
            (term * n_entries + entry)[lists],
            heads,
            n_entries,
        )

    def _seek(
        self, queries: np.ndarray, terms: np.ndarray, targets: np.ndarray | int
    ) -> np.ndarray:
        """Return a cursor at each term's first posting at or after its target entry, omitting exhausted lists."""
        positions = np.searchsorted(self.list_keys, terms * self.n_entries + targets)
        postings = self.lists.take(positions, mode="clip")
        return (queries << _POSTING_BITS | postings)[
            (positions < len(self.lists)) & (self.term[postings] == terms)
        ]

    def _pivots(
        self,
        upper_bounds: np.ndarray,
        entries: np.ndarray,
        query_starts: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return each query's pivot: the entry at which the cumulative ``upper_bounds`` first reach the threshold."""
        prefix_sums = np.cumsum(upper_bounds)
        positions = np.searchsorted(
            prefix_sums,
            prefix_sums[query_starts] - upper_bounds[query_starts] + threshold,
        )
        return np.where(
            positions < np.append(query_starts[1:], len(prefix_sums)),
            entries.take(positions, mode="clip"),
            self.n_entries,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) hits for the given (query, term) pairs. Each term counts once per query."""
        hits = [np.empty((0, 3), np.int64)]
        heads = self.heads.take(terms, mode="clip")
        cursors = np.sort((queries << _POSTING_BITS | heads)[heads >= 0])
        cursors = cursors[find_run_starts(cursors)]
        while len(cursors):
            queries = cursors >> _POSTING_BITS
            postings = cursors & (1 << _POSTING_BITS) - 1
            entries = self.entry[postings]
            query_starts = find_run_starts(queries)
            current_entries = entries[query_starts]
            # The list and current-block upper bounds show that no entry before the pivot can reach the threshold.
            list_pivots = self._pivots(
                self.list_max[postings], entries, query_starts, threshold
            )
            block_pivots = self._pivots(
                self.block_max[postings], entries, query_starts, threshold
            )
            query_targets = np.maximum(
                list_pivots,
                np.minimum(
                    block_pivots, (current_entries // BLOCK_ENTRIES + 1) * BLOCK_ENTRIES
                ),
            )
            is_candidate = query_targets == current_entries

            cursor_targets = np.repeat(
                query_targets + is_candidate, np.diff(query_starts, append=len(cursors))
            )
            is_before_target = entries < cursor_targets
            if is_candidate.any():
                scores = np.add.reduceat(
                    self.weight[postings] * is_before_target, query_starts
                )
                hits.append(
                    np.stack([queries[query_starts], current_entries, scores], 1)[
                        is_candidate & (scores >= threshold)
                    ]
                )
            to_advance = np.flatnonzero(
                is_before_target & (cursor_targets < self.n_entries)
            )
            advanced_cursors = self._seek(
                queries[to_advance],
                self.term[postings[to_advance]],
                cursor_targets[to_advance],
            )
            cursors = np.sort(
                np.concatenate([cursors[~is_before_target], np.sort(advanced_cursors)]),
                kind="stable",
            )
        return np.concatenate(hits)


class TieredIndex(NamedTuple):
    """An index for a fixed ``threshold`` that returns the same hits and scores as ``InvertedIndex``.

    Each entry's most common terms, up to a total weight of ``slack``, are stored separately at the offsets in
    ``common_bounds``. Only the remaining postings go into the inverted index, whose fields are stored in ``rare``.
    """

    rare: tuple
    common_term: np.ndarray
    common_weight: np.ndarray
    common_bounds: np.ndarray
    threshold: int
    slack: int

    @classmethod
    def of(
        cls, term: np.ndarray, entry: np.ndarray, weight: np.ndarray, threshold: int
    ) -> "TieredIndex":
        order = np.lexsort((term, -np.bincount(term)[term], entry))
        term, entry, weight = (
            column[order].astype(np.int64) for column in (term, entry, weight)
        )
        entry_starts = find_run_starts(entry)
        prefix_sums = np.cumsum(weight)
        slack = int(threshold * COMMON_SHARE)
        is_common = (
            prefix_sums
            - np.repeat(
                (prefix_sums - weight)[entry_starts],
                np.diff(entry_starts, append=len(prefix_sums)),
            )
            <= slack
        )
        rare_index = InvertedIndex.of(
            term[~is_common], entry[~is_common], weight[~is_common]
        )
        common_bounds = np.searchsorted(
            entry[is_common], np.arange(rare_index.n_entries + 1)
        )
        return cls(
            tuple(rare_index),
            term[is_common],
            weight[is_common],
            common_bounds,
            threshold,
            slack,
        )

    def search(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return (query, entry, score) hits for the given (query, term) pairs. Each term counts once per query."""
        hits = InvertedIndex(*self.rare).search(
            queries, terms, self.threshold - self.slack
        )
        query_term_keys = np.sort(
            (queries << _POSTING_BITS | terms)[np.isin(queries, hits[:, 0])]
        )
        common_starts = self.common_bounds[hits[:, 1]]
        counts = self.common_bounds[hits[:, 1] + 1] - common_starts
        for hit_slice in split_by_size(counts, _SCORING_BATCH_SIZE):
            rows, offsets = expand_row_indices(counts[hit_slice])
            postings = common_starts[hit_slice][rows] + offsets
            lookup_keys = (
                hits[hit_slice, 0][rows] << _POSTING_BITS | self.common_term[postings]
            )
            is_in_query = (
                query_term_keys.take(
                    np.searchsorted(query_term_keys, lookup_keys), mode="clip"
                )
                == lookup_keys
            )
            np.add.at(
                hits[hit_slice, 2], rows, self.common_weight[postings] * is_in_query
            )
        return hits[hits[:, 2] >= self.threshold]
