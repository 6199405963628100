"""An inverted index for batched queries using block-max WAND (Ding and Suel, 2011).

A query has one cursor per term's posting list. With the cursors sorted by item, the *pivot* is the
first item at which the sum of the terms' maximum weights reaches the threshold; no earlier item can
qualify. The maximum weights of the blocks around the pivot give a tighter upper bound. If that also
reaches the threshold, the pivot is scored; otherwise the cursors skip past the nearest block end.

These steps are vectorized across all queries in a text block.
"""

import numpy as np

from pickmetrics.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)

POSTINGS_PER_BLOCK = 8

_CURSOR_MASK = 0xFFFFFFFF


class BlockMaxIndex:
    """An index of integer weights by term id and item id, scored by summing over query terms."""

    def __init__(
        self,
        term_ids: np.ndarray,
        item_ids: np.ndarray,
        weights: np.ndarray,
        block_size: int = POSTINGS_PER_BLOCK,
    ) -> None:
        # Terminate each posting list with a zero-weight sentinel past the last item id.
        self._end = int(item_ids.max(initial=-1)) + 1
        all_term_ids = np.arange(term_ids.max(initial=-1) + 1)
        term_ids = np.concatenate([term_ids, all_term_ids])
        item_ids = np.concatenate([item_ids, np.full_like(all_term_ids, self._end)])
        order = np.lexsort([item_ids, term_ids])
        self._terms = term_ids[order]
        self._items = item_ids[order]
        self._weights = np.concatenate([weights, np.zeros_like(all_term_ids)])[order]
        self._keys = self._terms << 32 | self._items

        list_offsets = run_offsets(self._terms)
        self._list_starts = list_offsets[:-1]
        self._list_bounds = np.maximum.reduceat(self._weights, list_offsets[:-1])[
            self._terms
        ]
        list_positions = np.arange(len(order)) - list_offsets[self._terms]
        block_offsets = run_offsets(
            self._terms, list_positions // block_size, self._items == self._end
        )
        self._block_keys = self._keys[block_offsets[1:] - 1]
        self._block_bounds = np.maximum.reduceat(self._weights, block_offsets[:-1])

        # A cursor packs the query id and the posting's rank by item, so one sort orders them all.
        self._by_rank = np.argsort(self._items, kind="stable")
        self._ranks = np.argsort(self._by_rank)
        self._item_ends = np.cumsum(np.bincount(self._items))

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, item, score) rows for all items that score at least ``threshold``.

        ``threshold`` must be positive. ``query_ids`` and ``term_ids`` are parallel arrays listing
        each query's terms. Duplicate terms within a query count once.
        """
        cursors = np.sort(query_ids << 32 | self._ranks[self._list_starts[term_ids]])
        cursors = cursors[run_offsets(cursors)[:-1]]
        hits = [np.zeros((0, 3), np.int64)]
        while len(cursors):
            cursors, step_hits = self._step(cursors, threshold)
            hits.append(step_hits)
        return np.concatenate(hits)

    def _step(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate one pivot per query and return the advanced cursors and any hits."""
        postings = self._by_rank[cursors & _CURSOR_MASK]
        query_offsets = run_offsets(cursors >> 32)
        cumulative_bounds = sizes_to_offsets(self._list_bounds[postings])
        pivot_indices = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[query_offsets[:-1]] + threshold
            )
            - 1
        )
        has_pivot = pivot_indices < query_offsets[1:]
        starts = query_offsets[:-1][has_pivot]
        ends = query_offsets[1:][has_pivot]
        pivot_indices = pivot_indices[has_pivot]
        query_ids = cursors[pivot_indices] >> 32
        pivots = self._items[postings[pivot_indices]]

        # Cursors at or before the pivot item are active; the rest (the tail) do not advance.
        tail_starts = np.searchsorted(
            cursors, query_ids << 32 | self._item_ends[pivots]
        )
        active_offsets = sizes_to_offsets(tail_starts - starts)
        query_indices = offsets_to_parent_indices(active_offsets)
        term_keys = (
            self._terms[postings[concat_ranges(starts, tail_starts - starts)]] << 32
        )

        blocks = np.searchsorted(self._block_keys, term_keys | pivots[query_indices])
        is_candidate = (
            np.add.reduceat(self._block_bounds[blocks], active_offsets[:-1])
            >= threshold
        )
        block_ends = (
            np.minimum.reduceat(
                self._block_keys[blocks] & _CURSOR_MASK, active_offsets[:-1]
            )
            + 1
        )
        first_tail_postings = postings.take(tail_starts, mode="clip")
        first_tail_items = np.where(
            tail_starts < ends, self._items[first_tail_postings], self._end
        )
        targets = np.where(
            is_candidate, pivots, np.minimum(block_ends, first_tail_items)
        )

        next_postings = np.searchsorted(self._keys, term_keys | targets[query_indices])
        is_on_pivot = self._items[next_postings] == pivots[query_indices]
        scores = np.add.reduceat(
            self._weights[next_postings] * is_on_pivot, active_offsets[:-1]
        )
        next_postings += is_on_pivot

        advanced = (query_ids[query_indices] << 32 | self._ranks[next_postings])[
            self._items[next_postings] < self._end
        ]
        cursors = np.sort(
            np.concatenate(
                [advanced, cursors[concat_ranges(tail_starts, ends - tail_starts)]]
            )
        )
        return (
            cursors,
            np.column_stack([query_ids, pivots, scores])[scores >= threshold],
        )
