"""Batched threshold retrieval with block-max WAND (Broder et al., 2003; Ding and Suel, 2011).

Posting lists are split into blocks that cover the same entry ranges in every list, each storing its maximum impact.
A query first sums these maxima to find its live blocks (Dimopoulos et al., 2013). WAND then traverses the postings of
those blocks only. Each step is vectorized across all queries. Every match at or above the threshold is returned.
"""

import numpy as np

from martwright.llm.words import sizes_to_offsets, offsets_to_run_ids, expand_ranges

BLOCK_SIZE = 4
# An entry's lowest-impact terms, totalling up to this fraction of the threshold, are assumed to match every query.
# This lets the live-block search skip the long posting lists of common words.
_GRANTED = 0.5
# Tolerance for floating-point error when comparing summed impacts with the threshold.
_ROUNDING_TOLERANCE = 1e-6


def _run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(np.diff(keys, prepend=-1)), len(keys))


def _segmented_cumsum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(values)
    return prefix_sums - np.repeat(
        (prefix_sums - values)[offsets[:-1]], np.diff(offsets)
    )


class BlockMaxIndex:
    """An inverted index of (term, entry, impact) postings that finds entries scoring at least `threshold`."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._blocks = entries.max() // BLOCK_SIZE + 1
        self._keys = terms * self._blocks * BLOCK_SIZE + self._entries
        self._block_offsets = _run_offsets(self._keys // BLOCK_SIZE)
        self._block_keys = self._keys[self._block_offsets[:-1]] // BLOCK_SIZE
        self._block_maxima = np.maximum.reduceat(
            self._impacts, self._block_offsets[:-1]
        )

        impact_order = np.lexsort((self._impacts, self._entries))
        prefix_sums = _segmented_cumsum(
            self._impacts[impact_order], _run_offsets(self._entries[impact_order])
        )
        strong_impacts = self._impacts.copy()
        strong_impacts[impact_order[prefix_sums <= self._threshold * _GRANTED]] = 0
        maxima = np.maximum.reduceat(strong_impacts, self._block_offsets[:-1])
        strong_terms, self._strong_blocks = np.divmod(
            self._block_keys[maxima > 0], self._blocks
        )
        self._strong_maxima = maxima[maxima > 0]
        self._strong_offsets = sizes_to_offsets(
            np.bincount(strong_terms, minlength=terms.max() + 1)
        )

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_ids, blocks = expand_ranges(
            self._strong_offsets[terms], self._strong_offsets[terms + 1]
        )
        keys, inverse = np.unique(
            queries[pair_ids] * self._blocks + self._strong_blocks[blocks],
            return_inverse=True,
        )
        upper_bounds = np.bincount(inverse, self._strong_maxima[blocks], len(keys))
        return np.divmod(
            keys[upper_bounds >= self._threshold * (1 - _GRANTED)], self._blocks
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) whose summed impacts are at or above the threshold.

        The input must be distinct (query, term) pairs sorted by query.
        """
        live_queries, live_blocks = self._live_blocks(queries, terms)
        scans, positions = expand_ranges(
            np.searchsorted(queries, live_queries),
            np.searchsorted(queries, live_queries, "right"),
        )
        lookup_keys = terms[positions] * self._blocks + live_blocks[scans]
        blocks = np.searchsorted(self._block_keys[:-1], lookup_keys)
        # Each column is a cursor: its scan (one per query and live block), posting block and posting position.
        cursors = np.stack([scans, blocks, self._block_offsets[blocks]])[
            :, self._block_keys[blocks] == lookup_keys
        ]

        matches = []
        while cursors.size:
            scans, blocks, positions = cursors[
                :, np.lexsort((self._entries[cursors[2]], cursors[0]))
            ]
            offsets = _run_offsets(scans)
            entries = self._entries[positions]
            starts = offsets[:-1]
            run_ids = offsets_to_run_ids(offsets)
            sentinel = self._blocks * BLOCK_SIZE
            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            can_reach_threshold = (
                _segmented_cumsum(self._block_maxima[blocks], offsets)
                >= self._threshold
            )
            pivots = np.minimum.reduceat(
                np.where(can_reach_threshold, entries, sentinel), starts
            )
            is_aligned = entries[starts] == pivots
            scores = np.add.reduceat(
                self._impacts[positions] * (entries == pivots[run_ids]), starts
            )
            is_match = is_aligned & (scores >= self._threshold)
            matches += zip(
                live_queries[scans[starts[is_match]]],
                pivots[is_match],
                scores[is_match],
                strict=True,
            )
            targets = (pivots + is_aligned)[run_ids]
            positions = np.maximum(
                positions,
                np.searchsorted(self._keys, self._keys[positions] - entries + targets),
            )
            cursors = np.stack([scans, blocks, positions])[
                :, positions < self._block_offsets[blocks + 1]
            ]
        return matches
