"""A BM25 inverted index that uses block-max WAND to find every entry meeting a score threshold.

Each entry's term weights are normalized to sum to 1, so a score is the fraction of the entry's BM25 self-score that
a query matches, and one threshold works for all entries. Posting lists are split into blocks at fixed entry ids, and
each block stores its maximum weight (Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR
2011; Dimopoulos, Nepomnyachiy and Suel, WSDM 2013, for aligned blocks). A search has two steps:

1. Prune blocks whose maximum weights, summed over the query terms, are below the threshold.
2. Run WAND on the remaining blocks with one cursor per term. With cursors sorted by entry id, the pivot is the first
   at which the cumulative block maxima reach the threshold. No earlier entry can qualify, so the preceding cursors
   skip to the pivot entry, which is scored only if they all already point to it.

Each step is vectorized across thousands of queries, with one matrix row per query.
"""

from collections.abc import Iterator

import numpy as np

from driftline.llm.batches import (
    concatenated_ranges,
    split_ranges_by_size,
    lengths_to_offsets,
)

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 16
NO_TERM = -1

_DENSE_TERMS = 256  # The most frequent terms occur in most blocks, so sum their maxima with a dense matrix product
_CELLS_PER_PASS = 2**19
_ROUNDING_TOLERANCE = 1e-4  # Upper bounds are summed in float32; rounding error must not prune a valid match


class Bm25Index:
    """Inverted index over entries 0, 1, ..., built from one (entry id, term id) pair per word occurrence."""

    def __init__(
        self, entry_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
    ) -> None:
        entry_lengths = np.bincount(entry_ids, minlength=1)
        self._n_blocks = -(-len(entry_lengths) // BLOCK_ENTRIES)
        self._end = self._n_blocks * BLOCK_ENTRIES

        # Posting lists are concatenated and searched by the composite key `term_id * self._end + entry_id`.
        keys, term_freqs = np.unique(
            term_ids.astype(np.int64) * self._end + entry_ids, return_counts=True
        )
        posting_terms, posting_entries = np.divmod(keys, self._end)
        doc_freqs = np.bincount(posting_terms, minlength=n_terms)
        idf = np.log1p((len(entry_lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (
            1 - B + B * entry_lengths[posting_entries] / max(entry_lengths.mean(), 1)
        )
        weights = (
            idf[posting_terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        )
        weights /= np.bincount(posting_entries, weights)[posting_entries]
        self._keys = np.append(keys, np.iinfo(np.int64).max // 2)
        self._weights = np.append(weights, 0)

        block_keys, posting_blocks = np.unique(
            keys // BLOCK_ENTRIES, return_inverse=True
        )
        block_terms, self._blocks = np.divmod(block_keys, self._n_blocks)
        self._maxima = np.zeros(len(block_keys))
        np.maximum.at(self._maxima, posting_blocks, weights)
        self._maximum_at = np.append(self._maxima[posting_blocks], 0)
        self._block_offsets = lengths_to_offsets(
            np.bincount(block_terms, minlength=n_terms)
        )

        frequent_terms = np.argsort(-doc_freqs, kind="stable")[:_DENSE_TERMS]
        self._dense_row = np.full(n_terms, -1)
        self._dense_row[frequent_terms] = np.arange(len(frequent_terms))
        self._dense_maxima = np.zeros((len(frequent_terms), self._n_blocks), np.float32)
        is_dense = self._dense_row[block_terms] >= 0
        self._dense_maxima[
            self._dense_row[block_terms[is_dense]], self._blocks[is_dense]
        ] = self._maxima[is_dense]

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query id, entry id, score) for scores >= `threshold`. Queries are NO_TERM-padded rows of term ids."""
        if threshold <= _ROUNDING_TOLERANCE:
            raise ValueError("the threshold must be clearly above 0")
        batch_size = _CELLS_PER_PASS // max(self._n_blocks, _DENSE_TERMS) + 1
        for batch_start in range(0, len(queries), batch_size):
            terms = np.sort(queries[batch_start : batch_start + batch_size], axis=1)
            terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
            rows, blocks = np.nonzero(
                self._block_bounds(terms) >= threshold - _ROUNDING_TOLERANCE
            )
            for start, end in split_ranges_by_size(
                np.full(len(rows), terms.shape[1]), _CELLS_PER_PASS
            ):
                yield from self._wand(
                    batch_start + rows[start:end],
                    terms[rows[start:end]],
                    blocks[start:end],
                    threshold,
                )

    def _block_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Compute a score upper bound for each query and block by summing the query terms' block maxima."""
        flat_indices = np.flatnonzero(queries != NO_TERM)
        rows = flat_indices // queries.shape[1]
        terms = queries.ravel()[flat_indices]
        dense_rows = self._dense_row[terms]
        term_indicators = np.zeros(
            (len(queries), len(self._dense_maxima) + 1), np.float32
        )
        term_indicators[rows, dense_rows] = 1

        rows = rows[dense_rows < 0]
        terms = terms[dense_rows < 0]
        n_blocks = self._block_offsets[terms + 1] - self._block_offsets[terms]
        block_indices = concatenated_ranges(self._block_offsets[terms], n_blocks)
        flat_indices = (
            np.repeat(rows * self._n_blocks, n_blocks) + self._blocks[block_indices]
        )
        sparse_bounds = np.bincount(
            flat_indices, self._maxima[block_indices], len(queries) * self._n_blocks
        ).reshape(len(queries), -1)
        return term_indicators[:, :-1] @ self._dense_maxima + sparse_bounds

    def _wand(
        self,
        query_ids: np.ndarray,
        terms: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on each (query, block) pair. `base_keys` and `cursors` have a row per pair and a column per term."""
        base_keys, block_ends = (
            terms.astype(np.int64) * self._end,
            (blocks[:, None] + 1) * BLOCK_ENTRIES,
        )
        cursors = np.searchsorted(self._keys, base_keys + block_ends - BLOCK_ENTRIES)
        while len(query_ids):
            entry_ids = np.minimum(self._keys[cursors] - base_keys, block_ends)
            order = np.argsort(entry_ids, axis=1)
            maxima = np.where(entry_ids < block_ends, self._maximum_at[cursors], 0)
            meets_threshold = (
                np.take_along_axis(maxima, order, axis=1).cumsum(axis=1)
                >= threshold - _ROUNDING_TOLERANCE
            )

            active_rows = np.flatnonzero(meets_threshold[:, -1])
            pivots = entry_ids[
                active_rows,
                order[active_rows, meets_threshold[active_rows].argmax(axis=1)],
            ]
            query_ids, base_keys, block_ends, cursors, entry_ids = (
                x[active_rows]
                for x in (query_ids, base_keys, block_ends, cursors, entry_ids)
            )

            is_aligned = entry_ids.min(axis=1) == pivots
            scores = (
                self._weights[cursors[is_aligned]]
                * (entry_ids[is_aligned] == pivots[is_aligned, None])
            ).sum(axis=1)
            hits = scores >= threshold
            yield from zip(
                query_ids[is_aligned][hits].tolist(),
                pivots[is_aligned][hits].tolist(),
                scores[hits].tolist(),
            )

            targets = (pivots + is_aligned)[:, None]
            needs_advance = entry_ids < targets
            cursors[needs_advance] = np.searchsorted(
                self._keys, (base_keys + targets)[needs_advance]
            )
