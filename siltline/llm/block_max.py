"""Exact top-k search over sparse, non-negative vectors using a block-max inverted index."""

from collections.abc import Sequence

import numpy as np

from siltline.llm import arrays

# Safety margin for rounding error, even though bounds and scores sum the same terms in the same
# order.
_ROUNDING_TOLERANCE = 1e-12
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """Per-term posting lists, split into blocks of consecutive vectors with a max weight each.

    The maxima give an upper bound on the inner product with any vector in a block. Blocks are
    scored in descending order of their bounds, until none can reach the current k-th best score.
    """

    def __init__(
        self,
        vectors: Sequence[tuple[np.ndarray, np.ndarray]],
        n_terms: int,
        block_size: int = 32,
    ):
        self._block_size = block_size
        self._n_blocks = -(-len(vectors) // block_size)
        vector_ids = arrays.segment_ids([len(terms) for terms, _ in vectors])
        terms = np.concatenate(
            [np.zeros(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
        order = np.lexsort((vector_ids, terms))
        terms, self._owners, self._weights = (
            terms[order],
            vector_ids[order],
            weights[order],
        )

        # A segment is the part of one term's postings that falls into one block.
        offsets = arrays.run_offsets(terms, self._owners // block_size)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._blocks = self._owners[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_bounds = np.searchsorted(terms[self._starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive inner product.

        Ties go to the lower id.
        """
        segment_counts = self._term_bounds[terms + 1] - self._term_bounds[terms]
        segments = arrays.concat_ranges(self._term_bounds[terms], segment_counts)
        query_weights = np.repeat(weights, segment_counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        step = _INITIAL_BLOCKS
        while len(pending):
            mask = np.zeros(self._n_blocks, bool)
            mask[pending[:step]] = True
            new_ids, new_scores = self._score(
                segments[mask[blocks]], query_weights[mask[blocks]]
            )
            ids = np.concatenate([ids, new_ids])
            scores = np.concatenate([scores, new_scores])
            top = np.lexsort((ids, -scores))[:k]
            ids = ids[top]
            scores = scores[top]
            pending = pending[step:]
            step = 4 * step
            if len(ids) == k:
                pending = pending[
                    upper_bounds[pending] + _ROUNDING_TOLERANCE >= scores[-1]
                ]
        return ids, scores

    def _score(
        self, segments: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[segments]
        postings = arrays.concat_ranges(self._starts[segments], sizes)
        ids, inverse = np.unique(self._owners[postings], return_inverse=True)
        return ids, np.bincount(
            inverse, np.repeat(weights, sizes) * self._weights[postings]
        )
