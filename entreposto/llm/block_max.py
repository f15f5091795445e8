"""A block-max inverted index that prunes blocks of examples that cannot reach the top k."""

from __future__ import annotations

import numpy as np

BLOCK_EXAMPLES = 64

_INITIAL_BLOCKS = 16


class BlockMaxIndex:
    """Index of sparse vectors with positive weights, given as postings ``(example, term, weight)``.

    All posting lists are split into blocks at the same example ids, and each block stores its
    maximum weight (Ding and Suel, 2011). These maxima give an upper bound on any score in a block.
    """

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_examples: int = BLOCK_EXAMPLES,
    ) -> None:
        order = np.lexsort((examples, terms))
        self._examples = examples[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._examples // block_examples
        # A run is the postings of one term in one block.
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_terms = terms[starts]
        self._run_blocks = blocks[starts]
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._run_starts = np.append(starts, len(terms))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` examples with the largest positive inner products, and their scores.

        Results are exact and sorted by descending score, with ties broken by smallest example id.
        """
        runs, term_indices = _expand_ranges(
            self._run_terms.searchsorted(terms),
            self._run_terms.searchsorted(terms, "right"),
        )
        blocks = self._run_blocks[runs]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[blocks]
            batch_ids, batch_scores = self._score(
                runs[run_mask], query_weights[run_mask]
            )
            top_ids = np.append(top_ids, batch_ids)
            top_scores = np.append(top_scores, batch_scores)
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings, run_indices = _expand_ranges(
            self._run_starts[runs], self._run_starts[runs + 1]
        )
        examples, inverse = np.unique(self._examples[postings], return_inverse=True)
        return examples, np.bincount(
            inverse, query_weights[run_indices] * self._weights[postings]
        )


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all integers in the given half-open ranges, and the range index of each."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
        range_indices,
    )
