"""k-nearest-neighbour voting over labelled examples, with probability calibration."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from entreposto.llm.block_max import BlockMaxIndex

TALLY_SIZE = 3

_NEWTON_STEPS = 30
_RIDGE = 1e-2


class TermCounts(NamedTuple):
    """Term frequencies as sparse (text, term, count) triples, sorted by text and then by term."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> TermCounts:
        """Sort the triples and sum the counts of duplicate (text, term) pairs."""
        pair_keys, pair_indices = np.unique(texts << 32 | terms, return_inverse=True)
        return cls(*np.divmod(pair_keys, 1 << 32), np.bincount(pair_indices, counts))

    def among(self, text_mask: np.ndarray) -> TermCounts:
        return TermCounts(*(values[text_mask[self.texts]] for values in self))

    def by_text(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        texts, starts = np.unique(self.texts, return_index=True)
        return zip(
            texts, np.split(self.terms, starts[1:]), np.split(self.counts, starts[1:])
        )


class NeighbourVotes(NamedTuple):
    """The nearest examples, their cosine similarities, and the ``tally`` used for calibration.

    The tally holds the clean vote weight, the toxic vote weight, and the number of words in the
    text that were scored, since cosine similarity cannot tell a single word from a long passage.
    """

    examples: np.ndarray
    cosines: np.ndarray
    tally: np.ndarray


class KnnClassifier:
    """k-NN classifier over L2-normalized TF-IDF vectors. Terms whose ``idf`` is 0 are ignored."""

    def __init__(
        self, term_counts: TermCounts, labels: np.ndarray, idf: np.ndarray, k: int
    ) -> None:
        self._labels, self._idf, self._k = labels, idf, k
        examples, terms, counts = (
            values[idf[term_counts.terms] > 0] for values in term_counts
        )
        weights = self._weigh(terms, counts)
        norms = np.sqrt(np.bincount(examples, weights**2))
        self._index = BlockMaxIndex(examples, terms, weights / norms[examples])

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> NeighbourVotes:
        """Return the votes of the ``k`` nearest examples, weighted by squared cosine similarity."""
        weights = self._weigh(terms, counts)
        if not weights.any():
            return NeighbourVotes(
                np.empty(0, np.int64), np.empty(0), np.zeros(TALLY_SIZE)
            )
        examples, cosines = self._index.nearest(
            terms, weights / np.linalg.norm(weights), self._k
        )
        votes = np.bincount(self._labels[examples], cosines**2, 2)
        return NeighbourVotes(
            examples, cosines, np.append(votes, counts[weights > 0].sum())
        )

    def _weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts)) * self._idf[terms]


class Calibration:
    """Platt scaling: logistic regression on log tallies, with smoothed targets (Platt, 1999)."""

    def __init__(self, tallies: np.ndarray, labels: np.ndarray) -> None:
        n_clean, n_toxic = np.bincount(labels, minlength=2)
        targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
        # Add a clean example with no neighbours, to bias texts without evidence towards clean.
        features = self._features(np.pad(tallies, [(0, 1), (0, 0)]))
        targets = np.append(targets, 0)
        self._slopes = np.zeros(features.shape[1])
        ridge = _RIDGE * np.eye(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            fitted = self._logistic(features @ self._slopes)
            gradient = features.T @ (fitted - targets) + ridge @ self._slopes
            hessian = (features.T * (fitted * (1 - fitted))) @ features + ridge
            self._slopes -= np.linalg.solve(hessian, gradient)

    def probabilities(self, tallies: np.ndarray) -> np.ndarray:
        return self._logistic(self._features(tallies) @ self._slopes)

    @staticmethod
    def _features(tallies: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(tallies)), np.log1p(tallies)])

    @staticmethod
    def _logistic(logits: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -logits))
