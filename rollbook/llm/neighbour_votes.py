"""k-nearest-neighbour voting by TF-IDF cosine similarity, with probability calibration."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from rollbook.llm.block_max import BlockMaxIndex, SparseVectors
from rollbook.llm.vocabulary import BagsOfWords, Vocabulary, sublinear_tf

NUM_FOLDS = 4

_SIGNIFICANT_CHI_SQUARE = 10.83
# Weight of a prior vote for the clean class, which dominates when no example is similar.
_PRESUMED_CLEAN = 0.25


class LabelledExamples(NamedTuple):
    """Ids, binary labels, cross-validation folds and bags of words for labelled texts."""

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    bags: BagsOfWords

    def take(self, indices: np.ndarray) -> Self:
        return self._make(column.take(indices) for column in self)


class NeighbourIndex:
    """A k-NN index of examples. ``weights`` has one entry per term, then one for unknown words."""

    def __init__(self, examples: LabelledExamples, weights: np.ndarray, k: int):
        self._weights, self._k = weights, k
        vectors = self._vectors(examples.bags)
        # Store examples with similar term weights together to keep the block-max bounds tight.
        weight_sums = np.bincount(vectors.owners(), vectors.values, vectors.count)
        order = np.lexsort((weight_sums, examples.labels))
        self._ids, self._labels = (
            np.append(column[order], 0) for column in examples[:2]
        )
        self.index = BlockMaxIndex(vectors.take(order), len(weights))

    def vote(self, bags: BagsOfWords, shown: int) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's cosine-weighted toxic vote share and its top ``shown`` neighbours."""
        rows, cosines = self.index.nearest(self._vectors(bags), self._k)
        votes = (cosines * self._labels[rows]).sum(axis=1) / (
            cosines.sum(axis=1) + _PRESUMED_CLEAN
        )
        is_shown = (cosines > 0) & (np.arange(self._k) < shown)
        rows = rows[is_shown]
        columns = (
            self._ids[rows],
            cosines[is_shown],
            self._labels[rows].astype(np.int32),
        )
        neighbours = pa.StructArray.from_arrays(columns, ("doc_id", "cosine", "label"))
        return votes, pa.ListArray.from_arrays(
            np.append(0, is_shown.sum(axis=1).cumsum()), neighbours
        )

    def _vectors(self, bags: BagsOfWords) -> SparseVectors:
        counts = bags.counts
        row_indices = bags.counts.owners()
        tfidf = sublinear_tf(counts.values) * self._weights[counts.terms]
        known_sq_norms = np.bincount(row_indices, tfidf**2, counts.count)
        norms = np.sqrt(known_sq_norms + bags.unknown * self._weights[-1] ** 2)
        return counts._replace(values=tfidf / norms[row_indices])


def compute_cue_log_odds(
    vocabulary: Vocabulary, term_counts: np.ndarray, label_counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the cue terms and their log odds with each fold held out in turn, then for all folds.

    ``label_counts`` counts the labelled texts by fold and label, and ``term_counts`` does the same
    for the texts containing each term. A stem is excluded as redundant if it occurs in no more
    toxic texts than one of the terms it covers.
    """
    term_counts = term_counts.reshape(-1, NUM_FOLDS, 2)
    label_counts = label_counts.reshape(NUM_FOLDS, 2)
    support = term_counts[:, :, 1].sum(axis=1)
    keep_mask = np.ones(len(term_counts), bool)
    for stems, covered_terms in vocabulary.coverings():
        keep_mask[stems[support[stems] == support[covered_terms]]] = False
    terms = np.flatnonzero(keep_mask & (support >= 2))
    cues = []
    for train_folds in np.arange(NUM_FOLDS) != np.arange(NUM_FOLDS + 1)[:, None]:
        n_clean, n_toxic = term_counts[terms][:, train_folds].sum(axis=1).T
        total_clean, total_toxic = label_counts[train_folds].sum(axis=0)
        doc_freq = n_clean + n_toxic
        n_docs = total_clean + total_toxic
        marginal_product = np.maximum(
            doc_freq * (n_docs - doc_freq) * total_clean * total_toxic, 1
        )
        toxic_excess = np.maximum(n_toxic * total_clean - n_clean * total_toxic, 0)
        log_odds = np.log((n_toxic + 1) / (n_clean + 2))
        is_cue = (
            n_docs * toxic_excess**2 / marginal_product >= _SIGNIFICANT_CHI_SQUARE
        ) & (log_odds > 0)
        cues.append((terms[is_cue], log_odds[is_cue]))
    return cues


class PlattCalibrator(NamedTuple):
    """Maps votes to probabilities with an increasing logistic function (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | int = 1
    ) -> Self | None:
        """Fit the calibrator on held-out votes, or return ``None`` if they are uninformative.

        ``sample_weights`` gives the number of texts that each sampled example represents.
        """
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        if (
            not n_pos
            or not n_neg
            or votes[labels == 1].mean() <= votes[labels == 0].mean()
        ):
            return None
        # Label smoothing keeps the coefficients finite even if the classes are perfectly separable.
        targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        design = np.column_stack([votes, np.ones(len(votes))])
        coefs = np.zeros(2)
        for _ in range(100):
            probs = cls(*coefs)(votes)
            hessian = design.T * (sample_weights * probs * (1 - probs)) @ design
            step = np.linalg.lstsq(
                hessian, design.T @ (sample_weights * (targets - probs))
            )[0]
            coefs += step / max(1, np.abs(design @ step).max() / 2)
        return cls(*coefs.tolist())

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * votes + self.intercept) / 2)) / 2
