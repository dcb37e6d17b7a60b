"""Logistic regression on text shape features and on terms chosen by forward selection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.text_features import Features

# Ridge penalties. Shape features are fractions, so they need larger weights than terms do.
_SHAPE_PENALTY, _TERM_PENALTY = 0.02, 0.1
_TERMS_PER_STEP = 256
# Term columns above this cosine similarity are treated as duplicates, as is typical of a word and its longest stems.
_SIMILARITY_THRESHOLD = 0.95
_NEWTON_STEPS = 50
_OCCURRENCES_PER_BATCH = 2**18


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class TextClassifier:
    bias: float
    shape_weights: np.ndarray
    terms: np.ndarray
    term_weights: np.ndarray

    def log_odds(self, features: Features) -> np.ndarray:
        term_indices = (
            pc.index_in(features.terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(term_indices >= 0)
        contributions = (
            self.term_weights[term_indices[matched]] * features.strengths[matched]
        )
        term_log_odds = np.bincount(
            features.holders[matched], contributions, len(features.shape)
        )
        return self.bias + features.shape @ self.shape_weights + term_log_odds


def fit_classifier(
    features: Features, labels: np.ndarray, default_log_odds: float
) -> TextClassifier:
    """Fit on texts labelled 0 or 1, ignoring NaN labels. With no labels, the model predicts ``default_log_odds``.

    All terms are candidates. Forward selection adds those whose score test statistic exceeds the maximum expected
    by chance for the vocabulary size, until none remain. Of highly similar terms, only the best-scoring is added.
    """
    is_labelled = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    encoded = pa.array(features.terms).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    design = np.column_stack([np.ones(len(labels)), features.shape])
    selected = []
    num_fixed = design.shape[1]
    is_tried = np.zeros(len(vocabulary), bool)

    def sum_by_term(text_values: np.ndarray, power: int) -> np.ndarray:
        sums = np.zeros(len(vocabulary))
        for start in range(0, len(codes), _OCCURRENCES_PER_BATCH):
            batch = slice(start, start + _OCCURRENCES_PER_BATCH)
            np.add.at(
                sums,
                codes[batch],
                text_values[features.holders[batch]]
                * features.strengths[batch] ** power,
            )
        return sums

    while True:
        penalties = np.repeat(
            [_SHAPE_PENALTY, _TERM_PENALTY], [num_fixed, len(selected)]
        )
        weights = _fit_newton(
            design[is_labelled], targets[is_labelled], default_log_odds, penalties
        )
        fitted = sigmoid(default_log_odds + design @ weights)
        gradients = sum_by_term(is_labelled * (targets - fitted), 1)
        hessian_diagonal = sum_by_term(is_labelled * fitted * (1 - fitted), 2)
        scores = gradients**2 / (hessian_diagonal + _TERM_PENALTY)
        significant = np.flatnonzero(
            ~is_tried & (scores > 2 * np.log1p(len(vocabulary)))
        )
        candidates = significant[np.argsort(-scores[significant], kind="stable")][
            :_TERMS_PER_STEP
        ]
        if not len(candidates):
            return TextClassifier(
                default_log_odds + weights[0],
                weights[1:num_fixed],
                vocabulary[selected],
                weights[num_fixed:],
            )
        is_tried[candidates] = True
        term_matrix = _build_term_matrix(features, vocabulary[candidates])
        accepted = _select_dissimilar_columns(term_matrix)
        design = np.column_stack([design, term_matrix[:, accepted]])
        selected = selected + candidates[accepted].tolist()


def _build_term_matrix(features: Features, terms: np.ndarray) -> np.ndarray:
    """Build a dense document-term matrix of strengths for ``terms``."""
    term_indices = pc.index_in(features.terms, pa.array(terms))
    matched = pc.indices_nonzero(term_indices.is_valid()).to_numpy()
    matrix = np.zeros((len(features.shape), len(terms)), np.float32)
    matrix[features.holders[matched], term_indices.drop_null().to_numpy()] = (
        features.strengths[matched]
    )
    return matrix


def _select_dissimilar_columns(matrix: np.ndarray) -> list[int]:
    """Greedily select column indices, skipping any column too similar by cosine to one already selected."""
    normalised = matrix / np.linalg.norm(matrix, axis=0)
    selected = []
    for index, similarities in enumerate(normalised.T @ normalised):
        if (similarities[selected] <= _SIMILARITY_THRESHOLD).all():
            selected.append(index)
    return selected


def _fit_newton(
    design: np.ndarray, targets: np.ndarray, offset: float, penalties: np.ndarray
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        log_odds = offset + design @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - targets @ log_odds
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(offset + design @ weights)
        hessian = (design.T * (fitted * (1 - fitted))) @ design + np.diag(penalties)
        step = np.linalg.solve(
            hessian, design.T @ (targets - fitted) - penalties * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
