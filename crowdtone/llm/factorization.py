"""A factorization machine (Rendle, ICDM 2010) that classifies sets of hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors to its score. This captures interactions between terms that carry no signal
individually, in time linear in the number of terms.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdtone.llm.lists import replace_list_values

_BATCH_SIZE = 64
_MIN_STEPS = 600
_LEARNING_RATE = 0.5
_PENALTY = 0.05
_SMOOTHING = 1e-4
_DROPOUT = 0.2
# Prior: one in this many terms is expected to be informative about the label.
_TERMS_PER_INFORMATIVE_TERM = 200
_MIN_SALIENCE = 0.05


@dataclass
class FactorizationMachine:
    """Binary classifier that uses ``salience`` as feature values to emphasize informative terms."""

    terms: pa.Array
    salience: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        term_lists: pa.ListArray,
        labels: np.ndarray,
        rank: int = 4,
        epochs: int = 3,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Minimize logistic loss with AdaGrad. Predictions are constant if a class is missing."""
        rng = np.random.default_rng(seed)
        base_rate = (labels.sum() + 0.5) / (len(labels) + 2)
        terms, counts = term_lists.flatten().value_counts().flatten()
        positive_indices = pc.index_in(term_lists.filter(labels == 1).flatten(), terms)
        doc_freq = counts.to_numpy()
        positive_freq = np.bincount(positive_indices, minlength=len(terms))
        # Drop terms that occur in a single text, since they could only overfit to it.
        vocab_mask = (doc_freq > 1) & (0 < labels.sum() < len(labels))
        model = cls(
            terms=terms.filter(vocab_mask),
            salience=_salience(
                positive_freq[vocab_mask], doc_freq[vocab_mask], base_rate
            ),
            weights=np.zeros(vocab_mask.sum()),
            factors=rng.normal(0, 0.1, (rank, vocab_mask.sum())),
            bias=math.log(base_rate / (1 - base_rate)),
        )
        if vocab_mask.any():
            steps = max(_MIN_STEPS, epochs * len(labels) // _BATCH_SIZE)
            model._descend(model._columns(term_lists), labels, steps, rng)
        return model

    def predict(self, term_lists: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each list of distinct hashed terms."""
        logits, _, _ = self._forward(
            *_sparse_indices(self._columns(term_lists)), len(term_lists)
        )
        return _sigmoid(logits)

    def _columns(self, term_lists: pa.ListArray) -> pa.ListArray:
        """Map each text's terms to their indices in ``terms``, dropping out-of-vocabulary terms."""
        return replace_list_values(
            pc.index_in(term_lists.flatten(), self.terms), term_lists
        )

    def _forward(self, rows: np.ndarray, columns: np.ndarray, num_rows: int):
        """Return each text's logit, summed latent vectors and length normalization factor."""
        values = self.salience[columns]
        vectors = self.factors.take(columns, axis=1) * values
        sums = np.array(
            [np.bincount(rows, component, num_rows) for component in vectors]
        )
        interactions = (
            (sums**2).sum(axis=0)
            - np.bincount(rows, (vectors**2).sum(axis=0), num_rows)
        ) / 2
        scale = 1 / np.sqrt(1 + np.bincount(rows, minlength=num_rows))
        linear = np.bincount(rows, self.weights[columns] * values, num_rows)
        return self.bias + linear + scale * interactions, sums, scale

    def _descend(
        self,
        term_indices: pa.ListArray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        weight_sum_sq = np.zeros_like(self.weights)
        factor_sum_sq = np.zeros_like(self.factors)
        bias_sum_sq = 0.0
        doc_freq = np.bincount(term_indices.flatten().to_numpy())
        for _ in range(steps):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            rows, columns = _sparse_indices(term_indices.take(batch))
            # Feature dropout prevents co-adaptation, so each term learns its own weight.
            keep_mask = rng.random(len(rows)) >= _DROPOUT
            rows = rows[keep_mask]
            columns = columns[keep_mask]
            logits, sums, scale = self._forward(rows, columns, _BATCH_SIZE)
            errors = _sigmoid(logits) - labels[batch]
            active, inverse = np.unique(columns, return_inverse=True)
            values = self.salience[active]
            penalty_fraction = np.bincount(inverse) / doc_freq[active]

            grad = values * np.bincount(inverse, errors[rows])
            _step(self.weights, weight_sum_sq, active, grad, penalty_fraction)

            scaled_errors = (errors * scale)[rows]
            self_term = values * np.bincount(inverse, scaled_errors)
            for factor, sum_sq, total in zip(self.factors, factor_sum_sq, sums):
                grad = values * (
                    np.bincount(inverse, scaled_errors * total[rows])
                    - self_term * factor[active]
                )
                _step(factor, sum_sq, active, grad, penalty_fraction)

            bias_sum_sq += errors.sum() ** 2
            self.bias -= (
                _LEARNING_RATE * errors.sum() / math.sqrt(bias_sum_sq + _SMOOTHING)
            )


def _step(
    params: np.ndarray,
    sum_sq: np.ndarray,
    indices: np.ndarray,
    grad: np.ndarray,
    penalty_fraction: np.ndarray,
) -> None:
    """Apply an in-place AdaGrad update at ``indices`` with this batch's share of the L2 penalty."""
    grad = grad + _PENALTY * penalty_fraction * params[indices]
    sum_sq[indices] += grad**2
    params[indices] -= _LEARNING_RATE * grad / np.sqrt(sum_sq[indices] + _SMOOTHING)


def _sparse_indices(term_indices: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        term_indices.value_parent_indices().to_numpy(),
        term_indices.flatten().to_numpy().astype(np.intp),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _salience(
    positive_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the posterior probability that each term's positive rate differs from ``base_rate``.

    The term-specific rate has a uniform prior.
    """
    log_factorial = np.concatenate(
        [[0], np.log(np.arange(1, doc_freq.max(initial=0) + 2)).cumsum()]
    )
    negative_freq = doc_freq - positive_freq
    alt_log_lik = (
        log_factorial[positive_freq]
        + log_factorial[negative_freq]
        - log_factorial[doc_freq + 1]
    )
    null_log_lik = positive_freq * math.log(base_rate) + negative_freq * math.log(
        1 - base_rate
    )
    return np.maximum(
        _sigmoid(alt_log_lik - null_log_lik - math.log(_TERMS_PER_INFORMATIVE_TERM)),
        _MIN_SALIENCE,
    )
