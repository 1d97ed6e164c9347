"""A two-state linear-chain conditional random field (CRF) for batches of token sequences."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

_EPOCHS = 4
_MIN_STEPS = 300
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 0.1
_SCORE_LIMIT = 60.0


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated token sequences.

    `features` has one row per feature template and one column per token. It holds feature indices,
    with -1 for unknown features. `opens` is a boolean mask of the first token of each sequence.
    """

    features: np.ndarray
    opens: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters: feature `weights` for the tagged state and a 2 x 2 `transitions` score matrix.

    The last weight is zero and is used for unknown features. Sequences start in the untagged state.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability that each token is tagged, given its full sequence."""
        return self.pair_marginals(batch)[:, 1].sum(axis=0)

    def pair_marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Compute pairwise marginals by forward-backward, indexed by (previous state, state, token)."""
        scores = np.clip(
            self.weights[batch.features].sum(axis=0), -_SCORE_LIMIT, _SCORE_LIMIT
        )
        potentials = np.repeat(
            np.exp(self.transitions)[:, :, None], len(scores), axis=2
        )
        potentials[:, 1] *= np.exp(scores)
        # Identical rows make a transition independent of the previous state, separating sequences.
        potentials[1][:, batch.opens] = potentials[0][:, batch.opens]

        forward = _prefix_products(potentials)[0]
        backward = _prefix_products(potentials.swapaxes(0, 1)[..., ::-1]).sum(axis=0)[
            :, ::-1
        ]
        potentials[..., 1:] *= forward[:, None, :-1]
        potentials[..., :-1] *= backward[None, :, 1:]
        potentials[0][:, batch.opens] += potentials[1][:, batch.opens]
        potentials[1][:, batch.opens] = 0
        return potentials / potentials.sum(axis=(0, 1))


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]], feature_count: int
) -> CrfModel:
    """Fit a CRF to boolean tags by maximum likelihood, using AdaGrad with L2 regularisation."""
    tagged_count, token_count = (
        sum(agg(tags) for _, tags in batches) for agg in (np.sum, len)
    )
    log_odds = np.log((tagged_count + 1) / (token_count - tagged_count + 1))
    model = CrfModel(
        np.zeros(feature_count + 1), np.array([[0, log_odds], [0, log_odds]])
    )
    parameters = model.weights, model.transitions
    accumulators = [np.ones_like(param) for param in parameters]
    for batch, tags in islice(cycle(batches), max(_MIN_STEPS, _EPOCHS * len(batches))):
        weight_grad, transition_grad = likelihood_gradient(model, batch, tags)
        weight_grad -= _WEIGHT_DECAY * model.weights / len(batches)
        for param, gradient, acc in zip(
            parameters, (weight_grad, transition_grad), accumulators
        ):
            acc += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(acc)
    return model


def likelihood_gradient(
    model: CrfModel, batch: SequenceBatch, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihood gradients (observed minus expected counts) for weights and transitions."""
    residuals = -model.pair_marginals(batch)
    previous_tags = np.roll(tags, 1) & ~batch.opens
    residuals[previous_tags.astype(int), tags.astype(int), np.arange(len(tags))] += 1
    template_idx, token_idx = np.nonzero(batch.features >= 0)
    weight_grad = np.zeros_like(model.weights)
    np.add.at(
        weight_grad,
        batch.features[template_idx, token_idx],
        residuals[:, 1].sum(axis=0)[token_idx],
    )
    return weight_grad, residuals.sum(axis=2)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of a sequence of 2 x 2 matrices, up to a scale factor.

    This is a parallel prefix scan: it multiplies adjacent pairs and recurses on the half-length
    sequence, so one very long text needs no more array operations than many short ones.
    """
    count = matrices.shape[2]
    products = matrices.copy()
    if count > 1:
        pair_prefixes = _prefix_products(
            _multiply_matrices(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 1::2] = pair_prefixes
        products[..., 2::2] = _multiply_matrices(
            pair_prefixes[..., : (count - 1) // 2], matrices[..., 2::2]
        )
    return products


def _multiply_matrices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[:1]
    product += left[:, 1:] * right[1:]
    product /= product[0, 0] + product[1, 1]
    return product
