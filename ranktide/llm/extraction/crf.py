"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from ranktide.llm.common.batches import lengths_to_offsets, offsets_to_parent_indices
from ranktide.llm.common.fitting import minimize

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCRF:
    """A fitted linear-chain CRF.

    The score of a label sequence is the sum of the feature ``weights`` at each position labelled 1, plus
    ``transitions[a][b]`` for each transition from label ``a`` to label ``b``.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, features: Features) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to label 0."""
        (t00, t01), (t10, t11) = self.transitions
        emissions = [
            sum(self.weights.get(name, 0.0) for name in names) for names in features
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        labels = [int(score_1 > score_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def fit_crf(
    sequences: Sequence[tuple[Features, Sequence[int]]], l2_penalty: float = 1.0
) -> ChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood minus ``l2_penalty / 2`` times the squared weight norm."""
    sequences = [(features, labels) for features, labels in sequences if labels]
    if not sequences:
        return ChainCRF({}, [[0.0, 0.0], [0.0, 0.0]])
    position_features = [names for features, _ in sequences for names in features]
    vocabulary = {
        name: idx
        for idx, name in enumerate(sorted(set(chain.from_iterable(position_features))))
    }
    feature_ids = np.fromiter(
        (vocabulary[name] for names in position_features for name in names), np.int64
    )
    position_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(names) for names in position_features])
    )
    labels = np.concatenate([labels for _, labels in sequences])
    offsets = lengths_to_offsets([len(labels) for _, labels in sequences])
    sequence_ids = offsets_to_parent_indices(offsets)
    # Vectorise across sequences: step t indexes position t + 1 of every sequence that is long enough.
    steps = [
        offsets[:-1][np.diff(offsets) > pos] + pos
        for pos in range(1, np.diff(offsets).max())
    ]
    non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:4].reshape(2, 2)
        emissions = np.zeros((len(labels), 2))
        emissions[:, 1] = np.bincount(
            position_ids, params[4:][feature_ids], len(labels)
        )
        forward, backward = _forward_backward(emissions, transitions, steps)
        log_z = np.logaddexp(*forward[offsets[1:] - 1].T)
        backward -= log_z[sequence_ids, None]
        pair_logp = (
            forward[non_initial - 1, :, None]
            + transitions
            + (emissions + backward)[non_initial, None, :]
        )
        errors = np.exp(forward[:, 1] + backward[:, 1]) - labels
        gradient = np.concatenate(
            [
                np.exp(pair_logp).sum(axis=0).ravel() - transition_counts,
                np.bincount(feature_ids, errors[position_ids]),
            ]
        )
        nll = log_z.sum() - emissions[:, 1] @ labels - params[:4] @ transition_counts
        return nll + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    fitted = minimize(loss_and_gradient, np.zeros(4 + len(vocabulary)), tolerance=1e-5)
    return ChainCRF(
        dict(zip(vocabulary, fitted[4:].tolist(), strict=True)),
        fitted[:4].reshape(2, 2).tolist(),
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, steps: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-space forward and backward scores for each position and label."""
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in steps:
        prev_scores = forward[idx - 1]
        forward[idx] += np.logaddexp(
            prev_scores[:, :1] + transitions[0], prev_scores[:, 1:] + transitions[1]
        )
    for idx in reversed(steps):
        next_scores = emissions[idx] + backward[idx]
        backward[idx - 1] = np.logaddexp(
            next_scores[:, :1] + transitions[:, 0],
            next_scores[:, 1:] + transitions[:, 1],
        )
    return forward, backward
