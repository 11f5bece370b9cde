"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import sizes_to_offsets, parent_indices

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class ChainModel:
    """CRF that scores labels as the sum of positive items' feature ``weights`` and ``transitions``.

    ``transitions[a][b]`` is the score for a transition from label ``a`` to label ``b``.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, sequence: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely labels for a sequence of feature lists, using Viterbi decoding."""
        (neg_neg, neg_pos), (pos_neg, pos_pos) = self.transitions
        neg, pos, backpointers = 0.0, 0.0, []
        for step, features in enumerate(sequence):
            if step:
                backpointers.append(
                    (pos + pos_neg > neg + neg_neg, pos + pos_pos > neg + neg_pos)
                )
                neg, pos = max(neg + neg_neg, pos + pos_neg), max(
                    neg + neg_pos, pos + pos_pos
                )
            pos += sum(self.weights.get(feature, 0.0) for feature in features)
        labels = [pos > neg] if sequence else []
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


def train(
    examples: Sequence[tuple[Sequence[Sequence[str]], Sequence[bool]]],
    prior: ChainModel,
    l2_penalty: float = 1.0,
) -> ChainModel:
    """Fit a CRF to (feature lists, labels) pairs, with a Gaussian prior centred on ``prior``.

    Maximises the penalised likelihood with full-batch AdaGrad. Unseen features keep prior weights.
    """
    items = [features for sequence, _ in examples for features in sequence]
    feature_names = sorted(
        {feature for features in items for feature in features} | set(prior.weights)
    )
    feature_to_id = {name: i for i, name in enumerate(feature_names)}
    feature_ids = np.array(
        [feature_to_id[name] for features in items for name in features], np.int64
    )
    item_ids = parent_indices(sizes_to_offsets([len(features) for features in items]))
    labels = np.array([label for _, targets in examples for label in targets], np.int64)
    offsets = sizes_to_offsets([len(sequence) for sequence, _ in examples])
    successors = np.setdiff1d(np.arange(len(items)), offsets)
    observed_transitions = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )

    prior_params = np.append(
        [prior.weights.get(name, 0.0) for name in feature_names], prior.transitions
    )
    params = prior_params.copy()
    grad_sq_sum = np.ones(len(prior_params))
    for _ in range(_TRAINING_STEPS):
        scores = np.bincount(item_ids, params[feature_ids], len(items))
        marginals, expected_transitions = compute_marginals(
            scores, params[-4:].reshape(2, 2), offsets
        )
        feature_grad = np.bincount(
            feature_ids, (labels - marginals)[item_ids], len(feature_names)
        )
        gradient = np.append(
            feature_grad, observed_transitions - expected_transitions.ravel()
        ) - l2_penalty * (params - prior_params)
        grad_sq_sum += gradient**2
        params += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return ChainModel(
        dict(zip(feature_names, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positive-label marginals and expected transition counts via batched forward-backward."""
    lengths = np.diff(offsets)
    step_indices = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    emissions = np.column_stack([np.zeros_like(scores, float), scores])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in step_indices:
        forward[idx] += np.logaddexp(
            *(forward[idx - 1, a, None] + transitions[a] for a in (0, 1))
        )
    for idx in reversed(step_indices):
        suffix_scores = emissions[idx] + backward[idx]
        backward[idx - 1] = np.logaddexp(
            *(suffix_scores[:, b, None] + transitions[:, b] for b in (0, 1))
        )
    state_scores = forward + backward
    log_z = np.logaddexp(state_scores[:, 0], state_scores[:, 1])
    idx = np.concatenate([np.empty(0, np.int64), *step_indices])
    suffix_scores = emissions[idx] + backward[idx] - log_z[idx, None]
    expected_transitions = np.exp(
        forward[idx - 1][:, :, None] + transitions + suffix_scores[:, None, :]
    ).sum(axis=0)
    return np.exp(state_scores[:, 1] - log_z), expected_transitions
