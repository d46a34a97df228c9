"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from milepost.llm import arrays

Features = Collection[str]


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with feature `weights` for label 1 and transition scores `transitions[a][b]` from label `a` to `b`."""

    weights: dict[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, sequence: Sequence[Features]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm."""
        if not sequence:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        first_emission, *emissions = (
            sum(map(self.weights.get, features, repeat(0.0))) for features in sequence
        )
        score_0 = 0.0
        score_1 = first_emission
        backpointers = []
        for emission in emissions:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_1 + trans_10, score_0 + trans_00),
                max(score_1 + trans_11, score_0 + trans_01) + emission,
            )
        labels = [score_1 > score_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    @classmethod
    def fit(
        cls,
        sequences: Sequence[Sequence[Features]],
        labels: Sequence[Sequence[bool]],
        l2_penalty: float = 0.5,
        num_steps: int = 200,
    ) -> ChainCRF:
        """Fit the model by maximising the L2-regularised conditional log-likelihood with Adam."""
        feature_sets = list(chain.from_iterable(sequences))
        feature_names = sorted(set(chain.from_iterable(feature_sets)))
        feature_to_id = {name: index for index, name in enumerate(feature_names)}
        feature_ids = np.array(
            [feature_to_id[name] for features in feature_sets for name in features],
            np.int64,
        )
        position_ids = arrays.segment_ids(
            np.array([len(features) for features in feature_sets], np.int64)
        )
        y_true = np.array(list(chain.from_iterable(labels)), np.int64)

        timesteps = arrays.concat_ranges(
            0, np.array([len(sequence) for sequence in sequences], np.int64)
        )
        timestep_indices = [
            np.flatnonzero(timesteps == t)
            for t in range(1, timesteps.max(initial=0) + 1)
        ]
        non_start_indices = np.flatnonzero(timesteps)
        observed_counts = np.bincount(
            2 * y_true[non_start_indices - 1] + y_true[non_start_indices], minlength=4
        )

        params, moment1, moment2 = np.zeros((3, len(feature_names) + 4))
        for step in range(1, num_steps + 1):
            scores = np.bincount(position_ids, params[feature_ids], len(feature_sets))
            probs, expected_counts = marginals(
                scores, params[-4:].reshape(2, 2), timestep_indices
            )
            gradient = np.append(
                np.bincount(
                    feature_ids, (y_true - probs)[position_ids], len(feature_names)
                ),
                observed_counts - expected_counts.ravel(),
            )
            gradient -= l2_penalty * params
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.95 * moment2 + 0.05 * gradient**2
            learning_rate = 0.2 * (1 - step / (num_steps + 1))
            params += (
                learning_rate
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
            )
        return cls(
            dict(zip(feature_names, params[:-4].tolist())),
            params[-4:].reshape(2, 2).tolist(),
        )


def marginals(
    scores: np.ndarray, transitions: np.ndarray, timestep_indices: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the probability of label 1 at each position and the expected transition counts.

    Sequences are concatenated and processed together. `timestep_indices[i]` holds their indices at zero-based step `i + 1`.
    """
    emissions = np.column_stack([np.zeros(len(scores)), scores])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in timestep_indices:
        path_scores = forward[idx - 1, :, None] + transitions
        forward[idx] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    expected_counts = np.zeros((2, 2))
    for idx in reversed(timestep_indices):
        path_scores = transitions + (emissions[idx] + backward[idx])[:, None, :]
        backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
        log_partition = np.logaddexp(*(forward[idx] + backward[idx]).T)
        expected_counts += np.exp(
            path_scores + (forward[idx - 1] - log_partition[:, None])[:, :, None]
        ).sum(axis=0)
    score_0, score_1 = (forward + backward).T
    return np.exp(score_1 - np.logaddexp(score_0, score_1)), expected_counts
