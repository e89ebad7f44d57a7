"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with begin, inside and outside tags.

Sequences are concatenated into one array, delimited by ``offsets``, and each timestep is vectorised
across all sequences. ``features`` has a row per feature template and a column per token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[tag, feature]`` and ``transitions[previous, tag]``. The start state is the outside tag."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(TAGS), features.shape[1]), self.weights.dtype)
        for template in features:
            scores += self.weights.take(template, axis=1)
        return scores

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence, using Viterbi decoding."""
        scores = self.emissions(features)
        tags = np.full(features.shape[1], OUTSIDE)
        starts, lengths = self._open_stretches(scores, offsets)
        timesteps = _indices_by_timestep(starts, lengths)
        scores[:, starts] += self.transitions[OUTSIDE, :, None]
        for idx in timesteps:
            scores[:, idx] += (
                scores[:, None, idx - 1] + self.transitions[:, :, None]
            ).max(axis=0)
        last_idx = starts + lengths - 1
        exit_scores = self.transitions[:, [OUTSIDE]] * ~np.isin(last_idx + 1, offsets)
        tags[last_idx] = (scores[:, last_idx] + exit_scores).argmax(axis=0)
        for idx in reversed(timesteps):
            tags[idx - 1] = (
                scores[:, idx - 1] + self.transitions[:, tags[idx]]
            ).argmax(axis=0)
        return tags

    def _open_stretches(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the segments left after pruning tokens the best path must tag as outside.

        A span's gain over the all-outside path is bounded by the sum of its tokens' best gains. A token in
        no range with a positive sum cannot be in a span, so even a very long sequence needs few timesteps.
        """
        transition_gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        upper_bound = transition_gains.max(axis=0) + np.maximum(
            transition_gains[:, OUTSIDE], 0
        )
        gains = (
            np.maximum(*(emissions[tag] + upper_bound[tag] for tag in (BEGIN, INSIDE)))
            - emissions[OUTSIDE]
        )
        prefix_sums = np.append(0, np.cumsum(gains))
        is_candidate = (
            np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
            >= np.minimum.accumulate(prefix_sums)[:-1]
        )
        continues_segment = np.zeros(len(prefix_sums), bool)
        continues_segment[1:-1] = is_candidate[1:] & is_candidate[:-1]
        continues_segment[offsets] = False
        starts = np.flatnonzero(is_candidate & ~continues_segment[:-1])
        return (
            starts,
            np.flatnonzero(is_candidate & ~continues_segment[1:]) + 1 - starts,
        )

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.emissions(features)
        exp_emissions = np.exp(scores - scores.max(axis=0))
        exp_transitions = np.exp(self.transitions)
        starts = offsets[:-1]
        timesteps = _indices_by_timestep(offsets[:-1], np.diff(offsets))
        alpha = exp_emissions.copy()
        beta = np.ones_like(exp_emissions)
        alpha[:, starts] = _normalise_columns(
            exp_emissions[:, starts] * exp_transitions[OUTSIDE, :, None]
        )
        for idx in timesteps:
            alpha[:, idx] = _normalise_columns(
                exp_emissions[:, idx] * (exp_transitions.T @ alpha[:, idx - 1])
            )
        expected_counts = np.zeros_like(exp_transitions)
        for idx in reversed(timesteps):
            weighted_beta = exp_emissions[:, idx] * beta[:, idx]
            prev_beta = exp_transitions @ weighted_beta
            expected_counts += exp_transitions * (
                alpha[:, idx - 1]
                / (alpha[:, idx - 1] * prev_beta).sum(axis=0)
                @ weighted_beta.T
            )
            beta[:, idx - 1] = _normalise_columns(prev_beta)
        marginals = _normalise_columns(alpha * beta)
        expected_counts[OUTSIDE] += marginals[:, starts].sum(axis=1)
        return marginals, expected_counts


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    l2: float = 0.3,
    iterations: int = 80,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood with Adam. Sequences must be non-empty."""
    previous_tags = np.roll(tags, 1)
    previous_tags[offsets[:-1]] = OUTSIDE
    one_hot_tags = np.eye(len(TAGS))[:, tags]
    observed_transitions = np.eye(len(TAGS))[:, previous_tags] @ one_hot_tags.T

    parameters = np.zeros((len(TAGS), feature_count + len(TAGS)))
    model = Crf(parameters[:, :feature_count], parameters[:, feature_count:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, iterations + 1):
        marginals, expected_transitions = model.expectations(features, offsets)
        errors = (np.tile(error, len(features)) for error in one_hot_tags - marginals)
        weight_gradient = [
            np.bincount(features.ravel(), error, feature_count) for error in errors
        ]
        gradient = (
            np.hstack([weight_gradient, observed_transitions - expected_transitions])
            - l2 * parameters
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (iterations + 1))
        parameters += (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
    return Crf(model.weights.copy(), model.transitions.copy())


def _indices_by_timestep(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """For each timestep after the first, return the token indices of all sequences that reach it."""
    order = np.argsort(-lengths)
    starts, timesteps = starts[order], np.arange(1, lengths.max(initial=0))
    return [
        starts[:count] + t
        for t, count in zip(timesteps, np.searchsorted(-lengths[order], -timesteps))
    ]


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
