"""Batched forward-backward and Baum-Welch algorithms for a hidden Markov model over integer symbols."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm import ragged
from riskloom.llm.ragged import PackedSequences


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: ``initial[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``.

    Count arrays stack these three vertically, so counts from different partitions can be merged by addition.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model that favours self-transitions, with emissions randomly perturbed from ``frequencies``."""
        noise = np.random.default_rng(seed).gamma(
            0.5, size=(len(frequencies), num_states)
        )
        transition_counts = 1 + 20 * num_states * np.eye(num_states)
        return cls.from_counts(
            np.vstack(
                [
                    np.ones(num_states),
                    transition_counts,
                    (frequencies[:, None] + 1) * noise,
                ]
            )
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, smoothing: float = 0.1
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step, adding ``smoothing`` to every count to avoid zero probabilities."""
        initial, transitions, emissions = np.split(
            counts + smoothing, [1, 1 + counts.shape[1]]
        )
        transitions /= transitions.sum(1, keepdims=True)
        return cls(
            initial[0] / initial.sum(), transitions, emissions / emissions.sum(0)
        )

    def no_counts(self) -> np.ndarray:
        return np.zeros(
            (1 + len(self.transitions) + len(self.emissions), len(self.initial))
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step and return the expected initial state, transition and emission counts."""
        packed = PackedSequences.of(lengths)
        symbols = symbols[packed.order]
        emission_probs = self.emissions.take(symbols, 0)
        forward, scale = self._forward(emission_probs.copy(), packed)
        emission_probs /= scale
        backward = np.ones_like(forward)
        transition_weights = np.zeros_like(self.transitions)
        for prev_step, step in reversed(packed.steps):
            message = emission_probs[step] * backward[step]
            backward[prev_step] = message @ self.transitions.T
            transition_weights += forward[prev_step].T @ message
        forward *= backward
        emission_counts = np.stack(
            [
                np.bincount(symbols, posterior, len(self.emissions))
                for posterior in forward.T
            ],
            1,
        )
        return np.vstack(
            [
                forward[packed.first].sum(0),
                transition_weights * self.transitions,
                emission_counts,
            ]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        packed = PackedSequences.of(lengths)
        _, scale = self._forward(self.emissions.take(symbols[packed.order], 0), packed)
        log_probs = np.empty(len(symbols))
        log_probs[packed.order] = np.log10(scale[:, 0])
        return ragged.segment_sums(log_probs, ragged.lengths_to_offsets(lengths), float)

    def _forward(
        self, probs: np.ndarray, packed: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward probabilities, normalised to sum to one, and their scaling factors.

        ``probs`` holds the emission probabilities on input and is overwritten in place.
        """
        scale = np.empty((len(probs), 1))
        ones = np.ones((len(self.initial), 1))
        for prev_step, step in [(None, packed.first), *packed.steps]:
            current = probs[step]
            current *= (
                self.initial
                if prev_step is None
                else probs[prev_step].dot(self.transitions)
            )
            current /= current.dot(ones, out=scale[step])
        return probs, scale
