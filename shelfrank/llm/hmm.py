"""A discrete hidden Markov model using the scaled forward-backward algorithm (Rabiner, 1989)."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from shelfrank.llm.arrays import TimeMajorLayout, lengths_to_offsets

# Additive smoothing for each outcome, split evenly across the states.
_PSEUDO_COUNT = 0.5

# Prevents products of three probabilities from underflowing in single precision.
_MIN_PROBABILITY = 1e-10

# Sticky initial states capture a long context, so they differentiate within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.9


class HiddenMarkovModel(NamedTuple):
    """An HMM defined by its initial, transition and emission probabilities.

    Sequences are passed concatenated in `symbols`, with their `lengths`, which must be positive.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def seeded(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialize a model for training, with randomly perturbed symbol frequencies as emissions."""
        noise = np.random.default_rng(seed).lognormal(
            size=(n_states, len(symbol_counts))
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        emissions = (symbol_counts + _PSEUDO_COUNT) * noise
        return cls(*map(_normalize_counts, (np.ones(n_states), transitions, emissions)))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Estimate the smoothed maximum likelihood model from summed `expected_counts` (M-step)."""
        n_states = len(counts)
        initial, transitions, emissions = np.hsplit(
            counts + _PSEUDO_COUNT / n_states, [1, 1 + n_states]
        )
        return cls(*map(_normalize_counts, (initial.ravel(), transitions, emissions)))

    @property
    def counts_shape(self) -> tuple[int, int]:
        n_states, n_symbols = self.emissions.shape
        return n_states, 1 + n_states + n_symbols

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return expected initial, transition and emission counts, one row per state (E-step)."""
        model_f32 = type(self)(*(param.astype(np.float32) for param in self))
        layout = TimeMajorLayout(lengths)
        symbols = layout.arrange(symbols).astype(np.intp)
        n_states, n_symbols = self.emissions.shape
        transition_weights = np.zeros((n_states, n_states))
        flat_emission_counts = np.zeros(n_symbols * n_states, dtype=np.float32)
        flat_indices = np.arange(len(flat_emission_counts)).reshape(n_symbols, n_states)
        next_message = np.empty((0, n_states), dtype=np.float32)
        for step, scaled_emissions, forward, _ in reversed(
            list(model_f32._forward(symbols, layout))
        ):
            active = slice(len(next_message))
            backward = next_message @ model_f32.transitions.T
            transition_weights += forward[active].T @ next_message
            forward[active] *= backward
            scaled_emissions[active] *= backward
            posteriors = forward
            next_message = scaled_emissions
            np.add.at(
                flat_emission_counts,
                flat_indices.take(symbols[step], axis=0).ravel(),
                posteriors.ravel(),
            )
        emission_counts = flat_emission_counts.reshape(n_symbols, n_states).T
        return np.column_stack(
            [
                posteriors.sum(axis=0),
                transition_weights * self.transitions,
                emission_counts,
            ]
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        layout = TimeMajorLayout(lengths)
        scales = [scale for *_, scale in self._forward(layout.arrange(symbols), layout)]
        log_probs = layout.restore(np.log10(np.concatenate(scales)))
        return np.add.reduceat(log_probs, lengths_to_offsets(lengths)[:-1])

    def _forward(self, symbols: np.ndarray, layout: TimeMajorLayout) -> Iterator[tuple]:
        """Yield each step with its per-sequence scaled emissions, forward probabilities and scale.

        The scale is the probability of the symbol given the preceding symbols. Dividing by it
        normalizes the state probabilities to sum to 1, preventing underflow at any sequence length.
        """
        emissions_by_symbol = np.ascontiguousarray(self.emissions.T)
        ones = np.ones_like(self.transitions)
        predicted = self.initial[None, :]
        for step in layout.steps:
            emission_probs = emissions_by_symbol.take(symbols[step], axis=0)
            forward = predicted[: len(emission_probs)] * emission_probs
            # Compute and broadcast row sums with a matmul, since NumPy is slow along short rows.
            scales = forward @ ones
            forward /= scales
            emission_probs /= scales
            predicted = forward @ self.transitions
            yield step, emission_probs, forward, scales[:, 0].copy()


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    clipped = np.maximum(counts / counts.sum(axis=-1, keepdims=True), _MIN_PROBABILITY)
    return clipped / clipped.sum(axis=-1, keepdims=True)
