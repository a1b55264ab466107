"""The forward-backward algorithm for a hidden Markov model, vectorized over many sequences.

Sequences are concatenated in ``symbols`` and must have positive ``lengths``. They are packed in
time-major order, longest first, so that each step is one matrix product over all active sequences.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from showtally.llm.batches import lengths_to_offsets


class Hmm(NamedTuple):
    """Initial, transition and emission probabilities.

    Indexed as ``start[state]``, ``moves[state, next]`` and ``emissions[symbol, state]``.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
    packed_indices, packed_symbols, steps = _arrange_by_time_step(symbols, lengths)
    scales = np.empty(len(symbols))
    for step, _, scale in _forward(model, packed_symbols, steps):
        scales[step] = scale
    return np.add.reduceat(
        np.log10(scales)[packed_indices], lengths_to_offsets(lengths)[:-1]
    )


def expected_counts(model: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the Baum-Welch expected counts (E-step), with one column per state.

    The first row holds initial-state counts, followed by the transition and emission rows.
    """
    _, packed_symbols, steps = _arrange_by_time_step(symbols, lengths)
    posteriors = np.empty((len(symbols), len(model.start)), model.moves.dtype)
    scales = np.empty(len(symbols), model.moves.dtype)
    for step, filtered, scale in _forward(model, packed_symbols, steps):
        posteriors[step], scales[step] = filtered, scale

    transitions = np.zeros(model.moves.shape)
    backward_matrix = np.ascontiguousarray(model.moves.T)
    weighted_beta = posteriors[:0]
    for step in reversed(steps):
        active_posteriors = posteriors[step][: len(weighted_beta)]
        transitions += active_posteriors.T @ weighted_beta
        beta = weighted_beta @ backward_matrix
        active_posteriors *= beta
        weighted_beta = (
            model.emissions.take(packed_symbols[step], axis=0) / scales[step, None]
        )
        weighted_beta[: len(beta)] *= beta
    emissions = [
        np.bincount(packed_symbols, weights, len(model.emissions))
        for weights in posteriors.T
    ]
    return np.vstack(
        [
            posteriors[steps[0]].sum(axis=0),
            transitions * model.moves,
            np.transpose(emissions),
        ]
    )


def from_counts(counts: np.ndarray, symbol_prior: np.ndarray) -> Hmm:
    """Fit a model to :func:`expected_counts` (M-step), smoothing to avoid zero probabilities."""
    states = counts.shape[1]
    state_probs = counts[: states + 1] + 1 / states
    state_probs /= state_probs.sum(axis=1, keepdims=True)
    emissions = counts[states + 1 :] + symbol_prior[:, None]
    return Hmm(state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0))


def random_model(symbol_probs: np.ndarray, states: int, seed: int) -> Hmm:
    """Randomly initialize a model with clusters of four similar states.

    Most transitions stay within a cluster. During training, clusters specialize into languages or
    topics, and their states into word classes.
    """
    rng = np.random.default_rng(seed)
    cluster = np.arange(states) // 4
    transitions = rng.gamma(1.0, size=(states, states)) * np.where(
        cluster[:, None] == cluster, 1, 1e-3
    )
    cluster_noise, state_noise = rng.normal(size=(2, len(symbol_probs), states))
    emissions = symbol_probs[:, None] * np.exp(
        0.3 * cluster_noise[:, cluster] + state_noise
    )
    return Hmm(
        np.full(states, 1 / states),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _arrange_by_time_step(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Return each symbol's time-major index, the packed symbols, and a slice per time step."""
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(n_active)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(len(symbols)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    packed_indices = offsets[time_steps] + np.repeat(rank, lengths)
    packed_symbols = np.empty(len(symbols), np.intp)
    packed_symbols[packed_indices] = symbols
    return (
        packed_indices,
        packed_symbols,
        [slice(*bounds) for bounds in pairwise(offsets.tolist())],
    )


def _forward(
    model: Hmm, packed_symbols: np.ndarray, steps: list[slice]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each time step's slice, filtered state probabilities and normalization constants."""
    ones = np.ones_like(model.start)
    predicted = model.start[None, :]
    for step in steps:
        filtered = model.emissions.take(packed_symbols[step], axis=0)
        filtered *= predicted[: len(filtered)]
        scale = filtered @ ones
        filtered /= scale[:, None]
        yield step, filtered, scale
        predicted = filtered @ model.moves
