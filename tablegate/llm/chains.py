"""Linear-chain inference, vectorized over all documents in a batch.

Scores are in log space. ``emissions`` has one row per position and one column per state. Chain ``i`` spans rows
``offsets[i]:offsets[i + 1]`` and must be non-empty. Loops iterate over timesteps, and NumPy vectorizes across chains.
"""

import numpy as np

from tablegate.llm.arrays import offsets_to_parent_indices


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return row indices grouped by timestep, starting from the second position of each chain."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    timesteps = np.arange(1, lengths.max(initial=0))
    return [
        starts[:count] + timestep
        for timestep, count in zip(timesteps, np.searchsorted(-lengths, -timesteps))
    ]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-position state marginals, expected transition counts, and each chain's log partition function."""
    timestep_rows = _indices_by_timestep(offsets)
    forward = emissions.astype(np.float64)
    backward = np.zeros(emissions.shape)
    for rows in timestep_rows:
        forward[rows] += np.logaddexp.reduce(
            forward[rows - 1, :, None] + transitions, axis=1
        )
    log_partition = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1)
    forward -= log_partition[offsets_to_parent_indices(offsets), None]
    expected_counts = np.zeros(transitions.shape)
    for rows in reversed(timestep_rows):
        suffix_scores = transitions + (emissions[rows] + backward[rows])[:, None, :]
        backward[rows - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
        expected_counts += np.exp(forward[rows - 1, :, None] + suffix_scores).sum(
            axis=0
        )
    return np.exp(forward + backward), expected_counts, log_partition


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the state at each position on its chain's highest-scoring path. Ties go to the lower state index."""
    timestep_rows = _indices_by_timestep(offsets)
    best_scores = emissions.astype(np.float64)
    backpointers = np.zeros(emissions.shape, np.int64)
    for rows in timestep_rows:
        path_scores = best_scores[rows - 1, :, None] + transitions
        backpointers[rows] = path_scores.argmax(axis=1)
        best_scores[rows] += path_scores.max(axis=1)
    states = best_scores.argmax(axis=1)
    for rows in reversed(timestep_rows):
        states[rows - 1] = backpointers[rows, states[rows]]
    return states
