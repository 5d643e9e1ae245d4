from itertools import product

import numpy as np
import pytest

from tablegate.llm.arrays import lengths_to_offsets
from tablegate.llm.chains import forward_backward, viterbi


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets([3, 1, 5, 2])
    emissions = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    log_partitions = []
    best_states = []
    for start, end in zip(offsets, offsets[1:]):
        positions, paths = np.arange(start, end), np.array(
            list(product(range(3), repeat=end - start))
        )
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        log_partitions.append(np.log(weights.sum()))
        best_states += paths[weights.argmax()].tolist()
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, transitions, offsets),
        (marginals, transition_counts, log_partitions),
    ):
        assert np.allclose(actual, expected)
    assert viterbi(emissions, transitions, offsets).tolist() == best_states
