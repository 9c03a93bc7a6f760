"""The slopes of the byte network against measured ones, and vote reliability against known labellers."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from quarry.llm.byte_gru import ByteGru
from quarry.llm.quality_classifier import BAD, GOOD, SILENT, vote_reliability


def test_slopes_are_those_of_the_loss():
    random = np.random.default_rng(5)
    data, label = random.integers(97, 101, (6, 4)), np.array([0, 2, 1, 2])
    model = ByteGru(3, hidden=4)
    _, slopes = model.gradients(data, label)
    assert slopes.keys() == model.weights.keys()
    for name, weights in model.weights.items():
        largest = np.argsort(-np.abs(slopes[name]), axis=None)[:6]
        for at in [np.unravel_index(i, weights.shape) for i in largest]:
            own, losses = weights[at], []
            for step in (0.01, -0.01):
                weights[at] = own + step
                losses.append(model.gradients(data, label)[0])
            weights[at] = own
            assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02, abs=2e-4), (name, at)


def test_vote_reliability_finds_how_far_to_trust_each_labeller():
    # made-up labellers: how often each is right on good and on bad texts; the last one mostly keeps silent
    right, speaks, share_good = [(0.95, 0.9), (0.85, 0.9), (0.8, 0.7), (0.55, 0.5), (0.9, 0.95)], [1, 1, 1, 1, 0.3], 0.7
    patterns = np.array(list(product((GOOD, BAD, SILENT), repeat=5)))
    chance = np.empty((2, len(patterns)))
    for quality, prior in enumerate((share_good, 1 - share_good)):
        votes = np.ones((5, len(patterns)))
        for j in range(5):
            good = right[j][0] if quality == 0 else 1 - right[j][1]
            votes[j] = np.select([patterns[:, j] == GOOD, patterns[:, j] == BAD], [speaks[j] * good, speaks[j] * (1 - good)], 1 - speaks[j])
        chance[quality] = prior * votes.prod(axis=0)
    seen = chance.sum(axis=0) > 0
    found = vote_reliability(patterns[seen], 1e7 * chance.sum(axis=0)[seen], rounds=1000)
    assert np.abs(found - (chance[0] / np.where(seen, chance.sum(axis=0), 1))[seen]).max() < 0.02
