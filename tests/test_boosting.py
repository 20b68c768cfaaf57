"""Boosted trees: splits are the best there are, and growing goes on while later trees may still help."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest

from curbside.operators import boosting, forecast

SETTINGS = forecast._settings(forecast.MODEL_PARAMS)


@pytest.mark.parametrize(
    "error, best, grown",
    [
        (lambda n: 1.0 if n <= 10 else max(0.9, 1.0 - 0.002 * (n - 10)), 60, 120),  # gains begin late
        (lambda n: 1.0 + 0.001 * abs(n - 12), 12, 72),
    ],
)
def test_growing_goes_on_past_trees_without_gain(monkeypatch, error, best, grown):
    tried = []

    def grow(bins, residual, sample, features, settings):
        tried.append(len(tried) + 1)
        gain = error(tried[-1]) - error(tried[-1] - 1)  # moves the held-back row's error along the curve
        return np.array([-1]), np.zeros(1, int), np.array([gain]), np.zeros(1), np.zeros(len(bins), int)

    monkeypatch.setattr(boosting, "_grow_tree", grow)
    nodes = boosting.fit(np.full((2, 1), error(0)), np.zeros(2), np.array([False, True]), dataclasses.replace(SETTINGS, step=1.0), 0)
    assert nodes["tree"].max() + 1 == best and len(tried) == grown


def test_every_split_is_the_best_by_brute_force():
    rng = np.random.default_rng(3)
    bins, residual = rng.integers(0, boosting.BINS, (600, 4)).astype(np.uint8), rng.standard_normal(600)
    sample, features = np.flatnonzero(rng.random(600) < 0.8), np.array([0, 2, 3])
    s = dataclasses.replace(SETTINGS, max_depth=3)
    feature, cut, value, gain, leaf = boosting._grow_tree(bins, residual, sample, features, s)
    rows = {0: sample}
    for node in range(7):
        if node not in rows:
            continue
        own = rows[node]
        assert np.isclose(value[node], residual[own].mean())
        gains = [-np.inf]
        for f in features:
            for c in range(boosting.BINS):
                left = bins[own, f] <= c
                if min(left.sum(), (~left).sum()) >= s.rows_per_leaf:
                    gains.append(residual[own][left].sum() ** 2 / left.sum() + residual[own][~left].sum() ** 2 / (~left).sum() - residual[own].sum() ** 2 / len(own))
        assert (feature[node] >= 0) == (max(gains) > 1e-9)
        if feature[node] >= 0:
            assert np.isclose(gain[node], max(gains))
            left = bins[own, feature[node]] <= cut[node]
            rows[2 * node + 1], rows[2 * node + 2] = own[left], own[~left]
    assert len(rows) > 3
