"""Boosted regression trees for tables of bounded size, one model for each group of rows.

Spark brings the rows of a group together and fits groups in parallel; inside a
task one ensemble grows on its own residuals until further trees no longer help
rows it has not seen.  The fitted trees are themselves a table, one row for each node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group that are used at most; larger groups are sampled evenly by a hash of the row.
TRAINING_ROWS = 2_000_000
BINS = 64
#: Trees grown without a new least error on the held-back rows before growing stops.
PATIENCE = 60
NODES = "tree int, node int, feature int, threshold double, value double, gain double"


@dataclass(frozen=True)
class Settings:
    trees: int
    max_depth: int
    step: float
    row_sample: float
    feature_sample: float
    seed: int
    rows_per_leaf: int = 20


def _grow_tree(bins: np.ndarray, residual: np.ndarray, sample: np.ndarray, features: np.ndarray, s: Settings):
    """(split feature or -1, last bin going left, mean residual, gain) by node, and every row's leaf."""
    size = (2 << s.max_depth) - 1
    feature, cut = np.full(size, -1), np.zeros(size, np.int64)
    value, gain = np.zeros(size), np.zeros(size)
    node = np.zeros(len(bins), np.int64)
    chosen, left_out = [bins[sample, f].astype(np.int64) for f in features], residual[sample]
    for depth in range(s.max_depth + 1):
        first, nodes = (1 << depth) - 1, 1 << depth
        own = node[sample] - first
        if (here := own >= 0).sum() < len(own):  # rows whose node was not split stay behind
            sample, own, left_out, chosen = sample[here], own[here], left_out[here], [c[here] for c in chosen]
        if not len(own):
            break
        count = np.bincount(own, minlength=nodes)
        total = np.bincount(own, left_out, nodes)
        value[first : first + nodes] = total / np.maximum(count, 1)
        if depth == s.max_depth:
            break
        left_n, left = np.empty((nodes, len(features), BINS), np.int64), np.empty((nodes, len(features), BINS))
        begin = own * BINS
        for i, column in enumerate(chosen):
            cell = begin + column
            np.cumsum(np.bincount(cell, minlength=nodes * BINS).reshape(nodes, BINS), 1, out=left_n[:, i])
            np.cumsum(np.bincount(cell, left_out, nodes * BINS).reshape(nodes, BINS), 1, out=left[:, i])
        right_n, right = count[:, None, None] - left_n, total[:, None, None] - left
        better = left**2 / np.maximum(left_n, 1) + right**2 / np.maximum(right_n, 1) - (total**2 / np.maximum(count, 1))[:, None, None]
        better[np.minimum(left_n, right_n) < s.rows_per_leaf] = -np.inf
        best = better.reshape(nodes, -1).argmax(1)
        most = better.reshape(nodes, -1)[np.arange(nodes), best]
        splits = most > 1e-9
        at = first + np.flatnonzero(splits)
        feature[at], cut[at], gain[at] = features[best[splits] // BINS], best[splits] % BINS, most[splits]
        moving = np.flatnonzero((node >= first) & (feature[node] >= 0))
        parent = node[moving]
        node[moving] = 2 * parent + 1 + (bins[moving, feature[parent]] > cut[parent])
    return feature, cut, value, gain, node


def fit(x: np.ndarray, y: np.ndarray, held: np.ndarray, s: Settings, start: int) -> pd.DataFrame:
    """Nodes of the trees that correct column ``start`` of ``x`` towards ``y``; rows in ``held`` only decide how many trees there are."""
    edges = [np.unique(np.quantile(column[~np.isnan(column)], np.linspace(0, 1, BINS)[1:-1])) if (~np.isnan(column)).any() else np.zeros(1) for column in x.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], 1).astype(np.uint8)
    rng, rows = np.random.default_rng(s.seed), np.flatnonzero(~held)
    trees = [pd.DataFrame({"tree": [-1], "node": [0], "feature": [start], "threshold": [0.0], "value": [0.0], "gain": [0.0]})]
    predicted = x[:, start].copy()
    best, best_trees = np.mean(np.abs(y[held] - predicted[held])) if held.any() else np.inf, 0
    for number in range(s.trees if len(rows) else 0):
        sample = rows[rng.random(len(rows)) < s.row_sample]
        features = np.sort(rng.permutation(x.shape[1])[: max(1, round(s.feature_sample * x.shape[1]))])
        feature, cut, value, gain, leaf = _grow_tree(bins, y - predicted, sample, features, s)
        predicted += s.step * value[leaf]
        used = np.unique(np.concatenate([np.flatnonzero(feature >= 0), 2 * np.flatnonzero(feature >= 0) + 1, 2 * np.flatnonzero(feature >= 0) + 2, [0]]))
        # The last bin of a feature has no upper edge, and nothing is cut there.
        limit = [edges[f][c] if f >= 0 else 0.0 for f, c in zip(feature[used], cut[used])]
        trees.append(pd.DataFrame({"tree": number, "node": used, "feature": feature[used], "threshold": limit, "value": s.step * value[used], "gain": gain[used]}))
        if held.any():
            error = np.mean(np.abs(y[held] - predicted[held]))
            if error < best:
                best, best_trees = error, number + 1
            elif number + 1 - best_trees >= PATIENCE:
                break
    return pd.concat(trees[: 1 + (best_trees if held.any() else len(trees))], ignore_index=True)


class Ensemble:
    """Fitted trees, ready to predict."""

    def __init__(self, nodes: pd.DataFrame):
        self.start = int(nodes.loc[nodes["tree"] == -1, "feature"].iloc[0])
        grown = nodes[nodes["tree"] >= 0]
        self.trees = int(grown["tree"].max()) + 1 if len(grown) else 0
        size = int(grown["node"].max()) + 1 if len(grown) else 1
        self.feature = np.full((self.trees, size), -1)
        self.threshold, self.value = np.zeros((self.trees, size)), np.zeros((self.trees, size))
        at = grown["tree"].to_numpy(), grown["node"].to_numpy()
        self.feature[at], self.threshold[at], self.value[at] = grown["feature"], grown["threshold"], grown["value"]

    def predict(self, x: np.ndarray) -> np.ndarray:
        out, rows = x[:, self.start].copy(), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while (inner := feature[node] >= 0).any():
                further = 2 * node + 1 + ~(x[rows, feature[node]] <= threshold[node])
                node = np.where(inner, further, node)
            out += value[node]
        return out


def fit_groups(rows: DataFrame, group: str, features: list[str], label: str, start: str, held: F.Column, key: list[str], settings: Settings) -> DataFrame:
    """(group, tree, node, feature, threshold, value, gain): one ensemble for each value of ``group``.

    Predictions start from the feature ``start``, which the trees correct.  Rows where ``held`` is true are not learned from.  ``key`` names a row, so that rows are
    taken in the same order, and sampled alike, however they are partitioned.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("__rows"))
    share = F.lit(TRAINING_ROWS) / F.col("__rows")
    taken = rows.join(sizes, group).where(F.pmod(F.xxhash64(*key), F.lit(1_000_000)) < 1_000_000 * share)
    data = taken.select(group, *[F.col(k).alias(f"__key{i}") for i, k in enumerate(key)], held.alias("__held"),
                        F.col(label).cast("double").alias("__label"), *[F.col(f).cast("double").alias(f"__f{i}") for i, f in enumerate(features)])

    def grow(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values([f"__key{i}" for i in range(len(key))], kind="stable")
        x = own[[f"__f{i}" for i in range(len(features))]].to_numpy(float)
        found = fit(x, own["__label"].to_numpy(), own["__held"].to_numpy(bool), settings, features.index(start))
        found.insert(0, group, own[group].iloc[0])
        return found

    return data.groupBy(group).applyInPandas(grow, f"{group} {rows.schema[group].dataType.simpleString()}, {NODES}")
