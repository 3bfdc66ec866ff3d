"""One regression tree per company, grown where the company's rows are.

The rows are shuffled to their company once. A company has one row per
trading day at most, so its rows fit a task. Each feature's values are
sorted into bins of equal width, and the tree grows level by level from the
number and the sum of labels per node, feature and bin.

A tree is an array of ``nodes``, the root first. A leaf has its prediction
(``mean``). Any other node has a feature, the ``low`` end and ``width`` of its
bins, and a ``bin``: values up to that bin go on to node ``next``, others to the
node after it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.operators.features import FEATURES

#: Bins per feature and company; a cut lies between two of them.
BINS = 64

TREE_SCHEMA = "company_name string, feature array<int>, low array<double>, width array<double>, bin array<int>, next array<int>, mean array<double>"


def _grow(bins: np.ndarray, y: np.ndarray, depth: int) -> tuple[dict[int, tuple[int, int]], np.ndarray]:
    """Cuts by node, and every row's last node. ``bins`` has a row per label and a column per feature.

    A level's histograms are added up for all its nodes together. The cut that
    lowers the squared error most wins, ties going to the least feature and bin;
    nodes that no cut improves stay whole.
    """
    width, node, cuts = bins.shape[1], np.ones(len(y), dtype=np.int64), {}
    for level in range(depth):
        open_rows = np.flatnonzero(node >= 2**level)
        if not len(open_rows):
            break
        nodes, place = np.unique(node[open_rows], return_inverse=True)
        cells = ((place[:, None] * width + np.arange(width)) * (BINS + 1) + bins[open_rows]).ravel()
        shape = len(nodes), width, BINS + 1
        n = np.bincount(cells, minlength=np.prod(shape)).reshape(shape).cumsum(axis=2)
        total = np.bincount(cells, np.repeat(y[open_rows], width), np.prod(shape)).reshape(shape).cumsum(axis=2)
        all_n, all_total = n[:, :, -1:], total[:, :, -1:]
        parted = (n > 0) & (n < all_n)
        gain = total**2 / np.maximum(n, 1) + (all_total - total) ** 2 / np.maximum(all_n - n, 1) - all_total**2 / all_n
        gain = np.where(parted, gain, 0.0).reshape(len(nodes), -1)
        # Equal gains may differ in their last digits, by the order of the rows.
        best = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
        feature, cut = np.divmod(best, BINS + 1)
        better = gain[np.arange(len(nodes)), best] > 0
        cuts |= {int(k): (int(f), int(c)) for k, f, c in zip(nodes[better], feature[better], cut[better])}
        above = bins[open_rows, feature[place]] > cut[place]
        node[open_rows] = np.where(better[place], 2 * node[open_rows] + above, node[open_rows])
    return cuts, node


def _fit_fn(features: list[str], depth: int):
    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x, label = pdf[features].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)
        low, centre = x.min(axis=0), label.mean()
        width = (x.max(axis=0) - low) / BINS
        bins = np.floor(np.divide(x - low, width, out=np.zeros_like(x), where=width != 0)).clip(0, BINS).astype(np.int64)
        # Labels are measured from their mean, which keeps sums of squares exact enough.
        y = label - centre
        cuts, node = _grow(bins, y, depth)
        leaves, place = np.unique(node, return_inverse=True)
        means = dict(zip(leaves.tolist(), np.bincount(place, y) / np.bincount(place) + centre))
        # In order of their numbers, the two nodes below a cut stand side by side.
        order = sorted([*cuts, *means])
        at = {k: i for i, k in enumerate(order)}
        nodes = [(f := cuts[k][0], low[f], width[f], cuts[k][1], at[2 * k], None) if k in cuts else (None,) * 5 + (means[k],) for k in order]
        columns = ["feature", "low", "width", "bin", "next", "mean"]
        return pd.DataFrame({"company_name": [key[0]]} | {c: [list(v)] for c, v in zip(columns, zip(*nodes))})

    return fit


def fit_trees(train: DataFrame, features: list[str] | None = None, depth: int = 5) -> DataFrame:
    """A regression tree of at most ``depth`` cuts from root to leaf for every
    company in ``train`` (company_name, label and the features, without nulls)."""
    features = features or FEATURES
    rows = train.select("company_name", "label", *features)
    trees = rows.groupBy("company_name").applyInPandas(_fit_fn(features, depth), TREE_SCHEMA)
    return trees.select("company_name", F.arrays_zip("feature", "low", "width", "bin", "next", "mean").alias("nodes"))


def tree_prediction(features: list[str] | None = None, depth: int = 5) -> Column:
    """Prediction for a row that carries its company's tree."""
    def step(at: Column, values: Column) -> Column:
        node = F.get("nodes", at)
        place = (F.get(values, node["feature"]) - node["low"]) / node["width"]
        return F.when(node["feature"].isNull(), at).otherwise(node["next"] + (place >= node["bin"] + 1).cast("int"))

    values = F.array_repeat(F.array(*(features or FEATURES)), max(1, depth))
    return F.get("nodes", F.aggregate(values, F.lit(0), step))["mean"]
