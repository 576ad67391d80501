"""Forests of all settings and folds of a grid search, grown at once.

Forests see binned features only, so rows with equal bins are one cell with
counts, and a Poisson(1) draw per row is one Poisson draw of its count per cell.
A tree cut off at some depth is the tree of that depth, and the first trees of a
forest are a smaller forest, so the largest setting contains all others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.ml.forest import binned_features, feature_cuts
from datalathe.session import cut_lineage

TREES_A_TASK = 16


def cells(rows: DataFrame, features: Sequence[str], label: str, fold: str, folds: Sequence[int]) -> DataFrame:
    """For each fold, the rows in it and outside by label and binned features; cut
    points come from the rows outside."""
    found = None
    for k in folds:
        inside = F.col(fold) == k
        count = lambda side, value: F.count_if(side & (F.col(label) == value))
        one = rows.groupBy(binned_features(features, feature_cuts(rows.where(~inside), features)).alias("bins")).agg(
            count(~inside, 0).alias("train0"), count(~inside, 1).alias("train1"),
            count(inside, 0).alias("test0"), count(inside, 1).alias("test1")).withColumn("fold", F.lit(k))
        found = found.unionByName(one) if found else one
    return cut_lineage(found)


def tree_chances(bins: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depths: Sequence[int], subset: int,
                 rng: np.random.Generator) -> np.ndarray:
    """Grow one Gini tree on weighted cells. Returns the share of ones in the node
    that each cell reaches, for the tree cut off at each of ``depths``."""
    width, chance = int(bins.max()) + 1, np.zeros(len(bins))
    result, cell, node = np.zeros((len(depths), len(bins))), np.arange(len(bins)), np.zeros(len(bins), np.int64)
    for depth in range(max(depths) + 1):
        if len(cell):
            nodes = int(node.max()) + 1
            sums = np.array([np.bincount(node, w[cell], nodes) for w in (zeros, ones)])
            total = sums.sum(axis=0)
            chance[cell] = (sums[1] / np.maximum(total, 1))[node]
        for i in np.flatnonzero(np.equal(depths, depth)):
            result[i:] = chance
        if depth == max(depths) or not len(cell):
            continue
        purity = np.full((nodes, bins.shape[1], width), -1.0)
        for f in range(bins.shape[1]):
            left = np.array([np.bincount(node * width + bins[cell, f], w[cell], nodes * width).reshape(nodes, width).cumsum(axis=1)
                             for w in (zeros, ones)])
            right = sums[:, :, None] - left
            n, m = left.sum(axis=0), right.sum(axis=0)
            purity[:, f] = np.where((n > 0) & (m > 0), (left ** 2).sum(axis=0) / np.maximum(n, 1) + (right ** 2).sum(axis=0) / np.maximum(m, 1), -1.0)
        purity[rng.random(purity.shape[:2]).argsort(axis=1).argsort(axis=1) >= subset] = -1.0
        best = purity.reshape(nodes, -1).argmax(axis=1)
        split = purity.reshape(nodes, -1).max(axis=1) > (sums ** 2).sum(axis=0) / np.maximum(total, 1) + 1e-9
        cell, node = cell[split[node]], node[split[node]]
        node = np.unique(2 * node + (bins[cell, best[node] // width] > best[node] % width), return_inverse=True)[1]
    return result


def forest_accuracies(found: DataFrame, grid: Sequence[dict], seed: int) -> list[tuple[list[float], list[float]]]:
    """For each fold of :func:`cells`, the accuracies outside and inside it of a
    forest for each setting."""
    depths = sorted({s["max_depth"] for s in grid})
    trees = max(s["trees"] for s in grid)
    names = [f"s{i}" for i in range(len(grid))]

    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(order=rows["bins"].map(tuple)).sort_values("order")
        bins, sums = np.stack(rows["bins"]), np.zeros((len(grid), len(rows)))
        for tree in range(key[1] * TREES_A_TASK, min(trees, (key[1] + 1) * TREES_A_TASK)):
            rng = np.random.default_rng([seed, int(key[0]), tree])
            bag = [rng.poisson(rows[c]).astype(float) for c in ("train0", "train1")]
            chances = tree_chances(bins, *bag, depths, int(np.ceil(bins.shape[1] ** 0.5)), rng)
            for i, s in enumerate(grid):
                if tree < s["trees"]:
                    sums[i] += chances[depths.index(s["max_depth"])] / s["trees"]
        return rows.drop(columns="order").assign(**dict(zip(names, sums, strict=True)))

    most = 1 + (trees - 1) // TREES_A_TASK
    lots = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("lot")
    counts = ["train0", "train1", "test0", "test1"]
    schema = ", ".join(["bins array<int>", *(f"{c} long" for c in counts), "fold int", "lot int", *(f"{n} double" for n in names)])
    # Cells are few, but trees take time: a task has about one lot.
    spread = found.select("*", lots).repartition(most * found.select("fold").distinct().count(), "fold", "lot")
    grown = spread.groupBy("fold", "lot").applyInPandas(grow, schema)
    voted = grown.groupBy("fold", "bins", *counts).agg(*(F.sum(n).alias(n) for n in names))
    right = lambda n, side: F.sum(F.when(F.col(n) > 0.5, F.col(f"{side}1")).otherwise(F.col(f"{side}0"))) / F.sum(F.col(f"{side}0") + F.col(f"{side}1"))
    scores = voted.groupBy("fold").agg(*(right(n, side).alias(f"{side}_{n}") for side in ("train", "test") for n in names)).orderBy("fold")
    return [([r[f"train_{n}"] for n in names], [r[f"test_{n}"] for n in names]) for r in scores.collect()]
