"""A bagged forest of entropy trees grown level by level, all trees at once.

Every row is stored once, with its binned features (bins are approximate
quantiles) and its Poisson bootstrap weight in each tree. At each depth, tasks
send their rows down the trees grown so far and add up label histograms of the
open nodes, which Spark then sums. The bins of one (tree, node) are gathered
into one sorted array of at most features * bins entries; the smallest
``(-gain, feature, bin)`` picks the node's split. Each node considers a hashed
random subset of the features. So a level costs one pass over the rows and a
shuffle of histograms, and no row is copied per tree.

The forest itself is a small table of nodes that goes to every task. Its size
is at most ``trees * 2^(max_depth + 1)`` and does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datalathe.functions.hashing import keyed_hash
from datalathe.ml.stats import bag_weights
from datalathe.session import cut_lineage


class Forest:
    """The nodes of all trees, level by level. Node 1 is a tree's root, and node
    n sends rows to 2n (at most the split's bin) or 2n + 1."""

    def __init__(self, trees: int, max_depth: int):
        self.starts = np.arange(trees, dtype=np.int64) << (max_depth + 1)
        self.levels: list[pd.DataFrame] = []

    def add(self, nodes: pd.DataFrame) -> None:
        """Add a level: replica, node, fi, bin, split and prediction per node."""
        codes = self.starts[nodes["replica"].to_numpy(int)] + nodes["node"].to_numpy(int)
        self.levels.append(nodes.set_index(codes).sort_index())

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row (of binned features) reaches in each tree."""
        at = np.ones((len(bins), len(self.starts)), np.int64)
        for level in self.levels:
            splits = level[level["split"]]
            if len(splits):
                codes = splits.index.to_numpy()
                place = np.searchsorted(codes, at + self.starts).clip(max=len(codes) - 1)
                right = np.take_along_axis(bins, splits["fi"].to_numpy()[place], axis=1) > splits["bin"].to_numpy()[place]
                at = np.where(codes[place] == at + self.starts, 2 * at + right, at)
        return at

    def votes(self, bins: np.ndarray) -> np.ndarray:
        """The label that each tree predicts for each row."""
        nodes = pd.concat(self.levels).sort_index()
        place = np.searchsorted(nodes.index.to_numpy(), self.reached(bins) + self.starts)
        return nodes["prediction"].to_numpy()[place]


def _entropy(a, b):
    n = a + b
    term = lambda x: F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))
    return F.when(n > 0, F.log2(n) - (term(a) + term(b)) / n).otherwise(F.lit(0.0))


def feature_cuts(rows: DataFrame, features: Sequence[str], bins: int = 32) -> dict[str, list[float]]:
    """Distinct approximate-quantile cut points per feature (one aggregate)."""
    probs = [i / bins for i in range(1, bins)]
    row = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 10000).alias(f) for f in features]).first()
    return {f: sorted(set(float(x) for x in (row[f] or []))) for f in features}


def _bin(col, cuts: list[float]):
    """Number of cut points strictly below the value: ``bin <= s`` holds
    exactly when the value is at most ``cuts[s]``."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < col))


def binned_features(features: Sequence[str], cuts: dict[str, list[float]]) -> Column:
    """The bin of each feature, as an array."""
    return F.array(*[_bin(F.col(f).cast("double"), cuts[f]) for f in features])


def _histograms(forest: Forest) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Weights of both labels per open node, feature and bin, for each batch of rows."""
    depth = len(forest.levels)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            bins, weights = np.stack(batch["bins"]), np.stack(batch["weights"])
            at = forest.reached(bins)
            row, tree = np.nonzero((weights > 0) & (at >= 1 << depth))
            weight, label = weights[row, tree].astype(float), batch["label"].to_numpy()[row]
            for i in range(bins.shape[1]):
                yield (pd.DataFrame({"replica": tree, "node": at[row, tree], "fi": i, "bin": bins[row, i],
                                     "w1": weight * label, "w0": weight * (1 - label)})
                       .groupby(["replica", "node", "fi", "bin"], as_index=False).sum())

    return count


def grow_forest(rows: DataFrame, weights: str, features: Sequence[str], label: str, trees: int,
                max_depth: int = 10, bins: int = 32, subset: int | None = None,
                seed: int = 42) -> tuple[Forest, DataFrame]:
    """Grow ``trees`` trees; ``weights`` is an array with each row's weight in each tree.

    Returns the forest and the binned rows (``label``, ``bins``, ``weights``) that
    :func:`out_of_bag_votes` scores. Rows without a label are left out; a missing
    feature counts as its smallest bin. The binned rows are checkpointed once, so a
    lost executor costs one pass over its part of them.
    """
    k = len(features)
    m = subset if subset is not None else max(1, int(k ** 0.5))
    cuts = feature_cuts(rows, features, bins)
    # A row stands for one row in every tree, so rows are spread wider than their bytes call for.
    binned = cut_lineage(rows.where(F.col(label).isNotNull()).select(
        F.col(label).cast("int").alias("label"),
        binned_features(features, cuts).alias("bins"),
        F.col(weights).alias("weights")).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    forest = Forest(trees, max_depth)
    for depth in range(max_depth + 1):
        hist = (binned.mapInPandas(_histograms(forest), "replica int, node long, fi int, bin int, w1 double, w0 double")
                .groupBy("replica", "node", "fi", "bin").agg(F.sum("w1").alias("w1"), F.sum("w0").alias("w0")))
        # One row per (tree, node): its bin histogram, at most features * bins entries.
        per_node = hist.groupBy("replica", "node").agg(
            F.array_sort(F.collect_list(F.struct("fi", "bin", "w1", "w0"))).alias("h"))
        t1 = F.aggregate(F.filter("h", lambda x: x["fi"] == F.col("h")[0]["fi"]), F.lit(0.0),
                         lambda acc, x: acc + x["w1"])
        t0 = F.aggregate(F.filter("h", lambda x: x["fi"] == F.col("h")[0]["fi"]), F.lit(0.0),
                         lambda acc, x: acc + x["w0"])
        # The random feature subset of a node comes from hashing (seed, tree,
        # node, feature) once per node, not once per row.
        hashes = F.array(*[keyed_hash(f"{seed}:", "replica", "node", F.lit(i)) for i in range(k)])
        per_node = per_node.select("replica", "node", "h", t1.alias("t1"), t0.alias("t0"), hashes.alias("hs"))
        T1, T0 = F.col("t1"), F.col("t0")

        def cand(x, idx):
            same = F.filter(F.slice(F.col("h"), 1, idx + 1), lambda e: e["fi"] == x["fi"])
            l1 = F.aggregate(same, F.lit(0.0), lambda acc, e: acc + e["w1"])
            l0 = F.aggregate(same, F.lit(0.0), lambda acc, e: acc + e["w0"])
            n, nl = T1 + T0, l1 + l0
            nr = n - nl
            g = _entropy(T1, T0) - nl / n * _entropy(l1, l0) - nr / n * _entropy(T1 - l1, T0 - l0)
            mine = F.element_at(F.col("hs"), x["fi"] + 1)
            rank = F.size(F.filter(F.col("hs"), lambda hv: hv < mine))
            ok = (nl > 0) & (nr > 0) & (rank < m)
            return F.struct(F.when(ok, -g).otherwise(F.lit(1e300)).alias("neg"), x["fi"].alias("fi"),
                            x["bin"].alias("bin"))

        best = F.array_min(F.transform(F.col("h"), cand))
        chosen_best = per_node.select("replica", "node", "t1", "t0", best.alias("b"))
        can_split = ((F.lit(depth) < max_depth) & (T1 + T0 >= 2) & (T1 > 0) & (T0 > 0)
                     & (-F.col("b.neg") > 1e-12))
        decided = chosen_best.select("replica", "node", F.col("b.fi").alias("fi"), F.col("b.bin").alias("bin"),
                                     F.coalesce(can_split, F.lit(False)).alias("split"),
                                     F.when(T1 > T0, 1).otherwise(0).alias("prediction"))
        level = decided.toPandas()
        forest.add(level)
        if not level["split"].any():
            break
    return forest, binned


def out_of_bag_votes(forest: Forest, binned: DataFrame) -> DataFrame:
    """Per row its ``label``, the number of trees whose bag excludes it (``votes``)
    and how many of those predict 1 (``ones``)."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                outside = np.stack(batch["weights"]) == 0
                ones = forest.votes(np.stack(batch["bins"])) * outside
                yield pd.DataFrame({"label": batch["label"], "votes": outside.sum(axis=1), "ones": ones.sum(axis=1)})

    return binned.mapInPandas(vote, "label int, votes int, ones int")


def bagged_forest_oob(rows: DataFrame, key: str, features: Sequence[str], label: str, trees: int = 100,
                      max_depth: int = 10, bins: int = 32, seed: int = 42) -> DataFrame:
    """Bagged forest with out-of-bag scoring, as one row: ``scored_rows``
    (rows with at least one out-of-bag tree), ``oob_accuracy`` and
    ``oob_error``. Bags are Poisson(1) weights from key hashes; each row is
    scored by the majority of the trees whose bag excludes it, ties to 0."""
    forest, binned = grow_forest(rows.withColumn("_weights", bag_weights(key, trees)), "_weights", features, label,
                                 trees, max_depth, bins, seed=seed)
    correct = (F.col("ones") * 2 > F.col("votes")).cast("int") == F.col("label")
    res = out_of_bag_votes(forest, binned).where("votes > 0").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.avg(correct.cast("double")).alias("oob_accuracy"))
    return cut_lineage(res.withColumn("oob_error", 1 - F.col("oob_accuracy")))
