"""Model selection: k-fold grid search with train and test scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.session import cut_lineage


def grid_search(data: DataFrame, fold_col: str, label: str, settings: Sequence[dict],
                fit: Callable[[DataFrame, dict], object], predict: Callable[[object, DataFrame], DataFrame],
                parallelism: int = 4) -> list[dict]:
    """For every setting and fold: fit on the other folds, score accuracy on
    the fold and on the training folds. Returns one dict per setting with
    ``mean_train`` and ``mean_test``. Fits are submitted from a thread pool so
    Spark runs several jobs at once; each fit and score is distributed."""
    data = data.cache()
    folds = sorted(r[0] for r in data.select(fold_col).distinct().collect())

    def acc(df: DataFrame) -> float:
        return df.agg(F.avg(F.when(F.col(label) == F.col("prediction"), 1.0).otherwise(0.0))).first()[0]

    def run(job):
        i, k = job
        train = data.filter(F.col(fold_col) != k)
        test = data.filter(F.col(fold_col) == k)
        model = fit(train, settings[i])
        return i, acc(predict(model, train)), acc(predict(model, test))

    jobs = [(i, k) for i in range(len(settings)) for k in folds]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, jobs))
    data.unpersist()
    out = []
    for i, s in enumerate(settings):
        tr = [a for j, a, _ in results if j == i]
        te = [b for j, _, b in results if j == i]
        out.append({**s, "mean_train": sum(tr) / len(tr), "mean_test": sum(te) / len(te)})
    return out


def rank_scores(results: list[dict], score: str = "mean_test") -> list[dict]:
    """Competition ranks (ties share the lowest rank), best first."""
    for r in results:
        r["rank"] = 1 + sum(1 for o in results if o[score] > r[score])
        r["best"] = r["rank"] == 1
    return results


def cross_validate(data: DataFrame, fold_col: str, target: str, fit: Callable[[DataFrame], object],
                   predict: Callable[[object, DataFrame], DataFrame]) -> list[tuple[int, int, float, float]]:
    """For each fold: fit on the other folds and score the fold. Returns
    ``(fold, n, rmse, r2)`` with R-squared against the fold's own mean."""
    from datalathe.ml.linear import residual_sums

    data = data.cache()
    out = []
    for k in sorted(r[0] for r in data.select(fold_col).distinct().collect()):
        model = fit(data.filter(F.col(fold_col) != k))
        s = residual_sums(predict(model, data.filter(F.col(fold_col) == k)), target)
        out.append((k, int(s["n"]), (s["sse"] / s["n"]) ** 0.5, 1.0 - s["sse"] / s["sst"] if s["sst"] else None))
    data.unpersist()
    return out


def forest_grid_search(data: DataFrame, features: Sequence[str], label: str, fold_col: str,
                       grid: Sequence[dict], seed: int = 42, parallelism: int = 4, most_cells: int = 100_000) -> DataFrame:
    """k-fold grid search of random-forest size (``trees``) and depth
    (``max_depth``): mean train and test accuracy per setting, the
    competition rank of the mean test accuracy and the best flag.

    With few features, rows fall into few cells of equal bins, and all forests are
    grown on those. Where a fold has more than ``most_cells``, each forest is fitted
    on the rows."""
    from datalathe.ml.shared_forests import cells, forest_accuracies

    data = cut_lineage(data.select(label, fold_col, *features))
    folds = sorted(r[0] for r in data.select(fold_col).distinct().collect())
    found = cells(data, features, label, fold_col, folds)
    if found.count() <= most_cells * len(folds):
        res = _means(grid, forest_accuracies(found, grid, seed))
    else:
        res = _forests_on_rows(data, features, label, fold_col, grid, seed, parallelism)
    return data.sparkSession.createDataFrame(
        [(r["trees"], r["max_depth"], r["mean_train"], r["mean_test"], r["rank"], r["best"]) for r in rank_scores(res)],
        "trees int, max_depth int, mean_train double, mean_test double, rank int, best boolean")


def _means(grid: Sequence[dict], scores: Sequence[tuple[Sequence[float], Sequence[float]]]) -> list[dict]:
    """Settings with their mean accuracies; ``scores`` has those outside and inside each fold."""
    return [{**s, "mean_train": float(np.mean([train[i] for train, _ in scores])),
             "mean_test": float(np.mean([test[i] for _, test in scores]))} for i, s in enumerate(grid)]


def _forests_on_rows(data: DataFrame, features: Sequence[str], label: str, fold_col: str, grid: Sequence[dict],
                     seed: int, parallelism: int) -> list[dict]:
    from pyspark.ml.classification import RandomForestClassifier

    from datalathe.ml.linear import assemble

    def fit(train, s):
        return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=s["trees"],
                                      maxDepth=s["max_depth"], seed=seed).fit(train)

    rows = assemble(data, features).select(label, fold_col, "features")
    return grid_search(rows, fold_col, label, grid, fit, lambda m, d: m.transform(d), parallelism)


def svm_grid_search(data: DataFrame, features: Sequence[str], label: str, fold_col: str, costs: Sequence[float],
                    dims: int = 64, max_iter: int = 15) -> DataFrame:
    """k-fold grid search of a support vector classifier over its kernel (linear, or
    RBF by ``dims`` random Fourier features) and C: mean train and test accuracy
    per setting, the rank of the latter and the best flag. All costs and folds of a
    kernel are fitted together, in at most ``max_iter`` Newton steps."""
    from datalathe.ml.shared_hinge import HingeFits
    from datalathe.ml.svm import fourier_basis, scale_gamma

    rows = cut_lineage(data.select(F.array(*features).alias("x"), F.col(label).alias("y"), F.col(fold_col).alias("fold"))
                       .repartition(int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().orderBy("fold").collect()}
    w, b = fourier_basis(dims, len(features), scale_gamma(rows, "x", len(features)))
    found = []
    for kernel, width, expand in (("linear", len(features), lambda x: x),
                                  ("rbf", dims, lambda x: np.sqrt(2.0 / dims) * np.cos(x @ w + b))):
        fits = HingeFits(rows, expand, width, sizes, costs)
        fits.fit(max_iter)
        scores = fits.accuracies().reshape(2, len(costs), len(sizes))
        found += _means([{"kernel": kernel, "c": c} for c in costs], [(scores[0, :, k], scores[1, :, k]) for k in range(len(sizes))])
    return data.sparkSession.createDataFrame(
        [(r["kernel"], r["c"], r["mean_train"], r["mean_test"], r["rank"], r["best"]) for r in rank_scores(found)],
        "kernel string, c double, mean_train double, mean_test double, rank int, best boolean")
