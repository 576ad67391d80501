import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from datalathe.ml import stats


def test_entropy_example(spark):
    df = spark.createDataFrame([(0,)] * 3 + [(1,)] * 6, "y int")
    assert stats.label_entropy(df, "y").first().entropy == pytest.approx(0.918296, abs=1e-6)
    pure = spark.createDataFrame([(1,)] * 4, "y int")
    assert stats.label_entropy(pure, "y").first().entropy == 0.0


def test_information_gain_example(spark):
    df = spark.createDataFrame([(0, "a"), (0, "a"), (0, "b"), (1, "b"), (1, "b"), (1, "b")], "y int, g string")
    row = stats.split_gains(df, "y", {"g": stats.partition_side(F.col("g"), "a", False)}).first()
    assert (row.left_rows, row.right_rows) == (2, 4)
    assert row.gain == pytest.approx(0.459148, abs=1e-6)


def test_numeric_split_uses_column_type(spark):
    df = spark.createDataFrame([(-1.5,), (0.5,), (2.5,)], "x double")
    sides = [r.s for r in df.select(stats.partition_side(F.col("x"), 0.5, True).alias("s")).collect()]
    assert sides == ["left", "left", "right"]


def test_bag_weights_equal_the_exploded_weights(spark):
    df = spark.range(300).withColumnRenamed("id", "k")
    arrays = df.select("k", F.posexplode(stats.bag_weights("k", 4)).alias("replica", "weight")).where("weight > 0")
    assert sorted(arrays.select("replica", "k", "weight").collect()) == sorted(stats.bootstrap_weights(df, "k", 4).collect())


def test_bootstrap_weights_are_poisson_like(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    w = stats.bootstrap_weights(df, "k", 3)
    total = w.agg(F.sum("weight")).first()[0]
    assert abs(total / (3 * 4000) - 1.0) < 0.05
    share_in = w.count() / (3 * 4000)
    assert abs(share_in - (1 - math.exp(-1))) < 0.03
    again = stats.bootstrap_weights(df.repartition(7), "k", 3)
    assert w.exceptAll(again).count() == 0


def test_standardize_uses_training_population_deviation(spark):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (5.0, "test"), (2.0, "train")], "x double, s string")
    out = {r.x: r.z_x for r in stats.standardize(df, F.col("s") == "train", ["x"]).collect()}
    tr = np.array([1.0, 3.0, 2.0])
    assert out[5.0] == pytest.approx((5.0 - tr.mean()) / tr.std())
    const = spark.createDataFrame([(2.0, "train"), (2.0, "train"), (4.0, "test")], "x double, s string")
    assert {r.x: r.z_x for r in stats.standardize(const, F.col("s") == "train", ["x"]).collect()}[4.0] == 2.0


def _h(a, b):
    n = a + b
    return 0.0 if n == 0 else -sum(p * math.log2(p) for p in (a / n, b / n) if p > 0)


def test_exhaustive_split_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x1 = rng.integers(0, 12, 300).astype(float)
    x2 = np.round(rng.normal(0, 1, 300), 3)
    y = ((x1 > 6) ^ (rng.random(300) < 0.2)).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x1, x2, y)], "a double, b double, y int")
    best = None
    for fi, xs in enumerate((x1, x2)):
        for v in sorted(set(xs)):
            left = xs <= v
            nl, n = left.sum(), len(xs)
            g = _h(y.sum(), n - y.sum()) - nl / n * _h(y[left].sum(), nl - y[left].sum()) - (n - nl) / n * _h(
                y[~left].sum(), n - nl - y[~left].sum())
            key = (-round(g, 12), fi, v)
            if best is None or key < best[0]:
                best = (key, ("a", "b")[fi], v, g)
    row = stats.best_split_exhaustive(df, ["a", "b"], "y", buckets=8).first()
    assert (row.feature, row.threshold) == (best[1], best[2])
    assert row.gain == pytest.approx(best[3], abs=1e-9)


def test_accuracy_rollup(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 0, 1), ("b", 1, 1)], "g string, y int, p int")
    got = {r.g: (r.rows, r.accuracy) for r in stats.accuracy(df, "y", "p", by="g").collect()}
    assert got == {"a": (2, 0.5), "b": (1, 1.0), "ALL": (3, 2 / 3)}


def test_pca_matches_numpy(spark, sf001):
    from datalathe.plans.vectors import vector_pca

    x = np.array([r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()], dtype=float)
    xc = x - x.mean(axis=0)
    s = np.linalg.svd(xc, compute_uv=False)
    ratio = s ** 2 / (s ** 2).sum()
    got = sorted(vector_pca(spark, sf001).collect(), key=lambda r: r.component)
    for i, r in enumerate(got):
        assert r.explained_variance_ratio == pytest.approx(ratio[i], rel=1e-4)
        assert r.singular_value == pytest.approx(s[i], rel=1e-4)


def test_forest_single_tree_depth_one_finds_best_binned_split(spark):
    from datalathe.ml.forest import feature_cuts, grow_forest

    rows = spark.createDataFrame([(float(i % 20), 1 if i % 20 >= 13 else 0, [1]) for i in range(200)],
                                 "x double, y int, w array<int>")
    forest, _ = grow_forest(rows, "w", ["x"], "y", 1, max_depth=1, bins=32, subset=1)
    cuts = feature_cuts(rows, ["x"], 32)["x"]
    root = forest.levels[0].iloc[0]
    assert root["split"] and cuts[root["bin"]] == 12.0
    bins = np.array([[sum(c < x for c in cuts)] for x in range(20)])
    assert forest.votes(bins)[:, 0].tolist() == [int(x >= 13) for x in range(20)]


def test_rows_inside_every_bag_get_no_votes(spark):
    from datalathe.ml.forest import grow_forest, out_of_bag_votes

    rows = spark.createDataFrame([(1.0, 0, [1, 2]), (2.0, 1, [1, 0]), (None, 0, [0, 0]), (3.0, None, [1, 1])],
                                 "x double, y int, w array<int>")
    forest, binned = grow_forest(rows, "w", ["x"], "y", 2, max_depth=2)
    assert sorted((r.label, r.votes) for r in out_of_bag_votes(forest, binned).collect()) == [(0, 0), (0, 2), (1, 1)]


def _planted(spark, n=600, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 10, n)
    noise = rng.normal(0, 1, n)
    y = ((x > 5) ^ (rng.random(n) < 0.1)).astype(int)
    return spark.createDataFrame([(i, float(a), float(b), int(c)) for i, (a, b, c) in enumerate(zip(x, noise, y))],
                                 "id long, x double, z double, y int")


def test_oob_stump_votes_brute_force(spark):
    rows = _planted(spark, 200)
    bags = stats.bootstrap_weights(rows, "id", 5)
    got = {r.id: (r.votes, r.prediction) for r in stats.oob_stump_votes(rows, "id", "x", "y", 5).collect()}
    data = {r.id: r.x for r in rows.collect()}
    members = {}
    for r in bags.collect():
        members.setdefault(r.replica, {})[r.id] = r.weight
    thr = {}
    for rep, m in members.items():
        total = sum(m.values())
        acc = 0
        for v in sorted(set(data[i] for i in m)):
            acc += sum(w for i, w in m.items() if data[i] == v)
            if 2 * acc >= total:
                thr[rep] = v
                break
    for i, x in data.items():
        voters = [rep for rep in range(5) if i not in members.get(rep, {})]
        ones = sum(1 for rep in voters if x > thr[rep])
        want = None if not voters else (1 if 2 * ones > len(voters) else 0)
        assert got[i] == (len(voters), want)


def test_out_of_bag_votes_need_no_join(spark):
    plan = stats.oob_stump_votes(_planted(spark, 50), "id", "x", "y", 5)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_bagged_forest_beats_majority_on_planted_signal(spark):
    from datalathe.ml.forest import bagged_forest_oob

    row = bagged_forest_oob(_planted(spark), "id", ["x", "z"], "y", trees=12, max_depth=4).first()
    assert row.scored_rows >= 0.95 * 600
    assert row.oob_accuracy >= 0.8
    assert row.oob_error == pytest.approx(1 - row.oob_accuracy)


def test_forest_grid_search_ranks(spark):
    from datalathe.ml.tuning import forest_grid_search

    rows = stats.hashed_folds(_planted(spark, 300), ["id"], 3)
    res = forest_grid_search(rows, ["x", "z"], "y", "fold", [{"trees": 2, "max_depth": 1},
                                                          {"trees": 8, "max_depth": 4}]).collect()
    assert len(res) == 2
    for r in res:
        assert 0 <= r.mean_test <= 1 and r.rank == 1 + sum(1 for o in res if o.mean_test > r.mean_test)
    assert any(r.best for r in res)


def _jobs(spark):
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)


def test_forests_of_all_settings_share_their_trees(spark):
    from datalathe.ml.tuning import forest_grid_search

    rows = stats.hashed_folds(_planted(spark, 600), ["id"], 3)
    grid = [{"trees": t, "max_depth": d} for t in (3, 20) for d in (1, 4)]
    before = _jobs(spark)
    shared = forest_grid_search(rows, ["x", "z"], "y", "fold", grid).collect()
    assert _jobs(spark) - before < 60
    apart = forest_grid_search(rows, ["x", "z"], "y", "fold", grid, most_cells=0).collect()
    for a, b in zip(shared, apart, strict=True):
        assert (a.trees, a.max_depth) == (b.trees, b.max_depth)
        assert a.mean_train == pytest.approx(b.mean_train, abs=0.05) and a.mean_test == pytest.approx(b.mean_test, abs=0.05)


def test_support_vector_settings_are_fitted_together(spark):
    from pyspark.ml.classification import LinearSVC

    from datalathe.ml.linear import assemble
    from datalathe.ml.tuning import svm_grid_search

    rows = stats.hashed_folds(_planted(spark, 600), ["id"], 3)
    before = _jobs(spark)
    found = {(r.kernel, r.c): r for r in svm_grid_search(rows, ["x", "z"], "y", "fold", [0.1, 1.0]).collect()}
    assert len(found) == 4 and _jobs(spark) - before < 150
    model = LinearSVC(labelCol="y", regParam=1 / 600, standardization=False, maxIter=20).fit(assemble(rows, ["x", "z"]))
    right = model.transform(assemble(rows, ["x", "z"])).agg(F.avg((F.col("y") == F.col("prediction")).cast("double"))).first()[0]
    assert found["linear", 1.0].mean_train == pytest.approx(right, abs=0.02)
    assert found["linear", 1.0].mean_test == pytest.approx(right, abs=0.03)
