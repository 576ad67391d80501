"""Vector codes and centroids against plain k-means over all distances."""

import hashlib
import itertools
import math

import numpy as np

from datalathe.llm.centroids import certain, cluster_vectors
from datalathe.llm.vector_codes import hilbert_keys, nearest_entries, shortlists, vector_codes
from datalathe.llm.vectors import squares

SCHEMA = "vec_id long, embedding array<float>, label int, code int, cluster string"


def vectors(width, n=700):
    rng = np.random.default_rng(width)
    middles = rng.normal(size=(9, width))
    rows = [(i, (middles[i % 9] + 0.3 * rng.normal(size=width)).astype(np.float32).tolist(), i % 5 if i % 7 else None)
            for i in range(100, 100 + n)]
    return rows + rows[:20] + [(None, rows[3][1], 1), (5000, [20_000.0] * width, 1)]


ODD = [(1, None, 1), (2, [], 1), (3, [math.nan] * 64, 1), (4, [0.5] * 63 + [math.inf], 1), (5, [0.5] * 63 + [None], 2)]


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(5)


def kmeans(points, centres, rounds):
    """Nearest centre and squared distance of each point after ``rounds`` rounds."""
    centres = centres.copy()
    for turn in range(rounds + 1):
        distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for c in set(nearest.tolist()) if turn < rounds else ():
            centres[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, distances.min(axis=1), centres


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def test_clusters_match_all_distances(spark):
    rows = vectors(64)
    points = np.floor(np.array([r[1] for r in rows], float) * 64).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest()))
    nearest, distances, centres = kmeans(points, points[order[:16]], 3)
    inertia = np.bincount(nearest, distances, 16).astype(int)
    found = cluster_vectors(table(spark, rows + ODD))
    assert found.columns == ["vec_id", "label", "code", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(r[0], r[2], 7, c, d, inertia[c], distances.sum(), digest(centres[c]))
         for r, c, d in zip(rows, nearest, distances, strict=True)], key=str)


def test_codes_match_all_distances(spark):
    rows = vectors(20)
    padded = np.zeros((len(rows) + 1, 24), np.int64)
    padded[:-1, :20] = np.floor(np.array([r[1] for r in rows], float) * 4096)
    rows = [*rows, (2, [], 1)]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0], rows[i][1]))[:16]
    parts = [kmeans(padded[:, p:p + 3], padded[order, p:p + 3], 6) for p in range(0, 24, 3)]
    codes = [bytes(int(p[0][i]) for p in parts).hex() for i in range(len(rows))]
    errors = sum(p[1] for p in parts)
    labels = {r[2]: sum(int(e) for e, s in zip(errors, rows, strict=True) if s[2] == r[2]) for r in rows}
    whole = digest(np.concatenate([p[2].ravel() for p in parts]))
    found = vector_codes(table(spark, rows + [ODD[0], (3, [math.nan], 1), (4, [1.0, None], 1)]))
    assert found.columns == ["vec_id", "label", "cluster", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(r[0], r[2], "x", c, e, labels[r[2]], whole) for r, c, e in zip(rows, codes, errors, strict=True)], key=str)


def test_few_vectors_and_none(spark):
    few = [(1, [0.0] * 64, None), (2, [1.0] * 64, None)]
    assert [(r.cluster, r.distance, r.inertia) for r in cluster_vectors(table(spark, few)).orderBy("vec_id").collect()] in (
        [(0, 0, 0), (1, 0, 0)], [(1, 0, 0), (0, 0, 0)])
    assert [r.code for r in vector_codes(table(spark, few)).orderBy("vec_id").collect()] == ["00" * 8, "01" * 8]
    for job in (cluster_vectors, vector_codes):
        assert job(table(spark, ODD[:1])).count() == 0
        assert job(table(spark, [])).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    path = grid[np.argsort(hilbert_keys(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).mean() > 0.95
    assert len(np.unique(hilbert_keys(grid))) == len(grid)


def test_short_lists_keep_the_nearest_entry():
    rng = np.random.default_rng(4)
    points, entries = rng.integers(-30, 30, (60, 1, 3)) + rng.integers(-6, 6, (60, 10, 3)), rng.integers(-30, 30, (16, 3))
    allowed = shortlists(points.min(axis=1), points.max(axis=1), entries)
    assert allowed.mean() < 0.6
    flat = points.reshape(-1, 3)
    codes, distances = nearest_entries(flat, np.repeat(allowed, 10, axis=0), entries)
    every = squares(flat[:, None] - entries)
    assert (codes == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()


def test_bounds_spare_vectors_only_if_nothing_changes():
    rng = np.random.default_rng(5)
    points, old = rng.normal(size=(500, 8)), 3 * rng.normal(size=(6, 8))
    new = old + 0.05 * rng.normal(size=old.shape)
    before, now = (np.linalg.norm(points[:, None] - c, axis=2) for c in (old, new))
    clusters = before.argmin(axis=1)
    spared = certain(now[np.arange(500), clusters], clusters, before, np.tile(np.linalg.norm(new - old, axis=1), (500, 1)))
    assert spared.mean() > 0.5 and (now.argmin(axis=1) == clusters)[spared].all()
