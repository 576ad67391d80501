"""Exact k-means over integer points that skips most distance calculations.

Each vector keeps its distances to all centroids and the round they were
calculated in. Later rounds loosen them by how far each centroid has moved in all
since then: the length of its total displacement, which is never more than the sum
of its moves round by round and far less when it wanders back. A vector closer to
its own centroid than these bounds let any other come keeps it. For the rest, all
distances are calculated again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StructField, StructType

from datalathe.llm.stored import stored
from datalathe.llm.vectors import integer_points, lists, matrix, squares

CENTROIDS = 16
ROUNDS = 3
SCALE = 64
COMPONENTS = 64
SEED = 1

#: Share of a distance that rounding may take from a bound.
_SLACK = 1e-6


def certain(own: np.ndarray, clusters: np.ndarray, distances: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Which vectors are sure to keep their cluster.

    ``own`` is the distance to it now, ``distances`` are the stored ones to all
    centroids and ``moved`` tells how far each has moved since.
    """
    others = distances - moved
    others[np.arange(len(clusters)), clusters] = np.inf
    return others.min(axis=1) - own > _SLACK * (distances.max(axis=1) + moved.max(axis=1))


def _assigned(history: list[np.ndarray]) -> Callable:
    """Give every vector its nearest centroid of the last round in ``history``."""
    centroids = history[-1]
    moves = np.array([np.sqrt(squares(centroids - old)) for old in history])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = matrix(batch["point"])
            if "cluster" in batch.schema.names:
                clusters = batch["cluster"].to_numpy().copy()
                distances = matrix(batch["distances"]).astype(float)
                measured = batch["measured"].to_numpy().copy()
                own = np.sqrt(squares(points - centroids[clusters]))
                stale = np.flatnonzero(~certain(own, clusters, distances, moves[measured]))
            else:
                clusters, measured = np.zeros((2, len(points)), np.int32)
                distances = np.zeros((len(points), len(centroids)))
                stale = np.arange(len(points))
            exact = np.stack([squares(points[stale] - c) for c in centroids], axis=1)
            clusters[stale] = exact.argmin(axis=1)
            distances[stale] = np.sqrt(exact)
            measured[stale] = len(history) - 1
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["point"], pa.array(clusters), pa.array(squares(points - centroids[clusters])),
                 lists(distances.astype(np.float32)), pa.array(measured)],
                ["row", "point", "cluster", "distance", "distances", "measured"])

    return assign


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE,
                    components: int = COMPONENTS, seed: int = SEED) -> DataFrame:
    """``vectors`` (vec_id, embedding and others) with ``cluster``, ``distance``
    (squared, in steps of 1/``scale``), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256`` in place of the vector.

    Rows whose vector is NULL, has another number of components or a missing or
    infinite one are left out. The first centroids are the vectors whose seeded id
    has the smallest hash; a table with fewer vectors has fewer centroids. Ties go
    to the smaller cluster number, and an empty cluster keeps its centroid. Equal
    vectors share a cluster. Other columns that carry a result's name are replaced.
    An empty table gives no rows.
    """
    added = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    points = integer_points(vectors.drop(*added).where(F.size("embedding") == components), scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(centroids).select("point").collect()
    history = [np.array([r.point for r in first], np.int64).reshape(-1, components)]
    assigned = StructType([
        *points.schema.fields, StructField("cluster", IntegerType()), StructField("distance", LongType()),
        StructField("distances", ArrayType(FloatType())), StructField("measured", IntegerType())])
    state = points
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assigned(history), assigned), "centroids")
        sums = state.groupBy("cluster").agg(
            F.count("*").alias("n"), F.array(*[F.sum(F.col("point")[i]) for i in range(components)]).alias("sums"))
        moved = history[-1].copy()
        for r in sums.collect():
            moved[r.cluster] = [total // r.n for total in r.sums]
        history.append(moved)
    found = stored(state.mapInArrow(_assigned(history), assigned).select("row.*", "cluster", "distance"), "centroids")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    # One row for each centroid, so the broadcast has a fixed size.
    clusters = vectors.sparkSession.createDataFrame(
        [(c, n, total, hashlib.sha256(",".join(map(str, history[-1][c])).encode()).hexdigest()) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(*vectors.drop("embedding", *added).columns, *added)
