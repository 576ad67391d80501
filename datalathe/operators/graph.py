"""Graph analytics over a pair of DataFrames.

A graph is ``vertices(id, ...)`` plus ``edges(src, dst, ...)``; the vertex
table is kept because isolated nodes exist. Degrees, pruning and PageRank
are joins and aggregates; PageRank is a driver loop of distributed steps
whose lineage is cut by reliable checkpoints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.functions.hashing import keyed_hash
from datalathe.operators.windows import top_k
from datalathe.session import cut_lineage


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Distinct union of both endpoints."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def graph_from_edges(edges: DataFrame, extra_vertices: DataFrame | None = None) -> Graph:
    """A graph whose vertices are the edge endpoints, plus any extra vertices given."""
    vertices = vertices_from_edges(edges)
    if extra_vertices is not None:
        vertices = vertices.unionByName(extra_vertices.select("id")).distinct()
    return Graph(vertices, edges)


def bipartite_graph(groups: DataFrame, group_key: str, order: list[str], n_groups: int,
                    members: DataFrame, item_key: str, quantity: str, exclude=None, n_items: int = 5,
                    group_prefix: str = "g", item_prefix: str = "i") -> tuple[Graph, DataFrame, DataFrame]:
    """Edges from the ``n_groups`` first groups (in ``order``) to their
    ``n_items`` largest items, summed over repeated member rows. Both sides
    share one id space through the prefixes; ranked groups without items stay
    as isolated nodes.

    The ranked groups (at most ``n_groups`` rows) are broadcast to restrict
    the members before they are summed, so only the chosen groups' rows are
    aggregated. Returns the graph, the ranked groups and the chosen items
    ``(group, rank, item, quantity)``.
    """
    from datalathe.operators.windows import top_items_per_group

    top_groups = top_k(groups, order, n_groups)
    chosen = members.join(F.broadcast(top_groups.select(group_key)), group_key, "left_semi")
    top = top_items_per_group(chosen, group_key, item_key, quantity, exclude, n_items)
    edges = top.select(F.concat(F.lit(group_prefix), F.col(group_key)).alias("src"),
                       F.concat(F.lit(item_prefix), F.col(item_key)).alias("dst")).distinct()
    vertices = top_groups.select(F.concat(F.lit(group_prefix), F.col(group_key)).alias("id")).unionByName(
        edges.select(F.col("dst").alias("id"))).distinct()
    return Graph(vertices, edges), top_groups, top


def graph_size(g: Graph) -> DataFrame:
    """One row: distinct nodes and distinct edges. Both counts are scalar
    subqueries, so no join is needed to put them side by side."""
    edges = g.edges.select(F.count_distinct("src", "dst").alias("edges")).scalar()
    return g.vertices.agg(F.count_distinct("id").alias("nodes")).select("nodes", edges.alias("edges"))


def adjacency_lists(g: Graph) -> DataFrame:
    """Distinct targets per node, sorted; empty (not NULL) for sinks."""
    e = g.edges.select(F.col("src").alias("id"), "dst")
    return (g.vertices.select("id").join(e, "id", "left").groupBy("id")
            .agg(F.array_sort(F.collect_set("dst")).alias("targets")))


def degrees(g: Graph, nodes: DataFrame | None = None) -> DataFrame:
    """In- and out-degree of every vertex (or only of the ids in ``nodes``),
    zeros included; every edge row counts. Ids outside the graph give no row."""
    ends = g.edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    per = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                 F.sum("o").cast("long").alias("out_degree"))
    vertices = g.vertices.select("id")
    if nodes is not None:
        vertices = vertices.join(nodes.select("id"), "id", "left_semi")
    return (vertices.join(per, "id", "left")
            .select("id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))


def max_in_degree(degs: DataFrame) -> DataFrame:
    """The vertex with the highest in-degree; the lowest id among ties."""
    return top_k(degs, ["-in_degree", "id"], 1, rank_name=None).select("id", "in_degree")


def average_in_degree(degs: DataFrame) -> DataFrame:
    """Mean in-degree over vertices whose in-degree is above zero."""
    return degs.filter(F.col("in_degree") > 0).agg(
        F.avg("in_degree").cast("double").alias("average_in_degree"))


def prune_by_in_degree(g: Graph, k: int) -> Graph:
    """Remove vertices with ``0 < in_degree < k`` and every edge touching them,
    judged once on the original degrees (one pass, not a k-core)."""
    removed = degrees(g).filter((F.col("in_degree") > 0) & (F.col("in_degree") < k)).select("id")
    edges = (g.edges.join(removed.withColumnRenamed("id", "src"), "src", "left_anti")
             .join(removed.withColumnRenamed("id", "dst"), "dst", "left_anti")
             .select(*g.edges.columns))
    vertices = g.vertices.join(removed, "id", "left_anti")
    return Graph(vertices, edges)


def incident_degree(edges: DataFrame) -> DataFrame:
    """Distinct edges touching each vertex; a self-loop counts once, a
    reciprocal pair twice."""
    routes = edges.select("src", "dst").distinct()
    return (routes.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def net_degree(edges: DataFrame) -> DataFrame:
    """Out-degree minus in-degree per vertex; every repeated edge counts."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("d")),
        F.struct(F.col("dst").alias("id"), F.lit(-1).alias("d")))))
    return ends.groupBy("id").agg(F.sum("d").cast("long").alias("net_degree"))


def net_degree_histogram(net: DataFrame) -> DataFrame:
    """Number of vertices for each net degree."""
    return net.groupBy("net_degree").agg(F.count(F.lit(1)).alias("locations"))


def undirected(g: Graph) -> Graph:
    """Mirror every edge; the result holds (a, b) and (b, a) once each."""
    e = g.edges.select("src", "dst")
    mirrored = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return Graph(g.vertices, mirrored)


def hashed_weights(vertices: DataFrame, seed: int | str = 42) -> DataFrame:
    """Restart weights from a key hash: ``h(seed:id)`` per vertex."""
    return vertices.select("id", keyed_hash(f"{seed}:", "id").alias("weight"))


def pagerank(g: Graph, damping: float = 0.85, iterations: int = 10,
             restart: DataFrame | None = None, checkpoint_every: int = 5) -> DataFrame:
    """PageRank with a fixed number of steps.

    ``r'(v) = (1 - d) * w(v) + d * sum over edges u->v of r(u) / out(u)``
    with ``w(v) = 1/N`` or, given ``restart(id, weight)``, the weights
    normalised to sum to 1. Repeated edges and self-loops count; rank reaching
    a vertex without outgoing edges is not passed on. Repeated edges are
    collapsed into weights once and kept persisted (their lineage is one
    scan and one aggregate); the per-step lineage of the ranks is cut with a
    reliable checkpoint every ``checkpoint_every`` steps. ``N`` enters the
    plan as a scalar subquery, so no separate counting job runs.
    """
    vertices = g.vertices.select("id").distinct().persist()
    n = vertices.select(F.count(F.lit(1)).cast("double")).scalar()
    e = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    # Edge shares are hash-partitioned by source once and kept, so each step
    # shuffles only the ranks (or broadcasts them when small), never the edges.
    share = (e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .repartition("src").persist())
    if restart is None:
        base = vertices.withColumn("base", F.lit(1.0 - damping) / n)
    else:
        total = restart.select(F.sum("weight")).scalar()
        w = restart.select("id", F.try_divide(F.col("weight"), total).alias("wn"))
        base = (vertices.join(w, "id", "left")
                .select("id", (F.lit(1.0 - damping) * F.coalesce("wn", F.lit(0.0))).alias("base")))
    base = base.persist()
    ranks = vertices.select("id", (F.lit(1.0) / n).alias("rank"))
    for step in range(1, iterations + 1):
        contrib = (share.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("s")))
        ranks = (base.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
                 .select("id", (F.col("base") + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank")))
        if step % checkpoint_every == 0 and step < iterations:
            ranks = cut_lineage(ranks)
    ranks = cut_lineage(ranks)
    for df in (share, base, vertices):
        df.unpersist()
    return ranks


def save_graph(g: Graph, path: str, fmt: str = "parquet") -> str:
    """Save vertices and edges (with their attributes) as two datasets."""
    g.vertices.write.format(fmt).save(f"{path}/vertices")
    g.edges.write.format(fmt).save(f"{path}/edges")
    return path


def load_graph(spark: SparkSession, path: str, fmt: str = "parquet") -> Graph:
    """Reload a graph saved with :func:`save_graph`."""
    return Graph(spark.read.format(fmt).load(f"{path}/vertices"),
                 spark.read.format(fmt).load(f"{path}/edges"))
