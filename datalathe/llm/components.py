"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.session import cut_lineage

TASK_LINKS = 1_000_000


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its
    smallest node.

    Tasks first follow the links they hold, up to about ``task_links`` each. Where one
    task holds all links, that is all. Otherwise two contractions alternate until the
    links stop changing: each node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Long chains halve at every step, and a node with
    very many links only meets a grouped minimum and a join that Spark can split. Each
    step is checkpointed. Links with a NULL end or equal ends add nothing.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"))
    tasks = 1 + links.count() // task_links
    links = cut_lineage(links.coalesce(tasks).mapInPandas(_followed, "a long, b long"))
    before = None
    while tasks > 1:
        links = cut_lineage(_contract(_contract(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))


def _followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link every node directly to the smallest node that the links of this task reach."""
    up: dict[int, int] = {}

    def root(node: int) -> int:
        up.setdefault(node, node)
        while up[node] != node:
            up[node] = node = up[up[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            up[max(a, b)] = min(a, b)
    yield pd.DataFrame([(n, root(n)) for n in up if root(n) != n], columns=["a", "b"], dtype="int64")


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Relink neighbours to each node's smallest neighbour; ``a`` > ``b`` throughout."""
    sides = (links.union(links.select("b", "a")) if larger else links).toDF("node", "other")
    least = sides.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = sides.join(least, "node")
    moved = (joined.where("other > node") if larger
             else joined.union(least.selectExpr("node", "node", "least")))
    return moved.selectExpr("other AS a", "least AS b").where("a > b").distinct()
