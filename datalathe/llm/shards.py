"""Contiguous shards of near-equal size that keep equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
CELLS = 1 << 18
_LANES = 4096


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Cut ordered group sizes into at most ``shards`` runs with the smallest
    possible largest run; returns the end index of each run.

    Searches the capacity by halving; a greedy pass checks whether a capacity
    suffices.
    """
    ends = np.cumsum(sizes)

    def greedy(capacity: int) -> list[int]:
        cuts, filled = [], 0
        while len(cuts) <= shards and (not cuts or cuts[-1] < len(sizes)):
            cuts.append(int(np.searchsorted(ends, filled + capacity, side="right")))
            filled = int(ends[cuts[-1] - 1])
        return cuts

    if not len(sizes):
        return np.zeros(0, np.int64)
    total = int(ends[-1])
    low, high = max(int(sizes.max()), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if len(greedy(middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return np.array(greedy(low))


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot`` added.

    Documents are ordered by a hash of their text, in ``CELLS`` cells. A cell is
    never split, so equal texts share a shard; the driver sees only the bytes of
    each cell, whatever the input's size. ``size`` is the text's UTF-8 bytes plus
    one, a NULL text counting as empty. ``slot`` numbers the rows of a shard
    without gaps from 0; numbering runs in ``_LANES`` lanes per shard, so neither
    a shard nor a group of copies is sorted as a whole. Fewer cells than shards
    leave some shards empty. Columns that have one of the added names are
    replaced; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    added = ["size", "text_crc32", "shard", "slot"]
    docs = docs.drop(*added).withColumns({
        "size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text.cast("binary")),
        "_cell": F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int"),
        "_lane": F.pmod(F.xxhash64("doc_id", text), F.lit(_LANES)).cast("int")})
    cells = docs.groupBy("_cell").agg(F.sum("size").alias("size")).toPandas().sort_values("_cell")
    last = cells["_cell"].to_numpy()[cut_points(cells["size"].to_numpy(np.int64), shards) - 1]
    shard = sum([(F.col("_cell") > int(x)).cast("int") for x in last[:-1]], F.lit(0))
    docs = docs.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.groupBy("shard", "_lane").agg(F.count("*").alias("n"))
              .select("shard", "_lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_lane").orderBy("doc_id", "_cell")
    return (docs.withColumn("_row", F.row_number().over(within)).join(starts, ["shard", "_lane"])
            .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
            .select(*[c for c in docs.columns if c not in (*added, "_cell", "_lane")], *added))
