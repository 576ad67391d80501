"""Mix sources to target weights by thresholds on a hash of each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datalathe.llm.sizes import broadcast_if_small
from datalathe.llm.words import WORD
from datalathe.session import cut_lineage

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
_BITS = 16
_LEVELS = 3
_FILLERS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    the total size. No target exceeds ``most`` times its source; the excess goes
    to the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    table = cut_lineage(sizes.withColumns({"weight": weight.cast("double"),
                                           "cap": (most * F.col("source_size")).cast("double")}))
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * share >= F.col("cap")
        total, capped, free, n = table.agg(
            F.sum("source_size"), F.sum(F.when(above, F.col("cap"))),
            F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if not free or n == full:
            break
        share, full = ((total or 0) - (capped or 0.0)) / free, n
    return table.select("source", "source_size", F.least("cap", F.col("weight") * share).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``
    added; columns that have one of these names are replaced.

    A source whose target is k times its size and a bit more takes every document
    k times and some once more: those whose hash lies below a threshold. Sums by
    source and leading hash bits show which bucket the threshold falls in, and
    only that bucket is summed again by further bits, so no document is sorted
    and the same documents are taken at every run. Where a long document at the
    threshold leaves a gap, the largest documents that fit fill it. Documents
    without words have size 0 and follow the same thresholds. Rows that agree in
    id and text are taken together. An empty table gives no rows.
    """
    added = ["size", "source_size", "target", "copies"]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BITS * _LEVELS)
    whole_docs = docs.drop(*added)
    docs = cut_lineage(docs.select("source", size.alias("size"), place.alias("hash")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cut = targets.withColumn("whole", whole.cast("long")).withColumns({
        "need": F.col("target") - F.col("whole") * F.col("source_size"), "prefix": F.lit(0).cast("long")})
    for level in range(1, _LEVELS + 1):
        cut = cut_lineage(_refine(docs, cut, level))
    cut = cut.withColumn("fillers", F.array().cast("array<bigint>"))
    for _ in range(_FILLERS):
        cut = cut_lineage(_fill(docs, cut))
    cut = broadcast_if_small(cut.withColumnRenamed("source", "_source"))
    once_more = (place < F.col("prefix")) | F.array_contains("fillers", place)
    return (whole_docs.join(cut, whole_docs["source"].eqNullSafe(cut["_source"]))
            .withColumns({"size": size, "copies": F.col("whole") + once_more.cast("long")})
            .select(*[whole_docs[c] for c in whole_docs.columns], *added))


def _refine(docs: DataFrame, cut: DataFrame, level: int) -> DataFrame:
    """Narrow each source's threshold by ``_BITS`` more bits of the hash."""
    bucket = F.shiftright("hash", _BITS * (_LEVELS - level))
    near = docs.join(cut.select(F.col("source").alias("_source"), "prefix"),
                     docs["source"].eqNullSafe(F.col("_source")) & (F.shiftright(bucket, _BITS) == F.col("prefix")))
    sums = near.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("source").orderBy("bucket")
    sums = sums.withColumn("upto", F.sum("size").over(upto))
    sums = sums.join(cut.select(F.col("source").alias("_source"), "need", "prefix"),
                     sums["source"].eqNullSafe(F.col("_source")))
    inside = F.col("upto") <= F.col("need")
    found = sums.groupBy("source").agg(
        F.coalesce(F.min(F.when(~inside, F.col("bucket"))),
                   F.shiftleft(F.max("prefix") + 1, _BITS)).alias("edge"),
        F.max(F.when(inside, F.col("upto"))).alias("filled")).withColumnRenamed("source", "_source")
    joined = cut.join(found, cut["source"].eqNullSafe(found["_source"]), "left")
    return joined.select("source", "source_size", "target", "whole",
                         (F.col("need") - F.coalesce("filled", F.lit(0))).alias("need"),
                         F.coalesce("edge", F.shiftleft("prefix", _BITS)).alias("prefix"))


def _fill(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """Add the largest document that fits what each source still needs."""
    open_ = cut.selectExpr("source AS _source", "need AS _need", "prefix AS _prefix", "fillers AS _fillers")
    fits = docs.join(open_, docs["source"].eqNullSafe(F.col("_source"))).where(
        "size > 0 AND size <= _need AND hash >= _prefix AND NOT array_contains(_fillers, hash)")
    best = fits.groupBy("_source").agg(F.max(F.struct("size", "hash")).alias("best"))
    return (cut.join(best, cut["source"].eqNullSafe(best["_source"]), "left")
            .select("source", "source_size", "target", "whole",
                    (F.col("need") - F.coalesce("best.size", F.lit(0))).alias("need"), "prefix",
                    F.when(F.col("best").isNull(), F.col("fillers"))
                    .otherwise(F.concat("fillers", F.array("best.hash"))).alias("fillers")))
