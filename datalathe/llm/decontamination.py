"""Find benchmark items inside training documents.

A long document's own minima say little about a short passage in it, so only the
items are sketched: an item is known by its smallest shingle hashes. The share
of them that a document holds estimates how much of the item it contains.
Items are partitioned by size, and each size class has its own number of minima.
Documents that pass are checked on the item's whole shingle set.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datalathe.llm.sizes import BROADCAST_ROWS, broadcast_if_small
from datalathe.llm.words import SHINGLE_WORDS, WORD_GAP
from datalathe.session import cut_lineage

CONTAINMENT_PERCENT = 75


def with_shingles(df: DataFrame, name: str = "shingles") -> DataFrame:
    """``df`` with the distinct hashes of the five-word shingles of ``text``,
    lower-cased. One to four words are one shingle; no words give an empty array."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), WORD_GAP), "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    n = F.size("_words")

    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)])

    several = F.transform(F.sequence(F.lit(0), F.greatest(n - SHINGLE_WORDS, F.lit(0))), shingle)
    return df.withColumn(name, F.array_distinct(
        F.when(n >= SHINGLE_WORDS, several).when(n > 0, F.array(F.xxhash64("_words")))
        .otherwise(F.array().cast("array<bigint>")))).drop("_words")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = CONTAINMENT_PERCENT) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared, containment) for every document
    that holds at least ``percent`` of an item's distinct shingles.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Items and documents that are NULL or
    blank match nothing, rows without an id are passed over, and repeated rows
    count once. An item of under five words matches only a document that
    consists of just these words. The items' minima are broadcast in blocks of at
    most a million rows, one pass over the documents for each block.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = cut_lineage(with_shingles(benchmark.select("item_id", "text").where("item_id IS NOT NULL"))
                        .select("item_id", "shingles").distinct()).where(F.size("shingles") > 0)
    size_class = F.floor(F.log2(F.size("shingles"))).cast("int")
    minima = items.withColumn("minima", F.slice(F.array_sort("shingles"), 1, 16 + 4 * size_class))
    asked = F.greatest(F.lit(1), F.floor(F.size("minima") * percent / 200)).cast("int")
    minima = cut_lineage(minima.select("item_id", asked.alias("asked"), F.explode("minima").alias("shingle")))
    blocks = -(-minima.count() // BROADCAST_ROWS)

    found = None
    # A plain explode would filter on the array's size below the projections that
    # build it, and so hash the words again for every shingle.
    seen = with_shingles(docs).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    for block in range(max(blocks, 1)):
        part = minima.where(F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))) == block)
        hits = (seen.join(F.broadcast(part), "shingle").groupBy("doc_id", "item_id")
                .agg(F.count_distinct("shingle").alias("n"), F.first("asked").alias("asked")).where("n >= asked"))
        found = hits if found is None else found.union(hits)
    found = cut_lineage(found.select("doc_id", "item_id"))

    suspects = with_shingles(docs.join(broadcast_if_small(found), "doc_id"), "held")
    shared = F.size(F.array_intersect("held", "shingles"))
    return (suspects.join(items, "item_id")
            .select("doc_id", "item_id", F.size("shingles").cast("long").alias("item_shingles"),
                    shared.cast("long").alias("shared"))
            .where(F.col("shared") * 100 >= F.col("item_shingles") * percent)
            .withColumn("containment", F.col("shared") / F.col("item_shingles")).distinct())
