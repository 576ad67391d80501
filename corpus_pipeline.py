"""Prepare a training corpus: drop toxic texts, near duplicates and benchmark
leaks, mix the sources to target weights and cut the result into shards.

Every stage takes (spark, docs, base_dir) and returns a DataFrame; each result is
stored before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.llm.decontamination import benchmark_leaks
from datalathe.llm.jobs import toxicity_model
from datalathe.llm.mixing import mix_sources
from datalathe.llm.near_duplicates import near_duplicates
from datalathe.llm.shards import balanced_shards
from datalathe.llm.sizes import broadcast_if_small
from datalathe.llm.toxicity import without_toxic
from datalathe.session import cut_lineage, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    return without_toxic(docs, toxicity_model(spark, base_dir))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text, since different texts may share an id."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each near-duplicate component, the one with the smallest id."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_key")).agg(
        F.first("component_id").alias("component"), F.count("*").alias("rows"))
    groups = cut_lineage(groups.join(keyed.select("_key", "doc_id").distinct(), "_key"))
    first = F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("_key")
    kept = groups.groupBy("component").agg(first).select("_key")
    # Rows that repeat id and text share a key, so one of them is picked apart from the rest.
    repeated = cut_lineage(groups.where("rows > 1").join(kept, "_key", "left_semi").select("_key"))
    others = cut_lineage(groups.join(kept, "_key", "left_anti").select("_key").union(repeated))
    single = keyed.join(broadcast_if_small(others), "_key", "left_anti")
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(broadcast_if_small(repeated), "_key", "left_semi").dropDuplicates(["_key"]))
    return single.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    keyed = _keyed(docs)
    leaks = benchmark_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    removed = cut_lineage(leaks.select(F.col("doc_id").alias("_key")).distinct())
    return keyed.join(broadcast_if_small(removed), "_key", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes, one row for each time it takes them."""
    mixed = mix_sources(docs)
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")


def cut_into_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with the shard and the slot in it that each goes to."""
    return balanced_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
