"""Ready-made corpus jobs: (spark, base_dir) -> DataFrame over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.llm.centroids import cluster_vectors
from datalathe.llm.decontamination import benchmark_leaks
from datalathe.llm.language_model import fit_language_model, score_texts
from datalathe.llm.line_quality import line_quality
from datalathe.llm.main_text import extract_main_text
from datalathe.llm.mixing import mix_sources
from datalathe.llm.near_duplicates import near_duplicates
from datalathe.llm.personal_data import KINDS, fit_tagger, personal_data
from datalathe.llm.shards import balanced_shards
from datalathe.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from datalathe.llm.vector_codes import vector_codes
from datalathe.llm.web_archive import read_archive, write_archive
from datalathe.session import run_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """Whether a document is kept from training: fold 2 by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes; copies stay together."""
    docs = balanced_shards(_table(spark, base_dir, "documents").select("doc_id", "text"), 16)
    return docs.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def toxicity_model(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents outside the held-out fold."""
    labels = _table(spark, base_dir, "labels").where(~_held_out(4)).select("doc_id", "toxic")
    return fit_toxicity(_table(spark, base_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scores = score_toxicity(_table(spark, base_dir, "documents"), toxicity_model(spark, base_dir))
    return scores.select("doc_id", _held_out(4).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its share."""
    return benchmark_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    mixed = mix_sources(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document and whether the document stays."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the training fold."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", _held_out(7).alias("held_out"))
    model = fit_language_model(docs.where("NOT coalesce(held_out, false)"))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it stays once boilerplate lines go."""
    return line_quality(_table(spark, base_dir, "documents").withColumnRenamed("source", "host")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    folder = run_folder(spark, "page_archive")
    write_archive(_table(spark, base_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern, their digest and all spans."""
    docs = _table(spark, base_dir, "documents")
    found = personal_data(docs, fit_tagger(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join("base", ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-byte code of every embedding and the error it leaves."""
    return vector_codes(_table(spark, base_dir, "embeddings")).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, comments and markup."""
    return extract_main_text(_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest of 16 centroids of every embedding after three rounds of k-means."""
    return cluster_vectors(_table(spark, base_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
