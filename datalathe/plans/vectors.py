"""Embedding vector jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datalathe.ml.pca import pca
from datalathe.sources.tables import read_table


def vector_pca(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Explained variance ratios and singular values of the first ``k`` principal components of the embeddings."""
    rows = pca(read_table(spark, base, "embeddings"), "embedding", k)
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, singular_value double")
