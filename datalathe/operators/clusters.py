"""Spelling clusters by n-gram fingerprint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.functions.text import fingerprint


def fingerprint_clusters(df: DataFrame, value: str, n: int = 2) -> DataFrame:
    """One row per distinct value with its fingerprint and the cluster's
    canonical spelling: the most frequent exact value, ties to the lowest.

    Counting happens per distinct spelling and the canonical pick is a
    ``min_by`` aggregate, so a fingerprint shared by a third of all rows is
    combined map-side rather than gathered on one task."""
    spellings = (df.filter(F.col(value).isNotNull()).groupBy(value)
                 .agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("fingerprint", fingerprint(F.col(value), n)))
    canonical = spellings.groupBy("fingerprint").agg(
        F.min_by(F.col(value), F.struct(-F.col("n"), F.col(value))).alias("canonical"))
    return spellings.join(canonical, "fingerprint").select(value, "fingerprint", "canonical")
