"""Shared plumbing for the jobs: publishing results to the output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datalathe.session import run_folder


def job_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh run folder for ``job``."""
    return out_dir.rstrip("/") if out_dir else run_folder(spark, job)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the written table back cuts the lineage, so later reports and the
    caller reuse the stored result instead of recomputing the plan.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
