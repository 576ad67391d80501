"""Whitespace-separated edge-list files with comment lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_edge_list(edges: DataFrame, path: str, comments: Sequence[str] = (),
                    comment: str = "%") -> str:
    """One ``src dst`` line per edge, plus comment lines, as text files."""
    spark = edges.sparkSession
    lines = edges.select(F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))
    if comments:
        head = spark.createDataFrame([(f"{comment} {c}",) for c in comments], "value string")
        lines = head.unionByName(lines)
    lines.write.text(path)
    return path


def read_edge_list(spark: SparkSession, path: str, comment: str = "%") -> DataFrame:
    """The first two whitespace-separated integers of every non-comment line;
    further fields are ignored, repeats kept, lines without two integers skipped."""
    text = spark.read.text(path)
    body = F.trim(F.col("value"))
    fields = F.split(body, r"\s+")
    src = F.get(fields, 0).try_cast("bigint")
    dst = F.get(fields, 1).try_cast("bigint")
    return (text.filter(~body.startswith(comment) & (body != ""))
            .select(src.alias("src"), dst.alias("dst"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()))
