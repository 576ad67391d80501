"""Saved API result pages flattened to one row per result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_pages(pages: DataFrame, keys: Sequence[str], field: str = "results",
                  unique: str | None = None) -> DataFrame:
    """One row per element of the ``field`` array, with the page ``keys``
    beside the element's fields. Pages saved twice repeat their elements;
    ``unique`` names the element field that identifies one result, and
    repeats of it are dropped."""
    rows = pages.select(*keys, F.explode(field).alias("_r")).select(*keys, "_r.*")
    return rows.dropDuplicates([unique]) if unique else rows


def read_json_pages(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                    keys: Sequence[str], field: str = "results", unique: str | None = None,
                    multi_line: bool = True) -> DataFrame:
    """Read saved JSON pages under a declared schema and flatten them with
    :func:`flatten_pages`. ``multi_line`` reads one document per file (as
    saved from an API); otherwise one document per line."""
    pages = spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(
        paths if isinstance(paths, str) else list(paths))
    return flatten_pages(pages, keys, field, unique)
