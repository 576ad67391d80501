"""Result tables maintained from streaming micro-batches.

Each micro-batch appends the rows that it updated, marked with its number; the
newest row of a key is its current value. Nothing written is ever changed, an
unfinished write stays invisible, and a batch that runs again appends the same
rows again, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH = "_batch"


def create_table(updates: DataFrame, path: str) -> None:
    """Make the table readable before its first batch."""
    schema = updates.withColumn(_BATCH, F.lit(0).cast("long")).schema
    updates.sparkSession.createDataFrame([], schema).write.mode("append").parquet(path)


def append_updates(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends a batch's updated rows."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(_BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return append


def latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in (*keys, _BATCH)]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), _BATCH).alias("_row"))
    return newest.select(*keys, "_row.*")
