"""Set operations over batches of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_batches(frames: Sequence[DataFrame], dedup_within: bool = False) -> DataFrame:
    """UNION ALL aligned by column name (missing columns become NULL).

    With ``dedup_within`` each batch loses its exact repeats first, so a row
    repeated across batches survives once per batch."""
    out = None
    for f in frames:
        part = f.distinct() if dedup_within else f
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def dedup_within_source(rows: DataFrame) -> DataFrame:
    """Concatenated batches that carry their source in a column: dropping
    exact repeats over all columns (the source included) removes repeats
    within a batch and keeps those across batches, in one shuffle."""
    return rows.distinct()
