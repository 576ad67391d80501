"""Chart scales and map classes computed on Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_FLOOR = 0.1


def rescale(df: DataFrame, value: str, kinds: Sequence[str] = ("linear", "sqrt", "log"),
            names: Sequence[str] | None = None) -> DataFrame:
    """Map a non-negative measure to [0, 1]: linear and square-root over
    ``[0, max]``, log over ``[0.1, max]`` with values clamped into that range.
    The maximum is a scalar subquery over the (already aggregated) rows."""
    m = df.select(F.max(value)).scalar()
    v = F.col(value).cast("double")
    exprs = {
        "linear": v / m,
        "sqrt": F.sqrt(v) / F.sqrt(m),
        "log": F.log(F.least(F.greatest(v, F.lit(LOG_FLOOR)), m) / LOG_FLOOR) / F.log(m / F.lit(LOG_FLOOR)),
    }
    out = df
    for kind, name in zip(kinds, names or kinds):
        out = out.withColumn(name, exprs[kind])
    return out


def log_classes(df: DataFrame, period: str, value: str, classes: int = 9, name: str = "class") -> DataFrame:
    """Per period, ``floor(1 + (classes - 1) * ln(v / 0.1) / ln(m / 0.1))`` with
    ``m`` the period's maximum and ``v`` clamped to ``[0.1, m]``. Zero is class
    1 and only the maximum reaches the top class. When ``m`` is at most 0.1
    every row gets the top class. The per-period maximum is a window over
    aggregated rows (one per period and key)."""
    m = F.max(value).over(Window.partitionBy(period)).cast("double")
    v = F.least(F.greatest(F.col(value).cast("double"), F.lit(LOG_FLOOR)), m)
    ratio = F.log(v / LOG_FLOOR) / F.log(m / LOG_FLOOR)
    cls = F.when(m <= LOG_FLOOR, F.lit(classes)).otherwise(
        F.floor(F.lit(1.0) + F.lit(classes - 1) * ratio).cast("int"))
    return df.withColumn(name, cls.cast("int"))


def class_legend(df: DataFrame, period: str, value: str, classes: int = 9, rows: str = "rows") -> DataFrame:
    """Legend of :func:`log_classes`: for every period and class its value bounds
    ``lower`` and ``upper``, a ``label`` in whole numbers and how many rows of
    ``df`` fall in the class. The top class holds only the period's maximum."""
    top = F.max(value).cast("double").alias("_max")
    grid = df.groupBy(period).agg(top).withColumn("class", F.explode(F.sequence(F.lit(1), F.lit(classes))))
    counts = log_classes(df, period, value, classes).groupBy(period, "class").agg(F.count("*").alias(rows))

    def bound(step: Column) -> Column:
        inner = LOG_FLOOR * F.pow(F.col("_max") / LOG_FLOOR, step / (classes - 1))
        return F.when(step >= classes - 1, F.col("_max")).otherwise(inner)

    legend = grid.join(counts, [period, "class"], "left").withColumns(
        {"lower": bound(F.col("class") - 1), "upper": bound(F.col("class"))})
    a, b = (F.round(x).cast("long") for x in ("lower", "upper"))
    text = b.cast("string")
    label = (F.when((a == 0) & (b == 0), "0").when(b == a + 1, text).when(a == b, F.concat(text, F.lit("+")))
             .otherwise(F.concat((a + 1).cast("string"), F.lit("-"), text)))
    return legend.select(period, "class", "lower", "upper", label.alias("label"),
                         F.coalesce(rows, F.lit(0)).alias(rows))
