"""Grouped aggregates. Every aggregate here is decomposable, so Spark runs a
partial aggregate before the shuffle and a final one after it; hot keys are
combined map-side instead of landing whole on one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(30,10)"


def trip_totals(trips: DataFrame, key: str, fare: str, trips_name: str = "trips",
                total_name: str = "total_fare") -> DataFrame:
    """Trip count and exact decimal fare total per key, returned as double."""
    return (trips.groupBy(key)
            .agg(F.count(F.lit(1)).alias(trips_name),
                 F.sum(F.col(fare).cast(MONEY)).alias("_total"))
            .select(key, trips_name, F.col("_total").cast("double").alias(total_name)))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, count_name: str = "rows",
               mean_name: str = "mean") -> DataFrame:
    """Row count and mean of the non-NULL values per group; NULL keys dropped."""
    out = df
    for k in keys:
        out = out.filter(F.col(k).isNotNull())
    return out.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                  F.avg(value).alias(mean_name))


def share_of_total(counts: DataFrame, count_col: str, min_pct: float = 5.0,
                   pct_name: str = "percentage") -> DataFrame:
    """``100 * count / total`` with the total taken before the threshold, kept
    when the unrounded share is at least ``min_pct``. The total is a scalar
    subquery over the (already aggregated) counts."""
    total = counts.select(F.sum(count_col)).scalar()
    pct = F.lit(100.0) * F.col(count_col) / total
    return counts.withColumn(pct_name, pct).filter(F.col(pct_name) >= min_pct)


def yearly_counts(df: DataFrame, year: str, counted: str, name: str = "count") -> DataFrame:
    """Non-NULL values of ``counted`` per year; years whose values are all NULL show 0."""
    return df.groupBy(year).agg(F.count(counted).alias(name))


def daily_counts(df: DataFrame, ts: str, start: str, end: str, name: str = "trips") -> DataFrame:
    """Rows per calendar day from ``start`` to ``end`` (inclusive dates).

    The range filter is on the raw timestamp so it sits below the aggregate."""
    lo = F.to_timestamp_ntz(F.lit(start + " 00:00:00"))
    hi = F.to_timestamp_ntz(F.lit(end + " 00:00:00")) + F.expr("INTERVAL 1 DAY")
    t = F.col(ts)
    return (df.filter((t >= lo) & (t < hi))
            .groupBy(F.year(t).alias("year"), F.month(t).alias("month"),
                     F.dayofmonth(t).alias("day"))
            .agg(F.count(F.lit(1)).alias(name)))


def distinct_counts(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def group_summary(df: DataFrame, keys: Sequence[str], sums: Mapping[str, str] = {},
                  counts: Mapping[str, str] = {}, modes: Mapping[str, str] = {},
                  sum_nulls_as_zero: bool = True) -> DataFrame:
    """Named sums, non-NULL counts and most frequent values per group.

    Rows with a NULL key are dropped; an all-NULL sum is 0 (unless
    ``sum_nulls_as_zero`` is False); mode ties go to the lowest value."""
    out = df
    for k in keys:
        out = out.filter(F.col(k).isNotNull())
    aggs = []
    for name, c in sums.items():
        s = F.sum(c)
        aggs.append((F.coalesce(s, F.lit(0.0)) if sum_nulls_as_zero else s).alias(name))
    for name, c in counts.items():
        aggs.append(F.count(c).alias(name))
    for name, c in modes.items():
        aggs.append(F.mode(c, True).alias(name))
    return out.groupBy(*keys).agg(*aggs)


def nested_sums(df: DataFrame, outer: str, inner: str, value: str, series: str = "series",
                value_name: str = "value", agg: str = "sum") -> DataFrame:
    """Sum (or distinct count) per ``(outer, inner)``, nested as one sorted
    array of ``(inner, value)`` structs per outer key; no subtotals."""
    f = F.sum(value) if agg == "sum" else F.count_distinct(value)
    per = df.groupBy(outer, inner).agg(f.alias(value_name))
    return per.groupBy(outer).agg(
        F.array_sort(F.collect_list(F.struct(F.col(inner), F.col(value_name)))).alias(series))


def extent(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
           min_name: str = "min_value", max_name: str = "max_value") -> DataFrame:
    """Smallest and largest non-NULL value across one or several measures."""
    quoted = [F.col(f"`{c}`") for c in cols]
    lo = F.least(*quoted) if len(quoted) > 1 else quoted[0]
    hi = F.greatest(*quoted) if len(quoted) > 1 else quoted[0]
    return df.groupBy(*by).agg(F.min(lo).alias(min_name), F.max(hi).alias(max_name))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark's short type name, row count and NULL count, in one scan."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__m{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__rows").alias("rows"), F.col(f"__m{i}").alias("missing"))
        for i, f in enumerate(fields)]))
    return one.select(stacked)


def describe_numeric(df: DataFrame, cols: Sequence[str], approx: bool = False,
                     accuracy: int = 100000) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and
    maximum per measure, one row per measure.

    Exact quartiles use ``percentile``, whose buffer counts distinct values and
    merges map-side; ``approx=True`` switches to ``percentile_approx`` with a
    fixed-size sketch for unbounded value domains.
    """
    probs = [0.25, 0.5, 0.75]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])))
    q = (F.percentile_approx("v", probs, accuracy) if approx else F.percentile("v", probs))
    return (long.filter(F.col("v").isNotNull()).groupBy("measure")
            .agg(F.count("v").alias("n"), F.avg("v").alias("mean"),
                 F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
                 q.alias("_q"), F.max("v").alias("max"))
            .select("measure", "n", "mean", "stddev", "min",
                    F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("median"),
                    F.col("_q")[2].cast("double").alias("q3"), "max"))


def cross_tab(df: DataFrame, rows: Sequence[str], column: str, values: Sequence,
              measure: str, names: Sequence[str] | None = None) -> DataFrame:
    """Two-way table of sums; the pivot values are given, so no extra pass
    is needed to discover them."""
    out = df.groupBy(*rows).pivot(column, list(values)).agg(F.sum(measure))
    if names:
        for v, n in zip(values, names):
            out = out.withColumnRenamed(str(v), n)
    return out
