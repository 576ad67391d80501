"""Approximate aggregates for dashboards: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles. Both keep a fixed-size sketch per group and
merge partial sketches after the shuffle, so a hot group costs no more
memory than a cold one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_dropoffs(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct drop-off zones per pickup zone (HyperLogLog++, 1% standard error)."""
    t = read_table(spark, base, "taxi_trips").filter(
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return t.groupBy("pu_location_id").agg(
        F.approx_count_distinct("do_location_id", DISTINCT_RSD).cast("long").alias("dropoffs"))


def approx_fare_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate fare deciles over all non-NULL fares; every value is one present in the data."""
    t = read_table(spark, base, "taxi_trips").filter(F.col("fare_amount").isNotNull())
    q = t.agg(F.percentile_approx("fare_amount", DECILES, QUANTILE_ACCURACY).alias("q"))
    probs = F.array(*[F.lit(p) for p in DECILES])
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("fare")))).select(
        F.col("p").cast("double"), F.col("fare").cast("double"))


def approx_storm_events_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct storm events per state and year for dashboards."""
    s = read_table(spark, base, "storm_events")
    return s.groupBy("state", "year").agg(
        F.approx_count_distinct("event_id", DISTINCT_RSD).cast("long").alias("events"))
