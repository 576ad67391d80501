"""Streaming jobs over tables that arrive as files.

Every job reads its source with ``readStream`` under the declared schema,
keeps its state in a checkpoint folder, and upserts updated rows into a
result table. Run with ``available_now=True`` (the default) the
job processes everything present and stops; run again with the same folders
it resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.functions.cleaning import parse_mdy_minutes, parse_mdy_minutes_utc
from datalathe.operators.aggregates import MONEY
from datalathe.plans.common import job_folder
from datalathe.plans.flood import COASTAL_FLOOD, county_fips
from datalathe.sources.tables import SCHEMAS
from datalathe.streaming.sinks import append_updates, create_table, latest

# Rows may arrive up to three days behind the latest time seen; windows stay
# open a little longer than that.
LATE_ROWS = "3 days 1 hour"


def read_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under the folder (or glob) ``source`` with the
    declared schema of ``table``.

    By default a batch takes every file present: files of a backlog come in no
    order of time, and rows in a later batch could lie behind the watermark. Limit
    the files of a batch only for sources whose files arrive in order of time.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _source(spark, base, table, source):
    if source:
        return read_stream(spark, source, table)
    # As a pattern, the path may name one file or a folder of part files.
    return read_stream(spark, f"{base.rstrip('/')}/{table}.parque[t]", table)


def run_upsert(updates: DataFrame, checkpoint: str, table: str,
               available_now: bool = True, name: str | None = None):
    """Start the update-mode stream into the result table; with ``available_now`` wait until all present input is processed."""
    create_table(updates, table)
    writer = (updates.writeStream.outputMode("update").foreachBatch(append_updates(table))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def trip_totals_stream(trips: DataFrame) -> DataFrame:
    """Running trips and exact fare totals per pickup zone over positive trips."""
    kept = trips.filter((F.col("pu_location_id") > 0) & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return kept.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("fare_amount").cast("decimal(20,2)").cast(MONEY)).alias("_total"))


def _hour_start(t):
    """Start of the clock hour of a zone-free timestamp, still zone-free."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_pickups_stream(trips: DataFrame) -> DataFrame:
    """Hourly counts per zone. The watermark runs on the pickup instant read
    in UTC; the reported window start is the zone-free clock hour."""
    t = trips.select(parse_mdy_minutes("lpep_pickup_datetime").alias("pickup_datetime"),
                     parse_mdy_minutes_utc("lpep_pickup_datetime").alias("event_time"), "pu_location_id")
    t = t.filter(F.col("pickup_datetime").isNotNull() & F.col("pu_location_id").isNotNull())
    return (t.withWatermark("event_time", LATE_ROWS)
            .groupBy("pu_location_id", F.window("event_time", "1 hour").alias("w"),
                     _hour_start(F.col("pickup_datetime")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("pu_location_id", "window_start", "trips"))


def coastal_counts_stream(storms: DataFrame) -> DataFrame:
    """Distinct coastal flood events per county; seen ids stay in the deduplication state."""
    coastal = storms.filter((F.col("event_type") == COASTAL_FLOOD) & (F.col("cz_type") == "C"))
    seen = coastal.select(county_fips().alias("county_fips"), "event_id").dropDuplicates(["county_fips", "event_id"])
    return seen.groupBy("county_fips").agg(F.count(F.lit(1)).alias("events"))


def _folders(spark, job, out_dir):
    out = job_folder(spark, job, out_dir)
    return out, f"{out}/checkpoint", f"{out}/table"


def streaming_trip_totals(spark: SparkSession, base: str, out_dir: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Running trips and exact fare totals per pickup zone."""
    out, ck, table = _folders(spark, "streaming_trip_totals", out_dir)
    stream = _source(spark, base, "taxi_trips", source)
    run_upsert(trip_totals_stream(stream), ck, table)
    res = latest(spark, table, ["pu_location_id"])
    return res.select("pu_location_id", F.col("trips").cast("long"),
                      F.col("_total").cast("double").alias("total_fare"))


def streaming_hourly_pickups(spark: SparkSession, base: str, out_dir: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Trips per pickup zone and clock hour, late rows included."""
    out, ck, table = _folders(spark, "streaming_hourly_pickups", out_dir)
    stream = _source(spark, base, "taxi_trips", source)
    run_upsert(hourly_pickups_stream(stream), ck, table)
    return latest(spark, table, ["pu_location_id", "window_start"]).select("pu_location_id", "window_start", F.col("trips").cast("long"))


def streaming_coastal_flood_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                                   source: str | None = None) -> DataFrame:
    """Distinct coastal flood events per county; seen ids live in the
    checkpointed deduplication state."""
    out, ck, table = _folders(spark, "streaming_coastal_flood_counts", out_dir)
    stream = _source(spark, base, "storm_events", source)
    run_upsert(coastal_counts_stream(stream), ck, table)
    return latest(spark, table, ["county_fips"]).select("county_fips", F.col("events").cast("long"))


STREAMING_TRIP_TOTALS_SQL = """
SELECT pu_location_id, count(*) AS trips, CAST(sum(CAST(fare_amount AS DECIMAL(20,2))) AS DOUBLE) AS total_fare
FROM taxi_trips WHERE pu_location_id > 0 AND trip_distance > 0 AND fare_amount > 0 GROUP BY pu_location_id
"""

STREAMING_HOURLY_PICKUPS_SQL = """
WITH p AS (SELECT CASE WHEN regexp_full_match(lpep_pickup_datetime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(lpep_pickup_datetime, '%m/%d/%Y %H:%M') END AS t, pu_location_id FROM taxi_trips)
SELECT pu_location_id, date_trunc('hour', t) AS window_start, count(*) AS trips
FROM p WHERE t IS NOT NULL AND pu_location_id IS NOT NULL GROUP BY 1, 2
"""
