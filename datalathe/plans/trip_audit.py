"""Where taxis run short and which trips were charged oddly, from the clean trip table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.ml.linear import linear_regression
from datalathe.plans.common import job_folder
from datalathe.plans.trips import trips_clean_table

DEVIATIONS = 3.0


def _weekdays(first: datetime.datetime | None, last: datetime.datetime | None) -> list[int]:
    """How often each weekday, from Monday, occurs from the day of ``first`` to that of ``last``."""
    if first is None:
        return [0] * 7
    days = (last.date() - first.date()).days + 1
    return [(days - (d - first.weekday()) % 7 + 6) // 7 for d in range(7)]


def taxi_balance_by_zone_hour(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Usual pickups and drop-offs of every zone for each hour of the week, quiet hours
    included. The balance is negative where more taxis leave than arrive."""
    clean = trips_clean_table(spark, base, job_folder(spark, "taxi_balance_by_zone_hour", out_dir))
    days = F.array(*map(F.lit, _weekdays(*clean.agg(F.min("pickup_datetime"), F.max("dropoff_datetime")).first())))

    def end(zone: str, time: str, pickups: int) -> F.Column:
        return F.struct(F.col(zone).alias("location_id"), (F.weekday(time) + 1).alias("weekday"), F.hour(time).alias("hour"),
                        F.lit(pickups).alias("pickups"), F.lit(1 - pickups).alias("dropoffs"))

    ends = clean.select(F.explode(F.array(end("pu_location_id", "pickup_datetime", 1),
                                          end("do_location_id", "dropoff_datetime", 0))).alias("end")).select("end.*")
    keys = ["location_id", "weekday", "hour"]
    counts = ends.groupBy(keys).agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    week = (counts.select("location_id").distinct().withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    means = [F.try_divide(F.coalesce(c, F.lit(0)), F.get(days, F.col("weekday") - 1)).alias(f"mean_{c}") for c in ("pickups", "dropoffs")]
    return week.join(counts, keys, "left").select(*keys, *means).withColumn("balance", F.col("mean_dropoffs") - F.col("mean_pickups"))


def trip_fare_anomalies(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Trips whose fare is more than three standard deviations off what a least-squares
    fit on distance and duration expects."""
    clean = trips_clean_table(spark, base, job_folder(spark, "trip_fare_anomalies", out_dir)).drop("pickup_month")
    features = ["trip_distance", "duration_minutes"]
    if clean.isEmpty():
        expected = F.lit(None).cast("double")
    else:
        model = linear_regression(clean, features, "fare_amount")
        expected = sum((F.col(f) * float(c) for f, c in zip(features, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    scored = clean.withColumn("expected_fare", expected).withColumn("deviation", F.col("fare_amount") - F.col("expected_fare"))
    square = scored.agg(F.avg(F.col("deviation") ** 2)).first()[0] or 0.0
    return scored.where(F.abs("deviation") > DEVIATIONS * square ** 0.5)


_CLEAN_TRIPS_SQL = r"""
WITH parsed AS (SELECT DISTINCT * FROM taxi_trips),
clean AS (SELECT try_strptime(lpep_pickup_datetime, '%m/%d/%Y %H:%M') AS pickup_datetime,
    try_strptime(lpep_dropoff_datetime, '%m/%d/%Y %H:%M') AS dropoff_datetime,
    date_diff('minute', pickup_datetime, dropoff_datetime) AS duration_minutes,
    pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, payment_type FROM parsed
  WHERE dropoff_datetime >= pickup_datetime AND do_location_id IS NOT NULL AND pu_location_id > 0 AND trip_distance > 0
    AND fare_amount > 0 AND NOT regexp_matches(lpep_pickup_datetime || lpep_dropoff_datetime, '[^0-9/: ]'))"""

TAXI_BALANCE_BY_ZONE_HOUR_SQL = _CLEAN_TRIPS_SQL + """,
days AS (SELECT isodow(d) AS weekday, count(*) AS n FROM (SELECT unnest(generate_series(
    date_trunc('day', min(pickup_datetime)), date_trunc('day', max(dropoff_datetime)), INTERVAL 1 DAY)) AS d FROM clean) GROUP BY 1),
p AS (SELECT pu_location_id AS location_id, isodow(pickup_datetime) AS weekday, hour(pickup_datetime) AS hour, count(*) AS pickups
  FROM clean GROUP BY ALL),
d AS (SELECT do_location_id AS location_id, isodow(dropoff_datetime) AS weekday, hour(dropoff_datetime) AS hour, count(*) AS dropoffs
  FROM clean GROUP BY ALL),
week AS (SELECT * FROM (SELECT location_id FROM p UNION SELECT location_id FROM d) z, range(1, 8) w(weekday), range(24) h(hour))
SELECT location_id, weekday, hour, coalesce(pickups, 0) / n AS mean_pickups, coalesce(dropoffs, 0) / n AS mean_dropoffs,
  mean_dropoffs - mean_pickups AS balance
FROM week LEFT JOIN p USING (location_id, weekday, hour) LEFT JOIN d USING (location_id, weekday, hour) LEFT JOIN days USING (weekday)
"""

TRIP_FARE_ANOMALIES_SQL = _CLEAN_TRIPS_SQL + """,
s AS (SELECT avg(fare_amount) AS f, avg(trip_distance) AS d, avg(duration_minutes) AS t, var_pop(trip_distance) AS dd,
    var_pop(duration_minutes) AS tt, covar_pop(trip_distance, duration_minutes) AS dt,
    covar_pop(trip_distance, fare_amount) AS df, covar_pop(duration_minutes, fare_amount) AS tf FROM clean),
e AS (SELECT clean.*, f + (trip_distance - d) * (df * tt - tf * dt) / (dd * tt - dt * dt)
    + (duration_minutes - t) * (tf * dd - df * dt) / (dd * tt - dt * dt) AS expected_fare, fare_amount - expected_fare AS deviation
  FROM clean, s)
SELECT * FROM e WHERE abs(deviation) > 3 * (SELECT sqrt(avg(deviation ** 2)) FROM e)
"""
