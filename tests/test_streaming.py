import os
import tempfile

import pytest
from pyspark.sql import functions as F

from datalathe.plans import approx, flood
from datalathe.plans import trips as T
from datalathe.streaming import jobs as S
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_stream_results_equal_batch(spark, data_root, which):
    base = f"{data_root}/{which}"
    assert_same(S.streaming_trip_totals(spark, base), base, S.STREAMING_TRIP_TOTALS_SQL)
    assert_same(S.streaming_hourly_pickups(spark, base), base, S.STREAMING_HOURLY_PICKUPS_SQL)
    assert_same(S.streaming_coastal_flood_counts(spark, base), base, flood.COASTAL_FLOOD_EVENTS_BY_COUNTY_SQL)


def test_restart_neither_loses_nor_doubles(spark, sf001):
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    first, second = trips.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(src, "part1"))
    S.streaming_trip_totals(spark, sf001, out_dir=out, source=os.path.join(src, "*"))
    second.write.parquet(os.path.join(src, "part2"))
    S.streaming_trip_totals(spark, sf001, out_dir=out, source=os.path.join(src, "*"))
    again = S.streaming_trip_totals(spark, sf001, out_dir=out, source=os.path.join(src, "*"))
    assert_same(again, sf001, S.STREAMING_TRIP_TOTALS_SQL)


def test_late_rows_are_kept(spark):
    src = tempfile.mkdtemp(prefix="run-late-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-late-out-", dir="/tmp")
    schema = "lpep_pickup_datetime string, lpep_dropoff_datetime string, pu_location_id int, " \
             "do_location_id int, passenger_count int, trip_distance double, fare_amount double, payment_type int"
    rows1 = [("1/10/2019 10:15", None, 1, 2, 1, 1.0, 5.0, 1)]
    rows2 = [("1/7/2019 11:05", None, 1, 2, 1, 1.0, 5.0, 1), ("1/10/2019 10:45", None, 1, 2, 1, 1.0, 5.0, 1)]
    spark.createDataFrame(rows1, schema).write.parquet(os.path.join(src, "a"))
    S.streaming_hourly_pickups(spark, "", out_dir=out, source=os.path.join(src, "*"))
    spark.createDataFrame(rows2, schema).write.parquet(os.path.join(src, "b"))
    res = S.streaming_hourly_pickups(spark, "", out_dir=out, source=os.path.join(src, "*"))
    got = sorted((str(r.window_start), r.trips) for r in res.collect())
    assert got == [("2019-01-07 11:00:00", 1), ("2019-01-10 10:00:00", 2)]


def test_approx_within_bounds(spark, sf001):
    exact = {int(r.pu_location_id): r.n for r in duck(sf001, """
        SELECT pu_location_id, count(DISTINCT do_location_id) AS n FROM taxi_trips
        WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY 1""").itertuples()}
    got = {r.pu_location_id: r.dropoffs for r in approx.approx_distinct_dropoffs(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    fares = sorted(duck(sf001, "SELECT fare_amount FROM taxi_trips WHERE fare_amount IS NOT NULL").fare_amount)
    n = len(fares)
    q = sorted(approx.approx_fare_quantiles(spark, sf001).collect(), key=lambda r: r.p)
    assert [r.p for r in q] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    for r in q:
        lo = next(i for i, f in enumerate(fares) if f >= r.fare)
        hi = max(i for i, f in enumerate(fares) if f <= r.fare)
        assert r.fare in set(fares)
        assert lo - 0.01 * n <= r.p * n <= hi + 1 + 0.01 * n
    assert all(a.fare <= b.fare for a, b in zip(q, q[1:]))
    ex = {(r.state, r.year): r.n for r in duck(sf001, """
        SELECT state, year, count(DISTINCT event_id) AS n FROM storm_events GROUP BY 1, 2""").itertuples()}
    st = {(r.state, r.year): r.events for r in approx.approx_storm_events_by_state(spark, sf001).collect()}
    assert set(st) == set(ex)
    assert all(abs(st[k] - v) <= max(1, 0.05 * v) for k, v in ex.items())
