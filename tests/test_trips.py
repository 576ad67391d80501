import pytest
from pyspark.sql import functions as F

from datalathe.plans import trips as T
from tests.oracle import assert_same, duck

CASES = [
    (T.trip_totals_by_pickup, T.TRIP_TOTALS_BY_PICKUP_SQL),
    (T.trip_records_checked, T.TRIP_RECORDS_CHECKED_SQL),
    (T.mean_fare_by_passengers, T.MEAN_FARE_BY_PASSENGERS_SQL),
    (T.net_degree_by_location, T.NET_DEGREE_BY_LOCATION_SQL),
    (T.net_degree_histogram, T.NET_DEGREE_HISTOGRAM_SQL),
    (T.long_trips, T.LONG_TRIPS_SQL),
    (T.top_dropoff_locations, T.TOP_DROPOFF_LOCATIONS_SQL),
    (T.top_pickup_locations, T.TOP_PICKUP_LOCATIONS_SQL),
    (T.top_routes, T.TOP_ROUTES_SQL),
    (T.daily_trip_counts, T.DAILY_TRIP_COUNTS_SQL),
    (T.location_activity, T.LOCATION_ACTIVITY_SQL),
    (T.trip_null_profile, T.TRIP_NULL_PROFILE_SQL),
    (T.trip_numeric_summary, T.TRIP_NUMERIC_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    n = assert_same(job(spark, base), base, sql)
    assert n > 0


def test_rejected_plus_accepted_cover_every_line(spark, sf001):
    rejected = T.trip_lines_rejected(spark, sf001)
    accepted = T.trip_records_checked(spark, sf001)
    total = spark.read.parquet(f"{sf001}/trip_lines.parquet").count()
    keys_r = rejected.select("file_name", "line_no")
    keys_a = accepted.select("file_name", "line_no")
    assert keys_r.count() + keys_a.count() == total
    assert keys_r.intersect(keys_a).count() == 0
    assert rejected.filter(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    want = duck(sf001, T.TRIP_LINES_REJECTED_KEYS_SQL)
    assert len(want) == keys_r.count()


def test_validation_edge_cases(spark):
    from datalathe.sources.delimited import check_records

    # Made-up raw lines for the test, most of them deliberately broken.
    lines = spark.createDataFrame(
        [("f", 1, "1,2,1.0,3.0"), ("f", 2, "1,2,1.0,3.0,9"), ("f", 3, "1,2"), ("f", 4, "x,2,1.0,3.0"),
         ("f", 5, ""), ("f", 6, '"1",2,1.0,3.0'), ("f", 7, "99999999999,2,1.0,3.0"),
         ("f", 8, "1,2,abc,3.0"), ("f", 9, "1,,1.0,3.0")],
        "file_name string, line_no bigint, line string")
    accepted, rejected = check_records(lines, T.TRIP_LINE_FIELDS)
    assert [r.line_no for r in accepted.collect()] == [1]
    assert accepted.select("pickup_id").count() == 1
    assert sorted(r.line_no for r in rejected.collect()) == [2, 3, 4, 5, 6, 7, 8, 9]


def test_exact_decimal_totals(spark):
    from datalathe.operators.aggregates import trip_totals

    df = spark.createDataFrame([(7, "700.25"), (7, "534.25"), (7, "10.00")],
                               "pickup_id int, fare string").repartition(2)
    row = trip_totals(df.withColumn("fare", F.col("fare").cast("decimal(30,10)")), "pickup_id", "fare").first()
    assert row.trips == 3 and row.total_fare == 1244.50


def test_long_trip_filter_compares_values(spark):
    from datalathe.operators.relational import filter_long_trips

    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, 2.0), (1, 2, 2.1)], "a int, b int, d double")
    assert [tuple(r) for r in filter_long_trips(df, "a", "b", "d").collect()] == [(1, 2, 2.1)]


def test_endpoint_activity_inner_and_full(spark):
    from datalathe.operators.windows import endpoint_activity

    df = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (2, 3)], "s int, d int")
    inner = [r.location_id for r in endpoint_activity(df, "s", "d", 3).orderBy("rank").collect()]
    assert inner == [1, 2]
    full = [r.location_id for r in endpoint_activity(df, "s", "d", 3, how="full").orderBy("rank").collect()]
    assert full == [1, 2, 3]


def test_csv_round_trip(spark, sf001):
    assert_same(T.trip_records_csv_round_trip(spark, sf001), sf001, T.TRIP_RECORDS_CHECKED_SQL)


def test_describe_numeric_sketch_option(spark, sf001):
    from datalathe.operators.aggregates import describe_numeric

    df = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    exact = {r.measure: r for r in describe_numeric(df, ["fare_amount"]).collect()}
    approx = {r.measure: r for r in describe_numeric(df, ["fare_amount"], approx=True).collect()}
    fares = sorted(r.fare_amount for r in df.select("fare_amount").dropna().collect())
    n = len(fares)
    for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        v = getattr(approx["fare_amount"], q)
        lo = next(i for i, f in enumerate(fares) if f >= v)
        assert abs(lo - p * n) <= 0.01 * n + 1
        assert abs(v - getattr(exact["fare_amount"], q)) <= 1.0
    assert approx["fare_amount"].n == exact["fare_amount"].n == n
