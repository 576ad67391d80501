"""Taxi trip jobs: validated raw lines, per-pickup totals, fares, net flow,
long-trip rankings, daily counts and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datalathe.functions.cleaning import fixed_decimals, parse_mdy_minutes
from datalathe.operators import aggregates as agg
from datalathe.operators import relational as rel
from datalathe.operators import windows as win
from datalathe.plans.common import job_folder, publish
from datalathe.sources.delimited import check_records, tsv_line, write_text_lines
from datalathe.sources.tables import read_table

# Declared four-field layout of the raw trip lines.
TRIP_LINE_FIELDS = (("pickup_id", "int"), ("dropoff_id", "int"), ("distance", "double"),
                    ("fare", "decimal"))


def checked_trip_lines(spark: SparkSession, base: str):
    """``(accepted, rejected)`` trip lines under the four-field layout."""
    return check_records(read_table(spark, base, "trip_lines"), TRIP_LINE_FIELDS)


def trip_records_checked(spark: SparkSession, base: str) -> DataFrame:
    """Typed trip records from the raw lines; no filter on sign or zero."""
    accepted, _ = checked_trip_lines(spark, base)
    return accepted.select("file_name", "line_no", "pickup_id", "dropoff_id",
                           F.col("distance").cast("double").alias("distance"),
                           F.col("fare").cast("double").alias("fare"))


def trip_lines_rejected(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine: every line that fails the typed check, with the reason,
    written to ``<out>/rejected``."""
    _, rejected = checked_trip_lines(spark, base)
    out = job_folder(spark, "trip_lines_rejected", out_dir)
    return publish(rejected, f"{out}/rejected")


def trip_files_checked(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed records from all raw trip files in ``folder``.

    Each source file lies in a sub-folder ``file_name=<its name>``, whole or in
    parts. Lines that fail the check go to ``<out>/rejected`` with file name and reason.
    """
    lines = spark.read.schema("line string, file_name string").text(folder)
    accepted, rejected = check_records(lines, TRIP_LINE_FIELDS, keys=("file_name",))
    publish(rejected, f"{job_folder(spark, 'trip_files_checked', out_dir)}/rejected")
    return accepted.withColumn("fare", F.col("fare").cast("double"))


def trip_totals_by_pickup(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Trips and exact fare totals per pickup from validated raw lines.

    Writes ``<out>/rejected`` (quarantined lines with reasons), ``<out>/totals``
    (the result table) and ``<out>/report`` (tab-separated: pickup, trips and
    total with two decimals and thousands separators).
    """
    accepted, rejected = checked_trip_lines(spark, base)
    out = job_folder(spark, "trip_totals_by_pickup", out_dir)
    rejected.write.parquet(f"{out}/rejected")
    kept = rel.filter_positive(accepted, ["pickup_id", "distance", "fare"])
    totals = publish(agg.trip_totals(kept, "pickup_id", "fare"), f"{out}/totals")
    report = totals.sortWithinPartitions("pickup_id").select(
        tsv_line(F.col("pickup_id"), F.format_number(F.col("trips"), 0),
                 fixed_decimals("total_fare", 2)).alias("value"))
    write_text_lines(report, f"{out}/report")
    return totals


TRIP_RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("pickup_id", T.IntegerType()), T.StructField("dropoff_id", T.IntegerType()),
    T.StructField("distance", T.DoubleType()), T.StructField("fare", T.DoubleType())])


def trip_records_csv_round_trip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed trip records as CSV with a header and as TSV without
    one, read both back under the declared schema and return the CSV copy,
    after checking that the TSV copy holds the same number of rows."""
    from datalathe.sources.delimited import read_delimited, write_delimited

    out = job_folder(spark, "trip_records_csv_round_trip", out_dir)
    records = trip_records_checked(spark, base)
    write_delimited(records, f"{out}/records.csv", sep=",", header=True)
    write_delimited(records, f"{out}/records.tsv", sep="\t", header=False)
    csv = read_delimited(spark, f"{out}/records.csv", TRIP_RECORD_SCHEMA, sep=",", header=True)
    tsv = read_delimited(spark, f"{out}/records.tsv", TRIP_RECORD_SCHEMA, sep="\t", header=False)
    if csv.count() != tsv.count():
        raise ValueError("CSV and TSV copies of the trip records differ in size")
    return csv


def trips_table(spark: SparkSession, base: str) -> DataFrame:
    """Trip records under the declared eight-column schema."""
    return read_table(spark, base, "taxi_trips")


def mean_fare_by_passengers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Mean fare per passenger count over every trip record; the report prints
    two decimals, the returned mean is unrounded."""
    res = agg.group_mean(trips_table(spark, base), ["passenger_count"], "fare_amount",
                         count_name="trips", mean_name="mean_fare")
    out = job_folder(spark, "mean_fare_by_passengers", out_dir)
    res = publish(res, f"{out}/means")
    report = res.orderBy("passenger_count").select(
        tsv_line(F.col("passenger_count"), F.col("trips"), fixed_decimals("mean_fare", 2)).alias("value"))
    write_text_lines(report, f"{out}/report")
    return res


def trip_edges(spark: SparkSession, base: str) -> DataFrame:
    """One directed edge per trip record with both zones known."""
    t = trips_table(spark, base)
    return (t.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
            .select(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")))


def net_degree_by_location(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Trips leaving minus trips arriving per zone, written to ``<out>/net_degree``
    for the histogram job."""
    from datalathe.operators.graph import net_degree

    res = net_degree(trip_edges(spark, base)).withColumnRenamed("id", "location_id")
    out = job_folder(spark, "net_degree_by_location", out_dir)
    return publish(res, f"{out}/net_degree")


def net_degree_histogram(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Zones per net degree, read from the folder the net-degree job wrote."""
    from datalathe.operators.graph import net_degree_histogram as hist

    degrees = net_degree_by_location(spark, base, out_dir)
    return hist(degrees.withColumnRenamed("location_id", "id"))


def parsed_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trip records with both times parsed to zone-free timestamps."""
    t = trips_table(spark, base)
    return t.select(parse_mdy_minutes("lpep_pickup_datetime").alias("pickup_datetime"),
                    parse_mdy_minutes("lpep_dropoff_datetime").alias("dropoff_datetime"),
                    "pu_location_id", "do_location_id", "passenger_count", "trip_distance",
                    "fare_amount", "payment_type")


def long_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips over two miles between different known zones, times parsed."""
    return rel.filter_long_trips(parsed_trips(spark, base), "pu_location_id", "do_location_id",
                                 "trip_distance", 2.0)


def top_dropoff_locations(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent drop-off zones among long trips."""
    res = win.top_locations(long_trips(spark, base), "do_location_id", 5)
    return res.select("rank", "do_location_id", "trips")


def top_pickup_locations(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent pickup zones among long trips."""
    res = win.top_locations(long_trips(spark, base), "pu_location_id", 5)
    return res.select("rank", "pu_location_id", "trips")


def top_routes(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent directed routes among long trips."""
    res = win.top_routes(long_trips(spark, base), "pu_location_id", "do_location_id", 5)
    return res.select("rank", "pu_location_id", "do_location_id", "trips")


def daily_trip_counts(spark: SparkSession, base: str) -> DataFrame:
    """Long trips per drop-off day, 2019-01-01 to 2019-01-05."""
    res = agg.daily_counts(long_trips(spark, base), "dropoff_datetime", "2019-01-01", "2019-01-05")
    return res.select("year", "month", "day", "trips")


def location_activity(spark: SparkSession, base: str) -> DataFrame:
    """The three zones with most pickups plus drop-offs among long trips, seen at both ends."""
    res = win.endpoint_activity(long_trips(spark, base), "pu_location_id", "do_location_id", 3)
    return res.select("rank", "location_id", "pickups", "dropoffs", "activity")


def trip_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type, row count and NULL count of every trip column, in one scan."""
    return agg.null_profile(trips_table(spark, base))


def trip_numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of distance and fare."""
    return agg.describe_numeric(trips_table(spark, base), ["trip_distance", "fare_amount"])


def trip_fare_report_formats(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Fares per pickup zone as report text, with grouped thousands and exact half-up
    rounding; also written as tab-separated ``<out>/fares``."""
    trips = read_table(spark, base, "taxi_trips").filter("pu_location_id IS NOT NULL AND fare_amount IS NOT NULL")
    cents = (F.col("fare_amount").cast("decimal(28,2)") * 100).cast("decimal(28,0)")
    zones = trips.groupBy("pu_location_id").agg(F.count("*").alias("n"), F.sum(cents).cast("decimal(32,0)").alias("cents"))
    zones = zones.withColumn("all_cents", F.lit(zones.agg(F.sum("cents")).first()[0]).cast("decimal(32,0)"))

    def text(hundredths: str) -> Column:
        return F.format_number(F.expr(f"cast({hundredths} AS decimal(30,0)) / 100").cast("decimal(30,2)"), 2)

    def ratio(above: str, below: str) -> str:
        # Whole-number division of absolute values, so that ties round away from zero.
        return f"(sign({above}) * sign({below}) * ((2 * abs({above}) + abs({below})) div (2 * abs({below}))))"

    report = zones.select(
        "pu_location_id", F.format_number("n", 0).alias("trips"), text("cents").alias("total_fare"),
        text(ratio("cents", "n")).alias("mean_fare"),
        F.when(F.col("all_cents") != 0, F.concat(text(ratio("(cents * 10000)", "nullif(all_cents, 0)")), F.lit("%"))).alias("fare_share"))
    write_text_lines(report.select(tsv_line(*map(F.col, report.columns)).alias("value")),
                     f"{job_folder(spark, 'trip_fare_report_formats', out_dir)}/fares")
    return report


def trips_clean_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid trips, stored by pickup month in ``<out>/clean``; every other
    distinct record goes to ``<out>/set_aside`` with the reason. Each run writes a
    folder of its own, so running again doubles nothing."""
    raw = read_table(spark, base, "taxi_trips").distinct()
    begun, ended = parse_mdy_minutes("lpep_pickup_datetime"), parse_mdy_minutes("lpep_dropoff_datetime")
    rows = raw.withColumns({"pickup_datetime": begun, "dropoff_datetime": ended})
    reason = (F.when(F.col("pickup_datetime").isNull() | F.col("dropoff_datetime").isNull(), "time missing or invalid")
              .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), "drop-off before pickup")
              .when(F.col("do_location_id").isNull(), "no drop-off zone"))
    for name in ("pu_location_id", "trip_distance", "fare_amount"):
        reason = reason.when(~F.coalesce(F.col(name) > 0, F.lit(False)), f"{name} not above zero")
    rows = rows.withColumn("reason", reason)
    out = job_folder(spark, "trips_clean_table", out_dir)
    rows.filter("reason IS NOT NULL").select(*raw.columns, "reason").write.parquet(f"{out}/set_aside")
    minutes = F.timestamp_diff("MINUTE", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    columns = ["pickup_datetime", "dropoff_datetime", "duration_minutes", "pu_location_id", "do_location_id",
               "passenger_count", "trip_distance", "fare_amount", "payment_type"]
    clean = rows.filter("reason IS NULL").withColumn("duration_minutes", minutes.cast("long")).select(
        F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month"), *columns)
    clean.write.partitionBy("pickup_month").parquet(f"{out}/clean")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean").select("pickup_month", *columns)


_ACCEPTED_LINES_SQL = """
WITH parts AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS p FROM trip_lines
)
SELECT file_name, line_no, TRY_CAST(p[1] AS INTEGER) AS pickup_id, TRY_CAST(p[2] AS INTEGER) AS dropoff_id,
       TRY_CAST(p[3] AS DOUBLE) AS distance, TRY_CAST(p[4] AS DECIMAL(30,10)) AS fare
FROM parts
WHERE line IS NOT NULL AND line <> '' AND len(p) = 4
  AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
  AND regexp_full_match(p[3], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(p[4], '-?[0-9]+(\\.[0-9]+)?')
  AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
"""

TRIP_RECORDS_CHECKED_SQL = f"""
SELECT file_name, line_no, pickup_id, dropoff_id, distance, CAST(fare AS DOUBLE) AS fare
FROM ({_ACCEPTED_LINES_SQL}) a
"""

TRIP_LINES_REJECTED_KEYS_SQL = f"""
SELECT t.file_name, t.line_no, t.line
FROM trip_lines t ANTI JOIN ({_ACCEPTED_LINES_SQL}) a
  ON t.file_name = a.file_name AND t.line_no = a.line_no
"""

TRIP_TOTALS_BY_PICKUP_SQL = f"""
SELECT pickup_id, count(*) AS trips, CAST(sum(fare) AS DOUBLE) AS total_fare
FROM ({_ACCEPTED_LINES_SQL}) a
WHERE pickup_id > 0 AND distance > 0 AND fare > 0
GROUP BY pickup_id
"""

MEAN_FARE_BY_PASSENGERS_SQL = """
SELECT passenger_count, count(*) AS trips, avg(fare_amount) AS mean_fare
FROM taxi_trips WHERE passenger_count IS NOT NULL GROUP BY passenger_count
"""

_EDGE_ENDS_SQL = """
SELECT pu_location_id AS location_id, 1 AS d FROM taxi_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
UNION ALL
SELECT do_location_id AS location_id, -1 AS d FROM taxi_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
"""

NET_DEGREE_BY_LOCATION_SQL = f"""
SELECT location_id, CAST(sum(d) AS BIGINT) AS net_degree FROM ({_EDGE_ENDS_SQL}) e GROUP BY location_id
"""

NET_DEGREE_HISTOGRAM_SQL = f"""
SELECT net_degree, count(*) AS locations FROM ({NET_DEGREE_BY_LOCATION_SQL}) n GROUP BY net_degree
"""

_PARSED_TRIPS_SQL = """
SELECT CASE WHEN regexp_full_match(lpep_pickup_datetime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(lpep_pickup_datetime, '%m/%d/%Y %H:%M') END AS pickup_datetime,
       CASE WHEN regexp_full_match(lpep_dropoff_datetime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(lpep_dropoff_datetime, '%m/%d/%Y %H:%M') END AS dropoff_datetime,
       pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, payment_type
FROM taxi_trips
"""

LONG_TRIPS_SQL = f"""
SELECT * FROM ({_PARSED_TRIPS_SQL}) p
WHERE trip_distance > 2.0 AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  AND pu_location_id <> do_location_id
"""

TOP_DROPOFF_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, do_location_id) AS INTEGER) AS rank, do_location_id, trips
FROM (SELECT do_location_id, count(*) AS trips FROM ({LONG_TRIPS_SQL}) l GROUP BY 1) c
ORDER BY trips DESC, do_location_id LIMIT 5
"""

TOP_PICKUP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id) AS INTEGER) AS rank, pu_location_id, trips
FROM (SELECT pu_location_id, count(*) AS trips FROM ({LONG_TRIPS_SQL}) l GROUP BY 1) c
ORDER BY trips DESC, pu_location_id LIMIT 5
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank,
       pu_location_id, do_location_id, trips
FROM (SELECT pu_location_id, do_location_id, count(*) AS trips FROM ({LONG_TRIPS_SQL}) l GROUP BY 1, 2) c
ORDER BY trips DESC, pu_location_id, do_location_id LIMIT 5
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(year(dropoff_datetime) AS INTEGER) AS year, CAST(month(dropoff_datetime) AS INTEGER) AS month,
       CAST(day(dropoff_datetime) AS INTEGER) AS day, count(*) AS trips
FROM ({LONG_TRIPS_SQL}) l
WHERE dropoff_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND dropoff_datetime < TIMESTAMP '2019-01-06 00:00:00'
GROUP BY 1, 2, 3
"""

LOCATION_ACTIVITY_SQL = f"""
WITH l AS ({LONG_TRIPS_SQL}),
p AS (SELECT pu_location_id AS location_id, count(*) AS pickups FROM l GROUP BY 1),
d AS (SELECT do_location_id AS location_id, count(*) AS dropoffs FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY pickups + dropoffs DESC, p.location_id) AS INTEGER) AS rank,
       p.location_id, pickups, dropoffs, pickups + dropoffs AS activity
FROM p JOIN d ON p.location_id = d.location_id
ORDER BY activity DESC, p.location_id LIMIT 3
"""

TRIP_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) - count({c}) AS missing FROM taxi_trips"
    for c, t in [("lpep_pickup_datetime", "string"), ("lpep_dropoff_datetime", "string"),
                 ("pu_location_id", "int"), ("do_location_id", "int"), ("passenger_count", "int"),
                 ("trip_distance", "double"), ("fare_amount", "double"), ("payment_type", "int")])

TRIP_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS measure, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM taxi_trips"
    for c in ["trip_distance", "fare_amount"])
