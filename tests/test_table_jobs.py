"""Jobs over maintained tables, compared with SQL and with rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from datalathe.functions.cleaning import pad_code, parse_mdy_minutes
from datalathe.plans import catalogue, flood, flood_costs, inventory, trip_audit, trips
from datalathe.sources.delimited import read_checked_records
from datalathe.streaming import jobs as streaming
from tests.oracle import assert_same

JOBS = [(flood.flood_losses_by_county, flood.FLOOD_LOSSES_BY_COUNTY_SQL),
        (flood.claims_matched_to_storms, flood.CLAIMS_MATCHED_TO_STORMS_SQL),
        (flood.tide_gauge_ranges_table, flood.TIDE_GAUGE_RANGES_TABLE_SQL),
        (catalogue.theme_tree_totals, catalogue.THEME_TREE_TOTALS_SQL),
        (inventory.set_part_graph_from_snapshot, inventory.SET_PART_GRAPH_FROM_SNAPSHOT_SQL),
        (inventory.buildable_sets, inventory.BUILDABLE_SETS_SQL),
        (inventory.part_catalogue_history, inventory.PART_CATALOGUE_HISTORY_SQL),
        (flood_costs.storm_events_current, flood_costs.STORM_EVENTS_CURRENT_SQL),
        (flood_costs.storm_episode_losses, flood_costs.STORM_EPISODE_LOSSES_SQL),
        (flood_costs.expected_flood_loss_by_zip, flood_costs.EXPECTED_FLOOD_LOSS_BY_ZIP_SQL),
        (flood_costs.flood_effect_on_home_values, flood_costs.FLOOD_EFFECT_ON_HOME_VALUES_SQL),
        (trip_audit.taxi_balance_by_zone_hour, trip_audit.TAXI_BALANCE_BY_ZONE_HOUR_SQL),
        (trip_audit.trip_fare_anomalies, trip_audit.TRIP_FARE_ANOMALIES_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_their_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_fare_report_rounds_half_up(spark, tmp_path):
    rows = [(1, 0.01), (1, 0.0), (2, 1234.5), (3, -0.03), (3, -0.02), (4, None)]
    spark.createDataFrame(rows, "pu_location_id int, fare_amount double").write.parquet(f"{tmp_path}/taxi_trips.parquet")
    found = {r[0]: tuple(r)[1:] for r in trips.trip_fare_report_formats(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found == {1: ("2", "0.01", "0.01", "0.00%"), 2: ("1", "1,234.50", "1,234.50", "100.00%"), 3: ("2", "-0.05", "-0.03", "0.00%")}
    assert "2\t1\t1,234.50\t1,234.50\t100.00%" in {r.value for r in spark.read.text(f"{tmp_path}/out/fares").collect()}


def test_clean_and_set_aside_trips_cover_the_distinct_input(spark, sf001, tmp_path):
    clean = trips.trips_clean_table(spark, sf001, str(tmp_path / "out"))
    aside = spark.read.parquet(f"{tmp_path}/out/set_aside")
    whole = spark.read.parquet(f"{sf001}/taxi_trips.parquet").distinct()
    assert clean.count() + aside.count() == whole.count() and aside.filter("reason IS NULL").isEmpty()


def test_only_whole_json_objects_give_inventory_lines(spark, tmp_path):
    # Deliberately damaged documents, made up for the test.
    good = '{"results": [{"id": 1, "x": [1],\n "part": {"name": "caf\\u00e9"}}, {"id": 1, "part": {"name": "café"}}], "set_num": "s"}'
    texts = [good, good[:-1], None, "", "<html>", '{"detail": "no"}', '{"results": {}}', "[]", '{"results": [], "set_num": "t"}']
    spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "file_name string, text string").write.parquet(
        f"{tmp_path}/inventory_documents.parquet")
    found = inventory.inventory_pages_from_json(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.set_num, r.line_id, r.part_name) for r in found] == [("s", 1, "café")]
    assert {r[0] for r in spark.read.parquet(f"{tmp_path}/out/unusable").collect()} == set("1234567")


def test_streams_read_folders_of_parts_in_any_order(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    for job in (streaming.streaming_trip_totals, streaming.streaming_hourly_pickups):
        assert job(spark, str(tmp_path)).exceptAll(job(spark, sf001)).isEmpty()


def test_fields_match_as_a_whole(spark, tmp_path):
    one = spark.range(1)
    for text, code in (("501", "00501"), ("501.0", "00501"), ("501d", None), ("-501", None), ("12345678901234567890", "12345678901234567890")):
        assert one.select(pad_code(F.lit(text))).first()[0] == code
    assert one.select(parse_mdy_minutes(F.lit("1/5/2019 0:10\n"))).first()[0] is None
    (tmp_path / "trips.txt").write_text("1|2|3.0\n1|x|3\n")
    accepted, rejected = read_checked_records(spark, str(tmp_path / "trips.txt"), (("a", "int"), ("b", "int"), ("c", "double")), sep="|")
    assert accepted.count() == rejected.count() == 1
