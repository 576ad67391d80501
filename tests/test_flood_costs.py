"""Merging storm files and flood losses, on rows made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F
from datalathe.plans.flood_costs import current_storm_events, expected_flood_loss_by_zip, merge_storm_files
from datalathe.plans.trip_audit import trip_fare_anomalies
from datalathe.sources.tables import SCHEMAS

FILES = {
    "y2001.csv": [(1, "10K"), (1, "10K"), (2, "5K"), (3, None), (4, "1K"), (5, "1K")],
    "y2001b.csv": [(1, "10K"), (4, "2K"), (3, None)],
    "y2001_rev.csv": [(2, "7K"), (5, "1K"), (5, None)],
}


def storms(spark, names):
    rows = [(event, damage, name) for name in names for event, damage in FILES[name]]
    found = spark.createDataFrame(rows, "event_id long, damage_property string, source_file string")
    schema = SCHEMAS["storm_events"]
    return found.select(*[F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def test_storm_files_merge_in_any_order_and_only_once(spark, tmp_path):
    for n, order in enumerate(itertools.permutations(FILES)):
        stored = None
        for step, name in enumerate([*order, order[0], order[2]]):
            stored = merge_storm_files(stored, storms(spark, [name]), f"{tmp_path}/{n}/{step}")
        current, disputed = current_storm_events(stored)
        assert sorted((r.event_id, r.damage_property, r.revised) for r in current.collect()) == [
            (1, "10K", False), (2, "7K", True), (3, None, False)]
        assert sorted((r.event_id, r.source_file) for r in disputed.collect()) == [
            (4, "y2001.csv"), (4, "y2001b.csv"), (5, "y2001.csv"), (5, "y2001_rev.csv"), (5, "y2001_rev.csv")]
        assert stored.count() == stored.distinct().count()


def test_losses_without_claims(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["flood_claims"]).write.parquet(f"{tmp_path}/flood_claims.parquet")
    spark.createDataFrame([("00501", "01001", 1.0, 1.0, 1.0, 1.0)], SCHEMAS["zip_county"]).write.parquet(f"{tmp_path}/zip_county.parquet")
    assert [tuple(r) for r in expected_flood_loss_by_zip(spark, str(tmp_path)).collect()] == [("00501", 0, None, None, None, None)]


def test_audit_without_trips(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["taxi_trips"]).write.parquet(f"{tmp_path}/taxi_trips.parquet")
    assert trip_fare_anomalies(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
