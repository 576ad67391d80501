"""Physical plans of the relational jobs: no Cartesian products, no nested
loop joins, no row-at-a-time Python, and filters and column pruning reach
the Parquet scan."""

import contextlib
import io

import pytest

from datalathe.plans import catalogue, charts, flood, inventory, routes, trips


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [trips.trip_records_checked, trips.long_trips, trips.top_routes, trips.location_activity,
        trips.daily_trip_counts, trips.trip_null_profile, trips.trip_numeric_summary,
        routes.route_degrees, routes.route_incident_degree, catalogue.sets_per_root_theme,
        catalogue.root_theme_share, catalogue.sets_per_child_theme, catalogue.running_set_total,
        catalogue.set_name_fingerprint_clusters, inventory.top_parts_per_set, inventory.part_name_near_search,
        inventory.set_part_graph_size, inventory.set_part_degrees, flood.recent_coastal_claims,
        flood.claims_by_zip, flood.tide_gauge_lookup, flood.claims_cross_tab, flood.pricing_table,
        charts.home_value_extent, charts.state_storm_classes, charts.flood_event_stack,
        charts.yearly_event_scales]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python_rows(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(flood.claims_cross_tab(spark, sf001))
    assert "PushedFilters: [IsNotNull(yearofloss), GreaterThanOrEqual(yearofloss,2015)" in text
    assert "ReadSchema: struct<yearofloss:int,state:string,amountpaidonbuildingclaim:double>" in text
    text = plan_text(trips.top_routes(spark, sf001))
    assert "PushedFilters: [IsNotNull(trip_distance), GreaterThan(trip_distance,2.0)" in text
    assert "lpep_pickup_datetime" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_hot_key_aggregates_combine_map_side(spark, sf001):
    from datalathe.operators.aggregates import trip_totals

    accepted, _ = trips.checked_trip_lines(spark, sf001)
    text = plan_text(trip_totals(accepted, "pickup_id", "fare"))
    assert "partial_count" in text and "partial_sum" in text


def test_hot_key_results_stay_whole(spark):
    """One key holding a third of the rows changes nothing in the results."""
    import random

    from pyspark.sql import functions as F

    from datalathe.operators.aggregates import trip_totals
    from datalathe.operators.clusters import fingerprint_clusters
    from datalathe.operators.windows import top_items_per_group

    rnd = random.Random(5)
    rows = [(132 if i % 3 == 0 else rnd.randint(1, 50), f"{rnd.randint(1, 999)}.{rnd.randint(0, 99):02d}",
             f"p{rnd.randint(1, 40)}", rnd.randint(1, 9)) for i in range(6000)]
    df = spark.createDataFrame(rows, "k int, fare string, item string, q int").repartition(8)
    got = {r.k: (r.trips, round(r.total_fare, 2)) for r in
           trip_totals(df.withColumn("fare", F.col("fare").cast("decimal(30,10)")), "k", "fare").collect()}
    want = {}
    for k, fare, _, _ in rows:
        n, t = want.get(k, (0, 0))
        want[k] = (n + 1, t + int(fare.replace(".", "")))
    assert got == {k: (n, round(t / 100, 2)) for k, (n, t) in want.items()}
    top = top_items_per_group(df, "k", "item", "q", None, 3).filter(F.col("k") == 132).orderBy("rank").collect()
    sums = {}
    for k, _, item, q in rows:
        if k == 132:
            sums[item] = sums.get(item, 0) + q
    best = sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:3]
    assert [(r.item, r.quantity) for r in top] == best
    names = spark.createDataFrame([("Red Bolt",)] * 2000 + [("red-bolt",)] * 5 + [("Blue",)], "name string")
    clusters = {r.name: r.canonical for r in fingerprint_clusters(names, "name").collect()}
    assert clusters == {"Red Bolt": "Red Bolt", "red-bolt": "Red Bolt", "Blue": "Blue"}


def test_range_join_is_an_equi_join(spark):
    from datalathe.operators.relational import range_join

    ranges = spark.createDataFrame([("a", 0.0, 50.0, True, True, 0), ("b", 40.0, 99.0, True, False, 1)],
                                   "label string, low double, high double, low_inclusive boolean, "
                                   "high_inclusive boolean, priority int")
    values = spark.range(120).withColumnRenamed("id", "v")
    out = range_join(values, "v", ranges, 10)
    text = plan_text(out)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    got = {r.v: r.label for r in out.collect()}
    assert got[0] == "a" and got[45] == "b" and got[50] == "b" and got[99] is None and got[119] is None
