import pytest

from datalathe.plans import flood as FL
from tests.oracle import assert_same

CASES = [
    (FL.storm_batches_union, FL.STORM_BATCHES_UNION_SQL),
    (FL.coastal_flood_events_by_county, FL.COASTAL_FLOOD_EVENTS_BY_COUNTY_SQL),
    (FL.coastal_flood_events_by_zip, FL.COASTAL_FLOOD_EVENTS_BY_ZIP_SQL),
    (FL.recent_coastal_claims, FL.RECENT_COASTAL_CLAIMS_SQL),
    (FL.claims_by_zip, FL.CLAIMS_BY_ZIP_SQL),
    (FL.tide_gauge_lookup, FL.TIDE_GAUGE_LOOKUP_SQL),
    (FL.claims_cross_tab, FL.CLAIMS_CROSS_TAB_SQL),
    (FL.claims_by_tide_gauge, FL.CLAIMS_BY_TIDE_GAUGE_SQL),
    (FL.zip_pricing_table, FL.ZIP_PRICING_TABLE_SQL),
    (FL.complete_pricing_rows, FL.COMPLETE_PRICING_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert assert_same(job(spark, base), base, sql) > 0


def test_code_and_name_normalisation(spark):
    from pyspark.sql import functions as F

    from datalathe.functions.cleaning import normalize_name, pad_code

    df = spark.createDataFrame([("501",), ("501.0",), ("00501",), ("123456",), ("abc",), ("501.5",)], "z string")
    assert [r.p for r in df.select(pad_code("z").alias("p")).collect()] == [
        "00501", "00501", "00501", "123456", None, None]
    names = spark.createDataFrame([("Lake County",), ("LAKE PARISH",), ("LAKE (C)",), ("Fox City",)], "n string")
    assert [r.c for r in names.select(normalize_name(F.col("n")).alias("c")).collect()] == [
        "LAKE", "LAKE", "LAKE", "FOX"]


def test_zone_rules_and_totals(spark):
    from pyspark.sql import functions as F

    from datalathe.functions.cleaning import classify_by_rules, fill_default, row_total

    df = spark.createDataFrame([("AHB",), ("VE",), (None,), ("Z",)], "z string")
    got = [r.g for r in df.select(classify_by_rules(fill_default("z", "D"), FL.ZONE_RULES, "D").alias("g")).collect()]
    assert got == ["ZoneA", "ZoneV", "ZoneD", "D"]
    t = spark.createDataFrame([(10.0, None, 5.0)], "a double, b double, c double")
    assert t.select(row_total(["a", "b", "c"]).alias("t")).first().t is None


def test_group_summary_nulls_and_mode_ties(spark):
    from datalathe.operators.aggregates import group_summary

    df = spark.createDataFrame([("z", None, "A"), ("z", None, "X"), (None, 3.0, "A")],
                               "k string, paid double, zone string")
    row = group_summary(df, ["k"], sums={"paid": "paid"}, modes={"zone": "zone"}).collect()
    assert len(row) == 1 and row[0].paid == 0.0 and row[0].zone == "A"


def test_range_lookup_last_match_wins(spark):
    from pyspark.sql import functions as F

    from datalathe.operators.relational import range_lookup

    ranges = [("first", 10, 19, True, True), ("second", 17, 20, True, True)]
    df = spark.createDataFrame([(10,), (18,), (21,)], "v int")
    assert [r.g for r in df.select(range_lookup(F.col("v"), ranges).alias("g")).collect()] == ["first", "second", None]


def test_enrich_keeps_base_columns_and_null_keys_unmatched(spark):
    from datalathe.operators.relational import enrich

    base = spark.createDataFrame([("z1", "c1"), (None, "c2")], "zip string, county string")
    look = spark.createDataFrame([("z1", "x"), ("z1", "y"), (None, "n")], "zip string, county string")
    out = enrich(base, [(look.withColumnRenamed("county", "other"), [("zip", "zip")])])
    rows = sorted((r.zip or "", r.county, r.other or "") for r in out.collect())
    assert rows == [("", "c2", ""), ("z1", "c1", "x"), ("z1", "c1", "y")]


def test_union_batches_dedups_within_each_batch(spark):
    from datalathe.operators.setops import union_batches

    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id int, v string")
    b = spark.createDataFrame([(1, "x")], "id int, v string")
    c = spark.createDataFrame([(3,)], "id int")
    got = sorted((r.id, r.v) for r in union_batches([a, b, c], dedup_within=True).collect())
    assert got == [(1, "x"), (1, "x"), (2, "y"), (3, None)]


def test_hazard_events_by_area_matches_zip_counts(spark, sf001):
    from datalathe.sources.tables import read_table

    got = FL.hazard_events_by_area(read_table(spark, sf001, "storm_events"), FL.crosswalk(spark, sf001),
                                   FL.COASTAL_FLOOD)
    assert_same(got, sf001, FL.COASTAL_FLOOD_EVENTS_BY_ZIP_SQL)


def test_range_join_matches_case_lookup(spark, sf001):
    from pyspark.sql import functions as F

    from datalathe.operators.relational import range_join
    from datalathe.sources.tables import read_table

    ranges = spark.createDataFrame(
        [(lab, float(lo), float(hi), li, hi_inc, i) for i, (lab, lo, hi, li, hi_inc) in enumerate(FL.TIDE_GAUGE_RANGES)],
        "label string, low double, high double, low_inclusive boolean, high_inclusive boolean, priority int")
    zips = read_table(spark, sf001, "zip_county").select("zip").distinct().withColumn(
        "v", F.col("zip").try_cast("int"))
    got = {r.zip: r.gauge for r in range_join(zips, "v", ranges, 1000, name="gauge").collect()}
    want = {r.zip: r.gauge for r in FL.tide_gauge_lookup(spark, sf001).collect()}
    assert got == want
