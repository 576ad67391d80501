import pytest

from datalathe.plans import catalogue as C
from tests.oracle import assert_same

CASES = [
    (C.top_level_theme_count, C.TOP_LEVEL_THEME_COUNT_SQL),
    (C.sets_per_root_theme, C.SETS_PER_ROOT_THEME_SQL),
    (C.root_theme_share, C.ROOT_THEME_SHARE_SQL),
    (C.sets_per_child_theme, C.SETS_PER_CHILD_THEME_SQL),
    (C.sets_per_year, C.SETS_PER_YEAR_SQL),
    (C.running_set_total, C.RUNNING_SET_TOTAL_SQL),
    (C.largest_sets, C.LARGEST_SETS_SQL),
    (C.promo_keyword_flags, C.PROMO_KEYWORD_FLAGS_SQL),
    (C.large_set_flag, C.LARGE_SET_FLAG_SQL),
    (C.set_name_fingerprint_clusters, C.SET_NAME_FINGERPRINT_CLUSTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert assert_same(job(spark, base), base, sql) > 0


def test_keyword_flag_cases(spark):
    from datalathe.functions.cleaning import keyword_flag

    df = spark.createDataFrame([("Big\nOffers",), ("salesman kit",), ("wholesale",), (None,), ("x-Discount",)],
                               "name string")
    assert [r.f for r in df.select(keyword_flag("name").alias("f")).collect()] == [1, 1, 0, None, 1]


def test_fingerprint_cases(spark):
    from datalathe.operators.clusters import fingerprint_clusters

    df = spark.createDataFrame([("Red Bolt",), ("Red Bolt",), ("red-bolt",), ("redbolt",), ("red belt",), ("a",)],
                               "name string")
    rows = {r.name: (r.fingerprint, r.canonical) for r in fingerprint_clusters(df, "name").collect()}
    assert rows["red-bolt"][0] == rows["redbolt"][0] == rows["Red Bolt"][0]
    assert rows["red belt"][0] != rows["redbolt"][0]
    assert rows["redbolt"][1] == "Red Bolt"
    assert rows["a"] == ("a", "a")


def test_running_total_keeps_gaps(spark):
    from datalathe.operators.windows import running_total

    df = spark.createDataFrame([(1979, 4), (1980, 1), (1982, 2)], "year int, n long")
    got = [tuple(r) for r in running_total(df, "year", "n", between=(1980, 1989)).orderBy("year")
           .select("year", "running_total").collect()]
    assert got == [(1980, 5), (1982, 7)]


def test_share_formatting(spark):
    from datalathe.functions.cleaning import fixed_decimals

    df = spark.createDataFrame([(0.125,), (0.5,), (1234.5,)], "x double")
    assert [r.t for r in df.select(fixed_decimals("x", 2).alias("t")).collect()] == ["0.13", "0.50", "1,234.50"]


def test_format_measures(spark):
    from datalathe.functions.cleaning import format_measures

    df = spark.createDataFrame([(0.125, 1234.5, 12.125, 0.5)], "a double, b double, c double, d double")
    row = format_measures(df, {"a": "fixed", "b": "currency", "c": "percent", "d": "fraction_percent"}).first()
    assert (row.a, row.b, row.c, row.d) == ("0.13", "$1,234.50", "12.13%", "50.00%")


def test_read_checked_records_from_text_files(spark, tmp_path):
    from datalathe.plans.trips import TRIP_LINE_FIELDS
    from datalathe.sources.delimited import read_checked_records

    # Made-up trip files for the test: a header, a short line and a bad id.
    (tmp_path / "a.csv").write_text("pickup,dropoff,distance,fare\n132,48,2.15,9.40\n1,2\n")
    (tmp_path / "b.csv").write_text("7,8,1.0,3.5\nx12,8,1.0,3.5\n")
    accepted, rejected = read_checked_records(spark, str(tmp_path), TRIP_LINE_FIELDS)
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.pickup_id) for r in accepted.collect())
    assert got == [("a.csv", 2, 132), ("b.csv", 1, 7)]
    bad = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no) for r in rejected.collect())
    assert bad == [("a.csv", 1), ("a.csv", 3), ("b.csv", 2)]


def test_line_numbers_survive_many_splits(spark, tmp_path):
    from datalathe.sources.delimited import number_lines

    lines = [f"{i},{i % 7},1.5,2.25" for i in range(1, 40001)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.csv").write_text("a\nb\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = number_lines(spark, str(tmp_path))
        rows = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 40002
    assert all(rows[("big.csv", i)] == lines[i - 1] for i in range(1, 40001))
    assert rows[("small.csv", 1)] == "a" and rows[("small.csv", 2)] == "b"
