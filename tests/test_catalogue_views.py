"""Saved relations, similar sets, map legend, trip files and price models."""

import os

import pytest
from datalathe.plans import catalogue, charts, inventory, trips
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(charts.storm_map_legend, charts.STORM_MAP_LEGEND_SQL),
                                      (inventory.similar_sets_by_parts, inventory.SIMILAR_SETS_BY_PARTS_SQL)])
def test_jobs_match_their_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, sql)


def test_catalogue_relations_are_replaced_and_listed(spark, sf001):
    catalogue.register_catalogue(spark, sf001)
    first = catalogue.catalogue_sql_views(spark, sf001).collect()
    assert sorted(first) == sorted(catalogue.catalogue_sql_views(spark, sf001).collect())
    assert len(first) == 3 + 5 + 2 + 2
    assert spark.table("top_level_themes").columns == ["theme_id", "name"]
    assert {r.data_type for r in first} == {"int", "string", "bigint"}


def test_trip_files_keep_their_names_and_set_lines_aside(spark, tmp_path):
    # Made-up files, some lines broken on purpose.
    texts = {"01": "pickup,dropoff,distance,fare\n132,48,2.15,9.40\r\n\n1,2,3,4", "a b.csv": "x12,1,1,1\n5,6,0.5,-1"}
    for name, text in texts.items():
        (tmp_path / "in" / f"file_name={name}").mkdir(parents=True)
        (tmp_path / "in" / f"file_name={name}" / "part.txt").write_text(text, newline="")
    found = trips.trip_files_checked(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        ("01", 1, 2, 3.0, 4.0), ("01", 132, 48, 2.15, 9.4), ("a b.csv", 5, 6, 0.5, -1.0)]
    aside = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert sorted((r.file_name, r.line) for r in aside.collect()) == [
        ("01", ""), ("01", "pickup,dropoff,distance,fare"), ("a b.csv", "x12,1,1,1")]
