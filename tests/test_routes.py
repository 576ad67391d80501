import pytest

from datalathe.plans import routes as R
from tests.oracle import assert_same

CASES = [
    (R.route_degrees, R.ROUTE_DEGREES_SQL),
    (R.route_incident_degree, R.ROUTE_INCIDENT_DEGREE_SQL),
    (R.route_degree_bands, R.ROUTE_DEGREE_BANDS_SQL),
    (R.route_pagerank, R.ROUTE_PAGERANK_SQL),
    (R.route_personalized_pagerank, R.ROUTE_PERSONALIZED_PAGERANK_SQL),
    (R.route_edge_list_round_trip, R.ROUTE_EDGE_LIST_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert assert_same(job(spark, base), base, sql) > 0


def test_degrees_sum_to_edge_count(spark, sf001):
    from pyspark.sql import functions as F

    degs = R.route_degrees(spark, sf001)
    edges = R.trip_edges(spark, sf001).count()
    row = degs.agg(F.sum("in_degree").alias("i"), F.sum("out_degree").alias("o")).first()
    assert row.i == row.o == edges


def test_personalized_restart_uses_weights(spark):
    from datalathe.operators.graph import Graph, pagerank, vertices_from_edges

    e = spark.createDataFrame([(0, 1), (1, 0)], "src long, dst long")
    w = spark.createDataFrame([(0, 1.0), (1, 0.0)], "id long, weight double")
    ranks = {r.id: r.rank for r in pagerank(Graph(vertices_from_edges(e), e), 0.85, 1, restart=w).collect()}
    assert abs(ranks[0] - 0.575) < 1e-12 and abs(ranks[1] - 0.425) < 1e-12


def test_sink_mass_is_dropped(spark):
    from datalathe.operators.graph import Graph, pagerank

    v = spark.createDataFrame([(0,), (1,), (2,)], "id long")
    e = spark.createDataFrame([(0, 2)], "src long, dst long")
    ranks = {r.id: r.rank for r in pagerank(Graph(v, e), 0.85, 1).collect()}
    assert abs(ranks[0] - 0.05) < 1e-12 and abs(ranks[1] - 0.05) < 1e-12
    assert abs(ranks[2] - (0.05 + 0.85 / 3)) < 1e-12


def test_edge_list_reader_skips_comments_and_extra_fields(spark, tmp_path):
    from datalathe.sources.edge_list import read_edge_list

    # A made-up edge-list file with comments, extra fields and a broken line.
    p = tmp_path / "e.txt"
    p.write_text("% comment\n1 2 extra\n1\t2\n\n3   4\n% 5 6\nx 7\n")
    got = sorted(tuple(r) for r in read_edge_list(spark, str(p)).collect())
    assert got == [(1, 2), (1, 2), (3, 4)]


def test_degrees_of_chosen_nodes(spark):
    from datalathe.operators.graph import Graph, degrees, vertices_from_edges

    e = spark.createDataFrame([(1, 2), (1, 2), (2, 3)], "src long, dst long")
    g = Graph(vertices_from_edges(e), e)
    asked = spark.createDataFrame([(2,), (9,)], "id long")
    assert [tuple(r) for r in degrees(g, asked).collect()] == [(2, 2, 1)]
