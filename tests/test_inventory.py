import pytest

from datalathe.plans import inventory as I
from tests.oracle import assert_same

CASES = [
    (I.inventory_lines, I.INVENTORY_LINES_SQL),
    (I.top_parts_per_set, I.TOP_PARTS_PER_SET_SQL),
    (I.part_name_postings, I.PART_NAME_POSTINGS_SQL),
    (I.part_name_prefix_search, I.PART_NAME_PREFIX_SEARCH_SQL),
    (I.part_name_near_search, I.PART_NAME_NEAR_SEARCH_SQL),
    (I.set_part_graph_edges, I.SET_PART_GRAPH_EDGES_SQL),
    (I.set_part_graph_snapshot, I.SET_PART_GRAPH_SNAPSHOT_SQL),
    (I.set_part_graph_size, I.SET_PART_GRAPH_SIZE_SQL),
    (I.set_part_adjacency, I.SET_PART_ADJACENCY_SQL),
    (I.set_part_degrees, I.SET_PART_DEGREES_SQL),
    (I.max_in_degree_part, I.MAX_IN_DEGREE_PART_SQL),
    (I.average_in_degree, I.AVERAGE_IN_DEGREE_SQL),
    (I.pruned_set_part_graph, I.PRUNED_SET_PART_GRAPH_SQL),
    (I.set_part_centrality, I.SET_PART_CENTRALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    base = f"{data_root}/{which}"
    assert assert_same(job(spark, base), base, sql) > 0


def test_top_items_sum_repeats_and_drop_spares(spark):
    from pyspark.sql import functions as F

    from datalathe.operators.windows import top_items_per_group

    df = spark.createDataFrame([("s", "a", 6, False), ("s", "a", 5, False), ("s", "b", 10, False),
                                ("s", "c", 99, True)], "g string, item string, q int, spare boolean")
    got = [tuple(r) for r in top_items_per_group(df, "g", "item", "q", F.col("spare"), 1)
           .select("item", "quantity").collect()]
    assert got == [("a", 11)]


def test_prefix_search_is_anchored_and_distinct(spark):
    from datalathe.operators.search import match_prefix, text_postings

    df = spark.createDataFrame([(1, "Minifig head"), (1, "Minifig head"), (2, "big minifig")], "id int, t string")
    got = [r.id for r in match_prefix(text_postings(df, ["id"], "t"), "id", "mini").collect()]
    assert got == [1]


def test_near_search_gap(spark):
    from datalathe.operators.search import match_near, text_postings

    df = spark.createDataFrame([(1, "Red a b c d e bolt"), (2, "red a b c d e f bolt"), (3, "bolt, red")],
                               "id int, t string")
    got = sorted(r.id for r in match_near(text_postings(df, ["id"], "t"), ["id"], "id", "red", "bolt", 5).collect())
    assert got == [1, 3]


def test_terms_fold_ascii_only(spark):
    from pyspark.sql import functions as F

    from datalathe.functions.text import terms

    df = spark.createDataFrame([("\u00c9COLE Bolt_2x2",)], "t string")
    assert df.select(terms(F.col("t")).alias("x")).first().x == ["\u00c9cole", "bolt", "2x2"]


def test_pruning_is_one_pass(spark):
    from datalathe.operators.graph import Graph, degrees, prune_by_in_degree, vertices_from_edges

    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "c")], "src string, dst string")
    g = Graph(vertices_from_edges(e), e)
    left = sorted(r.id for r in prune_by_in_degree(g, 2).vertices.collect())
    assert left == ["a", "c", "d"]
    degs = {r.id: r.in_degree for r in degrees(prune_by_in_degree(g, 2)).collect()}
    assert degs["c"] == 1


def test_incident_degree(spark):
    from datalathe.operators.graph import incident_degree

    e = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "a")], "src string, dst string")
    assert {r.id: r.degree for r in incident_degree(e).collect()} == {"a": 3, "b": 2}


def test_json_pages_round_trip(spark, sf001):
    assert_same(I.inventory_pages_json_round_trip(spark, sf001), sf001, I.INVENTORY_LINES_SQL)


def test_read_json_pages_one_document_per_file(spark, tmp_path):
    import json

    from datalathe.sources.pages import read_json_pages
    from datalathe.sources.tables import SCHEMAS

    # Made-up saved pages for the test: two pages of one set, the second saved twice.
    def page(n, ids):
        return {"set_num": "10234-1", "page": n, "count": 3, "results": [
            {"id": i, "part": {"part_num": f"p{i}", "name": f"Brick {i}", "part_cat_id": 1},
             "color_id": 4, "quantity": i, "is_spare": False} for i in ids]}

    for name, doc in [("a.json", page(1, [1, 2])), ("b.json", page(2, [3])), ("c.json", page(2, [3]))]:
        (tmp_path / name).write_text(json.dumps(doc, indent=2))
    flat = read_json_pages(spark, str(tmp_path), SCHEMAS["set_inventory"], ["set_num"], unique="id")
    got = sorted((r.set_num, r.id, r.part.part_num, r.quantity) for r in flat.collect())
    assert got == [("10234-1", 1, "p1", 1), ("10234-1", 2, "p2", 2), ("10234-1", 3, "p3", 3)]
