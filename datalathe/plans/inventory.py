"""Saved inventory pages: flattened lines, top parts per set, part-name
search and the set-to-part graph with its degrees, pruning and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datalathe.operators import graph as G
from datalathe.operators import search
from datalathe.operators import windows as win
from datalathe.operators.similarity import holding_groups, similar_groups
from datalathe.plans.common import job_folder
from datalathe.session import cut_lineage
from datalathe.sources.delimited import write_delimited
from datalathe.sources.pages import flatten_pages
from datalathe.sources.tables import SCHEMAS, read_table


def inventory_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per inventory line over all pages; pages saved twice add nothing.

    Repeats are removed on the whole line, not on its id alone, so two
    different lines that happen to share an id are both kept."""
    pages = read_table(spark, base, "set_inventory")
    flat = flatten_pages(pages, ["set_num"], "results")
    return flat.select("set_num", F.col("id").alias("line_id"), F.col("part.part_num").alias("part_num"),
                       F.col("part.name").alias("part_name"), F.col("part.part_cat_id").alias("part_cat_id"),
                       "color_id", "quantity", "is_spare").distinct()


def inventory_pages_json_round_trip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Save the inventory pages as JSON documents, read them back under the
    declared nested schema and flatten them into inventory lines."""
    from datalathe.sources.pages import read_json_pages
    from datalathe.sources.tables import SCHEMAS

    out = job_folder(spark, "inventory_pages_json_round_trip", out_dir)
    read_table(spark, base, "set_inventory").write.json(f"{out}/pages")
    flat = read_json_pages(spark, f"{out}/pages", SCHEMAS["set_inventory"], ["set_num"], "results",
                           multi_line=False)
    return flat.select("set_num", F.col("id").alias("line_id"), F.col("part.part_num").alias("part_num"),
                       F.col("part.name").alias("part_name"), F.col("part.part_cat_id").alias("part_cat_id"),
                       "color_id", "quantity", "is_spare").distinct()


def similar_sets_by_parts(spark: SparkSession, base: str, percent: int = 25) -> DataFrame:
    """All pairs of sets whose parts, spares left out, overlap by ``percent`` of
    their union or more."""
    spare = F.coalesce(F.col("is_spare"), F.lit(False))
    parts = inventory_lines(spark, base).where(~spare).select("set_num", "part_num")
    pairs = similar_groups(parts, "set_num", "part_num", percent)
    return pairs.select(F.col("a").alias("set_a"), F.col("b").alias("set_b"), "shared", "similarity")


def buildable_sets(spark: SparkSession, base: str) -> DataFrame:
    """For every set, all other sets that its parts suffice to build, colour by colour,
    spares left out, and the share of its pieces that each takes."""
    lines = inventory_lines(spark, base).where("part_num IS NOT NULL AND quantity > 0 AND NOT coalesce(is_spare, false)")
    piece = F.to_json(F.struct("part_num", "color_id"))
    stock = lines.groupBy("set_num", piece.alias("piece")).agg(F.sum("quantity").alias("quantity"))
    pairs = holding_groups(stock, "set_num", "piece", "quantity", totals=True)
    return pairs.select(F.col("holder").alias("owned_set"), F.col("held").alias("buildable_set"), F.col("total_held").alias("pieces"),
                        (F.col("total_held") / F.col("total_holder")).alias("share_used"))


def part_catalogue_history(spark: SparkSession, base: str) -> DataFrame:
    """Years, sets, colours and pieces of every part, spares left out, and the set that
    alone has it."""
    lines = inventory_lines(spark, base).where("part_num IS NOT NULL AND NOT coalesce(is_spare, false)")
    years = read_table(spark, base, "brick_sets").groupBy("set_num").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    return lines.join(years, "set_num", "left").groupBy("part_num").agg(
        F.count_distinct("set_num").alias("sets"), F.count_distinct("color_id").alias("colours"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("pieces"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        F.min("set_num").alias("only_set")).withColumn("only_set", F.when(F.col("sets") == 1, F.col("only_set")))


def _top_parts(lines: DataFrame, n: int = 5) -> DataFrame:
    spare = F.coalesce(F.col("is_spare"), F.lit(False))
    return win.top_items_per_group(lines, "set_num", "part_num", "quantity", spare, n).select(
        "set_num", "rank", "part_num", "quantity")


def top_parts_per_set(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The ``n`` most numerous non-spare parts of every set, summed across
    colours and pages; ties by part number."""
    return _top_parts(inventory_lines(spark, base), n)


def part_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (part_num, name) pairs seen in the inventories."""
    lines = inventory_lines(spark, base)
    return (lines.filter(F.col("part_num").isNotNull() & F.col("part_name").isNotNull())
            .select("part_num", F.col("part_name").alias("name")).distinct())


def part_name_postings(spark: SparkSession, base: str) -> DataFrame:
    """Term positions of every distinct part name, as a search index."""
    return search.text_postings(part_names(spark, base), ["part_num", "name"], "name")


def part_name_prefix_search(spark: SparkSession, base: str, prefix: str = "mini") -> DataFrame:
    """Distinct parts whose name's first term starts with ``prefix``."""
    return search.match_prefix(part_name_postings(spark, base), "part_num", prefix, anchored=True)


def part_name_near_search(spark: SparkSession, base: str, term: str = "minidoll",
                          targets: tuple[str, ...] = ("boy", "girl"), gap: int = 5) -> DataFrame:
    """Distinct parts with ``term`` within ``gap`` terms of each target, one row per target."""
    pages = read_table(spark, base, "set_inventory")
    names = pages.select(F.explode("results.part").alias("part")).select("part.part_num", "part.name")
    per_part = names.filter(F.col("part_num").isNotNull()).groupBy("part_num").agg(
        *[F.max(search.near_in_text(F.col("name"), term, t, gap)).alias(t) for t in targets])
    counts = per_part.agg(*[F.count_if(t).alias(t) for t in targets])
    return counts.unpivot([], list(targets), "target", "parts")


def set_part_graph(spark: SparkSession, base: str, n_sets: int = 20, n_parts: int = 5) -> G.Graph:
    """The largest sets linked to their top parts, with node attributes
    (kind, and the set's name or the part's lowest name)."""
    from datalathe.plans.catalogue import sets as read_sets

    lines = inventory_lines(spark, base)
    spare = F.coalesce(F.col("is_spare"), F.lit(False))
    g, top_sets, top = G.bipartite_graph(read_sets(spark, base), "set_num", ["-num_parts", "set_num"], n_sets,
                                         lines, "part_num", "quantity", spare, n_parts, "s", "p")
    edges = g.edges
    set_nodes = top_sets.select(F.concat(F.lit("s"), "set_num").alias("id"), F.lit("set").alias("kind"), "name")
    wanted = top.select("part_num").distinct()
    part_nodes = (lines.join(F.broadcast(wanted), "part_num", "left_semi").groupBy("part_num")
                  .agg(F.min("part_name").alias("name"))
                  .select(F.concat(F.lit("p"), "part_num").alias("id"), F.lit("part").alias("kind"), "name"))
    # The graph is small (at most n_sets * (1 + n_parts) nodes) and every
    # graph query reads it several times, so it is materialised once.
    return G.Graph(cut_lineage(set_nodes.unionByName(part_nodes)), cut_lineage(edges))


def set_part_graph_edges(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Edges of the set-part graph; writes ``<out>/edges.csv`` (header
    ``source,target``, no index column) and ``<out>/nodes.csv``, isolated
    set nodes included."""
    g = set_part_graph(spark, base)
    out = job_folder(spark, "set_part_graph_edges", out_dir)
    edges = g.edges.select(F.col("src").alias("source"), F.col("dst").alias("target"))
    write_delimited(edges.orderBy("source", "target"), f"{out}/edges.csv", single_file=True)
    write_delimited(g.vertices.orderBy("id"), f"{out}/nodes.csv", single_file=True)
    return spark.read.schema("source string, target string").option("header", "true").csv(f"{out}/edges.csv")


def set_part_graph_snapshot(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Save nodes and edges as two datasets, reload them and return the nodes."""
    out = job_folder(spark, "set_part_graph_snapshot", out_dir)
    G.save_graph(set_part_graph(spark, base), out)
    g = G.load_graph(spark, out)
    return g.vertices.select(F.col("id").alias("node_id"), "kind", "name")


def set_part_graph_size(spark: SparkSession, base: str) -> DataFrame:
    """Node and edge counts of the set-part graph."""
    return G.graph_size(set_part_graph(spark, base))


def set_part_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct targets of every node; empty for nodes without edges."""
    return G.adjacency_lists(set_part_graph(spark, base)).withColumnRenamed("id", "node_id")


def set_part_degrees(spark: SparkSession, base: str) -> DataFrame:
    """In- and out-degree of every node of the set-part graph."""
    return G.degrees(set_part_graph(spark, base)).withColumnRenamed("id", "node_id")


def max_in_degree_part(spark: SparkSession, base: str) -> DataFrame:
    """The node with the highest in-degree, lowest id on ties."""
    return G.max_in_degree(G.degrees(set_part_graph(spark, base))).withColumnRenamed("id", "node_id")


def average_in_degree(spark: SparkSession, base: str) -> DataFrame:
    """Mean in-degree over nodes with at least one incoming edge."""
    return G.average_in_degree(G.degrees(set_part_graph(spark, base)))


def pruned_set_part_graph(spark: SparkSession, base: str, k: int = 2, out_dir: str | None = None) -> DataFrame:
    """Prune once by in-degree; writes the pruned edges to ``<out>/edges.csv``."""
    pruned = G.prune_by_in_degree(set_part_graph(spark, base), k)
    out = job_folder(spark, "pruned_set_part_graph", out_dir)
    edges = pruned.edges.select(F.col("src").alias("source"), F.col("dst").alias("target"))
    write_delimited(edges.orderBy("source", "target"), f"{out}/edges.csv", single_file=True)
    return G.degrees(pruned).withColumnRenamed("id", "node_id")


def set_part_centrality(spark: SparkSession, base: str) -> DataFrame:
    """Degree and ten-step PageRank of the undirected set-part graph."""
    g = G.undirected(set_part_graph(spark, base))
    deg = G.degrees(g).select("id", F.col("out_degree").alias("degree"))
    ranks = G.pagerank(g, 0.85, 10)
    return deg.join(ranks, "id").select(F.col("id").alias("node_id"), "degree", "rank")


def set_part_graph_from_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Degrees of every node of a saved graph, nodes that only links name included."""
    nodes = read_table(spark, base, "saved_graph")
    edges = nodes.select(F.col("node_id").alias("source"), F.explode("links").alias("target")).filter(
        "target IS NOT NULL").distinct()
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("source").alias("node_id"), F.lit(0).alias("into"), F.lit(1).alias("out")),
        F.struct(F.col("target").alias("node_id"), F.lit(1).alias("into"), F.lit(0).alias("out")))).alias("end")).select("end.*")
    degrees = ends.groupBy("node_id").agg(F.sum("into").alias("in_degree"), F.sum("out").alias("out_degree"))
    return nodes.select("node_id", "kind", "name").join(degrees, "node_id", "full").na.fill(0).select(
        "node_id", "kind", "name", "in_degree", "out_degree")


def inventory_pages_from_json(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Inventory lines from pages saved as whole JSON files. Files that aren't one
    complete object with a list of results are set aside in ``<out>/unusable``."""
    files = read_table(spark, base, "inventory_documents")
    page = F.try_parse_json("text")
    usable = F.coalesce(F.schema_of_variant(page).startswith("OBJECT<") & F.schema_of_variant(
        F.try_variant_get(page, "$.results", "variant")).startswith("ARRAY<"), F.lit(False))
    files.filter(~usable).select("file_name").write.parquet(
        f"{job_folder(spark, 'inventory_pages_from_json', out_dir)}/unusable")
    schema = T.StructType([SCHEMAS["set_inventory"]["set_num"], SCHEMAS["set_inventory"]["results"]])
    pages = files.filter(usable).select(F.from_json("text", schema).alias("page")).select("page.*")
    return _lines(pages)


def _lines(pages: DataFrame) -> DataFrame:
    flat = flatten_pages(pages, ["set_num"], "results")
    return flat.select("set_num", F.col("id").alias("line_id"), F.col("part.part_num").alias("part_num"),
                       F.col("part.name").alias("part_name"), F.col("part.part_cat_id").alias("part_cat_id"),
                       "color_id", "quantity", "is_spare").distinct()


INVENTORY_LINES_SQL = """
SELECT DISTINCT set_num, r.id AS line_id, r.part.part_num AS part_num, r.part.name AS part_name,
       r.part.part_cat_id AS part_cat_id, r.color_id, r.quantity, r.is_spare
FROM (SELECT set_num, unnest(results) AS r FROM set_inventory) x
"""

TOP_PARTS_PER_SET_SQL = f"""
WITH q AS (
  SELECT set_num, part_num, CAST(sum(quantity) AS BIGINT) AS quantity FROM ({INVENTORY_LINES_SQL}) l
  WHERE NOT coalesce(is_spare, false) AND part_num IS NOT NULL GROUP BY set_num, part_num)
SELECT set_num, CAST(rank AS INTEGER) AS rank, part_num, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY set_num ORDER BY quantity DESC NULLS LAST, part_num) AS rank FROM q) r
WHERE rank <= 5
"""

_PART_NAMES_SQL = f"""
SELECT DISTINCT part_num, part_name AS name FROM ({INVENTORY_LINES_SQL}) l
WHERE part_num IS NOT NULL AND part_name IS NOT NULL
"""

PART_NAME_POSTINGS_SQL = f"""
WITH t AS (
  SELECT part_num, name, regexp_extract_all(name, '[A-Za-z0-9\\x{{80}}-\\x{{10FFFF}}]+') AS terms
  FROM ({_PART_NAMES_SQL}) p)
SELECT part_num, name, CAST(unnest(range(len(terms))) AS INTEGER) AS pos,
       translate(unnest(terms), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
FROM t
"""

PART_NAME_PREFIX_SEARCH_SQL = f"""
SELECT DISTINCT part_num FROM ({PART_NAME_POSTINGS_SQL}) p WHERE pos = 0 AND starts_with(term, 'mini')
"""

PART_NAME_NEAR_SEARCH_SQL = f"""
WITH p AS ({PART_NAME_POSTINGS_SQL}), t(target) AS (VALUES ('boy'), ('girl'))
SELECT t.target, (SELECT count(DISTINCT a.part_num) FROM p a JOIN p b ON a.part_num = b.part_num AND a.name = b.name
                   WHERE a.term = 'minidoll' AND b.term = t.target AND abs(a.pos - b.pos) BETWEEN 1 AND 6) AS parts
FROM t
"""

_SET_PART_EDGES_SQL = f"""
WITH top_sets AS (SELECT set_num FROM brick_sets ORDER BY num_parts DESC, set_num LIMIT 20),
l AS (SELECT * FROM ({INVENTORY_LINES_SQL}) x WHERE set_num IN (SELECT set_num FROM top_sets)),
q AS (SELECT set_num, part_num, sum(quantity) AS quantity FROM l
      WHERE NOT coalesce(is_spare, false) AND part_num IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY set_num ORDER BY quantity DESC NULLS LAST, part_num) AS rk FROM q)
SELECT DISTINCT 's' || set_num AS source, 'p' || part_num AS target FROM r WHERE rk <= 5
"""

SET_PART_GRAPH_EDGES_SQL = _SET_PART_EDGES_SQL

_SET_PART_NODES_SQL = f"""
SELECT 's' || set_num AS node_id FROM (SELECT set_num FROM brick_sets ORDER BY num_parts DESC, set_num LIMIT 20) s
UNION SELECT target FROM ({_SET_PART_EDGES_SQL}) e
"""

SET_PART_GRAPH_SNAPSHOT_SQL = f"""
WITH e AS ({_SET_PART_EDGES_SQL}),
s AS (SELECT 's' || set_num AS node_id, 'set' AS kind, name FROM
      (SELECT set_num, name FROM brick_sets ORDER BY num_parts DESC, set_num LIMIT 20) t),
p AS (SELECT 'p' || part_num AS node_id, 'part' AS kind, min(part_name) AS name FROM ({INVENTORY_LINES_SQL}) l
      WHERE 'p' || part_num IN (SELECT target FROM e) GROUP BY part_num)
SELECT * FROM s UNION ALL SELECT * FROM p
"""

SET_PART_GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM ({_SET_PART_NODES_SQL}) n) AS nodes, (SELECT count(*) FROM ({_SET_PART_EDGES_SQL}) e) AS edges
"""

SET_PART_ADJACENCY_SQL = f"""
WITH e AS ({_SET_PART_EDGES_SQL}), n AS ({_SET_PART_NODES_SQL})
SELECT n.node_id, coalesce(list_sort(list(e.target) FILTER (WHERE e.target IS NOT NULL)), []) AS targets
FROM n LEFT JOIN e ON n.node_id = e.source GROUP BY n.node_id
"""

SET_PART_DEGREES_SQL = f"""
WITH e AS ({_SET_PART_EDGES_SQL}), n AS ({_SET_PART_NODES_SQL})
SELECT n.node_id, (SELECT count(*) FROM e WHERE e.target = n.node_id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.source = n.node_id) AS out_degree
FROM n
"""

MAX_IN_DEGREE_PART_SQL = f"""
SELECT node_id, in_degree FROM ({SET_PART_DEGREES_SQL}) d ORDER BY in_degree DESC, node_id LIMIT 1
"""

AVERAGE_IN_DEGREE_SQL = f"""
SELECT CAST(avg(in_degree) AS DOUBLE) AS average_in_degree FROM ({SET_PART_DEGREES_SQL}) d WHERE in_degree > 0
"""

PRUNED_SET_PART_GRAPH_SQL = f"""
WITH d AS ({SET_PART_DEGREES_SQL}),
gone AS (SELECT node_id FROM d WHERE in_degree > 0 AND in_degree < 2),
e AS (SELECT * FROM ({_SET_PART_EDGES_SQL}) x WHERE source NOT IN (SELECT node_id FROM gone)
      AND target NOT IN (SELECT node_id FROM gone)),
n AS (SELECT node_id FROM d WHERE node_id NOT IN (SELECT node_id FROM gone))
SELECT n.node_id, (SELECT count(*) FROM e WHERE e.target = n.node_id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.source = n.node_id) AS out_degree
FROM n
"""


def _centrality_sql(steps: int = 10, damping: float = 0.85) -> str:
    ctes = [f"e0 AS ({_SET_PART_EDGES_SQL})",
            "m AS (SELECT source AS src, target AS dst FROM e0 UNION SELECT target, source FROM e0)",
            f"v AS ({_SET_PART_NODES_SQL})",
            "nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v)",
            "deg AS (SELECT src, count(*) AS d FROM m GROUP BY src)",
            "p AS (SELECT m.src, m.dst, 1.0 / deg.d AS p FROM m JOIN deg USING (src))",
            "r0 AS (SELECT v.node_id AS id, 1.0 / nn.n AS rank FROM v, nn)"]
    for i in range(1, steps + 1):
        ctes.append(
            f"r{i} AS (SELECT v.node_id AS id, {1 - damping} / nn.n + {damping} * coalesce(s.s, 0) AS rank "
            f"FROM v CROSS JOIN nn LEFT JOIN (SELECT p.dst, sum(p.p * r.rank) AS s FROM p JOIN r{i - 1} r "
            f"ON p.src = r.id GROUP BY p.dst) s ON s.dst = v.node_id)")
    return ("WITH " + ",\n".join(ctes) +
            f"\nSELECT r.id AS node_id, coalesce(deg.d, 0) AS degree, r.rank FROM r{steps} r "
            "LEFT JOIN deg ON deg.src = r.id")


SET_PART_CENTRALITY_SQL = _centrality_sql()

SET_PART_GRAPH_FROM_SNAPSHOT_SQL = """
WITH e AS (SELECT DISTINCT s, t FROM (SELECT node_id AS s, unnest(links) AS t FROM saved_graph) WHERE t IS NOT NULL),
n AS (SELECT node_id FROM saved_graph UNION SELECT t FROM e)
SELECT node_id, kind, name, (SELECT count(*) FROM e WHERE t = node_id) AS in_degree,
  (SELECT count(*) FROM e WHERE s = node_id) AS out_degree FROM n LEFT JOIN saved_graph USING (node_id)
"""

SIMILAR_SETS_BY_PARTS_SQL = f"""
WITH p AS (SELECT DISTINCT set_num, part_num FROM ({INVENTORY_LINES_SQL}) l
           WHERE NOT coalesce(is_spare, false) AND part_num IS NOT NULL AND set_num IS NOT NULL),
n AS (SELECT set_num, count(*) AS n FROM p GROUP BY 1),
s AS (SELECT x.set_num AS set_a, y.set_num AS set_b, count(*) AS shared
      FROM p x JOIN p y ON x.part_num = y.part_num AND x.set_num < y.set_num GROUP BY 1, 2)
SELECT set_a, set_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM s JOIN n a ON a.set_num = set_a JOIN n b ON b.set_num = set_b WHERE 4 * shared >= a.n + b.n - shared
"""

BUILDABLE_SETS_SQL = f"""
WITH stock AS (SELECT set_num, part_num, coalesce(color_id, -9999) AS color, sum(quantity) AS n FROM ({INVENTORY_LINES_SQL}) l
  WHERE part_num IS NOT NULL AND quantity > 0 AND NOT coalesce(is_spare, false) GROUP BY ALL),
sizes AS (SELECT set_num, count(*) AS kinds, sum(n) AS pieces FROM stock GROUP BY ALL)
SELECT o.set_num AS owned_set, b.set_num AS buildable_set, CAST(any_value(s.pieces) AS BIGINT) AS pieces,
  any_value(s.pieces) / any_value(t.pieces) AS share_used
FROM stock b JOIN stock o ON o.part_num = b.part_num AND o.color = b.color AND o.n >= b.n AND o.set_num <> b.set_num
  JOIN sizes s ON s.set_num = b.set_num JOIN sizes t ON t.set_num = o.set_num
GROUP BY 1, 2 HAVING count(*) = any_value(s.kinds)
"""

PART_CATALOGUE_HISTORY_SQL = f"""
SELECT part_num, count(DISTINCT set_num) AS sets, count(DISTINCT color_id) AS colours,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS pieces, min(year) AS first_year, max(year) AS last_year,
  CASE WHEN count(DISTINCT set_num) = 1 THEN min(set_num) END AS only_set
FROM ({INVENTORY_LINES_SQL}) l LEFT JOIN brick_sets USING (set_num)
WHERE part_num IS NOT NULL AND NOT coalesce(is_spare, false) GROUP BY part_num
"""
