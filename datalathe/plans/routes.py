"""Trip graph jobs: zone degrees, route classes, PageRank and edge-list export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.functions.cleaning import bucketize
from datalathe.operators import graph as G
from datalathe.operators.windows import top_k
from datalathe.plans.common import job_folder
from datalathe.plans.trips import trip_edges
from datalathe.sources.edge_list import read_edge_list, write_edge_list
from datalathe.sources.delimited import write_text_lines

# Route degree band edges; each band includes its upper bound.
DEGREE_BANDS = (2, 4, 6, 8)


def trip_graph(spark: SparkSession, base: str) -> G.Graph:
    """Zones as vertices, one directed edge per trip record with both zones known."""
    return G.graph_from_edges(trip_edges(spark, base))


def route_degrees(spark: SparkSession, base: str) -> DataFrame:
    """In- and out-degree of every zone, each trip record an edge."""
    return G.degrees(trip_graph(spark, base)).withColumnRenamed("id", "location_id")


def route_incident_degree(spark: SparkSession, base: str) -> DataFrame:
    """Distinct routes touching each zone; a same-zone route counts once."""
    return G.incident_degree(trip_edges(spark, base)).withColumnRenamed("id", "location_id")


def route_degree_bands(spark: SparkSession, base: str) -> DataFrame:
    """Chart band of each zone's route degree, bands closed at the top."""
    deg = route_incident_degree(spark, base)
    return deg.withColumn("band", bucketize("degree", DEGREE_BANDS, closed="right"))


def route_pagerank(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ten-step PageRank of zones; writes the top ten as ``<out>/top10``."""
    ranks = G.pagerank(trip_graph(spark, base), 0.85, 10).withColumnRenamed("id", "location_id")
    out = job_folder(spark, "route_pagerank", out_dir)
    ranks.write.parquet(f"{out}/ranks")
    ranks = spark.read.parquet(f"{out}/ranks")
    top = top_k(ranks, ["-rank", "location_id"], 10, rank_name=None)
    write_text_lines(top.select(F.concat_ws("\t", F.col("location_id").cast("string"),
                                            F.format_string("%.8f", "rank")).alias("value")),
                     f"{out}/top10", single_file=True)
    return ranks


def route_personalized_pagerank(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Ten-step PageRank with restart weights hashed from the zone ids."""
    g = trip_graph(spark, base)
    ranks = G.pagerank(g, 0.85, 10, restart=G.hashed_weights(g.vertices, seed))
    return ranks.withColumnRenamed("id", "location_id")


def route_edge_list_round_trip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the trip graph as a ``%``-commented edge list and read it back."""
    out = job_folder(spark, "route_edge_list_round_trip", out_dir)
    edges = trip_edges(spark, base)
    write_edge_list(edges, f"{out}/edges", comments=["trip graph: pickup zone, drop-off zone"])
    return read_edge_list(spark, f"{out}/edges")


_EDGES_SQL = """
SELECT pu_location_id AS src, do_location_id AS dst FROM taxi_trips
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
"""

ROUTE_DEGREES_SQL = f"""
WITH e AS ({_EDGES_SQL}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY 1),
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY 1)
SELECT v.id AS location_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
FROM v LEFT JOIN o ON o.id = v.id LEFT JOIN i ON i.id = v.id
"""

ROUTE_INCIDENT_DEGREE_SQL = f"""
WITH r AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL}) e)
SELECT location_id, count(*) AS degree FROM (
  SELECT src AS location_id FROM r UNION ALL SELECT dst FROM r WHERE dst <> src) x
GROUP BY location_id
"""

ROUTE_DEGREE_BANDS_SQL = f"""
SELECT location_id, degree, CAST(CASE WHEN degree <= 2 THEN 0 WHEN degree <= 4 THEN 1 WHEN degree <= 6 THEN 2
  WHEN degree <= 8 THEN 3 ELSE 4 END AS INTEGER) AS band
FROM ({ROUTE_INCIDENT_DEGREE_SQL}) d
"""

UNIT_HASH_SQL = "CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) / 4294967296.0"


def pagerank_sql(steps: int = 10, damping: float = 0.85, personalized: bool = False, seed: int = 42) -> str:
    """DuckDB SQL for PageRank with the steps unrolled as CTEs."""
    ctes = [f"e AS ({_EDGES_SQL})",
            "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
            "nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM v)",
            "w AS (SELECT src, dst, CAST(count(*) AS DOUBLE) AS w FROM e GROUP BY 1, 2)",
            "o AS (SELECT src, sum(w) AS out FROM w GROUP BY 1)",
            "p AS (SELECT w.src, w.dst, w.w / o.out AS p FROM w JOIN o USING (src))"]
    if personalized:
        h = UNIT_HASH_SQL.format(text=f"'{seed}:' || CAST(id AS VARCHAR)")
        ctes.append(f"hw AS (SELECT id, {h} AS h FROM v)")
        ctes.append(f"b AS (SELECT id, {1 - damping} * h / (SELECT sum(h) FROM hw) AS base FROM hw)")
    else:
        ctes.append(f"b AS (SELECT id, {1 - damping} / nn.n AS base FROM v, nn)")
    ctes.append("r0 AS (SELECT id, 1.0 / nn.n AS rank FROM v, nn)")
    for i in range(1, steps + 1):
        ctes.append(
            f"r{i} AS (SELECT b.id, b.base + {damping} * coalesce(s.s, 0) AS rank FROM b LEFT JOIN "
            f"(SELECT p.dst, sum(p.p * r.rank) AS s FROM p JOIN r{i - 1} r ON p.src = r.id GROUP BY p.dst) s "
            f"ON s.dst = b.id)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id AS location_id, rank FROM r{steps}"


ROUTE_PAGERANK_SQL = pagerank_sql()
ROUTE_PERSONALIZED_PAGERANK_SQL = pagerank_sql(personalized=True)
ROUTE_EDGE_LIST_ROUND_TRIP_SQL = f"SELECT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst FROM ({_EDGES_SQL}) e"
