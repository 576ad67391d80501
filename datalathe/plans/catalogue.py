"""Brick catalogue jobs: theme hierarchy counts and shares, yearly and running
totals, largest sets, name flags and spelling clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.functions.cleaning import fixed_decimals, keyword_flag, threshold_flag
from datalathe.operators import aggregates as agg
from datalathe.operators import windows as win
from datalathe.operators.clusters import fingerprint_clusters
from datalathe.operators.relational import hierarchy_roots
from datalathe.plans.common import job_folder
from datalathe.session import cut_lineage
from datalathe.sources.catalog import register_relations, relation_columns, save_relations
from datalathe.sources.tables import read_table


def themes(spark: SparkSession, base: str) -> DataFrame:
    """The theme hierarchy under its declared schema."""
    return read_table(spark, base, "brick_themes")


def sets(spark: SparkSession, base: str) -> DataFrame:
    """The brick sets under their declared schema."""
    return read_table(spark, base, "brick_sets")


def register_catalogue(spark: SparkSession, base: str) -> list[str]:
    """Register ``themes``, ``sets`` and the ``top_level_themes`` view for SQL."""
    return register_relations(
        spark, frames={"themes": themes(spark, base), "sets": sets(spark, base)},
        views={"top_level_themes": "SELECT * FROM themes WHERE parent_id IS NULL"})


def catalogue_sql_views(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Save ``themes`` and ``sets`` as tables, create the views ``top_level_themes``
    and ``sets_years`` over them for SQL users, and list all their columns."""
    frames = {"themes": themes(spark, base), "sets": sets(spark, base)}
    views = {"top_level_themes": "SELECT theme_id, name FROM themes WHERE parent_id IS NULL",
             "sets_years": "SELECT year, count(name) AS sets_count FROM sets GROUP BY year"}
    save_relations(spark, frames, views, job_folder(spark, "catalogue_sql_views", out_dir))
    return relation_columns(spark, dict.fromkeys(frames, "table") | dict.fromkeys(views, "view"))


def print_block(title: str, df: DataFrame) -> None:
    """Print a small answer between separator lines."""
    print("~" * 20 + " " + title + " " + "~" * 20)
    for row in df.collect():
        print(",".join("" if v is None else str(v) for v in row))
    print("~" * 60)


def top_level_theme_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of top-level themes, answered in SQL over the registered views."""
    register_catalogue(spark, base)
    return spark.sql("SELECT count(*) AS top_level_themes FROM top_level_themes")


def root_set_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sets attached directly to a top-level theme, grouped by the root's name."""
    roots = hierarchy_roots(themes(spark, base)).select(
        F.col("theme_id"), F.col("name").alias("theme"))
    return (sets(spark, base).join(roots, "theme_id").groupBy("theme")
            .agg(F.count(F.lit(1)).alias("num_sets")))


def sets_per_root_theme(spark: SparkSession, base: str, at_least: int = 25, k: int = 10,
                        verbose: bool = True) -> DataFrame:
    """The largest top-level themes by sets attached directly to them (at
    least ``at_least``), top ``k`` by count then name."""
    counts = root_set_counts(spark, base).filter(F.col("num_sets") >= at_least)
    res = win.top_k(counts, ["-num_sets", "theme"], k, rank_name=None).select("theme", "num_sets")
    if verbose:
        print_block("sets per top-level theme", res)
    return res


def root_theme_share(spark: SparkSession, base: str, min_pct: float = 5.0) -> DataFrame:
    """Share of the directly attached sets held by each top-level theme,
    kept at ``min_pct`` percent or more, with the share as report text."""
    shares = agg.share_of_total(root_set_counts(spark, base), "num_sets", min_pct)
    return shares.select("theme", "percentage", fixed_decimals("percentage", 2).alias("percentage_text"))


def sets_per_child_theme(spark: SparkSession, base: str, above: int = 5) -> DataFrame:
    """Sets per second-level theme (by id), kept when a theme has more than ``above`` sets."""
    t = themes(spark, base)
    roots = hierarchy_roots(t).select(F.col("theme_id").alias("parent_id"))
    children = t.join(roots, "parent_id", "left_semi").select("theme_id", F.col("name").alias("sub_theme"))
    counts = sets(spark, base).groupBy("theme_id").agg(F.count(F.lit(1)).alias("num_sets"))
    return (children.join(counts, "theme_id").filter(F.col("num_sets") > above)
            .select("theme_id", "sub_theme", "num_sets"))


def sets_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Named sets per release year; a year whose sets are all unnamed shows 0."""
    return agg.yearly_counts(sets(spark, base), "year", "name", "sets_count")


def running_set_total(spark: SparkSession, base: str, first: int = 1980, last: int = 1989) -> DataFrame:
    """Cumulative named sets up to each year, reported for the years ``first`` to ``last``."""
    per_year = sets_per_year(spark, base)
    return win.running_total(per_year, "year", "sets_count", between=(first, last)).select(
        "year", F.col("running_total").cast("long").alias("running_total"))


def largest_sets(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` sets with the most parts, ranked, ties by set number."""
    return win.top_k(sets(spark, base), ["-num_parts", "set_num"], k).select(
        "rank", "set_num", "name", "num_parts")


def promo_keyword_flags(spark: SparkSession, base: str) -> DataFrame:
    """1 when a set name has a word starting with a promotion stem, 0 otherwise, NULL for no name."""
    return sets(spark, base).select("set_num", keyword_flag("name").alias("promo"))


def large_set_flag(spark: SparkSession, base: str, above: int = 90) -> DataFrame:
    """1 when a set has more than ``above`` parts, 0 otherwise, NULL when unknown."""
    return sets(spark, base).select("set_num", threshold_flag("num_parts", above).alias("large"))


def set_name_fingerprint_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct set name with its bigram fingerprint and its cluster's canonical spelling."""
    return fingerprint_clusters(sets(spark, base), "name", 2)


def theme_tree_totals(spark: SparkSession, base: str) -> DataFrame:
    """Subthemes, sets and parts of every theme with all themes below it, at any
    depth. Each theme counts once in a tree, loops of parent links included."""
    table = themes(spark, base)
    links = table.select(F.col("parent_id").alias("above"), "theme_id").filter("above IS NOT NULL")
    tree = cut_lineage(table.select(F.col("theme_id").alias("root"), "theme_id"))
    newest = tree
    while not newest.isEmpty():
        below = newest.join(links.withColumnRenamed("theme_id", "child"), F.col("theme_id") == F.col("above"))
        newest = cut_lineage(below.select("root", F.col("child").alias("theme_id")).distinct()
                             .join(tree, ["root", "theme_id"], "left_anti"))
        tree = cut_lineage(tree.union(newest))
    own = sets(spark, base).groupBy("theme_id").agg(F.count("*").alias("sets"), F.sum("num_parts").alias("parts"))
    totals = tree.join(own, "theme_id", "left").groupBy(F.col("root").alias("theme_id")).agg(
        (F.count("*") - 1).alias("subthemes"),
        F.sum(F.when(F.col("theme_id") == F.col("root"), F.col("sets"))).alias("direct_sets"),
        F.sum("sets").alias("total_sets"), F.sum("parts").alias("total_parts")).na.fill(0)
    return table.select("theme_id", "name").join(totals, "theme_id")


TOP_LEVEL_THEME_COUNT_SQL = "SELECT count(*) AS top_level_themes FROM brick_themes WHERE parent_id IS NULL"

_ROOT_COUNTS_SQL = """
SELECT t.name AS theme, count(*) AS num_sets
FROM brick_sets s JOIN brick_themes t ON s.theme_id = t.theme_id
WHERE t.parent_id IS NULL GROUP BY t.name
"""

SETS_PER_ROOT_THEME_SQL = f"""
SELECT theme, num_sets FROM ({_ROOT_COUNTS_SQL}) c WHERE num_sets >= 25
ORDER BY num_sets DESC, theme LIMIT 10
"""

ROOT_THEME_SHARE_SQL = f"""
WITH c AS ({_ROOT_COUNTS_SQL}), p AS (
  SELECT theme, 100.0 * num_sets / (SELECT sum(num_sets) FROM c) AS percentage FROM c)
SELECT theme, percentage, printf('%.2f', round(percentage, 2)) AS percentage_text
FROM p WHERE percentage >= 5.0
"""

SETS_PER_CHILD_THEME_SQL = """
SELECT c.theme_id, c.name AS sub_theme, count(*) AS num_sets
FROM brick_themes c JOIN brick_themes r ON c.parent_id = r.theme_id AND r.parent_id IS NULL
JOIN brick_sets s ON s.theme_id = c.theme_id
GROUP BY c.theme_id, c.name HAVING count(*) > 5
"""

SETS_PER_YEAR_SQL = "SELECT year, count(name) AS sets_count FROM brick_sets GROUP BY year"

RUNNING_SET_TOTAL_SQL = f"""
SELECT year, running_total FROM (
  SELECT year, CAST(sum(sets_count) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total
  FROM ({SETS_PER_YEAR_SQL}) y) r
WHERE year BETWEEN 1980 AND 1989
"""

LARGEST_SETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_parts DESC, set_num) AS INTEGER) AS rank, set_num, name, num_parts
FROM brick_sets ORDER BY num_parts DESC, set_num LIMIT 20
"""

PROMO_KEYWORD_FLAGS_SQL = r"""
SELECT set_num, CASE WHEN name IS NULL THEN NULL
  WHEN regexp_matches(name, '(?i)(^|[^\pL])(offer|discount|sale)') THEN 1 ELSE 0 END AS promo
FROM brick_sets
"""

LARGE_SET_FLAG_SQL = """
SELECT set_num, CASE WHEN num_parts IS NULL THEN NULL WHEN num_parts > 90 THEN 1 ELSE 0 END AS large FROM brick_sets
"""

SET_NAME_FINGERPRINT_CLUSTERS_SQL = r"""
WITH s AS (SELECT name, count(*) AS n FROM brick_sets WHERE name IS NOT NULL GROUP BY name),
c AS (SELECT name, n, regexp_replace(lower(name), '[^\pL\pN]', '', 'g') AS cleaned FROM s),
f AS (SELECT name, n, CASE WHEN length(cleaned) < 2 THEN cleaned ELSE
        array_to_string(list_sort(list_distinct(
          list_transform(range(1, length(cleaned)), lambda i: substring(cleaned, i, 2)))), '') END AS fingerprint
      FROM c),
k AS (SELECT fingerprint, arg_min(name, (-n, name)) AS canonical FROM f GROUP BY fingerprint)
SELECT f.name, f.fingerprint, k.canonical FROM f JOIN k USING (fingerprint)
"""

THEME_TREE_TOTALS_SQL = """
WITH RECURSIVE tree(root, theme_id) AS (
  SELECT theme_id, theme_id FROM brick_themes
  UNION SELECT root, t.theme_id FROM tree JOIN brick_themes t ON t.parent_id = tree.theme_id),
own AS (SELECT theme_id, count(*) AS n, sum(num_parts) AS p FROM brick_sets GROUP BY theme_id)
SELECT root AS theme_id, any_value(b.name) AS name, count(*) - 1 AS subthemes,
  coalesce(sum(n) FILTER (tree.theme_id = root), 0)::BIGINT AS direct_sets,
  coalesce(sum(n), 0)::BIGINT AS total_sets, coalesce(sum(p), 0)::BIGINT AS total_parts
FROM tree JOIN brick_themes b ON b.theme_id = root LEFT JOIN own ON own.theme_id = tree.theme_id GROUP BY root
"""
