"""Chart-ready reshaping: long value series, one month of the value index,
state extents, storm classes, nested series, stacked layers and scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.functions.cleaning import normalize_name, pad_code
from datalathe.operators import aggregates as agg
from datalathe.operators import relational as rel
from datalathe.operators.scales import class_legend, log_classes, rescale
from datalathe.operators.windows import stack_offsets
from datalathe.sources.tables import month_columns, read_table

# Flood event layers of the stacked chart, bottom to top.
FLOOD_LAYERS = ("Coastal Flood", "Storm Surge/Tide", "Flood", "Flash Flood")


def month_label(column_name):
    """``m2018_02`` to ``2018-02``."""
    return F.regexp_replace(F.substring(column_name, 2, 7), "_", "-")


def home_value_series_long(spark: SparkSession, base: str) -> DataFrame:
    """The wide monthly value index as one row per region and month (``YYYY-MM``), NULL cells kept."""
    homes = read_table(spark, base, "zip_home_values")
    wide = homes.select("region_id", pad_code("region_name", 5).alias("zip"), "state", *month_columns())
    long = rel.unpivot_series(wide, ["region_id", "zip", "state"], month_columns(), "column", "value")
    return long.select("region_id", "zip", "state", month_label(F.col("column")).alias("month"), "value")


def home_values_for_month(spark: SparkSession, base: str, month: str = "2020-01") -> DataFrame:
    """ZIP, city, state, normalised county and the value index of one month."""
    column = "m" + month.replace("-", "_")
    homes = read_table(spark, base, "zip_home_values").select(
        pad_code("region_name", 5).alias("zip"), "city", "state", normalize_name("county_name").alias("county"),
        column)
    return rel.select_period(homes, ["zip", "city", "state", "county"], column, "zhvi")


def home_value_extent(spark: SparkSession, base: str) -> DataFrame:
    """Smallest and largest monthly value index per state across all months."""
    homes = read_table(spark, base, "zip_home_values")
    return agg.extent(homes, month_columns(), by=["state"])


def storm_counts(spark: SparkSession, base: str, keys) -> DataFrame:
    """Distinct storm events per group of ``keys``."""
    storms = read_table(spark, base, "storm_events")
    return agg.distinct_counts(storms, keys, "event_id", "events")


def state_storm_classes(spark: SparkSession, base: str) -> DataFrame:
    """Nine logarithmic map classes of yearly distinct storm events per state."""
    counts = storm_counts(spark, base, ["year", "state"])
    return log_classes(counts, "year", "events", 9).select("year", "state", "events", "class")


def storm_map_legend(spark: SparkSession, base: str) -> DataFrame:
    """Legend of the yearly storm map: bounds, label and number of states of each class."""
    return class_legend(storm_counts(spark, base, ["year", "state"]), "year", "events", 9, "states")


def storm_events_nested(spark: SparkSession, base: str) -> DataFrame:
    """One sorted series of (year, distinct events) per state, for line charts."""
    storms = read_table(spark, base, "storm_events")
    return agg.nested_sums(storms, "state", "year", "event_id", "series", "events", agg="distinct")


def flood_event_stack(spark: SparkSession, base: str) -> DataFrame:
    """Stacked-chart bounds of the four flood layers per year, absent layers as zero."""
    storms = rel.filter_values(read_table(spark, base, "storm_events"), {"event_type": list(FLOOD_LAYERS)})
    per = agg.distinct_counts(storms, ["year", "event_type"], "event_id", "value")
    return stack_offsets(per, "year", "event_type", "value", FLOOD_LAYERS).select(
        "year", "event_type", "value", "lower", "upper", "total")


def yearly_event_scales(spark: SparkSession, base: str) -> DataFrame:
    """Yearly distinct storm events on linear, square-root and clamped log unit scales."""
    counts = storm_counts(spark, base, ["year"])
    return rescale(counts, "events", ("linear", "sqrt", "log"), ("linear", "sqrt_scaled", "log_scaled")).select(
        "year", "events", "linear", "sqrt_scaled", "log_scaled")


def home_value_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-month value index per ZIP from a least-squares line through its
    non-NULL monthly values (month index 0 to 23); one aggregate per ZIP."""
    long = home_value_series_long(spark, base)
    idx = (F.substring("month", 1, 4).cast("int") - 2018) * 12 + F.substring("month", 6, 2).cast("int") - 2
    fit = (long.filter(F.col("value").isNotNull()).groupBy("zip", "state")
           .agg(F.regr_slope("value", idx).alias("slope"), F.regr_intercept("value", idx).alias("intercept"),
                F.count(F.lit(1)).alias("months")))
    return fit.select("zip", "state", "months",
                      (F.col("intercept") + F.col("slope") * F.lit(len(month_columns()))).alias("predicted_price"))


_MONTHS = month_columns()
_PADZIP = ("CASE WHEN length(CAST(CAST(TRY_CAST(region_name AS DOUBLE) AS BIGINT) AS VARCHAR)) < 5 "
           "THEN lpad(CAST(CAST(TRY_CAST(region_name AS DOUBLE) AS BIGINT) AS VARCHAR), 5, '0') "
           "ELSE CAST(CAST(TRY_CAST(region_name AS DOUBLE) AS BIGINT) AS VARCHAR) END")

HOME_VALUE_SERIES_LONG_SQL = " UNION ALL ".join(
    f"SELECT region_id, {_PADZIP} AS zip, state, '{m[1:5]}-{m[6:8]}' AS month, {m} AS value FROM zip_home_values"
    for m in _MONTHS)

HOME_VALUES_FOR_MONTH_SQL = f"""
SELECT {_PADZIP} AS zip, city, state,
  trim(regexp_replace(upper(county_name), '\\bCOUNTY\\b|\\bPARISH\\b|\\bCITY\\b|\\(C\\)', '', 'g')) AS county,
  m2020_01 AS zhvi FROM zip_home_values
"""

HOME_VALUE_EXTENT_SQL = f"""
SELECT state, min(least({', '.join(_MONTHS)})) AS min_value, max(greatest({', '.join(_MONTHS)})) AS max_value
FROM zip_home_values GROUP BY state
"""

STATE_STORM_CLASSES_SQL = """
WITH c AS (SELECT year, state, count(DISTINCT event_id) AS events FROM storm_events GROUP BY 1, 2),
m AS (SELECT year, max(events) AS m FROM c GROUP BY 1)
SELECT c.year, c.state, c.events,
  CAST(floor(1 + 8 * ln(least(greatest(c.events, 0.1), m.m) / 0.1) / ln(m.m / 0.1)) AS INTEGER) AS class
FROM c JOIN m USING (year)
"""

STORM_MAP_LEGEND_SQL = f"""
WITH s AS ({STATE_STORM_CLASSES_SQL}),
g AS (SELECT year, CAST(k AS INTEGER) AS class, m FROM (SELECT year, max(events) AS m FROM s GROUP BY year), range(1, 10) r(k)),
b AS (SELECT *, CASE WHEN class = 9 THEN m ELSE 0.1 * pow(m / 0.1, (class - 1) / 8) END AS lower,
        CASE WHEN class >= 8 THEN m ELSE 0.1 * pow(m / 0.1, class / 8) END AS upper FROM g),
w AS (SELECT *, CAST(floor(lower + 0.5) AS BIGINT) AS x, CAST(floor(upper + 0.5) AS BIGINT) AS y FROM b)
SELECT year, class, lower, upper,
  CASE WHEN x = 0 AND y = 0 THEN '0' WHEN y = x + 1 THEN y || '' WHEN x = y THEN y || '+'
       ELSE (x + 1) || '-' || y END AS label,
  (SELECT count(*) FROM s WHERE s.year = w.year AND s.class = w.class) AS states
FROM w
"""

STORM_EVENTS_NESTED_SQL = """
WITH c AS (SELECT state, year, count(DISTINCT event_id) AS events FROM storm_events GROUP BY 1, 2)
SELECT state, list({'year': year, 'events': events} ORDER BY year) AS series FROM c GROUP BY state
"""

FLOOD_EVENT_STACK_SQL = """
WITH l(event_type, ord) AS (VALUES ('Coastal Flood', 1), ('Storm Surge/Tide', 2), ('Flood', 3), ('Flash Flood', 4)),
c AS (SELECT year, event_type, count(DISTINCT event_id) AS value FROM storm_events
      WHERE event_type IN (SELECT event_type FROM l) GROUP BY 1, 2),
y AS (SELECT DISTINCT year FROM c),
g AS (SELECT y.year, l.event_type, l.ord, coalesce(c.value, 0) AS value FROM y CROSS JOIN l
      LEFT JOIN c ON c.year = y.year AND c.event_type = l.event_type)
SELECT year, event_type, value,
  CAST(coalesce(sum(value) OVER (PARTITION BY year ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
       AS BIGINT) AS lower,
  CAST(sum(value) OVER (PARTITION BY year ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS upper,
  CAST(sum(value) OVER (PARTITION BY year) AS BIGINT) AS total
FROM g
"""

YEARLY_EVENT_SCALES_SQL = """
WITH c AS (SELECT year, count(DISTINCT event_id) AS events FROM storm_events GROUP BY 1),
m AS (SELECT max(events) AS m FROM c)
SELECT year, events, events / m AS linear, sqrt(events) / sqrt(m) AS sqrt_scaled,
  ln(least(greatest(events, 0.1), m) / 0.1) / ln(m / 0.1) AS log_scaled
FROM c, m
"""
