"""What floods cost: current storm records, losses per storm episode, expected
yearly losses per ZIP and the effect of floods on home values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.plans.charts import home_value_series_long
from datalathe.plans.common import job_folder, publish
from datalathe.plans.flood import (COASTAL_FLOOD, all_claims, begin_date, claims_matched_to_storms, county_fips, crosswalk,
                                   damage_dollars)
from datalathe.operators.relational import filter_values
from datalathe.sources.tables import SCHEMAS, read_table

REVISED_FILE = "_rev.csv"
MONTHS_BEFORE, MONTHS_AFTER = 1, 6


def merge_storm_files(stored: DataFrame | None, files: DataFrame, folder: str) -> DataFrame:
    """Append the rows of ``files`` that the stored table doesn't hold yet and return
    the whole table. ``folder`` takes this merge alone; merging a file again adds nothing."""
    new = files.distinct() if stored is None else files.subtract(stored)
    new = publish(new, folder)
    return new if stored is None else stored.unionByName(new)


def current_storm_events(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One current record per event, and all rows of the events whose records disagree.

    Rows from revised files replace an event's other rows. The rows left must agree
    in every column but the file they come from. The smallest and the largest record
    tell whether they do, so an event's rows never meet in one place.
    """
    record = F.struct(*[c for c in stored.columns if c not in ("event_id", "source_file")])
    revised = F.col("source_file").endswith(REVISED_FILE)
    ends = stored.groupBy("event_id", revised.alias("revised")).agg(F.min(record).alias("low"), F.max(record).alias("high"))
    latest = ends.groupBy("event_id").agg(F.max_by(F.struct("low", "high"), "revised").alias("ends"), F.max("revised").alias("revised"))
    agree = F.col("ends.low").eqNullSafe(F.col("ends.high"))
    disputed = stored.join(latest.where(~agree).select("event_id"), "event_id", "left_semi")
    return latest.where(agree).select("event_id", "ends.low.*", "revised"), disputed


def storm_events_current(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One current record per storm event. Yearly files are stored first and their
    revisions merged in; events whose records disagree go to ``<out>/disputed`` with
    all their versions."""
    out = job_folder(spark, "storm_events_current", out_dir)
    files = read_table(spark, base, "storm_events")
    revised = F.col("source_file").endswith(REVISED_FILE)
    stored = merge_storm_files(None, files.where(~revised), f"{out}/stored/yearly")
    stored = merge_storm_files(stored, files.where(revised), f"{out}/stored/revised")
    current, disputed = current_storm_events(stored)
    disputed.write.parquet(f"{out}/disputed")
    return publish(current, f"{out}/current")


def storm_episode_losses(spark: SparkSession, base: str) -> DataFrame:
    """Every storm episode with its events, counties and dates, the damage reported
    and the insured flood claims that its events caused."""
    storms = read_table(spark, base, "storm_events").where("episode_id IS NOT NULL")
    county = F.when(F.col("cz_type") == "C", county_fips())
    spans = storms.groupBy("episode_id").agg(
        F.count_distinct(county).alias("counties"), F.min(begin_date()).alias("first_date"), F.max(begin_date()).alias("last_date"))
    events = storms.groupBy("episode_id", "event_id").agg(F.max(damage_dollars()).alias("damage"))
    claims = (claims_matched_to_storms(spark, base).where("event_id IS NOT NULL")
              .join(all_claims(spark, base).select("id", "amount"), "id")
              .groupBy("event_id").agg(F.count("*").alias("claims"), F.sum("amount").alias("paid")))
    sums = events.join(claims, "event_id", "left").groupBy("episode_id").agg(
        F.count("*").alias("events"), *[F.sum(c).alias(c) for c in ("damage", "claims", "paid")])
    return spans.join(sums, "episode_id").na.fill(0, ["damage", "claims", "paid"]).select(
        "episode_id", "events", "counties", "first_date", "last_date", "damage", "claims", "paid")


def expected_flood_loss_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Flood risk of every ZIP from all insured claims: mean yearly loss, the losses to
    expect once in 10 and in 25 years, and the worst year. Years without claims count
    as years without loss; without any claims there is no period and no loss is given."""
    claims = all_claims(spark, base)
    first, last = claims.agg(F.min("year"), F.max("year")).first()
    years = last - first + 1 if last is not None else 0
    yearly = claims.groupBy("zip", "year").agg(F.count("*").alias("claims"), F.sum("amount").alias("loss"))
    # At most one loss per year of the period, so the list of a ZIP stays short.
    by_zip = yearly.groupBy("zip").agg(
        F.sum("claims").alias("claims"), F.collect_list("loss").alias("losses"),
        F.max(F.when(F.col("loss") > 0, F.struct("loss", (-F.col("year")).alias("year")))).alias("worst"))
    zips = read_table(spark, base, "zip_county").select("zip").distinct().join(by_zip, "zip", "left")
    losses = F.coalesce("losses", F.array().cast("array<double>"))
    ranked = F.sort_array(F.concat(losses, F.array_repeat(F.lit(0.0), F.lit(years) - F.size(losses))), asc=False)
    total = F.aggregate(losses, F.lit(0.0), lambda a, b: a + b)
    return zips.select(
        "zip", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"), F.try_divide(total, F.lit(years)).alias("mean_loss"),
        *[F.get(ranked, -(-years // n) - 1).alias(f"loss_{n}y") for n in (10, 25)], (-F.col("worst.year")).alias("worst_year"))


def flood_effect_on_home_values(spark: SparkSession, base: str) -> DataFrame:
    """Growth of home values from the month before each coastal flood to six months
    after it, beside the growth in ZIPs of the same state without a flood in that time."""
    month = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    values = home_value_series_long(spark, base).where("value > 0").select("region_id", "zip", month.alias("month"), "value")
    before = values.withColumns({"month": F.col("month") + MONTHS_BEFORE, "before": F.col("value")}).drop("value")
    growths = (values.withColumn("month", F.col("month") - MONTHS_AFTER).join(before, ["region_id", "zip", "month"])
               .select("zip", "month", (F.col("value") / F.col("before") - 1).alias("growth")))

    coastal = filter_values(read_table(spark, base, "storm_events"), {"event_type": COASTAL_FLOOD, "cz_type": "C"})
    floods = coastal.select(county_fips().alias("county_fips"), begin_date().alias("begun")).where("begun IS NOT NULL").select(
        "county_fips", (F.year("begun") * 12 + F.month("begun") - 1).alias("month")).distinct()
    zips = crosswalk(spark, base).distinct()
    state = F.substring("county_fips", 1, 2).alias("state")
    # Months from which a flood in one of the ZIP's counties is at most six months away.
    near = floods.withColumn("month", F.explode(F.sequence(F.col("month") - MONTHS_AFTER, "month")))
    flooded = near.join(zips, "county_fips").select("zip", "month").distinct()
    others = (growths.join(flooded, ["zip", "month"], "left_anti").join(zips.select("zip", state).distinct(), "zip")
              .groupBy("state", "month").agg(F.count("*").alias("other_zips"), F.avg("growth").alias("other_growth")))
    counties = (floods.join(zips, "county_fips").join(growths, ["zip", "month"])
                .groupBy("county_fips", "month").agg(F.count("*").alias("zips"), F.avg("growth").alias("growth")))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return (counties.withColumn("state", state).join(others, ["state", "month"], "left")
            .select("county_fips", label.alias("month"), "zips", "growth", F.coalesce("other_zips", F.lit(0)).cast("long").alias("other_zips"),
                    "other_growth", (F.col("growth") - F.col("other_growth")).alias("effect")))


_STORMS_SQL = """
WITH storms AS (SELECT *, lpad(state_fips::VARCHAR, 2, '0') || lpad(cz_fips::VARCHAR, 3, '0') AS county_fips,
    CAST(try_strptime(split_part(begin_date_time, '-', 1) || '-' || split_part(begin_date_time, '-', 2) || '-' || year, '%d-%b-%Y') AS DATE) AS begun,
    TRY_CAST(regexp_replace(damage_property, '[KMBkmb]$', '') AS DOUBLE)
      * CASE upper(right(damage_property, 1)) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END AS dollars
  FROM storm_events),
claims AS (SELECT *, yearofloss AS year, coalesce(amountpaidonbuildingclaim, 0) + coalesce(amountpaidoncontentsclaim, 0)
    + coalesce(amountpaidonincreasedcostofcomplianceclaim, 0) AS amount,
    CASE WHEN TRY_CAST(reportedzipcode AS DOUBLE) >= 0
      THEN lpad(CAST(TRY_CAST(reportedzipcode AS DOUBLE) AS BIGINT)::VARCHAR, 5, '0') END AS zip FROM flood_claims)"""

_RECORD = [f.name for f in SCHEMAS["storm_events"].fields if f.name != "source_file"]

STORM_EVENTS_CURRENT_SQL = f"""
WITH marked AS (SELECT *, source_file LIKE '%\\_rev.csv' ESCAPE '\\' AS revised FROM storm_events),
latest AS (SELECT DISTINCT {", ".join(_RECORD)}, revised FROM marked
  QUALIFY revised = max(revised) OVER (PARTITION BY event_id))
SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY event_id) = 1
"""

STORM_EPISODE_LOSSES_SQL = _STORMS_SQL + """,
m AS (SELECT id, event_id FROM claims JOIN zip_county USING (zip) JOIN storms ON county = county_fips AND cz_type = 'C'
    AND event_type IN ('Coastal Flood', 'Flash Flood', 'Flood', 'Storm Surge/Tide') AND dateofloss - begun BETWEEN 0 AND 7
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY dateofloss - begun, event_id) = 1),
e AS (SELECT episode_id, event_id, max(dollars) AS damage FROM storms WHERE episode_id IS NOT NULL GROUP BY ALL),
c AS (SELECT episode_id, count(*) AS claims, sum(amount) AS paid FROM m JOIN e USING (event_id) JOIN claims USING (id) GROUP BY ALL),
s AS (SELECT episode_id, count(DISTINCT event_id) AS events, count(DISTINCT CASE WHEN cz_type = 'C' THEN county_fips END) AS counties,
    min(begun) AS first_date, max(begun) AS last_date FROM storms WHERE episode_id IS NOT NULL GROUP BY ALL),
d AS (SELECT episode_id, sum(damage) AS damage FROM e GROUP BY ALL)
SELECT episode_id, events, counties, first_date, last_date, coalesce(damage, 0) AS damage, coalesce(claims, 0) AS claims,
  coalesce(paid, 0) AS paid FROM s JOIN d USING (episode_id) LEFT JOIN c USING (episode_id)
"""

EXPECTED_FLOOD_LOSS_BY_ZIP_SQL = _STORMS_SQL + """,
y AS (SELECT unnest(generate_series(min(year), max(year))) AS year FROM claims),
z AS (SELECT zip, year, count(id) AS n, coalesce(sum(amount), 0) AS loss
  FROM (SELECT DISTINCT zip FROM zip_county) z CROSS JOIN y LEFT JOIN claims USING (zip, year) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY loss DESC, year) AS place, count(*) OVER (PARTITION BY zip) AS years FROM z)
SELECT zip, CAST(sum(n) AS BIGINT) AS claims, avg(loss) AS mean_loss, max(CASE WHEN place = ceil(years / 10) THEN loss END) AS loss_10y,
  max(CASE WHEN place = ceil(years / 25) THEN loss END) AS loss_25y, max(CASE WHEN place = 1 AND loss > 0 THEN year END) AS worst_year
FROM r GROUP BY zip
"""

FLOOD_EFFECT_ON_HOME_VALUES_SQL = _STORMS_SQL + """,
v AS (SELECT region_id, lpad(region_name, 5, '0') AS zip, strptime(month, 'm%Y_%m') AS month, value
  FROM (UNPIVOT (SELECT * FROM zip_home_values) ON COLUMNS('^m2') INTO NAME month VALUE value) WHERE value > 0),
g AS (SELECT a.zip, a.month + INTERVAL 1 MONTH AS month, b.value / a.value - 1 AS growth
  FROM v a JOIN v b ON a.region_id = b.region_id AND b.month = a.month + INTERVAL 7 MONTH),
f AS (SELECT DISTINCT county_fips, date_trunc('month', begun) AS month FROM storms
  WHERE event_type = 'Coastal Flood' AND cz_type = 'C' AND begun IS NOT NULL),
zc AS (SELECT DISTINCT zip, county FROM zip_county),
zs AS (SELECT DISTINCT zip, left(county, 2) AS state FROM zip_county),
o AS (SELECT state, month, count(*) AS n, avg(growth) AS growth FROM g JOIN zs USING (zip)
  WHERE NOT EXISTS (SELECT 1 FROM f JOIN zc ON county = county_fips
    WHERE zc.zip = g.zip AND f.month >= g.month AND f.month <= g.month + INTERVAL 6 MONTH) GROUP BY ALL),
c AS (SELECT county_fips, month, count(*) AS n, avg(growth) AS growth FROM f JOIN zc ON county = county_fips JOIN g USING (zip, month) GROUP BY ALL)
SELECT county_fips, strftime(c.month, '%Y-%m') AS month, c.n AS zips, c.growth, coalesce(o.n, 0) AS other_zips, o.growth AS other_growth,
  c.growth - o.growth AS effect FROM c LEFT JOIN o ON o.state = left(county_fips, 2) AND o.month = c.month
"""
