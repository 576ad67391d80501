"""Flood-risk sources: storm events per county and ZIP, recent coastal claims,
tide-gauge labels, payment cross-tabs and the seven-source pricing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.functions.cleaning import (classify_by_rules, fill_default, normalize_name, pad_code,
                                          pad_int_code, row_total)
from datalathe.functions.hashing import keyed_hash
from datalathe.operators import aggregates as agg
from datalathe.operators import relational as rel
from datalathe.operators.setops import dedup_within_source
from datalathe.plans.common import job_folder, publish
from datalathe.sources.delimited import write_delimited
from datalathe.sources.tables import read_table

COASTAL_FLOOD = "Coastal Flood"
RECENT_YEARS = (2015, 2019)

# Flood zone groups, tested in order: the first letter found names the group.
ZONE_RULES = [("contains", "A", "ZoneA"), ("contains", "B", "ZoneB"), ("contains", "C", "ZoneC"),
              ("contains", "D", "ZoneD"), ("contains", "V", "ZoneV"), ("contains", "X", "ZoneX")]

# Tide gauges by ZIP range (label, low, high, low inclusive, high inclusive);
# later ranges override earlier ones and only the first excludes its upper bound.
TIDE_GAUGE_RANGES = [("g1", 500, 20000, True, False), ("g2", 15000, 40000, True, True),
                     ("g3", 38000, 60000, True, True), ("g4", 62000, 80000, True, True),
                     ("g5", 79000, 99999, True, True)]

PRICE_MONTH = "m2020_01"
UNEMPLOYMENT_PERIOD = "Jan-20"


def storm_batches_union(spark: SparkSession, base: str) -> DataFrame:
    """Storm event files unioned, exact repeats dropped within each file."""
    return dedup_within_source(read_table(spark, base, "storm_events"))


def county_fips(state_fips: str = "state_fips", cz_fips: str = "cz_fips"):
    """County FIPS code: the state code padded to two digits, then the county code padded to three."""
    return F.concat(pad_int_code(state_fips, 2), pad_int_code(cz_fips, 3))


def hazard_events_by_county(storms: DataFrame, event_type: str) -> DataFrame:
    """Distinct events of one type per county (county-type rows only)."""
    chosen = rel.filter_values(storms, {"event_type": event_type, "cz_type": "C"})
    return agg.distinct_counts(chosen.withColumn("county_fips", county_fips()), ["county_fips"],
                               "event_id", "events")


def hazard_events_by_area(storms: DataFrame, crosswalk: DataFrame, event_type: str) -> DataFrame:
    """Distinct events of one type per county, copied unweighted to every
    ZIP of the county (``crosswalk`` has ``zip`` and ``county_fips``)."""
    return rel.crosswalk_join(hazard_events_by_county(storms, event_type), crosswalk, "county_fips").select(
        "zip", "county_fips", "events")


def coastal_flood_county_counts(storms: DataFrame) -> DataFrame:
    """Distinct coastal flood events per county from storm rows."""
    return hazard_events_by_county(storms, COASTAL_FLOOD)


def coastal_flood_events_by_county(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Distinct coastal flood events per county FIPS; writes ``<out>/county_events``."""
    counts = coastal_flood_county_counts(storm_batches_union(spark, base))
    out = job_folder(spark, "coastal_flood_events_by_county", out_dir)
    return publish(counts, f"{out}/county_events")


def coastal_flood_zip_counts(spark: SparkSession, base: str, county_events: DataFrame) -> DataFrame:
    """County event counts copied to every ZIP of the county through the crosswalk."""
    crosswalk = read_table(spark, base, "zip_county").select("zip", F.col("county").alias("county_fips"))
    return rel.crosswalk_join(county_events, crosswalk, "county_fips").select("zip", "county_fips", "events")


def crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """ZIP-to-county crosswalk as ``(zip, county_fips)``."""
    return read_table(spark, base, "zip_county").select("zip", F.col("county").alias("county_fips"))


def coastal_flood_events_by_zip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each county's count copied to every ZIP in it; writes ``<out>/zip_events``
    for the pricing job."""
    out = job_folder(spark, "coastal_flood_events_by_zip", out_dir)
    county = coastal_flood_events_by_county(spark, base, out)
    return publish(coastal_flood_zip_counts(spark, base, county), f"{out}/zip_events")


def _zip_events(spark: SparkSession, base: str) -> DataFrame:
    return coastal_flood_zip_counts(spark, base, coastal_flood_county_counts(storm_batches_union(spark, base)))


def recent_claims_in(claims: DataFrame, coastal_zips: DataFrame) -> DataFrame:
    """Claims of the recent loss years in the given ZIPs, with cleaned ZIP,
    zone, zone group, coastal flag and total paid."""
    c = claims.withColumn("zip", pad_code("reportedzipcode", 5))
    c = c.filter(F.col("yearofloss").between(*RECENT_YEARS))
    c = rel.restrict_to_keys(c, coastal_zips.select("zip"), "zip")
    zone = fill_default("floodzone", "D")
    return c.select(
        "id", "zip", "state", "yearofloss", "dateofloss", zone.alias("floodzone"),
        classify_by_rules(zone, ZONE_RULES, "D").alias("flood_group"),
        F.when(zone.contains("V"), 1).otherwise(0).alias("coastal"),
        row_total(["amountpaidonbuildingclaim", "amountpaidoncontentsclaim",
                   "amountpaidonincreasedcostofcomplianceclaim"]).alias("total_paid"))


def recent_coastal_claims(spark: SparkSession, base: str) -> DataFrame:
    """Claims of 2015-2019 in coastal ZIPs with cleaned codes, zone groups and totals."""
    return recent_claims_in(read_table(spark, base, "flood_claims"), _zip_events(spark, base))


def claims_summary(recent: DataFrame) -> DataFrame:
    """Per ZIP: paid total (0 when all NULL), claims with a loss date, most common zone group and state."""
    return agg.group_summary(recent, ["zip"], sums={"paid_on_claims_5year": "total_paid"},
                             counts={"count_claims_5year": "dateofloss"},
                             modes={"most_common_zone": "flood_group", "state": "state"})


def claims_by_zip(spark: SparkSession, base: str) -> DataFrame:
    """Five-year claim summary per coastal ZIP."""
    return claims_summary(recent_coastal_claims(spark, base)).select(
        "zip", "paid_on_claims_5year", "count_claims_5year", "most_common_zone", "state")


def tide_gauge_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The tide gauge of each crosswalk ZIP from the ordered ZIP ranges."""
    zips = read_table(spark, base, "zip_county").select("zip").distinct()
    return zips.select("zip", rel.range_lookup(F.col("zip").try_cast("int"), TIDE_GAUGE_RANGES).alias("gauge"))


def claims_by_tide_gauge(spark: SparkSession, base: str) -> DataFrame:
    """Recent coastal claims per tide gauge and loss year: claim count and
    paid total (NULL totals skipped). The gauge label is a CASE over the
    fixed ZIP ranges, evaluated per claim without a join."""
    recent = recent_coastal_claims(spark, base)
    labelled = recent.withColumn("gauge", rel.range_lookup(F.col("zip").try_cast("int"), TIDE_GAUGE_RANGES))
    return labelled.groupBy("gauge", "yearofloss").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("total_paid").alias("paid"))


def claims_cross_tab(spark: SparkSession, base: str) -> DataFrame:
    """Building payments by state (rows) and loss year 2015 to 2019 (columns)."""
    claims = read_table(spark, base, "flood_claims").filter(F.col("yearofloss").between(*RECENT_YEARS))
    years = list(range(RECENT_YEARS[0], RECENT_YEARS[1] + 1))
    return agg.cross_tab(claims, ["state"], "yearofloss", years, "amountpaidonbuildingclaim",
                         names=[f"y{y}" for y in years]).select("state", *[f"y{y}" for y in years])


def pricing_table(spark: SparkSession, base: str, zip_events: DataFrame | None = None) -> DataFrame:
    """One row per coastal ZIP and county with prices, value index, flood
    events, claims, days to sale and unemployment; every lookup a left join."""
    zip_events = zip_events if zip_events is not None else _zip_events(spark, base)
    claims = claims_summary(recent_claims_in(read_table(spark, base, "flood_claims"), zip_events))
    unemp = read_table(spark, base, "county_unemployment")
    counties = (unemp.select(F.concat(F.col("state_fips"), F.col("county_fips")).alias("fips"),
                             normalize_name("county").alias("county"), F.upper(F.trim("state")).alias("state"))
                .distinct())
    homes = read_table(spark, base, "zip_home_values")
    zhvi = homes.select(pad_code("region_name", 5).alias("zip"), F.col(PRICE_MONTH).alias("zhvi"))
    state_names = homes.select(F.upper(F.trim("state")).alias("code"),
                               F.upper("state_name").alias("state_name_uc")).distinct()
    sales = read_table(spark, base, "zip_sale_prices").select(
        pad_code("region_name", 5).alias("zip"), F.upper("state_name").alias("sale_state_uc"),
        F.col(PRICE_MONTH).alias("sale_price"))
    days = read_table(spark, base, "county_days_to_sale").select(
        normalize_name("region_name").alias("d_county"), F.upper(F.trim("state_name")).alias("d_state"),
        F.col(PRICE_MONTH).alias("days_to_sale"))
    rates = (unemp.filter(F.col("period") == UNEMPLOYMENT_PERIOD)
             .select(normalize_name("county").alias("u_county"), F.upper(F.trim("state")).alias("u_state"),
                     "unemployment_rate"))
    base_rows = zip_events.select("zip", "county_fips", F.col("events").alias("flood_events"))
    table = rel.enrich(base_rows, [
        (counties, [("county_fips", "fips")]),
        (zhvi, [("zip", "zip")]),
        (state_names, [("state", "code")]),
    ])
    table = rel.enrich(table, [
        (sales, [("zip", "zip"), ("state_name_uc", "sale_state_uc")]),
        (days, [("county", "d_county"), ("state", "d_state")]),
        (rates, [("county", "u_county"), ("state", "u_state")]),
        (claims.drop("state"), [("zip", "zip")]),
    ])
    return table.select("zip", "county_fips", "county", "state", "sale_price", "zhvi", "flood_events",
                        "paid_on_claims_5year", "count_claims_5year", "most_common_zone", "days_to_sale",
                        "unemployment_rate")


def zip_pricing_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The pricing table built on the ZIP-level storm table that the storm job
    writes (``<out>/zip_events``), published as Parquet (``<out>/pricing``)
    and CSV (``<out>/pricing.csv``)."""
    out = job_folder(spark, "zip_pricing_table", out_dir)
    zip_events = coastal_flood_events_by_zip(spark, base, f"{out}/storms")
    table = publish(pricing_table(spark, base, zip_events), f"{out}/pricing")
    write_delimited(table, f"{out}/pricing.csv")
    return table


def complete_rows(table: DataFrame) -> DataFrame:
    """Rows with every column present, the price gap and the key-hash split."""
    full = rel.complete_cases(table)
    return (full.withColumn("diff_price", F.col("sale_price") - F.col("zhvi"))
            .withColumn("split", F.when(keyed_hash("0:", "zip", "county_fips") < 0.25, "test")
                        .otherwise("train")))


def complete_pricing_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Modelling rows read from the published pricing table; writes
    ``<out>/complete.csv``."""
    out = job_folder(spark, "complete_pricing_rows", out_dir)
    table = zip_pricing_table(spark, base, f"{out}/table")
    rows = publish(complete_rows(table), f"{out}/complete")
    write_delimited(rows.drop("split"), f"{out}/complete.csv")
    return rows.drop("split")


FLOOD_TYPES = ("Coastal Flood", "Flash Flood", "Flood", "Storm Surge/Tide")
MATCH_DAYS = 7


def _county_floods(spark: SparkSession, base: str) -> DataFrame:
    storms = read_table(spark, base, "storm_events")
    return rel.filter_values(storms, {"event_type": list(FLOOD_TYPES), "cz_type": "C"}).withColumn(
        "county_fips", county_fips())


def damage_dollars() -> Column:
    """``damage_property`` text such as ``12.50K`` in dollars, NULL for other text."""
    layout = r"(?i)\A([0-9]+(?:\.[0-9]+)?)([KMB]?)\z"
    unit = F.upper(F.regexp_extract("damage_property", layout, 2))
    return (F.regexp_extract("damage_property", layout, 1).try_cast("double")
            * F.when(unit == "K", 1e3).when(unit == "M", 1e6).when(unit == "B", 1e9).otherwise(1.0))


def begin_date() -> Column:
    """Day and month of ``begin_date_time`` in the year of the column ``year``, NULL for other text."""
    month = F.position(F.upper(F.regexp_extract("begin_date_time", r"\A[0-9]{1,2}-([A-Za-z]{3})-", 1)),
                       F.lit("JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"))
    layout = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
    date = F.concat_ws("-", "year", ((month + 3) / 4).cast("int"), F.regexp_extract("begin_date_time", r"\A([0-9]{1,2})-", 1))
    return F.when(F.col("begin_date_time").rlike(layout) & (month > 0), F.try_to_date(date, "yyyy-M-d"))


def all_claims(spark: SparkSession, base: str) -> DataFrame:
    """(id, zip, year, amount) of every claim, its missing payments counting as nothing."""
    paid = sum((F.coalesce(c, F.lit(0.0)) for c in (
        "amountpaidonbuildingclaim", "amountpaidoncontentsclaim", "amountpaidonincreasedcostofcomplianceclaim")), F.lit(0.0))
    return read_table(spark, base, "flood_claims").select(
        "id", pad_code("reportedzipcode", 5).alias("zip"), F.col("yearofloss").alias("year"), paid.alias("amount"))


def flood_losses_by_county(spark: SparkSession, base: str) -> DataFrame:
    """Reported storm damage beside insured flood payments per county and year.
    Revised and repeated storm rows count once, with their largest amount; a claim
    is shared out over the counties of its ZIP."""
    storms = (_county_floods(spark, base).groupBy("county_fips", "year", "event_id").agg(F.max(damage_dollars()).alias("damage"))
              .groupBy("county_fips", "year").agg(F.count("*").alias("events"), F.sum("damage").alias("damage")))
    claims = all_claims(spark, base)
    shares = read_table(spark, base, "zip_county").select("zip", F.col("county").alias("county_fips"), "tot_ratio")
    claims = claims.join(shares, "zip").groupBy("county_fips", "year").agg(
        F.count("*").alias("claims"), F.sum(F.col("amount") * F.col("tot_ratio")).alias("paid"))
    return storms.join(claims, ["county_fips", "year"], "full").na.fill(0).select(
        "county_fips", "year", "events", "damage", "claims", "paid")


def claims_matched_to_storms(spark: SparkSession, base: str) -> DataFrame:
    """The flood event that most likely caused each claim: the latest one that began
    in a county of the claim's ZIP at most a week before the loss. The best event
    for each county and day is found first, so claims join one row per county."""
    best = (_county_floods(spark, base).select("county_fips", "event_id", begin_date().alias("begun")).filter("begun IS NOT NULL")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(MATCH_DAYS))).alias("days_before"))
            .groupBy("county_fips", F.date_add("begun", F.col("days_before")).alias("dateofloss"))
            .agg(F.min(F.struct("days_before", "event_id")).alias("best")))
    claims = read_table(spark, base, "flood_claims").select("id", pad_code("reportedzipcode", 5).alias("zip"), "dateofloss")
    return (claims.join(crosswalk(spark, base), "zip", "left").join(best, ["county_fips", "dateofloss"], "left")
            .groupBy("id").agg(F.min("best").alias("best")).select("id", "best.event_id", "best.days_before"))


def tide_gauge_ranges_table(spark: SparkSession, base: str) -> DataFrame:
    """Each ZIP's tide gauge from the maintained table of ZIP ranges; a later range
    overrides earlier ones. Ranges without two numeric bounds in order cover nothing."""
    def number(name: str) -> Column:
        return F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.col(name).try_cast("long"))

    ranges = read_table(spark, base, "tide_gauge_ranges").select(
        F.struct("range_no", "gauge").alias("label"), number("zip_from").alias("low"), number("zip_to").alias("high"),
        F.lit(True).alias("low_inclusive"), F.lit(True).alias("high_inclusive"), F.col("range_no").alias("priority")).filter("low <= high")
    zips = read_table(spark, base, "zip_county").select("zip").distinct().withColumn("number", number("zip"))
    return rel.range_join(zips, "number", ranges, 1000).select("zip", "label.range_no", "label.gauge")


STORM_BATCHES_UNION_SQL = "SELECT DISTINCT * FROM storm_events"

COASTAL_FLOOD_EVENTS_BY_COUNTY_SQL = """
SELECT lpad(CAST(state_fips AS VARCHAR), 2, '0') || lpad(CAST(cz_fips AS VARCHAR), 3, '0') AS county_fips,
       count(DISTINCT event_id) AS events
FROM storm_events WHERE event_type = 'Coastal Flood' AND cz_type = 'C' GROUP BY 1
"""

COASTAL_FLOOD_EVENTS_BY_ZIP_SQL = f"""
SELECT z.zip, c.county_fips, c.events FROM ({COASTAL_FLOOD_EVENTS_BY_COUNTY_SQL}) c
JOIN zip_county z ON z.county = c.county_fips
"""

_PAD_ZIP = """CASE WHEN TRY_CAST({c} AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST({c} AS DOUBLE))
  AND abs(TRY_CAST({c} AS DOUBLE)) < 1e15 AND TRY_CAST({c} AS DOUBLE) = floor(TRY_CAST({c} AS DOUBLE))
  THEN CASE WHEN length(CAST(CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT) AS VARCHAR)) < 5
            THEN lpad(CAST(CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT) AS VARCHAR), 5, '0')
            ELSE CAST(CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT) AS VARCHAR) END END"""

RECENT_COASTAL_CLAIMS_SQL = f"""
WITH c AS (SELECT *, {_PAD_ZIP.format(c='reportedzipcode')} AS zip5, coalesce(floodzone, 'D') AS fz FROM flood_claims)
SELECT id, zip5 AS zip, state, yearofloss, dateofloss, fz AS floodzone,
  CASE WHEN contains(fz, 'A') THEN 'ZoneA' WHEN contains(fz, 'B') THEN 'ZoneB' WHEN contains(fz, 'C') THEN 'ZoneC'
       WHEN contains(fz, 'D') THEN 'ZoneD' WHEN contains(fz, 'V') THEN 'ZoneV' WHEN contains(fz, 'X') THEN 'ZoneX'
       ELSE 'D' END AS flood_group,
  CASE WHEN contains(fz, 'V') THEN 1 ELSE 0 END AS coastal,
  amountpaidonbuildingclaim + amountpaidoncontentsclaim + amountpaidonincreasedcostofcomplianceclaim AS total_paid
FROM c WHERE yearofloss BETWEEN 2015 AND 2019 AND zip5 IN (SELECT zip FROM ({COASTAL_FLOOD_EVENTS_BY_ZIP_SQL}) z)
"""

CLAIMS_BY_ZIP_SQL = f"""
WITH r AS ({RECENT_COASTAL_CLAIMS_SQL}),
zc AS (SELECT zip, flood_group, count(*) AS n FROM r GROUP BY 1, 2),
sc AS (SELECT zip, state, count(*) AS n FROM r WHERE state IS NOT NULL GROUP BY 1, 2),
a AS (SELECT zip, coalesce(sum(total_paid), 0) AS paid_on_claims_5year, count(dateofloss) AS count_claims_5year
      FROM r GROUP BY zip)
SELECT a.zip, a.paid_on_claims_5year, a.count_claims_5year,
  (SELECT arg_min(flood_group, (-n, flood_group)) FROM zc WHERE zc.zip = a.zip) AS most_common_zone,
  (SELECT arg_min(state, (-n, state)) FROM sc WHERE sc.zip = a.zip) AS state
FROM a WHERE a.zip IS NOT NULL
"""

TIDE_GAUGE_LOOKUP_SQL = """
SELECT zip, CASE WHEN v BETWEEN 79000 AND 99999 THEN 'g5' WHEN v BETWEEN 62000 AND 80000 THEN 'g4'
  WHEN v BETWEEN 38000 AND 60000 THEN 'g3' WHEN v BETWEEN 15000 AND 40000 THEN 'g2'
  WHEN v >= 500 AND v < 20000 THEN 'g1' END AS gauge
FROM (SELECT DISTINCT zip, TRY_CAST(zip AS INTEGER) AS v FROM zip_county) z
"""

CLAIMS_BY_TIDE_GAUGE_SQL = f"""
SELECT CASE WHEN v BETWEEN 79000 AND 99999 THEN 'g5' WHEN v BETWEEN 62000 AND 80000 THEN 'g4'
  WHEN v BETWEEN 38000 AND 60000 THEN 'g3' WHEN v BETWEEN 15000 AND 40000 THEN 'g2'
  WHEN v >= 500 AND v < 20000 THEN 'g1' END AS gauge, yearofloss, count(*) AS claims, sum(total_paid) AS paid
FROM (SELECT *, TRY_CAST(zip AS INTEGER) AS v FROM ({RECENT_COASTAL_CLAIMS_SQL}) r) c
GROUP BY 1, 2
"""

CLAIMS_CROSS_TAB_SQL = """
SELECT state, sum(CASE WHEN yearofloss = 2015 THEN amountpaidonbuildingclaim END) AS y2015,
  sum(CASE WHEN yearofloss = 2016 THEN amountpaidonbuildingclaim END) AS y2016,
  sum(CASE WHEN yearofloss = 2017 THEN amountpaidonbuildingclaim END) AS y2017,
  sum(CASE WHEN yearofloss = 2018 THEN amountpaidonbuildingclaim END) AS y2018,
  sum(CASE WHEN yearofloss = 2019 THEN amountpaidonbuildingclaim END) AS y2019
FROM flood_claims WHERE yearofloss BETWEEN 2015 AND 2019 GROUP BY state
"""


def _norm_sql(c: str) -> str:
    return f"trim(regexp_replace(upper({c}), '\\bCOUNTY\\b|\\bPARISH\\b|\\bCITY\\b|\\(C\\)', '', 'g'))"


ZIP_PRICING_TABLE_SQL = f"""
WITH z AS ({COASTAL_FLOOD_EVENTS_BY_ZIP_SQL}),
cl AS ({CLAIMS_BY_ZIP_SQL}),
cu AS (SELECT DISTINCT state_fips || county_fips AS fips, {_norm_sql('county')} AS county, upper(trim(state)) AS state
       FROM county_unemployment),
hv AS (SELECT {_PAD_ZIP.format(c='region_name')} AS zip, m2020_01 AS zhvi FROM zip_home_values),
sn AS (SELECT DISTINCT upper(trim(state)) AS code, upper(state_name) AS sname FROM zip_home_values),
sp AS (SELECT {_PAD_ZIP.format(c='region_name')} AS zip, upper(state_name) AS sname, m2020_01 AS sale_price
       FROM zip_sale_prices),
ds AS (SELECT {_norm_sql('region_name')} AS county, upper(trim(state_name)) AS state, m2020_01 AS days_to_sale
       FROM county_days_to_sale),
ur AS (SELECT {_norm_sql('county')} AS county, upper(trim(state)) AS state, unemployment_rate
       FROM county_unemployment WHERE period = 'Jan-20')
SELECT z.zip, z.county_fips, cu.county, cu.state, sp.sale_price, hv.zhvi, z.events AS flood_events,
       cl.paid_on_claims_5year, cl.count_claims_5year, cl.most_common_zone, ds.days_to_sale, ur.unemployment_rate
FROM z LEFT JOIN cu ON cu.fips = z.county_fips
LEFT JOIN hv ON hv.zip = z.zip
LEFT JOIN sn ON sn.code = cu.state
LEFT JOIN sp ON sp.zip = z.zip AND sp.sname = sn.sname
LEFT JOIN ds ON ds.county = cu.county AND ds.state = cu.state
LEFT JOIN ur ON ur.county = cu.county AND ur.state = cu.state
LEFT JOIN cl ON cl.zip = z.zip
"""

COMPLETE_PRICING_ROWS_SQL = f"""
SELECT *, sale_price - zhvi AS diff_price FROM ({ZIP_PRICING_TABLE_SQL}) t
WHERE zip IS NOT NULL AND county_fips IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL
  AND sale_price IS NOT NULL AND zhvi IS NOT NULL AND flood_events IS NOT NULL AND paid_on_claims_5year IS NOT NULL
  AND count_claims_5year IS NOT NULL AND most_common_zone IS NOT NULL AND days_to_sale IS NOT NULL
  AND unemployment_rate IS NOT NULL
"""

_FLOODS_AND_CLAIMS_SQL = """
WITH storms AS (SELECT lpad(state_fips::VARCHAR, 2, '0') || lpad(cz_fips::VARCHAR, 3, '0') AS county_fips, *
  FROM storm_events WHERE cz_type = 'C' AND event_type IN ('Coastal Flood', 'Flash Flood', 'Flood', 'Storm Surge/Tide')),
claims AS (SELECT *, CASE WHEN TRY_CAST(reportedzipcode AS DOUBLE) >= 0
    THEN lpad(CAST(TRY_CAST(reportedzipcode AS DOUBLE) AS BIGINT)::VARCHAR, 5, '0') END AS zip FROM flood_claims)"""

FLOOD_LOSSES_BY_COUNTY_SQL = _FLOODS_AND_CLAIMS_SQL + """,
e AS (SELECT county_fips, year, event_id, max(TRY_CAST(regexp_replace(damage_property, '[KMBkmb]$', '') AS DOUBLE)
    * CASE upper(right(damage_property, 1)) WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END) AS d
  FROM storms GROUP BY ALL),
s AS (SELECT county_fips, year, count(*) AS events, coalesce(sum(d), 0) AS damage FROM e GROUP BY ALL),
c AS (SELECT county AS county_fips, yearofloss AS year, count(*) AS claims, sum(tot_ratio * (
    coalesce(amountpaidonbuildingclaim, 0) + coalesce(amountpaidoncontentsclaim, 0)
    + coalesce(amountpaidonincreasedcostofcomplianceclaim, 0))) AS paid FROM claims JOIN zip_county USING (zip) GROUP BY ALL)
SELECT county_fips, year, coalesce(events, 0) AS events, coalesce(damage, 0) AS damage, coalesce(claims, 0) AS claims,
  coalesce(paid, 0) AS paid FROM s FULL JOIN c USING (county_fips, year)
"""

CLAIMS_MATCHED_TO_STORMS_SQL = _FLOODS_AND_CLAIMS_SQL + """,
b AS (SELECT county_fips, event_id, CAST(try_strptime(split_part(begin_date_time, '-', 1) || '-'
    || split_part(begin_date_time, '-', 2) || '-' || year, '%d-%b-%Y') AS DATE) AS begun FROM storms),
m AS (SELECT id, event_id, date_diff('day', begun, dateofloss) AS days_before
  FROM claims JOIN zip_county USING (zip) JOIN b ON county = county_fips AND dateofloss - begun BETWEEN 0 AND 7)
SELECT id, event_id, days_before FROM flood_claims LEFT JOIN (
  SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY id ORDER BY days_before, event_id) = 1) USING (id)
"""

TIDE_GAUGE_RANGES_TABLE_SQL = """
SELECT zip, range_no, gauge FROM (SELECT DISTINCT zip FROM zip_county) z LEFT JOIN tide_gauge_ranges
  ON TRY_CAST(zip AS BIGINT) BETWEEN TRY_CAST(zip_from AS BIGINT) AND TRY_CAST(zip_to AS BIGINT)
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY range_no DESC) = 1
"""
