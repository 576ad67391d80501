"""Declared schemas of the input tables and a reader that applies them.

Codes such as ZIP and FIPS are text, never numbers, so that leading zeros
survive; times are read as text and parsed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONTHS = [f"m{y}_{m:02d}" for y in (2018, 2019, 2020) for m in range(1, 13)
           if (2018, 2) <= (y, m) <= (2020, 1)]


def month_columns() -> list[str]:
    """Wide month columns of the housing tables, ``m2018_02`` to ``m2020_01``."""
    return list(_MONTHS)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, B, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.DateType())

INVENTORY_RESULT = _struct(
    ("id", L),
    ("part", _struct(("part_num", S), ("name", S), ("part_cat_id", I))),
    ("color_id", I),
    ("quantity", I),
    ("is_spare", B),
)

SCHEMAS: dict[str, T.StructType] = {
    "taxi_trips": _struct(
        ("lpep_pickup_datetime", S), ("lpep_dropoff_datetime", S), ("pu_location_id", I),
        ("do_location_id", I), ("passenger_count", I), ("trip_distance", D),
        ("fare_amount", D), ("payment_type", I)),
    "trip_lines": _struct(("file_name", S), ("line_no", L), ("line", S)),
    "brick_themes": _struct(("theme_id", I), ("name", S), ("parent_id", I)),
    "brick_sets": _struct(("set_num", S), ("name", S), ("year", I), ("theme_id", I),
                          ("num_parts", I)),
    "set_inventory": _struct(("set_num", S), ("page", I), ("count", I),
                             ("results", T.ArrayType(INVENTORY_RESULT, True))),
    "storm_events": _struct(
        ("event_id", L), ("episode_id", L), ("state", S), ("state_fips", I), ("year", I),
        ("month_name", S), ("event_type", S), ("cz_type", S), ("cz_fips", I), ("cz_name", S),
        ("begin_date_time", S), ("damage_property", S), ("source_file", S)),
    "zip_county": _struct(("zip", S), ("county", S), ("res_ratio", D), ("bus_ratio", D),
                          ("oth_ratio", D), ("tot_ratio", D)),
    "flood_claims": _struct(
        ("id", S), ("asofdate", DT), ("dateofloss", DT), ("yearofloss", I), ("state", S),
        ("reportedcity", S), ("reportedzipcode", S), ("floodzone", S), ("latitude", D),
        ("longitude", D), ("occupancytype", I), ("originalconstructiondate", DT),
        ("totalbuildinginsurancecoverage", D), ("totalcontentsinsurancecoverage", D),
        ("amountpaidonbuildingclaim", D), ("amountpaidoncontentsclaim", D),
        ("amountpaidonincreasedcostofcomplianceclaim", D)),
    "zip_home_values": _struct(
        ("region_id", L), ("size_rank", I), ("region_name", S), ("region_type", S),
        ("state_name", S), ("state", S), ("city", S), ("metro", S), ("county_name", S),
        *[(m, D) for m in _MONTHS]),
    "zip_sale_prices": _struct(("region_id", L), ("size_rank", I), ("region_name", S),
                               ("state_name", S), *[(m, D) for m in _MONTHS]),
    "county_days_to_sale": _struct(("region_id", L), ("size_rank", I), ("region_name", S),
                                   ("state_name", S), *[(m, D) for m in _MONTHS]),
    "county_unemployment": _struct(
        ("laus_code", S), ("state_fips", S), ("county_fips", S), ("county", S), ("state", S),
        ("period", S), ("labor_force", L), ("employed", L), ("unemployed", L),
        ("unemployment_rate", D)),
    "zip_shapes": _struct(("zcta", S), ("geometry", S)),
    "tide_gauge_ranges": _struct(("range_no", L), ("gauge", S), ("zip_from", S), ("zip_to", S)),
    "saved_graph": _struct(("node_id", S), ("kind", S), ("name", S), ("links", T.ArrayType(S, True))),
    "inventory_documents": _struct(("file_name", S), ("text", S)),
    "customer": _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I),
                        ("c_acctbal", D), ("c_mktsegment", S)),
    "orders": _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", D), ("o_orderdate", T.TimestampNTZType()),
                      ("o_orderpriority", S)),
    "embeddings": _struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType(), True)),
                          ("label", I)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
