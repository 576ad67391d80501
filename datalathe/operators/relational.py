"""Projections, filters, reshaping and joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_period(wide: DataFrame, keys: Mapping[str, str] | Sequence[str], period: str,
                  name: str) -> DataFrame:
    """Keys and one period column of a wide table, renamed. ``keys`` maps
    source column to output name (or lists columns kept as they are)."""
    mapping = dict(keys) if isinstance(keys, Mapping) else {k: k for k in keys}
    return wide.select(*[F.col(src).alias(dst) for src, dst in mapping.items()],
                       F.col(f"`{period}`").alias(name))


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every named column is non-NULL and above zero."""
    cond = None
    for c in cols:
        term = F.col(c) > 0
        cond = term if cond is None else cond & term
    return df.filter(cond)


def filter_long_trips(df: DataFrame, src: str, dst: str, distance: str,
                      above: float = 2.0) -> DataFrame:
    """Distance strictly above the bound, both endpoints known and different."""
    return df.filter((F.col(distance) > above) & F.col(src).isNotNull()
                     & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))


def filter_values(df: DataFrame, allowed: Mapping[str, object]) -> DataFrame:
    """Equality (scalar) or IN-list (sequence) filter per column."""
    for c, v in allowed.items():
        if isinstance(v, (list, tuple, set, frozenset)):
            df = df.filter(F.col(c).isin(list(v)))
        else:
            df = df.filter(F.col(c) == F.lit(v))
    return df


def hierarchy_roots(nodes: DataFrame, parent: str = "parent_id") -> DataFrame:
    """Nodes without a parent (NULL or blank parent)."""
    p = F.col(parent)
    return nodes.filter(p.isNull() | (F.trim(p.cast("string")) == ""))


def complete_cases(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Drop rows missing any column outside ``ignore``."""
    subset = [c for c in df.columns if c not in set(ignore)]
    return df.na.drop(how="any", subset=subset)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct whole rows, or distinct values of some columns."""
    return df.distinct() if cols is None else df.select(*cols).distinct()


def unpivot_series(wide: DataFrame, ids: Sequence[str], measures: Sequence[str],
                   series: str = "series", value: str = "value") -> DataFrame:
    """One ``(ids..., series, value)`` row per measure column; NULL cells kept."""
    return wide.unpivot(list(ids), [F.col(f"`{m}`").alias(m) for m in measures], series, value)


def restrict_to_keys(facts: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Facts whose key occurs in ``keys``; repeated keys add no rows."""
    return facts.join(keys, on=on, how="left_semi")


def crosswalk_join(facts: DataFrame, crosswalk: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Copy each fact, unweighted, to every crosswalk row it matches
    (many-to-many inner join); totals are not preserved."""
    return facts.join(crosswalk, on=on, how="inner")


def enrich(base: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[tuple[str, str]]]]) -> DataFrame:
    """Chain of left joins. Each lookup is ``(frame, [(base_col, lookup_col), ...])``;
    the lookup's key columns are dropped, so the base wins every name clash.
    NULL keys never match and several matches give several rows."""
    out = base
    for i, (frame, keys) in enumerate(lookups):
        renamed = frame
        tmp = []
        for j, (_, lk) in enumerate(keys):
            t = f"__k{i}_{j}"
            renamed = renamed.withColumnRenamed(lk, t)
            tmp.append(t)
        clash = [c for c in renamed.columns if c in out.columns and c not in tmp]
        renamed = renamed.drop(*clash)
        cond = None
        for (bk, _), t in zip(keys, tmp):
            term = out[bk] == renamed[t]
            cond = term if cond is None else cond & term
        out = out.join(renamed, on=cond, how="left").drop(*tmp)
    return out


def range_lookup(value: Column, ranges: Sequence[tuple[str, float, float, bool, bool]]) -> Column:
    """Label a value from ordered, possibly overlapping ranges
    ``(label, low, high, low_inclusive, high_inclusive)``: the last range that
    contains it wins; no match gives NULL.

    The ranges are a short literal list, so the lookup compiles to one CASE
    expression evaluated in the scan, with no join and no shuffle.
    """
    out = None
    for label, lo, hi, lo_inc, hi_inc in reversed(list(ranges)):
        cond = (value >= lo) if lo_inc else (value > lo)
        cond = cond & ((value <= hi) if hi_inc else (value < hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def range_join(df: DataFrame, value: str, ranges: DataFrame, bin_width: float, label: str = "label",
               name: str | None = None) -> DataFrame:
    """Label each row of ``df`` from a table of ranges ``(label, low, high,
    low_inclusive, high_inclusive, priority)``: the matching range with the
    highest priority wins, no match gives NULL.

    A binned equi-join instead of a nested-loop join: every range is
    exploded to the fixed-width bins it overlaps and joined to the values on
    their bin, then containment is checked exactly. The winner per distinct
    value is a ``max_by`` aggregate, joined back on the value.
    """
    name = name or label
    w = float(bin_width)
    bins = ranges.select(label, "low", "high", "low_inclusive", "high_inclusive", "priority", F.explode(
        F.sequence(F.floor(F.col("low") / w).cast("long"), F.floor(F.col("high") / w).cast("long"))).alias("_bin"))
    values = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull()).distinct().withColumn(
        "_bin", F.floor(F.col("_v") / w).cast("long"))
    inside_low = F.when(F.col("low_inclusive"), F.col("_v") >= F.col("low")).otherwise(F.col("_v") > F.col("low"))
    inside_high = F.when(F.col("high_inclusive"), F.col("_v") <= F.col("high")).otherwise(F.col("_v") < F.col("high"))
    winners = (values.join(bins, "_bin").filter(inside_low & inside_high).groupBy("_v")
               .agg(F.max_by(F.col(label), F.col("priority")).alias(name)))
    return df.join(winners, df[value] == winners["_v"], "left").drop("_v")


def attach_to_shapes(shapes: DataFrame, scores: DataFrame, on: str,
                     required: str, code_name: str = "code_num") -> DataFrame:
    """Join scores to shapes by code, keep shapes with a value in ``required``
    and add the code as a number; geometry passes through untouched."""
    joined = shapes.join(scores, on=on, how="inner").filter(F.col(required).isNotNull())
    return joined.withColumn(code_name, F.col(on).try_cast("long"))
