"""Scalar cleaning functions. Each takes and returns a ``Column`` built only
from Spark's own expressions, so it stays inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Month/day/year hour:minute, zero padding optional: 01/05/2019 00:10 or 1/5/2019 0:10.
_MDY_HM = r"\A(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy_minutes(c: ColumnOrName) -> Column:
    """Parse ``M/d/yyyy H:mm`` text to a zone-free timestamp.

    Empty, NULL and invalid text (other layouts, 02/30, 25:61) give NULL,
    never an error, whatever the session time zone.
    """
    s = _col(c)
    ok = s.rlike(_MDY_HM)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _MDY_HM, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0))
    return F.when(ok, ts)


def parse_mdy_minutes_utc(c: ColumnOrName) -> Column:
    """The same wall-clock time as :func:`parse_mdy_minutes`, as an instant
    read in UTC. Streaming watermarks need an instant type; reading the wall
    time in UTC keeps hour boundaries identical to the zone-free ones."""
    s = _col(c)
    ok = s.rlike(_MDY_HM)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _MDY_HM, i).cast("int")

    ts = F.try_make_timestamp(part(3), part(1), part(2), part(4), part(5), F.lit(0), F.lit("UTC"))
    return F.when(ok, ts)


def pad_code(c: ColumnOrName, width: int = 5) -> Column:
    """Integer-like text or number to a zero-padded code (ZIP, FIPS).

    ``501``, ``501.0`` and ``00501`` all give ``00501``; longer codes stay whole;
    values that are not whole numbers, and negative ones, give NULL.
    """
    d = _col(c).try_cast("decimal(38,4)")
    whole = (d >= 0) & (d == F.floor(d))
    digits = F.floor(d).cast("string")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.when(whole, padded)


def pad_int_code(c: ColumnOrName, width: int) -> Column:
    """An integer column as a zero-padded code; wider values stay whole."""
    digits = _col(c).cast("string")
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)


# Words removed from county names before matching across sources.
COUNTY_WORDS = ("COUNTY", "PARISH", "CITY")
COUNTY_MARKS = ("(C)",)


def normalize_name(c: ColumnOrName, words: Sequence[str] = COUNTY_WORDS,
                   marks: Sequence[str] = COUNTY_MARKS) -> Column:
    """Upper-case, remove whole words and literal marks, then trim.

    ``Lake County``, ``LAKE PARISH`` and ``LAKE (C)`` all give ``LAKE``.
    """
    alternatives = [rf"\b{w}\b" for w in words] + [_regex_literal(m) for m in marks]
    return F.trim(F.regexp_replace(F.upper(_col(c)), "|".join(alternatives), ""))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(_col(c), F.lit(value))


def threshold_flag(c: ColumnOrName, above: float) -> Column:
    """1 when the value parses as a number strictly above ``above``, else 0;
    NULL when it is NULL or does not parse."""
    num = _col(c).try_cast("double")
    return F.when(num.isNull(), F.lit(None).cast("int")).when(num > above, 1).otherwise(0)


# Word stems that mark a promotional product or set name.
PROMO_STEMS = ("offer", "discount", "sale")


def keyword_flag(c: ColumnOrName, stems: Sequence[str] = PROMO_STEMS) -> Column:
    """1 when some word (a maximal run of letters) starts with one of the stems,
    ignoring case, anywhere in the text, line breaks included; NULL for NULL."""
    pattern = r"(?i)(^|[^\p{L}])(" + "|".join(stems) + ")"
    text = _col(c)
    return F.when(text.isNull(), F.lit(None).cast("int")).when(text.rlike(pattern), 1).otherwise(0)


def classify_by_rules(c: ColumnOrName, rules: Sequence[tuple[str, str, str]],
                      default, null_value=None) -> Column:
    """Ordered rules ``(kind, pattern, label)`` with kind ``contains`` or ``equals``;
    the first matching rule wins, no match gives ``default`` and NULL input
    gives ``null_value`` (or ``default`` when that is None)."""
    x = _col(c)
    out = None
    for kind, pattern, label in rules:
        cond = x.contains(pattern) if kind == "contains" else (x == pattern)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    out = out.otherwise(F.lit(default)) if out is not None else F.lit(default)
    if null_value is not None:
        out = F.when(x.isNull(), F.lit(null_value)).otherwise(out)
    return out


def row_total(cols: Sequence[ColumnOrName], skip_nulls: bool = False) -> Column:
    """Sum across columns; one NULL makes the total NULL unless ``skip_nulls``."""
    parts = [_col(c) for c in cols]
    if skip_nulls:
        total = None
        for p in parts:
            total = F.coalesce(p, F.lit(0.0)) if total is None else total + F.coalesce(p, F.lit(0.0))
        nothing = F.coalesce(*parts).isNull()
        return F.when(nothing, F.lit(None).cast("double")).otherwise(total)
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def relative_change(new: ColumnOrName, base: ColumnOrName) -> Column:
    """``(new - base) / base`` as a fraction; NULL for a zero or NULL base."""
    return F.try_divide(_col(new) - _col(base), _col(base))


def fixed_decimals(c: ColumnOrName, decimals: int = 2) -> Column:
    """Round half up, then print with thousands separators and exactly
    ``decimals`` decimals, keeping the leading zero (0.5 gives 0.50)."""
    return F.format_number(F.round(_col(c), decimals), decimals)


def format_measure(c: ColumnOrName, kind: str, decimals: int = 2, symbol: str = "$") -> Column:
    """Text for a report cell, rounding half up before formatting.

    ``fixed``: plain fixed decimals (``1234.50``); ``thousands``: with
    separators (``1,234.50``); ``currency``: separators after a symbol
    (``$1,234.50``); ``percent``: a value already in percent with a ``%``
    suffix (``12.13%``); ``fraction_percent``: a fraction shown as percent
    (0.1213 gives ``12.13%``).
    """
    x = _col(c)
    if kind == "fixed":
        return F.format_string(f"%.{decimals}f", F.round(x, decimals))
    if kind == "thousands":
        return fixed_decimals(x, decimals)
    if kind == "currency":
        return F.concat(F.lit(symbol), fixed_decimals(x, decimals))
    if kind == "percent":
        return F.concat(fixed_decimals(x, decimals), F.lit("%"))
    if kind == "fraction_percent":
        return F.concat(fixed_decimals(x * 100, decimals), F.lit("%"))
    raise ValueError(f"unknown format {kind!r}")


def format_measures(df, formats: dict[str, str], decimals: int = 2):
    """Replace the named columns with their report text (see :func:`format_measure`)."""
    out = df
    for name, kind in formats.items():
        out = out.withColumn(name, format_measure(name, kind, decimals))
    return out


def bucketize(c: ColumnOrName, bounds: Sequence[float], closed: str = "right") -> Column:
    """Class index of a value against ascending bounds.

    ``closed="right"``: class i holds ``bounds[i-1] < v <= bounds[i]``.
    ``closed="left"``: class i holds ``bounds[i-1] <= v < bounds[i]``.
    Values past the last bound get ``len(bounds)``.
    """
    x = _col(c)
    out = None
    for i, b in enumerate(bounds):
        cond = (x <= b) if closed == "right" else (x < b)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(out.otherwise(F.lit(len(bounds))))
