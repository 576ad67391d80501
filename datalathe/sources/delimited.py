"""Delimited text: typed reads, explicit record validation with a quarantine
of rejected lines, and CSV/TSV writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Field kinds accepted by check_records: text pattern and target type.
FIELD_KINDS = {
    "int": (INT_TEXT, "int"),
    "long": (INT_TEXT, "bigint"),
    "decimal": (DECIMAL_TEXT, "decimal(38,10)"),
    "double": (DECIMAL_TEXT, "double"),
}


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None,
                   sep: str = ",", header: bool = False, null_value: str | None = None) -> DataFrame:
    """CSV or TSV files under a declared schema (inference only when ``schema``
    is None). Quoted fields are honoured."""
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def validate_fields(line: Column, fields: Sequence[tuple[str, str]], sep: str = ","):
    """Split ``line`` and check it against ``fields`` (name, kind).

    Returns ``(reason, values)``: ``reason`` is NULL for an accepted line and
    otherwise names the first failed check; ``values`` are the typed fields,
    meaningful only when ``reason`` is NULL. Every check is explicit, so the
    accepted set never depends on which columns a later step reads.
    """
    parts = F.split(line, _regex_quote(sep), -1)
    n = F.size(parts)
    k = len(fields)
    reason = (F.when(line.isNull() | (line == ""), F.lit("empty line"))
              .when(n < k, F.lit(f"fewer than {k} fields"))
              .when(n > k, F.lit(f"more than {k} fields")))
    values = []
    for i, (name, kind) in enumerate(fields):
        pattern, target = FIELD_KINDS[kind]
        raw = F.get(parts, i)
        typed = raw.try_cast(target)
        reason = reason.when(~raw.rlike(pattern), F.lit(f"{name} is not a {kind} value"))
        reason = reason.when(typed.isNull(), F.lit(f"{name} is out of range"))
        values.append(typed.alias(name))
    return reason, values


def check_records(lines: DataFrame, fields: Sequence[tuple[str, str]], line_col: str = "line",
                  keys: Sequence[str] = ("file_name", "line_no"), sep: str = ","):
    """Split raw lines into accepted typed records and rejected lines.

    Returns ``(accepted, rejected)``: ``accepted`` has ``keys`` plus one typed
    column per field; ``rejected`` has ``keys``, the original line and a
    reason. Together they cover every input row exactly once.
    """
    reason, values = validate_fields(F.col(line_col), fields, sep)
    tagged = lines.select(*keys, F.col(line_col), reason.alias("reason"), *values)
    accepted = tagged.filter(F.col("reason").isNull()).select(*keys, *[n for n, _ in fields])
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*keys, line_col, "reason")
    return accepted, rejected


def number_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text lines with their file and 1-based line number within the file.

    Numbering runs in parallel over input splits: each split's lines are
    counted, a window over each file's splits (ordered by their byte offset,
    a few rows per file) turns the counts into offsets, and a line's number
    is its split's offset plus its position within the split. No task ever
    holds a whole file.
    """
    from pyspark.sql import Window

    raw = (spark.read.text(paths if isinstance(paths, str) else list(paths))
           .select(F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_block"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    splits = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"), "line")


def read_checked_records(spark: SparkSession, paths: str | Sequence[str],
                         fields: Sequence[tuple[str, str]], sep: str = ","):
    """Read text files, number their lines and validate each line; see
    :func:`check_records` and :func:`number_lines`."""
    return check_records(number_lines(spark, paths), fields, sep=sep)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write CSV or TSV without an index column. ``single_file`` folds the
    output into one partition and is meant for small, bounded reports."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("sep", sep).option("header", str(header).lower())
     .csv(path))
    return path


def write_text_lines(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a one-string-column DataFrame as plain text lines."""
    out = df.coalesce(1) if single_file else df
    out.write.text(path)
    return path


def tsv_line(*cols: Column) -> Column:
    """Tab-joined text of the given columns, NULLs printed as empty fields."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
