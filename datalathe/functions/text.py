"""Text functions: search terms, ASCII case folding and n-gram fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of ASCII letters, ASCII digits and non-ASCII
# characters; everything else (underscore included) separates terms.
TERM_PATTERN = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters stay as they are."""
    return F.translate(c, _UPPER, _LOWER)


def terms(c: Column) -> Column:
    """Array of the terms of a text, ASCII-folded, in order."""
    return F.transform(F.regexp_extract_all(c, F.lit(TERM_PATTERN), 0), fold_ascii)


def fingerprint(c: Column, n: int = 2) -> Column:
    """n-gram fingerprint: lower-case (full Unicode), keep letters and digits,
    then join the sorted distinct n-character substrings. A cleaned value
    shorter than ``n`` is its own fingerprint."""
    cleaned = F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")
    grams = F.transform(F.sequence(F.lit(1), F.length(cleaned) - (n - 1)),
                        lambda i: F.substring(cleaned, i, n))
    joined = F.array_join(F.array_sort(F.array_distinct(grams)), "")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(F.length(cleaned) < n, cleaned).otherwise(joined)
