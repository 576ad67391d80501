"""Full-text search over a postings table ``(keys..., pos, term)``.

Terms are filtered before any join, so proximity search joins only the
postings of the searched terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datalathe.functions.text import fold_ascii, terms


def text_postings(df: DataFrame, keys: Sequence[str], field: str) -> DataFrame:
    """One row per term occurrence: ``keys``, ``pos`` (from 0) and ``term``."""
    return df.select(*keys, F.posexplode(terms(F.col(field))).alias("pos", "term"))


def match_prefix(postings: DataFrame, id_col: str, prefix: str, anchored: bool = True) -> DataFrame:
    """Distinct ids with a term starting with ``prefix``; with ``anchored``
    only the first term (position 0) counts."""
    p = fold_ascii(F.lit(prefix))
    hits = postings.filter(F.col("term").startswith(p))
    if anchored:
        hits = hits.filter(F.col("pos") == 0)
    return hits.select(id_col).distinct()


def near_in_text(field: Column, a: str, b: str, gap: int = 5) -> Column:
    """Whether a text holds terms ``a`` and ``b`` in either order with at most
    ``gap`` terms between them."""
    found = terms(field)
    places = F.transform(found, lambda t, i: F.when(t == a.lower(), i + 1).when(t == b.lower(), -i - 1))
    places = F.filter(places, lambda p: p.isNotNull())
    if a.lower() == b.lower():
        near = F.exists(F.zip_with(places, F.slice(places, 2, 1 << 30), lambda p, q: q - p), lambda d: d <= gap + 1)
    else:
        # The closest pair of two terms has none of either between them.
        near = F.exists(F.zip_with(places, F.slice(places, 2, 1 << 30), lambda p, q: F.when(
            p * q < 0, F.abs(q) - F.abs(p))), lambda d: d <= gap + 1)
    return F.coalesce(near, F.lit(False))


def match_near(postings: DataFrame, keys: Sequence[str], id_col: str, a: str, b: str,
               gap: int = 5) -> DataFrame:
    """Distinct ids holding terms ``a`` and ``b`` in either order with at most
    ``gap`` terms between them (``1 <= |pa - pb| <= gap + 1``), within one
    document of ``keys``."""
    left = postings.filter(F.col("term") == a.lower()).select(*keys, F.col("pos").alias("pa"))
    right = postings.filter(F.col("term") == b.lower()).select(*keys, F.col("pos").alias("pb"))
    d = F.abs(F.col("pa") - F.col("pb"))
    return left.join(right, list(keys)).filter((d >= 1) & (d <= gap + 1)).select(id_col).distinct()
