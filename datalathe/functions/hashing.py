"""Seeded, partition-independent randomness from row keys.

``unit_hash`` reads the first eight hex digits of the MD5 of a text as an
unsigned number and divides by 2^32, giving a value in [0, 1) that depends on
the key alone. Splits, folds, bootstrap weights and restart weights use it,
so results do not change when data is repartitioned or recomputed after an
executor is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(text: Column) -> Column:
    """Value in [0, 1) from the first eight hex digits of the MD5 of ``text``."""
    head = F.substring(F.md5(text.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(4294967296.0)


def keyed_hash(prefix: str, *keys: Column | str) -> Column:
    """``unit_hash(prefix || key1 || ':' || key2 ...)``."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat(F.lit(prefix), F.concat_ws(":", *[p.cast("string") for p in parts]))
    return unit_hash(text)


def poisson_cdf(mean: float = 1.0, upto: int = 20) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0..upto."""
    out, term, total = [], math.exp(-mean), 0.0
    for k in range(upto + 1):
        if k > 0:
            term *= mean / k
        total += term
        out.append(total)
    return out


def poisson_inverse(u: Column, mean: float = 1.0, upto: int = 20) -> Column:
    """Smallest k >= 0 whose Poisson CDF exceeds ``u`` (inverse-CDF sampling)."""
    cdf = poisson_cdf(mean, upto)
    out = None
    for k, p in enumerate(cdf):
        out = F.when(u < p, F.lit(k)) if out is None else out.when(u < p, F.lit(k))
    return out.otherwise(F.lit(upto + 1))
