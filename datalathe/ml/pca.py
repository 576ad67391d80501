"""Principal components of centred, unscaled vectors."""

from __future__ import annotations

import math

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pca(df: DataFrame, vector_col: str, k: int = 8) -> list[tuple[int, float, float]]:
    """``(component, explained_variance_ratio, singular_value)`` for the first
    ``k`` components. The covariance is aggregated by MLlib across the
    cluster; the singular value is ``sqrt(l_c * (n - 1))`` with ``l_c`` the
    component's share of the total sample variance."""
    data = df.filter(df[vector_col].isNotNull()).select(array_to_vector(vector_col).alias("v")).cache()
    model = PCA(k=k, inputCol="v", outputCol="pc").fit(data)
    stats = data.select(Summarizer.metrics("variance", "count").summary(F.col("v")).alias("s")).first().s
    total = float(sum(stats.variance.toArray()))
    n = int(stats["count"])
    data.unpersist()
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    return [(i + 1, r, math.sqrt(r * total * (n - 1))) for i, r in enumerate(ratios)]
