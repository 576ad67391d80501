"""Statistics for model building, all computed as Spark aggregates: key-hash
splits, training-set scaling, label entropy, split partitions and
information gain, split search, bootstrap weights, out-of-bag votes and
accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datalathe.functions.hashing import keyed_hash, poisson_inverse


def train_test_split(df: DataFrame, key: str, test_fraction: float, seed: int | str = 42,
                     name: str = "split") -> DataFrame:
    """``test`` when ``h(seed:key) < test_fraction``, else ``train``. Depends on
    the key alone, so it is stable under repartitioning and recomputation."""
    return df.withColumn(name, F.when(keyed_hash(f"{seed}:", key) < test_fraction, "test").otherwise("train"))


def hashed_folds(df: DataFrame, keys: Sequence[str], folds: int = 5, prefix: str = "fold:",
                 name: str = "fold") -> DataFrame:
    """Fold index ``floor(folds * h(prefix || keys))`` per row."""
    return df.withColumn(name, F.floor(F.lit(folds) * keyed_hash(prefix, *keys)).cast("int"))


def standardize(df: DataFrame, train: Column, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Z-scores from the training rows' mean and population deviation; a
    column with zero deviation is only centred. The statistics are one
    aggregate row read on the driver."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = df.filter(train).agg(*aggs).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = (F.col(c) - F.lit(m)) / F.lit(s) if s else F.col(c) - F.lit(m)
        out = out.withColumn(prefix + c, z.cast("double"))
    return out


def _entropy_of_counts(counts: DataFrame, by: Sequence[str], n: str = "n") -> DataFrame:
    """Entropy in bits per group from label counts:
    ``log2(N) - sum(n * log2(n)) / N``; 0 for a pure group."""
    nlogn = F.col(n) * F.log2(F.col(n))
    grouped = counts.groupBy(*by).agg(F.sum(n).alias("rows"), F.sum(nlogn).alias("_s"))
    h = F.when(F.col("rows") > 0, F.log2("rows") - F.col("_s") / F.col("rows")).otherwise(F.lit(0.0))
    return grouped.select(*by, "rows", F.greatest(h, F.lit(0.0)).alias("entropy"))


def label_entropy(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Entropy of ``label`` within each group of ``by`` (or overall)."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    return _entropy_of_counts(counts, list(by))


def partition_side(feature: Column, value, numeric: bool) -> Column:
    """``left`` when the value is at most (numbers) or equal to (categories)
    the split value, otherwise ``right``. The kind comes from the column
    type, never from how the value prints."""
    cond = feature <= F.lit(value) if numeric else feature == F.lit(value)
    return F.when(cond, F.lit("left")).otherwise(F.lit("right"))


def split_gains(df: DataFrame, label: str, sides: Mapping[str, Column]) -> DataFrame:
    """Information gain of several splits in one pass. ``sides`` maps a split
    name to a ``left``/``right`` column. Returns one row per split with the
    side sizes and ``gain = H(all) - sum(|side| / N * H(side))``."""
    exploded = df.select(label, F.inline(F.array(*[
        F.struct(F.lit(k).alias("split"), v.alias("side")) for k, v in sides.items()])))
    counts = exploded.groupBy("split", "side", label).agg(F.count(F.lit(1)).alias("n")).cache()
    side_h = _entropy_of_counts(counts, ["split", "side"])
    parent = _entropy_of_counts(counts.groupBy("split", label).agg(F.sum("n").alias("n")), ["split"])
    weighted = (side_h.join(parent.select("split", F.col("rows").alias("total"), F.col("entropy").alias("h0")),
                            "split")
                .groupBy("split", "total", "h0")
                .agg(F.sum(F.col("rows") / F.col("total") * F.col("entropy")).alias("hw"),
                     F.sum(F.when(F.col("side") == "left", F.col("rows")).otherwise(0)).alias("left_rows"),
                     F.sum(F.when(F.col("side") == "right", F.col("rows")).otherwise(0)).alias("right_rows")))
    return weighted.select("split", F.col("left_rows").cast("long"), F.col("right_rows").cast("long"),
                           F.greatest(F.col("h0") - F.col("hw"), F.lit(0.0)).alias("gain"))


def best_split_midpoint(df: DataFrame, features: Sequence[tuple[str, bool]], label: str) -> DataFrame:
    """One candidate per feature: the median of a numeric feature (mean of the
    two middle values for an even count), the most frequent category
    otherwise (lowest on ties). The highest gain wins, the first feature on
    ties. The candidates are one aggregate row; gains are one more pass."""
    aggs = [(F.median(f) if numeric else F.mode(f, True)).alias(f) for f, numeric in features]
    cand = df.agg(*aggs).first()
    sides, text = {}, {}
    for f, numeric in features:
        v = cand[f]
        sides[f] = partition_side(F.col(f), float(v) if numeric else v, numeric)
        text[f] = repr(float(v)) if numeric else str(v)
    gains = {r.split: r.gain for r in split_gains(df, label, sides).collect()}
    best = None
    rows = []
    for f, _ in features:
        g = gains.get(f, 0.0)
        if best is None or g > gains.get(best, 0.0):
            best = f
        rows.append((f, text[f], g))
    return df.sparkSession.createDataFrame([(f, t, g, f == best) for f, t, g in rows],
                                           "feature string, value string, gain double, chosen boolean")


def best_split_exhaustive(df: DataFrame, features: Sequence[str], label: str, buckets: int = 64) -> DataFrame:
    """Best threshold over every distinct value of every numeric feature for
    a 0/1 label, rows going left when at most the threshold. Ties go to the
    earlier feature, then the smaller threshold.

    Cumulative label counts come from range buckets: per-bucket totals give
    each bucket's offset, and the running count inside a bucket is a window
    over that bucket alone, so no window spans a whole feature.
    """
    order = {f: i for i, f in enumerate(features)}
    long = df.select(F.col(label).cast("int").alias("y"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(order[f]).alias("fi"), F.col(f).cast("double").alias("v"))
        for f in features]))).filter(F.col("v").isNotNull())
    per_value = long.groupBy("feature", "fi", "v").agg(F.sum("y").alias("c1"),
                                                       F.sum(1 - F.col("y")).alias("c0"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = {r.feature: sorted(set(r.q)) for r in
              per_value.groupBy("feature").agg(F.percentile_approx("v", probs, 10000).alias("q")).collect()}
    bucket = None
    for f, b in bounds.items():
        expr = F.size(F.filter(F.array(*[F.lit(x) for x in b]), lambda x: x < F.col("v")))
        bucket = F.when(F.col("feature") == f, expr) if bucket is None else bucket.when(F.col("feature") == f, expr)
    per_value = per_value.withColumn("bucket", bucket.otherwise(F.lit(0)))
    totals = per_value.groupBy("feature", "bucket").agg(F.sum("c1").alias("b1"), F.sum("c0").alias("b0"))
    wb = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    wf = Window.partitionBy("feature")
    offsets = totals.select("feature", "bucket",
                            F.coalesce(F.sum("b1").over(wb), F.lit(0)).alias("o1"),
                            F.coalesce(F.sum("b0").over(wb), F.lit(0)).alias("o0"),
                            F.sum("b1").over(wf).alias("t1"), F.sum("b0").over(wf).alias("t0"))
    wv = Window.partitionBy("feature", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    cum = (per_value.withColumn("l1", F.sum("c1").over(wv)).withColumn("l0", F.sum("c0").over(wv))
           .join(offsets, ["feature", "bucket"])
           .select("feature", "fi", "v", (F.col("l1") + F.col("o1")).alias("l1"),
                   (F.col("l0") + F.col("o0")).alias("l0"), "t1", "t0"))

    def h(a, b):
        n = a + b
        term = lambda x: F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))
        return F.when(n > 0, F.log2(n) - (term(a) + term(b)) / n).otherwise(F.lit(0.0))

    l1, l0, t1, t0 = (F.col(c).cast("double") for c in ("l1", "l0", "t1", "t0"))
    n = t1 + t0
    gain = h(t1, t0) - (l1 + l0) / n * h(l1, l0) - (n - l1 - l0) / n * h(t1 - l1, t0 - l0)
    scored = cum.withColumn("gain", F.greatest(gain, F.lit(0.0)))
    best = scored.orderBy(F.desc("gain"), "fi", "v").limit(1)
    return best.select("feature", F.col("v").alias("threshold"), "gain")


def bootstrap_weights(df: DataFrame, key: str, replicas: int, name: str = "weight") -> DataFrame:
    """Poisson(1) bootstrap weights per ``(replica, key)`` by inverse CDF of
    ``h(replica:key)``; rows with weight 0 (out of bag) are left out."""
    exploded = df.select(key, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))).alias("replica"))
    u = keyed_hash("", "replica", key)
    return (exploded.select(F.col("replica").cast("int"), key, poisson_inverse(u).cast("int").alias(name))
            .filter(F.col(name) >= 1))


def bag_weights(key: str, replicas: int) -> Column:
    """The weights of :func:`bootstrap_weights` as one array per row, zeros included."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(replicas - 1)), lambda r: keyed_hash("", r, key))
    return F.transform(draws, lambda u: poisson_inverse(u).cast("int"))


def weighted_median_thresholds(bags: DataFrame, feature: str) -> DataFrame:
    """Per replica of ``bags(replica, feature, weight)``, the smallest feature
    value with at least half of the bag's weight at or below it."""
    per = bags.groupBy("replica", feature).agg(F.sum("weight").alias("w"))
    w = Window.partitionBy("replica").orderBy(feature).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per.select("replica", feature, F.sum("w").over(w).alias("cum"),
                     F.sum("w").over(Window.partitionBy("replica")).alias("total"))
    return (cum.filter(F.col("cum") * 2 >= F.col("total")).groupBy("replica")
            .agg(F.min(feature).alias("threshold")))


def accuracy(df: DataFrame, label: str, prediction: str, by: str | None = None,
             all_label: str = "ALL") -> DataFrame:
    """Share of correct rows and the error rate, per group of ``by`` plus one
    overall row labelled ``all_label`` (a rollup, one pass)."""
    correct = F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0))
    if by is None:
        return df.agg(F.count(F.lit(1)).alias("rows"), correct.alias("accuracy")).withColumn(
            "error", 1 - F.col("accuracy"))
    res = df.rollup(by).agg(F.count(F.lit(1)).alias("rows"), correct.alias("accuracy"),
                            F.grouping(by).alias("_g"))
    return res.select(F.when(F.col("_g") == 1, F.lit(all_label)).otherwise(F.col(by)).alias(by),
                      "rows", "accuracy", (1 - F.col("accuracy")).alias("error"))


def oob_stump_votes(rows: DataFrame, key: str, feature: str, label: str, replicas: int) -> DataFrame:
    """Out-of-bag majority vote of one-split stumps, one per bag: stump r
    predicts 1 when ``feature`` is above bag r's weighted median. Every row
    gets its votes, prediction (ties to 0, NULL without a voter) and ``oob_correct``.

    A row is outside a bag exactly when its weight there is 0, so each row votes
    by itself, given the thresholds (one value per replica)."""
    weighted = rows.select(key, feature, label, bag_weights(key, replicas).alias("_weights"))
    bags = weighted.select(feature, F.posexplode("_weights").alias("replica", "weight")).where("weight > 0")
    thresholds = weighted_median_thresholds(bags, feature).agg(
        F.map_from_entries(F.collect_list(F.struct("replica", "threshold")))).scalar()
    outside = F.filter(F.transform("_weights", lambda w, r: F.when(w == 0, F.col("_thresholds")[r])),
                       lambda t: t.isNotNull())
    voted = (weighted.withColumn("_thresholds", thresholds).withColumn("_voters", outside)
             .withColumn("votes", F.size("_voters"))
             .withColumn("_ones", F.size(F.filter("_voters", lambda t: F.col(feature) > t))))
    prediction = F.when(F.col("votes") > 0, (F.col("_ones") * 2 > F.col("votes")).cast("int"))
    correct = F.when(F.col("prediction").isNotNull(),
                     F.when(F.col("prediction") == F.col(label), 1).otherwise(0))
    return voted.withColumn("prediction", prediction).select(key, "votes", "prediction", correct.alias("oob_correct"))
