"""Window computations, top-k and ranked selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(order: Sequence[str]) -> list[Column]:
    """``["-trips", "id"]`` to descending ``trips`` then ascending ``id``;
    NULLs sort last either way."""
    out = []
    for o in order:
        if o.startswith("-"):
            out.append(F.col(o[1:]).desc_nulls_last())
        else:
            out.append(F.col(o).asc_nulls_last())
    return out


def top_k(df: DataFrame, order: Sequence[str], k: int, rank_name: str | None = "rank") -> DataFrame:
    """First ``k`` rows in the given order, with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so nothing near the input size moves.
    """
    top = df.orderBy(*order_columns(order)).limit(k)
    if rank_name is None:
        return top
    w = Window.orderBy(*order_columns(order))
    return top.withColumn(rank_name, F.row_number().over(w))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int,
                  rank_name: str = "rank") -> DataFrame:
    """The ``n`` first rows of each group. ``row_number() <= n`` lets Spark
    insert a partial window-group limit before the shuffle, so a hot group
    sends only ``n`` rows per partition."""
    w = Window.partitionBy(*group).orderBy(*order_columns(order))
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def top_items_per_group(df: DataFrame, group: str, item: str, quantity: str, exclude: Column | None,
                        n: int = 5, quantity_name: str = "quantity") -> DataFrame:
    """Drop excluded rows, sum repeated items, keep the ``n`` largest per group
    (ties by item ascending)."""
    rows = df if exclude is None else df.filter(~exclude)
    summed = (rows.filter(F.col(item).isNotNull()).groupBy(group, item)
              .agg(F.sum(quantity).cast("long").alias(quantity_name)))
    return top_per_group(summed, [group], ["-" + quantity_name, item], n)


def top_locations(trips: DataFrame, key: str, k: int = 5, name: str = "trips") -> DataFrame:
    """Most frequent values of ``key``; the lower id wins ties."""
    counts = trips.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return top_k(counts, ["-" + name, key], k)


def top_routes(trips: DataFrame, src: str, dst: str, k: int = 5, name: str = "trips") -> DataFrame:
    """Most frequent directed pairs; ties by source, then destination."""
    counts = trips.groupBy(src, dst).agg(F.count(F.lit(1)).alias(name))
    return top_k(counts, ["-" + name, src, dst], k)


def endpoint_activity(trips: DataFrame, src: str, dst: str, k: int = 3, how: str = "inner",
                      key_name: str = "location_id") -> DataFrame:
    """Pickups plus drop-offs per location, top ``k`` by activity (lower id on
    ties). ``how="inner"`` keeps only locations seen at both ends; ``"full"``
    keeps one-sided ones too. One pass: each row is exploded to its two ends
    and counted in a single aggregate."""
    ends = trips.select(F.inline(F.array(
        F.struct(F.col(src).alias(key_name), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col(dst).alias(key_name), F.lit(0).alias("p"), F.lit(1).alias("d")))))
    per = (ends.filter(F.col(key_name).isNotNull()).groupBy(key_name)
           .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs")))
    if how == "inner":
        per = per.filter((F.col("pickups") > 0) & (F.col("dropoffs") > 0))
    per = per.withColumn("activity", F.col("pickups") + F.col("dropoffs"))
    return top_k(per, ["-activity", key_name], k)


def running_total(per_period: DataFrame, order: str, value: str, by: Sequence[str] = (),
                  between: tuple[int, int] | None = None, name: str = "running_total") -> DataFrame:
    """Cumulative sum over all earlier periods (pass already aggregated rows:
    one per period). The display range ``between`` applies afterwards."""
    w = (Window.partitionBy(*by) if by else Window).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = per_period.withColumn(name, F.sum(value).over(w))
    if between is not None:
        out = out.filter(F.col(order).between(between[0], between[1]))
    return out


def stack_offsets(per_layer: DataFrame, group: str, series: str, value: str,
                  layers: Sequence[str]) -> DataFrame:
    """Lower and upper bound of each layer stacked in the given order, with the
    group total. Missing layers count as zero. The layers are pivoted into
    columns so the bounds are plain column arithmetic, then unpivoted."""
    wide = (per_layer.groupBy(group).pivot(series, list(layers)).agg(F.first(value))
            .na.fill(0, subset=list(layers)))
    structs, running = [], F.lit(0).cast("long")
    total = None
    for layer in layers:
        v = F.col(f"`{layer}`").cast("long")
        total = v if total is None else total + v
    for layer in layers:
        v = F.col(f"`{layer}`").cast("long")
        structs.append(F.struct(F.lit(layer).alias(series), v.alias(value),
                                running.alias("lower"), (running + v).alias("upper"),
                                total.alias("total")))
        running = running + v
    return wide.select(group, F.inline(F.array(*structs)))
