"""Short codes for vectors: each part of a vector is replaced by the number of the
nearest entry in a codebook for that part.

Codebooks are fitted by exact k-means. Every batch of vectors is stored as flat
blocks: for each part, its points are sorted along a Hilbert curve and cut into
blocks of neighbours, each with the box around it and the sum of its points. In
every round the distances from a block's box to the entries leave a short list of
entries that may be nearest to one of its points. Only those are compared point by
point. Where one entry is left, the block's stored sum is all that is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from datalathe.llm.sizes import broadcast_if_small
from datalathe.llm.stored import stored
from datalathe.llm.vectors import integer_points, lists, matrix, squares
from datalathe.session import cut_lineage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

_BLOCK = 8


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Where each integer point lies on a Hilbert curve through the box around all
    of them; only the first 63 components count."""
    axes = points[:, :63].astype(np.int64)
    bits = min(16, 63 // axes.shape[1])
    low, high = axes.min(axis=0), axes.max(axis=0)
    x = ((axes - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    # Turn the axes into the curve's own directions, from the coarsest cells to the finest.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    keys = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> level & 1
    return keys


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries may be nearest to a point inside it.

    Each is compared with the entry nearest to the middle of the box. The squared
    distances to both differ most in a corner of the box, so an entry that is
    farther in its best corner is farther everywhere.
    """
    low, high, lengths = low.astype(np.int64), high.astype(np.int64), squares(entries)
    central = squares((low + high)[:, None] - 2 * entries).argmin(axis=1)
    toward = entries[central][:, None] - entries
    corner = np.where(toward > 0, low[:, None], high[:, None])
    return 2 * (corner * toward).sum(axis=2) + lengths - lengths[central][:, None] <= 0


def nearest_entries(points: np.ndarray, allowed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the ``allowed`` entries to each point, the first on ties, and
    its squared distance."""
    codes, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    for code, entry in enumerate(entries):
        rows = np.flatnonzero(allowed[:, code])
        distance = squares(points[rows] - entry)
        closer = distance < best[rows]
        codes[rows[closer]], best[rows[closer]] = code, distance[closer]
    return codes, best


def _blocks(parts: int, width: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            lengths = np.diff(batch["point"].offsets)
            points = np.zeros((n, parts * width), np.int32)
            points[np.arange(parts * width) < lengths[:, None]] = batch["point"].flatten().to_numpy()
            starts, flat = np.arange(0, n, _BLOCK), {c: [] for c in ("points", "places", "low", "high", "sums")}
            for part in np.split(points, parts, axis=1):
                order = np.argsort(hilbert_keys(part), kind="stable")
                part = part[order]
                flat["points"].append(part)
                flat["places"].append(order.astype(np.int32))
                flat["low"].append(np.minimum.reduceat(part, starts))
                flat["high"].append(np.maximum.reduceat(part, starts))
                flat["sums"].append(np.add.reduceat(part.astype(np.int64), starts))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, n], batch["row"]), *[lists(np.concatenate(v, axis=None)[None]) for v in flat.values()]],
                ["rows", *flat])

    return pack


def _parts(batch: pa.RecordBatch, i: int, codebooks: np.ndarray) -> Iterator[tuple]:
    """Of each part of the stored vectors ``i``: entries, points, places, the blocks'
    short lists, sums and lengths."""
    parts, _, width = codebooks.shape
    n = len(batch["rows"][i])
    points, places, low, high, sums = (
        batch[c][i].values.to_numpy().reshape(shape) for c, shape in
        (("points", (parts, n, width)), ("places", (parts, n)), *((c, (parts, -1, width)) for c in ("low", "high", "sums"))))
    lengths = np.diff([*range(0, n, _BLOCK), n])
    for part, entries in enumerate(codebooks):
        yield entries, points[part], places[part], shortlists(low[part], high[part], entries), sums[part], lengths


def _summed(codebooks: np.ndarray) -> Callable:
    """Number and sum of the points nearest to each entry, one row per component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for i in range(len(batch)):
                for part, (entries, points, _, allowed, sums, lengths) in enumerate(_parts(batch, i, codebooks)):
                    decided = allowed.sum(axis=1) == 1
                    whole = allowed[decided].argmax(axis=1)
                    np.add.at(totals[part], whole, sums[decided])
                    np.add.at(counts[part], whole, lengths[decided])
                    left = np.repeat(~decided, lengths)
                    codes, _ = nearest_entries(points[left], np.repeat(allowed[~decided], lengths[~decided], axis=0), entries)
                    counts[part] += np.bincount(codes, minlength=len(entries))
                    for code in np.unique(codes):
                        totals[part, code] += points[left][codes == code].sum(axis=0, dtype=np.int64)
        place = np.arange(codebooks.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(np.repeat(counts, codebooks.shape[2])), pa.array(totals.ravel())], ["place", "n", "total"])

    return add


def _coded(codebooks: np.ndarray) -> Callable:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                n = len(batch["rows"][i])
                codes, errors = np.zeros((n, len(codebooks)), np.uint8), np.zeros(n, np.int64)
                for part, (entries, points, places, allowed, _, lengths) in enumerate(_parts(batch, i, codebooks)):
                    found, distance = nearest_entries(points, np.repeat(allowed, lengths, axis=0), entries)
                    codes[places, part] = found
                    errors[places] += distance
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"][i].values, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], ["row", "code", "error"])

    return code


def fit_codebooks(blocks: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds from ``first``. An
    entry that is nearest to no point stays as it is."""
    codebooks = first
    for _ in range(rounds):
        sums = blocks.mapInArrow(_summed(codebooks), "place int, n long, total long").groupBy("place").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0")
        codebooks = codebooks.copy()
        for r in sums.collect():
            codebooks.flat[r.place] = r.total // r.n
    return codebooks


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                 scale: int = SCALE) -> DataFrame:
    """``vectors`` (vec_id, embedding, label and others) with ``code``, ``error``,
    ``label_error`` and ``codebooks_sha256`` in place of the vector.

    ``code`` has two hex digits for each part, ``error`` is the squared distance to
    the coded vector in steps of 1/``scale`` and ``label_error`` its sum over equal
    labels, NULL being one of them. Rows whose vector is NULL or has a missing or
    infinite component are left out. Where lengths differ or can't be cut into equal
    parts, zeros follow the shorter vectors. Codebooks start with the vectors of the
    smallest vec_ids, so a table with fewer has fewer entries. Ties go to the smaller
    entry; equal vectors have equal codes. Other columns that carry a result's name
    are replaced. An empty table gives no rows.
    """
    added = ["code", "error", "label_error", "codebooks_sha256"]
    points = integer_points(vectors.drop(*added), scale)
    longest = points.agg(F.max(F.size("point"))).first()[0] or 1
    width = -(-longest // parts)
    seeds = points.orderBy(F.col("row.vec_id").asc_nulls_last(), "point").limit(entries).select("point").collect()
    first = np.zeros((len(seeds), parts * width), np.int64)
    for entry, r in zip(first, seeds, strict=True):
        entry[:len(r.point)] = r.point
    first = first.reshape(len(seeds), parts, width).transpose(1, 0, 2)
    schema = StructType([StructField("rows", ArrayType(points.schema["row"].dataType)),
                         *[StructField(c, ArrayType(IntegerType())) for c in ("points", "places", "low", "high")],
                         StructField("sums", ArrayType(LongType()))])
    blocks = stored(points.mapInArrow(_blocks(parts, width), schema), "vector_codes")
    codebooks = fit_codebooks(blocks, first, rounds)
    codes = StructType([points.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    coded = stored(blocks.mapInArrow(_coded(codebooks), codes).select("row.*", "code", "error"), "vector_codes")
    errors = cut_lineage(coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return (coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("_label")))
            .withColumn("codebooks_sha256", F.lit(digest)).select(*vectors.drop("embedding", *added).columns, *added))
