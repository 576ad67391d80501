"""Near-duplicate documents: SetSketch registers find candidates, full shingle
sets confirm them.

Each document's set of five-word shingles gets ``REGISTERS`` registers. A
register holds the smallest of exponentially distributed hashes on a geometric
scale, cut off at both ends, so registers of parts merge by their maximum and
similar sets agree in most of them. Bands of equal registers propose pairs, a
likelihood over all registers judges them, and only pairs whose full sets reach
the threshold are linked.

Most links are found by comparing the documents of a band with one centre, so large
groups stay linear. What these links leave apart is then compared in blocks inside
tasks, the closest first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datalathe.llm.components import connected_components
from datalathe.llm.sizes import broadcast_if_small
from datalathe.llm.words import mix, shingle_set
from datalathe.session import cut_lineage

REGISTERS = 200
BAND_ROWS = 5
BASE = 1.02
SIMILARITY_PERCENT = 75

_SCALE = 1200
_CHUNK = 1 << 15
_BLOCK = 1000
#: Equal registers below which the likelihood rules the threshold out for any sizes.
_FEWEST_EQUAL = 110
_FACTORS = np.random.default_rng(5).integers(1, 2**31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(6).integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty shingle set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), _CHUNK):
        hashed = keys[start:start + _CHUNK] * _FACTORS + _SHIFTS
        np.minimum(least, hashed.min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    levels = np.floor(_SCALE / 4 - np.log(exponential) / np.log(BASE))
    return np.clip(levels, 0, 2 * _SCALE).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``BAND_ROWS`` registers."""
    rows = sketch.reshape(-1, BAND_ROWS).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def plausible(sketch_a: np.ndarray, sketch_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              similarity: float = SIMILARITY_PERCENT / 100) -> np.ndarray:
    """Joint likelihood estimate of the similarity of each pair, or -1 where
    reaching ``similarity`` is out of the question.

    Registers that are greater in one sketch, greater in the other or equal have
    known odds for given sizes and similarity. A pair is given up only if its
    sizes rule the threshold out or the threshold is e^9 times less likely than
    the best estimate.
    """
    if not len(size_a):
        return np.zeros(0)
    more = (sketch_a > sketch_b).sum(axis=1)[:, None]
    less = (sketch_a < sketch_b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    limit = np.minimum(u / (1 - u), (1 - u) / u)
    grid = np.concatenate([np.linspace(0, 1, 41), [similarity]])[None, :] * np.ones_like(u)
    grid = np.minimum(grid, limit)

    def odds(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    p, q = odds(u - (1 - u) * grid), odds(1 - u - u * grid)
    likelihood = (more * np.log(p) + less * np.log(q)
                  + (REGISTERS - more - less) * np.log(np.maximum(1 - p - q, 1e-9)))
    best = likelihood.argmax(axis=1)
    estimate = grid[np.arange(len(best)), best]
    kept = (limit[:, 0] >= similarity - 1e-9) & (
        (estimate >= similarity) | (likelihood[:, -1] >= likelihood.max(axis=1) - 9))
    return np.where(kept, estimate, -1.0)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted shingle sets reach the threshold."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared)


def _fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            shingles = shingle_set(text)
            if len(shingles):
                sketch = registers(shingles)
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             sketch.tobytes()))
            else:
                rows.append((doc_id, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "sketch"])


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = [band_keys(np.frombuffer(s, np.uint16)) for s in batch["sketch"]]
        if keys:
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), len(keys[0])),
                                "band": np.concatenate(keys)})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})


def _judge(pairs: pd.DataFrame, sides: pd.DataFrame) -> pd.DataFrame:
    sketches = np.frombuffer(b"".join(sides["sketch"]), np.uint16).reshape(-1, REGISTERS)
    sizes, places = sides["n_shingles"].to_numpy(float), pd.Index(sides["doc_id"])
    estimates = [np.zeros(0)]
    for start in range(0, len(pairs), _CHUNK):
        part = pairs.iloc[start:start + _CHUNK]
        a, b = places.get_indexer(part["a"]), places.get_indexer(part["b"])
        estimates.append(plausible(sketches[a], sketches[b], sizes[a], sizes[b]))
    pairs = pairs[["a", "b"]].assign(estimate=np.concatenate(estimates))
    return pairs[pairs["estimate"] >= 0]


def _confirm(pairs: pd.DataFrame, sides: pd.DataFrame) -> pd.DataFrame:
    sets = {d: np.frombuffer(s, np.uint64) for d, s in zip(sides["doc_id"], sides["shingles"], strict=True)}
    return pairs.loc[[similar(sets[a], sets[b]) for a, b in zip(pairs["a"], pairs["b"], strict=True)], ["a", "b"]]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document with the size of its shingle set and its component.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links reach, its own included) and ``kept`` (true
    for the document that carries its component's id). Texts that are NULL,
    empty or blank have no shingles, link with nothing and are kept. Rows that
    repeat a doc_id count as copies; a row without a doc_id links with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = cut_lineage(docs.mapInPandas(
        _fingerprint, "doc_id long, n_shingles long, set_key binary, sketch binary"))
    sets = cut_lineage(prints.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
                       .agg(F.min("doc_id").alias("a"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    sketches = sets.select(F.col("a").alias("doc_id"), "n_shingles", "sketch")
    shared = _shared_bands(sketches)
    ids = _blocks(shared)
    members = broadcast_if_small(ids)
    sketches = _one_per_id(sketches.join(members, "doc_id").drop("block"), ids)
    texts = _one_per_id(docs.join(members, "doc_id").select("doc_id", "text").mapInPandas(_sets, "doc_id long, shingles binary"), ids)

    near = _candidates(shared.selectExpr("doc_id AS a", "centre AS b"), sketches, members)
    links = cut_lineage(_linked(_closest(near, 3), texts, members))
    groups = cut_lineage(connected_components(links))
    more = cut_lineage(_family_links(shared, groups, sketches, texts))
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    components = sets.join(groups.withColumnRenamed("node", "a"), "a", "left").select(
        "set_key", F.coalesce("component", "a").alias("component"))
    return (prints.select("doc_id", "n_shingles", "set_key").join(components, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _family_links(shared: DataFrame, groups: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents that share a band but not yet a component.

    Components that meet in some band form a family, and every document outside the
    largest component of its family is compared with all others in it. Documents
    travel in blocks, so a large family spreads over many tasks and no pair of its
    documents is ever a row.
    """
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    placed = cut_lineage(placed.join(split.drop("most"), "band").select("doc_id", "component", "least").distinct())
    families = cut_lineage(connected_components(placed.selectExpr("component AS a", "least AS b")))
    placed = placed.select("doc_id", "component").distinct().join(families.toDF("component", "family"), "component")

    sizes = cut_lineage(placed.groupBy("family", "component").agg(F.count("*").alias("n")))
    sizes = sizes.groupBy("family").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
    sizes = sizes.select("family", F.ceil(F.col("n") / _BLOCK).alias("blocks"), F.col("largest.component").alias("largest"),
                         F.ceil((F.col("n") - F.col("largest.n")) / _BLOCK).alias("outside"))

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(of))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    placed = cut_lineage(placed.join(sizes, "family"))
    partners = placed.select("doc_id", "component", "family", every("outside").alias("row"), part("blocks").alias("column"), F.lit(False).alias("asks"))
    asking = placed.where("component <> largest").select(
        "doc_id", "component", "family", part("outside").alias("row"), every("blocks").alias("column"), F.lit(True).alias("asks"))
    cells = partners.unionByName(asking).join(sketches.join(texts, "doc_id"), "doc_id")
    return cells.groupBy("family", "row", "column").applyInPandas(_compare_all, "a long, b long").distinct()


def _compare_all(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of the asking documents with any other, as far as they join components."""
    asking, partners = rows[rows["asks"]], rows[~rows["asks"]]
    sketches = np.frombuffer(b"".join(partners["sketch"]), np.uint16).reshape(-1, REGISTERS)
    ids, sizes, shingles = (partners[c].to_numpy() for c in ("doc_id", "n_shingles", "shingles"))
    joined = {c: c for c in rows["component"]}

    def root(component: int) -> int:
        while joined[component] != component:
            joined[component] = component = joined[joined[component]]
        return component

    links = []
    for one in asking.itertuples():
        sketch = np.frombuffer(one.sketch, np.uint16)
        close = np.flatnonzero((sketches == sketch).sum(axis=1) >= _FEWEST_EQUAL)
        close = close[ids[close] != one.doc_id]
        estimates = plausible(np.broadcast_to(sketch, (len(close), REGISTERS)), sketches[close],
                              np.full(len(close), float(one.n_shingles)), sizes[close].astype(float))
        own = np.frombuffer(one.shingles, np.uint64)
        for n in close[np.argsort(-estimates, kind="stable")[:(estimates >= 0).sum()]]:
            here, there = root(one.component), root(partners["component"].iat[n])
            if here != there and similar(own, np.frombuffer(shingles[n], np.uint64)):
                joined[here] = there
                links.append((one.doc_id, ids[n]))
    return pd.DataFrame(links, columns=["a", "b"])


def _one_per_id(payload: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored ``payload`` with one row per doc_id; shuffled only if some id repeats."""
    payload = cut_lineage(payload)
    return payload if payload.count() == ids.count() else cut_lineage(payload.dropDuplicates(["doc_id"]))


def _blocks(shared: DataFrame) -> DataFrame:
    """(doc_id, block): blocks of about ``_BLOCK`` documents that keep similar ones together.

    Documents whose bands lead to the same smallest doc_id share a block; where
    these are more than ``_BLOCK``, they are dealt into several.
    """
    homes = cut_lineage(shared.groupBy("doc_id").agg(F.min("least").alias("home")))
    sizes = homes.groupBy("home").agg(F.ceil(F.count("*") / _BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    blocks = F.lit(max(1, homes.count() // _BLOCK))
    return cut_lineage(homes.join(sizes, "home").select("doc_id", F.pmod(F.xxhash64("home", part), blocks).alias("block")))


def _shared_bands(sketches: DataFrame) -> DataFrame:
    """(band, centre, least, doc_id) of every band key that two or more documents
    share; ``least`` is the smallest doc_id in the band."""
    bands = sketches.select("doc_id", "sketch").mapInPandas(_bands, "doc_id long, band long").repartition("band")
    centres = (bands.groupBy("band")
               .agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre"),
                    F.min("doc_id").alias("least"))
               .where("n > 1").drop("n"))
    return cut_lineage(bands.join(centres, "band"))


def _closest(pairs: DataFrame, most: int) -> DataFrame:
    """For each ``a`` its ``most`` pairs with the highest estimates."""
    order = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def _candidates(pairs: DataFrame, sketches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct pairs whose sketches leave the threshold possible."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    return _compared(pairs, sketches, blocks, _judge, "a long, b long, estimate double")


def _linked(pairs: DataFrame, texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    return _compared(pairs, texts, blocks, _confirm, "a long, b long")


def _compared(pairs: DataFrame, payload: DataFrame, blocks: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Apply ``compare`` to pairs and what it needs to know of their documents.

    The pairs between two blocks are compared together. A document's payload thus
    travels once for each block it is compared with, not once for each pair, and
    most partners are in its own block.
    """
    pairs = pairs.select("a", "b")
    for x in "ab":
        pairs = pairs.join(blocks.select(F.col("doc_id").alias(x), F.col("block").alias(f"block_{x}")), x)
    pairs = cut_lineage(pairs)
    needed = pairs.select(F.col("block_a").alias("side_a"), F.col("block_b").alias("side_b"),
                          F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return (pairs.groupBy("block_a", "block_b")
            .cogroup(needed.join(payload, "doc_id").groupBy("side_a", "side_b")).applyInPandas(compare, schema))
