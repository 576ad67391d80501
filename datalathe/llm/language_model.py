"""A hierarchical Pitman-Yor language model over words, with a spelling model below.

Every word is a context with a restaurant of its own, where the words that follow it
sit. All of these share one parent, the restaurant of single words, to which each of
their tables sends one customer. Seatings are drawn for frequent contexts; in the
restaurants of rarer ones each word has one table, as in interpolated Kneser-Ney
smoothing. The parent's tables are served by the spelling model, a hierarchy of restaurants
over bytes: every context of up to four bytes is a restaurant, and contexts that
differ only in their first byte share a parent, one byte shorter.
Seatings are drawn by Gibbs sampling: all customers of a dish leave a restaurant
and sit down again, one after another, given everyone else. Predictive
probabilities are averaged over several seatings. All words that training hasn't
seen together get what the known words leave over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datalathe.llm.packing import pack, steps, unpack
from datalathe.llm.stored import scratch, stored
from datalathe.llm.words import words

CONTEXT = 4
BURN_IN = 2
SAMPLES = 4
#: Seatings are drawn for the restaurant of a word that makes up at least one in this many tokens.
FREQUENT = 4000
#: A word that makes up at least one in this many tokens is known to every task.
COMMON = 2_000_000
#: So many probabilities, of words alone and after contexts, are known to every task at most.
SHARED = 4_000_000
RUN_WORDS = 1_000_000
END = b"\n"

_SLICE = 1_000_000
_GROUP = 300_000
_HELD_WORDS = 500_000
_LOT = 200_000
_STRENGTH = 0.5
_BYTE = np.uint64(8)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Words and pairs are dealt into parts of about so many training tokens by all but this many bits of their keys.
_PART = 2_000_000
_REST = 52
_MESSAGE = "run long, kind string, part long, share long, data binary"
_NAMES = ["run", "kind", "part", "share", "data"]
_MERGED = ["key", "contexts", "following", "kept", "repeated", "part", "data", "once", "twice"]


def _keys(spellings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word and the space after it, packed into an integer with
    the four bytes before it, and where each word starts; a word is preceded by spaces."""
    raw = np.frombuffer(b"".join(b" " * CONTEXT + w + b" " for w in spellings), np.uint8)
    keys = np.zeros(len(raw) - CONTEXT, np.uint64)
    for i in range(CONTEXT + 1):
        keys = (keys << _BYTE) | raw[i:len(keys) + i]
    lengths = np.array([len(w) + 1 for w in spellings])
    starts = np.cumsum(lengths) - lengths
    first = np.repeat(np.arange(len(lengths)) * CONTEXT, lengths)
    return keys[np.arange(len(first)) + first], starts


def _tokens(text: str | None) -> list[bytes]:
    """The words of a text and its end."""
    return [*words(text), END]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            found.update(_tokens(text))
            if len(found) > _HELD_WORDS:
                yield pd.DataFrame(found.items(), columns=["word", "n"])
                found.clear()
    yield pd.DataFrame(found.items(), columns=["word", "n"])


def _key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _token_runs(batches: Iterator[pd.DataFrame], run_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of texts with about ``run_words`` tokens: the texts' rows and numbers of tokens, and all tokens' hashes."""
    def hashed(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
        texts = [_tokens(t) for t in rows["text"]]
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), np.uint64)
        return rows["row"].to_numpy(), np.array([len(t) for t in texts]), (hashes ^ np.uint64(1 << 63)).view(np.int64)

    held, size = [], 0
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // _SLICE
        for _, rows in batch.groupby(part, sort=False):
            held.append(hashed(rows))
            size += len(held[-1][2])
            if size >= run_words:
                run, held, size = tuple(map(np.concatenate, zip(*held, strict=True))), [], 0
                yield run
                del run
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _distinct_pairs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a token and the one before it: each token's pair, each pair's word and the word before.

    Every text ends with an end, so the token before is the one after which a text begins, too."""
    codes, pairs = pd.factorize(np.roll(places, 1).astype(np.int64) << 32 | places)
    return codes, pairs & 0xFFFFFFFF, pairs >> 32


def _rare_pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One key for each pair of hashes; its first bits are the context's, so that they have the same part."""
    return contexts >> _REST << _REST | (words ^ contexts << 1) & ((1 << _REST) - 1)


def _parts(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Where the keys of each of ``parts`` equal ranges stand among sorted ``keys``."""
    ends = np.searchsorted(((keys >> _REST) + (1 << 63 - _REST)) * parts >> 64 - _REST, np.arange(parts + 1))
    return ((i, slice(ends[i], ends[i + 1])) for i in range(parts) if ends[i] < ends[i + 1])


def _following(frequent: pd.Index, parts: int) -> Callable:
    """Count which words follow which; a text begins after an end. Pairs after rarer contexts
    are dealt by their context, the others by their word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, tokens in _token_runs(batches, RUN_WORDS):
            places, vocabulary = pd.factorize(tokens)
            codes, word, before = _distinct_pairs(places)
            n, context = np.bincount(codes), frequent.get_indexer(vocabulary)[before]
            for rare, owner, other in ((True, vocabulary[before], vocabulary[word]), (False, vocabulary[word], context)):
                chosen = np.flatnonzero((context < 0) == rare)
                chosen = chosen[np.argsort(owner[chosen])]
                owner, other, counts = owner[chosen], other[chosen].astype(np.int64), n[chosen]
                yield pd.DataFrame([(rare, i, pack(steps(owner[at]), other[at], counts[at])) for i, at in _parts(owner, parts)],
                                   columns=["rare", "part", "data"])

    return count


def _merged(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of equal pairs of one part.

    After frequent contexts: each word's contexts and counts. After rarer ones: what
    repeated pairs have beyond one, by word and by context, and all pairs in one row."""
    owner, other, n = map(np.concatenate, zip(*((np.cumsum(o), w, c) for o, w, c in map(unpack, blocks["data"])), strict=True))
    order = np.lexsort((other, owner))
    owner, other = owner[order], other[order]
    first = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(other) != 0)))
    owner, other, n = owner[first], other[first], np.add.reduceat(n[order], first)
    if not key[0]:
        starts = np.flatnonzero(np.append(True, np.diff(owner) != 0))
        return _merged_rows(key=owner[starts], contexts=_split(other.astype(np.int16), starts), following=_split(n, starts))
    again = np.flatnonzero(n > 1)
    more = pd.concat([pd.DataFrame({"key": other[again], "kept": n[again] - 1, "repeated": 0}),
                      pd.DataFrame({"key": owner[again], "kept": 0, "repeated": n[again] - 1})]).groupby("key", as_index=False).sum()
    pairs = _rare_pair_keys(owner, other)
    order = np.argsort(pairs)
    return pd.concat([_merged_rows(**more), _merged_rows(
        part=[key[1]], data=[pack(steps(pairs[order]), n[order])], once=[(n == 1).sum()], twice=[(n == 2).sum()])])


def _split(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The bytes of ``values`` from each start to the next one."""
    data, ends = values.tobytes(), [*(starts * values.itemsize), values.nbytes]
    return [data[a:b] for a, b in pairwise(ends)]


def _merged_rows(**columns) -> pd.DataFrame:
    return pd.DataFrame({c: columns.get(c) for c in _MERGED}, dtype=object)


def _pairs(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in blocks:
        for data in block["data"]:
            keys, n = unpack(data)
            yield pd.DataFrame({"pair": np.cumsum(keys), "n": n})


def _spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            codes, found = pd.factorize(_keys(list(batch["word"]))[0])
            yield pd.DataFrame({"key": found.view(np.int64), "n": np.bincount(codes)})


def tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables when ``customers`` of one byte sit down one after another.

    Each opens a table with weight ``opening`` or joins one with the weight of
    those seated less the discounts. Long queues sit down in growing parties.
    """
    result = np.minimum(customers, 1).astype(float)
    active = np.flatnonzero(customers > 1)
    seated = 1.0
    while len(active):
        party = np.minimum(customers[active] - seated, max(1, seated // 8)).astype(np.int64)
        joining = np.maximum(seated - discount * result[active], 1e-9)
        result[active] += rng.binomial(party, opening[active] / (opening[active] + joining))
        seated += max(1, seated // 8)
        active = active[customers[active] > seated]
    return result


def sample_restaurants(keys: np.ndarray, counts: np.ndarray, longest: int, shortest: int, base: np.ndarray,
                       seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Averaged restaurants for contexts of ``longest`` to ``shortest`` bytes.

    ``base`` has the probability of each byte after the one-byte context before
    it (65,536 values). Returns for each of the distinct ``keys`` what its last byte
    gets from these restaurants and the share that they leave to shorter contexts;
    then the mean tables of the shortest contexts, each at the first key it serves.
    """
    rng = np.random.default_rng(seed)
    levels, child = [], keys
    for m in range(longest, shortest - 1, -1):
        own, up = np.unique(child & np.uint64((1 << 8 * (m + 1)) - 1), return_inverse=True)
        contexts, room = np.unique(own >> _BYTE, return_inverse=True)
        levels.append({"keys": own, "from": up, "contexts": contexts, "room": room,
                       "tables": np.ones(len(own)), "own": 0.0, "left": 0.0})
        child = own
    top = np.bincount(levels[0]["from"], counts, len(levels[0]["keys"]))
    ground = base[(levels[-1]["keys"] & np.uint64(0xFFFF)).astype(np.int64)]
    mean_tables = np.zeros(len(ground))
    for sweep in range(BURN_IN + SAMPLES):
        above = ground
        for place in range(len(levels) - 1, -1, -1):
            level = levels[place]
            customers = top if place == 0 else np.bincount(
                level["from"], levels[place - 1]["tables"], len(level["keys"]))
            once, twice = (customers == 1).sum(), (customers == 2).sum()
            discount = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))
            rooms = len(level["contexts"])
            opened = np.bincount(level["room"], level["tables"], rooms)
            level["tables"] = tables(customers, (_STRENGTH + discount * opened)[level["room"]] * above, discount, rng)
            opened = np.bincount(level["room"], level["tables"], rooms)
            total = _STRENGTH + np.bincount(level["room"], customers, rooms)
            own = (customers - discount * level["tables"]) / total[level["room"]]
            left = (_STRENGTH + discount * opened) / total
            if sweep >= BURN_IN:
                level["own"] += own / SAMPLES
                level["left"] += left / SAMPLES
            if place:
                above = (own + left[level["room"]] * above)[level["from"]]
        if sweep >= BURN_IN:
            mean_tables += levels[-1]["tables"] / SAMPLES
    own, left, served = 0.0, 1.0, np.arange(len(keys))
    for level in reversed(levels):
        leaves = level["left"][level["room"]]
        own, left = (level["own"] + leaves * own)[level["from"]], (leaves * left)[level["from"]]
    for level in levels:
        served = level["from"][served]
    sent = np.zeros(len(keys))
    sent[np.unique(served, return_index=True)[1]] = mean_tables
    return own, left, sent


@dataclass(frozen=True)
class LanguageModel:
    """What is known of each word (hash, count, probability, what it gets from the
    restaurants of its frequent ``contexts``, and the share that its own restaurant leaves
    to single words if it is a rarer context) and what all texts share: training tokens,
    distinct tokens, an unknown word's probability, the number of each frequent context
    and the share that its restaurant leaves. ``blocks`` counts the words after each rarer
    context, packed in ``parts``, and ``discount`` is what each of these pairs leaves to
    single words."""

    words: DataFrame
    tokens: int
    vocabulary: int
    unknown: float
    contexts: dict[bytes, int]
    left: np.ndarray
    blocks: DataFrame
    parts: int
    discount: float

    @property
    def pairs(self) -> DataFrame:
        """(pair, n): key and count of each pair of a rarer context and a word after it."""
        return self.blocks.mapInPandas(_pairs, "pair long, n long")


def _after_one(pairs: pd.DataFrame) -> np.ndarray:
    """The probability of each byte after the one before it, at most 65,536 of them."""
    keys, result = pairs["pair"].to_numpy(np.uint64), np.zeros(65536)
    own, left, _ = sample_restaurants(keys, pairs["n"].to_numpy(float), 1, 0, np.full(65536, 1 / 256))
    result[keys.astype(np.int64)] = own + left / 256
    return result


def _after_frequent(words: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent contexts of all ``words``, side by side, and how often each word follows them."""
    contexts, following = (b"".join(filter(None, words[c])) for c in ("contexts", "following"))
    return np.frombuffer(contexts, np.int16).astype(int), np.frombuffer(following, np.int64).astype(float)


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each frequent context's customers, its words, and those seen there once and twice."""
    for batch in batches:
        context, n = _after_frequent(batch)
        sums = {c: np.bincount(context, v) for c, v in (("n", n), ("words", n > 0), ("once", n == 1), ("twice", n == 2))}
        yield pd.DataFrame({"context": np.arange(len(sums["n"])), **sums})


@dataclass(frozen=True)
class _Seating:
    """Discounts and totals of the restaurant of single words and of those of the contexts."""

    discount: float
    customers: float
    tables: float
    next_discount: float
    next_customers: np.ndarray
    next_tables: np.ndarray
    rare_discount: float

    def seat(self, batch: pd.DataFrame, draws: int) -> tuple[np.ndarray, ...]:
        """Seat the words of ``batch`` ``draws`` times. Returns, as means: customers,
        tables and probability of each word, then context, word, customers and tables
        of each word in each context."""
        # Rarer contexts send one customer for all that follow them with the same word.
        n, spelling = (batch["n"] - batch["kept"]).to_numpy(float), batch["spelling"].to_numpy()
        word = np.repeat(np.arange(len(n)), [len(c or b"") // 2 for c in batch["contexts"]])
        context, following = _after_frequent(batch)
        rng = np.random.default_rng(abs(int(n.sum())) + draws)
        total, left = _STRENGTH + self.customers, _STRENGTH + self.discount * self.tables
        opening = _STRENGTH + self.next_discount * self.next_tables[context]
        customers, seats, means = n, np.minimum(n, 1.0), np.zeros((3, len(n)))
        next_seats = np.zeros(len(following))
        for _ in range(draws):
            chance = np.maximum(customers - self.discount * seats, 0.0) / total + left / total * spelling
            sent = tables(following, opening * chance[word], self.next_discount, rng)
            customers = n - np.bincount(word, following - sent, len(n))
            seats = tables(customers, left * spelling, self.discount, rng)
            chance = np.maximum(customers - self.discount * seats, 0.0) / total + left / total * spelling
            means += np.array([customers, seats, chance]) / draws
            next_seats += sent / draws
        return *means, context, word, following, next_seats

    def totals(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Customers and tables per context after one seating; those of single words are context -1."""
        sums = np.zeros((2, len(self.next_tables) + 1))
        for batch in batches:
            customers, seats, _, context, _, following, next_seats = self.seat(batch, 1)
            for row, single, pairs in ((0, customers, following), (1, seats, next_seats)):
                sums[row] += np.bincount(context, pairs, sums.shape[1])
                sums[row, -1] += single.sum()
        yield pd.DataFrame({"context": [*range(len(self.next_tables)), -1], "customers": sums[0], "tables": sums[1]})

    def predictive(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each word's probability, and what it gets from its contexts beyond that."""
        for batch in batches:
            if len(batch):
                _, _, chance, context, word, following, next_seats = self.seat(batch, SAMPLES)
                own = np.maximum(following - self.next_discount * next_seats, 0.0) / (_STRENGTH + self.next_customers[context])
                ends = np.searchsorted(word, np.arange(1, len(batch)))
                leaves = (_STRENGTH + self.rare_discount * (batch["n"] - batch["repeated"])) / (_STRENGTH + batch["n"])
                yield pd.DataFrame({
                    "key": batch["key"], "n": batch["n"], "chance": chance, "leaves": leaves,
                    "contexts": [c.tobytes() for c in np.split(context.astype(np.int16), ends)],
                    "own": [c.tobytes() for c in np.split(own.astype(np.float32), ends)]})


def _discount(once: int, twice: int) -> float:
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))


def _taken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The share of each context's restaurant that known words take."""
    for batch in batches:
        context, own = np.frombuffer(b"".join(batch["contexts"]), np.int16), np.frombuffer(b"".join(batch["own"]), np.float32)
        sums = np.bincount(context, own)
        yield pd.DataFrame({"context": np.arange(len(sums)), "own": sums})


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every text of ``docs``; NULL and blank texts count as an end alone.
    Without any text, every token is unknown."""
    with scratch(docs.sparkSession, "language_model") as keep:
        return _fit(docs, keep)


def _fit(docs: DataFrame, keep: Callable) -> LanguageModel:
    counts = keep(docs.select("text").mapInPandas(_count, "word binary, n long")
                  .groupBy("word").agg(F.sum("n").alias("n")))
    columns = "key long, n long, chance double, leaves double, contexts binary, own binary"
    tokens, vocabulary = counts.agg(F.sum("n"), F.count("*")).first()
    if not vocabulary:
        spark = docs.sparkSession
        return LanguageModel(spark.createDataFrame([], columns), 0, 0, 1.0, {}, np.ones(1),
                             spark.createDataFrame([], "part long, data binary"), 1, 0.5)
    frequent = counts.where(F.col("n") * FREQUENT >= tokens).orderBy(F.desc("n"), "word").select("word").collect()
    contexts = {bytes(r.word): i for i, r in enumerate(frequent)}
    parts = min(1 + tokens // _PART, 1 << 64 - _REST)
    merged = keep(
        docs.select(F.lit(0).alias("row"), "text")
        .mapInPandas(_following(_hashes(contexts), parts), "rare boolean, part int, data binary")
        .groupBy("rare", "part").applyInPandas(_merged, "key long, contexts binary, following binary, kept long, "
                                               "repeated long, part long, data binary, once long, twice long"))
    after = merged.where("contexts IS NOT NULL").select("key", "contexts", "following")
    again = merged.where("kept IS NOT NULL").groupBy("key").agg(F.sum("kept").alias("kept"), F.sum("repeated").alias("repeated"))
    words = keep(_with_spelling(counts, keep).join(after, "key", "left").join(again, "key", "left").select(
        "key", "n", "spelling", "contexts", "following",
        F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("repeated", F.lit(0)).alias("repeated")))

    def seen(n: Column) -> list[Column]:
        return [F.count_if(n == 1), F.count_if(n == 2)]

    sent = F.col("n") - F.col("kept")
    customers, *few = words.agg(F.sum(sent), *seen(sent)).first()
    rare_discount = _discount(*merged.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice"))).first())
    sizes = words.select("contexts", "following").mapInPandas(_sizes, "context int, n double, words double, once double, twice double")
    sizes = sizes.groupBy("context").agg(*(F.sum(c).alias(c) for c in ("n", "words", "once", "twice"))).toPandas()
    sizes = sizes.set_index("context").reindex(range(len(contexts)), fill_value=0)
    seating = _Seating(_discount(*few), float(customers), float(vocabulary), _discount(sizes["once"].sum(), sizes["twice"].sum()),
                       sizes["n"].to_numpy(float), sizes["words"].to_numpy(float), rare_discount)
    for _ in range(BURN_IN):
        totals = words.mapInPandas(seating.totals, "context int, customers double, tables double").groupBy("context").agg(
            F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toPandas().set_index("context").sort_index()
        seating = replace(seating, customers=float(totals["customers"].get(-1)), tables=float(totals["tables"].get(-1)),
                          next_tables=totals["tables"].drop(-1).to_numpy())
    known = stored(words.mapInPandas(seating.predictive, columns), "language_model")
    taken = known.select("contexts", "own").mapInPandas(_taken, "context int, own double").groupBy("context").agg(F.sum("own").alias("own"))
    left = np.ones(len(contexts) + 1)
    for r in taken.collect():
        left[r.context] -= r.own
    unknown = max(1.0 - known.agg(F.sum("chance")).first()[0], 0.5 / (tokens + vocabulary))
    blocks = stored(merged.where("data IS NOT NULL").select("part", "data"), "language_model")
    return LanguageModel(known, tokens, vocabulary, float(unknown), contexts, left, blocks, parts, rare_discount)


def _hashes(contexts: dict[bytes, int]) -> pd.Index:
    return pd.Index([_key(w) for w in contexts], dtype=np.int64)


def _with_spelling(counts: DataFrame, keep: Callable) -> DataFrame:
    """(key, n, spelling): hash, count and probability of the spelling of each word.

    The spelling model learns from each distinct word once. Contexts with the same
    last two bytes are sampled together; only those of at most one byte, whose
    number is bounded, are sampled on the driver. Words are packed in lots, and each
    lot looks up only the bytes that it holds, so no process ever has all restaurants.
    """
    grams = keep(counts.mapInPandas(_spell, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    pair = F.col("key").bitwiseAND(0xFFFF).alias("pair")
    base = _after_one(grams.groupBy(pair).agg(F.sum("n").alias("n")).toPandas())

    def sampled(rows: pd.DataFrame) -> pd.DataFrame:
        own, left, sent = sample_restaurants(
            rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy(float), CONTEXT, 2, base)
        return pd.DataFrame({"key": rows["key"], "own": own, "left": left, "sent": sent})

    # The two bytes before the predicted one, spread out; whole subtrees share them.
    family = F.shiftright("key", 8).bitwiseAND(0xFFFF) * 40503 % 65537
    groups = F.pmod(family, F.lit(1 + grams.count() // _GROUP)).alias("part")
    rows = keep(grams.groupBy(groups).applyInPandas(sampled, "key long, own double, left double, sent double"))
    after_one = _after_one(rows.groupBy(pair).agg(F.sum("sent").alias("n")).toPandas())
    lots = keep(counts.mapInPandas(_lots, "data binary, grams array<long>")
                .withColumn("lot", F.monotonically_increasing_id()))
    found = lots.select(F.col("lot").alias("holder"), F.posexplode("grams").alias("place", "key")).join(rows.drop("sent"), "key")
    return lots.drop("grams").groupBy("lot").cogroup(found.groupBy("holder")).applyInPandas(
        _spelled(after_one), "key long, n long, spelling double")


def _lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lots of words, with the distinct keys of their bytes."""
    def lot() -> pd.DataFrame:
        rows = pd.concat(held)
        keys, starts = _keys(list(rows["word"]))
        places, grams = pd.factorize(keys.view(np.int64))
        hashes = np.array([_key(w) for w in rows["word"]])
        return pd.DataFrame({"data": [pack(hashes, rows["n"].to_numpy(np.int64), steps(starts), places.astype(np.int32))], "grams": [grams]})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= _LOT:
            yield lot()
            held, size = [], 0
    if size:
        yield lot()


def _spelled(after_one: np.ndarray) -> Callable:
    def add(lots: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        (words, n, starts, places), chances = unpack(lots["data"].iloc[0]), np.zeros(len(found))
        chances[found["place"]] = np.log(found["own"] + found["left"] * after_one[found["key"] & 0xFFFF])
        return pd.DataFrame({"key": words, "n": n, "spelling": np.exp(np.add.reduceat(chances[places], np.cumsum(starts)))})

    return add


def score_texts(docs: DataFrame, model: LanguageModel, common: int = COMMON, run_words: int = RUN_WORDS,
                shared: int = SHARED) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``n_tokens``, ``n_known``,
    ``base_score`` and ``score`` in place of the text.

    ``score`` is the model's log10 probability of the whole text, ``base_score``
    that of single words with one added to every count. NULL, empty and blank
    texts consist of the end alone, and repeated rows score alike.

    Words that make up at least one in ``common`` tokens are known to every task, the
    most frequent first, as long as their probabilities number at most ``shared``. The
    others are looked up by runs of texts with about ``run_words`` tokens, and so are all
    pairs of a word and a rarer one before it. Each run looks up only what it holds. So
    rows grow with the texts alone, and neither the driver nor a task ever holds all words.
    """
    key = F.xxhash64("doc_id", "text")
    is_common = F.col("n") >= _least_shared(model.words.where(F.col("n") * common >= model.tokens), shared)
    known = docs.sparkSession.sparkContext.broadcast(_KnownWords(model.unknown, *_columns(model.words.where(is_common).toPandas())))
    frequent = _hashes(model.contexts)
    # Many texts share the work of a part, each share with the model's words and pairs of that part.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + size // (50 * (model.tokens + _PART))
    asked = docs.select(key.alias("row"), "text").mapInPandas(_asked(frequent, known, model.parts, shares, run_words), _MESSAGE)
    told = model.words.where(~is_common).mapInPandas(_told(model.parts), "kind string, part long, data binary").union(
        model.blocks.select(F.lit("pairs"), "part", "data"))
    every_share = F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, shares - 1)))).alias("share")
    told = told.select(F.lit(-1).cast("long").alias("run"), "kind", "part", every_share, "data")
    answers = asked.union(told).groupBy("kind", "part", "share").applyInPandas(_answered(model.unknown), _MESSAGE)
    sums = answers.groupBy("run").applyInPandas(
        _summed(frequent, known, model.unknown, model.left, model.discount),
        "row long, n_tokens long, n_known long, base double, score double")
    smoothed = F.col("n_tokens") * float(np.log10(model.tokens + model.vocabulary + 1))
    sums = sums.dropDuplicates(["row"]).select(
        "row", "n_tokens", "n_known", (F.col("base") - smoothed).alias("base_score"), "score")
    return docs.withColumn("row", key).drop("text").join(sums, "row").drop("row")


def _least_shared(words: DataFrame, most: int) -> int:
    """The smallest count such that words seen as often have at most ``most`` probabilities in all."""
    band = F.floor(8 * F.log2("n"))
    sizes = words.groupBy(band).agg(F.min("n").alias("n"), F.sum(1 + F.length("contexts") / 2).alias("size")).toPandas()
    sizes = sizes.sort_values("n", ascending=False)
    return int(sizes["n"][sizes["size"].cumsum() <= most].min()) if (sizes["size"].cumsum() <= most).any() else (1 << 63) - 1


def _pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One key for each word and context number; context -1 leaves the word as it is."""
    return (words.view(np.uint64) ^ ((contexts + 1).astype(np.uint64) * _ODD)).view(np.int64)


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands among sorted ``keys``; one past the last if it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def _columns(words: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """A model's words in order: hashes, counts, probabilities, shares left to single words,
    numbers of frequent contexts, then these contexts and what the words get from them."""
    words = words.sort_values("key")
    return (*(words[c].to_numpy() for c in ("key", "n", "chance", "leaves")), np.array([len(c) // 2 for c in words["contexts"]], np.int64),
            np.frombuffer(b"".join(words["contexts"]), np.int16), np.frombuffer(b"".join(words["own"]), np.float32))


class _KnownWords:
    """Some of a model's words, ready to score."""

    def __init__(self, unknown: float, words: np.ndarray, counts: np.ndarray, chances: np.ndarray, leaves: np.ndarray,
                 sizes: np.ndarray, contexts: np.ndarray, own: np.ndarray) -> None:
        # The last value of each array is that of missing words.
        self.words = words
        order = np.argsort(-counts, kind="stable")
        self.by_rank, self.rank = words[order], np.full(len(words) + 1, -1)
        self.rank[order] = np.arange(len(words))
        self.counts, self.chances, self.leaves = np.append(counts, 0), np.append(chances, unknown), np.append(leaves, 1.0)
        pairs = _pair_keys(np.repeat(words, sizes), contexts.astype(np.int64))
        order = np.argsort(pairs)
        self.pairs, self.own = pairs[order], np.append(own[order], np.float32(0))

    def values(self, words: np.ndarray) -> np.ndarray:
        """Count, probability and, as a rarer context, the share left to single words."""
        place = _places(self.words, words)
        return np.array([self.counts[place], self.chances[place], self.leaves[place]])

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the order of counts, -1 if it is missing."""
        return self.rank[_places(self.words, words)]

    def after(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """What each word gets from the restaurant of its frequent context."""
        return self.own[_places(self.pairs, _pair_keys(words, contexts))]


def _rare_pairs(frequent: pd.Index, vocabulary: np.ndarray, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair's frequent context or -1, then the pairs after rarer contexts in the order of their keys, and these keys."""
    context = frequent.get_indexer(vocabulary)[before]
    rare = np.flatnonzero(context < 0)
    keys = _rare_pair_keys(vocabulary[before[rare]], vocabulary[word[rare]])
    order = np.argsort(keys)
    return context, rare[order], keys[order]


def _asked(frequent: pd.Index, common, parts: int, shares: int, run_words: int) -> Callable:
    """Runs of texts, and what they ask each part: words that aren't common and pairs after rarer contexts."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for run, (rows, lengths, tokens) in enumerate(_token_runs(batches, run_words), first):
            places, vocabulary = pd.factorize(tokens)
            _, word, before = _distinct_pairs(places)
            code = common.value.ranks(vocabulary)
            apart = np.flatnonzero(code < 0)
            apart = apart[np.argsort(vocabulary[apart])]
            code[apart], words = np.arange(len(apart)) + len(common.value.words), vocabulary[apart]
            pairs = _rare_pairs(frequent, vocabulary, word, before)[2]
            yield pd.DataFrame([(run, "texts", run, 0, pack(rows, lengths, code[places].astype(np.int32), steps(words))), *(
                (run, kind, i, run % shares, pack(steps(keys[at])))
                for kind, keys in (("words", words), ("pairs", pairs)) for i, at in _parts(keys, parts))], columns=_NAMES)

    return ask


def _told(parts: int) -> Callable:
    """A model's words, dealt into parts."""
    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += len(batch)
            if size > (0 if batch is None else _HELD_WORDS):
                columns = _columns(pd.concat(held))
                ends = np.append(0, np.cumsum(columns[4]))
                # Single precision is enough for one word's share of a text.
                columns = [c.astype(np.float32) if c.dtype == float else c for c in columns]
                yield pd.DataFrame([("words", i, pack(*(c[at] for c in columns[:5]), *(c[ends[at.start]:ends[at.stop]] for c in columns[5:])))
                                    for i, at in _parts(columns[0], parts)], columns=["kind", "part", "data"])
                held, size = [], 0

    return tell


def _answered(unknown: float) -> Callable:
    """Answer what runs of texts ask one part; the texts themselves pass."""
    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] == "texts":
            return rows
        told, asked = ([unpack(d) for d in rows["data"][rows["run"].lt(0) == own]] for own in (True, False))
        rows = rows[rows["run"] >= 0]
        if key[0] == "pairs":
            keys, n = (np.cumsum(told[0][0]), np.append(told[0][1], 0)) if told else (np.zeros(0, np.int64), np.zeros(1, np.int64))
            return rows.assign(data=[pack(n[_places(keys, np.cumsum(a))]) for a, in asked])
        if not told:
            told = [[np.zeros(0, t) for t in (np.int64, np.int64, np.float32, np.float32, np.int64, np.int16, np.float32)]]
        words, n, chance, leaves, sizes, contexts, own = map(np.concatenate, zip(*told, strict=True))
        order, starts = np.argsort(words), np.cumsum(sizes) - sizes
        words, found = words[order], []
        n, chance, leaves, sizes, starts = (
            np.append(c[order], c.dtype.type(missing)) for c, missing in ((n, 0), (chance, unknown), (leaves, 1), (sizes, 0), (starts, 0)))
        for wanted, in asked:
            place = _places(words, np.cumsum(wanted))
            # The contexts of each word stand side by side.
            some = sizes[place]
            at = np.repeat(starts[place] - np.cumsum(some) + some, some) + np.arange(some.sum())
            found.append(pack(n[place], chance[place], leaves[place], some, contexts[at], own[at]))
        return rows.assign(data=found)

    return answer


def _summed(frequent: pd.Index, common, unknown: float, left: np.ndarray, discount: float) -> Callable:
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        told = {kind: [unpack(d) for d in part["data"]] for kind, part in rows.sort_values("part").groupby("kind")}
        (texts, lengths, places, words), = told["texts"]
        words = np.cumsum(words)
        places, codes = pd.factorize(places)
        vocabulary = np.concatenate([common.value.by_rank, words])[codes]
        seen, chance, leaves = common.value.values(vocabulary)
        tables = [common.value]
        if "words" in told:
            tables.append(_KnownWords(unknown, words, *map(np.concatenate, zip(*told["words"], strict=True))))
            seen, chance, leaves = np.where(seen > 0, [seen, chance, leaves], tables[1].values(vocabulary))

        codes, word, before = _distinct_pairs(places)
        context, rare, _ = _rare_pairs(frequent, vocabulary, word, before)
        after = np.max([t.after(vocabulary[word], context) for t in tables], 0).astype(float)
        if len(rare):
            n = np.concatenate([n for n, in told["pairs"]])
            after[rare] = np.where(n > 0, n - discount, 0.0) / (_STRENGTH + seen[before[rare]])
        score = np.log10(after + np.where(context < 0, leaves[before], left[context]) * chance[word])

        owner = np.repeat(np.arange(len(lengths)), lengths)
        known, base, score = (np.bincount(owner, v, len(lengths)) for v in ((seen > 0)[places], np.log10(seen + 1)[places], score[codes]))
        return pd.DataFrame({"row": texts, "n_tokens": lengths, "n_known": known.astype(np.int64), "base": base, "score": score})

    return add
