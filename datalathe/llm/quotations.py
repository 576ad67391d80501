"""Link quoted passages to the messages they come from.

Lines that start with ``>`` quote an earlier message, ``> >`` one further back. A
passage is a run of lines of one quote level without a blank line. It is
normalised and hashed, and so are its lines and sentences, for replies often quote
only some of them. The same goes for every passage that messages say themselves.
Equal hashes link a quote to its origin, which orders a conversation by replies;
the quotes can then go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.session import cut_lineage

WHOLE, LINE, SENTENCE = range(3)

_MARKS = re.compile(r"[ \t]*((?:>[ \t]*)*)(.*)")
_SENTENCE_END = re.compile(r"(?<=[.!?…]) |(?<=[。！？])(?=.)")


def _hash(plain: str) -> int:
    return xxhash.xxh3_64_intdigest(plain.encode("utf-8", "surrogatepass")) - (1 << 63)


def passages(text: str | None) -> tuple[str, list[tuple[int, int, int, int, int]]]:
    """A message's own words, and (level, passage, part, hash, characters) of each
    passage and of its lines and sentences, if it has several; level 0 is its own
    and ``passage`` the hash of the whole. White space and case don't matter."""
    own, found, lines, level = [], [], [], 0

    def close() -> None:
        rows = [row for x in lines if (row := " ".join(x.lower().split()))]
        if rows:
            plain = " ".join(rows)
            whole = _hash(plain)
            found.append((level, whole, WHOLE, whole, len(plain)))
            for part, pieces in ((LINE, rows), (SENTENCE, _SENTENCE_END.split(plain))):
                if len(pieces) > 1:
                    found.extend((level, whole, part, _hash(x), len(x)) for x in pieces)
        lines.clear()

    for line in (text or "").split("\n"):
        marks, rest = _MARKS.match(line.rstrip("\r")).groups()
        depth = marks.count(">")
        if depth != level or not rest.strip():
            close()
        level = depth
        lines.append(rest)
        if not depth:
            own.append(line)
    close()
    return "\n".join(own).strip("\n"), found


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [passages(t) for t in batch["text"]]
        yield batch.assign(text=[p[0] for p in parsed], passages=[
            [dict(zip(("level", "passage", "part", "hash", "chars"), x, strict=True)) for x in p[1]] for p in parsed])


def reply_order(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) without quotes, with ``reply_to``,
    ``thread``, ``depth`` and ``n_quotes``.

    ``reply_to`` is the earlier turn of the same conversation that said most of what
    the message quotes at the first level, or at the next deeper one if nobody said
    any of that. A quote can be a passage, or lines or sentences of one. Of turns
    that said the same, those that said it as a whole passage come first, then the
    earliest; ties go to the later turn. ``thread`` is the turn that the
    chain of replies starts from and ``depth`` its length; ordering by conv_id,
    thread, depth and turn puts every reply after what it answers. Messages that
    quote nothing known start a thread. Rows without conv_id or turn link with
    nothing, repeated rows link alike, and a NULL text is an empty one.
    """
    parsed = cut_lineage(messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInPandas(
        _parsed, "conv_id long, turn long, role string, text string, "
                 "passages array<struct<level:int,passage:long,part:int,hash:long,chars:long>>"))
    said = parsed.select("conv_id", "turn", F.explode("passages").alias("p")).select("conv_id", "turn", "p.*")
    origins = said.where("level = 0").groupBy("conv_id", "hash").agg(
        F.min(F.when(F.col("part") == WHOLE, F.col("turn"))).alias("whole"), F.min("turn").alias("any"))
    origin = F.when((F.col("part") == WHOLE) & (F.col("whole") < F.col("turn")), F.col("whole")).otherwise(F.col("any"))
    found = (said.where("level > 0").distinct().join(origins, ["conv_id", "hash"]).withColumn("origin", origin)
             .where("origin < turn").repartition("conv_id", "turn"))
    # A passage's lines and sentences are the same words, so only the better match counts.
    votes = found
    for keys, chars in ((["passage", "part"], F.sum("chars")), (["passage"], F.max("chars")), ([], F.sum("chars"))):
        votes = votes.groupBy("conv_id", "turn", "level", "origin", *keys).agg(chars.alias("chars"))
    replies = votes.groupBy("conv_id", "turn").agg(
        F.max(F.struct(-F.col("level"), "chars", "origin"))["origin"].alias("reply_to"))

    # Each step doubles how far a message sees up its chain.
    chain = cut_lineage(replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")))
    while True:
        above = chain.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_up"), F.col("depth").alias("_more"))
        longer = chain.join(above, ["conv_id", "thread"], "left")
        if longer.where("_up IS NOT NULL").isEmpty():
            break
        chain = cut_lineage(longer.select("conv_id", "turn", F.coalesce("_up", "thread").alias("thread"),
                                          (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth")))
    quotes = F.size(F.filter("passages", lambda p: (p["level"] > 0) & (p["part"] == WHOLE)))
    return (parsed.join(replies, ["conv_id", "turn"], "left").join(chain, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "turn", "reply_to", "role", "text", quotes.alias("n_quotes")))
