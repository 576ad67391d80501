"""Quality rules for documents, with boilerplate lines found across documents.

A line that many different documents of a host share is boilerplate. It is taken
out, and a document that mostly consists of such lines is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datalathe.llm.sizes import broadcast_if_small
from datalathe.session import cut_lineage

LINE_LIMIT = 10
LEAST_LEFT = 1 / 3
LEAST_WORDS = 50

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = re.compile(rb"[!-/:-@\[-`{-~]+")
_DIGITS = bytes.maketrans(b"123456789", b"000000000")


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated
    three-word windows of a text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    chars = len(text or "") - (len(raw) - len(raw.translate(None, _SPACE)))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts, repeated = Counter(windows), 0
    if len(counts) < len(windows):
        upto = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def line_keys(text: str | None) -> list[int | None]:
    """Hash of each normalised line in order, None for a blank one. Case,
    punctuation, white space and the values of digits don't matter."""
    found: list[int | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").lower().translate(_DIGITS).split(b"\n"):
        plain = b" ".join(line.split())
        found.append(xxhash.xxh3_64_intdigest(_PUNCTUATION.sub(b"", plain) or line.strip()) - (1 << 63) if plain else None)
    return found


def without_lines(text: str, gone: set[int]) -> str:
    """``text`` without the lines whose hash is in ``gone``; the others keep their order."""
    return "\n".join(line for line, key in zip(text.split("\n"), line_keys(text), strict=True) if key not in gone)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="text").assign(lines=[list({*line_keys(t)} - {None}) for t in batch["text"]])


def _cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, host, text, gone in zip(batch["doc_id"], batch["host"], batch["text"], batch["gone"], strict=True):
            counts, left = measure(text), text
            if gone is not None:
                left = without_lines(text, set(gone))
            removed = counts[0] - len(left.encode("utf-8", "surrogatepass").split()) if gone is not None else 0
            rows.append((doc_id, host, left, *counts, removed))
        yield pd.DataFrame(rows, columns=["doc_id", "host", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words", "removed_words"])


def line_quality(docs: DataFrame, limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT) -> DataFrame:
    """Every row of ``docs`` (doc_id, host, text) with its boilerplate lines taken
    out of ``text``, the counts of :func:`measure` for the text as it came,
    ``removed_words``, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated windows.
    Lines in more than ``limit`` different documents of a host are removed; a text
    left with less than ``least_left`` of its words isn't kept. Documents differ by
    doc_id, so exact copies under other ids count too and repeated rows don't;
    those without a doc_id differ by text. A NULL host is a host of its own; NULL,
    empty and blank texts have no words and fail.
    """
    # NULL hosts get a key of their own, so that plain joins find them.
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("host").cast("string"), "text").withColumns({
        "host_key": F.xxhash64(F.col("host").isNull(), F.col("host").cast("string")), "text_key": F.xxhash64("text")})
    document = F.xxhash64(F.col("doc_id").isNull(), F.coalesce("doc_id", "text_key")).alias("document")
    hashed = cut_lineage(keyed.select("host_key", "text_key", document, "text").mapInPandas(
        _hashed, "host_key long, text_key long, document long, lines array<long>"))
    lines = hashed.select("host_key", "text_key", "document", F.explode("lines").alias("line"))
    # Only lines in enough rows can be in enough documents, so few need the exact count.
    line = ["host_key", "line"]
    frequent = cut_lineage(lines.groupBy(line).count().where(F.col("count") > limit).select(line))
    common = cut_lineage(lines.join(broadcast_if_small(frequent), line).select(*line, "document").distinct()
                         .groupBy(line).count().where(F.col("count") > limit).select(line))
    gone = cut_lineage(lines.join(broadcast_if_small(common), line).groupBy("host_key", "text_key")
                       .agg(F.collect_set("line").alias("gone")))
    cleaned = keyed.join(broadcast_if_small(gone), ["host_key", "text_key"], "left").select("doc_id", "host", "text", "gone").mapInPandas(
        _cleaned, "doc_id long, host string, text string, n_words long, word_chars long, n_symbols long, "
                  "n_dup_lines long, n_repeat_words long, removed_words long")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return cleaned.withColumns({
        "base_failed": failed,
        "kept": ~failed & (F.col("n_words") - F.col("removed_words") >= least_left * F.col("n_words"))})
