"""Write web pages as WARC archives and read them back, in bounded pieces.

A page is a table of chunks: record identifier, chunk number, text. Each chunk
becomes one WARC record, the first a response, further ones its continuations. No
record larger than a chunk is ever built, and the reader carries a running digest
from chunk to chunk. A page whose payload is already archived becomes a revisit
record without payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datalathe.llm.sizes import broadcast_if_small
from datalathe.session import cut_lineage

CHUNK_CHARS = 1 << 20

_BREAK = "\r\n"


def _base32_sha1(text: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in upper-case base32, 20 bits at a time."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(text), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", chunk: int = CHUNK_CHARS) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into ``folder``.

    Of the pages with equal payloads, the one with the largest page_id is the
    response and the others revisit it; copies of that row are responses too. A
    NULL html is an empty payload, a NULL url becomes ``about:blank``. An empty
    table writes files without records.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\r\n]", "%0A").alias("url"), html.alias("html")).withColumns(
        {"digest": _base32_sha1(F.col("html")), "bytes": F.octet_length("html")})
    first = cut_lineage(pages.groupBy("digest").agg(F.max("page_id").alias("original")))
    pages = pages.join(broadcast_if_small(first), "digest")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")), F.lit(False))
    last = F.when(revisit, 0).otherwise(F.floor((F.greatest(F.length("html"), F.lit(1)) - 1) / chunk)).cast("int")
    pages = pages.withColumn("revisit", revisit).withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))

    whole = last == 0
    part = F.when(F.col("revisit"), "").when(whole, F.col("html")).otherwise(
        F.substring("html", F.col("chunk") * chunk + 1, F.lit(chunk)))
    http = F.when(F.col("chunk") == 0, F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
        F.col("bytes"), F.lit(_BREAK * 2))).otherwise("")
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))
    kind = F.when(F.col("revisit"), "revisit").when(F.col("chunk") == 0, "response").otherwise("continuation")
    block = F.concat(http, part)
    header = F.concat_ws(
        _BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.when(F.col("chunk") == 0, F.concat(F.lit("WARC-Record-ID: "), name)).otherwise(F.concat(
            F.lit("WARC-Record-ID: "), F.regexp_replace(name, ">$", ""), F.lit(":"), F.col("chunk"), F.lit(">"),
            F.lit(f"{_BREAK}WARC-Segment-Origin-ID: "), name)),
        F.when(~whole, F.concat(F.lit("WARC-Segment-Number: "), F.col("chunk") + 1)),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    # The text writer ends each row with the line feed that closes the record.
    pages.select(F.concat(header, F.lit(_BREAK * 2), block, F.lit(f"{_BREAK}\r")).alias("value")).write.option(
        "compression", "gzip").text(folder)


class _Reader:
    """Takes archive lines one by one and gives a row for each whole page."""

    def __init__(self) -> None:
        self.page: dict | None = None
        self.head: dict[str, str] | None = None
        self.left = 0
        self.http = False

    def take(self, line: bytes) -> dict | None:
        if self.left:
            self._block(line[:self.left])
            self.left = max(0, self.left - len(line))
            return None
        line = line.rstrip(b"\r\n")
        if self.head is None:
            self.head = {} if line.startswith(b"WARC/") else None
            return None
        if line:
            name, _, value = line.decode().partition(": ")
            self.head[name] = value
            return None
        head, self.head, done = self.head, None, None
        self.left = int(head["Content-Length"])
        if head["WARC-Type"] != "continuation":
            done, self.http = self.close(), True
            self.page = {"page_id": _page(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                         "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To")),
                         "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                         "payload_bytes": 0, "sha1": hashlib.sha1()}
        return done

    def _block(self, piece: bytes) -> None:
        if not self.http:
            self.page["sha1"].update(piece)
            self.page["payload_bytes"] += len(piece)
        elif piece == b"\r\n":
            self.http = False
        elif piece.startswith(b"Content-Length: "):
            self.page["stated"] = int(piece[16:])

    def close(self) -> dict | None:
        """The page read so far, checked against its headers."""
        page, self.page = self.page, None
        if page:
            digest = base64.b32encode(page.pop("sha1").digest()).decode()
            stated = page.pop("stated")
            if page["record_type"] == "revisit":
                page["payload_bytes"] = stated
            elif (digest, page["payload_bytes"]) != (page["payload_digest"], stated):
                raise ValueError(f"page {page['page_id']}: the payload differs from its digest")
        return page


def _page(name: str | None) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">") if name else "none"
    return None if number == "none" else int(number)


_COLUMNS = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    reader = _Reader()
    for batch in batches:
        rows = [row for line in batch["value"] if (row := reader.take(line.encode() + b"\n"))]
        if rows:
            yield _frame(rows)
    if row := reader.close():
        yield _frame([row])


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page: page_id, url, payload_bytes, payload_digest,
    record_type and refers_to. Gzipped files aren't split, so a task reads the
    records of a file in order; a payload that differs from its digest stops the
    job."""
    return spark.read.text(folder, lineSep="\n").mapInPandas(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
