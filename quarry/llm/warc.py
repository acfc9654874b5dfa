"""Deduplicated WARC archives of web pages, written and read by Spark.

Pages with the same payload are stored once: the first one becomes a response record, the
others revisit records that refer to it. Only digests and ids are shuffled to find them.
Archives are plain WARC 1.1 files, written by Spark's text writer because a record is text
that ends in two line breaks; so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import read_corpus, text_of
from quarry.session import materialize, scratch_path

END = "\r\n"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes of an archive on average; one task holds one archive when it is read.
ARCHIVE_BYTES = 32 << 20
#: Payloads of fewer bytes are always stored as responses.
MIN_REVISIT_BYTES = 0
#: Payload bytes that leave the reader in one batch.
BATCH_BYTES = 8 << 20

READ_SCHEMA = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are 20 bits, or four digits to the base 32.
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                     min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One row per payload that several pages share: ``digest``, ``bytes`` and ``original``,
    the smallest id among them."""
    html = text_of(html_col)
    headers = pages.select(F.col(id_col).alias("id"), base32_sha1(html).alias("digest"),
                           F.octet_length(html).alias("bytes"))
    shared = headers.filter(F.col("bytes") >= min_bytes).groupBy("digest", "bytes").agg(
        F.min("id").alias("original"), F.count(F.lit(1)).alias("pages"))
    return shared.filter("pages > 1").drop("pages")


def header(name: str, value: Column | str) -> Column:
    """A header line; it is left out for a null value, and line breaks in the value become blanks."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(END)), F.lit(""))


def record(captured_at: str) -> Column:
    """The text of a WARC record without the two line breaks that end it."""
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    header("Content-Length", F.col("bytes")), F.lit(END))
    urn = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), c.cast("string"), F.lit(">"))
    block = F.when(is_revisit, http).otherwise(F.concat(http, F.col("html")))
    return F.concat(
        F.lit(f"WARC/1.1{END}"), header("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", urn(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        header("WARC-Date", captured_at), header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", urn(F.col("refers_to"))),
        header("WARC-Profile", F.when(is_revisit, F.lit(REVISIT_PROFILE))),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block)), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   captured_at: str = "1970-01-01T00:00:00Z", min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` to WARC files under ``path``.

    Of the pages with one payload, that with the smallest id is stored, also if its row repeats.
    A null page has an empty payload; a null id is written as an empty one and never referred
    to. An empty table writes no record.
    """
    shared = materialize(resolve_revisits(pages, id_col, html_col, min_bytes), "shared-payloads")
    html = text_of(html_col)
    size = pages.agg(F.avg(F.octet_length(html))).first()[0] or 0
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        base32_sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    resolved = rows.join(shared, ["digest", "bytes"], "left").withColumn(
        "refers_to", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")))
    (resolved.select(record(captured_at).alias("value")).write
     .option("lineSep", END + END).option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES // (size + 500))))
     .text(path))


def parse_archive(data: memoryview) -> Iterator[dict]:
    """The records of an archive. Lengths, not line breaks, tell where a record ends."""
    at = 0
    raw = data.obj if isinstance(data.obj, bytes) else bytes(data)
    while at < len(raw):
        head_end = raw.index(b"\r\n\r\n", at)
        version, *lines = raw[at:head_end].decode().split(END)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        start = head_end + 4
        end = start + int(head["Content-Length"])
        http_end = raw.index(b"\r\n\r\n", start, end)
        http = dict(line.split(": ", 1) for line in raw[start:http_end].decode().split(END)[1:])
        is_revisit = head["WARC-Type"] == "revisit"
        payload = None if is_revisit else raw[http_end + 4:end]
        name = lambda urn: urn.removeprefix(f"<{RECORD_ID}").removesuffix(">") if urn else None
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} differs from its digest")
        yield {"record_id": name(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
               "uri": head.get("WARC-Target-URI"), "refers_to": name(head.get("WARC-Refers-To")),
               "payload_digest": digest, "payload_bytes": int(http["Content-Length"]) if is_revisit else len(payload),
               "payload": payload}
        at = end + 4


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (c.split() for c in READ_SCHEMA.split(", "))])
    for batch in batches:
        for content in batch.column(0):
            records, held = [], 0
            for found in parse_archive(memoryview(content.as_py())):
                records.append(found)
                held += found["payload_bytes"]
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, held = [], 0
            if records:
                yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``; revisit records have no payload of their own,
    but its digest and length. Payloads are checked against their digests."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    return files.select("content").mapInArrow(parse_batches, READ_SCHEMA)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as found in the archives that were written from the table."""
    path = scratch_path(spark, "archives")
    write_archives(read_corpus(spark, base_dir, "pages").select("page_id", "url", "html"), path)
    found = read_archives(spark, path)
    number = lambda c: F.nullif(F.col(c), F.lit("")).cast("long")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number("refers_to").alias("refers_to"))
