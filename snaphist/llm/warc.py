"""Web pages as WARC archives: writing, and reassembling segmented records when reading.

Archives are written and read with Spark's text source, so that they can lie in any
store that Spark reaches, and failed tasks are repeated cleanly. A payload travels as
an HTTP message with chunked framing. A message above a segment size continues in
further records that name the first one as their origin. A page whose payload another
page also has becomes a revisit record without a payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.llm.tables import stored

#: Opens every record; Spark splits archives here, and no written block or header holds it.
VERSION = "WARC/1.0\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32: every five hex digits are four base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes, size: int) -> bytes:
    """Frame a payload in chunks of about ``size`` bytes; a chunk border splits every ``VERSION`` line in it."""
    out, at, mark = [], 0, VERSION.encode()
    found = payload.find(mark)
    while at < len(payload):
        end = min(at + size, len(payload))
        if 0 <= found < end:
            end = min(end, found + 5)
            found = payload.find(mark, found + 1)
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end += 1  # whole characters, as archives are text
        out += [b"%x\r\n" % (end - at), payload[at:end], b"\r\n"]
        at = end
    return b"".join([*out, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunk-framed body; None if the framing is broken."""
    out, at = [], 0
    while m := CHUNK.match(body, at):
        at = m.end() + int(m[1], 16)
        if at == m.end():
            return b"".join(out)
        if body[at : at + 2] != b"\r\n":
            return None
        out.append(body[m.end() : at])
        at += 2
    return None


def _segments(block: bytes, size: int) -> list[bytes]:
    """Pieces of about ``size`` bytes that start on a whole character and never inside a ``VERSION`` line."""
    starts, at = [0], size
    while at < len(block):
        while at < len(block) and (block[at] & 0xC0 == 0x80 or block[at] in b"ARC/1.0\r\n"):
            at += 1
        if at < len(block):
            starts.append(at)
        at += size
    return [block[s:e] for s, e in zip(starts, [*starts[1:], len(block)])]


def _records(row: dict, segment_bytes: int, chunk_bytes: int) -> Iterator[str]:
    """The text of each record of one page, up to the last line end, which the text writer adds."""
    revisit = row["refers_to"] is not None
    block = b"" if revisit else HTTP_HEAD + chunked((row["html"] or "").encode("utf-8", "replace"), chunk_bytes)
    parts = _segments(block, segment_bytes)
    url = re.sub(r"[\x00-\x20<>]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    for n, part in enumerate(parts, 1):
        own = row["record_id"] if n == 1 else f"{row['record_id']}:{n}"
        head = {
            "WARC-Type": "revisit" if revisit else "response" if n == 1 else "continuation",
            "WARC-Record-ID": f"<{own}>",
            "WARC-Date": "1970-01-01T00:00:00Z",
            "Content-Length": len(part),
        }
        if url:
            head["WARC-Target-URI"] = f"<{url}>"
        if n == 1:
            head |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{row['digest']}"}
        if revisit:
            head["WARC-Refers-To"] = f"<{row['refers_to']}>"
            head["WARC-Profile"] = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
        if len(parts) > 1:
            head["WARC-Segment-Number"] = n
        if n > 1:
            head["WARC-Segment-Origin-ID"] = f"<{row['record_id']}>"
        if n == len(parts) > 1:
            head["WARC-Segment-Total-Length"] = len(block)
        yield VERSION + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + part.decode() + "\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 65536,
    chunk_bytes: int = 16384,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files into a new folder.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the largest
    ``page_id`` (null is the smallest) holds the payload and the others revisit it;
    rows that repeat that page as a whole are written in full again. A null ``html``
    is an empty payload, a null ``url`` leaves its header out. An empty table gives
    a folder without records.
    """
    keyed = pages.select("page_id", "url", "html", base32_sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    record_id = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"))
    shared = (
        keyed.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = keyed.join(shared, "digest", "left").select(
        "url",
        "html",
        "digest",
        record_id(F.col("page_id")).alias("record_id"),
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("holder").isNotNull(), record_id(F.col("holder"))).alias("refers_to"),
    )

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 256):
                texts = [t for row in b.slice(at, 256).to_pylist() for t in _records(row, segment_bytes, chunk_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["value"])

    rows.mapInArrow(framed, "value string").write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "origin": "WARC-Segment-Origin-ID",
    "segment": "WARC-Segment-Number",
    "total": "WARC-Segment-Total-Length",
    "length": "Content-Length",
}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response or revisit: ids, headers, ``payload`` and whether it is ``whole``.

    Continuation records are grouped by the record that they continue, put in order
    of their segment number, joined, and checked against the stated total length;
    then the chunked framing is removed. A record that misses a segment or does not
    have its stated length is returned with a null payload and ``whole`` false.
    """
    text = spark.read.option("lineSep", VERSION).text(path).where(F.length("value") > 0)
    split = F.expr("instr(value, '\\r\\n\\r\\n')")
    text = text.select(F.substring("value", F.lit(1), split + 1).alias("head"), F.expr("substring(cast(value as binary), octet_length(substring(value, 1, instr(value, '\\r\\n\\r\\n') + 3)) + 1)").alias("rest"))
    records = text.select(
        *[F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *<?(?:sha1:)?([^\r\n>]*)", 1), F.lit("")).alias(k) for k, name in HEADERS.items()],
        "rest",
    )
    records = records.withColumn("length", F.col("length").cast("long")).withColumn("block", F.expr("substring(rest, 1, int(length))")).drop("rest")
    single = records.where("segment is null").withColumn("whole", F.octet_length("block") == F.col("length"))
    ordered = F.array_sort(F.collect_set(F.struct(F.col("segment").cast("int").alias("segment"), F.col("total").cast("long").alias("total"), "block")))
    first = lambda name: F.max(F.when(F.col("segment") == "1", F.col(name))).alias(name)
    joined = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(
            *[first(c) for c in ("record_type", "refers_to", "url", "payload_digest")],
            F.count_if(F.col("segment") == "1").alias("copies"),
            ordered.alias("parts"),
        )
        .withColumn("block", F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.block))"))
        .withColumn(
            "whole",
            F.expr("parts[size(parts) - 1].segment = size(parts) and coalesce(parts[size(parts) - 1].total = octet_length(block), false)"),
        )
        # A page that was written twice has each of its segments twice.
        .withColumn("copy", F.explode(F.expr("sequence(1, greatest(int(copies), 1))")))
    )
    columns = ["record_id", "record_type", "refers_to", "url", "payload_digest", "whole", "block"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            payloads = []
            for kind, whole, block in zip(b["record_type"].to_pylist(), b["whole"].to_pylist(), b["block"]):
                _, _, body = block.as_py().partition(b"\r\n\r\n") if whole and kind == "response" else (b"", b"", b"")
                payloads.append(dechunked(body))
            whole = [w and (k == "revisit" or p is not None) for k, w, p in zip(b["record_type"].to_pylist(), b["whole"].to_pylist(), payloads)]
            yield pa.RecordBatch.from_arrays(
                [*[b[c] for c in columns[:5]], pa.array(whole, pa.bool_()), pa.array(payloads, pa.binary())],
                names=[*columns[:6], "payload"],
            )

    kinds = ", ".join(f"{c} string" for c in columns[:5])
    return single.select(columns).unionByName(joined.select(columns)).mapInArrow(decoded, f"{kinds}, whole boolean, payload binary")


def payload_index(records: DataFrame) -> DataFrame:
    """Size, digest and record type of every archived page; a revisit has those of the payload it refers to."""
    page_of = lambda c: F.nullif(F.regexp_extract(c, "^urn:page:([^:]*):", 1), F.lit("")).cast("long")
    narrow = stored(
        records.select(
            "record_id", "record_type", "refers_to", "whole",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.when(F.col("record_type") == "response", base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        ),
        "warc-index",
    )
    held = narrow.where("record_type = 'response' and whole").groupBy(F.col("record_id").alias("refers_to")).agg(F.max("payload_bytes").alias("held_bytes"))
    revisits = narrow.where("record_type = 'revisit'").join(held, "refers_to", "left")
    both = narrow.where("record_type = 'response'").withColumn("held_bytes", F.col("payload_bytes")).unionByName(revisits)
    return both.select(
        page_of("record_id").alias("page_id"),
        F.col("held_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )
