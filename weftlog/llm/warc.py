"""Web archives: writes pages as WARC records and reads archives back.

A page is an HTTP response with chunked transfer framing.  Messages beyond a segment's size
go on in continuation records, and pages whose payload an earlier record holds are revisits
of it.  The text writer with a blank line as its separator writes the archives, so they can
lie in any store that Spark reaches.  Reading groups continuation records by the record they
go on from, orders them by segment number, checks the total length and undoes the framing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.llm.common import materialise
from weftlog.sources import read_table, work_dir

SEGMENT = 16_384
CHUNK = 4_096
LEAST_REVISIT = 100
RECORDS_PER_FILE = 2_000
_END = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"
_PARTS = "record string, kind string, refers_to string, digest string, segment int, total long, block binary"


def _pieces(data: Column, size: int) -> Column:
    """Byte ranges of a binary column, as an array; none if it is empty."""
    starts = F.when(F.length(data) > 0, F.sequence(F.lit(1), F.length(data), F.lit(size)))
    cut = F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))
    return F.coalesce(cut, F.array().cast("array<binary>"))


def first_copies(pages: DataFrame, least: int) -> DataFrame:
    """``(digest, first)`` of payloads of at least ``least`` bytes that several pages have."""
    large = pages.where(F.length("payload") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    return materialise(large.where("n > 1").select("digest", "first"), "warc")


def write_archives(pages: DataFrame, path: str, segment: int = SEGMENT, least: int = LEAST_REVISIT) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``.

    A null html is an empty payload.  Of equal payloads with at least ``least`` bytes the
    lowest page_id is the response.
    """
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "").alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    pages = pages.join(first_copies(pages, least), "digest", "left").withColumn(
        "refers_to", F.when((F.length("payload") >= least) & (F.col("first") < F.col("page_id")), F.col("first")))
    framed = F.transform(_pieces(F.col("payload"), CHUNK), lambda c: F.concat(
        F.hex(F.length(c).cast("long")), F.lit(_END), c.cast("string"), F.lit(_END)))
    chunked = F.concat(F.lit(f"{_HTTP}Transfer-Encoding: chunked{_END * 2}"), F.array_join(framed, ""), F.lit(f"0{_END * 2}"))
    message = F.when(F.col("refers_to").isNull(), chunked).otherwise(F.lit(f"{_HTTP}{_END}")).cast("binary")
    parts = pages.withColumn("message", message).withColumn("total", F.length("message")).select(
        "page_id", "url", "digest", "refers_to", "total", F.posexplode(_pieces(F.col("message"), segment)).alias("k", "block"))
    urn = lambda *name: F.concat(F.lit("<urn:page:"), *name, F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    page, number = F.col("page_id").cast("string"), (F.col("k") + 1).cast("string")
    kind = F.when(F.col("k") > 0, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    first, split = F.col("k") == 0, F.col("total") > segment
    header = F.concat_ws(
        "", F.lit(f"WARC/1.1{_END}"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.when(first, urn(page)).otherwise(urn(page, F.lit(":"), number))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))),
        F.when(first & F.col("refers_to").isNotNull(), line("WARC-Refers-To", urn(F.col("refers_to").cast("string")))),
        F.when(split, line("WARC-Segment-Number", number)), F.when(~first, line("WARC-Segment-Origin-ID", urn(page))),
        F.when(split & ((F.col("k") + 1) * segment >= F.col("total")), line("WARC-Segment-Total-Length", F.col("total").cast("string"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.length("block").cast("string")), F.lit(_END))
    records = parts.select(F.concat(header, F.col("block").cast("string")).alias("value"))
    records.write.option("lineSep", _END * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split(_END)
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        size = int(header["content-length"])
        block = content[end + 4 : end + 4 + size]
        if not lines[0].startswith("WARC/") or len(block) < size:
            raise ValueError(f"not a whole record at byte {at}: {lines[0][:40]}")
        yield header, block
        at = end + 8 + size


def http_payload(message: bytes) -> bytes:
    """The body of an HTTP message, without chunked transfer framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    if not re.search(rb"^transfer-encoding:.*chunked", head, re.I | re.M):
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _PARTS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch["content"]:
            rows = [(h.get("warc-segment-origin-id", h["warc-record-id"]), h["warc-type"], h.get("warc-refers-to"),
                     h.get("warc-payload-digest"), int(h.get("warc-segment-number", 0)),
                     int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None, block)
                    for h, block in _records(content.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for k in kinds], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(record, kind, refers_to, digest, payload)`` of every whole record in the folder's archives.

    A record in segments whose total length is wrong is an error.  Revisits have no payload.
    """
    parts = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read_parts, _PARTS)
    one = lambda c: F.max(c).alias(c)
    joined = parts.where("segment > 0").groupBy("record").agg(
        F.max(F.when(F.col("kind") != "continuation", F.col("kind"))).alias("kind"), one("refers_to"), one("digest"), one("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = joined.withColumn("block", block).withColumn("block", F.when(
        F.length("block") == F.col("total"), F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments missing: "), "record"))))
    columns = ("record", "kind", "refers_to", "digest")
    whole = parts.where("segment = 0").select(*columns, "block").union(joined.select(*columns, "block"))
    decode = F.pandas_udf(lambda blocks: blocks.map(http_payload), "binary")
    return whole.select(*columns, F.when(F.col("kind") == "response", decode("block")).alias("payload"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of the folder's ``pages`` and list what the archives hold."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"page:(-?\d+)", 1).try_cast("long")
    found = read_archives(spark, path).select(
        page("record").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))
    found = materialise(found, "warc")
    sizes = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("size"))
    return found.join(sizes, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
