"""Web archives: an exact round trip, revisits, and damaged archives."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from weftlog.llm.warc import archive_round_trip, http_payload, read_archives, write_archives

PAGES = ["é" * 9_000, "x" * 100, "x" * 100, "x" * 99, "x" * 99, None, "", "WARC/1.1\r\n\r\n0\r\n\r\n" * 20, "é" * 9_000, "漢字\r\n\r\n"]


def pages(spark):
    rows = [(k, "http://a.example/ b\r\nX: y" if k % 2 else None, html) for k, html in enumerate(PAGES)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_payloads_come_back(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(pages(spark), path, segment=1000)
    found = {int(r.record[10:-1]): r for r in read_archives(spark, path).collect()}
    assert len(found) == len(PAGES)
    for k, html in enumerate(PAGES):
        data = (html or "").encode()
        assert found[k].digest == f"sha256:{sha256(data).hexdigest()}"
        assert (found[k].kind, found[k].payload) == (("revisit", None) if k in (2, 8) else ("response", data))


def test_report(spark, tmp_path):
    pages(spark).write.parquet(str(tmp_path / "pages.parquet"))
    for r in archive_round_trip(spark, str(tmp_path)).collect():
        data = (PAGES[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == {2: ("revisit", 1), 8: ("revisit", 0)}.get(r.page_id, ("response", None))


def test_missing_segment_is_an_error(spark, tmp_path):
    plain = pages(spark).where("page_id = 0").withColumn("html", F.lit("a" * 9_000))
    write_archives(plain, str(tmp_path / "whole"), segment=1000)
    lines = spark.read.option("lineSep", "WARC/1.1\r\n").text(str(tmp_path / "whole")).where("value <> ''")
    kept = lines.where(~F.col("value").contains("Segment-Number: 3\r\n")).select(F.concat(F.lit("WARC/1.1\r\n"), "value"))
    data = b"".join(r[0].encode() for r in kept.collect())
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc").write_bytes(data)
    with pytest.raises(Exception, match="segments missing"):
        read_archives(spark, str(tmp_path / "damaged")).collect()


def test_plain_http_body():
    assert http_payload(b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nbody") == b"body"
