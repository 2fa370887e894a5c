"""Archived records come back byte for byte."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwright.llm import tables, warc

PAGES = [
    (5, "http://a/5", "<p>é ü</p>"),
    (2, "http://a/2", "<p>é ü</p>"),
    (9, "http://a/9\r\nX: y", "<p>é ü</p>"),
    (1, None, None),
    (3, "http://a/3", ""),
    (4, "http://a/4", "x" * 300_000),
    (7, "http://a/7", "WARC-Type: revisit"),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip(spark, pages, min_bytes):
    folder = tables.shared_folder(spark, "archive-test")
    warc.write_archive(pages, folder, min_bytes)
    rows = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert bytes(rows[page_id].payload) == payload
        head, _, block = bytes(rows[page_id].record).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert len(block) == int(fields["Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        same = [i for i, _, h in PAGES if (h or "").encode() == payload]
        if page_id > min(same) and len(payload) >= min_bytes:
            assert fields["WARC-Type"] == "revisit" and fields["WARC-Refers-To"] == f"<urn:x-page:{min(same)}>"
        else:
            assert fields["WARC-Type"] == "response" and block[:-4].partition(b"\r\n\r\n")[2] == payload
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_damaged_payload_fails(spark, pages):
    folder = tables.shared_folder(spark, "archive-test")
    damaged = tables.shared_folder(spark, "archive-test")
    warc.write_archive(pages, folder)
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{damaged}/headers")
    changed = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.encode(F.lit("other"), "UTF-8"))
    changed.write.parquet(f"{damaged}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        warc.read_archive(spark, damaged).collect()


def test_empty_table(spark, pages):
    folder = tables.shared_folder(spark, "archive-test")
    warc.write_archive(pages.limit(0), folder)
    assert warc.read_archive(spark, folder).count() == 0


def test_an_address_that_looks_like_a_field(spark, tmp_path):
    rows = [(1, "http://a/ WARC-Refers-To: <urn:x-page:99>", "same"), (2, "http://b/", "same")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archived_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert [tuple(r) for r in found] == [(1, 4, digest, "response", None), (2, 4, digest, "revisit", 1)]
