"""A content-addressed archive of WARC records.

Payloads are stored once each, under the SHA-256 digest of their bytes; the
records' exact headers are a table of their own.  A join on the digest gives
the original records back.  Of the pages with equal payloads, the one with the
smallest id is a ``response`` record and the others ``revisit`` it.

A payload that very many pages share is one row of the payload table, found by
a grouped minimum; only narrow header rows meet in its join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables

#: Payloads below this size are never revisited.
MIN_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(date: str) -> Column:
    """The bytes of a record before its payload: WARC header and HTTP header."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit("\r\n\r\n")
    )
    revisit = F.col("record_type") == "revisit"
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    refers = F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:x-page:"), "refers_to", F.lit(">\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        "record_type",
        F.lit("\r\nWARC-Record-ID: <urn:x-page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "sha1",
        F.lit("\r\n"),
        F.when(revisit, refers).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        length,
        F.lit("\r\n\r\n"),
        http,
    )


def write_archive(pages: DataFrame, folder: str, min_bytes: int = MIN_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store one record per row of ``pages`` (page_id, url, html) in a new folder.

    A null html is an empty payload; payloads below ``min_bytes`` are all
    stored as responses.  Pages carry no time, so ``date`` stands in every header.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    stored = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")

    narrow = stored.select("page_id", "url", "digest", F.length("payload").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    firsts = narrow.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = (F.col("page_id") > F.col("first")) & (F.col("payload_bytes") >= min_bytes)
    (
        narrow.join(firsts, "digest")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("first")))
        .select("page_id", "digest", _header(date).alias("header"))
        .write.parquet(f"{folder}/headers")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record, payload): each original record's bytes, and its full payload.

    A revisit record ends after its HTTP header; ``payload`` is that of the
    record it refers to.  A payload that does not match its digest fails the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    )
    is_revisit = F.col("header").startswith("WARC/1.1\r\nWARC-Type: revisit")
    header = F.encode("header", "UTF-8")
    record = F.concat(header, F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(b"\r\n\r\n"))
    headers = spark.read.parquet(f"{folder}/headers")
    joined = headers.join(payloads.select("digest", sound.alias("payload")), "digest")
    return joined.select("page_id", "header", record.alias("record"), "payload")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as the archive gives it back: payload size and digest, record type, page referred to."""
    folder = tables.shared_folder(spark, "web-archive")
    write_archive(tables.read(spark, source_dir, "pages"), folder)
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    return read_archive(spark, folder).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field("\r\nWARC-Refers-To: <urn:x-page:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
    )
