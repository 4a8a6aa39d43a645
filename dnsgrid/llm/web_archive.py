"""Content-addressed WARC storage: every distinct payload once, every record header, records rebuilt by joins.

``payloads`` holds each payload under its SHA-256, ``headers`` the exact header bytes of each record with that key.
The first record of a payload (smallest page_id) is a WARC ``response``; later ones are ``revisit`` records that refer
to it. Reading checks every stored payload against its key and stops at the first that differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsgrid.session import new_run_dir
from dnsgrid.sources.tables import read_table

# Smaller payloads are always stored as responses of their own record type.
LEAST_REVISIT_BYTES = 0
CAPTURED_AT = "2026-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written: eight digits for every 40 bits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    """A header line, left out when the value is null; line breaks in values are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, captured_at: str = CAPTURED_AT,
                  least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Store one record per row of ``pages`` (page_id, url, html) below ``path``, which must not exist yet.

    A null html is an empty payload; other columns are ignored. Copies are merged before the shuffle, so a payload
    that a third of all pages share costs one row per task.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "payload_key", F.sha2("payload", 256))
    rows.groupBy("payload_key").agg(F.min_by("payload", "page_id").alias("payload"), F.min("page_id").alias("first_page")
                                    ).write.parquet(f"{path}/payloads")
    firsts = spark.read.parquet(f"{path}/payloads").select("payload_key", "first_page")
    records = rows.select("page_id", "url", "payload_key", F.octet_length("payload").alias("size"),
                          sha1_base32(F.col("payload")).alias("digest")).join(firsts, "payload_key")
    revisit = (F.col("page_id") != F.col("first_page")) & (F.col("size") >= least_revisit_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", F.col("size")), F.lit("\r\n"))
    record_id = lambda page: F.concat(F.lit(f"<{_ID}"), page.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", record_id(F.col("page_id"))), _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(_line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 _line("WARC-Refers-To", record_id(F.col("first_page"))))).otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.length("http") + F.when(revisit, 0).otherwise(F.col("size"))), F.lit("\r\n"), "http")
    records.withColumn("http", http).select("payload_key", F.encode(header, "UTF-8").alias("header")).write.parquet(
        f"{path}/headers")


def checked_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; reading fails at one whose SHA-256 is not its key."""
    intact = F.when(F.sha2("payload", 256) == F.col("payload_key"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("stored payload differs from its key "), "payload_key")))
    return spark.read.parquet(f"{path}/payloads").select("payload_key", intact.alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Rows (page_id, record): the complete WARC records, byte for byte."""
    headers = spark.read.parquet(f"{path}/headers")
    response = _field("WARC-Type") == "response"
    body = F.when(response, F.col("payload")).otherwise(F.lit(b""))
    return headers.join(checked_payloads(spark, path), "payload_key").select(
        _page(_field("WARC-Record-ID")).alias("page_id"), F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def _page(record_id: Column) -> Column:
    return F.regexp_extract(record_id, rf"{_ID}(-?\d+)", 1).try_cast("long")


def describe_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its page, type, the page it refers to, and size and digest of its full payload.

    Size and digest are taken once from each stored payload and joined to the headers.
    """
    facts = checked_payloads(spark, path).select("payload_key", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                                 sha1_base32(F.col("payload")).alias("payload_digest"))
    return spark.read.parquet(f"{path}/headers").join(facts, "payload_key").select(
        _page(_field("WARC-Record-ID")).alias("page_id"), "payload_bytes", "payload_digest",
        _field("WARC-Type").alias("record_type"), _page(_field("WARC-Refers-To")).alias("refers_to"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and describe the records as read back."""
    path = new_run_dir(spark, "web_archive")
    write_archive(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    return describe_records(spark, path)
