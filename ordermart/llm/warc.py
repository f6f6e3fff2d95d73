"""Content-addressed WARC archive: each payload is stored once, under its own digest.

An archive is two Parquet tables below one folder:

* ``payloads``: every distinct payload once, with its SHA-256 digest;
* ``headers``: for each record the exact bytes that stand before its payload,
  with the payload's digest.

Reading joins the two, checks every payload against its digest, and gives the
original records back byte for byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.workspace import materialize, workspace

_PLAIN_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    # 40 bits are ten digits of base 16 and eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _PLAIN_DIGITS, _BASE32_DIGITS)


def page_records(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC headers for ``page_id``, ``url``, ``html``: ``header`` and ``payload_key``.

    The page with the smallest id among equal payloads (NULL is empty) becomes
    a response, the others revisit it.  Rows that repeat that id are responses
    too.  Without any id among them, all are responses.  Line breaks in a URL are percent-encoded.
    """
    payload = page_payload("html")
    digests = pages.select(
        F.col("page_id").cast("string").alias("page_id"),
        F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.col("page_id").alias("number"),
        F.octet_length(payload).alias("size"),
        sha1_base32(payload).alias("sha1"),
        F.sha2(payload, 256).alias("payload_key"),
    )
    digests = materialize(digests, "warc_digests")
    firsts = materialize(
        digests.groupBy(F.col("payload_key").alias("same")).agg(F.min("number").alias("first")), "warc_firsts"
    )
    rows = digests.join(firsts, F.col("payload_key") == F.col("same"))
    revisit = F.col("first").isNotNull() & ~F.col("number").eqNullSafe(F.col("first"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    body = F.length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("size"))
    refers = F.concat(
        line("WARC-Profile", _REVISIT), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))
    )
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("page_id", F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", captured),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, refers).otherwise(F.lit("")),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", body.cast("string")),
        F.lit("\r\n"),
        http,
    )
    return rows.select(header.alias("header"), "payload_key")


def page_payload(html: str) -> Column:
    """The payload bytes of a page; none for NULL."""
    return F.coalesce(F.col(html), F.lit("")).cast("binary")


def write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write ``headers`` (``header``, ``payload_key``) and the distinct values of ``payloads``' one binary column."""
    payload = payloads.columns[0]
    keyed = payloads.select(F.sha2(payload, 256).alias("payload_key"), F.col(payload).alias("payload"))
    # Each task passes on one copy of a payload, however many pages share it.
    keyed.groupBy("payload_key").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")
    headers.select("header", "payload_key").write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``header``, full ``payload`` (also of revisits) and the original ``record`` bytes.

    Fails if a payload no longer has its digest.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("payload_key")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))).cast("binary")
    payloads = stored.select(F.col("payload_key").alias("stored_key"), F.when(intact, F.col("payload")).otherwise(damaged).alias("payload"))
    headers = spark.read.parquet(f"{path}/headers")
    records = headers.join(payloads, F.col("payload_key") == F.col("stored_key"), "left")
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    record = F.concat(F.col("header").cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    return records.select("header", "payload", record.alias("record"))


def header_field(name: str) -> Column:
    """The value of a WARC header field of ``header``; NULL if the record has none."""
    found = F.regexp_extract("header", rf"(?:^|\r\n){name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def archived_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Archive every page in a new archive and describe its records as read back."""
    pages = spark.read.parquet(f"{raw_dir}/pages.parquet")
    path = workspace(spark, "warc", uuid.uuid4().hex)
    write_archive(page_records(pages), pages.select(page_payload("html").alias("payload")), path)

    def page(field: str) -> Column:
        number = F.regexp_extract(header_field(field), r"<urn:page:(-?\d+)>", 1)
        return F.when(number != "", number).cast("long")

    return read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
