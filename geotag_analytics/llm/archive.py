"""A content-addressed web archive in the WARC record format.

Each distinct payload is stored once, under its SHA-256 digest, in one table;
the exact record headers lie in another.  The first page with a payload is a
``response`` record; pages with the same payload are ``revisit`` records that
refer to it.  Full records come back by joining the two tables on the digest.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotag_analytics.session import storage_path

#: Digits of Spark's base-32 numbers and those of the WARC digest alphabet.
NUMBER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
DIGEST_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2024-01-01T00:00:00Z"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 in base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), NUMBER_DIGITS, DIGEST_DIGITS)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header_lines(*lines: tuple[str, Column]) -> Column:
    """``name: value`` lines, those with a null value left out, and the empty line after them."""
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        F.array_join(F.array(*[F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in lines]), ""),
        F.lit("\r\n"),
    )


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every page as WARC records under ``path``.

    A null html is an empty payload.  A page without an id revisits the one with
    the smallest id; if no page of a payload has an id, all are responses.
    Payloads under ``least_bytes`` are always responses.  Two different payloads
    with one digest would be an error.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.sha2(payload, 256)
    check = F.xxhash64("payload")
    distinct = (
        pages.select("page_id", payload.alias("payload"), digest.alias("digest"))
        .groupBy("digest")
        .agg(
            F.min("page_id").alias("first_page"),
            F.first("payload").alias("payload"),
            F.assert_true(F.min(check) == F.max(check), "payloads differ under one digest").alias("checked"),
        )
    )
    distinct.select("digest", "first_page", "payload", base32_sha1(F.col("payload")).alias("sha1"),
                    F.octet_length("payload").alias("payload_bytes")).write.option("compression", "zstd").parquet(
        f"{path}/payloads")
    owners = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    another = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    revisit = another & (F.col("payload_bytes") >= least_bytes)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    body = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = _header_lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(CAPTURED)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_page")))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", body.cast("string")),
    )
    (
        pages.select("page_id", "url", digest.alias("digest"))
        .join(owners, "digest")
        .withColumn("http", http)
        .select("digest", header.alias("header"), "http")
        .write.option("compression", "zstd").parquet(f"{path}/records")
    )


def _field(name: str) -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its header fields, headers and full payload.

    ``captured`` is the page's HTTP message, rebuilt for revisits too.
    ``payload``, ``payload_bytes`` and ``payload_digest`` are read from it; a
    payload that does not match the record's own digest raises an error.
    ``record`` holds the bytes as a WARC file has them.
    """
    kind = _field("WARC-Type")
    page = F.regexp_extract(F.coalesce(_field("WARC-Record-ID"), F.lit("")), r"<urn:page:(-?\d+)>", 1)
    refers = F.regexp_extract(F.coalesce(_field("WARC-Refers-To"), F.lit("")), r"<urn:page:(-?\d+)>", 1)
    http = F.encode("http", "UTF-8")
    ending = F.lit(b"\r\n\r\n")
    rebuilt = (
        spark.read.parquet(f"{path}/records")
        .join(spark.read.parquet(f"{path}/payloads").select("digest", "payload"), "digest")
        .select(
            F.when(page != "", page).cast("long").alias("page_id"),
            _field("WARC-Target-URI").alias("url"),
            kind.alias("record_type"),
            F.when(refers != "", refers).cast("long").alias("refers_to"),
            _field("WARC-Payload-Digest").alias("stated"),
            "header",
            "http",
            F.concat(http, "payload").alias("captured"),
        )
    )
    payload = F.substring("captured", F.octet_length("http") + 1, F.octet_length("captured"))
    intact = F.col("stated") == F.concat(F.lit("sha1:"), "payload_digest")
    message = F.when(F.col("record_type") == "revisit", http).otherwise(F.col("captured"))
    return (
        rebuilt.withColumn("payload", payload)
        .withColumn("payload_digest", base32_sha1(F.col("payload")))
        .select(
            "page_id",
            "url",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.when(intact, F.col("payload_digest")).otherwise(
                F.raise_error(F.lit("a payload does not match the digest of its record"))
            ).alias("payload_digest"),
            "record_type",
            "refers_to",
            "header",
            "http",
            "payload",
            "captured",
            F.concat(F.encode("header", "UTF-8"), message, ending).alias("record"),
        )
    )


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write all pages to a new archive in the shared storage folder and read its records back.

    The archive stays there for later readers.  Repeated rows make repeated
    records; an empty table makes an empty archive.
    """
    spark = pages.sparkSession
    path = storage_path(spark, "archives", uuid4().hex)
    write_archive(pages, path, least_bytes)
    return read_archive(spark, path)
