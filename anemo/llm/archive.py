"""A content-addressed archive of web captures in WARC form.

Every payload is stored once under its SHA-256 digest; record headers are stored
exactly as written, in a table of their own. Joining both gives back the original
records, also those whose payload another capture brought in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 100


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line; nothing if the value is null. Line ends inside a value are percent-encoded."""
    safe = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _header(captured_at: str) -> Column:
    """The header block of a record, up to and with its empty line."""
    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))), _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))), F.lit("\r\n"))


def store_pages(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z",
                min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive (page_id, url, html) under ``folder``, which must be new: ``headers`` and ``payloads``.

    Of pages with the same payload of ``min_revisit_bytes`` or more, the one with
    the smallest page_id is a response and the others are revisits of it; shorter
    payloads are responses each. A null html is an empty payload, a null url is
    left out of the header. page_id must be a key; rows without one are left out.
    Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    source = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"))
    slim = written(source.select("page_id", "url", F.sha2("payload", 256).alias("digest"),
                                 F.octet_length("payload").cast("long").alias("bytes")), "archive-digests")
    shared = (slim.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    marked = written(slim.join(shared, "digest", "left").withColumn(
        "refers_to", F.when((F.col("page_id") > F.col("first")) & (F.col("bytes") >= min_revisit_bytes), F.col("first"))),
        "archive-records")
    marked.select("digest", _header(captured_at).alias("header")).write.parquet(f"{folder}/headers")
    # Only the ids of repeated payloads take part in the join; what is stored moves once at most.
    repeats = marked.where("page_id > first").select("page_id")
    (source.join(repeats, "page_id", "left_anti").select(F.sha2("payload", 256).alias("digest"), "payload")
     .write.parquet(f"{folder}/payloads"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: header, payload and what the header says, one row per capture.

    ``payload`` is the full payload of revisits too. ``payload_digest`` and
    ``payload_bytes`` are taken from the stored bytes; a payload that no longer has
    the digest it is stored under fails the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads").withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    stored = stored.withColumn("digest", F.when(F.col("digest") == F.col("payload_digest"), F.col("digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("string")))

    def value(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?m)^{name}: {pattern}", 1), F.lit(""))
    return spark.read.parquet(f"{folder}/headers").join(stored, "digest").select(
        value("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"), "header", "payload", "payload_bytes",
        "payload_digest", value("WARC-Type", "([a-z]+)").alias("record_type"),
        value("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files that other tools read; revisits carry no payload."""
    body = F.when(F.col("record_type") == "revisit", "").otherwise(F.decode("payload", "UTF-8"))
    (records.select(F.concat("header", body)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
