"""A content-addressed archive of web captures in WARC form.

The archive is two tables. ``payloads`` holds every distinct payload once under
its SHA-256; ``records`` holds each record's exact header bytes and the key of
its payload. Joining them gives back the original records byte for byte, and
``write_warc`` exports those as plain WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.llm.frames import stored
from tubetally.sources.tables import read_table

#: Payloads of at least this many bytes are recorded once; later captures revisit them.
REVISIT_BYTES = 1000
CRLF = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    digest = F.md5(F.coalesce(page_id.cast("string"), F.lit("")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null. Line ends in a value would end the header."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value, CRLF, ""), F.lit(CRLF)), F.lit(""))


def describe(pages: DataFrame, captured_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """One record per page: ``page_id, key, header``, without the payload.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes the largest
    ``page_id`` is the response and the others revisit it. Null html is an
    empty payload; a null url leaves its header line out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = stored(
        pages.select(
            "page_id",
            "url",
            F.unhex(F.sha2(payload, 256)).alias("key"),
            F.sha1(payload).alias("sha1"),
            F.length(payload).cast("long").alias("size"),
        ),
        "captures",
    )
    owners = captures.groupBy("key").agg(F.max("page_id").alias("owner"))
    revisit = (F.col("size") >= REVISIT_BYTES) & (F.col("page_id") != F.col("owner"))
    revisit = F.coalesce(revisit, F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(CRLF),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(captured_at)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(
            revisit,
            F.concat(_field("WARC-Profile", F.lit(REVISIT_PROFILE)), _field("WARC-Refers-To", _record_id(F.col("owner")))),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", (F.when(revisit, 0).otherwise(F.col("size")) + len(HTTP_HEAD)).cast("string")),
        F.lit(CRLF + HTTP_HEAD),
    )
    return captures.join(owners, "key").select(
        "page_id", "key", header.cast("binary").alias("header"), F.when(revisit, F.col("owner")).alias("refers_to")
    )


def archive(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write ``pages`` to the archive; returns its ``records`` and ``payloads`` tables."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    distinct = pages.select(F.unhex(F.sha2(payload, 256)).alias("key"), payload.alias("payload"))
    return stored(describe(pages), "records"), stored(distinct.dropDuplicates(["key"]), "payloads")


def reconstruct(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """The original records: header columns, ``payload`` and ``intact``.

    ``intact`` is false where the stored bytes no longer match their key or are
    missing. A revisit's payload is that of the record it refers to.
    """
    checked = payloads.withColumn("intact", F.unhex(F.sha2("payload", 256)) == F.col("key"))
    return records.join(checked, "key", "left").withColumn("intact", F.coalesce("intact", F.lit(False)))


def write_warc(reconstructed: DataFrame, path: str) -> None:
    """Export reconstructed records as gzipped WARC files below ``path``."""
    header = F.col("header").cast("string")
    body = F.when(header.startswith("WARC/1.1\r\nWARC-Type: revisit"), "").otherwise(F.col("payload").cast("string"))
    lines = reconstructed.select(F.concat(header, body).alias("value"))
    lines.write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(path)


def read_back(reconstructed: DataFrame) -> DataFrame:
    """What the records say: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are taken from the payload's bytes, the type from the header.
    """
    kind = F.regexp_extract(F.col("header").cast("string"), r"WARC-Type: (\w+)", 1)
    return reconstructed.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        kind.alias("record_type"),
        "refers_to",
        "intact",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and read every record back."""
    return read_back(reconstruct(*archive(read_table(spark, tables_dir, "pages"))))
