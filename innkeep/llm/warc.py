"""Content-addressed web archive: every payload is stored once.

Payload bytes live in one table under their SHA-256, record headers in another,
exactly as written. Joining the two gives back every record. The first record
with a payload is a ``response``, later ones are ``revisit`` records that refer
to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as payload digests are written in web archives."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    hexed = F.sha1(payload)
    # 20 bits at a time: five hexadecimal digits are four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), digits, BASE32)


def _record_id(id: Column) -> Column:
    """A URN from which the id can be read back; a NULL id leaves it empty."""
    return F.concat(F.lit("<urn:page:"), F.url_encode(F.coalesce(id.cast("string"), F.lit(""))), F.lit(">"))


def header_field(name: str) -> Column:
    """The value of a field in the column ``header``; NULL if it is missing or empty."""
    value = F.regexp_extract("header", rf"(?md)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def _header(captured_at: str) -> Column:
    """The header block of a record, from its type and digest columns."""
    revisit = F.col("record_type") == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.translate("url", "\r\n", "  ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                              "identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "),
                 F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url",
                  html: str = "html", least_bytes: int = 0,
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` below ``folder``.

    Of the records with an equal payload of at least ``least_bytes`` bytes, the
    one with the smallest id is the response and the others revisit it; smaller
    payloads are always responses. NULL html is an empty payload. Rows that
    repeat an id get the same record again; a row without an id is a revisit
    unless no equal payload has one. Two payloads with one SHA-256 but
    different SHA-1 or length stop the write.
    """
    payload = F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    digest = F.sha2("payload", 256)
    records = rows.select("id", "url", digest.alias("address"),
                          base32_sha1(F.col("payload")).alias("payload_digest"),
                          F.octet_length("payload").cast("long").alias("payload_bytes"))
    proof = F.struct("payload_digest", "payload_bytes")
    firsts = (records.groupBy("address")
              .agg(F.min("id").alias("first"), F.min(proof).alias("a"), F.max(proof).alias("b"))
              .select("address", F.when(F.col("a") == F.col("b"), F.col("first")).otherwise(
                  F.raise_error(F.concat(F.lit("different payloads share "), "address")))
                  .alias("first"))).checkpoint()
    repeats = (F.col("payload_bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first"))
    (records.join(firsts, "address")
     .withColumn("record_type", F.when(repeats, "revisit").otherwise("response"))
     .withColumn("refers_to", F.when(repeats, F.col("first")))
     .select("id", "address", _header(captured_at).alias("header"))
     .write.parquet(f"{folder}/headers"))
    # The id enters as its hash, which is set for NULL too. Join and removal of
    # repeated rows then share one key, and payloads are shuffled once.
    key = ["address", "key"]
    owner = firsts.select("address", F.xxhash64("first").alias("key"))
    addressed = rows.select(digest.alias("address"), F.xxhash64("id").alias("key"), "payload")
    (addressed.join(owner, key, "left_semi").dropDuplicates(key).select("address", "payload")
     .write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive with its full payload.

    Columns: ``id, record_type, refers_to, payload_bytes, payload_digest,
    header, payload``. Type, reference and digest are read from the stored
    headers. A payload that does not match its address, a header without its
    payload, and a header whose digest or length is not that of its payload stop
    the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    payloads = stored.select(
        F.col("address").alias("_address"), (F.col("address") == F.sha2("payload", 256)).alias("_whole"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("_digest"), "payload")
    headers = spark.read.parquet(f"{folder}/headers").select("id", "address", "header")
    kind = header_field("WARC-Type")
    body = F.when(kind == "revisit", F.lit(0)).otherwise(F.col("payload_bytes"))
    agrees = ((header_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), F.col("_digest")))
              & (header_field("Content-Length").cast("long") == body))
    fault = (F.when(F.col("_address").isNull(), "missing payload ")
             .when(~F.col("_whole"), "damaged payload ")
             .when(~F.coalesce(agrees, F.lit(False)), "header does not match payload "))
    named = F.url_decode(F.regexp_extract(header_field("WARC-Refers-To"), "^<urn:page:(.*)>$", 1))
    return (headers.join(payloads, F.col("address") == F.col("_address"), "left")
            .select("id", F.when(fault.isNull(), kind).otherwise(
                        F.raise_error(F.concat(fault, "address"))).alias("record_type"),
                    F.when(named != "", named).cast(headers.schema["id"].dataType).alias("refers_to"),
                    "payload_bytes", F.substring(header_field("WARC-Payload-Digest"), 6, 32)
                    .alias("payload_digest"), "header", "payload"))


def record_bytes() -> Column:
    """A record as it stands in an archive file: header, payload (responses only), two line ends."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(
        F.lit("").cast("binary"))
    return F.concat(F.col("header").cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
