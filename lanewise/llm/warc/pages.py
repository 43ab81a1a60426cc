"""Archive web pages with deduplicated payloads, and list the contents of those archives."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.distributed.materialize import materialize_to_parquet
from lanewise.functions import ColumnOrName
from lanewise.llm.selection import (
    bloom_might_contain,
    with_first_of_group,
    with_row_ids,
)
from lanewise.llm.text import coalesce_empty
from lanewise.llm.warc.source import read_warc, write_warc

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row. The payload is the UTF-8 HTML, or empty if null.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls last) is
    stored as a ``response``, and the rest, including duplicate rows, become ``revisit`` records that refer to it.
    Headers for a null id or URL are omitted. Only pages with duplicate payloads are shuffled.
    """
    payload = coalesce_empty("html").cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    payload_hash = F.xxhash64("payload")
    is_large = F.length("payload") >= min_revisit_bytes
    duplicates = materialize_to_parquet(
        df.where(is_large)
        .groupBy(payload_hash.alias("payload_hash"))
        .count()
        .where("count > 1")
    )
    df = df.withColumns(
        {"payload_hash": payload_hash, "sha256": F.sha2("payload", 256)}
    )
    maybe_duplicate = bloom_might_contain(duplicates, F.col("payload_hash")) & is_large

    candidates = with_first_of_group(
        with_row_ids(df.where(maybe_duplicate)), "sha256", "page_id", "url"
    )
    candidates = candidates.withColumn(
        "first", F.expr("if(row_id = first.row_id, null, first)")
    )
    annotated_pages = candidates.unionByName(
        df.where(~maybe_duplicate), allowMissingColumns=True
    )
    write_warc(
        _build_warc_records(annotated_pages, captured_at or datetime.now(UTC)), folder
    )


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List each archived ``page_id`` with its ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    For a response, the size and digest are computed from the stored payload. For a revisit, they are read from the
    headers, and ``refers_to`` is the ``page_id`` of the original response.
    """
    columns = [
        "record_type",
        "payload_digest",
        "http_head",
        "payload",
        "page_id",
        "refers_to_page_id",
    ]
    records = read_warc(
        spark, folder, columns, where=F.col("record_type").isin("response", "revisit")
    )
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("bigint")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return records.withColumn("sha1", F.sha1("payload")).select(
        F.col("page_id").try_cast("bigint"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(is_response, _base32("sha1"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        F.col("refers_to_page_id").try_cast("bigint").alias("refers_to"),
    )


def _build_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build revisit records for pages whose ``first`` column points to an original, and responses for the rest."""

    def build_record_id(*key_cols: ColumnOrName) -> Column:
        digest = F.md5(F.concat_ws(" ", date, "sha256", *key_cols))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.isnotnull("first")
    headers = {
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id").cast("string"),
        "Refers-To-Page-ID": F.col("first.page_id").cast("string"),
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return pages.withColumn("sha1", F.sha1("payload")).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page_id", "url", F.when(is_revisit, F.col("row_id"))).alias(
            "record_id"
        ),
        date.alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, build_record_id("first.page_id", "first.url")).alias(
            "refers_to"
        ),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(http_head), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _base32(sha1_col: str) -> Column:
    """Convert a 40-digit hex digest to base 32, 40 bits at a time."""
    parts = (
        F.lpad(F.conv(F.substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*parts), _SPARK_DIGITS, _BASE32_DIGITS)
