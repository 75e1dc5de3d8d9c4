"""Archive web pages as WARC records with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring_index,
    translate,
    unhex,
    when,
)

from tickloom.functions.expressions import bind
from tickloom.llm.warc_source import BLOCK, read_warc, write_warc
from tickloom.schemas import LONG, STRING, build_schema
from tickloom.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Spark's base-32 alphabet and the RFC 4648 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_ARCHIVED_PAGE_SCHEMA = build_schema(
    build_schema(
        warc_type=STRING,
        warc_target_uri=STRING,
        warc_payload_digest=STRING,
        page_id=LONG,
        refers_to_page_id=LONG,
    ),
    BLOCK,
)


def write_warc_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: str,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, passing ``options`` to the ``warc`` source.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes a response record and the rest become
    revisit records that refer to it. Null ids sort lowest. Duplicate rows produce duplicate records. A null URL is
    written as ``about:blank``. Payloads are never truncated, empty input writes no files, and other columns are ignored.
    """
    write_warc(
        build_warc_records(pages, min_revisit_bytes, captured_at or datetime.now(UTC)),
        path,
        **options,
    )


def build_warc_records(
    pages: DataFrame, min_revisit_bytes: int, captured_at: datetime
) -> DataFrame:
    """Build the records that :func:`write_warc_pages` writes.

    Only the hashes of duplicate payloads are joined back. They are materialized first, so Spark can broadcast them
    if there are few, or otherwise split the skewed partition of a heavily duplicated payload.
    """
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    payload_groups = hashed_pages.filter(
        length("payload") >= min_revisit_bytes
    ).groupBy("content")
    duplicates = payload_groups.agg(
        F.max("page_id").alias("original_id"), count("*").alias("copies")
    ).filter("copies > 1")
    joined = hashed_pages.join(
        materialize(duplicates.drop("copies")), "content", "left"
    )

    is_revisit = col("original_id").isNotNull() & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    http_header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return joined.select(
        when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _build_record_id("page_id").alias("warc_record_id"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("warc_date"),
        col("url").alias("warc_target_uri"),
        concat(lit("sha1:"), sha1_base32("payload")).alias("warc_payload_digest"),
        when(is_revisit, _REVISIT_PROFILE).alias("warc_profile"),
        when(is_revisit, _build_record_id("original_id")).alias("warc_refers_to"),
        "page_id",
        when(is_revisit, col("original_id")).alias("refers_to_page_id"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit(http_header_prefix), length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_warc_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_warc_pages` output as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For response records they are computed from
    the bytes read. Revisit records have a null payload, so the values come from their headers.
    """
    records = read_warc(
        spark,
        path,
        _ARCHIVED_PAGE_SCHEMA,
        where=col("warc_type").isin("response", "revisit"),
    )
    payload = when(col("warc_type") == "response", col("payload"))
    content_length = regexp_extract(
        "http_head", r"(?im)^Content-Length: *(\d+)", 1
    ).try_cast("long")
    return records.select(
        "page_id",
        coalesce(length(payload), content_length).alias("payload_bytes"),
        coalesce(
            sha1_base32(payload), substring_index("warc_payload_digest", ":", -1)
        ).alias("payload_digest"),
        col("warc_type").alias("record_type"),
        col("refers_to_page_id").alias("refers_to"),
        col("warc_target_uri").alias("url"),
        payload.alias("payload"),
    )


def sha1_base32(payload: Column | str) -> Column:
    """Return the base-32 SHA-1 digest used in WARC files. Every ten hex digits convert to eight base-32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(digest.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 41, 10)
            )
        )

    return translate(bind(sha1(payload), hex_to_base32), *_BASE32_DIGITS)


def _build_record_id(id_column: str) -> Column:
    """Derive a deterministic UUID from page id and content, so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(":", id_column, F.hex("content")))
    return regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
