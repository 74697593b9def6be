"""Convert web pages to and from WARC records, deduplicating identical payloads."""

import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.frames import checkpoint_to_storage
from matchframe.llm.text import let
from matchframe.llm.warc import RECORD_END
from matchframe.operators.skew import join_lookup

# WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_PATTERN = r"^<urn:page:(-?[0-9]+):"


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 in upper-case base32, as used in WARC headers. Ten hex digits map to eight base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        return F.concat(
            *[
                F.lpad(F.conv(F.substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in (1, 11, 21, 31)
            ]
        )

    conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(
        let(F.sha1(payload), hex_to_base32),
        conv_alphabet,
        string.ascii_uppercase + "234567",
    )


def pages_to_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Serialise each page as a binary WARC ``record``. The payload is its full HTML in UTF-8, or empty if null.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the lowest ``page_id`` become
    response records, and the rest become revisit records that refer to that page and have no payload. A page with
    a null ID is always a response and is never referenced. Null URLs are omitted from the header, and line breaks
    in URLs are percent-encoded. Other columns are ignored, so their names can't collide. Empty input gives no records.

    Record IDs are built from the page ID and payload digest. Rows that match on both get the same record ID, which
    the WARC standard forbids, so drop such duplicates first if the archives are for a strict reader.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    payloads = join_lookup(
        payloads,
        checkpoint_to_storage(duplicates.drop("pages")),
        ["digest"],
        ["page_id"],
    )
    return payloads.select(_build_record(captured_at).alias("record"))


def records_to_pages(records: DataFrame) -> DataFrame:
    """Extract pages from the output of :func:`warc.read_records`.

    Each row has ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``. Responses include
    their ``payload``, from which the size and digest are recomputed; revisits have the original page's ID in
    ``refers_to`` instead. Other record types are filtered out. Page IDs are null for records that weren't
    produced by :func:`pages_to_records`.
    """

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(f"warc-{name}"))

    def extract_page_id(name: str) -> Column:
        return F.regexp_extract(get_header(name), _PAGE_ID_PATTERN, 1).try_cast(
            "bigint"
        )

    is_response = get_header("type") == "response"
    http_header = F.substring_index(
        F.col("block").cast("string"), RECORD_END.decode(), 1
    )
    body = F.substr("block", F.octet_length(http_header) + len(RECORD_END) + 1)
    declared_bytes = F.regexp_extract(
        http_header, r"(?im)^content-length: *([0-9]+)", 1
    ).try_cast("bigint")
    declared_digest = F.substring_index(get_header("payload-digest"), ":", -1)
    captures = records.filter(get_header("type").isin("response", "revisit"))
    return captures.withColumn("payload", F.when(is_response, body)).select(
        extract_page_id("record-id").alias("page_id"),
        get_header("target-uri").alias("url"),
        get_header("type").alias("record_type"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, payload_digest(F.col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        extract_page_id("refers-to").alias("refers_to"),
        "payload",
    )


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a binary header from the start line, the non-null fields and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(start_line), *lines).cast("binary"), F.lit(RECORD_END)
    )


def _build_record(captured_at: datetime) -> Column:
    def build_record_id(page_id_col: str) -> Column:
        return F.format_string(
            "<urn:page:%s:%s>", F.col(page_id_col).cast("string"), "digest"
        )

    is_revisit = F.col("page_id") > F.col("original")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(
            captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    return F.concat(_build_header("WARC/1.1", fields), block, F.lit(RECORD_END))
