"""Archive web pages as WARC with payload deduplication, and summarise the contents of an archive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    lpad,
    map_filter,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    rank,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from forecourt.llm.arrays import let, tabulate
from forecourt.llm.warc_chunks import CHUNK_BYTES, write_chunks
from forecourt.operators.joins import Lookup, left_join_lookups, with_group_aggregates
from forecourt.sources.scratch import materialise

# The WARC profile URI for a revisit whose payload is identical to that of the record it refers to.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabet used by Spark's conv, and the standard one from RFC 4648.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response and its duplicates become revisits. Smaller payloads are always responses. The id is stored in a
    ``Page-ID`` header. A null html is treated as empty, a null url becomes ``about:blank`` and a null id ranks lowest.
    Duplicate rows each get a record, and other columns are ignored. Large html values are never truncated: they
    are split into rows of ``chunk_bytes`` before the shuffle. Empty input produces an empty manifest.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs room for at least one byte")
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _materialise_captures(payloads, date, min_revisit_bytes)
    captures = with_group_aggregates(captures, ["content"], original=F.max("capture"))

    # Join only the original of each duplicate group to its chunks, so that the join has no hot key.
    payload_chunks = _distinct_chunks(
        payloads.filter(octet_length("payload") >= min_revisit_bytes), chunk_bytes
    )
    is_dedup_eligible = col("size") >= min_revisit_bytes
    is_original = is_dedup_eligible & (col("capture") == col("original"))
    originals = (
        captures.filter(is_original)
        .drop("original", "payload")
        .join(payload_chunks.hint("merge"), "content")
    )
    other_captures = captures.filter(~is_original).withColumn(
        "original", when(is_dedup_eligible, col("original"))
    )
    sorted_originals = originals.sortWithinPartitions("content", "chunk_no")
    chunks = sorted_originals.unionByName(
        _split_payloads(other_captures, chunk_bytes), allowMissingColumns=True
    )
    return write_chunks(_with_record_headers(chunks, date), folder, in_order=True)


def summarise_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in a chunk table.

    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload_bytes``,
    ``payload_digest``, ``refers_to`` (the page id of a revisit's response) and ``digest_ok``. Size and
    digest are computed from the bytes read; a revisit takes them from its response, or gets null if that
    is missing. ``digest_ok`` indicates whether the computed digest matches the one the record declares.
    """
    headers = col("headers")
    last_chunks = chunks.filter(
        col("is_last") & headers["WARC-Type"].isin("response", "revisit")
    ).select(
        headers["Page-ID"].try_cast("long").alias("page_id"),
        headers["WARC-Target-URI"].alias("url"),
        "record_id",
        headers["WARC-Type"].alias("record_type"),
        headers["WARC-Refers-To"].alias("response_id"),
        headers["WARC-Payload-Digest"].alias("declared"),
        struct("payload_bytes", "payload_digest").alias("own"),
    )
    records = materialise(last_chunks, "records")
    is_response = col("record_type") == "response"
    responses = records.filter(is_response).groupBy(
        col("record_id").alias("response_id")
    )
    originals = responses.agg(
        F.max("page_id").alias("refers_to"), F.max("own").alias("original")
    )

    payload_stats = when(is_response, col("own")).otherwise(col("original"))
    return left_join_lookups(records, Lookup(originals, ["response_id"])).select(
        "page_id",
        "url",
        "record_id",
        "record_type",
        payload_stats["payload_bytes"].alias("payload_bytes"),
        payload_stats["payload_digest"].alias("payload_digest"),
        "refers_to",
        (
            col("declared") == concat(lit("sha1:"), payload_stats["payload_digest"])
        ).alias("digest_ok"),
    )


def _materialise_captures(
    payloads: DataFrame, date: str, min_revisit_bytes: int
) -> DataFrame:
    """Materialise page metadata so record ids are stable across task retries. Only small payloads are kept inline."""
    page_id = col("page_id").cast("long")
    url = coalesce("url", lit("about:blank"))
    record_hash = md5(
        concat_ws(" ", lit(date), url, F.hex("content"), monotonically_increasing_id())
    )
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = payloads.select(
        "content",
        struct(
            page_id.alias("page_id"), url.alias("url"), record_id.alias("record_id")
        ).alias("capture"),
        octet_length("payload").alias("size"),
        let(sha1("payload"), _hex_to_base32).alias("digest"),
        when(octet_length("payload") < min_revisit_bytes, col("payload"))
        .otherwise(lit(b""))
        .alias("payload"),
    )
    return materialise(captures, "captures")


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping each group of ten hex digits to eight Base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def _split_payloads(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``payload`` into one row per chunk, with ``chunk_no`` and ``data``. An empty payload yields one chunk."""

    def split_payload(payload: Column) -> Column:
        n_chunks = greatest(ceil(octet_length(payload) / chunk_bytes), lit(1))
        return tabulate(
            n_chunks,
            lambda chunk_no: substring(
                payload, chunk_no * chunk_bytes + 1, chunk_bytes
            ),
        )

    return rows.select(
        "*", posexplode(let(col("payload"), split_payload)).alias("chunk_no", "data")
    ).drop("payload")


def _distinct_chunks(payloads: DataFrame, chunk_bytes: int) -> DataFrame:
    """Deduplicate payloads by ``content`` hash and return their chunks.

    All chunks of a copy share a rank, and Spark applies the window group limit before the shuffle, so each task
    shuffles one copy however many it reads. The result is the same whichever copy is kept, even on a task retry.
    """
    copies = payloads.select(
        "content", "payload", monotonically_increasing_id().alias("copy")
    )
    ranked = _split_payloads(copies, chunk_bytes).withColumn(
        "rank", rank().over(Window.partitionBy("content").orderBy("copy"))
    )
    return ranked.filter(col("rank") == 1).select("content", "chunk_no", "data")


def _with_record_headers(chunks: DataFrame, date: str) -> DataFrame:
    """Build the chunk table, deriving WARC and HTTP headers from ``capture`` and, for revisits, ``original``."""
    is_revisit = col("original").isNotNull()
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_head = concat(
        lit(http_prefix), col("size").cast("string"), lit("\r\n\r\n")
    ).cast("binary")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("capture.record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("capture.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("capture.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_head).cast("long") + stored_bytes,
    }
    headers = map_from_arrays(
        lit(list(fields)), array(*(value.cast("string") for value in fields.values()))
    )
    return chunks.select(
        "capture.record_id",
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.alias("http_head"),
        "chunk_no",
        "data",
    )
