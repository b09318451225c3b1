"""Streaming reader and writer for WARC archives (ISO 28500). Records are chunked to bound memory use.

A record is one or more rows that share a ``record_id``, with a zero-based ``chunk_no``. Each row has the
record's ``headers``, the ``http_head`` that precedes the payload, if any, and its slice of the payload as
``data``. The reader also adds ``payload_bytes`` and ``payload_digest``, the cumulative size and SHA-1
of the payload through that chunk, so the row with ``is_last`` describes the whole record.
"""

from __future__ import annotations

import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import chain, count, groupby
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    map_entries,
    replace,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.manifests import FileSet, one_per_task
from forecourt.llm.tasks import (
    to_arrow_table,
    make_attempt_filename,
    rebatch_by_bytes,
    resolve_filesystem,
)

CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 4 << 20
_MAX_HEADER_BYTES = 1 << 20
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31

_CHUNKS_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("record_id", pa.string()),
        ("chunk_no", pa.int32()),
        ("is_last", pa.bool_()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.binary()),
        ("data", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def write_chunks(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    file_bytes: int = 1 << 30,
    gzip_level: int = 4,
) -> DataFrame:
    """Write chunks as gzipped WARC archives and return a manifest of ``file``, ``n_records`` and ``n_bytes``.

    Each record is a separate gzip member, as random-access tools expect. The write fails if a record's
    size does not match its ``Content-Length``. Set ``in_order`` to skip the shuffle when each record's
    chunks are already contiguous and sorted within one partition.
    """
    file_set = FileSet(chunks.sparkSession, output_dir)
    output_uri = file_set.prepare()

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in rebatch_by_bytes(batches, "data", _BATCH_BYTES)
        )
        records = (
            record for _, record in groupby(rows, lambda chunk: chunk["record_id"])
        )
        for file_index, first_record in enumerate(records):
            filename = make_attempt_filename(file_index, ".warc.gz")
            n_records = 0
            n_bytes = 0
            filesystem, path = resolve_filesystem(f"{output_uri}/{filename}")
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for record in chain([first_record], records):
                    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
                    n_bytes += sum(
                        stream.write(compressor.compress(part))
                        for part in _serialise_record(record)
                    )
                    n_bytes += stream.write(compressor.flush())
                    n_records += 1
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    # Percent-encode CR and LF, since a line break in a value would terminate the header field.
    header_lines = transform(
        map_entries("headers"),
        lambda field: replace(
            replace(
                concat(field["key"], lit(": "), field["value"]), lit("\r"), lit("%0D")
            ),
            lit("\n"),
            lit("%0A"),
        ),
    )
    warc_header = concat(
        lit("WARC/1.1\r\n"), array_join(header_lines, "\r\n"), lit("\r\n\r\n")
    ).cast("binary")
    block_bytes = col("headers")["Content-Length"].cast("long").alias("block_bytes")
    output_df = chunks.select(
        "record_id",
        "chunk_no",
        warc_header.alias("head"),
        block_bytes,
        "http_head",
        "data",
    )
    if not in_order:
        output_df = output_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    return file_set.commit(
        output_df.mapInArrow(
            write_archives, "file string, n_records long, n_bytes long"
        )
    )


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives in ``input_dir`` as chunks, with at most ``chunk_bytes`` of payload per row.

    Accepts the output of :func:`write_chunks` or any directory of ``.warc`` and ``.warc.gz``
    files. Header names are normalised to canonical case, and repeated fields are joined with
    commas. A record without a payload yields one empty chunk. A corrupt or truncated archive raises
    an error that names the file.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk needs room for at least one byte")

    def read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["address"].to_pylist() for batch in batches
        ):
            for row, row_bytes in _read_archive(uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += row_bytes
                if buffered_bytes >= _BATCH_BYTES:
                    yield from to_arrow_table(rows, _CHUNKS_SCHEMA).to_batches()
                    rows, buffered_bytes = [], 0
        yield from to_arrow_table(rows, _CHUNKS_SCHEMA).to_batches()

    return _list_archives(spark, input_dir).mapInArrow(
        read_archives, from_arrow_schema(_CHUNKS_SCHEMA)
    )


def _list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    file_set = FileSet(spark, input_dir)
    if file_set.manifest.exists():
        return file_set.one_per_task()
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return one_per_task(
        reader.load(input_dir).select(col("_metadata.file_path").alias("address"))
    )


def _serialise_record(chunks: Iterable[dict[str, Any]]) -> Iterator[bytes]:
    """Yield one record's bytes chunk by chunk, validating chunk order and total length."""
    for expected_no, chunk in enumerate(chunks):
        if chunk["chunk_no"] != expected_no:
            raise ValueError(
                f"Record {chunk['record_id']} has chunk {chunk['chunk_no']} in place of {expected_no}"
            )
        if expected_no == 0:
            http_header = chunk["http_head"] or b""
            bytes_written = len(http_header)
            yield chunk["head"] + http_header
        bytes_written += len(chunk["data"])
        yield chunk["data"]
    if bytes_written != chunk["block_bytes"]:
        raise ValueError(
            f"Record {chunk['record_id']} has {bytes_written} bytes, not {chunk['block_bytes']}"
        )
    yield _RECORD_END


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[tuple[tuple, int]]:
    """Yield each chunk row of an archive with its size in bytes."""
    filesystem, path = resolve_filesystem(uri)
    try:
        with io.BufferedReader(filesystem.open_input_stream(path), 1 << 18) as stream:
            while version_line := stream.readline(_MAX_HEADER_BYTES):
                if version_line.startswith(b"WARC/"):
                    yield from _read_record(stream, uri, chunk_bytes)
                elif version_line.strip():
                    raise ValueError("a record does not begin with WARC/")
    except (OSError, ValueError) as error:
        raise ValueError(f"The archive {uri} cannot be read: {error}") from error


def _read_record(
    stream: BinaryIO, uri: str, chunk_bytes: int
) -> Iterator[tuple[tuple, int]]:
    warc_header = _read_header(stream, _MAX_HEADER_BYTES + 1)
    headers = _parse_fields(warc_header)
    if not headers.get("Content-Length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    payload_size = int(headers["Content-Length"])
    http_header = None
    if headers.get("Content-Type", "").lower().startswith("application/http"):
        http_header = _read_header(stream, min(payload_size, _MAX_HEADER_BYTES + 1))
        payload_size -= len(http_header)

    record_id = headers.get("WARC-Record-ID")
    fields = list(headers.items())
    hasher = sha1()
    bytes_read = 0
    if max(len(warc_header), len(http_header or b"")) > _MAX_HEADER_BYTES:
        raise ValueError(
            f"record {record_id} has a head of more than {_MAX_HEADER_BYTES} bytes"
        )
    for chunk_no in count():
        data = stream.read(read_size := min(payload_size - bytes_read, chunk_bytes))
        if len(data) < read_size:
            raise ValueError(f"record {record_id} is cut off")
        hasher.update(data)
        bytes_read += len(data)
        digest = b32encode(hasher.digest()).decode()
        row = (
            uri,
            record_id,
            chunk_no,
            bytes_read == payload_size,
            fields,
            http_header,
            data,
            bytes_read,
            digest,
        )
        yield row, len(warc_header) + len(http_header or b"") + len(data)
        if bytes_read == payload_size:
            return


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, stopping at ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields: dict[str, str] = {}
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    for line in filter(None, unfolded.split("\n")):
        name, _, value = line.partition(":")
        parts = name.strip().upper().split("-")
        name = "-".join(
            part if part in ("WARC", "ID", "IP", "URI") else part.title()
            for part in parts
        )
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    return fields
