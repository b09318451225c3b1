"""Tests for reading and writing WARC archives. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import tracemalloc
import zlib
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from forecourt.llm import queries, warc, warc_chunks
from forecourt.llm.warc import archive_pages, summarise_archived_pages
from forecourt.llm.warc_chunks import read_chunks, write_chunks
from tests.llm.texts import collect_multiset, make_documents_df, prose, read_sample_rows

COLUMNS = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"


def make_pages_df(spark, rows):
    return make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def make_expected_row(page_id, html, refers_to):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        digest(payload),
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def make_warc_record(payload, *header_lines):
    header = "\r\n".join(
        ["WARC/1.0", *header_lines, f"content-length: {len(payload)}", "", ""]
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_edge_case_rows_round_trip(spark, tmp_path, at_any_size):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    cases = [
        (1, warc_like_html, 7),
        (7, warc_like_html, None),
        (None, warc_like_html, 7),
        (2, None, 3),
        (3, "", None),
    ]
    cases += [
        (4, "twice", 4),
        (4, "twice", None),
        (5, prose("long", 400_000), None),
        (None, "no id", None),
    ]
    urls = [None, "http://example.com/a\r\nWARC-Type: forged"] + [
        "http://example.com/é"
    ] * 7
    archive_pages(
        make_pages_df(spark, [(*case[:2], url) for case, url in zip(cases, urls)]),
        f"{tmp_path}/a b",
    )
    summary_df = summarise_archived_pages(read_chunks(spark, f"{tmp_path}/a b"))
    assert collect_multiset(summary_df.filter("digest_ok"), *COLUMNS) == Counter(
        make_expected_row(*case) for case in cases
    )
    assert len(collect_multiset(summary_df, "record_id")) == len(cases)
    assert {("about:blank",), ("http://example.com/a%0D%0AWARC-Type: forged",)} < set(
        collect_multiset(summary_df, "url")
    )


def test_records_are_valid_gzip_members_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (1, "tiny", "u1"),
        (2, "tiny", "u2"),
        (3, "large", "u3"),
        (4, "large", "u4"),
    ]
    archive_pages(
        make_pages_df(spark, rows),
        str(tmp_path),
        5,
        datetime(2024, 1, 2, tzinfo=UTC),
        chunk_bytes=2,
    )
    records = {}
    for data in (path.read_bytes() for path in tmp_path.glob("files/*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(data).decode().split("\r\n\r\n", 1)
            version, *header_lines = header.split("\r\n")
            fields = dict(line.split(": ", 1) for line in header_lines)
            data = decompressor.unused_data
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2024-01-02T00:00:00Z",
            )
            assert block[int(fields["Content-Length"]) :] == "\r\n\r\n"
            records[fields["WARC-Target-URI"]] = fields | {
                "payload": block.split("\r\n\r\n")[1]
            }
    assert [records[url]["payload"] for _, _, url in rows] == [
        "tiny",
        "tiny",
        "",
        "large",
    ]
    assert records["u3"]["WARC-Refers-To"] == records["u4"]["WARC-Record-ID"]
    assert records["u3"]["WARC-Payload-Digest"] == f"sha1:{digest(b'large')}"


def test_payloads_are_chunked_and_deduplicated_before_shuffle(
    spark, unmerged, tmp_path, monkeypatch, capsys
):
    texts = [prose("hot", 2_000), prose("rare", 3_000), "x" * 200]
    rows = [(page_id, texts[0], None) for page_id in range(60)] + [
        (60, texts[1], None),
        (61, texts[2], None),
    ]
    original_distinct_chunks = warc._distinct_chunks
    captured_dfs = []

    def spy_distinct_chunks(*args):
        captured_dfs.append(original_distinct_chunks(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(warc, "_distinct_chunks", spy_distinct_chunks)
    archive_pages(make_pages_df(spark, rows), str(tmp_path), chunk_bytes=100)
    expected = Counter(
        make_expected_row(page_id, html, 59 if page_id < 59 else None)
        for page_id, html, _ in rows
    )
    assert (
        collect_multiset(
            summarise_archived_pages(read_chunks(spark, str(tmp_path))).filter(
                "digest_ok"
            ),
            *COLUMNS,
        )
        == expected
    )

    captured_dfs[0].explain()
    pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(content"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Generate" in pre_shuffle_plan
    chunk_sizes = [len(row.data) for row in captured_dfs[0].collect()]
    assert (max(chunk_sizes), sum(chunk_sizes)) == (100, len("".join(texts).encode()))


def test_external_archives_round_trip_as_chunks_with_running_digests(
    spark, unmerged, tmp_path
):
    (tmp_path / "in box").mkdir()
    warcinfo_record = make_warc_record(
        b"",
        "WARC-Type: warcinfo",
        "warc-record-id: <a>",
        "Note: folded\r\n over",
        "Note: again",
    )
    (tmp_path / "in box" / "plain.warc").write_bytes(warcinfo_record)
    payload = bytes(range(250))
    (tmp_path / "in box" / "packed.warc.gz").write_bytes(
        gzip.compress(make_warc_record(payload, "WARC-Record-ID: <b>"))
    )

    chunks_df = read_chunks(spark, f"{tmp_path}/in box", chunk_bytes=100)
    columns = (
        "record_id",
        "chunk_no",
        "is_last",
        "data",
        "payload_digest",
        "headers.Note",
    )
    expected = [
        (
            "<b>",
            n,
            n == 2,
            payload[100 * n :][:100],
            digest(payload[: 100 * n + 100]),
            None,
        )
        for n in range(3)
    ]
    assert collect_multiset(chunks_df, *columns) == Counter(
        [*expected, ("<a>", 0, True, b"", digest(b""), "folded over, again")]
    )

    assert (
        write_chunks(chunks_df.repartition(4), f"{tmp_path}/out", file_bytes=1).count()
        == 2
    )
    assert collect_multiset(
        read_chunks(spark, f"{tmp_path}/out", chunk_bytes=100), *columns
    ) == collect_multiset(chunks_df, *columns)
    with pytest.raises(Exception, match="has 200 bytes, not 250"):
        write_chunks(chunks_df.filter("chunk_no < 2"), f"{tmp_path}/out")


def test_large_record_is_read_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_warc_record(bytes(50_000_000)), 1)
    )
    tracemalloc.start()
    chunk_sizes = [
        size
        for _, size in warc_chunks._read_archive(
            (tmp_path / "huge.warc.gz").as_uri(), 1 << 16
        )
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(chunk_sizes) > 50_000_000 > 25 * peak_bytes


@pytest.mark.parametrize(
    "name, data",
    [("cut.warc", make_warc_record(b"payload")[:-7]), ("junk.warc.gz", b"not gzip")],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, name, data):
    (tmp_path / name).write_bytes(data)
    with pytest.raises(Exception, match=f"{name} cannot be read"):
        read_chunks(spark, str(tmp_path)).collect()


def test_oversized_http_header_error_includes_record_id(tmp_path):
    # Synthetic HTTP response with a header that exceeds the size limit.
    block = b"HTTP/1.1 200 OK\r\nPadding: " + b"x" * (1 << 20) + b"\r\n\r\nhello"
    header = f"WARC/1.1\r\nWARC-Record-ID: <wide>\r\nContent-Type: application/http\r\nContent-Length: {len(block)}"
    (tmp_path / "wide.warc").write_bytes(
        b"\r\n\r\n".join([header.encode(), block, b""])
    )
    with pytest.raises(ValueError, match="record <wide> has a head of more than"):
        list(warc_chunks._read_archive((tmp_path / "wide.warc").as_uri(), 100))


def test_empty_input_returns_no_rows(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path))
    assert summarise_archived_pages(read_chunks(spark, str(tmp_path))).collect() == []


def test_round_trip_query_summarises_every_page(spark, data_dir):
    rows = sorted(read_sample_rows(data_dir, "pages", "page_id", "html"))
    max_id_by_html = {html or "": page_id for page_id, html in rows}
    refers_to_ids = (
        None if max_id_by_html[html or ""] == page_id else max_id_by_html[html or ""]
        for page_id, html in rows
    )
    expected = Counter(
        make_expected_row(*row, refers_to)
        for row, refers_to in zip(rows, refers_to_ids)
    )
    assert (
        collect_multiset(queries.warc_round_trip(spark, data_dir), *COLUMNS) == expected
    )
