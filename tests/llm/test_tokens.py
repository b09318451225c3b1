"""Tests for text tokenization and bit-packed token files."""

from __future__ import annotations

import io
import json
import tracemalloc
from collections import Counter
from functools import cache
from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from forecourt.llm import queries, tokens
from forecourt.llm.token_files import (
    TokenFile,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from forecourt.llm.tokens import Encoder, Vocabulary, tokenizer_path
from tests import tuning
from tests.llm.texts import collect_multiset, make_documents_df, prose, read_sample_rows

TOKENIZER_NAMES = queries.TOKEN_FILE_TOKENIZER, queries.PACKING_TOKENIZER

EDGE_CASE_FRAGMENTS = [
    *"aZs1.,!'<>|é…Σİ中🚗",
    " ",
    " ",
    "\n",
    "\n",
    *"\t\r\x00\x1c\x85 ̸́ 　",
    "<|endoftext|>",
    "'ll",
]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(Path(tokenizer_path(name)).read_text(), 2)


def reference_token_ids(name, text):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 2]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(text_encoder, texts):
    ids, token_counts = text_encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids.tolist() for token_ids in np.split(ids, token_counts.cumsum()[:-1])
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
@example(texts=["\n\n", "a"])
def test_segmented_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).cuts_words
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encoding_matches_reference_for_latin_characters(name):
    texts = [
        f"{char} {char}a\nB{char}{char}. Ab{char}\n" for char in map(chr, range(0x250))
    ]
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    for text in (prose(seed, 100) for seed in (1, 2, 1, 3, 2)):
        assert encode_texts(encoder(TOKENIZER_NAMES[0]), [text]) == [
            reference_token_ids(TOKENIZER_NAMES[0], text)
        ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_encoder_memory_is_bounded_with_many_distinct_words(monkeypatch, request, name):
    def get_allocated_bytes():
        pools = {
            pool.backend_name: pool
            for pool in (pa.default_memory_pool(), pa.system_memory_pool())
        }
        return tracemalloc.get_traced_memory()[0] + sum(
            pool.bytes_allocated() for pool in pools.values()
        )

    max_cache_bytes, overhead_bytes = 200_000, 50_000
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", max_cache_bytes)
    text_encoder = Encoder(Path(tokenizer_path(name)).read_text(), 2)
    encode_texts(text_encoder, [prose("first", 200)])
    tracemalloc.start()
    request.addfinalizer(tracemalloc.stop)
    baseline_bytes = get_allocated_bytes()
    for seed, num_words in enumerate([*[3_000] * 10, 60_000]):
        encode_texts(text_encoder, [prose(seed, num_words)])
        assert (
            get_allocated_bytes() - baseline_bytes <= max_cache_bytes + overhead_bytes
        )


def test_cache_does_not_truncate_token_ids_above_16_bits():
    tokenizer_config = json.loads(Path(tokenizer_path(TOKENIZER_NAMES[0])).read_text())
    tokenizer_config["model"]["vocab"]["a"] = 70_000
    assert encode_texts(Encoder(json.dumps(tokenizer_config), 2), ["a", "", "a"]) == [
        [70_000, 2],
        [2],
        [70_000, 2],
    ]


def test_unrecognised_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(tokenizer_path(TOKENIZER_NAMES[0])).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    expected_ids = (
        Tokenizer.from_str(json.dumps(tokenizer_config)).encode("one, two\nthree").ids
    )
    assert encode_texts(
        Encoder(json.dumps(tokenizer_config), 2), ["one, two\nthree"]
    ) == [[*expected_ids, 2]]


@given(st.integers(1, 32), st.integers(0, 200), st.integers(0, 9))
def test_bit_packing_round_trips_at_exact_bit_width(bit_width, count, seed):
    ids = np.random.default_rng(seed).integers(0, 1 << bit_width, count).astype("<u4")
    packed_int = sum(int(token_id) << i * bit_width for i, token_id in enumerate(ids))
    assert pack_bits(ids, bit_width) == packed_int.to_bytes(
        -(-count * bit_width // 8), "little"
    )
    assert (
        unpack_bits(pack_bits(ids, bit_width), bit_width, count).tolist()
        == ids.tolist()
    )


class TestFiles:
    @pytest.fixture
    def vocabulary(self, spark):
        return Vocabulary(spark, tokenizer_path(TOKENIZER_NAMES[0]), 2)

    def test_edge_case_rows_round_trip_in_order_across_files(
        self, spark, vocabulary, unmerged, tmp_path
    ):
        rows = [(doc_id, prose(doc_id, doc_id % 9)) for doc_id in range(-20, 40)]
        rows += [
            (50, None),
            (51, "twice"),
            (51, "twice"),
            (2**62, prose("long", 40_000)),
            (None, "no id"),
        ]
        with tuning.settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
        ):
            manifest_df = write_token_files(
                make_documents_df(spark, rows[::-1]),
                vocabulary,
                f"{tmp_path}/a b",
                100,
                150,
            )
        assert manifest_df.count() > 3
        ids = [reference_token_ids(TOKENIZER_NAMES[0], text) for _, text in rows]
        expected = zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, ids), initial=0),
            map(as_bytes, ids),
        )
        assert collect_multiset(read_token_files(spark, f"{tmp_path}/a b")) == Counter(
            expected
        )

    def test_range_reads_skip_unrelated_blocks_and_detect_corruption(
        self, spark, tmp_path
    ):
        large_vocabulary = Vocabulary(spark, tokenizer_path(TOKENIZER_NAMES[0]), 70_000)
        write_token_files(
            make_documents_df(spark, [(1, prose(1, 200))]),
            large_vocabulary,
            str(tmp_path),
            block_ids=50,
        )
        data = next(tmp_path.glob("files/*.tok")).read_bytes()
        ids = [*reference_token_ids(TOKENIZER_NAMES[0], prose(1, 200))[:-1], 70_000]
        # Flip one bit to corrupt the first block.
        token_file = TokenFile(io.BytesIO(bytes([data[0] ^ 1]) + data[1:]))
        assert token_file.bits == 17
        for start, stop in ((50, 100), (73, 74), (99, 251), (60, 60), (300, len(ids))):
            assert token_file.ids(start, stop).tolist() == ids[start:stop]
        with pytest.raises(ValueError, match="Block 0"):
            token_file.ids(49, 51)
        with pytest.raises(ValueError, match="not a complete"):
            TokenFile(io.BytesIO(data[:-1]))

    def test_only_successful_export_overwrites_previous_export(
        self, spark, vocabulary, tmp_path
    ):
        docs_df = make_documents_df(spark, [(1, "kept")])
        write_token_files(docs_df, vocabulary, str(tmp_path))
        (tmp_path / "files" / "part-0000000-00000-lost.tok").write_bytes(
            b"left by a lost task"
        )
        failing_df = docs_df.withColumn("text", raise_error("disk full").cast("string"))
        with pytest.raises(Exception, match="disk full"):
            write_token_files(failing_df, vocabulary, str(tmp_path))
        assert collect_multiset(read_token_files(spark, str(tmp_path)), "doc_id") == {
            (1,): 1
        }
        write_token_files(make_documents_df(spark, []), vocabulary, str(tmp_path))
        assert read_token_files(spark, str(tmp_path)).collect() == []

    def test_round_trip_query_matches_reference_encoding(self, spark, data_dir):
        rows = sorted(read_sample_rows(data_dir, "documents", "doc_id", "text"))
        ids = [reference_token_ids(TOKENIZER_NAMES[0], text) for _, text in rows]
        offsets = accumulate(map(len, ids), initial=0)
        expected = (
            (row[0], offset, len(token_ids), crc32(as_bytes(token_ids)))
            for row, offset, token_ids in zip(rows, offsets, ids)
        )
        assert collect_multiset(
            queries.token_file_round_trip(spark, data_dir)
        ) == Counter(expected)

    def test_trailing_whitespace_is_encoded_independently_of_next_document(
        self, spark, tmp_path
    ):
        texts = [
            f"word{first}{second}"
            for first, second in product(" \n\t\r\x0b\x0c\x85\xa0\u3000", repeat=2)
        ]
        make_documents_df(spark, enumerate(texts)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        expected = Counter(
            enumerate(
                crc32(as_bytes(reference_token_ids(TOKENIZER_NAMES[0], text)))
                for text in texts
            )
        )
        assert (
            collect_multiset(
                queries.token_file_round_trip(spark, str(tmp_path)),
                "doc_id",
                "ids_crc32",
            )
            == expected
        )
