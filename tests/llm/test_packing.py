"""Tests for sequence packing with a target source mix."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from xxhash import xxh64_intdigest

from forecourt.llm import queries
from forecourt.llm.packing import MIN_PIECE_TOKENS, pack_by_source_mix, pack_sequences
from forecourt.llm.tokens import Vocabulary, tokenizer_path
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tests.llm.texts import collect_multiset, make_documents_df, prose, read_sample_rows

TOKENIZER_NAME = queries.PACKING_TOKENIZER


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, tokenizer_path(TOKENIZER_NAME), 2)


def reference_round_robin(rows, sequence_length, packet_size, shares):
    """Yield ``(doc_id, position)`` for each token, in deficit round-robin order over the per-source queues."""
    queues = defaultdict(deque)
    for doc_id, text, source in rows:
        queues["" if source is None else f"={source}"] += (
            (doc_id, position)
            for position in range(len(reference_token_ids(TOKENIZER_NAME, text)))
        )
    default_share_per_token = (1 - sum(shares.values())) / sum(
        len(tokens) for name, tokens in queues.items() if name[1:] not in shares
    )
    quanta = {
        name: sequence_length
        * shares.get(name[1:], default_share_per_token * len(tokens))
        for name, tokens in sorted(queues.items())
    }
    deficits = {
        name: (xxh64_intdigest(name.encode(), 42) % 2**20 + 0.5)
        / 2**20
        * min(packet_size, len(queues[name]))
        for name in queues
    }
    while any(queues.values()):
        for name, quantum in quanta.items():
            deficits[name] += quantum
            while 0 < (size := min(packet_size, len(queues[name]))) <= deficits[name]:
                deficits[name] -= size
                yield from (queues[name].popleft() for _ in range(size))


def collect_sorted_chunks(chunks_df):
    return sorted(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).collect(),
        key=lambda chunk: (chunk.sequence_id, chunk.offset),
    )


def get_token_positions(chunks):
    return [
        (chunk.doc_id, chunk.start + offset)
        for chunk in chunks
        for offset in range(chunk.length)
    ]


@pytest.mark.parametrize("count, words", [(20, 5_000), (4_000, 127), (4_200, 127)])
def test_matches_reference_round_robin_for_any_source_count(
    spark, vocabulary, unmerged, count, words
):
    rows = [(doc_id, "a " * words, f"source {doc_id:04}") for doc_id in range(count)]
    chunks = collect_sorted_chunks(
        pack_by_source_mix(make_documents_df(spark, rows), vocabulary, run_rounds=5)
    )
    assert get_token_positions(chunks) == list(
        reference_round_robin(rows, 4096, MIN_PIECE_TOKENS, {})
    )
    assert sum(chunk.length for chunk in chunks) >= MIN_PIECE_TOKENS * len(chunks)

    tokens_by_source = Counter()
    tolerance = MIN_PIECE_TOKENS + 4096 / count + 1
    for chunk in chunks:
        target = (chunk.sequence_id * 4096 + chunk.offset) / count
        assert (
            target - tolerance
            <= tokens_by_source[chunk.source]
            <= target + tolerance - chunk.length
        )
        tokens_by_source[chunk.source] += chunk.length


def test_share_below_one_token_per_round_is_met_by_accumulated_deficit(
    spark, vocabulary
):
    docs_df = make_documents_df(
        spark, [(1, "a " * 100_000, "common"), (2, "a " * 99, "rare")]
    )
    chunks_df = pack_by_source_mix(
        docs_df, vocabulary, 100, {"rare": 0.001}, least_piece=10
    ).filter("sequence_id < 1000")
    rare_token_counts_df = (
        chunks_df.filter("source = 'rare'")
        .groupBy(floor(col("sequence_id") / 100))
        .sum("length")
    )
    assert dict(rare_token_counts_df.collect()) == dict.fromkeys(range(10), 10)


def test_sequences_match_target_mix_until_a_source_is_exhausted(
    spark, vocabulary, at_any_size
):
    sources = ["web", "web", "web", "books", "code", "rare"]
    docs_df = make_documents_df(
        spark,
        [(doc_id, prose(doc_id, 20), sources[doc_id % 6]) for doc_id in range(120)],
    )
    shares = {"books": 0.5, "web": 0.3, "absent": 0.0001}
    sequences = sorted(
        pack_sequences(docs_df, vocabulary, 100, shares, least_piece=1).collect()
    )
    mixes = [
        sum((Counter({chunk.source: chunk.length}) for chunk in row.pieces), Counter())
        for row in sequences
    ]
    last_with_books = max(index for index, mix in enumerate(mixes) if mix["books"])
    assert last_with_books > 15
    for mix in mixes[:last_with_books]:
        assert mix == pytest.approx(
            {"books": 50, "web": 30, "code": 10, "rare": 10}, abs=2
        )
    assert mixes[last_with_books + 1] == pytest.approx(
        {"web": 60, "code": 20, "rare": 20}, abs=2
    )
    short_runs_df, long_runs_df = (
        pack_by_source_mix(docs_df, vocabulary, 100, shares, run_rounds=rounds)
        for rounds in (3, 1_000)
    )
    assert collect_multiset(short_runs_df) == collect_multiset(long_runs_df)


def test_shares_hold_for_many_sources_and_single_document_sources(spark, vocabulary):
    rows = [
        (doc_id, prose(doc_id, 20), f"source {doc_id % 70}") for doc_id in range(140)
    ]
    rows += [(200, prose("long", 2_000), "long"), (201, prose("null", 1_000), None)]
    rows += [(doc_id, "", f"tiny {doc_id % 20}") for doc_id in range(300, 330)]
    chunks = collect_sorted_chunks(
        pack_by_source_mix(make_documents_df(spark, rows), vocabulary)
    )
    assert_packs_exactly(chunks, [row[:2] for row in rows])
    assert get_token_positions(chunks) == list(
        reference_round_robin(rows, 4096, MIN_PIECE_TOKENS, {})
    )
    weighted_chunks = collect_sorted_chunks(
        pack_by_source_mix(
            make_documents_df(spark, rows),
            vocabulary,
            256,
            {"long": 0.6},
            least_piece=8,
        )
    )
    assert get_token_positions(weighted_chunks) == list(
        reference_round_robin(rows, 256, 8, {"long": 0.6})
    )


def test_packs_in_input_order_without_source_column(spark, vocabulary):
    rows = [(doc_id, prose(doc_id, 900)) for doc_id in range(6)]
    chunks = collect_sorted_chunks(
        pack_by_source_mix(make_documents_df(spark, rows).drop("source"), vocabulary)
    )
    assert_packs_exactly(chunks, rows)
    assert get_token_positions(chunks) == sorted(get_token_positions(chunks)) and {
        chunk.source for chunk in chunks
    } == {None}


def test_preserves_all_tokens_for_edge_case_rows(spark, vocabulary, unmerged):
    rows = [(doc_id, prose(doc_id, 5), f"source {doc_id}") for doc_id in range(30)]
    rows += [(40, None, None), (41, "", ""), *[(42, "twice", "a")] * 2]
    rows += [(None, "no id", "a"), (43, prose(0, 30_000), "a")]
    chunks_df = pack_by_source_mix(
        make_documents_df(spark, rows), vocabulary, 128, {"a": 1.0}, run_rounds=16
    )
    actual = Counter(
        (row.doc_id, row.source, row.start + offset, token)
        for row in chunks_df.collect()
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    )
    assert actual == Counter(
        (doc_id, source, *entry)
        for doc_id, text, source in rows
        for entry in enumerate(reference_token_ids(TOKENIZER_NAME, text))
    )


@pytest.mark.parametrize(
    "count, lengths", [(0, []), (11, [(8, 8), (3, 8)]), (12, [(8, 8), (4, 4)])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, count, lengths
):
    packed_df = pack_sequences(
        make_documents_df(spark, [(doc_id, "") for doc_id in range(count)]),
        vocabulary,
        8,
        pad_id=9,
    )
    expected = [
        (i, n_tokens, as_bytes([2] * n_tokens + [9] * (padded_length - n_tokens)))
        for i, (n_tokens, padded_length) in enumerate(lengths)
    ]
    assert collect_multiset(packed_df, "sequence_id", "n_tokens", "ids") == Counter(
        expected
    )


def test_rejects_invalid_shares(spark, vocabulary):
    for shares in ({"a": 0.0}, {"a": 0.7, "b": 0.4}):
        with pytest.raises(ValueError, match="shares"):
            pack_sequences(make_documents_df(spark, []), vocabulary, shares=shares)


def assert_packs_exactly(chunks, rows):
    """Assert that every token is packed exactly once, sequences have no gaps, and all but the last are full."""
    token_ids_by_doc = {
        doc_id: reference_token_ids(TOKENIZER_NAME, text) for doc_id, text in rows
    }
    doc_offsets = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.offset) == (
            doc_offsets[chunk.doc_id],
            sequence_lengths[chunk.sequence_id],
        )
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == crc32(
            as_bytes(token_ids[chunk.start : chunk.start + chunk.length])
        )
        doc_offsets[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert list(sequence_lengths) == list(range(len(sequence_lengths))) and set(
        list(sequence_lengths.values())[:-1]
    ) <= {4096}


def test_query_packs_every_token_exactly_once(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert_packs_exactly(queries.packed_pieces(spark, data_dir).collect(), rows)
