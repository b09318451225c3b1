"""Exact counts of all frequent phrases (word n-grams) in a corpus, using a single shuffle.

Each task splits its texts into shards and uses an FM-index to enumerate and count each shard's distinct phrases.
Phrases are front-coded (only the length and last word are stored) and shuffled to buckets that sum the counts
across shards. Each phrase is partitioned by its shortest prefix that is not *hot*. That is usually the first word,
while phrases with a common prefix are distributed by the following words to avoid skew. The cost per input word
does not grow with corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    shiftright,
    split,
)
from xxhash import xxh64_intdigest

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.fm_index import SEPARATOR_ID, FmIndex, Phrases
from forecourt.llm.tasks import to_binary_array, rebatch_by_bytes, counts_to_offsets
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialise, ensure_materialised

UNKNOWN_LANGUAGE = "und"

# Segment delimiters, and word delimiters within a segment.
_STOPS, _GAPS = b".,;:!?\n\x0b\x0c\r", b" \t"
_NORMALISATION_TABLE = bytes(
    0x0A if byte in _STOPS else 0x20 if byte in _GAPS else byte for byte in range(256)
).lower()

# A phrase's shape byte packs its word count (low six bits) and two branching flags.
_LENGTH = 0x3F
_BRANCHES_LEFT = 0x40
_BRANCHES_RIGHT = 0x80

# Hot prefixes are estimated from a sample of the texts and hashed into a bitmap of at most 16 MB.
_PROBED_SHARE, _MOST_CELLS = 0.01, 1 << 27

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PHRASE_LISTS_SCHEMA = (
    "bucket int, lang string, words binary, shapes binary, counts binary"
)
_TOTALS_SCHEMA = "lang string, phrase string, n_words int, count long, branches boolean"


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Find all phrases of up to ``max_words`` words that occur at least ``min_count`` times within a ``lang``.

    ASCII letters are lowercased. Text is split into segments on line breaks and ``.,;:!?``, then into words on
    spaces and tabs. Phrases never cross a segment boundary. Overlapping occurrences are all counted.

    Returns ``lang``, ``phrase``, ``n_words``, ``count`` and ``is_part``, which is true if a single longer phrase in
    the result contains every occurrence. The empty phrase holds the total word count of its language.

    A null or missing language defaults to ``und``. Null and empty texts contribute no words, duplicate rows are
    counted, and very long texts are indexed without splitting. No other columns are read. Empty input returns no rows.

    Args:
        shard_bytes: Bytes of text per shard, excluding the document that reaches the limit, and roughly the amount
            of text aggregated per bucket. A task needs about 40 times this much memory. Does not affect the result.
    """
    if min(min_count, shard_bytes) < 1 or not 1 <= max_words <= _LENGTH:
        raise ValueError(
            f"The count and the size of a shard must be positive, and the words from 1 to {_LENGTH}"
        )
    spark = docs.sparkSession
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = ensure_materialised(
        docs.select(coalesce(lang, lit(UNKNOWN_LANGUAGE)), text_or_empty()).toDF(
            "lang", "text"
        )
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(-(-text_bytes // shard_bytes), get_shuffle_partitions(spark))
    build_shards = partial(_build_shards, shard_bytes, max_words)
    # A prefix is hot if it would fill a tenth of a bucket, assuming six bytes per word.
    hot_bitmap = spark.sparkContext.broadcast(
        _build_hot_prefix_bitmap(
            texts, build_shards, n_buckets, text_bytes / n_buckets / 60
        )
    )

    def enumerate_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _front_code_phrases(shard, hot_bitmap.value, n_buckets)
            for shard in build_shards(batches)
        )

    phrase_lists = texts.mapInArrow(
        enumerate_phrases, _PHRASE_LISTS_SCHEMA
    ).repartitionById(n_buckets, "bucket")
    return _flag_subsumed_phrases(
        materialise(
            phrase_lists.mapInArrow(
                partial(_merge_phrase_counts, min_count), _TOTALS_SCHEMA
            ),
            "phrases",
        )
    )


def _flag_subsumed_phrases(totals: DataFrame) -> DataFrame:
    """Add ``is_part``, which is true if a one-word extension of the phrase has the same count.

    A phrase that ``branches`` on both sides cannot be subsumed, so it skips the join.
    """
    words = split("phrase", " ")
    length = col("n_words")
    subphrase = explode(
        array(*(array_join(F.slice(words, start, length - 1), " ") for start in (1, 2)))
    )
    join_keys = ["lang", "phrase", "count"]
    subphrases = (
        totals.filter(length > 1)
        .select("lang", subphrase.alias("phrase"), "count")
        .distinct()
    )
    candidates = totals.filter(~col("branches")).join(
        subphrases.withColumn("is_part", lit(True)), join_keys, "left"
    )
    flagged = totals.filter(col("branches")).unionByName(
        candidates, allowMissingColumns=True
    )
    return flagged.fillna({"is_part": False}).drop("branches")


@dataclass(frozen=True)
class _Shard:
    """An FM-index over ``n_words`` words in one ``lang``. ``words`` maps each word id to its space-terminated word."""

    lang: str
    n_words: int
    words: pa.Array
    index: FmIndex

    def levels(self) -> Iterator[tuple[Phrases, np.ndarray]]:
        """Yield phrases by length, starting with the empty phrase, with hashes that are stable across shards."""
        word_hashes = np.fromiter(
            map(xxh64_intdigest, self.words.to_numpy(zero_copy_only=False)), np.uint64
        )
        hashes = np.array([xxh64_intdigest(self.lang.encode())], np.uint64)
        yield Phrases(
            *np.array([[0], [SEPARATOR_ID], [0], [0], [self.n_words]], np.int32)
        ), hashes
        for phrases in self.index.levels():
            hashes = (
                (hashes * _HASH_MULTIPLIER)[phrases.parent] ^ word_hashes[phrases.word]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            yield phrases, hashes


def _build_shards(
    size: int, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[_Shard]:
    """Buffer about ``size`` bytes of text at a time and index it as one shard per language."""
    texts_by_lang, buffered_bytes = {}, 0

    def flush_buffer() -> Iterator[_Shard]:
        while texts_by_lang:
            lang, texts = texts_by_lang.popitem()
            words, word_ids = _dictionary_encode_words(b"\n".join([b"", *texts, b""]))
            if len(word_ids):
                yield _Shard(
                    lang, np.count_nonzero(word_ids), words, FmIndex(word_ids, depth)
                )

    for batch in rebatch_by_bytes(batches, "text", size):
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            texts_by_lang.setdefault(lang, []).append(text)
            buffered_bytes += len(text) + 1
            if buffered_bytes >= size:
                yield from flush_buffer()
                buffered_bytes = 0
    yield from flush_buffer()


def _dictionary_encode_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the word dictionary and the text encoded as word ids, with a separator before each segment.

    ``text`` must start and end with a line break.
    """
    data = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8)
    is_segment_end = data == 0x0A
    is_word_byte = ~is_segment_end & (data != 0x20)
    word_bytes = np.where(is_segment_end, np.uint8(0x20), data)[1:][
        is_word_byte[1:] | is_word_byte[:-1]
    ]
    encoded = _split_after_spaces(word_bytes).dictionary_encode()

    word_starts = np.flatnonzero(is_word_byte[1:] & ~is_word_byte[:-1])
    is_segment_start = np.zeros(len(word_starts) + 1, bool)
    is_segment_start[word_starts.searchsorted(np.flatnonzero(is_segment_end))] = True
    word_ids = np.insert(
        encoded.indices.to_numpy() + 1,
        np.flatnonzero(is_segment_start[:-1]),
        SEPARATOR_ID,
    )
    return (
        pa.concat_arrays([pa.array([b" "], pa.large_binary()), encoded.dictionary]),
        word_ids,
    )


def _build_hot_prefix_bitmap(
    texts: DataFrame, build_shards: partial, n_buckets: int, hot_threshold: float
) -> np.ndarray:
    """Build a bitmap of the phrases estimated to occur at least ``hot_threshold`` times.

    Estimation errors affect only load balancing, not the result.
    """
    n_bits = min(1024 * n_buckets, _MOST_CELLS)

    def emit_repeated_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in build_shards(batches):
            for phrases, hashes in shard.levels():
                is_repeated = phrases.count > 1
                yield pa.record_batch(
                    [
                        (hashes[is_repeated] % n_bits).astype(np.int32),
                        phrases.count[is_repeated],
                    ],
                    ["cell", "n"],
                )

    sample_counts = texts.sample(_PROBED_SHARE, seed=0).mapInArrow(
        emit_repeated_phrases, "cell int, n int"
    )
    hot_cells = (
        sample_counts.groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= hot_threshold * _PROBED_SHARE)
    )
    bitmasks = (
        hot_cells.groupBy(shiftright("cell", 6))
        .agg(expr("bit_or(shiftleft(1L, cell % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap.view(np.uint8)


def _front_code_phrases(
    shard: _Shard, hot_bitmap: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Front-code the shard's phrases into one list per bucket, ordering each phrase after its prefixes.

    Prefixes aggregated in another bucket are included as placeholders with a count of 0.
    """
    nodes = []
    entries = []
    parents = []
    level_offsets = [0]
    bucket_ids = np.zeros(1, np.int64)
    is_hot = np.ones(1, bool)
    for length, (phrases, hashes) in enumerate(shard.levels()):
        left, right = shard.index.branching(phrases)
        shapes = (
            left * np.uint8(_BRANCHES_LEFT)
            | right * np.uint8(_BRANCHES_RIGHT)
            | np.uint8(length)
        )
        nodes.append((phrases.forward, phrases.word, shapes, phrases.count))
        parents.append(phrases.parent)

        bucket_ids = bucket_ids[phrases.parent]
        is_hot = is_hot[phrases.parent]
        ancestors = reassigned = np.flatnonzero(is_hot)
        bucket_ids[reassigned] = (hashes[reassigned] >> np.uint64(32)) % n_buckets
        bit_indices = hashes[reassigned] % (8 * len(hot_bitmap))
        is_hot[reassigned] = (
            hot_bitmap[bit_indices // 8] >> bit_indices % 8 & 1 if length else True
        )

        # Each entry packs a bucket id, a node id and a placeholder flag.
        entries.append(
            bucket_ids << 32
            | np.arange(level_offsets[-1], level_offsets[-1] + len(bucket_ids)) << 1
        )
        for prefix_length in reversed(range(1, length)):
            ancestors = parents[prefix_length + 1][ancestors]
            entries.append(
                _distinct(
                    bucket_ids[reassigned] << 32
                    | (ancestors + level_offsets[prefix_length]) << 1
                    | 1
                )
            )
        level_offsets.append(level_offsets[-1] + len(bucket_ids))

    forward, words, shapes, counts = map(np.concatenate, zip(*nodes))
    # A phrase's index interval is nested in those of its prefixes, so sorting by interval puts the prefixes first.
    order = forward.argsort(kind="stable").astype(np.int32)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    entries = np.concatenate(entries)
    entries = np.sort(entries & ~0xFFFFFFFE | ranks[entries.astype(np.int32) >> 1] << 1)

    node_ids = order[entries.astype(np.int32) >> 1]
    bucket_offsets = np.flatnonzero(np.diff(entries >> 32, prepend=-1, append=-1))
    _, word_offsets, word_bytes = shard.words.take(words[node_ids]).buffers()
    columns = {
        "bucket": (entries[bucket_offsets[:-1]] >> 32).astype(np.int32),
        "lang": pa.repeat(shard.lang, len(bucket_offsets) - 1),
        "words": to_binary_array(
            np.frombuffer(word_bytes, np.uint8),
            np.diff(np.frombuffer(word_offsets, np.int64)[bucket_offsets]),
        ),
        "shapes": to_binary_array(shapes[node_ids], np.diff(bucket_offsets)),
        "counts": to_binary_array(
            np.where(entries & 1, 0, counts[node_ids]), np.diff(bucket_offsets)
        ),
    }
    return pa.record_batch(columns)


def _merge_phrase_counts(
    min_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum counts across a bucket's phrase lists, shortest phrases first, pruning those with an infrequent prefix."""
    if not (batches := list(batches)):
        return
    phrase_lists = pa.Table.from_batches(batches)
    words, shapes, counts = (
        b"".join(phrase_lists[name].to_pylist())
        for name in ("words", "shapes", "counts")
    )
    words = _split_after_spaces(np.frombuffer(words, np.uint8))
    shapes = np.frombuffer(shapes, np.uint8)
    counts = np.frombuffer(counts, np.int32)
    lengths = shapes & _LENGTH
    langs = phrase_lists["lang"].combine_chunks().dictionary_encode()
    list_offsets = counts_to_offsets(
        pc.binary_length(phrase_lists["shapes"]).to_numpy()
    )

    for length in range(lengths.max() + 1):
        entries = np.flatnonzero(lengths == length)
        if length <= 1:
            prefixes = pa.record_batch(
                {
                    "lang": langs.dictionary,
                    "text": pa.repeat(b"", len(langs.dictionary)),
                }
            )
            prefix_ids = langs.indices.to_numpy()[
                list_offsets.searchsorted(entries, "right") - 1
            ].astype(np.int64)
        active = entries[prefix_ids >= 0]
        last_words = words.take(active).cast(pa.binary()).dictionary_encode()
        encoded_keys = pa.array(
            prefix_ids[prefix_ids >= 0] << 32 | last_words.indices.to_numpy()
        ).dictionary_encode()
        group_ids = encoded_keys.indices.to_numpy()
        keys = encoded_keys.dictionary.to_numpy()

        sum_by_key = partial(np.bincount, group_ids, minlength=len(keys))
        totals = sum_by_key(counts[active]).astype(np.int64)
        branches = (sum_by_key(shapes[active] & _BRANCHES_LEFT) > 0) & (
            sum_by_key(shapes[active] & _BRANCHES_RIGHT) > 0
        )
        keep_mask = (totals >= min_count) | (sum_by_key(counts[active] == 0) > 0)

        prefixes = prefixes.take(keys[keep_mask] >> 32)
        texts = pc.binary_join_element_wise(
            prefixes["text"],
            last_words.dictionary.take(keys[keep_mask] & 0xFFFFFFFF),
            b"",
        )
        prefixes = prefixes.set_column(1, "text", texts)
        phrases = pc.binary_slice(texts, 0, -1).cast(pa.string())
        n_words = np.full(len(prefixes), length, np.int32)
        columns = [
            prefixes["lang"],
            phrases,
            n_words,
            totals[keep_mask],
            branches[keep_mask],
        ]
        result = pa.record_batch(
            columns, ["lang", "phrase", "n_words", "count", "branches"]
        )
        yield result.filter(totals[keep_mask] >= min_count)

        if length:
            phrase_ids = np.full(len(entries), -1)
            phrase_ids[prefix_ids >= 0] = np.where(
                keep_mask, np.cumsum(keep_mask) - 1, -1
            )[group_ids]
            prefix_ids = phrase_ids[
                np.cumsum(lengths == length, dtype=np.int32)[lengths == length + 1] - 1
            ]


def _split_after_spaces(data: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.flatnonzero(data == 0x20) + 1))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    return pc.unique(values).to_numpy()
