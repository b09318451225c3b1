"""Encode texts to token ids with a ``tokenizers`` file, caching repeated segments for speed.

A BPE tokenizer never merges across pre-tokenizer boundaries, and a corpus repeats the same words many
times. Texts are therefore split into segments at guaranteed token boundaries, each distinct segment is
encoded once, and the ids are reassembled with Arrow. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from forecourt.llm.tasks import rebatch_by_bytes, counts_to_offsets

# Operators output token ids as binary columns with this element type.
ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 3 << 20
_PIECES_PER_BATCH = 128

# Maximum size of an encoder's cache between batches, counting segments, their ids and the offsets of both.
_REMEMBERED_BYTES = 16 << 20

# Tokenizer steps known to split wherever :func:`_find_split_points` does, or to be unaffected by those splits.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
]

# Matches a segment that those steps treat as a single word: Latin-1 letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# UTF-8 byte classes. A _SOLID byte cannot start whitespace (as C2 and E1 to E3 can) or a special token.
_SOLID = 1
_GAP = 2
_LINE_FEED = 4
_LETTER = 8
_STOP = 16
_BYTE_CLASSES = bytes(
    _SOLID * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3<")
    | _GAP * (byte in b" \n")
    | _LINE_FEED * (byte in b"\n")
    | _LETTER * (chr(byte) in string.ascii_letters)
    | _STOP * (byte in b".,;:!?")
    for byte in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer definition, broadcast to the executors, and its end-of-document token id.

    With ``plain_specials``, special token strings that appear in a text are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, plain_specials: bool = False
    ) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast(
            {"settings": (tokenizer_json, end_id, plain_specials)}
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` inside a task, yielding each batch with its flattened ids and per-row token counts."""
        # Workers reuse the broadcast value across a job's tasks, so storing the encoder there preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            # Workers are reused, and Arrow's memory pool retains the memory freed by earlier jobs.
            pa.default_memory_pool().release_unused()
            worker_state["encoder"] = Encoder(*worker_state["settings"])
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            yield batch, *worker_state["encoder"].encode(batch["text"])


class Encoder:
    """Text encoder with a bounded segment cache. For unrecognised tokenizers, each text is a single segment."""

    def __init__(
        self, tokenizer_json: str, end_id: int, plain_specials: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._end_id = end_id
        self._steps = _match_supported_steps(json.loads(tokenizer_json))
        self.cuts_words = self._steps is not None
        # Arrow's default pool retains freed memory that numpy and the tokenizer could reuse, raising peak usage.
        self._pool = pa.system_memory_pool()
        max_token_id = max(self._tokenizer.get_vocab().values())
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array(
            [], pa.list_(pa.from_numpy_dtype(np.min_scalar_type(max_token_id)))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end-of-document id after each text, and per-text token counts."""
        ids, offsets = self._lay_out(texts)
        self._forget()
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _lay_out(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = (
            _find_split_points(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        # A split before a text's last byte can be triggered by the next text, which must not affect its ids.
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )

        cache_indices = self._look_up(segments)
        ids = pc.take(self._ids, cache_indices, memory_pool=self._pool)
        return ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()[
            offsets.searchsorted(text_offsets)
        ].astype(int)

    def _forget(self) -> None:
        """Halve the cache until it fits the limit, keeping the oldest entries as they tend to be the most frequent."""
        count = len(self._pieces)
        while (
            count
            and self._pieces[:count].nbytes + self._ids[:count].nbytes
            > _REMEMBERED_BYTES
        ):
            count //= 2
        if count < len(self._pieces):
            # Copy the data, since a slice would keep the whole array in memory.
            self._pieces = pa.concat_arrays([self._pieces[:count]], self._pool)
            self._ids = pa.concat_arrays([self._ids[:count]], self._pool)

    def _look_up(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each segment, encoding and caching any misses."""
        dict_encoded = pc.dictionary_encode(segments, memory_pool=self._pool)
        distinct = dict_encoded.dictionary
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        # Probe the distinct segments with the cached ones, rather than the reverse, to keep the hash table small.
        match_indices = pc.index_in(self._pieces, distinct, memory_pool=self._pool)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self.cuts_words & np.asarray(
            pc.match_substring_regex(distinct.take(misses), _PLAIN_WORD_PATTERN)
        )
        for indices, encode in (
            (misses[is_plain], self._encode_words),
            (misses[~is_plain], self._encode_any),
        ):
            cache_indices[indices] = self._remember(distinct.take(indices), encode)
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _remember(
        self, segments: pa.Array, encode: Callable[[Sequence[str]], list[list[int]]]
    ) -> np.ndarray:
        """Encode new segments, append them to the cache and return their cache indices."""
        ids = array("I")
        counts = array("q")
        n_cached = len(self._pieces)
        for start in range(0, len(segments), _PIECES_PER_BATCH):
            encoded = encode(
                segments.slice(start, _PIECES_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.extend(chain.from_iterable(encoded))
            counts.extend(map(len, encoded))
        id_lists = pa.ListArray.from_arrays(
            counts_to_offsets(np.asarray(counts)), np.asarray(ids)
        ).cast(self._ids.type)
        self._pieces = pa.concat_arrays([self._pieces, segments], self._pool)
        self._ids = pa.concat_arrays([self._ids, id_lists], self._pool)
        return np.arange(n_cached, len(self._pieces))

    def _encode_any(self, segments: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: Sequence[str]) -> list[list[int]]:
        """Encode plain words directly with the model, at a quarter of the cost, as they need no pre-tokenization."""
        lines, normalize, tokenize = (
            "\n".join(words),
            ByteLevel().normalize_str,
            self._tokenizer.model.tokenize,
        )
        if self._steps == _WORD_LEVEL_STEPS:
            lines = lines.lower().replace(" ", "")
        return [
            [token.id for token in tokenize(word)]
            for word in normalize(lines).split(normalize("\n"))
        ]


def _find_split_points(data: bytes) -> np.ndarray:
    """Return a boolean mask of the byte offsets where a segment may start.

    Splits fall at the last space or line feed before a word, right after such a line feed, and between a
    letter and sentence punctuation.
    """
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)

    def match_pairs(left_class: int, right_class: int) -> np.ndarray:
        return (classes[:-1] & left_class != 0) & (classes[1:] & right_class != 0)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = match_pairs(_GAP, _SOLID)
    is_boundary[1:-1] |= match_pairs(_LINE_FEED, _SOLID) | match_pairs(_LETTER, _STOP)
    return is_boundary


def _match_supported_steps(config: dict[str, Any]) -> list[dict[str, Any]] | None:
    """Return the supported steps that match the tokenizer, or ``None`` if splitting a text could change its ids."""
    # A special token must stay in one segment together with its leading whitespace.
    special_tokens_intact = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,;:!?")
        )
        and token["content"].startswith("<")
        for token in config.get("added_tokens", ())
    )
    if not special_tokens_intact or config["model"].get("dropout"):
        return None
    stages = filter(None, (config.get("normalizer"), config.get("pre_tokenizer")))
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    for supported in (_BYTE_LEVEL_STEPS, _WORD_LEVEL_STEPS):
        if len(steps) == len(supported) and all(
            expected.items() <= step.items() for expected, step in zip(supported, steps)
        ):
            return supported
    return None
