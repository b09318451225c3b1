"""Read and write a corpus as bit-packed token files, using the minimum bit width for the vocabulary.

All numbers in a file are little-endian. The layout is, in order:

- the data blocks, each with a fixed number of token ids (the last may have fewer), least significant bit first;
- the byte offset of each block and the final end offset, then each block's CRC-32;
- the token offset of each document and the final end offset, then the document ids, then a validity
  flag per document id (1 if present, 0 if null);
- a footer with the bit width, token ids per block, block count, document count and ``TOKPACK1``.

Everything after the blocks is stored as 64-bit integers. The offsets let a reader fetch any token range by
reading only the blocks it overlaps. A manifest table lists the files in order with their starting token offsets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.llm.corpus import select_keyed_texts
from forecourt.llm.manifests import FileSet
from forecourt.llm.tasks import (
    to_binary_array,
    make_attempt_filename,
    resolve_filesystem,
    counts_to_offsets,
)
from forecourt.llm.tokens import ID_TYPE, Vocabulary

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

_MAGIC = b"TOKPACK1"
_FOOTER_FORMAT = "<4q8s"
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    block_ids: int = 1 << 17,
    ids_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize every row and write the token ids under ``folder``, sorted by ascending ``doc_id`` with nulls last.

    Returns the manifest: ``file``, ``start``, ``n_ids``, ``n_docs``, ``first_doc_id`` and ``last_doc_id``.
    Files roll over soon after reaching ``ids_per_file``, always at a document boundary. Every row is a document,
    including duplicates, and a null or empty text encodes to just the end-of-document id. A previous export
    in the folder stays readable until this one is committed.
    """
    if min(block_ids, ids_per_file) < 1:
        raise ValueError("Blocks and files need room for at least one id")
    bit_width = max((vocabulary.size - 1).bit_length(), 1)
    file_set = FileSet(docs.sparkSession, folder)
    output_uri = file_set.prepare()

    def encode_and_write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = vocabulary.encode(batches)
        for file_index, first_batch in enumerate(encoded):
            filename = make_attempt_filename(file_index, ".tok")
            filesystem, path = resolve_filesystem(f"{output_uri}/{filename}")
            with filesystem.open_output_stream(path, buffer_size=1 << 20) as stream:
                stats = _write_file(
                    stream,
                    chain([first_batch], encoded),
                    bit_width,
                    block_ids,
                    ids_per_file,
                )
            yield pa.record_batch(
                {"file": [filename]}
                | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
            )

    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange("row")
        .sortWithinPartitions("row")
        .select("row.doc_id", "text")
    )
    manifest = sorted_docs.mapInArrow(
        encode_and_write,
        "file string, n_ids long, n_docs long, first_doc_id long, last_doc_id long",
    )
    return file_set.commit(
        manifest.withColumn(
            "start", F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
        )
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, and its ``ids`` as 32-bit integers."""

    def read_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = resolve_filesystem(entry["address"])
            with filesystem.open_input_file(path) as stream:
                token_file = TokenFile(stream)
                batch_starts = np.unique(
                    token_file.starts[:-1] // _IDS_PER_BATCH, return_index=True
                )[1].tolist()
                for doc_start, doc_stop in zip(
                    batch_starts, [*batch_starts[1:], len(token_file.doc_ids)]
                ):
                    offsets = token_file.starts[doc_start : doc_stop + 1]
                    ids = to_binary_array(
                        token_file.ids(offsets[0], offsets[-1]), np.diff(offsets)
                    )
                    columns = [
                        token_file.doc_ids[doc_start:doc_stop],
                        entry["start"] + offsets[:-1],
                        ids,
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    return (
        FileSet(spark, folder)
        .one_per_task()
        .mapInArrow(read_documents, "doc_id long, start long, ids binary")
    )


class TokenFile:
    """Random-access token file reader. ``doc_ids[n]`` spans the :meth:`ids` from ``starts[n]`` to ``starts[n + 1]``."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        footer = self._read(max(footer_offset, 0), struct.calcsize(_FOOTER_FORMAT))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        self.bits, self._block_ids, n_blocks, n_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        section_ends = np.cumsum([n_blocks + 1, n_blocks, n_docs + 1, n_docs, n_docs])
        index = np.frombuffer(
            self._read(footer_offset - 8 * section_ends[-1], 8 * section_ends[-1]),
            "<i8",
        )
        self._offsets, self._checksums, self.starts, doc_ids, has_id = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.zeros(0, ID_TYPE), *blocks])[
            offset : offset + stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        packed = self._read(
            self._offsets[block_index],
            self._offsets[block_index + 1] - self._offsets[block_index],
        )
        if crc32(packed) != self._checksums[block_index]:
            raise ValueError(f"Block {block_index} of the token file is damaged")
        return unpack_bits(
            packed,
            self.bits,
            min(self._block_ids, self.starts[-1] - block_index * self._block_ids),
        )

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each id into ``bit_width`` bits, vectorised over groups of 64 ids since these fill whole 64-bit words."""
    lanes = (
        np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * bit_width, 64)
        words[word_index] |= values << shift
        if shift + bit_width > 64:
            words[word_index + 1] |= values >> 64 - shift
    return np.ascontiguousarray(words.T).tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from the output of :func:`pack_bits`."""
    words = (
        np.frombuffer(packed + bytes(-len(packed) % (8 * bit_width)), "<u8")
        .reshape(-1, bit_width)
        .T.copy()
    )
    lanes = np.empty((64, words.shape[1]), ID_TYPE)
    for lane in range(64):
        word_index, shift = divmod(lane * bit_width, 64)
        values = words[word_index] >> shift
        if shift + bit_width > 64:
            values |= words[word_index + 1] << 64 - shift
        lanes[lane] = values & (1 << bit_width) - 1
    return lanes.T.ravel()[:count]


def _write_file(
    stream: BinaryIO,
    encoded: Iterator[EncodedBatch],
    bit_width: int,
    block_ids: int,
    ids_per_file: int,
) -> dict:
    """Write encoded batches until the file is full or the input is exhausted, and return its manifest entry."""
    block_sizes = []
    checksums = []
    token_counts = []
    doc_id_batches = []
    buffered_ids = np.zeros(0, ID_TYPE)

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), block_ids):
            packed = pack_bits(ids[start : start + block_ids], bit_width)
            stream.write(packed)
            block_sizes.append(len(packed))
            checksums.append(crc32(packed))

    for batch, ids, batch_counts in encoded:
        token_counts.append(batch_counts)
        doc_id_batches.append(pa.concat_arrays([batch["doc_id"]]))
        buffered_ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % block_ids]
        )
        write_blocks(full_blocks)
        if len(block_sizes) * block_ids + len(buffered_ids) >= ids_per_file:
            break
    write_blocks(buffered_ids)

    doc_offsets = counts_to_offsets(np.concatenate(token_counts))
    doc_ids = pa.concat_arrays(doc_id_batches)
    index = (
        counts_to_offsets(block_sizes),
        checksums,
        doc_offsets,
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
    )
    stream.write(np.concatenate(index, dtype="<i8").tobytes())
    stream.write(
        struct.pack(
            _FOOTER_FORMAT, bit_width, block_ids, len(block_sizes), len(doc_ids), _MAGIC
        )
    )
    first_doc_id = doc_ids[0].as_py()
    last_doc_id = doc_ids[-1].as_py()
    return {
        "n_ids": doc_offsets[-1],
        "n_docs": len(doc_ids),
        "first_doc_id": first_doc_id,
        "last_doc_id": last_doc_id,
    }
