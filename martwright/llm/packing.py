"""Packs documents into fixed-length training sequences, placing documents with similar vocabulary next to each other.

Each document's hashed token counts are projected to a few dimensions, and the documents are sorted along a Hilbert
curve through that space. Their tokens are concatenated in this order and split into sequences, so only the last
sequence needs padding. The sort moves only keys and counts; tokens are shuffled once, in the join with their positions.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    BATCH_BYTES,
    map_batches,
    map_texts,
    read_documents,
    store,
)
from martwright.llm.tokens import Vocabulary
from martwright.llm.words import mix64, sizes_to_offsets, expand_ranges
from martwright.operators.sequences import Sequences, sum_before

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_BUCKETS, _DIMENSIONS, _BITS = 4096, 6, 10


@cache
def _build_projection_matrix() -> np.ndarray:
    signs = mix64(np.arange(_BUCKETS * _DIMENSIONS, dtype=np.uint64)) >> np.uint64(63)
    return signs.reshape(_BUCKETS, _DIMENSIONS) * 2.0 - 1


def _assign_grid_cells(offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return each document's grid cell. Unit vector projections are roughly normal, so tanh fills the grid evenly."""
    points = np.empty((len(offsets) - 1, _DIMENSIONS))
    for point, buckets in zip(
        points, np.split(ids % _BUCKETS, offsets[1:-1]), strict=True
    ):
        point[:] = (
            np.sqrt(np.bincount(buckets, minlength=_BUCKETS) / len(buckets))
            @ _build_projection_matrix()
        )
    return ((np.tanh(0.85 * points) + 1) / 2 * (2**_BITS - 1)).round().astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            keys = keys << 1 | parity
    return keys


def _as_binary(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    seq_len: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack documents, each followed by `eod_id`, into sequences of `seq_len` tokens and return one row per segment.

    A segment has doc_id, start (within its document), length, doc_tokens, sequence_id, offset (within the sequence),
    its document's hilbert_key, and its token `ids` as little-endian uint32. Null or empty text yields only `eod_id`,
    and long text spans as many sequences as needed. Every row is packed, including those with null or duplicate ids.
    Documents with the same Hilbert key are ordered by id. Empty input yields no segments.
    """
    storage_dtype = np.dtype(
        "<u2" if max(vocabulary.size - 1, eod_id) < 2**16 else "<u4"
    )

    def encode(texts: pa.Array) -> list:
        offsets, ids = vocabulary.encode(texts)
        offsets, ids = offsets + np.arange(len(offsets)), np.insert(
            ids.astype(storage_dtype), offsets[1:], eod_id
        )
        return [
            np.diff(offsets),
            hilbert_keys(_assign_grid_cells(offsets, ids), _BITS),
            _as_binary(offsets, ids),
        ]

    def split_into_segments(batch: pa.RecordBatch) -> Iterator[Sequence]:
        doc_starts = batch["position"].to_numpy()
        doc_sizes = batch["doc_tokens"].to_numpy()
        row_indices, sequence_ids = expand_ranges(
            doc_starts // seq_len, (doc_starts + doc_sizes - 1) // seq_len + 1
        )
        starts = np.maximum(doc_starts[row_indices], sequence_ids * seq_len)
        lengths = (
            np.minimum(
                (doc_starts + doc_sizes)[row_indices], (sequence_ids + 1) * seq_len
            )
            - starts
        )
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), storage_dtype).astype(
            "<u4"
        )
        doc_cols = (
            batch["doc_id"].take(row_indices),
            starts - doc_starts[row_indices],
            lengths,
            doc_sizes[row_indices],
        )
        sequence_cols = (
            sequence_ids,
            starts % seq_len,
            batch["hilbert_key"].take(row_indices),
        )
        yield *doc_cols, *sequence_cols, _as_binary(sizes_to_offsets(lengths), ids)

    passthrough_cols = [F.col("doc_id").cast("bigint")]
    encoded = map_texts(
        docs,
        encode,
        "doc_tokens bigint, hilbert_key bigint, ids binary",
        passthrough_cols,
        BATCH_BYTES,
    )
    encoded = store(
        encoded.withColumns(
            {"row": F.monotonically_increasing_id(), "checksum": F.crc32("ids")}
        )
    )
    ordered_docs = Sequences.of(
        encoded.drop("ids"), [], ["hilbert_key", "doc_id", "checksum", "row"]
    )
    positions = ordered_docs.add(position=sum_before(F.col("doc_tokens"))).rows.select(
        "row", "position"
    )
    bigint_cols = (
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "hilbert_key",
    )
    schema = ", ".join([*(f"`{name}` bigint" for name in bigint_cols), "ids binary"])
    return map_batches(
        encoded.join(positions.hint("shuffle_hash"), "row"), split_into_segments, schema
    )


def assemble_sequences(
    segments: DataFrame, seq_len: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Concatenate segments into sequences, returning sequence_id, the padded `ids` and the segment start offsets."""
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment: F.concat(acc, segment)
    )
    padded = F.rpad(ids, 4 * seq_len, F.lit(padding_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.offset").alias("boundaries")
    )


def build_training_segments(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments, each with a checksum of its token ids."""
    segments = pack_sequences(docs, Vocabulary.load(spark, TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    segment_cols = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return segments.select(*segment_cols, "hilbert_key", "ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document segment in the packed sequences, without token ids."""
    return build_training_segments(spark, read_documents(spark, data_dir)).drop("ids")
