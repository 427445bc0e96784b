"""Shared helpers for corpus operators: table reads, checkpointing, label sampling and Arrow-based text processing."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.session import configure, overridden
from martwright.sources.feeds import read_input
from martwright.sources.scratch import materialize
from martwright.sources.shipping import ship_library

# Size of the Arrow batches Spark sends to Python. Each batch is then processed in chunks that fit in the CPU cache.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
CHUNK_BYTES = 400_000

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are never reread after a checkpoint, so their cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return read_input(spark, data_dir, "documents")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory, so it is computed once and survives executor loss."""
    with overridden(configure(df.sparkSession), _WRITE_CONF):
        return materialize(df)


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels must not be used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the `labels` table as (doc_id, label), excluding held-out documents."""
    return (
        read_input(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` rows with their `label`, chosen deterministically by a hash of `doc_id`.

    Null ids and labels are ignored. If an id has multiple labels or rows, the maximum is used.
    """
    valid = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched = valid.join(df.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    values = F.struct(*(name for name in df.columns if name != "doc_id"))
    joined = (
        df.join(F.broadcast(store(sampled)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(values).alias("row"))
    )
    return joined.select("doc_id", "label", "row.*")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and limit the Arrow batch size, unless the session already sets it."""
    ship_library(configure(spark))
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that divide `texts` into chunks of about `chunk_bytes`, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Sequence]], schema: str
) -> DataFrame:
    """Flat-map `func` over Arrow batches. It yields each output batch as one array per column of `schema`."""
    prepare_workers(df.sparkSession)
    column_names = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in func(batch):
                yield pa.record_batch(list(columns), names=column_names)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of whole texts, returning `keep_cols` followed by the computed columns in `schema`."""
    keep_ddl = df.select(*keep_cols).schema.toDDL()

    def process_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        texts, *passthrough = batch.columns
        for chunk_slice in iter_chunk_slices(texts, chunk_bytes):
            yield [
                *(column[chunk_slice] for column in passthrough),
                *func(texts[chunk_slice]),
            ]

    return map_batches(
        df.select(sanitize_text().alias("_text"), *keep_cols),
        process_batch,
        f"{keep_ddl}, {schema}",
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values, reinterpreting uint64 hashes as Spark's signed int64."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
