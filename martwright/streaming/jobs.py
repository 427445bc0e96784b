"""Shared sink, checkpoint and startup logic for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.session import is_local, overridden
from martwright.sources.schemas import conform, to_ddl
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.tables import WriteMetadata, Table, TableSpec
from martwright.sources.warehouse import Warehouse

# How far a row's ingestion timestamp may lag behind the latest one seen, in jobs that use a watermark.
WATERMARK_DELAY = "1 hour"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State is stored off-heap in RocksDB and saved with the checkpoint, so any executor can restore it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
    # Otherwise each RocksDB instance preallocates megabytes of disk regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # New stream-stream joins use one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def get_state_partition_count(spark: SparkSession) -> int:
    """Return a new job's state partition count, based on the session's shuffle partitions and fixed at first start.

    Each partition adds a commit per micro-batch and is never coalesced, so local mode uses at most one per core.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming query and its sink. Each run resumes from the checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger, such as `processingTime="5 minutes"`."""
        with overridden(
            self.spark,
            _STATE_SETTINGS
            | {_SHUFFLE_PARTITIONS_KEY: str(get_state_partition_count(self.spark))},
        ):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _checkpointed_writer(
    warehouse: Warehouse, spec: TableSpec, stream_df: DataFrame
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path("progress", f"{spec.layer}.{spec.name}")
    )


def build_file_sink_job(
    warehouse: Warehouse, spec: TableSpec, stream_df: DataFrame
) -> StreamJob:
    """Build a job that appends a stream to a Parquet directory. The file sink's log ensures exactly-once output."""
    path = warehouse.path(spec.layer, spec.name)
    writer = (
        _checkpointed_writer(warehouse, spec, conform(stream_df, spec.columns))
        .format("parquet")
        .option("path", path)
    )
    if spec.partitioning:
        writer = writer.partitionBy(spec.partitioning.column)
    return StreamJob(
        warehouse.spark,
        writer,
        lambda: warehouse.spark.read.schema(to_ddl(spec.columns)).parquet(path),
    )


def build_foreach_batch_job(
    warehouse: Warehouse,
    spec: TableSpec,
    stream_df: DataFrame,
    process: Callable[[DataFrame, WriteMetadata], object],
) -> StreamJob:
    """Build a job that maintains the table `spec` by calling `process(batch_df, metadata)` on new and updated rows.

    The last micro-batch is replayed after a crash. For idempotency, writes should include `metadata`: a table that
    already has the same metadata has committed that batch.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Materialize once and read back through the outer session, where skew join optimization applies.
            process(materialize(batch_df, spark), {"batch": batch_id})

    writer = (
        _checkpointed_writer(warehouse, spec, stream_df)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    return StreamJob(spark, writer, lambda: warehouse.read(spec))


def build_merge_job(
    warehouse: Warehouse,
    spec: TableSpec,
    stream_df: DataFrame,
    merge: Callable[[Table, DataFrame, WriteMetadata], object],
) -> StreamJob:
    """Build a job that calls `merge(table, batch_df, metadata)` for each micro-batch not yet committed to the table.

    `merge` must perform a single write that includes `metadata`.
    """

    def merge_batch(batch_df: DataFrame, metadata: WriteMetadata) -> None:
        if (table := warehouse.table(spec)).notes != metadata:
            merge(table, batch_df, metadata)

    return build_foreach_batch_job(warehouse, spec, stream_df, merge_batch)
