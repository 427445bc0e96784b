"""Streaming ingestion of raw feeds: landing, deduplication and feed health monitoring."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import union_all
from martwright.plans.layout import BRONZE
from martwright.sources.feeds import INGESTED_AT, FEEDS, ORDER_ITEMS, ORDERS, Feed
from martwright.sources.merges import upsert_latest
from martwright.sources.tables import Partitioning, Table, TableSpec
from martwright.sources.warehouse import Warehouse
from martwright.streaming.jobs import (
    WATERMARK_DELAY,
    StreamJob,
    build_file_sink_job,
    build_merge_job,
)
from martwright.streaming.replay import Replay

LANDED_LINES = TableSpec(
    BRONZE,
    "order_items_streamed",
    ORDER_ITEMS.columns | {"ingest_date": "date"},
    partitioning=Partitioning("ingest_date"),
)
ORDER_MESSAGES = TableSpec(BRONZE, "order_messages", ORDERS.columns)
FEED_HEALTH = TableSpec(
    BRONZE,
    "feed_health",
    {"table_name": "string", "window_start": "timestamp"}
    | dict.fromkeys(("row_count", "null_keys", "undated_rows", "late_rows"), "bigint"),
    key=("table_name", "window_start"),
)


def build_landing_job(warehouse: Warehouse, order_items_df: DataFrame) -> StreamJob:
    """Build a job that appends raw order items unchanged, partitioned by ingestion date."""
    return build_file_sink_job(
        warehouse,
        LANDED_LINES,
        order_items_df.withColumn("ingest_date", F.to_date(INGESTED_AT)),
    )


def build_order_dedup_job(warehouse: Warehouse, orders_df: DataFrame) -> StreamJob:
    """Build a job that deduplicates order messages with no time limit, keeping the first ingestion time.

    `dropDuplicates` would shuffle all duplicates in a batch and keep an arbitrary one. An aggregation keeps the
    earliest and combines duplicates before the shuffle. In a stream, `current_timestamp` is the micro-batch
    timestamp, which is reused after a restart, so a message is new exactly when all its deliveries share it.
    """
    deliveries_df = orders_df.withColumn("batch_time", F.current_timestamp())
    messages_df = deliveries_df.groupBy(*ORDERS.texts).agg(
        F.min(INGESTED_AT).alias(INGESTED_AT),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return build_merge_job(
        warehouse, ORDER_MESSAGES, messages_df.where("is_new"), Table.append
    )


def build_feed_health_job(
    warehouse: Warehouse, streams: Mapping[Feed, DataFrame], late_after_days: int = 7
) -> StreamJob:
    """Build a job that counts rows and data quality issues per feed over sliding ingestion-time windows.

    Windows are 24 hours long and slide every six hours. Open windows are also written and are upserted as rows
    arrive. The watermark evicts the state of closed windows.
    """

    def flag_quality_issues(feed: Feed, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            F.lit(feed.name).alias("table_name"),
            INGESTED_AT,
            F.col(feed.row_key).isNull().alias("has_no_key"),
            (
                F.col(INGESTED_AT)
                > feed.time() + F.make_dt_interval(F.lit(late_after_days))
            ).alias("is_late"),
        ).withWatermark(INGESTED_AT, WATERMARK_DELAY)

    counts_df = (
        union_all(flag_quality_issues(feed, raw_df) for feed, raw_df in streams.items())
        .groupBy("table_name", F.window(INGESTED_AT, "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("has_no_key").alias("null_keys"),
            F.count_if(F.col("is_late").isNull()).alias("undated_rows"),
            F.count_if("is_late").alias("late_rows"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return build_merge_job(
        warehouse,
        FEED_HEALTH,
        counts_df,
        lambda table, batch_df, _: upsert_latest(table, batch_df, ["row_count"]),
    )


def stream_land_order_items(
    spark: SparkSession,
    data_dir: str,
    deliveries: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land streamed order items exactly once across restarts and return counts per ingestion date."""
    warehouse = warehouse or Warehouse.temporary(spark)
    replay = Replay(spark, data_dir, [ORDER_ITEMS], deliveries)
    landed_df = replay.run(build_landing_job(warehouse, replay.stream(ORDER_ITEMS)))
    return landed_df.groupBy("ingest_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.max(INGESTED_AT).alias("last_ingested_at"),
    )


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    deliveries: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream orders, emitting only the first delivery of each message so consumers never see duplicates."""
    warehouse = warehouse or Warehouse.temporary(spark)
    replay = Replay(spark, data_dir, [ORDERS], deliveries)
    return replay.run(build_order_dedup_job(warehouse, replay.stream(ORDERS)))


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    deliveries: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream all four feeds into sliding 24-hour counts that show when a source began sending invalid or late rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    replay = Replay(spark, data_dir, FEEDS, deliveries)
    return replay.run(
        build_feed_health_job(warehouse, {feed: replay.stream(feed) for feed in FEEDS})
    )
