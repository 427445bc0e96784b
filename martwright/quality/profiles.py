"""Data profiling of the raw feeds, before any cleaning or validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import TIMESTAMP_FORMATS, parse_time, time_layout
from martwright.operators.joins import union_all
from martwright.operators.profiling import (
    ROW_COUNT,
    distinct_keys,
    find_duplicate_keys,
    mark_top_k,
    profile_text_columns,
    top_k,
    value_counts,
)
from martwright.plans.staging import LINE_KEY
from martwright.sources.feeds import (
    INGESTED_AT,
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
    union_feed_reports,
)


def _mark_top_duplicates(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return mark_top_k(find_duplicate_keys(raw_df, keys), ROW_COUNT, keys, 5, "top_five")


def profile_order_status(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent raw order status values, to show how much normalisation is needed."""
    return top_k(
        value_counts(ORDERS.read(spark, data_dir), ["order_status"]),
        ROW_COUNT,
        ["order_status"],
        k,
    )


def profile_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicate order IDs, flagging the five most frequent."""
    return _mark_top_duplicates(ORDERS.read(spark, data_dir), ["order_id"])


def profile_duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicate (order, product) pairs, flagging the five most frequent."""
    return _mark_top_duplicates(ORDER_ITEMS.read(spark, data_dir), LINE_KEY)


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's string columns for nulls, blanks, padding, spelling variants and maximum length."""
    return union_feed_reports(
        spark, data_dir, lambda feed, raw_df: profile_text_columns(raw_df, feed.texts)
    )


def distinct_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent feeds' distinct product, customer and order IDs, with their first and last ingestion times."""
    parents = (PRODUCTS, CUSTOMERS, ORDERS)
    return union_feed_reports(
        spark,
        data_dir,
        lambda feed, raw_df: distinct_keys(raw_df, feed.row_key, INGESTED_AT),
        parents,
    )


def parse_feed_times(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = TIMESTAMP_FORMATS
) -> DataFrame:
    """Parse each feed's distinct timestamp strings and report the matching format, to identify missing formats."""

    def profile_timestamps(feed: Feed, raw_df: DataFrame) -> DataFrame:
        raw_text = F.col(feed.time_column)
        return value_counts(raw_df, [feed.time_column]).select(
            raw_text.alias("raw_text"),
            time_layout(raw_text, layouts).alias("layout"),
            parse_time(raw_text, layouts).alias("parsed"),
            ROW_COUNT,
        )

    return union_feed_reports(spark, data_dir, profile_timestamps)


def parse_feed_numbers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the distinct raw values of each numeric column. With `strict`, a malformed value fails the job."""

    def profile_numbers(feed: Feed, raw_df: DataFrame, column: str) -> DataFrame:
        parsed_df = value_counts(raw_df, [column]).withColumn(
            "parsed", feed.number(column, strict=strict)
        )
        return parsed_df.select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_text"),
            "parsed",
            (F.col(column).isNotNull() & F.col("parsed").isNull()).alias("malformed"),
            ROW_COUNT,
        )

    raw_dfs = {
        feed: feed.read(spark, data_dir) for feed in FEEDS if feed.number_columns
    }
    return union_all(
        profile_numbers(feed, raw_df, column)
        for feed, raw_df in raw_dfs.items()
        for column in feed.number_columns
    )
