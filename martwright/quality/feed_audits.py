"""Audit the feeds for issues that would cause missing, ambiguous or incorrect data in a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import normalize_code
from martwright.operators.dedup import latest_per_key, drop_null_keys
from martwright.operators.joins import lookup, skew_join, union_all
from martwright.operators.ranking import median_per_key
from martwright.plans.staging import LINE_KEY, get_latest_lines, parse_orders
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
from martwright.sources.scratch import materialize

# Maps each relationship to (child feed, parent feed). The foreign key has the same name as the parent's key column.
FEED_RELATIONSHIPS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "line_order": (ORDER_ITEMS, ORDERS),
    "line_product": (ORDER_ITEMS, PRODUCTS),
}


def find_tied_orders(raw_df: DataFrame) -> DataFrame:
    """Return orders whose top-ranked rows tie on timestamp and customer but differ in status or total."""
    tie_cols = ["order_time", "customer_id"]
    variants = (
        parse_orders(raw_df)
        .groupBy("order_id", *tie_cols, "order_status", "total_amount")
        .count()
    )
    ties = variants.groupBy("order_id", *tie_cols).agg(
        F.sum("count").alias("tied_rows"),
        F.count("*").alias("variants"),
        F.array_join(F.sort_array(F.collect_set("order_status")), ",").alias(
            "statuses"
        ),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
    )
    latest_df = latest_per_key(ties, ["order_id"], tie_cols)
    return latest_df.where(
        F.col("order_time").isNotNull() & (F.col("variants") > 1)
    ).drop(*tie_cols)


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return foreign keys with no parent row. `near_match` flags mismatches caused only by case or spaces."""
    child_keys = (
        drop_null_keys(child_df, [key])
        .groupBy(key)
        .agg(F.count("*").alias("child_rows"), F.min(INGESTED_AT).alias("first_seen"))
    )
    parent_keys = drop_null_keys(parent_df, [key]).select(key).distinct()
    orphans = child_keys.join(parent_keys, key, "left_anti").withColumn(
        "spelling", normalize_code(key)
    )
    normalized_keys = (
        parent_keys.select(normalize_code(key).alias("spelling"))
        .distinct()
        .withColumn("near_match", F.lit(True))
    )
    flagged_orphans = lookup(
        orphans, normalized_keys, "spelling", {"near_match": False}
    )
    return flagged_orphans.drop("spelling").withColumnRenamed(key, "key_value")


def count_late_arrivals(
    feed: Feed, raw_df: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Count the rows whose ingestion lag exceeds each lookback window, given in days."""
    lag = F.col("lag")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    lag_counts = (
        raw_df.select(F.datediff(INGESTED_AT, feed.time()).alias("lag"))
        .groupBy(lag)
        .count()
    )
    missed_counts = [
        F.struct(
            F.lit(days).alias("window_days"),
            count_rows_where(lag > days).alias("missed_rows"),
        )
        for days in windows
    ]
    totals = lag_counts.agg(
        F.array(*missed_counts).alias("missed"),
        count_rows_where(lag.isNotNull()).alias("dated_rows"),
        count_rows_where(lag.isNull()).alias("undated_rows"),
        count_rows_where(lag < 0).alias("future_rows"),
        F.max(lag).alias("max_lag_days"),
    )
    return totals.select("*", F.inline("missed")).select(
        "window_days",
        "dated_rows",
        "undated_rows",
        "missed_rows",
        "future_rows",
        "max_lag_days",
    )


def find_price_outliers(lines: DataFrame, factor: int) -> DataFrame:
    """Return order lines priced more than `factor` times above or below their product's exact median price."""
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_lines = materialize(lines.where(price.isNotNull()).select(*LINE_KEY, price))
    medians = median_per_key(priced_lines, "product_id", "unit_price").toDF(
        "product_id", "median_price", "product_lines"
    )
    return skew_join(
        priced_lines,
        medians,
        ["product_id"],
        where=(price > median * factor) | (price * factor < median),
    )


def audit_tied_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose loaded status and total are determined only by the final deduplication tie-breaker."""
    return find_tied_orders(ORDERS.read(spark, data_dir))


def audit_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer, order and product keys that are referenced by raw rows but missing from the parent feed."""
    raw_dfs = {feed: feed.read(spark, data_dir) for feed in FEEDS}
    return union_all(
        find_orphan_keys(raw_dfs[child], raw_dfs[parent], parent.row_key).select(
            F.lit(relationship).alias("link"), "*"
        )
        for relationship, (child, parent) in FEED_RELATIONSHIPS.items()
    )


def audit_late_rows(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (1, 7, 30, 60, 90)
) -> DataFrame:
    """Count the late-arriving rows per feed that each lookback window would miss, to help size the window."""
    return union_feed_reports(
        spark, data_dir, lambda feed, raw_df: count_late_arrivals(feed, raw_df, windows)
    )


def flag_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """List the latest order lines priced far from their product's median, e.g. due to a misplaced decimal point."""
    return find_price_outliers(
        get_latest_lines(ORDER_ITEMS.read(spark, data_dir)), factor
    )
