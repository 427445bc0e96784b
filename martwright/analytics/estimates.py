"""Approximate aggregations that use fixed-size sketches to avoid another full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.orders import read_customer_orders
from martwright.functions.dates import month_start
from martwright.operators.joins import union_all
from martwright.operators.sketches import find_heavy_hitters, estimate_quantiles
from martwright.plans.staging import latest_orders
from martwright.sources.feeds import ORDER_ITEMS, ORDERS

# A sketch of 2**14 registers takes 16 KB and has a standard error of 0.8%.
_REGISTER_BITS = 14

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Join and grouping keys used by the loads, where a hot key could overload a single task.
SKEW_CHECK_KEYS = {
    ORDER_ITEMS: ("product_id", "promotion_id"),
    ORDERS: ("customer_id",),
}


def estimate_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Return the exact order count and estimated daily and trailing 30-day distinct buyers for each day with orders.

    Builds one HyperLogLog sketch per day and merges it into each of the 30 windows containing that day.
    """
    daily_sketches = orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(29)))
    )
    is_window_end = F.col("age") == 0
    window_totals = exploded.groupBy(
        F.date_add("order_date", "age").alias("order_date")
    ).agg(
        F.max(F.when(is_window_end, F.col("order_count"))).alias("order_count"),
        F.max(F.when(is_window_end, F.hll_sketch_estimate("buyers"))).alias(
            "buyers_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_30d"),
    )
    return window_totals.where(F.col("order_count").isNotNull())


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active buyers. Distinct counts are not additive across days."""
    orders = read_customer_orders(spark, data_dir)
    # Hash the ids first: the sketch ignores the empty string, which is a valid customer id.
    return estimate_distinct_buyers(
        orders.withColumn("customer_id", F.xxhash64("customer_id"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 order values per month and overall. The overall row has a null month."""
    orders = latest_orders(ORDERS.read(spark, data_dir)).withColumn(
        "month_start", month_start("order_date")
    )
    estimates = estimate_quantiles(
        orders, "month_start", "total_amount", ORDER_VALUE_QUANTILES
    )
    return estimates.withColumnRenamed("count", "order_count")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find hot keys that account for at least `min_share` of their feed's rows and would skew a join."""
    raw_by_feed = {feed: feed.read(spark, data_dir) for feed in SKEW_CHECK_KEYS}
    return union_all(
        find_heavy_hitters(raw_by_feed[feed], column, min_share).select(
            F.lit(column).alias("column_name"), "*"
        )
        for feed, columns in SKEW_CHECK_KEYS.items()
        for column in columns
    )
