"""Reconcile order headers, order lines and facts, and account for any discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import MONEY_TOTAL, or_zero
from martwright.operators.dedup import filter_lookback_window
from martwright.operators.joins import lookup
from martwright.plans.schedule import FIRST_LOAD, Load
from martwright.plans.staging import (
    LINE_KEY,
    get_latest_lines,
    latest_orders,
    line_net_revenue,
    parse_orders,
)
from martwright.sources.feeds import ORDER_ITEMS, ORDERS


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the header total with the net line total for each order in either table, and assign a `verdict`."""
    line_totals = (
        lines.withColumn("net", line_net_revenue())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("net").alias("valued_lines"),
            F.sum("net").alias("lines_net"),
        )
    )
    headers = orders.select("order_id", "total_amount", F.lit(True).alias("has_header"))
    difference = (F.col("total_amount") - F.col("lines_net")).cast(MONEY_TOTAL)
    match_status = (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(F.col("lines").isNull(), "no_lines")
        .when(
            F.col("total_amount").isNull() | (F.col("valued_lines") < F.col("lines")),
            "unknown",
        )
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return headers.join(line_totals, "order_id", "full").select(
        "order_id",
        "total_amount",
        or_zero(F.col("lines")).alias("line_count"),
        "lines_net",
        difference.alias("difference"),
        match_status.alias("verdict"),
    )


def count_line_outcomes(
    raw_lines: DataFrame, raw_orders: DataFrame, load: Load
) -> DataFrame:
    """Count the raw order lines dropped at each step of a load into empty tables, and those loaded as facts.

    The feed is scanned once. Rows are aggregated by (order, product) and then by line ID, preserving source row counts.
    """
    drop_reason = F.col("fate")
    updated_at = F.col("updated_at")
    classified_lines = raw_lines.withColumn(
        "updated_at", ORDER_ITEMS.time()
    ).withColumn(
        "fate",
        F.when(~load.has_arrived(), "not_arrived")
        .when(F.col("order_id").isNull() | F.col("product_id").isNull(), "null_key")
        .when(updated_at.isNull(), "undated")
        .when(updated_at < F.lit(load.orders_since), "too_old"),
    )
    key_counts = classified_lines.groupBy(
        drop_reason,
        *(F.when(drop_reason.isNull(), F.col(key)).alias(key) for key in LINE_KEY)
    ).agg(
        F.count("*").alias("rows"),
        F.max(F.struct(updated_at, "order_item_id"))["order_item_id"].alias("line_id"),
    )

    orders = filter_lookback_window(
        parse_orders(load.visible(raw_orders)), "order_time", load.orders_since
    )
    clean_orders = (
        orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    )
    fact_drop_reason = F.when(F.col("has_order").isNull(), "no_order").when(
        F.col("line_id").isNull(), "no_line_id"
    )
    latest_lines = lookup(
        key_counts.withColumn(
            "losers", F.when(drop_reason.isNull(), F.col("rows") - 1)
        ),
        clean_orders,
        "order_id",
    )
    line_id_counts = (
        latest_lines.withColumn("fate", F.coalesce(drop_reason, fact_drop_reason))
        .groupBy(drop_reason, F.when(drop_reason.isNull(), F.col("line_id")))
        .agg(
            F.sum("losers").alias("losers"),
            F.sum(F.col("rows") - or_zero(F.col("losers"))).alias("rows"),
        )
    )

    reason_codes = (
        "not_arrived",
        "null_key",
        "undated",
        "too_old",
        "no_order",
        "no_line_id",
    )
    counts = {
        name: F.sum(F.when(drop_reason == name, F.col("rows"))) for name in reason_codes
    } | {
        "superseded": F.sum("losers"),
        "id_clash": F.sum(F.when(drop_reason.isNull(), F.col("rows") - 1)),
        "loaded": F.count_if(drop_reason.isNull()),
    }
    totals = line_id_counts.agg(
        *(or_zero(count).alias(name) for name, count in counts.items())
    )
    return totals.unpivot([], None, "fate", "row_count")


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's header total with the sum of its latest order lines."""
    return order_totals(
        latest_orders(ORDERS.read(spark, data_dir)),
        get_latest_lines(ORDER_ITEMS.read(spark, data_dir)),
    )


def reconcile_line_flow(
    spark: SparkSession, data_dir: str, load: Load = FIRST_LOAD
) -> DataFrame:
    """Reconcile the raw order line count with the fact row count after an initial load."""
    return count_line_outcomes(
        ORDER_ITEMS.read(spark, data_dir), ORDERS.read(spark, data_dir), load
    )
