"""Order status milestones, cohort retention and customer RFM scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start, calendar_months_between
from martwright.functions.money import safe_ratio, sum_or_zero
from martwright.operators.dedup import drop_null_keys
from martwright.operators.ranking import with_rank_scores
from martwright.plans.schedule import LAST_LOAD
from martwright.plans.staging import latest_orders, parse_orders
from martwright.sources.feeds import INGESTED_AT, ORDERS
from martwright.sources.scratch import materialize

# Statuses whose first occurrence is tracked as an order milestone.
MILESTONES = ("processing", "shipped", "delivered", "cancelled", "returned")

SCORING_DATE = LAST_LOAD.as_of.date()


def read_customer_orders(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the latest orders of any status with their customer id, date and `columns`, dropping null customer ids."""
    return drop_null_keys(
        latest_orders(ORDERS.read(spark, data_dir), only=["customer_id", *columns]),
        ["customer_id"],
    )


def build_order_milestones(raw_orders: DataFrame) -> DataFrame:
    """Return each order's first ingestion time per milestone, last ingested status and out-of-order flag."""
    status = F.col("order_status")
    milestone_cols = [
        F.min(F.when(status == name.upper(), F.col(INGESTED_AT))).alias(f"{name}_at")
        for name in MILESTONES
    ]
    last_status = F.max(F.struct(INGESTED_AT, status))["order_status"].alias(
        "last_status"
    )
    orders = (
        parse_orders(raw_orders, [INGESTED_AT])
        .groupBy("order_id")
        .agg(*milestone_cols, last_status)
    )
    processing_at = F.col("processing_at")
    shipped_at = F.col("shipped_at")
    delivered_at = F.col("delivered_at")
    is_out_of_order = (
        (shipped_at < processing_at)
        | (delivered_at < processing_at)
        | (delivered_at < shipped_at)
    )
    return orders.withColumn("out_of_order", F.coalesce(is_out_of_order, F.lit(False)))


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, order counts and retention by first-order month and months elapsed since then.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    monthly_activity = orders.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).count()
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("order_count")
        )
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohorts_with_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts_with_size.withColumn(
        "retention", safe_ratio(F.col("active_customers"), F.col("cohort_size"))
    )


def compute_customer_rfm(orders: DataFrame, day: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend as of `day` (inclusive)."""
    return (
        orders.where(F.col("order_date") <= F.lit(day))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(day), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("spend"),
        )
    )


def order_status_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct order milestones from the raw feed, since the cleaned table keeps only the final status."""
    return build_order_milestones(ORDERS.read(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly acquisition cohort that orders in each subsequent month."""
    return compute_cohort_retention(read_customer_orders(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, day: date = SCORING_DATE
) -> DataFrame:
    """Score each customer from 1 (worst quintile) to 5 (best quintile) on recency, frequency and monetary value."""
    rfm = materialize(
        compute_customer_rfm(read_customer_orders(spark, data_dir, "total_amount"), day)
    )
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("spend"),
    }
    return with_rank_scores(rfm, measures, levels=5)
