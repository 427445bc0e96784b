"""Revenue reports over the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_of_key
from martwright.functions.money import MONEY_TOTAL, sum_or_zero
from martwright.operators.history import CURRENT
from martwright.operators.joins import lookup
from martwright.plans.layout import (
    ALL_TABLES,
    DIM_CUSTOMER,
    DIM_CUSTOMER_VERSIONS,
    FACT_SALES,
    FACT_SALES_CURRENT,
    SALES_STAR,
)
from martwright.plans.refresh import run_loads
from martwright.plans.views import DAILY_SALES, REVENUE_BY_STATE
from martwright.sources.warehouse import Warehouse


def revenue_by_state_then(warehouse: Warehouse) -> DataFrame:
    """Aggregate net revenue by day and the state of each sale's customer version, current or superseded."""
    versions = warehouse.read(DIM_CUSTOMER_VERSIONS).selectExpr(
        "customer_sk AS fk_customer_sk", "state", CURRENT
    )
    sales = (
        warehouse.read(FACT_SALES)
        .groupBy("fk_tempo_sk", "fk_customer_sk")
        .agg(F.sum("revenue_net").alias("net"))
    )
    return (
        lookup(sales, versions, "fk_customer_sk")
        .groupBy(date_of_key(F.col("fk_tempo_sk")).alias("data"), "state")
        .agg(
            F.sum("net").cast(MONEY_TOTAL).alias("receita_liquida"),
            sum_or_zero(F.when(~F.col(CURRENT), F.col("net"))).alias(
                "superseded_revenue"
            ),
        )
    )


def attribution_shifts(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by their customer state in the point-in-time fact table and in the current fact table."""
    historical = warehouse.read(FACT_SALES).selectExpr(
        "order_item_id", "fk_customer_sk AS key_then", "revenue_net"
    )
    current = warehouse.read(FACT_SALES_CURRENT).selectExpr(
        "order_item_id", "fk_customer_sk AS key_current"
    )
    sales = (
        historical.join(current, "order_item_id")
        .groupBy("key_then", "key_current")
        .agg(F.count("*").alias("sales"), F.sum("revenue_net").alias("net"))
    )
    versions = warehouse.read(DIM_CUSTOMER_VERSIONS)
    for suffix in ("then", "current"):
        states = versions.selectExpr(
            f"customer_sk AS key_{suffix}", f"state AS state_{suffix}"
        )
        sales = lookup(sales, states, f"key_{suffix}")
    return sales.groupBy("state_then", "state_current").agg(
        F.sum("sales").alias("fact_rows"),
        F.sum(
            F.when(F.col("key_then") != F.col("key_current"), F.col("sales")).otherwise(
                0
            )
        ).alias("rekeyed_rows"),
        F.sum("net").cast(MONEY_TOTAL).alias("revenue_net"),
    )


def report_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sales fact table from the feeds, and report net revenue and units for each day that has sales."""
    return DAILY_SALES.read(run_loads(spark, data_dir, warehouse, SALES_STAR))


def report_revenue_by_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report net revenue by day and state using the current customer dimension.

    The join drops sales that reference a superseded customer version. Use
    `report_revenue_by_state_complete` when the totals must reconcile.
    """
    return REVENUE_BY_STATE.read(
        run_loads(spark, data_dir, warehouse, [*SALES_STAR, DIM_CUSTOMER])
    )


def report_revenue_by_state_complete(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report all net revenue by day and the customer's state as of the order date."""
    return revenue_by_state_then(run_loads(spark, data_dir, warehouse, SALES_STAR))


def compare_customer_attribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare revenue attribution by state between the point-in-time and current fact tables."""
    return attribution_shifts(run_loads(spark, data_dir, warehouse, ALL_TABLES))
