"""Full sales history, deduplicated directly from the feeds, with aggregates by time, category and promotion."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.money import (
    MONEY,
    MONEY_TOTAL,
    gross_revenue,
    safe_ratio,
    sum_or_zero,
)
from martwright.operators.joins import lookup, skew_join
from martwright.plans.layout import GOLD, LINE_AMOUNTS
from martwright.plans.staging import (
    LINE_KEY,
    get_latest_lines,
    latest_orders,
    latest_products,
    line_net_revenue,
)
from martwright.sources.feeds import ORDER_ITEMS, ORDERS, PRODUCTS
from martwright.sources.schemas import text_columns
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse

# Normalized order statuses for which revenue is booked but not retained.
CANCELLED, RETURNED = "CANCELLED", "RETURNED"

TIME_LEVELS = ("ano", "trimestre", "mes")
PRODUCT_LEVELS = ("category", "subcategory")

SALES_DETAIL = TableSpec(
    GOLD,
    "sales_detail",
    text_columns(*LINE_KEY)
    | {"order_date": "date"}
    | text_columns("customer_id", "order_status", *PRODUCT_LEVELS)
    | LINE_AMOUNTS
    | {"revenue_net": MONEY},
)
SALES_ROLLUP = TableSpec(
    GOLD,
    "sales_rollup",
    dict.fromkeys(("time_level", "product_level", *TIME_LEVELS), "int")
    | text_columns(*PRODUCT_LEVELS)
    | dict.fromkeys(("line_count", "order_count", "buyers"), "bigint")
    | dict.fromkeys(("units", "revenue_net"), MONEY_TOTAL),
)


def is_cancelled_or_returned() -> Column:
    """Return whether a row's order was cancelled or returned; false for a null status."""
    return F.coalesce(F.col("order_status").isin(CANCELLED, RETURNED), F.lit(False))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the latest lines to the latest orders, adding order date, customer, status and line net revenue."""
    orders = latest_orders(
        ORDERS.read(spark, data_dir), only=["customer_id", "order_status"]
    ).drop("order_time")
    lines = get_latest_lines(ORDER_ITEMS.read(spark, data_dir)).select(
        *LINE_KEY, *LINE_AMOUNTS
    )
    return skew_join(
        lines.withColumn("revenue_net", line_net_revenue()), orders, ["order_id"]
    )


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `read_sales` with only the line key, customer and order date, to avoid reading amounts."""
    orders = latest_orders(ORDERS.read(spark, data_dir), only=["customer_id"]).drop(
        "order_time"
    )
    lines = get_latest_lines(ORDER_ITEMS.read(spark, data_dir), only=[]).select(
        *LINE_KEY
    )
    return skew_join(lines, orders, ["order_id"])


def read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest category and subcategory of each product."""
    return latest_products(PRODUCTS.read(spark, data_dir), only=PRODUCT_LEVELS)


def read_categorized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich `read_sales` with product category and subcategory, which are null for unknown products."""
    return lookup(
        read_sales(spark, data_dir), read_categories(spark, data_dir), "product_id"
    )


def aggregate_by_status(sales: DataFrame) -> DataFrame:
    """Aggregate booked, cancelled, returned and retained revenue, and total and lost orders, by month and category."""
    group_cols = ["month_start", "category"]
    order_totals = (
        sales.withColumn("month_start", month_start("order_date"))
        .groupBy(*group_cols, "order_id", "order_status")
        .agg(F.sum("revenue_net").alias("net"))
    )
    net, status = F.col("net"), F.col("order_status")
    return order_totals.groupBy(*group_cols).agg(
        sum_or_zero(net).alias("booked"),
        sum_or_zero(F.when(status == CANCELLED, net)).alias("cancelled"),
        sum_or_zero(F.when(status == RETURNED, net)).alias("returned"),
        sum_or_zero(F.when(~is_cancelled_or_returned(), net)).alias("kept"),
        F.count("*").alias("order_count"),
        F.count_if(is_cancelled_or_returned()).alias("lost_orders"),
    )


def _sum_measures(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(*(F.sum(name).alias(name) for name in measures))


def _first_occurrence_flag(
    key_col: str, group_cols: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return 1 for each non-null key's first row in a group and 0 otherwise, so the sum is a distinct count.

    `order_by` must start with `group_cols`. Flags with the same key and ordering reuse a single sort.
    """
    window = Window.partitionBy(key_col).orderBy(*order_by)
    matches_previous = reduce(
        and_,
        (
            F.lag(name).over(window).eqNullSafe(F.col(name))
            for name in (key_col, *group_cols)
        ),
    )
    return (~matches_previous & F.col(key_col).isNotNull()).cast("int")


def build_sales_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate lines, orders, buyers, units and revenue for every combination of time level and product level.

    Grouping sets with two distinct counts would expand each line into 36 rows. Instead, first occurrences of orders
    and customers are flagged per level, so distinct counts become sums and only the finest-grain totals are expanded.
    Both are pre-aggregated by month and subcategory before flagging, so no window partition is larger than the result.
    """
    grain_cols = [*TIME_LEVELS, *PRODUCT_LEVELS]
    measures = ["line_count", "units", "revenue_net"]
    levels = list(product(range(len(TIME_LEVELS) + 1), range(len(PRODUCT_LEVELS) + 1)))
    date_parts = {
        "ano": F.year("order_date"),
        "trimestre": F.quarter("order_date"),
        "mes": F.month("order_date"),
    }
    lines = sales.withColumns(
        date_parts | {"line_count": F.lit(1), "units": F.col("quantity")}
    )

    order_flags, buyer_flags = {}, {}
    for time_level, product_level in levels:
        time_cols = TIME_LEVELS[:time_level]
        product_cols = PRODUCT_LEVELS[:product_level]
        order_flags[f"orders_{product_level}"] = _first_occurrence_flag(
            "order_id", product_cols, PRODUCT_LEVELS
        )
        buyer_flags[f"buyers_{time_level}_{product_level}"] = _first_occurrence_flag(
            "customer_id", product_cols + time_cols, product_cols + TIME_LEVELS
        )
    order_totals = _sum_measures(
        lines, ["order_id", "customer_id", *grain_cols], measures
    ).withColumns(order_flags)
    customer_totals = _sum_measures(
        order_totals, ["customer_id", *grain_cols], [*measures, *order_flags]
    ).withColumns(buyer_flags)
    base_totals = _sum_measures(
        customer_totals, grain_cols, [*measures, *order_flags, *buyer_flags]
    )

    def build_level_struct(time_level: int, product_level: int) -> Column:
        group_cols = TIME_LEVELS[:time_level] + PRODUCT_LEVELS[:product_level]
        return F.struct(
            F.lit(time_level).alias("time_level"),
            F.lit(product_level).alias("product_level"),
            *(
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in grain_cols
            ),
            F.col(f"orders_{product_level}").alias("order_count"),
            F.col(f"buyers_{time_level}_{product_level}").alias("buyers"),
        )

    expanded = base_totals.select(
        F.inline(F.array(*(build_level_struct(*level) for level in levels))), *measures
    )
    return _sum_measures(
        expanded,
        ["time_level", "product_level", *grain_cols],
        [*measures, "order_count", "buyers"],
    )


def aggregate_by_promotion(lines: DataFrame) -> DataFrame:
    """Aggregate line and order counts, gross revenue, total discount and discount rate by raw promotion id."""
    order_totals = lines.groupBy("promotion_id", "order_id").agg(
        F.count("*").alias("lines"),
        F.sum(gross_revenue(F.col("quantity"), F.col("unit_price"))).alias("gross"),
        F.sum("discount_amount").alias("discount"),
    )
    promotion_totals = order_totals.groupBy("promotion_id").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("order_count"),
        sum_or_zero("gross").alias("revenue_gross"),
        sum_or_zero("discount").alias("discount_total"),
    )
    return promotion_totals.withColumn(
        "discount_rate", safe_ratio(F.col("discount_total"), F.col("revenue_gross"))
    )


def sales_detail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one denormalized row per order line, so analysts do not need to join or deduplicate the feeds."""
    return (warehouse or Warehouse.temporary(spark)).store(
        SALES_DETAIL, read_categorized_sales(spark, data_dir)
    )


def sales_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the rollup table, so dashboards can query any time and product level without scanning order lines."""
    return (warehouse or Warehouse.temporary(spark)).store(
        SALES_ROLLUP, build_sales_rollup(read_categorized_sales(spark, data_dir))
    )


def revenue_by_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much booked revenue was cancelled or returned. Other reports count booked revenue in full."""
    return aggregate_by_status(read_categorized_sales(spark, data_dir))


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each promotion's usage and cost. Reads the raw feed because the cleaned lines omit the promotion id."""
    return aggregate_by_promotion(
        get_latest_lines(ORDER_ITEMS.read(spark, data_dir), carry=["promotion_id"])
    )
