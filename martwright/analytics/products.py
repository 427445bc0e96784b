"""Product analytics: best sellers, revenue trends, ABC classification, margins and market basket analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.analytics.sales import read_categories, read_sales
from martwright.functions.dates import month_start
from martwright.functions.money import (
    MONEY_TOTAL,
    or_zero,
    safe_ratio,
    sum_or_zero,
    to_money,
)
from martwright.functions.text import read_flag
from martwright.operators.dedup import latest_per_key
from martwright.operators.itemsets import find_frequent_itemsets
from martwright.operators.joins import lookup
from martwright.operators.ranking import top_per_group
from martwright.operators.sequences import Sequences, row_number, sum_after, sum_before
from martwright.operators.timelines import lookup_as_of, build_step_timeline
from martwright.plans.staging import (
    LINE_KEY,
    get_latest_lines,
    latest_products,
    parse_products,
)
from martwright.sources.feeds import ORDER_ITEMS, PRODUCTS

# ABC thresholds: a product qualifies if higher-ranked products make up less than this percentage of total revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def rank_best_sellers(sales: DataFrame, categories: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products by net revenue per month and category, with their share of the group's revenue."""
    monthly_revenue = (
        sales.where(F.col("revenue_net").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"), "product_id")
        .agg(F.sum("revenue_net").alias("revenue_net"))
    )
    # Use a struct as the join key so that groups with a null category still match in the join below.
    categorized = monthly_revenue.join(categories, "product_id", "left").withColumn(
        "group", F.struct("month_start", "category")
    )
    totals = categorized.groupBy("group").agg(F.sum("revenue_net").alias("total"))
    top_products = top_per_group(
        categorized, ["group"], [F.desc("revenue_net"), F.asc("product_id")], k
    ).join(totals, "group")
    revenue_share = safe_ratio(F.col("revenue_net"), F.col("total")).alias(
        "revenue_share"
    )
    return top_products.select(
        "month_start", "category", "place", "product_id", "revenue_net", revenue_share
    )


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, month-to-date and 7-day lagged revenue for each product and day with sales.

    Lines are pre-aggregated by day, so window partitions have at most one row per day even for best sellers.
    """
    daily_revenue = sales.groupBy("product_id", "order_date").agg(
        sum_or_zero("revenue_net").alias("revenue_net")
    )
    product_window = Window.partitionBy("product_id").orderBy("day_number")
    windows = {
        "revenue_7d": product_window.rangeBetween(-6, 0),
        "revenue_mtd": Window.partitionBy(
            "product_id", month_start("order_date")
        ).orderBy("day_number"),
        "revenue_week_before": product_window.rangeBetween(-7, -7),
    }
    trend_cols = {
        name: or_zero(F.sum("revenue_net").over(window)).cast(MONEY_TOTAL)
        for name, window in windows.items()
    }
    return (
        daily_revenue.withColumn("day_number", F.unix_date("order_date"))
        .withColumns(trend_cols)
        .drop("day_number")
    )


def assign_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    revenue = F.col("revenue_net")
    product_revenue = (
        sales.groupBy("product_id")
        .agg(F.sum(revenue).alias("revenue_net"))
        .where(revenue > 0)
    )
    with_active_flag = product_revenue.join(
        products.select("product_id", read_flag("is_active").alias("active")),
        "product_id",
        "left",
    )
    ranked = Sequences.of(
        with_active_flag.withColumn("descending", -revenue),
        [],
        ["descending", "product_id"],
    ).add(place=row_number(), ahead=sum_before(revenue), behind=sum_after(revenue))
    preceding_revenue = F.col("ahead")

    def is_below_threshold(percent: int) -> Column:
        return (
            preceding_revenue * 100
            < (preceding_revenue + revenue + F.col("behind")) * percent
        )

    return ranked.rows.select(
        "product_id",
        revenue,
        "place",
        (preceding_revenue + revenue).cast(MONEY_TOTAL).alias("cumulative_revenue"),
        F.when(is_below_threshold(CLASS_A_PERCENT), "A")
        .when(is_below_threshold(CLASS_B_PERCENT), "B")
        .otherwise("C")
        .alias("abc_class"),
        "active",
    )


def compute_margins(sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compute each sale's margin using both the cost as of its order date and the latest cost."""
    order_by = ["last_update", "cost_price"]
    cost_records = parse_products(raw_products).select("product_id", *order_by).dropna()
    daily_costs = latest_per_key(
        cost_records.withColumn("day", F.to_date("last_update")),
        ["product_id", "day"],
        order_by,
    )
    cost_history = build_step_timeline(
        daily_costs.selectExpr("product_id", "day", "cost_price AS cost_then"),
        "product_id",
        "day",
    )
    latest_costs = daily_costs.groupBy("product_id").agg(
        F.max_by("cost_price", "day").alias("cost_now")
    )
    sales_with_costs = lookup(
        lookup_as_of(sales, cost_history, "product_id", "order_date"),
        latest_costs,
        "product_id",
    )

    def build_margin_col(suffix: str) -> Column:
        return to_money(
            F.col("revenue_net") - F.col("quantity") * F.col(f"cost_{suffix}")
        ).alias(f"margin_{suffix}")

    return sales_with_costs.select(
        *LINE_KEY,
        "order_date",
        "cost_then",
        "cost_now",
        build_margin_col("then"),
        build_margin_col("now"),
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank each category's best sellers per month, including orders of every status."""
    return rank_best_sellers(
        read_sales(spark, data_dir), read_categories(spark, data_dir), k
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per product, with metrics that distinguish trends from weekly seasonality."""
    return compute_revenue_trend(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue contribution (ABC analysis) and report whether each is still active."""
    return assign_abc_classes(
        read_sales(spark, data_dir), latest_products(PRODUCTS.read(spark, data_dir))
    )


def margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's point-in-time margin with the current-cost margin an SCD Type 1 dimension would give."""
    return compute_margins(read_sales(spark, data_dir), PRODUCTS.read(spark, data_dir))


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    one_in: int = 5000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent product itemsets that appear in at least `min_baskets` orders and 1/`one_in` of all orders."""
    lines = (
        get_latest_lines(ORDER_ITEMS.read(spark, data_dir), only=[])
        .select(*LINE_KEY)
        .toDF("basket", "item")
    )
    itemsets = find_frequent_itemsets(
        lines,
        lambda num_baskets: max(min_baskets, (num_baskets + one_in - 1) // one_in),
        max_size,
    )
    product_cols = [
        F.get("items", i).alias(f"product_{i + 1}") for i in range(max_size)
    ]
    return itemsets.select(
        *product_cols, F.size("items").alias("set_size"), "baskets", "lift"
    )
