"""Audit a loaded warehouse for integrity and for completeness against the source feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_key
from martwright.functions.money import or_zero, sum_or_zero
from martwright.operators.dedup import latest_per_key, drop_null_keys
from martwright.operators.history import CURRENT
from martwright.operators.joins import skew_join, union_all
from martwright.operators.keys import UNKNOWN_KEY
from martwright.operators.profiling import ROW_COUNT, find_duplicate_keys, value_counts
from martwright.plans.facts import stale_facts
from martwright.plans.layout import (
    ALL_TABLES,
    DIM_CALENDAR,
    DIM_CUSTOMER,
    DIM_CUSTOMER_VERSIONS,
    DIM_PRODUCT,
    FACT_SALES,
    FACTS,
    GOLD_TABLES,
    SALES_STAR,
)
from martwright.plans.refresh import run_loads
from martwright.plans.schedule import FIRST_LOAD
from martwright.plans.staging import (
    LINE_KEY,
    get_latest_lines,
    latest_orders,
    line_net_revenue,
)
from martwright.sources.feeds import ORDER_ITEMS, ORDERS
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse

# Maps each fact table foreign key to the dimension and column it references.
FOREIGN_KEYS = {
    "fk_tempo_sk": (DIM_CALENDAR, "tempo_sk"),
    "fk_customer_sk": (DIM_CUSTOMER_VERSIONS, "customer_sk"),
    "fk_product_sk": (DIM_PRODUCT, "product_sk"),
}
# The surrogate keys of the dimensions that are merged on their natural keys. Reports join on these.
SURROGATE_KEYS = {DIM_PRODUCT: "product_sk", DIM_CUSTOMER: "customer_sk"}


def _summarize_violations(
    spec: TableSpec, rule: str, severity: str, violations: DataFrame
) -> DataFrame:
    """Return one summary row for a rule by summing `row_count` over its grouped violations."""
    return violations.agg(
        F.lit(spec.name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        or_zero(F.sum(ROW_COUNT)).alias("failing_rows"),
    )


def audit_star_schema(warehouse: Warehouse) -> DataFrame:
    """Count the rows that violate each integrity rule in each gold table.

    An 'error' indicates corrupt data. A 'notice' counts sales whose dimension member is missing from the feeds.
    """
    tables = {spec: warehouse.read(spec) for spec in GOLD_TABLES}
    findings = [
        _summarize_violations(
            spec, "key is unique", "error", find_duplicate_keys(tables[spec], spec.key)
        )
        for spec in tables
    ]
    for spec, key in SURROGATE_KEYS.items():
        key_counts = value_counts(tables[spec], [key])
        is_null = F.col(key).isNull()
        findings.append(
            _summarize_violations(
                spec,
                f"{key} is unique",
                "error",
                key_counts.where(~is_null & (F.col(ROW_COUNT) > 1)),
            )
        )
        findings.append(
            _summarize_violations(
                spec, f"{key} is present", "error", key_counts.where(is_null)
            )
        )

    customers = tables[DIM_CUSTOMER_VERSIONS].groupBy("customer_id")
    version_counts = customers.agg(
        F.count("*").alias(ROW_COUNT), F.count_if(CURRENT).alias("current")
    )
    findings.append(
        _summarize_violations(
            DIM_CUSTOMER_VERSIONS,
            "one current version",
            "error",
            version_counts.where("current != 1"),
        )
    )

    for fact in FACTS:
        for column, (dimension, key) in FOREIGN_KEYS.items():
            key_counts = value_counts(tables[fact], [column])
            is_unknown = or_zero(F.col(column)) == UNKNOWN_KEY
            orphans = key_counts.where(~is_unknown).join(
                tables[dimension].select(F.col(key).alias(column)), column, "left_anti"
            )
            findings.append(
                _summarize_violations(fact, f"{column} resolves", "error", orphans)
            )
            if dimension is not DIM_CALENDAR:
                findings.append(
                    _summarize_violations(
                        fact,
                        f"{column} is known",
                        "notice",
                        key_counts.where(is_unknown),
                    )
                )
    return union_all(findings)


def audit_sales_completeness(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_lines: DataFrame,
    window_start: date,
) -> DataFrame:
    """Count the sales in the feeds per order date, and how many are missing or outdated in the fact table.

    Dates before `window_start`, the start of the initial load's lookback window, are flagged because no load has
    covered them. Sales missing on later dates arrived too late for the lookback windows.
    """
    orders = latest_orders(raw_orders, only=[]).select("order_id", "order_date")
    lines = drop_null_keys(get_latest_lines(raw_lines), ["order_item_id"]).select(
        "order_item_id", *LINE_KEY, line_net_revenue().alias("net")
    )
    expected_df = latest_per_key(
        skew_join(lines, orders, ["order_id"]), ["order_item_id"], LINE_KEY
    )
    actual_df = warehouse.read(FACT_SALES).select(
        "order_item_id", "fk_tempo_sk", "revenue_net"
    )
    is_missing = F.col("fk_tempo_sk").isNull()
    is_outdated = (F.col("fk_tempo_sk") != date_key("order_date")) | ~F.col(
        "revenue_net"
    ).eqNullSafe(F.col("net"))
    return (
        expected_df.join(actual_df, "order_item_id", "left")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("expected_lines"),
            F.count_if(is_missing).alias("missing_lines"),
            F.count_if(~is_missing & is_outdated).alias("outdated_lines"),
            sum_or_zero(F.when(is_missing, F.col("net"))).alias("missing_revenue"),
        )
        .withColumn("before_first_window", F.col("order_date") < F.lit(window_start))
    )


def audit_star_integrity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the star schema and check the key and referential integrity constraints that Parquet cannot enforce."""
    return audit_star_schema(run_loads(spark, data_dir, warehouse, ALL_TABLES))


def audit_stale_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sales fact table and list stale rows left by reissued order lines, which double-count revenue."""
    return stale_facts(run_loads(spark, data_dir, warehouse, SALES_STAR))


def audit_missed_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sales fact table and measure the sales its lookback windows miss, to show when a backfill is needed."""
    warehouse = run_loads(spark, data_dir, warehouse, SALES_STAR)
    raw_dfs = ORDERS.read(spark, data_dir), ORDER_ITEMS.read(spark, data_dir)
    return audit_sales_completeness(warehouse, *raw_dfs, FIRST_LOAD.facts_since)
