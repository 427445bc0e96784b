"""Identity resolution: find customer ids that probably belong to the same person."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.analytics.sales import read_sales
from martwright.functions.money import MONEY_TOTAL, or_zero, sum_or_zero
from martwright.functions.text import trim_and_lower, normalize_code
from martwright.operators.components import find_roots_by_shared_value
from martwright.operators.dedup import drop_null_keys
from martwright.operators.joins import lookup, skew_join
from martwright.operators.similarity import find_similar_rows
from martwright.plans.layout import CUSTOMER_ATTRIBUTES, GOLD
from martwright.plans.staging import get_latest_customers
from martwright.sources.feeds import INGESTED_AT, CUSTOMERS
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse

_MASTER_GROUP_COLUMNS = {"master_id": "string", "group_size": "bigint"}
CUSTOMER_MASTER_MAP = TableSpec(
    GOLD, "customer_master_map", {"customer_id": "string"} | _MASTER_GROUP_COLUMNS
)
CUSTOMER_MASTER = TableSpec(
    GOLD,
    "customer_master",
    _MASTER_GROUP_COLUMNS
    | CUSTOMER_ATTRIBUTES
    | {"order_count": "bigint", "last_order_date": "date", "revenue_net": MONEY_TOTAL},
)


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Link customers by any current or past email, returning each id with its group's smallest id and size."""
    emails = drop_null_keys(raw_customers, ["customer_id"]).select(
        "customer_id", trim_and_lower("email").alias("address")
    )
    roots = find_roots_by_shared_value(
        emails.where(F.col("address").contains("@")), "customer_id", "address"
    )
    group_sizes = roots.groupBy(F.col("root").alias("master_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    customers = (
        emails.select("customer_id").distinct().join(roots, "customer_id", "left")
    )
    master_map = customers.select(
        "customer_id", F.coalesce("root", "customer_id").alias("master_id")
    )
    return lookup(master_map, group_sizes, "master_id", {"group_size": 1})


def build_master_records(
    master_map: DataFrame, raw_customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build one record per master id with the latest valid name, email and location, and sales across all accounts.

    Customer records and sales are pre-aggregated per account to avoid skew from high-volume accounts or large groups.
    """
    cleaned_cols = {
        "customer_name": F.trim("customer_name"),
        "email": trim_and_lower("email"),
        "city": F.trim("city"),
    }
    records = raw_customers.withColumns(
        cleaned_cols | {"state": normalize_code("state"), "saved_at": CUSTOMERS.time()}
    )

    def get_latest_where(condition: str) -> Column:
        return F.max(
            F.when(
                F.expr(condition),
                F.struct("saved_at", INGESTED_AT, *CUSTOMER_ATTRIBUTES),
            )
        )

    validity_rules = {
        "named": "customer_name != ''",
        "mailed": "contains(email, '@')",
        "placed": "city != ''",
    }
    latest_valid = records.groupBy("customer_id").agg(
        *(get_latest_where(rule).alias(name) for name, rule in validity_rules.items())
    )
    sales_by_order = drop_null_keys(sales, ["customer_id"]).groupBy(
        "order_id", "customer_id", "order_date"
    )
    sales_totals = (
        sales_by_order.agg(F.sum("revenue_net").alias("net"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.max("order_date").alias("order_date"),
            F.sum("net").alias("net"),
        )
    )
    accounts = skew_join(
        latest_valid.join(sales_totals, "customer_id", "left"),
        master_map,
        ["customer_id"],
    )
    return accounts.groupBy(*_MASTER_GROUP_COLUMNS).agg(
        F.max("named")["customer_name"].alias("customer_name"),
        F.max("mailed")["email"].alias("email"),
        *(F.max("placed")[name].alias(name) for name in ("city", "state")),
        or_zero(F.sum("orders")).alias("order_count"),
        F.max("order_date").alias("last_order_date"),
        sum_or_zero("net").alias("revenue_net"),
    )


def find_similar_customers(customers: DataFrame, max_edits: int) -> DataFrame:
    """Find same-city customer pairs whose trimmed, lowercased names have an edit distance of at most `max_edits`."""
    normalized = customers.select(
        F.col("customer_id").alias("id"),
        trim_and_lower("city").alias("block"),
        trim_and_lower("customer_name").alias("text"),
    )
    candidates = normalized.where((F.col("block") != "") & (F.col("text") != ""))
    return find_similar_rows(candidates, max_edits).toDF(
        "customer_a", "customer_b", "distance"
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one master id to all accounts connected by shared email addresses, so each person is counted once."""
    return resolve_identities(CUSTOMERS.read(spark, data_dir))


def match_similar_customers(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match customer names to find likely duplicate accounts that differ by a typo."""
    return find_similar_customers(
        get_latest_customers(CUSTOMERS.read(spark, data_dir)), max_edits
    )


def build_customer_master(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one master record per person, and the mapping from customer id to master id."""
    warehouse = warehouse or Warehouse.temporary(spark)
    raw_customers = CUSTOMERS.read(spark, data_dir)
    master_map = warehouse.store(CUSTOMER_MASTER_MAP, resolve_identities(raw_customers))
    return warehouse.store(
        CUSTOMER_MASTER,
        build_master_records(master_map, raw_customers, read_sales(spark, data_dir)),
    )
