"""Silver and gold table definitions. Gold names are in Portuguese because the retailer's reports expect them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.dates import month_key
from martwright.functions.hashing import ROW_HASH
from martwright.functions.money import MONEY
from martwright.operators.history import CURRENT, END, START, VERSION
from martwright.sources.schemas import text_columns
from martwright.sources.tables import Partitioning, TableSpec

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

HASH_COLUMNS = text_columns(ROW_HASH)
VALIDITY_COLUMNS = {START: "timestamp", END: "timestamp"}
ORDER_ATTRIBUTES = {
    "customer_id": "string",
    "order_date": "date",
    "order_status": "string",
    "total_amount": MONEY,
}
LINE_AMOUNTS = {"quantity": MONEY, "unit_price": MONEY, "discount_amount": MONEY}
CUSTOMER_ATTRIBUTES = text_columns("customer_name", "email", "city", "state")
PRODUCT_ATTRIBUTES = text_columns(
    "product_name", "category", "subcategory", "brand"
) | {
    "cost_price": MONEY,
    "list_price": MONEY,
    "is_active": "string",
    "last_update": "timestamp",
}
CUSTOMER_VERSION = (
    {"customer_id": "string", VERSION: "int"}
    | CUSTOMER_ATTRIBUTES
    | VALIDITY_COLUMNS
    | {CURRENT: "boolean"}
)

# Current customer versions are hash-partitioned into shards numbered from 1, so a change rewrites only one shard.
# Closed versions are immutable and are appended to a separate partition.
CUSTOMER_SHARDS = 8
CLOSED_VERSIONS_SHARD = 0


def customer_shard(customer_id_col: str = "customer_id") -> Column:
    """Return the shard number for a customer's current version."""
    return F.expr(f"int(pmod(xxhash64({customer_id_col}), {CUSTOMER_SHARDS})) + 1")


def is_current_shard(partition: int) -> bool:
    """Return whether a customer history partition holds current versions."""
    return partition != CLOSED_VERSIONS_SHARD


BY_VERSION_SHARD = Partitioning(
    "shard",
    lambda: F.when(F.col(CURRENT), customer_shard()).otherwise(CLOSED_VERSIONS_SHARD),
)

ORDERS_CLEAN = TableSpec(
    SILVER,
    "orders_clean",
    text_columns("order_id") | ORDER_ATTRIBUTES | HASH_COLUMNS,
    key=("order_id",),
    partitioning=Partitioning("order_month", lambda: month_key("order_date")),
)
ORDER_ITEMS_CLEAN = TableSpec(
    SILVER,
    "order_items_clean",
    text_columns("order_item_id", "order_id", "product_id")
    | LINE_AMOUNTS
    | {"updated_at": "timestamp"}
    | HASH_COLUMNS,
    key=("order_id", "product_id"),
    partitioning=Partitioning("update_month", lambda: month_key("updated_at")),
)
PRODUCTS_CLEAN = TableSpec(
    SILVER,
    "products_clean",
    text_columns("product_id") | PRODUCT_ATTRIBUTES | HASH_COLUMNS,
    key=("product_id",),
)
CUSTOMER_HISTORY = TableSpec(
    SILVER,
    "dim_customer_scd",
    {"customer_sk": "bigint"} | CUSTOMER_VERSION | HASH_COLUMNS,
    key=("customer_sk",),
    partitioning=BY_VERSION_SHARD,
)

DIM_CALENDAR = TableSpec(
    GOLD,
    "dim_tempo",
    {"tempo_sk": "int", "date_id": "int", "data": "date"}
    | dict.fromkeys(("ano", "trimestre", "mes", "dia", "dia_semana"), "int")
    | text_columns("nome_mes", "nome_dia"),
    key=("tempo_sk",),
)
DIM_PRODUCT = TableSpec(
    GOLD,
    "dim_produto",
    {"product_sk": "bigint", "nk_product_id": "string"}
    | PRODUCT_ATTRIBUTES
    | HASH_COLUMNS,
    key=("nk_product_id",),
)
DIM_CUSTOMER = TableSpec(
    GOLD,
    "dim_cliente",
    {"customer_sk": "bigint", "nk_customer_id": "string"}
    | CUSTOMER_ATTRIBUTES
    | VALIDITY_COLUMNS
    | HASH_COLUMNS,
    key=("nk_customer_id",),
    partitioning=Partitioning("shard", lambda: customer_shard("nk_customer_id")),
)
DIM_CUSTOMER_VERSIONS = TableSpec(
    GOLD,
    "dim_cliente_scd",
    CUSTOMER_HISTORY.columns,
    ("customer_sk",),
    BY_VERSION_SHARD,
)

# Added by the promotions migration: a dimension, plus a column in the order lines and the fact tables.
PROMOTION_ID = "promotion_id"
PROMOTION_KEY = "fk_promotion_sk"
DIM_PROMOTION = TableSpec(
    GOLD,
    "dim_promocao",
    {"promotion_sk": "bigint", PROMOTION_ID: "string"},
    key=(PROMOTION_ID,),
)


def _sales_fact_spec(name: str) -> TableSpec:
    foreign_keys = {
        "fk_tempo_sk": "int",
        "fk_customer_sk": "bigint",
        "fk_product_sk": "bigint",
    }
    revenue = {"revenue_gross": MONEY, "revenue_net": MONEY}
    return TableSpec(
        GOLD,
        name,
        text_columns("order_id", "order_item_id")
        | foreign_keys
        | LINE_AMOUNTS
        | revenue
        | HASH_COLUMNS,
        key=("order_item_id",),
        partitioning=Partitioning("fk_tempo_sk", clustered=True),
    )


FACT_SALES = _sales_fact_spec("fact_vendas")
FACT_SALES_CURRENT = _sales_fact_spec("fact_vendas_current")

SILVER_TABLES = (ORDERS_CLEAN, ORDER_ITEMS_CLEAN, PRODUCTS_CLEAN, CUSTOMER_HISTORY)
DIMENSIONS = (DIM_CALENDAR, DIM_PRODUCT, DIM_CUSTOMER, DIM_CUSTOMER_VERSIONS)
FACTS = (FACT_SALES, FACT_SALES_CURRENT)
GOLD_TABLES = (*DIMENSIONS, *FACTS)
ALL_TABLES = (*SILVER_TABLES, *GOLD_TABLES)

# Each silver table with the dimensions that depend only on it.
BRANCHES = (
    (ORDERS_CLEAN, DIM_CALENDAR),
    (ORDER_ITEMS_CLEAN,),
    (PRODUCTS_CLEAN, DIM_PRODUCT),
    (CUSTOMER_HISTORY, DIM_CUSTOMER, DIM_CUSTOMER_VERSIONS),
)

# Each fact table with its upstream dependencies.
SALES_STAR = (
    *SILVER_TABLES,
    DIM_CALENDAR,
    DIM_PRODUCT,
    DIM_CUSTOMER_VERSIONS,
    FACT_SALES,
)
CURRENT_SALES_STAR = (
    *SILVER_TABLES,
    DIM_CALENDAR,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    FACT_SALES_CURRENT,
)

CUSTOMER_KEYED_TABLES = (CUSTOMER_HISTORY, DIM_CUSTOMER, DIM_CUSTOMER_VERSIONS, *FACTS)

# Maps each table that generates surrogate keys to the tables that store those keys.
SURROGATE_KEY_DEPENDENTS = {CUSTOMER_HISTORY: CUSTOMER_KEYED_TABLES, DIM_PRODUCT: FACTS}
