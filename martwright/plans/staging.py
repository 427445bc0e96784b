"""Parsing, normalisation and deduplication rules shared by all loads and analyses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.hashing import with_row_hash
from martwright.functions.money import net_revenue
from martwright.functions.text import normalize_code, normalize_email, normalize_flag
from martwright.operators.dedup import (
    latest_per_key,
    filter_lookback_window,
    drop_null_keys,
)
from martwright.operators.history import START
from martwright.plans.layout import (
    CUSTOMER_ATTRIBUTES,
    LINE_AMOUNTS,
    ORDER_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
)
from martwright.plans.schedule import Load
from martwright.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

# Non-key columns to retain after deduplication; `None` for all.
ColumnSelection = Sequence[str] | None

LINE_KEY = ("order_id", "product_id")

# Deduplication keeps the row that sorts highest by these columns for each key.
ORDER_RANKING = ("order_time", "customer_id", "order_status", "total_amount")
LINE_RANKING = ("updated_at", "order_item_id", *LINE_AMOUNTS)
PRODUCT_RANKING = (
    "last_update",
    *(name for name in PRODUCT_ATTRIBUTES if name != "last_update"),
)
CUSTOMER_RANKING = ("saved_at", *CUSTOMER_ATTRIBUTES)


def parse_orders(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse the timestamp, status and total of orders with a non-null ID, passing `carry` columns through."""
    return drop_null_keys(raw_df, ["order_id"]).select(
        "order_id",
        ORDERS.time().alias("order_time"),
        "customer_id",
        normalize_code("order_status").alias("order_status"),
        ORDERS.number("total_amount").alias("total_amount"),
        *carry,
    )


def parse_lines(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse the timestamp and amounts of order lines with non-null order and product IDs."""
    amounts = [ORDER_ITEMS.number(name).alias(name) for name in LINE_AMOUNTS]
    updated_at = ORDER_ITEMS.time().alias("updated_at")
    return drop_null_keys(raw_df, LINE_KEY).select(
        "order_item_id", *LINE_KEY, *amounts, updated_at, *carry
    )


def parse_products(raw_df: DataFrame) -> DataFrame:
    """Parse the timestamp and prices of products with a non-null ID, and uppercase `is_active`."""
    parsed_cols = {name: PRODUCTS.number(name) for name in PRODUCTS.number_columns}
    parsed_cols |= {
        "is_active": normalize_flag("is_active"),
        "last_update": PRODUCTS.time(),
    }
    return (
        drop_null_keys(raw_df, ["product_id"])
        .withColumns(parsed_cols)
        .select("product_id", *PRODUCT_ATTRIBUTES)
    )


def normalize_customer_attributes(*, trim_city: bool = False) -> list[Column]:
    """Return expressions that normalise the tracked customer attributes. `city` is trimmed in gold, not in silver."""
    return [
        F.col("customer_name"),
        normalize_email("email").alias("email"),
        F.trim("city").alias("city") if trim_city else F.col("city"),
        normalize_code("state").alias("state"),
    ]


def parse_customers(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Normalise customer records with a non-null ID and parse their timestamp as `saved_at`."""
    saved_at = CUSTOMERS.time().alias("saved_at")
    return drop_null_keys(raw_df, ["customer_id"]).select(
        "customer_id", saved_at, *normalize_customer_attributes(), *carry
    )


def _get_latest_dated_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    since: date | None,
    only: ColumnSelection,
) -> DataFrame:
    """Return the latest timestamped row per key on or after `since`. The timestamp, `order_by[0]`, is always kept."""
    time_col = order_by[0]
    only = None if only is None else [time_col, *only]
    # The explode blocks predicate pushdown through the projection, which would parse each timestamp twice.
    parsed_df = df.withColumn(time_col, F.explode(F.array(time_col)))
    return latest_per_key(
        filter_lookback_window(parsed_df, time_col, since), keys, order_by, only
    )


def latest_orders(
    raw_df: DataFrame, since: date | None = None, only: ColumnSelection = None
) -> DataFrame:
    """Return the latest timestamped row per order, with a derived `order_date` column."""
    latest_df = _get_latest_dated_rows(
        parse_orders(raw_df), ["order_id"], ORDER_RANKING, since, only
    )
    return latest_df.withColumn("order_date", F.to_date("order_time"))


def get_latest_lines(
    raw_df: DataFrame,
    since: date | None = None,
    only: ColumnSelection = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the latest timestamped row per (order, product) pair. Duplicates are dropped, not summed."""
    return _get_latest_dated_rows(
        parse_lines(raw_df, carry), LINE_KEY, LINE_RANKING, since, only
    )


def latest_products(raw_df: DataFrame, only: ColumnSelection = None) -> DataFrame:
    """Return the latest row per product. Null timestamps rank last."""
    return latest_per_key(parse_products(raw_df), ["product_id"], PRODUCT_RANKING, only)


def get_latest_customers(raw_df: DataFrame, since: date | None = None) -> DataFrame:
    """Return the latest row per customer. Null timestamps always pass the lookback filter, but rank last."""
    recent_df = filter_lookback_window(
        parse_customers(raw_df), "saved_at", since, keep_undated=True
    )
    return latest_per_key(recent_df, ["customer_id"], CUSTOMER_RANKING)


def hashed_orders(orders: DataFrame) -> DataFrame:
    """Add the change detection hash to deduplicated orders. It covers the order date, not the time of day."""
    return with_row_hash(orders, list(ORDER_ATTRIBUTES))


def hashed_lines(lines: DataFrame) -> DataFrame:
    """Add the change detection hash to deduplicated lines. It excludes the line ID, so ID-only changes are ignored."""
    return with_row_hash(lines, [*LINE_AMOUNTS, "updated_at"])


def hashed_products(products: DataFrame) -> DataFrame:
    """Add the change detection hash to deduplicated products."""
    return with_row_hash(products, list(PRODUCT_ATTRIBUTES))


def hashed_customers(customers: DataFrame) -> DataFrame:
    """Add the change detection hash to normalised customers."""
    return with_row_hash(customers, list(CUSTOMER_ATTRIBUTES))


def stage_customers(raw_df: DataFrame, load: Load) -> DataFrame:
    """Return the load's latest row per customer, hashed and effective from `saved_at` (`load.as_of` if null)."""
    latest_df = get_latest_customers(load.visible(raw_df), load.customers_since)
    staged_df = latest_df.withColumn(
        START, F.coalesce("saved_at", F.lit(load.as_of))
    ).drop("saved_at")
    return hashed_customers(staged_df)


def line_net_revenue() -> Column:
    """Return the net revenue expression for a parsed order line."""
    return net_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount_amount"))
