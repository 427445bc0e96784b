"""Silver layer: typed, deduplicated tables and the SCD2 customer history, merged incrementally from raw rows."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.dates import date_to_month_key
from martwright.operators.history import compute_scd2_changes
from martwright.plans import staging
from martwright.plans.erased import redact_erased_customers
from martwright.plans.layout import (
    CUSTOMER_HISTORY,
    ORDER_ITEMS_CLEAN,
    ORDERS_CLEAN,
    PRODUCTS_CLEAN,
    PROMOTION_ID,
    is_current_shard,
)
from martwright.plans.schedule import Load
from martwright.sources.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from martwright.sources.merges import (
    Merge,
    backfill_hashes,
    last_key,
    merge_changes,
    upsert_into,
    with_origin_partition,
)
from martwright.sources.warehouse import Warehouse

# Reads a feed's raw rows. Given a start date, it may skip rows with an earlier or null event date.
RawReader = Callable[[Feed, date | None], DataFrame]


def _first_month(load: Load) -> int | None:
    return load.orders_since and date_to_month_key(load.orders_since)


def merge_orders(
    warehouse: Warehouse,
    raw: RawReader,
    load: Load,
    on_images: Callable[[DataFrame], object] | None = None,
) -> Merge:
    """Upsert the latest row per order in the lookback window, passing the changes to `on_images` first."""
    table = warehouse.table(ORDERS_CLEAN)
    orders = staging.latest_orders(
        load.visible(raw(ORDERS, load.orders_since)), load.orders_since
    )
    add_hash = staging.hashed_orders
    month = _first_month(load)
    return upsert_into(
        table,
        orders,
        first_partition=month,
        known_unique=True,
        hashed=add_hash,
        on_images=on_images,
    )


def merge_order_items(warehouse: Warehouse, raw: RawReader, load: Load) -> Merge:
    """Upsert the latest row per order line updated in the lookback window."""
    table = warehouse.table(ORDER_ITEMS_CLEAN)
    extra_cols = [PROMOTION_ID] if PROMOTION_ID in table.columns else []
    lines = staging.get_latest_lines(
        load.visible(raw(ORDER_ITEMS, load.orders_since)),
        load.orders_since,
        carry=extra_cols,
    )
    return upsert_into(
        table,
        lines,
        first_partition=_first_month(load),
        known_unique=True,
        hashed=staging.hashed_lines,
    )


def merge_products(warehouse: Warehouse, raw: RawReader, load: Load) -> Merge:
    """Upsert the latest row per product, with no lookback limit."""
    products = staging.latest_products(load.visible(raw(PRODUCTS, None)))
    return upsert_into(
        warehouse.table(PRODUCTS_CLEAN),
        products,
        known_unique=True,
        hashed=staging.hashed_products,
    )


def merge_customer_history(warehouse: Warehouse, raw: RawReader, load: Load) -> Merge:
    """Insert an SCD2 version for each new or changed customer and expire the previous version.

    Both happen in a single write, so a restart never finds a customer without a current version. Only the keys are
    read from expired versions.
    """
    table = warehouse.table(CUSTOMER_HISTORY)
    backfill_hashes(table, staging.normalize_customer_attributes())
    incoming = staging.stage_customers(
        redact_erased_customers(warehouse, raw(CUSTOMERS, None)), load
    )
    current = with_origin_partition(table, table.read(is_current_shard))
    max_sk = last_key(table, "customer_sk")
    changes = compute_scd2_changes(
        current,
        incoming,
        "customer_id",
        "customer_sk",
        max_sk,
        staging.hashed_customers,
    )
    return merge_changes(table, changes, is_stored=True)


SILVER_MERGES = {
    ORDERS_CLEAN: merge_orders,
    ORDER_ITEMS_CLEAN: merge_order_items,
    PRODUCTS_CLEAN: merge_products,
    CUSTOMER_HISTORY: merge_customer_history,
}
