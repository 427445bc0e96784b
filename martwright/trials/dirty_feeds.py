"""Generate raw feeds with known defects from clean TPC-H style tables, for testing loads at any scale."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import to_money
from martwright.operators.defects import (
    REVISION,
    RowSelector,
    format_amount,
    inject_defect,
    with_revisions,
)
from martwright.operators.joins import lookup
from martwright.operators.sequences import Sequences, row_number
from martwright.session import run_concurrently
from martwright.sources.feeds import (
    INGESTED_AT,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
    input_path,
    read_input,
)
from martwright.sources.schemas import conform, text_columns
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse

# Values used in generated feeds: order statuses, state codes and boolean string variants.
STATUSES = ("delivered", "shipped", "processing", "cancelled", "returned")
STATES = ("SP", "RJ", "MG", "PR", "RS", "SC", "BA", "PE", "CE", "DF")
FLAGS = ("true", "1", "yes", "false", "0", "no", "True", "False")

# Line numbers may repeat within an order, so items are renumbered after sorting by all of these columns.
_LINE_SORT_COLUMNS = (
    "l_linenumber",
    "l_partkey",
    "l_suppkey",
    "l_shipdate",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
)

_REVISION_DATE = date(2001, 7, 15)
REVISION_ARRIVAL_DATE = date(2001, 8, 1)


def _prefixed(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(prefix), value.cast("string"))


def _natural_key(prefix: str, column: str) -> Column:
    return _prefixed(prefix, F.col(column) + 100_000)


def _day_within(start_date: date, num_days: int, key: Column) -> Column:
    return F.date_add(F.lit(start_date), F.pmod(key, F.lit(num_days)).cast("int"))


def generate_dirty_products(part_df: DataFrame) -> DataFrame:
    """Generate a product feed with missing values, inconsistent boolean flags and revisions.

    Some products are omitted to create orphaned order items.
    """
    selector = RowSelector(F.col("p_partkey"))
    list_price = to_money(F.col("p_retailprice"))
    products_df = part_df.where(~selector.every(97, 5)).withColumns(
        {
            "product_id": _natural_key("P", "p_partkey"),
            "product_name": F.col("p_name"),
            "category": F.col("p_type"),
            "subcategory": inject_defect(
                _prefixed("S", F.col("p_size")), selector.every(10, 1)
            ),
            "brand": inject_defect(F.col("p_brand"), selector.every(10, 2)),
            "cost_price": format_amount(list_price * Decimal("0.60")),
            "list_price": format_amount(list_price),
            "is_active": selector.one_of(FLAGS),
            "last_update": selector.time_text(
                _day_within(date(2001, 1, 1), 150, selector.key)
            ),
        }
    )
    revised_columns = {
        "brand": F.lit(None),
        "last_update": selector.time_text(F.lit(_REVISION_DATE)),
    }
    return with_revisions(products_df, selector.every(33, 1), revised_columns)


def generate_dirty_customers(customer_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Generate a customer feed with blanks, inconsistent state values and unparseable timestamps.

    Some customers change address on the date of one of their orders.
    """
    selector = RowSelector(F.col("c_custkey"))
    nation_key = F.col("c_nationkey")
    recent_orders_df = orders_df.where(F.col("o_orderdate") > F.lit(date(2001, 7, 1)))
    last_order_dates_df = recent_orders_df.groupBy(
        F.col("o_custkey").alias("c_custkey")
    ).agg(F.max("o_orderdate").alias("last_order"))

    email = F.concat(F.replace("c_name", F.lit("#")), F.lit("@example.org"))
    state_code = RowSelector(nation_key).one_of(STATES)
    state = inject_defect(
        inject_defect(state_code, selector.every(15, 1), F.lower(state_code)),
        selector.every(15, 2) & (state_code == "SP"),
        "São Paulo",
    )
    updated_at = selector.time_text(_day_within(date(2001, 4, 2), 30, selector.key))
    updated_at = inject_defect(
        inject_defect(updated_at, selector.every(50, 7), "2000-01-01"),
        selector.every(10, 3),
        "2001-04-02 00:00:00.123456",
    )
    dirty_customers_df = customer_df.join(
        last_order_dates_df, "c_custkey", "left"
    ).withColumns(
        {
            "customer_id": _natural_key("C", "c_custkey"),
            "customer_name": F.col("c_name"),
            "email": inject_defect(email, selector.every(40, 1), ""),
            "city": inject_defect(
                _prefixed("City ", nation_key), selector.every(40, 2), ""
            ),
            "state": state,
            "last_update_date": updated_at,
        }
    )
    address_changed = selector.every(50, 0, 10, 20)
    revised_columns = {
        "city": inject_defect(
            F.col("city"), address_changed, _prefixed("Moved ", nation_key)
        ),
        "state": inject_defect(
            F.col("state"),
            address_changed,
            RowSelector(nation_key.cast("bigint") + 1).one_of(STATES),
        ),
        "last_update_date": selector.time_text(
            F.coalesce("last_order", F.lit(_REVISION_DATE))
        ),
    }
    return with_revisions(dirty_customers_df, selector.every(10, 0), revised_columns)


def generate_dirty_orders(orders_df: DataFrame) -> DataFrame:
    """Generate an order feed with missing customer IDs, unparseable dates, decimal commas and conflicting statuses."""
    selector = RowSelector(F.col("o_orderkey"))
    status = RowSelector(selector.key + 1).one_of(STATUSES)
    dirty_orders_df = orders_df.withColumns(
        {
            "order_id": _natural_key("O", "o_orderkey"),
            "customer_id": inject_defect(
                _natural_key("C", "o_custkey"), selector.every(20, 0)
            ),
            "order_date": inject_defect(
                selector.time_text(F.col("o_orderdate")), selector.every(101, 0), "n/a"
            ),
            "order_status": inject_defect(
                inject_defect(status, selector.every(12, 1), F.upper(status)),
                selector.every(12, 2),
                F.initcap(status),
            ),
            "total_amount": format_amount(F.col("o_totalprice"), selector.every(7, 0)),
        }
    )
    return with_revisions(
        dirty_orders_df, selector.every(40, 1), {"order_status": F.lit("shipped")}
    )


def generate_dirty_order_items(
    lineitem_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Generate an order item feed with missing discounts and promotions, decimal commas and next-day revisions."""
    line_sequences = Sequences.of(
        lineitem_df.select("l_orderkey", *_LINE_SORT_COLUMNS),
        ["l_orderkey"],
        _LINE_SORT_COLUMNS,
    )
    order_dates_df = orders_df.selectExpr("o_orderkey AS l_orderkey", "o_orderdate")
    selector = RowSelector(F.col("l_orderkey") * 37 + F.col("place"))
    price = to_money(F.col("l_extendedprice"))
    promotion_number = F.lpad(
        (F.pmod(selector.key, F.lit(999)) + 1).cast("string"), 4, "0"
    )
    order_items_df = lookup(
        line_sequences.add(place=row_number()).rows, order_dates_df, "l_orderkey"
    ).withColumns(
        {
            "order_item_id": _prefixed("OI", selector.key + 10_000_000),
            "order_id": _natural_key("O", "l_orderkey"),
            "product_id": _natural_key("P", "l_partkey"),
            "quantity": format_amount(F.col("l_quantity")),
            "unit_price": format_amount(price, selector.every(7, 0)),
            "discount_amount": inject_defect(
                format_amount(price * to_money(F.col("l_discount"))),
                selector.every(7, 1),
            ),
            "promotion_id": inject_defect(
                _prefixed("PR", promotion_number), selector.every(7, 2)
            ),
            "updated_at": selector.time_text(F.col("o_orderdate")),
        }
    )
    next_day = F.col("o_orderdate") + F.expr("INTERVAL 1 DAY")
    return with_revisions(
        order_items_df,
        selector.every(20, 1),
        {"updated_at": selector.time_text(next_day)},
    )


def write_trial_feeds(spark: SparkSession, data_dir: str, feed_dir: str) -> None:
    """Write all four dirty feeds to `feed_dir` as input for a warehouse refresh. The feeds must not already exist.

    Original rows use their event time as the ingestion time, or 2001-01-01 if they have none. All revisions are
    ingested on `REVISION_ARRIVAL_DATE`, so loads before and after that date exercise both inserts and updates.
    """
    part_df, customer_df, orders_df, lineitem_df = (
        read_input(spark, data_dir, name)
        for name in ("part", "customer", "orders", "lineitem")
    )
    feed_dfs = {
        PRODUCTS: generate_dirty_products(part_df),
        CUSTOMERS: generate_dirty_customers(customer_df, orders_df),
        ORDERS: generate_dirty_orders(orders_df),
        ORDER_ITEMS: generate_dirty_order_items(lineitem_df, orders_df),
    }

    def write_feed(feed: Feed) -> None:
        ingested_at = inject_defect(
            F.coalesce(feed.time(), F.lit(date(2001, 1, 1))),
            F.col(REVISION) == 1,
            F.lit(REVISION_ARRIVAL_DATE),
        )
        conform(
            feed_dfs[feed].withColumn(INGESTED_AT, ingested_at), feed.columns
        ).write.parquet(input_path(feed_dir, feed.name))

    run_concurrently(spark, write_feed, list(feed_dfs))


def _store_feed(feed: Feed, df: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    spec = TableSpec("raw", feed.subject, text_columns(*feed.texts) | {REVISION: "int"})
    return (warehouse or Warehouse.temporary(df.sparkSession)).store(spec, df)


def make_dirty_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate a dirty product feed from the `part` table and write it to `raw.products`."""
    return _store_feed(
        PRODUCTS,
        generate_dirty_products(read_input(spark, data_dir, "part")),
        warehouse,
    )


def make_dirty_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate a dirty customer feed from the `customer` and `orders` tables and write it to `raw.customers`."""
    customer_df = read_input(spark, data_dir, "customer")
    orders_df = read_input(spark, data_dir, "orders")
    return _store_feed(
        CUSTOMERS, generate_dirty_customers(customer_df, orders_df), warehouse
    )


def make_dirty_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate a dirty order feed from the `orders` table and write it to `raw.orders`."""
    return _store_feed(
        ORDERS, generate_dirty_orders(read_input(spark, data_dir, "orders")), warehouse
    )


def make_dirty_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Generate a dirty order item feed from the `lineitem` and `orders` tables and write it to `raw.order_items`."""
    lineitem_df = read_input(spark, data_dir, "lineitem")
    orders_df = read_input(spark, data_dir, "orders")
    return _store_feed(
        ORDER_ITEMS, generate_dirty_order_items(lineitem_df, orders_df), warehouse
    )
