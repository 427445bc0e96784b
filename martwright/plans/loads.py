"""Queries that run the scheduled loads for one table or report and return the stored result.

Each query writes to the given warehouse, or to a temporary one if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.history import with_text_bounds
from martwright.operators.merge import CHANGE_TYPE
from martwright.plans.facts import with_natural_keys
from martwright.plans.layout import (
    CURRENT_SALES_STAR,
    CUSTOMER_HISTORY,
    DIM_CALENDAR,
    DIM_CUSTOMER,
    DIM_CUSTOMER_VERSIONS,
    DIM_PRODUCT,
    FACT_SALES,
    FACT_SALES_CURRENT,
    ORDER_ITEMS_CLEAN,
    ORDERS_CLEAN,
    PRODUCTS_CLEAN,
    SALES_STAR,
    SILVER,
)
from martwright.plans.refresh import make_feed_reader, run_load, run_loads
from martwright.plans.schedule import FIRST_LOAD, LAST_LOAD
from martwright.plans.silver import merge_orders
from martwright.sources.schemas import text_columns
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse

ORDER_CHANGES = TableSpec(
    SILVER,
    "orders_clean_changes",
    text_columns("order_id", CHANGE_TYPE) | ORDERS_CLEAN.columns,
)


def load_orders_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one typed row per recent order, updating it only when its content changes."""
    return run_loads(spark, data_dir, warehouse, [ORDERS_CLEAN]).read(ORDERS_CLEAN)


def load_order_items_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one typed row per recently updated (order, product) pair."""
    return run_loads(spark, data_dir, warehouse, [ORDER_ITEMS_CLEAN]).read(
        ORDER_ITEMS_CLEAN
    )


def load_products_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load one typed row per product, with its latest attributes."""
    return run_loads(spark, data_dir, warehouse, [PRODUCTS_CLEAN]).read(PRODUCTS_CLEAN)


def load_customer_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the SCD Type 2 customer history, adding a version when a load finds a new name, email, city or state."""
    return with_text_bounds(
        run_loads(spark, data_dir, warehouse, [CUSTOMER_HISTORY]).read(CUSTOMER_HISTORY)
    )


def load_dim_calendar(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extend the calendar dimension to cover every day from the first silver order to the last."""
    return run_loads(spark, data_dir, warehouse, [ORDERS_CLEAN, DIM_CALENDAR]).read(
        DIM_CALENDAR
    )


def load_dim_product(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the product dimension. Return each row with the load that inserted it and its key after the first load."""
    tables = [PRODUCTS_CLEAN, DIM_PRODUCT]
    warehouse = run_loads(spark, data_dir, warehouse, tables, [FIRST_LOAD])
    first_load_keys = materialize(
        warehouse.read(DIM_PRODUCT).selectExpr(
            "nk_product_id", "product_sk AS first_load_sk"
        )
    )
    run_load(warehouse, LAST_LOAD, data_dir, tables)
    added_by_load = F.when(F.col("first_load_sk").isNull(), 2).otherwise(1)
    products = warehouse.read(DIM_PRODUCT).join(
        first_load_keys, "nk_product_id", "left"
    )
    return products.select(
        *DIM_PRODUCT.columns, added_by_load.alias("added_by_load"), "first_load_sk"
    )


def load_dim_customer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the current customer dimension, including the unknown member referenced by unmatched sales."""
    warehouse = run_loads(spark, data_dir, warehouse, [CUSTOMER_HISTORY, DIM_CUSTOMER])
    return with_text_bounds(warehouse.read(DIM_CUSTOMER))


def load_dim_customer_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all customer versions into gold to support point-in-time joins from sales."""
    warehouse = run_loads(
        spark, data_dir, warehouse, [CUSTOMER_HISTORY, DIM_CUSTOMER_VERSIONS]
    )
    return with_text_bounds(warehouse.read(DIM_CUSTOMER_VERSIONS))


def load_fact_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sales fact using the customer version valid on the order date, and return it with natural keys."""
    warehouse = run_loads(spark, data_dir, warehouse, SALES_STAR)
    return with_natural_keys(warehouse, warehouse.read(FACT_SALES))


def load_fact_sales_current(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sales fact using the customer version that was current when each sale was last restated."""
    warehouse = run_loads(spark, data_dir, warehouse, CURRENT_SALES_STAR)
    return with_natural_keys(warehouse, warehouse.read(FACT_SALES_CURRENT))


def build_order_change_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the last order load's change data feed, with old and new values, for downstream consumers."""
    warehouse = run_loads(spark, data_dir, warehouse, [ORDERS_CLEAN], [FIRST_LOAD])
    with scratch_scope(spark):
        merge_orders(
            warehouse,
            make_feed_reader(spark, data_dir),
            LAST_LOAD,
            warehouse.table(ORDER_CHANGES).replace,
        )
    return warehouse.read(ORDER_CHANGES)
