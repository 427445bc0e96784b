"""Gold dimensions: calendar, products, current customers and customer versions, merged from the silver tables.

Each merge optionally takes the preceding silver merge. A customer dimension records which state of the history
table it reflects. If the upstream merge started from that state, only its changes are applied incrementally;
otherwise, such as after a restart, the tables are compared in full.
"""

from collections.abc import Callable
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import OPEN_END, OPEN_START, date_key, iso_weekday
from martwright.functions.hashing import ROW_HASH, shuffle_without_hashes, with_row_hash
from martwright.functions.text import label_at
from martwright.operators.calendar import build_date_spine
from martwright.operators.history import CURRENT, END, START, VERSION, current_versions
from martwright.operators.joins import Transform, bloom_semi_join
from martwright.operators.keys import UNKNOWN_KEY
from martwright.operators.merge import diff_changed_rows, diff_missing_rows
from martwright.plans.layout import (
    CUSTOMER_HISTORY,
    DIM_CALENDAR,
    DIM_CUSTOMER,
    DIM_CUSTOMER_VERSIONS,
    DIM_PRODUCT,
    DIM_PROMOTION,
    ORDER_ITEMS_CLEAN,
    ORDERS_CLEAN,
    PRODUCTS_CLEAN,
    PROMOTION_ID,
    is_current_shard,
)
from martwright.plans.staging import normalize_customer_attributes, hashed_products
from martwright.sources.merges import (
    ORIGIN_PARTITION,
    Merge,
    backfill_hashes,
    insert_into,
    merge_changes,
    upsert_into,
    with_origin_partition,
)
from martwright.sources.schemas import create_literal_df
from martwright.sources.scratch import materialize
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse

# Portuguese month and weekday names (Monday first). Hardcoded to avoid depending on the locale.
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "março",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)
WEEKDAY_NAMES = ("segunda", "terça", "quarta", "quinta", "sexta", "sábado", "domingo")

# Calendar date range used when there are no orders.
DEFAULT_CALENDAR = (date(2019, 1, 1), date(2030, 12, 31))

# Natural key and name of a dimension's unknown member.
UNKNOWN_ID = "_UNKNOWN_"
UNKNOWN_NAME = "Desconhecido"


def calendar_days(orders: DataFrame) -> DataFrame:
    """Build one calendar row per day from the first order date to the last."""
    return build_date_spine(orders, "order_date", DEFAULT_CALENDAR).select(
        date_key("day").alias("tempo_sk"),
        date_key("day").alias("date_id"),
        F.col("day").alias("data"),
        F.year("day").alias("ano"),
        F.quarter("day").alias("trimestre"),
        F.month("day").alias("mes"),
        F.dayofmonth("day").alias("dia"),
        iso_weekday("day").alias("dia_semana"),
        label_at(F.month("day"), MONTH_NAMES, first=1).alias("nome_mes"),
        label_at(iso_weekday("day"), WEEKDAY_NAMES, first=1).alias("nome_dia"),
    )


def merge_calendar(warehouse: Warehouse, _upstream: Merge | None = None) -> Merge:
    """Insert missing dates into the calendar. Existing rows are never updated or deleted."""
    return insert_into(
        warehouse.table(DIM_CALENDAR), calendar_days(warehouse.read(ORDERS_CLEAN))
    )


def merge_product_dimension(
    warehouse: Warehouse, _upstream: Merge | None = None
) -> Merge:
    """Upsert products, overwriting changed attributes (SCD Type 1) and preserving surrogate keys."""
    table = warehouse.table(DIM_PRODUCT)
    products = (
        warehouse.read(PRODUCTS_CLEAN)
        .withColumnRenamed("product_id", "nk_product_id")
        .drop(ROW_HASH)
    )
    return upsert_into(
        table,
        products,
        surrogate="product_sk",
        known_unique=True,
        hashed=hashed_products,
    )


def gold_customer_columns() -> list[Column | str]:
    """Return the customer columns as published in gold. These are also the row hash inputs."""
    return [*normalize_customer_attributes(trim_city=True), START, END]


def _unknown_customer(spark: SparkSession) -> DataFrame:
    member = {
        "customer_sk": UNKNOWN_KEY,
        "nk_customer_id": UNKNOWN_ID,
        "customer_name": UNKNOWN_NAME,
        START: OPEN_START,
        END: OPEN_END,
        ROW_HASH: sha256(UNKNOWN_ID.encode()).hexdigest(),
    }
    return create_literal_df(
        spark,
        DIM_CUSTOMER.columns,
        [[member.get(name) for name in DIM_CUSTOMER.columns]],
    )


def _merge_from_history(
    warehouse: Warehouse,
    spec: TableSpec,
    upstream: Merge | None,
    compute_changes: Callable[[DataFrame, DataFrame, bool], DataFrame],
    add_hash: Transform,
) -> Merge:
    """Merge the result of `compute_changes(target, versions, is_full_diff)` into a customer dimension."""
    table = warehouse.table(spec)
    history = warehouse.table(CUSTOMER_HISTORY)
    if (
        upstream
        and upstream.after == history.stamp
        and table.notes == {"history": upstream.before}
    ):
        if upstream.before == upstream.after:
            return Merge.idle(table)
        versions = upstream.changes().select(*history.columns)
        keys = versions.withColumnRenamed("customer_id", "nk_customer_id").select(
            *spec.key
        )
        changes = compute_changes(
            with_origin_partition(
                table, bloom_semi_join(table.read(is_current_shard), keys)
            ),
            versions,
            False,
        )
    else:
        if spec is DIM_CUSTOMER:
            backfill_hashes(table, gold_customer_columns())
        changes = compute_changes(
            with_origin_partition(table, table.read()), history.read(), True
        )
    if table.partitions:
        changes = shuffle_without_hashes(changes, add_hash, materialize)
    return merge_changes(
        table,
        changes,
        is_stored=bool(table.partitions),
        notes={"history": history.stamp},
    )


def merge_current_customers(
    warehouse: Warehouse, upstream: Merge | None = None
) -> Merge:
    """Maintain one row per customer, with its current version's surrogate key, plus the unknown member."""
    key = DIM_CUSTOMER.key
    add_hash = partial(with_row_hash, values=gold_customer_columns())

    def compute_changes(
        target: DataFrame, versions: DataFrame, is_full_diff: bool
    ) -> DataFrame:
        natural_key = F.col("customer_id").alias("nk_customer_id")
        current = current_versions(versions).select(
            "customer_sk", natural_key, *gold_customer_columns()
        )
        changes = diff_changed_rows(
            target, current, key, [ORIGIN_PARTITION], hashed=add_hash
        )
        if not is_full_diff:
            return changes
        existing_unknown = (
            target.select(*key)
            .union(current.select(*key))
            .where(F.col("nk_customer_id") == UNKNOWN_ID)
        )
        return changes.unionByName(
            diff_missing_rows(
                existing_unknown, _unknown_customer(warehouse.spark), key
            ),
            True,
        )

    return _merge_from_history(
        warehouse, DIM_CUSTOMER, upstream, compute_changes, add_hash
    )


def merge_customer_versions(
    warehouse: Warehouse, upstream: Merge | None = None
) -> Merge:
    """Publish every version (SCD Type 2). The hash includes the validity columns so that expirations propagate."""
    add_hash = partial(with_row_hash, values=[*gold_customer_columns(), CURRENT])

    def compute_changes(
        target: DataFrame, versions: DataFrame, _is_full_diff: bool
    ) -> DataFrame:
        return diff_changed_rows(
            target,
            versions,
            DIM_CUSTOMER_VERSIONS.key,
            [ORIGIN_PARTITION],
            [ROW_HASH, VERSION],
            add_hash,
        )

    return _merge_from_history(
        warehouse, DIM_CUSTOMER_VERSIONS, upstream, compute_changes, add_hash
    )


def merge_promotions(warehouse: Warehouse) -> Merge:
    """Assign a stable surrogate key to each promotion in the silver order lines. Key 0 means no promotion."""
    table = warehouse.table(DIM_PROMOTION)
    if not table.partitions:
        table.append(
            create_literal_df(
                warehouse.spark, DIM_PROMOTION.columns, [[UNKNOWN_KEY, None]]
            )
        )
    promotion_ids = (
        warehouse.read(ORDER_ITEMS_CLEAN)
        .select(PROMOTION_ID)
        .where(F.col(PROMOTION_ID) != "")
    )
    return insert_into(table, promotion_ids.distinct(), surrogate="promotion_sk")


DIMENSION_MERGES = {
    DIM_CALENDAR: merge_calendar,
    DIM_PRODUCT: merge_product_dimension,
    DIM_CUSTOMER: merge_current_customers,
    DIM_CUSTOMER_VERSIONS: merge_customer_versions,
}
