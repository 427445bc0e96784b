"""Gold sales facts at order line grain, with foreign keys to the dimensions.

The two fact tables differ only in the customer key: the version valid on the order date, or the current one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_to_day_key, date_to_month_key
from martwright.functions.hashing import ROW_HASH, shuffle_without_hashes, with_row_hash
from martwright.functions.money import gross_revenue, sum_or_zero
from martwright.operators.dedup import (
    latest_per_key,
    filter_lookback_window,
    drop_null_keys,
)
from martwright.operators.history import END, VERSION
from martwright.operators.joins import (
    selective_anti_join,
    sparse_join,
    lookup,
    bloom_semi_join,
    skew_join,
)
from martwright.operators.keys import UNKNOWN_KEY
from martwright.operators.profiling import find_duplicate_keys
from martwright.operators.timelines import lookup_as_of, build_version_timeline
from martwright.plans.dimensions import merge_promotions
from martwright.plans.layout import (
    CUSTOMER_HISTORY,
    DIM_CALENDAR,
    DIM_CUSTOMER,
    DIM_CUSTOMER_VERSIONS,
    DIM_PRODUCT,
    DIM_PROMOTION,
    FACT_SALES,
    FACT_SALES_CURRENT,
    FACTS,
    LINE_AMOUNTS,
    ORDER_ITEMS_CLEAN,
    ORDERS_CLEAN,
    PROMOTION_ID,
    PROMOTION_KEY,
)
from martwright.plans.schedule import Load
from martwright.plans.staging import LINE_KEY, line_net_revenue
from martwright.session import run_concurrently
from martwright.sources.files import NO_DICTIONARY_OPTIONS
from martwright.sources.merges import Merge, upsert_into
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table, TableSpec
from martwright.sources.warehouse import Warehouse

# To avoid small files, sales are coalesced when output files would average fewer rows than this.
_ROWS_PER_FILE = 1_000


def with_version_as_of(df: DataFrame, versions: DataFrame, date_col: str) -> DataFrame:
    """Add the `customer_sk` of the version valid on each row's date, or null if there is none.

    Two versions are valid on the day of a change. The higher version number is selected, regardless of surrogate key,
    so no sale is double-counted.
    """
    timeline = build_version_timeline(
        versions, "customer_id", "customer_sk", "closed", rank=VERSION
    )
    return lookup_as_of(df, timeline, "customer_id", date_col)


def with_promotion_key(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add each row's promotion key, defaulting to the unknown key."""
    promotions = warehouse.read(DIM_PROMOTION).withColumnRenamed(
        "promotion_sk", PROMOTION_KEY
    )
    return lookup(df, promotions, PROMOTION_ID, {PROMOTION_KEY: UNKNOWN_KEY})


def _lookup_current_customer(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    customers = warehouse.read(DIM_CUSTOMER).select(
        F.col("nk_customer_id").alias("customer_id"), "customer_sk"
    )
    return lookup(orders, customers, "customer_id")


def _customer_column(fact: TableSpec) -> str:
    return f"{fact.name}_customer_sk"


def _read_window_orders(warehouse: Warehouse, since: date | None) -> DataFrame:
    orders = warehouse.table(ORDERS_CLEAN).read(
        lambda month: not since or month >= date_to_month_key(since)
    )
    return filter_lookback_window(orders, "order_date", since).select(
        "order_id", "customer_id", "order_date"
    )


def _with_dimension_keys(
    warehouse: Warehouse,
    orders: DataFrame,
    since: date | None,
    facts: Sequence[TableSpec],
) -> DataFrame:
    """Add the date key and one customer key per fact table to the orders.

    Keys are looked up per order rather than per line, which avoids a shuffle of the larger table.
    """
    if FACT_SALES in facts:
        orders = with_version_as_of(
            orders,
            filter_lookback_window(warehouse.read(DIM_CUSTOMER_VERSIONS), END, since),
            "order_date",
        )
        orders = orders.withColumnRenamed("customer_sk", _customer_column(FACT_SALES))
    if FACT_SALES_CURRENT in facts:
        orders = _lookup_current_customer(warehouse, orders)
        orders = orders.withColumnRenamed(
            "customer_sk", _customer_column(FACT_SALES_CURRENT)
        )
    days = filter_lookback_window(warehouse.read(DIM_CALENDAR), "data", since)
    # Safe to broadcast at any data volume: two values per day, and four-digit years bound the number of days.
    calendar = F.broadcast(
        days.selectExpr("data AS order_date", "tempo_sk AS fk_tempo_sk")
    )
    return orders.join(calendar, "order_date").drop("customer_id", "order_date")


def _read_candidate_lines(
    table: Table, orders: DataFrame, since: date | None
) -> DataFrame:
    """Read a superset of the lines that belong to orders in the lookback window.

    An order's date can move into the window, so a line of any age may be needed. Partitions before the window are
    prefiltered with a Bloom semi-join to find those few lines without shuffling years of data.
    """
    old_months = {
        month
        for month in table.partitions
        if since and month < date_to_month_key(since)
    }
    redated_lines = bloom_semi_join(
        table.read(old_months.__contains__), orders.select("order_id")
    )
    return table.read(lambda month: month not in old_months).unionByName(redated_lines)


def _build_sales_lines(
    warehouse: Warehouse, since: date | None, facts: Sequence[TableSpec]
) -> DataFrame:
    """Return the silver lines of orders in the lookback window, with all dimension keys."""
    orders = _read_window_orders(warehouse, since)
    lines = _read_candidate_lines(warehouse.table(ORDER_ITEMS_CLEAN), orders, since)
    lines = drop_null_keys(lines, ["order_item_id"]).drop("updated_at", ROW_HASH)
    if PROMOTION_ID in lines.columns:
        merge_promotions(warehouse)
        lines = with_promotion_key(warehouse, lines).drop(PROMOTION_ID)
    products = warehouse.read(DIM_PRODUCT).selectExpr(
        "nk_product_id AS product_id", "product_sk AS fk_product_sk"
    )
    return skew_join(
        lookup(lines, products, "product_id"),
        _with_dimension_keys(warehouse, orders, since, facts),
        ["order_id"],
    )


def materialize_by_day(sales: DataFrame) -> DataFrame:
    """Materialize sales to scratch with a unique `_row` ID, ready to write to a fact table without another shuffle.

    Each task sorts its rows by day and later writes one file per day, so small partitions are coalesced.
    """
    sorted_sales = sales.sortWithinPartitions("fk_tempo_sk", "order_item_id")
    staged = materialize(
        sorted_sales.withColumn("_row", F.monotonically_increasing_id()),
        options=NO_DICTIONARY_OPTIONS,
    )
    row_count, day_count = staged.agg(
        F.count("*"), F.size(F.collect_set("fk_tempo_sk"))
    ).first()
    return staged.coalesce(1 + row_count // (max(day_count, 1) * _ROWS_PER_FILE))


def _materialize_sales(fact: Table, sales: DataFrame) -> DataFrame:
    """Materialize sales by day, deduplicate by line ID and add revenue. Only duplicate IDs are shuffled by key."""
    key = fact.spec.key
    sales = materialize_by_day(sales)
    duplicates = bloom_semi_join(sales, find_duplicate_keys(sales, key).select(*key))
    superseded = materialize(
        duplicates.select("_row").exceptAll(
            latest_per_key(duplicates, key, LINE_KEY).select("_row")
        )
    )
    revenue = {
        "revenue_gross": gross_revenue(F.col("quantity"), F.col("unit_price")),
        "revenue_net": line_net_revenue(),
    }
    return (
        sparse_join(sales, superseded, ["_row"], "left_anti", regroup=fact.clustered)
        .drop("_row")
        .withColumns(revenue)
    )


def hashed_sales(sales: DataFrame) -> DataFrame:
    """Add the change detection hash to fact rows. Its last input is the unrounded gross revenue."""
    keys = [
        "order_id",
        "order_item_id",
        "fk_tempo_sk",
        "fk_customer_sk",
        "fk_product_sk",
    ]
    return with_row_hash(
        sales, [*keys, *LINE_AMOUNTS, F.col("quantity") * F.col("unit_price")]
    )


def merge_facts(
    warehouse: Warehouse, load: Load, facts: Sequence[TableSpec] = FACTS
) -> list[Merge]:
    """Upsert sales for orders in the lookback window, regardless of order status. Older facts are unchanged."""
    if not facts:
        return []
    since = load.facts_since
    sales = _materialize_sales(
        warehouse.table(facts[0]), _build_sales_lines(warehouse, since, facts)
    )

    def merge_fact(fact: TableSpec) -> Merge:
        source = sales.withColumn(
            "fk_customer_sk", F.coalesce(_customer_column(fact), F.lit(UNKNOWN_KEY))
        )
        table = warehouse.table(fact)
        since_key = since and date_to_day_key(since)
        return upsert_into(
            table,
            source,
            first_partition=since_key,
            known_unique=True,
            hashed=hashed_sales,
            is_clustered=True,
        )

    return run_concurrently(warehouse.spark, merge_fact, facts)


def with_natural_keys(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Look up `product_id`, `customer_id` and `version` from each fact's foreign keys. Unmatched keys give nulls."""
    products = warehouse.read(DIM_PRODUCT).selectExpr(
        "product_sk AS fk_product_sk", "nk_product_id AS product_id"
    )
    versions = warehouse.read(CUSTOMER_HISTORY).selectExpr(
        "customer_sk AS fk_customer_sk", "customer_id", VERSION
    )

    def resolve_keys(df: DataFrame) -> DataFrame:
        # The unknown customer is a hot key, so look it up with a broadcast join to avoid shuffling its sales.
        is_unknown = F.col("fk_customer_sk").eqNullSafe(UNKNOWN_KEY)
        unknown_sales = lookup(
            df.where(is_unknown),
            F.broadcast(versions.where(is_unknown)),
            "fk_customer_sk",
        )
        sales = lookup(df.where(~is_unknown), versions, "fk_customer_sk").unionByName(
            unknown_sales
        )
        return lookup(sales, products, "fk_product_sk").select(
            *df.columns, "product_id", "customer_id", VERSION
        )

    return (
        shuffle_without_hashes(facts, hashed_sales, resolve_keys)
        if set(FACT_SALES.columns) <= set(facts.columns)
        else resolve_keys(facts)
    )


def stale_facts(warehouse: Warehouse) -> DataFrame:
    """Return orphaned sales facts whose line ID and order ID no longer match a silver order line."""
    key = ["order_item_id", "order_id"]
    line_keys = warehouse.read(ORDER_ITEMS_CLEAN).select(*key).distinct()
    return selective_anti_join(warehouse.read(FACT_SALES), line_keys, key).select(
        *key, "fk_tempo_sk", "revenue_net"
    )


def compute_daily_totals(sales: DataFrame, suffix: str) -> DataFrame:
    """Aggregate the row count and net revenue per day, as `rows_<suffix>` and `revenue_<suffix>`."""
    totals = F.count("*").alias(f"rows_{suffix}"), sum_or_zero("revenue_net").alias(
        f"revenue_{suffix}"
    )
    return sales.groupBy("fk_tempo_sk").agg(*totals)
