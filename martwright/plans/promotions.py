"""Schema migration that adds promotions to a loaded warehouse. Later refreshes detect and populate the new columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.hashing import shuffle_without_hashes
from martwright.operators.joins import lookup
from martwright.plans.bronze import read_landed
from martwright.plans.dimensions import merge_promotions
from martwright.plans.facts import hashed_sales, with_promotion_key
from martwright.plans.layout import (
    DIM_PROMOTION,
    FACT_SALES,
    FACTS,
    LINE_AMOUNTS,
    ORDER_ITEMS_CLEAN,
    PROMOTION_ID,
    PROMOTION_KEY,
)
from martwright.plans.refresh import ensure_loaded, refresh
from martwright.plans.schedule import FIRST_LOAD, LAST_LOAD, Load
from martwright.plans.staging import LINE_KEY, LINE_RANKING, hashed_lines, parse_lines
from martwright.session import run_concurrently
from martwright.sources.feeds import ORDER_ITEMS
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.tables import Table
from martwright.sources.warehouse import Warehouse

# Join keys that match silver order lines and sales facts back to their source rows.
_LINE_VALUES = (*LINE_KEY, *LINE_RANKING)
_SALE_VALUES = ("order_id", "order_item_id", *LINE_AMOUNTS)


def _backfill_line_promotions(table: Table, raw_lines: DataFrame) -> None:
    """Backfill each line with the highest promotion ID among its matching raw rows, as deduplication would pick."""
    join_key = F.struct(*_LINE_VALUES).alias("values")
    line_promotions = raw_lines.groupBy(join_key).agg(
        F.max(PROMOTION_ID).alias(PROMOTION_ID)
    )
    lines = table.read().select("*", join_key)
    lines = shuffle_without_hashes(
        lines, hashed_lines, lambda df: lookup(df, line_promotions, "values")
    )
    table.replace(lines, adding={PROMOTION_ID: "string"})


def _resolve_sale_promotions(warehouse: Warehouse, raw_lines: DataFrame) -> DataFrame:
    """Resolve each sale's promotion from its silver line, or from the matching raw row if that line has changed."""

    def select_candidates(lines: DataFrame, is_stored: bool) -> DataFrame:
        candidate = F.struct(
            F.lit(is_stored).alias("is_stored"),
            "product_id",
            "updated_at",
            PROMOTION_ID,
        )
        return lines.select(
            F.struct(*_SALE_VALUES).alias("values"), candidate.alias("offer")
        )

    candidates = select_candidates(warehouse.read(ORDER_ITEMS_CLEAN), True).union(
        select_candidates(raw_lines, False)
    )
    resolved = candidates.groupBy("values").agg(
        F.max("offer")[PROMOTION_ID].alias(PROMOTION_ID)
    )
    return materialize(
        with_promotion_key(warehouse, resolved.where(F.col(PROMOTION_ID) != "")).drop(
            PROMOTION_ID
        )
    )


def add_promotions(warehouse: Warehouse) -> None:
    """Backfill order line promotions from bronze, build the dimension, and add its key to both fact tables.

    Existing keys and hashes are preserved. Tables that already have the column are skipped, so this is idempotent.
    """
    raw_lines = parse_lines(read_landed(warehouse, ORDER_ITEMS), [PROMOTION_ID])
    lines_table = warehouse.table(ORDER_ITEMS_CLEAN)
    unmigrated_facts = [
        table
        for table in map(warehouse.table, FACTS)
        if PROMOTION_KEY not in table.columns
    ]

    def migrate_fact(table: Table) -> None:
        def add_promotion_key(sales: DataFrame) -> DataFrame:
            return table.clustered(
                lookup(sales, sale_promotions, "values", {PROMOTION_KEY: 0})
            )

        sales = shuffle_without_hashes(
            table.read().withColumn("values", F.struct(*_SALE_VALUES)),
            hashed_sales,
            add_promotion_key,
        )
        table.replace(sales, adding={PROMOTION_KEY: "bigint"}, is_clustered=True)

    with scratch_scope(warehouse.spark):
        if PROMOTION_ID not in lines_table.columns:
            _backfill_line_promotions(lines_table, raw_lines)
        merge_promotions(warehouse)
        if unmigrated_facts:
            sale_promotions = _resolve_sale_promotions(warehouse, raw_lines)
            run_concurrently(warehouse.spark, migrate_fact, unmigrated_facts)


def add_promotion_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    next_load: Load = LAST_LOAD,
) -> DataFrame:
    """Run the promotions migration between two loads, then return every sale with its promotion."""
    warehouse = ensure_loaded(spark, data_dir, warehouse, [FIRST_LOAD])
    add_promotions(warehouse)
    refresh(warehouse, next_load, data_dir)
    promotions = warehouse.read(DIM_PROMOTION).withColumnRenamed(
        "promotion_sk", PROMOTION_KEY
    )
    return lookup(warehouse.read(FACT_SALES), promotions, PROMOTION_KEY).select(
        "order_id",
        "order_item_id",
        "fk_tempo_sk",
        PROMOTION_KEY,
        PROMOTION_ID,
        "discount_amount",
        "revenue_net",
    )
