"""Shuffle volume and file size tests for loads, repairs and audits. Long values reveal how often a column is shuffled."""

from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from martwright.operators.joins import (
    BROADCAST_KEYS_CONF,
    BLOOM_FILTER_WORDS_CONF,
    sparse_join,
)
from martwright.operators.timelines import build_version_timeline
from martwright.plans import facts, layout
from martwright.plans.dimensions import (
    merge_current_customers,
    merge_customer_versions,
    merge_product_dimension,
)
from martwright.plans.erased import ERASED_CUSTOMERS, mark_erased
from martwright.plans.refresh import discard, run_load
from martwright.plans.schedule import FIRST_LOAD, LAST_LOAD
from martwright.quality.warehouse_audits import audit_sales_completeness
from martwright.session import overridden
from martwright.sources.feeds import ORDER_ITEMS, ORDERS
from martwright.sources.scratch import materialize
from martwright.sources.tables import TableSpec
from tests.support import customer, line, to_local_path, order, product, collect_rows
from tests.test_traffic import HASH_BYTES, LINES, shuffle_bytes_per_line

ROWS, LONG = 2_000, 512
SALES_TABLES = (
    layout.ORDERS_CLEAN,
    layout.ORDER_ITEMS_CLEAN,
    layout.DIM_CALENDAR,
    *layout.FACTS,
)


def long_text(seed):
    """Return a synthetic string that is random enough to defeat shuffle compression."""
    return shake_128(str(seed).encode()).hexdigest(LONG // 2)


def shuffle_bytes_per_row(spark, action):
    return shuffle_bytes_per_line(spark, action) * LINES / ROWS


@pytest.fixture
def shop(warehouse, inputs):
    """Load sales with long order item IDs, all dated before the customer's first record."""
    data_dir = inputs(
        bronze_customers=[customer("C1", "SP", "2024-02-10")],
        bronze_orders=[order(f"O{i}", f"2024-02-0{i + 1}") for i in range(4)],
        bronze_order_items=[
            line(long_text(i), f"O{i % 4}", "2024-02-05", product_id=f"P{i}")
            for i in range(ROWS)
        ],
    )
    run_load(warehouse, FIRST_LOAD, data_dir, (*SALES_TABLES, layout.CUSTOMER_HISTORY))
    return warehouse


def test_fact_rebuild_avoids_shuffle_by_day_and_small_files(spark, shop):
    before = [collect_rows(shop.read(fact)) for fact in layout.FACTS]
    discard(shop, layout.FACTS)
    assert (
        shuffle_bytes_per_row(spark, lambda: facts.merge_facts(shop, FIRST_LOAD))
        < 3.5 * LONG
    )
    assert [collect_rows(shop.read(fact)) for fact in layout.FACTS] == before
    assert (
        len(before[0]) == ROWS and len(shop.read(layout.FACT_SALES).inputFiles()) == 4
    )


def test_fact_merge_compares_rows_only_for_changed_days(spark, shop):
    merges, table = [], shop.table(layout.FACT_SALES)
    assert (
        shuffle_bytes_per_row(
            spark, lambda: merges.extend(facts.merge_facts(shop, FIRST_LOAD))
        )
        < 3.5 * LONG
    )
    assert [merge.counts for merge in merges] == [{}, {}]

    before = collect_rows(table.read())
    (_, first_hash), (_, second_hash), *_, (_, last_hash) = collect_rows(
        table.read(), "fk_tempo_sk", "row_hash"
    )
    # Simulate corruption: swap two row hashes within one day and set a hash on another day to null.
    table.replace(
        table.read().replace(
            {first_hash: second_hash, second_hash: first_hash, last_hash: None},
            subset=["row_hash"],
        )
    )
    assert [merge.counts for merge in facts.merge_facts(shop, FIRST_LOAD)] == [
        {"update": 3},
        {},
    ]
    assert collect_rows(table.read()) == before


def test_version_timeline_avoids_joins_for_short_histories(spark):
    keys_df = spark.createDataFrame(
        [(long_text(i), i) for i in range(ROWS)], "key string, sk long"
    )
    history_df = keys_df.union(
        spark.range(50).selectExpr("'crowded'", "id")
    ).selectExpr(
        "*",
        "timestamp'2024-01-01' AS effective_start",
        "timestamp'2024-01-09' AS effective_end",
    )
    timeline_df = build_version_timeline(history_df, "key", "sk", "closed")
    actual = []
    assert (
        shuffle_bytes_per_row(
            spark, lambda: actual.extend(collect_rows(timeline_df, "key", "sk"))
        )
        < 3 * LONG
    )
    assert actual == sorted([*collect_rows(keys_df), ("crowded", 49)])


def test_customer_surrogate_keys_are_assigned_without_shuffling_hashes(
    spark, warehouse, inputs
):
    data_dir = inputs(
        bronze_customers=[customer(f"C{i}", str(i), "2024-02-01") for i in range(ROWS)]
    )
    tables = [layout.CUSTOMER_HISTORY]
    assert (
        shuffle_bytes_per_row(
            spark, lambda: run_load(warehouse, FIRST_LOAD, data_dir, tables)
        )
        < HASH_BYTES
    )
    assert collect_rows(warehouse.read(*tables), "customer_sk") == [
        (key + 1,) for key in range(ROWS)
    ]


@pytest.mark.parametrize("words", ["1", "1000"])
def test_sparse_anti_join_does_not_shuffle_dropped_rows(spark, words):
    df = spark.createDataFrame(
        [(key, long_text(key)) for key in (None, 0, *range(ROWS))],
        "id long, text string",
    )
    with overridden(spark, {BROADCAST_KEYS_CONF: "0", BLOOM_FILTER_WORDS_CONF: words}):
        unmatched_df = sparse_join(df, spark.range(2, ROWS), ["id"], "left_anti")
        actual = []
    assert (
        shuffle_bytes_per_row(spark, lambda: actual.extend(collect_rows(unmatched_df)))
        < LONG / 4
    )
    assert actual == [(key, long_text(key)) for key in (None, 0, 0, 1)]


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_KEYS_CONF: "0"}], ids=["broadcast", "sifted"]
)
def test_erasure_does_not_shuffle_unaffected_customers(spark, warehouse, settings):
    customers = [(long_text(key), key) for key in (None, "7", *map(str, range(ROWS)))]
    warehouse.store(ERASED_CUSTOMERS, spark.sql("SELECT '7' AS customer_id"))
    with overridden(spark, settings):
        flagged_df = mark_erased(
            warehouse,
            spark.createDataFrame(customers, "name string, customer_id string"),
        )
        actual = []
    assert (
        shuffle_bytes_per_row(spark, lambda: actual.extend(collect_rows(flagged_df)))
        < LONG / 10
    )
    assert actual == sorted((name, key, key == "7") for name, key in customers)


def file_bytes(df):
    return sum(to_local_path(file).stat().st_size for file in df.inputFiles())


@pytest.fixture
def plain_sales(spark):
    return spark.range(10_000, 40_000, 1, 1).selectExpr(
        "concat('O-', id div 3) AS order_id",
        "concat('L-', id) AS order_item_id",
        "20240201 AS fk_tempo_sk",
    )


def test_materialized_sales_are_smaller_without_dictionary_encoding(plain_sales):
    materialized_df = facts.materialize_by_day(plain_sales)
    assert (
        0 < file_bytes(materialized_df) < 0.8 * file_bytes(materialize(materialized_df))
    )
    assert collect_rows(materialized_df, *plain_sales.columns) == collect_rows(
        plain_sales
    )


def test_customer_dimension_changes_are_stored_without_hashes(warehouse, inputs):
    customer_records = [customer(f"C{i}", str(i), "2024-03-01") for i in range(ROWS)]
    data_dir = inputs(
        bronze_customers=[customer("first", "SP", "2024-02-01"), *customer_records]
    )
    for load in (FIRST_LOAD, LAST_LOAD):
        run_load(warehouse, load, data_dir, [layout.CUSTOMER_HISTORY])
        merges = merge_current_customers(warehouse), merge_customer_versions(warehouse)
    for merge in merges:
        assert (
            merge.counts == {"insert": ROWS}
            and 0 < file_bytes(merge.changes()) < ROWS * HASH_BYTES / 2
        )


def test_natural_key_lookup_shuffles_unknown_customer_sales_once(spark, shop, inputs):
    products_dir = inputs(bronze_products=[product("unsold", "2024-02-01")])
    run_load(
        shop, FIRST_LOAD, products_dir, [layout.PRODUCTS_CLEAN, layout.DIM_PRODUCT]
    )
    sales_df = shop.read(layout.FACT_SALES_CURRENT)
    actual = []
    assert (
        shuffle_bytes_per_row(
            spark,
            lambda: actual.extend(
                collect_rows(facts.with_natural_keys(shop, sales_df))
            ),
        )
        < 1.5 * LONG
    )
    assert actual == [(*row, None, None, None) for row in collect_rows(sales_df)]


def test_keyed_table_is_smaller_without_dictionary_encoding(warehouse, plain_sales):
    keyed_df = warehouse.store(
        TableSpec("gold", "sales", dict(plain_sales.dtypes), ("order_item_id",)),
        plain_sales,
    )
    unkeyed_df = warehouse.store(
        TableSpec("bronze", "sales", dict(plain_sales.dtypes)), plain_sales
    )
    assert 0 < file_bytes(keyed_df) < 0.8 * file_bytes(unkeyed_df)
    assert collect_rows(keyed_df) == collect_rows(plain_sales)


def test_completeness_audit_does_not_shuffle_unused_order_columns(
    spark, warehouse, inputs
):
    data_dir = inputs(
        bronze_orders=[
            order(f"O{i}", "2024-02-01", customer_id=long_text(i)) for i in range(ROWS)
        ],
        bronze_order_items=[line("L1", "O1", "2024-02-01")],
    )
    raw_dfs = (ORDERS.read(spark, data_dir), ORDER_ITEMS.read(spark, data_dir))
    actual = []
    audit_df = audit_sales_completeness(warehouse, *raw_dfs, FIRST_LOAD.facts_since)
    assert (
        shuffle_bytes_per_row(
            spark, lambda: actual.extend(collect_rows(audit_df.drop("order_date")))
        )
        < LONG / 4
    )
    assert actual == [(1, 1, 0, 10, False)]


def test_product_surrogate_keys_are_assigned_without_shuffling_hashes(
    spark, warehouse, inputs
):
    products = [product(f"P{i}", "2024-02-01", list_price=str(i)) for i in range(ROWS)]
    run_load(
        warehouse, FIRST_LOAD, inputs(bronze_products=products), [layout.PRODUCTS_CLEAN]
    )
    assert (
        shuffle_bytes_per_row(spark, lambda: merge_product_dimension(warehouse))
        < HASH_BYTES
    )
    dimension_df = warehouse.read(layout.DIM_PRODUCT).drop("product_sk")
    assert collect_rows(dimension_df) == collect_rows(
        warehouse.read(layout.PRODUCTS_CLEAN)
    )


def test_stale_fact_detection_does_not_shuffle_revenue_of_valid_rows(
    spark, warehouse, inputs
):
    order_items = [
        line(f"L{i}", "O1", "2024-02-01", product_id=f"P{i}") for i in range(ROWS)
    ]
    data_dir = inputs(
        bronze_orders=[order("O1", "2024-02-01")], bronze_order_items=order_items
    )
    run_load(warehouse, FIRST_LOAD, data_dir, SALES_TABLES)
    warehouse.store(
        layout.ORDER_ITEMS_CLEAN,
        warehouse.read(layout.ORDER_ITEMS_CLEAN).where("order_item_id != 'L7'"),
    )

    def measure_shuffle(revenue_col):
        warehouse.store(
            layout.FACT_SALES,
            warehouse.read(layout.FACT_SALES).withColumn("revenue_net", revenue_col),
        )
        return shuffle_bytes_per_row(
            spark, lambda: facts.stale_facts(warehouse).collect()
        )

    assert (
        measure_shuffle(F.xxhash64("order_item_id") % 10**15)
        < measure_shuffle(F.lit(10)) + 1
    )
    assert collect_rows(facts.stale_facts(warehouse)) == [("L7", "O1", 20240201, 10)]
