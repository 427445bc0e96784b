"""Tests for warehouse shuffle volume and storage size. Shuffling a hash as a hex string takes at least 64 bytes."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martwright.operators.joins import BROADCAST_KEYS_CONF, BLOOM_FILTER_WORDS_CONF
from martwright.operators.merge import diff_changed_rows
from martwright.plans import facts, layout, promotions
from martwright.plans.refresh import discard, refresh, run_load
from martwright.plans.schedule import FIRST_LOAD, LAST_LOAD
from martwright.session import overridden
from martwright.sources.warehouse import Warehouse
from tests.support import (
    customer,
    line,
    to_local_path,
    order,
    product,
    collect_rows,
    write_inputs,
)

LINES, HASH_BYTES = 10_000, 64


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    day = "2024-02-01"
    data_dir = write_inputs(
        tmp_path_factory.mktemp("shop"),
        bronze_products=[product(f"P{i}", day) for i in range(100)],
        bronze_customers=[customer("C1", "SP", day)],
        bronze_orders=[order(f"O{i}", day) for i in range(100)],
        bronze_order_items=[
            line(
                f"L{i}", f"O{i // 100}", day, product_id=f"P{i % 100}", quantity=str(i)
            )
            for i in range(LINES)
        ],
    )
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, FIRST_LOAD, data_dir)
    return warehouse


def shuffle_bytes_per_line(spark, action):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    return (get_shuffle_write_bytes() - bytes_before) / LINES


def test_stored_sales_row_is_smaller_than_its_hex_hash(shop):
    files = to_local_path(shop.table(layout.FACT_SALES).folder.path).rglob("*.parquet")
    assert 0 < sum(file.stat().st_size for file in files) < HASH_BYTES * LINES


def test_facts_are_loaded_without_shuffling_their_hashes(spark, shop):
    discard(shop, layout.FACTS)
    assert (
        0
        < shuffle_bytes_per_line(spark, lambda: facts.merge_facts(shop, FIRST_LOAD))
        < 2 * HASH_BYTES
    )
    assert [shop.read(fact).count() for fact in layout.FACTS] == [LINES, LINES]


def test_hashes_are_compared_exactly_regardless_of_format(spark):
    digest = sha256(b"").hexdigest()
    hashes = [
        None,
        "",
        "x",
        "0a",
        "a",
        digest,
        digest.upper(),
        f"{digest}\n",
        f"{digest[:-1]}0",
    ]
    pairs = [(str((old, new)), old, new) for old in hashes for new in hashes]
    pairs_df = spark.createDataFrame(pairs, "key string, old string, new string")
    changes_df = diff_changed_rows(
        *(pairs_df.selectExpr("key", f"{side} AS row_hash") for side in ("old", "new")),
        ["key"],
    )
    assert collect_rows(changes_df, "key") == sorted(
        (key,) for key, old, new in pairs if old != new
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_KEYS_CONF: "0", BLOOM_FILTER_WORDS_CONF: "1"}],
    ids=["broadcast", "sifted"],
)
def test_unchanged_updated_redated_and_duplicate_sales_are_stored_once(
    spark, warehouse, inputs, settings
):
    order_dates = {
        "old": "2024-01-05",
        "stays": "2024-02-05",
        "changes": "2024-02-05",
        "recent": "2024-02-05",
    }
    data_dir = inputs(
        bronze_orders=[order(order_id, day) for order_id, day in order_dates.items()]
        + [order(order_id, "2024-03-05") for order_id in ("old", "recent", "new")],
        bronze_order_items=[
            line(order_id, order_id, day) for order_id, day in order_dates.items()
        ]
        + [
            line("changes", "changes", "2024-03-05", quantity="2"),
            line("new", "new", "2024-03-05"),
        ]
        + [line("new", "new", "2024-03-05", product_id="P2", quantity="3")],
    )
    tables = (
        layout.ORDERS_CLEAN,
        layout.ORDER_ITEMS_CLEAN,
        layout.DIM_CALENDAR,
        layout.FACT_SALES,
    )
    with overridden(spark, settings):
        run_load(warehouse, FIRST_LOAD, data_dir, tables)
        merge = run_load(warehouse, LAST_LOAD, data_dir, tables)[layout.FACT_SALES]
    assert merge.counts == {"insert": 1, "update": 3}
    assert collect_rows(
        warehouse.read(layout.FACT_SALES), "order_item_id", "fk_tempo_sk", "quantity"
    ) == [
        ("changes", 20240205, 2),
        ("new", 20240305, 3),
        ("old", 20240305, 1),
        ("recent", 20240305, 1),
        ("stays", 20240205, 1),
    ]


def test_adding_promotions_preserves_hashes_without_shuffling_them(spark, shop):
    table = shop.table(layout.FACT_SALES)
    nonstandard_hash_expr = "CASE order_item_id WHEN 'L1' THEN NULL WHEN 'L2' THEN 'inherited' ELSE row_hash END"
    table.replace(table.read().withColumn("row_hash", F.expr(nonstandard_hash_expr)))
    rows_before = collect_rows(table.read())
    assert (
        shuffle_bytes_per_line(spark, lambda: promotions.add_promotions(shop))
        < 5 * HASH_BYTES
    )
    assert collect_rows(table.read(), *table.spec.columns) == rows_before


def test_adding_natural_keys_preserves_hashes_without_shuffling_them(spark, shop):
    sales_df = shop.read(layout.FACT_SALES)
    result_rows = []

    def collect_sales():
        result_rows.extend(collect_rows(facts.with_natural_keys(shop, sales_df)))

    assert 0 < shuffle_bytes_per_line(spark, collect_sales) < 2 * HASH_BYTES
    assert result_rows == [
        (*row, f"P{int(row[1][1:]) % 100}", "C1", 1) for row in collect_rows(sales_df)
    ]
