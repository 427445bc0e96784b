"""Tests for repairs, erasure, migration and publishing, each run on its own copy of a small synthetic warehouse."""

import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.plans import layout
from martwright.plans.facts import stale_facts, with_natural_keys
from martwright.plans.promotions import add_promotion_dimension, add_promotions
from martwright.plans.refresh import ensure_loaded, refresh
from martwright.plans.schedule import LAST_LOAD, Load
from martwright.quality.warehouse_audits import audit_star_schema
from martwright.sources.warehouse import Warehouse
from tests.support import (
    customer,
    list_data_files,
    line,
    to_local_path,
    order,
    product,
    collect_rows,
    utc,
    write_inputs,
)

FEEDS = {
    "bronze_products": [
        product("P1", "2023-01-01"),
        product("P2", "2023-01-01", brand=""),
    ],
    "bronze_customers": [
        customer("C1", "SP", "2024-02-01", customer_name="Zuleica"),
        customer("C1", "RJ", "2024-01-05", "2024-03-01", customer_name="Zuleica"),
        customer("C1", "RJ", "2024-01-08", "2024-03-01", customer_name="Zuleica"),
        customer("C2", "BA", None, "2024-01-01"),
        customer("C2", "CE", "2024-01-20", "2024-03-01"),
    ],
    "bronze_orders": [
        order("january", "2024-01-10"),
        order("moved", "2024-02-05", customer_id="C2"),
        order("moved", "2024-03-09", customer_id="C2"),
        order("march", "2024-03-10"),
    ],
    "bronze_order_items": [
        line("L1", "january", "2024-01-10", promotion_id="A"),
        line("L1", "january", "2024-01-10", promotion_id="B"),
        line("L2", "moved", "2024-02-05", promotion_id=""),
        line("L2b", "moved", "2024-03-09", promotion_id="A"),
        line("L3", "march", "2024-03-10", promotion_id="B"),
    ],
    "erasure_requests": [
        {"request_id": 1, "customer_id": "C1", "requested_at": LAST_LOAD.as_of},
        {"request_id": 2, "customer_id": "C2", "requested_at": utc("2024-04-02")},
    ],
}
APRIL_LOAD = Load(utc("2024-04-10"))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("shop"), **FEEDS)


@pytest.fixture(scope="module")
def original(spark, shop):
    return ensure_loaded(spark, shop, None)


@pytest.fixture
def stored(spark, original, tmp_path):
    """Return a copy of the loaded warehouse, so its files come from a previous run."""
    return Warehouse(
        spark,
        str(shutil.copytree(to_local_path(original.root), tmp_path / "copy")),
        f"copy_{uuid4().hex}_",
    )


def snapshot_files(warehouse):
    return {
        spec.name: list_data_files(warehouse.table(spec)) for spec in layout.ALL_TABLES
    }


def find_changed_partitions(snapshot, warehouse):
    """Return the partitions whose files have changed since `snapshot`, keyed by table name."""
    changed_by_table = {
        name: sorted(
            folder.partition("=")[2]
            for folder in current.keys() | previous.keys()
            if current.get(folder) != previous.get(folder)
        )
        for (name, current), previous in zip(
            snapshot_files(warehouse).items(), snapshot.values(), strict=True
        )
    }
    return {
        name: partitions for name, partitions in changed_by_table.items() if partitions
    }


def collect_audit_errors(warehouse):
    return collect_rows(
        audit_star_schema(warehouse).where("severity = 'error' AND failing_rows > 0"),
        "table_name",
        "rule",
    )


def test_customer_update_rewrites_one_shard_and_preserves_closed_versions(
    stored, inputs
):
    snapshot = snapshot_files(stored)
    customer_records = [*FEEDS["bronze_customers"], customer("C1", "AM", "2024-04-05")]
    refresh(
        stored, APRIL_LOAD, inputs(**FEEDS | {"bronze_customers": customer_records})
    )
    (shard,) = find_changed_partitions(snapshot, stored)["dim_cliente"]
    for name in ("dim_customer_scd", "dim_cliente_scd"):
        assert find_changed_partitions(snapshot, stored)[name] == ["0", shard]
        assert snapshot[name]["shard=0"] < snapshot_files(stored)[name]["shard=0"]
    sales_df = with_natural_keys(stored, stored.read(layout.FACT_SALES_CURRENT))
    assert (
        collect_rows(sales_df.where("order_id = 'march'"), "version") == [(2,)]
        and collect_audit_errors(stored) == []
    )


def test_promotion_backfill_is_idempotent_and_preserves_existing_data(
    spark, warehouse, shop, original
):
    result_df = add_promotion_dimension(spark, shop, warehouse)
    expected = [("L1", 1, "B"), ("L2", 0, None), ("L2b", 2, "A"), ("L3", 1, "B")]
    assert (
        collect_rows(result_df, "order_item_id", "fk_promotion_sk", "promotion_id")
        == expected
    )
    current_sales_df = spark.table(f"{warehouse.prefix}gold.fact_vendas_current")
    assert collect_rows(current_sales_df, "order_item_id", "fk_promotion_sk") == [
        row[:2] for row in expected
    ]
    for spec in (layout.ORDER_ITEMS_CLEAN, *layout.FACTS):
        assert collect_rows(warehouse.read(spec), *spec.columns) == collect_rows(
            original.read(spec)
        )
    migrated_snapshot = snapshot_files(warehouse)
    add_promotions(warehouse.reopened())
    assert find_changed_partitions(migrated_snapshot, warehouse) == {}
    assert collect_rows(warehouse.read(layout.DIM_PROMOTION)) == [
        (0, None),
        (1, "B"),
        (2, "A"),
    ]


def test_corrupt_data_triggers_every_integrity_audit_error(stored):
    assert collect_audit_errors(stored) == []
    for spec in layout.GOLD_TABLES:
        df = stored.read(spec)
        if spec in layout.FACTS:
            invalid_keys = dict.fromkeys(
                ("fk_tempo_sk", "fk_customer_sk", "fk_product_sk"), F.lit(404)
            )
        else:
            invalid_keys = {
                name: F.lit(None)
                for name in ("product_sk", "customer_sk")
                if name in df.columns
            }
        stored.table(spec).append(df.unionByName(df.withColumns(invalid_keys)))
    assert collect_audit_errors(stored) == collect_rows(
        audit_star_schema(stored).where("severity = 'error'"), "table_name", "rule"
    )
