"""Invariants of ingestion, catch-up loads, inherited state and sampling that comparing final results cannot verify."""

from datetime import date

import pytest
from martwright.plans import layout
from martwright.plans.loads import load_orders_clean
from martwright.plans.refresh import run_loads
from martwright.plans.schedule import FIRST_LOAD, LAST_LOAD, Load
from martwright.quality.quarantine import (
    ACCEPTED,
    CHECKED_TABLES,
    QUARANTINED,
    quarantine_bronze_rows,
)
from martwright.sources.feeds import (
    FEEDS,
)
from martwright.trials.sampling import sample_customer_slice
from tests.support import assert_same_rows, line, order, collect_rows


def test_order_redated_into_lookback_window_updates_existing_facts(spark, inputs):
    days = [f"2023-{month:02d}-05" for month in range(1, 7)]
    data_dir = inputs(
        bronze_orders=[
            *(order(day, day) for day in days),
            order(days[0], "2024-03-01"),
            order("new", "2024-03-02"),
        ],
        bronze_order_items=[
            *(line(day, day, day) for day in days),
            line("new", "new", "2024-03-02"),
        ],
    )
    initial_load = Load(FIRST_LOAD.as_of, order_days=None, fact_days=None)
    facts_df = run_loads(
        spark, data_dir, None, layout.SALES_STAR, [initial_load, LAST_LOAD]
    ).read(layout.FACT_SALES)
    original_date_keys = {day: int(day.replace("-", "")) for day in days}
    assert collect_rows(facts_df, "order_id", "fk_tempo_sk") == sorted(
        (original_date_keys | {days[0]: 20240301, "new": 20240302}).items()
    )


def test_lookback_windows_start_whole_days_before_load_date():
    assert (LAST_LOAD.orders_since, LAST_LOAD.customers_since) == (
        date(2024, 2, 1),
        date(2024, 1, 2),
    )
    assert Load.backfill(LAST_LOAD.as_of).facts_since is None


def test_load_is_independent_of_session_time_zone_and_ansi_mode(spark, hostile_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    other_session.conf.set("spark.sql.ansi.enabled", "false")
    assert collect_rows(load_orders_clean(other_session, hostile_dir)) == collect_rows(
        load_orders_clean(spark, hostile_dir)
    )


def test_accepted_and_quarantined_rows_reconcile_with_source_feed(
    spark, warehouse, hostile_dir
):
    quarantine_bronze_rows(spark, hostile_dir, warehouse)
    for feed in FEEDS:
        table = warehouse.table(CHECKED_TABLES[feed])
        accepted, quarantined = (
            collect_rows(table.read(outcome.__eq__), *feed.columns)
            for outcome in (ACCEPTED, QUARANTINED)
        )
        assert accepted and quarantined
        assert_same_rows(
            accepted + quarantined, collect_rows(feed.read(spark, hostile_dir))
        )


def test_sampling_writes_valid_data_dir_and_is_idempotent(spark, hostile_dir, tmp_path):
    sample = collect_rows(sample_customer_slice(spark, hostile_dir, str(tmp_path)))
    assert {table for table, *_ in sample} == {feed.name for feed in FEEDS}
    assert collect_rows(sample_customer_slice(spark, str(tmp_path))) == sample
