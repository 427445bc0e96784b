"""Tests for the physical plan properties that affect performance at scale."""

import re
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from martwright.analytics.sales import read_categorized_sales, read_purchases
from martwright.operators.joins import (
    BROADCAST_KEYS_CONF,
    BLOOM_FILTER_WORDS_CONF,
    having_keys,
    lacking_keys,
    lookup,
    bloom_semi_join,
    skew_join,
)
from martwright.operators.ranking import top_per_group
from martwright.plans import layout, staging
from martwright.plans.refresh import run_load
from martwright.plans.schedule import FIRST_LOAD, LAST_LOAD, Load
from martwright.queries import QUERIES
from martwright.session import overridden, run_concurrently
from martwright.sources.feeds import ORDERS
from tests.support import get_executed_plan, line, order, collect_rows


def test_skewed_key_is_split_when_joining_an_aggregated_dimension(spark, as_if_large):
    fact_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS payload"
    )
    dimension_df = (
        spark.range(10_000)
        .groupBy((F.col("id") % 5000).alias("key"))
        .agg(F.max("id").alias("value"))
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, skew_settings):
        partition_stats_df = (
            lookup(fact_df, dimension_df, "key")
            .groupBy(F.spark_partition_id())
            .agg(F.count("value"), F.max("payload"))
        )
        assert "skew=true" in get_executed_plan(partition_stats_df)
        partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 12_000


@pytest.mark.parametrize(("limit", "is_broadcast"), [("2", True), ("1", False)])
def test_keys_are_broadcast_only_within_the_limit(
    spark, as_if_large, limit, is_broadcast
):
    df = spark.range(4).selectExpr("nullif(id, 0) AS id")
    with overridden(spark, {BROADCAST_KEYS_CONF: limit}):
        matched_df, unmatched_df = (
            join_fn(df, df.where("nvl(id, 1) = 1"))
            for join_fn in (having_keys, lacking_keys)
        )
    assert (collect_rows(matched_df), collect_rows(unmatched_df)) == (
        [(None,), (1,)],
        [(2,), (3,)],
    )
    assert ("BroadcastHashJoin" in get_executed_plan(matched_df)) == is_broadcast


@pytest.mark.parametrize(("words", "most"), [("1", 10_000), ("100", 150)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    with overridden(spark, {BLOOM_FILTER_WORDS_CONF: words}):
        candidate_ids = {
            row[0]
            for row in bloom_semi_join(
                spark.range(10_000), spark.range(0, 10_000, 100)
            ).collect()
        }
    assert candidate_ids >= set(range(0, 10_000, 100)) and len(candidate_ids) <= most


def test_unchanged_rerun_does_not_shuffle_old_partitions(spark, warehouse, inputs):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    order_dates = {uuid4().hex: "2023-05-05" for _ in range(20_000)} | {
        "recent": "2024-03-05"
    }
    data_dir = inputs(
        bronze_orders=[order(order_id, day) for order_id, day in order_dates.items()],
        bronze_order_items=[
            line(order_id, order_id, day) for order_id, day in order_dates.items()
        ],
    )
    run_load(warehouse, Load.backfill(LAST_LOAD.as_of), data_dir, layout.SALES_STAR)
    bytes_before = get_shuffle_write_bytes()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_load(warehouse, LAST_LOAD, data_dir, layout.SALES_STAR)
    # The old IDs are random, so shuffling even one ID column would take at least 16 bytes per row.
    assert 0 < get_shuffle_write_bytes() - bytes_before < 8 * len(order_dates)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(top_per_group(df, ["group"], [F.desc("id")], 10)),
    )


def test_load_pushes_down_filter_and_deduplicates_before_single_shuffle(
    spark, hostile_dir
):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            staging.latest_orders(
                FIRST_LOAD.visible(ORDERS.read(spark, hostile_dir)), date(2023, 12, 17)
            )
        )
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(ingested_at", plan)
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_profile_query_reads_only_the_profiled_column(spark, hostile_dir):
    assert "ReadSchema: struct<order_status:string>" in get_executed_plan(
        QUERIES["profile_order_status"](spark, hostile_dir)
    )


def test_irrelevant_tie_breaker_columns_are_pruned(spark, hostile_dir):
    assert not re.search(
        "quantity|order_item_id|total_amount",
        get_executed_plan(read_purchases(spark, hostile_dir)),
    )


def test_sales_plan_has_no_broadcasts_cross_joins_or_python_udfs(
    spark, hostile_dir, as_if_large
):
    assert not re.search(
        "Broadcast|Cartesian|NestedLoop|Python",
        get_executed_plan(read_categorized_sales(spark, hostile_dir)),
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []

    def run_job(divisor):
        results.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(results) == [5, 10]
