"""Approximate results must stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from martwright.analytics.estimates import (
    SKEW_CHECK_KEYS,
    approx_distinct_buyers,
    approx_hot_keys,
    approx_order_value_quantiles,
)
from martwright.crosscheck import build_duckdb_sql
from martwright.operators.sketches import find_heavy_hitters
from tests.support import connect_duckdb, order, collect_rows


@pytest.fixture(params=["supplied", "hostile", "empty"])
def data_dir(request, data_root, hostile_dir, empty_dir):
    return {
        "supplied": f"{data_root}/sf0.1",
        "hostile": hostile_dir,
        "empty": empty_dir,
    }[request.param]


def query_latest_values(data_dir, column):
    query = f"SELECT order_date, {column} FROM ({build_duckdb_sql('latest_orders')}) WHERE {column} IS NOT NULL"
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_approx_distinct_buyers_is_within_five_percent(spark, data_dir):
    buyers_by_day = defaultdict(list)
    for day, customer_id in query_latest_values(data_dir, "customer_id"):
        buyers_by_day[day].append(customer_id)
    estimates = collect_rows(approx_distinct_buyers(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(buyers)) for day, buyers in buyers_by_day.items()
    )
    for day, _, buyers_day, buyers_30d in estimates:
        window_buyers = set().union(
            *(
                buyers
                for other_day, buyers in buyers_by_day.items()
                if 0 <= (day - other_day).days < 30
            )
        )
        assert (buyers_day, buyers_30d) == pytest.approx(
            (len(set(buyers_by_day[day])), len(window_buyers)), rel=0.05
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts_by_month = defaultdict(list, {None: []})
    for day, amount in sorted(
        query_latest_values(data_dir, "total_amount"), key=lambda row: row[1]
    ):
        amounts_by_month[None].append(amount)
        amounts_by_month[day.replace(day=1)].append(amount)
    estimates = collect_rows(approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_month)
    for month, count, *quantiles in estimates:
        amounts = amounts_by_month[month]
        assert count == len(amounts)
        if not amounts:
            assert quantiles == [None] * 3
            continue
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_quantiles_preserve_decimal_precision(spark, inputs):
    data_dir = inputs(
        bronze_orders=[order("O1", "2024-01-01", total_amount="1234567890123456.78")]
    )
    assert (
        collect_rows(approx_order_value_quantiles(spark, data_dir), "p50")
        == [(Decimal("1234567890123456.78"),)] * 2
    )


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    reported = collect_rows(approx_hot_keys(spark, data_dir))
    for feed, columns in SKEW_CHECK_KEYS.items():
        for column in columns:
            exact_counts = dict(
                connect_duckdb(data_dir)
                .sql(f"SELECT {column}, count(*) FROM {feed.name} GROUP BY ALL")
                .fetchall()
            )
            total = sum(exact_counts.values())
            hot_keys = {
                value: counts for name, value, *counts in reported if name == column
            }
            assert {
                value for value, count in exact_counts.items() if count >= 0.005 * total
            } <= hot_keys.keys()
            for value, (estimate, table_rows) in hot_keys.items():
                assert table_rows == total and exact_counts[value] >= 0.004 * total
                assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    key_expr = "CASE id % 200 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE if(id % 252 = 2, 'warm', string(id)) END"
    heavy_hitters = collect_rows(
        find_heavy_hitters(
            spark.range(0, 1_000_000, 1, 70).selectExpr(f"{key_expr} AS key"),
            "key",
            0.005,
        )
    )
    assert heavy_hitters == [
        (value, pytest.approx(5000, abs=500), 1_000_000) for value in (None, "hot")
    ]
