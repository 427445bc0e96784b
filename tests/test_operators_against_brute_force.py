"""Check operators that partition or prune their input against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from martwright.operators import sequences, similarity
from martwright.operators.components import find_roots_by_shared_value
from martwright.operators.itemsets import find_frequent_itemsets
from martwright.operators.ranking import median_per_key, with_rank_scores
from martwright.operators.similarity import find_similar_rows
from martwright.operators.timelines import (
    lookup_as_of,
    join_valid_versions,
    build_version_timeline,
)
from tests.support import assert_same_rows, collect_rows, utc


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("as_if_large")


def test_window_functions_match_brute_force(spark, dice, either_way):
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (dice.choice(keys), time, dice.choice([None, *range(-3, 9)]))
        for time in range(200)
    ]
    rows += [("all null", time, None) for time in range(60)] + [("alone", 0, 1)]
    value = F.col("value")
    df = spark.createDataFrame(rows, "key string, time int, value int")
    result = sequences.Sequences.of(df, ["key"], ["time"]).add(
        place=sequences.row_number(),
        previous=sequences.previous_value(value),
        sum_before=sequences.sum_before(value),
        sum_after=sequences.sum_after(value),
        max_before=sequences.max_before(value),
        max_after=sequences.max_after(value),
        min_after=sequences.min_after(value),
    )

    def expected_row(key, time, current):
        preceding = [v for k, t, v in rows if k == key and t < time]
        before = [v for v in preceding if v is not None]
        after = [v for k, t, v in rows if k == key and t > time and v is not None]
        extrema = (
            max(before, default=None),
            max(after, default=None),
            min(after, default=None),
        )
        return (
            key,
            time,
            current,
            len(preceding) + 1,
            preceding[-1] if preceding else None,
            sum(before),
            sum(after),
            *extrema,
        )

    assert_same_rows(collect_rows(result.rows), [expected_row(*row) for row in rows])


def test_duplicate_rows_get_unique_row_numbers_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 500, 1, 8).selectExpr("'hot' AS key", "1 AS time")
    numbered_df = (
        sequences.Sequences.of(duplicates_df, ["key"], ["time"])
        .add(place=sequences.row_number())
        .rows
    )
    assert collect_rows(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 501)
    ]
    assert (
        len(
            {
                partition_id
                for _, partition_id in collect_rows(
                    numbered_df, "place", F.spark_partition_id()
                )
            }
        )
        > 1
    )


def test_explode_count_in_blocks(spark):
    counts_df = spark.createDataFrame([(0,), (1,), (4,), (9,), (None,)], "count int")
    exploded_df = sequences.explode_count(counts_df, F.col("count"), "number", block=4)
    assert collect_rows(exploded_df) == [
        (count, number) for count in (1, 4, 9) for number in range(1, count + 1)
    ]


def test_medians_and_rank_scores(spark, dice, either_way):
    rows = [
        (dice.choice("aaaabcdefg"), dice.choice([1, 1, 1, *range(40)]))
        for _ in range(203)
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    groups = {key: sorted(v for k, v in rows if k == key) for key, _ in rows}
    lower_medians = [
        (key, values[(len(values) - 1) // 2], len(values))
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(median_per_key(df, "key", "value")), lower_medians)
    scores = [
        (key, value, 1 + 5 * sum(v < value for _, v in rows) // len(rows))
        for key, value in rows
    ]
    assert_same_rows(
        collect_rows(with_rank_scores(df, {"score": F.col("value")}, 5)), scores
    )


@pytest.mark.parametrize("bounds", ["closed", "half_open"])
def test_as_of_lookups_handle_gaps_overlaps_and_inverted_intervals(spark, dice, bounds):
    base_time = utc("2024-01-01")
    starts = [base_time + timedelta(hours=dice.randrange(24 * 30)) for _ in range(60)]
    versions = [
        (dice.choice("aab"), sk, ts, ts + timedelta(hours=dice.randrange(-30, 70)))
        for sk, ts in enumerate(starts)
    ]
    probes = [
        (key, date(2023, 12, 30) + timedelta(day))
        for key in ("a", "a", "b", "c", None)
        for day in range(36)
    ]
    history_df = spark.createDataFrame(
        versions,
        "key string, sk int, effective_start timestamp, effective_end timestamp",
    )
    probes_df = spark.createDataFrame(probes, "key string, day date")

    def find_valid_sks(key, day):
        covering = [
            (sk, end)
            for k, sk, start, end in versions
            if k == key and start.date() <= day <= end.date()
        ]
        return [sk for sk, end in covering if bounds == "closed" or day < end.date()]

    as_of_df = lookup_as_of(
        probes_df, build_version_timeline(history_df, "key", "sk", bounds), "key", "day"
    )
    assert_same_rows(
        collect_rows(as_of_df),
        [(*probe, max(find_valid_sks(*probe), default=None)) for probe in probes],
    )
    all_matches = collect_rows(
        join_valid_versions(probes_df, history_df, "key", "day", bounds),
        "key",
        "day",
        "sk",
        "matches",
    )
    assert_same_rows(
        all_matches,
        [
            (*probe, sk, len(find_valid_sks(*probe)))
            for probe in probes
            for sk in find_valid_sks(*probe) or [None]
        ],
    )


def test_connected_components_with_long_chain_hot_key_and_random_edges(spark, dice):
    chain = dice.sample(range(200), 200)
    rows = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "crowded") for node in range(1000, 1200)]
    rows += [
        (dice.randrange(2000, 2100), f"random {dice.randrange(90)}") for _ in range(120)
    ]
    roots = {node: node for node, _ in rows}
    for (node, value), (other_node, other_value) in combinations(rows, 2):
        if value == other_value and roots[node] != roots[other_node]:
            new_root, old_root = sorted((roots[node], roots[other_node]))
            roots = {
                member: new_root if root == old_root else root
                for member, root in roots.items()
            }
    result_df = find_roots_by_shared_value(
        spark.createDataFrame(rows, "id int, value string"), "id", "value"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "limit"), [(2, 32), (2, 1), (1, 1), (3, 2), (0, 1)]
)
def test_similarity_join_matches_brute_force_for_any_bucket_limit(
    spark, dice, max_edits, limit
):
    def add_typos(word):
        for _ in range(dice.randrange(4)):
            index = dice.randrange(len(word) + 1)
            word = (
                word[:index]
                + dice.choice(["", "a", "é", "😀"])
                + word[index + dice.randrange(2) :]
            )
        return word

    base_texts = [
        "a",
        "ab",
        "aaaaaaa",
        "abéab😀abé",
        "maria da silva",
        "maria da costa",
        "la" * 20,
    ]
    rows = [
        (row_id, dice.choice("xxy"), add_typos(dice.choice(base_texts)))
        for row_id in range(170)
    ]
    distances = [
        (a, b, edit_distance(s, t))
        for (a, block_a, s), (b, block_b, t) in combinations(rows, 2)
        if block_a == block_b
    ]
    result_df = find_similar_rows(
        spark.createDataFrame(rows, "id int, block string, text string"),
        max_edits,
        limit,
    )
    assert_same_rows(
        collect_rows(result_df), [pair for pair in distances if pair[2] <= max_edits]
    )


def test_long_common_prefix_needs_only_one_extra_bucket_split(spark, monkeypatch):
    original_cut, calls = similarity._cut, []
    monkeypatch.setattr(
        similarity, "_cut", lambda *args: calls.append(1) or original_cut(*args)
    )
    text_expr = "concat(if(id = 2000, 'X', 'L'), repeat('orem ipsum l', 25), md5(string(id % 2000)))"
    df = spark.range(2001).selectExpr("id", "'x' AS block", f"{text_expr} AS text")
    assert collect_rows(find_similar_rows(df, 2)) == [(0, 2000, 1)]
    assert len(calls) == 2


@pytest.mark.parametrize("small_basket", [0, 4, 32])
def test_frequent_itemsets_match_brute_force_for_any_small_basket_threshold(
    spark, dice, small_basket
):
    baskets = [
        sorted(dice.sample("abcdefghijkl", dice.choice([1, 2, 3, 4, 4, 4, 6, 9, 11])))
        for _ in range(70)
    ]
    support = Counter(
        items
        for basket in baskets
        for size in range(1, 5)
        for items in combinations(basket, size)
    )
    expected_by_size = defaultdict(list)
    for items, count in support.items():
        if count >= 7 and len(items) > 1:
            expected_by_size[len(items)].append(
                (
                    "".join(items),
                    count,
                    count / 70 / prod(support[item,] / 70 for item in items),
                )
            )
    assert set(expected_by_size) == {2, 3, 4}

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(basket_items, "basket int, item string")
    result_df = find_frequent_itemsets(df, lambda count: count // 10, 4, small_basket)
    assert_same_rows(
        collect_rows(result_df, F.array_join("items", ""), "baskets", "lift"),
        sum(expected_by_size.values(), []),
    )
