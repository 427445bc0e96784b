from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.operators.dedup import (
    latest_per_key,
    filter_lookback_window,
    drop_null_keys,
)
from martwright.operators.history import apply_scd2_changes
from martwright.operators.keys import fill_surrogate_keys, get_max_surrogate_key
from martwright.operators.merge import (
    DuplicateKeyError,
    build_change_feed,
    diff_changed_rows,
    insert_missing,
    diff_newer_rows,
    upsert,
)
from martwright.sources.scratch import materialize
from tests.support import collect_rows, utc

HASHED_SCHEMA = "key string, value int, row_hash string"
HISTORY_SCHEMA = "sk bigint, key string, version int, row_hash string, effective_start timestamp, effective_end timestamp"
OPEN_END_TIME = datetime(9999, 12, 31)


def test_only_null_keys_are_dropped(spark):
    df = spark.createDataFrame(
        [(None, "a"), ("", ""), ("a", None)], "first string, second string"
    )
    assert collect_rows(drop_null_keys(df, df.columns)) == [("", "")]


def test_lookback_window_starts_at_midnight_and_has_no_upper_bound(spark):
    timestamps = {
        "before": utc("2001-06-01 23:59:59"),
        "edge": utc("2001-06-02"),
        "ahead": utc("2031-09-01"),
        "undated": None,
    }
    df = spark.createDataFrame(timestamps.items(), "name string, time timestamp")

    def get_names_in_window(since, **options):
        return {
            name
            for (name,) in collect_rows(
                filter_lookback_window(df, "time", since, **options), "name"
            )
        }

    assert get_names_in_window(date(2001, 6, 2)) == {"edge", "ahead"}
    assert get_names_in_window(date(2001, 6, 2), keep_undated=True) == {
        "edge",
        "ahead",
        "undated",
    }
    assert get_names_in_window(None) == {"before", "edge", "ahead"}
    assert get_names_in_window(None, keep_undated=True) == set(timestamps)


def test_latest_per_key_ranks_nulls_lowest_and_breaks_ties_lexicographically(spark):
    rows = [
        ("tie", "OI10", 1),
        ("tie", "OI9", 1),
        ("mixed", "z", None),
        ("mixed", "a", 1),
        ("undated", "a", None),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "key string, id string, time int"),
        ["key"],
        ["time"],
    )
    assert collect_rows(latest_df) == [
        ("mixed", "a", 1),
        ("tie", "OI9", 1),
        ("undated", "a", None),
    ]


def test_upsert_updates_only_rows_with_null_or_changed_hash(spark):
    target = spark.createDataFrame(
        [("A", 1, "a"), ("B", 1, "b"), ("C", 1, "c"), ("D", 1, None)], HASHED_SCHEMA
    )
    source = spark.createDataFrame(
        [("A", 2, "a"), ("B", 2, "x"), ("D", 2, "d"), ("E", 2, "e")], HASHED_SCHEMA
    )
    assert dict(collect_rows(upsert(target, source, ["key"]), "key", "value")) == {
        "A": 1,
        "B": 2,
        "C": 1,
        "D": 2,
        "E": 2,
    }
    change_feed = build_change_feed(
        target, diff_changed_rows(target, source, ["key"]), ["key"]
    )
    assert collect_rows(change_feed, "key", "value", "change_type") == [
        ("B", 1, "update_before"),
        ("B", 2, "update_after"),
        ("D", 1, "update_before"),
        ("D", 2, "update_after"),
        ("E", 2, "insert"),
    ]


def test_upsert_retains_preserved_columns_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([("A", 1, "old"), (None, 1, "same")], HASHED_SCHEMA)
    source = spark.createDataFrame([("A", 2, "new"), (None, 2, "same")], HASHED_SCHEMA)
    merged = upsert(target, source, ["key"], preserve=["value"])
    assert collect_rows(merged) == [
        (None, None, "same"),
        (None, 1, "same"),
        ("A", 1, "new"),
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(*[st.dictionaries(st.text("aA ", max_size=2), st.integers(0, 2))] * 2)
def test_merges_behave_like_dictionary_unions(spark, old, new):
    target, source = (
        spark.createDataFrame([(k, v, str(v)) for k, v in rows.items()], HASHED_SCHEMA)
        for rows in (old, new)
    )
    assert collect_rows(upsert(target, source, ["key"]), "key", "value") == sorted(
        (old | new).items()
    )
    assert collect_rows(
        insert_missing(target, source, ["key"]), "key", "value"
    ) == sorted((new | old).items())


@pytest.mark.parametrize("merge", [upsert, insert_missing])
def test_merge_raises_on_duplicate_source_keys(spark, merge):
    source = spark.createDataFrame([("A", 1, "a"), ("A", 2, "b")], HASHED_SCHEMA)
    with pytest.raises(DuplicateKeyError, match="'key': 'A'"):
        merge(source.limit(0), source, ["key"])


def test_diff_newer_rows_returns_only_inserts_and_strictly_newer_updates(spark):
    target = spark.createDataFrame(
        [("equal", 1), ("greater", 1), ("less", 1), ("was null", None)],
        "key string, time int",
    )
    source = spark.createDataFrame(
        [("equal", 1), ("greater", 2), ("less", None), ("was null", 0), ("new", None)],
        target.schema,
    )
    changes = diff_newer_rows(target, source, ["key"], ["time"])
    assert dict(collect_rows(changes, "key", "_action")) == {
        "greater": "update",
        "was null": "update",
        "new": "insert",
    }


def test_scd2_detects_changes_by_hash_regardless_of_timestamp(spark):
    def apply_change(history_df, state, day):
        source = spark.createDataFrame(
            [("C1", state, utc(day))],
            "key string, row_hash string, effective_start timestamp",
        )
        return materialize(apply_scd2_changes(history_df, source, "key", "sk"))

    empty_df = spark.createDataFrame([], f"{HISTORY_SCHEMA}, is_current boolean")
    updated_df = apply_change(
        apply_change(empty_df, "SP", "2001-06-01"), "RJ", "2001-07-10"
    )
    assert collect_rows(updated_df) == [
        (1, "C1", 1, "SP", datetime(2001, 6, 1), datetime(2001, 7, 10), False),
        (2, "C1", 2, "RJ", datetime(2001, 7, 10), OPEN_END_TIME, True),
    ]
    assert collect_rows(apply_change(updated_df, "RJ", "2001-07-20")) == collect_rows(
        updated_df
    )
    assert collect_rows(apply_change(updated_df, "MG", "2001-07-05"))[1:] == [
        (2, "C1", 2, "RJ", datetime(2001, 7, 10), datetime(2001, 7, 5), False),
        (3, "C1", 3, "MG", datetime(2001, 7, 5), OPEN_END_TIME, True),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_new_surrogate_keys_are_consecutive_and_ordered_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    new_names = [f"C-{i}" for i in range(300)]
    df = spark.createDataFrame(
        [(name, None) for name in new_names] + [("A", 5), ("Z", 9)],
        "name string, sk bigint",
    )
    keyed_df = fill_surrogate_keys(
        df.repartition(partitions), "sk", ["name"], after=2**40
    )
    assert dict(collect_rows(keyed_df)) == {"A": 5, "Z": 9} | {
        name: 2**40 + offset for offset, name in enumerate(sorted(new_names), 1)
    }


@pytest.mark.parametrize(("keys", "highest"), [([], 0), ([-4], 0), ([3, 2**33], 2**33)])
def test_max_surrogate_key_is_never_negative(spark, keys, highest):
    assert (
        get_max_surrogate_key(
            spark.createDataFrame([(key,) for key in keys], "sk bigint"), "sk"
        )
        == highest
    )
