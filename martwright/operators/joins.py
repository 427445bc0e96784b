"""Join and union helpers for inputs with skewed keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config: maximum number of keys to broadcast.
BROADCAST_KEYS_CONF = "spark.martwright.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 500_000
# Session config: Bloom filter size in 64-bit words. The false positive rate stays low up to about five keys per word.
BLOOM_FILTER_WORDS_CONF = "spark.martwright.filterWords"
DEFAULT_BLOOM_FILTER_WORDS = 4_000_000

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transform)."""
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys`, with an optional extra condition, so that Spark can split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle.
    An input that was just grouped by the join key would keep its partitioning and disable the optimization.
    Also joining on the key's hash forces a new shuffle on both sides. An input that Spark measures as small
    is still broadcast instead. The smallest possible split is one map task's output for the key.

    The result keeps the key columns of `left`.
    """
    right_keys = [f"_right_{key}" for key in keys]
    conditions = [F.xxhash64(*keys) == F.xxhash64(*right_keys)]
    conditions += [
        F.col(key) == F.col(right_key)
        for key, right_key in zip(keys, right_keys, strict=True)
    ]
    if where is not None:
        conditions.append(where)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"The join key {key} must have the same type on both sides")
    right = right.withColumnsRenamed(dict(zip(keys, right_keys, strict=True)))
    return left.join(right, reduce(and_, conditions), how).drop(*right_keys)


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join a dimension that is unique on `key`. Unmatched rows get null or the column's default."""
    joined = skew_join(rows, dimension, [key], "left")
    return joined.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in (defaults or {}).items()
        }
    )


def _can_broadcast(keys: DataFrame, key_count: int) -> bool:
    return key_count <= int(
        keys.sparkSession.conf.get(BROADCAST_KEYS_CONF, str(DEFAULT_BROADCAST_KEYS))
    )


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    right_keys = keys.toDF(*(f"_listed_{name}" for name in keys.columns))
    condition = reduce(
        and_,
        (rows[name].eqNullSafe(right_keys[f"_listed_{name}"]) for name in keys.columns),
    )
    key_count = keys.count()
    if key_count == 0:
        return rows.where(F.lit(how == "left_anti"))
    return rows.join(
        F.broadcast(right_keys) if _can_broadcast(keys, key_count) else right_keys,
        condition,
        how,
    )


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns (null-safe semi-join).

    `keys` is counted first, so it should be materialized. A small key set is broadcast to avoid shuffling `rows`;
    a large one uses a shuffle join.
    """
    return _filter_by_keys(rows, keys, "left_semi")


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `having_keys` excludes (null-safe anti-join)."""
    return _filter_by_keys(rows, keys, "left_anti")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns, plus some false positives, without shuffling `rows`.

    The keys are aggregated into a Bloom filter of bounded size, which is broadcast. If `keys` is empty, `rows`
    is not scanned. The key columns must have the same types on both sides.
    """
    return _apply_bloom_filter(rows, keys, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `bloom_semi_join` excludes. Rows with the same key are all kept or all dropped."""
    return _apply_bloom_filter(rows, keys, "left_anti")


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    num_words = int(
        rows.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_CONF, str(DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    key_hash = f"xxhash64(`{'`, `'.join(keys.columns)}`)"
    word_index = f"pmod(shiftright({key_hash}, 24), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
        how,
    )


def selective_anti_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join materialized `rows` when few are expected to remain. For the rest, only the keys are shuffled."""
    unmatched = rows.select(*keys).join(right.select(*keys), list(keys), "left_anti")
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_listed_{name}")) for name in keys)
    )
    return bloom_semi_join(rows, unmatched).join(
        unmatched.toDF(*(f"_listed_{name}" for name in keys)), condition, "left_semi"
    )


def sparse_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    right_count: int | None = None,
    regroup: Transform = unchanged,
) -> DataFrame:
    """Run a "left" or "left_anti" join with a materialized table that matches few rows, without shuffling the rest.

    If `right` is small, it is broadcast. Otherwise, only the rows that pass `bloom_semi_join` are shuffled and then
    passed to `regroup`. `right` is counted unless `right_count` is given. Keys must have the same types on both sides.
    """
    keys = list(keys)
    right_count = right.count() if right_count is None else right_count
    if _can_broadcast(right, right_count):
        return rows.join(
            F.broadcast(right) if right_count else right.limit(0), keys, how
        )
    candidates = bloom_semi_join(rows, right.select(*keys))
    joined = regroup(
        selective_anti_join(candidates, right, keys)
        if how == "left_anti"
        else candidates.join(right, keys, how)
    )
    return joined.unionByName(
        bloom_anti_join(rows, right.select(*keys)), allowMissingColumns=True
    )
