"""Merge operations as pure functions of a target and a source.

A merge is computed as a change set: the source rows that modify the target, each marked as an insert, update
or delete. The change set is usually small relative to the target, so a stored table can use it to decide which
files to rewrite. Only repairs delete rows. Sources must be unique on the merge key, and null keys never match.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.hashing import ROW_HASH, pack_hash
from martwright.operators.dedup import drop_null_keys
from martwright.operators.joins import Transform, sparse_join, unchanged
from martwright.operators.profiling import find_duplicate_keys

ACTION = "_action"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

CHANGE_TYPE = "change_type"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result nondeterministic."""


def require_unique(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` if the merge source has duplicate non-null keys."""
    duplicate = find_duplicate_keys(drop_null_keys(source, keys), keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"The merge source repeats a key: {duplicate.asDict()}")


def _build_change_set(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[Column | str],
    should_update: Callable[[Column, Column], Column],
    preserve: Sequence[str],
    hashed: Transform = unchanged,
) -> DataFrame:
    """Find the inserts and updates, reading only the target's key, comparison and preserved columns."""
    incoming = F.struct(*compare_cols)
    existing = F.col("_stored")
    joined = source.drop(*preserve).join(
        target.select(*keys, incoming.alias("_stored"), *preserve), list(keys), "left"
    )
    changes = hashed(joined).where(
        existing.isNull() | should_update(incoming, existing)
    )
    return changes.withColumn(
        ACTION, F.when(existing.isNull(), INSERT).otherwise(UPDATE)
    ).drop("_stored")


def diff_changed_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    compare_cols: Sequence[str] = (ROW_HASH,),
    hashed: Transform = unchanged,
) -> DataFrame:
    """Return the change set of new keys and rows that differ in `compare_cols`. A null target hash counts as a change.

    `preserve` columns, such as a surrogate key, come from the target and are null for inserts. If the source
    has no hashes, `hashed` adds them after the join to avoid shuffling them.
    """
    exprs = [
        pack_hash(F.col(name)).alias(name) if name == ROW_HASH else name
        for name in compare_cols
    ]
    return _build_change_set(
        target,
        source,
        keys,
        exprs,
        lambda incoming, existing: incoming != existing,
        preserve,
        hashed,
    )


def diff_newer_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Return the change set of new keys and rows that sort after their target row on `order_by` (nulls first)."""
    return _build_change_set(
        target,
        source,
        keys,
        order_by,
        lambda incoming, existing: incoming > existing,
        preserve,
    )


def diff_missing_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return an insert-only change set for the keys missing from the target."""
    return source.join(target.select(*keys), list(keys), "left_anti").withColumn(
        ACTION, F.lit(INSERT)
    )


def _replaced_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.where(F.col(ACTION) != INSERT).select(*keys)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    replaced_count: int | None = None,
    regroup: Transform = unchanged,
    is_grouped: bool = False,
) -> DataFrame:
    """Return the target with a change set applied.

    If the change set is materialized, pass its number of updates and deletes as `replaced_count` so that
    `sparse_join` can avoid shuffling unchanged rows. New rows also go through `regroup` unless `is_grouped` is set.
    """
    if replaced_count is None:
        unchanged_df = target.join(
            _replaced_keys(changes, keys), list(keys), "left_anti"
        )
    else:
        unchanged_df = sparse_join(
            target,
            _replaced_keys(changes, keys),
            keys,
            "left_anti",
            replaced_count,
            regroup,
        )
    upserts_df = changes.where(F.col(ACTION) != DELETE).select(*target.columns)
    return unchanged_df.select(*target.columns).unionByName(
        upserts_df if is_grouped else regroup(upserts_df)
    )


def build_change_feed(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a change data feed with one row per insert, and before and after images for each update."""
    change_type = F.when(F.col(ACTION) == INSERT, INSERT).otherwise(UPDATE_AFTER)
    after = changes.select(*target.columns, change_type.alias(CHANGE_TYPE))
    before = target.join(_replaced_keys(changes, keys), list(keys), "left_semi")
    return after.unionByName(before.withColumn(CHANGE_TYPE, F.lit(UPDATE_BEFORE)))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Return the target with new keys inserted and changed rows updated."""
    require_unique(source, keys)
    return apply_changes(
        target, diff_changed_rows(target, source, keys, preserve), keys
    )


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target with new keys inserted and existing rows unchanged."""
    require_unique(source, keys)
    return apply_changes(target, diff_missing_rows(target, source, keys), keys)
