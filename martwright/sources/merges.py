"""Table merges. Only partitions with updates or deletes are rewritten; those that only gain rows get new files."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.hashing import ROW_HASH, fill_row_hash, hash_prefix_to_int
from martwright.operators.joins import (
    Transform,
    sparse_join,
    bloom_semi_join,
    unchanged,
    union_all,
)
from martwright.operators.keys import (
    UNKNOWN_KEY,
    fill_surrogate_keys,
    get_max_surrogate_key,
)
from martwright.operators.merge import (
    ACTION,
    INSERT,
    UPDATE,
    apply_changes,
    build_change_feed,
    diff_changed_rows,
    diff_missing_rows,
    diff_newer_rows,
    require_unique,
)
from martwright.sources.files import NO_DICTIONARY_OPTIONS
from martwright.sources.schemas import (
    Columns,
    conform,
    create_literal_df,
    create_empty_df,
)
from martwright.sources.scratch import materialize
from martwright.sources.tables import WriteMetadata, Table

# Change set column holding the partition of the row being replaced.
ORIGIN_PARTITION = "_origin"


def _change_columns(table: Table) -> Columns:
    return {**table.columns, ACTION: "string", ORIGIN_PARTITION: "int"}


def _as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {ACTION: F.lit(INSERT), ORIGIN_PARTITION: F.lit(None).cast("int")}
    )


@dataclass(frozen=True)
class Merge:
    """The result of a merge. `before` and `after` are table versions (`Table.stamp`), equal if nothing was written.

    `counts` holds the row count per action. It is `None` for an initial load, where every row is an insert.
    """

    table: Table
    before: str
    after: str
    counts: Mapping[str, int] | None
    _changes: DataFrame | None = None

    @classmethod
    def idle(cls, table: Table) -> "Merge":
        """Return the result of a no-op merge."""
        return cls(table, table.stamp, table.stamp, {})

    def changes(self) -> DataFrame:
        """Return the rows written by the merge, each with its action and the partition of any row it replaced.

        The result is valid until the next write to the table or the end of the enclosing scratch scope.
        """
        if self.counts is None:
            return _as_inserts(self.table.read())
        return (
            self._changes
            if self.counts
            else create_empty_df(self.table.spark, _change_columns(self.table))
        )

    def outcome(self) -> DataFrame:
        """Return the full table after the merge with each row's action, which is null for unchanged rows."""
        key_columns = list(self.table.spec.key)
        return self.table.read().join(
            self.changes().select(*key_columns, ACTION), key_columns, "left"
        )


def summarize_merges(merges: Iterable[Merge]) -> DataFrame:
    """Return the inserted, updated and total row counts for each merge. Tables are counted eagerly in one query."""
    merges = {merge.table.spec.name: merge for merge in merges}
    names_df = union_all(
        merge.table.read().select(F.lit(name).alias("table_name"))
        for name, merge in merges.items()
    )
    row_counts = dict.fromkeys(merges, 0) | dict(
        names_df.groupBy("table_name").count().collect()
    )

    def build_summary_row(name: str) -> tuple:
        action_counts = (
            {INSERT: row_counts[name]}
            if merges[name].counts is None
            else merges[name].counts
        )
        return (
            name,
            action_counts.get(INSERT, 0),
            action_counts.get(UPDATE, 0),
            row_counts[name],
        )

    columns = {"table_name": "string"} | dict.fromkeys(
        ("inserted", "updated", "row_count"), "bigint"
    )
    return create_literal_df(
        names_df.sparkSession, columns, [build_summary_row(name) for name in merges]
    )


def with_origin_partition(table: Table, df: DataFrame) -> DataFrame:
    """Tag existing rows with their current partition, before an update can move them to another."""
    return df.withColumn(ORIGIN_PARTITION, table.spec.partition())


def merge_changes(
    table: Table,
    changes: DataFrame,
    *,
    is_stored: bool = False,
    is_clustered: bool = False,
    notes: WriteMetadata | None = None,
    on_images: Callable[[DataFrame], object] | None = None,
) -> Merge:
    """Apply a change set. Rows that change partition are removed from the old one, and empty partitions are dropped.

    Args:
        is_stored: Whether the changes are already backed by files, so materialization can be skipped.
        is_clustered: Whether each task's rows are already clustered by partition, so the write needs no shuffle.
        notes: Metadata to record with the write, if one occurs.
        on_images: Callback that receives the change feed, with before and after images, ahead of the write.
    """
    previous_version, spec = table.stamp, table.spec
    if not table.partitions and on_images is None:
        table.replace(
            changes.where(F.col(ACTION) == INSERT), notes, is_clustered=is_clustered
        )
        return Merge(table, previous_version, table.stamp, None)

    changes = conform(
        (
            changes
            if ORIGIN_PARTITION in changes.columns
            else with_origin_partition(table, changes)
        ),
        _change_columns(table),
    )
    changes = changes if is_stored else materialize(changes)
    # Safe to collect: one value per action and partition (e.g. day or month), regardless of how many rows change.
    summary = (
        changes.groupBy(ACTION)
        .agg(F.count("*"), F.collect_set(ORIGIN_PARTITION))
        .collect()
    )
    partitions_to_rewrite = {
        origin
        for action, _, origins in summary
        if action != INSERT
        for origin in origins
    }
    target_df = table.read(partitions_to_rewrite.__contains__)
    if on_images:
        on_images(build_change_feed(target_df, changes, spec.key))
    if summary:
        num_replaced = sum(count for action, count, _ in summary if action != INSERT)
        merged_df = apply_changes(
            target_df,
            changes,
            spec.key,
            num_replaced,
            table.clustered,
            is_grouped=is_clustered,
        )
        table.replace_partitions(
            merged_df, partitions_to_rewrite, notes, is_clustered=True
        )
    return Merge(
        table,
        previous_version,
        table.stamp,
        {action: count for action, count, _ in summary},
        changes,
    )


def last_key(table: Table, surrogate: str) -> int:
    """Return the highest surrogate key in the table, or `UNKNOWN_KEY` if it is empty."""
    return (
        get_max_surrogate_key(table.read(), surrogate)
        if table.partitions
        else UNKNOWN_KEY
    )


def _with_surrogate_keys(table: Table, changes: DataFrame, surrogate: str) -> DataFrame:
    return fill_surrogate_keys(
        changes, surrogate, table.spec.key, last_key(table, surrogate)
    )


def _conform_changes(
    table: Table, changes: DataFrame, exclude: Sequence[str]
) -> DataFrame:
    return conform(
        changes,
        {
            name: dtype
            for name, dtype in _change_columns(table).items()
            if name not in exclude
        },
    )


def _materialize_changes(table: Table, changes: DataFrame) -> DataFrame:
    return materialize(table.clustered(changes), options=NO_DICTIONARY_OPTIONS)


def _resolve_partition_moves(
    table: Table, changes: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Convert materialized inserts to updates if their key is in `target_df`, which is read only if inserts exist."""
    key_columns = list(table.spec.key)
    candidates_df = bloom_semi_join(
        target_df, changes.where(F.col(ACTION) == INSERT).select(*key_columns)
    )
    origins_df = materialize(
        candidates_df.select(*key_columns, table.spec.partition().alias("_from"))
    )
    joined_df = sparse_join(
        changes, origins_df, key_columns, "left", regroup=table.clustered
    )
    action = F.when(F.col("_from").isNull(), F.col(ACTION)).otherwise(UPDATE)
    return joined_df.withColumns(
        {ACTION: action, ORIGIN_PARTITION: F.coalesce(ORIGIN_PARTITION, "_from")}
    )


def _find_changed_partitions(
    table: Table, target_df: DataFrame, source: DataFrame
) -> list[int]:
    """Return the partitions whose keys or row hashes differ between source and target, without shuffling the rows.

    The SHA-256 of each key and row hash is split into eight chunks and summed per partition, with opposite signs
    for source and target. A nonzero sum means the partition changed.
    """
    digest = F.sha2(F.to_json(F.struct(*table.spec.key, ROW_HASH)), 256)
    digests_df = union_all(
        df.select(
            table.spec.partition().alias(ORIGIN_PARTITION),
            digest.alias("digest"),
            F.lit(sign).alias("sign"),
        )
        for df, sign in ((target_df, 1), (source, -1))
    )
    checksums = [
        F.sum(F.col("sign") * hash_prefix_to_int(F.substring("digest", pos, 8)))
        for pos in range(1, 64, 8)
    ]
    return [
        value
        for value, *deltas in digests_df.groupBy(ORIGIN_PARTITION)
        .agg(*checksums)
        .collect()
        if any(deltas)
    ]


def upsert_into(
    table: Table,
    source: DataFrame,
    *,
    surrogate: str | None = None,
    first_partition: int | None = None,
    known_unique: bool = False,
    hashed: Transform | None = None,
    is_clustered: bool = False,
    on_images: Callable[[DataFrame], object] | None = None,
) -> Merge:
    """Insert new keys and update rows whose stored hash is null or differs from the source.

    Args:
        surrogate: Surrogate key column to generate for new rows. Updated rows keep their existing key.
        first_partition: Lower bound on the source's partitions. Applies only if the row hash covers the partition
            and there is no surrogate key. Older partitions are then only scanned for unmatched keys, never shuffled.
        known_unique: Skip the duplicate key check, for a source that is already deduplicated.
        hashed: Transform that adds the row hash, computed from the table's columns, to a source without one. The
            hash is larger than the rest of the row, so it is computed on demand instead of shuffled or materialized.
        is_clustered: Whether the source is materialized and clustered by partition. Its rows are then not reshuffled
            if the table is empty or, with `first_partition`, if their partition is new or unchanged.
        on_images: See `merge_changes`.
    """
    if not known_unique:
        require_unique(source, table.spec.key)
    can_prune = bool(first_partition and table.partitions and not surrogate)
    older_partitions = {
        value for value in table.partitions if can_prune and value < first_partition
    }
    recent_df = with_origin_partition(
        table, table.read(lambda value: value not in older_partitions)
    )
    preserved_columns = (
        [ORIGIN_PARTITION, surrogate] if surrogate else [ORIGIN_PARTITION]
    )
    deferred_columns, hashed = ([ROW_HASH], hashed) if hashed else ([], unchanged)

    def compute_changes(df: DataFrame, target_df: DataFrame = recent_df) -> DataFrame:
        return _conform_changes(
            table,
            diff_changed_rows(
                target_df, df, table.spec.key, preserved_columns, hashed=hashed
            ),
            deferred_columns,
        )

    if surrogate:
        changes = table.clustered(
            _with_surrogate_keys(table, compute_changes(source), surrogate)
        )
    elif not table.partitions:
        changes = (
            compute_changes(source)
            if is_clustered
            else table.clustered(compute_changes(source))
        )
    elif can_prune and is_clustered:
        partition_exists = table.spec.partition().isin(
            *(table.partitions - older_partitions)
        )
        partition_changed = table.spec.partition().isin(
            _find_changed_partitions(
                table, recent_df, hashed(source.where(partition_exists))
            )
        )
        diff_df = _materialize_changes(
            table,
            compute_changes(
                source.where(partition_changed), recent_df.where(partition_changed)
            ),
        )
        inserts_df = _conform_changes(
            table, _as_inserts(source.where(~partition_exists)), deferred_columns
        )
        changes = _resolve_partition_moves(
            table, diff_df.unionByName(inserts_df), table.read()
        )
    else:
        changes = _materialize_changes(table, compute_changes(source))
        if older_partitions:
            changes = _resolve_partition_moves(
                table, changes, table.read(older_partitions.__contains__)
            )
    is_stored = bool(surrogate or table.partitions)
    return merge_changes(
        table,
        hashed(changes),
        is_stored=is_stored,
        is_clustered=True,
        on_images=on_images,
    )


def upsert_small_batch(
    table: Table,
    source: DataFrame,
    partition_filter: Callable[[int], bool] = lambda value: True,
    *,
    compare_columns: Sequence[str] = (ROW_HASH,),
    notes: WriteMetadata | None = None,
) -> Merge:
    """Upsert a materialized source that is small relative to the table.

    `partition_filter` must match every partition that could contain a source key.
    """
    candidates_df = with_origin_partition(
        table,
        bloom_semi_join(table.read(partition_filter), source.select(*table.spec.key)),
    )
    return merge_changes(
        table,
        diff_changed_rows(
            candidates_df, source, table.spec.key, [ORIGIN_PARTITION], compare_columns
        ),
        notes=notes,
    )


def upsert_latest(table: Table, source: DataFrame, order_by: Sequence[str]) -> Merge:
    """Insert new keys and update rows only where the source is newer according to `order_by`.

    The source must have one row per key. The merge is idempotent, and sources can be merged in any order.
    """
    candidates_df = with_origin_partition(
        table, bloom_semi_join(table.read(), source.select(*table.spec.key))
    )
    return merge_changes(
        table,
        diff_newer_rows(
            candidates_df, source, table.spec.key, order_by, [ORIGIN_PARTITION]
        ),
    )


def insert_into(
    table: Table, source: DataFrame, *, surrogate: str | None = None
) -> Merge:
    """Insert new keys, leaving existing rows unchanged. The source must have one row per key."""
    changes = diff_missing_rows(table.read(), source, table.spec.key)
    if surrogate is None:
        return merge_changes(table, changes)
    return merge_changes(
        table, _with_surrogate_keys(table, changes, surrogate), is_stored=True
    )


def backfill_hashes(table: Table, values: Sequence[Column | str]) -> None:
    """Backfill null row hashes so that the next merge does not treat those rows as changed."""
    if table.partitions and not table.read().where(F.col(ROW_HASH).isNull()).isEmpty():
        table.replace(fill_row_hash(table.read(), values))
