"""Slowly changing dimension (SCD) Type 2 history: one row per version of a key, with its validity period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import OPEN_END, time_text
from martwright.functions.hashing import (
    ROW_HASH,
    pack_hash,
    shuffle_without_hashes,
    unpack_hash,
)
from martwright.functions.money import or_zero
from martwright.functions.text import or_empty
from martwright.operators.joins import Transform, skew_join
from martwright.operators.keys import fill_surrogate_keys, get_max_surrogate_key
from martwright.operators.merge import (
    ACTION,
    INSERT,
    UPDATE,
    apply_changes,
    require_unique,
)
from martwright.operators.sequences import (
    Sequences,
    min_after,
    previous_value,
    row_number,
)

START = "effective_start"
END = "effective_end"
CURRENT = "is_current"
VERSION = "version"


def current_versions(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.where(F.col(CURRENT))


def close_changed_versions(
    history: DataFrame, source: DataFrame, key: str, add_hashes: Transform | None = None
) -> DataFrame:
    """Return the current versions whose row hash differs from the source, closed at the source row's start."""
    incoming = source.select(
        key,
        pack_hash(F.col(ROW_HASH)).alias("_new_hash"),
        F.col(START).alias("_new_start"),
    )
    matched = shuffle_without_hashes(
        current_versions(history), add_hashes, lambda df: skew_join(df, incoming, [key])
    )
    changed = matched.where(F.col(ROW_HASH) != unpack_hash(F.col("_new_hash")))
    return changed.withColumns(
        {END: F.col("_new_start"), CURRENT: F.lit(False)}
    ).select(*history.columns)


def open_new_versions(history: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return new and changed source rows as open versions, without surrogate keys."""

    def select_key_and_hash(df: DataFrame) -> DataFrame:
        return df.select(key, pack_hash(F.col(ROW_HASH)).alias(ROW_HASH))

    # Shuffle only keys and hashes for the comparison, so the full source rows can stay partitioned by key.
    current_hashes = select_key_and_hash(
        current_versions(history).where(F.col(ROW_HASH).isNotNull())
    ).distinct()
    unchanged = select_key_and_hash(source).join(
        current_hashes, [key, ROW_HASH], "left_semi"
    )
    new_versions = source.join(unchanged.select(key), key, "left_anti")
    if VERSION in history.columns:
        max_versions = history.groupBy(key).agg(F.max(VERSION).alias(VERSION))
        new_versions = new_versions.join(max_versions, key, "left").withColumn(
            VERSION, or_zero(F.col(VERSION)) + 1
        )
    return new_versions.withColumns({END: F.lit(OPEN_END), CURRENT: F.lit(True)})


def compute_scd2_changes(
    history: DataFrame,
    source: DataFrame,
    key: str,
    surrogate_key: str,
    max_key: int | None = None,
    add_hashes: Transform | None = None,
) -> DataFrame:
    """Compute the change set, keyed on `surrogate_key`, that closes changed versions and inserts new ones.

    The source must have one row per key, with the tracked attributes, their `row_hash` and an `effective_start`.
    Every stored version must have a hash. Only hashes are compared, so a source row that is older than the
    current version still closes it. Later versions always get higher surrogate keys. If `history` omits
    closed versions, `max_key` must be the highest surrogate key in use. Hashes that `add_hashes` can recompute
    from a row's attributes are excluded from the shuffle.
    """
    updates = close_changed_versions(history, source, key, add_hashes).withColumn(
        ACTION, F.lit(UPDATE)
    )
    inserts = open_new_versions(history, source, key).withColumn(ACTION, F.lit(INSERT))
    changes = updates.unionByName(inserts, allowMissingColumns=True)
    max_key = (
        get_max_surrogate_key(history, surrogate_key) if max_key is None else max_key
    )
    return shuffle_without_hashes(
        changes,
        add_hashes,
        lambda df: fill_surrogate_keys(df, surrogate_key, [key], max_key),
    )


def apply_scd2_changes(
    history: DataFrame, source: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Return the history with the change set from `compute_scd2_changes` applied."""
    require_unique(source, [key])
    return apply_changes(
        history,
        compute_scd2_changes(history, source, key, surrogate_key),
        [surrogate_key],
    )


def tracked_state(tracked_cols: Sequence[Column | str]) -> Column:
    """Combine tracked string columns into one comparable array, treating null as an empty string."""
    return F.array(*map(or_empty, tracked_cols))


def with_validity_bounds(versions: DataFrame, next_start_col: str) -> DataFrame:
    """End each version where the next one starts, and leave the last one open and current."""
    bounds = {
        END: F.coalesce(next_start_col, F.lit(OPEN_END)),
        CURRENT: F.col(next_start_col).isNull(),
    }
    return versions.withColumns(bounds).drop(next_start_col)


def build_scd2_history(
    states: Sequences, tracked_cols: Sequence[Column | str]
) -> DataFrame:
    """Convert each key's successive states into numbered versions with no overlaps or gaps.

    `effective_start` must increase within each sequence. Consecutive identical states collapse into one version.
    """
    state = tracked_state(tracked_cols)
    changes = states.add(_before=previous_value(state)).where(
        ~state.eqNullSafe(F.col("_before"))
    )
    versions = changes.add(
        **{VERSION: row_number()}, _next_start=min_after(F.col(START))
    )
    return with_validity_bounds(versions.rows.drop("_before"), "_next_start")


def with_text_bounds(versions: DataFrame) -> DataFrame:
    """Format both validity bounds as strings, since many clients cannot represent `OPEN_END` as a timestamp."""
    return versions.withColumns({START: time_text(START), END: time_text(END)})
