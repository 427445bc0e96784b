"""Row hashes for change detection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from martwright.functions.dates import time_text
from martwright.functions.text import or_empty

ROW_HASH = "row_hash"
SEPARATOR = "||"


def canonical_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string for hashing. Null becomes zero for numbers, false for booleans and '' otherwise."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return F.coalesce(value, F.lit(0).cast(data_type)).cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return or_empty(time_text(value))
    return or_empty(value.cast("string"))


def row_hash(rows: DataFrame, values: Sequence[Column | str]) -> Column:
    """Return the SHA-256 hex digest of `values`, each formatted according to its data type in `rows`.

    Hashes are persisted, so the format must not change: the separator is not escaped and
    fractional seconds are ignored.
    """
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    fields = rows.select(*columns).schema.fields
    serialized = [
        canonical_text(column, field.dataType)
        for column, field in zip(columns, fields, strict=True)
    ]
    return F.sha2(F.concat_ws(SEPARATOR, *serialized), 256)


def with_row_hash(rows: DataFrame, values: Sequence[Column | str]) -> DataFrame:
    """Add or replace the `row_hash` column."""
    return rows.withColumn(ROW_HASH, row_hash(rows, values))


def fill_row_hash(rows: DataFrame, values: Sequence[Column | str]) -> DataFrame:
    """Compute `row_hash` where it is null or the column is missing, preserving existing hashes."""
    if ROW_HASH not in rows.columns:
        return with_row_hash(rows, values)
    return rows.withColumn(ROW_HASH, F.coalesce(ROW_HASH, row_hash(rows, values)))


def shuffle_without_hashes(
    rows: DataFrame,
    add_hash: Callable[[DataFrame], DataFrame] | None,
    shuffle: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `shuffle`, shuffling only the hashes `add_hash` cannot recompute. It must not modify hashed values."""
    if add_hash is None:
        return shuffle(rows)
    rehashed = add_hash(rows.withColumn("_stored", F.struct(ROW_HASH)))
    is_mismatch = ~F.col(ROW_HASH).eqNullSafe(F.col("_stored")[ROW_HASH])
    shuffled = add_hash(
        shuffle(
            rehashed.withColumn("_stored", F.when(is_mismatch, F.col("_stored"))).drop(
                ROW_HASH
            )
        )
    )
    restored = shuffled.withColumn(
        ROW_HASH, F.coalesce("_stored", F.struct(ROW_HASH))[ROW_HASH]
    ).drop("_stored")
    return restored.select(*dict.fromkeys([*rows.columns, *restored.columns]))


def pack_hash(hash_value: Column) -> Column:
    """Pack a SHA-256 hex digest into half the bytes for comparison. Other values, including null, stay distinct."""
    is_digest = hash_value.rlike(r"\A[0-9a-f]{64}\z")
    return F.struct(
        F.when(is_digest, F.unhex(hash_value)).alias("digest"),
        F.when(~is_digest, hash_value).alias("text"),
    )


def unpack_hash(packed: Column) -> Column:
    """Restore the original string from the output of `pack_hash`."""
    return F.coalesce(F.lower(F.hex(packed["digest"])), packed["text"])


def hash_prefix_to_int(hex_digest: Column | str) -> Column:
    """Convert the first eight digits of a hex digest to an integer."""
    return F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("bigint")
