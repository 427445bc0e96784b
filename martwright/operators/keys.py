"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.sequences import number_rows

# Reserved for facts whose dimension member is unknown. Never assigned to a real member.
UNKNOWN_KEY = 0


def get_max_surrogate_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum surrogate key in use, or `UNKNOWN_KEY` if none is greater."""
    return df.agg(F.greatest(F.max(key_col), F.lit(UNKNOWN_KEY))).first()[0]


def fill_surrogate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Assign consecutive surrogate keys, starting at `after + 1`, to rows without one, in the given order.

    The keys depend only on the row values, so they are deterministic across task retries and reruns.
    """
    if key_col not in df.columns:
        df = df.withColumn(key_col, F.lit(None).cast("bigint"))
    null_keys_first = number_rows(df, [F.col(key_col).isNotNull(), *order_by], "_place")
    return null_keys_first.withColumn(
        key_col, F.coalesce(key_col, F.col("_place") + after)
    ).drop("_place")
