"""Row selection for loads: null-key filtering, lookback windows and deduplication to the latest row per key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. An empty string is a valid key."""
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    return rows


def filter_lookback_window(
    rows: DataFrame, time_col: str, since: date | None, *, keep_undated: bool = False
) -> DataFrame:
    """Keep rows dated at or after midnight of `since`, with no upper bound. If it is `None`, keep all dated rows."""
    if since is None:
        return rows if keep_undated else rows.where(F.col(time_col).isNotNull())
    in_window = F.col(time_col) >= F.lit(since)
    return rows.where(F.coalesce(in_window, F.lit(True)) if keep_undated else in_window)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per key by the `order_by` columns, with nulls ranked lowest.

    The remaining columns break ties, so the result never depends on row order. Each input partition is
    partially aggregated before the shuffle, so a skewed key costs no more than any other.

    `value_cols` lists the columns to return alongside the keys. Tie-breakers that rank after all of them cannot
    affect the result and are pruned from the scan, an optimization Spark cannot infer by itself.
    """
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in keys and name not in order_by),
    ]
    output_cols = rows.columns if value_cols is None else [*keys, *value_cols]
    if value_cols is not None:
        sort_cols = sort_cols[: max(map(sort_cols.index, value_cols), default=0) + 1]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_winner"))
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in output_cols)
    )
