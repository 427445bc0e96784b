"""Point-in-time (as-of) lookups at day granularity.

Joining facts to versions directly compares every fact with every version of the same key. Here versions are
first reduced to a timeline of non-overlapping date intervals. A key has at most one interval per calendar
day regardless of its version count, so the work per fact is bounded and no fact can match twice.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import OPEN_END
from martwright.operators.history import END, START
from martwright.operators.joins import bloom_semi_join, bloom_anti_join, skew_join

# Whether a version's end date is inclusive ("closed") or exclusive ("half_open").
Bounds = Literal["closed", "half_open"]

FIRST_DAY = "_first_day"
LAST_DAY = "_last_day"

_END_OFFSET_DAYS = {"closed": 0, "half_open": 1}
# Keys with at most this many versions have their timeline computed from an array in a single row.
_MAX_COLLECTED_VERSIONS = 20


def _with_days(history: DataFrame, bounds: Bounds) -> DataFrame:
    """Add each version's first and last valid day, dropping versions whose range is empty."""
    range_cols = {
        FIRST_DAY: F.to_date(START),
        LAST_DAY: F.date_sub(END, _END_OFFSET_DAYS[bounds]),
    }
    return history.withColumns(range_cols).where(F.col(FIRST_DAY) <= F.col(LAST_DAY))


def _covers(date_col: str) -> Column:
    return F.col(date_col).between(F.col(FIRST_DAY), F.col(LAST_DAY))


def build_step_timeline(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Build a timeline where each record is valid until the key's next one. Expects at most one per key and day."""
    next_day = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    last_day = F.coalesce(F.date_sub(next_day, 1), F.lit(OPEN_END.date()))
    return df.withColumn(LAST_DAY, last_day).withColumnRenamed(date_col, FIRST_DAY)


def build_version_timeline(
    history: DataFrame,
    key: str,
    surrogate_key: str,
    bounds: Bounds,
    rank: str | None = None,
) -> DataFrame:
    """Build a timeline of the surrogate key valid on each day. Tolerates gaps, overlaps and other history defects.

    Where versions overlap, the highest `rank` is selected. `rank` defaults to the surrogate key.
    """
    ranked = (
        _with_days(history, bounds)
        .where(F.col(key).isNotNull())
        .withColumn("_rank", F.col(rank or surrogate_key))
    )
    hot_keys = (
        ranked.groupBy(key)
        .count()
        .where(F.col("count") > _MAX_COLLECTED_VERSIONS)
        .select(key)
    )
    short_timelines = _build_short_timelines(
        bloom_anti_join(ranked, hot_keys), key, surrogate_key
    )
    return short_timelines.unionByName(
        _build_long_timelines(bloom_semi_join(ranked, hot_keys), key, surrogate_key)
    )


def _build_short_timelines(
    ranked: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Build timelines in a single shuffle, for keys with few enough versions to collect into an array."""
    collected = ranked.groupBy(key).agg(
        F.collect_list(F.struct("_rank", surrogate_key, FIRST_DAY, LAST_DAY)).alias(
            "_spans"
        )
    )
    exclusive_ends = F.transform("_spans", lambda span: F.date_add(span[LAST_DAY], 1))
    boundaries = collected.withColumn(
        "_days", F.sort_array(F.array_union(F.col("_spans")[FIRST_DAY], exclusive_ends))
    )
    intervals = boundaries.select(
        "*", F.posexplode_outer("_days").alias("_place", "_from")
    )
    top_version = F.array_max(
        F.filter(
            "_spans",
            lambda span: F.col("_from").between(span[FIRST_DAY], span[LAST_DAY]),
        )
    )
    return (
        intervals.withColumn("_best", top_version)
        .where(F.col("_best").isNotNull())
        .select(
            key,
            F.col("_from").alias(FIRST_DAY),
            F.date_sub(F.get("_days", F.col("_place") + 1), 1).alias(LAST_DAY),
            F.when(
                F.col("_best._rank").isNotNull(), F.col("_best")[surrogate_key]
            ).alias(surrogate_key),
        )
    )


def _build_long_timelines(ranked: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Build equivalent timelines for hot keys, using joins to spread each key's versions across tasks."""
    top_surrogate = F.max_by(surrogate_key, "_rank").alias(surrogate_key)
    spans = ranked.groupBy(key, FIRST_DAY, LAST_DAY).agg(
        top_surrogate, F.max("_rank").alias("_rank")
    )
    boundaries = spans.select(
        key, F.explode(F.array(FIRST_DAY, F.date_add(LAST_DAY, 1))).alias("_day")
    ).distinct()
    intervals = build_step_timeline(boundaries, key, "_day").withColumnsRenamed(
        {FIRST_DAY: "_from", LAST_DAY: "_to"}
    )
    return (
        skew_join(intervals, spans, [key], where=_covers("_from"))
        .groupBy(key, F.col("_from").alias(FIRST_DAY), F.col("_to").alias(LAST_DAY))
        .agg(top_surrogate)
    )


def lookup_as_of(
    df: DataFrame, timeline: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join the timeline's columns as of each row's key and date. Unmatched rows get nulls."""
    return skew_join(df, timeline, [key], "left", where=_covers(date_col)).drop(
        FIRST_DAY, LAST_DAY
    )


def join_valid_versions(
    df: DataFrame, history: DataFrame, key: str, date_col: str, bounds: Bounds
) -> DataFrame:
    """Join each row to every version valid on its date, with the match count in `matches`.

    An unmatched row appears once, with nulls and 0 matches. The range join uses only distinct dates and validity
    ranges; rows and versions are then attached with equi-joins. `df` is scanned several times.
    """
    versions = _with_days(history, bounds)
    spans = versions.groupBy(key, FIRST_DAY, LAST_DAY).agg(
        F.count("*").alias("matches")
    )
    matched_spans = skew_join(
        df.select(key, date_col).distinct(), spans, [key], where=_covers(date_col)
    )
    match_counts = matched_spans.withColumn(
        "matches", F.sum("matches").over(Window.partitionBy(key, date_col))
    )
    valid_versions = skew_join(match_counts, versions, [key, FIRST_DAY, LAST_DAY]).drop(
        FIRST_DAY, LAST_DAY
    )
    # Avoid a single outer join: Spark could split a date that is skewed in rows, but not one skewed in versions.
    unmatched = skew_join(df, matched_spans, [key, date_col], "left_anti").withColumn(
        "matches", F.lit(0)
    )
    return skew_join(df, valid_versions, [key, date_col]).unionByName(
        unmatched, allowMissingColumns=True
    )
