"""Customer distribution by state and migration between states."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start, calendar_months_between
from martwright.functions.text import fold_accents, normalize_code
from martwright.operators.dedup import latest_per_key
from martwright.operators.history import END, START
from martwright.operators.joins import lookup
from martwright.operators.sequences import previous_value
from martwright.plans.histories import customer_states
from martwright.plans.staging import get_latest_customers, parse_customers
from martwright.sources.feeds import (
    CUSTOMERS,
    LEGACY_CUSTOMERS,
    STATE_NAMES,
    read_input,
)

# First and last months fully covered by the legacy history.
LEGACY_MONTH_RANGE = (date(2019, 7, 1), date(2024, 1, 1))


def count_state_moves(raw_customers: DataFrame) -> DataFrame:
    """Count moves and distinct customers per month and state pair, skipping records without a state."""
    state = F.col("state")
    state_history = (
        customer_states(raw_customers)
        .where(state != "")
        .add(from_state=previous_value(state))
        .rows
    )
    return (
        state_history.where(F.col("from_state") != state)
        .groupBy(
            month_start(START).alias("month_start"),
            "from_state",
            state.alias("to_state"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def build_state_snapshots(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers per state at each month start, and those new to the state since the previous month's snapshot.

    When validity intervals overlap, the version with the highest surrogate key is used.
    """
    start_month = F.lit(first_month.replace(day=1))

    def get_snapshot_index_at_or_after(ts_col: str) -> Column:
        return calendar_months_between(start_month, ts_col) + (
            F.col(ts_col) > F.date_trunc("month", ts_col)
        ).cast("int")

    first_index = F.greatest(get_snapshot_index_at_or_after(START), F.lit(0))
    last_index = F.least(
        get_snapshot_index_at_or_after(END) - 1,
        calendar_months_between(start_month, F.lit(last_month)),
    )
    snapshot_versions = history.where(first_index <= last_index).select(
        "customer_id",
        "customer_sk",
        normalize_code("state").alias("state"),
        F.explode(F.sequence(first_index, last_index)).alias("snapshot"),
    )
    deduplicated = latest_per_key(
        snapshot_versions, ["customer_id", "snapshot"], ["customer_sk"]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot")
    stayed_in_state = (F.lag("snapshot").over(customer_window) + 1).eqNullSafe(
        F.col("snapshot")
    )
    stayed_in_state &= F.lag("state").over(customer_window).eqNullSafe(F.col("state"))
    return (
        deduplicated.withColumn("stayed", stayed_in_state)
        .groupBy(F.add_months(start_month, "snapshot").alias("snapshot_date"), "state")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(~F.col("stayed")).alias("entered"),
        )
    )


def match_state_codes(distinct_states: DataFrame, state_names: DataFrame) -> DataFrame:
    """Map each distinct `state` to its `state_code`, setting `matched_by` to code, name, unknown or missing."""
    aliases = state_names.selectExpr(
        "state_code", "state_code AS code", "state_name AS name"
    ).unpivot(["state_code"], ["code", "name"], "matched_by", "alias")
    # 'code' sorts before 'name', so min() prefers a code match and breaks ties by the smallest state code.
    best_matches = aliases.groupBy(fold_accents("alias").alias("folded")).agg(
        F.min(F.struct("matched_by", "state_code")).alias("best")
    )
    joined = distinct_states.withColumn("folded", fold_accents("state")).join(
        best_matches, "folded", "left"
    )
    unmatched_reason = F.when(F.col("folded") != "", "unknown").otherwise("missing")
    return joined.select(
        "state",
        "best.state_code",
        F.coalesce("best.matched_by", unmatched_reason).alias("matched_by"),
    )


def customer_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer moves between states, using every dated record in the feed."""
    return count_state_moves(CUSTOMERS.read(spark, data_dir))


def monthly_customer_snapshots(
    spark: SparkSession, data_dir: str, months: tuple[date, date] = LEGACY_MONTH_RANGE
) -> DataFrame:
    """Count legacy customers per state and month, so charts do not need to handle validity intervals."""
    return build_state_snapshots(read_input(spark, data_dir, LEGACY_CUSTOMERS), *months)


def conform_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's state to a state code, matching by code or name and ignoring accents."""
    raw = CUSTOMERS.read(spark, data_dir)
    codes = match_state_codes(
        parse_customers(raw).select("state").distinct(),
        read_input(spark, data_dir, STATE_NAMES),
    )
    return lookup(
        get_latest_customers(raw).select("customer_id", "state"),
        codes,
        "state",
        {"matched_by": "missing"},
    )
