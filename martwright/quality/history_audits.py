"""Audit an SCD2 customer history for invalid versions and the orders they would double-count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import OPEN_END
from martwright.operators.history import CURRENT, END, START
from martwright.operators.keys import UNKNOWN_KEY
from martwright.operators.sequences import Sequences, max_after, max_before
from martwright.operators.timelines import Bounds, join_valid_versions
from martwright.plans.staging import latest_orders
from martwright.sources.feeds import LEGACY_CUSTOMERS, ORDERS, read_input
from martwright.sources.scratch import materialize


def find_interval_issues(history: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Return one row per SCD2 version and detected `issue`.

    Gaps and overlaps are measured against the maximum end time of the key's earlier versions.
    """
    start = F.col(START)
    end = F.col(END)
    is_current = F.col(CURRENT)
    versions = Sequences.of(
        history.select(key, surrogate_key, start, end, is_current),
        [key],
        [START, surrogate_key],
    ).add(
        reached=max_before(end),
        current_before=max_before(is_current),
        current_after=max_after(is_current),
    )
    is_last = F.col("current_after").isNull()
    checks = {
        "backward": end < start,
        "empty": end == start,
        "gap": start > F.col("reached"),
        "overlap": start < F.col("reached"),
        "wrong_flag": is_current != (end == F.lit(OPEN_END)),
        "extra_current": is_current & F.col("current_after"),
        "no_current": is_last & ~F.greatest(is_current, F.col("current_before")),
    }
    issue_col = F.explode(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return versions.rows.select(surrogate_key, issue_col.alias("issue"), key).where(
        F.col("issue").isNotNull()
    )


def audit_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the legacy customer history for invalid intervals and current flags before downstream use."""
    return find_interval_issues(
        read_input(spark, data_dir, LEGACY_CUSTOMERS), "customer_id", "customer_sk"
    )


def lookup_customer_versions(
    spark: SparkSession, data_dir: str, bounds: Bounds = "closed"
) -> DataFrame:
    """Join each order to all legacy customer versions valid on its date. Multiple matches double-count revenue."""
    orders = materialize(
        latest_orders(ORDERS.read(spark, data_dir), only=["customer_id"]).drop(
            "order_time"
        )
    )
    history = read_input(spark, data_dir, LEGACY_CUSTOMERS).select(
        "customer_id", "customer_sk", "state", START, END
    )
    joined_df = join_valid_versions(
        orders, history, "customer_id", "order_date", bounds
    )
    return joined_df.fillna({"customer_sk": UNKNOWN_KEY}).select(
        "order_id", "customer_sk", "order_date", "state", "matches"
    )
