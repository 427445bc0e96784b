"""Validate raw rows and quarantine invalid ones for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.feeds import INGESTED_AT, FEEDS, Feed, union_feed_reports
from martwright.sources.schemas import text_columns
from martwright.sources.tables import Partitioning, TableSpec
from martwright.sources.warehouse import Warehouse

_FAILURE_COLUMNS = text_columns("reason", "column_name", "raw_value")

# Each feed's rows are stored with any failure details, partitioned by validation outcome.
ACCEPTED, QUARANTINED = 0, 1
_BY_OUTCOME = Partitioning(
    "quarantined", lambda: F.col("reason").isNotNull().cast("int")
)
CHECKED_TABLES = {
    feed: TableSpec(
        "checked",
        feed.subject,
        feed.columns | _FAILURE_COLUMNS,
        partitioning=_BY_OUTCOME,
    )
    for feed in FEEDS
}


def first_failure(feed: Feed) -> Column:
    """Return a struct with the reason, column and raw value of a row's first failed check, or null if all pass.

    Keys are checked first, then the timestamp, then numeric columns. Empty-string keys and null numbers are valid.
    """
    checks = [("null_key", name, F.col(name).isNull()) for name in feed.identifiers]
    checks += [("bad_time", feed.time_column, feed.time().isNull())]
    checks += [
        ("bad_number", name, F.col(name).isNotNull() & feed.number(name).isNull())
        for name in feed.number_columns
    ]

    def build_failure_struct(reason: str, column: str) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("raw_value"),
        )

    return F.coalesce(
        *(
            F.when(failed, build_failure_struct(reason, column))
            for reason, column, failed in checks
        )
    )


def quarantine_invalid_rows(
    warehouse: Warehouse, feed: Feed, raw_df: DataFrame
) -> DataFrame:
    """Write each row as accepted or quarantined, preserving its raw values, and return the quarantined rows."""
    table = warehouse.table(CHECKED_TABLES[feed])
    table.replace(raw_df.select("*", F.inline(F.array(first_failure(feed)))))
    return table.read(lambda outcome: outcome == QUARANTINED)


def quarantine_bronze_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all four feeds, and list the rows quarantined for a null key or an unparseable timestamp or number."""
    warehouse = warehouse or Warehouse.temporary(spark)

    def validate_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
        return quarantine_invalid_rows(warehouse, feed, raw_df).select(
            F.col(feed.row_key).alias("row_key"), *_FAILURE_COLUMNS, INGESTED_AT
        )

    return union_feed_reports(spark, data_dir, validate_feed)
