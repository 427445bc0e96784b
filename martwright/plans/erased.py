"""Suppression list of erased customers, whose PII must stay out of the warehouse even if the feeds resend it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import sparse_join, lookup
from martwright.plans.layout import SILVER
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse

PERSONAL_ATTRIBUTES = ("customer_name", "email", "city")
ERASED_CUSTOMERS = TableSpec(
    SILVER, "erased_customers", {"customer_id": "string"}, key=("customer_id",)
)


def mark_erased(
    warehouse: Warehouse, df: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Add an `erased` flag for the customer in column `key`. Stored rows of non-erased customers are not shuffled."""
    erased = warehouse.read(ERASED_CUSTOMERS).select(
        F.col("customer_id").alias(key), F.lit(True).alias("erased")
    )
    if df.isStreaming:
        return lookup(df, erased, key, {"erased": False})
    return sparse_join(df, erased, [key], "left").select(
        *df.columns, F.col("erased").isNotNull().alias("erased")
    )


def nullify_erased_pii(df: DataFrame) -> DataFrame:
    """Set the PII columns to null in rows flagged as `erased`."""
    return df.withColumns(
        {name: F.when(~F.col("erased"), F.col(name)) for name in PERSONAL_ATTRIBUTES}
    )


def redact_erased_customers(
    warehouse: Warehouse, raw_customers: DataFrame
) -> DataFrame:
    """Null out the PII of erased customers in raw customer records."""
    if not warehouse.has(ERASED_CUSTOMERS):
        return raw_customers
    return nullify_erased_pii(mark_erased(warehouse, raw_customers)).drop("erased")
