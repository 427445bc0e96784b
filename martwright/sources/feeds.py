"""Warehouse inputs: four raw feeds, two legacy dimensions, erasure requests and a lookup table.

Each is stored in the data directory as `<name>.parquet`, either a single file or a directory of files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_number, parse_time
from martwright.operators.joins import union_all
from martwright.session import configure, run_concurrently
from martwright.sources.schemas import Columns, to_ddl, require_columns, text_columns

INGESTED_AT = "ingested_at"


# Cached because these expressions take hundreds of JVM calls to build and are needed on every load.
@cache
def _parse_time_column(column: str) -> Column:
    return parse_time(F.col(column))


@cache
def _parse_number_column(column: str, if_null: int | None, strict: bool) -> Column:
    return parse_number(F.col(column), if_null=if_null, strict=strict)


@dataclass(frozen=True)
class Feed:
    """A raw feed of nullable string columns followed by an ingestion timestamp."""

    subject: str
    texts: tuple[str, ...]
    identifiers: tuple[str, ...]
    time_column: str
    number_columns: tuple[str, ...] = ()
    zero_if_null: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the input table."""
        return f"bronze_{self.subject}"

    @property
    def row_key(self) -> str:
        """The column that identifies a row in reports."""
        return self.texts[0]

    @property
    def columns(self) -> Columns:
        """The declared schema."""
        return text_columns(*self.texts) | {INGESTED_AT: "timestamp"}

    def time(self) -> Column:
        """Return the parsed event time, or null if it is missing or unparseable."""
        return _parse_time_column(self.time_column)

    def number(self, column: str, *, strict: bool = False) -> Column:
        """Parse a numeric column as an exact decimal."""
        return _parse_number_column(
            column, 0 if column in self.zero_if_null else None, strict
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed with its declared schema. Raise `MissingColumnsError` if a declared column is missing."""
        require_columns(read_input(spark, data_dir, self.name), self.columns, self.name)
        return spark.read.schema(to_ddl(self.columns)).parquet(
            input_path(data_dir, self.name)
        )

    def stream(
        self, spark: SparkSession, data_dir: str, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream files from the feed's directory, oldest first, up to `max_batch_bytes` per micro-batch."""
        options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        reader = (
            configure(spark).readStream.schema(to_ddl(self.columns)).options(**options)
        )
        return reader.parquet(input_path(data_dir, self.name))


PRODUCTS = Feed(
    "products",
    texts=(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "cost_price",
        "list_price",
        "is_active",
        "last_update",
    ),
    identifiers=("product_id",),
    time_column="last_update",
    number_columns=("cost_price", "list_price"),
)
CUSTOMERS = Feed(
    "customers",
    texts=(
        "customer_id",
        "customer_name",
        "email",
        "city",
        "state",
        "last_update_date",
    ),
    identifiers=("customer_id",),
    time_column="last_update_date",
)
ORDERS = Feed(
    "orders",
    texts=("order_id", "customer_id", "order_date", "order_status", "total_amount"),
    identifiers=("order_id",),
    time_column="order_date",
    number_columns=("total_amount",),
)
ORDER_ITEMS = Feed(
    "order_items",
    texts=(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_amount",
        "promotion_id",
        "updated_at",
    ),
    identifiers=("order_item_id", "order_id", "product_id"),
    time_column="updated_at",
    number_columns=("quantity", "unit_price", "discount_amount"),
    zero_if_null=("discount_amount",),
)
FEEDS = (PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS)

LEGACY_CUSTOMERS = "legacy_customer_scd"
LEGACY_PRODUCTS = "legacy_product_dim"
ERASURE_REQUESTS = "erasure_requests"
STATE_NAMES = "state_names"


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a typed input table using the schema stored in its Parquet files."""
    return configure(spark).read.parquet(input_path(data_dir, table_name))


def union_feed_reports(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[Feed, DataFrame], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Run `report` on each feed and union the results, with the feed name in a leading `table_name` column."""

    def build_feed_report(feed: Feed) -> DataFrame:
        return report(feed, feed.read(spark, data_dir)).select(
            F.lit(feed.name).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, build_feed_report, feeds))
