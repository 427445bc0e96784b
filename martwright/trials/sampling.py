"""Sample the feeds while preserving referential integrity across customers, orders, order items and products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.hashing import hash_prefix_to_int
from martwright.operators.joins import skew_join, union_all
from martwright.operators.profiling import value_counts
from martwright.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
    input_path,
)
from martwright.sources.scratch import create_scratch_folder


def is_sampled(key: Column | str, one_in: int) -> Column:
    """Return whether a key is sampled. Only the key is hashed, so the result is consistent across runs and tables."""
    return hash_prefix_to_int(F.sha2(key, 256)) % one_in == 0


def _semi_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    return skew_join(
        left_df, right_df.select(join_key).distinct(), [join_key], "left_semi"
    )


def write_customer_sample(
    spark: SparkSession, data_dir: str, sample_dir: str, one_in: int
) -> dict[Feed, DataFrame]:
    """Write the sampled feeds to `sample_dir` for use as a data directory. The feeds must not already exist."""

    def write_feed(feed: Feed, df: DataFrame) -> DataFrame:
        path = input_path(sample_dir, feed.name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    in_sample = is_sampled("customer_id", one_in)
    all_orders_df = ORDERS.read(spark, data_dir)
    customers_df = write_feed(
        CUSTOMERS, CUSTOMERS.read(spark, data_dir).where(in_sample)
    )
    orders_df = write_feed(
        ORDERS, _semi_join(all_orders_df, all_orders_df.where(in_sample), "order_id")
    )
    order_items_df = write_feed(
        ORDER_ITEMS,
        _semi_join(ORDER_ITEMS.read(spark, data_dir), orders_df, "order_id"),
    )
    products_df = write_feed(
        PRODUCTS,
        _semi_join(PRODUCTS.read(spark, data_dir), order_items_df, "product_id"),
    )
    return {
        CUSTOMERS: customers_df,
        ORDERS: orders_df,
        ORDER_ITEMS: order_items_df,
        PRODUCTS: products_df,
    }


def sample_customer_slice(
    spark: SparkSession, data_dir: str, sample_dir: str | None = None, one_in: int = 10
) -> DataFrame:
    """Write a sample of customers (10% by default) with their related records and return its row counts per key."""
    sampled_dfs = write_customer_sample(
        spark, data_dir, sample_dir or create_scratch_folder(spark, "sample"), one_in
    )
    keys_df = union_all(
        df.select(
            F.lit(feed.name).alias("table_name"), F.col(feed.row_key).alias("key_value")
        )
        for feed, df in sampled_dfs.items()
    )
    return value_counts(keys_df, ["table_name", "key_value"])
