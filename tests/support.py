"""Helpers for building small test inputs and comparing results. All names and addresses are synthetic."""

import tomllib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

MOMENT = pa.timestamp("us", "UTC")
MONEY = pa.decimal128(18, 2)

RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text(encoding="utf-8")
)


def _texts(column_names):
    return dict.fromkeys(column_names.split(), pa.string())


def _feed_schema(column_names):
    return _texts(column_names) | {"ingested_at": MOMENT}


SCHEMAS = {
    "bronze_products": _feed_schema(
        "product_id product_name category subcategory brand cost_price list_price is_active last_update"
    ),
    "bronze_customers": _feed_schema(
        "customer_id customer_name email city state last_update_date"
    ),
    "bronze_orders": _feed_schema(
        "order_id customer_id order_date order_status total_amount"
    ),
    "bronze_order_items": _feed_schema(
        "order_item_id order_id product_id quantity unit_price discount_amount promotion_id updated_at"
    ),
    "legacy_customer_scd": {"customer_sk": pa.int64()}
    | _texts("customer_id customer_name email city state")
    | {
        "effective_start": MOMENT,
        "effective_end": MOMENT,
        "is_current": pa.bool_(),
        "row_hash": pa.string(),
    },
    "legacy_product_dim": {"product_sk": pa.int64()}
    | _texts("nk_product_id product_name category subcategory brand")
    | {"cost_price": MONEY, "list_price": MONEY, "is_active": pa.string()}
    | {"last_update": MOMENT, "row_hash": pa.string()},
    "erasure_requests": {
        "request_id": pa.int64(),
        "customer_id": pa.string(),
        "requested_at": MOMENT,
    },
    "state_names": _texts("state_code state_name"),
    "part": {
        "p_partkey": pa.int64(),
        "p_size": pa.int32(),
        "p_retailprice": pa.float64(),
    }
    | _texts("p_name p_brand p_type"),
    "customer": {
        "c_custkey": pa.int64(),
        "c_name": pa.string(),
        "c_nationkey": pa.int32(),
    },
    "orders": dict.fromkeys(("o_orderkey", "o_custkey"), pa.int64())
    | {"o_totalprice": pa.float64(), "o_orderdate": pa.timestamp("us")},
    "lineitem": dict.fromkeys(("l_orderkey", "l_partkey", "l_suppkey"), pa.int64())
    | dict.fromkeys(("l_quantity", "l_extendedprice", "l_discount"), pa.float64())
    | {"l_linenumber": pa.int32(), "l_shipdate": pa.timestamp("us")},
}


def utc(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_inputs(data_dir, **tables):
    """Write every input table to `data_dir` as Parquet from lists of dicts. Missing columns are null."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.pop(name, []), pa.schema(columns)),
            f"{data_dir}/{name}.parquet",
        )
    assert not tables
    return str(data_dir)


def order(order_id, event_time, ingestion_time=None, **overrides):
    row = {
        "order_id": order_id,
        "customer_id": "C1",
        "order_date": event_time,
        "order_status": "shipped",
        "total_amount": "10",
    }
    return row | {"ingested_at": utc(ingestion_time or event_time)} | overrides


def line(order_item_id, order_id, event_time, ingestion_time=None, **overrides):
    row = {
        "order_item_id": order_item_id,
        "order_id": order_id,
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10",
    }
    return (
        row
        | {"updated_at": event_time, "ingested_at": utc(ingestion_time or event_time)}
        | overrides
    )


def customer(customer_id, state, event_time, ingestion_time=None, **overrides):
    row = {
        "customer_id": customer_id,
        "customer_name": "Ana",
        "email": "ana@mail.test",
        "city": "Vila",
        "state": state,
    }
    return (
        row
        | {
            "last_update_date": event_time,
            "ingested_at": utc(ingestion_time or event_time),
        }
        | overrides
    )


def product(product_id, event_time, ingestion_time=None, **overrides):
    row = {
        "product_id": product_id,
        "product_name": "Pen",
        "category": "Paper",
        "cost_price": "1",
        "list_price": "2",
    }
    return (
        row
        | {"last_update": event_time, "ingested_at": utc(ingestion_time or event_time)}
        | overrides
    )


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    df = df.select(*columns) if columns else df
    utc_columns = {
        name: F.col(name).cast("timestamp_ntz")
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return sorted(map(tuple, df.withColumns(utc_columns).collect()), key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, comparing floats approximately."""
    if not any(isinstance(value, float) for row in expected for value in row):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert (sorted(unexpected, key=repr)[:3], sorted(missing, key=repr)[:3]) == (
            [],
            [],
        )
        return
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def assert_shape(query_name, dtypes, rows):
    """Assert that a query result has the expected schema (column names, order and types) and unique keys."""
    assert ", ".join(map(" ".join, dtypes)) == " ".join(
        RESULT_SHAPES[query_name]["columns"].split()
    )
    if key_indices := [
        [column for column, _ in dtypes].index(key)
        for key in RESULT_SHAPES[query_name]["key"]
    ]:
        assert len({tuple(row[i] for i in key_indices) for row in rows}) == len(rows)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def to_local_path(path):
    """Convert a Hadoop path on the local file system to a `Path`."""
    return Path(urlparse(path).path)


def list_data_files(table):
    """Return a table's data file names, grouped by partition directory."""
    files_by_partition = {}
    for file in to_local_path(table.folder.path).rglob("*.parquet"):
        files_by_partition.setdefault(file.parent.name, set()).add(file.name)
    return files_by_partition
