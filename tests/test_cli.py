"""End-to-end CLI tests: generate dirty feeds from clean tables, load and validate a warehouse, and run reports."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.cli import main
from martwright.plans.layout import DIM_PRODUCT
from martwright.queries import QUERIES
from martwright.sources.feeds import FEEDS, PRODUCTS
from martwright.sources.warehouse import Warehouse
from tests.support import line, order, collect_rows


@pytest.fixture(scope="module")
def feeds(spark, data_root, tmp_path_factory):
    feeds_dir = str(tmp_path_factory.mktemp("feeds"))
    assert (
        main(["generate", "--data", f"{data_root}/sf0.001", "--output", feeds_dir]) == 0
    )
    return feeds_dir


def read_product_ids(spark, feeds_dir):
    return collect_rows(PRODUCTS.read(spark, feeds_dir).select("product_id").distinct())


def test_generated_feeds_load_into_valid_warehouse(spark, feeds, tmp_path, capsys):
    assert [feed.read(spark, feeds).count() for feed in FEEDS] == [203, 165, 1538, 6311]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    for as_of in ("2001-07-01T12:00", "2001-08-01T12:00"):
        assert (
            main(["refresh", "--data", feeds, "--as-of", as_of, *warehouse_args]) == 0
        )
    assert "fact_vendas_current" in capsys.readouterr().out
    assert spark.table("cli_gold.dim_cliente_scd").where("version = 2").count() == 9
    assert main(["check", *warehouse_args]) == 0

    main(
        ["report", "daily-sales", "--output", str(tmp_path / "report"), *warehouse_args]
    )
    assert (
        spark.read.parquet(str(tmp_path / "report"))
        .where("data >= '2001-06-02'")
        .count()
        == 27
    )

    capsys.readouterr()
    main(["unused", *warehouse_args])
    assert "/_work/silver.dim_customer_scd/" in capsys.readouterr().out

    assert main(["repair", "retire-stale", *warehouse_args]) == 0
    assert main(["publish", "--to", str(tmp_path / "published"), *warehouse_args]) == 0
    published_df = spark.read.parquet(str(tmp_path / "published" / "dim_produto"))
    assert collect_rows(published_df, "nk_product_id") == read_product_ids(spark, feeds)

    products = Warehouse(spark, str(tmp_path / "warehouse"), "cli_").table(DIM_PRODUCT)
    products.append(products.read().limit(1).withColumn("nk_product_id", F.lit("twin")))
    assert main(["check", *warehouse_args]) == 1


def test_check_fails_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["check", "--warehouse", str(tmp_path / "typo")])
    assert not (tmp_path / "typo").exists()


def test_stream_rerun_is_idempotent(spark, feeds, tmp_path):
    for _ in range(2):
        main(
            [
                "stream",
                "first-deliveries",
                "--data",
                feeds,
                "--warehouse",
                str(tmp_path),
                "--prefix",
                "cli_stream_",
            ]
        )
    assert spark.table("cli_stream_bronze.order_messages").count() == 1538


def test_complete_until_flushes_remaining_unmatched_lines(spark, inputs, tmp_path):
    input_dir = inputs(
        bronze_order_items=[line("L1", "O1", "2024-01-01")],
        bronze_orders=[order("O2", "2024-01-01")],
    )
    for feed in FEEDS:
        feed.read(spark, input_dir).write.parquet(
            str(tmp_path / f"{feed.name}.parquet")
        )
    command = [
        "stream",
        "pair-lines",
        "--data",
        str(tmp_path),
        "--warehouse",
        str(tmp_path / "shop"),
        "--salts",
        "2",
    ]

    def read_order_item_ids():
        return collect_rows(
            spark.read.parquet(str(tmp_path / "shop/silver/lines_with_header")),
            "order_item_id",
        )

    main(command)
    assert read_order_item_ids() == []
    main([*command, "--complete-until", "2024-02-01"])
    assert read_order_item_ids() == [("L1",)]


def test_query_writes_tables_to_given_warehouse(spark, feeds, tmp_path):
    main(
        [
            "query",
            "load_products_clean",
            "--data",
            feeds,
            "--warehouse",
            str(tmp_path),
            "--prefix",
            "cli_query_",
        ]
    )
    products_df = spark.read.parquet(str(tmp_path / "silver" / "products_clean"))
    assert collect_rows(products_df, "product_id") == read_product_ids(spark, feeds)
    with pytest.raises(SystemExit, match="stores no table"):
        main(
            [
                "query",
                "profile_order_status",
                "--data",
                feeds,
                "--warehouse",
                str(tmp_path),
            ]
        )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in documentation] == []


def test_queries_are_listed_and_run_by_name(feeds, capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in QUERIES)
    main(["query", "profile_order_status", "--data", feeds])
    assert "shipped" in capsys.readouterr().out
