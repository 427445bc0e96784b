"""End-to-end tests of two warehouse refreshes on a small retail dataset, with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from martwright.plans import layout
from martwright.plans.dimensions import calendar_days
from martwright.plans.facts import stale_facts, with_natural_keys
from martwright.plans.refresh import discard, refresh
from martwright.plans.reports import revenue_by_state_then
from martwright.plans.schedule import FIRST_LOAD, LAST_LOAD, SCHEDULE
from martwright.sources.files import Folder
from martwright.sources.warehouse import Warehouse
from tests.support import (
    customer,
    list_data_files,
    line,
    order,
    product,
    collect_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("shop"),
        bronze_products=[
            product("P1", "2023-01-01"),
            product("P1", "2024-03-01", list_price="3"),
            product("P0", "2024-03-01"),
        ],
        bronze_customers=[
            customer("C1", "sp ", "2024-01-05"),
            customer("C1", "RJ", "2024-03-10 15:00:00"),
            customer("late", "MG", "2024-03-20"),
        ],
        bronze_orders=[
            order("january", "2024-01-10"),
            order("too early", "2024-01-11", customer_id="late"),
            order("reissued", "2024-02-05"),
            order("redated", "2024-02-10"),
            order("redated", "2024-03-09"),
            order("moving day", "2024-03-10", order_status="cancelled"),
            order("anonymous", "2024-03-10", customer_id=None),
        ],
        bronze_order_items=[
            line("L1", "january", "2024-01-10"),
            line("L2", "too early", "2024-01-11"),
            line("L3", "reissued", "2024-02-05"),
            line("L3b", "reissued", "2024-03-01"),
            line("L4", "redated", "2024-02-10"),
            line(
                "L5",
                "moving day",
                "2024-03-10",
                quantity="3",
                unit_price="10,5",
                discount_amount="2",
            ),
            line("L6", "anonymous", "2024-03-10", product_id="unlisted"),
            line("L7", "no such order", "2024-03-10"),
        ],
    )


def refreshed(spark, shop):
    """Run both loads and return the warehouse along with the sales fact table's data files after each load."""
    warehouse = Warehouse.temporary(spark)
    files_per_load = []
    for load in SCHEDULE:
        refresh(warehouse, load, shop)
        files_per_load.append(list_data_files(warehouse.table(layout.FACT_SALES)))
    return warehouse, files_per_load


@pytest.fixture(scope="module")
def history_of_runs(spark, shop):
    return refreshed(spark, shop)


@pytest.fixture
def loaded(history_of_runs):
    return history_of_runs[0]


def contents(warehouse):
    return {spec.name: collect_rows(warehouse.read(spec)) for spec in layout.ALL_TABLES}


def get_customer_versions(warehouse, fact_spec):
    return dict(
        collect_rows(
            with_natural_keys(warehouse, warehouse.read(fact_spec)),
            "order_item_id",
            "version",
        )
    )


def test_sale_matches_one_customer_version_and_uses_new_version_on_change_date(loaded):
    assert get_customer_versions(loaded, layout.FACT_SALES) == {
        "L1": 1,
        "L2": None,
        "L3": 1,
        "L3b": 1,
        "L4": 1,
        "L5": 2,
        "L6": None,
    }


def test_current_fact_updates_customer_version_only_for_restated_sales(loaded):
    expected = {"L1": 1, "L2": None, "L3": 1, "L3b": 2, "L4": 2, "L5": 2, "L6": None}
    assert get_customer_versions(loaded, layout.FACT_SALES_CURRENT) == expected


def test_updated_product_keeps_its_surrogate_key(loaded):
    assert collect_rows(
        loaded.read(layout.DIM_PRODUCT), "product_sk", "nk_product_id", "list_price"
    ) == [(1, "P1", 3), (2, "P0", 2)]


def test_unknown_customer_is_inserted_once(loaded):
    customers = collect_rows(
        loaded.read(layout.DIM_CUSTOMER),
        "customer_sk",
        "nk_customer_id",
        "state",
        "row_hash",
    )
    assert [row[:3] for row in customers] == [
        (0, "_UNKNOWN_", None),
        (2, "C1", "RJ"),
        (3, "late", "MG"),
    ]
    assert (
        customers[0][3]
        == "c0f21e62b784a619f5627cbe77080e75652e5c4c5552be6ed3adf6c3968b8c1b"
    )


def test_published_reports_return_expected_totals(spark, loaded):
    assert collect_rows(spark.table(f"{loaded.prefix}gold.vw_vendas_diarias")) == [
        (date(2024, 1, 10), 10, 1),
        (date(2024, 1, 11), 10, 1),
        (date(2024, 2, 5), 20, 2),
        (date(2024, 3, 9), 10, 1),
        (date(2024, 3, 10), Decimal("39.50"), 4),
    ]
    by_current_state = collect_rows(
        spark.table(f"{loaded.prefix}gold.vw_receita_por_estado"),
        "state",
        "receita_liquida",
    )
    assert by_current_state == [(None, 10), (None, 10), ("RJ", Decimal("29.50"))]
    by_historical_state = collect_rows(
        revenue_by_state_then(loaded), "state", "receita_liquida"
    )
    assert by_historical_state == [
        *by_current_state,
        ("SP", 10),
        ("SP", 10),
        ("SP", 20),
    ]


def test_reissued_order_item_leaves_a_stale_fact(loaded):
    assert collect_rows(stale_facts(loaded)) == [("L3", "reissued", 20240205, 10)]


def test_last_refresh_is_idempotent(loaded, shop):
    assert all(
        merge.before == merge.after
        for merge in refresh(loaded.reopened(), LAST_LOAD, shop)
    )


def test_refresh_recovers_from_one_commit_failure_per_table(
    spark, loaded, shop, monkeypatch
):
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, FIRST_LOAD, shop)
    view = f"{warehouse.prefix}gold.vw_vendas_diarias"
    assert spark.table(view).count() == 4

    failed_paths = set()
    original_write_text = Folder.write_text

    def crash_before_first_commit(folder, name, text):
        if folder.path not in failed_paths:
            failed_paths.add(folder.path)
            raise InterruptedError
        original_write_text(folder, name, text)

    monkeypatch.setattr(Folder, "write_text", crash_before_first_commit)
    for _layer in ("bronze", "silver", "dimensions", "facts"):
        with pytest.raises(InterruptedError):
            refresh(warehouse.reopened(), LAST_LOAD, shop)
    refresh(warehouse.reopened(), LAST_LOAD, shop)
    assert len(failed_paths) == 14
    assert contents(warehouse.reopened()) == contents(loaded)
    assert spark.table(view).count() == 5


def test_discarding_missing_tables_does_not_raise(warehouse):
    discard(warehouse, layout.ALL_TABLES)
    assert not any(contents(warehouse).values())


@pytest.mark.parametrize(
    "spec", layout.SURROGATE_KEY_DEPENDENTS, ids=lambda spec: spec.name
)
def test_surrogate_key_table_cannot_be_discarded_without_its_dependents(loaded, spec):
    with pytest.raises(ValueError, match="wrong keys in .*fact_vendas"):
        discard(loaded, [spec])
    assert not loaded.read(spec).isEmpty()


def test_calendar_spans_order_dates_or_defaults_to_twelve_years(spark):
    orders_df = spark.createDataFrame(
        [(date(2024, 2, 28),), (date(2024, 3, 3),)], "order_date date"
    )
    calendar_rows = collect_rows(calendar_days(orders_df))
    assert len(calendar_rows) == 5
    assert calendar_rows[-1] == (
        20240303,
        20240303,
        date(2024, 3, 3),
        2024,
        1,
        3,
        3,
        7,
        "março",
        "domingo",
    )
    assert calendar_days(orders_df.limit(0)).count() == 4383
