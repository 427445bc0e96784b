from dataclasses import replace
from itertools import count
from types import SimpleNamespace

import pytest

from martwright.operators.merge import DuplicateKeyError
from martwright.sources import tables
from martwright.sources.feeds import ORDERS
from martwright.sources.files import Folder
from martwright.sources.merges import (
    backfill_hashes,
    insert_into,
    summarize_merges,
    upsert_into,
)
from martwright.sources.schemas import MissingColumnsError, to_ddl
from martwright.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
    scratch_scope,
)
from martwright.sources.tables import Partitioning, TableSpec, UnfinishedWriteError
from martwright.sources.warehouse import Warehouse
from tests.support import list_data_files, to_local_path, collect_rows

UNPARTITIONED_SPEC = TableSpec(
    "silver",
    "plain",
    {"key": "string", "day": "int", "row_hash": "string"},
    key=("key",),
)
PARTITIONED_SPEC = replace(
    UNPARTITIONED_SPEC, name="by_day", partitioning=Partitioning("day", clustered=True)
)
parametrize_layouts = pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, to_ddl(UNPARTITIONED_SPEC.columns))


def read_from_catalog(table):
    return collect_rows(table.spark.table(table.name), *table.spec.columns)


@parametrize_layouts
def test_missing_table_is_created_empty_with_declared_schema(warehouse, spec):
    table = warehouse.table(spec)
    assert (
        dict(table.read().dtypes)
        == dict(warehouse.spark.table(table.name).dtypes)
        == spec.columns
    )
    assert collect_rows(table.read()) == read_from_catalog(table) == []


@parametrize_layouts
def test_writes_are_visible_to_catalog_and_parquet_readers(
    spark, warehouse, frame, spec
):
    table = warehouse.table(spec)
    table.replace(frame(("a", 1, "x"), ("b", 2, "x")))
    assert read_from_catalog(table) == [("a", 1, "x"), ("b", 2, "x")]
    table.replace(table.read().where("key = 'b'"))
    files_before = list_data_files(table)
    table.append(frame(("b", 2, "x"), ("c", 3, "x")))
    assert (
        read_from_catalog(table)
        == collect_rows(warehouse.reopened().read(spec))
        == [("b", 2, "x"), ("b", 2, "x"), ("c", 3, "x")]
    )
    assert collect_rows(
        spark.read.parquet(table.folder.path), *spec.columns
    ) == read_from_catalog(table)
    assert all(
        names < list_data_files(table)[folder] for folder, names in files_before.items()
    )


@parametrize_layouts
def test_new_catalog_registers_tables_from_storage(spark, tmp_path, frame, spec):
    root = str(tmp_path / "it's a warehouse")
    Warehouse(spark, root, f"writer_{spec.name}_").table(spec).replace(
        frame(("a", 1, "x"))
    )
    assert read_from_catalog(
        Warehouse(spark, root, f"reader_{spec.name}_").table(spec)
    ) == [("a", 1, "x")]


def test_upsert_rewrites_only_affected_partitions_and_drops_empty_ones(
    warehouse, frame
):
    table = warehouse.table(PARTITIONED_SPEC)
    upsert_into(
        table,
        frame(
            ("stays", 1, "x"),
            ("leaves", 2, "x"),
            ("changes", 3, "x"),
            ("bystander", 3, "x"),
        ),
    )
    unaffected_files = list_data_files(table)["day=1"]

    merge = upsert_into(
        table,
        frame(
            ("stays", 1, "x"), ("leaves", 4, "y"), ("changes", 3, "y"), ("new", 4, "y")
        ),
    )
    assert read_from_catalog(table) == [
        ("bystander", 3, "x"),
        ("changes", 3, "y"),
        ("leaves", 4, "y"),
        ("new", 4, "y"),
        ("stays", 1, "x"),
    ]
    assert collect_rows(summarize_merges([merge])) == [("by_day", 1, 2, 5)]
    assert collect_rows(warehouse.spark.sql(f"SHOW PARTITIONS {table.name}")) == [
        ("day=1",),
        ("day=3",),
        ("day=4",),
    ]
    assert (
        list_data_files(table).keys() == {"day=1", "day=3", "day=4"}
        and list_data_files(table)["day=1"] == unaffected_files
    )


def test_rewritten_partition_stays_registered_in_catalog(warehouse, frame, monkeypatch):
    table = warehouse.table(PARTITIONED_SPEC)
    alter_statements = []
    table.replace(frame(("a", 1, "x")))
    monkeypatch.setattr(table._entry, "_alter", alter_statements.append)
    upsert_into(table, frame(("a", 1, "y")))
    assert alter_statements == [] and read_from_catalog(table) == [("a", 1, "y")]


def test_upsert_moves_row_from_partition_older_than_merge_window(warehouse, frame):
    table = warehouse.table(PARTITIONED_SPEC)
    upsert_into(table, frame(("old", 1, "x"), ("moves", 1, "x"), ("recent", 5, "x")))
    merge = upsert_into(
        table, frame(("moves", 6, "y"), ("recent", 5, "x")), first_partition=5
    )
    assert collect_rows(merge.outcome(), "key", "day", "_action") == [
        ("moves", 6, "update"),
        ("old", 1, None),
        ("recent", 5, None),
    ]


@parametrize_layouts
@pytest.mark.parametrize("merge", [upsert_into, insert_into])
def test_merge_without_changes_writes_nothing(warehouse, frame, spec, merge):
    table = warehouse.table(spec)
    first_merge = merge(table, frame(("a", 1, "x")))
    assert collect_rows(summarize_merges([merge(table, frame(("a", 1, "x")))])) == [
        (spec.name, 0, 0, 1)
    ]
    assert table.stamp == first_merge.after and table.unused_paths() == []


def test_invalid_writes_are_rejected_and_leave_table_unchanged(warehouse, frame):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(frame(("a", 1, "x")))
    with pytest.raises(DuplicateKeyError):
        upsert_into(table, frame(("b", 1, "x"), ("b", 2, "y")))
    with pytest.raises(ValueError, match="null day"):
        table.replace(frame(("b", None, "x")))
    with pytest.raises(PermissionError, match="reading only"):
        Warehouse(
            warehouse.spark, warehouse.root, warehouse.prefix, read_only=True
        ).table(PARTITIONED_SPEC).discard()
    assert table.unused_paths() == []
    assert (
        read_from_catalog(table)
        == collect_rows(warehouse.reopened().read(PARTITIONED_SPEC))
        == [("a", 1, "x")]
    )


def test_write_without_commit_marker_is_not_visible(warehouse, frame, monkeypatch):
    def crash(*_):
        raise InterruptedError

    warehouse.store(UNPARTITIONED_SPEC, frame(("a", 1, "x")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", crash)
        warehouse.store(UNPARTITIONED_SPEC, frame(("half", 2, "x")))
    reopened = warehouse.reopened().table(UNPARTITIONED_SPEC)
    assert (
        collect_rows(reopened.read()) == read_from_catalog(reopened) == [("a", 1, "x")]
    )
    assert len(reopened.unused_paths()) == 1
    reopened.append(frame(("b", 2, "x")))
    assert collect_rows(warehouse.read(UNPARTITIONED_SPEC)) == [
        ("a", 1, "x"),
        ("b", 2, "x"),
    ]


@parametrize_layouts
def test_next_writer_completes_write_interrupted_at_any_rename(
    spark, frame, spec, monkeypatch
):
    original_move = Folder.move
    for crash_index in count():
        warehouse, rename_counter = Warehouse.temporary(spark), count()
        table = warehouse.table(spec)
        table.replace(frame(("stays", 1, "x"), ("leaves", 2, "x"), ("changes", 3, "x")))

        def move_or_crash(
            *args, rename_counter=rename_counter, crash_index=crash_index
        ):
            if next(rename_counter) == crash_index:
                raise InterruptedError
            original_move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move", move_or_crash)
            try:
                upsert_into(
                    table,
                    frame(("leaves", 1, "y"), ("changes", 3, "y")),
                    known_unique=True,
                )
                break
            except InterruptedError:
                pass
        with pytest.raises(UnfinishedWriteError):
            Warehouse(spark, warehouse.root, warehouse.prefix, read_only=True).read(
                spec
            )
        assert read_from_catalog(warehouse.reopened().table(spec)) == [
            ("changes", 3, "y"),
            ("leaves", 1, "y"),
            ("stays", 1, "x"),
        ]
    assert crash_index >= 3


def test_long_lived_warehouse_sees_writes_from_other_instances(warehouse, frame):
    assert collect_rows(warehouse.read(UNPARTITIONED_SPEC)) == []
    for day in range(6):
        warehouse.reopened().store(UNPARTITIONED_SPEC, frame(("a", day, "x")))
    assert (
        collect_rows(warehouse.read(UNPARTITIONED_SPEC))
        == read_from_catalog(warehouse.table(UNPARTITIONED_SPEC))
        == [("a", 5, "x")]
    )


def test_rejects_table_name_registered_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.table(UNPARTITIONED_SPEC)
    with pytest.raises(ValueError, match="stored somewhere else"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).table(UNPARTITIONED_SPEC)


def test_backfills_hashes_for_rows_that_predate_the_hash_column(warehouse, frame):
    warehouse.table(
        replace(UNPARTITIONED_SPEC, columns={"key": "string", "day": "int"})
    ).replace(frame(("a", 1, None)))
    table = warehouse.reopened().table(UNPARTITIONED_SPEC)
    backfill_hashes(table, ["key"])
    stamp_after_backfill = table.stamp
    backfill_hashes(table, ["key"])
    assert table.stamp == stamp_after_backfill
    assert [len(row_hash) for *_, row_hash in read_from_catalog(table)] == [64]


def test_only_files_written_by_current_run_are_deleted(warehouse, frame, monkeypatch):
    warehouse.store(PARTITIONED_SPEC, frame(("a", 1, "x"), ("b", 2, "x")))
    previous_run_files = set().union(
        *list_data_files(warehouse.table(PARTITIONED_SPEC)).values()
    )
    monkeypatch.setattr(tables, "_OWN_PARTITIONS", {})
    table = warehouse.reopened().table(PARTITIONED_SPEC)
    table.append(frame(("beside b", 2, "x"), ("c", 3, "x")))
    current_run_files = list_data_files(table)["day=3"]

    table.discard()
    table.replace(frame(("d", 4, "x")))
    assert collect_rows(warehouse.spark.sql(f"SHOW PARTITIONS {table.name}")) == [
        ("day=4",)
    ]
    assert list_data_files(table).keys() == {"day=4"}
    retained_files = {
        file.name
        for path in table.unused_paths()
        for file in to_local_path(path).rglob("*.parquet")
    }
    assert previous_run_files <= retained_files
    assert not [
        file
        for file in to_local_path(warehouse.root).rglob("day=3/*")
        if file.name in current_run_files
    ]
    with pytest.raises(PermissionError):
        table.folder.remove("day=4")


def test_run_deletes_its_own_superseded_partitions(warehouse, frame):
    table = warehouse.table(PARTITIONED_SPEC)
    table.replace(frame(("a", 1, "x"), ("b", 2, "x")))
    for row_hash in "yz":
        upsert_into(table, frame(("b", 2, row_hash)))
    assert table.unused_paths() == []
    assert len(list(to_local_path(warehouse.root).rglob("*.parquet"))) == 2


def test_scratch_uses_shared_root_and_scope_deletes_only_its_own_files(spark):
    unscoped_dir = create_scratch_folder(spark, "test")
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
        assert scoped_files and all(
            to_local_path(file).exists() for file in scoped_files
        )
    assert not any(to_local_path(file).exists() for file in scoped_files)
    assert to_local_path(unscoped_dir).exists() and to_local_path(
        unscoped_dir
    ).parent == to_local_path(Folder(spark, get_scratch_root(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/work"}, sparkContext=context
            )
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_rejects_feed_missing_a_declared_column(spark, empty_dir, tmp_path):
    ORDERS.read(spark, empty_dir).drop("order_status").write.parquet(
        str(tmp_path / "bronze_orders.parquet")
    )
    with pytest.raises(
        MissingColumnsError,
        match="bronze_orders lacks the declared columns: order_status",
    ):
        ORDERS.read(spark, str(tmp_path))
