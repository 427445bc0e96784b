"""Refresh the layers of a warehouse in dependency order.

Each step depends only on stored tables and is idempotent, so an interrupted refresh can be completed by
rerunning it. Independent tables are loaded concurrently.
"""

from collections.abc import Callable, Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.plans import bronze
from martwright.plans.dimensions import DIMENSION_MERGES
from martwright.plans.facts import merge_facts
from martwright.plans.layout import (
    ALL_TABLES,
    BRANCHES,
    BRONZE,
    FACTS,
    GOLD,
    SURROGATE_KEY_DEPENDENTS,
    SILVER,
)
from martwright.plans.schedule import SCHEDULE, Load
from martwright.plans.silver import SILVER_MERGES, RawReader
from martwright.plans.views import publish_reports
from martwright.session import run_concurrently
from martwright.sources.feeds import FEEDS, Feed
from martwright.sources.merges import Merge
from martwright.sources.scratch import scratch_scope
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse


def refresh_bronze(warehouse: Warehouse, load: Load, data_dir: str) -> None:
    """Ingest the batches from all four feeds that are visible to the load and not yet in bronze."""

    def ingest_feed(feed: Feed) -> None:
        bronze.land_arrivals(
            warehouse, feed, load.visible(feed.read(warehouse.spark, data_dir))
        )

    run_concurrently(warehouse.spark, ingest_feed, FEEDS)


def make_feed_reader(spark: SparkSession, data_dir: str) -> RawReader:
    """Return a reader that loads raw rows directly from the feeds in `data_dir`."""
    return lambda feed, _since: feed.read(spark, data_dir)


def _make_bronze_reader(warehouse: Warehouse, load: Load, data_dir: str) -> RawReader:
    """Return a bronze reader that ingests each feed on demand. All schemas are validated up front."""
    spark = warehouse.spark
    visible_by_feed = dict(
        run_concurrently(
            spark, lambda feed: (feed, load.visible(feed.read(spark, data_dir))), FEEDS
        )
    )

    def ingest_and_read(feed: Feed, since: date | None) -> DataFrame:
        bronze.land_arrivals(warehouse, feed, visible_by_feed[feed])
        return bronze.read_landed(warehouse, feed, since)

    return ingest_and_read


def refresh_silver(
    warehouse: Warehouse,
    load: Load,
    data_dir: str | None = None,
    tables: Collection[TableSpec] = ALL_TABLES,
) -> list[Merge]:
    """Merge raw rows into the silver tables, from the feeds in `data_dir` if given and from bronze otherwise."""
    spark = warehouse.spark
    read_raw = (
        partial(bronze.read_landed, warehouse)
        if data_dir is None
        else make_feed_reader(spark, data_dir)
    )
    merge_fns = [merge_fn for spec, merge_fn in SILVER_MERGES.items() if spec in tables]
    with scratch_scope(spark):
        return run_concurrently(
            spark, lambda merge_fn: merge_fn(warehouse, read_raw, load), merge_fns
        )


def refresh_gold(
    warehouse: Warehouse,
    load: Load,
    tables: Collection[TableSpec] = ALL_TABLES,
    silver: Iterable[Merge] = (),
) -> list[Merge]:
    """Merge the stored silver tables into the dimensions and then the facts, and publish the reports.

    Passing the `silver` merges from the same scratch scope lets dimensions skip comparing unchanged rows.
    """
    spark = warehouse.spark
    upstream = {
        spec: merge
        for merge in silver
        for branch in BRANCHES
        if merge.table.spec in branch
        for spec in branch
    }
    dimensions = [spec for spec in DIMENSION_MERGES if spec in tables]
    with scratch_scope(spark):
        merges = run_concurrently(
            spark,
            lambda spec: DIMENSION_MERGES[spec](warehouse, upstream.get(spec)),
            dimensions,
        )
        merges += merge_facts(
            warehouse, load, [fact for fact in FACTS if fact in tables]
        )
    publish_reports(warehouse, tables)
    return merges


def _refresh_branches(
    warehouse: Warehouse, load: Load, read_raw: RawReader, tables: Collection[TableSpec]
) -> dict[TableSpec, Merge]:
    """Refresh the feed-to-dimension branches concurrently, then merge the facts."""

    def refresh_branch(branch: Collection[TableSpec]) -> list[Merge]:
        selected = [spec for spec in branch if spec in tables]
        silver_merges = [
            SILVER_MERGES[spec](warehouse, read_raw, load)
            for spec in selected
            if spec in SILVER_MERGES
        ]
        return silver_merges + refresh_gold(warehouse, load, selected, silver_merges)

    with scratch_scope(warehouse.spark):
        merges = [
            *run_concurrently(warehouse.spark, refresh_branch, BRANCHES),
            refresh_branch(FACTS),
        ]
    publish_reports(warehouse, tables)
    return {merge.table.spec: merge for branch in merges for merge in branch}


def refresh(
    warehouse: Warehouse,
    load: Load,
    data_dir: str,
    on_layer_complete: Callable[[str], None] | None = None,
) -> list[Merge]:
    """Load the feeds through bronze, silver and gold.

    `on_layer_complete` is called with the name of each completed layer. If it raises, later layers are skipped,
    so it can serve as a quality gate. Without it, each table starts as soon as its own inputs are written.
    """
    if on_layer_complete is None:
        merges = _refresh_branches(
            warehouse, load, _make_bronze_reader(warehouse, load, data_dir), ALL_TABLES
        )
        return [merges[spec] for spec in ALL_TABLES]
    refresh_bronze(warehouse, load, data_dir)
    on_layer_complete(BRONZE)
    with scratch_scope(warehouse.spark):
        silver_merges = refresh_silver(warehouse, load)
        on_layer_complete(SILVER)
        gold_merges = refresh_gold(warehouse, load, silver=silver_merges)
    on_layer_complete(GOLD)
    return silver_merges + gold_merges


def discard(warehouse: Warehouse, tables: Collection[TableSpec]) -> None:
    """Truncate the given tables so the next refresh rebuilds them as an initial load. Missing tables are ignored.

    A rebuilt table regenerates its surrogate keys, so the tables that reference them must be discarded with it.
    Dependents are truncated first, so an interruption leaves no dangling foreign keys.
    """
    for spec in tables:
        if omitted := [
            dependent.name
            for dependent in SURROGATE_KEY_DEPENDENTS.get(spec, ())
            if dependent not in tables
        ]:
            raise ValueError(
                f"Discarding {spec.name} would leave wrong keys in {', '.join(omitted)}"
            )
    for spec in reversed(ALL_TABLES):
        if spec in tables:
            warehouse.table(spec).discard()


def run_load(
    warehouse: Warehouse, load: Load, data_dir: str, tables: Collection[TableSpec]
) -> dict[TableSpec, Merge]:
    """Refresh the given silver and gold tables directly from the feeds, and return each table's merge result."""
    return _refresh_branches(
        warehouse, load, make_feed_reader(warehouse.spark, data_dir), tables
    )


def run_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    tables: Collection[TableSpec],
    loads: Iterable[Load] = SCHEDULE,
) -> Warehouse:
    """Run the loads in order to build `tables` directly from the feeds. Uses a temporary warehouse if none is given."""
    warehouse = warehouse or Warehouse.temporary(spark)
    for load in loads:
        run_load(warehouse, load, data_dir, tables)
    return warehouse


def ensure_loaded(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    loads: Iterable[Load] = SCHEDULE,
) -> Warehouse:
    """Return the given warehouse or a temporary one, running the loads first if it has no sales facts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    if not any(warehouse.table(fact).partitions for fact in FACTS):
        for load in loads:
            refresh(warehouse, load, data_dir)
    return warehouse
