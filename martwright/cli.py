"""CLI to refresh, repair and inspect a warehouse, run streaming jobs and queries, and generate test feeds."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.plans.bronze import BRONZE_TABLES
from martwright.plans.erasure import erase_customers
from martwright.plans.facts import stale_facts
from martwright.plans.layout import ALL_TABLES, GOLD
from martwright.plans.operations import control_totals
from martwright.plans.promotions import add_promotions
from martwright.plans.publishing import Publication, publish
from martwright.plans.refresh import discard, refresh
from martwright.plans.repairs import rekey_sales, restate_customers, retire_stale_sales
from martwright.plans.reports import attribution_shifts, revenue_by_state_then
from martwright.plans.schedule import Load
from martwright.plans.views import DAILY_SALES, REVENUE_BY_STATE
from martwright.quality.warehouse_audits import audit_star_schema
from martwright.queries import QUERIES, TOPICS
from martwright.session import open_session
from martwright.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    LEGACY_CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    Feed,
    read_input,
)
from martwright.sources.files import Folder
from martwright.sources.merges import summarize_merges
from martwright.sources.scratch import materialize
from martwright.sources.tables import TableSpec
from martwright.sources.warehouse import Warehouse
from martwright.streaming import enrichment, intake, upkeep
from martwright.streaming.jobs import StreamJob
from martwright.trials.dirty_feeds import write_trial_feeds

TABLES = {spec.name: spec for spec in ALL_TABLES}

REPORTS = {
    "daily-sales": DAILY_SALES.read,
    "revenue-by-state": REVENUE_BY_STATE.read,
    "revenue-by-state-complete": revenue_by_state_then,
    "attribution": attribution_shifts,
    "control-totals": control_totals,
    "stale-facts": stale_facts,
}

# Repairs whose only required argument is the warehouse.
REPAIRS = {"retire-stale": retire_stale_sales, "rekey-unknown": rekey_sales}


def _pairing_job(
    warehouse: Warehouse, feed: Callable[[Feed], DataFrame], args: argparse.Namespace
) -> StreamJob:
    clock = enrichment.FeedClock(warehouse)
    if args.complete_until:
        clock.advance_to(args.complete_until)
    return enrichment.pairing_job(
        warehouse, feed(ORDER_ITEMS), feed(ORDERS), clock, salts=args.salts
    )


# Streaming job factories. Each takes the warehouse, a function that reads a feed as a stream, and the CLI arguments.
STREAMS: dict[
    str,
    Callable[[Warehouse, Callable[[Feed], DataFrame], argparse.Namespace], StreamJob],
] = {
    "land-lines": lambda warehouse, feed, _: intake.build_landing_job(
        warehouse, feed(ORDER_ITEMS)
    ),
    "first-deliveries": lambda warehouse, feed, _: intake.build_order_dedup_job(
        warehouse, feed(ORDERS)
    ),
    "feed-health": lambda warehouse, feed, _: intake.build_feed_health_job(
        warehouse, {source: feed(source) for source in FEEDS}
    ),
    "orders": lambda warehouse, feed, _: upkeep.orders_job(warehouse, feed(ORDERS)),
    "customer-history": lambda warehouse, feed, _: upkeep.customer_history_job(
        warehouse, feed(CUSTOMERS)
    ),
    "daily-sales": lambda warehouse, feed, _: upkeep.daily_sales_job(
        warehouse, feed(ORDERS), feed(ORDER_ITEMS)
    ),
    "customer-lookup": lambda warehouse, feed, args: enrichment.customer_lookup_job(
        warehouse,
        feed(ORDERS),
        read_input(warehouse.spark, args.data, LEGACY_CUSTOMERS),
    ),
    "pair-lines": _pairing_job,
}


def _open_warehouse(args: argparse.Namespace, read_only: bool = False) -> Warehouse:
    return Warehouse(open_session(), args.warehouse, args.prefix, read_only)


def _open_existing_warehouse(
    args: argparse.Namespace, read_only: bool = True
) -> Warehouse:
    """Open the warehouse or exit if it is missing, so a mistyped path is not treated as a valid, empty warehouse."""
    warehouse = _open_warehouse(args, read_only)
    if not Folder(warehouse.spark, warehouse.root).has(GOLD):
        raise SystemExit(f"There is no warehouse in {args.warehouse}")
    return warehouse


def _print_unused_paths(warehouse: Warehouse, tables: Iterable[TableSpec]) -> None:
    for spec in tables:
        for path in warehouse.table(spec).unused_paths():
            print(path)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _refresh(args: argparse.Namespace) -> None:
    """Load the feeds through the bronze, silver and gold layers and print a merge summary."""
    lookback_days = args.order_days, args.customer_days, args.fact_days
    load = (
        Load.backfill(args.as_of) if args.backfill else Load(args.as_of, *lookback_days)
    )
    warehouse = _open_warehouse(args)
    tables_to_rebuild = [TABLES[name] for name in args.rebuild]
    discard(warehouse, tables_to_rebuild)
    summarize_merges(refresh(warehouse, load, args.data)).orderBy("table_name").show(
        truncate=False
    )
    for name in args.then:
        REPAIRS[name](warehouse)
    if tables_to_rebuild:
        print("Folders of earlier runs that the rebuilt tables no longer use:")
        _print_unused_paths(warehouse, tables_to_rebuild)


def _repair(args: argparse.Namespace) -> None:
    """Remove stale sales for reissued order lines, or rekey sales assigned to the unknown customer."""
    _write_or_show(
        REPAIRS[args.name](_open_existing_warehouse(args, read_only=False)), args
    )


def _restate(args: argparse.Namespace) -> None:
    """Insert backdated customer versions into the history and rekey the affected sales."""
    _write_or_show(
        restate_customers(
            _open_existing_warehouse(args, read_only=False), args.after, args.until
        ),
        args,
    )


def _erase(args: argparse.Namespace) -> int:
    """Erase personal data for customers who requested it. Exit with status 1 if old copies remain."""
    warehouse = _open_existing_warehouse(args, read_only=False)
    if paths_to_expire := erase_customers(
        warehouse, warehouse.spark.read.parquet(args.requests), args.as_of
    ):
        print(
            "To complete the erasure, expire these folders of earlier runs:",
            *paths_to_expire,
            sep="\n",
        )
    return 1 if paths_to_expire else 0


def _add_promotions(args: argparse.Namespace) -> None:
    """Migrate an existing warehouse's schema to store promotions on order lines and sales."""
    add_promotions(_open_existing_warehouse(args, read_only=False))


def _publish(args: argparse.Namespace) -> None:
    """Publish the ten tables as plain Parquet directories for external consumers."""
    warehouse = _open_existing_warehouse(args)
    publication = Publication(warehouse.spark, args.to, f"{args.prefix}published_")
    publish(warehouse, publication)
    _print_unused_paths(publication, ALL_TABLES)


def _report(args: argparse.Namespace) -> None:
    """Run a report against an existing warehouse."""
    _write_or_show(REPORTS[args.name](_open_existing_warehouse(args)), args)


def _check(args: argparse.Namespace) -> int:
    """Audit the warehouse's keys and referential integrity. Exit with status 1 if any error-level check fails."""
    failed_checks = materialize(
        audit_star_schema(_open_existing_warehouse(args)).where("failing_rows > 0")
    )
    failed_checks.show(truncate=False)
    return 0 if failed_checks.where("severity = 'error'").isEmpty() else 1


def _unused(args: argparse.Namespace) -> None:
    """List directories that no table references, without deleting them. Do not run during a refresh."""
    _print_unused_paths(
        _open_existing_warehouse(args), (*BRONZE_TABLES.values(), *ALL_TABLES)
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in the feed directories."""
    warehouse = _open_warehouse(args)
    job = STREAMS[args.name](
        warehouse,
        lambda feed: feed.stream(warehouse.spark, args.data, args.batch_bytes),
        args,
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory."""
    query, options = QUERIES[args.name], {}
    if args.warehouse:
        if "warehouse" not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} stores no table, so it takes no warehouse")
        options["warehouse"] = _open_warehouse(args)
    _write_or_show(query(open_session(), args.data, **options), args)


def _list(_args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for topic, queries in TOPICS.items():
        print(topic)
        for query in queries:
            print(f"  {query.__name__}: {query.__doc__.splitlines()[0]}")


def _generate(args: argparse.Namespace) -> None:
    """Generate four dirty test feeds from clean TPC-H style tables."""
    write_trial_feeds(open_session(), args.data, args.output)


def _build_parser() -> argparse.ArgumentParser:
    data_opts, warehouse_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data_opts.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="the folder that holds the warehouse"
    )
    warehouse_opts.add_argument(
        "--prefix",
        default="",
        help="put before the names of the warehouse's namespaces",
    )
    output_opts.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of printing it",
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_cmd = add_command("refresh", _refresh, data_opts, warehouse_opts)
    refresh_cmd.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="the moment to take for now, in UTC",
    )
    for window in ("order", "customer", "fact"):
        refresh_cmd.add_argument(
            f"--{window}-days",
            type=int,
            default=getattr(Load, f"{window}_days"),
            help="days to look back",
        )
    refresh_cmd.add_argument(
        "--backfill",
        action="store_true",
        help="load all rows, whatever their date or arrival",
    )
    refresh_cmd.add_argument(
        "--rebuild",
        nargs="+",
        default=[],
        choices=TABLES,
        metavar="TABLE",
        help="tables to start afresh",
    )
    refresh_cmd.add_argument(
        "--then",
        nargs="+",
        default=[],
        choices=REPAIRS,
        help="repairs to run after the load",
    )

    add_command("report", _report, warehouse_opts, output_opts).add_argument(
        "name", choices=REPORTS
    )
    add_command("check", _check, warehouse_opts)
    add_command("unused", _unused, warehouse_opts)
    add_command("repair", _repair, warehouse_opts, output_opts).add_argument(
        "name", choices=REPAIRS
    )
    restate_cmd = add_command("restate", _restate, warehouse_opts, output_opts)
    restate_cmd.add_argument(
        "--after",
        required=True,
        type=datetime.fromisoformat,
        help="the earlier load's moment",
    )
    restate_cmd.add_argument(
        "--until",
        required=True,
        type=datetime.fromisoformat,
        help="the later load's moment",
    )
    erase_cmd = add_command("erase", _erase, warehouse_opts)
    erase_cmd.add_argument(
        "--requests",
        required=True,
        help="a Parquet table of customer_id and requested_at",
    )
    erase_cmd.add_argument(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="later requests are not yet due",
    )
    add_command("add-promotions", _add_promotions, warehouse_opts)
    add_command("publish", _publish, warehouse_opts).add_argument(
        "--to", required=True, help="the folder for the tables"
    )

    stream_cmd = add_command("stream", _stream, data_opts, warehouse_opts)
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--every",
        help='keep running, such as every "5 minutes", instead of catching up once',
    )
    stream_cmd.add_argument(
        "--batch-bytes",
        type=int,
        default=16 << 30,
        help="the most that a batch takes of each feed",
    )
    stream_cmd.add_argument(
        "--salts",
        type=int,
        default=enrichment.ORDER_SALTS,
        help="pair-lines: ways to split an order",
    )
    stream_cmd.add_argument(
        "--complete-until",
        type=datetime.fromisoformat,
        help="pair-lines: no row that arrived earlier is still to come",
    )
    query_cmd = add_command("query", _query, data_opts, output_opts)
    query_cmd.add_argument("name", choices=QUERIES, metavar="name")
    query_cmd.add_argument(
        "--warehouse", help="where the tables that the query stores are to last"
    )
    query_cmd.add_argument(
        "--prefix",
        default="",
        help="put before the names of the warehouse's namespaces",
    )
    add_command("list", _list)
    add_command("generate", _generate, data_opts).add_argument(
        "--output", required=True, help="a folder for the new feeds"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.run(args) or 0
