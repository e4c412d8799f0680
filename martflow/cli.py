"""Command-line interface for scheduled and manual runs. Failed or rejected jobs exit non-zero."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martflow.catalog.live import LiveCatalog
from martflow.catalog.lookup import find_table
from martflow.customers.messages import first_message, run_smoke_check
from martflow.ingest.compaction import DailyLanding
from martflow.ingest.extract import LandingZone
from martflow.ingest.feeds import ORDER_FEED, PAYMENT_FEED, FeedLoader
from martflow.mart.late_data import refresh_late_data
from martflow.mart.reload import (
    backfill,
    resolve_launch_date,
    orders_mart_reload,
    reload_by_id,
)
from martflow.mart.stored import StoredMart
from martflow.plans.saved_queries import LIMIT_SECONDS, SavedQueries
from martflow.plans.staged import StagedJob
from martflow.plans.time_limit import QueryTimeoutError
from martflow.registry import STREAM_JOBS, all_queries
from martflow.session import build_session
from martflow.sources.tables import SOURCES, Sources, read_table, table_path
from martflow.sources.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], int | None]

SOURCES_BY_NAME = {source.name: source for source in SOURCES}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(build_session(args.master), args) or 0
    except (AnalysisException, LookupError, QueryTimeoutError, ValueError) as error:
        print(f"martflow: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Incrementally extract new rows from the four sources into the landing zone."""
    landing = LandingZone(_warehouse(spark, args))
    _print_json(landing.extract(Sources.read(spark, args.data), args.before))


def _load_feeds(spark: SparkSession, args: Namespace) -> None:
    """Load new lines from the partner order and payment feeds."""
    warehouse = _warehouse(spark, args)
    landed_lines = read_table(spark, args.data, "landed_lines")
    feeds = ORDER_FEED, PAYMENT_FEED
    _print_json(
        {feed.name: FeedLoader(warehouse, feed).load(landed_lines) for feed in feeds}
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Run a full build of the orders mart."""
    mart, raw = _open_mart_and_sources(spark, args)
    _print_json({"n_rows": mart.build(raw)})


def _define_mart(spark: SparkSession, args: Namespace) -> None:
    """Create an empty mart, partitioned by day, for saved queries to reload."""
    schema, _, table_name = args.name.lower().rpartition(".")
    target_db = _warehouse(spark, args)
    target_db = target_db.schema(schema) if schema else target_db
    _print_json(
        {"table": target_db.partitioned_table(table_name, args.columns, args.day).name}
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Reload a scheduled run's partition in the orders mart, or in any mart by saved query ID."""
    launch_date = resolve_launch_date(args.logical_date, args.execution_date)
    if args.id:
        report = reload_by_id(
            _open_warehouse_with_tables(spark, args), args.id, launch_date, args.timeout
        )
    else:
        reload_job = orders_mart_reload(*_open_mart_and_sources(spark, args))
        report = replace(reload_job, limit_seconds=args.timeout).run_for(launch_date)
    _print_json(asdict(report))


def _land(spark: SparkSession, args: Namespace) -> None:
    """Append one batch from a source to its daily landing table."""
    source = SOURCES_BY_NAME[args.source]
    df = read_table(spark, args.data, source.table)
    _print_json({"n_rows": DailyLanding(_warehouse(spark, args), source).append(df)})


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the closed partitions of a daily landing table."""
    landing = DailyLanding(_warehouse(spark, args), SOURCES_BY_NAME[args.source])
    _print_json({"rewritten": landing.compact(args.before)})


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the mart for a date range; reuse an ID to resume an unfinished backfill."""
    report = backfill(
        *_open_mart_and_sources(spark, args),
        args.first,
        args.last,
        args.id,
        max_days=args.max_days,
    )
    _print_json(asdict(report))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the mart partitions affected by late-arriving data."""
    _print_json(asdict(refresh_late_data(*_open_mart_and_sources(spark, args))))


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Validate, build, check and publish a version of the orders mart."""
    job = StagedJob(_warehouse(spark, args))
    outcome = job.run(Sources.as_stored(spark, args.data), args.version, args.as_of)
    _print_json(asdict(outcome))
    return int(outcome.status != "published")


def _save_sql(spark: SparkSession, args: Namespace) -> None:
    """Register a SQL file as a saved query with the given ID."""
    sql = args.file.read_text(encoding="utf-8")
    SavedQueries(_warehouse(spark, args)).save(args.id, sql, args.title)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a saved query against the warehouse tables and the specified input tables."""
    saved_queries = SavedQueries(_open_warehouse_with_tables(spark, args))
    result_df, report = saved_queries.fetch(
        args.id, dict(args.param), limit_seconds=args.timeout
    )
    _write_or_show(result_df, args)
    _print_json(asdict(report))


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Find a table in the warehouse, or in the supplied catalog table if --environment is set."""
    warehouse = _warehouse(spark, args)
    if args.environment:
        catalog_table = warehouse.attach(
            "catalog_entries", table_path(args.data, "catalog_entries")
        )
        lookup = find_table(warehouse, catalog_table, args.name, args.environment)
    else:
        warehouse.restore_catalog()
        catalog = LiveCatalog(warehouse)
        catalog.refresh()
        lookup = catalog.find(args.name)
    _write_or_show(lookup.entries, args)
    _print_json(asdict(lookup.report))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output as files arrive in the inbox directory."""
    job = STREAM_JOBS[args.name](
        _warehouse(spark, args), Sources.read(spark, args.data)
    )
    trigger_interval = None if args.once else args.every
    job.watch(args.inbox, trigger_interval, args.files_per_batch).awaitTermination()


def _smoke(spark: SparkSession, args: Namespace) -> None:
    """Smoke test the cluster by building one message on the workers."""
    result = run_smoke_check(spark)
    _print_json({"path_used": result.path_used, "message": first_message(result)})


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _open_warehouse_with_tables(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse, restore its catalog and register each --table input as a temp view."""
    warehouse = _warehouse(spark, args)
    warehouse.restore_catalog()
    for name in args.table:
        read_table(spark, args.data, name).createOrReplaceTempView(name)
    return warehouse


def _open_mart_and_sources(
    spark: SparkSession, args: Namespace
) -> tuple[StoredMart, Sources]:
    warehouse = _warehouse(spark, args)
    if vars(args).get("landed"):
        return StoredMart(warehouse), LandingZone(warehouse).read(dated=True)
    return StoredMart(warehouse), Sources.read(spark, args.data)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _print_json(values: dict) -> None:
    print(json.dumps(values, default=str, ensure_ascii=False))


def _parse_name_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    data_opts, warehouse_opts, output_opts, query_opts, landing_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    query_opts.add_argument(
        "--table", action="append", default=[], help="an input table that it reads"
    )
    query_opts.add_argument(
        "--timeout", type=int, default=LIMIT_SECONDS, help="seconds until cancelled"
    )
    landing_opts.add_argument(
        "--landed", action="store_true", help="read extracts, which prune by day"
    )
    data_opts.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input"
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="shared folder for tables and journals"
    )
    warehouse_opts.add_argument(
        "--database", help="the warehouse's name in the catalog"
    )
    output_opts.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_opts.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )

    parser = ArgumentParser(prog="martflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_argument = add_command("run", _run, data_opts, output_opts)
    add_argument("name", choices=all_queries(), metavar="name")

    add_argument = add_command("extract", _extract, data_opts, warehouse_opts)
    add_argument(
        "--before", type=datetime.fromisoformat, help="take only rows ingested earlier"
    )

    add_command("load-feeds", _load_feeds, data_opts, warehouse_opts)
    add_command("build", _build, data_opts, warehouse_opts)

    add_argument = add_command("land", _land, data_opts, warehouse_opts)
    add_argument("source", choices=SOURCES_BY_NAME)

    add_argument = add_command("compact", _compact, warehouse_opts)
    add_argument("source", choices=SOURCES_BY_NAME)
    add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first day still open",
    )

    add_argument = add_command("define-mart", _define_mart, warehouse_opts)
    add_argument("name", help="table or schema.table")
    add_argument("columns", help="such as 'order_id bigint, order_date date'")
    add_argument("--day", required=True, help="the column that holds a row's day")

    add_argument = add_command(
        "reload", _reload, data_opts, warehouse_opts, query_opts, landing_opts
    )
    add_argument("--id", help="a saved INSERT OVERWRITE that takes {{launch_date}}")
    add_argument("--logical-date", type=datetime.fromisoformat)
    add_argument("--execution-date", type=datetime.fromisoformat)

    add_argument = add_command(
        "backfill", _backfill, data_opts, warehouse_opts, landing_opts
    )
    add_argument("first", help="dd-mm-yyyy")
    add_argument("last", help="dd-mm-yyyy, included")
    add_argument("--id", required=True)
    add_argument("--max-days", type=int, help="stop after this many days")

    add_command("refresh", _refresh, data_opts, warehouse_opts)

    add_argument = add_command("publish", _publish, data_opts, warehouse_opts)
    add_argument("--version", type=int, required=True)
    add_argument("--as-of", type=date.fromisoformat, required=True)

    add_argument = add_command("save-sql", _save_sql, warehouse_opts)
    add_argument("id")
    add_argument("file", type=Path)
    add_argument("--title")

    add_argument = add_command(
        "run-sql", _run_sql, data_opts, warehouse_opts, output_opts, query_opts
    )
    add_argument("id")
    add_argument(
        "--param",
        type=_parse_name_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    add_argument = add_command(
        "lookup", _lookup, data_opts, warehouse_opts, output_opts
    )
    add_argument("name")
    add_argument("--environment", help="prod or preprod")

    add_argument = add_command("stream", _stream, data_opts, warehouse_opts)
    add_argument("name", choices=STREAM_JOBS)
    add_argument(
        "--inbox", required=True, help="folder with one subfolder per streamed table"
    )
    add_argument("--every", default="5 minutes")
    add_argument(
        "--files-per-batch", type=int, help="work off a backlog in batches of this size"
    )
    add_argument(
        "--once", action="store_true", help="process what has landed, then stop"
    )

    add_command("smoke", _smoke)
    return parser
