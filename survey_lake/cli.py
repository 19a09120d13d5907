"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Secrets are read from files, because arguments show up in process lists and logs.
"""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.catalog import discover_queries
from survey_lake.lake import ENVIRONMENTS, Lake
from survey_lake.operators.flatten import parse_lines
from survey_lake.operators.paging import MAX_PAGES
from survey_lake.plans import reconcile, upkeep
from survey_lake.plans.daily import run_daily
from survey_lake.plans.erase import write_erased_lake
from survey_lake.plans.ingest import IngestPolicy, catch_up, ingest, build_runs
from survey_lake.plans.publish import PUBLISHED_TABLES, publish
from survey_lake.plans.quarantine import quarantine
from survey_lake.plans.rebuild import curate, normalize
from survey_lake.plans.release import MAX_NULL_RATE_INCREASE, release
from survey_lake.plans.reload import reload
from survey_lake.plans.retract import retract
from survey_lake.plans.upgrade import upgrade
from survey_lake.quality.profile import describe_tables
from survey_lake.session import start_session
from survey_lake.sources.api import LiveApi, scan_live
from survey_lake.sources.http_client import PageClient, read_credentials
from survey_lake.sources.landing import read_lines
from survey_lake.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from survey_lake.streaming import zones

SOME_FEEDS_FAILED = 3
SOME_BATCHES_HELD = 4
ZONES_DIFFER = 5


def _lake(args: Namespace) -> Lake:
    lake = Lake(start_session(), args.root, args.environment, args.buckets)
    return lake.wide if getattr(args, "wide", False) else lake


def _client(args: Namespace) -> PageClient:
    filters = dict(pair.split("=", 1) for pair in args.parameter)
    return PageClient(
        args.url,
        args.key_header,
        args.page_size,
        parameters=filters,
        exclusive_end=args.exclusive_end,
    )


def _api(args: Namespace) -> LiveApi:
    get_credentials = read_credentials(args.credentials).get
    return LiveApi(
        _client(args),
        get_credentials,
        args.connections,
        args.max_pages,
        args.days_per_request,
    )


def _create_warehouse(args: Namespace) -> Warehouse:
    if args.jdbc:
        options = json.loads(args.jdbc.read_text())
        return JdbcWarehouse(options.pop("url"), args.schema, options)
    return CatalogWarehouse(args.warehouse, args.schema)


def _run_fetch_job(job: Callable[..., DataFrame], args: Namespace) -> int:
    """Run a fetch job for every feed that has a cursor, print a summary and return the exit code."""
    lake = _lake(args)
    runs_df = build_runs(lake.cursors.read(), F.lit(args.now or datetime.now(UTC)))
    report_df = job(
        lake,
        _api(args),
        runs_df,
        policy=IngestPolicy(args.span_days, args.lookback_days),
    )
    summary_df = report_df.groupBy(
        F.coalesce("failure", F.lit("ok")).alias("outcome")
    ).agg(
        F.count("*").alias("runs"),
        F.sum("n_requests").alias("requests"),
        F.sum("n_landed").alias("records"),
    )
    rows = summary_df.orderBy("outcome").collect()
    for row in rows:
        print(
            f"{row.outcome}: {row.runs} runs, {row.requests} requests, {row.records} records appended"
        )
    return SOME_FEEDS_FAILED if any(row.outcome != "ok" for row in rows) else 0


def _start_feed(args: Namespace) -> None:
    """Set the start date of a feed's next run."""
    cursors = _lake(args).cursors
    if args.cursor_file:
        cursors.adopt(args.feed, args.cursor_file)
    else:
        cursors.start(args.feed, args.day)


def _ingest(args: Namespace) -> int:
    """Ingest each feed's next date window into the landing zone."""
    return _run_fetch_job(ingest, args)


def _catch_up(args: Namespace) -> int:
    """Ingest until every feed has reached today or failed."""
    return _run_fetch_job(catch_up, args)


def _scan(args: Namespace) -> int:
    """Fetch the records for a date range into a standalone table, bypassing the lake."""
    date_range = (args.first, args.last or args.first)
    limits = {"connections": args.connections, "max_pages": args.max_pages}
    result = scan_live(
        start_session(),
        _client(args),
        args.credentials,
        date_range,
        args.output,
        args.where,
        **limits,
    )
    outcome_counts = dict(result.days.groupBy("outcome").count().collect())
    for outcome, n_days in sorted(outcome_counts.items()):
        print(f"{outcome}: {n_days} days")
    return SOME_FEEDS_FAILED if outcome_counts.keys() - {"complete"} else 0


def _normalize(args: Namespace) -> None:
    """Rebuild the raw tables from the landing zone."""
    normalize(_lake(args), args.lines)


def _curate(args: Namespace) -> None:
    """Rebuild the current tables from the raw tables."""
    curate(_lake(args), null_safe=args.null_safe)


def _publish(args: Namespace) -> None:
    """Overwrite the warehouse tables with the current tables."""
    lake = _lake(args)
    warehouse = _create_warehouse(args)
    tables = args.table or tuple(PUBLISHED_TABLES)
    publish(lake, warehouse, tables)
    if args.describe:
        published_dfs = {
            table: warehouse.read(lake.spark, lake.environment, table)
            for table in tables
        }
        n_columns = sum(len(df.columns) for df in published_dfs.values())
        describe_tables(published_dfs).orderBy("table_name", "position").show(
            n_columns, truncate=False
        )


def _revert(args: Namespace) -> None:
    """Revert the catalog tables to their previous load."""
    warehouse = CatalogWarehouse(args.warehouse, args.schema)
    warehouse.revert(
        start_session(), args.environment, args.table or tuple(PUBLISHED_TABLES)
    )


def _release(args: Namespace) -> int:
    """Publish the landed batches that pass the null-rate check and hold back the rest."""
    batches_df = release(_lake(args), _create_warehouse(args), args.allowed_rise)
    n_batches, n_held = batches_df.agg(
        F.count("*"), F.count_if(F.size("failed_columns") > 0)
    ).first()
    print(f"{n_batches - n_held} batches released, {n_held} held")
    return SOME_BATCHES_HELD if n_held else 0


def _daily(args: Namespace) -> int:
    """Ingest, normalize, curate and publish."""
    return _run_fetch_job(
        partial(
            run_daily, warehouse=_create_warehouse(args), incremental=args.incremental
        ),
        args,
    )


def _follow(args: Namespace) -> None:
    """Poll the API and write new records to the landing zone until stopped."""
    zones.poll_api(_lake(args), _api(args), args.every).awaitTermination()


def _extend_raw(args: Namespace) -> None:
    """Append newly landed files to the raw tables."""
    zones.extend_raw(_lake(args), args.every).awaitTermination()


def _refresh(args: Namespace) -> None:
    """Merge newly landed files into the current tables."""
    zones.refresh_current(_lake(args), args.every).awaitTermination()


def _vacuum(args: Namespace) -> None:
    """Delete superseded records older than the retention period from the raw tables."""
    upkeep.vacuum(_lake(args), timedelta(days=args.days)).groupBy(
        "table_name"
    ).sum().show()


def _retract(args: Namespace) -> None:
    """Roll back the batches in a date range."""
    affected_df = retract(
        _lake(args), args.first, args.last or args.first, args.null_safe
    )
    print(f"{affected_df.count()} surveys lost their current version")


def _reload(args: Namespace) -> None:
    """Rebuild the raw partitions for a date range from the landing zone."""
    lake = _lake(args)
    dates = reload(
        lake,
        parse_lines(read_lines(lake.spark, lake.landing)),
        args.first,
        args.last or args.first,
    )
    print(f"{len(dates)} dates reloaded")


def _reconcile_zones(args: Namespace) -> int:
    """Reconcile each zone against its upstream source and optionally repair discrepancies."""
    lake = _lake(args)
    landing_audit_df = lake.raw.stage("landing_audit", reconcile.audit_landing(lake))
    expected_raw = reconcile.build_expected_raw_tables(lake)
    if args.repair:
        if lake.cursors.exist():
            print(f"{reconcile.rewind(lake, landing_audit_df).count()} feeds rewound")
        if (head := lake.raw.head()) and head.batches:
            zones.extend_raw(lake).awaitTermination()
        raw_audit_df = reconcile.repair_raw(lake, expected_raw)
        current_audit_df = reconcile.repair_current(lake, args.null_safe)
    else:
        raw_audit_df = lake.raw.stage("audit", reconcile.audit_raw(lake, expected_raw))
        current_audit_df = lake.current.stage(
            "audit", reconcile.audit_current(lake, args.null_safe)
        )
    for zone, audit_df in {
        "landing": landing_audit_df,
        "raw": raw_audit_df,
        "current": current_audit_df,
    }.items():
        for status, n in sorted(audit_df.groupBy("status").count().collect()):
            print(f"{zone}: {n} {status}")
    discrepancy_dfs = (
        reconcile.find_incomplete_days(landing_audit_df),
        raw_audit_df.where(reconcile.RELOADABLE_CONDITION),
        current_audit_df,
    )
    return (
        0
        if args.repair or all(df.isEmpty() for df in discrepancy_dfs)
        else ZONES_DIFFER
    )


def _list_superseded(args: Namespace) -> None:
    """List the raw and current table directories that are no longer in use."""
    lake = _lake(args)
    for store in (lake.raw, lake.current, lake.wide.raw, lake.wide.current):
        for directory in store.superseded():
            print(directory)


def _erase(args: Namespace) -> None:
    """Copy the lake, erasing the identifying data and comments of long-inactive customers."""
    lake = _lake(args)
    write_erased_lake(
        lake, Lake(lake.spark, args.output, args.environment), args.cutoff
    )


def _upgrade(args: Namespace) -> None:
    """Write the raw tables with a wider schema, backfilled from the landing zone."""
    upgrade(_lake(args), args.disjoint)


def _compact(args: Namespace) -> None:
    """Write a compacted copy of the raw surveys, with few files per batch date."""
    upkeep.compact(_lake(args).raw.read("surveys"), args.output, args.one_file_per_day)


def _quarantine(args: Namespace) -> None:
    """Validate the landed lines and split them into clean and quarantine directories."""
    lake = _lake(args)
    verdicts_df = quarantine(
        read_lines(lake.spark, lake.landing),
        f"{args.output}/clean",
        f"{args.output}/quarantine",
    )
    verdicts_df.groupBy("verdict").count().orderBy("verdict").show()


def _list_queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{query.__doc__}")


def _run_query(args: Namespace) -> None:
    """Run a named query."""
    result_df = discover_queries()[args.name](start_session(), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--root",
        required=True,
        help="the lake's folder, on storage that all executors share",
    )
    lake_parser.add_argument("--environment", required=True, choices=ENVIRONMENTS)
    lake_parser.add_argument(
        "--buckets",
        type=int,
        help="of the current tables; by default this follows their size",
    )

    wide_parser = ArgumentParser(add_help=False)
    wide_parser.add_argument(
        "--wide",
        action="store_true",
        help="work on the tables that upgrade has written",
    )

    dates_parser = ArgumentParser(add_help=False)
    dates_parser.add_argument(
        "--first", required=True, type=date.fromisoformat, help="the first date"
    )
    dates_parser.add_argument(
        "--last", type=date.fromisoformat, help="the last date, by default the first"
    )

    api_parser = ArgumentParser(add_help=False)
    api_parser.add_argument(
        "--url", required=True, help="the survey service's endpoint"
    )
    api_parser.add_argument(
        "--credentials",
        required=True,
        type=Path,
        help='JSON: {"<feed>": {"api_key": ..., "token": ...}}',
    )
    api_parser.add_argument(
        "--key-header",
        default=PageClient.key_header,
        help="the header that carries the API key",
    )
    api_parser.add_argument("--page-size", type=int, default=PageClient.page_size)
    api_parser.add_argument(
        "--max-pages",
        type=int,
        default=MAX_PAGES,
        help="a day with this many full pages fails",
    )
    api_parser.add_argument(
        "--connections",
        type=int,
        default=LiveApi.connections,
        help="the most requests at a time",
    )
    api_parser.add_argument(
        "--parameter",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an extra API filter",
    )
    api_parser.add_argument(
        "--exclusive-end",
        action="store_true",
        help="the service leaves date_to out of a range",
    )

    request_range_parser = ArgumentParser(add_help=False)
    request_range_parser.add_argument(
        "--days-per-request",
        type=int,
        default=1,
        help="more save requests for small feeds",
    )

    window_parser = ArgumentParser(add_help=False, parents=[request_range_parser])
    window_parser.add_argument(
        "--span-days",
        type=int,
        default=IngestPolicy.span_days,
        help="from a window's first day to its last",
    )
    window_parser.add_argument(
        "--now", type=_parse_timestamp, help="the run's clock, UTC by default"
    )
    window_parser.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="start this many days before the cursor",
    )

    warehouse_parser = ArgumentParser(add_help=False)
    target_group = warehouse_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--warehouse", help="a folder for tables in Spark's catalog"
    )
    target_group.add_argument(
        "--jdbc", type=Path, help='JSON: {"url": ..., "user": ..., "password": ...}'
    )
    warehouse_parser.add_argument(
        "--schema",
        default=CatalogWarehouse.name,
        help="gets the environment as a suffix",
    )

    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep running, rather than stop when done",
    )

    parser = ArgumentParser(prog="survey_lake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    subparser = add_command("start-feed", _start_feed, lake_parser)
    subparser.add_argument("feed", type=int)
    start_group = subparser.add_mutually_exclusive_group(required=True)
    start_group.add_argument("--day", type=date.fromisoformat)
    start_group.add_argument(
        "--cursor-file", help="take the day from a headerless pipe-delimited file"
    )

    add_command("ingest", _ingest, lake_parser, api_parser, window_parser)
    add_command("catch-up", _catch_up, lake_parser, api_parser, window_parser)
    subparser = add_command("scan", _scan, api_parser, dates_parser)
    subparser.add_argument(
        "--where", default="true", help="a SQL condition on feed_id and day"
    )
    subparser.add_argument("--output", required=True, help="a new folder")
    subparser = add_command("normalize", _normalize, lake_parser)
    subparser.add_argument(
        "--lines",
        help="a folder to read instead, such as what the quarantine let through",
    )
    subparser = add_command("curate", _curate, lake_parser, wide_parser)
    subparser.add_argument(
        "--null-safe",
        action="store_true",
        help="keep the logs of versions whose key has a null",
    )
    subparser = add_command(
        "publish", _publish, lake_parser, wide_parser, warehouse_parser
    )
    subparser.add_argument(
        "--table",
        action="append",
        choices=PUBLISHED_TABLES,
        help="load only this table",
    )
    subparser.add_argument(
        "--describe",
        action="store_true",
        help="read the tables back and count what arrived",
    )
    subparser = add_command("revert", _revert)
    subparser.add_argument("--environment", required=True, choices=ENVIRONMENTS)
    subparser.add_argument(
        "--warehouse", required=True, help="the folder that was published to"
    )
    subparser.add_argument(
        "--schema",
        default=CatalogWarehouse.name,
        help="gets the environment as a suffix",
    )
    subparser.add_argument(
        "--table",
        action="append",
        choices=PUBLISHED_TABLES,
        help="switch only this table",
    )
    subparser = add_command("release", _release, lake_parser, warehouse_parser)
    subparser.add_argument(
        "--allowed-rise",
        type=Fraction,
        default=MAX_NULL_RATE_INCREASE,
        help="in a column's share of nulls",
    )
    subparser = add_command(
        "daily", _daily, lake_parser, api_parser, window_parser, warehouse_parser
    )
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="read only what has landed since the last run",
    )

    subparser = add_command(
        "follow", _follow, lake_parser, api_parser, request_range_parser
    )
    subparser.add_argument(
        "--every", type=_parse_seconds, required=True, metavar="SECONDS"
    )
    add_command("extend-raw", _extend_raw, lake_parser, stream_parser)
    add_command("refresh", _refresh, lake_parser, stream_parser)

    subparser = add_command("vacuum", _vacuum, lake_parser, wide_parser)
    subparser.add_argument(
        "--days",
        type=int,
        default=upkeep.RETENTION.days,
        help="keep all that is this recent",
    )
    add_command("superseded", _list_superseded, lake_parser)
    add_command("reload", _reload, lake_parser, dates_parser)
    subparser = add_command("reconcile", _reconcile_zones, lake_parser)
    subparser.add_argument(
        "--repair",
        action="store_true",
        help="rewind feeds, reload dates and curate surveys anew",
    )
    subparser.add_argument(
        "--null-safe", action="store_true", help="as the lake was curated"
    )
    subparser = add_command("retract", _retract, lake_parser, dates_parser)
    subparser.add_argument(
        "--null-safe", action="store_true", help="as the lake was curated"
    )
    subparser = add_command("erase", _erase, lake_parser)
    subparser.add_argument(
        "--cutoff",
        required=True,
        type=_parse_timestamp,
        help="customers unseen since then are erased",
    )
    subparser.add_argument("--output", required=True, help="the root of a new lake")
    subparser = add_command("upgrade", _upgrade, lake_parser)
    subparser.add_argument(
        "--disjoint",
        action="store_true",
        help="landing holds none of the stored batches",
    )
    subparser = add_command("compact", _compact, lake_parser)
    subparser.add_argument("--output", required=True, help="a new folder")
    subparser.add_argument("--one-file-per-day", action="store_true")
    subparser = add_command("quarantine", _quarantine, lake_parser)
    subparser.add_argument(
        "--output",
        required=True,
        help="a new folder, for the folders clean and quarantine",
    )

    add_command("list", _list_queries)
    subparser = add_command("query", _run_query)
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument(
        "--tables",
        required=True,
        help="a lake's <root>/<environment>, or exported tables",
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the result; by default its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0, ``SOME_FEEDS_FAILED``, ``SOME_BATCHES_HELD`` or ``ZONES_DIFFER``."""
    args = _build_parser().parse_args(argv)
    return args.run(args) or 0
