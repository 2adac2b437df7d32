"""The command line: ``python -m querytrail --help``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import asdict, fields, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from querytrail.operators import inventory, maintenance
from querytrail.operators.migration import migrate_layout
from querytrail.operators.posts import Inbox
from querytrail.operators.purge import purge
from querytrail.plans import (
    accounting,
    analysis,
    capture,
    learning,
    live,
    shipping,
    storage,
)
from querytrail.reports.search import find_statements
from querytrail.schema import TABLE_SCHEMAS
from querytrail.session import create_session
from querytrail.settings import SettingsFile, parse_setting, format_setting
from querytrail.sources import catalog
from querytrail.sources.archive import Archive
from querytrail.sources.layout import PERIODS, Layout
from querytrail.sources.outbox import open_outbox_tables
from querytrail.sources.tables import MAX_BATCH_BYTES, ingest_events
from querytrail.sources.text_files import export_tsv
from querytrail.streaming.delivery import Delivery
from querytrail.streaming.fleet import FleetDelivery
from querytrail.streaming.rolling import RollingFeed
from querytrail.streaming.shipper import POLL_MS

JOBS = {
    name: job
    for module in (shipping, capture, storage, accounting, live, analysis, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _output_results(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.tsv:
        export_tsv(rows, args.tsv)
    elif args.parquet:
        rows.write.parquet(args.parquet)
    else:
        rows.show(args.rows, truncate=80)


def _create_delivery(
    spark: SparkSession, args: argparse.Namespace, **options
) -> Delivery:
    settings = SettingsFile(args.settings) if args.settings else None
    options["catalog"] = args.catalog
    if not args.changes:
        return Delivery(spark, args.target, settings, **options)
    reader = spark.read.schema(TABLE_SCHEMAS["setting_changes"])
    read_changes = partial(reader.parquet, args.changes)
    return FleetDelivery(spark, args.target, settings, read_changes, **options)


def _open_archive(spark: SparkSession, where: str) -> Archive:
    """An archive by its path, or by its name in the catalog."""
    return Archive(spark, where) if "/" in where else catalog.open_archive(spark, where)


def _layout_from_args(args: argparse.Namespace, base: Layout) -> Layout:
    """A layout with those choices changed that the command line names."""
    chosen = {field.name: getattr(args, field.name) for field in fields(Layout)}
    return replace(
        base, **{name: value for name, value in chosen.items() if value is not None}
    )


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an empty archive table in the catalog, with its files under a folder."""
    options = {
        "layout": _layout_from_args(args, Layout()),
        "grace_secs": args.grace_secs,
    }
    print(
        catalog.create_archive(spark, args.folder, args.database, args.table, **options)
    )


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Change an archive's partitioning, sort order or ages while it stays in use."""
    archive = _open_archive(spark, args.archive)
    migrate_layout(archive, _layout_from_args(args, archive.layout))
    print(archive.layout)


def _set(spark: SparkSession, args: argparse.Namespace) -> None:
    """Change a target's settings from now on, whether it is running or not, and print them all."""
    typed = dict(change.partition("=")[::2] for change in args.change)
    if "sink_password" in typed:
        raise SystemExit(
            "sink_password is never stored; put it into the shipper's settings file"
        )
    journal = Delivery(spark, args.target).settings
    try:
        settings = journal.set(
            **{name: parse_setting(name, text) for name, text in typed.items()}
        )
    except ValueError as refusal:
        raise SystemExit(str(refusal)) from None
    for name, value in asdict(settings).items():
        if name != "sink_password":
            print(f"{name}={format_setting(value)}")


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show every change of a target's settings, with its time."""
    _output_results(Delivery(spark, args.target).settings.changes(), args)


def _ship(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a feed to a target, flushing when batch_max events wait or the interval is over."""
    if args.rolling:
        feed = RollingFeed(spark, args.feed, args.format, args.batch_mb << 20)
    else:
        feed = ingest_events(spark, args.feed, args.format, True, args.batch_mb << 20)
    options = {
        "enrich": args.enrich,
        "shed": args.shed,
        "flush_limit": args.flush_limit,
    }
    job = _create_delivery(spark, args, **options).job(feed)
    if args.drain:
        job.drain()
    else:
        with job.start(args.poll_ms, args.age_every_secs) as running:
            running.awaitTermination()


def _redeliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the events of failed flushes again."""
    _create_delivery(spark, args).redeliver()


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the six status values of a target, with the events that wait for their flush."""
    service = Delivery(spark, args.target)
    if args.per_server:
        _output_results(service.backlog.status_per_server(), args)
    else:
        values = list(service.status()._asdict().items())
        _output_results(
            spark.createDataFrame(
                values, "variable_name string, variable_value bigint"
            ),
            args,
        )


def _find(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search an archive for statements that match a LIKE pattern."""
    events = _open_archive(spark, args.archive).read_between(args.start, args.end)
    _output_results(find_statements(events, args.pattern), args)


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply retention and recompression, take stock, and tell how much space can be freed."""
    stock = maintenance.maintain(
        _open_archive(spark, args.archive), args.as_of, args.days
    )
    print(
        f"{inventory.reclaimable_bytes(stock)} bytes are superseded; see the command inventory"
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an archive's small files. Streams and queries of a named table may go on."""
    _open_archive(spark, args.archive).merge_small_files()


def _inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files of an archive or another store with their state, rows and size."""
    stock = inventory.refresh_inventory(_open_archive(spark, args.archive))
    _output_results(
        stock.filter("removable_at <= now()") if args.removable else stock, args
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire and mask all that a stopped target stores; print what is left to delete."""
    service = Delivery(spark, args.target)
    if service.is_redelivering():
        raise SystemExit("a redelivery was cut short; run it again before purging")
    stores = [
        *service.columnar.archives().values(),
        service.pending,
        service.quarantine,
    ]
    stores += [_open_archive(spark, where) for where in args.archive]
    stores += [Inbox(spark, path) for path in args.inbox]
    stores += [
        store for folder in args.outbox for store in open_outbox_tables(spark, folder)
    ]
    reports = [purge(store, args.as_of, args.days) for store in stores]
    remaining = [folder for report in reports for folder in report.remaining]
    print(
        f"{sum(report.bytes_freed for report in reports)} bytes freed",
        *remaining,
        sep="\n",
    )
    if remaining:
        left = sum(
            inventory.reclaimable_bytes(inventory.refresh_inventory(store))
            for store in stores
        )
        raise SystemExit(
            f"the purge is unfinished until you delete these folders ({left} bytes)"
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a folder of input tables."""
    _output_results(JOBS[args.job](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="querytrail", description="SQL statement telemetry"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(
        action, *positionals: str, has_result: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        for name in positionals:
            sub.add_argument(
                name, choices=JOBS if name == "job" else None, metavar=name
            )
        if has_result:
            sub.add_argument(
                "--rows", type=int, default=20, help="how many rows to show"
            )
            sub.add_argument(
                "--tsv", help="write the result to this new folder as text"
            )
            sub.add_argument(
                "--parquet", help="write the result to this new folder as Parquet"
            )
        return sub

    create = command(_create, "folder")
    create.add_argument("--database", default="")
    create.add_argument("--table", default="")
    create.add_argument(
        "--grace-secs", type=int, default=catalog.GRACE_SECS, help="for queries"
    )
    for physical in (create, command(_migrate, "archive")):
        physical.add_argument("--period", choices=PERIODS, help="of a partition")
        physical.add_argument(
            "--order-by", nargs="+", help="the columns that order each file"
        )
        physical.add_argument("--retention-days", type=int)
        physical.add_argument("--recompress-after-days", type=int)

    setting = command(_set, "target")
    setting.add_argument("change", nargs="*", help="NAME=VALUE, such as enabled=ON")
    command(_history, "target", has_result=True)

    ship = command(_ship, "feed", "target")
    ship.add_argument(
        "--rolling", action="store_true", help="the feed lies in dated folders"
    )
    ship.add_argument(
        "--poll-ms", type=int, default=POLL_MS, help="how often to look for files"
    )
    ship.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    ship.add_argument(
        "--enrich", action="store_true", help="mask passwords, derive digests"
    )
    ship.add_argument(
        "--shed", action="store_true", help="drop events beyond queue_capacity"
    )
    mode = ship.add_mutually_exclusive_group()
    mode.add_argument(
        "--drain", action="store_true", help="stop once the backlog is delivered"
    )
    mode.add_argument(
        "--age-every-secs", type=float, help="also expire and recompress so often"
    )
    ship.add_argument(
        "--batch-mb", type=int, default=MAX_BATCH_BYTES >> 20, help="files per batch"
    )
    ship.add_argument("--flush-limit", type=int, help="most feed rows in one flush")
    for service in (ship, command(_redeliver, "target")):
        service.add_argument(
            "settings", nargs="?", help="a JSON file, whose edits are followed"
        )
        service.add_argument(
            "--catalog", action="store_true", help="write to named tables"
        )
        service.add_argument(
            "--changes", help="the log of each server's own setting changes"
        )
    status = command(_status, "target", has_result=True)
    status.add_argument(
        "--per-server", action="store_true", help="for each server of a fleet"
    )

    find = command(_find, "archive", "pattern", has_result=True)
    find.add_argument(
        "--start", type=datetime.fromisoformat, default=datetime(1970, 1, 1)
    )
    find.add_argument(
        "--end", type=datetime.fromisoformat, default=datetime(2100, 1, 1)
    )

    purging = command(_purge, "target")
    purging.add_argument(
        "--archive", action="append", default=[], help="another archive"
    )
    purging.add_argument(
        "--inbox", action="append", default=[], help="an inbox of received lines"
    )
    purging.add_argument(
        "--outbox", action="append", default=[], help="an outbox of requests"
    )
    for aging in (purging, command(_maintain, "archive")):
        aging.add_argument(
            "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
        )
        aging.add_argument(
            "--days", type=int, help="a retention other than the archive's own"
        )
    command(_merge, "archive")
    stock = command(_inventory, "archive", has_result=True)
    stock.add_argument(
        "--removable", action="store_true", help="only what may be deleted now"
    )
    command(_run, "job", "data_dir", has_result=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Times without a zone are UTC."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28} {job.__doc__}")
    else:
        args.action(SparkSession.getActiveSession() or create_session(), args)
