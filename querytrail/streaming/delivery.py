"""The capture service: ingest feed rows, deliver them in batches, and record each outcome.

All data and state are stored under one target folder::

    archive/      events delivered over the native transport, unless a catalog table is used
    receipts/     one row per HTTP request
    quarantine/   rejected rows with the rejection reason
    pending/      events from failed flushes, awaiting redelivery
    intake/       per-server queue usage, if load shedding is enabled
    ledger/       one row per batch delivery attempt
    settings/     the settings and their change history
    backlog/      counts of events that have landed in the feed
    decisions/    routing for the in-flight batch, recorded before anything is sent

Each table tracks its committed batches and the ledger is written last, so an interrupted flush
can be completed by rerunning it.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, nullcontext
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import now_utime
from querytrail.operators import conform
from querytrail.operators.batching import assign_flush_numbers
from querytrail.operators.enrich import enrich_events, redact_statements
from querytrail.reports.ledger import get_latest_batch_attempts
from querytrail.schema import CAPTURED_TYPES, STRING, build_schema
from querytrail.session import cached, run_concurrently, repartition_for_write
from querytrail.settings import HTTP, NATIVE, Settings, resolve_target_names
from querytrail.sources import files
from querytrail.sources.archive import (
    Archive,
    codec_label,
    open_quarantine,
    parquet_options,
)
from querytrail.sources.feed_files import validate_feed_files
from querytrail.sources.http import ROUTE_TYPES
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.sources.tables import FEED_FILE
from querytrail.sources.task_io import Sender, send_over_http
from querytrail.streaming.admission import (
    AdmissionTracker,
    CaptureToggle,
    enabled_on_arrival,
)
from querytrail.streaming.backlog import Backlog, Status
from querytrail.streaming.journal import SettingsJournal, SettingsSource
from querytrail.streaming.ledger import (
    OUTGOING,
    REJECTED,
    SKIPPED,
    Census,
    Ledger,
    build_ledger_rows,
)
from querytrail.streaming.shipper import Feed, Shipper
from querytrail.streaming.sinks import ColumnarSink, HttpSink, Sink, with_error
from querytrail.streaming.upkeep import Maintenance

logger = logging.getLogger(__name__)

PENDING_SCHEMA = build_schema(**ROUTE_TYPES, error=STRING, **CAPTURED_TYPES)


class Delivery:
    """Delivers batches of feed rows using the same settings for all servers.

    Settings are journaled in the target folder and can be changed at any time with
    ``settings.set``. Changes take effect on the next flush, except ``enabled``, which applies to
    rows arriving from the time of the change. See ``SettingsJournal`` for the ``settings`` argument.

    - ``catalog``: write native flushes to the sink's catalog table; see ``create_archive``.
    - ``enrich``: mask passwords and derive missing digests and commands.
    - ``shed``: drop a server's events beyond ``queue_capacity`` in one flush interval.
    - ``flush_limit``: maximum feed rows per flush; larger batches are split, oldest arrivals first.
    - ``stop_on_failure``: raise an error after recording a failed flush.
    - ``sinks``: sink overrides, keyed by transport.
    - ``clock``: time source for changes and ageing, in microseconds on the ``arrival_utime`` scale.
    """

    _has_one_route = True

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        settings: SettingsSource = None,
        *,
        sender: Sender = send_over_http,
        sinks: Mapping[str, Sink] | None = None,
        catalog: bool = False,
        enrich: bool = False,
        shed: bool = False,
        flush_limit: int | None = None,
        stop_on_failure: bool = False,
        clock: Callable[[], int] = now_utime,
    ):
        if flush_limit is not None and flush_limit < 1:
            raise ValueError("flush_limit must be at least 1")
        self.spark = spark
        self.target = files.qualify_path(spark, target)
        self.settings = SettingsJournal(spark, f"{target}/settings", settings, clock)
        self.clock = clock
        self.upkeep = Maintenance(spark)
        self.columnar = ColumnarSink(
            spark, None if catalog else f"{target}/archive", self.upkeep
        )
        self.http = HttpSink(spark, f"{target}/receipts", sender)
        self.quarantine = open_quarantine(spark, f"{target}/quarantine")
        self.pending = StoredTable(spark, f"{target}/pending", PENDING_SCHEMA)
        self.intake = AdmissionTracker(spark, f"{target}/intake")
        self.ledger = Ledger(spark, f"{target}/ledger")
        self.backlog = Backlog(f"{target}/backlog", self.ledger)
        self._other_sinks = dict(sinks or {})
        self._enrich = enrich
        self._shed = shed
        self._flush_limit = flush_limit
        self._stop_on_failure = stop_on_failure
        self._expects_rejects = False

    @property
    def archive(self) -> Archive:
        """The archive that the native transport currently writes to."""
        return self.columnar.archive(self.settings())

    def job(self, feed: Feed) -> Shipper:
        """Create a job that streams a feed through this service; run with ``start`` or ``drain``."""
        return Shipper(self, feed)

    def status(self) -> Status:
        """Return the status metrics, including the backlog that a shipper has counted so far."""
        return self.backlog.status()

    def count_landed(self, rows: DataFrame, batch: Batch) -> None:
        """Add feed rows to the backlog."""
        self.settings()
        enabled = enabled_on_arrival(self.settings.switches())
        self.backlog.count(rows.withColumn("enabled", enabled), batch)

    def flush(self, rows: DataFrame, batch: Batch) -> None:
        """Deliver one batch. If a sink fails, its events are stored for redelivery."""
        if self.ledger.holds(batch):
            return
        settings, decision = self._decide(
            batch,
            self.settings(),
            switches=self.settings.switches(),
            limit=self._flush_limit,
        )
        rows = repartition_for_write(rows, "source_id", "seq")
        # With per-server routes, rows are cached after routing; see ``_held``.
        with (
            cached(rows) if self._has_one_route or decision["limit"] else nullcontext()
        ):
            for sub_batch, sub_batch_df in _split_batch(rows, batch, decision["limit"]):
                if not self.ledger.holds(sub_batch):
                    with ExitStack() as stack:
                        routed_df = self._route(
                            sub_batch_df,
                            sub_batch,
                            settings,
                            decision["switches"],
                            stack,
                        )
                        self._flush_routed(routed_df, sub_batch, settings, stack)
        files.discard(self.spark, self._decision_path(batch))

    def redeliver(self) -> None:
        """Retry all pending events in one batch. Run this only while the stream is stopped.

        Delivered events are removed from the pending table, so they are never sent twice.
        """
        if not (folders := list(self.pending.folders())):
            return
        batch, completion_marker = self._next_redelivery()
        settings, decision = self._decide(batch, self.settings(), folders=folders)
        with ExitStack() as stack:
            pending_df = self.pending.scan(decision["folders"]).drop("error")
            events_df = self._reroute(pending_df, batch, settings, stack)
            self._deliver(
                events_df,
                _collect_routes(events_df),
                batch,
                settings,
                outcome="redelivered",
            )
        attempts_df = self.ledger.read().join(
            pending_df.select("batch_key").distinct(), "batch_key"
        )
        self.ledger.record_attempt(
            get_latest_batch_attempts(attempts_df),
            self.pending.read_batch(batch),
            batch,
        )
        self.pending.commit(retire=decision["folders"], batch=completion_marker)
        files.discard(self.spark, self._decision_path(batch))
        self._tidy(batch)

    def is_redelivering(self) -> bool:
        """Return whether a redelivery is unfinished. Its folders must be kept until it is rerun."""
        return files.exists(self.spark, self._decision_path(self._next_redelivery()[0]))

    def _route(
        self,
        rows: DataFrame,
        batch: Batch,
        settings: Settings,
        switches: list[CaptureToggle],
        kept: ExitStack,
    ) -> DataFrame:
        """Add routing columns and the settings that control admission and statement truncation."""
        limits = ["queue_capacity", "flush_interval_ms", "statement_max_bytes"]
        columns = {
            name: F.lit(getattr(settings, name)).cast("bigint") for name in limits
        }
        columns |= {"batch_key": F.lit(batch.key), "server": F.lit("")}
        columns |= {
            "transport": F.lit(settings.transport),
            "enabled": enabled_on_arrival(switches),
        }
        return self._reroute(rows.withColumns(columns), batch, settings, kept)

    def _reroute(
        self, events: DataFrame, batch: Batch, settings: Settings, kept: ExitStack
    ) -> DataFrame:
        """Route events to the currently configured target without changing their transport."""
        database, table = resolve_target_names(
            settings.sink_database, settings.sink_table
        )
        sink_config = {
            "sink_database": database,
            "sink_table": table,
            "sink_user": settings.sink_user,
        }
        is_http = F.col("transport") == HTTP
        address = F.when(is_http, settings.sink_url).otherwise(settings.sink_host)
        return events.withColumns(
            {"address": address} | {k: F.lit(v) for k, v in sink_config.items()}
        )

    def _held(self, rows: DataFrame, kept: ExitStack) -> DataFrame:
        """Prepare routed, classified rows for reuse. A no-op here, as recomputing them is cheap."""
        return rows

    def _flush_routed(
        self, routed_df: DataFrame, batch: Batch, settings: Settings, kept: ExitStack
    ) -> None:
        row_status = F.when(~F.col("enabled"), SKIPPED).when(
            ~conform.is_valid_row(), REJECTED
        )
        rows = self._held(
            routed_df.withColumn("fate", row_status.otherwise(OUTGOING)), kept
        )
        if self._shed:
            rows = kept.enter_context(cached(self.intake.shed(rows, batch)))

        stats, staged_rejects = run_concurrently(
            self.spark,
            lambda: self._archive_directly(rows, batch, settings),
            lambda: self._stage_expected_rejects(rows, batch, kept),
        )
        self._expects_rejects = bool(stats and stats.rejected)

        writes = []
        if not stats:
            stats = Census.of(rows)
            validate_feed_files(rows, stats.feed_files)
            events_df = self._outgoing(rows)
            routes = stats.routes
            writes.append(
                lambda: self._deliver(events_df, routes, batch, settings, "delivered")
            )
        if staged_rejects:
            self.quarantine.commit(staged_rejects, batch=batch, label=batch.key)
        elif stats.rejected:
            writes.append(lambda: self.quarantine.append(self._rejected(rows), batch))
        if self._shed:
            writes.append(lambda: self.intake.record(rows, batch))
        if not self._has_one_route:
            writes.append(lambda: self.backlog.servers.leave(rows, batch))
        run_concurrently(self.spark, *writes)

        undelivered_df = (
            self.pending.read_batch(batch) if self.pending.holds(batch) else None
        )
        if not stats.fed or (self._has_one_route and undelivered_df is None):
            self.ledger.record_success(stats, batch, settings.transport)
        else:
            self.ledger.record_attempt(build_ledger_rows(rows), undelivered_df, batch)
        if self._stop_on_failure and undelivered_df is not None:
            raise RuntimeError(
                f"batch {batch.key} was not delivered: {undelivered_df.first().error}"
            )
        self._tidy(batch)

    def _archive_directly(
        self, rows: DataFrame, batch: Batch, settings: Settings
    ) -> Census | None:
        """Write events and count all rows in one action (fast path for single-route native flushes).

        Returns None without committing if the fast path does not apply or fails. The batch then
        falls back to the slow path, which distinguishes an invalid feed from a sink failure.
        """
        is_native = settings.transport == NATIVE and NATIVE not in self._other_sinks
        if not (self._has_one_route and is_native and settings.sink_host):
            return None
        options = parquet_options(settings.compression, settings.batch_max)

        def stage_outgoing(observed_df: DataFrame) -> list[str]:
            return archive.stage_events(
                self._outgoing(observed_df), layout, shuffle=False, **options
            )

        try:
            archive = self.columnar.archive(settings)
            if archive.holds(batch) or self.pending.holds(batch):
                return None
            layout = archive.layout
            staged, stats = Census.during(stage_outgoing, rows)
        except Exception as exc:
            logger.warning("batch %s is tried once more: %s", batch.key, exc)
            return None
        try:
            validate_feed_files(rows, stats.feed_files)
            labels = dict.fromkeys(staged, codec_label(settings.compression))
            archive.commit_events(labels, layout, batch)
        except Exception:
            if archive.holds(batch):
                raise
            archive.discard(staged)
            return None
        self.upkeep.merge_archive(archive, settings.batch_max)
        return stats

    def _stage_expected_rejects(
        self, rows: DataFrame, batch: Batch, kept: ExitStack
    ) -> list[str]:
        """Speculatively stage rejected rows, before counting them, if the last flush had any.

        This avoids sequential writes for feeds that consistently contain a few invalid rows.
        """
        if not self._expects_rejects or self.quarantine.holds(batch):
            return []
        try:
            staged = self.quarantine.stage(self._rejected(rows))
        except Exception as exc:
            logger.warning(
                "the rejects of batch %s are tried once more: %s", batch.key, exc
            )
            return []

        @kept.callback
        def discard_unless_committed() -> None:
            if not self.quarantine.holds(batch):
                self.quarantine.discard(staged)

        return staged

    def _outgoing(self, rows: DataFrame) -> DataFrame:
        outgoing_df = rows.filter(F.col("fate") == OUTGOING)
        events_df = conform.fill_sentinels(conform.add_event_time(outgoing_df))
        events_df = enrich_events(events_df) if self._enrich else events_df
        return conform.truncate_statements(events_df, F.col("statement_max_bytes"))

    def _rejected(self, rows: DataFrame) -> DataFrame:
        rejected_df = conform.get_rejected_rows(rows.filter(F.col("fate") == REJECTED))
        return redact_statements(rejected_df) if self._enrich else rejected_df

    def _deliver(
        self,
        events: DataFrame,
        routes: list[Row],
        batch: Batch,
        settings: Settings,
        outcome: str,
    ) -> None:
        """Send events over their routes and append any failures to the pending table."""
        if not self.pending.holds(batch):
            send_tasks = [
                partial(self._send, events, route, batch, settings) for route in routes
            ]
            failed_dfs = [
                df for df in run_concurrently(self.spark, *send_tasks) if df is not None
            ]
            if not failed_dfs:
                return
            pending_df = reduce(
                DataFrame.union, map(self.pending.own_columns, failed_dfs)
            )
            self.pending.append(pending_df, batch)
        self.http.release(batch)

    def _send(
        self, events: DataFrame, route: Row, batch: Batch, settings: Settings
    ) -> DataFrame | None:
        # Unlike !=, the > and == predicates let the scan prune blocks of cached rows.
        transport = route.transport
        address = F.col("address")
        address_filter = address > "" if route.addressed else address == ""
        events = events.filter((F.col("transport") == transport) & address_filter)
        if not route.addressed:
            return events.withColumn(
                "error", F.lit(f"the {transport} transport has no address")
            )
        if transport == HTTP:
            events = self._with_credentials(events)
        sink = ({NATIVE: self.columnar, HTTP: self.http} | self._other_sinks)[transport]
        try:
            return sink.send(events, batch, settings)
        except Exception as exc:
            if sink.holds(batch, settings):
                raise
            logger.warning("batch %s failed over %s: %s", batch.key, transport, exc)
            return with_error(events, exc)

    def _with_credentials(self, events: DataFrame) -> DataFrame:
        """Hook for adding a per-event ``sink_password``. By default, all use the service's."""
        return events

    def _tidy(self, batch: Batch) -> None:
        """Compact tables after a batch is recorded to keep the number of folders bounded.

        Tables read by the next flush are compacted synchronously, so they never change mid-flush.
        """
        for store in (self.ledger, self.quarantine, self.http):
            self.upkeep.merge(store, store.compact)
        self.intake.compact()
        if self.pending.folders() and not self.is_redelivering():
            self.pending.compact()

    def _next_redelivery(self) -> tuple[Batch, Batch]:
        """Return the batch and completion marker for the next or unfinished redelivery."""
        completion_marker = self.pending.next_batch("redelivered")
        writer = files.get_or_record_decision(
            self.spark, f"{self.target}/redelivery", files.unique_name()
        )
        return Batch(writer, completion_marker.number), completion_marker

    def _decision_path(self, batch: Batch) -> str:
        return f"{self.target}/decisions/{batch.key}.json"

    def _decide(
        self, batch: Batch, settings: Settings, **extra_fields
    ) -> tuple[Settings, dict]:
        """Record or reload a batch's routing inputs so that replays are deterministic.

        Credentials are excluded because the password must never be recorded.
        """
        route_settings = asdict(settings)
        del route_settings["sink_user"], route_settings["sink_password"]
        payload = json.dumps(extra_fields | {"settings": route_settings})
        decision = json.loads(
            files.get_or_record_decision(
                self.spark, self._decision_path(batch), payload
            )
        )
        return replace(settings, **decision["settings"]), decision


def ship(
    feed: Feed, target: str, settings: SettingsSource = None, **options
) -> Shipper:
    """Create a job that delivers a feed to a target folder; run with ``start`` or ``drain``."""
    spark = feed.sparkSession if isinstance(feed, DataFrame) else feed.spark
    return Delivery(spark, target, settings, **options).job(feed)


def _collect_routes(rows: DataFrame) -> list[Row]:
    """Collect the distinct (transport, addressed) pairs. There are only ever a few."""
    return (
        rows.selectExpr("transport", "address != '' AS addressed").distinct().collect()
    )


def _split_batch(
    rows: DataFrame, batch: Batch, limit: int | None
) -> Iterator[tuple[Batch, DataFrame]]:
    """Split a batch into flushes of at most ``limit`` rows."""
    last_flush_no = max(rows.count() - 1, 0) // limit if limit else 0
    if not last_flush_no:
        yield batch, rows
        return
    validate_feed_files(rows)
    with cached(assign_flush_numbers(rows.drop(FEED_FILE), limit)) as numbered_df:
        for flush_no in range(last_flush_no + 1):
            sub_batch_df = numbered_df.filter(F.col("flush_no") == flush_no)
            yield batch._replace(part=flush_no - last_flush_no), sub_batch_df
