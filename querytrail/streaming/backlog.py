"""Track the number of events that have landed in the feed but have not been flushed.

The feed files serve as the queue, so no events are copied. A second, lightweight stream counts
events as they land, reading only the integer columns. The backlog is that count minus the events
recorded in the ledger. In a fleet, the backlog is also tracked per server.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.operators.conform import is_valid_row
from querytrail.reports.ledger import delivery_status
from querytrail.schema import BIGINT, STRING, build_schema
from querytrail.sources.records import VersionedRecord
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.ledger import REJECTED, SKIPPED, Ledger

# Per-server settings that can trigger an early flush.
SERVER_LIMITS = ["batch_max", "flush_interval_ms"]
_LIMITS = ["arrival_utime", *SERVER_LIMITS]


class Status(NamedTuple):
    """Service status metrics. Rejected and skipped rows do not count as events.

    ``queue_depth`` includes both unflushed events and events from failed flushes,
    so events_captured = events_archived + events_dropped + queue_depth.
    """

    events_captured: int
    events_archived: int
    events_dropped: int
    queue_depth: int
    flush_errors: int
    last_flush_utime: int


class RowCounts(NamedTuple):
    """The total number of feed rows, and the number that are valid, captured events."""

    rows: int
    events: int


class FlushUrgency(NamedTuple):
    """Whether any server's batch is full, and the shortest interval among backlogged servers."""

    is_full: bool = False
    interval_ms: int | None = None


class ServerQueues(StoredTable):
    """Tracks each server's unflushed event count and its limits as of its latest arrival.

    Arrivals append positive deltas and flushes append negative ones, in either order. Compaction
    drops servers that net to zero, so the table does not grow over time or with idle servers.
    """

    def __init__(self, spark: SparkSession, path: str):
        limits_schema = build_schema(**dict.fromkeys(_LIMITS, BIGINT))
        super().__init__(
            spark,
            path,
            build_schema(source_id=STRING, events=BIGINT, limits=limits_schema),
        )
        self._judged, self._urgency = {}, FlushUrgency()

    def enter(self, rows: DataFrame, batch: Batch) -> None:
        """Count new feed rows, which must have ``enabled`` and ``SERVER_LIMITS`` (null if unset)."""
        self._book(rows.withColumn("events", F.lit(1)), batch)

    def leave(self, rows: DataFrame, batch: Batch) -> None:
        """Subtract flushed feed rows from the queue counts."""
        null_limits = dict.fromkeys(SERVER_LIMITS, F.lit(None).cast(BIGINT))
        self._book(rows.withColumns(null_limits | {"events": F.lit(-1)}), batch)

    def waiting(self) -> DataFrame:
        """Return one row per server with unflushed ``events``."""
        return _net_queue_entries(self.read()).filter("events > 0")

    def urgency(self) -> FlushUrgency:
        """Return the flush urgency of backlogged servers. Runs a job only if the queues changed."""
        with self.lock:
            if (folders := self.folders()) != self._judged:
                agg_exprs = (
                    "count_if(events >= limits.batch_max) > 0",
                    "min(limits.flush_interval_ms)",
                )
                self._urgency = FlushUrgency(
                    *self.waiting().selectExpr(*agg_exprs).first()
                )
                self._judged = folders
            return self._urgency

    def reset(self) -> None:
        """Clear the queue counts of all servers."""
        with self.lock:
            if folders := self.folders():
                self.commit(retire=folders)

    def _book(self, rows: DataFrame, batch: Batch) -> None:
        # Flushed rows are already classified, so avoid rereading all their integer columns.
        if "fate" in rows.columns:
            events_df = rows.filter(~F.col("fate").isin(SKIPPED, REJECTED))
        else:
            events_df = rows.filter(F.col("enabled") & is_valid_row())
        # max() on a struct needs a sort aggregate, so reduce the rows with a hash aggregate first.
        agg_exprs = F.sum("events").alias("events"), F.max("arrival_utime").alias(
            "arrival_utime"
        )
        deltas_df = events_df.groupBy("source_id", *SERVER_LIMITS).agg(*agg_exprs)
        self.append(
            _net_queue_entries(deltas_df.withColumn("limits", F.struct(*_LIMITS))),
            batch,
        )
        with self.lock:
            self.compact(_net_queue_entries)


def _net_queue_entries(entries: DataFrame) -> DataFrame:
    agg_exprs = F.sum("events").alias("events"), F.max("limits").alias("limits")
    return entries.groupBy("source_id").agg(*agg_exprs).filter("events != 0")


class Backlog:
    """A running count of landed rows, persisted so that any process can query the status."""

    def __init__(self, folder: str, ledger: Ledger):
        self._ledger = ledger
        self._record = VersionedRecord(
            ledger.spark, f"{folder}/landed", rows=0, events=0, last_batch=None
        )
        self.servers = ServerQueues(ledger.spark, f"{folder}/servers")

    def count(self, rows: DataFrame, batch: Batch) -> None:
        """Count feed rows, which must have ``enabled``. A replay of the last batch is ignored."""
        if self._record.read()["last_batch"] != batch.key:
            batch_counts = rows.agg(
                F.count("*"), F.count_if(F.col("enabled") & is_valid_row())
            ).first()
            self._add(RowCounts(*batch_counts), last_batch=batch.key)

    def landed(self) -> RowCounts:
        """Return the total rows and events counted so far."""
        record = self._record.read()
        return RowCounts(record["rows"], record["events"])

    def taken(self) -> RowCounts:
        """Return the total rows and events consumed by flushes, regardless of outcome."""
        return RowCounts(*self._ledger.totals()[:2])

    def waiting(self) -> RowCounts:
        """Return the unflushed counts, which are negative while flushing is ahead of counting."""
        landed, consumed = self.landed(), self.taken()
        return RowCounts(landed.rows - consumed.rows, landed.events - consumed.events)

    def status(self) -> Status:
        """Return the service-wide status metrics without running a Spark job."""
        landed = self.landed()
        totals = self._ledger.totals()
        captured = max(landed.events, totals.accepted)
        queue_depth = captured - totals.archived - totals.dropped
        return Status(
            captured, totals.archived, totals.dropped, queue_depth, *totals[-2:]
        )

    def status_per_server(self) -> DataFrame:
        """Return per-server metrics as name/value rows. Outside a fleet, the only server is ''."""
        backlog_df = self.servers.waiting()
        if not self.servers.folders() and (event_count := self.waiting().events) > 0:
            backlog_df = self._ledger.spark.createDataFrame(
                [("", event_count)], ["source_id", "events"]
            )
        attempts_df = self._ledger.read().withColumn(
            "captured", F.expr("captured - rejected")
        )
        return delivery_status(attempts_df, backlog_df)

    def reset(self) -> None:
        """Reset the backlog to zero, correcting any drift caused by uncounted files."""
        self.servers.reset()
        unflushed = self.waiting()
        self._add(RowCounts(-unflushed.rows, -unflushed.events))

    def _add(self, delta: RowCounts, **extra_fields) -> None:
        def apply_delta(record: dict) -> dict:
            return {
                "rows": record["rows"] + delta.rows,
                "events": record["events"] + delta.events,
            } | extra_fields

        self._record.update(apply_delta)
