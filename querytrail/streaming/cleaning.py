"""Live tables that deduplicate raw streams and convert cumulative totals to deltas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import utc_date
from querytrail.operators.counters import convert_totals_to_deltas
from querytrail.operators.joins import lookup
from querytrail.reports.ledger import get_latest_batch_attempts
from querytrail.schema import (
    BIGINT,
    DATE,
    FEED_CONNECTION_KEY,
    FEED_TYPES,
    LEDGER_TYPES,
    SESSION_COUNTERS,
    build_schema,
)
from querytrail.session import cached
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.jobs import LiveTable
from querytrail.streaming.last_totals import lookup_previous_totals


class EventDeduplicator(StoredTable):
    """Stores selected feed columns, deduplicated on (source_id, seq).

    A duplicate has the same arrival time as its original, so each batch is checked only against
    stored keys in its date partitions and time range. No other state is needed, and duplicates
    are detected no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Iterable[str]):
        self._columns = list(
            dict.fromkeys(["source_id", "seq", "arrival_utime", *columns])
        )
        types = {name: FEED_TYPES[name] for name in self._columns}
        super().__init__(
            spark, path, build_schema(**types, arrival_date=DATE), "arrival_date"
        )

    def add(self, rows: DataFrame, batch: Batch) -> None:
        """Append new events. Duplicates within the batch are combined before the shuffle."""
        arrival = F.col("arrival_utime")
        events_df = rows.select(*self._columns, utc_date(arrival).alias("arrival_date"))
        with cached(events_df):
            bounds_df = events_df.agg(
                F.min(arrival), F.max(arrival), F.collect_set("arrival_date")
            )
            min_utime, max_utime, dates = bounds_df.fillna(0).first()
            existing_df = self.read(map(str, dates)).filter(
                arrival.between(min_utime, max_utime)
            )
            self.append(
                events_df.distinct().join(
                    existing_df, ["source_id", "seq"], "left_anti"
                ),
                batch,
            )


def events_once(feed: DataFrame, path: str) -> LiveTable:
    """Build a live table of deduplicated events from an at-least-once feed."""
    table = EventDeduplicator(feed.sparkSession, path, FEED_TYPES)
    return LiveTable(feed, table, table.add)


def _deltas_from_previous_totals(events: DataFrame, known: DataFrame) -> DataFrame:
    """Compute counter deltas for distinct events newer than their connection's ``known`` rows."""
    last_seq_df = known.groupBy(*FEED_CONNECTION_KEY).agg(
        F.max("seq").alias("last_seq")
    )
    new_events_df = (
        lookup(events.distinct(), last_seq_df, FEED_CONNECTION_KEY, spread_by="seq")
        .filter("last_seq IS NULL OR seq > last_seq")
        .drop("last_seq")
    )
    combined_df = new_events_df.unionByName(known)
    return convert_totals_to_deltas(combined_df, SESSION_COUNTERS, like=events).filter(
        "is_new"
    )


def live_counter_deltas(totals: DataFrame, path: str) -> LiveTable:
    """Build a live table of per-statement counter deltas from a stream of session totals.

    Each server's events must first appear in seq order across batches. Keyed state supplies each
    batch with the latest prior rows of its connections, whose seq also identifies duplicates.
    Deltas are then computed as for a static table, which spreads a hot connection over many tasks.
    """
    arrival_date = utc_date(F.col("arrival_utime")).alias("arrival_date")
    events_df = totals.select(
        "source_id", "seq", "connection_id", *SESSION_COUNTERS, arrival_date
    )
    table = StoredTable(
        totals.sparkSession, path, events_df.schema, partition_by="arrival_date"
    )
    previous_df = lookup_previous_totals(totals).withColumn("is_new", F.lit(False))
    stream_df = events_df.withColumn("is_new", F.lit(True)).unionByName(
        previous_df, allowMissingColumns=True
    )

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        if not table.holds(batch):
            with cached(rows):
                deltas_df = _deltas_from_previous_totals(
                    rows.filter("is_new"), rows.filter("NOT is_new")
                )
                table.append(deltas_df, batch)

    return LiveTable(stream_df, table, process_batch)


def live_batch_states(attempts: DataFrame, path: str) -> LiveTable:
    """Build a live table of each batch's highest-numbered attempt, regardless of arrival order."""
    schema = build_schema(**LEDGER_TYPES, first_flush_utime=BIGINT, first_date=DATE)
    table = StoredTable(attempts.sparkSession, path, schema, partition_by="first_date")

    def keep_latest_attempts(rows: DataFrame) -> DataFrame:
        return get_latest_batch_attempts(
            rows,
            first_flush_utime=F.min("first_flush_utime"),
            first_date=F.min("first_date"),
        )

    prepared_df = attempts.fillna({"error": ""}).withColumns(
        {
            "first_flush_utime": F.col("flush_utime"),
            "first_date": utc_date(F.col("flush_utime")),
        }
    )
    return LiveTable(prepared_df, table, resolve=keep_latest_attempts)
