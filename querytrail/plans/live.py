"""Live tables built by replaying full input tables as streams that are stopped and resumed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from querytrail.sources.files import scratch_folder
from querytrail.sources.tables import read_table
from querytrail.streaming import cleaning, flush_watch, sessions, shapes, windows
from querytrail.streaming.jobs import LiveTable
from querytrail.streaming.replay import incremental_streams, replay


def _feed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return incremental_streams(spark, data_dir, "statement_feed", "arrival_utime")


def _flush_attempt_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return incremental_streams(spark, data_dir, "flush_log", "flush_utime")


def _replay_and_read_table(
    factory: Callable[..., LiveTable], *feeds: list[DataFrame]
) -> DataFrame:
    path = scratch_folder(feeds[0][0].sparkSession, "live")
    return replay(partial(factory, path=path), *feeds).read()


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed so that each event is stored exactly once."""
    return _replay_and_read_table(cleaning.events_once, _feed(spark, data_dir)).select(
        "source_id",
        "seq",
        "arrival_utime",
        "query_start_utime",
        "connection_id",
        "query",
    )


def stream_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a stream of cumulative session counters to per-statement deltas."""
    # Use one micro-batch per run, because the table's files are not ordered by seq.
    totals = incremental_streams(
        spark, data_dir, "session_totals", "seq", 3, max_batch_bytes=None
    )
    return _replay_and_read_table(cleaning.live_counter_deltas, totals)


def upsert_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current state of each batch from a stream of delivery attempts."""
    return _replay_and_read_table(
        cleaning.live_batch_states, _flush_attempt_streams(spark, data_dir)
    )


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statement count, failures and execution time per server and minute."""
    return _replay_and_read_table(windows.load_windows, _feed(spark, data_dir))


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for the ten-minute windows in which a schema has frequent errors."""
    return _replay_and_read_table(windows.error_alerts, _feed(spark, data_dir))


def stream_connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each connection's events using a five-minute inactivity gap."""
    return _replay_and_read_table(sessions.connection_sessions, _feed(spark, data_dir))


def stream_digest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a catalog of statement digests and flag those not found in the archive."""
    factory = partial(
        shapes.digest_catalog, read_table(spark, data_dir, "statement_archive")
    )
    return _replay_and_read_table(factory, _feed(spark, data_dir))


def stream_slow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming statements that exceed their digest's historical p99 latency."""
    factory = partial(
        shapes.slow_outliers, read_table(spark, data_dir, "statement_archive")
    )
    return _replay_and_read_table(factory, _feed(spark, data_dir))


def stream_unflushed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were not followed by a delivery from their server within five seconds."""
    streams = _feed(spark, data_dir), _flush_attempt_streams(spark, data_dir)
    return _replay_and_read_table(flush_watch.unflushed_events, *streams)
