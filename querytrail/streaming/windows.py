"""Windowed aggregations of the live feed for dashboards and alerts. Late data counts by default."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import timestamp_to_utc_date
from querytrail.functions.statements import normalized_feed_status
from querytrail.operators.conform import get_timestamped_events
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.cleaning import EventDeduplicator
from querytrail.streaming.jobs import LiveTable

_WINDOW_COLUMNS = ["window_start", "window_date"]


def _aggregate_by_window(
    events: DataFrame, key: str, window: Column, **metrics: Column
) -> DataFrame:
    agg_df = events.groupBy(key, window).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    start = F.col("window.start")
    day = timestamp_to_utc_date("window.start")
    return agg_df.select(
        key, start.alias("window_start"), *metrics, day.alias("window_date")
    )


def load_windows(feed: DataFrame, path: str, lateness: str | None = None) -> LiveTable:
    """Aggregate statement counts, failures, and query and lock time per server and minute.

    ``lateness``, such as ``"2 days"``, sets a watermark: Spark evicts the state of older windows
    and drops events that arrive late for them.
    """
    events = get_timestamped_events(feed)
    query_secs = F.zeroifnull("query_time_secs")
    events = events.withWatermark("event_time", lateness) if lateness else events
    metrics = {
        "statements": F.count("*"),
        "failed": F.count_if(normalized_feed_status() != 0),
        "total_secs": F.sum(query_secs),
        "max_secs": F.max(query_secs),
        "lock_secs": F.sum(F.zeroifnull("lock_time_secs")),
    }
    load_df = _aggregate_by_window(
        events, "source_id", F.window("event_time", "1 minute"), **metrics
    )
    table = StoredTable(
        feed.sparkSession, path, load_df.schema, partition_by="window_date"
    )

    def get_latest_per_window(df: DataFrame) -> DataFrame:
        latest_metrics = [F.max_by(name, "statements").alias(name) for name in metrics]
        return df.groupBy("source_id", *_WINDOW_COLUMNS).agg(*latest_metrics)

    return LiveTable(
        load_df, table, table.append, get_latest_per_window, output_mode="update"
    )


def error_alerts(
    feed: DataFrame, path: str, min_failures: int = 3, min_percent: int = 20
) -> LiveTable:
    """Alert on sliding ten-minute windows in which a schema has a high failure rate.

    Events are deduplicated before counting. An alert is retracted when late-arriving successes
    bring the rate back below ``min_percent``.
    """
    columns = [
        "source_id",
        "seq",
        "arrival_utime",
        "query_start_utime",
        "schema",
        "status",
    ]
    deduplicator = EventDeduplicator(feed.sparkSession, f"{path}/_events", columns)
    metrics = {
        "statements": F.count("*"),
        "failures": F.count_if(normalized_feed_status() != 0),
    }

    def count_by_window(events: DataFrame) -> DataFrame:
        window = F.window("event_time", "10 minutes", "5 minutes")
        return _aggregate_by_window(
            get_timestamped_events(events).fillna(""), "schema", window, **metrics
        )

    def sum_partial_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("schema", *_WINDOW_COLUMNS).agg(
            *[F.sum(c).alias(c) for c in metrics]
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicator.add(batch_df, batch)
        table.append(count_by_window(deduplicator.read_batch(batch)), batch)
        deduplicator.compact()

    table = StoredTable(
        deduplicator.spark,
        path,
        count_by_window(feed).schema,
        partition_by="window_date",
    )
    failures = F.col("failures")
    is_alert = (failures >= min_failures) & (
        failures * 100 >= F.col("statements") * min_percent
    )
    return LiveTable(
        feed.select(columns), table, process_batch, sum_partial_counts, shown=is_alert
    )
