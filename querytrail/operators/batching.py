"""Admission control and batching per server and flush interval, in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import MILLISECOND, floor_div, floor_to
from querytrail.operators.conform import deduplicate_events
from querytrail.operators.split_window import SkewSafeWindow, row_count
from querytrail.settings import Settings
from querytrail.sources.files import checkpoint

_INTERVAL_KEYS = ["source_id", "interval_utime"]


def _add_interval_start(feed: DataFrame, interval_ms: int) -> DataFrame:
    start = floor_to(F.col("arrival_utime"), interval_ms * MILLISECOND)
    return feed.withColumn("interval_utime", start)


def assign_flush_numbers(feed: DataFrame, flush_limit: int) -> DataFrame:
    """Add a zero-based ``flush_no`` that increments every ``flush_limit`` rows in arrival order."""
    queued = feed.withColumn("queue", F.lit(0))
    arrival_window = SkewSafeWindow(
        ["queue"], ["arrival_utime", "source_id", "seq"], like=queued
    )
    ranked = arrival_window.preceding(queued, flush_no=row_count()).drop("queue")
    return ranked.withColumn("flush_no", floor_div(F.col("flush_no"), flush_limit))


def flag_queue_overflow(
    feed: DataFrame,
    capacity: int = Settings.queue_capacity,
    interval_ms: int = Settings.flush_interval_ms,
) -> DataFrame:
    """Flag the first ``capacity`` events per server and interval as ``admitted``; the rest overflow."""
    with_interval = _add_interval_start(feed, interval_ms)
    events = deduplicate_events(with_interval, "interval_utime")
    ranked = SkewSafeWindow(_INTERVAL_KEYS, ["seq"], like=with_interval).preceding(
        events, ahead=row_count()
    )
    return ranked.select(*events.columns, (F.col("ahead") < capacity).alias("admitted"))


def assign_batches(
    feed: DataFrame,
    batch_max: int = Settings.batch_max,
    interval_ms: int = Settings.flush_interval_ms,
) -> DataFrame:
    """Group each server's events into numbered batches that close when full or when the interval ends."""
    with_interval = _add_interval_start(feed, interval_ms)
    query_bytes = F.zeroifnull(F.octet_length("query")).alias("bytes")
    events = deduplicate_events(with_interval, "interval_utime", query_bytes)
    ranked = SkewSafeWindow(_INTERVAL_KEYS, ["seq"], like=with_interval).preceding(
        events, ahead=row_count()
    )
    batches = ranked.groupBy(
        *_INTERVAL_KEYS, floor_div(F.col("ahead"), batch_max).alias("slot")
    ).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("events"),
        F.sum("bytes").alias("query_bytes"),
    )
    batches = checkpoint(batches)
    batch_window = SkewSafeWindow(
        ["source_id"], ["interval_utime", "slot"], like=batches
    )
    return batch_window.preceding(batches, earlier=row_count()).select(
        "source_id",
        (F.col("earlier") + 1).alias("batch_no"),
        "interval_utime",
        "first_seq",
        "last_seq",
        "events",
        "query_bytes",
        F.when(F.col("events") == batch_max, "size")
        .otherwise("interval")
        .alias("closed_by"),
    )
