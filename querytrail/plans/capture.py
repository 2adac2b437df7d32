"""Capture pipeline stages, each run in isolation on the full feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.statements import count_secrets
from querytrail.operators import batching, conform, counters, enrich, live_settings
from querytrail.operators.conform import deduplicate_events
from querytrail.reports import feed as feed_reports
from querytrail.sources import tables
from querytrail.sources.tables import read_validated_table, read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_feed")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "setting_changes")


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with its declared schema and return row count and seq range per server."""
    feed = tables.ingest_events(spark, tables.table_path(data_dir, "statement_feed"))
    return feed.groupBy("source_id").agg(
        F.count("*").alias("received"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed values that would be rejected or silently overflow in the archive."""
    return feed_reports.validate_feed(
        read_validated_table(spark, data_dir, "statement_feed")
    )


def source_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each server's feed is duplicated, incomplete or out of order."""
    return feed_reports.source_feed_quality(_feed(spark, data_dir))


def stamp_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's start time as a timestamp with microsecond precision."""
    return conform.add_event_time(
        deduplicate_events(_feed(spark, data_dir), "query_start_utime")
    )


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows with nulls replaced by '', 0 or false."""
    return conform.get_valid_events(_feed(spark, data_dir))


def narrow_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow each event's counters to their stored 16-bit or 32-bit width, wrapping on overflow."""
    narrowed = conform.narrow_counters(_feed(spark, data_dir))
    return deduplicate_events(narrowed, *conform.NARROW_COLUMNS)


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the valid feed rows to the 42-column archive schema without writing them."""
    events = conform.truncate_statements(
        conform.get_valid_events(_feed(spark, data_dir))
    )
    return conform.conform_events(conform.narrow_counters(events))


def gate_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that arrived while capture was enabled on their server."""
    feed = _feed(spark, data_dir)
    events = deduplicate_events(feed, "arrival_utime")
    return live_settings.filter_capture_enabled(
        events, _changes(spark, data_dir), like=feed
    )


def capture_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive capture periods from the `enabled` setting and count the events in each."""
    return live_settings.summarize_capture_periods(
        _feed(spark, data_dir), _changes(spark, data_dir)
    )


def shed_overflow(spark: SparkSession, data_dir: str, capacity: int = 20) -> DataFrame:
    """Apply a queue capacity per server and flush interval, flagging later events as overflow."""
    return batching.flag_queue_overflow(_feed(spark, data_dir), capacity)


def bound_batches(spark: SparkSession, data_dir: str, batch_max: int = 10) -> DataFrame:
    """Assign each server's events to deterministic, numbered batches."""
    return batching.assign_batches(_feed(spark, data_dir), batch_max)


def truncate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each statement to the byte limit in effect on its server at the time."""
    return live_settings.truncate_to_live_limit(
        _feed(spark, data_dir), _changes(spark, data_dir)
    )


def digest_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing digest texts (statements with literals removed) and digest hashes."""
    feed = _feed(spark, data_dir).withColumn(
        "hash_supplied", enrich.is_non_empty("digest_hash")
    )
    enriched = enrich.hash_digests(enrich.digest_statements(feed))
    return deduplicate_events(enriched, "digest_text", "digest_hash", "hash_supplied")


def hash_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the digest hash for events that have a digest text but no hash."""
    return deduplicate_events(
        enrich.hash_digests(_feed(spark, data_dir)), "digest_hash"
    )


def redact_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact and count the password literals in each statement."""
    events = deduplicate_events(_feed(spark, data_dir), "query")
    return enrich.redact_statements(
        events.withColumn("secrets", count_secrets(F.col("query")))
    )


def classify_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the SQL command type for events that arrived without one."""
    feed = _feed(spark, data_dir).withColumn(
        "derived", ~enrich.is_non_empty("sql_command")
    )
    return deduplicate_events(enrich.classify_commands(feed), "sql_command", "derived")


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative session counters to per-statement deltas."""
    return counters.counter_deltas(read_table(spark, data_dir, "session_totals"))


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all setting changes and return each server's current settings."""
    return live_settings.get_effective_settings(_changes(spark, data_dir))


def settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each setting value per server."""
    return live_settings.build_settings_history(_changes(spark, data_dir))
