"""Incrementally sessionize each connection's activity from the live feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import MINUTE, timestamp_to_utc_date, floor_div
from querytrail.operators.conform import get_timestamped_events
from querytrail.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    FEED_CONNECTION_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from querytrail.sources.stored_table import StoredTable
from querytrail.streaming.jobs import LiveTable

_SCHEMA = build_schema(
    source_id=STRING,
    connection_id=BIGINT,
    session_start=TIMESTAMP,
    last_start=TIMESTAMP,
    statements=BIGINT,
    busy_secs=DOUBLE,
    last_date=DATE,
)


def _add_up(partial_sessions: DataFrame, session_key: Column) -> DataFrame:
    """Aggregate partial sessions by connection and ``session_key``."""
    return (
        partial_sessions.withColumn("session", session_key)
        .groupBy(*FEED_CONNECTION_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_start").alias("last_start"),
            F.sum("statements").alias("statements"),
            F.sum("busy_secs").alias("busy_secs"),
        )
        .drop("session")
        .withColumn("last_date", timestamp_to_utc_date("last_start"))
    )


def _merge_sessions(partial_sessions: DataFrame, max_gap: int) -> DataFrame:
    """Merge partial sessions that are at most ``max_gap`` microseconds apart."""
    window = Window.partitionBy(*FEED_CONNECTION_KEY).orderBy("session_start")
    active_until = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("session_start") - F.unix_micros(active_until) > max_gap
    )
    flagged = partial_sessions.withColumn("follows_pause", is_new_session)
    return _add_up(flagged, F.count_if("follows_pause").over(window))


def connection_sessions(feed: DataFrame, path: str, idle_minutes: int = 5) -> LiveTable:
    """Build a live table with one row per session.

    A statement can merge two stored sessions no matter how late it arrives. Statements are
    pre-aggregated into time slots as wide as the idle timeout, so even a busy connection has
    only a few hundred partial sessions to sort per day.
    """
    max_gap = idle_minutes * MINUTE
    table = StoredTable(feed.sparkSession, path, _SCHEMA, partition_by="last_date")

    def sessionize(df: DataFrame) -> DataFrame:
        return _merge_sessions(
            _add_up(df, floor_div(F.unix_micros("session_start"), max_gap)), max_gap
        )

    statements = get_timestamped_events(
        feed.filter("connection_id IS NOT NULL")
    ).select(
        *FEED_CONNECTION_KEY,
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("last_start"),
        F.lit(1).alias("statements"),
        F.zeroifnull("query_time_secs").alias("busy_secs"),
    )
    return LiveTable(statements, table, resolve=sessionize)
