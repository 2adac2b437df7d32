"""Compare live statements with the history of their query digests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import utc_date
from querytrail.operators.conform import get_timestamped_events
from querytrail.operators.joins import lookup
from querytrail.operators.percentiles import exact_percentiles
from querytrail.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.jobs import LiveTable

_HISTORY_BATCH = Batch("history")


def digest_catalog(history: DataFrame, feed: DataFrame, path: str) -> LiveTable:
    """Build a live table of all digests seen, flagged ``is_new`` if absent from ``history``."""
    schema = build_schema(
        digest_hash=STRING,
        digest_text=STRING,
        executions=BIGINT,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        is_new=BOOLEAN,
    )
    table = StoredTable(feed.sparkSession, path, schema)

    def build_entries(events: DataFrame, is_new: bool) -> DataFrame:
        return events.filter("digest_hash != ''").select(
            "digest_hash",
            "digest_text",
            F.lit(1).alias("executions"),
            F.col("event_time").alias("first_seen"),
            F.col("event_time").alias("last_seen"),
            F.lit(is_new).alias("is_new"),
        )

    def merge_by_digest(entries: DataFrame) -> DataFrame:
        return entries.groupBy("digest_hash").agg(
            F.coalesce(F.min(F.nullif("digest_text", F.lit(""))), F.lit("")).alias(
                "digest_text"
            ),
            F.sum("executions").alias("executions"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.bool_and("is_new").alias("is_new"),
        )

    table.append(merge_by_digest(build_entries(history, is_new=False)), _HISTORY_BATCH)
    return LiveTable(
        build_entries(get_timestamped_events(feed), is_new=True),
        table,
        resolve=merge_by_digest,
    )


def slow_outliers(
    history: DataFrame,
    feed: DataFrame,
    path: str,
    percent: int = 99,
    min_executions: int = 20,
) -> LiveTable:
    """Emit one alert per event that exceeds its digest's historical latency percentile.

    Baselines are stored on the first run and never updated. They are looked up per batch because,
    unlike a stream-static join, a batch lookup can split a skewed digest across tasks.
    """
    spark = feed.sparkSession
    baselines = StoredTable(
        spark,
        f"{path}/_baselines",
        build_schema(digest_hash=STRING, baseline_secs=DOUBLE),
    )
    if not baselines.holds(_HISTORY_BATCH):
        successes = history.filter("status = 0 AND digest_hash != ''")
        thresholds = exact_percentiles(
            successes, ["digest_hash"], {"baseline_secs": percent}
        )
        baselines.append(
            thresholds.filter(F.col("executions") >= min_executions), _HISTORY_BATCH
        )

    schema = build_schema(
        source_id=STRING,
        seq=BIGINT,
        digest_hash=STRING,
        query_time_secs=DOUBLE,
        baseline_secs=DOUBLE,
        arrival_date=DATE,
    )
    table = StoredTable(spark, path, schema, partition_by="arrival_date")

    def write_batch(events: DataFrame, batch: Batch) -> None:
        joined = lookup(events, baselines.read(), ["digest_hash"], spread_by="seq")
        table.append(joined.filter("query_time_secs > baseline_secs").distinct(), batch)

    arrival_date = utc_date(F.col("arrival_utime")).alias("arrival_date")
    events = feed.select(
        "source_id", "seq", "digest_hash", "query_time_secs", arrival_date
    )
    return LiveTable(events, table, write_batch, resolve=DataFrame.distinct)
