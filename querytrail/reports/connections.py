"""Connection-level reports: transactions, retries and repeated statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import (
    SECOND,
    event_date,
    event_utime,
    seconds_to_micros,
)
from querytrail.functions.statements import normalized_feed_status
from querytrail.functions.text import fingerprint
from querytrail.operators.conform import deduplicate_events
from querytrail.operators.split_window import SkewSafeWindow, running_max
from querytrail.schema import CONNECTION_KEY, FEED_CONNECTION_KEY

# Error codes for lock wait timeout and deadlock.
LOCK_ERROR_CODES = [1205, 1213]


def _get_connection_events(feed: DataFrame, *columns: Column) -> DataFrame:
    connection_events = feed.filter("connection_id IS NOT NULL")
    return deduplicate_events(
        connection_events, "connection_id", "arrival_utime", *columns
    )


def _query_fingerprint() -> Column:
    return fingerprint("query").alias("text")


def _arrival_span() -> Column:
    return F.max_by("arrival_utime", "seq") - F.min_by("arrival_utime", "seq")


def reconstruct_transactions(feed: DataFrame) -> DataFrame:
    """Return one row per transaction with its statement count, duration and outcome."""
    in_transaction = F.col("inside")
    events = _get_connection_events(
        feed,
        F.col("in_transaction").eqNullSafe(True).alias("inside"),
        F.col("sql_command").eqNullSafe("COMMIT").alias("commits"),
        F.col("sql_command").eqNullSafe("ROLLBACK").alias("rolls_back"),
        F.zeroifnull("query_time_secs").alias("seconds"),
    )

    # A transaction's statements and closing event share the last non-transactional event before them.
    labelled_events = SkewSafeWindow(FEED_CONNECTION_KEY, ["seq"], like=feed).preceding(
        events, after_seq=running_max(F.when(~in_transaction, F.col("seq")))
    )
    outcome = (
        F.when(F.bool_and(in_transaction), "open")
        .when(F.max_by("commits", "seq"), "commit")
        .when(F.max_by("rolls_back", "seq"), "rollback")
        .otherwise("other")
    )
    transactions = labelled_events.groupBy(*FEED_CONNECTION_KEY, "after_seq").agg(
        F.min("seq").alias("first_seq"),
        F.count_if(in_transaction).alias("statements"),
        F.sum(F.when(in_transaction, F.col("seconds"))).alias("busy_secs"),
        outcome.alias("outcome"),
        _arrival_span().alias("span_micros"),
    )
    return transactions.filter("statements > 0").select(
        "source_id",
        "first_seq",
        "connection_id",
        "statements",
        "busy_secs",
        "outcome",
        "span_micros",
    )


def retry_chains(feed: DataFrame) -> DataFrame:
    """Return one row per retry chain: a statement that hit a lock error and its immediate retries."""
    events = _get_connection_events(
        feed, normalized_feed_status().alias("status"), _query_fingerprint()
    )

    def starts_new_chain(previous: Column, current: Column) -> Column:
        is_retry = previous["status"].isin(LOCK_ERROR_CODES) & (
            previous["text"] == current["text"]
        )
        return ~is_retry.eqNullSafe(True)

    numbered_events = SkewSafeWindow(
        FEED_CONNECTION_KEY, ["seq"], like=feed
    ).number_runs(
        events, "chain", F.struct("status", "text"), starts_run=starts_new_chain
    )
    chains = numbered_events.groupBy(*FEED_CONNECTION_KEY, "chain").agg(
        F.min("seq").alias("first_seq"),
        F.count("*").alias("attempts"),
        F.min_by("status", "seq").alias("first_status"),
        F.max_by("status", "seq").alias("final_status"),
        _arrival_span().alias("elapsed_micros"),
    )
    return chains.filter(F.col("first_status").isin(LOCK_ERROR_CODES)).select(
        "source_id",
        "first_seq",
        "connection_id",
        "attempts",
        "first_status",
        "final_status",
        "elapsed_micros",
    )


def repeated_statement_runs(
    events: DataFrame, min_executions: int = 10, max_gap_secs: int = 1
) -> DataFrame:
    """Find runs of consecutive executions of one digest on a connection (N+1 query patterns)."""
    timed_events = events.withColumn("utime", event_utime())
    execution_stats = timed_events.groupBy(
        *CONNECTION_KEY, "utime", "digest_hash", _query_fingerprint()
    ).agg(
        F.count("*").alias("executions"), F.sum("query_time_secs").alias("total_secs")
    )

    def starts_new_run(previous: Column, current: Column) -> Column:
        within_max_gap = current["utime"] - previous["utime"] <= max_gap_secs * SECOND
        return ~(
            within_max_gap & (current["digest_hash"] == previous["digest_hash"])
        ).eqNullSafe(True)

    numbered_executions = SkewSafeWindow(
        CONNECTION_KEY, ["utime", "digest_hash"], like=timed_events
    ).number_runs(
        execution_stats,
        "run",
        F.struct("utime", "digest_hash"),
        starts_run=starts_new_run,
    )
    runs = (
        numbered_executions.filter("digest_hash != ''")
        .groupBy(*CONNECTION_KEY, "digest_hash", "run")
        .agg(
            F.timestamp_micros(F.min("utime")).alias("first_time"),
            F.timestamp_micros(F.max("utime")).alias("last_time"),
            F.sum("executions").alias("executions"),
            F.sum("total_secs").alias("total_secs"),
            F.count_distinct("text").alias("distinct_texts"),
        )
    )
    return runs.filter(F.col("executions") >= min_executions).drop("run")


def cacheable_reads(events: DataFrame, ttl_secs: int = 60) -> DataFrame:
    """Return the reads a result cache would have served, and their query time, per digest."""
    order_cols = ["utime", "micros", "digest_hash"]
    eligible_reads = events.filter(
        "sql_command = 'SELECT' AND status = 0 AND NOT in_transaction"
    )
    timed_reads = eligible_reads.withColumns(
        {
            "text": _query_fingerprint(),
            "utime": event_utime(),
            "micros": seconds_to_micros(),
        }
    )
    read_counts = timed_reads.groupBy("schema", "text", *order_cols).agg(
        F.count("*").alias("reads")
    )
    with_previous_read = SkewSafeWindow(
        ["schema", "text"], order_cols, like=timed_reads
    ).preceding(read_counts, previous_utime=running_max(F.col("utime")))
    is_cached = F.col("utime") - F.col("previous_utime") <= ttl_secs * SECOND
    hits = F.when(is_cached, F.col("reads")).otherwise(F.col("reads") - 1)
    digest_stats = with_previous_read.groupBy("schema", "digest_hash").agg(
        F.sum("reads").alias("reads"),
        F.sum(hits).alias("hits"),
        (F.sum(hits * F.col("micros")) / SECOND).alias("hit_secs"),
    )
    return digest_stats.filter("hits > 0")


def new_client_addresses(events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Find days when an active user connected from an IP they had not used in the lookback window."""
    day = F.col("event_date")
    address_window = Window.partitionBy("user", "client_ip").orderBy(day)
    daily_activity = (
        events.filter("client_ip != ''")
        .groupBy("user", "client_ip", event_date())
        .agg(
            F.count("*").alias("statements"),
            F.count_if(F.col("status") != 0).alias("failed"),
            F.sum("rows_sent").alias("rows_sent"),
        )
    )

    # Cap each interval at the address's next active day, so no day counts an address twice.
    known_until = F.least(
        F.lead(day).over(address_window), F.date_add(day, lookback_days)
    )
    intervals = (
        daily_activity.withColumn("until", known_until)
        .groupBy("user", day, "until")
        .count()
    )
    known_address_counts = (
        intervals.withColumn(
            "event_date", F.explode(F.sequence(F.date_add(day, 1), "until"))
        )
        .groupBy("user", day)
        .agg(F.sum("count").alias("known_addresses"))
    )
    days_since_last_seen = F.coalesce(
        F.datediff(day, F.lag(day).over(address_window)), F.lit(lookback_days + 1)
    )
    return (
        daily_activity.withColumn("days_away", days_since_last_seen)
        .filter(F.col("days_away") > lookback_days)
        .join(known_address_counts, ["user", "event_date"])
        .select(
            "user",
            "client_ip",
            day,
            "known_addresses",
            "statements",
            "failed",
            "rows_sent",
        )
    )
