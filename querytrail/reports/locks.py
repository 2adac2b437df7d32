"""Long lock waits and the writes that may have caused them.

To avoid a pairwise range join, waits and writes are bucketed by ``assign_interval_buckets``.
Running maxima within each bucket then select the best matching write for each wait.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from querytrail.functions.clock import SECOND, seconds_to_micros
from querytrail.functions.statements import WRITE_COMMANDS
from querytrail.operators.conform import deduplicate_events
from querytrail.operators.graphs import find_roots
from querytrail.operators.intervals import INTERVAL_BUCKET_KEYS, assign_interval_buckets
from querytrail.sources.files import checkpoint

_LOCK_SCOPE_KEYS = ["source_id", "schema"]


def _get_wait_and_write_intervals(feed: DataFrame, min_wait_secs: int) -> DataFrame:
    """Return a ``start``/``end`` interval per long wait and per write; an event can be both."""
    start = F.col("query_start_utime")
    wait_micros = seconds_to_micros("lock_time_secs")
    wait_end = F.when(wait_micros >= min_wait_secs * SECOND, start + wait_micros)
    write_end = F.when(
        F.col("sql_command").isin(WRITE_COMMANDS), start + seconds_to_micros()
    )
    stacked_ends = F.stack(F.lit(2), F.lit(True), wait_end, F.lit(False), write_end)
    intervals = (
        feed.filter(start >= 0)
        .dropna(subset=["schema", "connection_id", "query_time_secs", "lock_time_secs"])
        .select("*", stacked_ends.alias("waits", "end"))
        .filter(F.col("end").isNotNull())
    )
    return checkpoint(
        deduplicate_events(
            intervals, "schema", "connection_id", "waits", start.alias("start"), "end"
        )
    )


def _add_best_write_from_other_connection(
    df: DataFrame, name: str, ranking_cols: list[Column], order: WindowSpec
) -> DataFrame:
    """Add the maximum ``ranking_cols`` over preceding writes from other connections as ``name``.

    This is the top-ranked preceding write or, if that is on the row's own connection, the best
    write that was ever outranked by a write from a different connection.
    """
    preceding_rows = order.rowsBetween(Window.unboundedPreceding, -1)
    current_write = F.when(~F.col("waits"), F.struct(*ranking_cols, "connection_id"))
    best_write = F.col(name)
    is_other_connection = best_write["connection_id"] != F.col("connection_id")
    outranked_write = F.when(
        is_other_connection & current_write.isNotNull(),
        F.least(best_write, current_write),
    )
    with_best_write = df.withColumn(name, F.max(current_write).over(preceding_rows))
    runner_up = F.max(outranked_write).over(preceding_rows)
    return with_best_write.withColumn(
        name, F.when(is_other_connection, best_write).otherwise(runner_up)
    )


def lock_wait_suspects(feed: DataFrame, min_wait_secs: int = 1) -> DataFrame:
    """Count other connections' writes that overlap each long wait, and find the longest overlap."""
    intervals = _get_wait_and_write_intervals(feed, min_wait_secs)
    start = F.col("start")
    end = F.col("end")
    is_wait = F.col("waits")

    # Either the write is running when the wait begins, or it begins during the wait.
    write_first = F.col("write_first")
    with_bounds = intervals.withColumn(
        "write_first", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "low": F.when(is_wait & ~write_first, start + 1).otherwise(start),
            "high": F.when(is_wait != write_first, end),
        }
    )
    bucket_keys = [*_LOCK_SCOPE_KEYS, "write_first", *INTERVAL_BUCKET_KEYS]
    bucketed = assign_interval_buckets(
        with_bounds, [*_LOCK_SCOPE_KEYS, "write_first"], "seq"
    )

    # An overlap runs from the later start to the earlier end. A write's score holds the terms
    # that depend on the write; the terms that depend on the wait are added afterwards.
    write_start = F.when(write_first, 0).otherwise(start)
    wait_start = F.when(write_first, start).otherwise(0)
    inverted_seq = F.bitwise_not("seq").alias("inverted_seq")
    bucket_window = Window.partitionBy(*bucket_keys)
    bucketed = _add_best_write_from_other_connection(
        bucketed,
        "ends_sooner",
        [(end - write_start).alias("score"), inverted_seq],
        bucket_window.orderBy(end, is_wait, "seq"),
    )
    bucketed = _add_best_write_from_other_connection(
        bucketed,
        "ends_later",
        [(-write_start).alias("score"), inverted_seq],
        bucket_window.orderBy(end.desc(), is_wait, "seq"),
    )

    def build_suspect(write: Column, wait_offset: Column) -> Column:
        overlap = (write["score"] + wait_offset).alias("overlap")
        return F.when(
            write.isNotNull(), F.struct(overlap, write["inverted_seq"].alias("seq"))
        )

    write_count = F.count_if(~is_wait)
    same_connection_writes = write_count.over(
        Window.partitionBy(*bucket_keys, "connection_id")
    )
    best_suspect = F.greatest(
        build_suspect(F.col("ends_sooner"), -wait_start),
        build_suspect(F.col("ends_later"), end - wait_start),
    )
    suspects_per_wait = (
        bucketed.withColumn(
            "suspects", write_count.over(bucket_window) - same_connection_writes
        )
        .filter(is_wait)
        .groupBy("source_id", "seq")
        .agg(F.sum("suspects").alias("suspects"), F.max(best_suspect).alias("best"))
    )
    waiters = intervals.filter(is_wait).join(
        suspects_per_wait, ["source_id", "seq"], "left"
    )
    return waiters.select(
        "source_id",
        "seq",
        (end - start).alias("wait_micros"),
        F.zeroifnull("suspects").alias("suspects"),
        F.bitwise_not("best.seq").alias("suspect_seq"),
        F.col("best.overlap").alias("overlap_micros"),
    )


def lock_wait_roots(feed: DataFrame, min_wait_secs: int = 1) -> DataFrame:
    """Return each blocked statement's direct blocker and the root of its blocking chain.

    The blocker is the most recently started write on another connection that was still running
    when the wait began.
    """
    start, is_wait = F.col("start"), F.col("waits")
    with_bounds = _get_wait_and_write_intervals(feed, min_wait_secs).withColumns(
        {
            "low": F.when(is_wait, start).otherwise(start + 1),
            "high": F.when(~is_wait, F.col("end")),
        }
    )
    writes_first_window = Window.partitionBy(
        *_LOCK_SCOPE_KEYS, *INTERVAL_BUCKET_KEYS
    ).orderBy(is_wait, "seq")
    bucketed = _add_best_write_from_other_connection(
        assign_interval_buckets(with_bounds, _LOCK_SCOPE_KEYS, "seq"),
        "blocker",
        [start, F.col("seq")],
        writes_first_window,
    )
    blocking_edges = (
        bucketed.filter(is_wait & F.col("blocker").isNotNull())
        .groupBy("source_id", F.col("seq").alias("node"))
        .agg(F.max("blocker")["seq"].alias("parent"))
    )
    return find_roots(blocking_edges, ["source_id"]).selectExpr(
        "source_id", "node AS seq", "parent AS blocker_seq", "root AS root_seq", "depth"
    )
