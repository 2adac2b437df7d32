"""Latency reports: slowest statements, distributions and regressions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import event_date, seconds_to_micros, week_start
from querytrail.operators.percentiles import exact_percentiles


def slowest_statements(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` slowest executions of each digest, with their full query text."""
    detail_cols = ["event_time", "connection_id", "rows_examined", "user", "query"]
    rank_window = Window.partitionBy("digest_hash").orderBy(
        F.desc("query_time_secs"), *detail_cols
    )
    rank = F.row_number().over(rank_window).alias("rank")
    ranked = events.filter("digest_hash != ''").select(
        "digest_hash", rank, "query_time_secs", *detail_cols
    )
    return ranked.filter(F.col("rank") <= top_n)


def latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute the exact median and tail latency of each digest's successful executions."""
    percentiles = {"p50_secs": 50, "p95_secs": 95, "p99_secs": 99, "max_secs": 100}
    return exact_percentiles(events.filter("status = 0"), ["digest_hash"], percentiles)


def latency_histogram(events: DataFrame) -> DataFrame:
    """Bucket latencies by powers of two per schema and command, with cumulative shares."""
    # Use the highest set bit, since a floating-point logarithm is inexact near powers of two.
    lower_bound = F.expr(
        "if(micros = 0, 0, shiftleft(1L, length(bin(micros)) - 1))"
    ).alias("low_micros")
    buckets = (
        events.withColumn("micros", seconds_to_micros())
        .groupBy("schema", "sql_command", lower_bound)
        .count()
    )
    command_window = Window.partitionBy("schema", "sql_command")
    cumulative_count = F.sum("count").over(command_window.orderBy("low_micros"))
    return buckets.select(
        "schema",
        "sql_command",
        "low_micros",
        F.greatest(F.col("low_micros") * 2, F.lit(1)).alias("high_micros"),
        F.col("count").alias("statements"),
        (cumulative_count / F.sum("count").over(command_window)).alias(
            "cumulative_share"
        ),
    )


def latency_regressions(
    events: DataFrame, factor: int = 2, min_executions: int = 3
) -> DataFrame:
    """Find digests whose median latency is at least ``factor`` times the previous calendar week's."""
    group_keys = ["digest_hash", "week_start"]
    metric_cols = ["executions", "median_micros", "mean_examined"]
    successful_events = events.filter("status = 0 AND digest_hash != ''").withColumn(
        "week_start", week_start(event_date())
    )
    weekly_stats = (
        exact_percentiles(
            successful_events,
            group_keys,
            {"median_secs": 50},
            mean_examined="rows_examined",
        )
        .filter(F.col("executions") >= min_executions)
        .withColumn("median_micros", seconds_to_micros("median_secs"))
    )
    digest_window = Window.partitionBy("digest_hash").orderBy("week_start")
    previous = F.col("previous")
    return (
        weekly_stats.withColumn(
            "previous", F.lag(F.struct("week_start", *metric_cols)).over(digest_window)
        )
        .filter(F.date_add(previous["week_start"], 7) == F.col("week_start"))
        .filter(previous["median_micros"] > 0)
        .filter(F.col("median_micros") >= previous["median_micros"] * factor)
        .select(
            *group_keys,
            *metric_cols,
            *[previous[name].alias(f"previous_{name}") for name in metric_cols],
        )
    )
