"""Load trends. Standard windows here run over daily or hourly rows, so their size is bounded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import (
    HOUR,
    event_date,
    event_utime,
    floor_div,
    seconds_to_micros,
    utc_date,
    week_start,
)
from querytrail.operators.split_window import SkewSafeWindow, total
from querytrail.sources.files import checkpoint

_TRAILING_HOURS = 24


def load_timeline(events: DataFrame) -> DataFrame:
    """Return gap-filled hourly load, splitting each statement's time across the hours it spans."""
    start, end = F.col("start"), F.col("end")
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")
    hour = F.col("hour")
    intervals = events.select(
        event_utime().alias("start"), (event_utime() + seconds_to_micros()).alias("end")
    )

    # Pre-aggregate statements that span the same hours: only the first and last can be partial.
    spans = checkpoint(
        intervals.withColumn("first_hour", floor_div(start, HOUR))
        .withColumn("last_hour", floor_div(F.greatest(start, end - 1), HOUR))
        .groupBy(first_hour, last_hour)
        .agg(
            F.count("*").alias("statements"),
            F.sum(F.least(end, (first_hour + 1) * HOUR) - start).alias("busy_in_first"),
            F.sum(end - F.greatest(start, last_hour * HOUR)).alias("busy_in_last"),
        )
    )
    statements = F.col("statements")
    busy_micros = (
        F.when(hour == first_hour, F.col("busy_in_first"))
        .when(hour == last_hour, F.col("busy_in_last"))
        .otherwise(statements * HOUR)
    )
    last_trailing_hour = first_hour + (_TRAILING_HOURS - 1)
    hourly_load = (
        spans.withColumn(
            "hour",
            F.explode(
                F.sequence(first_hour, F.greatest(last_hour, last_trailing_hour))
            ),
        )
        .groupBy(hour)
        .agg(
            F.sum(F.when(hour == first_hour, statements)).alias("started"),
            F.sum(F.when(hour <= last_hour, busy_micros)).alias("busy_micros"),
            F.sum(F.when(hour <= last_trailing_hour, statements)).alias("started_24h"),
        )
    )
    all_hours = spans.select(
        F.explode(F.sequence(F.min(first_hour), F.max(last_hour))).alias("hour")
    )
    return (
        all_hours.join(hourly_load, "hour", "left")
        .fillna(0)
        .select(
            F.timestamp_micros(hour * HOUR).alias("hour_start"),
            "started",
            "busy_micros",
            (F.col("busy_micros") / HOUR).alias("mean_running"),
            "started_24h",
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return the peak statement concurrency per schema and day, and when it was first reached."""
    intervals = events.select(
        "schema", event_utime().alias("utime"), seconds_to_micros().alias("micros")
    )
    endpoints = intervals.filter("micros > 0").selectExpr(
        "schema", "stack(2, utime, 1, utime + micros, -1) AS (utime, change)"
    )
    deltas = endpoints.groupBy("schema", "utime").agg(
        F.sum("change").alias("change"), (F.max("change") > 0).alias("has_start")
    )
    running_totals = SkewSafeWindow(["schema"], ["utime"], like=intervals).preceding(
        deltas, running_before=total(F.col("change"))
    )
    concurrency_levels = (
        running_totals.filter("has_start")
        .groupBy(
            "schema",
            utc_date(F.col("utime")).alias("event_date"),
            (F.col("running_before") + F.col("change")).alias("running"),
        )
        .agg(F.min("utime").alias("first_reached"))
    )
    return concurrency_levels.groupBy("schema", "event_date").agg(
        F.max("running").alias("peak_running"),
        F.timestamp_micros(F.max_by("first_reached", "running")).alias("peak_time"),
    )


def index_usage_changes(events: DataFrame) -> DataFrame:
    """Return the days on which most executions of a digest stopped or resumed using an index."""
    daily_stats = (
        events.filter("status = 0 AND digest_hash != ''")
        .groupBy("schema", "digest_hash", event_date())
        .agg(
            F.count("*").alias("executions"),
            (F.count_if("no_index_used") * 2 > F.count("*")).alias("unindexed"),
            F.avg("query_time_secs").alias("mean_secs"),
        )
    )
    digest_window = Window.partitionBy("schema", "digest_hash").orderBy("event_date")
    previous = F.lag(F.struct("event_date", "unindexed", "mean_secs")).over(
        digest_window
    )
    return (
        daily_stats.withColumn("previous", previous)
        .filter("unindexed != previous.unindexed")
        .select(
            "schema",
            "digest_hash",
            "event_date",
            F.col("previous.event_date").alias("previous_date"),
            F.when(F.col("unindexed"), "lost").otherwise("regained").alias("change"),
            "executions",
            "mean_secs",
            F.col("previous.mean_secs").alias("previous_mean_secs"),
        )
    )


def explain_load_change(events: DataFrame, top: int = 10) -> DataFrame:
    """Rank digests by week-over-week change in query time, with the part due to query volume."""
    weekly_totals = events.groupBy(week_start(event_date()), "digest_hash").agg(
        F.count("*").alias("executions"), F.sum(seconds_to_micros()).alias("micros")
    )
    weekly_totals = checkpoint(weekly_totals)

    # Emit each week's totals twice: as its own values and as the next week's previous values.
    current_and_previous = weekly_totals.selectExpr(
        "digest_hash",
        "stack(2, week_start, executions, micros, 0L, 0L,"
        " date_add(week_start, 7), 0L, 0L, executions, micros)"
        " AS (week_start, executions, micros, previous_executions, previous_micros)",
    )
    changes = current_and_previous.groupBy("week_start", "digest_hash").agg(
        F.sum("executions").alias("executions"),
        F.sum("previous_executions").alias("previous_executions"),
        F.sum(F.col("micros") - F.col("previous_micros")).alias("change_micros"),
        F.try_divide(F.sum("previous_micros"), F.sum("previous_executions")).alias(
            "previous_mean"
        ),
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.abs("change_micros").desc(), "digest_hash"
    )
    weeks = weekly_totals.select("week_start").distinct()
    comparable_weeks = weeks.intersect(weeks.select(F.date_add("week_start", 7)))
    volume_effect = (F.col("executions") - F.col("previous_executions")) * F.col(
        "previous_mean"
    )
    return (
        changes.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .join(comparable_weeks, "week_start", "left_semi")
        .select(
            "week_start",
            "rank",
            "digest_hash",
            "executions",
            "previous_executions",
            "change_micros",
            F.coalesce(volume_effect, "change_micros").alias("volume_micros"),
        )
    )
