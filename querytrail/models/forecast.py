"""Next week's hourly statement counts per schema.

A forecast is the recency-weighted mean of the same hour in earlier weeks. Individual hours are
noisy, so most of the weight goes to that hour's mean over all weekdays, or over both weekend days.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import (
    HOUR,
    WEEK,
    event_utime,
    floor_div,
    to_utime,
    utc_date,
)

_HOURS_PER_WEEK = WEEK // HOUR

# Exponential decay factor: the weight of each week relative to the following week.
_DECAY = 0.9

# Weight of the same-day mean; the rest goes to the weekday or weekend mean.
_SAME_DAY_WEIGHT = 0.3


def forecast_hourly_load(events: DataFrame, start: datetime) -> DataFrame:
    """Forecast the 168 hours from ``start`` for every schema with earlier events.

    Only events before ``start`` are used for training. Later events populate ``actual``,
    which is included along with the ``week_before`` baseline to evaluate the forecast.
    """
    offset = event_utime() - to_utime(start)
    weeks_ago = F.col("weeks_ago")
    statement_count = F.col("count")
    counts = (
        events.filter(
            F.col("event_time") < F.timestamp_micros(F.lit(to_utime(start) + WEEK))
        )
        .groupBy(
            "schema",
            (-floor_div(offset, WEEK)).alias("weeks_ago"),
            F.pmod(floor_div(offset, HOUR), F.lit(_HOURS_PER_WEEK)).alias("hour"),
        )
        .count()
    )
    hourly_stats = counts.groupBy("schema", "hour").agg(
        F.sum(F.when(weeks_ago == 0, statement_count)).alias("actual"),
        F.sum(F.when(weeks_ago == 1, statement_count)).alias("week_before"),
        F.sum(
            F.when(weeks_ago > 0, statement_count * F.pow(_DECAY, weeks_ago - 1))
        ).alias("weighted"),
    )
    hour_grid = (
        counts.filter(weeks_ago > 0)
        .groupBy("schema")
        .agg(((1 - F.pow(_DECAY, F.max(weeks_ago))) / (1 - _DECAY)).alias("weights"))
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1).cast("bigint"))),
        )
    )

    utime = F.col("hour") * HOUR + to_utime(start)
    is_weekend = F.weekday(utc_date(utime)) >= 5
    same_day_mean = F.col("weighted") / F.col("weights")
    day_type_mean = F.avg(same_day_mean).over(
        Window.partitionBy("schema", is_weekend, F.col("hour") % 24)
    )
    forecast = same_day_mean * _SAME_DAY_WEIGHT + day_type_mean * (1 - _SAME_DAY_WEIGHT)
    return (
        hour_grid.join(hourly_stats, ["schema", "hour"], "left")
        .fillna(0)
        .select(
            "schema",
            F.timestamp_micros(utime).alias("hour_start"),
            "actual",
            "week_before",
            forecast.alias("forecast"),
        )
    )
