"""Exact latency percentiles per group, without sorting or collecting a whole group in one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import SECOND, floor_div

# Each log-scale bin is about 2 percent wide, so a group has at most a few thousand bins.
_BINS_PER_DOUBLING = 32


def _position(percentile: int) -> Column:
    """Return the 1-based nearest rank, ``ceil(executions * percentile / 100)``."""
    return floor_div(F.col("executions") * percentile + 99, 100)


def exact_percentiles(
    events: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    **mean_columns: str
) -> DataFrame:
    """Compute ``executions`` and named nearest-rank percentiles of ``query_time_secs`` per group.

    Equal durations are pre-aggregated before the shuffle. A coarse histogram then locates the bin
    containing each target rank, and only the values in those bins are sorted. ``mean_columns``
    maps output names to input columns to average as well; these must not contain nulls.
    """
    duration_secs = F.col("query_time_secs")
    bin_index = F.floor(F.log2(1 + duration_secs * SECOND) * _BINS_PER_DOUBLING)
    sums = [
        F.sum(F.col(column).cast("double")).alias(name)
        for name, column in mean_columns.items()
    ]
    value_counts = events.groupBy(*keys, "query_time_secs").agg(
        F.count("*").alias("count"), *sums
    )
    value_counts = value_counts.withColumn("band", bin_index)

    group_window = Window.partitionBy(*keys)
    histogram = value_counts.groupBy(*keys, "band").agg(
        F.sum("count").alias("in_band"),
        *[F.sum(name).alias(name) for name in mean_columns]
    )
    executions = F.sum("in_band").over(group_window)
    histogram = histogram.withColumns(
        {
            "below": F.sum("in_band").over(group_window.orderBy("band"))
            - F.col("in_band"),
            "executions": executions,
            **{
                name: F.sum(name).over(group_window) / executions
                for name in mean_columns
            },
        }
    )
    contains_rank = [
        (_position(percentile) - F.col("below")).between(1, F.col("in_band"))
        for percentile in percentiles.values()
    ]
    target_bins = histogram.filter(reduce(operator.or_, contains_rank))
    candidates_df = value_counts.drop(*mean_columns).join(target_bins, [*keys, "band"])

    bin_window = Window.partitionBy(*keys, "band").orderBy(duration_secs)
    ranked_df = candidates_df.withColumn(
        "reached", F.col("below") + F.sum("count").over(bin_window)
    )
    return ranked_df.groupBy(*keys, "executions", *mean_columns).agg(
        *[
            F.min(
                F.when(F.col("reached") >= _position(percentile), duration_secs)
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )
