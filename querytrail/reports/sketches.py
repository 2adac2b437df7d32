"""Bounded-size daily sketches that support weekly reports after the raw events expire."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import event_date, week_start
from querytrail.schema import CONNECTION_KEY

# A KLL sketch of this size has a rank error of about 0.001 and takes under 100 kB.
_QUANTILE_SKETCH_K = 3_000

# 2^15 buckets give distinct counts a standard error of 0.6 percent in 32 kB.
_DISTINCT_SKETCH_LG_K = 15

_PERCENTILES = {"p50_secs": 0.5, "p95_secs": 0.95, "p99_secs": 0.99}
_DISTINCT_METRICS = ["connections", "addresses", "shapes", "texts"]


def daily_latency_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable quantile sketch of ``query_time_secs`` per schema and day."""
    return events.groupBy("schema", event_date()).agg(
        F.count("*").alias("executions"),
        F.kll_sketch_agg_double("query_time_secs", _QUANTILE_SKETCH_K).alias("sketch"),
    )


def weekly_latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate latency percentiles per schema and week from ``daily_latency_sketches``."""
    weekly_sketches = sketches.groupBy("schema", week_start(F.col("event_date"))).agg(
        F.sum("executions").alias("executions"),
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_K).alias("sketch"),
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in _PERCENTILES.items()
    }
    return weekly_sketches.withColumns(estimates).drop("sketch")


def daily_distinct_sketches(events: DataFrame) -> DataFrame:
    """Build daily HLL sketches of distinct connections, client IPs, digests and query texts."""

    # Sketches ignore empty strings. That is intended for IPs and digests; queries are hashed first.
    def build_sketch(value: Column | str, name: str) -> Column:
        return F.hll_sketch_agg(value, _DISTINCT_SKETCH_LG_K).alias(name)

    return events.groupBy(event_date()).agg(
        F.count("*").alias("statements"),
        build_sketch(F.xxhash64(*CONNECTION_KEY), "connections"),
        build_sketch(F.nullif("client_ip", F.lit("")), "addresses"),
        build_sketch(F.nullif("digest_hash", F.lit("")), "shapes"),
        build_sketch(F.xxhash64("query"), "texts"),
    )


def trailing_distinct_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct counts over a trailing window ending on each day that has events."""
    day = F.col("event_date")
    trailing_counts = (
        sketches.withColumn(
            "last_day", F.explode(F.sequence(day, F.date_add(day, days - 1)))
        )
        .groupBy("last_day")
        .agg(
            F.max(day).alias("event_date"),
            F.sum("statements").alias("statements"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_METRICS
            ],
        )
    )
    return trailing_counts.filter(day == F.col("last_day")).drop("last_day")
