"""Reports on sampled server status variables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import SECOND, utc_date
from querytrail.operators.counters import counter_delta
from querytrail.operators.split_window import SkewSafeWindow, last_non_null

CUMULATIVE_COUNTERS = [
    "events_captured",
    "events_archived",
    "events_dropped",
    "flush_errors",
]


def _numeric_samples(samples: DataFrame, variable_names: list[str]) -> DataFrame:
    """Return the given variables' non-negative integer samples, parsed into ``value``."""
    is_numeric = F.col("variable_value").rlike(r"\A[0-9]{1,18}\z")
    valid_samples = samples.filter(
        F.col("variable_name").isin(variable_names) & is_numeric
    )
    return valid_samples.withColumn("value", F.col("variable_value").try_cast("bigint"))


def status_counter_increases(samples: DataFrame) -> DataFrame:
    """Sum each cumulative counter's increase per server and day; a decrease means a restart."""
    series_keys = ["source_id", "variable_name"]
    with_utime = samples.withColumn("utime", F.unix_micros("sampled_at"))
    readings = (
        _numeric_samples(with_utime, CUMULATIVE_COUNTERS)
        .select(*series_keys, "utime", "value")
        .distinct()
    )
    value = F.col("value")
    previous = F.col("previous")
    return (
        SkewSafeWindow(series_keys, ["utime"], like=with_utime)
        .preceding(readings, previous=last_non_null(value))
        .groupBy(*series_keys, utc_date(F.col("utime")).alias("sample_date"))
        .agg(
            F.count("*").alias("samples"),
            F.sum(counter_delta(value, F.coalesce(previous, value))).alias("increase"),
            F.count_if(value < previous).alias("resets"),
        )
    )


def stalled_sources(samples: DataFrame, silence_secs: int = 60) -> DataFrame:
    """Return polls with queued events and no successful flush in the last ``silence_secs``."""
    variable_names = ["queue_depth", "flush_errors", "last_flush_utime"]
    polls = (
        _numeric_samples(samples, variable_names)
        .groupBy("source_id", "sampled_at")
        .agg(
            *[
                F.max(F.when(F.col("variable_name") == name, F.col("value"))).alias(
                    name
                )
                for name in variable_names
            ]
        )
    )
    micros_since_flush = F.unix_micros("sampled_at") - F.col("last_flush_utime")
    return polls.filter(
        (F.col("queue_depth") > 0) & (micros_since_flush > silence_secs * SECOND)
    ).select(
        "source_id",
        "sampled_at",
        "queue_depth",
        "flush_errors",
        F.when(F.col("last_flush_utime") > 0, micros_since_flush).alias(
            "silent_micros"
        ),
    )
