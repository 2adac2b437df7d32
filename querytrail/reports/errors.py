"""Error reports: failures by error type and hourly error rate spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import HOUR, event_utime, floor_div
from querytrail.sources.files import checkpoint


def error_summary(events: DataFrame) -> DataFrame:
    """Summarize failures by schema, code and message pattern, with each group's top digest."""
    error_keys = ["schema", "status", "sqlstate", "message_pattern"]
    # Null the details of successes so they aggregate to one row per schema in the same scan.
    details = {name: F.col(name) for name in ("sqlstate", "digest_hash", "user")}
    details["message_pattern"] = F.regexp_replace("error_message", "[0-9]+", "?")
    failure_cols = [
        F.when(F.col("status") != 0, column).alias(name)
        for name, column in details.items()
    ]
    outcome_counts = checkpoint(
        events.groupBy("schema", "status", *failure_cols).agg(
            F.count("*").alias("statements"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    failures = outcome_counts.filter("status != 0")
    failures_by_digest = failures.groupBy(*error_keys, "digest_hash").agg(
        F.sum("statements").alias("failures"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    digest_sort_key = F.struct(-F.col("failures"), "digest_hash")
    error_stats = failures_by_digest.groupBy(*error_keys).agg(
        F.sum("failures").alias("failures"),
        F.min_by("digest_hash", digest_sort_key).alias("top_digest_hash"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    user_counts = failures.groupBy(*error_keys).agg(
        F.count_distinct("user").alias("users")
    )
    schema_totals = outcome_counts.groupBy("schema").agg(
        F.sum("statements").alias("statements")
    )
    return (
        error_stats.join(user_counts, error_keys)
        .join(schema_totals, "schema")
        .withColumn("share", F.col("failures") / F.col("statements"))
        .select(
            *error_keys,
            "failures",
            "users",
            "share",
            "top_digest_hash",
            "first_seen",
            "last_seen"
        )
    )


def error_spikes(
    events: DataFrame, baseline_hours: int = 168, factor: int = 3, min_failures: int = 3
) -> DataFrame:
    """Find hours when a schema's failure rate exceeds ``factor`` times its trailing baseline."""
    hourly_counts = events.groupBy(
        "schema", floor_div(event_utime(), HOUR).alias("hour")
    ).agg(
        F.count("*").alias("statements"),
        F.count_if(F.col("status") != 0).alias("failures"),
    )
    baseline_window = (
        Window.partitionBy("schema").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly_counts.select(
        "schema",
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
        "statements",
        "failures",
        F.sum("statements").over(baseline_window).alias("base_statements"),
        F.sum("failures").over(baseline_window).alias("base_failures"),
    )

    # Compare rates by cross-multiplying. Use decimals because the products can exceed 64 bits.
    scaled_rate = F.col("failures").cast("decimal(19, 0)") * F.col("base_statements")
    scaled_baseline_rate = F.col("base_failures").cast("decimal(19, 0)") * F.col(
        "statements"
    )
    return with_baseline.filter(
        (F.col("failures") >= min_failures)
        & (scaled_rate > scaled_baseline_rate * factor)
    )
