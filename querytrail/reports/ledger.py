"""Delivery reports built from a ledger with one row per batch delivery attempt."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import utc_date
from querytrail.operators.conform import deduplicate_events
from querytrail.operators.joins import lookup
from querytrail.operators.split_window import SkewSafeWindow
from querytrail.sources.files import checkpoint

# Status variables computed by summing a ledger column over each batch's latest attempt.
_STATUS_TO_COUNT_COLUMN = {
    "events_captured": "captured",
    "events_archived": "archived",
    "events_dropped": "dropped",
    "queue_depth": "pending",
}
_COUNT_COLUMNS = list(_STATUS_TO_COUNT_COLUMN.values())


def get_latest_batch_attempts(attempts: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest attempt for each batch, plus any ``aggregates`` over all its attempts."""
    state_cols = [
        name for name in attempts.columns if name not in ("batch_key", *aggregates)
    ]
    return (
        attempts.groupBy("batch_key")
        .agg(
            F.max_by(F.struct(*state_cols), "attempt").alias("state"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select("batch_key", "state.*", *aggregates)
    )


def delivery_status(
    attempts: DataFrame, unbatched_counts: DataFrame | None = None
) -> DataFrame:
    """Return the six status variables for each server as name/value rows.

    ``unbatched_counts`` holds each server's number of ``events`` captured but not yet batched.
    """
    latest_state = F.max(F.struct("attempt", "source_id", *_COUNT_COLUMNS)).alias(
        "state"
    )
    metric_inputs = [
        attempts.groupBy("batch_key")
        .agg(latest_state)
        .select("state.*")
        .drop("attempt"),
        attempts.filter("NOT ok")
        .select("source_id", "batch_key", "attempt")
        .distinct(),
        attempts.filter("ok").select("source_id", "flush_utime"),
    ]
    if unbatched_counts is not None:
        metric_inputs.append(
            unbatched_counts.selectExpr(
                "source_id", "events AS captured", "events AS pending"
            )
        )
    combined_inputs = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_inputs
    )
    status = combined_inputs.groupBy("source_id").agg(
        *[
            F.sum(column).alias(name)
            for name, column in _STATUS_TO_COUNT_COLUMN.items()
        ],
        F.count("attempt").alias("flush_errors"),
        F.max("flush_utime").alias("last_flush_utime"),
    )
    return status.fillna(0).unpivot(
        "source_id", None, "variable_name", "variable_value"
    )


def summarize_intake_by_source(intake: DataFrame) -> DataFrame:
    """Return each server's row counts by outcome, number of flushes and largest flush size."""
    count_cols = ["fed", "rejected", "dropped", "admitted"]
    sum_aggs = [F.sum(name).alias(name) for name in count_cols]
    source_flush_counts = checkpoint(
        intake.groupBy("flush", "source_id").agg(*sum_aggs)
    )
    flush_sizes = source_flush_counts.groupBy("flush").agg(F.sum("fed").alias("size"))
    return (
        lookup(source_flush_counts, flush_sizes, ["flush"], spread_by="source_id")
        .groupBy("source_id")
        .agg(
            *sum_aggs,
            F.count("*").alias("flushes"),
            F.max("size").alias("largest_flush"),
        )
    )


def reconcile_feed_with_ledger(feed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare feed event counts with ledger counts per server and day."""
    feed_events = deduplicate_events(
        feed, utc_date(F.col("arrival_utime")).alias("activity_date")
    )
    batches = get_latest_batch_attempts(
        attempts.select(
            "batch_key", "attempt", "source_id", "flush_utime", *_COUNT_COLUMNS
        ),
        activity_date=utc_date(F.min("flush_utime")),
    )
    return (
        feed_events.unionByName(batches, allowMissingColumns=True)
        .groupBy("source_id", "activity_date")
        .agg(
            F.count("seq").alias("fed"),
            *[F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
        )
        .withColumns(
            {
                "unaccounted": F.expr("fed - captured"),
                "complete": F.expr("archived = fed"),
            }
        )
    )


def flush_outages(attempts: DataFrame) -> DataFrame:
    """Return each server's runs of consecutive failed flushes.

    Empty batches are excluded because they never reach the sink.
    """
    order_cols = ["flush_utime", "batch_key", "attempt"]
    is_failed = ~F.col("ok")
    error = F.when(is_failed, F.coalesce("error", F.lit(""))).alias("error")
    flushes = (
        attempts.filter("captured > 0")
        .select("source_id", *order_cols, "ok", error)
        .distinct()
    )

    # Successful flushes after an outage share its number; the first one marks the recovery.
    numbered_flushes = SkewSafeWindow(
        ["source_id"], order_cols, like=attempts
    ).number_runs(
        flushes,
        "outage_no",
        is_failed,
        starts_run=lambda previous_failed, current_failed: current_failed
        & ~previous_failed.eqNullSafe(True),
    )
    return (
        numbered_flushes.filter("outage_no > 0")
        .groupBy("source_id", "outage_no")
        .agg(
            F.min("flush_utime").alias("first_failure_utime"),
            F.max(F.when(is_failed, F.col("flush_utime"))).alias("last_failure_utime"),
            F.min(F.when(~is_failed, F.col("flush_utime"))).alias("recovered_utime"),
            F.count_if(is_failed).alias("failed_attempts"),
            F.count_distinct(F.when(is_failed, F.col("batch_key"))).alias("batches"),
            F.min_by("error", F.struct(*order_cols)).alias("first_error"),
        )
    )
