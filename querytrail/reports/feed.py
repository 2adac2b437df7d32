"""Feed data quality: invalid values, duplicates, out-of-order events and resent requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import utc_date
from querytrail.functions.text import fingerprint
from querytrail.operators.conform import (
    NARROW_COLUMNS,
    UNSIGNED_COLUMNS,
    deduplicate_events,
    is_valid_row,
)
from querytrail.operators.enrich import is_non_empty
from querytrail.operators.split_window import (
    SkewSafeWindow,
    running_max,
    running_min,
    row_count,
)
from querytrail.schema import TABLE_SCHEMAS, require_schema
from querytrail.settings import Settings
from querytrail.sources.files import checkpoint


def validate_feed(feed: DataFrame) -> DataFrame:
    """Return one row per value that would be rejected or silently overflow in the archive."""
    require_schema(feed, TABLE_SCHEMAS["statement_feed"])
    moduli = {name: column_type.modulus for name, column_type in NARROW_COLUMNS.items()}
    has_overflow = F.expr(
        " OR ".join(f"{name} >= {modulus}" for name, modulus in moduli.items())
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {modulus}" for name, modulus in moduli.items()
    )
    modulus = F.expr(f"CASE column_name {when_clauses} END")

    value = F.col("raw_value")
    problem = (
        F.when(
            (F.col("column_name") == "query_start_utime") & value.isNull(), "missing"
        )
        .when(value < 0, "negative")
        .when(value >= modulus, "wraps")
    )
    is_rejected = (~is_valid_row()).alias("event_rejected")
    flagged_events = deduplicate_events(
        feed.filter(~is_valid_row() | has_overflow), is_rejected, *UNSIGNED_COLUMNS
    )
    return (
        flagged_events.unpivot(
            ["source_id", "seq", "event_rejected"],
            UNSIGNED_COLUMNS,
            "column_name",
            "raw_value",
        )
        .select(
            "source_id",
            "seq",
            "column_name",
            problem.alias("problem"),
            "raw_value",
            F.when(value >= modulus, F.pmod(value, modulus)).alias("stored_value"),
            "event_rejected",
        )
        .filter(F.col("problem").isNotNull())
    )


def source_feed_quality(
    feed: DataFrame, max_bytes: int = Settings.statement_max_bytes
) -> DataFrame:
    """Count duplicate, undated, missing-digest, oversized and out-of-order events per server."""
    start = F.col("start")
    events = feed.groupBy(
        "source_id",
        "seq",
        "arrival_utime",
        F.when(F.col("query_start_utime") >= 0, F.col("query_start_utime")).alias(
            "start"
        ),
        (~is_non_empty("digest_text")).alias("no_digest"),
        (F.octet_length("query") > max_bytes).alias("over_limit"),
    ).count()
    source_window = SkewSafeWindow(["source_id"], ["seq"], like=feed)
    return (
        source_window.preceding(events, latest_start=running_max(start))
        .groupBy("source_id")
        .agg(
            F.count("*").alias("events"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.count_if("no_digest").alias("no_digest"),
            F.count_if("over_limit").alias("over_limit"),
            F.count_if(start.isNull()).alias("undated"),
            F.count_if(start < F.col("latest_start")).alias("out_of_order"),
            F.count_if(utc_date(F.col("arrival_utime")) > utc_date(start)).alias(
                "next_day"
            ),
            F.max(F.col("arrival_utime") - start).alias("max_delay_micros"),
        )
    )


def resent_posts(posts: DataFrame) -> DataFrame:
    """Find requests that duplicate an earlier body from the same source, with the original's ID."""
    requests = checkpoint(
        posts.filter("body != ''").select(
            "request_id",
            F.unix_micros("received_at").alias("utime"),
            F.struct("source_id", fingerprint("body")).alias("content"),
            F.size(F.array_remove(F.split("body", "\n"), ""))
            .cast("bigint")
            .alias("line_count"),
        )
    )
    numbered_requests = SkewSafeWindow(
        ["content"], ["utime", "request_id"], like=requests
    ).preceding(
        requests,
        copy_no=row_count(),
        original=running_min(F.struct("utime", "request_id")),
    )
    return numbered_requests.filter("copy_no > 0").select(
        "request_id",
        F.col("original.request_id").alias("original_id"),
        F.col("copy_no").cast("int"),
        (F.col("utime") - F.col("original.utime")).alias("delay_micros"),
        "line_count",
    )
