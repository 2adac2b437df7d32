"""Breakdowns of query time by digest, user, route and access path.

Rankings filter on ``row_number`` immediately, which lets Spark keep only the top rows of each
group before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import event_date, seconds_to_micros, week_start
from querytrail.functions.statements import extract_route_tag
from querytrail.operators.split_window import SkewSafeWindow, row_count
from querytrail.schema import CONNECTION_KEY
from querytrail.sources.files import checkpoint

_INDEX_READS = ["read_first", "read_last", "read_key", "read_next", "read_prev"]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def digest_summary(events: DataFrame) -> DataFrame:
    """Aggregate execution metrics per schema and statement digest."""
    # Using digest_text as a grouping key keeps the pass over all events a hash aggregation.
    per_text = events.groupBy("schema", "digest_hash", "digest_text").agg(
        F.count("*").alias("executions"),
        F.count_if(F.col("status") != 0).alias("failed"),
        F.count_if("no_index_used").alias("unindexed"),
        F.sum("query_time_secs").alias("total_secs"),
        F.max("query_time_secs").alias("max_secs"),
        F.sum("lock_time_secs").alias("lock_secs"),
        *_sum_columns("rows_sent", "rows_examined", "rows_affected", "warning_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return per_text.groupBy("schema", "digest_hash").agg(
        F.min("digest_text").alias("digest_text"),
        *_sum_columns("executions", "failed", "unindexed", "total_secs"),
        (F.sum("total_secs") / F.sum("executions")).alias("mean_secs"),
        F.max("max_secs").alias("max_secs"),
        *_sum_columns(
            "lock_secs", "rows_sent", "rows_examined", "rows_affected", "warning_count"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def top_digests_per_day(events: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's top digests by total query time, with their share of the daily total."""
    digest_totals = events.groupBy(event_date(), "digest_hash").agg(
        F.count("*").alias("executions"),
        F.sum(seconds_to_micros()).alias("total_micros"),
    )
    daily_totals = events.groupBy(event_date()).agg(
        F.sum(seconds_to_micros()).alias("day_micros")
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("total_micros"), "digest_hash"
    )
    top_digests = digest_totals.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") <= top)
    return top_digests.join(daily_totals, "event_date").select(
        "event_date",
        "rank",
        "digest_hash",
        "executions",
        "total_micros",
        F.try_divide("total_micros", "day_micros").alias("share"),
        F.try_divide(F.sum("total_micros").over(rank_window), "day_micros").alias(
            "running_share"
        ),
    )


def workload_rollup(events: DataFrame) -> DataFrame:
    """Sum time, rows and traffic by schema, user and command, with subtotals and a grand total."""
    dimensions = ["schema", "user", "sql_command"]
    volume_metrics = ["rows_examined", "rows_affected", "bytes_sent", "bytes_received"]

    # Pre-aggregate per connection so the rollup does not expand every event into four rows.
    per_connection = events.groupBy(*dimensions, *CONNECTION_KEY).agg(
        F.count("*").alias("statements"),
        F.sum("query_time_secs").alias("total_secs"),
        F.sum("lock_time_secs").alias("lock_secs"),
        *_sum_columns(*volume_metrics),
    )
    totals = per_connection.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
        *_sum_columns("statements"),
        F.count_distinct(*CONNECTION_KEY).alias("connections"),
        *_sum_columns("total_secs", "lock_secs", *volume_metrics),
    )
    return totals.select("level", *[name for name in totals.columns if name != "level"])


def cost_by_comment_tag(events: DataFrame) -> DataFrame:
    """Aggregate query cost per application route, using the tags in clients' SQL comments."""
    per_digest = events.groupBy(
        "schema", extract_route_tag(F.col("query")).alias("tag"), "digest_hash"
    ).agg(
        F.count("*").alias("statements"),
        F.count_if(F.col("status") != 0).alias("failed"),
        F.sum("query_time_secs").alias("total_secs"),
    )
    route_totals = per_digest.groupBy("schema", "tag").agg(
        *_sum_columns("statements", "failed", "total_secs"),
        F.count_if(F.col("digest_hash") != "").alias("shapes"),
    )
    schema_totals = events.groupBy("schema").agg(
        F.sum("query_time_secs").alias("schema_secs")
    )
    return route_totals.join(schema_totals, "schema").select(
        "schema",
        F.col("tag").isNotNull().alias("tagged"),
        F.coalesce("tag", F.lit("")).alias("route"),
        "statements",
        "failed",
        "shapes",
        "total_secs",
        F.try_divide("total_secs", "schema_secs").alias("share"),
    )


def unindexed_statements(events: DataFrame) -> DataFrame:
    """Return each schema's digests that ever ran without a usable index, ranked by rows scanned."""
    is_unindexed = F.expr(
        "no_index_used OR no_good_index_used OR select_full_join > 0 OR select_range_check > 0"
    )
    result_rows = F.sum("rows_sent") + F.sum("rows_affected")
    digest_stats = checkpoint(
        events.filter("digest_hash != ''")
        .groupBy("schema", "digest_hash")
        .agg(
            F.count("*").alias("executions"),
            F.count_if(is_unindexed).alias("unindexed"),
            F.sum("read_rnd_next").alias("scan_reads"),
            F.sum(F.expr(" + ".join(_INDEX_READS))).alias("index_reads"),
            F.try_divide(F.sum("rows_examined"), result_rows).alias("examined_per_row"),
        )
        .filter("unindexed > 0")
        .withColumn("most_scans_first", -F.col("scan_reads"))
    )
    rank_window = SkewSafeWindow(
        ["schema"], ["most_scans_first", "digest_hash"], like=digest_stats
    )
    ranked = rank_window.preceding(digest_stats, rank=row_count()).drop(
        "most_scans_first"
    )
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def sort_and_temp_spills(events: DataFrame) -> DataFrame:
    """Return weekly cost metrics for digests that spill sorts or temporary tables to disk."""
    has_spill = F.expr("sort_merge_passes > 0 OR created_tmp_disk_tables > 0")
    query_secs = F.col("query_time_secs")
    weekly_stats = events.groupBy(week_start(event_date()), "digest_hash").agg(
        F.count("*").alias("executions"),
        F.count_if(has_spill).alias("spilled"),
        *_sum_columns(
            "sort_rows",
            "sort_merge_passes",
            "created_tmp_tables",
            "created_tmp_disk_tables",
        ),
        F.avg(F.when(has_spill, query_secs)).alias("spilled_mean_secs"),
        F.avg(F.when(~has_spill, query_secs)).alias("other_mean_secs"),
    )
    return weekly_stats.filter("spilled > 0")


def heavy_hitter_statements(events: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return exact counts for query texts that make up at least ``1 / one_in`` of all statements.

    Statements are first counted per hash bucket. A heavy hitter's bucket must also meet the
    threshold, and at most ``one_in`` buckets can, so nearly all rare texts avoid the shuffle.
    """
    meets_threshold = F.col("executions") * one_in >= events.count()
    executions = F.count("*").alias("executions")
    bucketed = events.select(
        "query", F.pmod(F.xxhash64("query"), F.lit(64 * one_in)).alias("bucket")
    )
    candidate_buckets = (
        bucketed.groupBy("bucket").agg(executions).filter(meets_threshold)
    )
    candidate_queries = bucketed.join(
        F.broadcast(candidate_buckets), "bucket", "left_semi"
    )
    return candidate_queries.groupBy("query").agg(executions).filter(meets_threshold)
