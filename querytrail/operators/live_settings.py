"""Resolve settings that change at runtime to the values in effect when each event arrived."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.operators.conform import deduplicate_events, truncate_statements
from querytrail.operators.split_window import SkewSafeWindow, last_non_null
from querytrail.settings import SETTING_RANGES, Settings

_PASSWORD_MASK = "***"


def _is_setting(name: str) -> Column:
    return F.col("setting_name") == name


def _raw_setting_value() -> Column:
    return F.coalesce("setting_value", F.lit(""))


def parse_setting_value(name: str) -> Column:
    """Parse a change's value for the named setting; null if it is invalid or for another setting."""
    value = F.col("setting_value")
    if name == "enabled":
        return F.when(
            _is_setting(name) & value.rlike(r"(?i)\A(?:on|off)\z"),
            F.length(value) == len("on"),
        )
    if name in SETTING_RANGES:
        number = value.try_cast("int")
        in_range = value.rlike(r"\A[0-9]+\z") & number.between(*SETTING_RANGES[name])
        return F.when(_is_setting(name) & in_range, number)
    return F.when(_is_setting(name), _raw_setting_value())


def asof_join_on_arrival(
    events: DataFrame, updates: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the latest value of every update column for each event's source, as of its arrival.

    Updates have one row per ``source_id`` and ``from_utime``. They are unioned with the events
    and forward-filled rather than joined, so the cost for a server with n events and m changes
    scales with n + m instead of n * m.
    """
    value_columns = [
        name for name in updates.columns if name not in ("source_id", "from_utime")
    ]
    update_rows = updates.withColumnRenamed("from_utime", "arrival_utime").withColumn(
        "turn", F.lit(-1)
    )

    # Updates sort before events with the same timestamp. For events, the tiebreaker only splits up
    # large groups of ties, so the input partition ID is enough, and it is stable across task retries.
    def add_tiebreaker(df: DataFrame) -> DataFrame:
        return df.withColumn("turn", F.spark_partition_id())

    timeline = add_tiebreaker(events).unionByName(update_rows, allowMissingColumns=True)
    source_window = SkewSafeWindow(
        ["source_id"],
        ["arrival_utime", "turn"],
        like=add_tiebreaker(events if like is None else like),
    )
    filled = source_window.preceding(
        timeline,
        update_rows,
        **{name: last_non_null(F.col(name)) for name in value_columns},
    )
    return filled.filter("turn >= 0").drop("turn")


def add_effective_settings(
    events: DataFrame,
    changes: DataFrame,
    names: list[str],
    defaults: Settings = Settings(),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add one column per named setting with its last valid value on the event's server at arrival.

    If the events are expensive to compute, pass their raw feed as ``like``; see ``SkewSafeWindow``.
    """
    valid_changes = changes.select(
        "source_id",
        F.col("changed_utime").alias("from_utime"),
        "change_id",
        *[parse_setting_value(name).alias(name) for name in names],
    ).dropna(how="all", subset=names)
    updates = valid_changes.groupBy("source_id", "from_utime").agg(
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("change_id"))).alias(
                name
            )
            for name in names
        ]
    )
    return asof_join_on_arrival(events, updates, like).withColumns(
        {name: F.coalesce(name, F.lit(getattr(defaults, name))) for name in names}
    )


def filter_capture_enabled(
    feed: DataFrame, changes: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Keep the feed rows that arrived while capture was enabled on their server. It is off by default."""
    with_enabled = add_effective_settings(feed, changes, ["enabled"], like=like)
    return with_enabled.filter("enabled").drop("enabled")


def truncate_to_live_limit(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Truncate each event's query to the byte limit in effect on its server when it arrived.

    The limit is resolved without the query column, so the text is shuffled only once, after
    being truncated to the highest allowed limit.
    """
    event_keys = ["source_id", "seq"]
    setting_name = "statement_max_bytes"
    arrivals = deduplicate_events(feed, "arrival_utime")
    limits = add_effective_settings(arrivals, changes, [setting_name], like=feed)
    query = F.coalesce("query", F.lit(""))
    query_bytes = F.octet_length(query).cast("bigint")
    queries = feed.select(
        *event_keys, query.alias("query"), query_bytes.alias("original_bytes")
    )
    queries = truncate_statements(
        queries, SETTING_RANGES[setting_name][1]
    ).dropDuplicates(event_keys)
    with_limits = queries.join(limits, event_keys).select(
        *event_keys,
        F.col(setting_name).alias("max_bytes"),
        "query",
        "original_bytes",
        (F.col("original_bytes") > F.col(setting_name)).alias("truncated"),
    )
    return truncate_statements(with_limits, F.col("max_bytes"))


def get_capture_periods(changes: DataFrame) -> DataFrame:
    """Return each server's continuous periods with capture enabled; ``off_utime`` is null if ongoing."""
    toggles = (
        changes.withColumn("is_on", parse_setting_value("enabled"))
        .filter(_is_setting("enabled") & F.col("is_on").isNotNull())
        .groupBy("source_id", "changed_utime")
        .agg(F.max_by("is_on", "change_id").alias("is_on"))
    )
    numbered = SkewSafeWindow(
        ["source_id"], ["changed_utime"], like=changes
    ).number_runs(
        toggles,
        "period",
        F.col("is_on"),
        starts_run=lambda was_on, is_on: is_on & ~was_on.eqNullSafe(True),
    )
    return (
        numbered.filter("period > 0")
        .groupBy("source_id", "period")
        .agg(
            F.min("changed_utime").alias("on_utime"),
            F.min(F.when(~F.col("is_on"), F.col("changed_utime"))).alias("off_utime"),
        )
        .drop("period")
    )


def summarize_capture_periods(feed: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every capture period with the count and ``seq`` range of its captured events."""
    periods = get_capture_periods(changes)
    period_starts = periods.select(
        "source_id",
        F.col("on_utime").alias("from_utime"),
        F.struct("on_utime", "off_utime").alias("period"),
    )
    period_stats = (
        asof_join_on_arrival(
            deduplicate_events(feed, "arrival_utime"), period_starts, like=feed
        )
        .filter("period.off_utime IS NULL OR arrival_utime < period.off_utime")
        .groupBy("source_id", F.col("period.on_utime").alias("on_utime"))
        .agg(
            F.count("*").alias("events"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return periods.join(period_stats, ["source_id", "on_utime"], "left").fillna(
        {"events": 0}
    )


def _format_setting_value(name: str, value: Column) -> Column:
    if name == "enabled":
        return F.when(value, "ON").when(~value, "OFF")
    if name == "sink_password":
        return F.when(value != "", _PASSWORD_MASK).otherwise(value)
    return value.cast("string")


def get_effective_settings(changes: DataFrame) -> DataFrame:
    """Return the current value and rejected change count for each server's 15 settings."""
    defaults = asdict(Settings())
    value = F.coalesce(
        *[_format_setting_value(name, parse_setting_value(name)) for name in defaults]
    )
    change = F.struct("changed_utime", "change_id", "value")
    change_summary = (
        changes.withColumn("value", value)
        .groupBy("source_id", "setting_name")
        .agg(
            F.max(F.when(F.col("value").isNotNull(), change)).alias("last"),
            F.count_if(F.col("value").isNull()).alias("rejected"),
        )
    )
    formatted_defaults = F.map_from_arrays(
        F.lit(list(defaults)),
        F.array(
            *[
                _format_setting_value(name, F.lit(default))
                for name, default in defaults.items()
            ]
        ),
    )
    all_settings = (
        changes.select("source_id")
        .distinct()
        .select(
            "source_id",
            F.explode(formatted_defaults).alias("setting_name", "default_value"),
        )
    )
    return all_settings.join(
        change_summary, ["source_id", "setting_name"], "left"
    ).select(
        "source_id",
        "setting_name",
        F.coalesce("last.value", "default_value").alias("setting_value"),
        F.col("last.changed_utime").alias("changed_utime"),
        F.zeroifnull("rejected").alias("rejected"),
    )


def build_settings_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each server's raw setting values, excluding passwords."""
    setting_keys = ["source_id", "setting_name"]
    deduplicated_changes = (
        changes.filter(~_is_setting("sink_password"))
        .groupBy(*setting_keys, "changed_utime")
        .agg(F.max_by(_raw_setting_value(), "change_id").alias("setting_value"))
    )
    numbered = SkewSafeWindow(
        setting_keys, ["changed_utime"], like=changes
    ).number_runs(
        deduplicated_changes,
        "own_version",
        F.col("setting_value"),
        starts_run=lambda previous, value: ~previous.eqNullSafe(value),
    )

    # Each change is emitted twice: to populate its own version and to close the previous one.
    own_version = F.col("own_version").cast("int")
    is_own_version = F.col("version") == own_version
    return (
        numbered.withColumn("version", F.explode(F.array(own_version, own_version - 1)))
        .filter("version > 0")
        .groupBy(*setting_keys, "version")
        .agg(
            F.min(F.when(is_own_version, F.col("setting_value"))).alias(
                "setting_value"
            ),
            F.min("changed_utime").alias("from_utime"),
            F.min(F.when(~is_own_version, F.col("changed_utime"))).alias("to_utime"),
        )
    )
