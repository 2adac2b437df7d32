"""Route a batch of events using the settings in effect on each event's server at arrival time.

The change log is first reduced to a snapshot of each server's settings at a given time, plus the
validity periods after it. Periods are safe to persist: they reference the change that set the
password instead of containing it, and passwords embedded in URLs are stripped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querytrail.operators.joins import fits_broadcast
from querytrail.operators.live_settings import asof_join_on_arrival, parse_setting_value
from querytrail.operators.split_window import SkewSafeWindow, last_non_null
from querytrail.schema import BIGINT, BOOLEAN, STRING, build_schema
from querytrail.session import run_concurrently
from querytrail.settings import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    HTTP,
    NATIVE,
    SETTING_RANGES,
    URL_PASSWORD_PATTERN,
)

_STRING_SETTINGS = [
    "transport",
    "sink_host",
    "sink_url",
    "sink_database",
    "sink_table",
    "sink_user",
]
_SETTING_TYPES = (
    {"enabled": BOOLEAN}
    | dict.fromkeys(_STRING_SETTINGS, STRING)
    | dict.fromkeys(SETTING_RANGES, BIGINT)
)

# ``own`` holds the server's overrides; a setting that it has never changed is null.
PERIOD_SCHEMA = build_schema(
    source_id=STRING,
    from_utime=BIGINT,
    own=build_schema(**_SETTING_TYPES, password_change=BIGINT),
)

# Limit on periods per server, since a broadcast join compares each event with all of them.
MAX_PERIODS_TRIED = 256


def standing_changes(changes: DataFrame, since: int) -> DataFrame:
    """Return the changes that determine each server's settings from ``since`` on, minus passwords.

    Earlier changes are compacted to the latest valid one per setting. The result yields the same
    ``setting_periods`` as the full log, even if changes with any timestamp are later added to both.
    """
    name = F.col("setting_name")
    value = F.col("setting_value")
    is_password = name == "sink_password"
    is_valid = F.coalesce(
        *[parse_setting_value(setting).cast(STRING) for setting in _SETTING_TYPES]
    ).isNotNull()
    redacted_value = F.when(
        name == "sink_url", F.regexp_replace(value, URL_PASSWORD_PATTERN, "$1")
    )
    redacted_value = redacted_value.when(~is_password, value).alias("setting_value")
    return (
        changes.filter(is_valid | is_password)
        .groupBy("source_id", "setting_name", F.greatest("changed_utime", F.lit(since)))
        .agg(
            F.max(F.struct("changed_utime", "change_id", redacted_value)).alias("last")
        )
        .select("source_id", "setting_name", "last.*")
    )


def setting_periods(changes: DataFrame, since: int) -> DataFrame:
    """Build each server's setting periods, collapsing changes up to ``since`` into one period."""
    values = {
        name: parse_setting_value(name).cast(data_type)
        for name, data_type in _SETTING_TYPES.items()
    }
    values["sink_url"] = F.regexp_replace(
        values["sink_url"], URL_PASSWORD_PATTERN, "$1"
    )
    values["password_change"] = F.when(
        F.col("setting_name") == "sink_password", F.col("change_id")
    )
    sort_key = F.struct("changed_utime", "change_id")
    period_start = F.greatest("changed_utime", F.lit(since)).alias("from_utime")
    updates = changes.groupBy("source_id", period_start).agg(
        *[
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in values.items()
        ]
    )
    sampling_df = changes.withColumnRenamed("changed_utime", "from_utime")
    filled_df = SkewSafeWindow(["source_id"], ["from_utime"], sampling_df).preceding(
        updates, **{f"earlier_{name}": last_non_null(F.col(name)) for name in values}
    )
    overrides = F.struct(
        *[F.coalesce(name, f"earlier_{name}").alias(name) for name in values]
    )
    return filled_df.select("source_id", "from_utime", overrides.alias("own"))


def can_broadcast_periods(periods: DataFrame) -> bool:
    """Check that the periods fit in a broadcast and no server exceeds ``MAX_PERIODS_TRIED``."""
    max_count_df = (
        periods.groupBy("source_id").count().agg(F.zeroifnull(F.max("count")))
    )
    jobs = max_count_df.first, lambda: fits_broadcast(periods)
    [max_periods], is_broadcastable = run_concurrently(periods.sparkSession, *jobs)
    return max_periods <= MAX_PERIODS_TRIED and is_broadcastable


def route_by_source(
    events: DataFrame, periods: DataFrame, defaults: Mapping[str, object], few: bool
) -> DataFrame:
    """Add the effective settings, ``transport``, ``address`` and ``password_change`` to each event.

    ``defaults`` maps each setting to a value or a column. If ``few`` is true (see
    ``can_broadcast_periods``), the periods are broadcast; otherwise an as-of join is used.
    """
    settings = {
        name: F.coalesce(f"own.{name}", F.lit(defaults[name]))
        for name in _SETTING_TYPES
    }
    is_http = settings["transport"] == HTTP
    route_columns = {
        "transport": F.when(is_http, HTTP).otherwise(NATIVE),
        "address": F.when(is_http, settings["sink_url"]).otherwise(
            settings["sink_host"]
        ),
        "password_change": F.col("own.password_change"),
    }
    for name, default in (
        ("sink_database", DEFAULT_DATABASE),
        ("sink_table", DEFAULT_TABLE),
    ):
        route_columns[name] = F.when(settings[name] == "", default).otherwise(
            settings[name]
        )
    joined_df = (
        _broadcast_join_periods(events, periods)
        if few
        else asof_join_on_arrival(events, periods)
    )
    return joined_df.withColumns(settings | route_columns).drop(
        "own", "sink_url", "sink_host"
    )


def get_sink_passwords(changes: DataFrame) -> DataFrame:
    """Return the ``sink_password`` set by each ``password_change``."""
    password_changes = changes.filter("setting_name = 'sink_password'").select(
        "change_id", "setting_value"
    )
    return password_changes.toDF("password_change", "sink_password").fillna("")


def _broadcast_join_periods(events: DataFrame, periods: DataFrame) -> DataFrame:
    period_end = F.lead("from_utime", 1, 2**63 - 1).over(
        Window.partitionBy("source_id").orderBy("from_utime")
    )
    intervals = (
        periods.coalesce(1)
        .withColumn("until", period_end)
        .withColumnRenamed("source_id", "owner")
    )
    join_condition = F.expr(
        "source_id = owner AND from_utime <= arrival_utime AND arrival_utime < until"
    )
    return events.join(F.broadcast(intervals), join_condition, "left").drop(
        "owner", "from_utime", "until"
    )
