"""Conform raw feed rows to the 42-column event schema. Every step is a projection or a filter.

The steps work on both batch and streaming DataFrames. Projections over all columns are
written as SQL expressions, so they are sent to the JVM in a single call.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.text import utf8_prefix
from querytrail.schema import EVENT_COLUMNS, INTEGER_COLUMNS, require_columns
from querytrail.settings import Settings

# The feed's unsigned columns. Values of 2^63 or more overflow and arrive as negative numbers.
UNSIGNED_COLUMNS = ["query_start_utime", *INTEGER_COLUMNS]

# The columns that are stored with fewer than 64 bits.
NARROW_COLUMNS = {name: kind for name, kind in EVENT_COLUMNS.items() if kind.modulus}


def _with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or add columns, like ``withColumns`` but with SQL expression strings."""
    merged = {name: f"`{name}`" for name in df.columns} | dict(expressions)
    return df.selectExpr(*[f"{sql} AS `{name}`" for name, sql in merged.items()])


def deduplicate_events(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``source_id``, ``seq`` and the given columns.

    Redelivered rows are exact duplicates, so partial aggregation drops them before the shuffle.
    """
    return feed.select("source_id", "seq", *columns).distinct()


def is_valid_row() -> Column:
    """Check that a feed row has a start time and no negative integers. Never null."""
    return F.expr(
        f"query_start_utime IS NOT NULL AND least({', '.join(UNSIGNED_COLUMNS)}) >= 0"
    )


def rejection_reason() -> Column:
    """Return the reason a feed row fails validation, listing every invalid column."""
    error_exprs = ["if(query_start_utime IS NULL, 'missing query_start_utime', NULL)"]
    error_exprs += [
        f"if({name} < 0, 'negative {name}', NULL)" for name in UNSIGNED_COLUMNS
    ]
    return F.expr(f"concat_ws(', ', {', '.join(error_exprs)})")


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the invalid feed rows unchanged, with an added ``reason`` column."""
    return feed.filter(~is_valid_row()).withColumn("reason", rejection_reason())


def add_event_time(feed: DataFrame) -> DataFrame:
    """Convert ``query_start_utime`` to the ``event_time`` timestamp, with microsecond precision."""
    with_timestamp = feed.withColumn(
        "query_start_utime", F.timestamp_micros("query_start_utime")
    )
    return with_timestamp.withColumnRenamed("query_start_utime", "event_time")


def get_timestamped_events(feed: DataFrame) -> DataFrame:
    """Return feed rows with a valid start time, as ``event_time``. Other columns are not validated."""
    return add_event_time(feed.filter("query_start_utime >= 0"))


def fill_sentinels(events: DataFrame) -> DataFrame:
    """Fill nulls and missing columns with '', 0 or false. Only the event time has no default."""
    require_columns(events, ["event_time"])
    existing_columns = set(events.columns)
    return _with_sql_columns(
        events,
        {
            name: (
                f"coalesce(`{name}`, {kind.absent})"
                if name in existing_columns
                else f"cast({kind.absent} AS {kind.sql_type})"
            )
            for name, kind in EVENT_COLUMNS.items()
            if kind.absent
        },
    )


def narrow_counters(events: DataFrame) -> DataFrame:
    """Downcast the 16-bit and 32-bit columns. Overflows wrap around rather than saturate or fail."""
    return _with_sql_columns(
        events,
        {
            name: f"cast(pmod({name}, {kind.modulus}) AS {kind.sql_type})"
            for name, kind in NARROW_COLUMNS.items()
        },
    )


def truncate_statements(
    events: DataFrame, max_bytes: Column | int | None = Settings.statement_max_bytes
) -> DataFrame:
    """Truncate ``query`` on a character boundary to a fixed or per-row byte limit (None for no limit)."""
    return events.withColumn("query", utf8_prefix(F.col("query"), F.lit(max_bytes)))


def conform_events(events: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select and cast the event columns in schema order, followed by any ``passthrough_columns``.

    A missing column, or a value that cannot be cast, raises an error that names the column.
    """
    require_columns(events, EVENT_COLUMNS)

    def strict_cast_sql(name: str, sql_type: str) -> str:
        error_sql = f"raise_error('a value of {name} does not fit {sql_type}')"
        cast_sql = f"try_cast(`{name}` AS {sql_type})"
        return (
            f"if(`{name}` IS NULL, NULL, coalesce({cast_sql}, {error_sql})) AS `{name}`"
        )

    dtypes = dict(events.dtypes)
    return events.selectExpr(
        *[
            (
                f"`{name}`"
                if dtypes[name] == kind.sql_type
                else strict_cast_sql(name, kind.sql_type)
            )
            for name, kind in EVENT_COLUMNS.items()
        ],
        *passthrough_columns,
    )


def get_valid_events(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows with an event time and defaults filled in. Text is not truncated."""
    return fill_sentinels(add_event_time(feed.filter(is_valid_row())))
