"""Archive queries that find statements, count marker patterns and audit counters."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from querytrail.functions.text import matches_like
from querytrail.schema import BIGINT, STRING, TIMESTAMP, build_schema
from querytrail.sources.tables import empty_dataframe

# Maximum number of patterns evaluated per scan; longer lists need additional scans.
PATTERNS_PER_SCAN = 64

READ_BACK_COLUMNS = ["user", "in_transaction", "status", "query"]

_MATCH_SCHEMA = build_schema(
    pattern_id=BIGINT,
    like_pattern=STRING,
    matches=BIGINT,
    with_digest=BIGINT,
    last_seen=TIMESTAMP,
)


def _has_digest() -> Column:
    return (F.col("digest_text") != "").alias("digest_present")


def find_statements(events: DataFrame, pattern: str) -> DataFrame:
    """Return statements whose full text matches a LIKE pattern, flagging those with a digest."""
    matching = events.filter(matches_like(F.col("query"), pattern))
    return matching.select("event_time", *READ_BACK_COLUMNS, _has_digest())


def count_matches(events: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the number of matching statements and their latest start time for each pattern.

    The patterns are inlined as literals, so each is compiled once and the events are
    neither joined nor shuffled.
    """
    pattern_rows = patterns.select("pattern_id", "like_pattern").toLocalIterator()
    counts = [
        _count_pattern_matches(events, batch)
        for batch in batched(pattern_rows, PATTERNS_PER_SCAN)
    ]
    return reduce(
        DataFrame.union, counts, empty_dataframe(events.sparkSession, _MATCH_SCHEMA)
    )


def _count_pattern_matches(events: DataFrame, patterns: Sequence[Row]) -> DataFrame:
    matched_ids = [
        F.when(matches_like(F.col("query"), pattern), pattern_id)
        for pattern_id, pattern in patterns
    ]
    counts = (
        events.withColumn("pattern_id", F.explode(F.array(*matched_ids)))
        .filter(F.col("pattern_id").isNotNull())
        .groupBy("pattern_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(_has_digest()).alias("with_digest"),
            F.max("event_time").alias("last_seen"),
        )
    )
    pattern_map = F.map_from_arrays(
        F.lit([pattern_id for pattern_id, _ in patterns]).cast("array<bigint>"),
        F.lit([pattern for _, pattern in patterns]),
    )
    all_patterns = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(pattern_map).alias("pattern_id", "like_pattern")
    )
    return all_patterns.join(counts, "pattern_id", "left").fillna(
        0, ["matches", "with_digest"]
    )


def audit_counters(
    events: DataFrame,
    counter: str = "read_rnd_next",
    by: Sequence[str] = ("schema", "query"),
) -> DataFrame:
    """Check that repeated executions of a statement report the same non-zero counter value.

    Differing values indicate a cumulative counter; zeros indicate one that is not populated.
    """
    counter_stats = events.groupBy(*by).agg(
        F.count("*").alias("executions"),
        F.min(counter).alias("min_value"),
        F.max(counter).alias("max_value"),
    )
    is_per_statement = F.expr("min_value > 0 AND min_value = max_value")
    return counter_stats.filter("executions >= 2").withColumn(
        "per_statement", is_per_statement
    )
