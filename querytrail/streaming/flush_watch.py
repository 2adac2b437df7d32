"""Join two streams to check that servers flush soon after an event arrives.

Flushes are bucketed into time slots as wide as the allowed delay, keeping the first and last
flush per slot. This replaces a range join with two equality lookups per event: the last flush in
its own slot and the first flush in the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import SECOND, floor_div, utc_date
from querytrail.schema import BIGINT, DATE, STRING, build_schema
from querytrail.session import cached
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.jobs import LiveTable

_SLOT_SCHEMA = build_schema(
    source_id=STRING, slot=BIGINT, first=BIGINT, last=BIGINT, flush_date=DATE
)
_EVENT_SCHEMA = build_schema(
    source_id=STRING, seq=BIGINT, arrival_utime=BIGINT, arrival_date=DATE
)


def _flush_slots(flushes: DataFrame, max_delay: int) -> DataFrame:
    utime = F.col("utime")
    slots = flushes.groupBy(
        "source_id",
        floor_div(utime, max_delay).alias("slot"),
        utc_date(utime).alias("flush_date"),
    )
    return slots.agg(F.min(utime).alias("first"), F.max(utime).alias("last"))


def _unflushed_events(events: DataFrame, slots: DataFrame, max_delay: int) -> DataFrame:
    """Return the distinct events not followed by a flush within ``max_delay`` microseconds."""
    # Attach each slot's first flush to the previous slot, so one join covers both lookups.
    lookups = slots.selectExpr(
        "source_id",
        "stack(2, slot, last, NULL, slot - 1, NULL, first) AS (slot, last, next_first)",
    )
    flush_bounds = lookups.groupBy("source_id", "slot").agg(
        F.max("last").alias("last"), F.min("next_first").alias("next_first")
    )
    arrival = F.col("arrival_utime")
    is_flushed = (F.col("last") >= arrival) | (
        F.col("next_first") <= arrival + max_delay
    )
    return (
        events.distinct()
        .withColumn("slot", floor_div(arrival, max_delay))
        .join(flush_bounds, ["source_id", "slot"], "left")
        .filter(~is_flushed.eqNullSafe(True))
    )


def unflushed_events(
    feed: DataFrame, attempts: DataFrame, path: str, within_secs: int = 5
) -> LiveTable:
    """Build a live table of events after which their server delivered nothing for ``within_secs``.

    An event stays listed until a matching flush record arrives, no matter how late.
    """
    max_delay = within_secs * SECOND
    table = StoredTable(
        feed.sparkSession, path, _EVENT_SCHEMA, partition_by="arrival_date"
    )
    slots = StoredTable(
        table.spark, f"{path}/_flush_slots", _SLOT_SCHEMA, partition_by="flush_date"
    )

    def filter_unflushed(events: DataFrame) -> DataFrame:
        """Return the unflushed events, reading only the slots that cover their time range."""
        start, end = (
            events.agg(F.min("arrival_utime"), F.max("arrival_utime")).fillna(0).first()
        )
        in_range = F.col("slot").between(start // max_delay, end // max_delay + 1)
        candidate_slots = slots.read_days(start, end + max_delay).filter(in_range)
        return _unflushed_events(events, candidate_slots, max_delay)

    def write_batch(df: DataFrame, batch: Batch) -> None:
        utime = F.col("utime")
        with cached(df):
            slots.append(_flush_slots(df.filter("seq IS NULL"), max_delay), batch)
            new_events = df.filter("seq IS NOT NULL").select(
                "source_id", "seq", utime, utc_date(utime)
            )
            table.append(filter_unflushed(new_events.toDF(*_EVENT_SCHEMA.names)), batch)
        slots.compact()

    arrivals = feed.selectExpr("source_id", "seq", "arrival_utime AS utime")
    deliveries = attempts.filter("ok AND archived > 0").selectExpr(
        "source_id", "cast(NULL AS bigint) AS seq", "flush_utime AS utime"
    )
    return LiveTable(
        arrivals.unionByName(deliveries), table, write_batch, filter_unflushed
    )
