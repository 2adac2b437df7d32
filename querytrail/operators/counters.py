"""Derive per-statement counters from the cumulative session totals that older servers report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.operators.conform import deduplicate_events
from querytrail.operators.split_window import SkewSafeWindow, last_non_null
from querytrail.schema import FEED_CONNECTION_KEY, SESSION_COUNTERS


def counter_delta(current: Column, previous: Column) -> Column:
    """Return a cumulative counter's increase, or ``current`` after a reset or if ``previous`` is null."""
    return F.when(current >= previous, current - previous).otherwise(current)


def convert_totals_to_deltas(
    events: DataFrame, counters: Sequence[str], like: DataFrame
) -> DataFrame:
    """Replace cumulative totals with deltas, skipping null totals. Events must be deduplicated."""
    connection_window = SkewSafeWindow(FEED_CONNECTION_KEY, ["seq"], like)
    previous_totals = {
        f"previous_{name}": last_non_null(F.col(name)) for name in counters
    }
    deltas = {
        name: counter_delta(F.col(name), F.col(f"previous_{name}")) for name in counters
    }
    return (
        connection_window.preceding(events, **previous_totals)
        .withColumns(deltas)
        .select(events.columns)
    )


def counter_deltas(
    totals: DataFrame, counters: Sequence[str] = SESSION_COUNTERS
) -> DataFrame:
    """Return one row per event, with the statement's contribution to its connection's totals."""
    return convert_totals_to_deltas(
        deduplicate_events(totals, "connection_id", *counters), counters, totals
    )
