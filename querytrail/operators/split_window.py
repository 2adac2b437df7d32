"""Skew-safe running aggregates that split hot keys across multiple tasks.

A plain window sends all rows of a key to a single task. This module samples the input to find the
keys that are too large for that, and range-partitions each into segments of roughly equal size.
Windows run per key and segment, and one summary row per segment carries the running aggregate
across segment boundaries. All other keys use a plain window. Sampling only affects how the work
is distributed, never the result.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Session config for the minimum planned rows per segment, so small inputs are never split.
SEGMENT_ROWS_SETTING = "spark.querytrail.segmentRows"
DEFAULT_SEGMENT_ROWS = 60_000

# The segment count is a small multiple of the session's shuffle partitions, which the user is
# expected to tune for the data. The cap bounds the size of the sample and the broadcast summaries.
MAX_SEGMENTS = 65_536
SEGMENTS_PER_TASK = 4
SAMPLES_PER_SEGMENT = 20

_SEGMENT = "_segment"


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    follows_order: bool = False


def total(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum of the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def row_count() -> RunningAggregate:
    """Return an aggregate for the number of preceding rows."""
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum of the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return an aggregate for the minimum of the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def last_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value of the preceding rows."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        follows_order=True,
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _find_segment_boundaries(positions: DataFrame) -> list[Row]:
    """Return the sorted (key hash, order...) positions at which a hot key starts a new segment."""
    spark = positions.sparkSession
    min_segment_rows = int(
        spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_rows = positions.count()
    num_segments = min(
        num_rows // min_segment_rows,
        shuffle_partitions * SEGMENTS_PER_TASK,
        MAX_SEGMENTS,
    )
    if num_segments < 2:
        return []

    fraction = min(1.0, num_segments * SAMPLES_PER_SEGMENT / num_rows)
    sample = sorted(positions.sample(fraction, seed=1).collect())
    step = max(1, math.ceil(len(sample) / num_segments))
    boundaries = []
    for _, key_group in groupby(sample, key=lambda position: position[0]):
        key_samples = list(key_group)
        boundaries += key_samples[step : len(key_samples) - step // 2 : step]
    return boundaries


def count_boundaries_passed(
    position: Column, boundaries: list[Row], schema: StructType
) -> Column:
    """Count the boundaries at or before ``position`` by binary search on the schema's columns."""
    boundary_array = F.from_json(
        F.lit(json.dumps([row.asDict() for row in boundaries])), ArrayType(schema)
    )
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def search_step(offset: Column, stride: Column) -> Column:
        can_advance = F.get(boundary_array, offset + stride - 1) <= position
        return F.when(can_advance, offset + stride).otherwise(offset)

    return F.aggregate(strides, F.lit(0), search_step)


class SkewSafeWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, safe for hot keys.

    Key and order columns must not be null, and order columns must be integers or strings.
    ``like`` is counted and sampled to choose the segment boundaries. It needs only those columns,
    so pass the cheapest DataFrame with a distribution similar to the input's: usually the table
    before deduplication or aggregation.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str], like: DataFrame):
        self._keys = list(keys)
        self._order = list(order)
        key_hash = F.xxhash64(*keys).alias("_key_hash")
        positions = like.select(key_hash, *order)
        boundaries = _find_segment_boundaries(positions)
        self._is_split = bool(boundaries)
        self._group = [*keys, _SEGMENT] if boundaries else self._keys
        if boundaries:
            self._is_hot = key_hash.isin(
                sorted({boundary[0] for boundary in boundaries})
            )
            segment_index = count_boundaries_passed(
                F.struct(key_hash, *order), boundaries, positions.schema
            )
            self._segment = F.coalesce(F.when(self._is_hot, segment_index), F.lit(0))
            self._last_segment = count_boundaries_passed(
                F.struct(key_hash), boundaries, positions.schema[:1]
            )

    def segment_sizes(self, rows: DataFrame) -> DataFrame:
        """Return the row ``count`` of each window partition that a single task has to sort."""
        return self._segmented(rows).groupBy(*self._group).count()

    def preceding(
        self,
        rows: DataFrame,
        contributing_rows: DataFrame | None = None,
        **folds: RunningAggregate,
    ) -> DataFrame:
        """Add one column per aggregate in ``folds``, computed over the key's preceding rows.

        If only a few rows have values to aggregate, pass them as ``contributing_rows`` to avoid
        a second pass over the rest.
        """
        carry_columns = dict.fromkeys(folds, F.lit(None))
        if self._is_split:
            carry_df = self._carries(
                rows if contributing_rows is None else contributing_rows, folds
            )
            rows = self._with_carry(self._segmented(rows), carry_df)
            carry_columns = {name: F.col("_carry")[name] for name in folds}

        preceding_window = _preceding_rows_frame(self._within)
        result_columns = {
            name: agg.combine(
                carry_columns[name], agg.aggregate(agg.value).over(preceding_window)
            )
            for name, agg in folds.items()
        }
        return rows.withColumns(result_columns).drop(_SEGMENT, "_carry")

    def number_runs(
        self,
        rows: DataFrame,
        name: str,
        state: Column,
        starts_run: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add a cumulative count of the runs started per key, including the current row.

        ``starts_run`` receives the ``state`` of the previous row (null for a key's first row)
        and of the current row. Rows that tie in the sort order must have the same state.
        """
        start_flag = _indicator(starts_run(F.lag(state).over(self._within), state))
        flagged_df = self._segmented(rows).withColumn("_starts", start_flag)
        run_number = F.sum("_starts").over(_cumulative_frame(self._within))
        if self._is_split:
            # Each segment's first row was evaluated without its predecessor, so correct the count.
            summaries = (
                flagged_df.filter(self._is_hot)
                .groupBy(*self._group)
                .agg(
                    F.min_by(state, self._position).alias("first"),
                    F.max_by(state, self._position).alias("last"),
                    F.sum("_starts").alias("counted"),
                )
            )
            first_state = F.col("first")
            null_state = F.when(F.lit(False), F.col("first"))
            actual_start = _indicator(
                starts_run(F.lag("last").over(self._across), first_state)
            )
            assumed_start = _indicator(starts_run(null_state, first_state))
            corrected_df = summaries.withColumn(
                "correction", actual_start - assumed_start
            )
            cumulative_runs = F.sum(F.col("counted") + F.col("correction")).over(
                _cumulative_frame(self._across)
            )
            carry_df = corrected_df.withColumn(
                "_carry", cumulative_runs - F.col("counted")
            )
            flagged_df = self._with_carry(flagged_df, carry_df)
            run_number += F.zeroifnull("_carry")
        return flagged_df.withColumn(name, run_number).drop(
            _SEGMENT, "_starts", "_carry"
        )

    def _segmented(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_SEGMENT, self._segment) if self._is_split else rows

    def _carries(
        self, rows: DataFrame, folds: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each segment of a hot key, compute the aggregates over all its preceding segments."""
        hot_rows = self._segmented(rows.filter(self._is_hot))
        summaries = hot_rows.groupBy(*self._group).agg(
            *[self._summary(agg).alias(name) for name, agg in folds.items()]
        )
        running_columns = [
            agg.aggregate(F.col(name)).over(_cumulative_frame(self._across)).alias(name)
            for name, agg in folds.items()
        ]
        valid_until = F.coalesce(
            F.lead(_SEGMENT).over(self._across), self._last_segment
        )
        return (
            summaries.withColumns(
                {"_carry": F.struct(*running_columns), "_until": valid_until}
            )
            .filter(F.col(_SEGMENT) < F.col("_until"))
            .withColumn(_SEGMENT, F.explode(F.sequence(F.col(_SEGMENT) + 1, "_until")))
        )

    def _with_carry(self, rows: DataFrame, carry_df: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(carry_df.select(*self._group, "_carry")), self._group, "left"
        )

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(*self._order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SEGMENT)

    @property
    def _position(self) -> Column:
        return F.struct(*self._order) if len(self._order) > 1 else F.col(self._order[0])

    def _summary(self, agg: RunningAggregate) -> Column:
        if agg.follows_order:
            return F.max_by(agg.value, F.when(agg.value.isNotNull(), self._position))
        return agg.aggregate(agg.value)
