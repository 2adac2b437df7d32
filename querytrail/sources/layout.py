"""The configurable physical layout of an archive. The 42-column schema is fixed."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import event_date
from querytrail.schema import EVENT_COLUMNS, ColumnKind

# Maps each supported partition period to a function that truncates a date to the period's start.
PERIODS = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(day.weekday()),
    "month": lambda day: day.replace(day=1),
}

# Approximate limit on uncompressed bytes per task. Each file is sorted by a single task.
SORT_BYTES = 256 << 20


def estimate_row_bytes() -> Column:
    """Estimate an event's size in bytes during a sort."""
    text_columns = [
        name for name, kind in EVENT_COLUMNS.items() if kind is ColumnKind.TEXT
    ]
    lengths = [F.zeroifnull(F.octet_length(name)) for name in text_columns]
    return sum(
        lengths, F.lit(8 * (len(EVENT_COLUMNS) + len(text_columns))).cast("bigint")
    )


@dataclass(frozen=True)
class Layout:
    """The UTC partition period, sort order within files, and retention and recompression policy.

    Values are validated on construction.
    """

    period: str = "day"
    order_by: tuple[str, ...] = ("event_time",)
    retention_days: int = 90
    recompress_after_days: int = 1

    def __post_init__(self):
        object.__setattr__(self, "order_by", tuple(self.order_by))
        if self.period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, not {self.period!r}"
            )
        if unknown := [name for name in self.order_by if name not in EVENT_COLUMNS]:
            raise ValueError(f"cannot order by the unknown column {', '.join(unknown)}")
        if not 0 < len(set(self.order_by)) == len(self.order_by):
            raise ValueError("order_by must name at least one column, and none twice")
        for name, minimum in (("retention_days", 1), ("recompress_after_days", 0)):
            if type(getattr(self, name)) is not int or getattr(self, name) < minimum:
                raise ValueError(f"{name} must be an integer of at least {minimum}")

    @property
    def column(self) -> str:
        """The name of the partition column, which holds each period's start date."""
        return "event_date" if self.period == "day" else f"event_{self.period}"

    def stores_like(self, other: "Layout") -> bool:
        """Whether files written for another layout also fit this one."""
        return (self.period, self.order_by) == (
            other.period,
            other.order_by[: len(self.order_by)],
        )

    def partition_of(self, day: date) -> str:
        """Return the partition value for a date."""
        return str(PERIODS[self.period](day))

    def partition(self, day: Column) -> Column:
        """Return the partition value for a date column, like ``partition_of``."""
        return day if self.period == "day" else F.trunc(day, self.period)

    def with_partition(self, events: DataFrame) -> DataFrame:
        """Add the partition column to events."""
        return events.withColumn(self.column, self.partition(event_date()))

    def in_file_order(self, events: DataFrame, *parent_cols: str) -> DataFrame:
        """Sort within tasks by ``parent_cols``, the existing partition column and ``order_by``."""
        return events.sortWithinPartitions(*parent_cols, self.column, *self.order_by)

    def arrange(self, events: DataFrame, *parent_cols: str) -> DataFrame:
        """Add the partition column, then rebalance and sort to produce few, evenly sized files.

        Rebalancing coalesces small partitions and splits skewed ones. It uses compressed size,
        so repetitive statements produce large tasks; see ``arrange_by_size``.
        """
        rebalanced_df = self.with_partition(events).hint(
            "rebalance", *parent_cols, self.column
        )
        return self.in_file_order(rebalanced_df, *parent_cols)

    def arrange_by_size(
        self, events: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Like ``arrange``, with tasks of about ``SORT_BYTES``. Costs a scan of the text columns.

        This also bounds later rewrites, which use at most one task per file in each partition.
        Pass ``like`` to estimate from a cheaper DataFrame with the same events at a similar size.
        """
        rows, sizing_df = map(
            self.with_partition, (events, events if like is None else like)
        )
        sizes = (
            sizing_df.groupBy(F.unix_date(self.column))
            .agg(F.sum(estimate_row_bytes()))
            .collect()
        )
        partition_stats = [
            (start, size, math.ceil(size / SORT_BYTES)) for start, size in sizes
        ]
        # Without a salt, rows that an earlier write hashed to one file could all collide again.
        salt = F.struct(F.lit(uuid.uuid4().hex), F.spark_partition_id())
        return self.deal_out(rows, partition_stats, salt, SORT_BYTES)

    def deal_out(
        self,
        rows: DataFrame,
        partition_stats: Sequence[tuple],
        salt: Column,
        task_bytes: int,
    ) -> DataFrame:
        """Repartition and sort rows for writing. They must already have the partition column.

        ``partition_stats`` holds each partition's (start epoch day, size in bytes, task count).
        Single-task partitions are bin-packed into shared tasks of up to ``task_bytes``. ``salt``
        is included in the hash to distinguish duplicate rows.
        """
        sorted_stats = sorted(
            stats for stats in partition_stats if stats[0] is not None
        )
        if not sorted_stats:
            return self.in_file_order(rows)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        bin_bytes = min(
            task_bytes,
            math.ceil(sum(size for _, size, _ in sorted_stats) / parallelism),
        )

        entries, num_tasks, remaining_bytes = [], 0, 0
        for start, size, num_splits in sorted_stats:
            if num_splits > 1 or size > remaining_bytes:
                num_tasks = num_tasks + num_splits
                remaining_bytes = bin_bytes if num_splits == 1 else 0
            remaining_bytes -= size
            entries.append(f"{start}, array({num_tasks - num_splits}, {num_splits})")
        task_range = F.expr(f"map({', '.join(entries)})[unix_date({self.column})]")
        task_id = task_range[0] + F.pmod(
            F.xxhash64(salt, "event_time", "connection_id"), task_range[1]
        )
        return self.in_file_order(
            rows.repartitionById(num_tasks, F.zeroifnull(task_id).cast("int"))
        )
