"""The delivery ledger: one row per attempt to deliver a batch.

In every row, captured = rejected + dropped + pending + archived. Rows that arrived while capture
was disabled are counted separately, so fed = skipped + captured.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from querytrail.functions.clock import DAY, now_utime, utc_date
from querytrail.schema import BIGINT, DATE, LEDGER_TYPES, build_schema
from querytrail.session import run_with_metrics
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.sources.tables import FEED_FILE

# Possible outcomes for a feed row, stored in the ``fate`` column.
SKIPPED = "skipped"
REJECTED = "rejected"
DROPPED = "dropped"
OUTGOING = "outgoing"


class Census(NamedTuple):
    """Metrics for one flush: row counts by outcome and the input files.

    For outgoing events, ``days`` holds the distinct epoch days and ``routes`` holds the few
    distinct combinations of ``transport`` and ``addressed``.
    """

    skipped: int
    rejected: int
    dropped: int
    outgoing: int
    days: list[int]
    routes: list[Row]
    feed_files: list[str] = []

    @classmethod
    def of(cls, df: DataFrame) -> "Census":
        """Compute the metrics in a separate Spark job."""
        return cls(*df.agg(*_count_columns(df)).first())

    @classmethod
    def during[T](
        cls, action: Callable[[DataFrame], T], df: DataFrame
    ) -> tuple[T, "Census"]:
        """Collect the metrics during ``action``, which must scan all rows without a shuffle."""
        result, observed = run_with_metrics(df, _count_columns(df), action)
        return result, cls(**observed)

    @property
    def fed(self) -> int:
        """Total number of input rows."""
        return self.skipped + self.rejected + self.dropped + self.outgoing


def _count_columns(df: DataFrame) -> list[Column]:
    columns = {
        outcome: f"count_if(fate = '{outcome}')"
        for outcome in (SKIPPED, REJECTED, DROPPED, OUTGOING)
    }
    collect_outgoing = f"collect_set(if(fate = '{OUTGOING}', {{}}, NULL))".format
    columns["days"] = collect_outgoing(f"query_start_utime div {DAY}")
    columns["routes"] = collect_outgoing(
        "struct(transport, address != '' AS addressed)"
    )
    if FEED_FILE in df.columns:
        columns["feed_files"] = f"collect_set({FEED_FILE})"
    return [F.expr(f"{sql} AS {name}") for name, sql in columns.items()]


def build_ledger_rows(df: DataFrame) -> DataFrame:
    """Build the initial ledger rows (attempt 0), with all outgoing events pending."""
    outcome = F.col("fate")
    day = F.when(outcome == OUTGOING, utc_date(F.col("query_start_utime"))).alias("day")
    source = F.col("server").alias("source_id")

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    # Pre-aggregate, because collect_set falls back to sort-based aggregation with many groups.
    counts = df.groupBy("batch_key", source, "transport", "fate", day).count()
    return counts.groupBy("batch_key", "source_id", "transport").agg(
        F.lit(0).alias("attempt"),
        F.sum("count").alias("fed"),
        count_where(outcome == SKIPPED).alias("skipped"),
        count_where(outcome != SKIPPED).alias("captured"),
        count_where(outcome == REJECTED).alias("rejected"),
        count_where(outcome == DROPPED).alias("dropped"),
        count_where(outcome == OUTGOING).alias("pending"),
        F.lit(0).cast("bigint").alias("archived"),
        F.array_sort(F.collect_set("day")).alias("event_dates"),
    )


class LedgerTotals(NamedTuple):
    """Cumulative totals across all flushes. ``accepted`` is captured minus rejected."""

    fed: int = 0
    accepted: int = 0
    archived: int = 0
    dropped: int = 0
    errors: int = 0
    last_flush_utime: int = 0


class Ledger(StoredTable):
    """The stored ledger table, queried by the functions in ``reports.ledger``."""

    def __init__(self, spark: SparkSession, path: str):
        count_types = dict.fromkeys(["rejected", "skipped", "fed"], BIGINT)
        schema = build_schema(
            **LEDGER_TYPES, **count_types, event_dates=ArrayType(DATE)
        )
        super().__init__(spark, path, schema)

    def totals(self) -> LedgerTotals:
        """Return the running totals committed with the rows, without running a Spark job."""
        return LedgerTotals(**self.properties())

    def record_success(self, stats: Census, batch: Batch, transport: str) -> None:
        """Append a single row for a flush whose outgoing events, if any, were all delivered."""
        fed = stats.fed
        accepted = stats.outgoing + stats.dropped
        now = now_utime()
        row = {
            "batch_key": batch.key,
            "attempt": 1,
            "source_id": "",
            "transport": transport,
        }
        row |= {"fed": fed, "skipped": stats.skipped, "captured": fed - stats.skipped}
        row |= {
            "rejected": stats.rejected,
            "dropped": stats.dropped,
            "archived": stats.outgoing,
        }
        row |= {"pending": 0, "ok": True, "error": "", "flush_utime": now}
        staged = self.stage_row(row | {"event_dates": sorted(stats.days)})
        delta = LedgerTotals(
            fed, accepted, stats.outgoing, stats.dropped, last_flush_utime=now
        )
        self.commit(staged, batch=batch, amend=partial(_accumulate_totals, delta))

    def record_attempt(
        self, previous: DataFrame, undelivered: DataFrame | None, batch: Batch
    ) -> None:
        """Append the next attempt for each row in ``previous``; only ``undelivered`` stays pending."""
        if self.holds(batch):
            return
        if undelivered is None:
            previous = previous.withColumns(
                {"waiting": F.lit(0), "last_error": F.lit("")}
            )
        else:
            failure_aggs = [
                F.count("*").alias("waiting"),
                F.min("error").alias("last_error"),
            ]
            failures_by_batch = undelivered.groupBy("batch_key").agg(*failure_aggs)
            previous = previous.join(failures_by_batch, "batch_key", "left")
        undelivered_count = F.zeroifnull("waiting").cast("bigint")
        attempts = previous.withColumns(
            {
                "attempt": F.col("attempt") + 1,
                "arrived": F.col("pending") - undelivered_count,
                "archived": F.col("archived") + F.col("pending") - undelivered_count,
                "pending": undelivered_count,
                "ok": undelivered_count == 0,
                "error": F.coalesce("last_error", F.lit("")),
                "flush_utime": F.unix_micros(F.current_timestamp()),
            }
        )
        delta_sql = LedgerTotals(
            fed="sum(if(attempt = 1, fed, 0))",
            accepted="sum(if(attempt = 1, captured - rejected, 0))",
            archived="sum(arrived)",
            dropped="sum(if(attempt = 1, dropped, 0))",
            errors="count_if(NOT ok)",
            last_flush_utime="max(if(ok, flush_utime, 0))",
        )
        metrics = [
            F.expr(f"coalesce({sql}, 0) AS {name}")
            for name, sql in delta_sql._asdict().items()
        ]
        staged, observed = run_with_metrics(attempts, metrics, self.stage)
        self.commit(
            staged,
            batch=batch,
            amend=partial(_accumulate_totals, LedgerTotals(**observed)),
        )


def _accumulate_totals(more: LedgerTotals, manifest: dict) -> dict:
    previous = LedgerTotals(**manifest["properties"])
    latest = max(previous.last_flush_utime, more.last_flush_utime)
    return (
        LedgerTotals(*map(sum, zip(previous, more)))
        ._replace(last_flush_utime=latest)
        ._asdict()
    )
