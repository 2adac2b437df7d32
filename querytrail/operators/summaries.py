"""Summary tables that can be retained longer than raw events: a daily rollup and a weighted sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import event_date
from querytrail.functions.statements import normalized_feed_status
from querytrail.schema import (
    BIGINT,
    CONNECTION_KEY,
    DATE,
    DOUBLE,
    INT,
    STORED_TYPES,
    STRING,
    build_schema,
)
from querytrail.sources.archive import ZSTD, layout_by_day, parquet_options
from querytrail.sources.files import checkpoint
from querytrail.sources.stored_table import Batch, StoredTable

_ROLLUP_KEY = ["event_date", "schema", "digest_hash"]

# A connection is sampled if its hash starts with this hex digit, giving a 1-in-16 rate.
_SAMPLED_HASH_DIGIT = "0"
SAMPLE_WEIGHT = 16


class DailyRollup(StoredTable):
    """Execution counts, failure counts and query time per day, schema and statement digest."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            event_date=DATE,
            schema=STRING,
            digest_hash=STRING,
            executions=BIGINT,
            failed=BIGINT,
            total_secs=DOUBLE,
            max_secs=DOUBLE,
        )
        super().__init__(spark, path, schema, partition_by="event_date")

    def merge_events(self, events: DataFrame, batch: Batch) -> None:
        """Idempotently merge a batch into the rollup, rewriting only the days with new events."""
        batch_summary = events.groupBy(event_date(), "schema", "digest_hash").agg(
            F.count("*").alias("executions"),
            F.count_if(normalized_feed_status() != 0).alias("failed"),
            F.sum("query_time_secs").alias("total_secs"),
            F.max("query_time_secs").alias("max_secs"),
        )
        if not self.holds(batch):
            batch_summary = checkpoint(batch_summary)
            affected_folders = self.folders(self.partitions_in(batch_summary))
            self.rewrite(
                affected_folders,
                lambda df: self._add_up(df.unionByName(batch_summary)),
                batch,
            )

    @staticmethod
    def _add_up(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*_ROLLUP_KEY).agg(
            *[
                F.sum(name).alias(name)
                for name in ("executions", "failed", "total_secs")
            ],
            F.max("max_secs").alias("max_secs"),
        )


def downsample(events: DataFrame, slow_secs: float = 1.0) -> DataFrame:
    """Keep all failed and slow statements, plus all other statements from 1 in 16 connections.

    Adds ``reason`` and ``weight``; weighted sums estimate the totals of the full input. Sampling
    depends only on the connection key, so it is deterministic across runs and days.
    """
    is_sampled = F.sha2(F.concat_ws("|", *CONNECTION_KEY), 256).startswith(
        _SAMPLED_HASH_DIGIT
    )
    reason = (
        F.when(F.col("status") != 0, "failed")
        .when(F.col("query_time_secs") >= slow_secs, "slow")
        .when(is_sampled, "sampled")
    )
    weight = F.when(F.col("reason") == "sampled", SAMPLE_WEIGHT).otherwise(1)
    retained_df = events.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return retained_df.withColumn("weight", weight)


class DownsampledArchive(StoredTable):
    """Downsampled event history with all 42 columns, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            **STORED_TYPES, reason=STRING, weight=INT, event_date=DATE
        )
        super().__init__(spark, path, schema, partition_by="event_date")

    def add_events(self, events: DataFrame, batch: Batch | None = None) -> None:
        """Downsample events and append the result."""
        self.append(layout_by_day(downsample(events)), batch, **parquet_options(ZSTD))
