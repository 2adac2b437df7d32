"""Delivery health reports based on the flush ledger, status polls and received HTTP requests."""

from pyspark.sql import DataFrame, SparkSession

from querytrail.reports import feed, ledger, status
from querytrail.sources.tables import read_table


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's six delivery status metrics as name/value rows."""
    return ledger.delivery_status(read_table(spark, data_dir, "flush_log"))


def reconcile_feed_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each server's daily event counts in the feed against the flush ledger."""
    return ledger.reconcile_feed_with_ledger(
        read_table(spark, data_dir, "statement_feed"),
        read_table(spark, data_dir, "flush_log"),
    )


def flush_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each server's runs of consecutive failed flushes, with their first error and recovery."""
    return ledger.flush_outages(read_table(spark, data_dir, "flush_log"))


def status_counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert polled cumulative counters into daily increases per server."""
    return status.status_counter_increases(
        read_table(spark, data_dir, "status_samples")
    )


def stalled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status polls where events were queued but nothing had been flushed for a minute."""
    return status.stalled_sources(read_table(spark, data_dir, "status_samples"))


def resent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HTTP requests whose body duplicates that of an earlier request."""
    return feed.resent_posts(read_table(spark, data_dir, "http_posts"))
