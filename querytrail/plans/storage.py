"""Writing, exporting, repairing and maintaining the archive."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import SECOND, WEEK
from querytrail.operators import inventory, maintenance, posts
from querytrail.operators.conform import get_valid_events
from querytrail.operators.summaries import DailyRollup, DownsampledArchive
from querytrail.reports import search
from querytrail.reports.storage import differing_rows, layout_report
from querytrail.schema import CONNECTION_KEY
from querytrail.session import run_concurrently
from querytrail.sources import text_files
from querytrail.sources.archive import CODECS, Archive, open_quarantine, parquet_options
from querytrail.sources.files import checkpoint, scratch_folder
from querytrail.sources.footers import describe_files
from querytrail.sources.layout import Layout
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.sources.tables import read_validated_table, read_table

MAINTENANCE_TIME = datetime(2025, 4, 14, 12, tzinfo=UTC)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_archive")


def _create_history_archive(spark: SparkSession, data_dir: str) -> Archive:
    archive = Archive(spark, scratch_folder(spark, "archive"))
    archive.append_events(_read_history(spark, data_dir))
    return archive


def _query_bytes() -> Column:
    return F.octet_length("query")


def _event_time_bounds() -> list[Column]:
    return [
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    ]


def append_columnar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history to an empty archive and read all its columns back."""
    return _create_history_archive(spark, data_dir).read()


def layout_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the unsorted history and check that each file holds one day, sorted by time."""
    return layout_report(_create_history_archive(spark, data_dir).read())


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from the feed twice to exercise idempotency, and summarize each day."""
    archive = _create_history_archive(spark, data_dir)
    quarantine = open_quarantine(spark, scratch_folder(spark, "quarantine"))
    backlog = read_validated_table(spark, data_dir, "statement_feed")
    for _ in range(2):
        maintenance.backfill(archive, quarantine, backlog, name="feed")
    return (
        archive.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("status") != 0).alias("failed"),
            F.sum("warning_count").alias("warnings"),
            F.sum(_query_bytes()).alias("query_bytes"),
            *_event_time_bounds(),
        )
    )


def expire_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = MAINTENANCE_TIME,
    days: int = Layout.retention_days,
) -> DataFrame:
    """Apply retention to the archive and summarize the remaining events by day."""
    archive = _create_history_archive(spark, data_dir)
    maintenance.expire_events(archive, as_of, days)
    return (
        archive.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            *_event_time_bounds(),
            F.sum("rows_examined").alias("rows_examined"),
        )
    )


def recompress_aged(
    spark: SparkSession, data_dir: str, as_of: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Write the history in two appends, recompress old partitions, and report daily file stats."""
    archive = Archive(spark, scratch_folder(spark, "archive"))
    for predicate in ("in_transaction", "NOT in_transaction"):
        archive.append_events(_read_history(spark, data_dir).filter(predicate))
    maintenance.recompress_aged(archive, as_of)
    return describe_files(
        archive.read(),
        ["event_date"],
        query_bytes=_query_bytes(),
        rows_examined=F.col("rows_examined"),
    )


def inventory_archive_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = MAINTENANCE_TIME,
    days: int = Layout.retention_days,
) -> DataFrame:
    """Run archive maintenance twice without deleting files; report the inventory after each run."""
    initial_archive = _create_history_archive(spark, data_dir)
    # The grace period keeps these files on disk, as if an earlier process had written them.
    initial_archive.set_properties(grace_secs=WEEK // SECOND)
    reports = []
    for run_no in (1, 2):
        archive = Archive(spark, initial_archive.path)
        maintenance.maintain(archive, as_of, days)
        files = inventory.read_inventory(spark, archive.path)
        files = maintenance.add_overdue_counts(files, archive, as_of, days)
        report = inventory.summarize_inventory_by_day(
            files, "overdue"
        ).withColumnRenamed("day", "event_date")
        reports.append(checkpoint(report.select(F.lit(run_no).alias("run_no"), "*")))
    return reduce(DataFrame.union, reports)


def scrub_archive_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the passwords in the archive and return the updated rows."""
    updated_rows = maintenance.scrub_secrets(_create_history_archive(spark, data_dir))
    return updated_rows.select("event_time", "connection_id", "user", "query")


def find_statements(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "%JOIN%WHERE%",
    start: datetime = datetime(2025, 1, 20, 6, 30, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 31, 18, tzinfo=UTC),
) -> DataFrame:
    """Search a time range of the archive for statements that match a pattern."""
    events = _create_history_archive(spark, data_dir).read_between(start, end)
    return search.find_statements(events, pattern)


def write_with_each_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history once per compression setting; report each copy's size and row mismatches."""
    history = _read_history(spark, data_dir)

    def write_copy(compression: int) -> DataFrame:
        table = StoredTable(spark, scratch_folder(spark, "copy"), history.schema)
        table.append(history, **parquet_options(compression))
        return table.read()

    copies = dict(
        zip(
            CODECS,
            run_concurrently(
                spark, *[partial(write_copy, setting) for setting in CODECS]
            ),
        )
    )
    file_stats = [
        describe_files(
            df.withColumn("compression", F.lit(setting)),
            ["compression"],
            query_bytes=_query_bytes(),
        )
        for setting, df in copies.items()
    ]
    differences = differing_rows(history, copies).withColumnRenamed(
        "copy", "compression"
    )
    return (
        reduce(DataFrame.union, file_stats)
        .join(differences, "compression")
        .select(
            "compression",
            "codec",
            "events",
            "query_bytes",
            "differing_rows",
            "stored_bytes",
        )
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history in the wire format of the HTTP transport and read the lines back."""
    path = f"{scratch_folder(spark, 'export')}/json"
    text_files.export_json_lines(_read_history(spark, data_dir), path)
    return text_files.read_lines(spark, path)


def load_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as JSON lines and load them back as events."""
    path = f"{scratch_folder(spark, 'export')}/json"
    text_files.export_json_lines(_read_history(spark, data_dir), path)
    return text_files.load_json_lines(spark, path)


def export_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history's `READ_BACK_COLUMNS` as TSV and return the lines, excluding headers."""
    df = _read_history(spark, data_dir).select(*search.READ_BACK_COLUMNS)
    path = f"{scratch_folder(spark, 'export')}/tsv"
    text_files.export_tsv(df, path)
    return text_files.read_lines(spark, path).filter(
        F.col("line") != text_files.tsv_header(df)
    )


def receive_json_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posted JSON lines into an archive and return the accepted ones."""
    base_dir = scratch_folder(spark, "receiving")
    inbox = posts.Inbox(spark, f"{base_dir}/inbox")
    archive = Archive(spark, f"{base_dir}/archive")
    posts.ingest_posts(
        read_table(spark, data_dir, "http_posts"), inbox, archive, keep_lines=True
    )
    return inbox.accepted()


def merge_missing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the archive from stored HTTP requests, inserting only the missing events."""
    inbox = posts.Inbox(spark, scratch_folder(spark, "inbox"))
    requests = read_table(spark, data_dir, "http_posts")
    return posts.merge_missing_posts(
        requests, inbox, _create_history_archive(spark, data_dir)
    )


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a daily rollup of the history, merge the feed into it, and return it."""
    rollup = DailyRollup(spark, scratch_folder(spark, "rollup"))
    rollup.merge_events(_read_history(spark, data_dir), Batch("history"))
    feed = read_table(spark, data_dir, "statement_feed")
    rollup.merge_events(get_valid_events(feed), Batch("feed"))
    return rollup.read()


def downsample_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the history to failed and slow statements plus a weighted sample by connection."""
    downsampled = DownsampledArchive(spark, scratch_folder(spark, "thinned"))
    downsampled.add_events(_read_history(spark, data_dir))
    return downsampled.read().select(
        "event_time",
        *CONNECTION_KEY,
        "digest_hash",
        "query_time_secs",
        "reason",
        "weight",
    )
