"""Batch maintenance jobs for an archive: backfill, retention, recompression and secret masking.

Each job touches only the affected partitions and commits atomically, so it can be interrupted
at any point and rerun. Age thresholds and sort order come from the archive's layout.
"""

import logging
import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import DAY, SECOND, utime_to_date, to_utime
from querytrail.functions.statements import SECRET_MASK, has_secret
from querytrail.operators.conform import (
    get_valid_events,
    get_rejected_rows,
    truncate_statements,
)
from querytrail.operators.enrich import redact_statements
from querytrail.operators.inventory import file_key, refresh_inventory
from querytrail.schema import TABLE_SCHEMAS, require_schema
from querytrail.session import run_concurrently
from querytrail.settings import Settings
from querytrail.sources.archive import ZSTD, Archive, codec_label, options_for_label
from querytrail.sources.feed_files import validate_feed_files
from querytrail.sources.files import checkpoint
from querytrail.sources.layout import SORT_BYTES, Layout, estimate_row_bytes
from querytrail.sources.stored_table import Batch, StoredTable, partition_of

logger = logging.getLogger(__name__)

RECOMPRESS_LEVEL = 8

# Commit reasons recorded when these jobs remove folders from a table.
EXPIRED = "expired"
RECOMPRESSED = "recompressed"
MASKED = "masked"

# About 200 MB of recompressed events.
EVENTS_PER_MERGED_FILE = 4_000_000


def _validate_row_counts(
    archive: Archive, staged_folders: Iterable[str], source: DataFrame
) -> None:
    """Raise if the daily row counts of the staged folders differ from those of the source."""
    daily_counts = [
        df.groupBy("event_date").count()
        for df in (archive.scan(staged_folders), source)
    ]
    written, expected = map(
        dict, run_concurrently(archive.spark, *[df.collect for df in daily_counts])
    )
    if written != expected:
        raise RuntimeError(f"rewritten days hold {written} rows instead of {expected}")


def _get_partitions(folders: Iterable[str]) -> list[str]:
    return sorted({partition_of(folder) for folder in folders})


def retention_cutoff_utime(as_of: datetime, days: int) -> int:
    """Return the first whole second less than ``days`` before ``as_of``, in epoch microseconds."""
    return (to_utime(as_of) - days * DAY) // SECOND * SECOND + SECOND


def _first_recent_partition(
    layout: Layout, as_of: datetime, days: int | None = None
) -> str:
    age_micros = (layout.recompress_after_days if days is None else days) * DAY
    return layout.partition_of(utime_to_date(to_utime(as_of) - age_micros))


def list_recent_partitions(archive: Archive, as_of: datetime) -> list[str]:
    """Return the partitions that are not yet subject to retention or recompression."""
    layout = archive.layout
    cutoff_partition = layout.partition_of(
        utime_to_date(retention_cutoff_utime(as_of, layout.retention_days))
    )
    first_recent = _first_recent_partition(layout, as_of)
    return [
        part
        for part in archive.partitions()
        if part > cutoff_partition and part >= first_recent
    ]


def backfill(
    archive: Archive,
    quarantine: StoredTable,
    backlog: DataFrame,
    name: str,
    settings: Settings = Settings(),
) -> None:
    """Append a backlog of feed rows. Idempotent for a given ``name``."""
    require_schema(backlog, TABLE_SCHEMAS["statement_feed"])
    validate_feed_files(backlog)
    batch = Batch(f"backfill-{name}")
    events = truncate_statements(
        get_valid_events(backlog), settings.statement_max_bytes
    )
    run_concurrently(
        archive.spark,
        lambda: quarantine.append(get_rejected_rows(backlog), batch),
        lambda: archive.append_events(events, batch, settings.compression),
    )


def expire_events(
    archive: Archive, as_of: datetime, days: int | None = None
) -> list[str]:
    """Remove events whose start time, truncated to seconds, is ``days`` or more before ``as_of``.

    Fully expired partitions are dropped without being read. Only the partition containing the
    cutoff is rewritten, which also recompresses it. Returns the partitions that changed.
    """
    folders = archive.folders()
    layout = archive.layout
    label = codec_label(ZSTD, RECOMPRESS_LEVEL)
    cutoff_utime = retention_cutoff_utime(
        as_of, layout.retention_days if days is None else days
    )
    cutoff_partition = layout.partition_of(utime_to_date(cutoff_utime))
    retired_folders = [
        folder for folder in folders if partition_of(folder) < cutoff_partition
    ]
    boundary_folders = [
        folder for folder in folders if partition_of(folder) == cutoff_partition
    ]

    staged_folders = []
    boundary_df = archive.scan(boundary_folders)
    is_retained = F.col("event_time") >= F.timestamp_micros(F.lit(cutoff_utime))
    if not boundary_df.filter(~is_retained).isEmpty():
        retained_df = boundary_df.filter(is_retained)
        staged_folders = archive.stage(
            layout.arrange_by_size(retained_df), **options_for_label(label)
        )
        _validate_row_counts(archive, staged_folders, retained_df)
        retired_folders += boundary_folders
    if retired_folders:
        archive.commit(staged_folders, retired_folders, label=label, reason=EXPIRED)
    return _get_partitions(retired_folders)


def _repartition_for_write(
    rows: DataFrame, layout: Layout, events_per_file: int
) -> DataFrame:
    """Repartition scanned rows for writing, keeping task size independent of archive size.

    A large partition is spread evenly across dedicated tasks, capped at its input file count.
    Small partitions are packed into shared tasks as long as they fit.
    """
    partition = layout.partition(F.col("event_date"))
    rows = rows.withColumns({layout.column: partition, "old_file": F.input_file_name()})
    file_stats = rows.groupBy(
        F.unix_date(layout.column).alias("start"), "old_file"
    ).agg(F.count("*").alias("events"), F.sum(estimate_row_bytes()).alias("size"))
    partition_stats = file_stats.groupBy("start").agg(
        F.count("*"), F.sum("events"), F.sum("size")
    )
    partition_loads = [
        (
            start,
            size,
            min(
                num_files,
                math.ceil(max(num_events / events_per_file, size / SORT_BYTES)),
            ),
        )
        for start, num_files, num_events, size in partition_stats.collect()
    ]
    return layout.deal_out(rows, partition_loads, F.col("old_file"), SORT_BYTES)


def recompress_aged(
    archive: Archive,
    as_of: datetime,
    days: int | None = None,
    level: int = RECOMPRESS_LEVEL,
    events_per_file: int = EVENTS_PER_MERGED_FILE,
) -> list[str]:
    """Compact and recompress with ZSTD the partitions that ended ``days`` or more before ``as_of``.

    Late-arriving events make a partition eligible again. Returns the rewritten partitions.
    """
    folders = archive.folders()
    layout = archive.layout
    label = codec_label(ZSTD, level)
    first_recent = _first_recent_partition(layout, as_of, days)
    eligible_partitions = _get_partitions(
        folder
        for folder, folder_label in folders.items()
        if partition_of(folder) < first_recent and folder_label != label
    )
    if not eligible_partitions:
        return []
    source_folders = [
        folder for folder in folders if partition_of(folder) in eligible_partitions
    ]
    source_df = archive.scan(source_folders)
    repartitioned_df = _repartition_for_write(source_df, layout, events_per_file)
    staged_folders = archive.stage(repartitioned_df, **options_for_label(label))
    _validate_row_counts(archive, staged_folders, source_df)
    archive.commit(staged_folders, source_folders, label=label, reason=RECOMPRESSED)
    return eligible_partitions


def maintain(
    archive: Archive, as_of: datetime, retention_days: int | None = None
) -> DataFrame:
    """Run daily retention and recompression, and return the inventory of the remaining files."""
    expire_events(archive, as_of, retention_days)
    recompress_aged(archive, as_of)
    return refresh_inventory(archive)


def add_overdue_counts(
    inventory: DataFrame, archive: Archive, as_of: datetime, days: int
) -> DataFrame:
    """Add ``overdue``, the number of events past retention per file, to an archive's inventory."""
    cutoff_utime = retention_cutoff_utime(as_of, days)
    candidate_folders = (
        inventory.filter(F.col("day") <= utime_to_date(cutoff_utime))
        .select("folder")
        .distinct()
    )
    events = archive.scan(row.folder for row in candidate_folders.collect())
    overdue_df = events.filter(
        F.col("event_time") < F.timestamp_micros(F.lit(cutoff_utime))
    )
    overdue_counts = (
        overdue_df.select(file_key(F.input_file_name()))
        .groupBy("file")
        .agg(F.count("*").alias("overdue"))
    )
    keyed_inventory = inventory.select("*", file_key("path"))
    return (
        keyed_inventory.join(overdue_counts, "file", "left")
        .fillna({"overdue": 0})
        .drop("file")
    )


def scrub_secrets(archive: Archive) -> DataFrame:
    """Mask the passwords in stored statements and return the updated rows.

    Unmasked files written by an earlier process are removed from the archive but stay on disk,
    as do those of a named table during its grace period. In that case the job logs a warning that
    scrubbing is incomplete and lists the folders to delete.
    """
    affected_partitions = archive.partitions_in(
        archive.read().filter(has_secret(F.col("query")))
    )
    source_folders = archive.folders(affected_partitions)
    source_df = archive.scan(source_folders)
    if not affected_partitions:
        return source_df
    is_masked = F.col("query").contains(SECRET_MASK)
    already_masked_df = checkpoint(
        source_df.filter(is_masked & ~has_secret(F.col("query")))
    )
    staged_folders = archive.restage(source_folders, redact_statements, archive.layout)
    _validate_row_counts(archive, staged_folders, source_df)
    archive.commit(staged_folders, source_folders, reason=MASKED)
    if leftover_folders := archive.leftover_folders():
        logger.warning(
            "scrubbing is unfinished until you delete: %s", " ".join(leftover_folders)
        )
    return archive.scan(staged_folders).filter(is_masked).exceptAll(already_masked_df)
