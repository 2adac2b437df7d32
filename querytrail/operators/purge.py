"""Retention and password masking for every store that contains statement text.

A purge rewrites only the folders that contain an expired row or a password, and can be interrupted
and rerun at any point. The library never deletes files written by an earlier process. Such files
are removed from the store immediately but stay on disk; the purge lists them and is reported as
unfinished until their owner deletes them.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import event_utime, utc_date
from querytrail.functions.statements import SECRET_MASK, has_secret, mask_secrets
from querytrail.functions.wire import replace_query
from querytrail.operators import maintenance
from querytrail.sources import files
from querytrail.sources.archive import Archive, options_for_label
from querytrail.sources.layout import Layout
from querytrail.sources.stored_table import StoredTable


@dataclass(frozen=True)
class PurgeReport:
    """The bytes freed by a purge and the superseded folders that are still on disk."""

    bytes_freed: int
    remaining: list[str]

    @property
    def finished(self) -> bool:
        return not self.remaining


def purge(store: StoredTable, as_of: datetime, days: int | None = None) -> PurgeReport:
    """Apply retention and masking to an archive, quarantine, pending table, inbox or outbox.

    The store must not be in use, and no grace period applies. ``days`` defaults to the archive's
    retention, or to the default layout's for other stores. Expired lines in a queued request are
    blanked, and the request is removed once all its lines have expired. Receipts are kept.
    """
    size_before = files.get_size_bytes(store.spark, store.path)
    if days is None:
        days = (store.layout if isinstance(store, Archive) else Layout()).retention_days
    if isinstance(store, Archive):
        maintenance.expire_events(store, as_of, days)

    cutoff_utime = maintenance.retention_cutoff_utime(as_of, days)
    is_retained = F.ifnull(_retention_utime(store) >= cutoff_utime, F.lit(True))
    masks = _build_mask_expressions(store, cutoff_utime)
    needs_masking = [~masked.eqNullSafe(F.col(name)) for name, masked in masks.items()]
    depth = 2 if store.partition_by else 1
    folder = F.substring_index(
        F.substring_index(F.input_file_name(), "/", -depth - 1), "/", depth
    )
    folder_stats = (
        store.read()
        .withColumn("folder", folder)
        .groupBy("folder")
        .agg(
            F.count_if(is_retained).alias("kept"),
            F.bool_or(~is_retained).alias("expires"),
            F.bool_or(reduce(operator.or_, needs_masking)).alias("leaks"),
        )
    )

    # Preserve each folder's label, which identifies its batch or compression codec.
    labels = store.folders()
    rewrite_groups = defaultdict(dict)
    for row in folder_stats.filter("expires OR leaks").collect():
        reason = maintenance.MASKED if row.leaks else maintenance.EXPIRED
        rewrite_groups[labels[row.folder], reason][row.folder] = row.kept
    for (label, reason), counts_by_folder in rewrite_groups.items():
        purged_df = store.arranged(
            store.scan(counts_by_folder).filter(is_retained).withColumns(masks)
        )
        staged_folders = store.stage(purged_df, **options_for_label(label))
        if (written := store.scan(staged_folders).count()) != sum(
            counts_by_folder.values()
        ):
            raise RuntimeError(
                f"rewritten folders hold {written} rows, not {sum(counts_by_folder.values())}"
            )
        store.commit(staged_folders, counts_by_folder, label=label, reason=reason)

    store.discard(set(store.folders_on_disk()) - store.folders().keys())
    bytes_freed = size_before - files.get_size_bytes(store.spark, store.path)
    return PurgeReport(max(bytes_freed, 0), store.leftover_folders())


def count_rows_on_disk(store: StoredTable) -> DataFrame:
    """Count total and masked rows per UTC day in all of a store's files, even superseded ones."""
    is_masked = reduce(
        operator.or_,
        [F.col(name).contains(SECRET_MASK) for name in _build_mask_expressions(store)],
    )
    rows_by_day = store.scan(store.folders_on_disk()).groupBy(
        utc_date(_retention_utime(store)).alias("row_date")
    )
    return rows_by_day.agg(
        F.count("*").alias("kept"), F.count_if(is_masked).alias("masked")
    )


def _retention_utime(store: StoredTable) -> Column:
    """Return the timestamp that retention is measured from.

    This is the latest event time for request bodies, the receive time for lines, the arrival time
    for rejected rows and the start time for events.
    """
    if "body" in store.schema.names:
        event_times = F.transform(
            F.split("body", "\n"), lambda line: _parse_event_line(line)["event_time"]
        )
        return F.array_max(event_times)
    if "received_at" in store.schema.names:
        return F.unix_micros("received_at")
    return (
        F.col("arrival_utime")
        if "arrival_utime" in store.schema.names
        else event_utime()
    )


def _build_mask_expressions(
    store: StoredTable, cutoff_utime: int = 0
) -> Mapping[str, Column]:
    """Return a masking expression for each of the store's columns that contains statement text.

    Raw lines can have escaped quotes or be malformed, so any that may contain a password are
    masked entirely.
    """
    masked_line = F.when(F.col("line").rlike("(?i)IDENTIFIED|PASSWORD"), SECRET_MASK)
    masks = {
        "query": mask_secrets(F.col("query")),
        "line": masked_line.otherwise(F.col("line")),
    }
    masks["body"] = _purged_body(cutoff_utime)
    return {
        name: masked for name, masked in masks.items() if name in store.schema.names
    }


def _purged_body(cutoff_utime: int) -> Column:
    """Blank the expired lines of a request body and mask the passwords in the rest.

    Line positions are preserved because they link each line to its event in the request's receipts.
    """

    def purge_line(line: Column) -> Column:
        event = _parse_event_line(line)
        return (
            F.when(event["event_time"] < cutoff_utime, "")
            .when(
                has_secret(event["query"]),
                replace_query(line, mask_secrets(event["query"])),
            )
            .otherwise(line)
        )

    return F.array_join(F.transform(F.split("body", "\n"), purge_line), "\n")


def _parse_event_line(line: Column) -> Column:
    return F.from_json(line, "event_time bigint, query string")
