"""Online migration of an archive to a new partitioning, sort order and retention."""

from collections import defaultdict
from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

from querytrail.reports.storage import differing_rows
from querytrail.session import run_concurrently
from querytrail.sources.archive import Archive
from querytrail.sources.layout import Layout
from querytrail.sources.stored_table import CommitConflictError, partition_of, unchanged

# Maximum number of passes to catch up with folders that concurrent jobs add or replace.
MAX_PASSES = 3


def migrate_layout(archive: Archive, layout: Layout) -> None:
    """Give an archive another layout, which deliveries and maintenance then follow by themselves.

    The rows are copied month by month, in their codecs, and each copy is compared with its source
    row for row. Then files and layout change over in one commit, under the same name. Until then
    the old table is untouched, so a migration that was stopped can simply be run again. No row
    expires, and no file is written if only the ages change.

    A stream may go on flushing. What it adds is copied in a further pass; during the last one,
    commits of this process wait. If another process still gets in between, this raises.
    """
    if layout.stores_like(archive.layout):
        archive.commit_layout(layout, {}, [])
        return
    copies: dict[frozenset[str], dict[str, str]] = {}
    for passes_left in reversed(range(MAX_PASSES)):
        with nullcontext() if passes_left else archive.lock:
            live_folders = _sync_copies(archive, layout, copies)
            staged_folders = {
                folder: label
                for copy in copies.values()
                for folder, label in copy.items()
            }
            try:
                archive.commit_layout(layout, staged_folders, live_folders)
                return
            except CommitConflictError:
                if not passes_left:
                    archive.discard(staged_folders)
                    raise


def _sync_copies(
    archive: Archive, layout: Layout, copies: dict[frozenset[str], dict[str, str]]
) -> list[str]:
    """Update ``copies`` in place to cover exactly the live folders, and return those folders."""
    live_folders = archive.folders()
    for stale_sources in [
        sources for sources in copies if not sources <= live_folders.keys()
    ]:
        archive.discard(copies.pop(stale_sources))
    folders_by_month = defaultdict(dict)
    for folder in live_folders.keys() - frozenset().union(*copies):
        folders_by_month[partition_of(folder).rpartition("-")[0]][folder] = (
            live_folders[folder]
        )
    jobs = [
        partial(_verified_copy, archive, labels, layout)
        for labels in folders_by_month.values()
    ]
    copies |= zip(
        map(frozenset, folders_by_month.values()),
        run_concurrently(archive.spark, *jobs),
    )
    return list(live_folders)


def _verified_copy(
    archive: Archive, labels: Mapping[str, str], layout: Layout
) -> dict[str, str]:
    staged_folders = archive.restage(labels, unchanged, layout)
    comparison = differing_rows(
        archive.scan(labels), {0: archive.scan(staged_folders)}
    ).first()
    if comparison.differing_rows:
        raise RuntimeError(
            f"the new layout differs from the old in {comparison[1]} rows"
        )
    return staged_folders
