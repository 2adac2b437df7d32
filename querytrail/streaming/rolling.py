"""Stream an unbounded feed with one query per dated folder, keeping only the newest running.

Spark's file source lists its entire folder on every batch and tracks every file indefinitely.
Giving each folder its own checkpoint limits both costs to a single folder. Older folders are
rescanned periodically, and any whose file listing has changed is resumed from its checkpoint.
Late files are therefore ingested exactly once, regardless of their folder's age.
"""

import hashlib
import time
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from querytrail.settings import Settings
from querytrail.sources import files
from querytrail.sources.records import VersionedRecord
from querytrail.sources.stored_table import Batch
from querytrail.sources.tables import MAX_BATCH_BYTES, ingest_events
from querytrail.streaming.jobs import BatchGuard, BatchHandler, StreamJob
from querytrail.streaming.supervisor import Supervisor


@dataclass(frozen=True)
class RollingFeed:
    """Feed files in ``<root>/<folder>/``, where folder names sort by time, e.g. ``2025-04-14``.

    A running job streams the newest ``open_folders`` continuously and rescans the rest every
    ``sweep_secs``. The feed's owner may delete folders once they have been delivered.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    max_batch_bytes: int | None = MAX_BATCH_BYTES
    open_folders: int = 2
    sweep_secs: float = 60

    def folders(self) -> list[str]:
        """Return all folder names, oldest first."""
        return files.list_names(self.spark, self.root)

    def fingerprint(self, folder: str) -> str:
        """Return a hash of the folder's file names, used to detect new files."""
        names = files.list_names(self.spark, f"{self.root}/{folder}")
        return hashlib.sha256("/".join(names).encode()).hexdigest()[:32]

    def stream(self, folder: str) -> DataFrame:
        """Read one folder's files as a stream."""
        path = f"{self.root}/{folder}"
        return ingest_events(
            self.spark, path, self.file_format, True, self.max_batch_bytes
        )


class RollingJob:
    """A ``StreamJob`` for a rolling feed.

    Batches from all folders are passed to the handler sequentially, under a single writer name.
    """

    def __init__(
        self,
        feed: RollingFeed,
        handler: BatchHandler,
        checkpoint: str,
        interval_ms: int = Settings.flush_interval_ms,
        gate: BatchGuard = nullcontext,
    ):
        self.feed = feed
        self.handle = handler
        self._checkpoint = checkpoint
        self._interval_ms = interval_ms
        self._gate = gate
        self._one_at_a_time = Lock()
        # Per folder, ``handled`` is the last completed batch and ``seen`` the last drained fingerprint.
        initial_state = {"next": 0, "in_hand": None, "handled": {}, "seen": {}}
        self._progress = VersionedRecord(
            feed.spark, f"{checkpoint}/progress", **initial_state
        )
        self._writer = files.get_or_record_decision(
            feed.spark, f"{checkpoint}/rolling", files.unique_name()
        )

    def start(self) -> Supervisor:
        """Stream the feed, rolling over to new folders until the returned supervisor is stopped."""
        return _FolderWatcher(self, self._interval_ms / 1_000).start()

    def drain(self, folders: Iterable[str] | None = None) -> None:
        """Process available data in ``folders`` (default: all). Unchanged folders run no Spark job.

        An interrupted batch is completed first, regardless of which folder it belongs to.
        """
        with self._one_at_a_time:
            interrupted_folder = self._progress.read()["in_hand"]
        if interrupted_folder:
            self.job_for(interrupted_folder).drain()
        for folder in self.feed.folders() if folders is None else folders:
            fingerprints = {folder: self.feed.fingerprint(folder)}
            if not fingerprints.items() <= self._progress.read()["seen"].items():
                self.job_for(folder).drain()
                self._progress.update(lambda old: {"seen": old["seen"] | fingerprints})

    def job_for(self, folder: str) -> StreamJob:
        """Build the streaming job for one folder."""
        return StreamJob(
            self.feed.stream(folder),
            partial(self._handle_in_turn, folder),
            f"{self._checkpoint}/folders/{folder}",
            interval_ms=self._interval_ms,
            gate=self._gate,
        )

    def _handle_in_turn(self, folder: str, df: DataFrame, folder_batch: Batch) -> None:
        with self._one_at_a_time:
            progress = self._progress.read()
            if folder_batch.number <= progress["handled"].get(folder, -1):
                return
            if progress["in_hand"] not in (None, folder):
                raise RuntimeError(
                    f"a batch from {progress['in_hand']} failed; restart the job"
                )
            self._progress.update(lambda old: {"in_hand": folder})
            self.handle(df, Batch(self._writer, progress["next"]))
            handled = progress["handled"] | {folder: folder_batch.number}
            new_progress = {
                "next": progress["next"] + 1,
                "in_hand": None,
                "handled": handled,
            }
            self._progress.update(lambda old: new_progress)


class _FolderWatcher(Supervisor):
    """Keeps a query running on each active folder and periodically rescans the others."""

    def __init__(self, job: RollingJob, poll_secs: float):
        super().__init__(poll_secs)
        self._job = job
        self._queries: dict[str, StreamingQuery] = {}
        self._last_sweep = self._sweep_wanted = -float("inf")

    def processAllAvailable(self) -> None:
        self._sweep_wanted = requested_at = time.monotonic()
        self.wait_until(lambda: self._last_sweep > requested_at)
        for query in list(self._queries.values()):
            query.processAllAvailable()

    def _step(self) -> None:
        feed, now = self._job.feed, time.monotonic()
        folders = feed.folders()
        active_folders = folders[-feed.open_folders :]
        for folder, query in list(self._queries.items()):
            self._end_with(query)
            if folder not in active_folders and not query.status["isDataAvailable"]:
                self._queries.pop(folder).stop()
        if self._stopping.is_set():
            return
        should_rescan = self._last_sweep <= max(
            now - feed.sweep_secs, self._sweep_wanted
        )
        if should_rescan:
            self._job.drain(sorted(set(folders) - {*active_folders, *self._queries}))
        for folder in active_folders:
            if folder not in self._queries:
                self._queries[folder] = self._job.job_for(folder).start()
        if should_rescan:
            self._last_sweep = now

    def _finish(self) -> None:
        for query in self._queries.values():
            query.stop()
