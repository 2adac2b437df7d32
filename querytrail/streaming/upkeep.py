"""Background compaction and ageing (retention and recompression) of a service's tables.

Every flush adds a folder to each table it writes, and compacting them takes longer than a flush.
While a shipper is running, a flush only queues its tables, and a separate thread compacts them.

A third thread can apply retention and recompression. A process may delete files that it wrote
itself, so a shipper that ages its own archives can reclaim their storage, unlike a daily job.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import SparkSession

from querytrail.functions.clock import SECOND, from_utime
from querytrail.operators.maintenance import (
    expire_events,
    recompress_aged,
    list_recent_partitions,
)
from querytrail.session import run_concurrently
from querytrail.sources.archive import Archive
from querytrail.streaming.supervisor import Supervisor

logger = logging.getLogger(__name__)

# Under Spark's fair scheduler, this pool's jobs share the cluster with the flushes.
SCHEDULER_POOL = "upkeep"

Merge = Callable[[], None]


@dataclass(frozen=True)
class AgeingPolicy:
    """Defines which archives to age and how often. ``clock`` returns epoch microseconds."""

    archives: Callable[[], Iterable[Archive]]
    clock: Callable[[], int]
    every_secs: float

    def __post_init__(self):
        if not self.every_secs > 0:
            raise ValueError("the time between two ageings must be positive")


class Maintenance:
    """Runs a service's compactions synchronously, or in the background after ``start``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._noted: dict[object, Merge] | None = None
        self._noting, self._merging = Lock(), Lock()
        self._being_aged: dict[str, datetime] = {}

    def start(
        self, pause_secs: float, policy: AgeingPolicy | None = None
    ) -> list[Supervisor]:
        """Start and return the background workers. Stopping them drains the compaction queue."""
        with self._noting:
            if self._noted is not None:
                raise RuntimeError("this service is running already")
            self._noted = {}
        ageing_workers = [_AgeingWorker(self, pause_secs, policy)] if policy else []
        return [
            worker.start()
            for worker in (*ageing_workers, _MergeWorker(self, pause_secs))
        ]

    def merge(self, store_key: object, how: Merge) -> None:
        """Run or queue a store's compaction. Queued requests are deduplicated by ``store_key``."""
        with self._noting:
            if self._noted is not None:
                self._noted[store_key] = how
                return
        how()

    def merge_archive(self, archive: Archive, max_file_events: int) -> None:
        """Run or queue an archive's compaction, skipping partitions that are being aged."""

        def compact_eligible_partitions() -> None:
            as_of = self._being_aged.get(archive.path)
            archive.compact(
                max_file_events,
                list_recent_partitions(archive, as_of) if as_of else None,
            )

        self.merge(archive.path, compact_eligible_partitions)

    def merge_noted(self, is_last: bool = False) -> None:
        """Run queued compactions concurrently. If ``is_last``, later requests run synchronously."""
        with self._merging:
            with self._noting:
                pending, self._noted = self._noted, None if is_last else {}
            if pending:
                run_concurrently(self.spark, *pending.values())

    def is_idle(self) -> bool:
        """Return True if no compaction is queued or running."""
        return not self._noted and not self._merging.locked()

    def age(self, archive: Archive, as_of: datetime) -> None:
        """Expire and recompress per the archive's layout while flushes and compactions continue."""
        with self._merging:
            self._being_aged[archive.path] = as_of
        try:
            expire_events(archive, as_of)
            recompress_aged(archive, as_of)
            archive.discard_unread()
        finally:
            del self._being_aged[archive.path]


class _MaintenanceWorker(Supervisor):
    def __init__(self, maintenance: Maintenance, pause_secs: float):
        super().__init__(pause_secs)
        self._upkeep = maintenance

    def _run(self) -> None:
        self._upkeep.spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", SCHEDULER_POOL
        )
        super()._run()


class _MergeWorker(_MaintenanceWorker):
    """Runs the compactions queued by flushes. A failed compaction stops the worker."""

    def processAllAvailable(self) -> None:
        self.wait_until(self._upkeep.is_idle)

    def _step(self) -> None:
        self._upkeep.merge_noted()

    def _finish(self) -> None:
        self._upkeep.merge_noted(is_last=True)


class _AgeingWorker(_MaintenanceWorker):
    """Ages archives at startup and then periodically. Failures are retried on the next run."""

    def __init__(
        self, maintenance: Maintenance, pause_secs: float, policy: AgeingPolicy
    ):
        super().__init__(maintenance, pause_secs)
        self._ageing = policy
        self._due_utime = -float("inf")

    def processAllAvailable(self) -> None:
        self.wait_until(partial(self._has_covered, self._ageing.clock()))

    def _has_covered(self, utime: int) -> bool:
        return utime < self._due_utime

    def _step(self) -> None:
        if self._has_covered(now := self._ageing.clock()):
            return
        for archive in self._ageing.archives():
            if self._stopping.is_set():
                return
            try:
                self._upkeep.age(archive, from_utime(now))
            except Exception:
                logger.exception(
                    "%s was not aged, and is tried again next time", archive.path
                )
        self._due_utime = now + self._ageing.every_secs * SECOND

    def _finish(self) -> None:
        pass
