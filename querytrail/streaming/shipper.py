"""Run a capture service on a feed, either until it catches up or continuously."""

import time
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from querytrail.schema import TABLE_SCHEMAS, require_schema
from querytrail.settings import Settings
from querytrail.streaming.backlog import Status
from querytrail.streaming.jobs import BatchHandler, StreamJob
from querytrail.streaming.rolling import RollingFeed, RollingJob
from querytrail.streaming.supervisor import Supervisor
from querytrail.streaming.trigger import FlushTrigger
from querytrail.streaming.upkeep import AgeingPolicy

if TYPE_CHECKING:
    from querytrail.streaming.delivery import Delivery

# Default interval at which a live shipper polls for new files and settings changes.
POLL_MS = 100
# Assume the backlog is empty once a flush has been due this long with nothing landed or flushed.
QUIET_SECS = 300

Feed = DataFrame | RollingFeed


class Shipper:
    """Runs a service on its feed. ``drain`` and ``start`` resume from the same checkpoint."""

    def __init__(self, service: "Delivery", feed: Feed):
        if isinstance(feed, DataFrame):
            require_schema(feed, TABLE_SCHEMAS["statement_feed"])
        self.service = service
        self._feed = feed
        self._running: Supervisor | None = None
        service.settings()

    def drain(self) -> None:
        """Flush all available data immediately, then stop."""
        self.flushing_job().drain()

    def start(
        self, poll_ms: int = POLL_MS, age_every_secs: float | None = None
    ) -> Supervisor:
        """Flush whenever ``batch_max`` events are pending or ``flush_interval_ms`` has elapsed.

        The interval is measured from startup or the last flush. The returned supervisor behaves
        like a streaming query; stopping it lets in-flight work finish. Small files are compacted
        in the background. If ``age_every_secs`` is set, each archive's retention and recompression
        also run at startup and then at that interval.
        """
        archives = self.service.columnar.known_archives
        clock = self.service.clock
        ageing_policy = (
            None
            if age_every_secs is None
            else AgeingPolicy(archives, clock, age_every_secs)
        )
        self._running = _LiveShipper(self, poll_ms, ageing_policy).start()
        return self._running

    def set(self, **values) -> Settings:
        """Update settings immediately, even while stopped; see ``SettingsJournal.set``."""
        return self.service.settings.set(**values)

    def status(self) -> Status:
        """Return the six status values, first counting new rows if this shipper is not running.

        For a shipper running in another process, use ``Delivery.status`` instead.
        """
        if not (self._running and self._running.isActive):
            self.counting_job().drain()
        return self.service.status()

    def flushing_job(self, **options) -> StreamJob | RollingJob:
        """Build the streaming job that delivers the feed."""
        return self._job(self.service.flush, "checkpoint", **options)

    def counting_job(self, **options) -> StreamJob | RollingJob:
        """Build the streaming job that counts incoming feed rows."""
        return self._job(self.service.count_landed, "backlog/checkpoint", **options)

    def _job(
        self, handler: BatchHandler, checkpoint: str, **options
    ) -> StreamJob | RollingJob:
        job_class = StreamJob if isinstance(self._feed, DataFrame) else RollingJob
        return job_class(
            self._feed, handler, f"{self.service.target}/{checkpoint}", **options
        )


class _LiveShipper(Supervisor):
    """Runs both streams and the maintenance workers, stopping when any of them terminates.

    The flushing stream starts when the first flush is due.
    """

    def __init__(
        self, shipper: Shipper, poll_ms: int, ageing_policy: AgeingPolicy | None
    ):
        super().__init__(poll_ms / 1_000)
        self._upkeep = shipper.service.upkeep
        self._ageing = ageing_policy
        self._workers: list[Supervisor] = []
        self._backlog = shipper.service.backlog
        settings = shipper.service.settings
        self._trigger = FlushTrigger(
            settings, self._backlog, self._stopping, poll_ms / 1_000
        )
        self._counting_job = shipper.counting_job(interval_ms=poll_ms)
        self._flushing_job = shipper.flushing_job(
            interval_ms=poll_ms, gate=self._trigger.gate
        )
        self._counting = self._flushing = None
        self._last_seen = None
        self._quiet_since = time.monotonic()

    def processAllAvailable(self) -> None:
        """Block until the trigger has flushed all available data. Does not force a flush."""
        self.wait_until(lambda: self._counting is not None)
        self._counting.processAllAvailable()
        self.wait_until(lambda: self._backlog.waiting().rows <= 0)
        self.wait_until(lambda: not self._trigger.flushing.locked())
        for worker in self._workers:
            worker.processAllAvailable()

    def _step(self) -> None:
        if self._counting is None:
            if self._backlog.waiting().rows < 0:
                self._count_what_was_drained()
            self._workers = self._upkeep.start(self._pause_secs, self._ageing)
            self._counting = self._counting_job.start()
        is_due = not self._trigger.secs_until_due()
        if self._flushing is None and is_due:
            self._flushing = self._flushing_job.start()
        for query in filter(None, (self._counting, self._flushing, *self._workers)):
            self._end_with(query)

        backlog_snapshot = self._backlog.landed(), self._backlog.waiting()
        if (
            backlog_snapshot != self._last_seen
            or not is_due
            or self._trigger.flushing.locked()
        ):
            self._last_seen, self._quiet_since = backlog_snapshot, time.monotonic()
        elif time.monotonic() - self._quiet_since > QUIET_SECS:
            self._backlog.reset()

    def _count_what_was_drained(self) -> None:
        self._counting_job.drain()
        if self._backlog.waiting().rows < 0:
            self._backlog.reset()

    def _finish(self) -> None:
        # Stopping a query cancels its jobs, so wait for the in-flight flush first.
        while self._trigger.flushing.locked():
            time.sleep(self._pause_secs)
        for query in filter(None, (self._flushing, self._counting, *self._workers)):
            query.stop()
