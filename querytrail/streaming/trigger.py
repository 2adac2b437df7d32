"""A trigger that flushes on backlog size or elapsed time. Spark has no built-in equivalent."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Lock

from querytrail.settings import Settings
from querytrail.streaming.backlog import Backlog


class FlushTrigger:
    """Blocks a running stream between micro-batches until the next flush is due.

    Spark plans a micro-batch only after the previous one returns, so each batch includes all data
    that arrived during the wait. The size and time thresholds are re-read on every poll, so changes
    apply without a restart. In a fleet, per-server thresholds can trigger a flush earlier but never
    delay it.
    """

    def __init__(
        self,
        settings: Callable[[], Settings],
        backlog: Backlog,
        stop_event: Event,
        poll_secs: float,
    ):
        self.flushing = Lock()
        self._settings = settings
        self._backlog = backlog
        self._stopping = stop_event
        self._poll_secs = poll_secs
        self._last_flush = time.monotonic()
        self._due_rows = 0

    def secs_until_due(self) -> float:
        """Return the seconds until the next flush if no more data arrives, or 0 if it is due.

        A flush stays due until all rows pending when it became due have been consumed, even if that
        takes several batches.
        """
        settings = self._settings()
        landed = self._backlog.landed()
        consumed = self._backlog.taken()
        if consumed.rows < min(self._due_rows, landed.rows):
            return 0
        urgency = self._backlog.servers.urgency()
        interval_ms = min(
            settings.flush_interval_ms,
            urgency.interval_ms or settings.flush_interval_ms,
        )
        remaining_secs = self._last_flush + interval_ms / 1_000 - time.monotonic()
        is_full = (
            urgency.is_full or landed.events - consumed.events >= settings.batch_max
        )
        if remaining_secs > 0 and not is_full:
            return remaining_secs
        self._due_rows = landed.rows
        return 0

    @contextmanager
    def gate(self) -> Iterator[None]:
        """Wait until a flush is due, run it under the lock, then block until the next is due."""
        self._wait_until_due()
        with self.flushing:
            if self._stopping.is_set():
                raise InterruptedError(
                    "the shipper is stopping; this batch awaits its restart"
                )
            self._last_flush = time.monotonic()
            yield
        self._wait_until_due()

    def _wait_until_due(self) -> None:
        while not self._stopping.is_set() and (remaining_secs := self.secs_until_due()):
            time.sleep(min(remaining_secs, self._poll_secs))
