"""A background thread that supervises streaming queries, with a StreamingQuery-like interface."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Event, Thread
from typing import Self

_POLL_INTERVAL_SECS = 0.02


class Supervisor(ABC):
    """Runs a step in a loop until stopped or the step fails. Exiting a ``with`` block stops it."""

    def __init__(self, pause_secs: float):
        self._pause_secs = pause_secs
        self._stopping = Event()
        self._failure: BaseException | None = None
        self._thread = Thread(target=self._run, name=type(self).__name__, daemon=True)

    def start(self) -> Self:
        """Start the background thread."""
        self._thread.start()
        return self

    @property
    def isActive(self) -> bool:
        """Whether the thread is running and has not been asked to stop."""
        return self._thread.is_alive() and not self._stopping.is_set()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Wait for the thread, re-raise any failure, and return whether it has terminated."""
        self._thread.join(timeout)
        if self._failure:
            raise self._failure
        return not self._thread.is_alive()

    @abstractmethod
    def processAllAvailable(self) -> None:
        """Block until all currently available input has been processed."""

    def stop(self) -> None:
        """Signal the thread to stop and wait for it to terminate."""
        self._stopping.set()
        self._thread.join()

    def wait_until(
        self, condition: Callable[[], bool], timeout: float = float("inf")
    ) -> None:
        """Wait for a condition; raise if the thread exits first or ``timeout`` seconds elapse."""
        deadline = time.monotonic() + timeout
        while not condition():
            if self.awaitTermination(_POLL_INTERVAL_SECS):
                raise RuntimeError("the job was stopped")
            if time.monotonic() > deadline:
                raise TimeoutError(f"still waiting after {timeout} s")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    @abstractmethod
    def _step(self) -> None:
        """Run one iteration of the supervision loop."""

    @abstractmethod
    def _finish(self) -> None:
        """Stop the queries."""

    def _end_with(self, query) -> None:
        """Stop the supervisor if the query has terminated, recording its exception if it failed."""
        if not query.isActive:
            self._stopping.set()
            try:
                query.awaitTermination()
            except Exception as exc:
                self._failure = exc

    def _run(self) -> None:
        try:
            while not self._stopping.is_set():
                self._step()
                self._stopping.wait(self._pause_secs)
        except BaseException as exc:
            self._failure = self._failure if self._stopping.is_set() else exc
        finally:
            self._stopping.set()
            self._finish()
