"""Small shared state that threads and processes can modify concurrently without lost updates."""

import json
from collections.abc import Callable
from threading import Lock, RLock
from weakref import WeakValueDictionary

from pyspark.sql import SparkSession

from querytrail.sources import files

MAX_RETAINED_VERSIONS = 8

_locks: WeakValueDictionary = WeakValueDictionary()
_locks_guard = Lock()


class VersionedRecord:
    """A JSON object stored as numbered version files, each of which only one writer can create.

    Within a process, ``lock`` serializes updates. Across processes, concurrency is optimistic:
    a writer that loses the race for a version number reapplies its change to the latest version.
    """

    def __init__(self, spark: SparkSession, folder: str, **initial):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._initial = initial
        self._version, self._content = -1, initial
        with _locks_guard:
            self.lock = _locks.setdefault(self._folder, RLock())

    def read(self) -> dict:
        """Return the latest version. Callers must not mutate it."""
        with self.lock:
            if (latest_version := self._latest_version()) > self._version:
                stored = json.loads(
                    files.read_text(self._spark, f"{self._folder}/{latest_version}")
                )
                self._version, self._content = latest_version, self._initial | stored
            return self._content

    def update(self, update_fn: Callable[[dict], dict]) -> None:
        """Store the fields returned by ``update_fn(latest version)``, rerunning it on conflict."""
        with self.lock:
            while True:
                current = self.read()
                updated = json.loads(text := json.dumps(current | update_fn(current)))
                if updated == current:
                    return
                if self._create(self._version + 1, text):
                    self._version, self._content = self._version + 1, updated
                    files.discard(
                        self._spark,
                        f"{self._folder}/{self._version - MAX_RETAINED_VERSIONS}",
                    )
                    return

    def _create(self, version: int, text: str) -> bool:
        # A stale writer can recreate a version that was already pruned; treat that as a conflict.
        created = files.create_text(self._spark, f"{self._folder}/{version}", text)
        return created and self._latest_version() < version + MAX_RETAINED_VERSIONS

    def _latest_version(self) -> int:
        return max(map(int, files.list_names(self._spark, self._folder)), default=-1)
