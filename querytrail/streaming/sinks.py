"""Event sinks with a common interface: columnar writes to an archive, or JSON lines over HTTP."""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.wire import WIRE_SCHEMA, from_wire
from querytrail.schema import STRING, build_schema
from querytrail.session import run_concurrently
from querytrail.settings import Settings, resolve_target_names
from querytrail.sources import catalog, files, task_io
from querytrail.sources.archive import (
    Archive,
    codec_label,
    parquet_options,
    write_by_target,
    write_without_shuffle,
)
from querytrail.sources.http import (
    RECORD_SCHEMA,
    ROUTE_TYPES,
    TARGET_COLUMNS,
    post_json_batches,
)
from querytrail.sources.layout import Layout
from querytrail.sources.partitions import sql_string
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.upkeep import Maintenance

logger = logging.getLogger(__name__)

# Minimum events for a single target and codec to produce well-sized files without a shuffle.
IN_PLACE_EVENTS = 30_000


class Sink(Protocol):
    """A destination for events."""

    def send(
        self, events: DataFrame, batch: Batch, settings: Settings
    ) -> DataFrame | None:
        """Deliver events that include routing columns, skipping batches already delivered.

        Raise if nothing was delivered. On partial failure, return the undelivered events with an
        ``error`` column.
        """

    def holds(self, batch: Batch, settings: Settings) -> bool:
        """Return whether any part of this batch may have been delivered already."""


class ColumnarSink:
    """Appends each batch to the archive specified in the settings.

    Writes to ``<folder>/<database>/<table>``, or to the matching catalog table if no folder is set.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, upkeep: Maintenance | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._upkeep = upkeep or Maintenance(spark)
        self._archives: dict[tuple[str, ...], Archive] = {}

    def archive(self, settings: Settings = Settings()) -> Archive:
        """Return the archive specified in the settings."""
        return self._open(
            resolve_target_names(settings.sink_database, settings.sink_table)
        )

    def archives(self) -> dict[tuple[str, ...], Archive]:
        """Return all archives under the folder, keyed by their decoded path segments."""
        discovered = {}
        unvisited = [()] if self._folder else []
        while unvisited:
            names = unvisited.pop()
            if (archive := Archive(self._spark, self._path(names))).exists():
                discovered[names] = archive
            else:
                subfolders = files.list_folders(self._spark, archive.path)
                unvisited += [
                    (*names, unquote(name.replace("+", "%"))) for name in subfolders
                ]
        return discovered

    def known_archives(self) -> list[Archive]:
        """List the archives under the folder or, without one, the catalog tables opened so far."""
        return list((self.archives() if self._folder else self._archives).values())

    def send(self, events: DataFrame, batch: Batch, settings: Settings) -> None:
        archive = self.archive(settings)
        archive.append_events(events, batch, settings.compression, settings.batch_max)
        self._upkeep.merge_archive(archive, settings.batch_max)

    def holds(self, batch: Batch, settings: Settings) -> bool:
        return self.archive(settings).holds(batch)

    def _open(self, names: tuple[str, ...]) -> Archive:
        if names not in self._archives:
            self._archives[names] = (
                Archive(self._spark, self._path(names))
                if self._folder
                else catalog.open_archive(self._spark, catalog.table_name(*names))
            )
        return self._archives[names]

    def _path(self, names: tuple[str, ...]) -> str:
        return "/".join([self._folder, *map(_encode_folder_name, names)])


class RoutingArchiveSink(ColumnarSink):
    """Routes each event to the archive for its address, database and table.

    If no folder is set, events go to the matching catalog table and the address is ignored. Each
    event also specifies its ``compression``. A batch needs one write per codec and layout,
    regardless of the number of targets, then one commit per target, which publishes all of its
    codecs atomically. A file can contain events from several servers, so the service-level
    ``batch_max`` limits its size. A failed target does not block the others.
    """

    def archive(self, settings: Settings = Settings()) -> Archive:
        names = resolve_target_names(settings.sink_database, settings.sink_table)
        return self.archive_at((settings.sink_host, *names))

    def archive_at(self, target: tuple[str, str, str]) -> Archive:
        """Return the archive for an (address, database, table) target."""
        return self._open(tuple(target if self._folder else target[1:]))

    def send(
        self, events: DataFrame, batch: Batch, settings: Settings
    ) -> DataFrame | None:
        target_cols = ["address", "sink_database", "sink_table"]
        # The catalog is case-insensitive, so names that differ only in case must share one commit.
        key_cols = target_cols if self._folder else map(F.lower, target_cols[1:])
        key = F.sha2(F.concat_ws("/", *map(F.hex, key_cols)), 256)
        counts_df = events.groupBy("compression", *target_cols).count()
        routes = counts_df.select(
            "compression", key, F.struct(target_cols), "count"
        ).collect()
        keyed_df = events.withColumn("target", key)
        targets = {route[1] for route in routes}
        write = _MultiArchiveWrite(
            keyed_df, targets, batch, settings.batch_max, self._upkeep
        )
        for codec, target, target_names, count in routes:
            try:
                write.include(target, self.archive_at(target_names), codec, count)
            except Exception as exc:
                write.failures[target] = exc
        return write.deliver(self._folder)

    def holds(self, batch: Batch, settings: Settings) -> bool:
        return True


class _MultiArchiveWrite:
    """Writes one batch to multiple archives, atomically per ``target``."""

    def __init__(
        self,
        events: DataFrame,
        targets: set[str],
        batch: Batch,
        max_file_events: int,
        upkeep: Maintenance,
    ):
        self.failures: dict[str, Exception] = {}
        self._spark = events.sparkSession
        self._events = events
        self._targets = targets
        self._batch = batch
        self._max_file_events = max_file_events
        self._upkeep = upkeep
        self._archives: dict[str, tuple[Archive, Layout]] = {}
        self._writes: dict[tuple[int, Layout], Counter[str]] = defaultdict(Counter)

    def include(self, target: str, archive: Archive, codec: int, count: int) -> None:
        """Add a target and codec to the write plan, unless the target already has this batch."""
        if not archive.holds(self._batch):
            _, layout = self._archives.setdefault(target, (archive, archive.layout))
            self._writes[codec, layout][target] += count

    def deliver(self, folder: str | None) -> DataFrame | None:
        """Stage and commit the planned writes, and return any undelivered events.

        Staging paths are based on ``folder``, or on a target archive's path if no folder is given.
        """
        staging = {}
        for key, targets in self._writes.items():
            archive, _ = self._archives[min(targets)]
            staging[key] = files.new_folder_path(
                self._spark, folder or archive.path, "_staging-"
            )
        try:
            run_concurrently(
                self._spark, *[partial(self._write, *item) for item in staging.items()]
            )
            staged = self._archives.keys() - self.failures.keys()
            run_concurrently(
                self._spark,
                *[partial(self._commit, target, staging) for target in staged],
            )
        finally:
            for path in staging.values():
                files.discard(self._spark, path)
        return self._undelivered()

    def _undelivered(self) -> DataFrame | None:
        targets_by_error = defaultdict(set)
        failed_dfs = []
        for target, error in self.failures.items():
            targets_by_error[error].add(target)
        for error, targets in targets_by_error.items():
            logger.warning(
                "batch %s missed %d targets: %s", self._batch.key, len(targets), error
            )
            failed_dfs.append(with_error(self._events_of(targets), error))
        return reduce(DataFrame.union, failed_dfs) if failed_dfs else None

    def _events_of(self, targets: Iterable[str]) -> DataFrame:
        if set(targets) == self._targets:
            return self._events
        return self._events.filter(
            f"target IN ({', '.join(map(sql_string, sorted(targets)))})"
        )

    def _write(self, write_key: tuple[int, Layout], path: str) -> None:
        (codec, layout), targets = write_key, self._writes[write_key]
        events = self._events_of(targets).filter(F.col("compression") == codec)
        try:
            options = parquet_options(codec, self._max_file_events)
            if len(targets) == 1 and targets.total() >= IN_PLACE_EVENTS:
                write_without_shuffle(
                    events, f"{path}/target={min(targets)}", layout, **options
                )
            else:
                write_by_target(events, path, layout, **options)
        except Exception as exc:
            self.failures.update(dict.fromkeys(targets, exc))

    def _commit(self, target: str, staging: dict[tuple[int, Layout], str]) -> None:
        archive, layout = self._archives[target]
        try:
            labels = {
                folder: codec_label(write_key[0])
                for write_key, path in staging.items()
                if target in self._writes[write_key]
                for folder in archive.adopt(f"{path}/target={target}")
            }
            archive.commit_events(labels, layout, self._batch)
        except Exception as exc:
            if archive.holds(self._batch):
                raise
            self.failures[target] = exc
        else:
            self._upkeep.merge_archive(archive, self._max_file_events)


class HttpSink:
    """Posts each batch through a sender and stores a receipt for every request.

    A completed batch is never posted again, but an interrupted one is retried, so HTTP delivery
    is at-least-once.
    """

    def __init__(self, spark: SparkSession, folder: str, sender: task_io.Sender):
        self._records = StoredTable(spark, folder, RECORD_SCHEMA, partition_by="record")
        self._sender = sender

    def receipts(self) -> DataFrame:
        """Return one row per request, with its line count, outcome and target."""
        target = F.from_json(
            "route", build_schema(**dict.fromkeys(TARGET_COLUMNS, STRING))
        )
        receipts_df = self._records.read([task_io.RECEIPT]).withColumn("route", target)
        return receipts_df.select("*", "route.*").drop("route", "line", "record")

    def send(
        self, events: DataFrame, batch: Batch, settings: Settings
    ) -> DataFrame | None:
        self._records.append(post_json_batches(events, settings, self._sender), batch)
        unsent_folders = self._records.folders_of(batch, [task_io.UNSENT])
        if not unsent_folders:
            return None
        parsed_cols = {
            "route": F.from_json("route", build_schema(**ROUTE_TYPES)),
            "event": F.from_json("line", WIRE_SCHEMA, {"mode": "FAILFAST"}),
        }
        unsent_df = self._records.scan(unsent_folders).withColumns(parsed_cols)
        return unsent_df.selectExpr("route.*", "error", *from_wire("event."))

    def holds(self, batch: Batch, settings: Settings) -> bool:
        return self._records.holds(batch)

    def release(self, batch: Batch) -> None:
        """Remove a batch's unsent lines, keeping receipts. Persist the lines elsewhere first."""
        if unsent_folders := self._records.folders_of(batch, [task_io.UNSENT]):
            self._records.commit(retire=unsent_folders)

    def compact(self) -> None:
        """Compact the receipt folders once enough have accumulated."""
        self._records.compact(partitions=[task_io.RECEIPT])


class FailingSink:
    """A sink that always fails, used to simulate an outage."""

    def send(self, events: DataFrame, batch: Batch, settings: Settings) -> None:
        raise ConnectionRefusedError("the sink is down")

    def holds(self, batch: Batch, settings: Settings) -> bool:
        return False


def with_error(events: DataFrame, error: Exception) -> DataFrame:
    """Add an ``error`` column with the exception's type and full message."""
    return events.withColumn("error", F.lit(f"{type(error).__name__}: {error}"))


def _encode_folder_name(name: str) -> str:
    """Encode a name as a single, non-hidden path segment.

    Uses percent-encoding with ``+`` in place of ``%``, so URI decoding leaves it unchanged.
    """
    encoded = quote(name, safe="")
    if encoded.startswith((".", "_")):
        encoded = f"%{ord(encoded[0]):X}{encoded[1:]}"
    return encoded.replace("%", "+")
