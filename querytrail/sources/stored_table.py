"""Partitioned Parquet tables with atomic appends and rewrites that are safe to retry.

Spark writes each change to a separate folder, and a small manifest lists the live folders::

    <table>/write_id=<unique>/<partition column>=<value>/part-*.parquet
    <table>/_manifests/<number>

A job that fails before writing its manifest leaves the table unchanged, and a batch recorded in
a manifest is never reapplied. Commits to a table are serialized; see ``files.create_file`` for
when that guarantee also holds across processes.
"""

import uuid
from collections.abc import Callable, Container, Iterable, Mapping
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from querytrail.functions.clock import SECOND, utime_to_date, now_utime
from querytrail.session import configure_session
from querytrail.sources import files
from querytrail.sources.records import VersionedRecord
from querytrail.sources.tables import empty_dataframe

# Compact a partition once it has COMPACT_FROM_FOLDERS folders smaller than SMALL_FOLDER_BYTES.
COMPACT_FROM_FOLDERS = 16
SMALL_FOLDER_BYTES = 128 << 20

WRITE_PREFIX = "write_id=w"
REWRITTEN = "rewritten"

Transform = Callable[[DataFrame], DataFrame]


class CommitConflictError(RuntimeError):
    """Raised when a commit conflicts with a concurrent change by another job."""


class Batch(NamedTuple):
    """Identifies one unit of work. A writer applies its batches in ascending order of number.

    The parts of a multi-part batch are numbered so that the last one is 0.
    """

    writer: str
    number: int = 0
    part: int = 0

    @property
    def key(self) -> str:
        return f"{self.writer}-{self.number}{self.part or ''}"


def partition_of(folder: str) -> str:
    """Return the partition value from a data folder's name, or '' for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged (the identity transform)."""
    return rows


class StoredTable:
    """A table at a path, optionally partitioned by one column of dates or simple strings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = configure_session(spark)
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        empty_manifest = {"folders": {}, "batches": {}, "retired": {}, "properties": {}}
        self._manifest = VersionedRecord(
            spark, f"{self.path}/_manifests", **empty_manifest
        )
        self.lock = self._manifest.lock
        self._large_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether any data has been written to the table path."""
        return any(
            n.startswith(WRITE_PREFIX) for n in files.list_names(self.spark, self.path)
        )

    def folders(self, partitions: Iterable[str] | None = None) -> dict[str, str]:
        """Map each data folder in the given partitions (default: all) to its commit label."""
        selected = None if partitions is None else set(partitions)
        return {
            folder: label
            for folder, label in self._manifest.read()["folders"].items()
            if selected is None or partition_of(folder) in selected
        }

    def folders_of(
        self, batch: Batch, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the folders that ``append`` added for a batch and that are not yet compacted."""
        return [
            folder
            for folder, label in self.folders(partitions).items()
            if label == batch.key
        ]

    def retired_folders(self) -> dict[str, tuple[str, int]]:
        """Map each retired folder to the reason it was retired and the end of its grace period."""
        return {
            folder: tuple(tombstone)
            for folder, tombstone in self._manifest.read()["retired"].items()
        }

    def properties(self) -> dict:
        """Return the table properties stored in the manifest."""
        return self._manifest.read()["properties"]

    def partitions(self) -> list[str]:
        """Return the values of all non-empty partitions in ascending order."""
        return sorted({partition_of(folder) for folder in self.folders()})

    def next_batch(self, writer: str) -> Batch:
        """Return the batch that follows a writer's last committed batch."""
        return Batch(writer, self._last_batch(writer).number + 1)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether a batch has already been committed."""
        return batch is not None and batch <= self._last_batch(batch.writer)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in any others."""
        return self.scan(self.folders(partitions))

    def read_days(self, first_utime: int, last_utime: int) -> DataFrame:
        """Read the daily partitions between the dates of two timestamps, inclusive."""
        start_date = str(utime_to_date(first_utime))
        end_date = str(utime_to_date(last_utime))
        return self.read(
            day for day in self.partitions() if start_date <= day <= end_date
        )

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows in ``folders_of(batch)``."""
        return self.scan(self.folders_of(batch))

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders, whether committed or only staged."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return self.own_columns(
            reader.option("pathGlobFilter", "part-*").parquet(*paths)
        )

    def stage(self, rows: DataFrame, **options: str) -> list[str]:
        """Write rows without committing them, and return their data folders."""
        return self._write(self.own_columns(rows), self.partition_by, options)

    def stage_row(self, row: Mapping[str, object]) -> list[str]:
        """Stage one row from the driver without running a Spark job. Unpartitioned tables only."""
        path = files.new_folder_path(self.spark, self.path, WRITE_PREFIX)
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist([row], to_arrow_schema(self.schema)), buffer
        )
        file_name = f"part-00000-{uuid.uuid4()}-c000.snappy.parquet"
        files.create_file(
            self.spark, f"{path}/{file_name}", buffer.getvalue().to_pybytes()
        )
        return self._folders_in(path.rpartition("/")[2])

    def adopt(self, source_path: str) -> list[str]:
        """Move and stage a folder that this process wrote elsewhere using the table's layout."""
        path = files.move_folder(self.spark, source_path, self.path, WRITE_PREFIX)
        return self._folders_in(path.rpartition("/")[2])

    def commit(
        self,
        add: Iterable[str] = (),
        retire: Iterable[str] = (),
        batch: Batch | None = None,
        label: str = "",
        reason: str = REWRITTEN,
        amend: Callable[[dict], dict] = lambda manifest: {},
    ) -> None:
        """Atomically publish staged folders and retire others with the given ``reason``.

        Pass ``add`` as a mapping to label each folder individually. ``amend`` receives the new
        manifest and returns properties to set, or raises to abort the commit.

        Retired folders are retained for active readers as set by the ``grace_secs`` property.
        After that, a commit deletes those this process wrote. Older ones are left to their owner.
        """
        labels = dict(add) if isinstance(add, Mapping) else dict.fromkeys(add, label)
        retired = set(retire)

        def apply_commit(current: dict) -> dict:
            is_duplicate = batch and list(batch[1:]) <= current["batches"].get(
                batch.writer, [-1]
            )
            if is_duplicate or not retired <= current["folders"].keys():
                raise CommitConflictError(
                    f"another job changed {self.path} meanwhile; run this again"
                )
            expires_at = (
                now_utime() + current["properties"].get("grace_secs", 0) * SECOND
            )
            updated = current | {
                "folders": _without_keys(current["folders"], retired) | labels,
                "batches": current["batches"]
                | ({batch.writer: batch[1:]} if batch else {}),
                "retired": current["retired"]
                | dict.fromkeys(sorted(retired), (reason, expires_at)),
            }
            return updated | {"properties": current["properties"] | amend(updated)}

        with self.lock:
            self._manifest.update(apply_commit)
            self._committed()
            self.discard_unread()

    def discard_unread(self) -> None:
        """Call ``discard`` on the retired folders whose grace period has expired."""
        with self.lock:
            expired = [
                folder
                for folder, (_, expires_at) in self.retired_folders().items()
                if expires_at <= now_utime()
            ]
            self.discard(expired)

    def set_properties(self, **properties) -> None:
        """Set table properties in a metadata-only commit."""
        self.commit(amend=lambda manifest: properties)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, **options: str
    ) -> None:
        """Append rows, unless their batch has already been committed."""
        if not self.holds(batch):
            self.commit(
                self.stage(rows, **options),
                batch=batch,
                label=batch.key if batch else "",
            )

    def rewrite(
        self,
        folders: Iterable[str],
        change: Transform,
        batch: Batch | None = None,
        **options: str,
    ) -> None:
        """Rewrite the given folders, applying the ``change`` transform to their rows."""
        old_folders = list(folders)
        self.commit(
            self.stage(self.arranged(change(self.scan(old_folders))), **options),
            old_folders,
            batch,
        )

    def compact(
        self,
        change: Transform = unchanged,
        partitions: Iterable[str] | None = None,
        **options: str,
    ) -> None:
        """Merge the small folders of each partition that has too many. Usually a no-op."""
        if candidates := self.small_folders(self.folders(partitions)):
            self.rewrite(candidates, change, **options)

    def small_folders(
        self, folders: Iterable[str], aggressive: bool = False
    ) -> list[str]:
        """Select each partition's compaction candidates from the given folders.

        Unless ``aggressive``, a partition needs ``COMPACT_FROM_FOLDERS`` folders, and a folder
        larger than all smaller ones combined is skipped, so each row is rewritten O(log n) times.
        """
        candidates = sorted(set(folders) - self._large_folders, key=partition_of)
        groups = [list(group) for _, group in groupby(candidates, partition_of)]
        eligible_groups = [
            group
            for group in groups
            if len(group) >= (2 if aggressive else COMPACT_FROM_FOLDERS)
        ]
        return [
            folder
            for group in eligible_groups
            for folder in self._worth_merging(group, aggressive)
        ]

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a write produces a small number of evenly sized files."""
        return rows.hint("rebalance", *filter(None, [self.partition_by]))

    def partitions_in(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        return [
            str(row[0]) for row in rows.select(self.partition_by).distinct().collect()
        ]

    def folders_on_disk(self) -> list[str]:
        """List all of the table's data folders on disk, whether live or not."""
        write_folders = [
            n
            for n in files.list_names(self.spark, self.path)
            if n.startswith(WRITE_PREFIX)
        ]
        return [
            folder
            for write_folder in write_folders
            for folder in self._folders_in(write_folder) or [write_folder]
        ]

    def leftover_folders(self) -> list[str]:
        """Return the paths of orphaned folders: retired, or staged by a job that failed.

        Their owner may delete them while no job is writing to the table.
        """
        live_folders = self.folders()
        paths = [
            f"{self.path}/{folder}"
            for folder in self.folders_on_disk()
            if folder not in live_folders
        ]
        return [path for path in paths if files.has_spark_output(self.spark, path)]

    def discard(self, folders: Iterable[str]) -> None:
        """Delete the data in the given non-live folders, but only if this process wrote it."""
        folders = {
            folder for folder in folders if files.is_owned_path(f"{self.path}/{folder}")
        }
        for folder in [
            *folders,
            *{folder.partition("/")[0] for folder in folders} - folders,
        ]:
            files.discard_output(self.spark, f"{self.path}/{folder}")
        self.forget(folders)

    def forget(self, folders: Iterable[str]) -> None:
        """Remove the manifest tombstones of retired folders whose files have been deleted."""
        if deleted := set(folders):
            self._manifest.update(
                lambda manifest: {
                    "retired": _without_keys(manifest["retired"], deleted)
                }
            )

    def own_columns(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` in schema order."""
        return rows.selectExpr(*[f"`{name}`" for name in self.schema.names])

    def _write(
        self, rows: DataFrame, partition_column: str | None, options: dict[str, str]
    ) -> list[str]:
        path = files.new_folder_path(
            configure_session(rows.sparkSession), self.path, WRITE_PREFIX
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.options(**options).parquet(path, partitionBy=partition_column)
        folders = self._folders_in(path.rpartition("/")[2])
        if not folders:
            files.discard(self.spark, path)
        return folders

    def _committed(self) -> None:
        """Hook called after a commit becomes visible and before its retired files are deleted."""

    def _worth_merging(self, folders: list[str], aggressive: bool) -> list[str]:
        sizes = {
            folder: files.get_size_bytes(self.spark, f"{self.path}/{folder}")
            for folder in folders
        }
        self._large_folders |= {
            folder for folder in folders if sizes[folder] >= SMALL_FOLDER_BYTES
        }
        candidates = sorted(sizes.keys() - self._large_folders, key=sizes.get)
        while (
            candidates
            and not aggressive
            and sizes[candidates[-1]] > sum(map(sizes.get, candidates[:-1]))
        ):
            candidates.pop()
        return candidates if len(candidates) > 1 else []

    def _folders_in(self, write_folder: str) -> list[str]:
        if self.partition_by is None:
            return [write_folder]
        names = files.list_names(self.spark, f"{self.path}/{write_folder}")
        return [f"{write_folder}/{name}" for name in names if "=" in name]

    def _last_batch(self, writer: str) -> Batch:
        return Batch(writer, *self._manifest.read()["batches"].get(writer, [-1]))


def _without_keys(entries: dict, keys: Container[str]) -> dict:
    return {key: value for key, value in entries.items() if key not in keys}
