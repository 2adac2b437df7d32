"""The event archive: 42-column Parquet, by default partitioned by UTC day and sorted by time."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import utime_to_date, event_date, to_utime
from querytrail.operators.conform import conform_events, narrow_counters
from querytrail.schema import (
    DATE,
    DICTIONARY_COLUMNS,
    FEED_TYPES,
    STORED_TYPES,
    STRING,
    build_schema,
)
from querytrail.session import configure_session, run_concurrently
from querytrail.settings import Settings, check_range
from querytrail.sources import files
from querytrail.sources.layout import PERIODS, Layout
from querytrail.sources.partitions import register_partitions, table_details
from querytrail.sources.stored_table import (
    Batch,
    Transform,
    CommitConflictError,
    StoredTable,
    unchanged,
)

logger = logging.getLogger(__name__)

ARCHIVE_SCHEMA = build_schema(**STORED_TYPES, event_date=DATE)

# The Parquet codec for each value of the compression setting. Spark's other LZ4 codec, lz4_raw,
# makes its reader fail when it evaluates a filter against a large dictionary.
CODECS = {0: "none", 1: "lz4", 2: "zstd"}
ZSTD = 2

MERGED = "merged"
MIGRATED = "migrated"

_LEVEL_SEPARATOR = " level "
_PARTITION_COLUMNS = [Layout(period).column for period in reversed(PERIODS)]


def codec_label(compression: int, level: int | None = None) -> str:
    """Return the folder label that records the codec and optional compression level."""
    return CODECS[check_range("compression", compression)] + (
        f"{_LEVEL_SEPARATOR}{level}" if level else ""
    )


def options_for_label(label: str, max_file_events: int = 0) -> dict[str, str]:
    """Return writer options for a ``codec_label``; unrecognized labels use the default codec.

    A ``max_file_events`` of 0 leaves the file size to Spark.
    """
    codec, _, level = label.partition(_LEVEL_SEPARATOR)
    return {
        "compression": (
            codec if codec in CODECS.values() else CODECS[Settings.compression]
        ),
        "maxRecordsPerFile": str(max_file_events),
        **({"parquet.compression.codec.zstd.level": level} if level.isdigit() else {}),
        **{f"parquet.enable.dictionary#{name}": "true" for name in DICTIONARY_COLUMNS},
    }


def parquet_options(compression: int, max_file_events: int = 0) -> dict[str, str]:
    """Return writer options for the given compression setting."""
    return options_for_label(codec_label(compression), max_file_events)


def layout_by_day(events: DataFrame) -> DataFrame:
    """Add ``event_date``, then rebalance and sort so that each output file is in time order."""
    return Layout().arrange(events)


def write_by_target(
    events: DataFrame, folder: str, layout: Layout, **options: str
) -> None:
    """Write ``<folder>/target=<value>`` for each ``target`` in one job, for archives to import."""
    configure_session(events.sparkSession)
    rows = layout.arrange(conform_events(narrow_counters(events), "target"), "target")
    rows.write.options(**options).parquet(folder, partitionBy=["target", layout.column])


def write_without_shuffle(
    events: DataFrame, folder: str, layout: Layout, **options: str
) -> None:
    """Write events without a shuffle to a folder for a single archive to import."""
    configure_session(events.sparkSession)
    rows = layout.in_file_order(
        layout.with_partition(conform_events(narrow_counters(events)))
    )
    rows.write.options(**options).parquet(folder, partitionBy=layout.column)


class Archive(StoredTable):
    """The event history table. Events have no ID, so identical rows are never deduplicated.

    It persists its ``layout`` and labels each folder with its codec, which rewrites preserve.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ARCHIVE_SCHEMA, partition_by="event_date")

    @property
    def layout(self) -> Layout:
        """The current partitioning, sort order and lifecycle policy."""
        return _layout_from_properties(self.properties())

    def append_events(
        self,
        events: DataFrame,
        batch: Batch | None = None,
        compression: int = Settings.compression,
        max_file_events: int = 0,
        read_once: bool = False,
    ) -> None:
        """Append null-free events, partitioned by start time. Narrow counters wrap on overflow.

        An extra pass estimates their size first. Set ``read_once`` to skip it when the events
        are expensive to compute.
        """
        if not self.holds(batch):
            layout = self.layout
            options = parquet_options(compression, max_file_events)
            staged = self.stage_events(events, layout, read_once=read_once, **options)
            self.commit_events(
                dict.fromkeys(staged, codec_label(compression)), layout, batch
            )

    def stage_events(
        self,
        events: DataFrame,
        layout: Layout,
        shuffle: bool = True,
        read_once: bool = False,
        **options: str,
    ) -> list[str]:
        """Conform and ``stage`` events. Input in arrival order does not need a shuffle."""
        rows = conform_events(narrow_counters(events))
        if shuffle:
            arrange = layout.arrange if read_once else layout.arrange_by_size
            return self.stage(arrange(rows), **options)
        return self.stage(layout.in_file_order(layout.with_partition(rows)), **options)

    def commit_events(
        self, labels: Mapping[str, str], layout: Layout, batch: Batch | None
    ) -> None:
        """Atomically commit staged folders of any codec, failing if their layout is stale."""

        def require_layout(manifest: dict) -> dict:
            if not _layout_from_properties(manifest["properties"]).stores_like(layout):
                raise CommitConflictError(
                    f"{self.path} took another layout meanwhile; run this again"
                )
            return {}

        self.commit(labels, batch=batch, amend=require_layout)

    def commit_layout(
        self, layout: Layout, labels: Mapping[str, str], old_folders: Iterable[str]
    ) -> None:
        """Commit a new layout and replace all folders that are incompatible with it."""

        def replace_layout(manifest: dict) -> dict:
            is_compatible = layout.stores_like(
                _layout_from_properties(manifest["properties"])
            )
            if manifest["folders"].keys() != labels.keys() and not is_compatible:
                raise CommitConflictError(
                    f"another job changed {self.path} meanwhile; run this again"
                )
            return {"layout": asdict(layout)}

        self.commit(labels, old_folders, reason=MIGRATED, amend=replace_layout)

    def stage(self, rows: DataFrame, **options: str) -> list[str]:
        """Stage rows prepared by a layout, partitioned by their coarsest period column."""
        column = next(name for name in _PARTITION_COLUMNS if name in rows.columns)
        output_df = rows.selectExpr(*[f"`{name}`" for name in STORED_TYPES], column)
        return self._write(output_df, column, options)

    def restage(
        self,
        labels: Mapping[str, str],
        transform: Transform,
        layout: Layout,
        max_file_events: int = 0,
    ) -> dict[str, str]:
        """Apply ``transform`` to labelled folders and stage the result, preserving their codecs."""

        def stage_group(label: str, folders: list[str]) -> dict[str, str]:
            source_df = self.scan(folders)
            rows = layout.arrange_by_size(transform(source_df), like=source_df)
            staged = self.stage(rows, **options_for_label(label, max_file_events))
            return dict.fromkeys(staged, label)

        writes = [
            partial(stage_group, *group) for group in _group_by_label(labels).items()
        ]
        return {
            folder: label
            for result in run_concurrently(self.spark, *writes)
            for folder, label in result.items()
        }

    def merge_small_files(
        self,
        thorough: bool = True,
        max_file_events: int = 0,
        partitions: Iterable[str] | None = None,
    ) -> None:
        """Compact small folders per codec in the given partitions (default: all) in one commit.

        Unless ``thorough``, only partitions with many small folders are compacted. If a concurrent
        job replaces one of the folders first, the whole compaction is skipped.
        """
        candidates = {
            folder: label
            for label, folders in _group_by_label(self.folders(partitions)).items()
            for folder in self.small_folders(folders, thorough)
        }
        if not candidates:
            return
        staged = self.restage(candidates, unchanged, self.layout, max_file_events)
        source_count, staged_count = run_concurrently(
            self.spark, self.scan(candidates).count, self.scan(staged).count
        )
        if source_count != staged_count:
            raise RuntimeError(
                f"merged files hold {staged_count} rows instead of {source_count}"
            )
        try:
            self.commit(staged, candidates, reason=MERGED)
        except CommitConflictError as conflict:
            logger.info("leaving small files for the next merge: %s", conflict)
            self.discard(staged)

    def compact(
        self, max_file_events: int = 0, partitions: Iterable[str] | None = None
    ) -> None:
        self.merge_small_files(False, max_file_events, partitions)

    def arranged(self, rows: DataFrame) -> DataFrame:
        return self.layout.arrange(rows)

    def scan(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        if all("/event_date=" in folder for folder in folders):
            return super().scan(folders)
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(build_schema(**STORED_TYPES))
        return reader.parquet(*paths, pathGlobFilter="part-*").select("*", event_date())

    def partitions_in(self, rows: DataFrame) -> list[str]:
        partitions = self.layout.partition(F.col("event_date")).alias("event_date")
        return super().partitions_in(rows.select(partitions))

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read events in ``[start, end)``, pruning partitions outside that range."""
        low, high = to_utime(start), to_utime(end)
        first = self.layout.partition_of(utime_to_date(low))
        last = str(utime_to_date(high - 1))
        return self.read(
            partition for partition in self.partitions() if first <= partition <= last
        ).filter(
            (F.col("event_time") >= F.timestamp_micros(F.lit(low)))
            & (F.col("event_time") < F.timestamp_micros(F.lit(high)))
        )

    def publish_as(self, name: str) -> None:
        """Record the name of the catalog table located at this archive's path."""
        files.create_text(self.spark, f"{self.path}/_catalog_table", name)

    def publish(self) -> bool:
        """Register the live folders in the archive's catalog table, if this session has it."""
        marker_path = f"{self.path}/_catalog_table"
        name = files.exists(self.spark, marker_path) and files.read_text(
            self.spark, marker_path
        )
        if not name or not self.spark.catalog.tableExists(name):
            return False
        if (
            files.qualify_path(self.spark, table_details(self.spark, name)["Location"])
            != self.path
        ):
            return False
        with self.lock:
            registered = None
            # Repeat until stable so that a concurrent commit from another process is not undone.
            while (live_folders := self.folders()) != registered:
                register_partitions(self.spark, name, self.path, live_folders)
                registered = live_folders
        return True

    def _committed(self) -> None:
        self.publish()


def open_quarantine(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of rejected feed rows, stored unchanged with their rejection reason."""
    return StoredTable(spark, path, build_schema(**FEED_TYPES, reason=STRING))


def _layout_from_properties(properties: dict) -> Layout:
    return Layout(**properties.get("layout", {}))


def _group_by_label(labels: Mapping[str, str]) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for folder, label in labels.items():
        groups[label].append(folder)
    return groups
