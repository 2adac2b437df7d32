"""Test archive consistency and availability under concurrent writes, compaction and migration."""

import subprocess
import sys
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from querytrail.functions.clock import DAY, HOUR, now_utime
from querytrail.operators import maintenance, migration
from querytrail.operators.migration import migrate_layout
from querytrail.plans import expected_sql, shipping
from querytrail.reports.storage import partition_report
from querytrail.settings import Settings
from querytrail.sources import files, partitions, records, stored_table, task_io
from querytrail.sources.archive import CODECS
from querytrail.sources.catalog import (
    create_scratch_archive,
    insert_by_name,
    open_archive,
)
from querytrail.sources.layout import Layout
from querytrail.sources.records import VersionedRecord
from querytrail.sources.stored_table import Batch, CommitConflictError, StoredTable
from querytrail.streaming.delivery import Delivery
from querytrail.streaming.sinks import RoutingArchiveSink
from tests.builders import (
    NOON,
    event_row,
    make_events_df,
    make_feed_df,
    feed_row,
    local_files,
    values,
)
from tests.comparison import assert_matches_sql
from tests.faults import SimulatedCrash, dying_before_commit

MONTHLY_LAYOUT = Layout("month", ("user", "event_time"), retention_days=30)


@pytest.fixture
def table(spark):
    """Create an empty archive table and return its name."""
    return create_scratch_archive(spark)[1]


def insert(spark, name, *event_times, **columns):
    insert_by_name(
        make_events_df(spark, [event_row(time, **columns) for time in event_times]),
        name,
    )


def count(spark, name):
    return spark.sql(f"SELECT count(*) FROM {name}").first()[0]


def count_rows_by_codec_and_user(archive):
    return Counter(
        (*task_io.read_footer(str(path))[0], user)
        for path in local_files(archive.read())
        for user in pq.ParquetFile(path).read(["user"])["user"].to_pylist()
    )


@contextmanager
def counted_all_along(spark, name):
    """Poll a table's row count from another session while the block runs; re-raise read errors."""
    session = spark.newSession()
    counts = []
    stop_event = threading.Event()

    def poll_row_count():
        while not stop_event.is_set():
            counts.append(count(session, name))
        counts.append(count(session, name))

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(poll_row_count)
        try:
            yield counts
        finally:
            stop_event.set()
    reader.result()


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_concurrent_commits_are_not_lost(spark, tmp_path, monkeypatch, through_hadoop):
    if through_hadoop:
        monkeypatch.setattr(files, "_mounted", lambda spark, path: None)

    def commit_batches(writer):
        writer_table = StoredTable(spark, str(tmp_path), spark.range(0).schema)
        for batch_id in range(40):
            writer_table.commit(
                writer_table.stage_row({"id": batch_id}), batch=Batch(writer, batch_id)
            )
        return writer_table

    with ThreadPoolExecutor(3) as pool:
        tables = list(pool.map(commit_batches, "abc"))
    assert Counter(values(tables[0].read(), "id")) == dict.fromkeys(range(40), 3)


def test_file_creation_is_exclusive_across_processes(tmp_path):
    script = (
        "import sys; from querytrail.sources.files import _link_into_place as create;"
        "from pathlib import Path; _, at, me = sys.argv; print(flush=True); input();"
        "print(*[n for n in range(500) if create(Path(at, str(n)), me.encode())])"
    )
    pipes = {"stdin": subprocess.PIPE, "stdout": subprocess.PIPE, "text": True}
    command = [sys.executable, "-c", script, tmp_path]
    processes = {
        writer: subprocess.Popen([*command, writer], **pipes) for writer in "ab"
    }
    for process in processes.values():
        process.stdout.readline()
    with ThreadPoolExecutor(2) as pool:
        outputs = pool.map(
            lambda process: process.communicate("\n", 60)[0], processes.values()
        )
    created_files = [
        (name, writer)
        for writer, output in zip(processes, outputs)
        for name in output.split()
    ]
    assert sorted(created_files) == sorted(
        (path.name, path.read_text()) for path in tmp_path.iterdir()
    )
    assert len(created_files) == 500


@pytest.mark.parametrize("overtaken_by", [1, 2 * records.MAX_RETAINED_VERSIONS])
def test_writer_retries_update_after_version_conflict(spark, tmp_path, overtaken_by):
    slow_writer, fast_writer = (
        VersionedRecord(spark, str(tmp_path), total=0) for _ in range(2)
    )
    pending_conflicts = iter(range(overtaken_by))

    def increment_with_conflicts(snapshot):
        for _ in pending_conflicts:
            fast_writer.update(lambda record: {"total": record["total"] + 1})
        return {"total": snapshot["total"] + 100}

    slow_writer.update(increment_with_conflicts)
    assert VersionedRecord(spark, str(tmp_path)).read() == {"total": overtaken_by + 100}


def test_repeated_flushes_to_one_target_preserve_each_codec(spark, tmp_path):
    sink = RoutingArchiveSink(spark, str(tmp_path))
    events_df = make_events_df(
        spark,
        [event_row(user=codec, port=codec_id) for codec_id, codec in CODECS.items()],
    )
    route_exprs = [
        "'localhost' AS address",
        "'default' AS sink_database",
        "'events_raw' AS sink_table",
    ]
    routed_df = events_df.coalesce(1).selectExpr(
        "*", "port AS compression", *route_exprs
    )
    for batch_id in range(50):
        undelivered_df = sink.send(routed_df, Batch("test", batch_id), Settings())
        assert undelivered_df is None, undelivered_df.first().error
    assert count_rows_by_codec_and_user(sink.archive()) == {
        (codec, codec): 50 for codec in CODECS.values()
    }
    assert len(sink.archive().folders()) < 3 * stored_table.COMPACT_FROM_FOLDERS


def test_catalog_reads_stay_consistent_during_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_FROM_FOLDERS", 3)
    settings = Settings(enabled=True, sink_database=table.split("`")[1])
    service = Delivery(
        spark, files.scratch_folder(spark, "target"), settings, catalog=True
    )
    feed_df = make_feed_df(
        spark, [feed_row(day, query_start_utime=NOON + day * DAY) for day in range(3)]
    )
    with counted_all_along(spark, table) as counts:
        for batch_id in range(9):
            service.flush(feed_df, Batch("test", batch_id))
        migrate_layout(service.archive, MONTHLY_LAYOUT)
    assert (
        counts == sorted(counts)
        and {row_count % 3 for row_count in counts} == {0}
        and counts[-1] == 27
    )
    assert len(service.archive.folders()) == 1


def test_query_started_before_compaction_succeeds_within_grace_period(spark, table):
    for offset in range(3):
        insert(spark, table, NOON + offset)
    archive = open_archive(spark, table)
    snapshot_df = spark.sql(f"SELECT user FROM {table}")
    old_files = local_files(archive.read())
    assert len(snapshot_df.collect()) == 3
    archive.merge_small_files()
    assert (
        len(snapshot_df.collect()) == count(spark, table) == 3
        and len(archive.folders()) == 1
    )
    assert all(path.exists() for path in old_files)
    with patch.object(stored_table, "now_utime", lambda: now_utime() + 2 * HOUR):
        insert(spark, table, NOON)
    assert (
        not any(path.exists() for path in old_files) and not archive.retired_folders()
    )


@pytest.mark.parametrize("swapped", [False, True])
def test_interrupted_partition_swap_recovers_without_loss_or_duplicates(
    spark, table, swapped
):
    set_locations = partitions._set_locations

    def crash_during_swap(*args):
        if swapped:
            set_locations(*args)
        raise SimulatedCrash

    for _ in range(2):
        insert(spark, table, NOON, NOON + DAY)
    with patch.object(partitions, "_set_locations", crash_during_swap), pytest.raises(
        SimulatedCrash
    ):
        open_archive(spark, table).merge_small_files()
    assert count(spark, table) == 4
    assert local_files(open_archive(spark, table).read()) == local_files(
        spark.table(table)
    )
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 2


def test_compaction_does_not_overwrite_concurrent_recompression(spark, table):
    for _ in range(2):
        insert(spark, table, NOON)
    archive = open_archive(spark, table)
    restage = archive.restage

    def restage_with_conflict(*args):
        maintenance.recompress_aged(open_archive(spark, table), datetime(2025, 5, 1))
        return restage(*args)

    with patch.object(archive, "restage", restage_with_conflict):
        archive.merge_small_files()
    assert count_rows_by_codec_and_user(archive) == {("zstd", ""): 2}


@pytest.mark.parametrize(
    "wrong",
    [
        {"order_by": ["usr"]},
        {"order_by": []},
        {"period": "hour"},
        {"retention_days": 0},
    ],
)
def test_rejects_invalid_layout(wrong):
    with pytest.raises(ValueError, match="usr|order_by|period|retention_days"):
        Layout(**wrong)


def test_migration_is_idempotent_preserves_codecs_and_persists_layout(spark, table):
    archive = open_archive(spark, table)
    insert(spark, table, NOON - 40 * DAY, NOON - 20 * DAY, NOON, NOON, user="z")
    insert(spark, table, NOON + 1, user="a")
    archive.append_events(
        make_events_df(spark, [event_row(user="plain")]), compression=0
    )
    counts_before = count_rows_by_codec_and_user(archive)
    with dying_before_commit(archive.path):
        migrate_layout(archive, MONTHLY_LAYOUT)
    assert count(spark, table) == 6 and archive.layout == Layout()

    migrate_layout(archive, MONTHLY_LAYOUT)
    migrated_folders = archive.folders()
    migrate_layout(archive, MONTHLY_LAYOUT)
    assert (
        archive.folders() == migrated_folders
        and count_rows_by_codec_and_user(archive) == counts_before
    )
    for sort_cols, expected_unordered in (
        (MONTHLY_LAYOUT.order_by, [0, 0]),
        (["event_time"], [0, 1]),
    ):
        assert (
            values(partition_report(spark.table(table), sort_cols), "unordered_files")
            == expected_unordered
        )

    reopened = open_archive(spark, table)
    assert (
        reopened.read_between(datetime(2025, 4, 14), datetime(2025, 4, 15)).count() == 4
    )
    assert maintenance.recompress_aged(reopened, datetime(2025, 4, 20)) == [
        "2025-03-01"
    ]
    assert maintenance.expire_events(reopened, datetime(2025, 4, 20)) == ["2025-03-01"]
    assert count(spark, table) == 5


def test_migration_aborts_on_row_mismatch(spark, table):
    insert(spark, table, NOON, NOON)
    archive = open_archive(spark, table)
    with patch.object(migration, "unchanged", lambda df: df.distinct()):
        with pytest.raises(RuntimeError, match="differs from the old in 1 rows"):
            migrate_layout(archive, MONTHLY_LAYOUT)
    assert archive.layout == Layout() and count(spark, table) == 2


def test_events_inserted_during_migration_use_new_layout(spark, table):
    insert(spark, table, NOON)
    archive = open_archive(spark, table)
    verified_copy = migration._verified_copy
    late_times = [NOON + DAY]
    stale_folders = archive.stage_events(
        make_events_df(spark, [event_row()]), archive.layout
    )

    def copy_while_inserting(*args):
        while late_times:
            insert(spark, table, late_times.pop())
        return verified_copy(*args)

    with patch.object(migration, "_verified_copy", copy_while_inserting):
        migrate_layout(archive, Layout("week"))
    assert archive.partitions() == ["2025-04-14"] and count(spark, table) == 2
    with pytest.raises(CommitConflictError, match="another layout"):
        archive.commit_events(dict.fromkeys(stale_folders, "lz4"), Layout(), None)


def test_migration_job_matches_sql(spark, awkward_dir):
    phases_df = shipping.migrate_archive_layout(spark, awkward_dir)
    assert min(values(phases_df, "files")) >= 1
    sql = expected_sql("partitions_through_migration")
    assert_matches_sql(phases_df.drop("files"), sql, awkward_dir)
