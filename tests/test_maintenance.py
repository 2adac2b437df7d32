"""Archive maintenance jobs rewrite only affected partitions and recover from interruptions."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from querytrail.functions.clock import DAY, SECOND
from querytrail.operators import maintenance
from querytrail.operators.summaries import DailyRollup
from querytrail.plans import expected_sql, storage
from querytrail.sources import layout
from querytrail.sources.archive import Archive, open_quarantine
from querytrail.sources.stored_table import Batch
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
from tests.faults import dying_before_commit

AS_OF = datetime(2025, 4, 14, 12)
RETENTION_CUTOFF = NOON - 90 * DAY


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def store(archive, *event_times, **columns):
    archive.append_events(
        make_events_df(
            archive.spark, [event_row(time, **columns) for time in event_times]
        )
    )


def test_retention_uses_second_precision_and_rewrites_only_boundary_partition(archive):
    retained_times = [
        RETENTION_CUTOFF + SECOND,
        RETENTION_CUTOFF + SECOND,
        RETENTION_CUTOFF + DAY,
    ]
    store(
        archive,
        RETENTION_CUTOFF - DAY,
        RETENTION_CUTOFF - SECOND,
        RETENTION_CUTOFF + 400_000,
        *retained_times,
    )
    expired_file, boundary_file, recent_file = local_files(archive.read())

    with dying_before_commit("archive"):
        maintenance.expire_events(archive, AS_OF)
    assert archive.read().count() == 6
    assert maintenance.expire_events(archive, AS_OF) == ["2025-01-13", "2025-01-14"]
    assert values(archive.read(), "event_time") == retained_times
    assert recent_file in local_files(archive.read())
    assert not expired_file.exists() and not boundary_file.exists()
    assert maintenance.expire_events(archive, AS_OF) == []


def test_retention_drops_fully_expired_boundary_partition(archive):
    store(archive, RETENTION_CUTOFF)
    assert maintenance.expire_events(archive, AS_OF) == ["2025-01-14"]
    assert archive.partitions() == []


def test_rewrite_aborts_on_row_count_mismatch(archive, monkeypatch):
    store(
        archive,
        RETENTION_CUTOFF,
        RETENTION_CUTOFF + SECOND,
        RETENTION_CUTOFF + 2 * SECOND,
    )
    original_stage = archive.stage
    monkeypatch.setattr(
        archive, "stage", lambda df, **options: original_stage(df.limit(1), **options)
    )
    for job in (maintenance.expire_events, maintenance.recompress_aged):
        with pytest.raises(RuntimeError, match="rewritten days hold"):
            job(archive, AS_OF)
    assert archive.read().count() == 3


def test_recompression_compacts_aged_partitions_once_and_again_after_late_events(
    archive,
):
    for offset in (2, 1):
        store(archive, NOON - 2 * DAY + offset, NOON - DAY + offset)
    recent_files = local_files(archive.read(["2025-04-13"]))

    with dying_before_commit("archive"):
        maintenance.recompress_aged(archive, AS_OF)
    assert maintenance.recompress_aged(archive, AS_OF) == ["2025-04-12"]
    assert maintenance.recompress_aged(archive, AS_OF) == []
    store(archive, NOON - 2 * DAY)
    assert maintenance.recompress_aged(archive, AS_OF) == ["2025-04-12"]

    (compacted_file,) = map(pq.ParquetFile, local_files(archive.read(["2025-04-12"])))
    assert compacted_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert [
        time.microsecond for time in compacted_file.read()["event_time"].to_pylist()
    ] == [0, 1, 2]
    assert local_files(archive.read(["2025-04-13"])) == recent_files


def test_large_partition_is_compacted_in_parallel_without_increasing_file_count(
    spark, archive
):
    rows = [event_row(NOON - 2 * DAY + offset) for offset in range(200)]
    archive.append_events(make_events_df(spark, rows), max_file_events=10)
    maintenance.recompress_aged(archive, AS_OF, events_per_file=1)
    assert 1 < len(local_files(archive.read())) <= 20 and archive.read().count() == 200


def test_recompression_preserves_rows(spark, awkward_dir):
    daily_stats_df = storage.recompress_aged(spark, awkward_dir)
    assert daily_stats_df.filter("files < 1 OR stored_bytes < 1").isEmpty()
    assert_matches_sql(
        daily_stats_df.drop("files", "stored_bytes"),
        expected_sql("recompressed_days"),
        awkward_dir,
    )


def test_scrubbing_removes_secrets_from_disk_and_skips_clean_partitions(
    archive, tmp_path
):
    # The password is made up for this test.
    store(archive, NOON, NOON, query="SET PASSWORD = 'tulip-42'")
    store(archive, NOON, NOON + DAY, query="SET PASSWORD = <secret>")
    clean_files = local_files(archive.read(["2025-04-15"]))

    scrubbed_df = maintenance.scrub_secrets(archive)
    assert values(scrubbed_df, "query") == ["SET PASSWORD = <secret>"] * 2
    query_columns = [
        pq.ParquetFile(path).read()["query"] for path in tmp_path.rglob("*.parquet")
    ]
    query_counts = Counter(
        query for column in query_columns for query in column.to_pylist()
    )
    assert query_counts == {"SET PASSWORD = <secret>": 4}
    assert local_files(archive.read(["2025-04-15"])) == clean_files
    assert maintenance.scrub_secrets(archive).isEmpty()


@pytest.mark.parametrize("dies_at", ["archive", "quarantine"])
def test_interrupted_backfill_does_not_lose_or_duplicate_rows(
    spark, archive, tmp_path, dies_at
):
    store(archive, NOON - DAY)
    existing_files = local_files(archive.read())
    quarantine = open_quarantine(spark, str(tmp_path / "quarantine"))
    backlog_df = make_feed_df(
        spark, [feed_row(1), feed_row(1), feed_row(2, rows_sent=-1)]
    )

    with dying_before_commit(dies_at):
        maintenance.backfill(archive, quarantine, backlog_df, "monday")
    for _ in range(2):
        maintenance.backfill(archive, quarantine, backlog_df, "monday")
    assert values(archive.read(), "event_time") == [NOON - DAY, NOON + 1, NOON + 1]
    assert values(quarantine.read(), "reason") == ["negative rows_sent"]
    assert local_files(archive.read(["2025-04-13"])) == existing_files
    with pytest.raises(ValueError, match="sqlstate"):
        maintenance.backfill(
            archive, quarantine, backlog_df.drop("sqlstate"), "tuesday"
        )


def test_rollup_merge_is_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    rollup = DailyRollup(spark, str(tmp_path / "rollup"))
    rollup.merge_events(
        make_events_df(spark, [event_row(NOON - DAY), event_row()]), Batch("history")
    )
    unaffected_files = local_files(rollup.read(["2025-04-13"]))
    late_events_df = make_events_df(
        spark, [event_row(status=1064), event_row(schema="new")]
    )

    with dying_before_commit("rollup"):
        rollup.merge_events(late_events_df, Batch("late"))
    for _ in range(2):
        rollup.merge_events(late_events_df, Batch("late"))
    counts_df = rollup.read(["2025-04-14"]).select("schema", "executions", "failed")
    assert sorted(counts_df.collect()) == [("", 2, 1), ("new", 1, 0)]
    assert local_files(rollup.read(["2025-04-13"])) == unaffected_files


def count_rows_by_task(archive):
    row_counts = Counter()
    for path in local_files(archive.read()):
        row_counts[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return row_counts


def test_partition_of_long_statements_is_sorted_in_bounded_tasks(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(maintenance, "SORT_BYTES", 500_000, raising=False)
    event_times = [NOON - 2 * DAY + offset for offset in range(400)]
    events_df = make_events_df(
        spark, [event_row(time, query="x" * 4_000) for time in event_times]
    )
    archive.append_events(events_df, max_file_events=40)
    maintenance.recompress_aged(archive, AS_OF)
    assert (
        len(count_rows_by_task(archive)) == 4
        and max(count_rows_by_task(archive).values()) < 150
    )
    assert values(archive.read(), "event_time") == event_times
    for path in local_files(archive.read()):
        stored_times = pq.ParquetFile(path).read()["event_time"].to_pylist()
        assert stored_times == sorted(stored_times)


def test_large_partitions_are_assigned_to_separate_tasks(spark, archive, monkeypatch):
    monkeypatch.setattr(maintenance, "SORT_BYTES", 10_000, raising=False)
    store(
        archive,
        *[NOON - day * DAY + offset for day in range(2, 10) for offset in range(20)],
    )
    maintenance.recompress_aged(archive, AS_OF)
    assert list(count_rows_by_task(archive).values()) == [20] * 8


def test_daily_maintenance_packs_small_partitions_up_to_task_size_limit(
    archive, monkeypatch
):
    monkeypatch.setattr(maintenance, "SORT_BYTES", 1_000, raising=False)
    store(archive, *[NOON - day * DAY for day in range(2, 42)])
    inventory_df = maintenance.maintain(archive, AS_OF)
    assert max(count_rows_by_task(archive).values()) <= 2
    assert (
        values(inventory_df.filter("state = 'live' AND codec = 'zstd'"), "events")
        == [1] * 40
    )


def test_task_count_scales_with_history_without_increasing_file_count(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(maintenance, "SORT_BYTES", 100, raising=False)
    num_days = spark.sparkContext.defaultParallelism + 4
    store(
        archive,
        *[
            NOON - (2 + day) * DAY + offset
            for day in range(num_days)
            for offset in range(3)
        ],
    )
    maintenance.recompress_aged(archive, AS_OF)
    assert list(count_rows_by_task(archive).values()) == [3] * num_days
    assert len(local_files(archive.read())) == num_days


@pytest.fixture
def small_tasks(monkeypatch):
    """Limit each task to about 110 statements of 4,000 bytes."""
    for module in (layout, maintenance):
        monkeypatch.setattr(module, "SORT_BYTES", 500_000, raising=False)


def test_repetitive_statements_are_stored_and_maintained_in_bounded_tasks(
    archive, small_tasks
):
    event_times = [NOON - 2 * DAY + offset for offset in range(400)]
    store(archive, *event_times, query="x" * 4_000)
    assert (
        len(count_rows_by_task(archive)) == 4
        and max(count_rows_by_task(archive).values()) < 150
    )
    archive.set_properties(grace_secs=3_600)
    inventory_df = maintenance.maintain(archive, AS_OF)
    assert (
        len(count_rows_by_task(archive)) == 4
        and max(count_rows_by_task(archive).values()) < 150
    )
    assert values(archive.read(), "event_time") == event_times
    assert values(inventory_df, "state") == ["live"] * 4 + ["recompressed"] * 4


def test_compacted_partition_is_recompressed_in_bounded_tasks(
    spark, archive, small_tasks
):
    event_times = [NOON - 2 * DAY + offset for offset in range(400)]
    for batch_times in (event_times[::2], event_times[1::2]):
        events_df = make_events_df(
            spark, [event_row(time, query="x" * 4_000) for time in batch_times]
        )
        archive.append_events(events_df, max_file_events=20)
    archive.merge_small_files()
    maintenance.recompress_aged(archive, AS_OF)
    assert (
        len(count_rows_by_task(archive)) == 4
        and max(count_rows_by_task(archive).values()) < 150
    )
    assert values(archive.read(), "event_time") == event_times


def test_retention_boundary_partition_is_recompressed_in_bounded_tasks(
    archive, small_tasks
):
    event_times = [RETENTION_CUTOFF + SECOND + offset for offset in range(400)]
    store(archive, RETENTION_CUTOFF, *event_times, query="x" * 4_000)
    maintenance.expire_events(archive, AS_OF)
    assert (
        len(count_rows_by_task(archive)) == 4
        and max(count_rows_by_task(archive).values()) < 150
    )
    assert values(archive.read(), "event_time") == event_times
