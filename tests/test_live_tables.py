"""Test that live tables converge regardless of input order, batching, restarts or replays."""

import os
from functools import partial
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from querytrail.functions.clock import MINUTE, SECOND
from querytrail.operators.joins import lookup
from querytrail.plans import expected_sql
from querytrail.sources import stored_table
from querytrail.sources.tables import read_stream, read_table
from querytrail.streaming import (
    cleaning,
    flush_watch,
    last_totals,
    sessions,
    shapes,
    windows,
)
from querytrail.streaming.jobs import StreamJob
from querytrail.streaming.replay import incremental_streams, replay
from tests.builders import (
    NOON,
    feed_row,
    write_stream_file,
    local_files,
    read_rows,
    values,
)
from tests.comparison import assert_matches_sql
from tests.faults import dying_before_commit

FEED_TABLES = ["statement_feed"]
LIVE_TABLES = {
    "stream_drop_redelivered": (cleaning.events_once, FEED_TABLES),
    "upsert_delivery_ledger": (cleaning.live_batch_states, ["flush_log"]),
    "stream_load_windows": (windows.load_windows, FEED_TABLES),
    "stream_error_alerts": (windows.error_alerts, FEED_TABLES),
    "stream_connection_sessions": (sessions.connection_sessions, FEED_TABLES),
    "stream_digest_catalog": (shapes.digest_catalog, FEED_TABLES),
    "stream_slow_outliers": (shapes.slow_outliers, FEED_TABLES),
    "stream_unflushed_events": (
        flush_watch.unflushed_events,
        [*FEED_TABLES, "flush_log"],
    ),
}


def crash_before_checkpoint(job):
    """Process a batch, then fail before the checkpoint commit so it is replayed on restart."""
    handle = job.handle

    def handle_and_crash(batch_df, batch):
        handle(batch_df, batch)
        raise OSError("died after the batch")

    job.handle = handle_and_crash
    with pytest.raises(Exception, match="died after the batch"):
        job.drain()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_matches_sql_after_out_of_order_batches_replay_and_compaction(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(stored_table, "COMPACT_FROM_FOLDERS", 3)
    build_job, tables = LIVE_TABLES[name]
    if build_job in (shapes.digest_catalog, shapes.slow_outliers):
        build_job = partial(
            build_job, read_table(spark, awkward_dir, "statement_archive")
        )

    def create_job():
        streams = [read_stream(spark, str(tmp_path / table), table) for table in tables]
        return build_job(*streams, str(tmp_path / "live"))

    for part in range(3):
        for table in tables:
            write_stream_file(
                tmp_path / table, table, read_rows(awkward_dir, table)[part::3]
            )
        job = create_job()
        if part == 0:
            crash_before_checkpoint(job)
        else:
            job.drain()
    sql = expected_sql("feed_events" if name == "stream_drop_redelivered" else name)
    assert_matches_sql(job.read(), sql, awkward_dir)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_small_batch_does_not_rewrite_existing_files(spark, sample_dir, tmp_path, name):
    build_job, tables = LIVE_TABLES[name]
    if build_job in (shapes.digest_catalog, shapes.slow_outliers):
        build_job = partial(
            build_job, read_table(spark, sample_dir, "statement_archive")
        )
    snapshots = []
    for row_slice in (slice(1, None), slice(1)):
        for table in tables:
            write_stream_file(
                tmp_path / table, table, read_rows(sample_dir, table)[row_slice]
            )
        streams = [read_stream(spark, str(tmp_path / table), table) for table in tables]
        job = build_job(*streams, str(tmp_path / "live"))
        job.drain()
        snapshots.append(job.table.read())
    before_df, after_df = snapshots
    assert set(local_files(before_df)) <= set(local_files(after_df))
    assert 0 < before_df.count() <= after_df.count() <= before_df.count() + 2


def test_counter_deltas_tolerate_late_duplicates_and_crashes_around_commit(
    spark, awkward_dir, tmp_path
):
    rows = read_rows(awkward_dir, "session_totals")
    early_rows = [row for row in rows if row["seq"] < 150]
    late_rows = [row for row in rows if row["seq"] >= 150] + Random(1).sample(
        early_rows, 30
    )

    def create_job():
        totals_stream = read_stream(spark, str(tmp_path / "totals"), "session_totals")
        return cleaning.live_counter_deltas(totals_stream, str(tmp_path / "live"))

    write_stream_file(tmp_path / "totals", "session_totals", early_rows)
    with dying_before_commit("live", error=OSError):
        create_job().drain()
    crash_before_checkpoint(create_job())
    write_stream_file(tmp_path / "totals", "session_totals", late_rows)
    create_job().drain()
    assert_matches_sql(create_job().read(), expected_sql("counter_deltas"), awkward_dir)


def test_totals_batch_skips_idle_state_and_handles_connection_skew(spark, tmp_path):
    def make_totals_row(connection_id, seq, **counters):
        metadata = {"source_id": "db", "seq": seq, "arrival_utime": NOON}
        return metadata | {"connection_id": connection_id} | counters

    def process_rows(rows):
        write_stream_file(tmp_path / "totals", "session_totals", rows)
        stream = read_stream(spark, str(tmp_path / "totals"), "session_totals")
        job = cleaning.live_counter_deltas(stream, str(tmp_path / "live"))
        query = job.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return job.read(), query.recentProgress[0].stateOperators[0]

    large_total = 2**62 + 1
    process_rows([make_totals_row(i, i, read_key=large_total) for i in range(5_000)])
    hot_key_rows = [
        make_totals_row(7, 10_000 + step, read_key=large_total + 1 + step)
        for step in range(20_000)
    ]
    with patch.object(
        cleaning, "lookup", side_effect=partial(measured_lookup, lookup_sizes := [])
    ):
        deltas_df, state_metrics = process_rows(hot_key_rows)
    assert set(values(deltas_df.filter("seq >= 10000"), "read_key")) == {1}
    assert lookup_sizes == [1] and state_metrics.numRowsUpdated == 1

    record_batch = pa.RecordBatch.from_pylist(
        [row | {"present": 1} for row in hot_key_rows]
    )
    assert [len(rows) for rows in last_totals._reduce_to_last_rows([record_batch])] == [
        1
    ]


def measured_lookup(sizes, rows, table, *arguments, **options):
    sizes.append(table.count())
    return lookup(rows, table, *arguments, **options)


def test_replays_multi_file_table_in_place(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "flush_log")
    for part in range(4):
        write_stream_file(tmp_path / "flush_log.parquet", "flush_log", rows[part::4])
    os.utime(tmp_path / "flush_log.parquet" / "3.parquet", (1, 1))
    streams = incremental_streams(spark, str(tmp_path), "flush_log", "flush_utime")
    batch_sizes = []

    def build_counting_job(stream):
        checkpoint = str(tmp_path / "checkpoint")
        return StreamJob(
            stream, lambda batch_df, _: batch_sizes.append(batch_df.count()), checkpoint
        )

    replay(build_counting_job, streams)
    assert len(batch_sizes) == 2 and sum(batch_sizes) == len(rows)


@pytest.fixture
def after_landing(spark, tmp_path):
    """Provide a function that writes feed rows, drains the job and reads its live table."""

    def process_rows(build_job, rows):
        write_stream_file(tmp_path / "feed", "statement_feed", rows)
        feed_stream = read_stream(spark, str(tmp_path / "feed"), "statement_feed")
        job = build_job(feed_stream, str(tmp_path / "live"))
        job.drain()
        return job.read()

    return process_rows


def test_late_successes_retract_alert(after_landing):
    failures = [feed_row(seq, status=1064) for seq in range(3)]
    assert values(after_landing(windows.error_alerts, failures), "failures") == [3, 3]
    assert after_landing(
        windows.error_alerts, [feed_row(seq) for seq in range(3, 16)]
    ).isEmpty()


def test_late_statement_merges_sessions_across_midnight(after_landing):
    midnight = NOON + 720 * MINUTE
    initial_rows = [
        feed_row(n, query_start_utime=midnight + n * 5 * MINUTE) for n in (-1, 1)
    ]
    assert values(
        after_landing(sessions.connection_sessions, initial_rows), "statements"
    ) == [1, 1]
    late_rows = [feed_row(5, query_start_utime=midnight)]
    assert values(
        after_landing(sessions.connection_sessions, late_rows), "statements"
    ) == [3]


def test_lateness_threshold_closes_old_windows(after_landing):
    build_job = partial(windows.load_windows, lateness="10 minutes")
    after_landing(
        build_job, [feed_row(1), feed_row(2, query_start_utime=NOON + 60 * MINUTE)]
    )
    late_rows = [
        feed_row(3),
        feed_row(4, query_start_utime=NOON + 60 * MINUTE + SECOND),
    ]
    assert values(after_landing(build_job, late_rows), "statements") == [1, 2]


def test_deduplicates_events_regardless_of_lateness(spark, tmp_path, after_landing):
    after_landing(
        cleaning.events_once, [feed_row(1), feed_row(2, arrival_utime=2 * NOON)]
    )
    after_landing(cleaning.events_once, [feed_row(1), feed_row(3), feed_row(3)])
    assert values(spark.read.parquet(str(tmp_path / "live")), "seq") == [1, 2, 3]
