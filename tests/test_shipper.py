"""Tests for the streaming shipper: flush triggers, status reporting and rolling feeds."""

import os
import shutil
import threading
from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from querytrail.settings import NATIVE, Settings
from querytrail.sources import feed_files, files
from querytrail.sources.stored_table import Batch
from querytrail.sources.tables import ingest_events
from querytrail.streaming.delivery import Delivery, ship
from querytrail.streaming.fleet import FleetDelivery
from querytrail.streaming.rolling import RollingFeed
from querytrail.streaming.sinks import FailingSink
from tests.builders import (
    NOON,
    arrow_table,
    make_feed_df,
    feed_row,
    frame,
    write_stream_file,
    values,
)
from tests.faults import dying_before_commit

HOURLY_FLUSH_SETTINGS = Settings(enabled=True, batch_max=3, flush_interval_ms=3_600_000)
TIMEOUT_SECS = 120


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def stream(spark, feed):
    return ingest_events(spark, str(feed), streaming=True)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def write_feed_rows(feed_dir, *seqs, **columns):
    write_stream_file(
        feed_dir, "statement_feed", [feed_row(seq, **columns) for seq in seqs]
    )


def wait_for_stable_status(running_job, service, **wanted):
    """Wait for the expected status values, then assert they still hold after a short delay."""

    def status_matches():
        return wanted.items() <= service.status()._asdict().items()

    running_job.wait_until(status_matches, TIMEOUT_SECS)
    assert not running_job.awaitTermination(0.5) and status_matches()


def get_non_py4j_threads():
    """Return live threads, excluding py4j connections because a JVM GC can open an extra one."""
    modules = {
        thread: getattr(thread._target, "__module__", "")
        for thread in threading.enumerate()
    }
    return {
        thread for thread, module in modules.items() if not module.startswith("py4j")
    }


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    job_group = files.unique_name()
    job_ids = []
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def test_full_batch_flushes_immediately_and_partial_batch_waits_for_interval(
    spark, feed, stream, target
):
    shipper = ship(stream, target, HOURLY_FLUSH_SETTINGS)
    service = Delivery(spark, target)
    with shipper.start() as running_job:
        write_feed_rows(feed, 1, 2)
        write_feed_rows(feed, 9, 9, port=-1)
        wait_for_stable_status(
            running_job, service, queue_depth=2, events_archived=0, last_flush_utime=0
        )
        write_feed_rows(feed, 3)
        wait_for_stable_status(running_job, service, queue_depth=0, events_archived=3)
        threads = get_non_py4j_threads()
        run_ids = {query.runId for query in spark.streams.active}

        write_feed_rows(feed, 4, 5)
        wait_for_stable_status(running_job, service, queue_depth=2, events_captured=5)
        shipper.set(batch_max=2)
        wait_for_stable_status(running_job, service, queue_depth=0)

        write_feed_rows(feed, 6)
        wait_for_stable_status(running_job, service, queue_depth=1)
        service.settings.set(flush_interval_ms=10)
        wait_for_stable_status(
            running_job, service, queue_depth=0, events_archived=6, flush_errors=0
        )
        service.settings.set(flush_interval_ms=3_600_000)
        write_feed_rows(feed, 7)
        wait_for_stable_status(running_job, service, queue_depth=1)
        assert (
            get_non_py4j_threads() <= threads
            and {query.runId for query in spark.streams.active} == run_ids
        )
    assert (
        values(service.ledger.read(), "fed") == [1, 2, 5] and not spark.streams.active
    )
    shipper.drain()
    assert values(service.archive.read(), "event_time") == [
        NOON + seq for seq in range(1, 8)
    ]


def test_queue_depth_includes_backlog_before_first_flush(feed, stream, target):
    write_feed_rows(feed, 1, 2)
    assert ship(stream, target, HOURLY_FLUSH_SETTINGS).status() == (2, 0, 0, 2, 0, 0)
    failing_shipper = ship(stream, target, sinks={NATIVE: FailingSink()})
    failing_shipper.drain()
    write_feed_rows(feed, 3)
    assert failing_shipper.status() == (3, 0, 0, 3, 1, 0)
    healthy_shipper = ship(stream, target)
    healthy_shipper.drain()
    healthy_shipper.service.redeliver()
    assert healthy_shipper.status()[:5] == (3, 3, 0, 0, 1)


def test_new_files_are_detected_after_drained_files_are_removed(feed, stream, target):
    write_feed_rows(feed, *range(5))
    shipper = ship(stream, target, HOURLY_FLUSH_SETTINGS)
    shipper.drain()
    (feed / "0.parquet").rename(feed / ".delivered")
    with shipper.start() as running_job:
        running_job.processAllAvailable()
        write_feed_rows(feed, 5)
        wait_for_stable_status(running_job, shipper, queue_depth=1, events_captured=6)


def test_per_server_limits_trigger_early_flush(spark, feed, stream, target):
    server_overrides = [
        ("small", "batch_max", "2"),
        ("hasty", "flush_interval_ms", "50"),
    ]
    changes = [
        dict(
            change_id=i,
            changed_utime=0,
            source_id=source,
            setting_name=name,
            setting_value=value,
        )
        for i, (source, name, value) in enumerate(server_overrides)
    ]
    settings = replace(HOURLY_FLUSH_SETTINGS, batch_max=100)
    fleet = FleetDelivery(
        spark, target, settings, lambda: frame(spark, "setting_changes", changes)
    )
    with fleet.job(stream).start() as running_job:
        write_feed_rows(feed, 1, 2, 3)
        write_feed_rows(feed, 1, source_id="small")
        running_job.wait_until(
            lambda: fleet.backlog.servers.waiting().count() == 2, TIMEOUT_SECS
        )
        wait_for_stable_status(running_job, fleet, queue_depth=4, events_archived=0)
        write_feed_rows(feed, 2, source_id="small")
        wait_for_stable_status(running_job, fleet, queue_depth=0, events_archived=5)
        write_feed_rows(feed, 3, source_id="small")
        wait_for_stable_status(running_job, fleet, queue_depth=1, events_archived=5)
        write_feed_rows(feed, 1, source_id="hasty")
        wait_for_stable_status(running_job, fleet, queue_depth=0, events_archived=7)


def test_fleet_queue_depth_counts_only_servers_with_capture_enabled(
    spark, feed, stream, target
):
    enable_change = dict(
        change_id=1, changed_utime=0, setting_name="enabled", setting_value="ON"
    )
    changes_df = frame(spark, "setting_changes", [enable_change | {"source_id": "db"}])
    write_feed_rows(feed, 1, 2)
    write_feed_rows(feed, 3, source_id="switched off")
    assert (
        FleetDelivery(spark, target, None, lambda: changes_df)
        .job(stream)
        .status()
        .queue_depth
        == 2
    )


def test_failed_flush_terminates_shipper_with_stop_on_failure(
    spark, feed, stream, target
):
    write_feed_rows(feed, 1, 2, 3)
    failure_options = {"sinks": {NATIVE: FailingSink()}, "stop_on_failure": True}
    with ship(
        stream, target, HOURLY_FLUSH_SETTINGS, **failure_options
    ).start() as running_job:
        with pytest.raises(StreamingQueryException, match="the sink is down"):
            running_job.awaitTermination(TIMEOUT_SECS)
    assert not spark.streams.active


def test_flush_to_archive_runs_single_spark_job(spark, feed, target):
    for start_seq in range(0, 1_000, 250):
        write_feed_rows(feed, *range(start_seq, start_seq + 250))
    service = Delivery(spark, target, Settings(enabled=True))
    with counting_jobs(spark) as job_ids:
        service.flush(ingest_events(spark, str(feed)), Batch("test"))
    assert len(job_ids) == 1 and service.status().events_archived == 1_000


def test_expected_rejects_are_quarantined_alongside_event_write_exactly_once(
    spark, target
):
    service = Delivery(spark, target, Settings(enabled=True))

    def flush(batch_id, *ports):
        feed_df = make_feed_df(spark, [feed_row(batch_id, port=port) for port in ports])
        with counting_jobs(spark) as job_ids:
            service.flush(feed_df, Batch("test", batch_id))
        return len(job_ids)

    flush(0, 1, -1)
    with dying_before_commit("quarantine"):
        flush(1, 1, -1)
    assert not service.quarantine.leftover_folders()
    flush(1, 1, -1)
    flush(2, 1, -1)
    with patch.object(
        service.quarantine, "append", side_effect=AssertionError("written late")
    ):
        assert [flush(3, 1, -1), flush(4, 1), flush(5, 1)] == [2, 2, 1]
    assert values(service.quarantine.read(), "seq") == [0, 1, 2, 3]
    assert (
        service.archive.read().count() == 6
        and not service.quarantine.leftover_folders()
    )


def test_footer_validation_falls_back_to_hadoop_for_unmounted_paths(
    spark, feed, monkeypatch
):
    pq.write_table(
        arrow_table("statement_feed", [feed_row(1)]).drop_columns("port"), feed / "a"
    )
    monkeypatch.setattr(files, "_mounted", lambda spark, path: None)
    with pytest.raises(ValueError, match="missing column: port"):
        feed_files.validate_feed_files(ingest_events(spark, str(feed)))


def test_footer_validation_does_not_run_one_job_per_file(spark, feed):
    write_feed_rows(feed, 1)
    feed_df = ingest_events(spark, str(feed))
    for i in range(1, 10_000):
        os.link(feed / "0.parquet", feed / f"{i}.parquet")
    with counting_jobs(spark) as job_ids:
        feed_files.validate_feed_files(
            feed_df, [path.as_uri() for path in feed.iterdir()]
        )
    assert len(job_ids) <= 2
    invalid_table = arrow_table("statement_feed", [feed_row(2)]).drop_columns(
        "in_transaction"
    )
    pq.write_table(invalid_table, feed / "odd one.parquet")
    with pytest.raises(
        ValueError, match="odd one.parquet: missing column: in_transaction"
    ):
        feed_files.validate_feed_files(
            feed_df, [path.as_uri() for path in sorted(feed.iterdir())[-99:]]
        )


def test_rolling_feed_streams_only_changed_folders(spark, feed, target):
    def drain():
        with patch.object(
            RollingFeed, "stream", autospec=True, side_effect=original_stream
        ) as stream_spy:
            ship(RollingFeed(spark, str(feed)), target, HOURLY_FLUSH_SETTINGS).drain()
        return [call.args[1] for call in stream_spy.call_args_list]

    original_stream = RollingFeed.stream
    for day in (11, 12, 13):
        write_feed_rows(feed / f"2025-04-{day}", day)
    assert drain() == ["2025-04-11", "2025-04-12", "2025-04-13"]
    assert drain() == []
    write_feed_rows(feed / "2025-04-12", 1)
    os.utime(feed / "2025-04-12" / "1.parquet", (1, 1))
    shutil.rmtree(feed / "2025-04-11")
    assert drain() == ["2025-04-12"]
    stored_times = values(Delivery(spark, target).archive.read(), "event_time")
    assert stored_times == [NOON + seq for seq in (1, 11, 12, 13)]


def test_rolling_feed_resumes_interrupted_folder_before_older_folder(
    spark, feed, target
):
    write_feed_rows(feed / "b", 1)
    with dying_before_commit("ledger", error=OSError):
        ship(RollingFeed(spark, str(feed)), target, HOURLY_FLUSH_SETTINGS).drain()
    write_feed_rows(feed / "a", 2, 3)
    shipper = ship(RollingFeed(spark, str(feed)), target)
    shipper.drain()
    assert values(shipper.service.archive.read(), "event_time") == [
        NOON + 1,
        NOON + 2,
        NOON + 3,
    ]
    assert values(shipper.service.ledger.read(), "archived") == [1, 2]


def test_running_shipper_rolls_over_to_new_folders_and_ingests_late_files(
    spark, feed, target
):
    rolling_feed = RollingFeed(spark, str(feed), open_folders=1, sweep_secs=0.5)
    shipper = ship(rolling_feed, target, replace(HOURLY_FLUSH_SETTINGS, batch_max=2))
    with shipper.start() as running_job:
        write_feed_rows(feed / "day=1", 1)
        wait_for_stable_status(running_job, shipper, queue_depth=1)
        write_feed_rows(feed / "day=2", 2)
        wait_for_stable_status(running_job, shipper, events_archived=2)
        write_feed_rows(feed / "day=3", 3)
        wait_for_stable_status(running_job, shipper, queue_depth=1)
        write_feed_rows(feed / "day=1", 4)
        wait_for_stable_status(running_job, shipper, events_archived=4, queue_depth=0)
        shipper.set(flush_interval_ms=100)
        running_job.processAllAvailable()
        running_job.wait_until(lambda: len(spark.streams.active) == 2, TIMEOUT_SECS)
    assert shipper.service.archive.read().count() == 4 and not spark.streams.active
