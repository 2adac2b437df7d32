"""Tests for compaction and aging running concurrently with a streaming job's flushes."""

from threading import Event
from types import SimpleNamespace

import pytest

from querytrail.functions.clock import DAY, HOUR, from_utime
from querytrail.operators.maintenance import list_recent_partitions
from querytrail.settings import Settings
from querytrail.sources import catalog, stored_table
from querytrail.sources.archive import Archive
from querytrail.sources.layout import Layout
from querytrail.sources.stored_table import Batch
from querytrail.sources.tables import ingest_events
from querytrail.streaming import upkeep
from querytrail.streaming.delivery import Delivery
from querytrail.streaming.fleet import FleetDelivery
from tests.builders import (
    NOON,
    event_row,
    make_events_df,
    make_feed_df,
    feed_row,
    frame,
    write_stream_file,
    values,
)

IMMEDIATE_FLUSH_SETTINGS = Settings(enabled=True, batch_max=1)
TIMEOUT_SECS = 120
TODAY = "2025-04-14"


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_FROM_FOLDERS", 3)


@pytest.fixture
def clock():
    return SimpleNamespace(now=NOON)


@pytest.fixture
def service(spark, tmp_path, clock):
    return Delivery(
        spark,
        str(tmp_path / "target"),
        IMMEDIATE_FLUSH_SETTINGS,
        clock=lambda: clock.now,
    )


@pytest.fixture
def shipper(spark, tmp_path, service):
    (tmp_path / "feed").mkdir()
    return service.job(ingest_events(spark, str(tmp_path / "feed"), streaming=True))


@pytest.fixture
def deliver(tmp_path, service):
    """Return a helper that writes events one at a time and waits for each to be flushed."""

    def deliver_events(query, count):
        for _ in range(count):
            seq = service.status().events_archived
            write_stream_file(tmp_path / "feed", "statement_feed", [feed_row(seq)])
            query.wait_until(
                lambda: service.status().events_archived > seq, TIMEOUT_SECS
            )

    return deliver_events


def patch_to_block(monkeypatch, target, name):
    """Patch a function to block until released, and return the (entered, released) events."""
    entered = Event()
    released = Event()
    original_func = getattr(target, name)

    def blocking_wrapper(*args):
        entered.set()
        assert released.wait(TIMEOUT_SECS)
        return original_func(*args)

    monkeypatch.setattr(target, name, blocking_wrapper)
    return entered, released


def append_events_days_ago(archive, *days_ago):
    archive.append_events(
        make_events_df(
            archive.spark, [event_row(NOON - days * DAY) for days in days_ago]
        )
    )


def test_flushes_continue_during_compaction(service, shipper, deliver, monkeypatch):
    entered, released = patch_to_block(monkeypatch, Archive, "restage")
    with shipper.start() as query:
        deliver(query, 3)
        query.wait_until(entered.is_set, TIMEOUT_SECS)
        deliver(query, 1)
        assert len(service.archive.folders()) == 4
        released.set()
        query.processAllAvailable()
        assert (
            len(service.archive.folders()) == 2
            and not service.archive.leftover_folders()
        )
    assert values(service.archive.read(), "event_time") == [
        NOON + seq for seq in range(4)
    ]
    assert values(service.ledger.read(), "archived") == [1] * 4
    assert len(service.ledger.folders()) < 4


def test_failed_compaction_stops_job_and_later_flushes_compact_synchronously(
    spark, service, shipper
):
    with shipper.start() as query:
        query.processAllAvailable()
        service.upkeep.merge("broken", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            query.awaitTermination(TIMEOUT_SECS)
    assert not spark.streams.active
    for seq in range(3):
        service.flush(make_feed_df(spark, [feed_row(seq)]), Batch("by hand", seq))
    assert len(service.archive.folders()) == 1


def test_scheduled_aging_reclaims_disk_space(service, shipper, deliver, clock):
    archive = service.archive
    append_events_days_ago(archive, 91, 89)
    with shipper.start(age_every_secs=3_600) as query:
        deliver(query, 1)
        query.processAllAvailable()
        assert values(archive.read(), "event_time") == [NOON - 89 * DAY, NOON]
        assert sorted(archive.folders().values()) == ["lz4", "zstd level 8"]

        append_events_days_ago(archive, 95)
        clock.now += HOUR - 1
        query.processAllAvailable()
        assert len(archive.partitions()) == 3

        clock.now += 2 * DAY
        query.processAllAvailable()
    assert archive.partitions() == [TODAY] and list(archive.folders().values()) == [
        "zstd level 8"
    ]
    assert archive.folders_on_disk() == list(archive.folders())


def test_fleet_delivery_ages_catalog_sink_table(spark, tmp_path, clock):
    database, table_name = catalog.create_scratch_archive(spark, grace_secs=0)
    rows = [feed_row(days, query_start_utime=NOON - days * DAY) for days in (0, 5, 89)]
    write_stream_file(tmp_path / "feed", "statement_feed", rows)
    settings = Settings(enabled=True, sink_database=database)
    target_path = str(tmp_path / "target")
    changes_df = frame(spark, "setting_changes", [])
    fleet = FleetDelivery(
        spark,
        target_path,
        settings,
        lambda: changes_df,
        catalog=True,
        clock=lambda: clock.now,
    )
    feed_df = ingest_events(spark, str(tmp_path / "feed"), streaming=True)
    with fleet.job(feed_df).start(age_every_secs=3_600) as query:
        query.processAllAvailable()
        clock.now += DAY
        query.processAllAvailable()
    assert values(spark.table(table_name), "event_time") == [NOON - 5 * DAY, NOON]
    assert sorted(fleet.archive.folders().values()) == ["lz4", "zstd level 8"]
    assert not fleet.archive.leftover_folders()


def test_aging_is_disabled_by_default_and_requires_positive_interval(service, shipper):
    append_events_days_ago(service.archive, 500)
    with shipper.start() as query:
        query.processAllAvailable()
    assert list(service.archive.folders().values()) == ["lz4"]
    with pytest.raises(ValueError, match="positive"):
        shipper.start(age_every_secs=0)


def test_compaction_skips_partitions_being_aged(service, shipper, deliver, monkeypatch):
    archive = service.archive
    for _ in range(3):
        append_events_days_ago(archive, 5)
    old_folders = archive.folders()
    entered, released = patch_to_block(monkeypatch, upkeep, "recompress_aged")
    with shipper.start(age_every_secs=3_600) as query:
        query.wait_until(entered.is_set, TIMEOUT_SECS)
        deliver(query, 3)
        query.wait_until(lambda: len(archive.folders([TODAY])) == 1, TIMEOUT_SECS)
        assert old_folders.items() <= archive.folders().items()
        released.set()
        query.processAllAvailable()
    assert len(archive.folders()) == 2 and archive.read().count() == 6


def test_corrupt_archive_does_not_block_aging_of_other_archives(
    service, shipper, tmp_path, caplog
):
    corrupt_archive, healthy_archive = (
        service.columnar.archive(Settings(sink_table=name)) for name in "za"
    )
    append_events_days_ago(corrupt_archive, 5)
    append_events_days_ago(healthy_archive, 100)
    # Simulate corruption by overwriting a Parquet file with invalid bytes.
    next(tmp_path.glob("target/archive/default/z/**/part-*")).write_bytes(b"no parquet")
    with shipper.start(age_every_secs=3_600) as query:
        query.processAllAvailable()
        assert query.isActive
    assert not healthy_archive.folders() and len(corrupt_archive.folders()) == 1
    assert f"{corrupt_archive.path} was not aged" in caplog.text


def test_expired_files_are_deleted_by_first_aging_run_after_grace_period(
    service, monkeypatch
):
    archive = service.archive
    archive.set_properties(grace_secs=600)
    append_events_days_ago(archive, 100)
    service.upkeep.age(archive, from_utime(NOON))
    assert not archive.folders() and archive.leftover_folders()
    after_grace_utime = stored_table.now_utime() + HOUR
    monkeypatch.setattr(stored_table, "now_utime", lambda: after_grace_utime)
    service.upkeep.age(archive, from_utime(NOON))
    assert not archive.leftover_folders()


def test_recent_partitions_exclude_partition_containing_retention_cutoff(service):
    archive = service.archive
    archive.commit_layout(Layout(retention_days=2, recompress_after_days=9), {}, [])
    append_events_days_ago(archive, 0, 1, 2, 3)
    assert list_recent_partitions(archive, from_utime(NOON)) == ["2025-04-13", TODAY]
