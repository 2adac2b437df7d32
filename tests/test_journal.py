"""Test that toggling capture applies from the time of the change, whenever the service runs."""

import json
import os

import pytest

from querytrail.functions.clock import SECOND
from querytrail.settings import Settings, SettingsFile
from querytrail.streaming.delivery import Delivery
from tests.builders import NOON, make_feed_df, feed_row, values


class TargetHarness:
    """Test harness for one delivery target, with a fake clock in seconds since noon."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.now = 0

    def at(self, offset_seconds, settings=None):
        """Set the clock to the given offset and return a new service instance."""
        self.now = offset_seconds
        target = str(self.folder / "target")
        return Delivery(
            self.spark, target, settings, clock=lambda: NOON + self.now * SECOND
        )

    def saved(self, offset_seconds, **settings):
        """Write and return the settings file, with its modification time at the given offset."""
        path = self.folder / "settings.json"
        path.write_text(json.dumps(settings))
        os.utime(path, (0, NOON // SECOND + offset_seconds))
        return SettingsFile(str(path))

    def archived_of(self, service, *arrival_offsets):
        """Flush rows arriving at the given offsets and return the offsets of all archived rows."""
        times = [NOON + round(offset * SECOND) for offset in arrival_offsets]
        rows = [
            feed_row(0, arrival_utime=time, query_start_utime=time) for time in times
        ]
        service.flush(make_feed_df(self.spark, rows), service.ledger.next_batch("test"))
        return [
            (time - NOON) / SECOND
            for time in values(service.archive.read(), "event_time")
        ]


@pytest.fixture
def site(spark, tmp_path):
    return TargetHarness(spark, tmp_path)


def test_applies_capture_toggles_made_while_service_is_stopped(site):
    site.at(10).settings.set(enabled=True)
    site.at(15).settings.set(batch_max=7, enabled=True)
    site.at(20).settings.set(enabled=False)
    service = site.at(99)
    assert site.archived_of(service, 9.999999, 10, 14, 19.999999, 20) == [
        10,
        14,
        19.999999,
    ]
    assert service.ledger.read().select("fed", "skipped", "archived").collect() == [
        (5, 2, 3)
    ]
    assert [row[1:] for row in service.settings.changes().collect()] == [
        (NOON + 10 * SECOND, "enabled", "ON"),
        (NOON + 15 * SECOND, "batch_max", "7"),
        (NOON + 20 * SECOND, "enabled", "OFF"),
    ]


def test_unrelated_settings_file_edit_loses_no_events(site):
    assert site.archived_of(site.at(5, site.saved(0, enabled=False)), 1) == []
    site.saved(10, enabled=True)
    service = site.at(30, site.saved(20, enabled=True, batch_max=7))
    assert site.archived_of(service, 4, 11, 12, 13) == [11, 12, 13]


def test_callable_settings_lose_no_events(site):
    config = {"enabled": False}
    service = site.at(5, lambda: Settings(**config))
    assert site.archived_of(service, 1) == []
    site.now, config["enabled"] = 20, True
    assert site.archived_of(service, 4, 11) == [11]
    site.now, config["enabled"] = 30, False
    assert site.archived_of(service, 25, 31) == [11, 25]


def test_restart_with_same_settings_preserves_runtime_changes(site):
    initial_settings = Settings(enabled=True)
    site.at(0, initial_settings).settings()
    site.at(10).settings.set(enabled=False, compression=2)
    assert site.at(20, initial_settings).settings() == Settings(compression=2)
    service = site.at(30, Settings(enabled=True, compression=0))
    assert service.settings() == Settings(compression=0)
    assert site.archived_of(service, -5, 9, 10, 31) == [-5, 9]


@pytest.mark.parametrize(
    "wrong",
    [
        {"batch_max": 0},
        {"flush_interval_ms": 3_600_001},
        {"transport": "ftp"},
        {"typo": 1},
    ],
)
def test_invalid_update_leaves_settings_unchanged(site, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        site.at(0).settings.set(enabled=True, **wrong)
    assert site.at(1).settings() == Settings()


def test_clock_rollback_does_not_reorder_changes(site):
    site.at(10).settings.set(enabled=True)
    site.at(5).settings.set(enabled=False)
    change_time = NOON + 10 * SECOND
    assert site.at(20).settings.switches() == [
        (0, False),
        (change_time, True),
        (change_time, False),
    ]


def test_password_is_used_but_never_persisted(site, tmp_path):
    # Both passwords are made up for this test.
    journal = site.at(0, Settings(sink_password="tulip")).settings
    assert journal().sink_password == "tulip"
    journal.set(sink_password="lotus", batch_max=7)
    assert journal() == Settings(sink_password="lotus", batch_max=7)
    stored_text = "".join(
        path.read_text() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert (
        "batch_max" in stored_text
        and "tulip" not in stored_text
        and "lotus" not in stored_text
    )
