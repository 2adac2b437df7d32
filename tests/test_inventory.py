"""Test that the daily retention job lists files on disk and omits those their owner deleted."""

import shutil
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

from querytrail.functions.clock import DAY, SECOND
from querytrail.operators.inventory import (
    read_inventory,
    reclaimable_bytes,
    get_superseded_files,
    refresh_inventory,
)
from querytrail.operators.maintenance import maintain
from querytrail.operators.purge import purge
from querytrail.plans import expected_sql, storage
from querytrail.sources import files
from querytrail.sources.archive import Archive
from tests.builders import (
    NOON,
    event_row,
    make_events_df,
    feed_row,
    write_stream_file,
    local_files,
    values,
)
from tests.comparison import assert_matches_sql

AS_OF = datetime(2025, 4, 14, 12)
RETENTION_CUTOFF = NOON - 90 * DAY


@pytest.fixture(scope="module")
def shipped_by_another_process(tmp_path_factory):
    """Build an archive with expired, partially expired, aged and current daily partitions."""
    root = tmp_path_factory.mktemp("earlier")
    times = [
        RETENTION_CUTOFF - DAY,
        RETENTION_CUTOFF,
        RETENTION_CUTOFF + SECOND,
        NOON - 5 * DAY,
        NOON - 5 * DAY,
    ]
    rows = [feed_row(1, query_start_utime=time) for time in times]
    # The password is made up for this test.
    write_stream_file(
        root / "feed",
        "statement_feed",
        [*rows, feed_row(2, query="SET PASSWORD = 'tulip'")],
    )
    (root / "settings.json").write_text('{"enabled": true}')
    cli_args = [
        "ship",
        root / "feed",
        root / "target",
        root / "settings.json",
        "--drain",
    ]
    subprocess.run(
        [sys.executable, "-m", "querytrail", *cli_args], check=True, timeout=300
    )
    return root / "target" / "archive" / "default" / "events_raw"


@pytest.fixture
def archive(spark, tmp_path, shipped_by_another_process):
    return Archive(
        spark, str(shutil.copytree(shipped_by_another_process, tmp_path / "with space"))
    )


def list_parquet_files(folder):
    return sorted(Path(folder).rglob("*.parquet"))


def get_inventory_paths(inventory_df):
    return [Path(path.removeprefix("file:")) for path in values(inventory_df, "path")]


def test_later_process_records_file_states_without_deleting_files(
    spark, tmp_path, archive
):
    original_files = list_parquet_files(tmp_path)
    maintain(archive, AS_OF)
    inventory_df = read_inventory(spark, archive.path)
    assert sorted(
        inventory_df.selectExpr("string(day)", "state", "codec", "events").collect()
    ) == [
        ("2025-01-13", "expired", "lz4", 1),
        ("2025-01-14", "expired", "lz4", 2),
        ("2025-01-14", "live", "zstd", 1),
        ("2025-04-09", "live", "zstd", 2),
        ("2025-04-09", "recompressed", "lz4", 2),
        ("2025-04-14", "live", "lz4", 1),
    ]
    assert get_inventory_paths(inventory_df.filter("state = 'live'")) == local_files(
        archive.read()
    )
    assert get_inventory_paths(get_superseded_files(inventory_df)) == original_files[:3]
    assert reclaimable_bytes(inventory_df) == sum(
        path.stat().st_size for path in original_files[:3]
    )


def test_maintenance_is_idempotent(tmp_path, archive, monkeypatch):
    first_run_df = maintain(archive, AS_OF)
    first_run_files = list_parquet_files(tmp_path)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    assert sorted(maintain(archive, AS_OF).collect()) == sorted(first_run_df.collect())
    assert list_parquet_files(tmp_path) == first_run_files


def test_purge_finishes_after_superseded_files_are_deleted(archive):
    assert not purge(archive, AS_OF).finished
    inventory_df = refresh_inventory(archive)
    assert values(get_superseded_files(inventory_df), "state") == [
        "expired",
        "expired",
        "masked",
    ]
    for path in get_inventory_paths(get_superseded_files(inventory_df)):
        path.unlink()
    assert (
        set(values(refresh_inventory(archive), "state")) == {"live"}
        and not archive.retired_folders()
    )
    assert purge(archive, AS_OF).finished and archive.read().count() == 4


def test_unmanaged_and_uncommitted_files_are_not_marked_superseded(
    spark, tmp_path, archive
):
    expired_file = list_parquet_files(tmp_path)[0]
    for name in ("notes.parquet", "part-mine.parquet", f"{expired_file.name}.bak"):
        shutil.copy(expired_file, expired_file.with_name(name))
    shutil.copytree(expired_file.parent, tmp_path / "with space" / "saved")
    archive.stage_events(
        make_events_df(spark, [event_row(RETENTION_CUTOFF - DAY)]), archive.layout
    )
    inventory_df = maintain(archive, AS_OF).filter("day = '2025-01-13'")
    assert values(inventory_df, "state") == ["expired", "uncommitted"]
    assert get_inventory_paths(get_superseded_files(inventory_df)) == [expired_file]


def test_missing_archive_has_empty_inventory(spark, tmp_path):
    inventory_df = maintain(Archive(spark, str(tmp_path / "absent")), AS_OF)
    assert inventory_df.isEmpty() and reclaimable_bytes(inventory_df) == 0


def test_inventory_job_matches_sql(spark, awkward_dir):
    runs_df = storage.inventory_archive_files(spark, awkward_dir)
    assert runs_df.filter("files < 1 OR stored_bytes < 1").isEmpty()
    assert runs_df.drop("run_no").distinct().count() * 2 == runs_df.count()
    sql = expected_sql("files_after_maintenance")
    assert_matches_sql(runs_df.drop("files", "stored_bytes"), sql, awkward_dir)
