"""Test the CLI end to end, from shipping a feed to maintaining its archive."""

import json

import pytest

from querytrail.cli import JOBS, main
from querytrail.functions.clock import now_utime
from querytrail.sources.archive import Archive
from tests.builders import feed_row, write_stream_file


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_event_lifecycle_from_ingestion_to_expiry(spark, tmp_path, run):
    feed_dir, target_dir, settings_path = (
        tmp_path / name for name in ("feed", "target", "settings.json")
    )
    archive_dir = target_dir / "archive" / "default" / "events_raw"

    write_stream_file(
        feed_dir, "statement_feed", [feed_row(1, query="SELECT 'marker'")]
    )
    settings_path.write_text(json.dumps({"enabled": True, "sink_host": ""}))
    run("ship", feed_dir, target_dir, settings_path, "--drain")
    assert "|queue_depth|1|" in run("status", target_dir)

    settings_path.write_text(json.dumps({"enabled": True}))
    run("redeliver", target_dir, settings_path)
    assert "|events_archived|1|" in run("status", target_dir)
    assert "SELECT'marker'" in run(
        "find", archive_dir, "%marker%", "--start", "2025-04-14"
    )

    run("maintain", archive_dir, "--as-of", "2025-08-01")
    assert Archive(spark, str(archive_dir)).read().isEmpty()


def test_toggle_capture_and_migrate_archive(tmp_path, run):
    feed_dir = tmp_path / "feed"
    target_dir = tmp_path / "target"
    archive_dir = target_dir / "archive" / "default" / "events_raw"
    feed_dir.mkdir()
    for seq, change in enumerate(
        ["enabled=off", "enabled=ON", "batch_max=5", "enabled=OFF"]
    ):
        assert change.lower() in run("set", target_dir, change).lower()
        write_stream_file(
            feed_dir / "2025-04-14",
            "statement_feed",
            [feed_row(seq, arrival_utime=now_utime())],
        )
    with pytest.raises(SystemExit, match="batch_max"):
        run("set", target_dir, "batch_max=many")
    assert "|batch_max|5|" in run("history", target_dir)

    run("ship", feed_dir, target_dir, "--rolling", "--drain")
    assert "|events_archived|2|" in run("status", target_dir, "--per-server")
    assert "period='month'" in run(
        "migrate", archive_dir, "--period", "month", "--order-by", "user"
    )
    run("merge", archive_dir)
    assert "|2025-04-01|live|NULL|lz4|2|" in run("inventory", archive_dir)


def test_exports_job_result_to_parquet(spark, awkward_dir, tmp_path):
    main(["run", "resent_posts", awkward_dir, "--parquet", str(tmp_path / "out")])
    exported_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(exported_df.collect()) == sorted(
        JOBS["resent_posts"](spark, awkward_dir).collect()
    )
