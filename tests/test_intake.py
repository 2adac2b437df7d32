"""Test that ingestion loses no feed rows with late files or slow or large backlogs."""

import json
import os
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from querytrail.functions.clock import SECOND
from querytrail.settings import HTTP, NATIVE, Settings, SettingsFile
from querytrail.sources import stored_table
from querytrail.sources.stored_table import Batch
from querytrail.sources.tables import ingest_events
from querytrail.sources.task_io import Response
from querytrail.streaming.delivery import Delivery
from querytrail.streaming.sinks import FailingSink
from tests.builders import (
    NOON,
    arrow_table,
    make_feed_df,
    feed_row,
    write_stream_file,
    values,
)

ON = Settings(enabled=True, queue_capacity=1_000, sink_url="http://store.example")


@pytest.fixture
def feed(tmp_path):
    return tmp_path / "feed folder"


@pytest.fixture
def drain(spark, tmp_path, feed):
    """Provide a function that starts a new service, drains the feed and returns the service."""

    def drain_feed(settings=ON, max_batch_bytes=None, **options):
        service = Delivery(spark, str(tmp_path / "target"), settings, **options)
        service.job(
            ingest_events(spark, str(feed), "parquet", True, max_batch_bytes)
        ).drain()
        return service

    return drain_feed


def test_archives_old_file_arriving_after_newer_files(feed, drain):
    write_stream_file(feed, "statement_feed", [feed_row(1)])
    drain()
    write_stream_file(feed, "statement_feed", [feed_row(2), feed_row(3)])
    os.utime(feed / "1.parquet", (1, 1))
    assert drain().archive.read().count() == 3


def test_disabling_capture_keeps_earlier_arrivals(tmp_path, feed, drain):
    def write_settings(enabled, seconds):
        path = tmp_path / "settings.json"
        path.write_text(json.dumps({"enabled": enabled}))
        os.utime(path, (0, NOON // SECOND + seconds))
        return SettingsFile(str(path))

    def write_arrivals(*seconds):
        rows = [
            feed_row(second, arrival_utime=NOON + second * SECOND) for second in seconds
        ]
        write_stream_file(feed, "statement_feed", rows)

    write_arrivals(1)
    drain(write_settings(True, 0))
    write_arrivals(9, 10)
    drain(write_settings(False, 10))
    write_arrivals(8, 19, 20)
    service = drain(write_settings(True, 20))
    assert values(service.archive.read(), "event_time") == [
        NOON + n for n in (1, 8, 9, 20)
    ]
    assert values(service.ledger.read(), "skipped") == [0, 1, 1]


def test_load_shedding_keeps_slow_backlog_and_caps_burst_across_batches(feed, drain):
    slow_rows = [
        feed_row(seq, arrival_utime=NOON - seq * SECOND) for seq in range(1, 3_001)
    ]
    for rows in (
        slow_rows,
        [feed_row(seq) for seq in range(5_000, 5_600)],
        [feed_row(4_000)] * 600,
    ):
        write_stream_file(feed, "statement_feed", rows)
        service = drain(shed=True)
    ledger_df = service.ledger.read().orderBy("batch_key").select("archived", "dropped")
    assert ledger_df.collect() == [(3_000, 0), (600, 0), (400, 200)]


@pytest.mark.parametrize("column", ["query", "no_index_used", "port"])
def test_schema_mismatch_error_names_column(spark, tmp_path, feed, drain, column):
    write_stream_file(feed, "statement_feed", [feed_row(1)])
    table = arrow_table("statement_feed", [feed_row(2)]).rename_columns(
        {column: "other"}
    )
    if column == "port":
        table = table.append_column(column, pa.array(["80"]))
    pq.write_table(table, feed / "odd [1].parquet")
    with pytest.raises(StreamingQueryException, match=column):
        drain()
    assert Delivery(spark, str(tmp_path / "target")).archive.read().isEmpty()


def test_backlog_is_read_once_in_bounded_batches(spark, tmp_path, feed):
    for _ in range(3):
        write_stream_file(
            feed,
            "statement_feed",
            [feed_row(seq) for seq in range(99)] + [feed_row(0, port=-1)],
        )
    service = Delivery(spark, str(tmp_path / "target"), ON)
    shipper = service.job(
        ingest_events(spark, str(feed), streaming=True, max_batch_bytes=1)
    )
    query = shipper.flushing_job().start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [100] * 3
    assert values(service.ledger.read(), "archived") == [99] * 3


def test_interrupted_batch_resumes_with_original_flush_limit(spark, tmp_path):
    feed_df = make_feed_df(spark, [feed_row(seq % 6) for seq in range(10)])
    target = str(tmp_path)
    failure_options = {"sinks": {NATIVE: FailingSink()}, "stop_on_failure": True}
    with pytest.raises(RuntimeError, match="the sink is down"):
        Delivery(spark, target, ON, flush_limit=4, **failure_options).flush(
            feed_df, Batch("test")
        )
    for limit in (3, 2):
        service = Delivery(spark, target, ON, flush_limit=limit)
        service.flush(feed_df, Batch("test"))
    assert values(service.ledger.read(), "captured") == [2, 4, 4]
    assert values(service.pending.read(), "event_time") == [
        NOON,
        NOON,
        NOON + 1,
        NOON + 1,
    ]
    service.redeliver()
    assert values(service.archive.read(), "event_time") == values(
        feed_df, "query_start_utime"
    )


def test_repeated_flushes_keep_folder_and_file_counts_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_FROM_FOLDERS", 3)
    settings_iter = iter([ON, replace(ON, transport=HTTP)] * 7)
    service = Delivery(
        spark,
        str(tmp_path),
        settings_iter.__next__,
        sender=lambda request: Response(200),
    )
    for batch_id in range(14):
        feed_df = make_feed_df(spark, [feed_row(batch_id), feed_row(0, port=-1)])
        service.flush(feed_df, Batch("test", batch_id))
    assert values(service.columnar.archive().read(), "event_time") == [
        *range(NOON, NOON + 14, 2)
    ]
    assert service.http.receipts().count() == 7
    assert service.ledger.read().count() == service.quarantine.read().count() == 14
    for table_dir in ("archive/default/events_raw", "receipts", "ledger", "quarantine"):
        assert len(list((tmp_path / table_dir).glob("write_id=*"))) <= 3
    assert not list((tmp_path / "decisions").iterdir())
