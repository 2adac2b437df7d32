"""Tests for purging every store that holds query text. The password used here is made up."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from querytrail.cli import main
from querytrail.functions.clock import DAY
from querytrail.functions.wire import with_json_line
from querytrail.operators.conform import get_valid_events
from querytrail.operators.posts import Inbox
from querytrail.operators.purge import PurgeReport, purge, count_rows_on_disk
from querytrail.settings import Settings
from querytrail.sources import files
from querytrail.sources.outbox import Outbox, open_requests_table, spooled_bodies
from querytrail.sources.stored_table import Batch
from querytrail.sources.task_io import Response, SpoolSender
from querytrail.streaming.delivery import Delivery
from tests.builders import NOON, make_feed_df, feed_row, frame, local_files
from tests.faults import dying_before_commit

AS_OF = datetime(2025, 4, 15)
QUERIES_BY_TIME = {NOON - 100 * DAY: "ancient", NOON: "SET PASSWORD = 'tulip'"}


@pytest.fixture
def stores(spark, tmp_path):
    """Return an archive, pending table, quarantine and inbox, each seeded with both queries."""
    rows = [
        feed_row(1, arrival_utime=time, query_start_utime=time, query=query, port=port)
        for time, query in QUERIES_BY_TIME.items()
        for port in (0, -1)
    ]
    for batch_id, host in enumerate(("localhost", "")):
        service = Delivery(spark, str(tmp_path), Settings(enabled=True, sink_host=host))
        service.flush(make_feed_df(spark, rows), Batch("test", batch_id))
    lines = {
        time: json.dumps({"event_time": time, "query": query})
        for time, query in QUERIES_BY_TIME.items()
    }
    posts = [
        {"request_id": time, "received_at": time, "body": f"{lines[time]}\n{query}"}
        for time, query in QUERIES_BY_TIME.items()
    ]
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    inbox.take_in(frame(spark, "http_posts", posts))
    return [service.archive, service.pending, service.quarantine, inbox]


def leaks(paths):
    contents = {path: str(pq.ParquetFile(path).read().to_pylist()) for path in paths}
    return [
        path for path, text in contents.items() if "tulip" in text or "ancient" in text
    ]


def test_purge_removes_expired_rows_and_secrets_but_keeps_unrelated_files(
    tmp_path, stores
):
    unrelated_files = [
        path.with_name("notes.txt") for path in local_files(stores[0].read())
    ]
    for path in [*unrelated_files, tmp_path / "inbox" / "notes.txt"]:
        path.write_text("not the store's")
    with dying_before_commit("pending"):
        purge(stores[1], AS_OF)

    reports = [purge(store, AS_OF) for store in stores]
    assert all(report.finished and report.bytes_freed > 0 for report in reports)
    assert not leaks(tmp_path.rglob("*.parquet"))
    assert len(list(tmp_path.rglob("notes.txt"))) == len(unrelated_files) + 1
    assert [count_rows_on_disk(store).first().masked for store in stores] == [
        1,
        1,
        2,
        2,
    ]
    assert [purge(store, AS_OF) for store in stores] == [PurgeReport(0, [])] * 4


def test_purge_reports_files_from_previous_run_and_exits_unfinished(
    spark, tmp_path, stores, monkeypatch, capsys
):
    monkeypatch.setattr(files, "_made_in_this_run", set())
    previous_run_files = leaks(tmp_path.rglob("*.parquet"))
    with pytest.raises(SystemExit, match="unfinished"):
        main(
            [
                "purge",
                str(tmp_path),
                "--inbox",
                str(tmp_path / "inbox"),
                "--as-of",
                str(AS_OF),
            ]
        )
    assert not leaks(path for store in stores for path in local_files(store.read()))
    assert sorted(leaks(tmp_path.rglob("*.parquet"))) == sorted(previous_run_files)
    output_lines = capsys.readouterr().out.splitlines()
    assert {
        files.qualify_path(spark, str(path.parent)) for path in previous_run_files
    } <= set(output_lines)


def test_outbox_redelivers_only_retained_and_masked_events_after_purge(spark, tmp_path):
    outbox_dir = str(tmp_path / "outbox")
    settings = Settings(sink_url="http://a.example", batch_max=2)
    suffix = ' /* \\b \b \x1f é ,"user": } */,'
    expired = {"query": "ancient", "query_start_utime": NOON - 100 * DAY}
    row_overrides = [
        expired,
        expired,
        expired,
        {"query": QUERIES_BY_TIME[NOON] + suffix},
        {"query": suffix},
    ]
    rows = [feed_row(seq, **overrides) for seq, overrides in enumerate(row_overrides)]
    rows.append(feed_row(9, query=QUERIES_BY_TIME[NOON], port=-1))
    failing_outbox = Outbox(spark, outbox_dir, settings, lambda request: Response(503))
    failing_outbox.post(make_feed_df(spark, rows), Batch("test"))

    main(
        [
            "purge",
            str(tmp_path / "target"),
            "--outbox",
            outbox_dir,
            "--as-of",
            str(AS_OF),
        ]
    )
    assert not leaks(tmp_path.rglob("*.parquet"))
    assert purge(open_requests_table(spark, outbox_dir), AS_OF) == PurgeReport(0, [])

    sender = SpoolSender(files.create_folder(spark, (tmp_path / "spool").as_uri()))
    outbox = Outbox(spark, outbox_dir, settings, sender)
    outbox.redeliver()
    spooled_df = spooled_bodies(spark, sender)
    masked_query = "SET PASSWORD = <secret>" + suffix
    assert sorted(
        outbox.account(spooled_df).select("seq", "outcome", "query").collect()
    ) == [
        *[(seq, "expired", None) for seq in range(3)],
        (3, "redelivered", masked_query),
        (4, "redelivered", suffix),
    ]
    assert [row.lines for row in outbox.receipts().filter("ok").collect()] == [1, 1]
    expected_df = with_json_line(
        get_valid_events(make_feed_df(spark, [feed_row(3, query=masked_query)]))
    )
    assert f"\n{expected_df.first().line}\n" in [
        row.body for row in spooled_df.collect()
    ]
