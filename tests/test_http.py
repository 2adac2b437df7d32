"""Test HTTP transport requests, receipts and failures. No test opens a connection.

All addresses and passwords are dummy values.
"""

import base64
import json
import time
from collections import Counter
from dataclasses import replace
from unittest.mock import patch
from urllib.parse import unquote

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from querytrail.plans import expected_sql, shipping
from querytrail.settings import Settings
from querytrail.sources import task_io
from querytrail.sources.http import post_json_batches
from querytrail.sources.outbox import Outbox, build_numbered_requests, spooled_bodies
from querytrail.sources.stored_table import Batch
from querytrail.sources.task_io import Response, Request
from tests.builders import (
    event_row,
    make_events_df,
    make_feed_df,
    feed_row,
    write_stream_file,
    values,
)
from tests.comparison import assert_matches_sql

SETTINGS = Settings(sink_user="shipper", sink_password="tulip-42", batch_max=10)


def post(spark, sender, events=1, address="http://store.example", settings=SETTINGS):
    events_df = make_events_df(spark, [event_row()] * events).coalesce(1)
    routed_df = events_df.withColumns(
        {"batch_key": F.lit("b"), "address": F.lit(address)}
    )
    records = post_json_batches(routed_df, settings, sender).collect()
    receipts = [record for record in records if record.record == task_io.RECEIPT]
    return receipts, [
        record.line for record in records if record.record == task_io.UNSENT
    ]


def test_url_contains_insert_statement():
    url = task_io.build_insert_url("http://a/", "", "t1")
    assert url == "http://a/?query=INSERT%20INTO%20default.t1%20FORMAT%20JSONEachRow"
    decoded_url = unquote(task_io.build_insert_url("http://a", "a b", "c`; d"))
    assert decoded_url.endswith("INTO `a b`.`c\\`; d` FORMAT JSONEachRow")


def test_requests_respect_batch_max_and_identical_bodies_get_unique_keys(spark):
    receipts, unsent = post(spark, lambda request: Response(204), events=25)
    assert [(receipt.lines, receipt.ok) for receipt in receipts] == [
        (n, True) for n in (10, 10, 5)
    ]
    assert len({receipt.request_key for receipt in receipts}) == 3 and not unsent


def test_empty_batch_sends_no_requests(spark):
    assert post(spark, lambda request: Response(500), events=0) == ([], [])


@pytest.mark.parametrize("status", [199, 301, 500])
def test_non_2xx_status_fails_request(spark, status):
    (receipt,), unsent = post(spark, lambda request: Response(status, "no"), events=2)
    assert (receipt.ok, receipt.error, len(unsent)) == (False, f"status {status} no", 2)


def test_empty_url_fails_request(spark):
    (receipt,), _ = post(spark, lambda request: Response(200), address="")
    assert (receipt.ok, receipt.error) == (False, "no URL is set")


def test_credentials_require_user_and_password_is_redacted(spark):
    def raise_timeout(request):
        raise TimeoutError(f"{request.credentials} after {request.timeout_secs} s")

    (receipt,), _ = post(spark, raise_timeout)
    assert receipt.error == "TimeoutError: ('shipper', '***') after 10 s"
    assert "tulip" not in repr(receipt) + repr(SETTINGS)
    (anonymous_receipt,), _ = post(
        spark, raise_timeout, settings=replace(SETTINGS, sink_user="")
    )
    assert anonymous_receipt.error == "TimeoutError: None after 10 s"


def test_http_sender_posts_with_basic_authentication():
    request = Request(
        "key", "http://store.example:8123/?query=X", b"{}\n", ("a", "b"), 7
    )
    with patch("http.client.HTTPConnection") as connection_cls:
        response = connection_cls.return_value.getresponse.return_value
        response.status, response.read.return_value = 403, b"denied"
        assert task_io.send_over_http(request) == Response(403, "denied")
    connection_cls.assert_called_once_with("store.example:8123", timeout=7)
    method, target, body, headers = connection_cls.return_value.request.call_args.args
    assert (method, target, body) == ("POST", "/?query=X", b"{}\n")
    assert headers["Authorization"] == "Basic " + base64.b64encode(b"a:b").decode()
    connection_cls.return_value.close.assert_called_once()


def test_long_response_is_marked_as_truncated():
    with patch("http.client.HTTPConnection") as connection_cls:
        connection_cls.return_value.getresponse.return_value.read = (
            lambda limit: b"x" * limit
        )
        response = task_io.send_over_http(
            Request("key", "http://store.example/", b"", None, 7)
        )
    assert response.text == "x" * task_io.MAX_REPLY_BYTES + task_io.TRUNCATION_MARKER


def test_timeout_applies_to_total_request_duration():
    with patch("http.client.HTTPConnection") as connection_cls:
        connection = connection_cls.return_value
        for step in (connection.connect, connection.request, connection.getresponse):
            step.side_effect = lambda *_: time.sleep(0.8)
        start_time = time.monotonic()
        with pytest.raises(TimeoutError):
            task_io.send_over_http(
                Request("key", "http://store.example/", b"", None, 1)
            )
    assert time.monotonic() - start_time < 2
    connection.sock.shutdown.assert_called_once()


def test_dispatcher_skips_only_endpoint_with_repeated_timeouts():
    called_urls = []

    def time_out_endpoint_a(request):
        called_urls.append(request.url)
        if request.url == "a":
            time.sleep(request.timeout_secs)
            raise TimeoutError
        return Response(200)

    dispatcher = task_io.RequestDispatcher(time_out_endpoint_a)
    errors = [
        dispatcher.attempt(Request("key", url, b"", None, 0.01)) for url in "aaaab"
    ]
    assert called_urls == ["a", "a", "b"] and list(map(bool, errors)) == [True] * 4 + [
        False
    ]


def test_outbox_sends_every_request_despite_repeated_timeouts(spark, tmp_path):
    def time_out_initial_requests(request):
        if int(request.key.rpartition("_")[2]) <= 6 and request.attempt == 1:
            time.sleep(request.timeout_secs)
            raise TimeoutError
        return Response(200)

    settings = Settings(
        sink_url="http://store.example", batch_max=1, http_timeout_secs=1
    )
    outbox = Outbox(spark, str(tmp_path), settings, time_out_initial_requests)
    outbox.post(make_feed_df(spark, [feed_row(seq) for seq in range(9)]), Batch("test"))
    outbox.redeliver()
    attempt_counts = Counter(outbox.receipts().select("attempt", "ok").collect())
    assert attempt_counts == {(1, False): 6, (1, True): 3, (2, True): 6}


@pytest.mark.parametrize(
    "url", ["http://me:tulip@store.example:8123/", "me:tulip@store.example"]
)
def test_password_in_url_is_rejected_without_leaking(url):
    with pytest.raises(ValueError, match="sink_password") as exc_info:
        Settings(sink_url=url)
    assert "tulip" not in str(exc_info.value)
    assert Settings(sink_url="http://me@store.example:8123/?a=b:c@d")


def test_all_accepted_rows_reach_endpoint_without_integer_wraparound(
    spark, awkward_dir
):
    sent_df = shipping.stream_to_http(spark, awkward_dir)
    assert values(sent_df.select("url").distinct(), "url") == [
        "http://store-a.example:8123"
        "/?query=INSERT%20INTO%20default.events_raw%20FORMAT%20JSONEachRow"
    ]
    events_df = sent_df.drop("request_key", "url")
    assert_matches_sql(events_df, expected_sql("captured_events"), awkward_dir)


def test_lines_are_not_broadcast_even_for_small_input_files(
    spark, tmp_path, split_windows
):
    write_stream_file(
        tmp_path / "feed", "statement_feed", [feed_row(seq % 95) for seq in range(120)]
    )
    requests_df = build_numbered_requests(
        spark.read.parquet(str(tmp_path / "feed")), Batch("b"), SETTINGS
    )
    plan = requests_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [node for node in plan if "BroadcastHashJoin" in node and "seq#" in node]
    expected = [list(range(start, min(start + 10, 95))) for start in range(0, 95, 10)]
    assert values(requests_df, "seqs") == expected


def test_spool_batches_requests_into_few_files(spark, tmp_path):
    spool = task_io.SpoolSender(str(tmp_path / "spool"))
    endpoint = task_io.FaultInjectingSender(spool, {"4": task_io.Fault(400)})
    settings = replace(shipping.HTTP_SETTINGS, batch_max=1)
    outbox = Outbox(spark, str(tmp_path / "outbox"), settings, endpoint)
    outbox.post(make_feed_df(spark, [feed_row(seq) for seq in range(300)]), Batch("b"))
    spooled_df = spooled_bodies(spark, spool)
    assert len(spooled_df.inputFiles()) <= 8
    assert Counter(values(outbox.account(spooled_df), "copies")) == {1: 270, 0: 30}


def test_spool_deduplicates_task_retries_but_keeps_request_attempts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_io, "SPOOL_FILE_BYTES", 2)
    spool = task_io.SpoolSender(str(tmp_path))
    for session_requests in (["a1", "b1", "c1"], ["c1", "a1"], ["a2"]):
        with spool.session() as send:
            for key, attempt in session_requests:
                send(
                    Request(
                        key, "http://store.example", key.encode(), None, 1, int(attempt)
                    )
                )
    spooled_df = spooled_bodies(spark, spool)
    assert (
        values(spooled_df, "body") == ["a", "a", "b", "c"]
        and len(spooled_df.inputFiles()) == 4
    )


def test_small_request_receipts_are_returned_in_one_record_batch():
    route = {"batch_key": "b", "address": "http://store.example", "batch_max": 1}
    route |= {
        "sink_database": "",
        "sink_table": "",
        "sink_user": "",
        "http_timeout_secs": 1,
    }
    rows = [{"route": json.dumps(route), "password": "", "line": b"{}"}] * 500
    poster = task_io.PartitionPoster(lambda request: Response(200), "")
    with patch.object(task_io, "TaskContext"):
        (receipts,) = poster([pa.RecordBatch.from_pylist(rows)])
    assert len(set(receipts["request_key"].to_pylist())) == len(receipts) == 500
