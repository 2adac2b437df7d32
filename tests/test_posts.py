"""Check posted JSON lines against Python's parser. Malformed lines are corrupted on purpose."""

import json
from collections import Counter
from random import Random

import pytest

from querytrail.functions.clock import DAY
from querytrail.operators import posts
from querytrail.plans import storage
from querytrail.sources.archive import Archive
from tests.awkward import random_line, random_text
from tests.brute_force import parse_line
from tests.builders import (
    NOON,
    as_dicts,
    event_row,
    make_events_df,
    frame,
    local_files,
    read_rows,
    values,
)
from tests.faults import dying_before_commit


def make_http_posts_df(spark, *bodies):
    rows = [
        {"request_id": request_id, "received_at": NOON, "body": body}
        for request_id, body in enumerate(bodies)
    ]
    return frame(spark, "http_posts", rows)


def line(event_time=NOON, **fields):
    return json.dumps({"event_time": event_time, **fields}) + "\n"


@pytest.fixture
def stores(spark, tmp_path):
    return posts.Inbox(spark, str(tmp_path / "inbox")), Archive(
        spark, str(tmp_path / "archive")
    )


def test_parse_posts_matches_strict_parser_on_fuzzed_lines(spark):
    rng = Random(3)
    lines = [random_line(rng, event_row(query=random_text(rng))) for _ in range(6_000)]
    parsed_df = posts.parse_posts(make_http_posts_df(spark, *lines))
    rows_by_request_id = {row["request_id"]: row for row in as_dicts(parsed_df)}
    assert rows_by_request_id.keys() == {
        i for i, text in enumerate(lines) if text.strip()
    }
    for request_id, row in rows_by_request_id.items():
        expected = parse_line(lines[request_id])
        if expected is None:
            assert row["verdict"] == posts.REFUSED, lines[request_id]
            assert row["reason"] and row["line"] == lines[request_id]
        else:
            assert row["verdict"] == posts.ACCEPTED, (row["reason"], lines[request_id])
            assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_receive_json_posts_returns_all_valid_lines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (post["request_id"], line_no, *event.values())
        for post in read_rows(data_dir, "http_posts")
        for line_no, text in enumerate((post["body"] or "").split("\n"), start=1)
        if (event := parse_line(text))
    ]
    received_rows = as_dicts(storage.receive_json_posts(spark, data_dir))
    assert sorted(tuple(row.values()) for row in received_rows) == sorted(expected)


def test_ingest_deduplicates_by_request_not_by_body(spark, stores):
    inbox, archive = stores
    body = line(status=65_537) + "\n" + line(port="80")
    with dying_before_commit("archive"):
        posts.ingest_posts(make_http_posts_df(spark, body), inbox, archive)
    for _ in range(2):
        posts.ingest_posts(make_http_posts_df(spark, body, body), inbox, archive)
    assert values(archive.read(), "status") == [1, 1]
    rejected_line = line(port="80").strip()
    assert sorted(inbox.quarantine().collect()) == [
        (i, 3, rejected_line, "invalid port") for i in (0, 1)
    ]


@pytest.mark.usefixtures("split_windows")
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_merge_inserts_missing_events_up_to_posted_count(spark, request, tables):
    def get_merge_key(event):
        return event["event_time"], event["connection_id"], event["query"]

    data_dir = request.getfixturevalue(tables)
    bodies = {post["body"] or "" for post in read_rows(data_dir, "http_posts")}
    events = [parse_line(text) for body in bodies for text in body.split("\n")]
    posted_counts = Counter(map(get_merge_key, filter(None, events)))
    stored_counts = Counter(
        map(get_merge_key, read_rows(data_dir, "statement_archive"))
    )
    expected = [
        (*key, n, stored_counts[key], max(n, stored_counts[key]))
        for key, n in posted_counts.items()
    ]
    report = as_dicts(storage.merge_missing_posts(spark, data_dir))
    assert sorted(tuple(row.values()) for row in report) == sorted(expected)


def test_merge_is_idempotent_and_skips_complete_partitions(spark, stores):
    inbox, archive = stores
    archive.append_events(make_events_df(spark, [event_row(), event_row(NOON - DAY)]))
    complete_partition_files = local_files(archive.read(["2025-04-13"]))
    body = line() * 3 + line(NOON - DAY) + "{"
    for _ in range(2):
        posts.merge_missing_posts(make_http_posts_df(spark, body, body), inbox, archive)
        assert values(archive.read(), "event_time") == [NOON - DAY, NOON, NOON, NOON]
    assert local_files(archive.read(["2025-04-13"])) == complete_partition_files
    assert values(inbox.quarantine(), "line") == ["{"]
