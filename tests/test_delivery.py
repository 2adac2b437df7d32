"""Test event delivery across replays, crashes, outages and settings changes."""

import hashlib
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from querytrail.plans import expected_sql, shipping
from querytrail.reports.ledger import delivery_status
from querytrail.reports.search import find_statements
from querytrail.settings import HTTP, NATIVE, Settings
from querytrail.sources.http import spooled_events
from querytrail.sources.stored_table import Batch
from querytrail.sources.tables import ingest_events
from querytrail.sources.task_io import Response, SpoolSender
from querytrail.streaming.delivery import Delivery
from querytrail.streaming.fleet import FleetDelivery
from querytrail.streaming.sinks import FailingSink
from tests import brute_force
from tests.builders import (
    NOON,
    as_dicts,
    at,
    make_feed_df,
    feed_row,
    frame,
    write_stream_file,
    values,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.faults import dying_before_commit

ON = Settings(enabled=True, sink_url="http://store.example")
FAILING_SINKS = {NATIVE: FailingSink(), HTTP: FailingSink()}
FIRST, SECOND = Batch("test", 0), Batch("test", 1)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def spool(tmp_path):
    return SpoolSender(str(tmp_path / "spool folder"))


@pytest.fixture
def rows(spark):
    """Return a feed with two identical events, one distinct event and one invalid event."""
    return make_feed_df(
        spark, [feed_row(1), feed_row(1), feed_row(2), feed_row(3, port=-1)]
    )


def status(delivery):
    rows = delivery_status(delivery.ledger.read()).collect()
    return {row.variable_name: row.variable_value for row in rows}


def test_marker_query_is_searchable_after_timed_flush(spark, tmp_path, target):
    marker = "SELECT 'probe_marker' AS marker"
    write_stream_file(
        tmp_path / "feed", "statement_feed", [feed_row(1, query="SELECT 1")]
    )
    delivery = Delivery(spark, target, replace(ON, flush_interval_ms=100), enrich=True)
    query = delivery.job(
        ingest_events(spark, str(tmp_path / "feed"), streaming=True)
    ).start()
    try:
        query.processAllAvailable()
        write_stream_file(
            tmp_path / "feed",
            "statement_feed",
            [feed_row(2, user="root", query=marker)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    matches_df = find_statements(delivery.archive.read(), "%probe_marker%").drop(
        "event_time"
    )
    assert matches_df.collect() == [("root", False, 0, marker, True)]
    assert values(delivery.ledger.read(), "archived") == [1, 1]
    assert (
        status(delivery)["flush_errors"] == 0
        and status(delivery)["last_flush_utime"] > 0
    )


@pytest.mark.parametrize("dies_at", ["quarantine", "events_raw", "ledger"])
def test_crashed_flush_resumes_on_original_route(spark, target, spool, rows, dies_at):
    with dying_before_commit(dies_at):
        Delivery(spark, target, ON).flush(rows, FIRST)
    restarted = Delivery(spark, target, replace(ON, transport=HTTP), sender=spool)
    for _ in range(2):
        restarted.flush(rows, FIRST)
    assert values(restarted.archive.read(), "event_time") == [
        NOON + 1,
        NOON + 1,
        NOON + 2,
    ]
    assert values(restarted.quarantine.read(), "reason") == ["negative port"]
    assert restarted.http.receipts().isEmpty()
    ledger_df = restarted.ledger.read().select(
        "transport", "captured", "rejected", "archived"
    )
    assert ledger_df.collect() == [(NATIVE, 4, 1, 3)]


def test_posted_batch_is_not_resent_after_crash(spark, tmp_path, target, spool, rows):
    settings = replace(ON, transport=HTTP)
    with dying_before_commit("ledger"):
        Delivery(spark, target, settings, sender=spool).flush(rows, FIRST)
    restarted = Delivery(
        spark, target, settings, sender=SpoolSender(str(tmp_path / "again"))
    )
    restarted.flush(rows, FIRST)
    assert not (tmp_path / "again").exists()
    assert status(restarted)["events_archived"] == 3


def test_settings_take_effect_at_next_flush(spark, target, spool, rows):
    schedule = [
        ON,
        replace(ON, enabled=False),
        replace(ON, transport=HTTP, batch_max=1),
    ]
    delivery = Delivery(spark, target, iter(schedule).__next__, sender=spool)
    future_arrivals_df = rows.withColumn("arrival_utime", F.lit(at("2099-01-01")))
    for batch_id in range(3):
        delivery.flush(future_arrivals_df, Batch("test", batch_id))
    ledger_df = delivery.ledger.read().select(
        "batch_key", "transport", "captured", "skipped", "ok"
    )
    assert [row[1:] for row in sorted(ledger_df.collect())] == [
        (NATIVE, 4, 0, True),
        (NATIVE, 0, 4, True),
        (HTTP, 4, 0, True),
    ]
    assert delivery.columnar.archive().read().count() == 3
    assert values(delivery.http.receipts(), "lines") == [1, 1, 1]


def test_empty_batch_succeeds_without_working_sink(spark, target):
    delivery = Delivery(spark, target, replace(ON, sink_host=""), sinks=FAILING_SINKS)
    delivery.flush(make_feed_df(spark, []), FIRST)
    assert delivery.ledger.read().select("captured", "ok").collect() == [(0, True)]


@pytest.mark.parametrize("transport", [NATIVE, HTTP])
def test_outage_is_recorded_and_events_redelivered_once(
    spark, target, spool, rows, transport
):
    settings = replace(ON, transport=transport)
    failing = Delivery(spark, target, settings, sinks=FAILING_SINKS)
    failing.flush(rows, FIRST)
    failing.redeliver()
    assert status(failing) == {
        "events_captured": 4,
        "events_archived": 0,
        "events_dropped": 0,
        "queue_depth": 3,
        "flush_errors": 2,
        "last_flush_utime": 0,
    }
    assert (
        values(failing.pending.read(), "error")
        == ["ConnectionRefusedError: the sink is down"] * 3
    )

    healthy = Delivery(spark, target, settings, sender=spool)
    healthy.flush(rows, SECOND)
    for dies_at in ("ledger", "pending"):
        with dying_before_commit(dies_at):
            healthy.redeliver()
    for _ in range(2):
        healthy.redeliver()
    posted = spooled_events(healthy.http.receipts(), spool).count()
    assert (healthy.archive.read().count(), posted) == (
        (6, 0) if transport == NATIVE else (0, 6)
    )
    assert healthy.pending.read().isEmpty()
    assert [status(healthy)[name] for name in ("events_archived", "queue_depth")] == [
        6,
        0,
    ]


def test_replaying_failed_batch_does_not_duplicate_events(spark, target, rows):
    with dying_before_commit("ledger"):
        Delivery(spark, target, ON, sinks=FAILING_SINKS).flush(rows, FIRST)
    recovered = Delivery(spark, target, ON)
    recovered.flush(rows, FIRST)
    recovered.redeliver()
    assert recovered.archive.read().count() == 3


def test_stop_on_failure_raises_after_persisting_pending_events(spark, target, rows):
    delivery = Delivery(spark, target, ON, sinks=FAILING_SINKS, stop_on_failure=True)
    with pytest.raises(RuntimeError, match="the sink is down"):
        delivery.flush(rows, FIRST)
    assert status(delivery)["queue_depth"] == 3


def test_redelivery_resends_only_lines_from_failed_requests(spark, target, spool):
    def reject_marked_request(request):
        return Response(413 if b"too" in request.body else 200)

    settings = replace(ON, transport=HTTP, batch_max=1)
    feed_df = make_feed_df(
        spark, [feed_row(1), feed_row(2, query="too \x1f long", port=2**20)]
    )
    failing = Delivery(spark, target, settings, sender=reject_marked_request)
    failing.flush(feed_df, FIRST)
    ledger_df = failing.ledger.read().select("archived", "pending", "ok", "error")
    assert ledger_df.collect() == [(1, 1, False, "status 413")]

    healthy = Delivery(spark, target, settings, sender=spool)
    healthy.redeliver()
    resent_df = spooled_events(healthy.http.receipts(), spool)
    assert resent_df.select("query", "port").collect() == [("too \x1f long", 2**20)]


def test_events_stay_pending_until_sink_address_is_set(spark, target, rows):
    Delivery(spark, target, replace(ON, sink_host="")).flush(rows, FIRST)
    delivery = Delivery(spark, target, ON)
    assert delivery.archive.read().isEmpty() and status(delivery)["queue_depth"] == 3
    delivery.redeliver()
    assert delivery.archive.read().count() == 3


def test_load_shedding_drops_only_newest_events_of_overloaded_server(spark, target):
    rows = [feed_row(seq) for seq in range(1_005)] + [
        feed_row(2_000, source_id="quiet")
    ]
    delivery = Delivery(spark, target, replace(ON, queue_capacity=1_000), shed=True)
    delivery.flush(make_feed_df(spark, rows), FIRST)
    assert values(delivery.archive.read(), "event_time")[-2:] == [
        NOON + 999,
        NOON + 2_000,
    ]
    counts = [
        status(delivery)[f"events_{name}"]
        for name in ("captured", "archived", "dropped")
    ]
    assert counts == [1_006, 1_001, 5]


def test_late_setting_change_does_not_reroute_replayed_batch(
    spark, target, spool, rows
):
    def make_service(*changes):
        change_log = [
            dict(
                change_id=n,
                source_id="db",
                changed_utime=0,
                setting_name=k,
                setting_value=v,
            )
            for n, (k, v) in enumerate(changes)
        ]
        changes = frame(spark, "setting_changes", change_log)
        return FleetDelivery(spark, target, Settings(), lambda: changes, sender=spool)

    with dying_before_commit("ledger"):
        make_service(("enabled", "on")).flush(rows, FIRST)
    restarted = make_service(
        ("enabled", "on"), ("transport", "http"), ("sink_url", "http://b.example")
    )
    restarted.flush(rows, FIRST)
    assert restarted.http.receipts().isEmpty()
    restarted.flush(rows, SECOND)
    assert restarted.archive.read().count() == 3
    urls = values(spooled_events(restarted.http.receipts(), spool), "url")
    assert len(urls) == 3 and all(
        url.startswith("http://b.example/?query=") for url in urls
    )


def test_enrichment_uses_full_redacted_text_before_truncation(spark, target):
    # The password is a dummy value.
    text = (
        f"/*{'x' * 4_060}*/ set PASSWORD = 'tulip-42 and much more' /*{'y' * 99}*/ end"
    )
    delivery = Delivery(spark, target, ON, enrich=True)
    rows = [feed_row(1, query=text, digest_text=None), feed_row(2, query=text, port=-1)]
    delivery.flush(make_feed_df(spark, rows), FIRST)
    assert "tulip" not in delivery.quarantine.read().first().query
    stored = delivery.archive.read().first()
    assert (
        len(stored.query) == 4_096
        and "<secret>" in stored.query
        and "tulip" not in stored.query
    )
    assert (stored.sql_command, stored.digest_text) == (
        "SET",
        "set PASSWORD = < secret > end",
    )
    assert stored.digest_hash == hashlib.sha256(stored.digest_text.encode()).hexdigest()


def test_enriched_stream_stores_all_accepted_rows_redacted_and_truncated(
    spark, awkward_dir
):
    redacted = run_sql(
        f"SELECT r.query FROM ({expected_sql('redact_statements')}) r"
        f" JOIN ({expected_sql('fill_sentinels')}) USING (source_id, seq)",
        awkward_dir,
    )
    stored_df = shipping.stream_enriched_archive(spark, awkward_dir)
    expected = [
        brute_force.truncate_utf8(row["query"], 4_096) for row in as_dicts(redacted)
    ]
    assert values(stored_df, "query") == sorted(expected)
    assert stored_df.filter("digest_text != '' AND digest_hash = ''").isEmpty()


def test_simulated_outage_counts_reconcile_in_every_phase(spark, awkward_dir):
    phases_df = shipping.deliver_through_outage(spark, awkward_dir)
    assert_matches_sql(
        phases_df.drop("flush_errors"), expected_sql("outage_phases"), awkward_dir
    )
    errors_df = phases_df.select("event_date", "flush_errors").distinct()
    assert (
        errors_df.count() * 3 == phases_df.count()
        and min(values(errors_df, "flush_errors")) >= 1
    )
