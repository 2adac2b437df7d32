"""Test settings, schema validation and the transformation of feed rows into stored events."""

from dataclasses import asdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from querytrail.operators import conform
from querytrail.operators.batching import assign_batches, flag_queue_overflow
from querytrail.operators.counters import counter_deltas
from querytrail.operators.enrich import redact_statements
from querytrail.reports.feed import validate_feed
from querytrail.reports.search import audit_counters
from querytrail.schema import TABLE_SCHEMAS
from querytrail.settings import SETTING_RANGES, Settings, SettingsFile
from querytrail.sources.feed_files import validate_feed_files
from querytrail.sources.tables import FEED_FILE, ingest_events
from tests.builders import (
    COLUMN_DEFAULTS,
    NOON,
    as_dicts,
    event_row,
    make_events_df,
    make_feed_df,
    feed_row,
    values,
)


def test_default_settings():
    assert asdict(Settings()) == {
        "enabled": False,
        "transport": "native",
        "sink_database": "default",
        "sink_table": "events_raw",
        "sink_user": "default",
        "sink_password": "",
        "sink_host": "localhost",
        "sink_port": 9000,
        "compression": 1,
        "sink_url": "",
        "http_timeout_secs": 10,
        "queue_capacity": 100_000,
        "batch_max": 10_000,
        "flush_interval_ms": 1_000,
        "statement_max_bytes": 4_096,
    }


@pytest.mark.parametrize("name", SETTING_RANGES)
def test_rejects_out_of_range_settings(name):
    low, high = SETTING_RANGES[name]
    assert [getattr(Settings(**{name: value}), name) for value in (low, high)] == [
        low,
        high,
    ]
    for value in (low - 1, high + 1, str(low), True):
        with pytest.raises(ValueError, match=name):
            Settings(**{name: value})


@pytest.mark.parametrize(
    "odd", [{"transport": "HTTP"}, {"sink_table": "a; b"}, {"enabled": "OFF"}]
)
def test_rejects_invalid_non_numeric_settings(odd):
    with pytest.raises(ValueError):
        Settings(**odd)


def test_invalid_settings_file_keeps_last_valid_settings(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text("{}")
    load_settings = SettingsFile(str(path))
    for content in (
        '{"batch_max": 5}',
        '{"batch_max": 0}',
        '{"typo": 1}',
        '{"sink_url": null}',
        "{",
    ):
        path.write_text(content)
        assert load_settings() == Settings(batch_max=5)


def test_rejected_rows_list_all_validation_errors(spark):
    feed = make_feed_df(
        spark,
        [
            feed_row(1, query_start_utime=None, port=-1),
            feed_row(2, query_start_utime=-1),
            feed_row(3, **dict.fromkeys(COLUMN_DEFAULTS)),
        ],
    )
    assert values(conform.get_rejected_rows(feed), "reason") == [
        "missing query_start_utime, negative port",
        "negative query_start_utime",
    ]
    conformed_df = conform.conform_events(conform.get_valid_events(feed))
    assert as_dicts(conformed_df) == [event_row(NOON + 3)]


def test_narrow_counters_wrap_and_wide_ones_do_not(spark):
    feed = make_feed_df(
        spark, [feed_row(1, warning_count=2**32 + 5, status=65_537, sort_rows=2**40)]
    )
    row = conform.narrow_counters(feed).first()
    assert (row.warning_count, row.status, row.sort_rows) == (5, 1, 2**40)


def test_truncation_limit_zero_empties_query_and_none_preserves_it(spark):
    feed = make_feed_df(spark, [feed_row(1, query="x" * 5_000)])
    assert values(conform.truncate_statements(feed, 0), "query") == [""]
    assert values(conform.truncate_statements(feed, None), "query") == ["x" * 5_000]


def test_redaction_accepts_additional_rules(spark):
    # The password and API key are dummy test values.
    feed = make_feed_df(
        spark, [feed_row(1, query="SET PASSWORD = 'tulip', api = 'key-123'")]
    )
    redacted_df = redact_statements(feed, {r"key-\d+": "<key>"})
    assert values(redacted_df, "query") == ["SET PASSWORD = <secret>, api = '<key>'"]


def test_missing_user_column_never_resolves_to_session_user(spark):
    events_without_user = make_events_df(spark, [event_row()]).drop("user")
    with pytest.raises(ValueError, match="user"):
        conform.conform_events(events_without_user)
    assert values(conform.fill_sentinels(events_without_user), "user") == [""]


def test_int64_overflow_error_includes_column_name(spark):
    overflow_value = F.lit(str(2**63)).cast("decimal(20, 0)")
    events = make_events_df(spark, [event_row()]).withColumn(
        "rows_sent", overflow_value
    )
    with pytest.raises(PySparkException, match="rows_sent"):
        conform.conform_events(events).first()


def test_validation_reports_missing_columns_and_type_mismatches(spark):
    feed = make_feed_df(spark, [feed_row(1)])
    with pytest.raises(ValueError, match="read_key"):
        validate_feed(feed.drop("read_key"))
    with pytest.raises(ValueError, match="port is string"):
        validate_feed(feed.withColumn("port", F.lit("80")))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_feed_in_each_supported_format(spark, tmp_path, file_format):
    string_values = {
        name: "é, 'a'" for name, default in COLUMN_DEFAULTS.items() if default == ""
    }
    rows = [feed_row(1, **string_values)]
    make_feed_df(spark, rows).write.format(file_format).save(str(tmp_path / "feed"))
    feed = ingest_events(spark, str(tmp_path / "feed"), file_format)
    validate_feed_files(feed)
    assert as_dicts(feed.drop(FEED_FILE)) == rows
    stream = ingest_events(spark, str(tmp_path / "feed"), file_format, streaming=True)
    assert (
        stream.isStreaming
        and stream.drop(FEED_FILE).schema == TABLE_SCHEMAS["statement_feed"]
    )


def test_queue_overflow_drops_newest_events(spark):
    flagged_df = flag_queue_overflow(
        make_feed_df(spark, [feed_row(seq) for seq in range(1_005)]), capacity=1_000
    )
    assert values(flagged_df.filter("NOT admitted"), "seq") == list(range(1_000, 1_005))


def test_batches_close_on_max_size_then_flush_interval(spark):
    batches = assign_batches(
        make_feed_df(spark, [feed_row(seq) for seq in range(25)]), batch_max=10
    )
    actual = sorted(batches.select("batch_no", "events", "closed_by").collect())
    assert actual == [(1, 10, "size"), (2, 10, "size"), (3, 5, "interval")]


def test_audit_flags_cumulative_counters_until_converted_to_deltas(spark):
    readings_by_connection = {1: [11, 11], 2: [11, 22], 3: [0, 0]}
    rows = [
        feed_row(
            connection_id * 2 + i, connection_id=connection_id, read_rnd_next=reading
        )
        for connection_id, readings in readings_by_connection.items()
        for i, reading in enumerate(readings)
    ]

    def get_passing_connection_ids(events):
        audit_df = audit_counters(events, by=["connection_id"])
        return values(audit_df.filter("per_statement"), "connection_id")

    assert get_passing_connection_ids(make_feed_df(spark, rows)) == [1]
    assert get_passing_connection_ids(counter_deltas(make_feed_df(spark, rows))) == [2]
