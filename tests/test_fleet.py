"""Test fleet delivery with per-server settings. All hosts and passwords are dummy values."""

from dataclasses import asdict
from functools import partial
from itertools import groupby
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from querytrail.functions.clock import DAY
from querytrail.operators import joins, own_settings
from querytrail.settings import Settings
from querytrail.sources.catalog import create_scratch_archive
from querytrail.sources.stored_table import COMPACT_FROM_FOLDERS, Batch
from querytrail.sources.tables import read_table
from querytrail.sources.task_io import Response
from querytrail.streaming import delivery, fleet, sinks
from querytrail.streaming.fleet import CurrentSettings, FleetDelivery
from tests.builders import NOON, make_feed_df, feed_row, frame, local_files, values
from tests.faults import dying_before_commit


@pytest.fixture
def log():
    return []


@pytest.fixture
def change(log):
    def append_changes(source, utime=0, **settings):
        base_row = {"source_id": source, "changed_utime": utime}
        for name, value in settings.items():
            log.append(
                dict(
                    base_row, change_id=len(log), setting_name=name, setting_value=value
                )
            )

    return append_changes


@pytest.fixture
def service(spark, tmp_path, log):
    credentials_by_host = {"a": ("ann", "tulip"), "b": ("bob", "lotus"), "c": None}

    def fake_endpoint(request):
        host = request.url.removeprefix("http://").removeprefix("me@")[0]
        expected = (credentials_by_host[host], 7 if host == "a" else 10)
        return Response(
            200 if (request.credentials, request.timeout_secs) == expected else 401
        )

    def read_changes():
        return frame(spark, "setting_changes", log)

    defaults = Settings(enabled=True)
    return FleetDelivery(
        spark, str(tmp_path), defaults, read_changes, sender=fake_endpoint
    )


def make_feed_from_sources(spark, *sources):
    return make_feed_df(
        spark, [feed_row(1, source_id=source, query="SELECT 1") for source in sources]
    )


def test_text_limit_table_and_codec_apply_per_server(spark, service, change):
    change(
        "own",
        statement_max_bytes="5",
        sink_table="other",
        sink_host="b",
        compression="2",
    )
    service.flush(make_feed_from_sources(spark, "own", "plain"), Batch("test"))
    stored = {
        target: archive.read()
        for target, archive in service.columnar.archives().items()
    }
    assert {target: values(df, "query") for target, df in stored.items()} == {
        ("b", "default", "other"): ["SELEC"],
        ("localhost", "default", "events_raw"): ["SELECT 1"],
    }
    (file,) = local_files(stored["b", "default", "other"])
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_multiple_targets_share_one_write_and_replay_is_idempotent(
    spark, service, change
):
    sources = [f"server_{i}" for i in range(12)]
    for source in sources:
        change(source, sink_table=source)
    with patch.object(
        sinks, "write_by_target", wraps=sinks.write_by_target
    ) as write_spy:
        with dying_before_commit("server_7"):
            service.flush(make_feed_from_sources(spark, *sources), Batch("test"))
    assert write_spy.call_count == 1

    service.flush(make_feed_from_sources(spark, *sources), Batch("test"))
    counts = {
        target[2]: archive.read().count()
        for target, archive in service.columnar.archives().items()
    }
    assert counts == dict.fromkeys(sources, 1)


def test_failing_target_does_not_block_other_targets(spark, tmp_path, service, change):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "blocked").write_text(
        "a file where the host's folder belongs"
    )
    change("unlucky", sink_host="blocked")
    service.flush(make_feed_from_sources(spark, "unlucky", "plain"), Batch("test"))
    outcomes = dict(service.shipments().select("source_id", "outcome").collect())
    assert outcomes == {"unlucky": "pending", "plain": "delivered"}


def test_servers_share_catalog_table_regardless_of_name_case(
    spark, tmp_path, log, change
):
    database, table_name = create_scratch_archive(spark)
    change("loud", sink_table="EVENTS_RAW", sink_host="elsewhere", compression="2")
    change("lost", sink_table="absent")
    settings = Settings(enabled=True, sink_database=database)
    read_changes = partial(frame, spark, "setting_changes", log)
    service = FleetDelivery(spark, str(tmp_path), settings, read_changes, catalog=True)
    with patch.object(
        own_settings, "setting_periods", wraps=own_settings.setting_periods
    ) as spy:
        for batch_id in range(2):
            service.flush(
                make_feed_from_sources(spark, "loud", "plain", "lost"),
                Batch("test", batch_id),
            )
    assert spark.table(table_name).count() == 4 and service.status()[:5] == (
        6,
        4,
        0,
        2,
        2,
    )
    assert spy.call_count == 1


def test_credentials_are_scoped_per_server_and_never_persisted(
    spark, tmp_path, service, change
):
    change(
        "a",
        sink_url="http://a",
        sink_user="ann",
        sink_password="tulip",
        http_timeout_secs="7",
    )
    change("b", sink_url="http://me:lotus@b", sink_user="bob", sink_password="lotus")
    change("c", sink_url="http://c", sink_user="", sink_password="tulip")
    change(
        "wrong", sink_url="http://me:lotus@b", sink_user="bob", sink_password="tulip"
    )
    sources = ["a", "b", "c", "wrong"]
    for source in sources:
        change(source, transport="http")
    with dying_before_commit("ledger"):
        service.flush(make_feed_from_sources(spark, *sources), Batch("test"))
    for path in filter(lambda path: path.is_file(), tmp_path.rglob("*")):
        is_parquet = path.suffix == ".parquet"
        content = str(
            pq.ParquetFile(path).read().to_pylist() if is_parquet else path.read_bytes()
        )
        assert "tulip" not in content and "lotus" not in content

    service.flush(make_feed_from_sources(spark, *sources), Batch("test"))
    outcomes = dict(service.shipments().select("source_id", "outcome").collect())
    assert outcomes == dict.fromkeys("abc", "delivered") | {"wrong": "pending"}


def test_pending_rows_are_redelivered_to_current_target(spark, service, change):
    change("gets a url", transport="http")
    change("turns native", transport="http")
    change("stays hostless", sink_host="")
    service.flush(
        make_feed_from_sources(spark, "gets a url", "turns native", "stays hostless"),
        Batch("test"),
    )
    change(
        "gets a url",
        2 * NOON,
        sink_url="http://c",
        sink_user="",
        statement_max_bytes="0",
    )
    change("turns native", 2 * NOON, transport="native", enabled="OFF")
    with dying_before_commit("ledger"):
        service.redeliver()
    for _ in range(2):
        service.redeliver()
    service.verify_shipments()
    result_df = service.shipments().select(
        "source_id", "outcome", "address", "events", "query_bytes"
    )
    assert sorted(result_df.collect()) == [
        ("gets a url", "redelivered", "http://c", 1, 8),
        ("stays hostless", "pending", "", 1, 8),
        ("turns native", "redelivered", "localhost", 1, 8),
    ]


def test_changes_merge_incrementally_and_log_is_reread_only_when_needed(
    spark, service, log, change
):
    for limit in range(40):
        change("db", NOON - 2 * DAY + limit, statement_max_bytes=str(limit))
    current = CurrentSettings(
        spark,
        f"{service.target}/current",
        partial(frame, spark, "setting_changes", log),
    )

    def get_limit_and_incremental_flag(arrival=NOON):
        feed_df = make_feed_df(spark, [feed_row(1, arrival_utime=arrival)])
        original = own_settings.standing_changes
        with patch.object(own_settings, "standing_changes", wraps=original) as spy:
            routed_df = current.route(
                feed_df, current.next_batch("test"), asdict(Settings())
            )
        return routed_df.first().statement_max_bytes, bool(
            spy.call_args.args[0].inputFiles()
        )

    assert get_limit_and_incremental_flag() == (39, False)
    change("db", NOON - DAY, statement_max_bytes="50")
    change("db", NOON - 1, statement_max_bytes="invalid")
    assert get_limit_and_incremental_flag() == (50, True)
    log.append(
        log[0] | {"change_id": -5, "changed_utime": NOON - 2, "setting_value": "60"}
    )
    assert get_limit_and_incremental_flag() == (60, False)
    assert get_limit_and_incremental_flag(NOON - 2 * DAY + 7) == (7, False)


def test_compacted_changes_produce_same_routes_as_full_log(spark, awkward_dir):
    changes_df = read_table(spark, awkward_dir, "setting_changes")
    times = values(changes_df, "changed_utime")
    earlier_cutoff = times[len(times) // 3]
    cutoff = times[len(times) // 2]
    compacted_df = own_settings.standing_changes(
        changes_df.filter("change_id % 2 = 0"), earlier_cutoff
    )
    combined_df = compacted_df.unionByName(changes_df.filter("change_id % 2 != 0"))
    compacted_df = own_settings.standing_changes(combined_df, cutoff)
    assert compacted_df.count() < changes_df.count()

    arrivals_df = changes_df.selectExpr(
        "source_id", f"greatest(changed_utime, {cutoff}) AS arrival_utime"
    )

    def collect_routes(log_df):
        periods_df = own_settings.setting_periods(log_df, cutoff)
        routed_df = own_settings.route_by_source(
            arrivals_df, periods_df, asdict(Settings()), few=True
        )
        return sorted(map(str, routed_df.collect()))

    assert collect_routes(compacted_df) == collect_routes(changes_df)


def test_per_server_queue_depth_is_correct_after_crash(spark, service, change):
    def get_status(name):
        status_df = service.backlog.status_per_server().filter(
            f"variable_name = '{name}'"
        )
        return dict(status_df.drop("variable_name").collect())

    change("off", enabled="OFF")
    change("hostless", sink_host="")
    feed_df = make_feed_from_sources(spark, "plain", "plain", "off", "hostless")
    feed_df = feed_df.union(
        make_feed_df(spark, [feed_row(2, source_id="plain", port=-1)])
    )
    for _ in range(2):
        service.count_landed(feed_df, Batch("count"))
    assert get_status("queue_depth") == {"plain": 2, "hostless": 1}
    with dying_before_commit("ledger"):
        service.flush(feed_df, Batch("test"))
    service.flush(feed_df, Batch("test"))
    assert get_status("queue_depth") == {"plain": 0, "off": 0, "hostless": 1}
    assert get_status("events_captured") == {"plain": 2, "off": 0, "hostless": 1}


def test_queues_evict_idle_servers_and_allow_flush_before_count(spark, service):
    queues = service.backlog.servers
    setting_exprs = ["true AS enabled", "1L AS batch_max", "50L AS flush_interval_ms"]
    for batch_id in range(COMPACT_FROM_FOLDERS // 2):
        feed_df = make_feed_from_sources(spark, f"server_{batch_id}").selectExpr(
            "*", *setting_exprs
        )
        queues.leave(feed_df, Batch("flush", batch_id))
        assert queues.urgency() == (False, None)
        queues.enter(feed_df, Batch("count", batch_id))
    assert queues.read().isEmpty()
    queues.enter(feed_df, queues.next_batch("count"))
    assert queues.urgency() == (True, 50)
    service.backlog.reset()
    assert queues.urgency() == (False, None)


@pytest.mark.usefixtures("split_windows")
def test_routes_match_with_and_without_broadcast(spark, awkward_dir, monkeypatch):
    feed_df = read_table(spark, awkward_dir, "statement_feed").select(
        "source_id", "arrival_utime"
    )
    periods_df = own_settings.setting_periods(
        read_table(spark, awkward_dir, "setting_changes"), 0
    )
    assert own_settings.can_broadcast_periods(periods_df)
    monkeypatch.setattr(own_settings, "MAX_PERIODS_TRIED", 0)
    assert not own_settings.can_broadcast_periods(periods_df)
    route = partial(
        own_settings.route_by_source, feed_df, periods_df, asdict(Settings())
    )
    broadcast_df = route(few=True)
    shuffled_df = route(few=False).select(broadcast_df.columns)
    assert sorted(map(str, shuffled_df.collect())) == sorted(
        map(str, broadcast_df.collect())
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_lookup_matches_left_join_at_any_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    skewed_df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS key", "-id AS value")
    result_df = joins.lookup(skewed_df, lookup_df, ["key"], spread_by="id")
    assert sorted(result_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").collect()
    )


def capture_codec_runs(action):
    """Run `action` and return (partition ID, codec) for each consecutive run of native events."""
    runs = []
    original_send = sinks.RoutingArchiveSink.send

    def send_spy(sink, events, *args):
        rows = events.selectExpr("spark_partition_id()", "compression").collect()
        runs.extend(tuple(key) for key, _ in groupby(rows))
        return original_send(sink, events, *args)

    with patch.object(sinks.RoutingArchiveSink, "send", send_spy):
        action()
    return runs


def test_flush_groups_events_by_codec_within_partitions(spark, service, change):
    for codec in "012":
        change(codec, compression=codec)
    feed_df = make_feed_from_sources(spark, *"012" * 20)
    runs = capture_codec_runs(lambda: service.flush(feed_df, Batch("test")))
    assert len(runs) == len(set(runs)) >= 3 and service.archive.read().count() == 60


def test_redelivery_groups_events_by_codec_within_partitions(spark, service, change):
    for codec in "012":
        change(codec, compression=codec, sink_host="")
    service.flush(make_feed_from_sources(spark, *"012" * 20), Batch("test"))
    for codec in "012":
        change(codec, NOON + DAY, sink_host="localhost")
    runs = capture_codec_runs(service.redeliver)
    assert len(runs) == len(set(runs)) >= 3 and service.archive.read().count() == 60


def test_flush_caches_batch_once(spark, service):
    with patch.object(fleet, "cached", wraps=fleet.cached) as cache_spy:
        with patch.object(delivery, "cached", cache_spy):
            service.flush(
                make_feed_df(spark, [feed_row(1, rows_sent=7)]), Batch("test")
            )
    assert cache_spy.call_count == 1 and values(
        service.archive.read(), "rows_sent"
    ) == [7]


def test_high_volume_target_is_written_without_shuffle(
    spark, service, change, monkeypatch
):
    monkeypatch.setattr(sinks, "IN_PLACE_EVENTS", 10, raising=False)
    change("db", compression="2")
    change("quiet", sink_table="other")
    rows = [
        feed_row(seq, query_start_utime=NOON - seq % 2 * DAY - seq) for seq in range(20)
    ]
    with patch.object(
        sinks, "write_by_target", wraps=sinks.write_by_target
    ) as shuffle_write_spy:
        service.flush(
            make_feed_df(spark, [*rows, feed_row(0, source_id="quiet")]), Batch("test")
        )
    assert shuffle_write_spy.call_count == 1 and service.status().events_archived == 21

    stored_df = service.archive.read()
    assert values(stored_df, "event_time") == sorted(
        row["query_start_utime"] for row in rows
    )
    assert service.archive.partitions() == ["2025-04-13", "2025-04-14"]
    for file in map(pq.ParquetFile, local_files(stored_df)):
        times = file.read()["event_time"].to_pylist()
        assert (
            times == sorted(times)
            and file.metadata.row_group(0).column(0).compression == "ZSTD"
        )
