"""Validate sketches against exact results and models against held-out events."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from querytrail.functions.clock import DAY, HOUR, WEEK, utime_to_date, to_utime
from querytrail.models import anomalies, clusters, failure, forecast, latency
from querytrail.plans import analysis, learning
from querytrail.reports import sketches
from querytrail.reports.indexes import advise_indexes
from tests.builders import NOON, as_dicts, event_row, make_events_df, read_rows, values

QUANTILES = {"p50_secs": 0.5, "p95_secs": 0.95, "p99_secs": 0.99}


def assert_close_in_rank(row, durations):
    assert row["executions"] == len(durations)
    for name, rank in QUANTILES.items():
        assert np.mean(durations < row[name]) <= rank + 0.005
        assert np.mean(durations <= row[name]) >= rank - 0.005


def test_weekly_percentiles_from_daily_sketches(spark, awkward_dir):
    weekly_durations = defaultdict(list)
    for row in read_rows(awkward_dir, "statement_archive"):
        day = utime_to_date(row["event_time"])
        weekly_durations[row["schema"], day - timedelta(day.weekday())].append(
            row["query_time_secs"]
        )
    estimates = as_dicts(analysis.approx_latency_percentiles(spark, awkward_dir))
    assert len(estimates) == len(weekly_durations)
    for row in estimates:
        assert_close_in_rank(
            row, np.array(weekly_durations[row["schema"], row["week_start"]])
        )


def test_sketch_stays_small_and_accurate_on_large_input(spark):
    num_rows = 700_000
    events_df = spark.range(num_rows).selectExpr(
        "'' AS schema",
        f"timestamp_micros({NOON} + id % 7 * {DAY}) AS event_time",
        "id / 1e6 AS query_time_secs",
    )
    daily_df = sketches.daily_latency_sketches(events_df)
    assert daily_df.agg(F.max(F.length("sketch"))).first()[0] < 100_000
    (weekly_row,) = as_dicts(sketches.weekly_latency_percentiles(daily_df))
    assert_close_in_rank(weekly_row, np.arange(num_rows) / 1e6)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_trailing_distinct_counts_from_daily_sketches(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_date = defaultdict(list)
    for row in read_rows(data_dir, "statement_archive"):
        rows_by_date[utime_to_date(row["event_time"])].append(row)
    estimates = as_dicts(analysis.approx_weekly_distincts(spark, data_dir))
    assert sorted(row["event_date"] for row in estimates) == sorted(rows_by_date)
    for estimate in estimates:
        window = [estimate["event_date"] - timedelta(offset) for offset in range(7)]
        rows = [row for day in window for row in rows_by_date.get(day, [])]
        exact = {
            "connections": {
                (row["connection_id"], row["client_ip"], row["port"]) for row in rows
            },
            "addresses": {row["client_ip"] for row in rows} - {""},
            "shapes": {row["digest_hash"] for row in rows} - {""},
            "texts": {row["query"] for row in rows},
        }
        assert estimate["statements"] == len(rows)
        for name, distinct in exact.items():
            assert abs(estimate[name] - len(distinct)) <= max(2, 0.05 * len(distinct))


def test_latency_model_beats_median_baseline_on_held_out_events(spark, sample_dir):
    history = pd.DataFrame(read_rows(sample_dir, "statement_archive")).query(
        "status == 0"
    )
    exec_micros = (
        ((history.query_time_secs - history.lock_time_secs) * 1e6).round().clip(lower=0)
    )
    is_train = history.event_time < to_utime(learning.HOLD_OUT_FROM)
    scored = pd.DataFrame(
        as_dicts(learning.predict_statement_latency(spark, sample_dir))
    )
    assert np.allclose(sorted(scored.actual), sorted(np.log1p(exec_micros[~is_train])))
    baseline_mae = (
        (scored.actual - np.log1p(exec_micros[is_train]).median()).abs().mean()
    )
    assert (scored.actual - scored.predicted).abs().mean() <= 0.6 * baseline_mae


@pytest.mark.parametrize(("tables", "bar"), [("sample_dir", 0.6), ("large_dir", 0.72)])
def test_failure_model_meets_auc_threshold_on_held_out_events(
    spark, request, tables, bar
):
    data_dir = request.getfixturevalue(tables)
    scored = pd.DataFrame(as_dicts(learning.predict_statement_failure(spark, data_dir)))
    failures = scored.failed.sum()
    successes = (~scored.failed).sum()
    u_statistic = (
        scored.risk.rank()[scored.failed].sum() - failures * (failures + 1) / 2
    )
    assert scored.risk.between(0, 1).all() and u_statistic / failures / successes >= bar


@pytest.mark.parametrize("history", [[], [event_row()], [event_row(status=1064)]])
def test_models_handle_empty_or_single_row_training_data(spark, tmp_path, history):
    unseen_df = make_events_df(spark, [event_row(user="new", rows_examined=2**62)])
    latency.fit_latency_model(make_events_df(spark, history), str(tmp_path / "latency"))
    assert values(
        latency.score_latency(unseen_df, str(tmp_path / "latency")), "predicted"
    ) == [0]
    failure.fit_failure_model(make_events_df(spark, history), str(tmp_path / "failure"))
    (risk,) = values(
        failure.score_failure(unseen_df, str(tmp_path / "failure")), "risk"
    )
    assert 0 <= risk <= 1


def squared_error(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def best_k_means_error(points, restarts=60):
    rng, errors = np.random.default_rng(1), []
    for _ in range(restarts):
        centroids = rng.choice(points, 8, replace=False)
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        errors.append(squared_error(points, labels))
    return min(errors)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_digest_clusters_are_near_optimal(spark, request, tables):
    digests = learning.cluster_digests(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = digests[list(clusters.FEATURES)].to_numpy()
    assert set(digests.cluster) == set(range(8))
    assert squared_error(
        points, digests.cluster.to_numpy()
    ) <= 1.2 * best_k_means_error(points)


@pytest.mark.parametrize("sizes", [[], [0, 0, 1, 2, 3, 10**9]])
def test_small_input_gets_one_cluster_per_distinct_feature_vector(
    spark, tmp_path, sizes
):
    rows = [
        event_row(digest_hash=f"h{n}", rows_sent=size) for n, size in enumerate(sizes)
    ]
    features_df = clusters.build_digest_features(make_events_df(spark, rows))
    clusters.fit_centres(features_df, str(tmp_path / "centres"))
    labels = values(
        clusters.assign_clusters(features_df, str(tmp_path / "centres")), "cluster"
    )
    assert labels == [sorted(set(sizes)).index(size) for size in sizes]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    hourly = pd.DataFrame(as_dicts(learning.forecast_hourly_load(spark, sample_dir)))
    history = pd.DataFrame(read_rows(sample_dir, "statement_archive"))
    counts = history.groupby(["schema", history.event_time // HOUR * HOUR]).size()
    assert (
        set(hourly.groupby("schema").size()) == {168} and (hourly.forecast >= 0).all()
    )
    for row in hourly.itertuples():
        assert row.actual == counts.get((row.schema, row.hour_start), 0)
        assert row.week_before == counts.get((row.schema, row.hour_start - WEEK), 0)
    errors = hourly[["forecast", "week_before"]].sub(hourly.actual, axis=0).pow(2).sum()
    assert errors.forecast < errors.week_before


def test_long_history_forecast_beats_baseline_and_approximates_total(spark, large_dir):
    hourly = pd.DataFrame(as_dicts(learning.forecast_hourly_load(spark, large_dir)))
    errors = hourly[["forecast", "week_before"]].sub(hourly.actual, axis=0).pow(2).sum()
    assert errors.forecast < errors.week_before
    assert hourly.forecast.sum() == pytest.approx(hourly.actual.sum(), rel=0.35)


def test_forecast_predicts_daily_job_without_data_leakage(spark):
    past = [event_row(NOON - day * DAY) for day in range(1, 22)]
    future = [event_row(NOON + HOUR)] * 50 + [event_row(schema="new")]
    hourly_df = forecast.forecast_hourly_load(
        make_events_df(spark, past + future), datetime(2025, 4, 14)
    )
    active_hours = as_dicts(hourly_df.where("forecast > 0"))
    assert hourly_df.count() == 168
    assert sorted(row["hour_start"] for row in active_hours) == [
        NOON + day * DAY for day in range(7)
    ]
    assert [row["forecast"] for row in active_hours] == pytest.approx([1] * 7)


def test_anomaly_detection_flags_probing_and_bulk_reads_but_not_routine_exports(spark):
    def make_session(conn_id, user="web", **overrides):
        defaults = {"user": user, "connection_id": conn_id, "rows_sent": 900 + conn_id}
        return [
            event_row(**{"digest_hash": f"{user}{n}"} | defaults | overrides)
            for n in range(4)
        ]

    rows = [row for conn_id in range(200) for row in make_session(conn_id)]
    rows += [
        row
        for n in range(200, 230)
        for row in make_session(n, "backup", rows_sent=10**9)
    ]
    rows += make_session(900, digest_hash="probe", status=1064) + make_session(
        901, rows_sent=10**9
    )
    scored_df = anomalies.detect_unusual_connections(make_events_df(spark, rows))
    reasons = dict(
        scored_df.where("unusual").select("connection_id", "reason").collect()
    )
    assert scored_df.count() == 232 and reasons.keys() == {900, 901}
    assert reasons[900] in ("rare_shapes", "errors") and reasons[901] == "data_volume"


def test_index_advice_uses_filters_join_keys_and_sort_orders(spark):
    def scan_row(digest, reads=1_000, event_time=NOON, full_scan=True):
        columns = {
            "digest_text": digest,
            "read_rnd_next": reads,
            "no_index_used": full_scan,
        }
        return event_row(event_time, schema="shop", **columns)

    fixed_digest = "SELECT * FROM `fixed` WHERE `id` = ?"
    rows = [
        scan_row(
            "SELECT * FROM `cart` WHERE `at` > ? AND `owner` = ? ORDER BY `total`",
            5_000,
        ),
        scan_row("DELETE FROM `cart` WHERE `owner` IN (...)"),
        scan_row("SELECT * FROM `cart` WHERE `state` = ? ORDER BY `id` DESC", 70),
        scan_row(
            "SELECT * FROM `item` `i` JOIN `ref` . `tag` `t` ON `i` . `id` = `t` . `item_id`"
            " WHERE `i` . `kind` = ?"
        ),
        scan_row("SELECT * FROM `note` WHERE `body` LIKE ? ORDER BY `id`"),
        scan_row("SELECT * FROM `note` WHERE `a` = ? OR `b` = ?"),
        scan_row(""),
        scan_row(fixed_digest),
        scan_row(fixed_digest, 0, NOON + 1, full_scan=False),
        scan_row(f"{fixed_digest} AND SLEEP ( ? )", 10**9),
    ]
    advice_df = advise_indexes(make_events_df(spark, rows))
    assert sorted(advice_df.drop("shapes", "executions", "scan_secs").collect()) == [
        ("ref.tag", 1, "item_id", 500),
        ("shop.cart", 1, "owner, at", 6_000),
        ("shop.cart", 2, "state, id", 70),
        ("shop.item", 1, "kind", 500),
        ("shop.note", 1, "a", 500),
        ("shop.note", 2, "b", 500),
    ]


def test_index_advice_handles_nested_predicates_and_finds_all_useful_indexes(spark):
    cases = {
        "WHERE `x` = ? AND ( `y` = ? OR `z` = ? )": ["x"],
        "WHERE ( `x` = ? AND ( `y` = ? OR ( `z` IN (...) AND `w` = ? ) ) ) AND `v` > ?": [
            "x, v"
        ],
        "WHERE `x` = ? AND NOT ( `y` = ? AND `z` = ? )": ["x"],
        "WHERE `x` IN ( SELECT MAX ( ? ) ) AND `y` = ?": ["x, y"],
        "WHERE `x` = ? OR ? = ?": [],
        "ORDER BY `at` DESC LIMIT ?": ["at"],
        "ORDER BY `p` , `q`": ["p, q"],
        "WHERE `x` = ? ORDER BY `p` DESC , `q` DESC": ["x, p, q"],
    }

    def scan_row(table, clauses, **overrides):
        digest = f"SELECT * FROM `{table}` {clauses}"
        return event_row(
            digest_text=digest,
            **{"read_rnd_next": 9, "no_index_used": True} | overrides,
        )

    rows = [scan_row(case_id, clauses) for case_id, clauses in enumerate(cases)]
    rows += [scan_row("wide", f"WHERE `{column}` = ?") for column in "abcde"]
    rows += [scan_row("flaky", "WHERE `x` = ?")] * 1_000
    rows += [
        scan_row("flaky", "WHERE `x` = ?", event_time=NOON + 1, no_index_used=False)
    ]
    rows += [scan_row("mended", "WHERE `x` = ?")] * 1_000
    rows += [
        scan_row("mended", "WHERE `x` = ?", event_time=NOON + WEEK, no_index_used=False)
    ]
    expected = dict(enumerate(cases.values())) | {"wide": "abcde", "flaky": "x"}
    advice_df = advise_indexes(make_events_df(spark, rows)).select(
        "table_name", "index_columns"
    )
    assert set(advice_df.collect()) == {
        (f".{t}", cols) for t, indexes in expected.items() for cols in indexes
    }
