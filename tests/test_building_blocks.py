"""Test skew-safe windows, interval bucketing and graph algorithms against brute force."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from querytrail.operators import graphs, joins, split_window
from querytrail.operators.intervals import INTERVAL_BUCKET_KEYS, assign_interval_buckets
from querytrail.operators.split_window import SkewSafeWindow
from querytrail.session import repartition_for_write, repartition_for_parallelism
from querytrail.sources import files
from tests.builders import as_dicts, make_df_from_columns, values


@pytest.fixture
def readings(spark):
    """Return a skewed DataFrame with one hot key and widely varying gaps between positions."""
    rng = Random(1)
    positions = rng.sample([*range(300), *range(2**33, 2**62, 2**53)], 600)
    return make_df_from_columns(
        spark,
        key=[rng.choice(["hot", "hot", str(rng.randrange(30))]) for _ in positions],
        position=positions,
        value=[rng.choice([None, None, None, -1, 2, 3]) for _ in positions],
    )


def group_by_key(df):
    groups = defaultdict(list)
    for row in sorted(as_dicts(df), key=lambda row: row["position"]):
        groups[row["key"]].append(row)
    return groups.values()


@pytest.mark.usefixtures("split_windows")
def test_running_aggregates_carry_across_segments(readings):
    value = F.col("value")
    result_df = SkewSafeWindow(["key"], ["position"], like=readings).preceding(
        readings,
        count=split_window.row_count(),
        total=split_window.total(value),
        highest=split_window.running_max(value),
        lowest=split_window.running_min(value),
        latest=split_window.last_non_null(value),
    )
    assert result_df.count() == readings.count()
    for rows in group_by_key(result_df):
        for i, row in enumerate(rows):
            preceding_values = [
                prev["value"] for prev in rows[:i] if prev["value"] is not None
            ]
            assert (row["count"], row["total"]) == (i, sum(preceding_values))
            assert row["highest"] == max(preceding_values, default=None)
            assert row["lowest"] == min(preceding_values, default=None)
            assert row["latest"] == [None, *preceding_values][-1]


@pytest.mark.usefixtures("split_windows")
def test_runs_are_numbered_across_segments(readings):
    numbered_df = SkewSafeWindow(["key"], ["position"], like=readings).number_runs(
        readings,
        "run",
        F.col("value").isNull(),
        lambda prev, curr: ~prev.eqNullSafe(curr),
    )
    for rows in group_by_key(numbered_df):
        assert rows[0]["run"] == 1
        for prev, curr in pairwise(rows):
            starts_new_run = (prev["value"] is None) != (curr["value"] is None)
            assert curr["run"] == prev["run"] + starts_new_run


@pytest.mark.usefixtures("split_windows")
def test_segments_are_balanced_despite_position_gaps(readings):
    window = SkewSafeWindow(["key"], ["position"], like=readings)
    sizes = values(window.segment_sizes(readings), "count")
    assert max(sizes) <= sum(sizes) / 16


@pytest.mark.parametrize("top_level", [2, 16])
def test_interval_shares_exactly_one_bucket_with_each_contained_point(spark, top_level):
    rng = Random(top_level)
    lows = [rng.randrange(60) for _ in range(300)]
    highs = [rng.choice([None, low + rng.randrange(50)]) for low in lows]
    keys = rng.choices("aab", k=len(lows))
    input_df = make_df_from_columns(
        spark, key=keys, id=list(range(len(lows))), low=lows, high=highs
    )

    buckets = defaultdict(lambda: ([], []))
    for row in as_dicts(assign_interval_buckets(input_df, ["key"], "id", top_level)):
        intervals, points = buckets[
            tuple(row[name] for name in ("key", *INTERVAL_BUCKET_KEYS))
        ]
        (points if row["high"] is None else intervals).append(row["id"])
    pair_counts = Counter(
        (i, p)
        for intervals, points in buckets.values()
        for i in intervals
        for p in points
    )
    assert pair_counts == {
        (interval, point): 1
        for interval, high in enumerate(highs)
        for point, low in enumerate(lows)
        if high is not None and highs[point] is None
        if keys[interval] == keys[point] and lows[interval] <= low < high
    }
    assert max(len(points) for _, points in buckets.values()) <= 2**top_level


def test_overlapping_intervals_do_not_cause_row_explosion(spark):
    size = 4_000
    high_expr = f"if(id & 1 = 1, {size}L, NULL) AS high"
    input_df = spark.range(size).selectExpr("0 AS key", "id", "id AS low", high_expr)
    assert assign_interval_buckets(input_df, ["key"], "id").count() < size * 16


def test_find_roots_resolves_long_chain(spark):
    edges = make_df_from_columns(spark, node=list(range(1, 70)), parent=list(range(69)))
    actual = graphs.find_roots(edges).select("node", "root", "depth").collect()
    assert sorted(actual) == [(node, 0, node) for node in range(1, 70)]


def test_only_final_checkpoint_remains_on_disk(spark):
    def count_checkpoints():
        names = files.list_names(spark, files.shared_folder(spark))
        return sum(name.startswith("graph-") for name in names)

    initial_count = count_checkpoints()
    edges = make_df_from_columns(spark, upstream=[0, 1, 2], downstream=[1, 2, 3])
    assert (
        graphs.shortest_paths(edges).count() == 6
        and count_checkpoints() == initial_count + 1
    )


def hop_distances(edges, start):
    hops, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                frontier.append(target)
    return hops


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(2)
    pairs = [
        *pairwise(rng.sample(range(100), 100)),
        *[(leaf, 140) for leaf in range(100, 140)],
    ]
    pairs += [rng.sample(range(200, 260), 2) for _ in range(30)]
    edges = make_df_from_columns(
        spark, low=list(map(min, pairs)), high=list(map(max, pairs))
    )
    undirected_edges = [*pairs, *[pair[::-1] for pair in pairs]]
    component_ids = {
        node: min(hop_distances(undirected_edges, node)) for node, _ in undirected_edges
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert sorted(graphs.connected_components(edges).collect()) == sorted(expected)


def test_shortest_paths_with_cycles_and_shortcuts(spark):
    pairs = [*pairwise(range(25)), (3, 9), (20, 15), (7, 7), (30, 31), (31, 30)]
    edges = make_df_from_columns(
        spark, upstream=[a for a, _ in pairs], downstream=[b for _, b in pairs]
    )
    expected = {
        (start, end, hops)
        for start, _ in pairs
        for end, hops in hop_distances(pairs, start).items()
    }
    assert sorted(graphs.shortest_paths(edges).collect()) == sorted(
        p for p in expected if p[2]
    )


def test_shortest_paths_finds_all_paths_through_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    sources = list(range(1, 40))
    targets = list(range(40, 70))
    edges = make_df_from_columns(
        spark, upstream=sources + [0] * 30, downstream=[0] * 39 + targets
    )
    hub_paths = graphs.shortest_paths(edges).filter("hops > 1")
    assert sorted(hub_paths.collect()) == [
        (start, end, 2) for start in sources for end in targets
    ]


@pytest.mark.parametrize(
    ("rows", "is_spread"), [(10, False), (10**6, True), (10**9, False)]
)
def test_repartition_for_parallelism_applies_only_to_medium_inputs(
    spark, rows, is_spread
):
    input_df = spark.range(0, rows, 1, 1)
    is_multicore = spark.sparkContext.defaultParallelism > 1
    assert (repartition_for_parallelism(input_df, "id") is not input_df) == (
        is_spread and is_multicore
    )


def test_repartition_for_write_bounds_partition_size_for_large_batches(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    input_df = spark.range(0, 3_000 * cores, 1, 3 * cores).selectExpr(
        "rpad(id, 15000, 'x') AS text"
    )
    input_df.write.parquet(str(tmp_path / "feed"), compression="none")
    batch_df = repartition_for_write(spark.read.parquet(str(tmp_path / "feed")), "text")
    sizes = values(batch_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(sizes) == 3_000 * cores
        and sizes[len(sizes) // 2] == 1_000
        and sizes[-1] <= 2_000
    )
