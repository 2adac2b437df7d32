"""Test nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from querytrail.llm import jobs, neighbours
from querytrail.llm.kd_tree import KdTree
from querytrail.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def recall(results, vectors, query_ids):
    """Check ranks and scores, then return recall@10. Vector IDs must be indices into ``vectors``."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        matches = sorted(row for row in results if row.query_id == query_id)
        ids = [row.vec_id for row in matches]
        assert [row.rank for row in matches] == list(range(1, 11))
        assert [row.score for row in matches] == pytest.approx(
            sorted(distances[ids]), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / (10 * len(query_ids))


def test_job_recall_on_sample_embeddings(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    results = jobs.nearest_embeddings(spark, sample_dir).collect()
    assert recall(results, vectors, range(0, len(rows), 100)) >= 0.9


@pytest.mark.parametrize(("clusters", "regions"), [(1, 64), (40, 64), (40, 4)])
def test_recall_across_many_cells_with_duplicate_vectors(
    spark, monkeypatch, clusters, regions
):
    monkeypatch.setattr(neighbours, "MAX_REGIONS", regions)
    rng = np.random.default_rng(1)
    centroids = 5 * rng.standard_normal((clusters, 32))
    vectors = centroids[rng.integers(clusters, size=6000)] + rng.standard_normal(
        (6000, 32)
    )
    vectors[::3] = vectors[0]
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    queries = embeddings.filter("vec_id % 50 = 0")
    results = nearest_neighbours(
        embeddings, queries, cell_rows=400, block_bytes=40_000
    ).collect()
    assert recall(results, vectors, range(0, 6000, 50)) >= 0.97
    assert recall(results, vectors, range(0, 6000, 150)) == 1


def test_search_is_numerically_stable_far_from_origin(spark):
    vectors = 1e9 + np.random.default_rng(2).standard_normal((3000, 8))
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    results = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0")
    ).collect()
    assert recall(results, vectors, range(0, 3000, 50)) >= 0.97


def test_handles_invalid_vectors_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings = [
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (1, [4.0]),
        (1, [4.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, embeddings + list(enumerate(invalid_vectors, 10)))
    )
    results = nearest_neighbours(
        embeddings, embeddings.filter("vec_id NOT IN (1, 2)")
    ).collect()
    assert sorted(results) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
    assert nearest_neighbours(embeddings.limit(0), embeddings).isEmpty()
    assert nearest_neighbours(embeddings, embeddings.limit(0)).isEmpty()


def test_duplicate_points_are_distributed_evenly_across_leaves():
    points = np.ones((64, 3))
    tie_breakers = np.arange(64)
    tree = KdTree.build(points, tie_breakers, depth=3)
    assert np.bincount(tree.leaf_of(points, tie_breakers)).tolist() == [8] * 8
    assert not tree.squared_gaps(points).any()


def test_chi_square_quantiles_match_published_tables():
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
