"""Approximate nearest neighbour search using stable random projections and kd-trees.

Under m Gaussian projections, the squared projected distance between two vectors is their squared
distance times a chi-square variable with m degrees of freedom. Each query therefore computes exact
distances to its projected neighbours, nearest leaf first, and stops early once the next candidate
is too far away to be likely to beat the k-th best (Sun et al., "SRS", 2014).

The top levels of the kd-tree are fitted on a bounded sample and partition the vectors into cells;
each task builds the subtree for its cell. A query is first shuffled to its home cell to get an
initial search radius. The queries are then broadcast in bounded blocks, so the cells are not
shuffled again. A query only searches the cells that the stopping test does not prune, and each task
returns at most k rows per query, so no shuffle scales with queries times cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querytrail.llm.arrays import bounded_slices, flatten_lists, run_offsets
from querytrail.llm.frames import hash_fraction
from querytrail.llm.kd_tree import KdTree
from querytrail.operators.split_window import SkewSafeWindow, row_count
from querytrail.sources.files import checkpoint, distribute_library

MAX_REGIONS = 1 << 15
SAMPLE_PER_REGION = 32

_MIN_CELLS = 8
_LEAF_SIZE = 128
# Maximum number of elements in any one matrix allocated for a batch of queries.
_MAX_BATCH_ELEMENTS = 1 << 21
_CELL_VECTOR_SCHEMA = "vec_id long, vector array<double>, cell long"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    projections: int = 8,
    confidence: float = 0.99,
    cell_rows: int = 16_384,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Find each query's ``k`` nearest vectors, as (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both inputs need ``vec_id`` and ``embedding`` columns. ``score`` is the exact Euclidean
    distance, with ties broken by the smaller id. Each true neighbour is found with probability at
    least ``confidence``. A query never matches its own id. Rows with a null id are dropped, as are
    vectors that are null, all zero or contain a null or non-finite component. Duplicate ids are
    deduplicated by keeping the lexicographically smallest vector. Shorter vectors are zero-padded.

    Each task holds about ``cell_rows`` vectors and at most ``block_bytes`` of queries at a time.
    The top-level tree has at most ``MAX_REGIONS`` leaves and is fitted on ``SAMPLE_PER_REGION``
    projected vectors per leaf.
    """
    spark = vectors.sparkSession
    distribute_library(spark)
    vectors = checkpoint(_prepare_vectors(vectors))
    queries = checkpoint(_prepare_vectors(queries))
    n_vectors, vector_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, query_dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors or not query_dim:
        return _top_k_neighbours(spark.createDataFrame([], _NEIGHBOUR_SCHEMA), k)

    directions = np.random.default_rng(0).standard_normal(
        (max(vector_dim, query_dim), projections)
    )
    space = _ProjectedSpace(directions, chi_square_quantile(confidence, projections), k)
    n_cells = max(n_vectors / cell_rows, _MIN_CELLS)
    index = spark.sparkContext.broadcast(
        (space, _fit_cell_partitioner(vectors, n_vectors, n_cells, space))
    )

    def assign_cells(df: DataFrame, is_query: bool) -> DataFrame:
        hashed = df.select("vec_id", "vector", F.xxhash64("vec_id").alias("tie"))
        assigned = hashed.mapInArrow(
            lambda batches: _assign_home_cells(batches, *index.value),
            _CELL_VECTOR_SCHEMA,
        )
        return assigned.withColumns(
            {"radius": F.lit(math.inf), "is_query": F.lit(is_query)}
        )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = assign_cells(vectors, False).repartitionById(
        n_partitions, F.col("cell").cast("int")
    )
    stored, queries = checkpoint(stored.sortWithinPartitions("cell")), assign_cells(
        queries, True
    )
    colocated = (
        stored.union(queries)
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query")
    )
    home_results = checkpoint(
        colocated.mapInArrow(
            lambda batches: _search_home_cells(batches, index.value[0]),
            _NEIGHBOUR_SCHEMA,
        )
    )

    kth_distance = F.when(F.count("*") == k, F.max("score")).alias("radius")
    radii = home_results.groupBy(F.col("query_id").alias("vec_id")).agg(kth_distance)
    queries_with_radius = (
        queries.drop("radius")
        .join(radii, "vec_id", "left")
        .fillna({"radius": math.inf})
    )
    queries_per_block = max(
        block_bytes // (8 * (len(directions) + projections + 2 * k)), 1
    )
    indexed_queries = _with_query_index(queries_with_radius)
    block_results = [
        _search_block(
            stored,
            indexed_queries.where(
                F.col("place").between(start, start + queries_per_block - 1)
            ),
            index,
        )
        for start in range(0, n_queries, queries_per_block)
    ]
    return _top_k_neighbours(reduce(DataFrame.union, block_results, home_results), k)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) for the given probability and degrees of freedom."""
    if not 0 < probability < 1:
        raise ValueError("the probability must lie between 0 and 1")
    shapes = degrees / 2 + np.arange(20 * degrees + 400)
    log_gammas = np.array([math.lgamma(shape + 1) for shape in shapes])
    low, high = 0.0, 10.0 * degrees + 200
    for _ in range(60):
        mid = (low + high) / 2
        cdf = np.exp(shapes * math.log(mid / 2) - mid / 2 - log_gammas).sum()
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


@dataclass(frozen=True)
class _ProjectedSpace:
    """Random projection and stopping test. Candidates are skipped if their squared projected
    distance exceeds ``stretch`` times the k-th best squared distance."""

    directions: np.ndarray
    stretch: float
    k: int

    def vectors(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        values, lengths = flatten_lists(pa.table(rows)["vector"])
        matrix = np.zeros((len(lengths), len(self.directions)))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        return matrix

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors, summing in a fixed order so that equal vectors give identical points."""
        points = np.zeros((self.directions.shape[1], len(vectors)))
        for component, direction in zip(
            np.ascontiguousarray(vectors.T), self.directions
        ):
            points += direction[:, None] * component
        return np.ascontiguousarray(points.T)


@dataclass(frozen=True)
class _CellPartitioner:
    """Top levels of the kd-tree. Each leaf is a region, hash-partitioned into ``shares`` cells."""

    regions: KdTree
    shares: int

    def of(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        return (
            self.regions.leaf_of(points, tiebreakers) * self.shares
            + tiebreakers % self.shares
        )

    def squared_gaps(self, points: np.ndarray, cell: int) -> np.ndarray:
        low, high = (
            bounds[cell // self.shares]
            for bounds in (self.regions.low, self.regions.high)
        )
        return np.square(np.clip(points, low, high) - points).sum(axis=1)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    grouped = rows.where(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.min(vector).alias("vector"))


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _fit_cell_partitioner(
    vectors: DataFrame, rows: int, n_cells: float, space: _ProjectedSpace
) -> _CellPartitioner:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = pa.array(
                space.project(space.vectors(batch)).tolist(), pa.list_(pa.float64())
            )
            yield pa.record_batch({"tie": batch["tie"], "point": points})

    depth = math.ceil(math.log2(min(n_cells, MAX_REGIONS)))
    sample_size = SAMPLE_PER_REGION << depth
    sample_key = hash_fraction("vec_id", F.lit("sample"))
    sampled_vectors = vectors.where(sample_key < sample_size / rows).withColumn(
        "tie", F.xxhash64("vec_id")
    )
    sample = sampled_vectors.mapInArrow(
        project_batches, "tie long, point array<double>"
    )
    sample = sample.orderBy("tie").limit(2 * sample_size).toArrow()
    points = flatten_lists(sample["point"])[0].reshape(-1, space.directions.shape[1])
    depth = min(depth, max(len(points).bit_length() - 1, 0))
    regions = KdTree.build(points, sample["tie"].to_numpy(), depth)
    return _CellPartitioner(regions, math.ceil(n_cells / regions.leaves))


def _assign_home_cells(
    batches: Iterator[pa.RecordBatch],
    space: _ProjectedSpace,
    partitioner: _CellPartitioner,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_ids = partitioner.of(
            space.project(space.vectors(batch)), batch["tie"].to_numpy()
        )
        yield batch.drop_columns("tie").append_column("cell", pa.array(cell_ids))


def _with_query_index(queries: DataFrame) -> DataFrame:
    queries = checkpoint(queries.withColumn("all", F.lit(0)))
    window = SkewSafeWindow(["all"], ["vec_id"], like=queries)
    return checkpoint(window.preceding(queries, place=row_count()))


def _search_block(stored: DataFrame, queries: DataFrame, index: Broadcast) -> DataFrame:
    """Broadcast a bounded block of queries and find their top k outside their home cells."""
    query_table = (
        queries.select("vec_id", "vector", "cell", "radius").toArrow().sort_by("vec_id")
    )
    block = stored.sparkSession.sparkContext.broadcast(
        query_table.combine_chunks().to_batches()[0]
    )
    candidates = stored.mapInArrow(
        lambda batches: _search_other_cells(batches, block.value, *index.value),
        _NEIGHBOUR_SCHEMA,
    )
    top_k = checkpoint(_top_k_neighbours(candidates, index.value[0].k).drop("rank"))
    block.destroy()
    return top_k


def _search_other_cells(
    batches: Iterator[pa.RecordBatch],
    queries: pa.RecordBatch,
    space: _ProjectedSpace,
    partitioner: _CellPartitioner,
) -> Iterator[pa.RecordBatch]:
    """Search one partition's cells in order, tightening each query's radius after every cell."""
    query_ids = queries["vec_id"].to_numpy()
    home_cells = queries["cell"].to_numpy()
    points = space.project(space.vectors(queries))
    radius = queries["radius"].to_numpy()
    scores, ids = _empty_top_k(len(queries), space.k)
    for cell_id, cell_batches in groupby(
        _split_by_cell_and_role(batches), lambda batch: batch["cell"][0].as_py()
    ):
        in_range = partitioner.squared_gaps(
            points, cell_id
        ) <= space.stretch * np.square(radius)
        updated_queries = queries.drop_columns("radius").append_column(
            "radius", pa.array(radius)
        )
        if len(
            active_queries := updated_queries.filter(in_range & (home_cells != cell_id))
        ):
            for results in _CellIndex(cell_batches, space).search_all([active_queries]):
                query_idx = np.searchsorted(query_ids, results["query_id"])
                _merge_top_k(
                    scores,
                    ids,
                    query_idx,
                    np.array(results["score"]),
                    np.array(results["vec_id"]),
                )
            radius = np.minimum(radius, scores[:, -1])
    yield _to_neighbour_batch(query_ids, scores, ids)


def _empty_top_k(n_queries: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full((n_queries, k), np.inf), np.zeros((n_queries, k), np.int64)


def _to_neighbour_batch(
    query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    is_filled = scores < np.inf
    repeated_query_ids = np.repeat(query_ids, is_filled.sum(axis=1))
    return pa.record_batch(
        {
            "query_id": repeated_query_ids,
            "vec_id": ids[is_filled],
            "score": scores[is_filled],
        }
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            np.full(len(batch), elements_per_row), _MAX_BATCH_ELEMENTS
        ):
            yield batch[row_slice]


def _split_by_cell_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches into slices that each have a single ``cell`` and ``is_query`` value."""
    for batch in batches:
        offsets = run_offsets(np.array(batch["cell"]), np.array(batch["is_query"]))
        yield from (batch[start:end] for start, end in pairwise(offsets))


def _search_home_cells(
    batches: Iterator[pa.RecordBatch], space: _ProjectedSpace
) -> Iterator[pa.RecordBatch]:
    """Index one cell's vectors at a time and stream that cell's queries through the index."""
    indexed_cell_id, cell_index = None, None
    groups = groupby(
        _split_by_cell_and_role(batches),
        lambda batch: (batch["cell"][0], batch["is_query"][0]),
    )
    for (cell_id, is_query), group_batches in groups:
        if not is_query.as_py():
            indexed_cell_id = cell_id
            cell_index = _CellIndex(group_batches, space)
        elif indexed_cell_id == cell_id:
            yield from cell_index.search_all(group_batches)


class _CellIndex:
    """In-memory kd-tree index over one cell's vectors, stored in leaf order."""

    def __init__(self, batches: Iterator[pa.RecordBatch], space: _ProjectedSpace):
        table = pa.Table.from_batches(list(batches)).sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        vectors = space.vectors(table)
        # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's top k.
        vector_keys = pd.Series(map(bytes, vectors))
        keep_mask = (
            vector_keys.groupby(vector_keys, sort=False).cumcount().to_numpy()
            <= space.k
        )
        ids, vectors = ids[keep_mask], vectors[keep_mask]

        points = space.project(vectors)
        self._tree = KdTree.build(
            points, ids, ((len(ids) - 1) // _LEAF_SIZE).bit_length()
        )
        leaf_ids = self._tree.leaf_of(points, ids)
        order = np.argsort(leaf_ids, kind="stable")
        self.leaves = self._tree.leaves
        self._bounds = np.searchsorted(leaf_ids[order], np.arange(self.leaves + 1))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._points = points[order]
        self._space = space

    def search_all(self, queries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run ``search`` on any number of queries, batching them to bound memory use."""
        elements_per_query = (
            self.leaves + _LEAF_SIZE + len(self._space.directions) + self._space.k
        )
        return map(self.search, _split_batches(queries, elements_per_query))

    def search(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return up to k neighbours within each query's ``radius``.

        Each query visits its nearest leaf, then the next two, the next four and so on. Within
        each step, a leaf is scanned for all of its queries at once.
        """
        space = self._space
        query_ids = queries["vec_id"].to_numpy()
        vectors = space.vectors(queries)
        radius = queries["radius"].to_numpy().copy()
        points = space.project(vectors)
        leaf_sq_distances = self._tree.squared_gaps(points)
        scores, ids = _empty_top_k(len(points), space.k)

        for leaf, active in _iter_leaf_visits(leaf_sq_distances):
            active = active[
                leaf_sq_distances[active, leaf]
                <= space.stretch * np.square(radius[active])
            ]
            if not len(active):
                continue
            leaf_rows = slice(*self._bounds[leaf : leaf + 2])
            sq_radius = np.square(radius[active])
            is_candidate = _prefilter_pairs(
                points[active], self._points[leaf_rows], space.stretch * sq_radius
            )
            is_candidate &= _prefilter_pairs(
                vectors[active], self._vectors[leaf_rows], sq_radius
            )
            query_idx, row_idx = np.nonzero(
                is_candidate & (query_ids[active, None] != self._ids[leaf_rows])
            )
            query_idx = active[query_idx]
            row_idx = leaf_rows.start + row_idx
            distances = _pair_distances(vectors, query_idx, self._vectors, row_idx)
            if (in_range := distances <= radius[query_idx]).any():
                _merge_top_k(
                    scores,
                    ids,
                    query_idx[in_range],
                    distances[in_range],
                    self._ids[row_idx[in_range]],
                )
                radius[active] = np.minimum(radius[active], scores[active, -1])
        return _to_neighbour_batch(query_ids, scores, ids)


def _iter_leaf_visits(
    leaf_sq_distances: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """For each search step, yield every visited leaf with the indices of the queries visiting it."""
    leaf_order = np.argsort(leaf_sq_distances, axis=1, kind="stable")
    for step in range(leaf_sq_distances.shape[1].bit_length()):
        leaves = leaf_order[:, (1 << step) - 1 : (2 << step) - 1]
        visit_mask = np.zeros(leaf_sq_distances.shape[::-1], bool)
        visit_mask[leaves, np.arange(len(leaf_sq_distances))[:, None]] = True
        for leaf in np.flatnonzero(visit_mask.any(axis=1)):
            yield leaf, np.flatnonzero(visit_mask[leaf])


def _prefilter_pairs(
    left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose squared distance may be within the left row's limit.

    Uses a single matrix product. The squared norms are scaled down by far more than the rounding
    error, so there are no false negatives.
    """
    left_sq_norms, right_sq_norms = (
        (1 - 1e-10) * np.square(matrix).sum(axis=1) for matrix in (left, right)
    )
    return ~(right_sq_norms - 2 * (left @ right.T) > (limits - left_sq_norms)[:, None])


def _pair_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    sq_distances = np.empty(len(left_rows))
    chunk_size = max(_MAX_BATCH_ELEMENTS // left.shape[1], 1)
    for start in range(0, len(sq_distances), chunk_size):
        chunk = slice(start, start + chunk_size)
        difference = left[left_rows[chunk]] - right[right_rows[chunk]]
        sq_distances[chunk] = np.einsum("ij,ij->i", difference, difference)
    return np.sqrt(sq_distances)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    score: np.ndarray,
    vec_id: np.ndarray,
) -> None:
    """Merge candidates into each query's top-k ``scores`` and ``ids``, in place."""
    affected_queries = np.unique(query)
    k = scores.shape[1]
    query = np.append(np.repeat(affected_queries, k), query)
    score = np.append(scores[affected_queries], score)
    vec_id = np.append(ids[affected_queries], vec_id)
    order = np.lexsort((vec_id, score, query))
    top_k_idx = order[
        np.searchsorted(query[order], affected_queries)[:, None] + np.arange(k)
    ]
    scores[affected_queries], ids[affected_queries] = (
        score[top_k_idx],
        vec_id[top_k_idx],
    )
