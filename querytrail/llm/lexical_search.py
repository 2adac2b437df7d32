"""Exact top-k BM25 search over a corpus for many queries, using integer arithmetic.

Queries are processed in bounded blocks. Each block is broadcast, the index is filtered to its
terms, and every task scores batches of its segments term-at-a-time. A task carries its k-th best
score into the next batch as a pruning threshold, so it can stop creating score accumulators
earlier. Each task emits at most k rows per query.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from querytrail.llm.accumulators import Postings, contenders
from querytrail.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    run_offsets,
    rebatch_by_key,
)
from querytrail.llm.frames import text_or_empty
from querytrail.llm.lexical_index import LexicalIndex, extract_terms
from querytrail.operators.split_window import SkewSafeWindow, total
from querytrail.schema import BIGINT, INT, build_schema
from querytrail.sources import files
from querytrail.sources.tables import empty_dataframe

BLOCK_BYTES = 16 << 20

# Added to the byte length of each query term when sizing a block.
_TERM_OVERHEAD_BYTES = 32

# Segments are searched in batches of about this size to amortize the fixed cost of each query step.
_RUN_BYTES = 24 << 20
# Target size of the compressed posting lists processed by each task.
_TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: term frequency saturation k1 in tenths, length normalisation b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        """Return the inverse document frequency (IDF) of a term, in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def dampings(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm, ``k1 * (1 - b + b * dl / avgdl)``, in thousandths."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries with their terms (rarest first) and the statistics needed for scoring."""

    ids: pa.Array
    terms: list[list[bytes]]
    weights: dict[bytes, int]
    scoring: BM25Params
    n_documents: int
    n_terms: int


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    query_id: str = "query_id",
    bm25_params: BM25Params = BM25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top k documents with a positive score.

    The output columns are the query id, ``rank``, ``doc_id`` and ``score``. A query is the set of
    terms in the ``text`` of all rows that share a ``query_id``, which may be null, so duplicate
    rows and terms count once. Null or empty text, empty input and an empty index produce no hits.
    Ties are broken by ascending ``doc_id``. Other columns are ignored. Queries are never split
    across blocks, so a block may exceed ``block_bytes`` by at most one query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    files.distribute_library(queries.sparkSession)
    query_id_type = queries.schema[query_id].dataType
    schema = build_schema(query=query_id_type, doc_id=BIGINT, score=BIGINT)
    term = F.explode(F.array_distinct(extract_terms(text_or_empty())))
    query_terms_df = _assign_query_blocks(
        queries.select(query_id, term).toDF("query", "term"), block_bytes
    )
    max_block_id = query_terms_df.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]
    block_results = [
        _search_block(
            index,
            query_terms_df.filter(F.col("block") == block_id),
            k,
            bm25_params,
            schema,
        )
        for block_id in range(max_block_id + 1)
    ]
    empty_df = empty_dataframe(
        queries.sparkSession, StructType([*schema, *build_schema(rank=INT)])
    )
    hits_df = reduce(DataFrame.union, block_results, empty_df)
    return hits_df.select(F.col("query").alias(query_id), "rank", "doc_id", "score")


def _assign_query_blocks(terms: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate query terms and assign each query to one ``block`` by cumulative size."""
    terms = files.checkpoint(terms.distinct().withColumn("key", F.xxhash64("query")))
    query_size = F.sum(F.length("term") + _TERM_OVERHEAD_BYTES)
    sizes_df = terms.groupBy("key").agg(query_size.alias("size"), F.lit(0).alias("all"))
    offsets_df = SkewSafeWindow(["all"], ["key"], like=sizes_df).preceding(
        sizes_df, before=total(F.col("size"))
    )
    return terms.join(
        offsets_df.selectExpr("key", f"before div {block_bytes} AS block"), "key"
    )


def _search_block(
    index: LexicalIndex,
    wanted: DataFrame,
    k: int,
    bm25_params: BM25Params,
    schema: StructType,
) -> DataFrame:
    spark = wanted.sparkSession
    scratch_path = f"{files.scratch_folder(spark, 'postings')}/rows"
    postings_df = files.materialize(
        index.restricted_to(wanted.select("term").distinct()), scratch_path
    )
    block_bc = spark.sparkContext.broadcast(
        _build_query_block(index, wanted, postings_df, bm25_params)
    )

    # Cost depends on the queries rather than the small input size, so set an explicit partition
    # count to stop Spark from coalescing partitions.
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        2 * n_cores, files.get_size_bytes(spark, scratch_path) // _TASK_BYTES
    )
    segments_df = postings_df.repartition(n_partitions, "segment").sortWithinPartitions(
        "segment"
    )
    hits_df = segments_df.mapInArrow(
        lambda batches: _top_k_hits(batches, block_bc.value, k), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    ranked_df = files.checkpoint(
        hits_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    )
    block_bc.destroy()
    files.discard(spark, scratch_path)
    return ranked_df


def _build_query_block(
    index: LexicalIndex, wanted: DataFrame, rows: DataFrame, bm25_params: BM25Params
) -> _QueryBlock:
    """Collect a block of queries and weight their terms by corpus-wide document frequency."""
    doc_freq_table = (
        rows.dropna(subset="term")
        .groupBy("term")
        .agg(F.sum(F.size("documents")))
        .toArrow()
    )
    doc_freqs = dict(zip(*[column.to_pylist() for column in doc_freq_table.columns]))
    weights = {
        term: bm25_params.weight(doc_freq, index.n_documents)
        for term, doc_freq in doc_freqs.items()
    }
    pairs = wanted.select("query", "term").toArrow()
    terms_by_query = defaultdict(list)
    for query, term in zip(pairs["query"].to_pylist(), pairs["term"].to_pylist()):
        if weights.get(term):
            terms_by_query[query].append(term)
    sorted_terms = [
        sorted(query_terms, key=doc_freqs.get)
        for query_terms in terms_by_query.values()
    ]
    query_ids = pa.array(list(terms_by_query), pairs["query"].type)
    return _QueryBlock(
        query_ids, sorted_terms, weights, bm25_params, index.n_documents, index.n_terms
    )


def _top_k_hits(
    batches: Iterable[pa.RecordBatch], block: _QueryBlock, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top k documents for each query within one partition's segments."""
    top_hits = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(block.terms)
    for segment_batch in _batch_segments(_iter_segments(batches)):
        doc_ids, postings = _score_postings(segment_batch, block)
        for query_idx, terms in enumerate(block.terms):
            ids, scores = top_hits[query_idx]
            threshold = int(scores[-1]) if len(scores) == k else 1
            query_postings = [postings[term] for term in terms if term in postings]
            candidates, candidate_scores, _ = contenders(query_postings, k, threshold)
            if len(candidates):
                ids, scores = np.append(ids, doc_ids[candidates]), np.append(
                    scores, candidate_scores
                )
                top_indices = np.lexsort([ids, -scores])[:k]
                top_hits[query_idx] = ids[top_indices], scores[top_indices]
    if top_hits:
        query_ids = block.ids.take(
            np.repeat(np.arange(len(top_hits)), [len(ids) for ids, _ in top_hits])
        )
        columns = [query_ids, *map(np.concatenate, zip(*top_hits))]
        yield pa.record_batch(columns, names=["query", "doc_id", "score"])


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in rebatch_by_key(batches, ["segment"]):
        offsets = run_offsets(table["segment"].to_numpy())
        yield from (table[start:end] for start, end in zip(offsets, offsets[1:]))


def _batch_segments(segments: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Batch consecutive segments, flushing each batch once it reaches or exceeds ``_RUN_BYTES``."""
    buffer, buffered_bytes = [], 0
    for segment in segments:
        buffer.append(segment)
        if (buffered_bytes := buffered_bytes + segment.nbytes) >= _RUN_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _score_postings(
    segment_batch: pa.Table, block: _QueryBlock
) -> tuple[np.ndarray, dict[bytes, Postings]]:
    """Return a segment batch's document ids and each term's postings with their BM25 scores."""
    headers = segment_batch.filter(segment_batch["term"].is_null())
    posting_lists = segment_batch.filter(segment_batch["term"].is_valid())
    doc_lengths, docs_per_segment = flatten_lists(headers["counts"])
    length_norms = block.scoring.dampings(doc_lengths, block.n_documents, block.n_terms)
    encoded = posting_lists["term"].combine_chunks().dictionary_encode()
    terms = encoded.dictionary.to_pylist()
    term_ids = encoded.indices.to_numpy()
    sort_indices = term_ids.argsort(kind="stable")
    posting_lists = posting_lists.take(sort_indices)

    # Renumber documents across the batch so that each term's concatenated lists stay sorted.
    documents, list_lengths = flatten_lists(posting_lists["documents"])
    segment_indices = (
        headers["segment"].to_numpy().searchsorted(posting_lists["segment"].to_numpy())
    )
    documents = documents + np.repeat(
        lengths_to_offsets(docs_per_segment).astype(np.int32)[segment_indices],
        list_lengths,
    )
    offsets = lengths_to_offsets(list_lengths)[run_offsets(term_ids[sort_indices])]
    term_freqs = flatten_lists(posting_lists["counts"])[0].astype(np.int64)
    scores = 10**9 * term_freqs // (1000 * term_freqs + length_norms[documents])
    scores *= np.repeat(
        np.array([block.weights[term] for term in terms], np.int64), np.diff(offsets)
    )
    max_scores = np.maximum.reduceat(scores, offsets[:-1]).tolist()
    return flatten_lists(headers["doc_ids"])[0], {
        term: Postings(documents[start:end], scores[start:end], max_score)
        for term, start, end, max_score in zip(
            terms, offsets.tolist(), offsets[1:].tolist(), max_scores
        )
    }
