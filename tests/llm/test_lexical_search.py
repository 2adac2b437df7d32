"""Test BM25 search against brute-force scoring, and check accumulator pruning."""

import math
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from querytrail.llm import jobs, lexical_search
from querytrail.llm.accumulators import Postings, contenders
from querytrail.llm.expected import BENCHMARK_MATCHES_SQL
from querytrail.llm.lexical_index import TERM_PATTERN, build_index, open_index
from querytrail.llm.lexical_search import search
from tests.builders import make_df_from_columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def terms(text):
    return re.findall(TERM_PATTERN.encode(), (text or "").encode().lower())


def brute_force_search(docs, queries, k):
    term_counts = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id] |= set(terms(text))

    def score(counts, query_terms):
        length_norm = 8 * (10 + 90 * counts.total() * n_docs // n_terms)
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in query_terms
        )

    def get_top_k(query_terms):
        return sorted(
            (-score(counts, query_terms), doc_id) for doc_id, counts in term_counts
        )[:k]

    return Counter(
        (query_id, rank, doc_id, -neg_score)
        for query_id, query_terms in terms_by_query.items()
        for rank, (neg_score, doc_id) in enumerate(get_top_k(query_terms), 1)
        if neg_score
    )


def as_postings(scores_by_doc):
    doc_ids = sorted(scores_by_doc)
    scores = np.array([scores_by_doc[doc_id] for doc_id in doc_ids], np.int64)
    return Postings(np.array(doc_ids, np.int32), scores, int(scores.max()))


def make_queries_df(spark, pairs):
    return make_df_from_columns(
        spark,
        query_id=[query_id for query_id, _ in pairs],
        text=[text for _, text in pairs],
    )


@given(
    st.lists(
        st.dictionaries(st.integers(0, 12), st.integers(0, 4), min_size=1), max_size=7
    ),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_contenders_returns_top_k_with_ties(posting_lists, k, min_score):
    totals = sum(map(Counter, posting_lists), Counter())
    threshold = max([min_score, *sorted(totals.values(), reverse=True)[k - 1 : k]])
    doc_ids, scores, _ = contenders(
        [as_postings(postings) for postings in posting_lists], k, min_score
    )
    assert dict(zip(doc_ids, scores)) == {
        doc_id: total for doc_id, total in totals.items() if total >= threshold
    }


def test_frequent_terms_affect_ranking_without_creating_accumulators():
    rare = dict.fromkeys(range(20), 1_000)
    frequent = {doc_id: doc_id % 100 for doc_id in range(50_000)}
    doc_ids, scores, n_accumulators = contenders(
        [as_postings(rare), as_postings(frequent)], 3
    )
    assert (doc_ids.tolist(), scores.tolist(), n_accumulators) == (
        [17, 18, 19],
        [1_017, 1_018, 1_019],
        20,
    )


@pytest.mark.parametrize(
    ("segment_bytes", "block_bytes", "k"), [(1 << 23, 1 << 24, 10), (900, 3_000, 3)]
)
def test_search_matches_brute_force_across_segment_and_block_sizes(
    spark, segment_bytes, block_bytes, k
):
    texts = [generate_prose(seed % 90, 5 + seed % 45) for seed in range(200)] + [
        "the of the"
    ] * 100
    texts += EDGE_CASE_TEXTS + [generate_prose(1, 150_000) + " Finis_Terrae"]
    ids = random.Random(1).sample(range(-50, 1_000), len(texts))
    docs = [*zip(ids, texts), (None, texts[0]), (ids[1], texts[1])]
    queries = list(
        enumerate([*texts[:12], *EDGE_CASE_TEXTS, "THE, the", "terrae", "absent", "äö"])
    )
    queries += [(None, "two words"), (0, texts[0]), (1, "nul")]
    corpus = documents(
        spark, [text for _, text in docs], [doc_id for doc_id, _ in docs]
    )
    index = build_index(with_conflicting_columns(corpus), segment_bytes=segment_bytes)
    queries_df = with_conflicting_columns(make_queries_df(spark, queries))
    results = search(index, queries_df, k, block_bytes=block_bytes)
    assert Counter(map(tuple, results.collect())) == brute_force_search(
        docs, queries, k
    )


def test_persisted_index_is_searchable_and_splits_frequent_term_postings(
    spark, tmp_path
):
    texts = [f"common rare{doc_id}" for doc_id in range(300)]
    build_index(documents(spark, texts), str(tmp_path / "index"), segment_bytes=800)
    index = open_index(spark, str(tmp_path / "index"))
    assert (index.n_documents, index.n_terms) == (300, 600)
    assert index.rows.selectExpr("max(size(documents))").first()[0] <= 11
    results = search(index, make_queries_df(spark, [("by name", "Rare7 common")]), k=2)
    assert sorted(row[:3] for row in results.collect()) == [
        ("by name", 1, 7),
        ("by name", 2, 0),
    ]


def test_search_returns_no_rows_without_documents_terms_or_queries(spark):
    docs = documents(spark, ["word", "other"])
    queries_df = make_queries_df(spark, [(1, "word")])
    cases = [
        (docs.limit(0), queries_df),
        (documents(spark, [None, "!"]), queries_df),
        (docs, queries_df.limit(0)),
    ]
    for corpus, queries in cases:
        results = search(build_index(corpus), queries)
        assert (
            results.columns == ["query_id", "rank", "doc_id", "score"]
            and results.isEmpty()
        )


def test_job_matches_reference_sql(spark, sample_dir):
    matches = jobs.benchmark_matches(spark, sample_dir)
    assert_matches_corpus_sql(matches, BENCHMARK_MATCHES_SQL, sample_dir)


def test_separately_indexed_batches_rank_as_single_corpus(spark, tmp_path):
    texts = [generate_prose(seed % 25, 5 + seed % 25) for seed in range(60)]
    docs = make_df_from_columns(spark, doc_id=list(range(60)), text=texts)
    batch_filters = {"first": "doc_id < 20", "empty": "false", "second": "doc_id >= 20"}
    for name, condition in batch_filters.items():
        build_index(
            docs.filter(condition).coalesce(2),
            str(tmp_path / name),
            segment_bytes=1_000,
        )
    index = open_index(spark, *[str(tmp_path / name) for name in batch_filters])
    queries = make_df_from_columns(spark, query_id=[1, 2, 3], text=texts[3:30:9])
    results = Counter(map(tuple, search(index, queries, k=5).collect()))
    assert (
        results == brute_force_search(docs.collect(), queries.collect(), 5)
        and len(results) == 15
    )


def test_rare_terms_are_packed_into_shared_rows_without_loss(spark, tmp_path):
    texts = [
        " ".join(f"w{doc_id}x{word}" for word in range(100)) for doc_id in range(50)
    ]
    index = build_index(documents(spark, texts).coalesce(1), str(tmp_path / "index"))
    assert spark.read.parquet(str(tmp_path / "index")).count() < 100
    term_rows = index.rows.dropna(subset="term").collect()
    assert sorted(bytes(row.term) for row in term_rows) == sorted(
        terms(" ".join(texts))
    )


def test_small_segments_are_scored_in_single_pass(spark, monkeypatch):
    texts = [
        f"common rare{doc_id % 7}" + " filler" * (doc_id % 5) for doc_id in range(200)
    ]
    index = build_index(documents(spark, texts), segment_bytes=800)
    bm25 = lexical_search.BM25Params()
    corpus_stats = (index.n_documents, index.n_terms)
    weights = {b"rare3": bm25.weight(29, 200), b"common": bm25.weight(200, 200)}
    block = lexical_search._QueryBlock(
        pa.array([1]), [list(weights)], weights, bm25, *corpus_stats
    )
    postings = (
        index.restricted_to(make_df_from_columns(spark, term=list(weights)))
        .sort("segment")
        .toArrow()
    )
    expected = sorted(brute_force_search(enumerate(texts), [(1, "rare3 common")], 10))

    def count_scoring_passes():
        with patch.object(lexical_search, "contenders", wraps=contenders) as spy:
            (hits,) = lexical_search._top_k_hits(postings.to_batches(), block, 10)
        assert [(hit["doc_id"], hit["score"]) for hit in hits.to_pylist()] == [
            row[2:] for row in expected
        ]
        return spy.call_count

    assert count_scoring_passes() == 1
    monkeypatch.setattr(lexical_search, "_RUN_BYTES", 1_000)
    assert count_scoring_passes() > 1
