"""Test suffix-array deduplication against a brute-force index of all byte windows."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querytrail.llm import jobs, prefix_free
from querytrail.llm.repeated_passages import (
    assign_blocks,
    kept_text,
    remove_repeated_passages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents, generate_prose


def brute_force_removed_ranges(rows, window):
    """Return the byte ranges that should be removed from each (doc_id, text) row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"x" * window
        results.append([match.span() for match in re.finditer(b"x+", removal_mask)])
    return results


def assert_matches_brute_force(docs, window=50, **options):
    rows = remove_repeated_passages(docs, window, **options).collect()
    assert len(rows) == docs.count()
    expected = brute_force_removed_ranges(
        [(row.doc_id, row.text) for row in rows], window
    )
    assert [[tuple(span) for span in row.removed] for row in rows] == expected


def make_overlapping_texts(count):
    rng = random.Random(1)
    source_text = generate_prose(0, 400, "fr")
    starts_per_text = [
        [rng.randrange(len(source_text)) for _ in range(4)] for _ in range(count)
    ]
    return [
        "|".join(source_text[start : start + rng.randint(20, 130)] for start in starts)
        for starts in starts_per_text
    ]


@pytest.mark.parametrize("options", [{}, {"crowded_from": 4, "block_bytes": 3000}])
def test_handles_overlapping_passages_and_edge_cases(spark, options):
    texts = [
        *make_overlapping_texts(80),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
    ]
    ids = random.Random(2).sample(range(-1000, 1000), len(texts))
    assert_matches_brute_force(documents(spark, texts, ids), **options)


@pytest.mark.parametrize(("window", "anchor_width"), [(12, 1), (12, 5), (12, 12)])
def test_handles_binary_alphabet_across_anchor_widths(spark, window, anchor_width):
    rng = random.Random(3)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(
        documents(spark, texts), window, anchor_width=anchor_width, crowded_from=300
    )


def test_handles_duplicate_and_null_doc_ids(spark):
    text_a = generate_prose(1, 30)
    text_b = generate_prose(2, 30)
    texts = [
        text_a,
        text_a,
        text_b,
        text_a,
        text_b + text_a,
        text_b,
        generate_prose(3, 30),
        generate_prose(3, 30),
    ]
    assert_matches_brute_force(
        documents(spark, texts, [1, 1, 1, None, 2, 2, None, 2**63 - 1])
    )


def test_hot_doc_id_and_duplicate_rows_do_not_skew_blocks(spark):
    skewed_df = spark.range(9000).selectExpr(
        "7L AS doc_id", "least(id, 999) AS variant", "'' AS text"
    )
    sizes = [
        size
        for _, size in assign_blocks(skewed_df, 10).groupBy("block").count().collect()
    ]
    assert sum(sizes) == 1000 and max(sizes) < 150


def test_handles_text_longer_than_one_parse_chunk(spark):
    long_text = generate_prose(4, 200_000)
    assert_matches_brute_force(
        documents(spark, [long_text[1_048_000:1_049_000], long_text, long_text[5:]])
    )


def test_kept_text_drops_partially_removed_utf8_characters(spark):
    shared = generate_prose(5, 20)
    docs = documents(spark, [f"ĩ{shared}😀", f"one é{shared}😁 two"])
    deduplicated_df = remove_repeated_passages(docs).withColumn("text", kept_text())
    assert [row.text for row in sort_by_doc_id(deduplicated_df)] == [
        f"ĩ{shared}😀",
        "one  two",
    ]


@settings(deadline=None, max_examples=200)
@given(st.text("ab\0", min_size=1, max_size=150), st.integers(1, 4), st.integers(1, 6))
def test_prefix_free_suffix_order_matches_naive_sort(text, width, modulus):
    text *= 3
    parsing = prefix_free.parse_phrases(
        np.frombuffer(text.encode(), np.uint8), width, modulus
    )
    for depth in (9, len(text)):
        order = prefix_free.suffix_order(parsing, np.arange(len(text)), depth)
        prefixes = [text[i : i + depth] for i in range(len(text))]
        assert [prefixes[i] for i in order] == sorted(prefixes)


def test_repetitive_text_has_small_dictionary_and_short_parse():
    data = np.frombuffer(generate_prose(1, 200).encode() * 100, np.uint8)
    parsing = prefix_free.parse_phrases(data)
    assert (
        len(parsing.dictionary) < len(data) / 50
        and len(parsing.entries) < len(data) / 4
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    docs = [
        (row.doc_id, row.text)
        for row in sort_by_doc_id(jobs.read_documents(spark, sample_dir))
    ]
    expected = []
    for (doc_id, text), spans in zip(docs, brute_force_removed_ranges(docs, 50)):
        retained_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        size = len(text.encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append((doc_id, size, size - len(retained_bytes), len(spans), digest))
    assert sort_by_doc_id(jobs.repeated_passages(spark, sample_dir)) == expected
