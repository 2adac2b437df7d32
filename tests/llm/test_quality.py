"""Test the quality rules against a SQL reference and with one failing text per rule."""

import duckdb
import pytest

from querytrail.llm import jobs
from querytrail.llm.expected import QUALITY_VERDICTS_SQL
from querytrail.llm.quality import Threshold, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    get_physical_plan,
    generate_prose,
)

WORDS = generate_prose(1, 120).split()
LINES = [" ".join(WORDS[i : i + 4]) for i in range(0, 120, 4)]

# Synthetic low-quality texts, each designed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "n_words": "the text is too short",
    "mean_word_length": " ".join(word * 5 for word in WORDS[:20]),
    "symbols_per_word": " ".join(f"{word}#" for word in WORDS[:20]),
    "letterless_word_ratio": " ".join(f"{word} {n}" for n, word in enumerate(WORDS)),
    "stop_word_ratio": " ".join(f"x{word}" for word in WORDS),
    "repeat_word_ratio": " ".join(WORDS + WORDS[:30]),
    "duplicate_line_ratio": "\n".join(f"{line}\nmore to read" for line in LINES),
    "bullet_line_ratio": "\n".join(f"- {line}" for line in LINES),
    "ellipsis_line_ratio": "\n".join(f"{line}..." for line in LINES),
    "words_per_line": "\n".join(WORDS),
}


def assert_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", jobs.read_documents(spark, data_dir).toArrow())
        expected = connection.sql(f"{QUALITY_VERDICTS_SQL} ORDER BY doc_id").fetchall()
    assert sort_by_doc_id(jobs.quality_verdicts(spark, data_dir)) == expected


def test_matches_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(spark, sample_dir)


def test_matches_sql_on_edge_cases_and_overlapping_repeats(spark, tmp_path):
    repetitive_texts = ["a " * n for n in (4, 5, 6, 900)] + [
        "a b c d e x a b c d e",
        "a\r\na\n\n\na",
    ]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *FAILING_TEXT_BY_RULE.values(), *repetitive_texts]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(spark, str(tmp_path))


def test_each_rule_flags_only_its_failing_text_and_long_text_passes(spark):
    docs = documents(
        spark, [*FAILING_TEXT_BY_RULE.values(), generate_prose(2, 300_000)]
    )
    rows = sort_by_doc_id(apply_quality_rules(docs).drop("text"))
    assert [row.failed_rules for row in rows] == [
        [name] for name in FAILING_TEXT_BY_RULE
    ] + [[]]
    assert [row.kept for row in rows] == [False] * len(FAILING_TEXT_BY_RULE) + [True]


def test_thresholds_are_inclusive_and_unknown_metrics_are_rejected(spark):
    docs = documents(spark, ["a", "a b", "a b c", "a b c d"])
    result_df = apply_quality_rules(docs, [Threshold("n_words", 2, 3)])
    assert [row.kept for row in sort_by_doc_id(result_df)] == [False, True, True, False]
    with pytest.raises(ValueError, match="colour"):
        apply_quality_rules(docs, [Threshold("colour", 1)])


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_physical_plan(jobs.quality_verdicts(spark, sample_dir))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
