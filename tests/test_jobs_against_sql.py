"""Compare each job's output with its reference SQL query, where one exists."""

import re

import pytest

from querytrail.cli import JOBS
from querytrail.plans import expected_sql, has_expected_sql
from querytrail.reports import search
from tests.comparison import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [name for name in JOBS if has_expected_sql(name)]
READ_ONLY_JOBS = [
    name
    for name in JOBS_WITH_EXPECTED_SQL
    if JOBS[name].__module__.endswith(("accounting", "analysis", "capture"))
]


@pytest.mark.usefixtures("split_windows")
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), expected_sql(name), awkward_dir)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_job_matches_sql_on_sample_data(spark, sample_dir, capsys, name):
    result_df = JOBS[name](spark, sample_dir)
    assert_matches_sql(result_df, expected_sql(name), sample_dir)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


def test_match_counts_are_correct_across_multiple_scans(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(search, "PATTERNS_PER_SCAN", 5)
    counts_df = JOBS["count_matches"](spark, awkward_dir)
    assert_matches_sql(counts_df, expected_sql("count_matches"), awkward_dir)


@pytest.mark.parametrize(
    "name", ["slowest_statements", "top_digests_per_day", "explain_load_change"]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, capsys, name
):
    JOBS[name](spark, sample_dir).explain()
    assert re.search("WindowGroupLimit .* Partial", capsys.readouterr().out)


def test_truncation_shuffles_text_once(spark, sample_dir, capsys):
    JOBS["truncate_statements"](spark, sample_dir).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum(
            "original_bytes" in columns or "first#" in columns
            for columns in exchange_inputs
        )
        == 1
    )
    assert not any("query#" in columns for columns in exchange_inputs)
