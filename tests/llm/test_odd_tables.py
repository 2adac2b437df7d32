"""Test every document job on empty tables, null and duplicate IDs, and column name conflicts."""

from collections import Counter

import pytest

from querytrail.llm import jobs
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns

DOCUMENT_JOBS = [
    jobs.license_scan,
    jobs.simhash_groups,
    jobs.token_counts,
    jobs.packed_sequences,
    jobs.language_predictions,
    jobs.piece_segmentations,
    jobs.quality_verdicts,
    jobs.repeated_passages,
    jobs.secret_findings,
    jobs.quality_scores,
    jobs.fill_in_middle_examples,
]
IDS = [None, None, 0, 0, 2, -5, 2**63 - 1]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    texts = [
        None,
        generate_prose(1, 30),
        generate_prose(2, 30),
        generate_prose(2, 30),
        "",
        generate_prose(2, 30),
        None,
    ]
    edge_case_docs = documents(
        spark, texts, IDS, [None, "en", "en", "en", "de", None, None]
    )
    tables = {
        "odd": edge_case_docs,
        "clashing": with_conflicting_columns(edge_case_docs),
        "empty": edge_case_docs.limit(0),
        "blank": documents(spark, [None, ""]),
        "long": documents(spark, [generate_prose(3, 250_000) + "x" * 100_000]),
    }
    root = tmp_path_factory.mktemp("corpora")
    for name, docs in tables.items():
        docs.coalesce(1).write.parquet(str(root / name / "documents.parquet"))
        labels = docs.selectExpr("doc_id", "int(length(text) > 0) AS quality")
        labels.coalesce(1).write.parquet(str(root / name / "labels.parquet"))
    return {name: str(root / name) for name in tables}


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_job_returns_one_row_per_input_and_ignores_extra_columns(spark, folders, job):
    rows = job(spark, folders["odd"]).collect()
    assert Counter(row.doc_id for row in rows) == Counter(IDS)
    assert Counter(map(str, job(spark, folders["clashing"]).collect())) == Counter(
        map(str, rows)
    )


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
@pytest.mark.parametrize(
    ("table", "ids"), [("empty", set()), ("blank", {0, 1}), ("long", {0})]
)
def test_job_handles_empty_table_blank_text_and_very_long_text(
    spark, folders, job, table, ids
):
    assert {row.doc_id for row in job(spark, folders[table]).collect()} == ids
