"""Test the corpus pipeline on synthetic cases. All credentials in this file are fake."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    sort_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_changes_only_targeted_documents(spark, byte_pair_model):
    expected = {doc_id: generate_prose(doc_id, 150) for doc_id in range(40)}
    passage = generate_prose(100, 60)
    original = generate_prose(101, 3000)
    expected |= {
        40: original,
        41: original + " more",
        42: expected[0],
        43: f"{generate_prose(102, 40)}({passage})",
        44: f"{generate_prose(103, 40)}[{passage}]",
        45: passage,
        46: f"{generate_prose(104, 300)} password=madeup12345",
        47: "12345 !!!",
        48: None,
    }
    ids = [*expected, 3]
    docs = with_conflicting_columns(
        documents(spark, [expected[doc_id] for doc_id in ids], ids)
    )
    input_dtypes = docs.dtypes
    stage_effects = [
        ([47, 48], {}),
        ([41, 42], {}),
        ([45], {44: f"{generate_prose(103, 40)}[]"}),
        ([], {46: f"{generate_prose(104, 300)} password=<secret>"}),
    ]
    for (_, stage), (dropped, changed) in zip(corpus_pipeline.STAGES, stage_effects):
        docs = spark.createDataFrame(stage(spark, docs, "").toArrow())
        expected = {
            key: text
            for key, text in (expected | changed).items()
            if key not in dropped
        }
        rows = sort_by_doc_id(docs)
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id: row.text for row in rows} == expected
        )
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"extra"} for row in rows
        )

    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy(
        "sequence_id", "offset"
    )
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces.collect()), "<u4")
    encodings = Tokenizer.from_file(byte_pair_model).encode_batch(
        list(expected.values())
    )
    assert packed_ids.tolist() == [
        token for encoding in encodings for token in [*encoding.ids, 0]
    ]


@pytest.mark.parametrize(
    "template", ["{shared} password={secret} {own}", "{own} db://me:{secret}@{shared}"]
)
def test_secret_next_to_repeated_passage_does_not_leak_into_sequences(
    spark, byte_pair_model, template
):
    cases = [("First words.", "Mn3bQw77RtY1"), ("Other remarks!", "Zq8wXk29LpT7")]
    texts = [
        template.format(shared=generate_prose(1, 40), own=unique_text, secret=secret)
        for unique_text, secret in cases
    ]
    docs = documents(spark, texts)
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs = spark.createDataFrame(stage(spark, docs, "").toArrow())
    ids = np.frombuffer(b"".join(piece.ids for piece in docs.collect()), "<u4")
    decoded = Tokenizer.from_file(byte_pair_model).decode(ids.tolist())
    assert all(
        unique_text in decoded and secret[2:-2] not in decoded
        for unique_text, secret in cases
    )


def test_every_stage_handles_very_long_text_and_duplicate_rows(spark):
    long_text = generate_prose(1, 200_000)
    short_text = generate_prose(2, 100)
    suffix = f"|{short_text}|token=madeup12345"
    docs = documents(
        spark,
        [short_text, short_text, long_text + suffix, long_text + suffix],
        [1, 1, 2, 2],
    )
    expected_suffixes = [
        suffix,
        suffix,
        "||token=madeup12345",
        f"|{short_text}|token=<secret>",
    ]
    for (name, stage), expected_suffix in zip(
        corpus_pipeline.STAGES, expected_suffixes
    ):
        copies = 1 if name == "simhash_near_dedup" else 2
        actual = [
            row.text.removeprefix(long_text)
            for row in sort_by_doc_id(stage(spark, docs, ""))
        ]
        assert actual == [short_text] * copies + [expected_suffix] * copies
    pieces_by_doc = corpus_pipeline.pack_sequences(spark, docs, "").groupBy(
        "doc_id", "doc_tokens"
    )
    assert [
        total / doc_tokens
        for _, doc_tokens, total in pieces_by_doc.sum("length").collect()
    ] == [2, 2]


def test_every_stage_handles_nulls_in_all_columns(spark):
    docs = documents(spark, [None, None, "", "word"], [None, 1, 2, None], [None] * 4)
    counts = [stage(spark, docs, "").count() for _, stage in corpus_pipeline.STAGES]
    assert counts == [1, 3, 4, 4, 4]


def test_pipeline_runs_end_to_end_on_sample_and_empty_corpora(
    spark, sample_dir, tmp_path
):
    input_count = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    output_count = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count()
    )
    assert 0.8 * input_count < output_count < input_count

    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    corpus_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    stages = corpus_pipeline.STAGES
    texts = [generate_prose(1, 50), generate_prose(1, 50), generate_prose(2, 50), "123"]
    documents(spark, texts).coalesce(1).write.parquet(f"{corpus_dir}/documents.parquet")

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error('interrupted') IS NULL")

    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.main([corpus_dir, work_dir])

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report = corpus_pipeline.stage_report(
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, work_dir)
    )
    assert [row.documents for row in report.collect()] == [3, 2, 2, 2, 2]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(spark, f"{corpus_dir}/other", work_dir)
