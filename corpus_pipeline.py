"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones with any name. Empty input gives
empty output, and nulls in columns that a stage does not read are passed through.
Texts are never truncated: each is processed in one task, with memory proportional to its length.

As a script, the pipeline is resumable and reports each stage's output size; see ``--help``.
"""

import argparse
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.llm import jobs
from querytrail.llm.repeated_passages import kept_text, remove_repeated_passages
from querytrail.llm.secret_scan import scan_secrets, make_secret_finder
from querytrail.llm.simhash import drop_near_duplicates
from querytrail.session import create_session
from querytrail.sources import files


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the labelled languages.

    Null and empty texts are dropped. Rows without ``lang`` are classified but not used for
    training; if no row is labelled, all texts with a letter are kept. Duplicate rows are kept
    or dropped together.
    """
    classified_df = jobs.with_languages(_alias_input_columns(docs, "lang"))
    return _restore_input_columns(
        classified_df.filter(~F.col("rejected")), docs, F.col("text")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Null texts and texts without words form one group. Duplicate rows are reduced to one, but
    rows without an id are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, dropping documents that become empty.

    A removed span that overlaps a credential is extended to cover it, since the next stage could
    not detect a partial credential. Null and empty texts and rows without an id are unchanged.
    Rows that share an id, including duplicate rows, are not deduplicated against each other.
    """
    deduped_df = remove_repeated_passages(
        _alias_input_columns(docs), indivisible=make_secret_finder(spark)
    )
    is_unchanged = F.size("removed") == 0
    retained_df = deduped_df.filter(is_unchanged | (F.size("kept") > 0))
    return _restore_input_columns(
        retained_df, docs, F.when(is_unchanged, F.col("text")).otherwise(kept_text())
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with ``<secret>``.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return _restore_input_columns(
        scan_secrets(_alias_input_columns(docs)), docs, F.col("redacted")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, returning one row per segment.

    A null or empty text yields only a separator, and a long text spans multiple sequences.
    Duplicate rows are packed separately, and rows without an id come first.
    """
    return jobs.packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    docs = jobs.read_documents(spark, sf_dir)
    scratch_dirs = [files.scratch_folder(spark, name) for name, _ in STAGES]
    for index, (_, stage) in enumerate(STAGES):
        docs = files.materialize(
            stage(spark, docs, sf_dir), f"{scratch_dirs[index]}/rows"
        )
        if index:
            files.discard(spark, scratch_dirs[index - 1])
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Run the pipeline with checkpoints in ``work_dir`` and return the outputs by stage name.

    A rerun resumes after the last completed stage. Partial output from an interrupted stage is
    never read. Raises ``ValueError`` if ``work_dir`` holds checkpoints for a different corpus.
    """
    source = files.qualify_path(spark, sf_dir)
    if (
        recorded_source := files.get_or_record_decision(
            spark, f"{work_dir}/source", source
        )
    ) != source:
        raise ValueError(f"{work_dir} holds the stages of {recorded_source}")
    docs = jobs.read_documents(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        marker = f"{work_dir}/{name}.finished"
        if not files.exists(spark, marker):
            output_dir = files.new_folder_path(spark, work_dir, f"{name}-")
            files.materialize(stage(spark, docs, sf_dir), output_dir)
            files.create_text(spark, marker, output_dir.rpartition("/")[2])
        docs = results[name] = spark.read.parquet(
            f"{work_dir}/{files.read_text(spark, marker)}"
        )
    return results


def stage_report(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``documents`` and ``text_bytes`` or ``tokens`` totals per stage, in stage order."""

    def summarize_stage(position: int, name: str) -> DataFrame:
        stage_df = results[name]
        if "text" in stage_df.columns:
            totals_df = stage_df.selectExpr(
                "count(*) AS documents", "sum(octet_length(text)) AS text_bytes"
            )
        else:
            totals_df = stage_df.selectExpr(
                "count_if(start = 0) AS documents", "sum(length) AS tokens"
            )
        return totals_df.select(
            F.lit(position).alias("place"), F.lit(name).alias("stage"), "*"
        )

    summaries = [
        summarize_stage(position, name) for position, name in enumerate(results, 1)
    ]
    report_df = reduce(
        lambda rows, summary: rows.unionByName(summary, allowMissingColumns=True),
        summaries,
    )
    return report_df.orderBy("place")


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training. Rerun the same command to resume after a failure."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("work_dir", help="a shared folder for the result of each stage")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    stage_report(run_with_checkpoints(spark, args.corpus, args.work_dir)).show(
        truncate=False
    )


def _alias_input_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Alias the input columns by position so that operator outputs cannot overwrite them."""
    aliased_df = docs.toDF(*[f"column_{index}" for index in range(len(docs.columns))])
    input_columns = ("doc_id", "text", *required_columns)
    return aliased_df.withColumns(
        {name: aliased_df[docs.columns.index(name)] for name in input_columns}
    )


def _restore_input_columns(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """Restore the columns of ``docs`` with a new text, updating ``n_chars`` where it changed."""
    columns = {
        name: F.col(f"column_{index}") for index, name in enumerate(docs.columns)
    }
    columns["text"] = F.col("new_text")
    if "n_chars" in columns:
        length = F.length("new_text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.col("new_text") != F.col("text")
        columns["n_chars"] = F.when(is_changed, length).otherwise(columns["n_chars"])
    output_columns = [column.alias(name) for name, column in columns.items()]
    return rows.withColumn("new_text", text).select(*output_columns)


if __name__ == "__main__":
    main()
