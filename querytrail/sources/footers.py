"""Parquet file metadata, read from file footers on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.sources import files, task_io


def with_footers(files_df: DataFrame, uri_col: str) -> DataFrame:
    """Add a ``footer`` struct (codecs, rows, bytes) for the Parquet file in ``uri_col``."""
    spark = files_df.sparkSession
    files.distribute_library(spark)
    footer_schema = "codecs array<string>, rows bigint, bytes bigint"
    read_footer = F.udf(
        task_io.read_footer, footer_schema, useArrow=False
    ).asNondeterministic()

    # Repartition because the file list is so small that Spark would open every file in one task.
    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, uri_col
    )
    return repartitioned_df.withColumn("footer", read_footer(uri_col))


def describe_files(
    df: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate a Parquet scan per group: codec, events, summed measures, files and stored_bytes.

    Mixed codecs are reported as a comma-separated list. No file may span two groups.
    """
    file_stats_df = (
        df.withColumn("path", F.input_file_name())
        .groupBy(*group_cols, "path")
        .agg(
            F.count("*").alias("events"),
            *[F.sum(value).alias(name) for name, value in measures.items()],
        )
    )
    return (
        with_footers(file_stats_df, "path")
        .groupBy(*group_cols)
        .agg(
            F.array_join(
                F.array_sort(
                    F.array_distinct(F.flatten(F.collect_set("footer.codecs")))
                ),
                ",",
            ).alias("codec"),
            *[F.sum(name).alias(name) for name in ("events", *measures)],
            F.count("*").alias("files"),
            F.sum("footer.bytes").alias("stored_bytes"),
        )
    )
