"""Column profiling, layout checks and row reconciliation for stored copies of the archive."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querytrail.functions.clock import timestamp_to_utc_date
from querytrail.schema import EVENT_COLUMNS


def column_profile(events: DataFrame) -> DataFrame:
    """Profile each event column's position, type and populated value count in a single scan."""
    count_exprs, stack_args = [], []
    for position, (name, sql_type) in enumerate(events.dtypes, start=1):
        if name in EVENT_COLUMNS:
            default_sql = EVENT_COLUMNS[name].absent
            is_set = f"`{name}` != {default_sql}" if default_sql else "true"
            count_exprs.append(f"count(`{name}`) AS rows_{position}")
            count_exprs.append(f"count_if({is_set}) AS set_{position}")
            stack_args.append(
                f"{position}, '{name}', '{sql_type}', rows_{position}, set_{position}"
            )
    return events.selectExpr(*count_exprs).selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
        " AS (position, column_name, data_type, row_count, set_values)"
    )


def _with_out_of_order_flag(
    df: DataFrame, order_by: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select ``columns``, adding each row's source ``file`` and a per-file ``out_of_order`` flag."""
    with_position = df.select(
        *columns,
        F.struct(*order_by).alias("sort_key"),
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    previous_key = F.lag("sort_key").over(
        Window.partitionBy("file").orderBy("split", "place")
    )
    return with_position.withColumn("out_of_order", F.col("sort_key") < previous_key)


def layout_report(archive: DataFrame) -> DataFrame:
    """Count total, wrongly partitioned and out-of-order events per day of an archive scan."""
    return (
        _with_out_of_order_flag(archive, ["event_time"], "event_date", "event_time")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(
                timestamp_to_utc_date("event_time") != F.col("event_date")
            ).alias("misplaced"),
            F.count_if("out_of_order").alias("out_of_order"),
        )
    )


def partition_report(table: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Summarize each table partition's events, files, and files not sorted by ``order_by``."""
    query_bytes = F.octet_length("query").alias("size")
    per_file = (
        _with_out_of_order_flag(
            table, order_by, "partition_start", "event_time", query_bytes
        )
        .groupBy("partition_start", "file")
        .agg(
            F.count("*").alias("events"),
            F.sum("size").alias("query_bytes"),
            F.min("event_time").alias("first_event"),
            F.bool_or("out_of_order").alias("unordered"),
        )
    )
    return per_file.groupBy("partition_start").agg(
        *[F.sum(name).alias(name) for name in ("events", "query_bytes")],
        F.min("first_event").alias("first_event"),
        F.count("*").alias("files"),
        F.count_if("unordered").alias("unordered_files"),
    )


def differing_rows(source: DataFrame, copies: Mapping[int, DataFrame]) -> DataFrame:
    """Count the rows in the symmetric difference of each ``copy`` and the source, with duplicates.

    Rows are compared by a 128-bit hash of all 42 columns, so only 16 bytes of each are shuffled.
    """
    columns = ", ".join(f"`{name}`" for name in EVENT_COLUMNS)

    def hash_rows(df: DataFrame, copy_id: int | str) -> DataFrame:
        return df.selectExpr(
            f"xxhash64(1, {columns}) AS first_half",
            f"xxhash64(2, {columns}) AS second_half",
            f"cast({copy_id} AS int) AS copy",
        )

    hashed_copies = [hash_rows(df, copy_id) for copy_id, df in copies.items()]
    all_hashes = reduce(DataFrame.union, hashed_copies, hash_rows(source, "NULL"))
    source_count = F.count_if(F.col("copy").isNull())
    count_diffs = all_hashes.groupBy("first_half", "second_half").agg(
        *[
            F.abs(F.count_if(F.col("copy") == copy_id) - source_count).alias(
                str(copy_id)
            )
            for copy_id in copies
        ]
    )
    totals = count_diffs.agg(
        *[F.sum(str(copy_id)).alias(str(copy_id)) for copy_id in copies]
    ).fillna(0)
    return totals.unpivot([], None, "copy", "differing_rows").withColumn(
        "copy", F.col("copy").cast("int")
    )
