"""Replay a stored table as a stream over several runs, restarting the job between them.

The table is read in place and never copied. Each run exposes one more slice of its rows.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.sources.tables import ingest_events, read_stream, read_table, table_path
from querytrail.streaming.jobs import StreamJob


def incremental_streams(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order_by: str,
    num_runs: int = 2,
    **options,
) -> list[DataFrame]:
    """Return one stream per run, each adding a roughly equal slice in ascending ``order_by``."""
    fractions = [run / num_runs for run in range(1, num_runs)]
    quantiles = read_table(spark, data_dir, table).agg(
        F.percentile_approx(order_by, fractions, 100)
    )
    split_points = quantiles.first()[0] or [0] * len(fractions)
    return streams_split_at(spark, data_dir, table, order_by, split_points, **options)


def streams_split_at(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order_by: str,
    split_points: Sequence[int],
    **options,
) -> list[DataFrame]:
    """Return a stream of the rows up to each split point, followed by a stream of all rows."""
    is_feed = table == "statement_feed"
    read = (
        partial(ingest_events, streaming=True)
        if is_feed
        else partial(read_stream, name=table)
    )
    # Using a glob pattern lets the path refer to either a single file or a folder.
    path = table_path(data_dir, f"{{{table}}}")
    order_col = F.col(order_by)

    def read_slice(index: int, is_visible: bool) -> DataFrame:
        df = read(
            spark, path, pathGlobFilter="*" if is_visible else "not yet", **options
        )
        df = df.filter(order_col > split_points[index - 1]) if index > 0 else df
        return (
            df.filter(order_col <= split_points[index])
            if index < len(split_points)
            else df
        )

    runs = range(len(split_points) + 1)
    return [
        reduce(DataFrame.union, [read_slice(index, index <= run) for index in runs])
        for run in runs
    ]


def replay[Job: StreamJob](
    build_job: Callable[..., Job], *table_streams: list[DataFrame]
) -> Job:
    """For each run, rebuild the job from one stream per table and process all available data."""
    for streams in zip(*table_streams, strict=True):
        job = build_job(*streams)
        job.drain()
    return job
