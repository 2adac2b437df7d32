"""Group points with the intervals that contain them, without materializing every pair.

With n concurrent statements, nearly all n * n pairs overlap. Instead of a range join, the points
of each key are ranked, and each interval's rank range is decomposed into dyadic blocks (aligned,
with power-of-two sizes). Each interval and each point then appears about log n times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.operators.split_window import SkewSafeWindow, total
from querytrail.sources.files import checkpoint

# Together with the partition keys, these columns identify a bucket.
INTERVAL_BUCKET_KEYS = ["level", "block", "shard"]

# A bucket holds at most 2 ** MAX_LEVEL points, and about as many intervals.
MAX_LEVEL = 16


def _dyadic_blocks(max_level: int) -> Column:
    """Return the blocks of size 2 ** level in the dyadic decomposition of [first_rank, end_rank)."""
    first = F.expr("shiftright(first_rank + shiftleft(1L, level) - 1, level)")
    end = F.expr("shiftright(end_rank, level)")
    boundary_blocks = F.array_compact(
        F.array(
            F.when(first.bitwiseAND(1) == 1, first),
            F.when(end.bitwiseAND(1) == 1, end - 1),
        )
    )
    blocks = F.when(F.col("level") == max_level, F.sequence(first, end - 1)).otherwise(
        boundary_blocks
    )
    return F.when(first < end, blocks)


def assign_interval_buckets(
    df: DataFrame, keys: Sequence[str], id_column: str, max_level: int = MAX_LEVEL
) -> DataFrame:
    """Replicate rows into bounded-size buckets in which every interval contains every point.

    Each row is a half-open interval [``low``, ``high``), or a point at ``low`` if ``high`` is
    null. An interval and a point with the same key share exactly one bucket if the interval
    contains the point, and none otherwise. ``id_column`` uniquely identifies a point within a key.
    """
    is_point = F.col("high").isNull()

    def make_endpoint(column: str, open_delta: int) -> Column:
        return F.struct(F.col(column).alias("at"), F.lit(open_delta).alias("opened"))

    row_endpoints = F.when(is_point, F.array(make_endpoint("low", 0))).when(
        F.col("low") < F.col("high"),
        F.array(make_endpoint("low", 1), make_endpoint("high", -1)),
    )
    endpoints = df.select(
        "*", is_point.cast("int").alias("points"), F.inline(row_endpoints)
    )
    sweep_line = SkewSafeWindow(
        keys, ["at", "points", id_column], like=endpoints
    ).preceding(
        endpoints, rank=total(F.col("points")), open_spans=total(F.col("opened"))
    )
    ranked = checkpoint(
        sweep_line.filter(~is_point | (F.col("open_spans") > 0))
        .groupBy(*df.columns)
        .agg(F.min("rank").alias("first_rank"), F.max("rank").alias("end_rank"))
        .filter(is_point | (F.col("first_rank") < F.col("end_rank")))
    )

    block_keys = [*keys, "level", "block"]
    levels = ranked.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    intervals = levels.filter(~is_point).withColumn(
        "block", F.explode(_dyadic_blocks(max_level))
    )
    points = levels.filter(is_point).withColumn(
        "block", F.expr("shiftright(first_rank, level)")
    )

    # Hash the intervals of a skewed block into shards, and replicate its points to every shard.
    shard_counts = intervals.groupBy(*block_keys).agg(
        F.ceil(F.count("*") / 2**max_level).alias("shards")
    )
    shard_ids = F.when(is_point, F.sequence(F.lit(0), F.col("shards") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64(id_column), F.col("shards")))
    )
    block_rows = intervals.unionByName(points).join(shard_counts, block_keys)
    return block_rows.select(
        *df.columns, "level", "block", F.explode(shard_ids).alias("shard")
    )
