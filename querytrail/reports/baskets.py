"""Frequent itemset mining over the statement digests executed by each connection.

Itemsets grow one digest at a time, and an itemset is extended only by digests that were frequent
with its prefix. MLlib's FP-growth has no maximum itemset size, so a batch job that always runs
the same 60 digests would make it enumerate 2^60 itemsets.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.schema import CONNECTION_KEY
from querytrail.sources.files import checkpoint


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend the prefix by each candidate item, keep the later items and merge duplicates."""
    return (
        baskets.select("*", F.posexplode("options").alias("place", "shape"))
        .filter(F.col("place") + 1 < F.size("options"))
        .groupBy(
            F.array_append("prefix", F.col("shape")).alias("prefix"),
            F.slice("options", F.col("place") + 2, F.size("options")).alias("options"),
        )
        .agg(F.sum("connections").alias("connections"))
    )


def frequent_digest_sets(
    events: DataFrame,
    max_size: int = 4,
    min_connections: int = 3,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return all sets of 2 to ``max_size`` digests that meet both support thresholds."""
    events_with_digest = events.filter("digest_hash != ''")
    connection_digests = checkpoint(
        events_with_digest.select(*CONNECTION_KEY, "digest_hash").distinct()
    )
    total_connections = connection_digests.select(*CONNECTION_KEY).distinct().count()
    min_count = max(min_connections, math.ceil(total_connections * min_support))
    frequent_digests = checkpoint(
        connection_digests.groupBy("digest_hash")
        .count()
        .filter(F.col("count") >= min_count)
        .select("digest_hash", F.monotonically_increasing_id().alias("shape"))
    )

    # Baskets hold only frequent digests, so their size is at most mean size / ``min_support``.
    baskets = (
        connection_digests.join(frequent_digests, "digest_hash")
        .groupBy(*CONNECTION_KEY)
        .agg(F.sort_array(F.collect_list("shape")).alias("options"))
        .withColumns(
            {"prefix": F.array().cast("array<bigint>"), "connections": F.lit(1)}
        )
    )
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        projected_baskets = checkpoint(_extend_prefixes(baskets))
        frequent_itemsets = checkpoint(
            projected_baskets.select(
                "prefix", F.explode("options").alias("shape"), "connections"
            )
            .groupBy("prefix", "shape")
            .agg(F.sum("connections").alias("connections"))
            .filter(F.col("connections") >= min_count)
        )
        itemsets_by_size.append(frequent_itemsets)
        extensions = frequent_itemsets.groupBy("prefix").agg(
            F.collect_list("shape").alias("frequent")
        )
        baskets = projected_baskets.join(extensions, "prefix").withColumn(
            "options", F.array_intersect("options", "frequent")
        )

    return (
        reduce(DataFrame.union, itemsets_by_size)
        .select(
            F.array_append("prefix", F.col("shape")).alias("members"), "connections"
        )
        .withColumn("shape", F.explode("members"))
        .join(frequent_digests, "shape")
        .groupBy("members", "connections")
        .agg(
            F.array_join(F.sort_array(F.collect_list("digest_hash")), ",").alias(
                "digest_hashes"
            )
        )
        .select(
            "digest_hashes",
            F.size("members").alias("set_size"),
            "connections",
            (F.col("connections") / total_connections).alias("support"),
        )
    )
