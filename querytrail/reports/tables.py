"""Usage, affinity and lineage of the tables referenced by statements.

Events are reduced to distinct digests first, so each digest's text is parsed only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.functions.statements import WRITE_COMMANDS, extract_table_names
from querytrail.operators.graphs import connected_components, shortest_paths
from querytrail.operators.joins import lookup
from querytrail.sources.files import checkpoint


def _referenced_tables() -> Column:
    """Return the distinct tables in a row's digest text, in order of first appearance."""
    return F.array_distinct(
        extract_table_names(F.col("digest_text"), F.col("schema"))
    ).alias("tables")


def _table_lists(events: DataFrame) -> DataFrame:
    digests = events.filter("status = 0").select("schema", "digest_text").distinct()
    return digests.select(_referenced_tables())


def table_usage(events: DataFrame) -> DataFrame:
    """Return statement, write and user counts, total query time and last use for each table."""
    is_write = F.col("sql_command").isin(WRITE_COMMANDS)
    digest_stats = (
        events.filter("status = 0")
        .groupBy("schema", "digest_text", "user")
        .agg(
            F.count("*").alias("statements"),
            F.count_if(is_write).alias("writes"),
            F.sum("query_time_secs").alias("total_secs"),
            F.max("event_time").alias("last_used"),
        )
    )
    return (
        digest_stats.select(
            "*", F.posexplode(_referenced_tables()).alias("place", "table_name")
        )
        .groupBy("table_name")
        .agg(
            F.sum("statements").alias("statements"),
            F.sum(F.when(F.col("place") == 0, F.col("writes")).otherwise(0)).alias(
                "writes"
            ),
            F.count_distinct("user").alias("users"),
            F.sum("total_secs").alias("total_secs"),
            F.max("last_used").alias("last_used"),
        )
    )


def table_affinity_groups(events: DataFrame) -> DataFrame:
    """Group tables that are referenced together, directly or transitively."""
    # Digest texts are short, which bounds the number of edges that one statement can contribute.
    edges = checkpoint(
        _table_lists(events)
        .select(F.explode("tables").alias("table_name"), "tables")
        .select("table_name", F.explode("tables").alias("other"))
        .distinct()
    )
    components = connected_components(
        edges.filter("table_name < other").toDF("low", "high")
    )
    members = checkpoint(
        edges.groupBy("table_name")
        .agg(F.count_if(F.col("table_name") != F.col("other")).alias("neighbours"))
        .join(components.toDF("table_name", "component"), "table_name", "left")
        .withColumn("group_name", F.coalesce("component", "table_name"))
    )
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group_name"], spread_by="table_name").select(
        "table_name", "group_name", "group_size", "neighbours"
    )


def table_lineage(events: DataFrame) -> DataFrame:
    """Derive table lineage, with minimum hop counts, from INSERT and REPLACE statements."""
    table_lists = _table_lists(
        events.filter(F.col("sql_command").isin("INSERT", "REPLACE"))
    )
    return shortest_paths(
        table_lists.select(
            F.explode("tables").alias("upstream"),
            F.get("tables", 0).alias("downstream"),
        )
    )
