"""Graph algorithms as iterative joins. Each iteration doubles the hops covered and is materialized."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.operators.joins import lookup
from querytrail.sources.files import discard, materialize, scratch_folder


class _IterationStore:
    """Materialize each iteration of a DataFrame, then delete the previous iteration's files.

    A materialized table has accurate size statistics. A checkpoint would inherit the product of
    the join inputs' size estimates, whose digit count doubles every iteration until planning stalls.
    """

    def __init__(self):
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write the next iteration to a scratch folder and read it back."""
        previous_folder, self._folder = self._folder, scratch_folder(
            df.sparkSession, "graph"
        )
        materialized = materialize(df, f"{self._folder}/rows")
        if previous_folder:
            discard(df.sparkSession, previous_folder)
        return materialized


def find_roots(parents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``root`` and ``depth`` to the (``node``, ``parent``) links of one forest per key.

    Uses pointer jumping: each iteration replaces a node's furthest known ancestor with that
    ancestor's own. Nodes that have reached their root are not looked up again.
    """
    link_store = _IterationStore()
    links = link_store.store(
        parents.withColumns(
            {"root": F.col("parent"), "depth": F.lit(1), "done": F.lit(False)}
        )
    )
    while not (unresolved := links.filter("NOT done")).isEmpty():
        ancestors = links.select(
            *keys,
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("next"),
        )
        updated = lookup(
            unresolved, ancestors, [*keys, "root"], spread_by="node"
        ).withColumns(
            {
                "root": F.coalesce("next.root", "root"),
                "depth": F.col("depth") + F.zeroifnull("next.depth"),
                "done": F.coalesce("next.done", F.lit(True)),
            }
        )
        links = link_store.store(links.filter("done").unionByName(updated.drop("next")))
    return links.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for the undirected edges ``low`` < ``high``.

    A component is labeled with its smallest node, which gets no row itself. Each iteration links
    every node to its smallest lower neighbor and contracts the resulting trees, so the number of
    nodes that still have edges halves at least every two iterations.
    """
    merges = []
    edge_store = _IterationStore()
    label_store = _IterationStore()
    remaining = edge_store.store(edges.select("low", "high"))
    while not merges or not remaining.isEmpty():
        parents = remaining.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        merges.append(roots)
        contracted = _replace_with_roots(
            _replace_with_roots(remaining, "low", roots), "high", roots
        ).filter("low != high")
        remaining = edge_store.store(
            contracted.select(
                F.least("low", "high").alias("low"),
                F.greatest("low", "high").alias("high"),
            ).distinct()
        )

    def apply_merge(labels: DataFrame, next_roots: DataFrame) -> DataFrame:
        return label_store.store(
            _replace_with_roots(labels, "root", next_roots).unionByName(next_roots)
        )

    return reduce(apply_merge, merges).select("node", F.col("root").alias("component"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. ``df`` must have exactly two columns."""
    (other_column,) = set(df.columns) - {column}
    joined = lookup(
        df, roots.toDF(column, "new_name"), [column], spread_by=other_column
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return (``upstream``, ``downstream``, ``hops``) for all pairs of distinct nodes joined by a path.

    A shortest path of n + 1 to 2n hops begins with a shortest path of exactly n hops, so only
    those are extended. The join is salted by start node to avoid skew on high-degree nodes.
    """
    pair_keys = ["upstream", "downstream"]
    direct_edges = edges.filter("upstream != downstream").select(*pair_keys).distinct()
    path_store, max_hops = _IterationStore(), 1
    paths = path_store.store(direct_edges.withColumn("hops", F.lit(1)))
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        incoming = frontier.select("upstream", F.col("downstream").alias("via"))
        outgoing = paths.withColumnRenamed("upstream", "via")
        extended = (
            lookup(incoming, outgoing, ["via"], spread_by="upstream")
            .filter("upstream != downstream")
            .select(*pair_keys, (F.col("hops") + max_hops).alias("hops"))
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy(*pair_keys)
            .agg(F.min("hops").alias("hops"))
        )
        paths = path_store.store(shortest)
        max_hops *= 2
    return paths
