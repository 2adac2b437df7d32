"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints are deduplicated before the search. Each is indexed in one bucket per bit partition
and probes the buckets within its thresholds (see ``pigeonhole``). Each task verifies the candidate
pairs in its buckets and emits only a spanning forest of the edges, rather than all pairs.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from querytrail.llm.frames import SLICE_BYTES, map_texts
from querytrail.llm.pigeonhole import (
    FINGERPRINT_BITS,
    PartitionScheme,
    fit_partition_scheme,
    unpack_bits,
)
from querytrail.operators.graphs import connected_components
from querytrail.operators.joins import fits_broadcast, lookup
from querytrail.sources.files import checkpoint, distribute_library, unique_name

_BUCKET_COLUMNS = ["part", "key"]
_PAIR_BATCH_SIZE = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")

_ENTRY_SCHEMA = pa.schema(
    {
        "part": pa.int8(),
        "key": pa.int64(),
        "fingerprint": pa.int64(),
        "stored": pa.bool_(),
        "probing": pa.bool_(),
    }
)
_EDGE_SCHEMA = pa.schema({"low": pa.int64(), "high": pa.int64()})


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority vote of the shingles' XXH64 hashes (ties give 0).

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _compute_simhash(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    return map_texts(docs, fingerprint_batch, pa.schema({"fingerprint": pa.int64()}))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``, ``component_id``) for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. All texts with no words
    form one group. A row with a null id is connected like any other, but never supplies the
    ``component_id``. Long texts are processed in chunks and never truncated.
    """
    fingerprints = add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    fingerprints = checkpoint(fingerprints)
    min_id = F.min("least_id").alias("least_id")
    by_fingerprint = fingerprints.toDF("least_id", "fingerprint").groupBy("fingerprint")
    distinct = checkpoint(by_fingerprint.agg(min_id, F.count("*").alias("copies")))
    roots = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )

    # Most documents are singletons, so they skip labelling and fall back to their own id.
    connected = roots.union(roots.select("root", "root").distinct())
    members = distinct.join(connected, "fingerprint", "left").where(
        "root IS NOT NULL OR copies > 1"
    )
    members = checkpoint(members.withColumn("root", F.coalesce("root", "fingerprint")))
    component_ids = members.groupBy("root").agg(min_id)
    labels = lookup(
        members.select("fingerprint", "root"),
        component_ids,
        ["root"],
        spread_by="fingerprint",
    )
    groups = lookup(
        fingerprints,
        checkpoint(labels.drop("root")),
        ["fingerprint"],
        spread_by="doc_id",
    )
    component_id = F.coalesce("least_id", "doc_id").alias("component_id")
    return groups.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group of near duplicates.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id pass
    through unchanged. No text is shuffled if the set of dropped ids is small enough to broadcast.
    """
    has_id = F.col("doc_id").isNotNull()
    docs_with_id = docs.where(has_id)
    by_id = find_near_duplicate_groups(
        docs_with_id, shingle_words, max_distance
    ).groupBy("doc_id")
    id_stats = by_id.agg(
        F.expr("bool_or(doc_id = component_id) AS stays"), F.count("*").alias("rows")
    )
    affected = checkpoint(id_stats.where("NOT stays OR rows > 1"))

    affected_ids = affected.select("doc_id")
    unaffected = docs_with_id.join(
        F.broadcast(affected_ids) if fits_broadcast(affected_ids) else affected_ids,
        "doc_id",
        "anti",
    )
    retained = docs.where(~has_id).unionByName(unaffected)
    if (duplicate_ids := affected.where("stays").select("doc_id")).isEmpty():
        return retained
    rank_col = f"place_{unique_name()}"
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    ranked = docs_with_id.join(duplicate_ids, "doc_id", "semi").withColumn(
        rank_col, rank
    )
    return retained.unionByName(ranked.where(F.col(rank_col) == 1).drop(rank_col))


def find_hamming_edges(
    fingerprints: DataFrame,
    distance: int,
    partitions: int | None = None,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return edges (``low`` < ``high``) giving the same components as all pairs within ``distance``.

    The ``fingerprint`` column of ``fingerprints`` must be unique. A bucket with more than
    ``tile_rows`` entries is split into tiles that are verified in separate tasks.
    """
    spark = fingerprints.sparkSession
    distribute_library(spark)
    scheme = spark.sparkContext.broadcast(
        fit_partition_scheme(fingerprints, distance, partitions)
    )
    entries = fingerprints.select("fingerprint").mapInArrow(
        lambda batches: _emit_index_and_probe_entries(batches, scheme.value),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    return (
        _tile_skewed_buckets(entries, tile_rows)
        .repartition(*_BUCKET_COLUMNS, "tile")
        .sortWithinPartitions("key", "part", "tile")
        .mapInArrow(
            partial(_verify_candidate_pairs, distance=distance),
            from_arrow_schema(_EDGE_SCHEMA),
        )
        .distinct()
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64
        )
        votes += 2 * unpack_bits(hashes).sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(
        np.packbits(votes > 0, bitorder="little"), "little", signed=True
    )


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles in chunks, since splitting a whole text takes many times its size in memory."""
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + SLICE_BYTES)
        stop = boundary.start() if boundary else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = stop
    if is_short and words:
        yield [b" ".join(words)]


def _emit_index_and_probe_entries(
    batches: Iterator[pa.RecordBatch], scheme: PartitionScheme
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        thresholds = scheme.thresholds(fingerprints)
        for part_id, (partition, threshold) in enumerate(
            zip(scheme.partitions, thresholds)
        ):
            partition_mask = partition.masks(len(partition.bits)).view(np.int64)
            for num_flips in range(threshold.max(initial=0) + 1):
                selected = np.flatnonzero(np.maximum(threshold, 0) >= num_flips)
                flip_masks = partition.masks(num_flips).view(np.int64)
                for chunk in bounded_slices(
                    np.full(len(selected), len(flip_masks)), _PAIR_BATCH_SIZE
                ):
                    keys = (
                        fingerprints[selected[chunk], None] & partition_mask
                        ^ flip_masks
                    ).ravel()
                    row_idx = np.repeat(selected[chunk], len(flip_masks))
                    part_ids = np.full(len(keys), part_id)
                    is_stored = np.full(len(keys), num_flips == 0)
                    columns = [
                        part_ids,
                        keys,
                        fingerprints[row_idx],
                        is_stored,
                        threshold[row_idx] >= 0,
                    ]
                    yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)


def _tile_skewed_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed buckets into grids, replicating stored entries along a row and probes a column."""
    grid_dims = [
        F.ceil(F.count_if(role) / tile_rows).cast("int")
        for role in ("stored", "probing")
    ]
    grids = entries.groupBy(*_BUCKET_COLUMNS).agg(
        grid_dims[0].alias("height"), grid_dims[1].alias("width")
    )
    grids = checkpoint(grids.where("height > 1 OR width > 1"))
    if grids.isEmpty():
        return entries.withColumn("tile", F.lit(0))

    height, width = (
        F.greatest(dim, F.lit(1)).cast("long") for dim in ("height", "width")
    )
    row, column = (F.pmod(F.xxhash64("fingerprint"), dim) for dim in (height, width))

    def assign_tiles(role: str, tiles: Column) -> Column:
        is_stored = F.lit(role == "stored").alias("stored")
        role_tiles = F.filter(tiles, lambda _: F.col(role))
        return F.transform(
            role_tiles, lambda tile: F.struct(tile.alias("tile"), is_stored)
        )

    assignments = F.concat(
        assign_tiles("stored", F.sequence(row * width, row * width + width - 1)),
        assign_tiles(
            "probing", F.sequence(column, column + (height - 1) * width, width)
        ),
    )
    with_grid_dims = lookup(entries, grids, _BUCKET_COLUMNS, spread_by="fingerprint")
    tiled = with_grid_dims.select(
        *_BUCKET_COLUMNS, "fingerprint", F.inline(assignments)
    )
    return tiled.withColumn("probing", ~F.col("stored"))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    tile_keys = [*_BUCKET_COLUMNS, "tile"]
    for entries in rebatch_by_key(batches, tile_keys):
        fingerprints = entries["fingerprint"].to_numpy()
        is_stored = entries["stored"].to_numpy()
        tile_offsets = run_offsets(*[entries[name].to_numpy() for name in tile_keys])
        stored = fingerprints[is_stored]
        stored_offsets = lengths_to_offsets(is_stored)[tile_offsets]
        probe_idx = np.flatnonzero(entries["probing"].to_numpy())
        tile_idx = np.searchsorted(tile_offsets, probe_idx, "right") - 1
        starts = stored_offsets[tile_idx]
        counts = np.diff(stored_offsets)[tile_idx]

        forest = np.empty((2, 0), np.int64)
        for chunk in bounded_slices(counts, _PAIR_BATCH_SIZE):
            low = stored[concat_ranges(starts[chunk], counts[chunk])]
            high = np.repeat(fingerprints[probe_idx[chunk]], counts[chunk])
            is_match = (low < high) & (
                np.bitwise_count((low ^ high).view(np.uint64)) <= distance
            )
            forest = _reduce_to_star_edges(
                np.hstack([forest, [low[is_match], high[is_match]]])
            )
        yield pa.record_batch(list(forest), schema=_EDGE_SCHEMA)


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to edges linking each node to the minimum node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes[parent], nodes])[:, parent != np.arange(len(nodes))]
