"""Suffix-array deduplication: remove passages that already appear in an earlier document.

A single task cannot sort the suffixes of a whole corpus, so they are first partitioned by anchor
(see ``anchors``):

1. Count the anchors by a short hash. A window whose anchor occurs only once cannot be a
   duplicate, so non-repetitive text is filtered out early.
2. Shuffle the remaining excerpts by anchor. Identical excerpts are deduplicated in favour of the
   earliest document, both before and after the shuffle.
3. Each task's data is now highly repetitive. It is parsed into phrases one batch at a time, and
   its windows are sorted using the suffix arrays of the dictionary and parse; see ``prefix_free``.
   Identical windows end up adjacent, and all but the earliest document's are removed.

The windows of a hot ("crowded") anchor are partitioned individually by their own bytes. The result
is still exact, and this prevents boilerplate from skewing a single task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.llm import anchors, prefix_free
from querytrail.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    list_array,
    lookup_sorted,
    concat_ranges,
    run_offsets,
)
from querytrail.llm.frames import SLICE_BYTES, map_texts, text_bytes
from querytrail.sources import files

_UNIQUE, _SHARED, _CROWDED = 0, 1, 2
_INT_LIST_TYPE = pa.list_(pa.int32())

# One row per document block and hash bucket, with a count or status for each anchor.
_ANCHOR_STATS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int32(),
        "hashes": _INT_LIST_TYPE,
        "values": _INT_LIST_TYPE,
    }
)
# An excerpt and its offsets in one text. Its bytes are nulled once found in an earlier document.
_EXCERPT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "excerpt": pa.binary(),
        "length": pa.int16(),
        "anchor_end": pa.int16(),
        "crowded": pa.bool_(),
        "starts": _INT_LIST_TYPE,
    }
)
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.list_(pa.binary()),
    }
)

ByteRanges = list[tuple[int, int]]
RangeFinder = Callable[[list[bytes]], list[ByteRanges]]


@dataclass(frozen=True)
class _DedupPlan:
    window: int
    anchor_width: int
    crowded_from: int
    blocks: int


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    anchor_width: int = 24,
    crowded_from: int = 20_000,
    block_bytes: int = 8 << 20,
    indivisible: RangeFinder | None = None,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Adds ``removed``, the maximal removed byte ranges, and ``kept``, the remaining byte strings.
    Substrings are matched against the original input and never span documents. Repeats within a
    document are retained. Rows with the same ``doc_id`` are not deduplicated against each other,
    and rows with a null ``doc_id`` are excluded from matching. Texts of up to 2 GB are searched in
    full, and memory use is proportional to text length.

    ``indivisible`` returns the ranges in each text that must be kept or removed atomically; a
    removed span that overlaps one is expanded to cover it. The other parameters only tune
    performance and never change the result.
    """
    if not 1 <= anchor_width <= min_length <= 4096:
        raise ValueError("expected 1 <= anchor_width <= min_length <= 4096")
    spark = docs.sparkSession
    files.distribute_library(spark)
    # The variant is a content hash that distinguishes different texts with the same id.
    doc_id = F.col("doc_id").cast("long")
    variant = F.xxhash64(text_bytes())
    texts = docs.where(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), variant.alias("variant"), text_bytes().alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    plan = _DedupPlan(min_length, anchor_width, crowded_from, num_blocks)

    scratch_dir = files.scratch_folder(spark, "passages")
    excerpts = files.materialize(
        _extract_shared_excerpts(texts, plan), f"{scratch_dir}/excerpts"
    )
    # Excerpts overlap, so use enough passes to keep each shuffle smaller than the corpus.
    excerpt_bytes = excerpts.count() * (min_length + (min_length - anchor_width) / 2)
    num_passes = int(excerpt_bytes // (total_bytes + block_bytes)) + 1
    spans_by_pass = [
        files.materialize(
            _find_repeated_spans(excerpts, plan, i, num_passes),
            f"{scratch_dir}/spans-{i}",
        )
        for i in range(num_passes)
    ]
    files.discard(spark, f"{scratch_dir}/excerpts")
    by_text = reduce(DataFrame.union, spans_by_pass).groupBy("doc_id", "variant")
    spans = by_text.agg(F.flatten(F.collect_list("spans")).alias("spans"))

    temp_columns = [f"{name}_{files.unique_name()}" for name in spans.columns]
    right_id, right_variant, right_spans = map(F.col, temp_columns)
    joined = docs.join(
        spans.toDF(*temp_columns),
        (doc_id == right_id) & (variant == right_variant),
        "left",
    )
    remove_spans = partial(_remove_spans, indivisible=indivisible)
    return map_texts(joined, remove_spans, _RESULT_SCHEMA, right_spans).drop(
        *temp_columns
    )


def kept_text() -> Column:
    """Concatenate ``kept`` into a string, dropping any UTF-8 character split by a removed span."""

    def trim_partial_characters(segment: Column) -> Column:
        def is_continuation(position: int) -> Column:
            return F.substring(segment, position, 1).between(b"\x80", b"\xbf")

        left_trim = F.when(~is_continuation(1), 0).when(~is_continuation(2), 1)
        left_trim = left_trim.when(~is_continuation(3), 2).otherwise(3)
        candidates = [
            F.substring(
                segment, left_trim + 1, F.length(segment) - left_trim - right_trim
            ).cast("string")
            for right_trim in range(4)
        ]
        return F.coalesce(*map(F.try_validate_utf8, candidates), candidates[0])

    return F.array_join(F.transform("kept", trim_partial_characters), "")


def assign_blocks(texts: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition texts by a new ``block`` column and drop duplicate rows.

    The hash includes ``variant``, so texts that share an id are spread across all blocks.
    """
    block = F.pmod(F.xxhash64("doc_id", "variant"), F.lit(num_blocks)).cast("int")
    partitioned = texts.withColumn("block", block).repartition("block")
    return partitioned.dropDuplicates(["block", "doc_id", "variant"])


def _extract_shared_excerpts(texts: DataFrame, plan: _DedupPlan) -> DataFrame:
    """Extract the excerpts around anchors that occur more than once in the corpus."""
    stats_schema = from_arrow_schema(_ANCHOR_STATS_SCHEMA)
    blocks = assign_blocks(texts, plan.blocks).groupBy("block")
    counts = blocks.applyInArrow(lambda rows: _count_anchors(rows, plan), stats_schema)
    statuses = counts.groupBy("bucket").applyInArrow(
        lambda rows: _classify_anchors(rows, plan), stats_schema
    )
    return blocks.cogroup(statuses.groupBy("block")).applyInArrow(
        lambda rows, status_rows: _extract_excerpts(rows, status_rows, plan),
        from_arrow_schema(_EXCERPT_SCHEMA),
    )


def _find_repeated_spans(
    excerpts: DataFrame, plan: _DedupPlan, pass_index: int, num_passes: int
) -> DataFrame:
    """Find each text's byte ranges that also occur in an earlier document, for one pass's keys."""
    width = plan.anchor_width
    anchor = F.substring("excerpt", F.col("anchor_end") - width + 1, width)
    partition_key = (
        F.when(F.isnull("excerpt"), F.xxhash64("doc_id", "variant"))
        .when(F.col("crowded"), F.xxhash64("excerpt"))
        .otherwise(F.xxhash64(anchor))
    )
    return (
        excerpts.where(F.pmod(partition_key, F.lit(num_passes)) == pass_index)
        .repartition(partition_key)
        .withColumn("key", partition_key)
        .sortWithinPartitions("key")
        .mapInArrow(partial(_find_repeats, plan=plan), from_arrow_schema(_SPAN_SCHEMA))
        .repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, plan: _DedupPlan
) -> Iterator[tuple[anchors.Runs, np.ndarray]]:
    """Yield a block's runs slice by slice, with their anchor keys (a bucket and 32 hash bits)."""
    num_windows = len(data) - plan.window + 1
    for slice_start in range(0, num_windows, SLICE_BYTES):
        starts = range(slice_start, min(slice_start + SLICE_BYTES, num_windows))
        runs = anchors.find_runs(data, offsets, starts, plan.window, plan.anchor_width)
        bucket = (runs.anchor_hash >> np.uint64(32)) % np.uint64(plan.blocks)
        yield runs, _pack_anchor_keys(bucket, runs.anchor_hash)


def _pack_anchor_keys(buckets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return buckets.astype(np.int64) << 32 | hashes.astype(np.uint32)


def _encode_anchor_stats(
    blocks: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    offsets = run_offsets(blocks, keys >> 32)
    group_starts = offsets[:-1]
    list_columns = [
        list_array(column.astype(np.int32), offsets) for column in (keys, values)
    ]
    return pa.table(
        [blocks[group_starts], keys[group_starts] >> 32, *list_columns],
        schema=_ANCHOR_STATS_SCHEMA,
    )


def _decode_anchor_stats(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the output of ``_encode_anchor_stats`` into blocks, keys and values."""
    hashes, lengths = flatten_lists(rows["hashes"])
    blocks, buckets = (
        np.repeat(rows[name].to_numpy(), lengths) for name in ("block", "bucket")
    )
    return blocks, _pack_anchor_keys(buckets, hashes), flatten_lists(rows["values"])[0]


def _sort_deterministically(texts: pa.Table) -> pa.Table:
    """Sort texts so that a retried task produces the same counts regardless of input order."""
    return texts.sort_by([("doc_id", "ascending"), ("variant", "ascending")])


def _count_anchors(texts: pa.Table, plan: _DedupPlan) -> pa.Table:
    data, offsets = flatten_bytes(_sort_deterministically(texts)["text"])
    key_arrays = [keys for _, keys in _iter_anchor_runs(data, offsets, plan)]
    keys, counts = np.unique(
        np.concatenate([np.empty(0, np.int64), *key_arrays]), return_counts=True
    )
    return _encode_anchor_stats(
        np.full(len(keys), texts["block"][0].as_py()), keys, counts
    )


def _classify_anchors(counts: pa.Table, plan: _DedupPlan) -> pa.Table:
    """Mark each block's anchors in this bucket as shared or crowded, dropping unique ones."""
    blocks, keys, occurrences = _decode_anchor_stats(counts)
    anchor_index = np.unique(keys, return_inverse=True)[1]
    total = np.bincount(anchor_index, occurrences)[anchor_index]
    status = np.where(total >= plan.crowded_from, _CROWDED, _SHARED)
    return _encode_anchor_stats(blocks[total > 1], keys[total > 1], status[total > 1])


def _extract_excerpts(
    texts: pa.Table, statuses: pa.Table, plan: _DedupPlan
) -> pa.Table:
    tables = [_EXCERPT_SCHEMA.empty_table()]
    if not len(statuses):
        return tables[0]
    _, shared_keys, shared_status = _decode_anchor_stats(statuses.sort_by("bucket"))
    texts = _sort_deterministically(texts)
    data, offsets = flatten_bytes(texts["text"])
    for runs, keys in _iter_anchor_runs(data, offsets, plan):
        status = lookup_sorted(shared_keys, shared_status, keys, _UNIQUE)
        excerpts_per_run = np.where(status == _CROWDED, runs.windows, status == _SHARED)
        if not excerpts_per_run.any():
            continue
        run_index = np.repeat(np.arange(len(excerpts_per_run)), excerpts_per_run)
        text_index = runs.text[run_index]
        start = concat_ranges(runs.start, excerpts_per_run)
        is_crowded = status[run_index] == _CROWDED
        length = np.where(is_crowded, 1, runs.windows[run_index]) + plan.window - 1
        anchor_end = runs.anchor[run_index] + plan.anchor_width - start
        excerpt = anchors.extract_substrings(data, start, length)

        # Group all occurrences of an excerpt within a text into one row.
        excerpt_ids = excerpt.dictionary_encode().indices.to_numpy()
        order = np.lexsort((excerpt_ids, text_index))
        group_offsets = run_offsets(excerpt_ids[order], text_index[order])
        first_rows = order[group_offsets[:-1]]
        columns = [
            texts["doc_id"].take(text_index[first_rows]),
            texts["variant"].take(text_index[first_rows]),
            *[
                column.take(first_rows)
                for column in (excerpt, length, anchor_end, is_crowded)
            ],
            list_array(
                (start - offsets[text_index])[order].astype(np.int32), group_offsets
            ),
        ]
        tables.append(
            _clear_duplicate_excerpts(pa.table(columns, schema=_EXCERPT_SCHEMA))
        )
    return _clear_duplicate_excerpts(pa.concat_tables(tables))


def _clear_duplicate_excerpts(excerpts: pa.Table) -> pa.Table:
    """Null out each excerpt's bytes in all but the earliest document containing it in this table."""
    excerpt = excerpts["excerpt"].combine_chunks()
    excerpt_ids = excerpt.dictionary_encode(null_encoding="encode").indices.to_numpy()
    doc_ids = excerpts["doc_id"].to_numpy()
    min_doc_ids = np.full(len(excerpt_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, excerpt_ids, doc_ids)
    deduplicated = pc.if_else(doc_ids == min_doc_ids[excerpt_ids], excerpt, None)
    return excerpts.set_column(
        excerpts.schema.get_field_index("excerpt"), "excerpt", deduplicated
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], plan: _DedupPlan
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove from a stream of excerpts sorted by key.

    Exact duplicates are emitted as they arrive, so only a key's distinct excerpts are buffered.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        excerpts = _clear_duplicate_excerpts(pa.Table.from_batches([*buffered, batch]))
        duplicates = excerpts.filter(excerpts["excerpt"].is_null())
        yield _spans(
            duplicates, np.zeros(len(duplicates), int), duplicates["length"].to_numpy()
        )
        distinct = excerpts.filter(excerpts["excerpt"].is_valid())
        last_key_start = int(
            np.searchsorted(distinct["key"].to_numpy(), batch["key"][-1].as_py())
        )
        buffered = distinct.slice(last_key_start).to_batches()
        yield from _find_partial_repeats(distinct.slice(0, last_key_start), plan)
    if buffered:
        yield from _find_partial_repeats(pa.Table.from_batches(buffered), plan)


def _find_partial_repeats(
    excerpts: pa.Table, plan: _DedupPlan
) -> Iterator[pa.RecordBatch]:
    """Yield spans for the windows of distinct excerpts that also occur in an earlier document."""
    group_sizes = np.diff(run_offsets(excerpts["key"].to_numpy()))
    excerpts = excerpts.filter(np.repeat(group_sizes > 1, group_sizes))
    if not len(excerpts):
        return
    data, bounds = flatten_bytes(excerpts["excerpt"])
    window_counts = np.diff(bounds) - plan.window + 1
    excerpt_index = np.repeat(np.arange(len(excerpts)), window_counts)
    offset = concat_ranges(0, window_counts)
    order = prefix_free.suffix_order(
        prefix_free.parse_phrases(data), bounds[excerpt_index] + offset, plan.window
    )
    excerpt_index = excerpt_index[order]
    offset = offset[order]
    sorted_windows = sliding_window_view(data, plan.window)[
        bounds[excerpt_index] + offset
    ]
    is_repeat = np.append(
        False, (sorted_windows[1:] == sorted_windows[:-1]).all(axis=1)
    )
    doc_ids = excerpts["doc_id"].to_numpy()[excerpt_index]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(~is_repeat))[
        np.cumsum(~is_repeat) - 1
    ]
    excerpt_index = excerpt_index[doc_ids > min_doc_ids]
    offset = offset[doc_ids > min_doc_ids]

    # Every window of an excerpt contains its anchor, so the removed windows form one contiguous span.
    first = np.full(len(excerpts), plan.window)
    last = np.full(len(excerpts), -1)
    np.minimum.at(first, excerpt_index, offset)
    np.maximum.at(last, excerpt_index, offset)
    yield _spans(
        excerpts.filter(last >= 0), first[last >= 0], last[last >= 0] + plan.window
    )


def _spans(
    excerpts: pa.Table, start_offsets: np.ndarray, end_offsets: np.ndarray
) -> pa.RecordBatch:
    """Convert excerpt-relative byte ranges to text spans, one per occurrence of each excerpt."""
    starts, occurrences = flatten_lists(excerpts["starts"])
    ids = [
        np.repeat(excerpts[name].to_numpy(), occurrences)
        for name in ("doc_id", "variant")
    ]
    endpoints = [
        starts + np.repeat(offset, occurrences)
        for offset in (start_offsets, end_offsets)
    ]
    return pa.record_batch([*ids, *endpoints], schema=_SPAN_SCHEMA)


def _remove_spans(
    texts: pa.Array, spans: pa.Array, indivisible: RangeFinder | None
) -> dict:
    texts, removed, kept = texts.to_pylist(), [], []
    for text, text_spans, atomic_ranges in zip(
        texts, spans, indivisible(texts) if indivisible else repeat([])
    ):
        ranges = (
            _merge_ranges(*[col.to_numpy() for col in text_spans.values.flatten()])
            if text_spans.is_valid
            else []
        )
        ranges = (
            _expand_to_overlapping_ranges(ranges, atomic_ranges)
            if ranges and atomic_ranges
            else ranges
        )
        bounds = [0, *(bound for span in ranges for bound in span), len(text)]
        removed.append(ranges)
        kept.append(
            [
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2])
                if end > start
            ]
        )
    return {"removed": removed, "kept": kept}


def _expand_to_overlapping_ranges(
    ranges: ByteRanges, atomic_ranges: ByteRanges
) -> ByteRanges:
    """Expand ``ranges`` to cover the ``atomic_ranges`` they overlap, directly or transitively."""
    ranges = np.array(ranges)
    atomic_ranges = np.array(_merge_ranges(*np.array(atomic_ranges).T))
    started = ranges[:, 0].searchsorted(atomic_ranges[:, 1])
    ended = ranges[:, 1].searchsorted(atomic_ranges[:, 0] + 1)
    return _merge_ranges(*np.concatenate([ranges, atomic_ranges[started > ended]]).T)


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> ByteRanges:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip(starts[[0, *gaps + 1]].tolist(), ends[[*gaps, -1]].tolist()))
