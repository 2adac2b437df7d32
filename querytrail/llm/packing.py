"""Pack documents, in order, into token sequences that end on document or sentence boundaries.

A running total of document bytes splits the corpus into shards whose size does not depend on the
corpus size. Each shard is tokenised once, and dynamic programming selects the cut points that
minimise padding plus a penalty for each split document.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from querytrail.llm.frames import let, text_bytes
from querytrail.llm.vocabularies import BytePairEncoder, broadcast_vocabulary
from querytrail.operators.split_window import (
    SkewSafeWindow,
    count_boundaries_passed,
    total,
)
from querytrail.sources.files import checkpoint, distribute_library

# Maximum number of shard boundaries to inline in the query plan. Does not affect the result.
MAX_LISTED_SHARDS = 1 << 16

_SORT_COLUMNS = ["has_id", "id", "variant", "size"]

# A sentence ends at a line break, or at whitespace after a full stop and any closing punctuation.
_SENTENCE_END = re.compile(r"[.!?]\W*$")
_PUNCTUATION = re.compile(r"[^\w\s]+")
_HARD_BREAK = re.compile(r"[\n。]")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and split penalties measured in padding tokens.

    ``sentence_penalty`` is the cost of splitting a document between sentences. ``token_penalty``
    is the cost of splitting within a sentence, which is only allowed if it exceeds ``length``.
    """

    length: int = 1024
    separator_id: int = 0
    sentence_penalty: int = 16
    token_penalty: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    rules: PackingConfig = PackingConfig(),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    ``tokenizer`` is a byte-level BPE file. A piece covers ``length`` tokens from position ``start``
    of a document with ``doc_tokens`` tokens. They are stored in ``ids`` as little-endian 32-bit
    integers and placed at ``offset`` in ``sequence_id``. Sequence ids increase with ``doc_id`` but
    are not contiguous. A null or empty text produces only the separator. Null ids sort first. Rows
    with duplicate ids are all packed, in a deterministic order, and may span shards. A shard ends
    with the document that brings it to ``shard_bytes``, so texts are never truncated and memory use
    is proportional to text length.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    vocabulary = broadcast_vocabulary(spark, tokenizer, _load_sentence_encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_sentence_encoder(vocabulary.value)
        rows = (row for batch in batches for row in zip(*batch.columns))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            documents = ([value.as_py() for value in row[1:]] for row in shard_rows)
            yield _pack_shard(documents, shard.as_py() << 32, encoder, rules)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    return (
        _assign_shards(texts, shard_bytes)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per training sequence.

    ``ids`` holds ``n_tokens`` token ids, padded to the full length with separators. ``pieces``
    gives each document's position, for masking attention across documents. A sequence has at most
    one piece per token, and empty input produces no sequences.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda ids, piece_ids: F.concat(ids, piece_ids)
    )
    padding = F.lit(rules.separator_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(concatenated_ids, 4 * rules.length, padding).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def find_optimal_cuts(
    places: list[int], penalties: list[int], length: int
) -> list[int]:
    """Select the cuts in ``places`` that minimise padding plus penalties, including both endpoints.

    A sequence from cut i to cut j needs ``length - places[j] + places[i]`` padding tokens. The best
    i for each j is therefore a sliding-window minimum, which a monotonic queue finds in constant time.
    """
    queue = deque([(places[0], places[0], 0)])
    backpointers = [0]
    for index in range(1, len(places)):
        position = places[index]
        while queue[0][1] < position - length:
            queue.popleft()
        best_cost, _, best_index = queue[0]
        backpointers.append(best_index)
        cost_plus_position = best_cost + length + penalties[index]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, index))

    cut_indices = [len(places) - 1]
    while cut_indices[-1]:
        cut_indices.append(backpointers[cut_indices[-1]])
    return [places[index] for index in reversed(cut_indices)]


class _SentenceEncoder(BytePairEncoder):
    """BPE encoder that also detects sentence boundaries between tokens."""

    def __init__(self, content: bytes):
        super().__init__(content)
        token_texts = [
            token_bytes.decode(errors="replace") for token_bytes in self.spellings
        ]
        self._stops, self._marks, self._breaks = (
            np.array([bool(matcher(text)) for text in token_texts])
            for matcher in (
                _SENTENCE_END.search,
                _PUNCTUATION.fullmatch,
                _HARD_BREAK.search,
            )
        )
        self._opens = np.array([text[:1].isspace() for text in token_texts])

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the token offsets at which sentences end. The result may contain duplicates."""
        ids = np.minimum(ids, len(self.spellings) - 1)
        ends = [np.flatnonzero(self._breaks.take(ids)) + 1]
        candidates = np.flatnonzero(self._stops.take(ids)) + 1
        while len(candidates := candidates[candidates < len(ids)]):
            ends.append(candidates[self._opens[ids[candidates]]])
            candidates = (
                candidates[self._marks[ids[candidates]] & ~self._stops[ids[candidates]]]
                + 1
            )
        return np.concatenate(ends)


@lru_cache(maxsize=1)
def _load_sentence_encoder(content: bytes) -> _SentenceEncoder:
    return _SentenceEncoder(content)


def _assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Shard rows by starting byte offset, returning (``shard``, ``doc_id``, ``text``, ``copies``).

    The running total only uses ids, hashes and sizes. Each text then looks up its shard in a list
    of shard boundaries. Falls back to a join if there are too many shards or if duplicates of a
    row span several shards.
    """
    sort_keys = [
        F.expr("int(doc_id IS NOT NULL)"),
        F.zeroifnull("doc_id"),
        F.xxhash64("text"),
    ]
    keyed_df = texts.withColumns(
        dict(zip(_SORT_COLUMNS, [*sort_keys, F.length("text") + 1]))
    )
    sizes_df = checkpoint(
        keyed_df.groupBy(_SORT_COLUMNS).agg(
            F.count("*").alias("rows"), F.lit(0).alias("all")
        )
    )
    window = SkewSafeWindow(["all"], _SORT_COLUMNS, like=sizes_df)
    offsets_df = window.preceding(
        sizes_df, offset=total(F.col("size") * F.col("rows"))
    ).selectExpr(
        "*",
        f"offset div {shard_bytes} AS first_shard",
        f"(offset + (rows - 1) * size) div {shard_bytes} AS last_shard",
    )
    shard_starts = offsets_df.groupBy("first_shard").agg(
        F.min(F.struct(_SORT_COLUMNS)).alias("key"),
        F.max("last_shard").alias("last_shard"),
    )
    shard_starts = sorted(shard_starts.limit(MAX_LISTED_SHARDS + 1).collect())
    spans_shards = any(row.last_shard > row.first_shard for row in shard_starts)
    if spans_shards or not 0 < len(shard_starts) <= MAX_LISTED_SHARDS:
        return _join_to_shards(keyed_df, offsets_df, shard_bytes)
    boundaries = [row.key for row in shard_starts]
    schema = keyed_df.select(_SORT_COLUMNS).schema
    boundaries_passed = let(
        F.struct(_SORT_COLUMNS),
        lambda key: count_boundaries_passed(key, boundaries, schema),
    )
    shard_ids = F.from_json(
        F.lit(str([row.first_shard for row in shard_starts])), "array<bigint>"
    )
    shard = F.get(shard_ids, boundaries_passed - 1).alias("shard")
    return keyed_df.select(shard, "doc_id", "text", F.lit(1).alias("copies"))


def _join_to_shards(
    keyed_df: DataFrame, offsets_df: DataFrame, shard_bytes: int
) -> DataFrame:
    """Deduplicate rows before the join, then emit one row per shard with its number of copies."""

    def count_copies_before(shard: str) -> Column:
        bytes_before = f"greatest(({shard}) * {shard_bytes} - offset, 0)"
        return F.expr(f"least(({bytes_before} + size - 1) div size, rows)")

    copies = (count_copies_before("shard + 1") - count_copies_before("shard")).alias(
        "copies"
    )
    return (
        keyed_df.dropDuplicates(_SORT_COLUMNS)
        .join(offsets_df, _SORT_COLUMNS)
        .withColumn("shard", F.explode(F.sequence("first_shard", "last_shard")))
        .select("shard", "doc_id", "text", copies)
        .where("copies > 0")
    )


def _pack_shard(
    documents: Iterable[list],
    first_sequence_id: int,
    encoder: _SentenceEncoder,
    rules: PackingConfig,
) -> pa.RecordBatch:
    doc_ids, token_arrays = [], []
    for doc_id, text, copies in documents:
        token_ids = encoder.encode(text.decode(errors="replace"))
        doc_ids += [doc_id] * copies
        token_arrays += [np.append(token_ids, np.uint32(rules.separator_id))] * copies
    ids = np.concatenate(token_arrays)
    doc_offsets = lengths_to_offsets([len(tokens) for tokens in token_arrays])
    positions, penalties = _candidate_cuts(
        doc_offsets, encoder.sentence_ends(ids), rules
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), rules.length)
    )
    piece_offsets = np.union1d(cuts, doc_offsets)
    doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], "right") - 1
    sequence_idx = np.searchsorted(cuts, piece_offsets[:-1], "right") - 1
    pieces = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
        "start": piece_offsets[:-1] - doc_offsets[doc_idx],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_idx],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": piece_offsets[:-1] - cuts[sequence_idx],
        "ids": binary_array(
            ids.astype("<u4", copy=False).view(np.uint8), 4 * piece_offsets
        ),
    }
    return pa.RecordBatch.from_pydict(pieces, _PIECE_SCHEMA)


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, rules: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token offsets at which a sequence may end, and the penalty for each."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = rules.sentence_penalty
    penalties[doc_offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    too_long = np.flatnonzero(np.diff(positions) > rules.length)
    penalties[
        concat_ranges(positions[too_long] + 1, np.diff(positions)[too_long] - 1)
    ] = rules.token_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
