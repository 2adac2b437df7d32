"""An inverted index of a corpus, stored as a Parquet table and built without a shuffle.

The corpus is indexed in bounded segments, each with its own posting lists. Frequent terms are
therefore spread across segments, and neither posting list size nor task size grows with the corpus.
For incremental loads, index each new batch separately and open the indexes together.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    concat_ranges,
    run_offsets,
)
from querytrail.llm.frames import text_bytes
from querytrail.sources import files

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SEGMENT_BYTES = 8 << 20

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maps term bytes to their lowercase form and separator bytes to zero.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
# Added to each document's text size, so that very short texts still fill up a segment.
_DOCUMENT_OVERHEAD_BYTES = 64

# Each segment has one row per term, with segment-local document numbers in ``documents`` and term
# frequencies in ``counts``. A header row with a null term holds the ``doc_ids`` and, in ``counts``,
# the document lengths.
_POSTINGS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "documents": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)

# Most posting lists are so short that per-row overhead would dominate storage. Each stored row
# therefore bundles many lists: concatenated terms, documents and counts, plus lengths to split them.
_LISTS_PER_BUNDLE = 128
_BUNDLE_COLUMNS = [
    "terms",
    "term_lengths",
    "list_lengths",
    "all_documents",
    "all_counts",
]
_STORAGE_SCHEMA = pa.schema(
    [*_POSTINGS_SCHEMA, *[(name, pa.binary()) for name in _BUNDLE_COLUMNS]]
)
_PACKED_INT_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class LexicalIndex:
    """A stored index with its document count and total number of term occurrences."""

    stored: DataFrame
    n_documents: int
    n_terms: int

    @property
    def rows(self) -> DataFrame:
        """One row per segment and term, plus a header row with a null term for each segment."""
        return self._rows_of(None)

    def restricted_to(self, terms_df: DataFrame) -> DataFrame:
        """Return segment headers and the postings for a bounded set of distinct ``term`` values."""
        return self._rows_of(
            terms_df.toArrow()["term"].combine_chunks().cast(pa.binary())
        )

    def _rows_of(self, wanted: pa.Array | None) -> DataFrame:
        files.distribute_library(self.stored.sparkSession)
        return self.stored.mapInArrow(
            partial(_unpack_bundles, wanted=wanted), from_arrow_schema(_POSTINGS_SCHEMA)
        )


def extract_terms(text: Column) -> Column:
    """Tokenize a text column into an ordered array of binary terms."""
    folded = F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    return F.regexp_extract_all(folded, F.lit(TERM_PATTERN), 0).cast("array<binary>")


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> LexicalIndex:
    """Index all terms in ``docs`` into a new directory, by default a scratch directory.

    Rows with a null id or no terms (such as null or empty text) are skipped. Every other row is
    indexed as a document, without deduplication. A text longer than ``segment_bytes`` is indexed in
    full and ends its segment. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    files.distribute_library(spark)
    path = path or f"{files.scratch_folder(spark, 'index')}/rows"
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).dropna()
    index_partition = partial(_build_segment_indexes, segment_bytes=segment_bytes)
    writer = texts_df.mapInArrow(
        index_partition, from_arrow_schema(_STORAGE_SCHEMA)
    ).write
    writer.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str, *extra_paths: str) -> LexicalIndex:
    """Open one or more directories written by ``build_index`` as a single index.

    No data is rewritten, and search scores match those of an index built in a single run.
    """
    aggregates = F.count("*"), F.sum("length"), F.max("segment") + 1
    index_dfs, totals = [], (0, 0, 0)
    for index_path in (path, *extra_paths):
        df = spark.read.schema(from_arrow_schema(_STORAGE_SCHEMA)).parquet(index_path)
        lengths_df = df.where("term IS NULL").select(
            "segment", F.explode("counts").alias("length")
        )
        *_, segment_offset = totals
        index_dfs.append(df.withColumn("segment", F.col("segment") + segment_offset))
        totals = [
            total + (value or 0)
            for total, value in zip(totals, lengths_df.agg(*aggregates).first())
        ]
    n_documents, n_terms, _ = totals
    return LexicalIndex(reduce(DataFrame.union, index_dfs), n_documents, n_terms)


def _build_segment_indexes(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, docs in enumerate(
        _batch_into_segments(batches, segment_bytes), first_segment_id
    ):
        yield from _invert_segment(
            segment_id, docs["doc_id"].to_numpy(), *_split_terms(docs["text"])
        )


def _batch_into_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch documents into tables, flushing each once it reaches or exceeds ``segment_bytes``."""
    buffer, remaining_bytes = [], segment_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _DOCUMENT_OVERHEAD_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)), len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], segment_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_terms(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts``, returning all terms in order and the term count of each text."""
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    folded = np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8)
    in_term = folded != 0
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    terms = binary_array(folded[in_term], lengths_to_offsets(ends - starts))
    return terms, np.diff(np.searchsorted(starts, text_offsets))


def _invert_segment(
    segment_id: int, doc_ids: np.ndarray, terms: pa.Array, doc_lengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    doc_ids = doc_ids[doc_lengths > 0]
    doc_lengths = doc_lengths[doc_lengths > 0]
    if not len(doc_ids):
        return
    encoded = terms.dictionary_encode()
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 32
    term_doc_keys += np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    term_doc_keys.sort()
    key_offsets = run_offsets(term_doc_keys)
    postings = term_doc_keys[key_offsets[:-1]]
    list_offsets = run_offsets(postings >> 32)
    yield _batch(
        _STORAGE_SCHEMA,
        [segment_id],
        counts=[doc_lengths.astype(np.int32)],
        doc_ids=[doc_ids],
    )

    term_bytes, term_offsets = flatten_bytes(encoded.dictionary)
    bundle_offsets = np.append(
        np.arange(0, len(term_offsets) - 1, _LISTS_PER_BUNDLE), len(term_offsets) - 1
    )
    yield _batch(
        _STORAGE_SCHEMA,
        np.full(len(bundle_offsets) - 1, segment_id),
        terms=binary_array(term_bytes, term_offsets[bundle_offsets]),
        term_lengths=_pack_integers(np.diff(term_offsets), bundle_offsets),
        list_lengths=_pack_integers(np.diff(list_offsets), bundle_offsets),
        all_documents=_pack_integers(postings, list_offsets[bundle_offsets]),
        all_counts=_pack_integers(np.diff(key_offsets), list_offsets[bundle_offsets]),
    )


def _batch(
    schema: pa.Schema, segment_ids: list | np.ndarray, **columns
) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(segment_ids), field.type) for field in schema
    }
    return pa.RecordBatch.from_pydict(
        null_columns | columns | {"segment": segment_ids}, schema
    )


def _pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(
        values.astype(_PACKED_INT_DTYPE).view(np.uint8),
        offsets * _PACKED_INT_DTYPE.itemsize,
    )


def _unpack_bundles(
    batches: Iterable[pa.RecordBatch], wanted: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    """Yield segment headers and the posting lists of the ``wanted`` terms (all terms if None)."""

    def matches_filter(terms: pa.Array) -> pa.Array:
        return terms.is_valid() if wanted is None else pc.is_in(terms, wanted)

    for batch in filter(len, batches):
        unbundled = (
            batch.select(_POSTINGS_SCHEMA.names)
            .filter(batch["terms"].is_null())
            .cast(_POSTINGS_SCHEMA)
        )
        yield unbundled.filter(
            pc.or_(unbundled["term"].is_null(), matches_filter(unbundled["term"]))
        )

        (term_bytes, _), *packed_columns = [
            flatten_bytes(batch[name].fill_null(b"")) for name in _BUNDLE_COLUMNS
        ]
        term_lengths, list_lengths, documents, counts = [
            data.view(_PACKED_INT_DTYPE) for data, _ in packed_columns
        ]
        terms = binary_array(term_bytes, lengths_to_offsets(term_lengths))
        term_indices = np.flatnonzero(matches_filter(terms))
        bundle_indices = (
            np.searchsorted(
                packed_columns[0][1], term_indices * _PACKED_INT_DTYPE.itemsize, "right"
            )
            - 1
        )
        posting_indices = concat_ranges(
            lengths_to_offsets(list_lengths)[term_indices], list_lengths[term_indices]
        )
        list_offsets = lengths_to_offsets(list_lengths[term_indices])
        yield _batch(
            _POSTINGS_SCHEMA,
            batch["segment"].to_numpy()[bundle_indices],
            term=terms.take(term_indices),
            documents=list_array(documents[posting_indices], list_offsets),
            counts=list_array(counts[posting_indices], list_offsets),
        )
