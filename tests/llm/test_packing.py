"""Test that sequence packing preserves token IDs and chooses minimum-cost cut points."""

import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from querytrail.llm import jobs, packing
from querytrail.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents, generate_prose


@pytest.fixture(scope="module")
def library(byte_pair_model):
    return Tokenizer.from_file(byte_pair_model)


def collect_sorted(packed_df):
    return sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset))


def assert_valid_packing(pieces, docs, tokenizer, sequence_length):
    """Assert that the pieces reconstruct the tokenized documents and return the padding ratio."""
    token_counts, rebuilt = defaultdict(int), []
    for piece in pieces:
        assert (
            piece.offset == token_counts[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        token_counts[piece.sequence_id] += piece.length
        if piece.start == 0:
            rebuilt.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in docs
    ]
    assert rebuilt == [
        (doc_id, len(ids), ids) for (doc_id, _), ids in zip(docs, expected_ids)
    ]
    assert max(token_counts.values()) <= sequence_length
    return 1 - sum(token_counts.values()) / (sequence_length * len(token_counts))


def test_sample_corpus_has_low_padding_ratio(spark, sample_dir, library):
    docs = jobs.read_documents(spark, sample_dir)
    pieces = collect_sorted(jobs.packed_pieces(docs))
    assert (
        assert_valid_packing(
            pieces, sort_by_doc_id(docs.select("doc_id", "text")), library, 1024
        )
        < 0.035
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_preserves_order_of_edge_case_and_long_texts_across_shards(
    spark, byte_pair_model, library, monkeypatch
):
    long_texts = [
        generate_prose(1, 50_000),
        "\n" * 250_000 + "end",
        "it's  two   spaces\n\n I'll <|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *[generate_prose(seed, 60, "de") for seed in range(60)],
    ]
    ids = [(i - 20) * 10**15 for i in range(len(texts))]
    docs = documents(spark, texts, ids)
    config = PackingConfig(length=64)
    pieces = collect_sorted(
        pack_documents(docs, byte_pair_model, config, shard_bytes=2000)
    )
    assert_valid_packing(pieces, list(zip(ids, texts)), library, 64)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    shuffled = docs.repartition(5, "text")
    assert (
        collect_sorted(
            pack_documents(shuffled, byte_pair_model, config, shard_bytes=2000)
        )
        == pieces
    )
    monkeypatch.setattr(packing, "MAX_LISTED_SHARDS", 2)
    assert (
        collect_sorted(pack_documents(docs, byte_pair_model, config, shard_bytes=2000))
        == pieces
    )


def test_handles_null_and_duplicate_ids(spark, byte_pair_model, library):
    docs = documents(spark, ["b", "a", "a", "c"], [1, 1, 1, None])
    expected = [(None, "c"), (1, "a"), (1, "a"), (1, "b")]
    assert_valid_packing(
        collect_sorted(pack_documents(docs, byte_pair_model)), expected, library, 1024
    )


@pytest.mark.usefixtures("split_windows")
def test_shard_size_is_bounded_with_skewed_ids_and_duplicate_rows(
    spark, byte_pair_model, library
):
    texts = (
        [generate_prose(seed, 10) for seed in range(300)]
        + ["the same row"] * 900
        + ["x" * 2_500] * 3
    )
    docs = documents(spark, texts, [7] * len(texts))
    shards = defaultdict(list)
    for piece in collect_sorted(
        pack_documents(docs, byte_pair_model, shard_bytes=1_000)
    ):
        shards[piece.sequence_id >> 32].append(
            library.decode(np.frombuffer(piece.ids, "<u4")[:-1])
        )
    assert sorted(text for shard in shards.values() for text in shard) == sorted(texts)
    assert all(
        sum(map(len, shard)) - max(map(len, shard)) < 1_000 for shard in shards.values()
    )


def test_assembled_sequences_are_padded_and_preserve_document_tokens(
    spark, byte_pair_model, library
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 500)]
    config = PackingConfig(length=64, separator_id=50_256)
    pieces = pack_documents(documents(spark, texts), byte_pair_model, config)
    rebuilt = defaultdict(list)
    for sequence in sorted(assemble_sequences(pieces, config).collect()):
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [50_256] * (64 - sequence.n_tokens)
        for piece in sequence.pieces:
            assert piece.start == len(rebuilt[piece.doc_id])
            rebuilt[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    encodings = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert list(rebuilt.values()) == [[*encoding.ids, 50_256] for encoding in encodings]
    assert assemble_sequences(pieces.limit(0), config).isEmpty()


def test_sequences_end_at_sentence_boundaries(spark, byte_pair_model, library):
    docs = documents(spark, ["It costs 3.5 or so. *Is that much?* " * 30])
    pieces = collect_sorted(
        pack_documents(docs, byte_pair_model, PackingConfig(length=30))
    )
    texts = [
        library.decode(np.frombuffer(piece.ids, "<u4").tolist())
        for piece in pieces[:-1]
    ]
    assert texts and all(text.endswith(("so.", "much?*")) for text in texts)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 20)), min_size=1, max_size=40)
)
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_costs = {0: 0}
    for end in positions[1:]:
        candidate_costs = [
            cost + 10 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 10
        ]
        min_costs[end] = min(candidate_costs) + penalties[end]
    windows = list(pairwise(find_optimal_cuts(positions, list(penalties.values()), 10)))
    assert windows[0][0] == 0 and all(0 < end - start <= 10 for start, end in windows)
    assert (
        sum(10 - (end - start) + penalties[end] for start, end in windows)
        == min_costs[positions[-1]]
    )
