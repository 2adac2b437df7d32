"""Test token counts against SentencePiece and n-best paths against a reference search."""

import random
import struct
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from querytrail.llm import jobs, vocabularies
from querytrail.llm.chunk_scan import CHUNK_SIZE, scan
from querytrail.llm.piece_lattice import log_probabilities
from querytrail.llm.pieces import alternative_ids, decode_pieces, encode_pieces
from querytrail.llm.token_counts import CountingTransducer, add_token_counts
from querytrail.llm.vocabularies import PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents, generate_prose


@pytest.fixture(scope="module")
def model(piece_model):
    return PieceModel(Path(piece_model).read_bytes())


@pytest.fixture(scope="module")
def library_counts(piece_model):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    return lambda texts: [len(tokenizer.encode(text or "")) for text in texts]


def test_counts_match_sentencepiece_on_sample_corpus(spark, sample_dir, library_counts):
    docs = sort_by_doc_id(jobs.read_documents(spark, sample_dir))
    counts = library_counts(row.text for row in docs)
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 4096)
        for doc, n in zip(docs, counts)
    ]
    assert sort_by_doc_id(jobs.token_counts(spark, sample_dir)) == expected


def test_counts_match_sentencepiece_on_edge_cases_and_long_texts(
    spark, piece_model, library_counts
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 400_000),
        " " * 300_001,
        "x" + "=" * 300_001,
    ]
    counts_df = add_token_counts(documents(spark, texts), piece_model).drop("text")
    assert [row.n_tokens for row in sort_by_doc_id(counts_df)] == library_counts(texts)


def test_counts_are_exact_after_transition_cache_eviction(model, library_counts):
    rng, pieces = random.Random(1), list(model.pieces)
    transducer = CountingTransducer(model, max_transitions=10)
    texts = ["".join(rng.choices(pieces, k=8)) for _ in range(300)] + [
        "x" + "there" * 500_000
    ]
    assert transducer.count(
        [text.encode() for text in texts]
    ).tolist() == library_counts(texts)


@settings(deadline=None, max_examples=25)
@given(st.integers(1, 20), st.integers(0, 6), st.integers(0, 2**32 - 1))
def test_scan_is_exact_for_non_synchronizing_automaton(num_chunks, initial_state, seed):
    def add_modulo_seven(symbols, states):
        return (states + symbols.sum(axis=0)) % 7, states

    symbols = np.random.default_rng(seed).integers(0, 7, (num_chunks, CHUNK_SIZE))
    expected = (
        np.append(initial_state, initial_state + symbols.sum(axis=1).cumsum()) % 7
    )
    final_state, entry_states = scan(add_modulo_seven, symbols, initial_state)
    assert [*entry_states, final_state] == expected.tolist()


def n_best_scores(model, text, n_best):
    """Return the highest path scores, keeping the top `n_best` at each character position."""
    scores = log_probabilities(model)
    prefixed_text = f" {text}" if text else ""
    best_scores = [[0.0]]
    for end in range(1, len(prefixed_text) + 1):
        byte_fallback_score = sum(
            scores[model.byte_ids[value]] for value in prefixed_text[end - 1].encode()
        )
        edges = [
            (start, scores[model.pieces[prefixed_text[start:end]]])
            for start in range(max(end - 16, 0), end)
            if prefixed_text[start:end] in model.pieces
        ] or [(end - 1, byte_fallback_score)]
        candidates = [
            score + edge_score
            for start, edge_score in edges
            for score in best_scores[start]
        ]
        best_scores.append(sorted(candidates, reverse=True)[:n_best])
    return best_scores[-1]


@pytest.mark.parametrize("n_best", [1, 7])
def test_n_best_paths_are_distinct_optimal_and_decode_to_input(
    spark, piece_model, model, n_best
):
    texts = [
        *EDGE_CASE_TEXTS,
        "Hello world",
        "the the the",
        *[generate_prose(n, n, "fr") for n in (2, 9, 200)],
    ]
    encoded_df = encode_pieces(documents(spark, texts), piece_model, n_best)
    alternative_paths = F.transform(
        "alternatives", lambda alt: alternative_ids(F.col("ids"), alt)
    )
    encoded_df = encoded_df.withColumn(
        "paths", F.concat(F.array("ids"), alternative_paths)
    )
    decoded = F.transform("paths", lambda ids: decode_pieces(ids, piece_model))
    scores = log_probabilities(model)
    for row in encoded_df.withColumn("decoded", decoded).collect():
        actual_scores = [row.score, *[alt.score for alt in row.alternatives]]
        assert actual_scores == n_best_scores(model, row.text, n_best)
        assert actual_scores == [scores[path].sum() for path in row.paths]
        assert len({tuple(path) for path in row.paths}) == len(row.paths)
        assert set(row.decoded) == {row.text or ""}


def build_unigram_model_bytes(piece_scores):
    """Serialize a synthetic unigram model with identity normalization and byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score=0.0, kind=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    special_pieces = [
        encode_piece("<unk>", kind=2),
        encode_piece("<s>", kind=3),
        encode_piece("</s>", kind=3),
    ]
    special_pieces += [encode_piece(f"<0x{value:02X}>", kind=6) for value in range(256)]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    whitespace_preserving_normalizer = encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    normal_pieces = [encode_piece(text, score) for text, score in piece_scores.items()]
    return b"".join(
        [
            *special_pieces,
            *normal_pieces,
            unigram_with_byte_fallback,
            whitespace_preserving_normalizer,
        ]
    )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    escaped_text = "▁" + generate_prose(0, 300).replace(" ", "▁")
    substrings = {
        escaped_text[i : i + size]
        for i in range(len(escaped_text))
        for size in range(1, 6)
    }
    pieces = sorted(substring for substring in substrings if "▁" not in substring[1:])
    scores = np.random.default_rng(1).integers(-9 << 12, -3 << 12, len(pieces)) / 2**12
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model_bytes(dict(zip(pieces, scores))))
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))

    texts = [
        *(generate_prose(seed, seed) for seed in range(1, 25)),
        "the",
        "t",
        "the  é🙂 thing",
    ]
    encoded_df = encode_pieces(documents(spark, texts), str(path), n_best=4)
    alternative_paths = F.transform(
        "alternatives", lambda alt: alternative_ids(F.col("ids"), alt)
    )
    for row in encoded_df.withColumn(
        "paths", F.concat(F.array("ids"), alternative_paths)
    ).collect():
        assert row.paths == tokenizer.nbest_encode(row.text, nbest_size=4)


def test_decoding_matches_sentencepiece(spark, piece_model):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    id_sequences = [
        [1, *tokenizer.encode(text), 2] for text in filter(None, EDGE_CASE_TEXTS)
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>")
    decoded = ids_df.select(decode_pieces(F.col("ids"), piece_model)).collect()
    assert [row[0] for row in decoded] == tokenizer.decode(id_sequences)


def test_sample_corpus_round_trips(spark, sample_dir):
    round_trip_counts = (
        jobs.piece_segmentations(spark, sample_dir).groupBy("round_trip").count()
    )
    assert round_trip_counts.collect() == [
        (True, jobs.read_documents(spark, sample_dir).count())
    ]


def test_rejects_vocabulary_too_large_to_broadcast(spark, piece_model, monkeypatch):
    monkeypatch.setattr(vocabularies, "MAX_VOCABULARY_BYTES", 1000)
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        add_token_counts(documents(spark, ["text"]), piece_model)
