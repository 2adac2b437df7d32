"""Test the byte-level classifier against naive loops, finite differences and held-out labels."""

import math
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from querytrail.llm import byte_network, jobs, quality_classifier
from querytrail.llm.byte_network import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_WIDTH,
    ByteNetwork,
)
from querytrail.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_classifier,
    score_quality,
)
from tests.builders import make_df_from_columns, read_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)

FAST_TRAINING = TrainingConfig(rounds=3, texts_per_shard=40)


def make_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_prose(seed, 60).upper().replace(" ", "!! ")


def to_binary_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def random_network():
    num_weights = len(ByteNetwork.untrained(0).weights)
    return ByteNetwork(np.random.default_rng(1).normal(0, 0.2, num_weights))


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_prose(n, n % 3 * 200 + 20) + make_junk_text(n) * (n % 4 == 0)
        for n in range(80)
    ]
    labels = make_df_from_columns(
        spark, doc_id=range(80), quality=[int(n % 4 > 0) for n in range(80)]
    )
    return documents(spark, texts), labels


@pytest.fixture(scope="module")
def trained(examples):
    return fit_quality_classifier(*examples, training=FAST_TRAINING)


def reference_probability(network, data):
    last_start = max(len(data) - CHUNK_BYTES, 0)
    chunk_features = []
    for start in sorted({*range(0, last_start, CHUNK_STRIDE), last_start}):
        chunk = data[start : start + CHUNK_BYTES]
        symbols = [byte_network.PADDING] * CHUNK_BYTES
        for i, byte in enumerate(chunk):
            lookback = chunk[max(i - 3 - byte_network.MAX_REPEAT_DISTANCE, 0) : i]
            symbols[i] = byte + byte_network.REPEAT_OFFSET * (
                i > 3 and chunk[i - 3 : i + 1] in lookback
            )
        inputs = byte_network._CHANNELS[symbols]
        activations = [
            np.tensordot(inputs[i : i + FILTER_WIDTH], network["filters"], 2)
            for i in range(CHUNK_BYTES - FILTER_WIDTH + 1)
        ]
        chunk_features.append(
            np.tanh(np.max(activations, 0) @ network["hidden"] + network["hidden_bias"])
        )
    pooled = np.array([np.mean(chunk_features, 0), np.max(chunk_features, 0)])
    return 1 / (
        1 + math.exp(-(pooled * network["output"]).sum() - network["output_bias"][0])
    )


def test_network_matches_reference_convolution(random_network, monkeypatch):
    monkeypatch.setattr(byte_network, "_CHUNKS_READ", 16)
    boundary_texts = [
        generate_prose(1, 200)[:size] for size in (255, 256, 257, 480, 481)
    ]
    texts = to_binary_array(EDGE_CASE_TEXTS + boundary_texts)
    expected = [
        reference_probability(random_network, text) for text in texts.to_pylist()
    ]
    assert random_network.probabilities(texts) == pytest.approx(expected, abs=1e-9)


def test_chunks_cover_every_convolution_window():
    text_offsets = np.cumsum([0, *range(0, 1_000, 7)])
    starts, lengths, chunk_offsets = byte_network.chunk_spans(text_offsets)
    for i, (low, high) in enumerate(zip(text_offsets, text_offsets[1:])):
        chunks = zip(
            starts[chunk_offsets[i] : chunk_offsets[i + 1]],
            lengths[chunk_offsets[i] : chunk_offsets[i + 1]],
        )
        covered = {
            start + offset
            for start, size in chunks
            for offset in range(size - FILTER_WIDTH + 1)
        }
        assert covered == set(range(low, high - FILTER_WIDTH + 1))


def test_gradient_matches_finite_differences(random_network):
    texts = to_binary_array([generate_prose(1, 90), make_junk_text(2), "", "ab" * 400])
    targets = np.array([1, 0, 0.5, 0])

    def compute_loss(weights):
        probabilities = ByteNetwork(weights).probabilities(texts)
        return -np.mean(
            targets * np.log(probabilities) + (1 - targets) * np.log(1 - probabilities)
        )

    gradient = random_network.gradient(texts, targets)
    weights = random_network.weights
    for layer in byte_network._PARAM_SHAPES:
        step = ByteNetwork(np.zeros_like(weights))
        step[layer][:] = np.random.default_rng(2).normal(0, 1e-7, step[layer].shape)
        loss_delta = (
            compute_loss(weights + step.weights) - compute_loss(weights - step.weights)
        ) / 2
        assert gradient @ step.weights == pytest.approx(loss_delta, rel=1e-4, abs=0)


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")}
    rows = jobs.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 100


def test_trailing_junk_lowers_score_of_long_text(spark, trained):
    clean_text = generate_prose(100, 5_000)
    texts = [clean_text, f"{clean_text} {make_junk_text(101)}", make_junk_text(101)]
    clean_row, mixed_row, junk_row = sort_by_doc_id(
        score_quality(documents(spark, texts), trained)
    )
    assert (
        clean_row.score > 0.9
        and mixed_row.score < clean_row.score - 0.3
        and junk_row.score < 0.1
    )


def test_scores_edge_cases_and_duplicates_without_shuffle(spark, trained):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    scored_df = score_quality(docs, trained)
    scores = [row.score for row in sort_by_doc_id(scored_df)]
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1]
    )
    assert all(
        0 < score < 1 for score in scores
    ) and "Exchange" not in get_physical_plan(scored_df)
    assert set(scored_df.columns) == set(docs.columns)


def test_training_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, examples, trained
):
    docs, labels = examples
    invalid_labels = make_df_from_columns(
        spark, doc_id=[None, 1, 2, 999], quality=[1, None, 7, 0]
    )
    retrained = fit_quality_classifier(
        with_conflicting_columns(docs.union(docs).repartition(5)),
        with_conflicting_columns(labels.union(invalid_labels).union(labels)),
        training=FAST_TRAINING,
    )
    assert np.array_equal(retrained.weights, trained.weights)


@pytest.mark.parametrize(
    ("bound", "most"), [({"max_texts": 9}, 9), ({"max_bytes": 1}, 1)]
)
def test_sample_respects_limits_without_truncating_texts(examples, bound, most):
    sample_df = quality_classifier._sharded_sample(
        *examples, "quality", replace(FAST_TRAINING, **bound)
    )
    texts = [text.decode() for text in values(sample_df, "text")]
    assert len(texts) == most and set(texts) <= set(values(examples[0], "text"))


def test_scores_default_to_one_half_without_labels(examples):
    docs, labels = examples
    scored_df = score_quality(docs, fit_quality_classifier(docs, labels.limit(0)))
    assert set(values(scored_df, "score")) == {0.5}


def test_saved_classifier_round_trips_and_is_not_overwritten(spark, tmp_path):
    network = ByteNetwork.untrained(7)
    path = str(tmp_path / "network.json")
    quality_classifier.save_classifier(spark, network, path)
    with pytest.raises(FileExistsError):
        quality_classifier.save_classifier(spark, ByteNetwork.untrained(8), path)
    loaded = quality_classifier.load_classifier(spark, path)
    assert loaded.weights.tobytes() == network.weights.tobytes()
    (tmp_path / "other.json").write_text('{"weights": [1.0]}')
    with pytest.raises(ValueError, match="another shape"):
        quality_classifier.load_classifier(spark, str(tmp_path / "other.json"))


def test_compare_thresholds_matches_naive_filtering(spark):
    scores = [n / 100 for n in range(101)] + [
        math.nextafter(0.3, 0),
        None,
        math.nan,
        7.0,
        0.5,
        0.5,
    ]
    ids = [*range(105), 104, None]
    texts = [EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)] for n in range(len(ids))]
    targets = {n: int(n % 3 > 0 and n > 20) for n in range(0, 104, 2)} | {104: 0.5}
    label_rows = [
        *list(targets.items())[:-1],
        (104, 0),
        (104, 1),
        (1, None),
        (3, 2),
        (None, 1),
    ]
    labels = make_df_from_columns(
        spark,
        doc_id=[doc_id for doc_id, _ in label_rows],
        quality=[label for _, label in label_rows],
    )
    scored_df = make_df_from_columns(
        spark, doc_id=ids, text=texts, score=scores, step=ids, target=ids
    )
    rows = [
        (score, len((text or "").encode()), doc_id)
        for score, text, doc_id in zip(scores, texts, ids)
    ]
    total_positives = sum(targets.get(doc_id, 0) for doc_id in ids)

    report = sorted(quality_classifier.compare_thresholds(scored_df, labels).collect())
    assert [row.threshold for row in report] == scores[:101]
    for threshold, *actual in report:
        retained = [
            (size, doc_id)
            for score, size, doc_id in rows
            if score is not None and threshold <= score <= 1
        ]
        retained_targets = [
            targets[doc_id] for _, doc_id in retained if doc_id in targets
        ]
        precision_recall = [
            sum(retained_targets) / len(retained_targets),
            sum(retained_targets) / total_positives,
        ]
        assert actual == pytest.approx(
            [len(retained), sum(size for size, _ in retained), *precision_recall]
        )

    empty_input_report = quality_classifier.compare_thresholds(
        scored_df.limit(0), labels, steps=1
    )
    assert sorted(empty_input_report.collect()) == [
        (0, 0, 0, None, None),
        (1, 0, 0, None, None),
    ]
