"""Test held-out language identification accuracy and check the models against a reference."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from querytrail.llm import jobs
from querytrail.llm.kneser_ney import CharacterModel, iter_char_ngrams, cross_entropies
from querytrail.llm.language import fit_language_identifier, identify_languages
from tests.llm.corpus import sort_by_doc_id, documents, generate_prose


def fit_model(text, order):
    ((ngrams, ngram_ids, _),) = iter_char_ngrams([text], order)
    return CharacterModel.fit(ngrams, np.bincount(ngram_ids))


def encode_ngrams(*ngrams):
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


@pytest.fixture(scope="module")
def labelled(spark):
    langs = ["en", "de"] * 100
    return documents(
        spark,
        [generate_prose(n, 60, lang) for n, lang in enumerate(langs)],
        langs=langs,
    )


@pytest.mark.parametrize("context", ["th", "r ", "zz"])
def test_conditional_probabilities_sum_to_one(context):
    ngrams = np.repeat(encode_ngrams(context + " "), 1 << 17, axis=0)
    ngrams[:, -1] = np.arange(1, len(ngrams) + 1)
    assert np.exp2(
        -fit_model(generate_prose(1, 300), 3).bits(ngrams)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_lower_orders_use_continuation_counts():
    model = fit_model("qu " * 50 + "ax bx cx dx", 2)
    backoff_bits_u, backoff_bits_x = model.bits(encode_ngrams("zu", "zx"))
    assert backoff_bits_x < backoff_bits_u


def test_cross_entropy_is_independent_of_other_texts_in_batch():
    models = [fit_model(generate_prose(1, 300), 4)]
    text = generate_prose(2, 200_000)
    single, length = cross_entropies(models, [text], 4)
    batched, lengths = cross_entropies(
        models, ["", "9" * 2_200_000, text.upper() + "!!", "x"], 4
    )
    assert batched[2] == pytest.approx(single[0]) and lengths.tolist() == [
        0,
        0,
        length[0],
        2,
    ]


def reference_ngrams(text, order):
    padded = " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_cross_entropy(training_texts, text, order=4):
    """Compute cross-entropy with a dictionary-based interpolated Kneser-Ney model."""
    levels = [
        Counter(
            ngram for doc in training_texts for ngram in reference_ngrams(doc, order)
        )
    ]
    while len(levels) < order:
        levels.insert(0, Counter(ngram[1:] for ngram in levels[0]))

    def probability(ngram):
        if not ngram:
            return 2**-17
        counts = levels[len(ngram) - 1]
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        backoff = discount * len(context_counts) * probability(ngram[1:])
        return (max(counts[ngram] - discount, 0) + backoff) / sum(context_counts)

    return np.mean(
        [-math.log2(probability(ngram)) for ngram in reference_ngrams(text, order)]
    )


def test_cross_entropies_and_tie_breaking_match_reference(spark):
    training = {
        lang: [generate_prose(seed, 80, lang) for seed in range(4)]
        for lang in ("en", "de", "fr")
    }
    training["alias of fr"] = training["fr"]
    langs = [lang for lang, samples in training.items() for _ in samples]
    identifier = fit_language_identifier(
        documents(spark, sum(training.values(), []), langs=langs)
    )
    texts = [
        *(generate_prose(9, 15, lang) for lang in ("en", "de", "fr")),
        "A",
        "Zyx 42 ÄÖ!",
        "съешь",
    ]
    predictions = sort_by_doc_id(
        identify_languages(documents(spark, texts), identifier)
    )
    for row in predictions:
        best = min(
            (reference_cross_entropy(samples, row.text), lang)
            for lang, samples in training.items()
        )
        assert (row.cross_entropy, row.lang_pred) == (
            pytest.approx(best[0], rel=1e-5),
            best[1],
        )
    assert (predictions[2].lang_pred, predictions[2].score) == (
        "alias of fr",
        pytest.approx(0.5),
    )


def test_model_too_large_to_broadcast_raises_instead_of_truncating(labelled):
    with pytest.raises(ValueError, match="exceed max_ngrams"):
        fit_language_identifier(labelled, max_ngrams=100)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = sort_by_doc_id(jobs.read_documents(spark, sample_dir))
    predictions = sort_by_doc_id(jobs.language_predictions(spark, sample_dir))
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % d.doc_id) % 3 == 1 for d in docs
    ]
    assert (
        np.mean(
            [
                row.lang_pred == d.lang
                for row, d in zip(predictions, docs)
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.02
    assert all(0 <= row.score <= 1 for row in predictions)


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, labelled):
    texts = [
        generate_prose(999, 40),
        generate_prose(999, 40, "de"),
        generate_prose(1, 40, "fr"),
        "съешь булок",
        None,
        "1!",
    ]
    predictions = sort_by_doc_id(
        identify_languages(documents(spark, texts), fit_language_identifier(labelled))
    )
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [row.lang_pred for row in predictions[:2]] == ["en", "de"]
    assert {row.lang_pred for row in predictions[2:4]} <= {"en", "de"}
    assert [row.score > 0 for row in predictions] == [
        not row.rejected for row in predictions
    ]
    assert {(row.lang_pred, row.score) for row in predictions[4:]} == {("und", 0)}


def test_held_out_labels_are_excluded_from_training(labelled):
    relabelled = labelled.withColumn(
        "lang", F.when(jobs.is_held_out(), "xx").otherwise("yy")
    )
    assert {row.lang_pred for row in jobs.with_languages(relabelled).collect()} == {
        "yy"
    }


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs = documents(spark, ["word", "42"], langs=[None, None])
    predictions = sort_by_doc_id(
        identify_languages(docs, fit_language_identifier(docs))
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
