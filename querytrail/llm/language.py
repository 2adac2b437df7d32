"""Language identification by selecting the character model with the lowest cross-entropy.

Spark counts n-grams over a bounded sample of labelled texts. Every fifth sampled text is held out
of training and used to calibrate the confidence score and the rejection threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querytrail.llm.arrays import bounded_slices, flatten_lists
from querytrail.llm.frames import SLICE_BYTES, hash_fraction, map_texts, text_bytes
from querytrail.llm.kneser_ney import CharacterModel, iter_char_ngrams, cross_entropies
from querytrail.sources.files import checkpoint, distribute_library

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Effective length saturates here. Texts vary in style as well as by sampling noise, so further
# characters add little confidence.
_STYLE_CHARACTERS = 400
# Lower bound that stops a small calibration set from making the rejection threshold too strict.
# Equals 0.75 bits per character for a long text, and about six standard deviations for a short one.
_MIN_SURPRISAL_THRESHOLD = 15.0
_TEMPERATURES = np.geomspace(1, 1000, 31)

_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_ENTROPY_SCHEMA = pa.schema({"entropies": pa.list_(pa.float64()), "length": pa.int64()})


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character model and a baseline (typical in-language) cross-entropy for each language."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    typical_bits: np.ndarray
    temperature: float = 1.0
    surprise_limit: float = _MIN_SURPRISAL_THRESHOLD

    def predict(self, texts: list[str]) -> dict:
        """Return the prediction columns that ``identify_languages`` adds."""
        has_no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
        if not self.models:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
            return {name: [value] * len(texts) for name, value in defaults.items()} | {
                "rejected": has_no_letters
            }
        entropies, lengths = cross_entropies(self.models, texts, self.order)
        predicted_langs = np.array(self.languages, object)[entropies.argmin(axis=1)]
        rejected = has_no_letters | (
            self.surprise(entropies, lengths) > self.surprise_limit
        )
        return {
            "lang_pred": np.where(has_no_letters, UNDETERMINED, predicted_langs),
            "score": np.where(
                rejected, 0, _confidence(entropies, lengths, self.temperature)
            ),
            "cross_entropy": pa.array(entropies.min(axis=1), mask=has_no_letters),
            "rejected": rejected,
        }

    def surprise(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length-scaled excess cross-entropy over the predicted language's baseline."""
        excess = entropies.min(axis=1) - self.typical_bits[entropies.argmin(axis=1)]
        return np.maximum(excess, 0) * np.sqrt(_effective_lengths(lengths))


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    texts_per_language: int = 2_500,
    max_ngrams: int = 8_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit an identifier on the deduplicated rows that have both ``text`` and ``lang``.

    Up to ``texts_per_language`` texts are sampled by hash, and their n-grams are not pruned. More
    than ``max_ngrams`` distinct n-grams raises ``ValueError``, because the models are broadcast at
    about 20 bytes per n-gram. ``false_rejection_rate`` is the fraction of texts in the trained
    languages that may be rejected.
    """
    distribute_library(labelled_df.sparkSession)
    sample_df = checkpoint(_sample_per_language(labelled_df, texts_per_language))
    is_holdout = F.col("place") % 5 == 0
    counts_df = checkpoint(
        sample_df.filter(~is_holdout)
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram string, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    if (n_ngrams := counts_df.count()) > max_ngrams:
        raise ValueError(
            f"{n_ngrams} n-grams exceed max_ngrams; lower order or texts_per_language"
        )
    counts_table = counts_df.toArrow()
    languages = sorted(counts_table["lang"].unique().to_pylist())

    models = []
    for language in languages:
        lang_counts = counts_table.filter(pc.equal(counts_table["lang"], language))
        ngrams = (
            np.array(lang_counts["gram"].to_pylist()).view(np.uint32).reshape(-1, order)
        )
        models.append(CharacterModel.fit(ngrams, lang_counts["count"].to_numpy()))
    identifier = LanguageIdentifier(
        languages, models, order, np.full(len(models), np.inf)
    )
    return _calibrate(identifier, sample_df.filter(is_holdout), false_rejection_rate)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected`` columns.

    Predictions use only the text, which is processed in bounded batches and never truncated. A
    text that fits even its best language poorly is rejected with score 0. Null texts and texts
    without letters are labelled ``und`` and rejected. Ties go to the language that sorts first. If
    the identifier has no languages, texts with letters are labelled ``und`` but not rejected.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    return map_texts(
        docs,
        lambda texts: identifier_bc.value.predict(_decode_texts(texts)),
        _PREDICTION_SCHEMA,
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, with row numbers in ``place``."""
    df = labelled_df.filter(F.col("lang").isNotNull() & (F.length(text_bytes()) > 0))
    df = df.select(
        F.col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    )
    sample_key = hash_fraction("text")
    lang_counts = df.groupBy("lang").agg(
        F.approx_count_distinct(sample_key).alias("texts")
    )
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    # Downsample before the window so that a dominant language does not skew a single task.
    rates = [
        F.lit(item)
        for lang, n_texts in lang_counts
        for item in (lang, 1.2 * sample_size / n_texts)
    ]
    downsampled_df = (
        df.filter(sample_key < F.create_map(rates)[F.col("lang")]) if rates else df
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return (
        downsampled_df.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in bounded_slices(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                for ngrams, ngram_ids, _ in iter_char_ngrams(
                    _decode_texts(texts[chunk]), order
                ):
                    ngram_strings = pa.array(
                        ngrams.view(f"U{order}").ravel().tolist(), pa.string()
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngram_strings,
                        np.bincount(ngram_ids),
                    ]
                    yield pa.record_batch(columns, names=["lang", "gram", "count"])


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    identifier_bc = holdout_df.sparkSession.sparkContext.broadcast(identifier)

    def score_texts(texts: pa.Array) -> dict:
        bits, lengths = cross_entropies(
            identifier_bc.value.models, _decode_texts(texts), identifier_bc.value.order
        )
        return {"entropies": bits.tolist(), "length": lengths}

    scored = map_texts(holdout_df, score_texts, _ENTROPY_SCHEMA).filter(
        "length > 0 AND size(entropies) > 0"
    )
    scored = scored.select("lang", *_ENTROPY_SCHEMA.names).toArrow()
    if not len(scored):
        return identifier
    entropies = flatten_lists(scored["entropies"])[0].reshape(len(scored), -1)
    lengths = scored["length"].to_numpy()
    predicted_idx = entropies.argmin(axis=1)

    typical_bits = identifier.typical_bits.copy()
    for lang_idx in np.unique(predicted_idx):
        typical_bits[lang_idx] = np.median(
            entropies[predicted_idx == lang_idx, lang_idx]
        )
    identifier = replace(identifier, typical_bits=typical_bits)
    surprisals = identifier.surprise(entropies, lengths)
    threshold = np.quantile(surprisals, 1 - false_rejection_rate, method="higher")

    # Smooth the targets as in Platt scaling, so perfect holdout accuracy does not imply certainty.
    is_correct = (
        np.array(identifier.languages, object)[predicted_idx]
        == scored["lang"].to_numpy()
    )
    targets = (is_correct * len(scored) + 1) / (len(scored) + 2)
    losses = [
        np.square(_confidence(entropies, lengths, t) - targets).sum()
        for t in _TEMPERATURES
    ]
    return replace(
        identifier,
        temperature=float(_TEMPERATURES[np.argmin(losses)]),
        surprise_limit=max(float(threshold), _MIN_SURPRISAL_THRESHOLD),
    )


def _confidence(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return the temperature-scaled posterior probability of each text's predicted language."""
    margins = entropies - entropies.min(axis=1, keepdims=True)
    return 1 / np.exp2(
        -margins * _effective_lengths(lengths)[:, None] / temperature
    ).sum(axis=1)


def _effective_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the effective sample size, in independent characters, for each text length."""
    return lengths * _STYLE_CHARACTERS / (lengths + _STYLE_CHARACTERS)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]
