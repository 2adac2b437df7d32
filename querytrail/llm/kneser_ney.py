"""Character n-gram models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from querytrail.llm.arrays import lengths_to_offsets, lookup_sorted, run_offsets

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
# Sentinel for the spaces that left-pad each text. A lone surrogate never occurs in valid text.
_PADDING = "\ud800"
# Approximate number of Unicode letters. Unseen letters share the remaining probability uniformly.
_ALPHABET_SIZE = 1 << 17
_NGRAM_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and per-context back-off weights, keyed by hash."""

    gram_hashes: np.ndarray
    masses: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit all orders from the distinct highest-order n-grams, given one per row.

        Lower orders use continuation counts: the number of distinct preceding characters.
        """
        levels = []
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)
            masses = (counts - discount) / context_totals[context_ids]
            backoffs = discount * np.bincount(context_ids) / context_totals
            levels.append((_hash_ngrams(ngrams), masses, contexts, backoffs))
            suffixes = np.unique_all(_hash_ngrams(ngrams[:, 1:]))
            ngrams = ngrams[suffixes.indices, 1:]
            counts = suffixes.counts
        gram_hashes, masses, context_hashes, backoffs = map(
            np.concatenate, zip(*levels)
        )
        return cls(
            *_sort_by_hash(gram_hashes, masses),
            *_sort_by_hash(context_hashes, backoffs)
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last character, given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for length in range(1, ngrams.shape[1] + 1):
            context_keys = _hash_ngrams(ngrams[:, -length:-1])
            ngram_keys = _hash_ngrams(ngrams[:, -length:])
            probability *= lookup_sorted(
                self.context_hashes, self.backoffs, context_keys, 1
            )
            probability += lookup_sorted(self.gram_hashes, self.masses, ngram_keys, 0)
        return -np.log2(probability)


def iter_char_ngrams(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the character n-grams of ``texts`` in bounded batches.

    Text is lowercased and each run of non-letters is collapsed to one space. A batch holds the
    distinct n-grams (one per row), then the n-gram index and text index of each occurrence.
    """
    padded = [_PADDING * (order - 1) + text + " " for text in texts]
    joined = "".join(padded)
    offsets = lengths_to_offsets([len(text) for text in padded])
    symbols = np.full(order, _SPACE, np.uint32)
    for start in range(0, len(joined), _NGRAM_BATCH_SIZE):
        code_points = np.array([joined[start : start + _NGRAM_BATCH_SIZE]]).view(
            np.uint32
        )
        folded = _build_case_fold_table().take(code_points)
        is_letter = np.append(symbols[-1], folded) != _SPACE
        is_target = is_letter[1:] | is_letter[:-1]
        keep_mask = is_target | (code_points == ord(_PADDING))
        symbols = np.concatenate([symbols[-order:], folded[keep_mask]])

        windows = sliding_window_view(symbols, order)[1:]
        positions = np.flatnonzero(is_target[keep_mask])
        ngram_ids, unique_hashes = pd.factorize(
            _hash_ngrams(windows)[positions], size_hint=1 << 15
        )
        unique_positions = np.empty(len(unique_hashes), np.int64)
        unique_positions[ngram_ids] = positions
        chars_per_text = np.diff(np.clip(offsets - start, 0, len(code_points)))
        text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), chars_per_text)
        yield windows[unique_positions], ngram_ids, text_ids[is_target]


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (text, model) matrix of bits per character, and each text's scored length."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, ngram_ids, text_ids in iter_char_ngrams(texts, order):
        offsets = run_offsets(text_ids)
        unique_text_ids = text_ids[offsets[:-1]]
        lengths[unique_text_ids] += np.diff(offsets)
        for model_idx, model in enumerate(models):
            bits[unique_text_ids, model_idx] += np.add.reduceat(
                model.bits(ngrams).take(ngram_ids), offsets[:-1]
            )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes


def _sort_by_hash(
    hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], values[sort_indices].astype(np.float32)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters and marks to lowercase, and every other code point to a space."""
    letters = [
        c for c in map(chr, range(0x110000)) if unicodedata.category(c)[0] in "LM"
    ]
    table = np.full(0x110000, _SPACE, np.uint32)
    table[[ord(letter) for letter in letters]] = [
        ord(letter.lower()[0]) for letter in letters
    ]
    return table
