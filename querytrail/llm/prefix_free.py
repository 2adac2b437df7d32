"""Suffix sorting by prefix-free parsing.

This follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a
short string whose rolling hash is zero modulo some number. A *phrase* runs from one trigger to the
end of the next, the *dictionary* holds each distinct phrase once, and the *parse* is the text as a
sequence of phrase ranks. In repetitive text, both are much smaller than the text.

No phrase suffix that is longer than a trigger is a proper prefix of another. Two suffixes of the
text can therefore be ordered by the rank of their phrase suffixes in the dictionary's suffix
array, with ties broken by the rank of the remaining phrases in the suffix array of the parse.
"""

from typing import NamedTuple

import numpy as np

from querytrail.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

HASH_BASE = 0x9E3779B97F4A7C15
TRIGGER_WIDTH = 3
TRIGGER_MODULUS = 8


class Parsing(NamedTuple):
    """Each phrase's start offset and dictionary index, plus the dictionary's bytes and offsets."""

    starts: np.ndarray
    entries: np.ndarray
    dictionary: np.ndarray
    entry_bounds: np.ndarray


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``width``-byte window by repeatedly doubling the width."""
    hashes, current_width = data.astype(np.uint64), 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(HASH_BASE, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + data[current_width:]
            current_width += 1
    return hashes * np.uint64(HASH_BASE)


def parse_phrases(
    data: np.ndarray, width: int = TRIGGER_WIDTH, modulus: int = TRIGGER_MODULUS
) -> Parsing:
    """Split a non-empty text into dictionary-encoded phrases."""
    is_trigger = (rolling_hashes(data, width) >> np.uint64(40)).astype(
        np.uint32
    ) % modulus == 0
    starts = np.append(0, np.flatnonzero(is_trigger[1:]) + 1)
    lengths = np.append(starts[1:] + width, len(data)) - starts
    phrases = binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return Parsing(
        starts, phrases.indices.to_numpy(), *flatten_bytes(phrases.dictionary)
    )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute the inverse suffix array of concatenated sequences by prefix doubling.

    Suffixes are compared on at least their first ``depth`` symbols, and ties get the same rank.
    Each pass packs as many ranks from the previous pass as fit into one integer sort key.
    """
    lengths = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], lengths) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while prefix_length < min(depth, lengths.max()):
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        next_length = prefix_length * (63 // rank_bits)
        for shift in range(prefix_length, min(next_length, len(ranks)), prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        prefix_length = next_length
    return ranks


def suffix_order(parsing: Parsing, positions: np.ndarray, depth: int) -> np.ndarray:
    """Argsort the suffixes starting at ``positions`` by at least their first ``depth`` bytes."""
    dictionary_ranks = suffix_ranks(parsing.dictionary, parsing.entry_bounds, depth)
    entry_starts = parsing.entry_bounds[parsing.entries]
    phrase_index = np.searchsorted(parsing.starts, positions, "right") - 1
    phrases_spanned = np.searchsorted(parsing.starts, positions + depth) - phrase_index
    parse_offsets = lengths_to_offsets([len(entry_starts)])
    parse_ranks = suffix_ranks(
        dictionary_ranks[entry_starts], parse_offsets, phrases_spanned.max()
    )
    phrase_suffix_rank = dictionary_ranks[
        entry_starts[phrase_index] + positions - parsing.starts[phrase_index]
    ]
    remainder_rank = np.append(parse_ranks, 0)[phrase_index + 1]
    return np.argsort(phrase_suffix_rank * (parse_ranks.max() + 1) + remainder_rank)
