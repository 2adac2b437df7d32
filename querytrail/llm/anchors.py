"""Anchors (minimizers) for partitioning a corpus's windows so that equal ones are co-located.

A window's anchor is its fixed-width substring with the smallest rolling hash. Equal windows have
the same anchor, and consecutive windows usually share one. The bytes covered by such a run of
windows are called an *excerpt*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from querytrail.llm.arrays import binary_array, lengths_to_offsets, run_offsets
from querytrail.llm.prefix_free import HASH_BASE, rolling_hashes

_POSITION_BITS = 24


class Runs(NamedTuple):
    """Runs of windows in text order, with text index, start offset, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray


def find_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    starts: range,
    window_size: int,
    anchor_size: int,
) -> Runs:
    """Group the windows beginning at ``starts`` in concatenated texts into runs by anchor.

    Windows that cross a text boundary are excluded.
    """
    hashes = rolling_hashes(
        data[starts.start : starts.stop + window_size - 1], anchor_size
    )
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - anchor_size + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    run_boundaries = run_offsets(minimizers)
    anchor_pos = (minimizers[run_boundaries[:-1]] & position_mask).astype(np.int64)
    text_index = np.searchsorted(offsets, anchor_pos + starts.start, "right") - 1
    run_start = np.maximum(run_boundaries[:-1] + starts.start, offsets[text_index])
    run_stop = np.minimum(
        run_boundaries[1:] + starts.start, offsets[text_index + 1] - window_size + 1
    )
    # Minimum hashes are skewed toward small values; mix the bits to redistribute them.
    mixed_hashes = (
        hashes[anchor_pos] ^ hashes[anchor_pos] >> np.uint64(29)
    ) * np.uint64(HASH_BASE)
    runs = Runs(
        text_index,
        run_start,
        run_stop - run_start,
        anchor_pos + starts.start,
        mixed_hashes,
    )
    return Runs(*[column[run_stop > run_start] for column in runs])


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short byte strings with the given start offsets and lengths."""
    max_length = int(lengths.max())
    min_start = int(starts.min())
    padded = np.concatenate(
        [data[min_start : starts.max() + max_length], np.zeros(max_length, np.uint8)]
    )
    windows = sliding_window_view(padded, max_length)[starts - min_start]
    return binary_array(
        windows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )
