"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a hidden layer. The hidden activations are mean- and max-pooled across chunks and fed to a
logistic output unit, so the score reflects both the text as a whole and any single bad passage.

Each byte is encoded as its value, its character class and a flag for repeating recent bytes. The
last two features let the model generalise all-caps or repetitive text from only a few examples.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from querytrail.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges

CHUNK_BYTES = 256
CHUNK_STRIDE = 224
FILTER_WIDTH = 5
FILTERS = 32
HIDDEN_UNITS = 16

# A symbol is a byte value, plus REPEAT_OFFSET if the 4-gram ending at that byte also occurs at most
# MAX_REPEAT_DISTANCE positions earlier in the chunk. Short texts are right-padded with PADDING.
REPEAT_OFFSET = 256
MAX_REPEAT_DISTANCE = 20
PADDING = 512

_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"-()",
    b"!#$%&*+/<=>?@[\\]^_`{|}~",
    bytes(range(128, 256)),
]
# Scale down the one-hot byte channels so the model only relies on them when other features fail.
_BYTE_VALUE_SCALE = 0.2


def _build_input_channels() -> np.ndarray:
    """Build the lookup table of input features, with one row per symbol."""
    symbols = np.arange(PADDING + 1)
    byte_values = np.where(symbols < PADDING, symbols % REPEAT_OFFSET, -1)
    class_masks = [np.isin(byte_values, list(members)) for members in _BYTE_CLASSES]
    one_hot = _BYTE_VALUE_SCALE * (byte_values[:, None] == np.arange(256))
    return np.column_stack(
        [one_hot, *class_masks, symbols // REPEAT_OFFSET == 1, symbols == PADDING]
    ).astype("f4")


_CHANNELS = _build_input_channels()
_PARAM_SHAPES = {
    "filters": (FILTER_WIDTH, _CHANNELS.shape[1], FILTERS),
    "hidden": (FILTERS, HIDDEN_UNITS),
    "hidden_bias": (HIDDEN_UNITS,),
    "output": (2, HIDDEN_UNITS),
    "output_bias": (1,),
}
_PARAM_OFFSETS = lengths_to_offsets([prod(shape) for shape in _PARAM_SHAPES.values()])

# Chunks per batch for symbol encoding and for convolution; the latter is sized to fit in cache.
_CHUNKS_READ = 512
_CONV_BATCH_SIZE = 8


class _Activations(NamedTuple):
    bounds: np.ndarray
    strongest: np.ndarray | None
    pooled: np.ndarray
    hidden: np.ndarray
    summary: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class ByteNetwork:
    """A network whose weights form one flat vector; ``network[name]`` is a view of one layer."""

    weights: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "ByteNetwork":
        """Initialise random weights with a zero output layer, so every text scores 0.5."""
        network = cls(np.zeros(_PARAM_OFFSETS[-1], np.float32))
        rng = np.random.default_rng(seed)
        for name, std in (("filters", 0.05), ("hidden", FILTERS**-0.5)):
            network[name][:] = rng.normal(0, std, _PARAM_SHAPES[name])
        return network

    def __getitem__(self, name: str) -> np.ndarray:
        index = list(_PARAM_SHAPES).index(name)
        return self.weights[_PARAM_OFFSETS[index] : _PARAM_OFFSETS[index + 1]].reshape(
            _PARAM_SHAPES[name]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must not be null."""
        return self._forward(texts).probabilities

    def gradient(self, texts: pa.Array, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the same layout as ``weights``."""
        activations = self._forward(texts, trace=True)
        grads = ByteNetwork(np.zeros_like(self.weights))
        grad_logits = (activations.probabilities - targets) / len(targets)
        grads["output"][:] = np.tensordot(grad_logits, activations.summary, 1)
        grads["output_bias"][:] = grad_logits.sum()

        chunk_counts = np.diff(activations.bounds)
        text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        is_max = activations.hidden == activations.summary[text_idx, 1]
        max_share = (
            is_max
            / np.add.reduceat(is_max, activations.bounds[:-1], dtype=int)[text_idx]
        )
        dlogit_dhidden = (
            self["output"][0] / chunk_counts[text_idx, None]
            + self["output"][1] * max_share
        )
        grad_pre_tanh = (
            grad_logits[text_idx, None]
            * dlogit_dhidden
            * (1 - np.square(activations.hidden))
        )
        grads["hidden"][:] = activations.pooled.T @ grad_pre_tanh
        grads["hidden_bias"][:] = grad_pre_tanh.sum(axis=0)

        # Max pooling only passes the gradient to the bytes in each filter's argmax window.
        grad_pooled = (grad_pre_tanh @ self["hidden"].T).ravel()
        for grad_filter, symbols in zip(grads["filters"], activations.strongest):
            flat_idx = (symbols.astype(np.intp) * FILTERS + np.arange(FILTERS)).ravel()
            grad_symbols = np.bincount(flat_idx, grad_pooled, len(_CHANNELS) * FILTERS)
            grad_filter[:] = _CHANNELS.T @ grad_symbols.astype(
                grad_filter.dtype
            ).reshape(-1, FILTERS)
        return grads.weights

    def _forward(self, texts: pa.Array, trace: bool = False) -> _Activations:
        data, text_offsets = flatten_bytes(texts)
        starts, lengths, bounds = chunk_spans(text_offsets)
        windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
        pooled = np.empty((len(starts), FILTERS), self.weights.dtype)
        argmax_symbols = (
            np.empty((FILTER_WIDTH, *pooled.shape), np.int16) if trace else None
        )
        lookup_tables = _CHANNELS @ self["filters"]
        for batch, symbols in _iter_symbol_batches(windows, starts, lengths):
            feature_maps = _convolve(lookup_tables, symbols)
            pooled[batch] = feature_maps.max(axis=0)
            if trace:
                positions = (
                    feature_maps.argmax(axis=0) + np.arange(FILTER_WIDTH)[:, None, None]
                )
                argmax_symbols[:, batch] = symbols[
                    positions, np.arange(symbols.shape[1])[:, None]
                ]

        # Unlike matmul, einsum gives results that do not depend on the other texts in the batch.
        hidden = np.tanh(
            np.einsum("cf,fh->ch", pooled, self["hidden"]) + self["hidden_bias"]
        )
        means = (
            np.add.reduceat(hidden, bounds[:-1], dtype=float) / np.diff(bounds)[:, None]
        )
        text_features = np.stack(
            [means, np.maximum.reduceat(hidden, bounds[:-1])], axis=1
        )
        logits = (text_features * self["output"]).sum(axis=(1, 2)) + self["output_bias"]
        probabilities = (1 + np.tanh(logits / 2)) / 2
        return _Activations(
            bounds, argmax_symbols, pooled, hidden, text_features, probabilities
        )


def chunk_spans(text_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk starts, the chunk lengths and each text's offsets into those arrays.

    The last chunk is aligned to the end of its text. An empty text still has one chunk.
    """
    text_lengths = np.diff(text_offsets)
    last_starts = np.maximum(text_lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    offsets = np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, np.repeat(last_starts, counts)
    )
    lengths = np.repeat(np.minimum(text_lengths, CHUNK_BYTES), counts)
    return (
        np.repeat(text_offsets[:-1], counts) + offsets,
        lengths,
        lengths_to_offsets(counts),
    )


def _iter_symbol_batches(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice of chunk indices and its symbols, with one column per chunk."""
    for offset in range(0, len(starts), _CHUNKS_READ):
        read_slice = slice(offset, offset + _CHUNKS_READ)
        values = windows[starts[read_slice]].T.astype(np.uint32, order="C")
        ngrams = values[:-3] << 24 | values[1:-2] << 16 | values[2:-1] << 8 | values[3:]
        is_repeat = np.zeros(values.shape, bool)
        for lag in range(1, MAX_REPEAT_DISTANCE + 1):
            is_repeat[3 + lag :] |= ngrams[lag:] == ngrams[:-lag]
        in_text = np.arange(CHUNK_BYTES)[:, None] < lengths[read_slice]
        symbols = np.where(in_text, values + REPEAT_OFFSET * is_repeat, PADDING)
        for start in range(0, symbols.shape[1], _CONV_BATCH_SIZE):
            end = start + _CONV_BATCH_SIZE
            yield slice(offset + start, offset + end), symbols[:, start:end]


def _convolve(lookup_tables: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Compute each filter's output at every position of every chunk.

    ``lookup_tables`` holds each symbol's contribution to the outputs at each filter offset.
    """
    n_positions = len(symbols) - len(lookup_tables) + 1
    feature_maps = lookup_tables[0].take(symbols[:n_positions], axis=0)
    for shift in range(1, len(lookup_tables)):
        feature_maps += lookup_tables[shift].take(
            symbols[shift : shift + n_positions], axis=0
        )
    return feature_maps
