"""Exact token counts from a BPE vocabulary compiled into a finite-state transducer.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of that pair's text. This defines an NFA in which each *thread* is a piece prefix and the
set of pieces it can still become. Subset construction makes it deterministic: a state is a set of
threads, each with a pending token count, and a transition emits the count common to all surviving
threads. Transitions are compiled lazily.
"""

import math
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from querytrail.llm.arrays import lengths_to_offsets, concat_ranges
from querytrail.llm.chunk_scan import CHUNK_SIZE, scan
from querytrail.llm.frames import SLICE_BYTES, map_texts
from querytrail.llm.vocabularies import SPACE_MARK, PieceModel, broadcast_vocabulary

# Symbols below this value terminate the current piece and add their own value to the token count:
# 0 marks the end of a text, and 1 to 4 are the UTF-8 lengths of byte-fallback characters.
_FIRST_LETTER = 5
_END_OF_TEXT = "\ud800"
_TABLE_BITS = 20


def add_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count for the BPE model file at ``tokenizer``.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. A null
    or empty text has 0 tokens. Texts are never truncated, and memory use is proportional to length.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer, _load_bpe_model)

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_tokens": _get_cached_transducer(vocabulary.value).count(
                texts.to_pylist()
            )
        }

    return map_texts(docs, count_batch, pa.schema({"n_tokens": pa.int64()}))


class _MergeState(NamedTuple):
    """The state of a piece between two merges: its first and last symbols, the rank of the next
    merge, and the highest rank applied before (``since``) and after (``until``) that merge.
    """

    first: str
    last: str
    next_rank: float
    since: float
    until: float


class PieceAdjacency:
    """Determines which pieces can be adjacent. Piece sets are bitmasks over the sorted ``pieces``."""

    def __init__(self, model: PieceModel):
        piece_ranks = {
            piece: -float(model.scores[index]) for piece, index in model.pieces.items()
        }
        merge_states = {
            piece: _compute_merge_states(piece, piece_ranks)
            for piece in sorted(piece_ranks)
        }
        self.pieces = [
            piece for piece, states in merge_states.items() if states[-1].first == piece
        ]
        piece_ids = {piece: index for index, piece in enumerate(self.pieces)}

        rows = np.array(
            [
                (
                    piece_ids[piece],
                    piece_ids.get(first, -1),
                    piece_ids.get(last, -1),
                    *ranks,
                )
                for piece in self.pieces
                for first, last, *ranks in merge_states[piece]
            ]
        )
        merges = np.array(
            [
                (piece_ids[piece[:split]], piece_ids[piece[split:]], piece_ranks[piece])
                for piece in piece_ranks
                for split in range(1, len(piece))
                if piece[:split] in piece_ids and piece[split:] in piece_ids
            ]
        ).reshape(-1, 3)
        self._phases_of = _GroupedRows(rows[:, 0], rows[:, 2:], len(piece_ids))
        self._phases_from = _GroupedRows(
            rows[:, 1], rows[:, [0, 3, 4, 5]], len(piece_ids)
        )
        self._merges_from = _GroupedRows(merges[:, 0], merges[:, 1:], len(piece_ids))

    def followers(self, piece_id: int) -> int:
        """Return a bitmask of the pieces that can follow this one with no merge across the boundary.

        Such a merge occurs if, in some pair of concurrent merge states, it takes priority over the
        next merge on both sides.
        """
        allowed = np.ones(len(self.pieces), bool)
        for last, next_rank, since, until in self._phases_of.rows([piece_id])[0].T:
            right_symbols, ranks = self._merges_from.rows([last])[0]
            rows, counts = self._phases_from.rows(right_symbols[ranks < next_rank])
            right_ids, right_rank, right_since, right_until = rows
            has_priority = np.repeat(ranks[ranks < next_rank], counts) <= right_rank
            crosses_boundary = (
                has_priority & (since <= right_until) & (right_since < until)
            )
            allowed[right_ids[crosses_boundary].astype(int)] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


class CountingTransducer:
    """Single-pass token counter. Its transition cache is cleared once it exceeds ``max_transitions``."""

    def __init__(self, model: PieceModel, max_transitions: int = 400_000):
        self._adjacency = PieceAdjacency(model)
        self._pieces = self._adjacency.pieces
        self._letters = [piece for piece in self._pieces if len(piece) == 1]
        self._spans: dict[str, tuple[int, int]] = {}
        for index, piece in enumerate(self._pieces):
            for prefix in (piece[:length] for length in range(len(piece) + 1)):
                self._spans[prefix] = (self._spans.get(prefix, (index,))[0], index + 1)

        utf8_lengths = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(0x110000), "right"
        )
        self._symbols = utf8_lengths.astype(np.uint16)
        self._symbols[list(map(ord, self._letters))] = (
            np.arange(len(self._letters)) + _FIRST_LETTER
        )
        self._symbols[ord(SPACE_MARK)] = self._symbols[ord(" ")]
        self._symbols[0xDC80:0xDD00] = self._symbols[0xFFFD]  # Invalid UTF-8 bytes
        self._symbols[ord(_END_OF_TEXT)] = 0
        self._max_transitions = max_transitions
        self._forget()

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not be empty."""
        prefixed = [
            (text and b" " + text).decode(errors="surrogateescape") for text in texts
        ]
        chunk_counts = [len(text) // CHUNK_SIZE + 1 for text in prefixed]
        padded = [
            text.ljust(n * CHUNK_SIZE, _END_OF_TEXT)
            for text, n in zip(prefixed, chunk_counts)
        ]
        joined, state, emitted = "".join(padded), 0, []
        for start in range(0, len(joined), SLICE_BYTES):
            if len(self._transitions) > self._max_transitions:
                active = [
                    (self._threads[thread_id], pending)
                    for thread_id, pending in self._states[state]
                ]
                self._forget()
                state = self._states.number(
                    tuple((self._threads.number(t), n) for t, n in active)
                )
            code_points = np.array([joined[start : start + SLICE_BYTES]]).view(
                np.uint32
            )
            state, counts = scan(
                self._run, self._symbols[code_points].reshape(-1, CHUNK_SIZE), state
            )
            emitted.append(counts)
        return np.add.reduceat(
            np.concatenate(emitted), lengths_to_offsets(chunk_counts)[:-1]
        )

    def _forget(self) -> None:
        self._threads, self._states = _ValueIndexer(), _ValueIndexer()
        self._states.number(
            ((self._threads.number(("", (1 << len(self._pieces)) - 1)), 0),)
        )
        self._thread_after: dict[int, int] = {}
        self._transitions: dict[int, int] = {}
        # Also cache transitions in a hash table that NumPy can probe for all chunks at once.
        self._table = np.full((1 << _TABLE_BITS, 2), -1)

    def _run(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        emitted = np.zeros(len(states), np.int64)
        for step_symbols in symbols:
            keys = states << 16 | step_symbols
            slots = (
                keys * 0x2545F4914F6CDD1D >> 64 - _TABLE_BITS & (1 << _TABLE_BITS) - 1
            )
            cached_keys, transitions = self._table.take(slots, axis=0).T
            if len(misses := np.flatnonzero(cached_keys != keys)):
                transitions[misses] = [
                    self._transition(key) for key in keys[misses].tolist()
                ]
                self._table[slots[misses]] = np.column_stack(
                    [keys[misses], transitions[misses]]
                )
            states = transitions >> 16
            emitted += transitions & 0xFFFF
        return states, emitted

    def _transition(self, key: int) -> int:
        """Map a bit-packed (state, symbol) key to a bit-packed (next state, emitted token count)."""
        if key not in self._transitions:
            threads = self._states[key >> 16]
            symbol = key & 0xFFFF
            if symbol < _FIRST_LETTER:
                next_state, emitted = 0, threads[-1][1] + symbol
            else:
                active = self._advance(threads, self._letters[symbol - _FIRST_LETTER])
                emitted = min(pending for _, pending in active)
                next_state = self._states.number(
                    tuple((t, pending - emitted) for t, pending in active)
                )
            self._transitions[key] = next_state << 16 | emitted
        return self._transitions[key]

    def _advance(self, threads: tuple, char: str) -> list[tuple[int, int]]:
        """Advance the threads by ``char``. Exactly one completes a piece; its successor comes last."""
        in_progress, completed = [], []
        for thread_id, pending in threads:
            prefix, allowed = self._threads[thread_id]
            if span := self._spans.get(prefix + char):
                low, high = span
                allowed = (
                    allowed >> low - self._spans[prefix][0] & (1 << high - low) - 1
                )
                if allowed & 1 and self._pieces[low] == prefix + char:
                    completed.append((self._after(low), pending + 1))
                    allowed -= 1
                if allowed:
                    in_progress.append(
                        (self._threads.number((prefix + char, allowed)), pending)
                    )
        return in_progress + completed

    def _after(self, piece_id: int) -> int:
        if piece_id not in self._thread_after:
            self._thread_after[piece_id] = self._threads.number(
                ("", self._adjacency.followers(piece_id))
            )
        return self._thread_after[piece_id]


class _ValueIndexer(list):
    """Assigns sequential indices to distinct values in insertion order."""

    def __init__(self):
        super().__init__()
        self._numbers = {}

    def number(self, value) -> int:
        index = self._numbers.setdefault(value, len(self))
        if index == len(self):
            self.append(value)
        return index


class _GroupedRows:
    """Matrix rows grouped by an integer key in ``range(count)``."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray, count: int):
        order = np.argsort(keys, kind="stable")
        self._bounds = np.searchsorted(keys[order], np.arange(count + 1))
        self._columns = np.ascontiguousarray(rows[order].T, np.float32)

    def rows(self, keys) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows for ``keys`` in columnar layout, and the row count for each key."""
        keys = np.asarray(keys, int)
        counts = self._bounds[keys + 1] - self._bounds[keys]
        return (
            self._columns.take(concat_ranges(self._bounds[keys], counts), axis=1),
            counts,
        )


def _compute_merge_states(
    piece: str, piece_ranks: dict[str, float]
) -> list[_MergeState]:
    """Return the states from BPE-encoding a piece, merging the lowest rank first (leftmost on ties)."""
    symbols = list(piece)
    states = []
    max_rank = -math.inf
    while max_rank < math.inf:
        pair_ranks = [
            piece_ranks.get(left + right, math.inf) for left, right in pairwise(symbols)
        ]
        next_rank = min(pair_ranks, default=math.inf)
        states.append(
            _MergeState(
                symbols[0], symbols[-1], next_rank, max_rank, max(max_rank, next_rank)
            )
        )
        max_rank = states[-1].until
        if next_rank < math.inf:
            pos = pair_ranks.index(next_rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return states


def _load_bpe_model(content: bytes) -> PieceModel:
    model = PieceModel(content)
    if not model.is_bpe or not set("".join(model.pieces)) <= model.pieces.keys():
        raise ValueError(
            "expected a BPE model in which each character of a piece is a piece"
        )
    return model


@lru_cache(maxsize=1)
def _get_cached_transducer(content: bytes) -> CountingTransducer:
    """Return the worker's cached transducer, so compiled transitions are reused across tasks."""
    return CountingTransducer(_load_bpe_model(content))
