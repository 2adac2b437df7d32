"""N-best subword segmentation using a forward Viterbi pass and a backward A* search.

No piece crosses a *word* boundary, so the lattice of a text is a chain of word lattices, and the
forward pass processes each distinct word once. The n best paths can only differ from the best
path in the n - 1 words with the smallest margin between their best and second-best paths. A*
searches those words backwards, using the forward score as an exact heuristic.
"""

import heapq
import re
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from querytrail.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    concat_ranges,
)
from querytrail.llm.vocabularies import PieceModel

# Lone surrogates never occur in valid text, so one separates words and 256 represent byte pieces.
_SEPARATOR = "\ud800"
_BYTE_SYMBOL_OFFSET = 0xDC00
# The forward pass is vectorized across words, one symbol per step. The few longer words finish in a loop.
_MAX_VECTORIZED_STEPS = 48


def log_probabilities(model: PieceModel) -> np.ndarray:
    """Return the score of each token id. BPE models only have ranks, so Zipf's law estimates theirs.

    Scores are rounded to multiples of a power of two, so sums and ties are exact in any order.
    """
    scores = model.scores
    if model.is_bpe:
        weights = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(weights / weights[list(model.pieces.values())].sum())
    scores = np.round(scores * 2**16) / 2**16
    scores[model.byte_ids] = scores.min()
    return scores


class Segmenter:
    """Subword segmenter that indexes a vocabulary for building lattices."""

    def __init__(self, model: PieceModel):
        self.scores = log_probabilities(model)
        byte_pieces = {
            chr(_BYTE_SYMBOL_OFFSET + value): id_
            for value, id_ in enumerate(model.byte_ids)
        }
        pieces = model.pieces | byte_pieces

        # Suffix trie: each suffix maps to its piece id, or to -1 if it is not a piece. Node 0 is
        # the root, and the edge at index i leads to node i + 1.
        self.endings = {
            piece[start:]: -1 for piece in pieces for start in range(len(piece))
        } | pieces
        node_ids = {suffix: index for index, suffix in enumerate(["", *self.endings])}
        self.edges = pd.Index(
            [node_ids[suffix[1:]] << 21 | ord(suffix[0]) for suffix in self.endings]
        )
        self.piece_at = np.array([-1, *self.endings.values()])

        self._inside_a_piece = np.zeros((256, 256), bool)
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, model.pieces)), np.uint8
        )
        self._inside_a_piece[vocab_bytes[:-1], vocab_bytes[1:]] = True
        self._inside_a_piece[:, 0x80:0xC0] = True
        alphabet = "".join(piece for piece in pieces if len(piece) == 1)
        self._unknown = re.compile(f"[^{re.escape(alphabet)}{_SEPARATOR}]")

    def segment(self, texts: pa.Array, n_best: int) -> dict:
        """Return each text's best ``ids`` and ``score``, plus its next-best paths as edits to ``ids``."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        data, byte_offsets = flatten_bytes(
            pc.if_else(pc.equal(texts, b""), texts, prefixed)
        )
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = ~self._inside_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_word_start[byte_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        encoded = binary_array(data, word_offsets).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        text_offsets = np.searchsorted(word_offsets, byte_offsets)

        lattice = _Lattice(self, self._symbols(encoded.dictionary.to_pylist()))
        token_counts = np.diff(lattice.id_bounds)[word_ids]
        token_offsets = lengths_to_offsets(token_counts)
        margins = lattice.regrets[word_ids]
        scores = np.diff(
            np.append(0, np.cumsum(lattice.forward[lattice.ends][word_ids]))[
                text_offsets
            ]
        )
        alternatives = []
        for start, end, score in zip(text_offsets, text_offsets[1:], scores.tolist()):
            candidates = np.arange(start, end)
            if len(candidates) >= n_best:
                candidates = start + np.sort(
                    np.argpartition(margins[start:end], n_best - 1)[: n_best - 1]
                )
            positions = token_offsets[candidates] - token_offsets[start]
            paths = islice(
                lattice.detours(word_ids[candidates].tolist(), positions.tolist()),
                n_best - 1,
            )
            alternatives.append([(score - loss, edits) for loss, edits in paths])
        ids = lattice.ids[concat_ranges(lattice.id_bounds[word_ids], token_counts)]
        best_ids = list_array(ids, token_offsets[text_offsets])
        return {"ids": best_ids, "score": scores, "alternatives": alternatives}

    def _symbols(self, words: list[bytes]) -> str:
        def to_byte_symbols(match: re.Match) -> str:
            return "".join(
                chr(_BYTE_SYMBOL_OFFSET + value) for value in match[0].encode()
            )

        decoded = [word.decode(errors="surrogateescape") for word in words]
        return self._unknown.sub(to_byte_symbols, _SEPARATOR.join([*decoded, ""]))


class _Lattice:
    """Lattices of the distinct words, with their forward scores. Node i precedes symbol i."""

    def __init__(self, segmenter: Segmenter, symbols: str):
        self._segmenter = segmenter
        self._symbols = symbols
        code_points = np.array([symbols]).view(np.uint32)
        self.ends = np.flatnonzero(code_points == ord(_SEPARATOR))
        self._starts = np.append(0, self.ends + 1)[:-1]
        self.forward = np.full(len(code_points), -np.inf)
        self.forward[self._starts] = 0
        self._runner_up = np.full(len(code_points), -np.inf)
        self._last_piece = np.zeros(len(code_points), np.int32)
        self._last_length = np.zeros(len(code_points), np.int16)

        lengths = self.ends - self._starts
        for step in range(1, min(lengths.max(initial=0), _MAX_VECTORIZED_STEPS) + 1):
            self._advance_all(self._starts[lengths >= step] + step, code_points)
        for word_id in np.flatnonzero(lengths > _MAX_VECTORIZED_STEPS):
            for node in range(
                self._starts[word_id] + _MAX_VECTORIZED_STEPS + 1,
                self.ends[word_id] + 1,
            ):
                self._advance_one(node)
        self._trace_back()

    def detours(
        self, word_ids: list[int], positions: list[int]
    ) -> Iterator[tuple[float, list]]:
        """Yield the alternatives to the best path through a chain of words, by increasing score loss.

        A hypothesis is ranked by its own score plus the forward score of its current node, both
        relative to the best path. Each path is given as a list of (position, length, ids) edits.
        """
        starts = self._starts[word_ids].tolist()
        ends = self.ends[word_ids].tolist()
        best_ids = [
            self.ids[self.id_bounds[w] : self.id_bounds[w + 1]].tolist()
            for w in word_ids
        ]
        lifo_counter = count(0, -1)
        heap = [(0.0, 0, len(word_ids) - 1, ends[-1], (), [])] if word_ids else []
        while heap:
            loss, _, word_idx, node, path, edits = heapq.heappop(heap)
            if node == starts[word_idx]:
                if (ids := _linked_list_to_ids(path)) != best_ids[word_idx]:
                    edits = [
                        (positions[word_idx], len(best_ids[word_idx]), ids),
                        *edits,
                    ]
                if word_idx == 0:
                    yield from [(loss, edits)] if edits else []
                    continue
                word_idx, node, path = word_idx - 1, ends[word_idx - 1], ()
            loss_plus_forward = loss + self.forward.item(node)
            for score, length, piece_id in self._arrivals(node):
                hypothesis = (word_idx, node - length, (piece_id, path), edits)
                heapq.heappush(
                    heap, (loss_plus_forward - score, next(lifo_counter), *hypothesis)
                )

    def _arrivals(self, node: int) -> Iterator[tuple[float, int, int]]:
        """Yield (best path score, length, id) for each piece that ends at ``node``."""
        suffixes = self._segmenter.endings
        scores = self._segmenter.scores
        for start in range(node - 1, -1, -1):
            piece_id = suffixes.get(self._symbols[start:node])
            if piece_id is None:
                return
            if piece_id >= 0:
                yield self.forward.item(start) + scores.item(
                    piece_id
                ), node - start, piece_id

    def _advance_one(self, node: int) -> None:
        *others, best = sorted(self._arrivals(node))
        self.forward[node], self._last_length[node], self._last_piece[node] = best
        self._runner_up[node] = others[-1][0] if others else -np.inf

    def _advance_all(self, nodes: np.ndarray, code_points: np.ndarray) -> None:
        segmenter = self._segmenter
        trie_nodes = np.zeros(len(nodes), np.int64)
        length = 0
        while len(nodes):
            length += 1
            trie_nodes = (
                segmenter.edges.get_indexer(
                    trie_nodes << 21 | code_points[nodes - length]
                )
                + 1
            )
            nodes = nodes[trie_nodes > 0]
            trie_nodes = trie_nodes[trie_nodes > 0]
            piece_ids = segmenter.piece_at[trie_nodes]
            matched_nodes = nodes[piece_ids >= 0]
            piece_ids = piece_ids[piece_ids >= 0]
            old_scores = self.forward[matched_nodes]
            new_scores = (
                self.forward[matched_nodes - length] + segmenter.scores[piece_ids]
            )
            self._runner_up[matched_nodes] = np.maximum(
                self._runner_up[matched_nodes], np.minimum(old_scores, new_scores)
            )
            self.forward[matched_nodes] = np.maximum(old_scores, new_scores)
            self._last_piece[matched_nodes[new_scores >= old_scores]] = piece_ids[
                new_scores >= old_scores
            ]
            self._last_length[matched_nodes[new_scores >= old_scores]] = length

    def _trace_back(self) -> None:
        """Backtrack to set each word's best ``ids`` and its margin over the second-best path (``regrets``)."""
        on_path = np.zeros(len(self.forward), bool)
        nodes = self.ends
        while len(nodes := nodes[self._last_length[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._last_length[nodes]
        nodes = np.flatnonzero(on_path)
        self.ids = self._last_piece[nodes]
        self.id_bounds = np.append(np.searchsorted(nodes, self._starts), len(nodes))
        margins = self.forward[nodes] - self._runner_up[nodes]
        self.regrets = np.minimum.reduceat(margins, self.id_bounds[:-1])


def _linked_list_to_ids(path: tuple) -> list[int]:
    """Flatten a linked list of (id, rest) pairs. Linked lists let hypotheses share common suffixes."""
    ids = []
    while path:
        piece_id, path = path
        ids.append(piece_id)
    return ids
