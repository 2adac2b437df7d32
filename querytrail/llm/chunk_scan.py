"""Run a deterministic finite automaton over all chunks of a text in parallel.

Each chunk defines a mapping from entry state to exit state. The mappings are computed
speculatively, only for states that the previous chunk may exit in, and are composed with a
parallel prefix scan. The result is identical to a single sequential pass.
"""

from collections.abc import Callable

import numpy as np

from querytrail.llm.arrays import lookup_sorted

CHUNK_SIZE = 128

# Number of preceding symbols used to predict a chunk's entry state. Mispredictions only cost time.
_WARMUP_LENGTH = 24
_STATE_MASK = (1 << 32) - 1

# (symbols by step and lane, entry states) -> (exit states, one row of output per lane)
ScanFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def scan(
    scan_fn: ScanFunction, chunks: np.ndarray, state: int
) -> tuple[int, np.ndarray]:
    """Scan the rows of ``chunks`` from ``state`` and return the final state and per-chunk output.

    State 0 must be the automaton's start state.
    """
    n_chunks = len(chunks)
    predicted_states, _ = scan_fn(
        _to_step_major(chunks[:, -_WARMUP_LENGTH:]), np.zeros(n_chunks, np.int64)
    )
    pending = np.arange(n_chunks) << 32 | np.append(state, predicted_states[:-1])

    # Each key packs (chunk index, entry state) into one integer and maps to a next-chunk key.
    visited, successors, outputs = [], [], []

    def filter_unvisited(wanted: np.ndarray) -> np.ndarray:
        wanted = np.unique(wanted[wanted >> 32 < n_chunks])
        return wanted[_find_indices(np.concatenate(visited), wanted) < 0]

    while len(pending):
        exit_states, output = scan_fn(
            _to_step_major(chunks[pending >> 32]), pending & _STATE_MASK
        )
        next_keys = (pending >> 32) + 1 << 32 | exit_states
        visited.append(pending)
        successors.append(next_keys)
        outputs.append(output)
        # A state that persists through one chunk may span many, so double the lookahead each round.
        pending = filter_unvisited(next_keys)
        lookahead = min(1 << len(visited) - 1, n_chunks // (len(pending) + 1) + 1)
        pending = filter_unvisited(
            np.add.outer(pending, np.arange(lookahead) << 32).ravel()
        )

    successor_keys = np.concatenate(successors)
    jump = _find_indices(np.concatenate(visited), successor_keys)
    path = np.zeros(1, np.int64)
    while len(path) < n_chunks:
        path = np.concatenate([path, jump[path]])[:n_chunks]
        jump = jump[jump]
    return int(successor_keys[path[-1]] & _STATE_MASK), np.concatenate(outputs)[path]


def _to_step_major(chunks: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(chunks.T)


def _find_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    return lookup_sorted(keys[order], order, wanted, -1)
