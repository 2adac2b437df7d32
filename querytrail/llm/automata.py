"""Compile byte-level regular expressions into a minimal deterministic finite automaton (DFA).

Patterns are parsed by the standard library. Thompson's construction, subset construction and
Moore's minimisation then produce a single transition table for all patterns.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from re import _compiler, _parser

import numpy as np

MAX_STATES = 50_000

# This byte never occurs in UTF-8 and no pattern matches it, so it is safe as a text separator.
SEPARATOR = 0xFF

# Number of bytes matched one at a time before trying to skip a run of self-loop transitions.
_SINGLE_STEPS = 64


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. ``moves[state, byte]`` is the next state, and
    ``accepts[state]`` is a bitmask of the patterns that match in that state."""

    moves: np.ndarray
    accepts: np.ndarray
    dead_state: int

    def longest_match(self, data: bytes, start: int) -> int | None:
        """Return the end offset of the longest match at ``start``, or None if there is no match."""
        state = 0
        pos = start
        end = start if self.accepts[0] else None
        while pos < len(data):
            for byte in data[pos : pos + _SINGLE_STEPS]:
                state, pos = self.moves.item(state, byte), pos + 1
                if state == self.dead_state:
                    return end
                if self.accepts.item(state):
                    end = pos
            pos = self._end_of_stay(state, data, pos)
            if self.accepts.item(state):
                end = pos
        return end

    def _end_of_stay(self, state: int, data: bytes, pos: int) -> int:
        """Find the first offset from ``pos`` that exits ``state``, scanning in doubling blocks."""
        is_exit_byte = self.moves[state] != state
        block_size = _SINGLE_STEPS
        while block := data[pos : pos + block_size]:
            if (exit_mask := is_exit_byte[np.frombuffer(block, np.uint8)]).any():
                return pos + int(exit_mask.argmax())
            pos, block_size = pos + len(block), 2 * block_size
        return pos


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False
) -> Automaton:
    """Compile up to 64 patterns without anchors, lookarounds or backreferences into one DFA.

    Matches are anchored at the position where the scan starts. With ``search_backwards``, the DFA
    instead scans the text in reverse and accepts at every byte where a match begins.
    """
    if len(patterns) > 64:
        raise ValueError("at most 64 patterns fit into one automaton")
    nfa = _ThompsonNFA(search_backwards)
    final_states = [nfa.add_pattern(pattern) for pattern in patterns]
    if search_backwards:
        nfa.reads[0].append((frozenset(range(256)), 0))
    classes, transitions, subsets = _subset_construction(nfa)
    accepts = [
        sum((final in subset) << bit for bit, final in enumerate(final_states))
        for subset in subsets
    ]
    transitions, accepts = _minimize_dfa(transitions, np.array(accepts, np.uint64))
    dead_states = np.flatnonzero(
        (transitions == np.arange(len(transitions))[:, None]).all(axis=1)
        & (accepts == 0)
    )
    return Automaton(
        transitions[:, classes].astype(np.uint16, "C"),
        accepts,
        int(dead_states.max(initial=-1)),
    )


class _ThompsonNFA:
    """A nondeterministic finite automaton (NFA), built incrementally from start state 0."""

    def __init__(self, reverse: bool):
        self.reads: list[list[tuple[frozenset[int], int]]] = [[]]
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._reverse = reverse

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern and return its accepting state."""
        parsed = _parser.parse(pattern.encode())
        return self._state_after(self._sequence(parsed, parsed.state.flags, 0))

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        reachable = set(states)
        stack = list(reachable)
        while stack:
            new_states = set(self._skips[stack.pop()]) - reachable
            reachable |= new_states
            stack += new_states
        return frozenset(reachable)

    def _state_after(self, *sources: int) -> int:
        self.reads.append([])
        for source in sources:
            self._skips[source].append(len(self.reads) - 1)
        return len(self.reads) - 1

    def _sequence(self, items: _parser.SubPattern, flags: int, state: int) -> int:
        for item in items.data[::-1] if self._reverse else items.data:
            state = self._item(item, flags, state)
        return state

    def _item(self, item: tuple, flags: int, state: int) -> int:
        match item:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [item]), flags
                )
                byte_set = frozenset(
                    b"".join(byte_regex.findall(bytes(range(SEPARATOR))))
                )
                self.reads[state].append((byte_set, target := self._state_after()))
                return target
            case (_parser.BRANCH, (_, branches)):
                return self._state_after(
                    *[self._sequence(branch, flags, state) for branch in branches]
                )
            case (_parser.SUBPATTERN, (_, add_flags, del_flags, subpattern)):
                return self._sequence(
                    subpattern, (flags | add_flags) & ~del_flags, state
                )
            case (_parser.MAX_REPEAT, (min_count, max_count, subpattern)):
                for _ in range(min_count):
                    state = self._sequence(subpattern, flags, state)
                if max_count == _parser.MAXREPEAT:
                    loop_state = self._state_after(state)
                    self._skips[self._sequence(subpattern, flags, loop_state)].append(
                        loop_state
                    )
                    return self._state_after(loop_state)
                exit_states = [state]
                for _ in range(max_count - min_count):
                    exit_states.append(
                        self._sequence(subpattern, flags, exit_states[-1])
                    )
                return self._state_after(*exit_states)
        raise re.error(f"a finite automaton cannot express {item[0]}")


def _subset_construction(
    nfa: _ThompsonNFA,
) -> tuple[np.ndarray, np.ndarray, list[frozenset[int]]]:
    """Return the byte classes, transitions by state and class, and each DFA state's NFA states."""
    byte_sets = list({byte_set for edges in nfa.reads for byte_set, _ in edges})
    membership = [
        [False, *(byte in byte_set for byte_set in byte_sets)] for byte in range(256)
    ]
    classes = np.unique(membership, axis=0, return_inverse=True)[1].ravel()
    classes_by_set = {
        byte_set: set(classes[list(byte_set)].tolist()) for byte_set in byte_sets
    }

    closure = cache(nfa.closure)
    subsets, transitions = [closure((0,))], []
    state_ids = {subsets[0]: 0}
    while len(transitions) < len(subsets):
        targets_by_class = [[] for _ in range(classes.max() + 1)]
        for state in subsets[len(transitions)]:
            for byte_set, target in nfa.reads[state]:
                for byte_class in classes_by_set[byte_set]:
                    targets_by_class[byte_class].append(target)
        next_subsets = [closure(tuple(targets)) for targets in targets_by_class]
        for subset in next_subsets:
            if state_ids.setdefault(subset, len(subsets)) == len(subsets):
                subsets.append(subset)
        transitions.append([state_ids[subset] for subset in next_subsets])
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
    return classes, np.array(transitions), subsets


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states: partition by accept mask, refine by transitions until stable."""
    partition = np.unique(accepts, return_inverse=True)[1]
    while True:
        block_ids: dict[bytes, int] = {}
        signatures = np.column_stack([partition, partition[transitions]])
        refined = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        if refined.max() == partition.max():
            representatives = np.unique(refined, return_index=True)[1]
            return refined[transitions[representatives]], accepts[representatives]
        partition = refined
