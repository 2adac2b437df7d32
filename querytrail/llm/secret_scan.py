"""Secret detection that combines all rules into one DFA and scans the bytes in a single pass.

The combined DFA runs in reverse to find every offset at which a match starts. The per-rule DFAs
then run forward from only those few offsets to find where each match ends.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.llm.arrays import lengths_to_offsets
from querytrail.llm.automata import SEPARATOR, compile_patterns
from querytrail.llm.chunk_scan import CHUNK_SIZE, scan
from querytrail.llm.frames import SLICE_BYTES, map_texts

MASK = "<secret>"


class SecretRule(NamedTuple):
    """A rule that greedily matches ``lead``, then ``value``, with ``followed_by`` as a lookahead.

    A match whose value is shorter than ``min_length`` bytes is dropped but still consumes its input.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""
    followed_by: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"(?:gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule(
        "bearer", lead=r"Bearer\x20", value=r"[A-Za-z0-9+/_.=~-]+", min_length=24
    ),
    SecretRule(
        "url_password", lead=r"://[^\s/:@]+:", value=r"[^\s/@<>]+", followed_by="@"
    ),
    SecretRule(
        "private_key",
        lead=r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*",
        value=r"[A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*",
    ),
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_SCHEMA = pa.schema({"secrets": pa.list_(_SPAN_TYPE), "redacted": pa.binary()})


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, the leftmost non-overlapping matches of each rule, and ``redacted``.

    Spans are end-exclusive code point offsets, sorted by start and then by rule. ``redacted`` is
    the text with each secret value masked. A null text has no secrets and stays null. Texts are
    never truncated, and memory use is proportional to text length.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(_compile_scanner(tuple(rules)))
    findings = map_texts(
        docs, lambda texts: scanner.value.scan(texts.to_pylist()), _FINDINGS_SCHEMA
    )
    return findings.withColumn(
        "redacted", F.coalesce(F.col("redacted").cast("string"), "text")
    )


def make_secret_finder(
    spark: SparkSession, rules: Sequence[SecretRule] = RULES
) -> Callable[[list[bytes]], list[list[tuple[int, int]]]]:
    """Wrap ``SecretScanner.byte_ranges`` for use on executors by steps that must not split a secret."""
    scanner = spark.sparkContext.broadcast(_compile_scanner(tuple(rules)))
    return lambda texts: scanner.value.byte_ranges(texts)


class _Match(NamedTuple):
    start: int
    rule: int
    value_start: int
    end: int


class SecretScanner:
    """Secret rules compiled into DFAs, whose size is limited by ``automata.MAX_STATES``."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = list(rules)
        patterns = [
            f"(?:{rule.lead})(?:{rule.value})(?:{rule.followed_by})" for rule in rules
        ]
        self.combined = compile_patterns(patterns, search_backwards=True)
        self._leads = [compile_patterns([rule.lead]) for rule in rules]
        self._values = [compile_patterns([rule.value]) for rule in rules]
        self._tails = [compile_patterns([rule.followed_by]) for rule in rules]
        if any(dfa.accepts[0] for dfa in self._values):
            raise ValueError("a rule's value must not match the empty string")

    def scan(self, texts: list[bytes]) -> dict:
        """Return each text's secret spans and its redacted bytes (None if it has no secrets)."""
        matches_per_text = self._matches_per_text(texts)
        return {
            "secrets": [
                self._spans(text, matches) if matches else []
                for text, matches in zip(texts, matches_per_text)
            ],
            "redacted": [
                _redact_matches(text, matches) if matches else None
                for text, matches in zip(texts, matches_per_text)
            ],
        }

    def byte_ranges(self, texts: list[bytes]) -> list[list[tuple[int, int]]]:
        """Return the byte ranges of each text's secrets, including their prefix and lookahead."""
        return [
            [
                (m.start, self._tails[m.rule].longest_match(text, m.end) or m.end)
                for m in matches
            ]
            for text, matches in zip(texts, self._matches_per_text(texts))
        ]

    def _matches_per_text(self, texts: list[bytes]) -> list[list[_Match]]:
        data = bytes([SEPARATOR]).join([*texts, b""])
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        matches: list[list[_Match]] = [[] for _ in texts]
        for start, rule_idx, value_start, end in sorted(self._matches(data)):
            text_idx = np.searchsorted(offsets, start, "right") - 1
            offset = int(offsets[text_idx])
            matches[text_idx].append(
                _Match(start - offset, rule_idx, value_start - offset, end - offset)
            )
        return matches

    def _matches(self, data: bytes) -> Iterator[_Match]:
        last_match_end = [0] * len(self._rules)
        for start, rule_mask in zip(*self._beginnings(data)):
            for rule_idx, rule in enumerate(self._rules):
                if not rule_mask >> rule_idx & 1 or start < last_match_end[rule_idx]:
                    continue
                value_start = self._leads[rule_idx].longest_match(data, start)
                if end := self._values[rule_idx].longest_match(data, value_start):
                    last_match_end[rule_idx] = end
                    if end - value_start >= rule.min_length:
                        yield _Match(start, rule_idx, value_start, end)

    def _beginnings(self, data: bytes) -> tuple[list[int], list[int]]:
        """Return the ascending match start offsets and a bitmask of the rules matching at each."""
        state, starts, rule_masks = 0, [], []
        padded = np.frombuffer(
            data + bytes([SEPARATOR]) * (-len(data) % CHUNK_SIZE), np.uint8
        )
        is_accepting = self.combined.accepts > 0
        for stop in range(len(padded), 0, -SLICE_BYTES):
            reversed_bytes = padded[max(stop - SLICE_BYTES, 0) : stop][::-1]
            state, states = scan(
                self._run, reversed_bytes.reshape(-1, CHUNK_SIZE), state
            )
            hits = np.flatnonzero(is_accepting.take(states))
            starts.append(stop - 1 - hits)
            rule_masks.append(self.combined.accepts[states.ravel()[hits]])
        return (
            np.concatenate(starts)[::-1].tolist(),
            np.concatenate(rule_masks)[::-1].tolist(),
        )

    def _run(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        visited = np.empty(symbols.shape, np.uint16)
        for step_symbols, row in zip(symbols, visited):
            states = self.combined.moves.take(
                states << 8 | step_symbols, out=row
            ).astype(np.int64)
        return states, visited.T

    def _spans(self, text: bytes, matches: list[_Match]) -> list[tuple[str, int, int]]:
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) >> 6 == 0b10
        )
        spans = np.array([(match.start, match.end) for match in matches])
        spans -= np.searchsorted(continuation_offsets, spans)
        return [
            (self._rules[m.rule].kind, *span)
            for m, span in zip(matches, spans.tolist())
        ]


@lru_cache(maxsize=4)
def _compile_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def _redact_matches(text: bytes, matches: list[_Match]) -> bytes:
    parts, cursor = [], 0
    for start, end in sorted((match.value_start, match.end) for match in matches):
        if start >= cursor:
            parts += [text[cursor:start], MASK.encode()]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])
