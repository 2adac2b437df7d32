"""Naive reference implementations of the text processing rules, to verify the Spark expressions."""

import json
import math
import re
import string
from dataclasses import dataclass

from querytrail.schema import EVENT_COLUMNS, ColumnKind
from tests.builders import COLUMN_DEFAULTS, at

_NUMBER = re.compile(r"0x[0-9a-fA-F]+|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_NUMBER_CHARACTERS = re.compile(r"[0-9a-fA-Fx.+-]*")


def _is_word_char(character: str) -> bool:
    return character != "" and (
        not character.isascii() or character.isalnum() or character in "_$"
    )


def _index_after(text: str, start: int, delimiter: str) -> int:
    index = text.find(delimiter, start)
    return len(text) if index < 0 else index + len(delimiter)


def _string_end(text: str, start: int) -> int:
    quote, pos = text[start], start + 1
    while pos < len(text):
        if text[pos] == "\\" or text.startswith(quote * 2, pos):
            pos += 2
        elif text[pos] == quote:
            return pos + 1
        else:
            pos += 1
    return len(text)


def _number_end(text: str, start: int) -> int | None:
    for end in range(_NUMBER_CHARACTERS.match(text, start).end(), start, -1):
        if _NUMBER.fullmatch(text, start, end) and not _is_word_char(
            text[end : end + 1]
        ):
            return end
    return None


def _next_token(text: str, start: int) -> tuple[str, int]:
    """Return the token at ``start`` ('' for whitespace and comments) and its end offset."""
    if text[start] in string.whitespace:
        return "", start + 1
    if text.startswith("/*", start):
        return "", _index_after(text, start + 2, "*/")
    if text.startswith(("#", "-- "), start):
        return "", _index_after(text, start, "\n")
    if text[start] in "'\"":
        return "?", _string_end(text, start)
    if end := _number_end(text, start):
        return "?", end
    end = start + 1
    if text[start] == "`":
        end = _index_after(text, end, "`")
    elif text.startswith(("<=", ">=", "<>", "!="), start):
        end += 1
    elif _is_word_char(text[start]):
        while _is_word_char(text[end : end + 1]):
            end += 1
    return text[start:end], end


def digest(text: str) -> str:
    """Normalize a statement to its digest text by scanning it character by character."""
    tokens, pos = [], 0
    while pos < len(text):
        token, pos = _next_token(text, pos)
        tokens.append(token)
    return " ".join(filter(None, tokens))


def truncate_utf8(text: str, max_bytes: int) -> str:
    """Truncate text to at most ``max_bytes`` UTF-8 bytes without splitting a character."""
    return text.encode()[:max_bytes].decode(errors="ignore")


@dataclass
class _NumberLiteral:
    spelling: str


def _raise_value_error(what):
    raise ValueError(what)


def _read_value(value, kind: ColumnKind):
    if kind is ColumnKind.TEXT:
        return value if isinstance(value, str) else _raise_value_error(value)
    literal = (
        value.spelling
        if isinstance(value, _NumberLiteral)
        else _raise_value_error(value)
    )
    if kind is ColumnKind.SECONDS:
        return (
            abs(float(literal))
            if 0 <= float(literal) < math.inf
            else _raise_value_error(value)
        )
    limit = {ColumnKind.FLAG: 2, ColumnKind.TIME: at("2100-01-01")}.get(kind, 2**63)
    number = (
        int(literal)
        if literal.isdigit() and int(literal) < limit
        else _raise_value_error(value)
    )
    return bool(number) if kind is ColumnKind.FLAG else number % (kind.modulus or limit)


def parse_line(line: str) -> dict | None:
    """Parse a posted JSON line into an event, or return None if the line is invalid."""
    try:
        record = json.loads(
            line,
            parse_int=_NumberLiteral,
            parse_float=_NumberLiteral,
            parse_constant=_raise_value_error,
        )
        if not isinstance(record, dict) or record.get("event_time") is None:
            return None
        return {
            name: (
                COLUMN_DEFAULTS[name]
                if record.get(name) is None
                else _read_value(record[name], kind)
            )
            for name, kind in EVENT_COLUMNS.items()
        }
    except ValueError:
        return None
