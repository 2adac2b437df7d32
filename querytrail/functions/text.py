"""String helpers for UTF-8 truncation, LIKE matching and fingerprinting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIKE_TOKEN = re.compile(r"\\([%_\\])|([%_])|(.)", re.DOTALL)


def utf8_prefix(text: Column, max_bytes: Column) -> Column:
    """Truncate a string to at most ``max_bytes`` bytes of UTF-8 without splitting a code point."""
    encoded = text.cast("binary")

    def is_char_boundary(offset: Column) -> Column:
        next_byte = F.substring(encoded, offset + 1, 1)
        return ~next_byte.between(F.lit(b"\x80"), F.lit(b"\xbf"))

    length = (
        F.when(is_char_boundary(max_bytes), max_bytes)
        .when(is_char_boundary(max_bytes - 1), max_bytes - 1)
        .when(is_char_boundary(max_bytes - 2), max_bytes - 2)
        .otherwise(max_bytes - 3)
    )
    truncated = F.substring(encoded, 1, length).cast("string")
    return F.when(F.octet_length(text) > max_bytes, truncated).otherwise(text)


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash, so that equality checks avoid shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def matches_like(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a LIKE pattern.

    A backslash escapes a following ``%``, ``_`` or backslash. Anywhere else it is treated as
    a literal, whereas Spark's LIKE would raise an error. A substring search for the pattern's
    longest literal acts as a prefilter, so most strings skip the regex that implements LIKE.
    """
    spark_pattern, literals = "", [""]
    for escaped, wildcard, unescaped in _LIKE_TOKEN.findall(pattern):
        if wildcard:
            spark_pattern += wildcard
            literals.append("")
        else:
            character = escaped or unescaped
            spark_pattern += "\\" + character if character in "%_\\" else character
            literals[-1] += character
    return text.contains(max(literals, key=len)) & text.like(spark_pattern)
