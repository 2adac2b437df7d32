"""Extract digests, command classes, secrets, table names and tags from SQL statement text.

The patterns use possessive quantifiers, so multi-megabyte statements are scanned in linear
time and constant stack space.
"""

import operator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from querytrail.schema import ColumnKind

# Command classes that modify rows.
WRITE_COMMANDS = ["INSERT", "REPLACE", "UPDATE", "DELETE"]

SECRET_MASK = "<secret>"


def _quoted_string_pattern(quote: str) -> str:
    return rf"{quote}(?:[^{quote}\\]++|\\.?|{quote}{quote})*+{quote}?"


# Lexical elements. Unterminated strings, identifiers and comments extend to the end of the input.
_STRING = "(?:" + _quoted_string_pattern("'") + "|" + _quoted_string_pattern('"') + ")"
_COMMENT = r"/\*.*?(?:\*/|\z)|(?:#|-- )[^\n]*+"
_WORD_CHARACTER = r"[\w$\P{ASCII}]"
_NUMBER = (
    r"(?:0x\p{XDigit}++|(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?)"
    f"(?!{_WORD_CHARACTER})"
)

# Matches one token and any leading whitespace or comments. Literals leave the capture group empty.
_TOKEN = (
    rf"(?s)\G(?:\s++|{_COMMENT})*+"
    rf"(?:{_STRING}|{_NUMBER}|(`[^`]*+`?|{_WORD_CHARACTER}++|<=|>=|<>|!=|.))"
)
_FIRST_WORD = rf"(?s)\A(?:[\s(]++|{_COMMENT})*+([A-Za-z]*+)"
_PASSWORD = (
    r"(?is)(?<!\w)((?:IDENTIFIED\s++(?:WITH\s++\w++\s++)?BY|PASSWORD\s*+=)\s*+)"
    + _STRING
)

# All case variants of a two-letter substring from each of PASSWORD and IDENTIFIED.
_SECRET_PREFILTER_SUBSTRINGS = ["sw", "sW", "Sw", "SW", "fi", "fI", "Fi", "FI"]

_TABLE_REFERENCE = r"(?:\AUPDATE | FROM | JOIN | INTO )`([^`]++(?:` \. `[^`]++)?)`"
_ROUTE_TAG = r"route='[^']*+'"


def digest_text(query: Column) -> Column:
    """Normalize a statement to space-separated tokens, without comments and with ``?`` literals."""
    tokens = F.regexp_extract_all(query, F.lit(_TOKEN), 1)
    return F.array_join(
        F.transform(tokens, lambda token: F.when(token != "", token)), " ", "?"
    )


def digest_hash(digest: Column) -> Column:
    """Return the SHA-256 hex hash of a digest text, or an empty string if the digest is empty."""
    return F.when(digest != "", F.sha2(digest, 256)).otherwise("")


def command_class(query: Column) -> Column:
    """Return a statement's first keyword in upper case, mapping WITH to SELECT."""
    keyword = F.translate(
        F.regexp_extract(query, _FIRST_WORD, 1), ascii_lowercase, ascii_uppercase
    )
    return F.regexp_replace(keyword, r"\AWITH\z", "SELECT")


def _may_contain_secret(query: Column) -> Column:
    """Prefilter with cheap substring checks so that most statements skip the slower regex."""
    return reduce(
        operator.or_,
        [query.contains(substring) for substring in _SECRET_PREFILTER_SUBSTRINGS],
    )


def mask_secrets(query: Column) -> Column:
    """Replace every password literal, including its quotes, with ``SECRET_MASK``."""
    masked = F.regexp_replace(query, _PASSWORD, "$1" + SECRET_MASK)
    return F.when(_may_contain_secret(query), masked).otherwise(query)


def count_secrets(query: Column) -> Column:
    """Count the password literals in a statement, returning 0 for null."""
    return F.when(
        _may_contain_secret(query), F.regexp_count(query, F.lit(_PASSWORD))
    ).otherwise(0)


def has_secret(query: Column) -> Column:
    """Check whether a statement contains a password literal."""
    return _may_contain_secret(query) & query.rlike(_PASSWORD)


def qualified_table(reference: Column, schema: Column) -> Column:
    """Convert the text between a table reference's outer backticks to ``schema.table``."""
    with_explicit_schema = F.replace(reference, F.lit("` . `"), F.lit("."))
    with_default_schema = F.concat(schema, F.lit("."), reference)
    return F.when(reference.contains("`"), with_explicit_schema).otherwise(
        with_default_schema
    )


def extract_table_names(digest: Column, schema: Column) -> Column:
    """Extract schema-qualified table names, in order, from a server-style digest text."""
    references = F.regexp_extract_all(digest, F.lit(_TABLE_REFERENCE), 1)
    return F.transform(references, lambda reference: qualified_table(reference, schema))


def extract_route_tag(query: Column) -> Column:
    """Extract the value of the first ``route='...'`` tag, or null if there is none."""
    return F.split_part(F.regexp_substr(query, F.lit(_ROUTE_TAG)), F.lit("'"), F.lit(2))


def normalized_feed_status() -> Column:
    """Normalize a feed row's error code to its stored form: unsigned 16-bit, with null as 0."""
    return F.pmod(
        F.coalesce("status", F.lit(0)), F.lit(ColumnKind.UINT16.modulus)
    ).cast("int")
