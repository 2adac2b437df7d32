"""Strict parsing of untrusted JSON lines.

Spark's JSON reader is lenient: it accepts ``12`` as a string and ignores trailing content after
an object. So only lines in the canonical wire format, which are nearly all of them, are passed
to it directly. In any other line, every value is first rewritten as a string that preserves its
raw text, with a leading colon if it was a string::

    {"port": 80, "user": "80"}   becomes   {"port":"80", "user":":80"}

That line is then parsed as the first of two array elements, so that any trailing content
fails the parse.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from querytrail.functions import wire
from querytrail.functions.clock import to_utime
from querytrail.operators.conform import fill_sentinels, narrow_counters
from querytrail.schema import EVENT_COLUMNS, STRING, ColumnKind, build_schema
from querytrail.sources.files import unique_name

# Event times must be before the year 2100.
_MAX_UTIME = to_utime(datetime(2100, 1, 1))

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_WHITESPACE = r"[ \t\r]*+"

# Group 1 captures everything up to the next string or number value; group 2 matches only for strings.
_NEXT_VALUE = (
    rf'(?s)\G((?:[^":]++|"{_STRING_BODY}"|:(?!{_WHITESPACE}["\d-]))*+)'
    rf'(?:(:){_WHITESPACE}"({_STRING_BODY})"|:{_WHITESPACE}({_NUMBER}))'
)
_MARKED_STRING_REPLACEMENT = '$1:"$2$3$4"'

# Key of the wrapper array. It is unguessable, so a crafted line cannot close and reopen the array.
_LIST_KEY = f"list_{unique_name()}"
_RAW_VALUES_SCHEMA = build_schema(**dict.fromkeys(EVENT_COLUMNS, STRING))
_WRAPPER_SCHEMA = build_schema(
    **{_LIST_KEY: ArrayType(_RAW_VALUES_SCHEMA)}, broken=STRING
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# SQL templates that parse a raw value by column kind, returning null if it is invalid.
_INTEGER_PARSER_SQL = "try_cast(if(startswith({0}, '-'), NULL, {0}) AS bigint)"
_PARSER_SQL_BY_KIND = {
    ColumnKind.TEXT: "if(startswith({0}, ':'), substring({0}, 2), NULL)",
    ColumnKind.FLAG: "CASE {0} WHEN '0' THEN false WHEN '1' THEN true END",
    ColumnKind.SECONDS: (
        "if(try_cast({0} AS double) >= 0 AND try_cast({0} AS double) < double('inf'), "
        "abs(try_cast({0} AS double)), NULL)"
    ),
    ColumnKind.TIME: f"timestamp_micros(if({_INTEGER_PARSER_SQL} < {_MAX_UTIME}, {_INTEGER_PARSER_SQL}, NULL))",
}


def _extract_raw_values(line: Column) -> Column:
    """Return the raw text of each key's value, or null if the line is not a single JSON object."""
    stringified = F.regexp_replace(line, _NEXT_VALUE, _MARKED_STRING_REPLACEMENT)
    wrapped = F.concat(
        F.lit(f'{{"{_LIST_KEY}":['), stringified, F.lit(',{"query":"end"}]}')
    )

    def unwrap_single_object(parsed: Column) -> Column:
        is_single_object = F.get(parsed[_LIST_KEY], 1)["query"] == "end"
        return F.when(
            parsed["broken"].isNull() & is_single_object, F.get(parsed[_LIST_KEY], 0)
        )

    return F.transform(
        F.array(F.from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)),
        unwrap_single_object,
    )[0]


def _prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression at every reference."""
    return F.explode(F.array(value))


def _value_sql(name: str) -> str:
    fallback_sql = _PARSER_SQL_BY_KIND.get(
        EVENT_COLUMNS[name], _INTEGER_PARSER_SQL
    ).format(f"spelled.`{name}`")
    return f"if(usual IS NULL, {fallback_sql}, {wire.value_from_wire(name, 'usual.')}) AS `{name}`"


def _rejection_reason() -> Column:
    error_exprs = [
        "if(spelled.event_time IS NULL, 'missing event_time', NULL)",
        *[
            f"if(spelled.`{name}` IS NOT NULL AND `{name}` IS NULL, 'invalid {name}', NULL)"
            for name in EVENT_COLUMNS
        ],
    ]
    return (
        F.when(F.col("is_usual"), "")
        .when(F.col("spelled").isNull(), "not one JSON object")
        .otherwise(F.expr(f"concat_ws(', ', {', '.join(error_exprs)})"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the 42 event columns and a rejection ``reason`` ('' if the line is valid).

    Keys must match exactly and may appear in any order. Unknown keys are ignored, and duplicate
    keys use the last value. Missing values default to '', 0 or false, and narrow counters wrap.
    """
    line = F.col("line")
    canonical_values = F.when(
        wire.is_canonical_line(line),
        F.from_json(line, wire.WIRE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    raw_values = F.when(F.col("usual").isNull(), _extract_raw_values(line))
    value_exprs = [_value_sql(name) for name in EVENT_COLUMNS]
    events = (
        lines.withColumn("usual", _prevent_inlining(canonical_values))
        .withColumn("spelled", _prevent_inlining(raw_values))
        .selectExpr(
            *lines.columns, *value_exprs, "spelled", "usual IS NOT NULL AS is_usual"
        )
        .withColumn("reason", _rejection_reason())
        .drop("spelled", "is_usual")
    )
    return narrow_counters(fill_sentinels(events))
