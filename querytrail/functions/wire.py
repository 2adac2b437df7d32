"""Event serialization formats: JSON lines for the HTTP transport, and tab-separated values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querytrail.schema import (
    BIGINT,
    CAPTURED_TYPES,
    EVENT_COLUMNS,
    INT,
    ColumnKind,
    build_schema,
)

# The first keys of a JSON line; the other columns follow in table order.
_LEADING_KEYS = [
    "query",
    "user",
    "client_ip",
    "schema",
    "sql_command",
    "connection_id",
    "in_transaction",
    "event_time",
    "query_time_secs",
    "lock_time_secs",
    "rows_sent",
    "rows_examined",
    "rows_affected",
    "warning_count",
    "status",
    "port",
    "sqlstate",
    "error_message",
    "digest_text",
    "digest_hash",
]
WIRE_KEYS = _LEADING_KEYS + [
    name for name in EVENT_COLUMNS if name not in _LEADING_KEYS
]

# On the wire, timestamps are epoch microseconds, flags are 0 or 1 and durations have six decimals.
_WIRE_TYPES = {ColumnKind.TIME: BIGINT, ColumnKind.FLAG: INT}
_TO_WIRE = {
    ColumnKind.TIME: "unix_micros({})",
    ColumnKind.FLAG: "cast({} AS int)",
    ColumnKind.SECONDS: "cast({} AS decimal(38, 6))",
}
_FROM_WIRE = {ColumnKind.TIME: "timestamp_micros({})", ColumnKind.FLAG: "{} = 1"}

WIRE_SCHEMA = build_schema(
    **{
        name: _WIRE_TYPES.get(kind, CAPTURED_TYPES[name])
        for name, kind in EVENT_COLUMNS.items()
    }
)

# The transport's canonical encoding of each column kind; any matching value fits its column type.
_CANONICAL_INTEGER = r"(?:0|[1-9]\d{0,17})"
_CANONICAL_VALUE_PATTERNS = {
    ColumnKind.TEXT: r'"(?:[^"\\\x00-\x1F]++|\\["\\nrt]|\\u00[01][0-9a-f])*+"',
    ColumnKind.FLAG: "[01]",
    ColumnKind.SECONDS: _CANONICAL_INTEGER + r"\.\d{6}",
    ColumnKind.TIME: r"[1-3]\d{15}",
}

# Control characters that Spark's JSON writer escapes differently: (Spark escape, wire escape).
_JSON_ESCAPE_REPLACEMENTS = [("\\b", "\\u0008"), ("\\f", "\\u000c")] + [
    (f"\\u{code:04X}", f"\\u{code:04x}")
    for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))
]

# Escape sequences for TSV fields. Backslash must come first to avoid double escaping.
_TSV_ESCAPES = {"\\": "\\\\", "'": "\\'", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def _conversion_sql(
    templates: dict[ColumnKind, str], name: str, prefix: str = ""
) -> str:
    return templates.get(EVENT_COLUMNS[name], "{}").format(f"{prefix}`{name}`")


def _normalize_json_escapes(line: Column) -> Column:
    # A raw newline never occurs in a JSON line, so it is a safe placeholder for an escaped
    # backslash. This prevents the next character from being misread as part of an escape.
    normalized = line
    for old, new in [("\\\\", "\n"), *_JSON_ESCAPE_REPLACEMENTS, ("\n", "\\\\")]:
        normalized = F.replace(normalized, F.lit(old), F.lit(new))
    return F.when(line.contains("\\"), normalized).otherwise(line)


def with_json_line(events_df: DataFrame) -> DataFrame:
    """Add ``line``, the event as JSON with no trailing newline. Events must not contain nulls."""
    fields_sql = ", ".join(
        f"{_conversion_sql(_TO_WIRE, name)} AS `{name}`" for name in WIRE_KEYS
    )

    # Use two projections; in a single one, Spark would serialize the event once per reference.
    serialized_df = events_df.withColumn(
        "line", F.expr(f"to_json(struct({fields_sql}))")
    )
    return serialized_df.withColumn("line", _normalize_json_escapes(F.col("line")))


def replace_query(line: Column, query: Column) -> Column:
    """Replace the query text in a line from ``with_json_line``, preserving all other bytes."""
    query_json = _normalize_json_escapes(F.to_json(F.struct(query.alias("query"))))
    remaining_fields = F.substr(line, F.instr(line, f',"{WIRE_KEYS[1]}":'))
    return F.concat(F.regexp_replace(query_json, r"\}\z", ""), remaining_fields)


def is_canonical_line(line: Column) -> Column:
    """Check whether a line uses the transport's exact encoding, with values in typical ranges."""
    field_patterns = [
        f'"{name}":{_CANONICAL_VALUE_PATTERNS.get(EVENT_COLUMNS[name], _CANONICAL_INTEGER)}'
        for name in WIRE_KEYS
    ]
    return line.rlike(r"\A\{" + ",".join(field_patterns) + r"\}\z")


def value_from_wire(name: str, prefix: str = "") -> str:
    """Return a SQL expression that converts a ``WIRE_SCHEMA`` field back to its event column."""
    return _conversion_sql(_FROM_WIRE, name, prefix)


def from_wire(prefix: str = "") -> list[str]:
    """Return select expressions that convert all ``WIRE_SCHEMA`` fields back to event columns."""
    return [f"{value_from_wire(name, prefix)} AS `{name}`" for name in EVENT_COLUMNS]


def escape_tsv_field(value: Column) -> Column:
    """Escape a value as an unquoted TSV field without tabs or newlines; null becomes ``\\N``."""
    field = value.cast("string")
    for character, escape in _TSV_ESCAPES.items():
        field = F.replace(field, F.lit(character), F.lit(escape))
    return F.coalesce(field, F.lit("\\N"))
