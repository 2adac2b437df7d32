"""The 42 columns of a statement event, and the schemas of the input tables.

Every other column list in the library is derived from ``EVENT_COLUMNS``.
"""

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


class ColumnKind(Enum):
    """A column's storage type, SQL default for missing values, and integer overflow modulus."""

    TIME = (TIMESTAMP, None, None)
    TEXT = (STRING, "''", None)
    FLAG = (BOOLEAN, "false", None)
    SECONDS = (DOUBLE, "0", None)
    UINT16 = (INT, "0", 2**16)
    UINT32 = (BIGINT, "0", 2**32)
    UINT64 = (BIGINT, "0", None)

    def __init__(
        self, data_type: DataType, default_sql: str | None, modulus: int | None
    ):
        self.data_type = data_type
        self.sql_type = data_type.simpleString()
        self.absent = default_sql
        self.modulus = modulus


# The columns of a stored event, in table order.
EVENT_COLUMNS = {
    "event_time": ColumnKind.TIME,
    "user": ColumnKind.TEXT,
    "client_ip": ColumnKind.TEXT,
    "schema": ColumnKind.TEXT,
    "sql_command": ColumnKind.TEXT,
    "connection_id": ColumnKind.UINT64,
    "in_transaction": ColumnKind.FLAG,
    "query_time_secs": ColumnKind.SECONDS,
    "lock_time_secs": ColumnKind.SECONDS,
    "rows_sent": ColumnKind.UINT64,
    "rows_examined": ColumnKind.UINT64,
    "rows_affected": ColumnKind.UINT64,
    "warning_count": ColumnKind.UINT32,
    "status": ColumnKind.UINT16,
    "digest_text": ColumnKind.TEXT,
    "digest_hash": ColumnKind.TEXT,
    "query": ColumnKind.TEXT,
    "sqlstate": ColumnKind.TEXT,
    "error_message": ColumnKind.TEXT,
    "port": ColumnKind.UINT16,
    "bytes_sent": ColumnKind.UINT64,
    "bytes_received": ColumnKind.UINT64,
    "select_full_join": ColumnKind.UINT32,
    "select_full_range_join": ColumnKind.UINT32,
    "select_range": ColumnKind.UINT32,
    "select_range_check": ColumnKind.UINT32,
    "select_scan": ColumnKind.UINT32,
    "sort_merge_passes": ColumnKind.UINT32,
    "sort_range": ColumnKind.UINT32,
    "sort_rows": ColumnKind.UINT64,
    "sort_scan": ColumnKind.UINT32,
    "created_tmp_tables": ColumnKind.UINT32,
    "created_tmp_disk_tables": ColumnKind.UINT32,
    "no_index_used": ColumnKind.FLAG,
    "no_good_index_used": ColumnKind.FLAG,
    "read_first": ColumnKind.UINT64,
    "read_last": ColumnKind.UINT64,
    "read_key": ColumnKind.UINT64,
    "read_next": ColumnKind.UINT64,
    "read_prev": ColumnKind.UINT64,
    "read_rnd": ColumnKind.UINT64,
    "read_rnd_next": ColumnKind.UINT64,
}

INTEGER_COLUMNS = [
    name for name, kind in EVENT_COLUMNS.items() if kind.data_type in (INT, BIGINT)
]

# Low-cardinality string columns, which are stored dictionary-encoded.
DICTIONARY_COLUMNS = ["user", "client_ip", "schema", "sql_command", "sqlstate"]

# The counters that older servers report as running totals per connection.
SESSION_COUNTERS = [
    "select_scan",
    "sort_rows",
    "created_tmp_tables",
    "read_key",
    "read_next",
    "read_rnd_next",
]

# Connection IDs are only unique within a server.
FEED_CONNECTION_KEY = ["source_id", "connection_id"]

# The archive has no server ID, so the client address disambiguates equal connection IDs.
CONNECTION_KEY = ["connection_id", "client_ip", "port"]


def build_schema(**types: DataType) -> StructType:
    """Build a schema from ``name=type`` arguments, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


STORED_TYPES = {name: kind.data_type for name, kind in EVENT_COLUMNS.items()}

# Until an event is stored, all its integers are 64 bits wide.
CAPTURED_TYPES = STORED_TYPES | dict.fromkeys(INTEGER_COLUMNS, BIGINT)

FEED_TYPES = {
    "source_id": STRING,
    "seq": BIGINT,
    "arrival_utime": BIGINT,
    "query_start_utime": BIGINT,
    **{
        name: data_type
        for name, data_type in CAPTURED_TYPES.items()
        if name != "event_time"
    },
}

LEDGER_TYPES = {
    "batch_key": STRING,
    "attempt": INT,
    "source_id": STRING,
    "transport": STRING,
    "captured": BIGINT,
    "archived": BIGINT,
    "dropped": BIGINT,
    "pending": BIGINT,
    "ok": BOOLEAN,
    "error": STRING,
    "flush_utime": BIGINT,
}

TABLE_SCHEMAS = {
    "statement_archive": build_schema(**STORED_TYPES),
    "statement_feed": build_schema(**FEED_TYPES),
    "session_totals": build_schema(
        source_id=STRING,
        seq=BIGINT,
        arrival_utime=BIGINT,
        connection_id=BIGINT,
        digest_hash=STRING,
        **dict.fromkeys(SESSION_COUNTERS, BIGINT),
    ),
    "http_posts": build_schema(
        request_id=BIGINT, source_id=STRING, received_at=TIMESTAMP, body=STRING
    ),
    "setting_changes": build_schema(
        change_id=BIGINT,
        source_id=STRING,
        changed_utime=BIGINT,
        setting_name=STRING,
        setting_value=STRING,
    ),
    "flush_log": build_schema(**LEDGER_TYPES),
    "status_samples": build_schema(
        source_id=STRING,
        sampled_at=TIMESTAMP,
        variable_name=STRING,
        variable_value=STRING,
    ),
    "marker_patterns": build_schema(pattern_id=BIGINT, like_pattern=STRING),
    "table_indexes": build_schema(
        index_id=BIGINT,
        schema=STRING,
        table_name=STRING,
        index_name=STRING,
        column_names=ArrayType(STRING),
        is_unique=BOOLEAN,
    ),
}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any missing columns.

    Spark's own check is not enough: it resolves a missing ``user`` to the session's user.
    """
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"missing column: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise a ``ValueError`` naming the column if one is missing or has an unexpected type."""
    require_columns(df, schema.names)
    for field in schema:
        actual_type = df.schema[field.name].dataType
        if actual_type != field.dataType:
            raise ValueError(
                f"column {field.name} is {actual_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
