"""Test data builders. All names, statements and passwords are synthetic."""

from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from querytrail.functions.clock import to_utime
from querytrail.schema import EVENT_COLUMNS, TABLE_SCHEMAS, ColumnKind

COLUMN_DEFAULTS = {
    name: {ColumnKind.TEXT: "", ColumnKind.FLAG: False, ColumnKind.SECONDS: 0.0}.get(
        kind, 0
    )
    for name, kind in EVENT_COLUMNS.items()
    if kind is not ColumnKind.TIME
}


def at(timestamp: str) -> int:
    """Convert an ISO-format UTC timestamp to epoch microseconds."""
    return to_utime(datetime.fromisoformat(timestamp))


NOON = at("2025-04-14 12:00")


def feed_row(seq: int, **values) -> dict:
    """Build a valid feed row for a single server, with ``values`` overriding the defaults."""
    envelope = {"source_id": "db", "seq": seq, "arrival_utime": NOON + seq}
    return envelope | {"query_start_utime": NOON + seq} | COLUMN_DEFAULTS | values


def event_row(event_time: int = NOON, **values) -> dict:
    """Build an archived event row, with ``values`` overriding the defaults."""
    return {"event_time": event_time} | COLUMN_DEFAULTS | values


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(table, rows), TABLE_SCHEMAS[table])


def make_feed_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from feed rows."""
    return frame(spark, "statement_feed", rows)


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from archived event rows."""
    return frame(spark, "statement_archive", rows)


def make_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame from equal-length lists of column values."""
    return spark.createDataFrame(pa.table(columns))


def write_stream_file(source_dir: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    filename = f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(table, rows), source_dir / f".{filename}")
    (source_dir / f".{filename}").rename(source_dir / filename)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return as_dicts(pq.read_table(f"{data_dir}/{table}.parquet"))


def as_dicts(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in epoch microseconds."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    target_fields = [
        (field.name, pa.int64() if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    return table.cast(pa.schema(target_fields)).to_pylist()


def values(rows: DataFrame, column: str) -> list:
    """Return the sorted values of a column."""
    return sorted(row[column] for row in as_dicts(rows.select(column)))


def local_files(rows: DataFrame) -> list[Path]:
    """Return the sorted local paths of a DataFrame's input files."""
    return sorted(Path(unquote(urlsplit(uri).path)) for uri in rows.inputFiles())
