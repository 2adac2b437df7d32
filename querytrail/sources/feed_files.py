"""Schema validation for feed files. Spark would otherwise read a missing column as null."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from io import IOBase
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import orc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from querytrail.schema import FEED_TYPES, TABLE_SCHEMAS
from querytrail.sources import files
from querytrail.sources.tables import FEED_FILE
from querytrail.sources.task_io import open_file_system

# Reading up to this many footers on the driver is faster than launching a job.
MAX_DRIVER_FOOTERS = 64

_EXPECTED_SCHEMA = to_arrow_schema(TABLE_SCHEMAS["statement_feed"])
# Maps Arrow types to the types that Spark reads them as.
_COMPATIBLE_TYPES = {
    pa.large_string(): pa.string(),
    pa.string_view(): pa.string(),
    pa.uint32(): pa.int64(),
}


def validate_feed_files(feed_df: DataFrame, uris: Sequence[str] | None = None) -> None:
    """Raise a ValueError naming the column if a source file lacks it or has the wrong type.

    Pass the files' ``uris`` if they are known. Only footers are read; large file lists are
    checked on the executors in a single job.
    """
    if FEED_FILE not in feed_df.columns:
        return
    spark = feed_df.sparkSession
    file_format = feed_df.schema[FEED_FILE].metadata["format"]
    if uris is None:
        uris = [row[0] for row in feed_df.select(FEED_FILE).distinct().collect()]
    if len(uris) <= MAX_DRIVER_FOOTERS or not _is_readable_by_workers(uris[0]):
        open_files = ((uri, files.open_file(spark, unquote(uri))) for uri in uris)
        errors = (_problem(uri, file, file_format) for uri, file in open_files)
    else:
        files.distribute_library(spark)
        uris_df = spark.createDataFrame(pa.table({"uri": uris}))
        repartitioned_df = uris_df.repartition(spark.sparkContext.defaultParallelism)
        check_schemas = partial(_find_first_schema_error, file_format=file_format)
        errors = (
            row.problem
            for row in repartitioned_df.mapInArrow(
                check_schemas, "problem string"
            ).collect()
        )
    if error := next(filter(None, errors), None):
        raise ValueError(error)


def _is_readable_by_workers(uri: str) -> bool:
    """Return whether pyarrow can open the file system, since Python workers cannot use Hadoop."""
    try:
        open_file_system(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _find_first_schema_error(
    batches: Iterable[pa.RecordBatch], file_format: str
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        file_system, path = open_file_system(uri)
        if error := _problem(uri, file_system.open_input_file(path), file_format):
            yield pa.record_batch({"problem": [error]})
            return


def _problem(uri: str, file: IOBase | pa.NativeFile, file_format: str) -> str:
    with file:
        schema = (
            pq.read_schema(file)
            if file_format == "parquet"
            else orc.ORCFile(file).schema
        )
    types = dict(zip(schema.names, schema.types))
    if missing := [name for name in _EXPECTED_SCHEMA.names if name not in types]:
        return f"{unquote(uri)}: missing column: {', '.join(missing)}"
    for name, expected_type in zip(_EXPECTED_SCHEMA.names, _EXPECTED_SCHEMA.types):
        actual_type = (
            types[name].value_type
            if pa.types.is_dictionary(types[name])
            else types[name]
        )
        if _COMPATIBLE_TYPES.get(actual_type, actual_type) != expected_type:
            expected_sql_type = FEED_TYPES[name].simpleString()
            return f"{unquote(uri)}: column {name} is {actual_type}, expected {expected_sql_type}"
    return ""
