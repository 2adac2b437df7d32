"""Sync the partitions of an external catalog table with a list of folders.

A query fetches its partitions from the catalog in one call, and a folder is immutable once
registered. Readers in any session therefore see each change atomically, without ``REFRESH TABLE``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from querytrail.sources import files
from querytrail.sources.stored_table import WRITE_PREFIX, partition_of

# The start date of a row's period, and the ID of the write that stored it.
PARTITION_COLUMNS = {"partition_start": "date", "write_id": "string"}

# Empty placeholder location for partitions about to be swapped in or just swapped out.
_EMPTY_FOLDER = "_no_rows"

PartitionSpec = tuple[str, ...]


def sql_string(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Type`` and ``Location``."""
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }


def register_partitions(
    spark: SparkSession, name: str, path: str, folders: Iterable[str]
) -> None:
    """Set the table's partitions to the given folders under ``path``, without modifying any file.

    Replacement partitions are added empty, all locations are swapped atomically, and the emptied
    partitions are dropped. If interrupted, the next call completes the change.
    """
    partition_names = [row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    existing_specs = {
        _values(p.split("/")) for p in partition_names if f"/{WRITE_PREFIX}" in p
    }
    target_paths = {
        (partition_of(folder), *_values(folder.split("/")[:1])): f"{path}/{folder}"
        for folder in folders
    }
    stale_specs = sorted(existing_specs - target_paths.keys())
    empty_path = f"{path}/{_EMPTY_FOLDER}"
    if new_specs := sorted(target_paths.keys() - existing_specs):
        locations = {
            spec: sql_string(empty_path if stale_specs else target_paths[spec])
            for spec in new_specs
        }
        add_clauses = [
            f"{_partition_clause(spec)} LOCATION {location}"
            for spec, location in locations.items()
        ]
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_clauses)}")
    if stale_specs:
        _set_locations(
            spark,
            name,
            target_paths
            | dict.fromkeys(stale_specs, files.create_folder(spark, empty_path)),
        )
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition_clause, stale_specs))}"
        )


def _set_locations(
    spark: SparkSession, name: str, locations: Mapping[PartitionSpec, str]
) -> None:
    """Apply ``ALTER TABLE ... PARTITION ... SET LOCATION`` to several partitions at once.

    The SQL statement accepts only one partition, but the underlying catalog API accepts many.
    """
    session_state = spark._jsparkSession.sessionState()
    scala = spark._jvm.scala
    catalog = session_state.catalog()
    table_id = session_state.sqlParser().parseTableIdentifier(name)
    partitions = catalog.listPartitions(table_id, scala.Option.empty()).iterator()
    updated_partitions = []
    while partitions.hasNext():
        partition = partitions.next()
        spec = partition.spec()
        location = locations.get(tuple(map(spec.apply, PARTITION_COLUMNS)))
        if location and location.endswith(
            _EMPTY_FOLDER
        ) != partition.location().getPath().endswith(_EMPTY_FOLDER):
            storage = partition.storage()
            new_storage = storage.copy(
                scala.Option.apply(files.java_uri(spark, location)),
                *[
                    storage.inputFormat(),
                    storage.outputFormat(),
                    storage.serde(),
                    storage.compressed(),
                ],
                storage.properties(),
            )
            timestamps = partition.createTime(), partition.lastAccessTime()
            updated_partitions.append(
                partition.copy(
                    spec,
                    new_storage,
                    partition.parameters(),
                    *timestamps,
                    partition.stats(),
                )
            )
    catalog.alterPartitions(table_id, spark._jvm.PythonUtils.toSeq(updated_partitions))


def _values(segments: Iterable[str]) -> PartitionSpec:
    return tuple(segment.partition("=")[2] for segment in segments)


def _partition_clause(spec: PartitionSpec) -> str:
    assignments = [
        f"{column} = '{value}'" for column, value in zip(PARTITION_COLUMNS, spec)
    ]
    return f"PARTITION ({', '.join(assignments)})"
