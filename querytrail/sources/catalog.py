"""The archive as a catalog table: created once, loaded and maintained by jobs, queried in SQL."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from querytrail.operators.conform import fill_sentinels
from querytrail.schema import EVENT_COLUMNS
from querytrail.settings import resolve_target_names
from querytrail.sources import files
from querytrail.sources.archive import Archive
from querytrail.sources.layout import Layout
from querytrail.sources.partitions import PARTITION_COLUMNS, sql_string, table_details

# Default grace period during which running queries can still read replaced files.
GRACE_SECS = 3_600


def table_name(database: str = "", table: str = "") -> str:
    """Return the validated, quoted name of an archive table; empty parts use the defaults."""
    return "`{}`.`{}`".format(*resolve_target_names(database, table))


def create_archive(
    spark: SparkSession,
    folder: str,
    database: str = "",
    table: str = "",
    replace: bool = False,
    layout: Layout = Layout(),
    grace_secs: int = GRACE_SECS,
) -> str:
    """Create the empty 42-column table, by default partitioned by UTC day, and return its name.

    Files go to a new subfolder of ``folder``, so no rows carry over from a replaced table.
    Filtering on ``partition_start``, the first day of a row's period, prunes partitions. The
    second partition column, ``write_id``, lets a period be appended to and rewritten while it is
    queried. Files replaced by a rewrite are retained for ``grace_secs`` for in-flight queries.
    """
    name = table_name(database, table)
    if replace and spark.catalog.tableExists(name):
        _drop_table(spark, name)
    location = files.create_folder(
        spark, files.new_folder_path(spark, folder, "table-")
    )
    columns = [
        f"`{column}` {kind.sql_type}"
        + (f" DEFAULT {kind.absent}" if kind.absent else "")
        for column, kind in EVENT_COLUMNS.items()
    ]
    columns += [
        f"{column} {sql_type}" for column, sql_type in PARTITION_COLUMNS.items()
    ]
    archive = Archive(spark, location)
    archive.set_properties(layout=asdict(layout), grace_secs=grace_secs)
    archive.publish_as(name)
    spark.sql(f"""
        CREATE TABLE {name} ({", ".join(columns)})
        USING parquet
        PARTITIONED BY ({", ".join(PARTITION_COLUMNS)})
        LOCATION {sql_string(location)}
        """)
    return name


def create_scratch_archive(spark: SparkSession, **options) -> tuple[str, str]:
    """Create an archive in a new scratch database and return the database and table names."""
    folder = files.scratch_folder(spark, "catalog")
    database = f"telemetry_{files.unique_name()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION {sql_string(f'{folder}/database')}")
    return database, create_archive(spark, folder, database, **options)


def open_archive(spark: SparkSession, name: str) -> Archive:
    """Open the archive backing a table created by ``create_archive``."""
    archive = Archive(spark, table_details(spark, name)["Location"])
    if not archive.publish():
        raise ValueError(f"{name} was not made by create_archive")
    return archive


def insert_by_name(events: DataFrame, name: str) -> None:
    """Append events to an archive table by column name; omitted columns take their default."""
    open_archive(events.sparkSession, name).append_events(fill_sentinels(events))


def _drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table, raising instead if that would delete files this process did not create."""
    details = table_details(spark, name)
    if details.get("Type") == "MANAGED" and not files.is_created_by_process(
        spark, details["Location"]
    ):
        raise ValueError(
            f"dropping the managed table {name} deletes its files; drop it yourself"
        )
    spark.sql(f"DROP TABLE {name}")
