"""File-level inventory of a store, so that its owner can reclaim disk space.

Retention, recompression, merging and masking remove files from a table, but the library deletes
only those that it wrote in the same run. Each such commit records why a folder was retired. A
refresh joins those records with a file listing and saves the result alongside the store.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.schema import BIGINT, DATE, STRING, TIMESTAMP, build_schema
from querytrail.sources import files
from querytrail.sources.footers import with_footers
from querytrail.sources.stored_table import WRITE_PREFIX, StoredTable

# A file's state is one of these two, or else the reason why it was superseded.
LIVE = "live"
UNCOMMITTED = "uncommitted"

# Matches Spark's data file names. Other files in a store's folders are not owned by this library.
_DATA_FILE_PATTERN = (
    r"part-\d+-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}[.-]c\d+(?:\.\w+)?\.parquet"
)

_INVENTORY_SCHEMA = build_schema(
    path=STRING,
    folder=STRING,
    day=DATE,
    state=STRING,
    removable_at=TIMESTAMP,
    codec=STRING,
    events=BIGINT,
    stored_bytes=BIGINT,
)
_FOLDER_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "state": pa.string(),
        "removable_at": pa.timestamp("us", "UTC"),
    }
)


def refresh_inventory(store: StoredTable) -> DataFrame:
    """Reconcile a store's inventory with the files on disk and return it; see ``read_inventory``.

    Files that the owner has deleted are dropped. Executors read the footers of new files only,
    and an unchanged inventory is not rewritten.
    """
    inventory = _get_inventory_table(store.spark, store.path)
    if not files.exists(store.spark, store.path):
        return inventory.read()
    previous_folders = inventory.folders()
    previous = inventory.scan(previous_folders)
    retired = store.retired_folders()

    # List files before reading folder states, so a concurrently committed file is still seen as live.
    data_files = _list_data_files(store)
    known_files = data_files.join(previous.select("path", "codec", "events"), "path")
    new_files = with_footers(
        data_files.join(previous, "path", "left_anti"), "uri"
    ).withColumns(
        {"codec": F.array_join("footer.codecs", ","), "events": F.col("footer.rows")}
    )
    with_state = known_files.unionByName(new_files.drop("footer")).join(
        _states(store), "folder", "left"
    )
    current = files.checkpoint(
        inventory.own_columns(with_state.fillna({"state": UNCOMMITTED}))
    )
    if not current.exceptAll(previous).union(previous.exceptAll(current)).isEmpty():
        inventory.commit(inventory.stage(inventory.arranged(current)), previous_folders)
    retired_on_disk = {
        row.folder
        for row in get_superseded_files(current).select("folder").distinct().collect()
    }
    store.forget(retired.keys() - retired_on_disk)
    return current


def read_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per data file of the store at ``location``, as of the last ``refresh_inventory``.

    ``state`` is ``live``, or why the file was superseded: ``expired``, ``recompressed``,
    ``merged``, ``masked``, ``migrated`` or ``rewritten``. Only superseded files have a
    ``removable_at``, after which no reader needs them. An ``uncommitted`` file is from a job that
    failed or is still running. ``day`` is the first day of the file's partition.
    """
    return _get_inventory_table(spark, location).read()


def get_superseded_files(inventory: DataFrame) -> DataFrame:
    """Return the inventory rows for files that are no longer part of their table."""
    return inventory.filter(F.col("removable_at").isNotNull())


def reclaimable_bytes(inventory: DataFrame) -> int:
    """Return the number of bytes that deleting all superseded files would free."""
    return (
        get_superseded_files(inventory)
        .agg(F.zeroifnull(F.sum("stored_bytes")))
        .first()[0]
    )


def summarize_inventory_by_day(
    inventory: DataFrame, *extra_sum_columns: str
) -> DataFrame:
    """Aggregate codecs, event count, file count and bytes by ``day`` and ``state``."""
    return inventory.groupBy("day", "state").agg(
        F.array_join(F.array_sort(F.collect_set("codec")), ",").alias("codec"),
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("events", *extra_sum_columns)
        ],
        F.count("*").alias("files"),
        F.sum("stored_bytes").alias("stored_bytes"),
    )


def file_key(path: Column | str) -> Column:
    """Return a key for a partitioned table's data file that is independent of the base path or URI."""
    return F.substring_index(path, "/", -3).alias("file")


def _get_inventory_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, f"{location}/_inventory", _INVENTORY_SCHEMA)


def _list_data_files(store: StoredTable) -> DataFrame:
    listing = store.spark.read.format("binaryFile").load(
        store.path, recursiveFileLookup=True
    )
    pattern = rf"\A/({re.escape(WRITE_PREFIX)}[0-9a-f]+(?:/[^/=]+=([^/]+))?)/{_DATA_FILE_PATTERN}\z"
    relative_path = F.substr("path", F.lit(len(store.path) + 1))
    return listing.filter(relative_path.rlike(pattern)).select(
        "path",
        F.col("_metadata.file_path").alias("uri"),
        F.regexp_extract(relative_path, pattern, 1).alias("folder"),
        F.regexp_extract(relative_path, pattern, 2).try_cast("date").alias("day"),
        F.col("length").alias("stored_bytes"),
    )


def _states(store: StoredTable) -> DataFrame:
    states = dict.fromkeys(store.folders(), (LIVE, None)) | store.retired_folders()
    rows = [
        dict(zip(_FOLDER_SCHEMA.names, (folder, *state_fields)))
        for folder, state_fields in states.items()
    ]
    return store.spark.createDataFrame(pa.Table.from_pylist(rows, _FOLDER_SCHEMA))
