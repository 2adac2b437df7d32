"""Read input tables and feeds with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from querytrail.schema import TABLE_SCHEMAS, require_schema
from querytrail.session import configure_session

# Maximum total size of input files per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 1 << 30

FEED_FILE = "feed_file"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but raise an error naming a missing or wrongly typed column."""
    df = configure_session(spark).read.parquet(table_path(data_dir, name))
    require_schema(df, TABLE_SCHEMAS[name])
    return df.selectExpr(*[f"`{column}`" for column in TABLE_SCHEMAS[name].names])


def _stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    # By default Spark silently skips files that are a week older than the newest it has seen.
    reader = configure_session(spark).readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Stream Parquet files of any age from a folder, using the named table's schema."""
    reader = _stream_reader(spark, max_batch_bytes).schema(TABLE_SCHEMAS[name])
    return reader.options(**options).parquet(folder)


def ingest_events(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Read captured events from Parquet, ORC, JSON or CSV files, in batch or streaming mode.

    A stream reads files of any age, up to ``max_batch_bytes`` per micro-batch. A type mismatch
    fails the read. Parquet and ORC rows also get a ``feed_file`` column, so that
    ``validate_feed_files`` can reject files with missing columns. A stream tracks every file it
    has processed; for an unbounded feed, see ``streaming.rolling``.
    """
    reader = (
        _stream_reader(spark, max_batch_bytes)
        if streaming
        else configure_session(spark).read
    )
    reader = reader.schema(TABLE_SCHEMAS["statement_feed"]).format(file_format)
    feed_df = reader.option("mode", "FAILFAST").options(**options).load(path)
    if file_format not in ("parquet", "orc"):
        return feed_df
    source_file = F.col("_metadata.file_path").alias(
        FEED_FILE, metadata={"format": file_format}
    )
    return feed_df.select("*", source_file)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
