"""The client side of the HTTP transport: posts events as JSON Lines request bodies."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.functions.wire import WIRE_SCHEMA, from_wire, with_json_line
from querytrail.schema import STRING
from querytrail.settings import HTTP, Settings
from querytrail.sources import files, task_io

RECORD_SCHEMA = from_arrow_schema(task_io.RECORD_SCHEMA)

# An event's destination. Its route also identifies its ledger row and that row's server.
TARGET_COLUMNS = ["transport", "address", "sink_database", "sink_table", "sink_user"]
ROUTE_TYPES = dict.fromkeys(["batch_key", "server", *TARGET_COLUMNS], STRING)


def post_json_batches(
    events: DataFrame,
    settings: Settings,
    sender: task_io.Sender = task_io.send_over_http,
) -> DataFrame:
    """Post events from the executors without a shuffle, at most ``batch_max`` lines per request.

    Each event must have a ``batch_key`` and an endpoint ``address``, and may override any
    transport setting with a column of the same name. The result contains a receipt for every
    request and the lines of failed requests. Requests are sent each time it is evaluated, so
    consume it with exactly one action.
    """
    files.distribute_library(events.sparkSession)
    input_columns = set(events.columns)
    # Keep the default password out of the query plan, which Spark writes to its logs.
    defaults = asdict(settings) | {
        "server": "",
        "transport": HTTP,
        "sink_password": None,
    }

    def column_or_default(name: str) -> Column:
        return (
            F.col(name) if name in input_columns else F.lit(defaults[name]).alias(name)
        )

    route = F.to_json(
        F.struct(
            *map(column_or_default, [*ROUTE_TYPES, "http_timeout_secs", "batch_max"])
        )
    )
    lines = with_json_line(events).select(
        route.alias("route"),
        column_or_default("sink_password").cast("string"),
        F.col("line").cast("binary"),
    )
    poster = task_io.PartitionPoster(sender, settings.sink_password)
    return lines.sortWithinPartitions(1, 2).mapInArrow(poster, RECORD_SCHEMA)


def spooled_bodies(spark: SparkSession, spool: task_io.SpoolSender) -> DataFrame:
    """Return one (``request_key``, ``body``) row per spooled send attempt.

    Duplicates caused by task retries are removed.
    """
    folders = [spool.folder] if files.exists(spark, spool.folder) else []
    spooled_df = spark.read.schema(from_arrow_schema(task_io.SPOOL_SCHEMA)).parquet(
        *folders
    )
    dedup_keys = ["request_key", "attempt"]
    # Duplicates are rare, so check the keys first to avoid shuffling the bodies.
    if not spooled_df.groupBy(dedup_keys).count().where("count > 1").isEmpty():
        spooled_df = spooled_df.repartition(*dedup_keys).dropDuplicates(dedup_keys)
    return spooled_df.select("request_key", F.col("body").cast("string"))


def spooled_events(receipts: DataFrame, spool: task_io.SpoolSender) -> DataFrame:
    """Return the spooled events, each with its request key and URL.

    Bodies without a receipt come from lost task attempts and are excluded.
    """
    bodies = spooled_bodies(receipts.sparkSession, spool)
    lines = bodies.select("request_key", F.explode(F.split("body", "\n")).alias("line"))
    event = F.from_json("line", WIRE_SCHEMA, {"mode": "FAILFAST"})
    parsed_df = lines.where("line != ''").withColumn("event", event)
    events = parsed_df.selectExpr(*from_wire("event."), "request_key")
    return receipts.where("ok").select("request_key", "url").join(events, "request_key")
