"""Send a backlog as numbered requests and retry only the requests that failed.

The capture service splits request bodies at task boundaries. Here each request covers a fixed
range of one server's events, so it can be retried byte for byte with the same idempotency key
and delivery can be tracked per event.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.functions.clock import floor_div
from querytrail.functions.wire import with_json_line
from querytrail.operators import conform
from querytrail.operators.split_window import SkewSafeWindow, row_count
from querytrail.session import run_concurrently
from querytrail.settings import Settings
from querytrail.sources import files, http, task_io
from querytrail.sources.archive import open_quarantine
from querytrail.sources.stored_table import Batch, StoredTable

# Maximum number of concurrent requests per task.
REQUESTS_PER_TASK = 4

_EVENT_KEY = ["source_id", "seq"]
_REQUEST_COLUMNS = ["request_key", "source_id", "request_no"]

# One receipt per attempt, plus one unsent record holding the body of each pending request.
_RECORD_SCHEMA = pa.schema(
    {
        "request_key": pa.string(),
        "source_id": pa.string(),
        "request_no": pa.int64(),
        "seqs": pa.list_(pa.int64()),
        "attempt": pa.int32(),
        "lines": pa.int64(),
        "ok": pa.bool_(),
        "error": pa.string(),
        "body": pa.string(),
        "record": pa.string(),
    }
)


def open_requests_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table of an outbox's receipts and pending request bodies. It can be purged."""
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return StoredTable(spark, f"{folder}/records", schema, partition_by="record")


def open_outbox_tables(spark: SparkSession, folder: str) -> list[StoredTable]:
    """Open all outbox tables that contain statement text."""
    return [
        open_requests_table(spark, folder),
        open_quarantine(spark, f"{folder}/quarantine"),
    ]


class Outbox:
    """Stores requests in a folder, along with the outcome of every delivery attempt."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        sender: task_io.Sender = task_io.send_over_http,
    ):
        files.distribute_library(spark)
        self._records, self.quarantine = open_outbox_tables(spark, folder)
        self._settings = settings
        self._sender = sender

    def post(self, feed_df: DataFrame, batch: Batch) -> None:
        """Send each valid event in a feed once and quarantine the rejected rows."""
        requests_df = build_numbered_requests(
            feed_df, batch, self._settings
        ).withColumn("attempt", F.lit(0))
        rejected_df = conform.get_rejected_rows(feed_df).distinct()
        run_concurrently(
            feed_df.sparkSession,
            lambda: self.quarantine.append(rejected_df, batch),
            lambda: self._records.append(self._sent(requests_df), batch),
        )

    def redeliver(self) -> None:
        """Retry every pending request once, with the same body unless it was purged."""
        if pending_folders := self._records.folders([task_io.UNSENT]):
            outcomes_df = self._sent(self._records.scan(pending_folders))
            self._records.commit(
                self._records.stage(outcomes_df), retire=pending_folders
            )

    def receipts(self) -> DataFrame:
        """Return one row per delivery attempt, with its line count and outcome."""
        return self._records.read([task_io.RECEIPT]).drop("body", "record")

    def account(self, received_df: DataFrame) -> DataFrame:
        """Return each event's delivery status, given the received (``request_key``, ``body``) rows.

        An event that was purged from a pending request has the outcome ``expired``.
        """
        status = F.regexp_extract("error", r"\Astatus (\d+)", 1)
        failure_reason = F.when(F.col("error").startswith("TimeoutError"), "timeout")
        failure_reason = failure_reason.when(status != "", status).otherwise(
            F.col("error")
        )
        outcome = F.when(~F.bool_or("ok"), "pending").when(
            F.count("*") == 1, "delivered"
        )
        requests_df = (
            self.receipts()
            .groupBy(*_REQUEST_COLUMNS, "seqs")
            .agg(
                F.count("*").cast("int").alias("attempts"),
                outcome.otherwise("redelivered").alias("outcome"),
                F.max_by(failure_reason, F.struct(~F.col("ok"), "attempt")).alias(
                    "last_error"
                ),
            )
        )
        unsent_df = self._records.read([task_io.UNSENT])
        pending_df = unsent_df.selectExpr("request_key", "body", "0 AS copy")
        bodies_df = pending_df.union(received_df.selectExpr("request_key", "body", "1"))
        bodies_df = bodies_df.withColumn(
            "body", F.transform(F.split("body", "\n"), _summarize_line)
        )
        bodies_df = bodies_df.repartition("request_key").groupBy("request_key")
        bodies_df = bodies_df.agg(
            F.sum("copy").cast("int").alias("copies"), F.min("body").alias("body")
        )
        lines = F.ifnull(F.slice("body", 1, F.size("seqs")), F.array()).alias("line")
        is_expired = F.expr("coalesce(NOT line.is_present, outcome = 'pending')")
        return (
            requests_df.join(bodies_df.hint("merge"), "request_key", "left")
            .select("*", F.inline(F.arrays_zip(F.col("seqs").alias("seq"), lines)))
            .withColumn(
                "outcome", F.when(is_expired, "expired").otherwise(F.col("outcome"))
            )
            .select(
                *[*_EVENT_KEY, "request_no", "attempts", "outcome", "last_error"],
                F.zeroifnull("copies").alias("copies"),
                F.timestamp_micros("line.event_time").alias("event_time"),
                F.col("line.query").alias("query"),
            )
        )

    def _sent(self, requests_df: DataFrame) -> DataFrame:
        """Return delivery records. Evaluation sends the requests, so write them exactly once."""
        send_partition = partial(
            _send_all, settings=self._settings, sender=self._sender
        )
        payload_df = requests_df.select(*_REQUEST_COLUMNS, "seqs", "attempt", "body")
        return payload_df.mapInArrow(send_partition, self._records.schema)


def build_numbered_requests(
    feed_df: DataFrame, batch: Batch, settings: Settings
) -> DataFrame:
    """Split each server's valid events, in seq order, into bodies of up to ``batch_max`` lines."""
    keys_df = conform.deduplicate_events(feed_df.where(conform.is_valid_row()))
    ranked_df = SkewSafeWindow(["source_id"], ["seq"], like=feed_df).preceding(
        keys_df, ahead=row_count()
    )
    valid_df = conform.get_valid_events(feed_df)
    events_df = conform.truncate_statements(valid_df, settings.statement_max_bytes)
    lines_df = with_json_line(events_df).select(*_EVENT_KEY, "line")
    request_no = (floor_div(F.col("ahead"), settings.batch_max) + 1).alias("request_no")
    # Force a sort-merge join: Spark estimates 20 bytes per string and would broadcast gigabytes.
    requests_df = (
        lines_df.hint("merge")
        .join(ranked_df, _EVENT_KEY)
        .groupBy("source_id", request_no)
    )
    requests_df = requests_df.agg(
        F.sort_array(F.collect_set(F.struct("seq", "line"))).alias("lines")
    )
    unique_lines = F.filter(
        "lines", lambda x, i: ~x.seq.eqNullSafe(F.get("lines", i - 1).seq)
    )
    requests_df = requests_df.withColumn("lines", unique_lines)
    key_prefix = F.md5(F.concat_ws("/", F.lit(batch.key), "source_id"))
    return requests_df.select(
        F.concat_ws("_", key_prefix, "request_no").alias("request_key"),
        "source_id",
        "request_no",
        F.col("lines.seq").alias("seqs"),
        F.concat_ws("\n", "lines.line", F.lit("")).alias("body"),
    )


def spooled_bodies(spark: SparkSession, spool: task_io.SpoolSender) -> DataFrame:
    """Return one (``request_key``, ``body``) row per delivery attempt stored in a spool."""
    return http.spooled_bodies(spark, spool)


def _summarize_line(line: Column) -> Column:
    """Extract only the fields that ``Outbox.account`` reports, to avoid shuffling whole bodies."""
    event = F.from_json(F.when(line != "", line), "query string, event_time bigint")

    def add_presence_flag(parsed: Column) -> Column:
        fields = [parsed[name].alias(name) for name in ("query", "event_time")]
        return F.struct((line != "").alias("is_present"), *fields)

    return F.transform(F.array(event), add_presence_flag)[0]


def _send_all(
    batches: Iterator[pa.RecordBatch], settings: Settings, sender: task_io.Sender
) -> Iterator[pa.RecordBatch]:
    """Send all requests through a thread pool, so a hung request does not block the others."""
    url = task_io.build_insert_url(
        settings.sink_url, settings.sink_database, settings.sink_table
    )
    credentials = (
        (settings.sink_user, settings.sink_password) if settings.sink_user else None
    )

    def send_request(sender: task_io.Sender, row: dict) -> list[dict]:
        key = row["request_key"]
        body = row["body"].encode()
        attempt = row["attempt"] + 1
        request = task_io.Request(
            key, url, body, credentials, settings.http_timeout_secs, attempt
        )
        error = task_io.RequestDispatcher(sender).attempt(request)
        line_count = sum(map(bool, body.split(b"\n")))
        row |= {
            "attempt": attempt,
            "lines": line_count,
            "ok": not error,
            "error": error,
        }
        receipt = row | {"body": None, "record": task_io.RECEIPT}
        return [receipt, row | {"record": task_io.UNSENT}] if error else [receipt]

    with task_io.open_sender_session(sender) as session, ThreadPoolExecutor(
        REQUESTS_PER_TASK
    ) as pool:
        for batch in batches:
            records = chain.from_iterable(
                pool.map(partial(send_request, session), batch.to_pylist())
            )
            yield pa.RecordBatch.from_pylist(list(records), _RECORD_SCHEMA)
