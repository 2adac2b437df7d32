"""Receiving side of the HTTP transport: ingest request bodies and recover missing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import event_date
from querytrail.functions.text import fingerprint
from querytrail.operators.json_lines import parse_lines
from querytrail.operators.split_window import SkewSafeWindow, row_count
from querytrail.schema import BIGINT, INT, STORED_TYPES, STRING, TIMESTAMP, build_schema
from querytrail.sources.archive import Archive
from querytrail.sources.files import checkpoint
from querytrail.sources.stored_table import StoredTable

ACCEPTED = "accepted"
REFUSED = "refused"
SEEN = "seen"

_LINE_SCHEMA = build_schema(
    request_id=BIGINT,
    received_at=TIMESTAMP,
    line_no=INT,
    **STORED_TYPES,
    line=STRING,
    reason=STRING,
    verdict=STRING,
)
_EVENT_MATCH_KEYS = ["event_time", "connection_id", "query_id"]


def parse_posts(posts: DataFrame) -> DataFrame:
    """Return one row per non-blank line: the parsed event, or the raw line and rejection reason."""
    lines = (
        posts.select("*", F.posexplode(F.split("body", "\n")).alias("place", "line"))
        .filter(F.col("line").rlike(r"\S"))
        .selectExpr("request_id", "received_at", "place + 1 AS line_no", "line")
    )
    is_rejected = F.col("reason") != ""
    return parse_lines(lines).withColumns(
        {
            "line": F.when(is_rejected, F.col("line")),
            "verdict": F.when(is_rejected, REFUSED).otherwise(ACCEPTED),
        }
    )


class Inbox(StoredTable):
    """Staging table of lines parsed once: accepted events, rejected lines and all request IDs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LINE_SCHEMA, partition_by="verdict")

    def take_in(self, posts: DataFrame) -> None:
        """Parse and store new requests, skipping request IDs that were already ingested.

        Bodies compress so well that file splits are a poor measure of parsing cost, so the
        requests are rebalanced first.
        """
        if self.folders([SEEN]):
            id_range = (
                posts.agg(F.min("request_id"), F.max("request_id")).fillna(0).first()
            )
            seen_df = self.read([SEEN]).filter(F.col("request_id").between(*id_range))
            posts = posts.join(seen_df, "request_id", "left_anti")
        lines = parse_posts(posts.hint("rebalance", "request_id"))
        seen_markers = posts.select(
            "request_id", "received_at", F.lit(SEEN).alias("verdict")
        )
        self.append(
            lines.unionByName(seen_markers, allowMissingColumns=True),
            self.next_batch(self.path),
        )
        self.compact(partitions=[SEEN, REFUSED])

    def accepted(self) -> DataFrame:
        """Return the accepted events with their source request ID and line number."""
        return self.read([ACCEPTED]).drop("received_at", "line", "reason", "verdict")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        return self.read([REFUSED]).select("request_id", "line_no", "line", "reason")


def ingest_posts(
    posts: DataFrame, inbox: Inbox, archive: Archive, keep_lines: bool = False
) -> None:
    """Load new requests into the archive and resume any interrupted load.

    Accepted lines are then removed from the inbox, unless ``keep_lines`` retains them for lineage.
    """
    inbox.take_in(posts)
    while inbox.holds(batch := archive.next_batch(inbox.path)):
        archive.append_events(inbox.scan(inbox.folders_of(batch, [ACCEPTED])), batch)
    archive.compact()
    if not keep_lines:
        inbox.commit(retire=inbox.folders([ACCEPTED]))


def _add_query_id(events: DataFrame) -> DataFrame:
    return events.withColumn("query_id", fingerprint("query"))


def merge_missing_posts(posts: DataFrame, inbox: Inbox, archive: Archive) -> DataFrame:
    """Insert the posted events that are missing from the archive and return per-event counts.

    Events have no ID, so they are matched as a multiset of (start time, connection, query text):
    an event posted three times and stored once gets two more rows. Requests with identical
    bodies are deduplicated first.
    """
    posts_by_body = posts.groupBy(fingerprint("body"))
    first_request_ids = checkpoint(
        posts_by_body.agg(F.min("request_id").alias("request_id")).select("request_id")
    )
    inbox.take_in(posts.join(first_request_ids, "request_id", "left_semi"))
    lines = _add_query_id(
        inbox.accepted().join(first_request_ids, "request_id", "left_semi")
    )
    partitions = archive.partitions_in(lines.select(event_date()))

    def add_stored_count(df: DataFrame, name: str) -> DataFrame:
        stored_counts = (
            _add_query_id(archive.read(partitions))
            .groupBy(*_EVENT_MATCH_KEYS)
            .agg(F.count("*").alias(name))
        )
        return df.join(stored_counts, _EVENT_MATCH_KEYS, "left").fillna({name: 0})

    posted_counts = lines.groupBy(*_EVENT_MATCH_KEYS, "query").agg(
        F.count("*").alias("posted")
    )
    counts_before = checkpoint(add_stored_count(posted_counts, "stored_before"))
    missing_df = counts_before.filter("posted > stored_before").select(
        *_EVENT_MATCH_KEYS, "stored_before"
    )
    numbered_df = SkewSafeWindow(
        _EVENT_MATCH_KEYS, ["request_id", "line_no"], like=lines
    ).preceding(lines.join(missing_df, _EVENT_MATCH_KEYS), earlier=row_count())
    archive.append_events(
        numbered_df.filter("earlier >= stored_before"), read_once=True
    )
    return add_stored_count(counts_before, "stored_after").drop("query_id")
