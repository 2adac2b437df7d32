"""Delivery of the full feed over the native and HTTP transports, including restarts and outages."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import DAY, event_date, to_utime
from querytrail.operators import inventory, maintenance
from querytrail.operators.conform import get_valid_events
from querytrail.operators.migration import migrate_layout
from querytrail.reports import search
from querytrail.reports.storage import partition_report
from querytrail.session import run_concurrently
from querytrail.settings import HTTP, NATIVE, Settings
from querytrail.sources import catalog, http, outbox
from querytrail.sources.archive import Archive
from querytrail.sources.files import checkpoint, scratch_folder
from querytrail.sources.layout import Layout
from querytrail.sources.stored_table import Batch
from querytrail.sources.tables import read_validated_table, read_table
from querytrail.sources.task_io import Fault, FaultInjectingSender, SpoolSender
from querytrail.streaming.delivery import Delivery, ship
from querytrail.streaming.fleet import FleetDelivery
from querytrail.streaming.replay import incremental_streams, replay, streams_split_at
from querytrail.streaming.sinks import HttpSink, FailingSink

NATIVE_SETTINGS = Settings(enabled=True)
HTTP_SETTINGS = Settings(
    enabled=True, transport=HTTP, sink_url="http://store-a.example:8123"
)

DAILY_MARKERS_SQL = """
    SELECT :phase AS phase, partition_start AS event_date, count(*) AS events,
           sum(octet_length(query)) AS query_bytes, min(event_time) AS first_event,
           count_if(query LIKE '%canary_marker%') AS markers,
           count_if(query LIKE '%canary_marker%' AND digest_text != '') AS with_digest
    FROM IDENTIFIER(:name)
    GROUP BY partition_start
"""

MAINTENANCE_TIME = datetime(2025, 4, 17, 12, tzinfo=UTC)
MONTHLY_DIGEST_LAYOUT = Layout(
    "month", ("schema", "digest_hash", "event_time"), retention_days=60
)

# An operator's setting changes by timestamp, and the service run times interleaved with them.
OPERATOR_CHANGES = {
    datetime(2025, 4, 13, 6): {"enabled": True},
    datetime(2025, 4, 13, 18): {"batch_max": 5_000},
    datetime(2025, 4, 14, 6): {"enabled": False},
    datetime(2025, 4, 14, 15): {"enabled": True},
    datetime(2025, 4, 15, 15): {"enabled": False},
    datetime(2025, 4, 16, 6): {"enabled": True},
    datetime(2025, 4, 16, 12): {"enabled": True},
}
SERVICE_RUNS = [datetime(2025, 4, 14), datetime(2025, 4, 16), datetime(2100, 1, 1)]


def _feed_replay_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return incremental_streams(
        spark, data_dir, "statement_feed", order_by="arrival_utime"
    )


def _deliver_feed(
    spark: SparkSession, data_dir: str, settings: Settings, **options
) -> Delivery:
    """Stream the full feed to a new target, stopping and restarting halfway."""
    target = scratch_folder(spark, "delivery")
    replay(
        lambda feed: ship(feed, target, settings, **options),
        _feed_replay_streams(spark, data_dir),
    )
    return Delivery(spark, target, settings)


def stream_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty archive and read the archive back."""
    return _deliver_feed(
        spark, data_dir, NATIVE_SETTINGS, stop_on_failure=True
    ).archive.read()


def stream_enriched_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an archive, redacting and computing digests before truncation."""
    delivery = _deliver_feed(
        spark, data_dir, NATIVE_SETTINGS, enrich=True, stop_on_failure=True
    )
    return delivery.archive.read()


def stream_to_http(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to a stub endpoint and parse the received lines back into events."""
    spool = SpoolSender(scratch_folder(spark, "spool"))
    delivery = _deliver_feed(
        spark, data_dir, HTTP_SETTINGS, sender=spool, stop_on_failure=True
    )
    return http.spooled_events(delivery.http.receipts(), spool)


def post_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the archived events to a stub endpoint and aggregate the delivery receipts."""
    base_dir = scratch_folder(spark, "posting")
    sink = HttpSink(spark, f"{base_dir}/receipts", SpoolSender(f"{base_dir}/spool"))
    batch = Batch("history")
    events = read_table(spark, data_dir, "statement_archive").withColumns(
        {"batch_key": F.lit(batch.key), "address": F.lit(HTTP_SETTINGS.sink_url)}
    )
    sink.send(events, batch, HTTP_SETTINGS)
    totals = [F.sum(name).alias(name) for name in ("lines", "body_bytes")]
    return sink.receipts().groupBy("url", "ok").agg(*totals)


def _deliver_fleet_feed(
    spark: SparkSession, data_dir: str, spool: SpoolSender
) -> Callable[[], FleetDelivery]:
    """Stream the feed with per-server settings and return a factory for restarting the service."""
    target = scratch_folder(spark, "fleet")
    read_changes = partial(read_table, spark, data_dir, "setting_changes")
    create_service = partial(
        FleetDelivery, spark, target, Settings(), read_changes, sender=spool
    )
    replay(
        lambda feed: create_service().job(feed), _feed_replay_streams(spark, data_dir)
    )
    return create_service


def stream_switched_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the feed with per-server live settings and sum row counts by server and transport."""
    counts = [
        F.sum(name).alias(name)
        for name in ("captured", "rejected", "pending", "archived")
    ]
    create_service = _deliver_fleet_feed(
        spark, data_dir, SpoolSender(scratch_folder(spark, "spool"))
    )
    entries = create_service().ledger.read().filter("captured > 0")
    return entries.groupBy("source_id", "transport").agg(*counts)


def stream_to_own_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver events to per-server targets, redeliver twice, and report where they are stored."""
    spool = SpoolSender(scratch_folder(spark, "spool"))
    create_service = _deliver_fleet_feed(spark, data_dir, spool)
    for _ in range(2):
        create_service().redeliver()
    service = create_service()
    return service.shipments_as_found(
        http.spooled_events(service.http.receipts(), spool)
    )


def fleet_queue_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's queue depth after feed arrival, flush and redelivery."""
    read_changes = partial(read_table, spark, data_dir, "setting_changes")
    target = scratch_folder(spark, "fleet")
    spool = SpoolSender(scratch_folder(spark, "spool"))
    service = FleetDelivery(spark, target, Settings(), read_changes, sender=spool)
    job = service.job(
        *streams_split_at(spark, data_dir, "statement_feed", "arrival_utime", [])
    )
    steps = {
        "landed": job.status,
        "flushed": job.drain,
        "redelivered": service.redeliver,
    }
    metric_names = ["events_captured", "events_archived", "queue_depth"]
    reports = []
    for phase, step in steps.items():
        step()
        by_server = service.backlog.status_per_server().groupBy("source_id")
        status = by_server.pivot("variable_name", metric_names).sum("variable_value")
        reports.append(checkpoint(status.select(F.lit(phase).alias("phase"), "*")))
    return reduce(DataFrame.union, reports).filter("events_captured > 0")


def age_live_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run retention and recompression in an active delivery job and summarize the files on disk."""
    now = to_utime(MAINTENANCE_TIME) - 3 * DAY
    target = scratch_folder(spark, "delivery")
    service = Delivery(
        spark, target, NATIVE_SETTINGS, stop_on_failure=True, clock=lambda: now
    )
    service.archive.append_events(read_table(spark, data_dir, "statement_archive"))
    job = service.job(
        *streams_split_at(spark, data_dir, "statement_feed", "arrival_utime", [])
    )
    with job.start(age_every_secs=3_600) as query:
        query.processAllAvailable()
        now = to_utime(MAINTENANCE_TIME)
        query.processAllAvailable()
    summary = inventory.summarize_inventory_by_day(
        inventory.refresh_inventory(service.archive)
    )
    return summary.select("day", "state", "codec", "events")


def journal_capture_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toggle capture while the service is stopped and report cumulative totals after each run."""
    target = scratch_folder(spark, "journal")
    totals = []
    cutoffs = [to_utime(timestamp) - 1 for timestamp in SERVICE_RUNS[:-1]]
    feeds = streams_split_at(
        spark, data_dir, "statement_feed", "arrival_utime", cutoffs
    )
    for timestamp in sorted([*OPERATOR_CHANGES, *SERVICE_RUNS]):
        service = Delivery(
            spark, target, clock=partial(to_utime, timestamp), stop_on_failure=True
        )
        if timestamp in OPERATOR_CHANGES:
            service.settings.set(**OPERATOR_CHANGES[timestamp])
        else:
            service.job(feeds[len(totals)]).drain()
            totals.append(_get_cumulative_totals(service, run_no=len(totals) + 1))
    return reduce(DataFrame.union, totals)


def _get_cumulative_totals(service: Delivery, run_no: int) -> DataFrame:
    """Return the ledger's fed, skipped and rejected totals with archived rows and query bytes."""
    ledger_counts = service.ledger.read().select("fed", "skipped", "rejected")
    events = service.archive.read()
    archive_counts = events.selectExpr(
        "1 AS archived", "octet_length(query) AS query_bytes"
    )
    metrics = ledger_counts.unionByName(archive_counts, allowMissingColumns=True)
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns]
    return checkpoint(metrics.agg(F.lit(run_no).alias("run_no"), *sums))


def redeliver_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the feed during a partial outage, redeliver three times, and reconcile the events."""
    base_dir = scratch_folder(spark, "outbox")
    settings = replace(HTTP_SETTINGS, batch_max=20)
    spool = SpoolSender(f"{base_dir}/spool")
    sender = FaultInjectingSender(
        spool, {"2": Fault(503, 1), "3": Fault(None, 2), "4": Fault(400)}
    )
    open_outbox = partial(outbox.Outbox, spark, base_dir, settings, sender)
    open_outbox().post(
        read_validated_table(spark, data_dir, "statement_feed"), Batch("feed")
    )
    for _ in range(3):
        open_outbox().redeliver()
    return open_outbox().account(outbox.spooled_bodies(spark, spool))


def operate_archive_table(
    spark: SparkSession, data_dir: str, as_of: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Create a catalog table and query it with SQL after batch load, streaming and maintenance."""
    database, table_name = catalog.create_scratch_archive(spark)

    def query_daily_markers(phase: str) -> DataFrame:
        return checkpoint(
            spark.sql(DAILY_MARKERS_SQL, args={"phase": phase, "name": table_name})
        )

    catalog.insert_by_name(read_table(spark, data_dir, "statement_archive"), table_name)
    after_load = query_daily_markers("loaded")
    settings = replace(NATIVE_SETTINGS, sink_database=database)
    _deliver_feed(spark, data_dir, settings, catalog=True, stop_on_failure=True)
    after_streaming = query_daily_markers("streamed")
    archive = catalog.open_archive(spark, table_name)
    maintenance.expire_events(archive, as_of)
    maintenance.recompress_aged(archive, as_of)
    return after_load.union(after_streaming).union(query_daily_markers("maintained"))


def migrate_archive_layout(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = MONTHLY_DIGEST_LAYOUT,
    as_of: datetime = MAINTENANCE_TIME,
) -> DataFrame:
    """Move a named table to another layout, then feed and expire it; describe it at each step."""
    database, table_name = catalog.create_scratch_archive(spark)
    reports = []

    def record_partition_report(phase: str) -> None:
        order_by = catalog.open_archive(spark, table_name).layout.order_by
        report = partition_report(spark.sql(f"SELECT * FROM {table_name}"), order_by)
        reports.append(checkpoint(report.select(F.lit(phase).alias("phase"), "*")))

    catalog.insert_by_name(read_table(spark, data_dir, "statement_archive"), table_name)
    record_partition_report("default")
    migrate_layout(catalog.open_archive(spark, table_name), layout)
    record_partition_report("migrated")
    settings = replace(NATIVE_SETTINGS, sink_database=database)
    _deliver_feed(spark, data_dir, settings, catalog=True, stop_on_failure=True)
    record_partition_report("streamed")
    maintenance.expire_events(catalog.open_archive(spark, table_name), as_of)
    record_partition_report("expired")
    return reduce(DataFrame.union, reports)


def _count_events_per_day(events: DataFrame) -> DataFrame:
    return events.groupBy(event_date()).agg(F.count("*").alias("events"))


def flush_on_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the feed on the flush timer, as in production, and count archived events per day."""
    delivery = Delivery(
        spark, scratch_folder(spark, "timer"), NATIVE_SETTINGS, stop_on_failure=True
    )
    with delivery.job(_feed_replay_streams(spark, data_dir)[-1]).start() as query:
        query.processAllAvailable()
    return _count_events_per_day(delivery.archive.read())


def route_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch to HTTP at the midpoint of the feed's time range and count events per sink and day."""
    midpoint = read_table(spark, data_dir, "statement_feed").selectExpr(
        "coalesce((min(arrival_utime) + max(arrival_utime)) div 2, 0)"
    )
    feeds = streams_split_at(
        spark, data_dir, "statement_feed", "arrival_utime", midpoint.first()
    )
    target = scratch_folder(spark, "switch")
    spool = SpoolSender(f"{target}/spool")
    for settings, feed in zip((NATIVE_SETTINGS, HTTP_SETTINGS), feeds):
        delivery = Delivery(spark, target, settings, sender=spool, stop_on_failure=True)
        delivery.job(feed).drain()
    posted_events = http.spooled_events(delivery.http.receipts(), spool)
    counts = [
        _count_events_per_day(events).select(F.lit(transport).alias("transport"), "*")
        for transport, events in (
            (NATIVE, delivery.archive.read()),
            (HTTP, posted_events),
        )
    ]
    return reduce(DataFrame.union, counts)


def record_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush the feed as one batch, replay that batch, and return the ledger's single row."""
    delivery = Delivery(spark, scratch_folder(spark, "ledger"), NATIVE_SETTINGS)
    feed = read_validated_table(spark, data_dir, "statement_feed")
    for _ in range(2):
        delivery.flush(feed, Batch("feed"))
    return delivery.ledger.read().select(
        "transport",
        "attempt",
        "captured",
        "rejected",
        "dropped",
        "pending",
        "archived",
        "ok",
    )


def deliver_through_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed while the sink is down, then redeliver twice; report after each phase."""
    failed_delivery = _deliver_feed(
        spark, data_dir, NATIVE_SETTINGS, sinks={NATIVE: FailingSink()}
    )
    captured = get_valid_events(read_table(spark, data_dir, "statement_feed"))
    reports = [_get_daily_delivery_status(failed_delivery, captured, "outage")]
    for phase in ("recovered", "again"):
        restarted_delivery = Delivery(spark, failed_delivery.target, NATIVE_SETTINGS)
        restarted_delivery.redeliver()
        reports.append(_get_daily_delivery_status(restarted_delivery, captured, phase))
    return reduce(DataFrame.union, reports)


def _get_daily_delivery_status(
    delivery: Delivery, captured: DataFrame, phase: str
) -> DataFrame:
    """Snapshot the daily delivery metrics, counted directly from the underlying tables."""
    failed_flushes = delivery.ledger.read().filter("NOT ok")
    metrics = {
        "events_captured": captured.select(event_date()),
        "events_archived": delivery.archive.read().select("event_date"),
        "queue_depth": delivery.pending.read().select(event_date()),
        "flush_errors": failed_flushes.select(F.explode("event_dates")),
    }
    tagged = reduce(
        DataFrame.union,
        [df.withColumn("of", F.lit(name)) for name, df in metrics.items()],
    )
    counts = [F.count_if(F.col("of") == name).alias(name) for name in metrics]
    return checkpoint(
        tagged.groupBy(F.lit(phase).alias("phase"), "event_date").agg(*counts)
    )


def marker_round_trip(
    spark: SparkSession, data_dir: str, pattern: str = "%canary_marker%"
) -> DataFrame:
    """Deliver the feed over both transports and find the marker statements in each archive."""

    def deliver(settings: Settings) -> Archive:
        spool = SpoolSender(scratch_folder(spark, "spool"))
        delivery = _deliver_feed(
            spark, data_dir, settings, sender=spool, stop_on_failure=True
        )
        if settings.transport == HTTP:
            posted_events = http.spooled_events(delivery.http.receipts(), spool)
            delivery.archive.append_events(posted_events, read_once=True)
        return delivery.archive

    archives = run_concurrently(
        spark, lambda: deliver(NATIVE_SETTINGS), lambda: deliver(HTTP_SETTINGS)
    )
    matches = [
        search.find_statements(archive.read(), pattern).select(
            F.lit(name).alias("transport"), "*"
        )
        for name, archive in zip((NATIVE, HTTP), archives)
    ]
    return reduce(DataFrame.union, matches)
