"""The capture service for a fleet with per-server settings.

In addition to the contents listed in ``delivery``, the target folder holds::

    archive/<host>/<database>/<table>/   one archive per native target, unless using catalog tables
    periods/                             each server's current settings
    shipments/                           delivery totals per server and target
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from querytrail.functions.clock import DAY
from querytrail.operators import own_settings
from querytrail.operators.joins import lookup
from querytrail.schema import BIGINT, EVENT_COLUMNS, STRING, TABLE_SCHEMAS, build_schema
from querytrail.session import cached, run_concurrently
from querytrail.settings import HTTP, NATIVE, Settings
from querytrail.sources.files import checkpoint
from querytrail.sources.http import TARGET_COLUMNS
from querytrail.sources.stored_table import Batch, StoredTable
from querytrail.streaming.admission import CaptureToggle, enabled_on_arrival
from querytrail.streaming.backlog import SERVER_LIMITS
from querytrail.streaming.delivery import Delivery
from querytrail.streaming.journal import SettingsSource
from querytrail.streaming.ledger import REJECTED, SKIPPED
from querytrail.streaming.sinks import RoutingArchiveSink

_SHIPMENT_KEY = ["source_id", "outcome", *TARGET_COLUMNS]
_TARGET_TABLE_KEY = ["transport", "address", "sink_database", "sink_table"]
_MAX_UTIME = 2**63 - 2


class CurrentSettings(StoredTable):
    """Stores each server's settings from the day of the latest batch onward.

    A companion table holds the changes that still apply and is updated incrementally from the
    change log. The full log is reprocessed only if a batch predates the stored range, or if a
    change arrives with an id below the highest one seen. The refresh runs before anything is sent,
    and never for a replayed batch: a late-arriving change must not reroute its rows to another sink.
    """

    def __init__(
        self, spark: SparkSession, path: str, read_changes: Callable[[], DataFrame]
    ):
        super().__init__(spark, path, own_settings.PERIOD_SCHEMA)
        self._standing = StoredTable(
            spark, f"{path}-changes", TABLE_SCHEMAS["setting_changes"]
        )
        self._read_changes = read_changes

    def route(self, rows: DataFrame, batch: Batch, defaults: dict) -> DataFrame:
        """Refresh the stored settings if needed, then apply ``route_by_source`` to the batch."""
        if not self.holds(batch):
            self._cover(rows, batch)
        return own_settings.route_by_source(
            rows, self.read(), defaults, self.properties()["few"]
        )

    def _cover(self, rows: DataFrame, batch: Batch) -> None:
        changes = self._read_changes()
        properties = self.properties()
        min_arrival_df = rows.selectExpr(f"coalesce(min(arrival_utime), {_MAX_UTIME})")
        fingerprint, [min_utime] = run_concurrently(
            self.spark, lambda: _change_log_fingerprint(changes), min_arrival_df.first
        )
        if properties.get("log") == fingerprint and properties["since"] <= min_utime:
            self.commit(batch=batch)
            return
        since = min_utime // DAY * DAY
        self._fold_in(changes, fingerprint, since)
        staged = self.stage(own_settings.setting_periods(self._standing.read(), since))
        new_properties = {
            "log": fingerprint,
            "since": since,
            "few": own_settings.can_broadcast_periods(self.scan(staged)),
        }
        self.commit(
            staged, self.folders(), batch, amend=lambda manifest: new_properties
        )

    def _fold_in(self, changes: DataFrame, log: list, since: int) -> None:
        changes_table = self._standing
        properties = self._standing.properties()
        changes = changes_table.own_columns(changes)
        if properties and properties["log"][0] and properties["since"] <= since:
            is_new = F.col("change_id") > properties["log"][1]
            if properties["log"][0] + changes.filter(is_new).count() == log[0]:
                changes = changes_table.read().union(changes.filter(is_new))
        staged = changes_table.stage(own_settings.standing_changes(changes, since))
        new_properties = {"log": log, "since": since}
        changes_table.commit(
            staged, changes_table.folders(), amend=lambda manifest: new_properties
        )


class FleetDelivery(Delivery):
    """Delivers each row using its server's settings as of the row's arrival time.

    ``read_changes`` returns the append-only log of setting changes. The service settings apply
    wherever a server has no override. A flush covers all servers, and is triggered by the service
    limits or as soon as any server's own batch size or flush interval is reached. Redelivery sends
    pending events to their server's latest target, regardless of transport. The ledger gets one
    row per batch, server and transport.
    """

    _has_one_route = False

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        settings: SettingsSource,
        read_changes: Callable[[], DataFrame],
        **options,
    ):
        super().__init__(spark, target, settings, **options)
        folder = None if options.get("catalog") else f"{target}/archive"
        self.columnar = RoutingArchiveSink(spark, folder, self.upkeep)
        self._read_changes = read_changes
        self._for_counts, self._for_flushes, self._for_redelivery = (
            CurrentSettings(spark, f"{target}/periods/{purpose}", read_changes)
            for purpose in ("counts", "flushes", "redelivery")
        )
        schema = build_schema(
            **dict.fromkeys(_SHIPMENT_KEY, STRING), events=BIGINT, query_bytes=BIGINT
        )
        self._shipments = StoredTable(spark, f"{target}/shipments", schema)

    def count_landed(self, rows: DataFrame, batch: Batch) -> None:
        defaults = _default_settings(self.settings(), self.settings.switches())
        routed_df = self._for_counts.route(
            rows, batch, defaults | dict.fromkeys(SERVER_LIMITS)
        )
        self.backlog.count(routed_df, batch)
        self.backlog.servers.enter(routed_df, batch)

    def shipments(self) -> DataFrame:
        """Sum delivered, redelivered and pending events and query bytes per server and target."""
        return _aggregate_shipments(
            self._shipments.read().union(
                _shipment_entries(self.pending.read(), "pending")
            )
        )

    def shipments_as_found(self, posted_df: DataFrame) -> DataFrame:
        """Return ``shipments`` with each target's actual ``table_events`` and ``table_bytes``.

        These totals cover all servers and are 0 for pending rows. They are read from the archives
        and from ``posted_df``: the events stored by the endpoints, each with its ``request_key``.
        """
        native_targets_df = (
            self._shipments.read()
            .filter(F.col("transport") == NATIVE)
            .select(_TARGET_TABLE_KEY)
        )
        archive_dfs = [
            self.columnar.archive_at(target[1:])
            .read()
            .select(*map(F.lit, target), "query")
            for target in native_targets_df.distinct().collect()
        ]
        requests_df = (
            self.http.receipts().filter("ok").select("request_key", *_TARGET_TABLE_KEY)
        )
        http_events_df = posted_df.join(requests_df, "request_key").select(
            *_TARGET_TABLE_KEY, "query"
        )
        table_totals_df = (
            reduce(DataFrame.union, archive_dfs, http_events_df)
            .groupBy(_TARGET_TABLE_KEY)
            .agg(
                F.count("*").alias("table_events"),
                F.sum(F.octet_length("query")).alias("table_bytes"),
            )
        )
        joined_df = lookup(
            self.shipments(),
            checkpoint(table_totals_df),
            _TARGET_TABLE_KEY,
            spread_by="source_id",
        )
        size_exprs = [
            f"if(outcome = 'pending', 0, coalesce({name}, 0)) AS {name}"
            for name in ("table_events", "table_bytes")
        ]
        return joined_df.selectExpr(
            *_SHIPMENT_KEY, "events", "query_bytes", *size_exprs
        )

    def verify_shipments(self) -> None:
        """Reconcile shipment totals with the event and byte counts of each archive in the target
        folder and with the line counts in the HTTP receipts. Raise on any mismatch."""
        agg_exprs = [F.sum(name).alias(name) for name in ("events", "query_bytes")]
        shipments_df = self._shipments.read()
        is_http = F.col("transport") == HTTP
        native_by_target = shipments_df.filter(~is_http).groupBy(_TARGET_TABLE_KEY[1:])
        expected = {
            row[:3]: row[3:] for row in native_by_target.agg(*agg_exprs).collect()
        }
        expected[HTTP] = shipments_df.filter(is_http).agg(F.sum("events")).first()[:]
        count_dfs = {
            target_key: archive.read().selectExpr(
                "count(*)", "sum(octet_length(query))"
            )
            for target_key, archive in self.columnar.archives().items()
        }
        count_dfs[HTTP] = self.http.receipts().filter("ok").agg(F.sum("lines"))
        actual = dict(
            zip(
                count_dfs,
                run_concurrently(self.spark, *[df.first for df in count_dfs.values()]),
            )
        )
        for target in expected.keys() | actual.keys():
            actual_totals = actual.get(target)
            expected_totals = expected.get(target, (0, None))
            if actual_totals != expected_totals:
                raise RuntimeError(
                    f"{target} holds {actual_totals} instead of {expected_totals}"
                )

    def _route(
        self,
        rows: DataFrame,
        batch: Batch,
        settings: Settings,
        switches: list[CaptureToggle],
        kept: ExitStack,
    ) -> DataFrame:
        batch_key = F.concat_ws("/", F.lit(batch.key), "transport", "source_id")
        routed_df = self._for_flushes.route(
            rows, batch, _default_settings(settings, switches)
        )
        return routed_df.withColumns(
            {"batch_key": batch_key, "server": F.col("source_id")}
        )

    def _held(self, rows: DataFrame, kept: ExitStack) -> DataFrame:
        sort_key = F.when(F.col("fate") == SKIPPED, -4).when(
            F.col("fate") == REJECTED, -3
        )
        # Only the writes need these columns. Pack them in a struct so the cache skips encoding them.
        payload_columns = [
            name for name in rows.columns if name in EVENT_COLUMNS and name != "query"
        ]
        packed_df = rows.withColumn("bulk", F.struct(*payload_columns)).drop(
            *payload_columns
        )
        cached_df = kept.enter_context(
            cached(packed_df.sortWithinPartitions(sort_key.otherwise(_write_group())))
        )
        return cached_df.select("*", "bulk.*").drop("bulk")

    def _reroute(
        self, events: DataFrame, batch: Batch, settings: Settings, kept: ExitStack
    ) -> DataFrame:
        lookup_columns = {
            "source_id": F.col("server"),
            "arrival_utime": F.lit(_MAX_UTIME),
        }
        rows = events.drop(*TARGET_COLUMNS).withColumns(lookup_columns)
        routed_df = self._for_redelivery.route(rows, batch, asdict(settings))
        return kept.enter_context(
            cached(routed_df.sortWithinPartitions(_write_group()))
        )

    def _deliver(
        self,
        events: DataFrame,
        routes: list[Row],
        batch: Batch,
        settings: Settings,
        outcome: str,
    ) -> None:
        super()._deliver(events, routes, batch, settings, outcome)
        entries_df = _shipment_entries(events, outcome)
        if self.pending.holds(batch):
            entries_df = entries_df.union(
                _shipment_entries(self.pending.read_batch(batch), outcome, sign=-1)
            )
        self._shipments.append(_aggregate_shipments(entries_df), batch)

    def _with_credentials(self, events: DataFrame) -> DataFrame:
        passwords_df = own_settings.get_sink_passwords(self._read_changes())
        return lookup(events, passwords_df, ["password_change"], spread_by="event_time")

    def _tidy(self, batch: Batch) -> None:
        super()._tidy(batch)
        self._shipments.compact(_aggregate_shipments)


def _write_group() -> Column:
    """Return a sort key that groups events by write, so each write can prune other cached blocks."""
    sort_key = F.when(F.col("address") == "", -2).when(F.col("transport") == HTTP, -1)
    return sort_key.otherwise(F.col("compression"))


def _change_log_fingerprint(changes: DataFrame) -> list:
    return list(changes.selectExpr("count(*)", "max(change_id)").first())


def _default_settings(settings: Settings, switches: list[CaptureToggle]) -> dict:
    return asdict(settings) | {"enabled": enabled_on_arrival(switches)}


def _shipment_entries(events: DataFrame, outcome: str, sign: int = 1) -> DataFrame:
    query_bytes = F.octet_length("query") * sign
    entries_df = events.select(
        "server", F.lit(outcome), *TARGET_COLUMNS, F.lit(sign), query_bytes
    )
    return entries_df.toDF(*_SHIPMENT_KEY, "events", "query_bytes")


def _aggregate_shipments(items: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in ("events", "query_bytes")]
    return items.groupBy(*_SHIPMENT_KEY).agg(*agg_exprs).filter("events > 0")
