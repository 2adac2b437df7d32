"""A service's settings and their timestamped change log.

Each change is persisted immediately by the process that makes it, regardless of whether the
service is running or when it next flushes.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from querytrail.functions.clock import MINUTE, now_utime, to_utime
from querytrail.settings import Settings, SettingsFile, format_setting
from querytrail.sources.records import VersionedRecord
from querytrail.streaming.admission import CaptureToggle

logger = logging.getLogger(__name__)

SettingsSource = Settings | Callable[[], Settings] | None

_CHANGE_SCHEMA = pa.schema(
    {
        "change_id": pa.int64(),
        "changed_utime": pa.int64(),
        "setting_name": pa.string(),
        "setting_value": pa.string(),
    }
)


class SettingsJournal:
    """Settings persisted in a folder. Calling the journal returns the current settings.

    Use ``set`` to record a change with an exact timestamp. An optional ``source`` provides the
    initial values, which apply retroactively, and the password, which is never stored. A source
    value that differs from the one it previously returned is also recorded as a change:

    - Static ``Settings`` take effect when a service first uses them.
    - A ``SettingsFile`` takes effect at its modification time, and a callable when it is polled.
    - If that timestamp may be later than the actual change, enabling capture is backdated to when
      it was last seen disabled. This favors capturing extra events over losing any.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: SettingsSource = None,
        clock: Callable[[], int] = now_utime,
    ):
        self._spark = spark
        self._source = source
        self._clock = clock
        # ``given`` is the source's latest snapshot; ``held`` lists two times it was observed.
        self._record = VersionedRecord(
            spark, folder, first=None, changes=[], given=None, held=[]
        )
        self._last_given: Settings | None = None
        self._last_look: list[int] = []
        self._password = Settings.sink_password

    def __call__(self) -> Settings:
        with self._record.lock:
            self._follow_source()
            return Settings(
                **_in_force(self._record.read()), sink_password=self._password
            )

    def set(self, **values) -> Settings:
        """Update settings, effective immediately. If any value is invalid, nothing changes.

        A new ``sink_password`` applies to this instance only.
        """
        if unknown := values.keys() - asdict(Settings()).keys():
            raise ValueError(f"no such setting: {', '.join(sorted(unknown))}")
        with self._record.lock:
            settings = replace(self(), **values)
            self._password = settings.sink_password
            self._record.update(lambda old: _with_changes(old, values, self._clock()))
        return settings

    def switches(self) -> list[CaptureToggle]:
        """Return the initial value of ``enabled`` and every later toggle, with timestamps."""
        record = self._record.read()
        toggles = [
            (utime, value)
            for utime, name, value in record["changes"]
            if name == "enabled"
        ]
        return [(0, _initial_settings(record)["enabled"]), *toggles]

    def changes(self) -> DataFrame:
        """Return every change with its effective time, in the fleet change log format."""
        entries = enumerate(self._record.read()["changes"])
        rows = [
            (index, utime, name, format_setting(value))
            for index, (utime, name, value) in entries
        ]
        table = pa.Table.from_pylist(
            [dict(zip(_CHANGE_SCHEMA.names, row)) for row in rows], _CHANGE_SCHEMA
        )
        return self._spark.createDataFrame(table)

    def _follow_source(self) -> None:
        if self._source is None:
            return
        now = self._clock()
        is_static = isinstance(self._source, Settings)
        snapshot = self._source if is_static else self._source()
        if snapshot != self._last_given:
            self._record.update(
                lambda old: self._with_given(old, _serialize_settings(snapshot), now)
            )
            if snapshot.sink_password != (self._last_given or Settings()).sink_password:
                self._password = snapshot.sink_password
        is_stale = not self._last_look or now - self._record.read()["held"][1] > MINUTE
        if is_stale and not is_static and not snapshot.enabled:
            self._record.update(lambda old: {"held": [old["held"][0], now]})
        self._last_given, self._last_look = snapshot, [now]

    def _with_given(self, record: dict, snapshot: dict, now: int) -> dict:
        is_file = isinstance(self._source, SettingsFile)
        changed_at = to_utime(self._source.edited_at) if is_file else now
        source_state = {"given": snapshot, "held": [changed_at, changed_at]}
        if record["first"] is None:
            return source_state | {"first": snapshot}
        previous = record["given"] or _serialize_settings(Settings())
        updates = {
            name: value for name, value in snapshot.items() if value != previous[name]
        }
        has_exact_time = isinstance(self._source, Settings) or (
            is_file and len(updates) == 1
        )
        if updates.get("enabled") and not has_exact_time:
            poll_times = [
                utime
                for utime in record["held"] + self._last_look
                if utime <= changed_at
            ]
            record = record | _with_changes(
                record, {"enabled": True}, max(poll_times, default=changed_at)
            )
            logger.info(
                "capture was found switched on; it counts from when it was last seen off"
            )
        return _with_changes(record, updates, changed_at) | (
            source_state if snapshot != record["given"] else {}
        )


def _serialize_settings(settings: Settings) -> dict:
    return {
        name: value
        for name, value in asdict(settings).items()
        if name != "sink_password"
    }


def _initial_settings(record: dict) -> dict:
    return record["first"] or _serialize_settings(Settings())


def _in_force(record: dict) -> dict:
    return _initial_settings(record) | {
        name: value for _, name, value in record["changes"]
    }


def _with_changes(record: dict, values: dict, utime: int) -> dict:
    """Return the journal with changed values appended, keeping timestamps non-decreasing."""
    current = _in_force(record)
    changes = record["changes"]
    utime = max(utime, changes[-1][0]) if changes else utime
    new_changes = [
        (utime, name, value)
        for name, value in values.items()
        if value != current.get(name, value)
    ]
    return {"first": _initial_settings(record), "changes": changes + new_changes}
