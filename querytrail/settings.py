"""The 15 capture settings, with their defaults and ranges."""

import json
import logging
import re
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path

logger = logging.getLogger(__name__)

NATIVE = "native"
HTTP = "http"

DEFAULT_DATABASE = "default"
DEFAULT_TABLE = "events_raw"
IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# Matches a URL through the end of an embedded password. Group 1 captures the text before it.
URL_PASSWORD_PATTERN = r"\A((?:[^/?#@]*//)?+[^/?#:]*):[^/?#]*(?=@)"

# Inclusive (min, max) bounds for each integer setting.
SETTING_RANGES = {
    "sink_port": (1, 65_535),
    "compression": (0, 2),
    "http_timeout_secs": (1, 300),
    "queue_capacity": (1_000, 100_000_000),
    "batch_max": (1, 1_000_000),
    "flush_interval_ms": (10, 3_600_000),
    "statement_max_bytes": (0, 1_048_576),
}


def check_range(name: str, value: int) -> int:
    """Return the setting's value, raising ValueError unless it is an integer within range."""
    low, high = SETTING_RANGES[name]
    if type(value) is not int or not low <= value <= high:
        raise ValueError(
            f"{name} must be an integer from {low} to {high}, not {value!r}"
        )
    return value


def resolve_target_names(database: str, table: str) -> tuple[str, str]:
    """Validate and return the database and table names, using the defaults for empty ones."""
    names = (database or DEFAULT_DATABASE, table or DEFAULT_TABLE)
    for name in names:
        if not IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(f"not a valid database or table name: {name!r}")
    return names


@dataclass(frozen=True)
class Settings:
    """Event capture and sink configuration. Values are validated on construction."""

    enabled: bool = False
    transport: str = NATIVE
    sink_database: str = DEFAULT_DATABASE
    sink_table: str = DEFAULT_TABLE
    sink_user: str = "default"
    sink_password: str = field(default="", repr=False)
    sink_host: str = "localhost"
    sink_port: int = 9000
    compression: int = 1
    sink_url: str = ""
    http_timeout_secs: int = 10
    queue_capacity: int = 100_000
    batch_max: int = 10_000
    flush_interval_ms: int = 1_000
    statement_max_bytes: int = 4_096

    def __post_init__(self):
        if not isinstance(self.enabled, bool):
            raise ValueError(f"enabled must be on or off, not {self.enabled!r}")
        if self.transport not in (NATIVE, HTTP):
            raise ValueError(
                f"transport must be {NATIVE!r} or {HTTP!r}, not {self.transport!r}"
            )
        for name in ("sink_user", "sink_password", "sink_host", "sink_url"):
            if not isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be text")
        if re.match(URL_PASSWORD_PATTERN, self.sink_url):
            raise ValueError(
                "sink_url is recorded and must hold no password; use sink_password"
            )
        for name in SETTING_RANGES:
            check_range(name, getattr(self, name))
        resolve_target_names(self.sink_database, self.sink_table)


def parse_setting(name: str, text: str) -> bool | int | str:
    """Parse a setting from operator input: ON or OFF, an integer, or plain text."""
    if name == "enabled" and text.lower() in ("on", "off"):
        return text.lower() == "on"
    return (
        int(text)
        if name in SETTING_RANGES and text.isascii() and text.isdigit()
        else text
    )


def format_setting(value: bool | int | str) -> str:
    """Format a setting value as text; the inverse of ``parse_setting``."""
    return ("OFF", "ON")[value] if isinstance(value, bool) else str(value)


class SettingsFile:
    """Settings reloaded from a JSON file that may be edited while a job runs.

    The file must be valid at startup. Later invalid edits are ignored with a warning, and the
    last valid settings stay active. ``edited_at`` is the modification time of that version.
    """

    def __init__(self, path: str):
        self._path = Path(path)
        self._in_force, self._problem = self._read(), ""

    def __call__(self) -> Settings:
        try:
            self._in_force, self._problem = self._read(), ""
        except (OSError, TypeError, ValueError) as error:
            if str(error) != self._problem:
                logger.warning("ignoring the edit of %s: %s", self._path, error)
            self._problem = str(error)
        return self._in_force

    def _read(self) -> Settings:
        settings = Settings(**json.loads(self._path.read_text(encoding="utf-8")))
        self.edited_at = datetime.fromtimestamp(self._path.stat().st_mtime, UTC)
        return settings
