"""Seeded random input tables that exercise the edge cases allowed by their data contracts.

Values come from small pools, so ties and exact boundary values are common, and the data is skewed
towards one server, connection and statement digest. All text, passwords and corrupted lines are
synthetic.
"""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from querytrail.functions.clock import DAY, HOUR, MINUTE, SECOND
from querytrail.schema import INTEGER_COLUMNS, SESSION_COUNTERS
from tests.builders import COLUMN_DEFAULTS, arrow_table, at

FRAGMENTS = [
    *[
        "SELECT ",
        "with ",
        "Insert",
        " JOIN\nt WHERE ",
        "t1",
        "$x",
        "é",
        "€",
        "🙂",
        "ſ",
        "ﬀ",
    ],
    *[
        "'",
        "''",
        '"',
        "`",
        "\\",
        "\\b",
        "\\u001F",
        "/*",
        "*/",
        "#",
        "-- ",
        "--",
        "(",
        "%",
        "_",
    ],
    *[
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x0c",
        "\x08",
        "\x00",
        "\x1f",
        "\x7f",
        " ",
        "\xa0",
    ],
    *[
        "1",
        "0x1F",
        "12.",
        ".5",
        "1.5e-3",
        "7E+2",
        "e",
        "<=",
        "<>",
        "!=",
        "=",
        ">",
        "-",
        ".",
    ],
    *[
        "IDENTIFIED BY ",
        " identified\nwith a_1 by",
        " PASSWORD=",
        "password = ",
        "'pw'",
        '"p"',
    ],
    *[
        "<secret>",
        "canary_marker",
        "canary\nmarker",
        "canary🙂marker",
        "route='",
        "route='pay'",
    ],
]
SHAPES = [
    "",
    "SELECT * FROM `a` WHERE `id` = ?",
    "SELECT * FROM `a` JOIN `x` . `b` ON ? JOIN `a`",
    "UPDATE `c` JOIN `é` SET `n` = ?",
    "SELECT ? FOR UPDATE `d` FROM `` from `e`",
    "INSERT INTO `f` SELECT * FROM `g` JOIN `f`",
    "INSERT INTO `g` SELECT * FROM `x` . `h`",
    "INSERT INTO `x` . `h` SELECT * FROM `f`",
    "INSERT INTO `i` SELECT * FROM `f` . ``",
]
COMMANDS = [
    "SELECT",
    "SELECT",
    "INSERT",
    "UPDATE",
    "REPLACE",
    "COMMIT",
    "ROLLBACK",
    "select",
    "",
]
DURATIONS = [0.0, 0.000001, 0.001024, 0.25, 0.999999, 1.0, 2.0, 3.0, 5.0, 60.0]
SOURCES = ["hot", "hot", "hot", "Hot", "é/1", ""]
SETTING_VALUES = {
    "enabled": ["ON", "on", "oN", "ON", "OFF", "Off", "oﬀ", "ON\n", " ON", "1", None],
    "transport": ["http", "http", "native", "HTTP", "", None],
    "sink_url": ["http://a.example:8123", "http://b.example", "", None],
    "sink_host": ["store", "store", "", None],
    "sink_password": ["made-up", "", None],
    "statement_max_bytes": [
        "0",
        "5",
        "007",
        "0" * 30 + "9",
        "1048577",
        "9" * 30,
        "-1",
        "٣",
        "4\n",
    ],
    "batch_max": ["0", "1", "1000000", "1000001", "+5", "", None],
    "Enabled": ["ON"],
}
TARGET_VALUES = {
    "sink_database": ["", "_odd/é 1%+"],
    "sink_table": ["..", None],
    "sink_user": ["", "Shipper"],
    "compression": ["2", "3"],
}
LIKE_PATTERNS = [
    *["%", "", "_", "%🙂_%", "_🙂%", "%.%(%", "%\n%"],
    *["%\\%%", "%\\_%", "%\\\\%", "%\\b%", "%\\"],
]

FEED_START = at("2025-04-13 23:58")
ARCHIVE_STARTS = [
    at("2025-01-05 23:59:58"),
    at("2025-01-07 10:00"),
    at("2025-01-14 11:59:59"),
    at("2025-01-20 06:29:59"),
    at("2025-02-19 06:00"),
    at("2025-03-23 23:59:59"),
    at("2025-03-31 17:59:59"),
    at("2025-04-12 23:59:58"),
]


def random_text(rng: Random, max_fragments: int = 8) -> str:
    """Concatenate random fragments that are hard to tokenize, escape or truncate."""
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


def _random_event(rng: Random) -> dict:
    choose = rng.choice
    return {
        **{name: choose([0, 0, 0, 1, 11, 2**16 - 1]) for name in INTEGER_COLUMNS},
        "user": choose(["app", "app", "App", "", "#o'\t"]),
        "client_ip": choose(["192.0.2.1"] * 12 + ["", f"2001:db8::{rng.randrange(6)}"]),
        "schema": choose(["x", "x", "x", "X", "", "🙂"]),
        "sql_command": choose(COMMANDS),
        "connection_id": choose([7] * 8 + [2**40, rng.randrange(9)]),
        "port": 3306,
        "status": choose([0] * 8 + [1205, 1213, 1064]),
        "sqlstate": choose(["", "HY000"]),
        "error_message": choose(["", "row 12, key 3", "row 7, key ٣", "a\nb"]),
        "query_time_secs": choose(DURATIONS * 5 + [3600.0, 7200.000001]),
        "lock_time_secs": choose(DURATIONS),
        "digest_text": choose(SHAPES),
        "digest_hash": choose(["a" * 64] * 30 + ["", "", "🙂", "ﬀ", *"bcdefghijklm"]),
        "query": choose(
            ["SELECT 1", "SELECT 1", "", random_text(rng), random_text(rng)]
        ),
        "in_transaction": rng.random() < 0.5,
        "no_index_used": rng.random() < 0.5,
        "no_good_index_used": rng.random() < 0.1,
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 10)
    )
    return rng.sample(rows, len(rows))


def _random_archive(rng: Random) -> list[dict]:
    offsets = [
        0,
        400_000,
        *range(SECOND, 9 * SECOND, SECOND),
        68 * SECOND,
        128 * SECOND + 1,
    ]
    rows = [
        _random_event(rng)
        | {"event_time": rng.choice(ARCHIVE_STARTS) + rng.choice(offsets)}
        for _ in range(900)
    ]
    incident = {"event_time": ARCHIVE_STARTS[1] + 168 * HOUR, "status": 1064}
    return _with_duplicates(
        rng, rows + [_random_event(rng) | incident for _ in range(12)]
    )


def _random_envelopes(rng: Random, count: int) -> list[dict]:
    """Generate envelopes with large sequence number gaps and out-of-order arrival times."""
    seqs = rng.sample([*range(-5, count), *range(2**40, 2**62, 2**54)], count)
    offset_secs = [*range(4), *range(115, 131), 420, 720, 1021, DAY // SECOND]
    return [
        {
            "source_id": rng.choice(SOURCES),
            "seq": seq,
            "arrival_utime": FEED_START
            + rng.choice([0] * 4 + offset_secs) * SECOND
            + rng.choice([0, 0, 1, SECOND - 1]),
        }
        for seq in seqs
    ]


def _feed(rng: Random) -> list[dict]:
    rows = []
    for envelope in _random_envelopes(rng, 700):
        delay = rng.choice([0, 0, 0, SECOND, 5 * MINUTE, -SECOND])
        event = _random_event(rng) | {
            "query_start_utime": envelope["arrival_utime"] - delay
        }
        if rng.random() < 0.2:
            unsigned_col = rng.choice(["status", "status", "port", *INTEGER_COLUMNS])
            event[unsigned_col] = rng.choice(
                [-1, 1205 - 2**16, 2**16, 2**16 + 1213, 2**32 + 5]
            )
        if rng.random() < 0.03:
            event["query_start_utime"] = rng.choice([-1, -(2**63), 0])
        if rng.random() < 0.03:
            event["query_time_secs"] = 7200.000002
            event["query"] = "x" * rng.randint(4080, 4096) + "🙂€canary_marker"
        nulls = dict.fromkeys(rng.sample(list(event), rng.choice([0, 0, 1, 12])))
        rows.append(envelope | event | nulls)
    return _with_duplicates(rng, rows)


def _random_session_totals(rng: Random) -> list[dict]:
    rows = [
        envelope
        | {"connection_id": rng.choice([1, 1, 1, rng.randrange(20)])}
        | {name: rng.choice([None, 0, 5, 5, 9, 2**40]) for name in SESSION_COUNTERS}
        for envelope in _random_envelopes(rng, 300)
    ]
    return _with_duplicates(rng, rows)


def _random_setting_changes(rng: Random) -> list[dict]:
    rows = []
    for change_id, envelope in zip(
        rng.sample(range(300), 300), _random_envelopes(rng, 300)
    ):
        name = rng.choice(["enabled", *SETTING_VALUES])
        rows.append(
            {
                "change_id": change_id,
                "source_id": rng.choice([*SOURCES[:-1], "idle"]),
                "changed_utime": envelope["arrival_utime"],
                "setting_name": name,
                "setting_value": rng.choice(SETTING_VALUES[name]),
            }
        )
    return [
        *rows,
        rows[0] | {"change_id": -1, "source_id": "typo", "setting_name": "nabled"},
    ]


def _random_target_changes(rng: Random) -> list[dict]:
    return [
        {
            "change_id": change_id,
            "source_id": envelope["source_id"],
            "changed_utime": envelope["arrival_utime"],
            "setting_name": (name := rng.choice(list(TARGET_VALUES))),
            "setting_value": rng.choice(TARGET_VALUES[name]),
        }
        for change_id, envelope in enumerate(_random_envelopes(rng, 24), start=1_000)
    ]


def _random_table_indexes(rng: Random) -> list[dict]:
    return [
        {
            "index_id": index_id,
            "schema": rng.choice(["x", "x", "X", "", "unused"]),
            "table_name": rng.choice(["a", "a", "b", "c", "f"]),
            "index_name": f"index {index_id % 7}",
            "column_names": rng.choices(["id", "a", "n", "Id"], k=rng.randint(1, 3)),
            "is_unique": rng.random() < 0.2,
        }
        for index_id in rng.sample(range(1_000), 150)
    ]


def _random_flush_log(rng: Random) -> list[dict]:
    keys = [
        (f"{prefix}{n}", attempt)
        for prefix in "a🙂ﬀ"
        for n in range(30)
        for attempt in (1, 2, 5)
    ]
    rows = [
        {
            "batch_key": batch_key,
            "attempt": attempt,
            "source_id": envelope["source_id"],
            "transport": rng.choice(["native", "http"]),
            **{
                n: rng.randrange(4)
                for n in ("captured", "archived", "dropped", "pending")
            },
            "ok": rng.random() < 0.4,
            "error": rng.choice([None, "", "refused", "timeout"]),
            "flush_utime": envelope["arrival_utime"],
        }
        for (batch_key, attempt), envelope in zip(
            rng.sample(keys, 150), _random_envelopes(rng, 150)
        )
    ]
    return _with_duplicates(rng, rows)


def _random_status_samples(rng: Random) -> list[dict]:
    names = [
        "events_captured",
        "flush_errors",
        "queue_depth",
        "last_flush_utime",
        "Queue_depth",
    ]
    rows = []
    for source in sorted(set(SOURCES)):
        for utime in range(FEED_START, FEED_START + 30 * MINUTE, MINUTE):
            for name in rng.sample(names, 4):
                valid_values = [
                    "0",
                    "3",
                    "007",
                    str(utime - MINUTE),
                    str(utime - MINUTE - 1),
                ] * 3
                value = rng.choice([*valid_values, None, "", "-1", "5\n", "1" * 19])
                poll = {"source_id": source, "sampled_at": utime}
                rows.append(poll | {"variable_name": name, "variable_value": value})
    return _with_duplicates(rng, rows)


def random_line(rng: Random, event: dict) -> str:
    """Serialize an event as a JSON line, randomly injecting edge-case values and corruption."""
    members = [
        f"{json.dumps(name)}:{json.dumps(+value if isinstance(value, bool) else value)}"
        for name, value in event.items()
        if rng.random() < 0.98
    ]
    keys = [
        *map(json.dumps, ["event_time", "Status", "extra", "", *COLUMN_DEFAULTS]),
        '"\\u0075ser"',
    ]
    edge_case_values = [
        *[
            "null",
            "true",
            "0",
            "1",
            "2",
            "-0",
            "-1",
            "1.0",
            "1e2",
            "1e999",
            "01",
            "+1",
            ".5",
        ],
        *[
            str(2**63 - 1),
            str(2**63),
            str(2**32 + 5),
            "4102444800000000",
            "-0.0",
            "0.1234567",
        ],
        *[
            '"1"',
            '""',
            '":1"',
            '"a\\"b:1"',
            '"\\x"',
            '"\t"',
            "'a'",
            '"end"',
            '"\\ud83d\\ude42é"',
        ],
        *[
            "[]",
            '["a", ":1"]',
            '{"status":"x","a":{"b":[1]}}',
            "[1,]",
            "{",
            "1d",
            "NaN",
        ],
    ]
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        space = rng.choice(["", "", " ", "\t", "\r"])
        member = (
            f"{space}{rng.choice(keys)}{space}:{space}{rng.choice(edge_case_values)}"
        )
        members.insert(rng.choice([0, len(members)]), member)
    line = "{" + ",".join(members) + "}"
    mutated_lines = [
        *[
            f" {line}\r",
            line[: rng.randrange(len(line))],
            line + line,
            f"{line},{line}",
        ],
        *[
            f"[{line}]",
            line + "]}",
            line + ',{"query":"end"}]}',
            line + " x",
            "﻿" + line,
        ],
        *["", " \r", "null", "12", '"text"', "{}", line[:-1] + ",}"],
        *[f'{line}],"list":[{line}', f'{line}],"broken":[{line}'],
    ]
    return rng.choice(mutated_lines) if rng.random() < 0.25 else line


def _random_http_posts(rng: Random, archive: list[dict]) -> list[dict]:
    events = archive[:40] + [
        row | {"event_time": row["event_time"] + DAY} for row in archive[:9]
    ]
    bodies = [
        "\n".join(random_line(rng, event) for event in rng.choices(events, k=8))
        + rng.choice(["", "\n", "\n\n"])
        for _ in range(40)
    ]
    return [
        {
            "request_id": request_id,
            "source_id": rng.choice(["hot", "hot", "", None]),
            "received_at": FEED_START + rng.randrange(5),
            "body": rng.choice([*bodies, *bodies[:1] * 20, "", None, "\n"]),
        }
        for request_id in rng.sample(range(1_000), 120)
    ]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Generate all input tables and write them to ``output_dir`` as Parquet files."""
    rng = Random(seed)
    archive = _random_archive(rng)
    tables = {
        "statement_archive": archive,
        "statement_feed": _feed(rng),
        "session_totals": _random_session_totals(rng),
        "setting_changes": _random_setting_changes(rng),
        "flush_log": _random_flush_log(rng),
        "status_samples": _random_status_samples(rng),
        "http_posts": _random_http_posts(rng, archive),
        "marker_patterns": [
            {"pattern_id": pattern_id, "like_pattern": pattern}
            for pattern_id, pattern in enumerate([*LIKE_PATTERNS, LIKE_PATTERNS[0]])
        ],
    }
    tables["setting_changes"] += _random_target_changes(rng)
    tables["table_indexes"] = _random_table_indexes(rng)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
