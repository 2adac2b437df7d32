"""Compare index proposals with a token-based reference implementation."""

from collections import Counter

import pytest

from querytrail.plans import analysis
from querytrail.reports.index_proposals import propose_indexes
from tests.builders import event_row, make_events_df, frame, read_rows

FLAGS = [
    "no_index_used",
    "no_good_index_used",
    "select_full_join",
    "select_range_check",
]


def get_index_candidates(schema, digest_text):
    """Yield (schema, table, equality columns, index columns) for each table reference.

    Assumes that identifiers in the digest text contain no spaces.
    """
    tokens = [
        "",
        *digest_text.replace("` . `", "`.`").replace("ORDER BY", "ORDER_BY").split(" "),
        "",
    ]
    predicate_start = next(
        pos for pos, token in enumerate([*tokens, "ON"]) if token in ("WHERE", "ON")
    )
    table_refs, column_refs = {}, []
    for pos, token in enumerate(tokens):
        if len(token) < 3 or not token[0] == token[-1] == "`":
            continue
        names = token[1:-1].split("`.`")
        if tokens[pos - 1] in ("FROM", "JOIN", "INTO") or tokens[:pos] == [
            "",
            "UPDATE",
        ]:
            table_refs[pos] = [schema, *names][-2:]
        elif pos - 1 in table_refs:
            table_refs[pos - 1] += names
        else:
            column_refs.append((pos, names))

    def resolve_table_ref(column_pos, names):
        matches = [
            pos
            for pos, ref in table_refs.items()
            if len(names) == 1 or names[-2] in ref[1:]
        ]
        preceding = [pos for pos in matches if pos < column_pos]
        return max(
            preceding, default=matches[0] if matches and len(names) > 1 else None
        )

    for table_pos, (table_schema, table, *_) in table_refs.items():
        columns = [
            (pos, names[-1])
            for pos, names in column_refs
            if resolve_table_ref(pos, names) == table_pos
        ]
        predicates = [
            (tokens[pos - 1], name, tokens[pos + 1])
            for pos, name in columns
            if pos > predicate_start
        ]
        equality_cols = {
            name
            for left, name, right in predicates
            if left == "=" or right in ("=", "IN")
        }
        trailing_cols = [
            name
            for _, name, right in predicates
            if right in ("<", "<=", ">", ">=", "BETWEEN")
        ]
        trailing_cols += [
            name for pos, name in columns if tokens[pos - 1] == "ORDER_BY"
        ]
        yield table_schema, table, equality_cols, list(
            dict.fromkeys(sorted(equality_cols) + trailing_cols[:1])
        )


def test_proposals_match_reference_on_sample_data(spark, sample_dir):
    indexes = read_rows(sample_dir, "table_indexes")
    statement_counts = Counter()
    reads = Counter()

    def is_index_missing(schema, table, equality_cols, columns):
        table_indexes = [
            row
            for row in indexes
            if (row["schema"], row["table_name"]) == (schema, table)
        ]
        prefixes = [row["column_names"][: len(columns)] for row in table_indexes]
        unique_keys = [
            set(row["column_names"]) for row in table_indexes if row["is_unique"]
        ]
        return (
            table_indexes
            and columns not in prefixes
            and not any(key <= equality_cols for key in unique_keys)
        )

    for row in read_rows(sample_dir, "statement_archive"):
        if row["status"] == 0 and any(row[flag] for flag in FLAGS):
            candidates = get_index_candidates(row["schema"], row["digest_text"])
            for key in {
                (*index[:2], ",".join(index[3]))
                for index in candidates
                if is_index_missing(*index)
            }:
                statement_counts[key] += 1
                reads[key] += row["read_rnd_next"]
    expected = [
        (
            *key,
            count,
            reads[key],
            1
            + sum(other[0] == key[0] and reads[other] > reads[key] for other in reads),
        )
        for key, count in statement_counts.items()
    ]
    assert (
        sorted(analysis.recommend_indexes(spark, sample_dir).collect())
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_aliases_operators_and_existing_indexes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("querytrail.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    cases = {
        "WHERE `é` = ? AND `z` IN (...) AND `r` >= ? AND `q` < ? ORDER BY `o`": [
            "z,é,r"
        ],
        "WHERE ? = `k` AND `n` NOT IN (...) AND `m` != ? AND `l` <=> ? ORDER BY `o` , `p`": [
            "k,o"
        ],
        "`x` JOIN `s` . `t` `y` ON `x` . `up` = `y` . `down` AND `gone` . `c` = ?": [
            "up",
            "down",
        ],
        "WHERE `twice` IN ( SELECT ? FROM `t` WHERE `twice` = ? AND `twice` > ? )": [
            "twice"
        ],
        "WHERE `b` = ? AND `a` > ?": ["b,a"],
        "WHERE `a` = ?": [],
        "WHERE `id` = ? AND `other` = ?": [],
        "JOIN `unlisted` WHERE `c` = ?": [],
    }
    scan_fields = {"schema": "s", "select_range_check": 1, "read_rnd_next": 5}
    events = [
        event_row(digest_text=f"SELECT * FROM `t` {clauses}", **scan_fields)
        for clauses in cases
    ]
    table = {"schema": "s", "table_name": "t"}
    indexes = [
        table | {"column_names": columns, "is_unique": True}
        for columns in (["id"], ["a", "b"])
    ]
    proposals_df = propose_indexes(
        make_events_df(spark, events), frame(spark, "table_indexes", indexes)
    )
    expected = [
        ("s", "t", columns, 1, 5, 1)
        for proposals in cases.values()
        for columns in proposals
    ]
    assert sorted(proposals_df.collect()) == sorted(expected)
