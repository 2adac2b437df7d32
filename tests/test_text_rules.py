"""Tests for digests, command classes, masking, truncation and LIKE. All passwords are made up."""

import hashlib
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from querytrail.functions import statements
from querytrail.functions.text import matches_like, utf8_prefix
from querytrail.plans import capture
from tests import brute_force
from tests.awkward import random_text
from tests.builders import as_dicts, make_df_from_columns, read_rows


def apply(spark, column_fn, texts):
    rows = (
        make_df_from_columns(spark, text=list(texts))
        .select("text", column_fn(F.col("text")))
        .collect()
    )
    return dict(rows)


def test_digest_examples(spark):
    expected = {
        "SELECT 'a' AS marker": "SELECT ? AS marker",
        "SELECT '/* x */', c1 FROM t2 /* it's */": "SELECT ? , c1 FROM t2",
        "SELECT 'it''s', 1.5e3, 0xFF": "SELECT ? , ? , ?",
        "SELECT 'cut off": "SELECT ?",
        "a<=1--2 -- gone\n#too\n`b'#`": "a <= ? - - ? `b'#`",
        "1.5abc 7e 12. t.5": "? . 5abc 7e ? t ?",
        "/*/ never closed": "",
    }
    assert apply(spark, statements.digest_text, expected) == expected


def test_digest_matches_reference_scanner_on_fuzzed_text(spark):
    rng = Random(1)
    texts = {random_text(rng, 14) for _ in range(20_000)}
    assert apply(spark, statements.digest_text, texts) == {
        t: brute_force.digest(t) for t in texts
    }


def test_multi_megabyte_statements_are_fully_scanned(spark):
    text = "/* c */ " * 200_000 + "set PASSWORD = '" + "a''\\'" * 400_000 + "' tail"
    assert apply(spark, statements.digest_text, [text])[text] == "set PASSWORD = ? tail"
    assert apply(spark, statements.command_class, [text])[text] == "SET"
    assert apply(spark, statements.mask_secrets, [text])[text].endswith(
        "PASSWORD = <secret> tail"
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_supplied_digests_are_preserved_and_missing_digests_are_derived(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = set()
    for row in read_rows(data_dir, "statement_feed"):
        digest_text = row["digest_text"] or brute_force.digest(row["query"] or "")
        digest_hash = row["digest_hash"] or (
            digest_text and hashlib.sha256(digest_text.encode()).hexdigest()
        )
        expected.add(
            (
                row["source_id"],
                row["seq"],
                digest_text,
                digest_hash,
                bool(row["digest_hash"]),
            )
        )
    assert sorted(capture.digest_statements(spark, data_dir).collect()) == sorted(
        expected
    )


def test_command_class_skips_comments_and_parentheses(spark):
    expected = {
        "/* c */ select 1": "SELECT",
        " ((# c\n-- d\nWith x": "SELECT",
        "within": "WITHIN",
        "show_all": "SHOW",
        "--x": "",
        "/* select": "",
        "élect": "",
    }
    assert apply(spark, statements.command_class, expected) == expected


def test_only_password_literals_are_masked(spark):
    expected = {
        "CREATE USER a IDENTIFIED BY 'pw'": "CREATE USER a IDENTIFIED BY <secret>",
        'identified\twith x_1 by"a""b" c': "identified\twith x_1 by<secret> c",
        "/* Password='a\\'b' */ password = 'c": "/* Password=<secret> */ password = <secret>",
        "old_password = 'x', paſſword = 'y'": "old_password = 'x', paſſword = 'y'",
        "éPASSWORD='x'": "éPASSWORD=<secret>",
    }
    assert apply(spark, statements.mask_secrets, expected) == expected


def test_utf8_prefix_does_not_split_multibyte_characters(spark):
    limits_df = make_df_from_columns(spark, limit=[0, 2, 3, 5, 6, 9, 10])
    prefixes = limits_df.select(
        utf8_prefix(F.lit("aé€😀"), F.col("limit").cast("int"))
    ).collect()
    assert [text for (text,) in prefixes] == [
        "",
        "a",
        "aé",
        "aé",
        "aé€",
        "aé€",
        "aé€😀",
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(st.text(), st.integers(0, 24)), min_size=20, max_size=60))
def test_utf8_prefix_returns_longest_valid_prefix(spark, cases):
    texts, limits = map(list, zip(*cases))
    prefix_col = utf8_prefix(F.col("text"), F.col("limit").cast("int"))
    for row in as_dicts(
        make_df_from_columns(spark, text=texts, limit=limits).withColumn(
            "cut", prefix_col
        )
    ):
        assert row["cut"] == brute_force.truncate_utf8(row["text"], row["limit"])


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ("", {""}),
        ("a_b", {"a_b", "a\nb", "a🙂b", "a\\b"}),
        ("a\\_b", {"a_b"}),
        ("a\\b", {"a\\b"}),
        ("%\\", {"c:\\"}),
        ("_🙂%", {"a🙂b"}),
    ],
)
def test_like_patterns(spark, pattern, matching):
    texts = ["", "a_b", "A_B", "a\nb", "a🙂b", "a\\b", "c:\\", "a_b\n"]
    results = apply(spark, lambda text_col: matches_like(text_col, pattern), texts)
    assert {text for text, is_match in results.items() if is_match} == matching
