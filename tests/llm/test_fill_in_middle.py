"""Test fill-in-the-middle examples against a Python reference, SQL and a round trip."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from querytrail.llm import jobs
from querytrail.llm.expected import FILL_IN_MIDDLE_SQL
from querytrail.llm.fill_in_middle import (
    FillInMiddleConfig,
    fill_in_middle,
    restore_text,
    split_units,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    get_physical_plan,
    generate_prose,
)

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ALWAYS_FILL_RULES = FillInMiddleConfig(
    100, 50, seed=7, prefix="[pre]", middle="«mid»", suffix="<|suffix|>"
)


def reference_example(doc_id, text, rules):
    units = UNIT_PATTERN.findall(text)
    digest = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in rules.sentinels.values())
    if not text or has_sentinel or hashes[2] % 100 >= rules.percent:
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if hashes[3] % 100 < rules.spm_percent else "psm"
    context = [rules.prefix + prefix, rules.suffix + suffix][
        :: -1 if form == "spm" else 1
    ]
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, rules.middle, middle]),
    )


@given(st.lists(st.text(" \t\n\x0b\x1f\x85aé😀", max_size=12), min_size=1, max_size=6))
def test_split_units_matches_regex(texts):
    sliced = pa.array(["skipped ", *texts])[1:]
    assert split_units(sliced).to_pylist() == [
        UNIT_PATTERN.findall(text) for text in texts
    ]


@pytest.mark.parametrize("rules", [FillInMiddleConfig(), ALWAYS_FILL_RULES])
def test_examples_match_reference_and_round_trip(spark, rules):
    rng = random.Random(1)
    fragments = ["<", "P>", "<S", "<M>", ">", "[pre", " ", "\n", "é", "word"]
    texts = EDGE_CASE_TEXTS * 4 + [
        "".join(rng.choices(fragments, k=6)) for _ in range(300)
    ]
    texts += [generate_prose(seed, 120_000) for seed in range(3)]
    ids = [None, None, -1, 5, 5, *range(5, len(texts))]
    examples = fill_in_middle(documents(spark, texts, ids), rules)
    rows = examples.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), rules)
    )
    rows = rows.collect()
    assert len(rows) == len(texts) and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for row in rows:
        assert row[-6:-1] == reference_example(row.doc_id, row.text or "", rules)
        assert row.restored == (row.text or "")
    assert "Exchange" not in get_physical_plan(examples)


def test_job_matches_reference_sql(spark, sample_dir):
    examples = jobs.fill_in_middle_examples(spark, sample_dir)
    assert_matches_corpus_sql(examples, FILL_IN_MIDDLE_SQL, sample_dir)


@pytest.mark.parametrize(
    "wrong",
    [{"percent": 101}, *({"prefix": sentinel} for sentinel in ("", "<M>", "><", "##"))],
)
def test_config_rejects_invalid_percent_and_ambiguous_sentinels(wrong):
    with pytest.raises(ValueError):
        FillInMiddleConfig(**wrong)
