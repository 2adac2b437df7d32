"""Test license scanning against brute-force matching of every passage with every template."""

import random
import re
from itertools import groupby, pairwise
from pathlib import Path

import pytest

from querytrail.llm import jobs
from querytrail.llm.license_texts import TEMPLATES
from querytrail.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    get_physical_plan,
    generate_prose,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def extract_version(text):
    text = text.lower()
    versions = re.findall(r"\bv(?:ersion)?\W*(\d+(?:\.\d+)*)", text)
    versions += re.findall(r"\d+(?:\.\d+)+|\d(?=\W?clause)", text)
    words = set(re.findall(r"library(?=\W+general)|(?!library)\b\w+", text))
    return versions and (re.sub(r"(\.0)+$", "", versions[0]), words & VARIANTS)


VARIANTS = set(
    "lesser library affero sa sharealike nc noncommercial nd noderivatives".split()
)
TEMPLATE_BIGRAMS = [
    (name, extract_version(text), bigrams(text)) for name, text in TEMPLATES
]
KNOWN_BIGRAMS = {
    bigram for *_, template_bigrams in TEMPLATE_BIGRAMS for bigram in template_bigrams
}


def split_passages(text):
    sentences = re.split(r"\n|[.!?]\s", text, flags=re.ASCII)
    runs = groupby(
        sentences,
        lambda sentence: 2 * len(bigrams(sentence) & KNOWN_BIGRAMS)
        >= len(bigrams(sentence)),
    )
    license_passages = [
        " ".join(run) for is_license_text, run in runs if is_license_text
    ]
    return {
        text,
        *re.split(r"\n[^\w\n]*\n", text),
        *text.split("\n"),
        *sentences,
        *license_passages,
    }


def brute_force_matches(text, min_dice):
    best_scores = {}
    for passage in split_passages(text):
        passage_bigrams, allowed_versions = bigrams(passage), (
            [],
            extract_version(passage),
        )
        neg_dice, name = min(
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_version, template_bigrams in TEMPLATE_BIGRAMS
            if template_version in allowed_versions
        )
        if -neg_dice >= min_dice:
            best_scores[name] = max(-neg_dice, best_scores.get(name, 0))
    return sorted(
        best_scores.items(),
        key=lambda item: (item[0].startswith("LicenseRef"), -item[1], item[0]),
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_size_filter_does_not_drop_matches(spark, min_dice):
    rng = random.Random(1)
    perturbed_texts = [
        " ".join(word for word in text.split(" ") if rng.random() > drop_rate)
        + " "
        + generate_prose(1, extra_words)
        for _, text in TEMPLATES
        for drop_rate, extra_words in [(0, 0), (0.1, 0), (0, 3)]
    ]
    for row in scan_licenses(
        documents(spark, [*EDGE_CASE_TEXTS, *perturbed_texts]), min_dice=min_dice
    ).collect():
        assert row.licenses == brute_force_matches(row.text or "", min_dice)
        assert (row.license, row.dice) == (row.licenses or [(None, None)])[0]


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    matches = [
        row.licenses for row in sort_by_doc_id(jobs.license_scan(spark, sample_dir))
    ]
    docs = sort_by_doc_id(jobs.read_documents(spark, sample_dir))
    assert any(matches) and matches == [
        brute_force_matches(row.text, 0.8) for row in docs
    ]


def test_scan_ignores_spelling_variants_markup_and_copyright_holders(spark):
    header = "".join(f" * {line}\n" for line in TEMPLATES[0][1].split("\n"))
    texts = [
        f"{generate_prose(1, 50)}\n## RELEASED under the *MIT* Licence (https://example.com/a/b)",
        f"/* Copyright (c) 2020 Some Person and Many Others\n{header} */\n{generate_prose(2, 300)}",
        "© 2021 Example Trading Company Ltd. All rights reserved.",
    ]
    matches = [
        (row.license, row.dice)
        for row in sort_by_doc_id(scan_licenses(documents(spark, texts)))
    ]
    assert matches == [("MIT", 1), ("MIT", 1), ("LicenseRef-All-Rights-Reserved", 1)]


@pytest.mark.parametrize("line_end", ["\n", " "])
def test_detects_every_template_embedded_in_long_text(spark, line_end):
    texts = [
        f"{generate_prose(1, 400)}.\n{text}.\n{generate_prose(2, 400)}"
        for _, text in TEMPLATES
    ]
    docs = documents(spark, [text.replace("\n", line_end) for text in texts])
    assert [row.license for row in sort_by_doc_id(scan_licenses(docs))] == [
        name for name, _ in TEMPLATES
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of Debian"
)
def test_identifies_full_license_texts(spark):
    spdx_filenames = [
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.2",
        "GFDL-1.3",
        "LGPL-2.1",
        "MPL-1.1",
        "MPL-2.0",
    ]
    expected = dict(zip(spdx_filenames, spdx_filenames)) | {
        "BSD": "BSD-3-Clause",
        "Artistic": None,
    }
    expected |= {
        file: f"{file}.0" for file in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    texts = [(SYSTEM_LICENSES / file).read_text() for file in expected]
    for row, name in zip(
        sort_by_doc_id(scan_licenses(documents(spark, texts))), expected.values()
    ):
        spdx_ids = [
            match.license
            for match in row.licenses
            if not match.license.startswith("LicenseRef")
        ]
        assert row.license == name and spdx_ids == ([name] if name else [])


def test_unknown_version_or_variant_is_not_matched(spark):
    texts = [
        *[text.replace("2.1", "2.2") for name, text in TEMPLATES if name == "LGPL-2.1"],
        *[text.replace("3", "4") for name, text in TEMPLATES if name == "GPL-3.0"],
        *[
            text.replace("4.0", "3.0")
            for name, text in TEMPLATES
            if name == "CC-BY-SA-4.0"
        ],
        "This work is licensed under the GNU Affero General Public License, version 2",
    ]
    assert not any(
        row.licenses for row in scan_licenses(documents(spark, texts)).collect()
    )


def test_incidental_license_mentions_are_not_matched(spark):
    texts = [
        "We argued for hours about whether the tool should be released under the MIT License.",
        "They had all rights. Reserved seats were licensed under the old rules.",
    ]
    assert [
        row.licenses for row in sort_by_doc_id(scan_licenses(documents(spark, texts)))
    ] == [[], []]


def test_custom_templates_and_tie_breaking(spark):
    docs = documents(spark, ["It's for our eyes only"])
    templates = [
        ("b", "it's for our eyes only"),
        ("a", "IT'S FOR OUR EYES ONLY!"),
        ("c", ""),
    ]
    assert scan_licenses(docs, templates).first().licenses == [("a", 1)]
    assert scan_licenses(docs, []).first().licenses == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(jobs.license_scan(spark, sample_dir))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "from_json")
    )
