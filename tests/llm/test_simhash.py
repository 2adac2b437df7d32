"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from querytrail.llm import jobs, pigeonhole
from querytrail.llm.frames import SLICE_BYTES
from querytrail.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from querytrail.operators import joins
from querytrail.sources.files import distribute_library
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    get_physical_plan,
    generate_prose,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def pairs_within_distance(fingerprints, distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]


def expected_groups(docs):
    fingerprints = {
        row.doc_id: plain_fingerprint(row.text) for row in sort_by_doc_id(docs)
    }
    components = connected_components(
        fingerprints.values(), pairs_within_distance(set(fingerprints.values()), 3)
    )
    group_ids = {}
    return [
        (doc_id, value, group_ids.setdefault(components[value], doc_id))
        for doc_id, value in fingerprints.items()
    ]


def make_fingerprint_chains(seed):
    """Generate chains of signed fingerprints, flipping up to five bits per step.

    Half of the chains start with the same upper 32 bits.
    """
    rng, fingerprints = random.Random(seed), set()
    for chain in range(30):
        value = rng.getrandbits(32 if chain % 2 else 64)
        for _ in range(20):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


def make_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = expected_groups(jobs.read_documents(spark, sample_dir))
    expected_hex = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
    assert sort_by_doc_id(jobs.simhash_groups(spark, sample_dir)) == expected_hex


def test_groups_edge_cases_and_near_duplicates(spark):
    near_duplicates = [
        f"{generate_prose(1, 600)} {generate_prose(seed, 3)}" for seed in range(20)
    ]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "two\twords", "äö", "ÄÖ", *near_duplicates]
    )
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in sort_by_doc_id(find_near_duplicate_groups(docs))
    ]
    assert actual == expected_groups(docs)


def test_shingles_span_slice_boundaries_in_long_texts(spark):
    gap = " " * SLICE_BYTES
    word = "w" * (SLICE_BYTES + 1)
    texts = [
        f"a{gap}b",
        f"a b{gap}c{gap}d e",
        f"{word} a {word} b c",
        generate_prose(1, 200_000),
    ]
    rows = sort_by_doc_id(add_fingerprints(documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"),
    [(3, None, 2048), (3, 2, 2048), (3, 4, 2), (4, 3, 3)],
)
def test_hamming_edges_preserve_components_across_partitioning_and_tiling(
    spark, distance, partitions, tile_rows
):
    fingerprints = make_fingerprint_chains(distance)
    edges = find_hamming_edges(
        make_fingerprint_df(spark, fingerprints), distance, partitions, tile_rows
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs_within_distance(fingerprints, distance)
    )


def test_thresholds_skip_unselective_bit_partition(spark):
    rng = random.Random(1)
    fingerprints = [
        rng.getrandbits(47) << 16 | rng.choice([0, 0xFFFF]) for _ in range(5000)
    ]
    distribute_library(spark)
    scheme = pigeonhole.fit_partition_scheme(
        make_fingerprint_df(spark, fingerprints), distance=3
    )
    thresholds = scheme.thresholds(np.array(fingerprints))
    assert sorted(scheme.partitions[0].bits) == list(range(16))
    assert (thresholds[0] == -1).all() and ((thresholds + 1).sum(axis=0) == 4).all()


def test_optimal_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.optimal_partition_count(n, 3) for n in (10**5, 10**10)] == [4, 2]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    duplicate = generate_prose(1, 50)
    unique = generate_prose(2, 50)
    docs = documents(
        spark, [duplicate, duplicate, duplicate, unique, None, ""], [7, 3, 3, 9, 5, 4]
    )
    assert [row.doc_id for row in sort_by_doc_id(drop_near_duplicates(docs))] == [
        3,
        4,
        9,
    ]


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [generate_prose(1, 50), generate_prose(2, 50), generate_prose(1, 50)]
        )
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert [row.doc_id for row in sort_by_doc_id(deduplicated_df)] == [0, 1]
