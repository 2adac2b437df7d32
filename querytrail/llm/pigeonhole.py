"""Hamming-distance search using the generalised pigeonhole principle.

Split the 64 bits into m partitions and assign partition i a threshold t_i >= -1. If the t_i + 1
sum to distance + 1, two fingerprints within that distance differ in at most t_i bits of some
partition i. Thresholds can be chosen per fingerprint, to avoid probing the partitions in which
it has many neighbours (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64

# Maximum bit width of the exact histograms used to estimate candidate counts.
_HISTOGRAM_BITS = 16
# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 32.0


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions. ``neighbours[b][e, v]`` is the fraction of all fingerprints
    whose b-th block of these bits is at Hamming distance exactly e from the value v."""

    bits: list[int]
    neighbours: list[np.ndarray]

    def masks(self, num_flips: int) -> np.ndarray:
        """Return all bitmasks with exactly ``num_flips`` of the partition's bits set."""
        subsets = combinations(self.bits, num_flips)
        return np.array(
            [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
        )

    def shares_within(self, bits: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the candidate fraction for each threshold (row) and fingerprint (column)."""
        pmf = np.eye(distance + 1, 1)
        for block, table in zip(_split_bit_blocks(self.bits), self.neighbours):
            block_pmf = table[:, _block_values(bits, block)]
            pmf = np.array(
                [
                    sum(pmf[e - k] * block_pmf[k] for k in range(e + 1))
                    for e in range(distance + 1)
                ]
            )
        return np.cumsum(pmf, axis=0)


@dataclass(frozen=True)
class PartitionScheme:
    """Bit partitions for a set of fingerprints. Its size is independent of the fingerprint count."""

    partitions: list[BitPartition]
    distance: int
    population: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds for each partition (row) and fingerprint (column).

        Dynamic programming allocates a budget of distance + 1 units across the partitions;
        u units correspond to a threshold of u - 1.
        """
        bits = unpack_bits(fingerprints)
        budget = self.distance + 1
        min_cost = np.full((budget + 1, len(bits)), np.inf)
        min_cost[0] = 0
        choices = []
        for partition in self.partitions:
            probes = np.array(
                [
                    _hamming_ball_size(len(partition.bits), radius)
                    for radius in range(budget)
                ]
            )
            candidates = self.population * partition.shares_within(bits, self.distance)
            cost = np.vstack(
                [np.zeros(len(bits)), candidates + _PROBE_COST * probes[:, None]]
            )
            options = [
                min_cost[total::-1] + cost[: total + 1] for total in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_cost = np.array([option.min(axis=0) for option in options])

        remaining = np.full(len(bits), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, np.arange(len(bits))])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    raw_bytes = values.astype("<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def fit_partition_scheme(
    fingerprints: DataFrame, distance: int, partitions: int | None = None
) -> PartitionScheme:
    """Partition the bits using statistics computed over the entire ``fingerprint`` column.

    ``partitions`` defaults to the count with the lowest estimated cost for the dataset size.
    """
    pairs = np.triu_indices(FINGERPRINT_BITS)

    def count_pairs(bits: np.ndarray) -> np.ndarray:
        bit_matrix = bits.astype(np.float64)
        return np.append((bit_matrix.T @ bit_matrix)[pairs], len(bits)).astype(np.int64)

    *counts, population = _add_up(fingerprints, count_pairs, len(pairs[0]) + 1).tolist()
    cooccurrence = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    cooccurrence[pairs] = cooccurrence.T[pairs] = np.array(counts) / max(population, 1)
    partitions = partitions or optimal_partition_count(population, distance)
    groups = group_correlated_bits(cooccurrence, partitions)

    blocks = [block for group in groups for block in _split_bit_blocks(group)]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_values(bits: np.ndarray) -> np.ndarray:
        values_by_block = [_block_values(bits, block) for block in blocks]
        return np.concatenate(
            [np.bincount(values, minlength=num_bins) for values in values_by_block]
        )

    frequencies = _add_up(fingerprints, count_values, len(blocks) * num_bins) / max(
        population, 1
    )
    tables = (
        _neighbour_fractions(histogram, len(block), distance)
        for block, histogram in zip(blocks, frequencies.reshape(-1, num_bins))
    )
    bit_partitions = [
        BitPartition(group, [next(tables) for _ in _split_bit_blocks(group)])
        for group in groups
    ]
    return PartitionScheme(bit_partitions, distance, population)


def optimal_partition_count(population: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but keep buckets small as the corpus grows.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        radii = [
            (distance + 1 + i) // num_partitions - 1 for i in range(num_partitions)
        ]
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            _PROBE_COST + population / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, given their pairwise co-occurrence frequencies.

    Each group greedily adds the bit most correlated with it. This concentrates skew in a few
    partitions, which threshold allocation can skip, and keeps the others selective.
    """
    bit_means = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(bit_means * (1 - bit_means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(bit_means, bit_means)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for group_index in range(num_groups):
        group: list[int] = []
        for _ in range((FINGERPRINT_BITS + group_index) // num_groups):
            affinity = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(group)
    return groups


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _split_bit_blocks(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _block_values(bits: np.ndarray, block: np.ndarray) -> np.ndarray:
    return bits[:, block] @ (1 << np.arange(len(block)))


def _neighbour_fractions(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((distance + 1, len(values)), np.float32)
    table[0] = histogram[values]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _add_up(fingerprints: DataFrame, count_fn, num_counters: int) -> np.ndarray:
    """Sum the fixed-size counter array returned by ``count_fn(bits)`` over all fingerprints."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_counters, np.int64)
        for batch in batches:
            totals += count_fn(unpack_bits(batch["fingerprint"].to_numpy()))
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero, "total": totals[nonzero]})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        count_partition, "cell long, total long"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(num_counters, np.int64)
    totals[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return totals
