"""Exact term-at-a-time top-k scoring over posting lists, with accumulator pruning."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending document ids, their score contributions and upper bound."""

    documents: np.ndarray
    gains: np.ndarray
    bound: int


def contenders(
    terms: Sequence[Postings], k: int, bar: int = 1
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top-k candidates that score at least ``bar``, with their exact scores.

    ``terms`` must be ordered rarest first. New accumulators are created only while the combined
    upper bound of the remaining terms can reach the k-th best partial score. Later terms only
    update existing candidates, which are pruned as that threshold rises. Documents that could
    still tie are kept. The third return value is the number of accumulators created.
    """
    doc_ids = np.empty(0, np.int32)
    scores = np.empty(0, np.int64)
    remaining_bound = sum(term.bound for term in terms)
    num_accumulators = 0
    for term in terms:
        if remaining_bound >= bar:
            doc_ids, scores = _merge_postings(doc_ids, scores, term)
            num_accumulators = len(doc_ids)
        elif len(doc_ids):
            indices = np.minimum(
                term.documents.searchsorted(doc_ids), len(term.documents) - 1
            )
            scores = scores + term.gains[indices] * (term.documents[indices] == doc_ids)
        else:
            break
        remaining_bound -= term.bound
        if len(scores) >= k:
            bar = max(bar, int(np.partition(scores, -k)[-k]))
        if remaining_bound < bar:
            is_candidate = scores >= bar - remaining_bound
            doc_ids = doc_ids[is_candidate]
            scores = scores[is_candidate]
    return doc_ids, scores, num_accumulators


def _merge_postings(
    doc_ids: np.ndarray, scores: np.ndarray, term: Postings
) -> tuple[np.ndarray, np.ndarray]:
    """Add a term's score contributions to the accumulators, creating any that are missing."""
    doc_ids = np.concatenate([doc_ids, term.documents])
    order = doc_ids.argsort(kind="stable")
    doc_ids = doc_ids[order]
    scores = np.concatenate([scores, term.gains])[order]
    is_first = np.ones(len(doc_ids), bool)
    is_first[1:] = doc_ids[1:] != doc_ids[:-1]
    return doc_ids[is_first], np.add.reduceat(scores, is_first.nonzero()[0])
