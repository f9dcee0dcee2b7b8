"""MaxScore (Turtle and Flood, 1995) over one shard's posting lists, using term pairs to tighten upper bounds.

Summing per-term maxima assumes that one document could have the highest impact for every term. A pair's
intersection is more precise: documents in it are bounded by the pair's joint maximum, and all others by
the larger of the two per-term maxima. Tighter bounds allow the remaining lists to be pruned earlier.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Intersections above this fraction of documents are too costly to scan, so their joint maximum bounds all documents.
_SHORT_SHARE = 1 / 8
_NO_DOCS = np.empty(0, np.int64)


class Postings(NamedTuple):
    """A term's posting list: ascending document ids, their impacts (score contributions) and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    top: int

    def at(self, docs: np.ndarray) -> np.ndarray:
        """Look up impacts by binary search, returning 0 for documents not in the list."""
        positions = self.docs.searchsorted(docs)
        return self.impacts.take(positions, mode="clip") * (
            self.docs.take(positions, mode="clip") == docs
        )


class Intersection(NamedTuple):
    """The documents that score on both terms of a pair, and their maximum combined impact."""

    docs: np.ndarray
    joint: int

    @classmethod
    def of(cls, first: Postings, second: Postings) -> "Intersection":
        second_impacts = second.at(first.docs)
        matches = second_impacts.nonzero()[0]
        return cls(
            first.docs[matches],
            int((first.impacts[matches] + second_impacts[matches]).max(initial=0)),
        )


class TopKCandidates(NamedTuple):
    """Candidate documents, their full scores and the number of posting list entries read to find them."""

    docs: np.ndarray
    scores: np.ndarray
    entries_read: int


class _TermGroup(NamedTuple):
    """One or two posting lists contributing at most ``bound`` to a score, plus ``bonus`` for ``shared`` documents."""

    lists: tuple[Postings, ...]
    length: int
    bound: int
    shared: np.ndarray = _NO_DOCS
    bonus: int = 0


def find_top_k_candidates(
    posting_lists: Mapping[str, Postings],
    pairs: Sequence[tuple[str, str, Intersection]],
    num_docs: int,
    k: int,
    floor: int,
) -> TopKCandidates:
    """Return the top ``k`` documents by total impact, including ties, that score at least ``floor``."""
    groups = sorted(
        _group_terms(posting_lists, pairs, num_docs),
        key=lambda group: group.bound / group.length,
    )
    scores, bonuses = np.zeros((2, num_docs), np.int64)
    for group in groups:
        if group.bonus:
            bonuses[group.shared] += group.bonus
    remaining_bound, entries_read = sum(group.bound for group in groups), sum(
        len(group.shared) for group in groups
    )

    def pop_group() -> _TermGroup:
        nonlocal remaining_bound
        group = groups.pop()
        remaining_bound -= group.bound
        if group.bonus:
            bonuses[group.shared] -= group.bonus
        return group

    # Scan full posting lists while an unseen document could still reach the threshold from the remaining ones.
    while groups and remaining_bound >= floor:
        for postings in pop_group().lists:
            scores[postings.docs] = updated_scores = (
                scores[postings.docs] + postings.impacts
            )
            floor, entries_read = _kth_highest(
                updated_scores, k, floor
            ), entries_read + len(updated_scores)
    floor = _kth_highest(scores, k, floor)
    docs = (scores + bonuses >= floor - remaining_bound).nonzero()[0]
    while groups and len(docs):
        group = pop_group()
        scores[docs] = updated_scores = scores[docs] + sum(
            postings.at(docs) for postings in group.lists
        )
        floor, entries_read = _kth_highest(
            updated_scores, k, floor
        ), entries_read + len(docs) * len(group.lists)
        docs = docs[updated_scores + bonuses[docs] >= floor - remaining_bound]
    return TopKCandidates(docs, scores[docs], entries_read)


def _group_terms(
    posting_lists: Mapping[str, Postings],
    pairs: Sequence[tuple[str, str, Intersection]],
    num_docs: int,
) -> list[_TermGroup]:
    """Greedily select disjoint pairs by largest bound reduction, then put each unpaired term in its own group."""

    def bound_reduction(pair: tuple[str, str, Intersection]) -> int:
        max_impacts = posting_lists[pair[0]].top, posting_lists[pair[1]].top
        return sum(max_impacts) - max(pair[2].joint, *max_impacts)

    unpaired, groups = dict(posting_lists), []
    for first, second, intersection in sorted(pairs, key=bound_reduction, reverse=True):
        if first in unpaired and second in unpaired:
            paired = unpaired.pop(first), unpaired.pop(second)
            length = len(paired[0].docs) + len(paired[1].docs)
            term_bound = max(paired[0].top, paired[1].top)
            if (
                intersection.joint > term_bound
                and len(intersection.docs) <= _SHORT_SHARE * num_docs
            ):
                groups.append(
                    _TermGroup(
                        paired,
                        length,
                        term_bound,
                        intersection.docs,
                        intersection.joint - term_bound,
                    )
                )
            else:
                groups.append(
                    _TermGroup(paired, length, max(intersection.joint, term_bound))
                )
    return groups + [
        _TermGroup((postings,), len(postings.docs), postings.top)
        for postings in unpaired.values()
    ]


def _kth_highest(scores: np.ndarray, k: int, floor: int) -> int:
    above_floor = scores[scores > floor]
    return int(np.partition(above_floor, -k)[-k]) if len(above_floor) >= k else floor
