"""Seed selection and task-local seed-and-extend search for copies of benchmark items.

A seed is a pair of words that are adjacent or separated by one word, in either the item or the text.
Two matches further apart add nothing to an alignment score, so every copy is a chain of such pairs,
however evenly its edits are distributed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.alignment import GAP, MATCH, MISMATCH, align_each
from skyledger.llm.text import (
    Words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
    word_folder,
)

#: Sentinel for a masked word in an entry; it never matches.
MASKED = 0
#: Sentinel in ``covers`` for a seed with no covering passage; it is searched for in every text.
UNCOVERED = 0
HITS_TYPE = "array<struct<entry: bigint, score: bigint, is_rare: boolean, start: bigint, end: bigint>>"

_WORD_CATEGORIES = "LMN"
# Approximate words per character for scripts written without spaces.
_UNSPACED_SCRIPT_WEIGHTS = {
    r"\p{Han}": 0.6,
    r"\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}": 0.3,
}
_HITS_PER_BATCH = 2**19


@dataclass(frozen=True)
class Sensitivity:
    """Thresholds for selecting candidates and accepting alignments. A word's bits are -log2 of its corpus frequency.

    An alignment counts as a copy if it reaches the score of a verbatim match of ``min_share`` of the item's
    words. The score of ``sure_words`` words is enough if the distinct words shared with the item total
    ``sure_bits``, which excludes common phrases. Matches shorter than ``min_words`` may be coincidental and
    are rejected unless the item has ``copy_bits``. Such an item matches when it occurs in full, or with one
    word edited if it still has ``copy_bits`` without its rarest word. In scripts written without spaces,
    each character counts as a fraction of a word, and its bits are scaled accordingly.

    A seed is rare if it has at least ``seed_bits``. A passage is aligned once the distinct seeds it shares
    with an item total ``evidence_bits``. If a span of the item is too common to reach that threshold, all of
    the item's word pairs become seeds, and a passage needs only as many as every copy must contain. This
    fallback has no false negatives, and ``exact`` enables it for all items.
    """

    seed_bits: int = 20
    evidence_bits: int = 60
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    sure_bits: int = 90
    copy_bits: int = 40
    exact: bool = False

    def least_scores(self, bits: np.ndarray, effective_words: float) -> tuple[int, int]:
        """Return the minimum copy scores, with and without rare words, for an item of length ``effective_words``."""
        tokens_per_word = len(bits) / effective_words
        floor = MATCH * self.min_words * tokens_per_word
        min_bits = self.copy_bits * tokens_per_word
        if len(bits) > 2 and bits.sum() - bits.max() >= min_bits:
            floor = min(floor, MATCH * (len(bits) - 1) + MISMATCH)
        elif len(bits) > 1 and bits.sum() >= min_bits:
            floor = min(floor, MATCH * len(bits))
        share_score = MATCH * self.min_share * len(bits)
        rare_score = MATCH * self.sure_words * tokens_per_word
        return math.ceil(max(floor, min(share_score, rare_score))), math.ceil(
            max(floor, share_score)
        )

    def seeds(self, words: np.ndarray, bits: np.ndarray, min_score: int) -> dict:
        """Return an entry's distinct ``seeds``, their ``weights`` and the weight ``needed`` to trigger alignment."""
        first, second, seeds = hash_word_pairs(words, np.array([0, len(words)]))
        is_unmasked = (words[first] != MASKED) & (words[second] != MASKED)
        pair_bits = bits[first] + bits[second]
        weights, min_weight = (
            is_unmasked * pair_bits * (pair_bits >= self.seed_bits),
            self.evidence_bits,
        )
        start_cumsum, end_cumsum = (
            sizes_to_offsets(np.bincount(pos, weights, len(words)).astype(int))
            for pos in (first, second)
        )
        window_size = math.ceil(min_score / MATCH)
        if (
            self.exact
            or (end_cumsum[window_size:] - start_cumsum[:-window_size]).min()
            < min_weight
        ):
            weights, min_weight = (
                is_unmasked * (MATCH + GAP * (second - first - 1)),
                min_score - MATCH,
            )
        seeds, inverse = np.unique(seeds[weights > 0], return_inverse=True)
        return {
            "seeds": seeds,
            "weights": np.bincount(inverse, weights[weights > 0]).astype(np.int32),
            "needed": min_weight,
        }


def word_splitter() -> Callable[[pa.Array], Words]:
    """Return a function that splits texts into lowercase alphanumeric words, and unspaced scripts into characters."""
    tokenize = word_folder(_WORD_CATEGORIES)
    return lambda texts: tokenize(
        pc.replace_substring_regex(
            texts, rf"[{''.join(_UNSPACED_SCRIPT_WEIGHTS)}]\p{{M}}*", r" \0 "
        )
    )


def whole_words(texts: pa.Array, words: Words) -> np.ndarray:
    """Return each text's effective word count, with characters of unspaced scripts counted as fractional words."""
    char_counts = [
        pc.count_substring_regex(texts, f"[{scripts}]").to_numpy()
        for scripts in _UNSPACED_SCRIPT_WEIGHTS
    ]
    return words.counts - sum(
        count * (1 - weight)
        for count, weight in zip(char_counts, _UNSPACED_SCRIPT_WEIGHTS.values())
    )


def hash_word_pairs(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both positions and the hash of every word pair at distance 1 or 2, per text delimited by ``bounds``."""
    starts = [
        concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - distance, 0))
        for distance in (1, 2)
    ]
    first = np.concatenate(starts)
    second = np.concatenate([starts[0] + 1, starts[1] + 2])
    return (
        first,
        second,
        mix64(hashes.view(np.uint64)).view(np.int64).take(first) + hashes.take(second),
    )


def _find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of ``keys`` and the offsets of their runs in sorted order."""
    values, counts = np.unique(keys, return_counts=True)
    return values, sizes_to_offsets(counts)


class SeedTable:
    """In-memory inverted index from seeds to a subset of the entries of a ``BenchmarkIndex``."""

    def __init__(self, entries: pa.Table):
        def flatten(name: str) -> np.ndarray:
            return pc.list_flatten(entries[name]).to_numpy()

        threshold_columns = (
            "min_score",
            "plain_score",
            "all_min_score",
            "all_plain_score",
            "rare_bits",
        )
        self._entries = {
            name: entries[name].to_numpy() for name in ("entry", *threshold_columns)
        }
        self._words = flatten("words")
        self._bits = flatten("bits")
        self._needed = entries["needed"].to_numpy()
        self._first = sizes_to_offsets(
            pc.list_value_length(entries["words"]).to_numpy()
        )
        entry_indices = np.repeat(
            np.arange(len(entries)), pc.list_value_length(entries["seeds"]).to_numpy()
        )
        # Group each seed's postings: separate shared passages from items, then group items by covering passage.
        keys = (
            flatten("seeds"),
            entries["is_shared"].to_numpy()[entry_indices],
            flatten("covers"),
        )
        order = np.lexsort(keys[::-1])
        self._holders = entry_indices[order]
        self._weights = flatten("weights")[order]
        key_changed = np.any(
            [key[order] != np.roll(key[order], 1) for key in keys], axis=0
        )
        starts = np.flatnonzero(key_changed | (np.arange(len(order)) == 0))
        seeds, self._of_passages, covers = (key[order[starts]] for key in keys)
        (seeds, self._first_group), (covers, self._cover) = _find_runs(
            seeds
        ), np.unique(covers, return_inverse=True)
        self._seeds = pd.Index(seeds)
        self._covers = pd.Index(covers)
        self._first_holder = np.append(starts, len(order))
        self._own_weights = self._weights * (flatten("covers")[order] == UNCOVERED)
        cover_keys = np.unique(
            entry_indices << 32 | self._covers.get_indexer(flatten("covers"))
        )
        self._covering = cover_keys % 2**32
        self._first_covering = (cover_keys >> 32).searchsorted(range(len(entries) + 1))

    def search(
        self, words: Words, matched_passages: Sequence[Sequence[int]] = ()
    ) -> list[list[dict]]:
        """Return each text's best alignment with every entry it copies, keeping the first on a tie.

        Shared passages are searched first. If a passage match counts as a copy of all its items, the seeds it
        covers are skipped for that text. The same applies to passages listed for the text in ``matched_passages``.
        """
        hashes = words.hashes().view(np.int64)
        best_hits = [{} for _ in words.counts]
        positions, _, seeds = hash_word_pairs(hashes, words.first)
        seeds = self._seeds.get_indexer(seeds)
        matched = np.flatnonzero(seeds >= 0)
        positions, seeds = (
            values[matched[np.argsort(positions[matched])]]
            for values in (positions, seeds)
        )
        starts = self._first_group[seeds]
        bounds = np.searchsorted(positions, words.first)
        counts = self._first_group[seeds + 1] - starts
        for text_slice in slices_by_size(
            np.diff(sizes_to_offsets(counts)[bounds]), _HITS_PER_BATCH
        ):
            batch = slice(bounds[text_slice.start], bounds[text_slice.stop])
            batch_positions = np.repeat(positions[batch], counts[batch])
            groups = concat_ranges(starts[batch], counts[batch])
            self._passages_then_items(
                words, hashes, batch_positions, groups, matched_passages, best_hits
            )
        return [list(text_hits.values()) for text_hits in best_hits]

    def _passages_then_items(
        self,
        words: Words,
        hashes: np.ndarray,
        positions: np.ndarray,
        groups: np.ndarray,
        matched_passages: Sequence,
        best_hits: list[dict],
    ) -> None:
        is_passage = self._of_passages[groups]
        self._extend(
            words,
            hashes,
            positions[is_passage],
            groups[is_passage],
            np.zeros(0, np.int64),
            best_hits,
        )

        links = [
            (text, passage)
            for text, text_passages in enumerate(matched_passages)
            for passage in text_passages
        ]
        links += [
            (text, hit["entry"])
            for text, hits in enumerate(best_hits)
            for hit in self._linking_all(hits)
        ]
        texts, passages = np.array(links, np.int64).reshape(-1, 2).T
        skip_keys = texts << 32 | self._covers.get_indexer(passages)
        is_pending = ~is_passage & ~np.isin(
            words.text_of(positions) << 32 | self._cover[groups], skip_keys
        )
        self._extend(
            words,
            hashes,
            positions[is_pending],
            groups[is_pending],
            skip_keys,
            best_hits,
        )

    def _linking_all(self, hits: dict[int, dict]) -> Iterator[dict]:
        for entry, hit in hits.items():
            if (
                hit["score"]
                >= self._entries[
                    "all_min_score" if hit["is_rare"] else "all_plain_score"
                ][entry]
            ):
                yield hit

    def _extend(
        self,
        words: Words,
        hashes: np.ndarray,
        positions: np.ndarray,
        groups: np.ndarray,
        skip_keys: np.ndarray,
        best_hits: list[dict],
    ) -> None:
        """Align the entries in ``groups`` around their seed positions, updating each text's ``best_hits`` in place."""
        for hits in self._hits(positions, groups):
            entries, texts, starts, ends = self._passages(words, *hits, skip_keys)
            items = [
                self._words[self._first[entry] : self._first[entry + 1]]
                for entry in entries
            ]
            passages = [hashes[start:end] for start, end in zip(starts, ends)]
            alignments = align_each(
                items, passages, self._entries["min_score"][entries]
            )
            for entry, text, start, alignment in zip(
                entries, texts, starts, alignments
            ):
                if (
                    not alignment
                    or alignment.score
                    <= best_hits[text].get(entry, {"score": 0})["score"]
                ):
                    continue
                span = start + np.array([alignment.start, alignment.end])
                is_rare = (
                    self._shared_bits(entry, hashes[slice(*span)])
                    >= self._entries["rare_bits"][entry]
                )
                if is_rare or alignment.score >= self._entries["plain_score"][entry]:
                    hit = {
                        "entry": self._entries["entry"][entry],
                        "score": alignment.score,
                        "is_rare": is_rare,
                    }
                    best_hits[text][entry] = hit | dict(
                        zip(("start", "end"), span - words.first[text])
                    )

    def _is_linked(
        self, entries: np.ndarray, texts: np.ndarray, skip_keys: np.ndarray
    ) -> np.ndarray:
        counts = self._first_covering[entries + 1] - self._first_covering[entries]
        pair_indices = np.repeat(np.arange(len(entries)), counts)
        covers = self._covering[concat_ranges(self._first_covering[entries], counts)]
        return (
            np.bincount(
                pair_indices,
                np.isin(texts[pair_indices] << 32 | covers, skip_keys),
                len(entries),
            )
            > 0
        )

    def _shared_bits(self, entry: int, passage: np.ndarray) -> int:
        entry_slice = slice(self._first[entry], self._first[entry + 1])
        bits = dict(
            zip(self._words[entry_slice].tolist(), self._bits[entry_slice].tolist())
        )
        return sum(bits[word] for word in bits.keys() & passage.tolist())

    def _hits(self, positions: np.ndarray, seeds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield two-row arrays of seed start positions and posting indices, sorted by entry and position.

        Hits are batched by entry because a seed may have many occurrences and many postings.
        """
        positions, (seeds, seed_offsets) = positions[np.argsort(seeds)], _find_runs(
            seeds
        )
        position_counts = np.diff(seed_offsets)
        posting_counts = self._first_holder[seeds + 1] - self._first_holder[seeds]
        postings = concat_ranges(self._first_holder[seeds], posting_counts)
        order = np.argsort(self._holders[postings])
        postings = postings[order]
        seed_indices = np.repeat(np.arange(len(seeds)), posting_counts)[order]
        _, bounds = _find_runs(self._holders[postings])
        for entry_slice in slices_by_size(
            np.add.reduceat(position_counts[seed_indices], bounds[:-1]), _HITS_PER_BATCH
        ):
            batch = slice(bounds[entry_slice.start], bounds[entry_slice.stop])
            counts = position_counts[seed_indices[batch]]
            hits = np.stack(
                [
                    positions[concat_ranges(seed_offsets[seed_indices[batch]], counts)],
                    np.repeat(postings[batch], counts),
                ]
            )
            yield hits[:, np.argsort(self._holders[hits[1]] << 32 | hits[0])]

    def _passages(
        self,
        words: Words,
        positions: np.ndarray,
        postings: np.ndarray,
        skip_keys: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the entry, text, start and end of each hit cluster that meets the weight threshold.

        Spans are padded by twice the entry's length. For an item already linked through one of its
        covering passages, only the uncovered seeds count.
        """
        entries = self._holders[postings]
        texts = words.text_of(positions)
        padding = 2 * (self._first[entries + 1] - self._first[entries])
        is_cluster_start = np.append(
            True,
            (np.diff(entries) != 0)
            | (np.diff(texts) != 0)
            | (np.diff(positions) >= 2 * padding[1:]),
        )
        clusters, sorted_postings = np.divmod(
            np.sort((np.cumsum(is_cluster_start) - 1) << 32 | postings), 2**32
        )
        is_new = np.append(
            True, (np.diff(clusters) != 0) | (np.diff(sorted_postings) != 0)
        )
        first = np.flatnonzero(is_cluster_start)
        last = np.flatnonzero(np.roll(is_cluster_start, -1))
        total_weight, uncovered_weight = (
            np.bincount(clusters, is_new * w[sorted_postings])
            for w in (self._weights, self._own_weights)
        )
        is_linked = self._is_linked(entries[first], texts[first], skip_keys)
        meets_threshold = (
            np.where(is_linked, uncovered_weight, total_weight)
            >= self._needed[entries[first]]
        )
        first = first[meets_threshold]
        last = last[meets_threshold]
        starts = np.maximum(
            positions[first] - padding[first], words.first[texts[first]]
        )
        return [
            entries[first],
            texts[first],
            starts,
            np.minimum(positions[last] + padding[last], words.first[texts[last] + 1]),
        ]
