"""Brute-force reference implementations used to verify the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(doc_id):
    return float("inf") if doc_id is None else doc_id


def find_identifiers(text):
    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def fingerprint(text, shingle_size=3):
    tokens = words((text or "").encode().lower().decode())
    shingles = (
        [
            tokens[start : start + shingle_size]
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(fingerprints, max_distance):
    """Cluster fingerprints by all-pairs Hamming distance and map each ID to the smallest ID in its cluster."""
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, first), (b, second) in pairs
        if ((first ^ second) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def deduplicate_substrings(rows, window):
    """Return each row's words, dropping those covered by an n-gram that occurs in a document with a smaller ID."""
    docs = [(nulls_last(doc_id), tuple(words(text))) for doc_id, text in rows]
    min_rank = defaultdict(lambda: float("inf"))
    for rank, tokens in docs:
        for start in range(len(tokens) - window + 1):
            min_rank[tokens[start : start + window]] = min(
                rank, min_rank[tokens[start : start + window]]
            )
    deduplicated = []
    for rank, tokens in docs:
        starts = [
            start
            for start in range(len(tokens) - window + 1)
            if min_rank[tokens[start : start + window]] < rank
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
    return deduplicated


def alignment_score(first, second):
    scores = defaultdict(int)
    for row, a in enumerate(first):
        for column, b in enumerate(second):
            diagonal = scores[row - 1, column - 1] + (2 if a == b else -1)
            scores[row, column] = max(
                0, diagonal, scores[row - 1, column] - 1, scores[row, column - 1] - 1
            )
    return max(scores.values(), default=0)


def nearest(vectors, queries, k):
    """Run exact k-NN over (ID, vector) pairs and return (query ID, rank, neighbour ID, distance) tuples."""
    results = []
    for query_id, query in queries:
        candidates = {
            (vec_id, tuple(vector))
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        }
        ranked = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def spelling_groups(counts, min_length=6, min_count=5):
    """Return (word, correction, root, count, neighbour count, correction count) by trying every single edit."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbours[word] = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        } & counts.keys()
        neighbours[word].discard(word)
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 5 * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def rank_documents(docs, queries, k=10):
    """Score every (ID, text) document and return each query's top k as (query ID, rank, document ID, score)."""

    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    docs = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := count_terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)

    def score_document(query_terms, term_freqs):
        length_norm = 10 + 90 * term_freqs.total() * len(docs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query_terms
        )

    results = []
    for item_id, text in set(queries):
        scores = [
            (doc_id, score_document(count_terms(text), term_freqs))
            for doc_id, term_freqs in docs
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[1], nulls_last(hit[0])))[:k]
        results += [
            (item_id, rank, *hit) for rank, hit in enumerate(top_k, 1) if hit[1]
        ]
    return results
