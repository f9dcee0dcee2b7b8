import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.wavelets import (
    BalancedWaveletTree,
    HuffmanWaveletTree,
    huffman_lengths,
)

sequences = st.lists(
    st.integers(0, 2) | st.integers(0, 40), min_size=1, max_size=200
).map(np.array)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**6), min_size=1, max_size=60))
def test_huffman_lengths_match_heap_based_reference_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    lengths = huffman_lengths(np.array(counts))
    assert lengths @ np.array(counts) == cost and (0.5**lengths).sum() == 1


@settings(deadline=None)
@given(sequences)
def test_rank_matches_prefix_count_for_all_symbols_and_positions(sequence):
    symbols, positions = np.indices([sequence.max() + 1, len(sequence) + 1]).reshape(
        2, -1
    )
    starts, ends = HuffmanWaveletTree(sequence).descend(
        symbols, np.stack([0 * positions, positions])
    )
    assert (ends - starts).tolist() == [
        (sequence[:end] == symbol).sum() for symbol, end in zip(symbols, positions)
    ]


def test_skewed_sequence_compresses_close_to_entropy():
    sequence = np.random.default_rng(1).zipf(1.3, 100_000) % 2**15
    probabilities = np.unique_counts(sequence).counts / len(sequence)
    entropy = -probabilities @ np.log2(probabilities)
    assert (
        entropy
        <= HuffmanWaveletTree(sequence).coded_bits / len(sequence)
        < entropy + 0.1
        < 15 / 2
    )


@settings(deadline=None)
@given(sequences)
def test_range_minimum_matches_brute_force(sequence):
    values = sequence.tolist()
    intervals = np.stack(np.triu_indices(len(sequence) + 1, 1))
    expected = [min(values[start:end]) for start, end in intervals.T.tolist()]
    assert BalancedWaveletTree(sequence).minimum(intervals).tolist() == expected
