"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 40, 2004) within a single task.

Multikey quicksort orders the suffixes by their first bytes. Those still tied have long common
prefixes that quicksort would scan repeatedly, so a blind trie orders them with one full comparison
each. Every step is vectorised across all unsorted groups and takes only a few array operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cupel.llm.batches import sizes_to_offsets, run_starts

WORD_BYTES = 8
SHALLOW_BYTES = 16
# Tries insert one suffix per step, so groups larger than this continue with quicksort.
TRIE_SUFFIXES = 16


def words_at(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the 64-bit word starting at each byte offset."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), dtype, data, strides=1)


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffix array rank of each suffix of ``data`` that begins at one of ``starts``.

    Suffixes are compared by their first ``depth`` bytes and must be at least that long; ``depth``
    must be at least 8. Ties share the lowest rank. ``starts`` is grouped into consecutive buckets
    of the given sizes, and each bucket is sorted within its own range of the array.
    """
    ranks = np.repeat(sizes_to_offsets(bucket_sizes)[:-1], bucket_sizes)
    words = words_at(data, ">u8")
    # A group's pivot is its last member, so a random order gives random pivots.
    tied_indices = np.random.default_rng(0).permutation(len(starts))
    trie_batches = [tied_indices[:0]]
    for prefix_bytes in range(WORD_BYTES, depth + WORD_BYTES, WORD_BYTES):
        keys = words[
            starts[tied_indices] + min(prefix_bytes, depth) - WORD_BYTES
        ].astype(np.uint64)
        _three_way_partition(ranks, tied_indices, keys)
        group_sizes = np.bincount(ranks[tied_indices])[ranks[tied_indices]]
        max_trie_size = TRIE_SUFFIXES if SHALLOW_BYTES <= prefix_bytes < depth else 1
        trie_batches.append(
            tied_indices[(group_sizes > 1) & (group_sizes <= max_trie_size)]
        )
        tied_indices = tied_indices[group_sizes > max_trie_size]

    trie_indices = np.concatenate(trie_batches)
    if len(trie_indices):
        trie_indices = trie_indices[np.argsort(ranks[trie_indices])]
        tries = _BlindTries(
            data,
            starts[trie_indices] + SHALLOW_BYTES,
            depth - SHALLOW_BYTES,
            ranks[trie_indices],
        )
        ranks[trie_indices] += tries.places()
    return ranks


def _three_way_partition(
    ranks: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> None:
    """Refine ``ranks`` in place by three-way partitioning each group until its keys are equal."""
    pivots = np.empty(len(ranks), np.uint64)
    groups = ranks[indices]
    while len(indices):
        pivots[groups] = keys
        pivot = pivots[groups]
        is_less, is_equal = keys < pivot, keys == pivot
        num_less = np.bincount(groups[is_less], minlength=len(ranks))[groups]
        num_equal = np.bincount(groups[is_equal], minlength=len(ranks))[groups]
        groups = groups + ~is_less * (num_less + ~is_equal * num_equal)
        ranks[indices] = groups
        unsorted = np.flatnonzero(~is_equal)
        indices = indices[unsorted]
        keys = keys[unsorted]
        groups = groups[unsorted]


class _BlindTries:
    """A binary Patricia trie for each group of adjacent suffixes.

    A node stores only the index of the bit it branches on. Node ``i`` is created when suffix ``i``
    is inserted; ``links[2 * i + bit]`` points to a child node or to a leaf encoded as ``~suffix``.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depth: int, groups: np.ndarray
    ):
        self.data = data
        self.starts = starts
        self.depth = depth
        group_starts = run_starts(groups)
        group_sizes = np.diff(group_starts, append=len(starts))
        self.roots = 2 * len(starts) + np.repeat(
            np.arange(len(group_starts)), group_sizes
        )
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_starts]
        )
        self.parting_bits = np.zeros(len(starts), np.int64)
        for offset in range(1, group_sizes.max()):
            self._add(group_starts[group_sizes > offset] + offset)

    def places(self) -> np.ndarray:
        """Return each suffix's rank: the number of smaller suffixes in its group."""
        ranks = np.zeros(len(self.starts), np.int64)
        suffixes = np.arange(len(self.starts))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            branches = self._bit(suffixes, self.parting_bits[nodes])
            left_counts = np.bincount(nodes[branches == 0], minlength=len(ranks))
            ranks[suffixes] += branches * left_counts[nodes]
            nodes = self.links[2 * nodes + branches]
        return ranks

    def _add(self, suffixes: np.ndarray) -> None:
        """Insert at most one suffix into each trie. Duplicates share the existing leaf."""
        leaves = ~self.links[
            self._descend(suffixes, np.full(len(suffixes), 8 * self.depth))
        ]
        prefixes = sliding_window_view(self.data, self.depth)
        prefix_xor = prefixes[self.starts[suffixes]] ^ prefixes[self.starts[leaves]]
        is_new = prefix_xor.any(axis=1)
        suffixes = suffixes[is_new]
        branch_bits = np.unpackbits(prefix_xor[is_new], axis=1).argmax(axis=1)
        parent_links = self._descend(suffixes, branch_bits)
        branches = self._bit(suffixes, branch_bits)
        self.parting_bits[suffixes] = branch_bits
        self.links[2 * suffixes + branches] = ~suffixes
        self.links[2 * suffixes + 1 - branches] = self.links[parent_links]
        self.links[parent_links] = suffixes

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Find each suffix's first link to a leaf or a node branching at or past its bit limit."""
        link_indices = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[link_indices[active]]
            should_descend = (nodes >= 0) & (
                self.parting_bits[nodes] < bit_limits[active]
            )
            active = active[should_descend]
            nodes = nodes[should_descend]
            link_indices[active] = 2 * nodes + self._bit(
                suffixes[active], self.parting_bits[nodes]
            )
        return link_indices

    def _bit(self, suffixes: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (bit_indices >> 3)]
            >> (7 - (bit_indices & 7))
            & 1
        )
