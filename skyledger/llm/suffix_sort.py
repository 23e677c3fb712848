"""Deep-shallow suffix sorting within a single task (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes by their leading bytes. To avoid rescanning long common prefixes,
groups that are still tied at a shallow depth are sorted with blind tries, which need only one full
comparison per suffix. Processing is vectorized across all groups with NumPy.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import (
    lengths_to_bounds,
    sliding_uint64,
    concat_ranges,
    find_run_bounds,
)

SHALLOW_DEPTH = 16
MAX_TRIE_LEAVES = 32

_HIGH_BYTE_MASKS = np.array(
    [2**64 - 256 ** (8 - count) for count in range(9)], np.uint64
)
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


class _Groups(NamedTuple):
    """Ranges of the sort order whose suffixes share a known prefix of ``depth`` bytes."""

    first: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def where(self, mask: np.ndarray) -> "_Groups":
        return _Groups(*(field[mask] for field in self))


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    limit: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket and then by their first ``limit`` bytes.

    Every suffix must be at least ``limit`` bytes long. Returns the sort order as indexes into
    ``starts``, and a mask of the sorted positions whose suffix ties with the previous one.
    """
    order = np.argsort(buckets, kind="stable")
    ties = np.zeros(len(order), bool)
    bounds = find_run_bounds(buckets[order])
    groups = _Groups(bounds[:-1], np.diff(bounds), np.zeros(len(bounds) - 1, np.int64))
    uint64_view = sliding_uint64(text)
    deep_group_batches = []
    while len((groups := groups.where(groups.size > 1)).first):
        is_tied = groups.depth >= limit
        is_deep = (
            ~is_tied
            & (groups.depth >= shallow_depth)
            & (groups.size <= MAX_TRIE_LEAVES)
        )
        ties[concat_ranges(groups.first[is_tied] + 1, groups.size[is_tied] - 1)] = True
        deep_group_batches.append(groups.where(is_deep))
        groups = _partition(
            uint64_view, starts, order, groups.where(~is_tied & ~is_deep), limit
        )

    deep_groups = _Groups(*map(np.concatenate, zip(groups, *deep_group_batches)))
    if len(deep_groups.first):
        positions = concat_ranges(deep_groups.first, deep_groups.size)
        ranks = _BlindTries(
            text, starts[order[positions]], deep_groups, limit
        ).leaf_ranks()
        rank_order = np.argsort(ranks, kind="stable")
        order[positions] = order[positions[rank_order]]
        ties[positions[1:]] = np.diff(ranks[rank_order]) == 0
    return order, ties


def _partition(
    uint64_view: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    groups: _Groups,
    limit: int,
) -> _Groups:
    """Run one multikey quicksort step: partition each group three ways by its next eight bytes."""
    positions = concat_ranges(groups.first, groups.size)
    suffixes = order[positions]
    keys = uint64_view[
        starts[suffixes] + np.repeat(groups.depth, groups.size)
    ].byteswap()
    keys &= np.repeat(
        _HIGH_BYTE_MASKS[np.minimum(limit - groups.depth, 8)], groups.size
    )
    pivot_offsets = np.random.default_rng(len(positions)).integers(groups.size)
    pivots = np.repeat(
        keys[lengths_to_bounds(groups.size)[:-1] + pivot_offsets], groups.size
    )
    partition_ids = np.repeat(3 * np.arange(len(groups.size)), groups.size) + (
        keys >= pivots
    )
    partition_ids += keys > pivots
    order[positions] = suffixes[np.argsort(partition_ids, kind="stable")]

    sizes = np.bincount(partition_ids, minlength=3 * len(groups.size))
    unsorted = np.flatnonzero(sizes > 1)
    group_ids, sides = np.divmod(unsorted, 3)
    group_starts = positions[lengths_to_bounds(sizes)[unsorted]]
    return _Groups(
        group_starts, sizes[unsorted], groups.depth[group_ids] + 8 * (sides == 1)
    )


class _BlindTries:
    """One trie per group, whose nodes store only the bit position at which their subtrees differ.

    Inserting suffix i creates node i. Slots 2i and 2i + 1 hold its children, and the roots are
    stored after all child slots. A slot holds a node index, or ``~i`` for the leaf of suffix i.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, groups: _Groups, limit: int
    ):
        min_depth = int(groups.depth.min())
        self._text = text
        self._starts = starts + min_depth
        self._rests = sliding_window_view(text, limit - min_depth)
        group_starts = lengths_to_bounds(groups.size)[:-1]
        self._slots = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_starts]
        )
        self._roots = 2 * len(starts) + np.arange(len(group_starts))
        self._branch_bits = np.zeros(len(starts), np.int64)
        self._leaf_of = np.arange(len(starts))
        active_groups = np.arange(len(group_starts))
        for offset in range(1, groups.size.max()):
            active_groups = active_groups[groups.size[active_groups] > offset]
            self._insert(
                group_starts[active_groups] + offset, self._roots[active_groups]
            )

    def leaf_ranks(self) -> np.ndarray:
        """Return a sort key for each suffix, ordered by trie and then by leaf, left to right."""
        ranks = np.zeros(len(self._starts), np.int64)
        nodes = self._slots[self._roots]
        paths = np.arange(len(self._roots)) << MAX_TRIE_LEAVES
        right_child_bit = 1 << MAX_TRIE_LEAVES
        while len(nodes):
            is_leaf = nodes < 0
            ranks[~nodes[is_leaf]] = paths[is_leaf]
            nodes = nodes[~is_leaf]
            paths = paths[~is_leaf]
            right_child_bit = right_child_bit >> 1
            nodes = self._slots[np.concatenate([2 * nodes, 2 * nodes + 1])]
            paths = np.concatenate([paths, paths | right_child_bit])
        return ranks[self._leaf_of]

    def _insert(self, suffixes: np.ndarray, roots: np.ndarray) -> None:
        """Insert each suffix by blind search to a leaf, branching at the first mismatched bit."""
        no_bit_limit = np.full(len(suffixes), np.iinfo(np.int64).max)
        nearest = ~self._slots[self._descend(suffixes, roots, no_bit_limit)]
        diffs = self._rests[self._starts[suffixes]] ^ self._rests[self._starts[nearest]]
        byte_offsets = (diffs != 0).argmax(axis=1)
        first_diffs = diffs[np.arange(len(suffixes)), byte_offsets]
        is_new = first_diffs != 0
        self._leaf_of[suffixes[~is_new]] = nearest[~is_new]

        suffixes = suffixes[is_new]
        bits = 8 * byte_offsets[is_new] + _LEADING_ZEROS[first_diffs[is_new]]
        slots = self._descend(suffixes, roots[is_new], bits)
        sides = self._bit(suffixes, bits)
        self._branch_bits[suffixes] = bits
        self._slots[2 * suffixes + sides] = ~suffixes
        self._slots[2 * suffixes + 1 - sides] = self._slots[slots]
        self._slots[slots] = suffixes

    def _descend(
        self, suffixes: np.ndarray, roots: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Return the slot each suffix reaches by following branches at positions below ``bits``."""
        slots = roots.copy()
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._branch_bits[nodes] < bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                suffixes[active], self._branch_bits[nodes]
            )
        return slots

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._text[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1
