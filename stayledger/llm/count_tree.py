"""An R-tree over count vectors, for set similarity joins between bounded blocks of sets.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (2017). Tokens are hashed into groups, and each set is represented by its per-group counts.
The sum of the element-wise minimum of two vectors is an upper bound on their sets' overlap. Applied
to the upper corners of two bounding boxes, the same bound holds for all sets inside them.

`CountVectorFilter` needs only packed count vectors and selects the candidate sets to fetch.
`CountTreeJoin` takes the full sets and verifies the candidate pairs that pass the bound.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

from stayledger.llm.tasks import concat_ranges

FANOUT = 4
LEAF_SIZE = 24
MIN_GROUPS, MAX_GROUPS = 16, 1024
# Each false positive in the filter costs a shuffle of both sets, so packed vectors use more groups.
PACKED_GROUPS_PER_TOKEN = 4

IndexPairs = tuple[np.ndarray, np.ndarray]


class TreeNode(NamedTuple):
    """An R-tree node: its set indices, their bounding box's upper corner and their size range."""

    members: np.ndarray
    upper: np.ndarray
    min_size: int
    max_size: int
    children: tuple[TreeNode, ...]


def pack_counts(tokens: np.ndarray) -> bytes:
    """Unary-encode a set's count vector in 5 to 9 bits per token, ending each group with a 0."""
    n_groups = _n_packed_groups(len(tokens))
    bits = np.zeros(n_groups + len(tokens), bool)
    bits[np.sort(tokens % n_groups) + np.arange(len(tokens))] = True
    return np.packbits(bits).tobytes()


def _unpack_groups(vector: bytes) -> np.ndarray:
    bit_positions = np.flatnonzero(np.unpackbits(np.frombuffer(vector, np.uint8)))
    return bit_positions - np.arange(len(bit_positions))


def _n_packed_groups(size: int) -> int:
    """Return a power of two, so a larger set's groups map onto a smaller set's by modulo."""
    return 1 << (PACKED_GROUPS_PER_TOKEN * size - 1).bit_length()


def _encode_level_bits(points: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the sum of the lower corner, and a unary bitset of each point's counts above it.

    The element-wise minimum of two points sums to that value plus the popcount of their ANDed bits.
    """
    lower = points.min(axis=0).astype(np.int64)
    extents = points.max(axis=0) - lower
    groups = np.repeat(np.arange(len(lower)), extents)
    levels = concat_ranges(lower, extents)
    bits = np.stack([np.packbits(point[groups] > levels) for point in points])
    return int(lower.sum()), np.pad(bits, [(0, 0), (0, 8 - bits.shape[1] % 8)]).view(
        np.uint64
    )


class CountTree(ABC):
    """Generates candidate pairs of non-empty `sets` whose Jaccard index may reach `percent`."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int, n_groups: int) -> None:
        self.percent = percent
        self.sizes = np.array([len(tokens) for tokens in sets])
        counts = (np.bincount(tokens % n_groups, minlength=n_groups) for tokens in sets)
        self.points = np.stack(
            [row.astype(np.min_scalar_type(row.max())) for row in counts]
        )
        self.common, self.bits = _encode_level_bits(self.points)

    def tree(self, members: np.ndarray) -> TreeNode:
        """Bulk-load the given sets top-down, splitting on the widest dimension or on set size."""
        points = self.points[members]
        sizes = self.sizes[members]
        upper, children = points.max(axis=0), ()
        if len(members) > LEAF_SIZE:
            extents = upper - points.min(axis=0)
            sort_key = (
                sizes if np.ptp(sizes) > extents.max() else points[:, extents.argmax()]
            )
            n_children = min(FANOUT, -(-len(members) // LEAF_SIZE))
            child_members = np.array_split(
                members[np.argsort(sort_key, kind="stable")], n_children
            )
            children = tuple(map(self.tree, child_members))
        return TreeNode(members, upper, int(sizes.min()), int(sizes.max()), children)

    @abstractmethod
    def _is_decided(self, members: np.ndarray) -> bool:
        """Return whether these sets can be pruned because no pair of them can change the result."""

    def _is_enough(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def _candidates(self, left: TreeNode, right: TreeNode) -> Iterator[IndexPairs]:
        bound = min(
            int(np.minimum(left.upper, right.upper).sum()),
            left.max_size,
            right.max_size,
        )
        if not self._is_enough(bound, left.min_size + right.min_size):
            return
        if self._is_decided(np.concatenate([left.members, right.members])):
            return
        if not left.children and not right.children:
            a, b = self._leaf_candidates(left, right)
            if len(a):
                yield a, b
        elif left is right:
            for pair in combinations_with_replacement(left.children, 2):
                yield from self._candidates(*pair)
        else:
            for pair in product(left.children or [left], right.children or [right]):
                yield from self._candidates(*pair)

    def _leaf_candidates(self, left: TreeNode, right: TreeNode) -> IndexPairs:
        a, b = left.members, right.members
        popcounts = np.bitwise_count(self.bits[a, None] & self.bits[b])
        bounds = self.common + popcounts.sum(axis=2, dtype=np.int64)
        is_candidate = self._is_enough(bounds, self.sizes[a, None] + self.sizes[b])
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        return a[rows], b[columns]


class CountVectorFilter(CountTree):
    """Uses `pack_counts` vectors to flag sets that may be similar to a set with a different id."""

    def __init__(self, vectors: Sequence[bytes], ids: np.ndarray, percent: int) -> None:
        groups = [_unpack_groups(vector) for vector in vectors]
        super().__init__(groups, percent, _n_packed_groups(min(map(len, groups))))
        self.ids = ids
        self.survives = np.zeros(len(ids), bool)

    def survivors(self, left: TreeNode, right: TreeNode) -> np.ndarray:
        """Return a mask of the sets in any candidate pair, between two trees or within one."""
        for a, b in self._candidates(left, right):
            ids_differ = self.ids[a] != self.ids[b]
            self.survives[a[ids_differ]] = self.survives[b[ids_differ]] = True
        return self.survives

    def _is_decided(self, members: np.ndarray) -> bool:
        return self.survives[members].all()


class CountTreeJoin(CountTree):
    """Finds the pairs of sorted, non-empty `sets` whose Jaccard index is at least `percent`."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int) -> None:
        # With about two groups per token, few differing tokens collide and loosen the bound.
        n_groups = int(
            np.clip(2 * sum(map(len, sets)) / len(sets), MIN_GROUPS, MAX_GROUPS)
        )
        super().__init__(sets, percent, n_groups)
        self.sets = sets
        self.labels = np.arange(len(sets))

    def links(self, left: TreeNode, right: TreeNode) -> Iterator[tuple[int, int, int]]:
        """Yield the similar pairs between two trees, or within one, with their exact overlap.

        Pairs that `connect` has already merged into the same component are skipped.
        """
        for left_indices, right_indices in self._candidates(left, right):
            for a, b in zip(left_indices.tolist(), right_indices.tolist()):
                if self.labels[a] != self.labels[b]:
                    overlap = self._overlap(a, b)
                    if self._is_enough(overlap, self.sizes[a] + self.sizes[b]):
                        yield a, b, overlap

    def connect(self, a: int, b: int) -> None:
        """Merge the connected component of set `b` into that of set `a`."""
        self.labels[self.labels == self.labels[b]] = self.labels[a]

    def _overlap(self, a: int, b: int) -> int:
        positions = self.sets[a].searchsorted(self.sets[b])
        return np.count_nonzero(
            self.sets[a].take(positions, mode="clip") == self.sets[b]
        )

    def _is_decided(self, members: np.ndarray) -> bool:
        return (self.labels[members] == self.labels[members[0]]).all()
