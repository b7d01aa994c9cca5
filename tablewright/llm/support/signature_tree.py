"""Find similar sets within a tile using a signature tree self-join.

Every token shared by at least two sets in the tile gets its own bit, so bitmap overlaps are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import Self

import numpy as np

from tablewright.llm.support.arrays import Grouping, RaggedArray
from tablewright.llm.support.prefixes import meets_jaccard_threshold

SETS_PER_LEAF = 32


@dataclass(frozen=True)
class SignatureNode:
    """A tree node holding set indices, the bitwise OR of their token bitmaps, and their minimum and maximum size."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple[Self, ...] = ()

    @classmethod
    def over(cls, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray) -> Self:
        """Build a balanced tree whose leaves hold consecutive ``members``."""
        min_size = int(sizes[members].min())
        max_size = int(sizes[members].max())
        if len(members) <= SETS_PER_LEAF:
            return cls(
                members, np.bitwise_or.reduce(bitmaps[members]), min_size, max_size
            )
        left, right = (
            cls.over(half, bitmaps, sizes) for half in np.array_split(members, 2)
        )
        return cls(
            members, left.bitmap | right.bitmap, min_size, max_size, (left, right)
        )

    def may_link(self, other: Self, threshold: Fraction) -> bool:
        """Check whether the Jaccard upper bound (maximum overlap, minimum feasible sizes) meets ``threshold``."""
        max_overlap = min(
            int(_popcount(self.bitmap & other.bitmap)), self.largest, other.largest
        )
        return meets_jaccard_threshold(
            max_overlap,
            max(self.smallest, max_overlap) + max(other.smallest, max_overlap),
            threshold,
        )


def link_by_signature_tree(
    sets: RaggedArray, undecided: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the ``undecided`` pairs of non-empty sets that meet the Jaccard ``threshold``."""
    bitmaps = build_token_bitmaps(sets)
    sizes = sets.sizes
    linked = np.zeros_like(undecided)
    for left, right in iter_candidate_leaf_pairs(
        build_signature_tree(sets, bitmaps), threshold
    ):
        pairs = np.ix_(left.members, right.members)
        if undecided[pairs].any():
            words = np.flatnonzero(left.bitmap & right.bitmap)
            overlaps = _popcount(
                bitmaps[np.ix_(left.members, words)][:, None]
                & bitmaps[np.ix_(right.members, words)]
            )
            size_sums = sizes[left.members, None] + sizes[right.members]
            linked[pairs] = undecided[pairs] & meets_jaccard_threshold(
                overlaps, size_sums, threshold
            )
    return linked


def build_token_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Return a bitmap of 64-bit words per set. Frequent tokens come first, so that they occupy few words."""
    token_groups = Grouping.by([sets.values])
    token_counts = token_groups.sizes
    n_shared = np.count_nonzero(token_counts > 1)
    bit_indices = np.argsort(np.argsort(-token_counts))[token_groups.group_numbers()]
    shared = RaggedArray(bit_indices, sets.offsets).where(bit_indices < n_shared)
    bitmaps = np.zeros((len(sets), n_shared // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (shared.owners(), shared.values // 64),
        1 << (shared.values % 64).astype(np.uint64),
    )
    return bitmaps


def build_signature_tree(sets: RaggedArray, bitmaps: np.ndarray) -> SignatureNode:
    """Build the tree, sorting by smallest token (a MinHash) and then by size so that similar sets share nodes."""
    return SignatureNode.over(
        np.lexsort((sets.sizes, sets.values[sets.offsets[:-1]])), bitmaps, sets.sizes
    )


def iter_candidate_leaf_pairs(
    root: SignatureNode, threshold: Fraction
) -> Iterator[tuple[SignatureNode, SignatureNode]]:
    """Yield each candidate pair of leaves once, pruning node pairs that cannot meet ``threshold``."""
    stack = [(root, root)]
    while stack:
        left, right = stack.pop()
        if not left.may_link(right, threshold):
            continue
        if not left.children and not right.children:
            yield left, right
        elif left is right:
            stack.extend(combinations_with_replacement(left.children, 2))
        else:
            stack.extend(product(left.children or [left], right.children or [right]))


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int64)
