"""An enhanced suffix array and its longest-common-prefix (LCP) interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004).

The array is sparse. If all occurrences of a window are preceded by the same byte, no maximal repeat can start with
that window, so its suffixes are omitted. A long duplicate keeps one suffix per position where a match with another
copy begins.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tablewright.llm.support.arrays import Grouping, RaggedArray
from tablewright.llm.support.hashing import valid_window_mask, hash_windows

_ROOT = 0


def _get_preceding_bytes(texts: RaggedArray, positions: np.ndarray) -> np.ndarray:
    """Return the byte before each position, or a unique negative sentinel at the start of a text."""
    preceding = np.roll(texts.values, 1).astype(np.int32)
    starts = texts.offsets[:-1][texts.sizes > 0]
    preceding[starts] = -1 - np.arange(len(starts))
    return preceding[positions]


@dataclass(frozen=True)
class SuffixArray:
    """Suffix positions in sorted order, and each suffix's LCP length with the next. Suffixes end at text boundaries."""

    positions: np.ndarray
    common_prefixes: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, min_length: int) -> Self:
        """Sort the suffixes at which a maximal repeat of at least ``min_length`` bytes may start.

        These positions split the texts into *phrases*, each overlapping the next by one window. Identical texts are
        split identically and the phrases are prefix-free, so sorting phrase sequences sorts the suffixes (prefix-free
        parsing; Boucher et al., 2019).
        """
        starts = _find_repeat_starts(texts, min_length)
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
        next_starts = np.append(starts[1:], len(texts.values))[: len(starts)]
        is_last = next_starts >= text_ends
        content = texts.values.tobytes()
        ends = np.where(is_last, text_ends, next_starts + min_length)
        interned = {}
        phrases = [
            interned.setdefault(phrase := content[a:b], phrase)
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        rank_by_phrase = {phrase: rank for rank, phrase in enumerate(sorted(interned))}
        phrase_ranks = np.array(
            [rank_by_phrase[phrase] for phrase in phrases], np.int64
        )
        # Give the last phrase of each text a unique rank so that comparisons stop at text boundaries.
        levels = _prefix_doubling_ranks(
            Grouping.by(
                [phrase_ranks, np.arange(len(starts)) * is_last]
            ).group_numbers()
        )
        order = np.argsort(levels[-1])

        left, right = order[:-1].copy(), order[1:].copy()
        for level in reversed(range(len(levels))):
            n_matched = (levels[level][left] == levels[level][right]) * 2**level
            left, right = left + n_matched, right + n_matched
        phrase_lcps = [
            _common_prefix_length(phrases[a], phrases[b])
            for a, b in zip(left.tolist(), right.tolist())
        ]
        return cls(
            starts[order],
            starts[left] - starts[order[:-1]] + np.array(phrase_lcps, np.int64),
        )


def _find_repeat_starts(texts: RaggedArray, length: int) -> np.ndarray:
    """Return the positions of windows with differing preceding bytes. Hash collisions only add false positives."""
    positions = np.flatnonzero(valid_window_mask(texts, length))
    groups = Grouping.by([hash_windows(texts.values, length)[positions]])
    preceding = _get_preceding_bytes(texts, positions)[groups.order]
    n_changes = np.cumsum(preceding != np.roll(preceding, 1), dtype=np.int32)
    sizes = groups.sizes
    is_left_diverse = n_changes[groups.starts + sizes - 1] > n_changes[groups.starts]
    return np.sort(positions[groups.order[np.repeat(is_left_diverse, sizes)]])


def _prefix_doubling_ranks(ranks: np.ndarray) -> list[np.ndarray]:
    """Rank each suffix by its first 1, 2, 4, ... symbols until all ranks are unique (Manber and Myers, 1993)."""
    levels = [ranks.astype(np.int32)]
    while ranks.max(initial=-1) < len(ranks) - 1:
        ranks = Grouping.by(
            [ranks, np.roll(ranks, -(2 ** (len(levels) - 1)))]
        ).group_numbers()
        levels.append(ranks.astype(np.int32))
    return levels


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    if left is right:
        return length
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


@dataclass(frozen=True)
class LcpIntervalTree:
    """The nested intervals of a suffix array whose suffixes share a prefix; node 0 is the root and spans the array.

    A node's prefix is right-maximal. If its suffixes are also preceded by different bytes, it is left-maximal too,
    making it a maximal repeat that occurs at every position in the interval.
    """

    positions: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    is_maximal: np.ndarray
    # ``edges`` lists (node, parent) pairs in post-order; ``holders`` gives the deepest node containing each suffix.
    edges: list[tuple[int, int]]
    holders: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, min_length: int) -> Self:
        """Find the intervals with an LCP of at least ``min_length`` bytes, in one pass with a stack of open intervals."""
        suffixes = SuffixArray.of(texts, min_length)
        lcps = np.where(
            suffixes.common_prefixes >= min_length, suffixes.common_prefixes, 0
        )
        lengths, firsts, lasts, edges, suffix_nodes, stack = (
            [0],
            [0],
            [0],
            [],
            [],
            [_ROOT],
        )

        def push_if_longer(length: int, first: int) -> None:
            if length > lengths[stack[-1]]:
                stack.append(len(lengths))
                lengths.append(length)
                firsts.append(first)
                lasts.append(first)

        for index, lcp in zip(range(len(suffixes.positions)), [*lcps.tolist(), 0]):
            push_if_longer(lcp, index)
            suffix_nodes.append(stack[-1])
            while lcp < lengths[stack[-1]]:
                node = stack.pop()
                lasts[node] = index
                push_if_longer(lcp, firsts[node])
                edges.append((node, stack[-1]))

        preceding = _get_preceding_bytes(texts, suffixes.positions)
        n_changes = np.append(0, np.cumsum(preceding[1:] != preceding[:-1]))
        lengths, firsts, lasts, suffix_nodes = (
            np.array(values, np.int64)
            for values in (lengths, firsts, lasts, suffix_nodes)
        )
        return cls(
            suffixes.positions,
            lengths,
            firsts,
            lasts,
            n_changes[lasts] > n_changes[firsts],
            edges,
            suffix_nodes,
        )

    def maximal_repeats(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the length of each maximal repeat with the positions of all its occurrences."""
        for node in np.flatnonzero(self.is_maximal):
            yield int(self.lengths[node]), self.positions[
                self.firsts[node] : self.lasts[node] + 1
            ]

    def longest_earlier_repeats(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return, for each suffix, the length of the longest repeat it shares with a document that has a lower ID.

        The length is 0 if there is no such repeat, or if it is not maximal, since a suffix further left then covers
        it. Runs in linear time, even though the total number of repeat occurrences may be quadratic.
        """
        min_doc_ids = np.full(len(self.lengths), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, self.holders, doc_ids)
        min_doc_ids = min_doc_ids.tolist()
        for node, parent in self.edges:
            min_doc_ids[parent] = min(min_doc_ids[parent], min_doc_ids[node])
        # For each node, find the nearest ancestor whose interval contains a lower document ID.
        ancestors = [_ROOT] * len(min_doc_ids)
        for node, parent in reversed(self.edges):
            ancestors[node] = (
                parent if min_doc_ids[parent] < min_doc_ids[node] else ancestors[parent]
            )
        nodes = np.where(
            np.array(min_doc_ids)[self.holders] < doc_ids,
            self.holders,
            np.array(ancestors)[self.holders],
        )
        return (self.lengths * self.is_maximal)[nodes]
