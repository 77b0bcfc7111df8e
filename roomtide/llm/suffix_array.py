"""Batched suffix array construction for many short texts, using Lyndon grouping (Baier, 2016).

Suffixes are initially grouped by their first byte, and the groups are processed in descending order. By the
time a group is processed, its members share their longest Lyndon prefix. Each member's previous-smaller pointer
leads to a suffix whose prefix is extended by that Lyndon word, and those suffixes are promoted to a new group.
A second pass visits the groups in ascending order and sorts the suffixes within each. The algorithm needs no
symbol renaming or recursion.

The groups of one text must be processed sequentially, but texts are independent of each other. Each step
therefore handles the next group of every text, which lets NumPy vectorize across texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roomtide.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
)

_INDEX_DTYPE = np.int32


class _GroupStep(NamedTuple):
    """One group per text. Members form runs that repeat the group's Lyndon word, each followed by suffix ``after``."""

    members: np.ndarray
    repeats: np.ndarray
    after: np.ndarray


def _run_sizes(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate([starts[1:], [total]]) - starts


class _SuffixGroups:
    """Ordered groups of the suffixes of all texts. A group's id is its first index in the suffix array.

    Each text is delimited by two sentinels (``marks``), which sort before every byte and are never processed.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.marks = sizes_to_offsets(sizes + 1)
        symbols = np.insert(data.astype(np.uint16) + 1, sizes_to_offsets(sizes), 0)
        self.n = n = len(symbols)
        self.previous = np.arange(-1, n - 1, dtype=_INDEX_DTYPE)
        self.following = np.arange(1, n + 1, dtype=_INDEX_DTYPE)
        self.group_of = np.empty(n, _INDEX_DTYPE)
        self.group_ending_at = np.empty(n + 1, _INDEX_DTYPE)
        self.end, self.roll_start, self.roll_size = np.empty((3, n), _INDEX_DTYPE)
        # Each group's initial members in text order. Members promoted later are skipped on read, not deleted.
        self.rolls = np.empty(2 * n, _INDEX_DTYPE)
        self.n_enrolled = 0

        group_keys = sizes_to_group_ids(np.append(sizes + 1, 1)) << 9 | symbols
        sorted_keys = np.sort(group_keys << 32 | np.arange(n))
        starts = find_run_starts(sorted_keys >> 32)
        self._found(sorted_keys & 0xFFFFFFFF, starts, starts, _run_sizes(starts, n))

    def _found(
        self,
        members: np.ndarray,
        starts: np.ndarray,
        groups: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Create a group for each run of ``members`` beginning at an offset in ``starts``."""
        self.group_of[members] = groups.repeat(sizes)
        self.end[groups], self.group_ending_at[groups + sizes] = groups + sizes, groups
        self.roll_start[groups], self.roll_size[groups] = (
            self.n_enrolled + starts,
            sizes,
        )
        self.rolls[self.n_enrolled : self.n_enrolled + len(members)] = members
        self.n_enrolled += len(members)

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split suffixes into new groups at the upper end of their current groups, in ascending order of ``repeats``."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts = find_run_starts(keys)
        old_ids = keys[starts] >> 32
        n_at_or_above = keys.searchsorted(old_ids + 1 << 32) - starts
        new_ids = self.end[old_ids] - n_at_or_above
        lowest = find_run_starts(old_ids)
        shrunk = lowest[new_ids[lowest] > old_ids[lowest]]
        self.end[old_ids[shrunk]], self.group_ending_at[new_ids[shrunk]] = (
            new_ids[shrunk],
            old_ids[shrunk],
        )
        self._found(suffixes[order], starts, new_ids, _run_sizes(starts, len(keys)))

    def _process(self, groups: np.ndarray) -> _GroupStep:
        sizes = self.roll_size[groups]
        initial_members = self.rolls[
            concat_ranges(self.roll_start[groups], sizes)
        ].astype(np.intp)
        members = initial_members[
            self.group_of[initial_members] == groups.repeat(sizes)
        ]
        previous = self.previous[members].astype(np.intp)
        starts = np.concatenate([[True], previous[1:] != members[:-1]]).nonzero()[0]
        repeats = _run_sizes(starts, len(members))
        prev_smaller = previous[starts]
        next_smaller = self.following[members[starts + repeats - 1]]
        self.following[prev_smaller], self.previous[next_smaller] = (
            next_smaller,
            prev_smaller,
        )
        self._promote(prev_smaller, repeats)
        return _GroupStep(
            members.astype(_INDEX_DTYPE), repeats.astype(_INDEX_DTYPE), next_smaller
        )

    def descend(self) -> list[_GroupStep]:
        """Process the groups of every text in descending order."""
        steps = []
        lower_bounds = self.marks[:-1] + 1
        cursors = self.marks[1:]
        while (is_active := cursors > lower_bounds).any():
            lower_bounds = lower_bounds[is_active]
            cursors = self.group_ending_at[cursors[is_active]].astype(np.intp)
            steps.append(self._process(cursors))
        return steps

    def emit(self, steps: list[_GroupStep]) -> np.ndarray:
        """Return each suffix's rank, ordering each group by repeat count and then by the suffix after the repeats."""
        ranks = np.empty(self.n, _INDEX_DTYPE)
        ranks[self.marks] = self.marks
        for members, repeats, next_smaller in reversed(steps):
            groups = self.group_of[members].astype(np.int64)
            indices = np.arange(len(members))
            repeats_left = repeats.cumsum().repeat(repeats) - indices - 1
            next_ranks = ranks[next_smaller].repeat(repeats)
            # A text's trailing sentinel is ranked in the next text's range, but must sort first within its own text.
            order = (
                (groups + repeats_left) << 32
                | np.where(next_ranks < groups, next_ranks, 0)
            ).argsort(kind="stable")
            starts = find_run_starts(groups)
            ranks[members[order]] = (
                groups + indices - starts.repeat(_run_sizes(starts, len(members)))
            )
        return ranks


def suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of consecutive texts with the given sizes, as offsets into ``data``."""
    grouping = _SuffixGroups(data, sizes)
    ranks = np.delete(grouping.emit(grouping.descend()), grouping.marks)
    suffixes = np.empty(len(data), _INDEX_DTYPE)
    suffixes[ranks - sizes_to_group_ids(sizes) - 1] = np.arange(
        len(data), dtype=_INDEX_DTYPE
    )
    return suffixes
