"""Enhanced suffix arrays of short strings, and the maximal repeats in their interval tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class SuffixArray:
    """All suffixes of ``size`` bytes or more of many short strings (under 128 bytes), sorted.

    ``suffixes`` holds their positions in ``data`` in order, ``common`` the length of the prefix that
    each shares with the one before it. Nothing is shared beyond the end of a string.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, size: int):
        lengths = np.diff(np.concatenate([[0], ends]))
        left = np.repeat(ends, lengths) - np.arange(len(data))  # bytes to the string's end
        words = np.zeros(len(data) + 128, dtype=np.uint64)  # 8 bytes each, in the order of their bytes
        for k in range(8):  # bytes beyond the end count as 0; ``left`` tells them from real ones
            words[:len(data)] = words[:len(data)] << np.uint64(8) | np.where(left > k, np.roll(data, -k), 0).astype(np.uint64)
        at = np.flatnonzero(left >= size)
        room = left[at]
        keys = [np.where(room > k, words[at + k], 0) for k in range(0, int(lengths.max(initial=0)), 8)]
        order = np.lexsort([room, *keys[::-1]])
        self.suffixes, room = at[order], room[order]
        self.common = np.zeros(len(at), dtype=np.int64)
        equal = np.ones(max(len(at) - 1, 0), dtype=bool)
        for key in keys:
            differ = key[order[1:]] ^ key[order[:-1]]
            # Equal bytes at the start of two words; 8 if the words are equal.
            same = sum((differ >> np.uint64(56 - 8 * k) == 0).astype(np.int64) for k in range(8))
            self.common[1:] += same * equal
            equal &= same == 8
        self.common[1:] = np.minimum(self.common[1:], np.minimum(room[1:], room[:-1]))
        self.before = np.roll(data, 1).astype(np.int64)
        self.before[np.concatenate([[0], ends[:-1]])] = -1 - np.arange(len(ends))  # a start differs from all

    def maximal_repeats(self, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """Length (``least`` or more) and positions of every group of equal strings that can't be extended.

        A stack holds the open intervals of common prefixes. An interval is reported as it closes,
        if the bytes before its suffixes differ; else the group is part of a longer one.
        """
        starts = np.flatnonzero(self.common < least)
        before = self.before[self.suffixes]
        if not len(starts):
            return
        sizes = np.diff(np.append(starts, len(self.suffixes)))
        # Where all suffixes of a run have the same byte before them, no interval inside is maximal.
        diverse = np.minimum.reduceat(before, starts) != np.maximum.reduceat(before, starts)
        for first, size in zip(starts[diverse & (sizes > 1)].tolist(), sizes[diverse & (sizes > 1)].tolist()):
            common = self.common[first + 1:first + size].tolist() + [0]
            open_: list[tuple[int, int]] = []  # (common length, first suffix), lengths ascending
            for k, length in enumerate(common):
                begin = k
                while open_ and open_[-1][0] > length:
                    depth, begin = open_.pop()
                    group = slice(first + begin, first + k + 1)
                    if (before[group] != before[group.start]).any():
                        yield depth, self.suffixes[group]
                if length >= least and (not open_ or open_[-1][0] < length):
                    open_.append((length, begin))
