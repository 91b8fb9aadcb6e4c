"""Suffix arrays of joined byte strings, and the strings of a fixed length that they repeat.

Strings are held with every byte raised by one, which UTF-8 leaves room for, so
that zero bytes can end them.
"""

from __future__ import annotations

import numpy as np

#: A number of eight bytes starts with as many zero bytes as there are of these that its inverse reaches.
_LOWEST = np.array([(1 << 64) - (1 << 8 * (8 - i)) for i in range(1, 8)], dtype=np.uint64)


def joined(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All strings in one array, each ended by a zero, and where each starts."""
    lengths = np.array([len(s) + 1 for s in strings])
    data = np.frombuffer(b"\xff".join(strings) + b"\xff" * (depth + 9), dtype=np.uint8) + np.uint8(1)
    return data, np.cumsum(lengths) - lengths


def eight_bytes(data: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first n positions on, as one number that sorts like them."""
    words = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | data[i : n + i]
    return words


def suffix_array(data: np.ndarray, n: int) -> np.ndarray:
    """The first n positions, sorted by the bytes that follow.

    Positions are first sorted by eight bytes.  Each refinement then doubles
    the compared length by sorting only groups that are still tied, by the rank
    of the position that lies the compared length ahead.
    """
    words = eight_bytes(data, n)
    order = np.argsort(words)
    words = words[order]
    first = np.append(True, words[1:] != words[:-1])
    starts = np.flatnonzero(first)
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order] = 1 + np.repeat(starts, np.diff(np.append(starts, n)))
    width = 8
    while True:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            return order
        own = order[tied]
        ahead, group = rank[np.minimum(own + width, n)], rank[own]
        again = np.argsort(group * (n + 2) + ahead)
        order[tied], ahead, group = own[again], ahead[again], group[again]
        new = np.append(True, (group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1]))
        first[tied] = new
        starts = np.flatnonzero(new)
        rank[order[tied]] = 1 + np.repeat(tied[starts], np.diff(np.append(starts, len(tied))))
        width *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """For each place in the suffix array, the bytes shared with the place before, up to ``depth``.

    Neighbours are compared eight bytes at a time, all that still agree side by
    side.  No shared bytes reach past the end of a string.
    """
    words = eight_bytes(data, len(data) - 8)
    shared = np.zeros(len(order), dtype=np.int64)
    growing = np.arange(1, len(order))
    own, before = order[1:], order[:-1]
    for have in range(0, depth, 8):
        differ = words[own + have] ^ words[before + have]
        ended = np.flatnonzero(differ)
        # The first byte is the highest, so equal bytes leave leading zeros.
        shared[growing[ended]] = have + np.searchsorted(_LOWEST, ~differ[ended], side="right")
        agree = np.flatnonzero(differ == 0)
        growing, own, before = growing[agree], own[agree], before[agree]
    shared[growing] = depth
    left = np.repeat(np.cumsum(lengths + 1) - 1, lengths + 1) - np.arange(len(order))
    return np.minimum(np.minimum(shared, left[order]), depth)


def repeated_starts(strings: list[bytes], depth: int) -> list[np.ndarray]:
    """For each string, a flag for every start of ``depth`` bytes that also stand elsewhere."""
    data, starts = joined(strings, depth)
    lengths = np.array([len(s) for s in strings])
    order = suffix_array(data, int(starts[-1] + lengths[-1]) + 1)
    long = common_prefixes(data, order, lengths, depth) >= depth
    flags = np.zeros(len(order), dtype=bool)
    flags[order] = long | np.append(long[1:], False)
    return [flags[a : a + n - depth + 1] for a, n in zip(starts, lengths)]


def sorted_strings(strings: list[bytes], depth: int) -> np.ndarray:
    """Every string of ``depth`` bytes in the strings, in suffix-array order."""
    data, starts = joined(strings, depth)
    lengths = np.array([len(s) for s in strings])
    order = suffix_array(data, int(starts[-1] + lengths[-1]) + 1)
    full = np.concatenate([a + np.arange(n - depth + 1) for a, n in zip(starts, lengths)])
    wanted = np.zeros(len(order), dtype=bool)
    wanted[full] = True
    return windows(data, order[wanted[order]], depth)


def windows(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The strings of ``depth`` bytes at the given positions, as one comparable item each."""
    view = np.lib.stride_tricks.sliding_window_view(data, depth)[at]
    return np.ascontiguousarray(view).view(f"S{depth}").ravel()


def starts_found_in(strings: list[bytes], others: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each string, a flag for every start whose ``depth`` bytes are among sorted others."""
    data, starts = joined(strings, depth)
    out = []
    for start, string in zip(starts, strings):
        own = windows(data, start + np.arange(len(string) - depth + 1), depth)
        place = np.minimum(np.searchsorted(others, own), len(others) - 1)
        out.append(others[place] == own)
    return out
