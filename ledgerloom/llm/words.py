"""Word and shingle hashes of UTF-8 text, computed with whole-array operations.

Words are runs of bytes other than the six ASCII blanks; A-Z count as a-z.
Every word becomes a 64-bit number, and a shingle of k words a 64-bit mix of
its words' numbers, so equal shingles have equal numbers in every process and
different ones collide with a chance of about one in 2**64.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: Also every other printable ASCII character that is no letter or digit.
BLANKS_AND_MARKS = BLANKS.copy()
BLANKS_AND_MARKS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_LOWER_VALUES = BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base, modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` reads the hash of any span."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), equal for equal content wherever it stands."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; null counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def word_spans(data: np.ndarray, blanks: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end among the bytes."""
    edge = np.ones(len(data) + 2, dtype=bool)
    edge[1:-1] = blanks[data]
    edges = np.flatnonzero(edge[1:] != edge[:-1])
    return edges[::2], edges[1::2]


def lower_sums(data: np.ndarray) -> np.ndarray:
    """Running sums over the bytes for :func:`span_hashes`, with A-Z as a-z."""
    return prefix_sums(_LOWER_VALUES[data])


def word_hashes(text: str | None, blanks: np.ndarray = BLANKS) -> np.ndarray:
    """One number for each word of the text, in order; null and blank texts have none."""
    data = text_bytes(text)
    return span_hashes(lower_sums(data), *word_spans(data, blanks))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """One number for each run of k words, in order.

    A text of fewer than k words has its whole word sequence as one shingle,
    and a text without words has none.
    """
    if not len(words):
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    out = np.full(n, k, dtype=np.uint64)
    for j in range(k):
        out = (out ^ words[j : n + j]) * np.uint64(_ODD)
        out ^= out >> np.uint64(29)
    return mix(out)


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    return np.unique(shingles(word_hashes(text), k))
