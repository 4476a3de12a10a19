"""Hashes of word shingles, computed for many texts at once.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A shingle is a 64-bit hash of consecutive words; a text with fewer words than a
shingle holds has its whole sequence as the only one, a text without words none.
"""

from __future__ import annotations

import numpy as np

_RATIO = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte; upper-case letters share those of lower-case ones.
_VALUES = _mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the index of each text's first.

    Words are sums of byte values times powers of an odd number, so differences
    of running sums give all words without a loop.
    """
    raw = [text.encode("utf-8") for text in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    space = _SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), np.uint64(_RATIO), np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * powers, dtype=np.uint64)])
    inverse = np.full(len(data), np.uint64(pow(_RATIO, -1, 1 << 64)), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    words = _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    begins = np.cumsum([1, *(len(x) + 1 for x in raw)])[:-1]
    return words, np.searchsorted(starts, begins)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes (unsigned 64-bit) of each text."""
    words, first = word_hashes([text or "" for text in texts])
    combined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        weight = np.uint64(_mix(np.array([i + 1000], np.uint64))[0] | np.uint64(1))
        combined += words[i : i + len(combined)] * weight
    combined = _mix(combined)
    sets = []
    for start, end in zip(first.tolist(), [*first[1:].tolist(), len(words)], strict=True):
        if end - start >= size:
            sets.append(np.unique(combined[start : end - size + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            for i, word in enumerate(words[start:end]):
                whole = _mix(np.array([whole ^ word], np.uint64) + np.uint64(i))[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
