"""Hash the word shingles of many texts at once with numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229).integers(0, 2**63, 4096, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in one array, and the number of words of each text.

    Words are parted by ASCII white space and control characters; case doesn't count.
    """
    raw = [text.lower().encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = data > 32
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    ends = np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    size = ends - starts
    # Position in its word of each character that belongs to one.
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    values = (data[data > 32].astype(np.uint64) + np.uint64(1)) * _RANDOM[at & 4095]
    hashes = mixed(np.add.reduceat(values, np.cumsum(size) - size) + size.astype(np.uint64))
    borders = np.cumsum([0, *(len(x) + 1 for x in raw)])
    return hashes, np.diff(np.searchsorted(starts, borders))


def shingle_hashes(texts: list[str], width: int) -> list[np.ndarray]:
    """The hashes of ``width`` words in a row, for each text; a shorter text is one shingle."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    joined = np.zeros(len(words), np.uint64)
    for k in range(width):
        joined[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:] * _RANDOM[k], 0).astype(np.uint64)
    joined = mixed(joined)
    return [
        joined[end - n : end - width + 1] if n >= width else joined[end - n : end - n + min(n, 1)]
        for end, n in zip(ends.tolist(), counts.tolist(), strict=True)
    ]
