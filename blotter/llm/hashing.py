"""Vectorised 64-bit hashes of the words and character runs of many texts.

A run of bytes ``b[s:e]`` hashes to ``sum(code[b[i]] * M**(i - s))`` modulo
2**64, mixed at the end.  Running sums give the hash of any run in constant
time, so neither words nor shingles are ever built as Python strings.
"""

from __future__ import annotations

import numpy as np

WORD_SPACE = bytes([9, 10, 11, 12, 13, 32])
MULTIPLIER = 0x9E3779B97F4A7C15
SLICE = 1 << 19

_tables: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier, and their inverses, for ``size`` positions."""
    if "up" not in _tables or len(_tables["up"]) < size:
        room = max(size, SLICE + 1)
        for name, factor in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
            factors = np.full(room, factor, np.uint64)
            factors[0] = 1
            _tables[name] = np.multiply.accumulate(factors)
    return _tables["up"], _tables["down"]


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random-looking value for each byte; A-Z may share those of a-z."""
    values = np.arange(256, dtype=np.uint64)
    if fold_case:
        values[65:91] += np.uint64(32)
    return mixed(values + np.uint64(0x5851F42D4C957F2D))


def run_sums(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums ``s`` and scales ``d`` of ``data``.

    ``(s[e] - s[b]) * d[b]`` is the unmixed hash of ``data[b:e]``.
    """
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return sums, down[: len(data) + 1]


def run_hashes(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Hash of each run ``data[start:end]``; both bounds must not decrease."""
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        low = start[first]
        last = max(first + 1, int(np.searchsorted(end, low + SLICE, side="right")))
        high = end[last - 1]
        sums, down = run_sums(data[low:high], codes)
        s, e = start[first:last] - low, end[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mixed(out)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the word offset of each text.

    A word is a longest run of bytes of one kind other than 0 inside a text.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    kind = kinds[data]
    starts_here = np.empty(len(data), bool)
    starts_here[0] = True
    np.not_equal(kind[1:], kind[:-1], out=starts_here[1:])
    starts_here[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(starts_here)
    end = np.append(start[1:], len(data))
    word = kind[start] != 0
    start, end = start[word], end[word]
    return run_hashes(data, start, end, byte_codes(fold_case)), np.searchsorted(start, offsets)


def space_kinds() -> np.ndarray:
    """Kinds that split at the six ASCII white-space bytes only."""
    kinds = np.ones(256, np.uint8)
    kinds[list(WORD_SPACE)] = 0
    return kinds


def punctuation_kinds() -> np.ndarray:
    """Kinds that also part letters and digits from punctuation."""
    kinds = np.full(256, 2, np.uint8)
    kinds[:33] = 0
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        kinds[low:high] = 1
    return kinds


def shingle_sets(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text.

    A text with fewer words has its whole sequence as one shingle, and a text
    without words has none.
    """
    rolled = words.copy()
    for step in range(1, size):
        rolled = rolled[: max(0, len(words) - step)]
        rolled *= np.uint64(MULTIPLIER)
        rolled += words[step : step + len(rolled)]
        rolled = mixed(rolled)
    out = []
    for first, last in zip(offsets[:-1], offsets[1:]):
        if last - first >= size:
            out.append(np.unique(rolled[first : last - size + 1]))
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for word in words[first:last]:
                whole = mixed(whole * np.uint64(MULTIPLIER) + word)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
