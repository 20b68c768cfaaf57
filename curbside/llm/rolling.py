"""Rolling hashes of words and bytes, and packed arrays for exchanges between tasks.

A string's hash is the sum of its items' codes times powers of an odd base,
modulo 2**64.  Sums over a whole text then give the hash of any part of it by
one subtraction, and the base's inverse removes the part's position.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(20240229)
#: Random code of each byte, and the same with A-Z read as a-z.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Row 0: the first n powers of the base; row 1: those of its inverse."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, 1 << 16)), np.uint64)
        steps[:, 1:] = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers[:, :n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole code."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def running(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``part`` takes the hash of any part."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=out[1:])
    return out


def part(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` items; empty if there are fewer."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = running(codes)
    return mix((sums[width:] - sums[:n]) * powers(n)[1])


def word_codes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """Hash of each word; words are runs of characters other than ASCII white space."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space))
    return part(running((FOLDED_CODES if fold_case else BYTE_CODES)[data]), edges[::2], edges[1::2])


def pack(array: np.ndarray) -> bytes:
    """Bytes of an integer array, all lowest bytes first, which compresses well when the values are sorted or small."""
    return array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def bucket_slices(sorted_keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """Cut sorted 64-bit keys into ``buckets`` equal ranges: (bucket, slice) for those with keys."""
    limits = [min((b << 64) // buckets, (1 << 64) - 1) for b in range(1, buckets)]
    cuts = [0, *np.searchsorted(sorted_keys, np.array(limits, np.uint64)).tolist(), len(sorted_keys)]
    return [(b, slice(lo, hi)) for b, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys."""
    return np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(sorted_keys) else np.zeros(0, np.int64)
