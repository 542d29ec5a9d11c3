"""Hashed word shingles of whole texts, computed on flat byte arrays."""

from __future__ import annotations

import hashlib

import numpy as np

#: Text bytes hashed at once.
PIECE = 1 << 20

_POWERS = np.full(64, 0x9E3779B97F4A7C15, np.uint64)
_FACTORS = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[0]
    return x ^ (x >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.full(2 * n, 0x9E3779B97F4A7C15, np.uint64)
    return np.multiply.accumulate(_POWERS[:n]) if n > 64 else _SHORT[:n]


_SHORT = np.multiply.accumulate(_POWERS)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in ``raw``, and the ``n + 1`` offsets of each text's words.

    Words are runs of bytes other than space and the controls from tab to
    carriage return; A-Z count as a-z.
    """
    hashes, starts_at = [], []
    begins = np.zeros(len(raw) + 1, bool)
    begins[offsets] = True
    at = 0
    while at < len(raw):
        end = min(at + PIECE, len(raw))
        while end < len(raw) and not begins[end] and raw[end] != 32 and not 9 <= raw[end] <= 13:
            end = min(end + 1, len(raw))
        piece = raw[at:end]
        blank = (piece == 32) | ((piece >= 9) & (piece <= 13))
        start = ~blank
        start[1:] &= blank[:-1] | begins[at + 1 : end]
        first = np.flatnonzero(start)
        if len(first):
            lower = piece + ((piece >= 65) & (piece <= 90)) * np.uint8(32)
            place = np.arange(first[0], len(piece)) - np.repeat(first, np.diff(np.append(first, len(piece))))
            place[blank[first[0] :]] = 0
            value = _powers(int(place.max()) + 1)[place] * (lower[first[0] :].astype(np.uint64) + np.uint64(1))
            value[blank[first[0] :]] = 0
            hashes.append(mix(np.add.reduceat(value, first - first[0])))
            starts_at.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``width`` words of each text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words, at = word_hashes(raw, offsets)
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        runs = (runs ^ words[k : k + len(runs)]) * _FACTORS[1] + _FACTORS[2]
    runs = mix(runs)
    out = []
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= width:
            out.append(np.unique(runs[begin : end - width + 1]))
        elif end > begin:
            whole = hashlib.blake2b(words[begin:end].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64))
        else:
            out.append(words[:0])
    return out
