"""Vectorised hashing of words and byte windows of text, alike on every machine.

A polynomial prefix sum over 64-bit byte codes gives the hash of any stretch of
text from two lookups, so millions of words or windows are hashed without a
Python loop. Results depend on the bytes alone.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at a time; keeps temporaries near the processor's cache.
CHUNK = 1 << 18

# Space and the control characters from tab to carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = {"size": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _tables["size"] < n:
        size = max(n, CHUNK + 4096)
        _tables.update(size=size, up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _tables["up"], _tables["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[s:e]`` for each pair of ascending ``starts`` and ``ends``."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        until = max(at + 1, int(np.searchsorted(ends, origin + CHUNK, side="right")))
        size = int(ends[until - 1]) - origin
        up, down = _power_tables(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[origin : origin + size]] * up[:size], out=sums[1:])
        s, e = starts[at:until] - origin, ends[at:until] - origin
        out[at:until] = (sums[e] - sums[s]) * down[s]
        at = until
    return mix64(out)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of non-blank bytes."""
    blank = BLANK[data]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(data) and not blank[0]:
        edge = np.concatenate(([0], edge))
    if len(edge) % 2:
        edge = np.concatenate((edge, [len(data)]))
    return edge[0::2], edge[1::2]


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring values; empty when there are fewer."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + size]
    return mix64(out)


def text_slabs(texts: list, limit: int = 1 << 20):
    """Group texts (str or None) into joined byte arrays of about ``limit`` bytes.

    Yields the index of the first text, the joined UTF-8 bytes with one newline after each
    text, and the offsets at which texts start (one more than there are texts). Lone
    surrogates, which UTF-8 lacks, become question marks.
    """
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1]) + 1
        if size >= limit or k == len(texts) - 1:
            offsets = np.concatenate(([0], np.cumsum([len(b) + 1 for b in held])))
            yield first, np.frombuffer(b"\n".join(held) + b"\n", dtype=np.uint8), offsets
            first, held, size = k + 1, [], 0
