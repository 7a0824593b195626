"""Numpy views of Arrow text columns, and hashes of words and byte strings computed over whole batches.

Texts are handled as their UTF-8 bytes. Words are runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, the same set that ``bytes.split()`` uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BREAKS = b" \t\n\v\f\r"
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(WORD_BREAKS)] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

#: Bytes hashed at a time: bounds the 64-bit arrays that hashing makes to a few MB each.
SPAN = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A 64-bit value per byte value, so that sums over a string depend on every byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                for b in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up, self.down


POWERS = Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at.astype(np.int64)


def row_groups(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of rows [a, b) with at most ``limit`` bytes each; a longer row forms its own run."""
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1)
        yield a, b
        a = b


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any substring follows: ``(sums[e] - sums[s]) * down[s]``."""
    up, down = POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive rows (A to Z lower-cased), and each row's offset among them."""
    starts, hashes = [], []
    first, end = int(offsets[0]), int(offsets[-1])
    a = first
    while a < end:
        b = min(a + SPAN, end)
        while b < end and not IS_BREAK[data[b]]:  # a span ends at a word's end
            ahead = np.flatnonzero(IS_BREAK[data[b : b + 4096]])
            b = b + int(ahead[0]) if len(ahead) else min(b + 4096, end)
        part = LOWER_ASCII[data[a:b]]
        inside = np.zeros(b - a + 2, bool)
        inside[1:-1] = ~IS_BREAK[part]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        rows = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a  # words do not cross rows
        begins[rows] = inside[1:-1][rows]
        before = rows[rows > 0] - 1
        ends[before] = inside[1:-1][before]
        s, e = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums, down = prefix_hash(part)
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + a)
        a = b
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(at, offsets)


def shingle_sets(column: pa.Array, size: int, limit: int = 4 * SPAN) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words, but at least one, has its whole word sequence as the only shingle. A row
    without words, or null, has an empty set.
    """
    data, offsets = text_bytes(column)
    for a, b in row_groups(offsets, limit):
        words, at = word_hashes(data, offsets[a : b + 1])
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            joined = mix(joined + words[k : k + len(joined)])
        for s, e in zip(at[:-1].tolist(), at[1:].tolist()):
            if e - s >= size:
                own = np.sort(joined[s : e - size + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif e > s:
                whole = np.full(1, e - s, np.uint64)
                for k in range(s, e):
                    whole = mix(whole + words[k : k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
