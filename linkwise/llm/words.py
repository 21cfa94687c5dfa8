"""Splitting and hashing the words of whole columns of text with numpy.

A column of texts is one run of UTF-8 bytes with an offset per text, so words
are found and hashed for a few megabytes of texts at once.  Equal words get
equal 64-bit hashes in every task and every run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled at once: every Python worker holds a few arrays of eight bytes for each of these.
SLICE_BYTES = 1 << 19

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Words of more bytes are left to zlib.
_CRC_STEPS = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def position(self) -> np.ndarray:
        """Position of each word in its text."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], np.diff(self.first))

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of ordered pairs of hashes."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + (b ^ np.uint64(0xA0761D6478BD642F)))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive hashes; runs that cross two texts are included."""
    if len(hashes) < n:
        return hashes[:0]
    out = hashes[: len(hashes) - n + 1]
    for i in range(1, n):
        out = pair(out, hashes[i : len(hashes) - n + 1 + i])
    return out


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield at, to
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the words before each text.

    ``inside`` marks the bytes of words.  A word also begins where a text
    begins and where ``breaks`` is set.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    fresh = fresh[:-1]
    if breaks is not None:
        fresh |= breaks
    fresh[1:] |= ~inside[:-1]
    fresh[0] = True
    fresh &= inside
    last = inside.copy()
    last[:-1] &= ~inside[1:] | fresh[1:]
    starts = np.flatnonzero(fresh)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def split(texts: pa.Array, separators: bytes, fold_case: bool = False) -> Words:
    """Words of each text: runs of bytes other than ``separators``, with A-Z as a-z if ``fold_case``."""
    data, offsets = text_bytes(texts)
    known = np.ones(256, bool)
    known[list(separators)] = False
    starts, ends, first = word_bounds(data, offsets, known[data])
    values = _VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]
    return Words(data, first, starts, ends, mix(hashes))


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """CRC-32 of many runs of bytes.  ``before`` is that of what precedes each run, as in ``zlib.crc32``."""
    sizes = ends - starts
    out = np.broadcast_to(np.asarray(before, np.uint32), sizes.shape) ^ np.uint32(0xFFFFFFFF)
    order = np.argsort((_CRC_STEPS + 1 - np.minimum(sizes, _CRC_STEPS + 1)).astype(np.uint8), kind="stable")
    order = order[np.count_nonzero(sizes > _CRC_STEPS) :]
    register, at, falling = out[order], starts[order], -sizes[order]
    # Runs go from long to short, so those that have another byte stand in front.
    for k in range(int(-falling[0]) if len(falling) else 0):
        going = np.searchsorted(falling, -k)
        some = register[:going]
        register[:going] = _CRC[(some ^ data[at[:going] + k]) & np.uint32(0xFF)] ^ some >> np.uint32(8)
    out[order] = register
    for i in np.flatnonzero(sizes > _CRC_STEPS):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(out[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    return out ^ np.uint32(0xFFFFFFFF)
