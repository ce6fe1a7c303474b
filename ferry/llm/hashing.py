"""Vectorised hashing of words and shingles over whole batches of UTF-8 text.

A span of bytes is hashed from prefix sums of a polynomial modulo 2**64, so all
words or character windows of a batch cost a few array operations. The same text
gives the same hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = values ^ (values >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed 64-bit constants for a seed."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed * 1_000_003))


_BYTE = constants(256, 1)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_PLACE = constants(64, 2) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array, most: int = 600_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most`` bytes; NULL counts as empty.

    Yields the first row, the bytes, and the rows' offsets in them. A longer text is a
    slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, where, held = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Spans:
    """Constant-time hashes of byte spans of one buffer."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER if fold_case else _BYTE)[data] * power[: len(data)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, bounds: np.ndarray, width: int) -> np.ndarray:
        """Hashes of the spans from each bound to the ``width``-th after it."""
        if len(bounds) == len(self._sums):  # every byte is a bound
            sums, inverse = self._sums, self._inverse[: len(bounds) - width]
        else:
            sums, inverse = self._sums[bounds], self._inverse[bounds[:-width]]
        return mix64((sums[width:] - sums[:-width]) * inverse)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words ``[^\\x20\\x09-\\x0D]+``, and each text's offset among them."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~WHITESPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def _join(parts: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` neighbouring parts of a text; a shorter text is one shingle."""
    counts = np.diff(offsets)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    at = np.zeros(len(offsets), dtype=np.int64)
    np.cumsum(shingles, out=at[1:])
    row = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(at[-1]) - at[row] + offsets[row]
    left = offsets[row + 1] - first
    padded = np.concatenate([parts, np.zeros(width, np.uint64)])
    total = np.zeros(len(first), dtype=np.uint64)
    for place in range(width):
        total += np.where(left > place, padded[first + place] * _PLACE[place], np.uint64(0))
    return mix64(total), at


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, A-Z lower-cased, and each text's offset among them."""
    starts, ends, at = word_bounds(data, offsets)
    return _join(Spans(data, fold_case=True).hash(starts, ends), at, width)


def character_shingles(data: np.ndarray, offsets: np.ndarray, width: int, spans: Spans | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` characters; a shorter text is one shingle."""
    spans = spans or Spans(data)
    bounds = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    at = np.searchsorted(bounds, offsets)
    counts = np.diff(at)
    shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    places = np.zeros(len(offsets), dtype=np.int64)
    np.cumsum(shingles, out=places[1:])
    # All windows are hashed in one go; those that reach into the next text are left out.
    full = np.flatnonzero(counts)
    edges = np.zeros(len(bounds), dtype=np.int8)
    edges[at[full]] += 1
    edges[at[full] + shingles[full]] -= 1
    inside = np.cumsum(edges, dtype=np.int8)[:-1].view(bool)
    values = np.zeros(len(bounds) - 1, dtype=np.uint64)
    if len(bounds) > width:
        values[: len(bounds) - width] = spans.windows(bounds, width)
    short = full[counts[full] < width]
    values[at[short]] = spans.hash(offsets[short], offsets[short + 1])
    return values[inside], places


def min_hashes(shingles: np.ndarray, offsets: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """``count`` minimum hash values for each text; all ones for a text without shingles."""
    draws = constants(2 * count, seed)
    factors, shifts = draws[:count].astype(np.uint32) | np.uint32(1), draws[count:].astype(np.uint32)
    full = np.flatnonzero(np.diff(offsets) > 0)
    out = np.full((len(offsets) - 1, count), 0xFFFFFFFF, dtype=np.uint32)
    if len(full):
        small = (shingles >> np.uint64(32)).astype(np.uint32)
        starts, held = offsets[full], np.empty_like(small)
        for i in range(count):
            np.multiply(small, factors[i], out=held)
            held += shifts[i]
            out[full, i] = np.minimum.reduceat(held, starts)
    return out


def distinct_sets(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and the texts' offsets among them."""
    values = shingles.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    upto = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(new, out=upto[1:])
    return values[new], upto[offsets]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    out = np.zeros(len(offsets) - 1, dtype=values.dtype)
    full = np.flatnonzero(np.diff(offsets) > 0)
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full])
    return out


def parity_maps(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Each text's distinct values as a map of ``width`` bytes, in which every value flips one bit, with their number.

    Two maps never differ in more bits than their sets in elements, so they can refuse a pair
    for certain, but never refuse one that is alike.
    """
    bits, found = 8 * width, [np.zeros((0, width), np.uint8)]
    for first in range(0, len(offsets) - 1, 4096):
        ends = offsets[first : first + 4097]
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        places = (values[ends[0] : ends[-1]] % np.uint64(bits)).astype(np.int64)
        flips = np.bincount(row * bits + places, minlength=(len(ends) - 1) * bits)
        found.append(np.packbits((flips & 1).astype(bool).reshape(-1, bits), axis=1))
    sizes = np.diff(offsets).astype("<u4").reshape(-1, 1).view(np.uint8)
    return np.concatenate([np.concatenate(found), sizes], axis=1)


def compare_maps(a: np.ndarray, b: np.ndarray, percent: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether sets may share ``percent`` of their union, by their parity maps, and the bits that differ."""
    differ = np.bitwise_count(a[:, :-4] ^ b[:, :-4]).sum(axis=1, dtype=np.int64)
    size = sum(np.ascontiguousarray(side[:, -4:]).view("<u4")[:, 0].astype(np.int64) for side in (a, b))
    return differ * (100 + percent) <= (100 - percent) * size, differ


def binary_column(rows: np.ndarray) -> pa.Array:
    """A matrix of bytes as a column of binary values."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def byte_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long binary values as a matrix of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)
