"""Text columns as NumPy bytes inside Arrow tasks: slices of bounded size, word hashes and hashes of byte strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20_011)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of runs of rows that hold about `limit` bytes; a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield row, whole[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


class Powers:
    """Powers of the hash base and its inverse, kept for the longest text so far."""

    def __init__(self) -> None:
        self.up, self.down = powers(_BASE, SLICE_BYTES + 2), powers(_INVERSE, SLICE_BYTES + 2)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            self.up, self.down = powers(_BASE, n), powers(_INVERSE, n)

    def sums(self, data: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Running sums from which the hash of any stretch follows by `between`."""
        self.reach(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * self.up[: len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((sums[stop] - sums[start]) * self.down[start])


def words(data: np.ndarray, offsets: np.ndarray, power: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: hashes without regard to the case of A-Z, starts, ends, and bounds per text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    change = inside[1:] != inside[:-1]
    begins, ends = change & inside[1:], change & inside[:-1]
    edges = offsets[1:-1]
    glued = edges[inside[edges] & inside[edges + 1]]  # a text that starts where the one before ends in a word
    begins[glued] = ends[glued] = True
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = power.between(power.sums(data, _LOWER_CODES), start, stop)
    return hashes, start, stop, np.searchsorted(start, offsets)


def byte_codes() -> np.ndarray:
    """Random 64-bit codes of the 256 byte values, for hashes that keep the case."""
    return _CODES
