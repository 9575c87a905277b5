"""Whole texts as byte arrays: the numpy side of operators that scan every character.

A text column arrives in Arrow batches.  ``slices`` hands out its bytes in pieces of
half a megabyte of whole rows, so a task's memory is bounded by the piece (or by the
longest single text), whatever the batch size.  ``Words`` finds the words of a piece
and hashes them and their runs in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
PIECE_ROWS = 2048


def slices(column: pa.Array, max_bytes: int = PIECE_BYTES, max_rows: int = PIECE_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, offsets, bytes)`` for runs of whole rows; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1
        last = min(max(last, row + 1), row + max_rows, len(texts))
        yield row, ends[row : last + 1] - ends[row], raw[ends[row] : ends[last]]
        row = last


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out) if count else out


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Rolling:
    """Hashes of any run of a sequence, from one prefix sum modulo 2**64."""

    _tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, base: int):
        up, down = self._tables.get(base, (np.zeros(0, np.uint64),) * 2)
        if len(up) <= len(values):
            size = max(1 << 16, len(values) + 1)
            up, down = _powers(base, size), _powers(_inverse(base), size)
            self._tables[base] = (up, down)
        self.down = down
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Words:
    """The words of one piece: maximal runs of the bytes that ``inside`` marks, within a row.

    ``first`` and ``last`` are byte positions of each word's start and end, ``row`` the
    row it belongs to, and ``begin[r]:begin[r + 1]`` the words of row ``r``.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray, inside: np.ndarray):
        flags = np.zeros(len(data) + 2, np.int8)
        flags[1:-1] = inside[data]
        change = np.diff(flags)
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        # A row's end cuts a run that goes on in the next row.
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        if len(cuts):
            cuts = cuts[(flags[cuts] == 1) & (flags[cuts + 1] == 1)]
            first, last = np.sort(np.concatenate([first, cuts])), np.sort(np.concatenate([last, cuts]))
        self.data, self.first, self.last = data, first, last
        self.begin = np.searchsorted(first, offsets)
        self.counts = np.diff(self.begin)
        self.row = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, the same for equal words everywhere."""
        return _Rolling(_BYTE_CODES[self.data], 0x9E3779B97F4A7C15).of(self.first, self.last)

    def runs(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """``(start, hash)`` of every run of ``length`` consecutive words of one row."""
        starts = np.arange(max(0, len(hashes) - length + 1))
        starts = starts[self.row[starts] == self.row[starts + length - 1]] if len(starts) else starts
        return starts, _Rolling(hashes, 0xC2B2AE3D27D4EB4F).of(starts, starts + length)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the given inclusive byte ranges."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
