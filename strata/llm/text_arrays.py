"""Words of many texts at once: numpy over the UTF-8 buffers of Arrow string columns.

Nothing here builds a Python string per word. A text is a range of bytes; its
words are maximal runs of bytes other than space and the controls 0x09-0x0D,
with A-Z lower-cased. Every word gets a 64-bit hash. A null text is an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the arrays built for them take about fifty times as much.
SLICE_BYTES = 1 << 20

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_random = np.random.default_rng(20260301)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    offsets = offsets.astype(np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on after their tasks; what their allocators keep would stay
    taken from an executor whose next stages may not use Python at all.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # where the C library is glibc
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows holding about ``slice_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = string_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            start = stop
    give_back_memory()


@dataclass
class Words:
    """The words of a run of texts, in order."""

    starts: np.ndarray  #: first byte of each word
    lengths: np.ndarray  #: bytes of each word
    hashes: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: row r holds words first[r] to first[r + 1]


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``offsets`` delimits in ``data``."""
    solid = ~BLANK[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    opens[begins] = solid[begins]
    starts = np.flatnonzero(opens)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.flatnonzero(solid)
    at = np.searchsorted(inside, starts)
    lengths = np.diff(np.append(at, len(inside)))
    place = np.arange(len(inside)) - np.repeat(at, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE, np.uint64))
    hashes = mix(np.add.reduceat(BYTE_CODES[LOWER[data[inside]]] * powers[place], at))
    return Words(starts, lengths, hashes, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and row boundaries among them.

    A row with fewer words, but not none, gives one shingle of all its words.
    """
    count = np.diff(found.first)
    per_row = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate(([0], np.cumsum(per_row)))
    total = len(found.hashes)
    mixed = np.zeros(total + size, np.uint64)
    mixed[:total] = found.hashes
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        rolled = rolled * BASE + mixed[k:k + total]
    at = np.repeat(found.first[:-1] - first[:-1], per_row) + np.arange(first[-1])
    out = mix(rolled[at])
    for row in np.flatnonzero((count > 0) & (count < size)):
        whole = np.uint64(count[row])
        for h in found.hashes[found.first[row]:found.first[row + 1]]:
            whole = np.uint64((int(whole) * int(BASE) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        out[first[row]] = mix(np.array([whole]))[0]
    return out, first


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows of a key come in one table."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)
    rest.clear()
    give_back_memory()
