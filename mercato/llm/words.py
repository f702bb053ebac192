"""Words, shingles and hashes of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than white space (``\\x20`` and
``\\x09``-``\\x0D``); letters A-Z count as a-z.  Every function works on a block
of texts laid end to end, so the cost per text is a few array operations and
memory is bounded by ``BLOCK_BYTES`` or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 128), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= BLOCK_BYTES + 128:
            _powers[int(base)] = table
    return table[:n]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tables ``total`` and ``inverse``: ``(total[b] - total[a]) * inverse[a]`` tells equal spans ``data[a:b]``."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=total[1:])
    return total, _power(_BASE_INVERSE, n + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``; equal spans hash alike wherever they lie."""
    total, inverse = prefix_hashes(data)
    h = (total[ends] - total[starts]) * inverse[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def gather(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all positions in the given spans, one after another, and the offsets of the spans among them."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets


@dataclass
class Block:
    """Consecutive texts of a batch: ``rows`` are their positions in it."""

    rows: range
    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> np.ndarray:
        return _LOWER[self.data]


@dataclass
class Words:
    """Words of a block in text order; text ``i`` has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield Block(range(low, high), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def words(block: Block) -> Words:
    """Split a block into lower-cased words and hash each of them."""
    data = block.lower()
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    border = np.zeros(len(data) + 1, bool)
    border[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    first = np.searchsorted(starts, block.offsets)
    return Words(starts, ends, first, span_hashes(data, starts, ends))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes, also across text borders."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i : i + size]
    return mix(total)


def shingle_sets(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles per text, sorted: (all hashes, offsets per text).

    A text with fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    grams = ngram_hashes(found.hashes, n)
    sets, sizes = [], np.zeros(len(found.first), np.int64)
    for i, (low, high) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True)):
        if high - low >= n:
            own = np.sort(grams[low : high - n + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif high > low:
            own = ngram_hashes(found.hashes[low:high], high - low) + np.uint64(high - low)
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)
