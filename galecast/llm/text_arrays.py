"""Vectorised word hashing shared by the text operators.

Python tasks receive Arrow batches; these helpers turn their texts into numpy
arrays without a Python object per word.  Words are maximal runs of bytes
other than the ASCII white space ``[\\x20\\x09-\\x0D]``.  Work is done in blocks
of about a megabyte, so memory does not grow with the length of a text beyond
a few bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: Memory for the words that a Python worker remembers.  Idle workers keep it, so it counts for each stage of a job.
CACHE_BYTES = 64 << 20
#: What a remembered word takes besides its characters and ids, about.
ENTRY_BYTES = 200

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word of a byte array."""
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word; equal words have equal hashes in every process."""
    out = np.empty(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + BLOCK_BYTES, side="right")))
        first = int(starts[lo])
        piece = data[first:int(ends[hi - 1])]
        s, n = starts[lo:hi] - first, ends[lo:hi] - starts[lo:hi]
        # place of each byte within its word; white space after a word gets weight 0
        place = np.arange(len(piece)) - np.repeat(s, np.diff(np.append(s, len(piece))))
        value = _BYTE_CODE[piece] * _powers(int(place.max()) + 1)[place]
        value[IS_SPACE[piece]] = 0
        out[lo:hi] = mix64(np.add.reduceat(value, s) + n.astype(np.uint64))
        lo = hi
    return out


def text_chunks(texts: Iterable[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Join texts into byte arrays of about ``limit`` bytes (a longer text stands alone).

    Yields the index of the first text, the index after the last, the bytes
    with a line feed after each text, and the start of each text in them.
    """
    group: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts):
        text = text or b""
        if group and size + len(text) > limit:
            yield first, i, *_joined(group)
            group, size, first = [], 0, i
        group.append(text)
        size += len(text) + 1
    if group:
        yield first, first + len(group), *_joined(group)


def _joined(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, group), dtype=np.int64, count=len(group)) + 1
    return np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8), np.cumsum(sizes) - sizes


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
