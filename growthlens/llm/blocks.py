"""Vectorised text helpers on Arrow batches.

An Arrow string column is one byte buffer plus offsets, so words can be
found and hashed for thousands of documents in a few NumPy passes, without a
Python object per word. Batches are walked in blocks of bounded size, so a
task's memory does not depend on how long the documents are, except that one
document is always read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes of text worked on at a time.
BLOCK_BYTES = 1 << 20
HASH_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Block(NamedTuple):
    """Consecutive rows of a batch: their text bytes and each row's byte range in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes``; NULL reads as empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        own = offsets[start: stop + 1]
        yield Block(start, data[own[0]: own[-1]], own - own[0])
        start = stop


class Words(NamedTuple):
    """Words of a block: byte range, row within the block, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def find_words(block: Block) -> Words:
    """Maximal runs of bytes other than ASCII white space, in order."""
    n = len(block.data)
    solid = ~_SPACE[block.data]
    begins, ends = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    begins[:n] = solid
    begins[1:n] &= ~solid[:-1]
    ends[1:] = solid
    ends[1:n] &= ~solid[1:]
    inner = block.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    split = inner[solid[inner] & solid[inner - 1]] if len(inner) else inner
    begins[split] = True
    ends[split] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, block.offsets)
    return Words(start, end, np.repeat(np.arange(len(block)), np.diff(first)), first)


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash's step and of its inverse, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        tables = []
        for base in (_STEP, _STEP_INVERSE):
            out = np.ones(size, np.uint64)
            filled, factor = 1, base
            while filled < size:
                out[filled: 2 * filled] = out[:filled] * U64(factor)
                filled, factor = 2 * filled, factor * factor % (1 << 64)
            tables.append(out)
        _powers[:] = tables
    return _powers


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand.

    Ranges must be in order and must not overlap. They are hashed in pieces
    that fit a processor's cache.
    """
    out, done = np.empty(len(start), np.uint64), 0
    while done < len(start):
        low = start[done]
        until = int(np.searchsorted(start, low + HASH_BYTES))
        part = data[low: end[until - 1]]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[part] * up[: len(part)], out=sums[1:])
        first, last = start[done:until] - low, end[done:until] - low
        out[done:until] = mix((sums[last] - sums[first]) * down[first])
        done = until
    return out


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, also runs across rows."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total, done, power, span = None, 0, words, 1
    factor = 0xD6E8FEB86659FD93
    while span <= length:
        if length & span:
            part = power[done: len(words) - length + done + 1]
            total = part if total is None else total * U64(pow(factor, span, 1 << 64)) + part
            done += span
        if 2 * span <= length:
            power = power[:-span] * U64(pow(factor, span, 1 << 64)) + power[span:]
        span *= 2
    return mix(total)


def runs_in_rows(words: Words, length: int) -> np.ndarray:
    """Positions of the runs of ``length`` words that stay within one row."""
    n = len(words.row) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.row[:n] == words.row[length - 1:])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    out, span = values, 1
    while 2 * span <= width:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out
