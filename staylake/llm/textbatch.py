"""Vectorised reading of words and bytes from Arrow batches of texts.

The operators that compare texts look at every word or byte of a corpus.  These
helpers do that with numpy on the UTF-8 buffer of a batch, a few megabytes at a
time, so a worker's memory does not follow the number of rows in a batch.

A word is a run of characters other than space and the control characters
U+0009 to U+000D.  Null texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd base has an inverse modulo 2**64, so the hash of any stretch comes from
# two prefix sums, shifted back to position zero.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def free_memory() -> None:
    """Give memory that a finished task leaves behind back to the system.

    Python workers live longer than a task, and their allocators keep freed memory.
    """
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def freeing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A function of Arrow batches that frees the worker's memory when its task ends."""
    def freed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        free_memory()

    return freed


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Block:
    """Consecutive rows of a batch: their UTF-8 bytes and row borders in them."""

    first: int
    data: np.ndarray
    borders: np.ndarray

    def __len__(self) -> int:
        return len(self.borders) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, max_rows: int = 1 << 62) -> Iterator[Block]:
    """Cut an Arrow text column into blocks of whole rows of about ``block_bytes``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(borders, borders[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts), row + max_rows)
        yield Block(row, raw[borders[row]:borders[end]], borders[row:end + 1] - borders[row])
        row = end


@dataclass
class Words:
    """Words of a block: byte spans, and where each row's words begin in them."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray      # row of each word, from 0
    borders: np.ndarray   # borders[r]:borders[r + 1] are the words of row r

    def __len__(self) -> int:
        return len(self.starts)


def split_words(block: Block) -> Words:
    """Byte spans of all words; a word never runs over a row border."""
    n = len(block.data)
    solid = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[block.data], out=solid[1:-1])
    begins = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    inner = block.borders[1:-1]
    joined = inner[solid[inner] & solid[inner + 1]] if len(inner) else inner
    begins[joined] = True
    ends[joined] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    borders = np.searchsorted(starts, block.borders)
    rows = np.repeat(np.arange(len(block)), np.diff(borders))
    return Words(starts, stops, rows, borders)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`stretch_hashes` hashes any stretch of the data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-free 64-bit hashes of data[start:end]."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]
               + (ends - starts).astype(np.uint64))


def piece_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """:func:`stretch_hashes` of all stretches of ``size`` bytes, by their first place."""
    n = max(0, len(sums) - size)
    return mix((sums[size:] - sums[:n]) * powers(_INVERSE, len(sums))[:n] + np.uint64(size))


def same_stretches(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``a`` and from ``b`` on agree, for stretches of ``sizes`` bytes, 8 at least.

    Eight bytes of all stretches are compared at once; the last eight may overlap those before.
    """
    same = np.ones(len(a), bool)
    if len(a):
        eights = np.ndarray((len(data) - 7,), np.uint64, data, strides=(1,))
        for at in range(0, int(sizes.max()), 8):
            step = np.minimum(at, sizes - 8)
            same &= eights[a + step] == eights[b + step]
    return same


def word_hashes(block: Block, words: Words, lower: bool = False) -> np.ndarray:
    """A hash of every word; ``lower`` folds the letters A to Z."""
    data = _LOWER[block.data] if lower else block.data
    return stretch_hashes(prefix_hashes(data), words.starts, words.ends)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive items (by position of the first)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(seed)
        out += hashes[i:i + n]
    return mix(out)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Positions of words that begin a run of ``size`` words inside their row."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.rows[:n] == words.rows[size - 1:])


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in at least one span [start, end)."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def per_row(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive borders."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[borders[1:]] - sums[borders[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once, the first occurrence included."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def append_columns(df: DataFrame, fields: StructType,
                   compute: Callable[[pa.RecordBatch], list[pa.Array]],
                   drop: tuple[str, ...] = (), forget: Callable[[], None] = lambda: None) -> DataFrame:
    """``df`` with columns that ``compute`` derives from each Arrow batch.

    A new column replaces an input column of the same name (Spark compares names
    without regard to case); columns in ``drop`` are read but not returned.  Workers
    live longer than a task, so ``forget`` is called after each to empty caches.
    """
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    schema = StructType([*kept, *fields])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
                yield pa.RecordBatch.from_arrays([*arrays, *compute(batch)], [*names, *fields.names])
        forget()

    return df.mapInArrow(freeing(run), schema)
