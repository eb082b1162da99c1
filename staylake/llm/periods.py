"""Find stretches of words that repeat with a short period, and collapse them.

A *run* is a stretch of words of one document in which words ``period`` apart are equal,
that no neighbouring word extends, and that holds its (smallest) period at least four times
and six words at least: ``buy now buy now buy now buy now``.

Every run of period q holds a dyadic block, of b = 2**k words with q <= b < 2q and starting
at a multiple of b, that occurs again q words before or after it.  So each block asks for its
nearest occurrences in the two neighbouring windows of b words.  Equal blocks stand side by
side in the suffix array, which prefix doubling sorts one dyadic length after the other, and
a wavelet tree over that array gives the next larger or smaller position in such an interval.
Occurrences of a block that close form an arithmetic progression, whose difference is the only
candidate for the period; it is then extended to both sides word by word.

Words are compared by 64-bit hashes.  Null and empty texts have no words and no runs; other
columns, repeated ids included, stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from staylake.llm.textbatch import Block, Words, append_columns, covered, split_words, text_blocks, word_hashes

MIN_WORDS = 6
MIN_REPEATS = 4
RUN = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])


class WaveletTree:
    """Order statistics of any interval of an array of small whole numbers."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(len(values)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros_before[1:])
            self._levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each interval [lo, hi) are less than its limit."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in self._levels:
            up = (limit >> bit & 1).astype(bool)
            below_lo, below_hi = zeros[lo], zeros[hi]
            found += np.where(up, below_hi - below_lo, 0)
            lo = np.where(up, zeros[-1] + lo - below_lo, below_lo)
            hi = np.where(up, zeros[-1] + hi - below_hi, below_hi)
        return found

    def nth(self, lo: np.ndarray, hi: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in each interval [lo, hi)."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros in self._levels:
            below_lo, below_hi = zeros[lo], zeros[hi]
            up = n >= below_hi - below_lo
            n = np.where(up, n - (below_hi - below_lo), n)
            found |= up.astype(np.int64) << bit
            lo = np.where(up, zeros[-1] + lo - below_lo, below_lo)
            hi = np.where(up, zeros[-1] + hi - below_hi, below_hi)
        return found


def _suffix_classes(hashes: np.ndarray, words: Words, array: np.ndarray):
    """Sort all suffixes into ``array`` by ever longer prefixes, within each document.

    Yields (length, slots, suffixes, classes) for the lengths 2, 4, 8, ...: the places in the
    array that held equal prefixes of half the length, the suffixes there, and the first
    place of each one's class.  Later sorting only moves suffixes within their class, so
    a class fills the same interval of the finished array.
    """
    n = len(hashes)
    longest = int(np.diff(words.borders).max(initial=0))
    last = words.borders[1:][words.rows]
    suffixes = np.lexsort((hashes, words.rows))
    key, rows = hashes[suffixes], words.rows[suffixes]
    fresh = np.append(True, (key[1:] != key[:-1]) | (rows[1:] != rows[:-1]))
    slots, classes = np.arange(n), np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[suffixes] = classes
    length = 1
    while length * 2 <= longest:
        alone = fresh & np.append(fresh[1:], True)
        slots, suffixes, classes = slots[~alone], suffixes[~alone], classes[~alone]
        if not len(slots):
            return
        after = suffixes + length
        after = np.where(after < last[suffixes], rank[np.minimum(after, n - 1)] + 1, 0)
        key = classes << 32 | after
        order = np.argsort(key, kind="stable")
        key, suffixes = key[order], suffixes[order]
        fresh = np.append(True, key[1:] != key[:-1])
        classes = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        array[slots], rank[suffixes] = suffixes, classes
        length *= 2
        yield length, slots, suffixes, classes


def _candidates(hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of stretches that a dyadic block and its nearest occurrence span."""
    asked, tree_slots = [], None
    array = np.zeros(len(hashes), np.int64)
    for length, slots, suffixes, classes in _suffix_classes(hashes, words, array):
        ends = np.append(np.flatnonzero(np.diff(classes)) + 1, len(classes))
        sizes = np.diff(np.append(0, ends))
        several = np.repeat(sizes > 1, sizes)
        if tree_slots is None:  # all longer blocks lie within these intervals
            tree_slots = slots[several]
        size = np.repeat(sizes, sizes)
        chosen = several & ((suffixes - words.borders[words.rows[suffixes]]) % length == 0)
        asked.append((suffixes[chosen], classes[chosen], size[chosen], np.full(int(chosen.sum()), length)))
    if not asked or not len(tree_slots):
        none = np.zeros(0, np.int64)
        return none, none, none
    at, lo, size, length = (np.concatenate(x) for x in zip(*asked))
    lo = np.searchsorted(tree_slots, lo)
    hi = lo + size
    places = np.sort(array[tree_slots])
    tree = WaveletTree(np.searchsorted(places, array[tree_slots]))
    before = tree.count_below(lo, hi, np.searchsorted(places, at))
    found = []
    for step in (1, -1):
        nth = before + step
        has = (nth >= 0) & (nth < size)
        other = places[tree.nth(lo[has], hi[has], nth[has])]
        period = np.abs(other - at[has])
        near = period <= length[has]
        start = np.minimum(other, at[has])[near]
        found.append((start, start + (length[has] + period)[near], period[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _equal_steps(hashes: np.ndarray, i: int, j: int, limit: int, step: int) -> int:
    """How many words from i and j on are equal, going ``step`` = 1 or -1, up to ``limit``."""
    done, size = 0, 64
    while done < limit:
        size = min(size, limit - done)
        a, b = i + step * done, j + step * done
        same = hashes[a:a + size] == hashes[b:b + size] if step > 0 \
            else (hashes[a - size + 1:a + 1] == hashes[b - size + 1:b + 1])[::-1]
        if not same.all():
            return done + int(np.argmin(same))
        done += size
        size *= 4
    return done


def find_runs(hashes: np.ndarray, words: Words) -> np.ndarray:
    """All runs as rows (start, end, period), ordered by start, then period."""
    start, end, period = _candidates(hashes, words)
    order = np.lexsort((start, period))
    runs, last_end, last_period = [], 0, 0
    for s, e, p in zip(start[order].tolist(), end[order].tolist(), period[order].tolist()):
        if p == last_period and e <= last_end:
            continue  # inside the stretch found last
        row = words.rows[s]
        e += _equal_steps(hashes, e - p, e, int(words.borders[row + 1]) - e, 1)
        s -= _equal_steps(hashes, s - 1, s + p - 1, s - int(words.borders[row]), -1)
        last_end, last_period = e, p
        if e - s >= max(MIN_WORDS, MIN_REPEATS * p):
            runs.append((s, e, p))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _join_kept(block: Block, words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    starts, ends, rows = words.starts[keep], words.ends[keep], words.rows[keep]
    ends = ends + np.append(rows[1:] == rows[:-1], False)[:len(ends)]  # with one space but after the last
    depth = np.zeros(len(block.data) + 1, np.int8)
    depth[starts] += 1
    depth[ends] -= 1
    taken = np.cumsum(depth[:-1], dtype=np.int8) > 0
    data = np.where((block.data == 0x20) | (block.data >= 0x09) & (block.data <= 0x0D), 0x20, block.data)[taken]
    sizes = np.bincount(rows, ends - starts, len(block)).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data.astype(np.uint8))) \
        .cast(pa.string())


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs",
                  collapsed_col: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of every whole text, and its words with each run cut to one period.

    ``runs_col`` is an array of (start, length, period) in words, by start, then period.
    ``collapsed_col`` joins by one space the words that no run holds after its first period.
    """
    fields = StructType([StructField(runs_col, ArrayType(RUN, False), False), StructField(collapsed_col, StringType(), False)])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        runs_of, kept = [], []
        for block in text_blocks(batch.column(batch.schema.get_field_index(text_col))):
            words = split_words(block)
            runs = find_runs(word_hashes(block, words), words) if len(words) else np.zeros((0, 3), np.int64)
            start, end, period = runs.T
            row = words.rows[start]
            offsets = np.searchsorted(row, np.arange(len(block) + 1)).astype(np.int32)
            run = pa.StructArray.from_arrays([pa.array(start - words.borders[row]), pa.array(end - start), pa.array(period)],
                                             fields=[pa.field(f.name, pa.int64(), False) for f in RUN])
            runs_of.append(pa.ListArray.from_arrays(pa.array(offsets), run))
            kept.append(_join_kept(block, words, ~covered(start + period, end, len(words))))
        return [pa.concat_arrays(runs_of), pa.concat_arrays(kept)]

    return append_columns(docs, fields, compute)


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs
    its figures are null.  ``runs_sha256`` digests one line ``start,length,period`` per run.
    """
    found = collapse_runs(docs.select(id_col, text_col), text_col)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), best.alias("_best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(id_col, "n_runs", (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"),
             (-F.col("_best.period")).alias("period"),
             F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
