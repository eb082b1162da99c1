"""Remove byte strings that occur earlier in a corpus, with a suffix sort per anchor.

Every string of 100 bytes has an anchor: among the 24-byte pieces in it, the one with
the smallest hash.  Equal strings have equal anchors at equal offsets, so strings need
comparing only under a common anchor, and anchors that occur once are dropped.

Pieces that a sample finds in many documents become anchors only where a string has no
others.  Strings that run from a frequent passage into a document's own text so have
rare anchors, and those left with a frequent one lie inside the passage and are alike.
Of equal stretches in the documents of one home, only the earliest is sent on, so a
passage found everywhere costs a few stretches per home.  The sample decides which
strings are compared where, never the result.

For each anchor the suffixes around it are merge-sorted.  Two suffixes are compared by
the length of their common beginning, found by binary search over prefix hashes in a
logarithmic number of steps.  Equal neighbours are verified byte by byte, so a hash
collision removes nothing.

A byte is removed when a string of 100 bytes that covers it also starts earlier: in a
document with a smaller id, or further ahead in the same one.  Strings are judged on
the input, not on what is left, and never cross documents.  Null texts count as
empty.  Null ids come after all others, and different rows with one id follow a fixed
order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.spots import (
    ANSWERS,
    NO_ID,
    Spots,
    answer,
    emit_spots,
    home_of,
    part_bits,
    read_texts,
    split_by,
    visit_homes,
    widen,
    with_home,
)
from staylake.llm.textbatch import (
    Block,
    covered,
    mix,
    piece_hashes,
    prefix_hashes,
    same_stretches,
    stretch_hashes,
    text_blocks,
)

LENGTH = 100
PIECE = 24
#: Bytes of text handled at once; each takes some hundred bytes of working memory.
BLOCK = 500_000
_PLACE_BITS = np.uint64(32)
#: Frequent pieces are looked for in about this many documents, in so many characters of each at most.
SAMPLE_DOCS = 2000
SAMPLE_CHARS = 5000
#: A piece is frequent if so many documents of the sample have it.
FREQUENT = 5
#: Frequent pieces are known by this many first bits of their hashes.
FREQUENT_BITS = 24
STRETCHES = "part long, hash binary, doc binary, pos binary, lead binary, size binary, bytes binary"


def _beginnings(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENT_BITS)).astype(np.uint32)


def frequent_pieces(texts: DataFrame) -> np.ndarray:
    """Hash beginnings of pieces that many documents of a sample share."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK):
                sums = prefix_hashes(block.data)
                found = [np.zeros(0, np.uint32)]
                for a, b in zip(block.borders[:-1], block.borders[1:]):
                    places = np.arange(a, b - PIECE + 1)
                    found.append(np.unique(_beginnings(stretch_hashes(sums, places, places + PIECE))))
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(found).tobytes()], pa.binary())], ["pieces"])

    text = F.col("text")
    start = F.floor(F.rand(5) * F.greatest(F.char_length(text) - SAMPLE_CHARS, F.lit(0))).cast("int") + 1
    sample = texts.sample(min(1.0, SAMPLE_DOCS / max(1, texts.count())), seed=5).select(text.substr(start, F.lit(SAMPLE_CHARS)))
    counts = np.zeros(1 << FREQUENT_BITS, np.int32)
    for row in sample.mapInArrow(pieces, "pieces binary").collect():
        found, times = np.unique(np.frombuffer(row.pieces, np.uint32), return_counts=True)
        counts[found] += times
    return np.flatnonzero(counts >= FREQUENT).astype(np.uint32)


def _is_frequent(frequent: np.ndarray) -> np.ndarray:
    """A flag for every hash beginning."""
    flags = np.zeros(1 << FREQUENT_BITS, bool)
    flags[frequent] = True
    return flags


def _anchors(block: Block, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor places with their hashes, and the first and last string that each is the anchor of.

    Pieces whose hash beginnings are flagged as ``frequent`` come after all others.
    """
    n = len(block.data) - PIECE + 1
    none = np.zeros(0, np.int64)
    if len(block.data) < LENGTH:
        return none, none.astype(np.uint64), none, none
    hashes = piece_hashes(prefix_hashes(block.data), PIECE)
    late = frequent[_beginnings(hashes)].astype(np.uint64) << np.uint64(63)
    least = late | hashes >> (_PLACE_BITS + np.uint64(1)) << _PLACE_BITS | np.arange(n, dtype=np.uint64)
    width, done = LENGTH - PIECE + 1, 1
    while done < width:  # minimum over windows of doubling width
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    ends = np.repeat(block.borders[1:], np.diff(block.borders))
    starts = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends[:len(least)])
    at = (least[starts] & np.uint64((1 << 32) - 1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (np.diff(starts) > 1)))[:len(at)]
    last = np.append(new[1:], len(at)) - 1
    # Least hashes begin alike; mixed once more, they spread over all hash ranges.
    return at[new], mix(hashes[at[new]] + np.uint64(1)), starts[new], starts[last]


def _anchor_spots(texts: pa.Array, doc: np.ndarray, tag: np.ndarray, frequent: np.ndarray) -> Spots:
    found, flags = [], _is_frequent(frequent)
    for block in text_blocks(texts, BLOCK):
        at, hashes, _, _ = _anchors(block, flags)
        rows = np.searchsorted(block.borders, at, "right") - 1
        found.append((hashes, doc[rows + block.first],
                      at - block.borders[rows] + (tag[rows + block.first].astype(np.int64) << 32)))
    return tuple(np.concatenate(x) for x in zip(*found))


class SuffixOrder:
    """Merge sort of suffixes whose first ``LENGTH`` bytes are compared through prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts
        self._sums = prefix_hashes(data)
        self.whole = stretch_hashes(self._sums, starts, starts + LENGTH)

    def _after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 where suffix ``a`` comes before, with or after suffix ``b``."""
        out = np.zeros(len(a), np.int8)
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        x, y = self.starts[a[differ]], self.starts[b[differ]]
        low, high = np.zeros(len(x), np.int64), np.full(len(x), LENGTH - 1)
        for _ in range(LENGTH.bit_length()):  # longest common beginning
            mid = (low + high + 1) // 2
            same = stretch_hashes(self._sums, x, x + mid) == stretch_hashes(self._sums, y, y + mid)
            low, high = np.where(same, mid, low), np.where(same, high, np.maximum(mid - 1, low))
        out[differ] = np.sign(self.data[x + low].astype(np.int16) - self.data[y + low])
        return out

    def sort(self, groups: np.ndarray) -> np.ndarray:
        """Order of all suffixes inside runs of equal ``groups``, merged level by level at once."""
        order = np.arange(len(groups))
        begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))[:len(groups)]
        sizes = np.diff(np.append(begins, len(groups)))
        first, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            base, n = first[active], size[active]
            place = active - base
            run = place // width
            other = base + np.minimum((run ^ 1) * width, n)
            low, high = other.copy(), base + np.minimum((run ^ 1) * width + width, n)
            mine, right = order[active], run & 1
            while (open_ := np.flatnonzero(low < high)).size:  # rank among the run beside it
                mid = (low[open_] + high[open_]) // 2
                less = self._after(order[mid], mine[open_]) < right[open_]
                low[open_[less]] = mid[less] + 1
                high[open_[~less]] = mid[~less]
            merged = order.copy()
            merged[base + (run & ~1) * width + place % width + low - other] = mine
            order = merged
            width *= 2
        return order

    def equal_to_previous(self, order: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Which suffixes in ``order`` share all their bytes with the one before, in the same group."""
        out = np.zeros(len(order), bool)
        same = np.flatnonzero((self.whole[order[1:]] == self.whole[order[:-1]]) & (groups[1:] == groups[:-1])) + 1
        a, b = self.starts[order[same]], self.starts[order[same - 1]]
        out[same] = same_stretches(self.data, a, b, np.full(len(same), LENGTH))
        return out


def _marks(pos: np.ndarray, end: int) -> np.ndarray:
    """Twice the place, plus one at a run's end; the tag above 32 bits stays as it is."""
    return pos + (pos & 0xFFFFFFFF) + end


def _split_copies(anchor: np.ndarray, doc: np.ndarray, pos: np.ndarray, lead: np.ndarray, size: np.ndarray,
                  body: np.ndarray, begin: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest one of all equal stretches, and the others.

    Stretch i has ``size[i]`` bytes from ``begin[i]`` on with the hash ``body[i]``, and its
    anchor lies ``lead[i]`` bytes inside.
    """
    order = np.lexsort((pos, doc, lead, body, anchor))
    same = np.zeros(len(order), bool)
    same[1:] = (anchor[order[1:]] == anchor[order[:-1]]) & (body[order[1:]] == body[order[:-1]]) \
        & (lead[order[1:]] == lead[order[:-1]]) & (size[order[1:]] == size[order[:-1]])
    at = np.flatnonzero(same)  # a copy is taken as one only if its bytes agree
    same[at] = same_stretches(data, begin[order[at]], begin[order[at - 1]], size[order[at]])
    heads = np.flatnonzero(~same)
    run_head = np.repeat(order[heads], np.diff(np.append(heads, len(order))))
    return order[heads], order[(doc[order] != doc[run_head]) | (pos[order] != pos[run_head])]


def _whole_runs(doc: np.ndarray, pos: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and marks for stretches of which every string occurs earlier."""
    return np.append(doc, doc), np.append(_marks(pos, 0), _marks(pos + size - LENGTH, 1))


def _later_runs(anchor: np.ndarray, doc: np.ndarray, pos: np.ndarray, lead: np.ndarray, size: np.ndarray,
                data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of strings that occur earlier, as documents and marks of their first and last places.

    ``data`` holds the stretches one after the other.
    """
    begin = np.cumsum(size) - size
    body = stretch_hashes(prefix_hashes(data), begin, begin + size)
    kept, copies = _split_copies(anchor, doc, pos, lead, size, body, begin, data)
    out_doc, out_pos = ([x] for x in _whole_runs(doc[copies], pos[copies], size[copies]))

    # Strings of the stretches that differ, grouped by anchor and their offset from it.
    n = size[kept] - LENGTH + 1
    of = np.repeat(kept, n)
    shift = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    _, anchor_no = np.unique(anchor[kept], return_inverse=True)
    group = np.repeat(anchor_no, n) * LENGTH + lead[of] - shift
    by_group = np.argsort(group, kind="stable")
    of, shift, group = of[by_group], shift[by_group], group[by_group]
    alone = np.append(True, group[1:] != group[:-1]) & np.append(group[1:] != group[:-1], True)
    of, shift, group = of[~alone], shift[~alone], group[~alone]
    if len(of):
        suffixes = SuffixOrder(data, begin[of] + shift)
        order = suffixes.sort(group)
        heads = np.flatnonzero(~suffixes.equal_to_previous(order, group))
        text = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
        d, p = doc[of[order]], pos[of[order]] + shift[order]
        by_text = np.lexsort((p, d, text))
        d, p, text = d[by_text], p[by_text], text[by_text]
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        sizes = np.diff(np.append(starts, len(text)))
        hit = (d != np.repeat(d[starts], sizes)) | (p != np.repeat(p[starts], sizes))
        d, p = d[hit], p[hit]
        by_place = np.lexsort((p, d))
        d, p = d[by_place], p[by_place]
        cut = np.append(True, (d[1:] != d[:-1]) | (p[1:] > p[:-1] + 1))[:len(d)]
        end = np.append(cut[1:], True)[:len(d)]
        out_doc += [d[cut], d[end]]
        out_pos += [_marks(p[cut], 0), _marks(p[end], 1)]
    return np.concatenate(out_doc), np.concatenate(out_pos)


def _by_anchor(anchor: np.ndarray, doc: np.ndarray, pos: np.ndarray, lead: np.ndarray, size: np.ndarray,
               raw: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Arguments of :func:`_later_runs` for whole anchors, about ``BLOCK`` bytes of stretches at a time."""
    begin = np.cumsum(size) - size
    order = np.argsort(anchor, kind="stable")
    starts = np.flatnonzero(np.append(True, anchor[order[1:]] != anchor[order[:-1]]))
    block = (np.cumsum(size[order]) - size[order])[starts] // BLOCK
    for some in np.split(order, starts[1:][block[1:] != block[:-1]]):
        data = b"".join([raw[a:b] for a, b in zip(begin[some].tolist(), (begin[some] + size[some]).tolist())])
        yield anchor[some], doc[some], pos[some], lead[some], size[some], np.frombuffer(data, np.uint8)


def pack_stretches(some: pa.Table, anchors_of: Callable[[int, int], np.ndarray], frequent: np.ndarray, bits: int) -> pa.Table:
    """Rows of :data:`STRETCHES` for the texts of one home.

    The earliest of equal stretches goes to its anchor range, with its bytes.  The others
    are known to repeat: their marks go back to the home, under a negative number.
    """
    doc, tag = some["doc"].to_numpy(), some["tag"].to_numpy()
    flags = _is_frequent(frequent)
    found, raw, known = [], [], []

    def settle(columns: list[np.ndarray], begin: np.ndarray, data: np.ndarray) -> tuple[list[np.ndarray], list[bytes]]:
        kept, copies = _split_copies(*columns, begin, data)
        known.append(_whole_runs(*(columns[i][copies] for i in (1, 2, 4))))
        kept = kept[np.argsort(columns[0][kept], kind="stable")]
        whole = memoryview(data)
        return [c[kept] for c in columns], [bytes(whole[a:b]) for a, b in zip(
            begin[kept].tolist(), (begin[kept] + columns[4][kept]).tolist())]

    for block in text_blocks(some["text"], BLOCK):
        shared = np.concatenate([anchors_of(doc[block.first + r], tag[block.first + r]) + block.borders[r]
                                 for r in range(len(block))])
        at, hashes, first, last = _anchors(block, flags)
        mine = np.isin(at, shared)
        at, hashes, first, last = at[mine], hashes[mine], first[mine], last[mine]
        rows = np.searchsorted(block.borders, at, "right") - 1
        pos = first - block.borders[rows] + (tag[rows + block.first].astype(np.int64) << 32)
        body = stretch_hashes(prefix_hashes(block.data), first, last + LENGTH)
        columns, texts = settle([hashes, doc[rows + block.first], pos, at - first, last - first + LENGTH, body], first, block.data)
        found.append(columns)
        raw += texts
    columns = [np.concatenate(c) for c in zip(*found)]
    if len(found) > 1:
        columns, raw = settle(columns, np.cumsum(columns[4]) - columns[4], np.frombuffer(b"".join(raw), np.uint8))
    part = (columns[0] >> np.uint64(64 - bits)).astype(np.int64)
    parts, packed = split_by(part, columns[:5])
    edges = np.append(np.searchsorted(part, parts), len(part)).tolist()
    packed.append([b"".join(raw[a:b]) for a, b in zip(edges[:-1], edges[1:])])
    known_doc, known_pos = (np.concatenate(c) for c in zip(*known))
    homes, marks = split_by(home_of(known_doc, bits), [known_doc, known_pos])
    none = [b""] * len(homes)
    return pa.table([pa.array(np.append(parts, -1 - homes)), *(pa.array(a + b, pa.binary()) for a, b in zip(
        packed, (none, *marks, none, none, none)))], ["part", "hash", "doc", "pos", "lead", "size", "bytes"])


def repeated_strings(texts: DataFrame, bits: int, frequent: Broadcast) -> DataFrame:
    """Answers that mark runs of strings found earlier; ``texts`` have homes."""
    spots = emit_spots(texts.drop("home"), lambda *batch: _anchor_spots(*batch, frequent.value), bits, within=True)
    anchors = answer(spots, bits, all_shared=True, within=True)

    def stretches(some: pa.Table, anchors_of: Callable[[int, int], np.ndarray]) -> pa.Table:
        return pack_stretches(some, anchors_of, frequent.value, bits)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        doc, pos = widen(table["doc"], np.int64), widen(table["pos"], np.int64)
        if key[0].as_py() >= 0:
            found = [_later_runs(*some) for some in _by_anchor(
                widen(table["hash"], np.uint64), doc, pos, widen(table["lead"], np.int64), widen(table["size"], np.int64),
                b"".join(table["bytes"].to_pylist()))]
            doc, pos = (np.concatenate(c) for c in zip(*found))
        homes, columns = split_by(home_of(doc, bits), [doc, pos])
        return pa.table([pa.array(homes), *(pa.array(c, pa.binary()) for c in columns)], ["home", "doc", "pos"])

    return visit_homes(texts, anchors, STRETCHES, stretches).groupBy("part").applyInArrow(compare, ANSWERS)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` holds the bytes that stay.

    A cut can fall inside a character, so ``kept`` is binary.
    """
    texts = read_texts(docs, id_col, text_col)
    bits = part_bits(texts)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pieces(texts))
    texts = with_home(texts, bits)

    def cut(some: pa.Table, runs_of) -> pa.Table:
        doc, tag = some["doc"].to_numpy(), some["tag"].to_numpy()
        rows = []
        for block in text_blocks(some["text"]):
            for r in range(len(block)):
                data = block.data[block.borders[r]:block.borders[r + 1]]
                marks = np.unique(runs_of(doc[block.first + r], tag[block.first + r]))
                gone = covered(marks[::2] // 2, marks[1::2] // 2 + LENGTH, len(data))
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) and gone[0])
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = list(zip(*rows))
        return pa.table([pa.array(doc), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                        ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    out = visit_homes(texts, repeated_strings(texts, bits, frequent),
                      "doc long, n_bytes long, n_removed long, n_spans long, kept binary", cut)
    return out.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")


def document_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte counts and a digest of what is left of every document without repeated strings."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
