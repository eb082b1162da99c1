"""Find places of a corpus that share a hash, moving a few bytes per place.

A *spot* is (hash, document, position).  A batch packs its spots by hash range into
a handful of rows; one group per range then compares them; and the answers go back
to each document's *home*, the group in which its text is read again.  Ranges and
homes grow in number with the bytes of text, so groups keep their size.

A batch first settles what it can on its own: all but the earliest document with a
hash are known to repeat, and only the earliest one is sent on.  A hash found in a
third of all documents so costs one row entry per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.textbatch import mix, text_blocks

Spots = tuple[np.ndarray, np.ndarray, np.ndarray]
PACKED = "part long, hash binary, doc binary, pos binary, more binary"
ANSWERS = "home long, doc binary, pos binary"
NO_ID = (1 << 63) - 1
#: Spots are packed for about this many bytes of text at once.
PACK_BYTES = 4_000_000


#: Bytes of text for one hash range or home.
GROUP_BYTES = 16_000_000


def part_bits(texts: DataFrame) -> int:
    """Log2 of the number of hash ranges and of homes, from the bytes of all texts."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(8, int(size // GROUP_BYTES).bit_length())


def home_of(doc: np.ndarray, bits: int) -> np.ndarray:
    return (mix(doc.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def read_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, tag, text): ids as order keys, nulls last, with a tag where rows share an id."""
    ids = docs.groupBy(id_col).count().where("count > 1")
    tag = F.lit(0) if ids.isEmpty() else F.pmod(F.xxhash64(text_col), F.lit(65_521)).cast("int")
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), tag.alias("tag"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def with_home(texts: DataFrame, bits: int) -> DataFrame:
    """``texts`` with the number of the group that reads each document again."""
    return texts.mapInArrow(lambda batches: (_add_home(b, bits) for b in batches if b.num_rows),
                            "home long, doc long, tag int, text string")


def _add_home(batch: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    doc = batch.column(0).to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_arrays([pa.array(home_of(doc, bits)), *batch.columns], ["home", "doc", "tag", "text"])


def narrow(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: the least one, then differences to it in the smallest type that holds them."""
    if not len(values):
        return b""
    least = values.min()
    rest = values - least
    kind = np.min_scalar_type(rest.max())
    return bytes([kind.itemsize]) + np.uint64(len(values)).tobytes() + least.tobytes() + rest.astype(kind).tobytes()


def widen(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All numbers of a column of :func:`narrow` values."""
    found = [np.zeros(0, kind)]
    for one in packed.to_pylist():
        at = 0
        while at < len(one):  # rows may hold several packs in turn
            size, n = one[at], int.from_bytes(one[at + 1:at + 9], "little")
            least = np.frombuffer(one, kind, 1, at + 9)[0]
            found.append(np.frombuffer(one, f"u{size}", n, at + 17).astype(kind) + least)
            at += 17 + n * size
    return np.concatenate(found)


def split_by(key: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Columns cut into packs of numbers, one for each distinct key."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))[:len(key)]
    ends = np.append(starts[1:], len(key))
    return key[starts], [[narrow(c[a:b]) for a, b in zip(starts, ends)] for c in (c[order] for c in columns)]


def after_first(starts: np.ndarray, doc: np.ndarray, pos: np.ndarray, within: bool) -> np.ndarray:
    """Which spots follow the first document of their run, or ``within`` documents its first place.

    Runs begin at ``starts`` and are sorted by document and position.
    """
    sizes = np.diff(np.append(starts, len(doc)))
    first = np.repeat(doc[starts], sizes)
    return (doc > first) | (doc == first) & (pos > np.repeat(pos[starts], sizes)) if within else doc > first


def pack_spots(spots: Spots, bits: int, within: bool = False, short: bool = False) -> pa.RecordBatch:
    """Rows of :data:`PACKED` for one batch; positions carry the tag in their upper half.

    ``short`` keeps 32 bits of each hash beside its range, for searches whose hits are
    compared in full later.
    """
    hashes, doc, pos = spots
    order = np.lexsort((pos, doc, hashes))
    hashes, doc, pos = hashes[order], doc[order], pos[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))[:len(hashes)]
    sizes = np.diff(np.append(starts, len(hashes)))
    later = after_first(starts, doc, pos, within)
    more = np.repeat(np.maximum.reduceat(later, starts), sizes) if len(starts) else later
    sent = ~later
    parts, columns = split_by((hashes[sent] >> np.uint64(64 - bits)).astype(np.int64),
                            [hashes[sent] >> np.uint64(32 - bits if short else 0), doc[sent], pos[sent],
                             more[sent].astype(np.int64)])
    homes, known = split_by(home_of(doc[later], bits), [doc[later], pos[later]])
    none = [b""] * len(homes)
    return pa.RecordBatch.from_arrays([
        pa.array(np.append(parts, -1 - homes)), *(pa.array(a + b, pa.binary()) for a, b in zip(
            columns, (none, *known, none)))], ["part", "hash", "doc", "pos", "more"])


def answer(packed: DataFrame, bits: int, all_shared: bool, within: bool = False) -> DataFrame:
    """Spots whose hash is in an earlier document too, or with ``all_shared`` in any other one.

    With ``within``, places of one document count as different documents.
    """
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        doc, pos = widen(table["doc"], np.int64), widen(table["pos"], np.int64)
        if key[0].as_py() >= 0:
            hashes = widen(table["hash"], np.uint64)
            order = np.lexsort((pos, doc, hashes))
            hashes, doc, pos = hashes[order], doc[order], pos[order]
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            hit = after_first(starts, doc, pos, within)
            if all_shared:
                more = widen(table["more"], np.int64)[order] > 0
                hit = np.repeat(np.maximum.reduceat(hit | more, starts), np.diff(np.append(starts, len(doc))))
            doc, pos = doc[hit], pos[hit]
        homes, columns = split_by(home_of(doc, bits), [doc, pos])
        return pa.table([pa.array(homes), *(pa.array(c, pa.binary()) for c in columns)], ["home", "doc", "pos"])

    return packed.groupBy("part").applyInArrow(compare, ANSWERS)


def visit_homes(texts: DataFrame, answers: DataFrame, schema: str,
                visit: Callable[[pa.Table, Callable[[int, int], np.ndarray]], pa.Table]) -> DataFrame:
    """Bring answers back to their texts.

    ``visit`` gets the texts of one home, and a function from (doc, tag) to the sorted
    positions answered for it.
    """
    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        doc, pos = widen(right["doc"], np.int64), widen(right["pos"], np.int64)
        order = np.lexsort((pos, doc))
        doc, pos = doc[order], pos[order]

        def of(one: int, tag: int) -> np.ndarray:
            tag = int(tag)
            mine = pos[np.searchsorted(doc, one):np.searchsorted(doc, one, "right")]
            return mine[np.searchsorted(mine, tag << 32):np.searchsorted(mine, (tag + 1) << 32)] - (tag << 32)

        return visit(left, of)

    return texts.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(join, schema)


def emit_spots(texts: DataFrame, spots_of: Callable[[pa.Array, np.ndarray, np.ndarray], Spots], bits: int,
               within: bool = False) -> DataFrame:
    """Packed spots of all texts; ``spots_of`` gets a batch's texts, ids and tags."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            doc, tag = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in ("doc", "tag"))
            for part in text_blocks(text, PACK_BYTES):
                rows = slice(part.first, part.first + len(part))
                spots = spots_of(text.slice(part.first, len(part)), doc[rows], tag[rows])
                yield pack_spots(spots, bits, within, short=True)

    return texts.mapInArrow(run, PACKED)
