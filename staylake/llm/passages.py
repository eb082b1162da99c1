"""Remove passages of words that an earlier document already has.

Two equal runs of 13 words need not start at the same place of a document, so a
fixed grid of positions would miss them.  Positions that are 0, 1 or 3 modulo 7 form
a difference cover: whatever the two offsets, among seven consecutive places there is
one that is on the cover in both documents.  Hashing the seven words at cover
positions only therefore finds every match of 13 words from three sevenths of the
places.  Anchors that occur in one document alone are dropped; the windows around the
others are extended to their full 13 words and compared exactly.

A word is removed when a window of 13 words that covers it also starts in a document
with a smaller id.  Windows are judged on the input, not on what is left.  Null and
empty texts have no words.  Null ids count as later than all others, and rows with
equal ids never remove from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.spots import (
    NO_ID,
    PACKED,
    Spots,
    answer,
    emit_spots,
    pack_spots,
    part_bits,
    read_texts,
    visit_homes,
    with_home,
)
from staylake.llm.textbatch import covered, split_words, text_blocks, whole_windows, window_hashes, word_hashes

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


def _anchor_spots(texts: pa.Array, doc: np.ndarray, tag: np.ndarray) -> Spots:
    """Anchors at cover positions, where a whole window fits around them."""
    found = []
    for block in text_blocks(texts):
        words = split_words(block)
        at = whole_windows(words, ANCHOR)
        rows = words.rows[at]
        place = at - words.borders[rows]
        keep = np.isin(place % PERIOD, COVER) & (np.diff(words.borders)[rows] >= WINDOW)
        at, rows, place = at[keep], rows[keep] + block.first, place[keep]
        found.append((window_hashes(word_hashes(block, words), ANCHOR)[at], doc[rows],
                      place + (tag[rows].astype(np.int64) << 32)))
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_windows(texts: DataFrame, bits: int) -> DataFrame:
    """Answers that name each window found in an earlier document; ``texts`` have homes."""
    anchors = answer(emit_spots(texts.drop("home"), _anchor_spots, bits), bits, all_shared=True)

    def extend(some: pa.Table, anchors_of) -> pa.Table:
        """Full windows around shared anchors, as packed spots."""
        doc, tag = some["doc"].to_numpy(), some["tag"].to_numpy()
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for block in text_blocks(some["text"]):
            words = split_words(block)
            shared = [anchors_of(doc[block.first + row], tag[block.first + row]) + words.borders[row]
                      for row in range(len(block))]
            anchors = np.concatenate(shared)
            least = np.repeat(words.borders[:-1], [len(x) for x in shared])
            near = covered(np.maximum(anchors - PERIOD + 1, least), anchors + 1, len(words))
            at = whole_windows(words, WINDOW)
            at = at[near[at]]
            rows = words.rows[at]
            found.append((window_hashes(word_hashes(block, words), WINDOW)[at], doc[rows + block.first],
                          at - words.borders[rows] + (tag[rows + block.first].astype(np.int64) << 32)))
        return pa.Table.from_batches([pack_spots(tuple(np.concatenate(x) for x in zip(*found)), bits)])

    windows = visit_homes(texts, anchors, PACKED, extend)
    return answer(windows, bits, all_shared=False)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_words, n_removed, kept_text) for every row of ``docs``.

    ``kept_text`` joins the words that stay by one space.
    """
    texts = read_texts(docs, id_col, text_col)
    bits = part_bits(texts)
    texts = with_home(texts, bits)

    def cut(some: pa.Table, windows_of) -> pa.Table:
        doc, tag = some["doc"].to_numpy(), some["tag"].to_numpy()
        totals, removed, kept = [], [], []
        for block in text_blocks(some["text"]):
            words, raw = split_words(block), block.data.tobytes()
            for row in range(len(block)):
                first, last = words.borders[row], words.borders[row + 1]
                at = windows_of(doc[block.first + row], tag[block.first + row])
                stay = ~covered(at, at + WINDOW, last - first)
                totals.append(last - first)
                removed.append(len(stay) - int(stay.sum()))
                kept.append(b" ".join([raw[a:b] for a, b in zip(
                    words.starts[first:last][stay].tolist(), words.ends[first:last][stay].tolist())]).decode())
        return pa.table({"doc": doc, "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.string())})

    out = visit_homes(texts, repeated_windows(texts, bits), "doc long, n_words long, n_removed long, kept_text string", cut)
    return out.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "n_words", "n_removed", "kept_text")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without repeated passages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
