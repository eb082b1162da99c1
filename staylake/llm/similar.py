"""Exact Jaccard join of documents over word shingles.

Documents with the same set of shingles are one node.  Two different sets of
similarity 0.8 share most of their shingles, so they share some among the first
few of each in any common order.  The order puts shingles that many documents
contain last: a passage that half the corpus quotes then brings nobody together.

Small and large sets are looked up in different ways.  A small set lists all
pairs among its first shingles, and meets other small sets that have such a pair
too.  A large set would have too many pairs; it lists single shingles, and meets
every set under the same shingle.  The border between them is the size at which
writing pairs costs more than testing what single shingles bring up.

Groups of thousands of near copies would meet in every combination.  Each set is
first tested against a few neighbours in each list and linked sets are merged.  Lists
that are then still in several components are compared in full, in blocks of sets
against blocks.  The result is the same as if all pairs had been tested.

A document's set holds its distinct five-word shingles after lower-casing A to Z;
with fewer words, the whole sequence; without words nothing, and no links.
Repeated rows get the same component.  Null ids take part, but never name a
component unless all ids in it are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from staylake.llm.textbatch import (
    append_columns,
    freeing,
    mix,
    split_words,
    text_blocks,
    whole_windows,
    window_hashes,
    word_hashes,
)
from staylake.operators.components import components_of_links
from staylake.session import new_run_dir, removing_shuffles, work_dir

SHINGLE = 5
PERCENT = 80
NEIGHBOURS = 8
#: Shingles in more documents than this go to the end of the order; shorter lists are
#: covered by the tests between neighbours ...
COMMON_DOCUMENTS = NEIGHBOURS + 1
#: ... or in more than the next power of two, until at most so many are common.
MAX_COMMON = 1_000_000
#: Cost of testing one pair of sets, in written list entries.
TEST_COST = 40
#: Pairs of texts that are tested at once.
TESTED_ROWS = 1000
#: Sets in one block of a group that is compared in full.
BLOCK_SETS = 250
#: Up to this many documents are picked from the corpus by a broadcast of their keys.
MAX_BROADCAST_ROWS = 2_000_000

# A shingle is a 50-bit hash and a block has fewer than 2**13 rows, so (row, common,
# shingle) sorts as one 64-bit number.
_BITS = 50
_MASK = np.uint64((1 << _BITS) - 1)
_MAX_ROWS = (1 << 13) - 1


def _shingle_keys(block) -> np.ndarray:
    """Sorted distinct ``row << 51 | shingle`` of a block."""
    words = split_words(block)
    hashes = word_hashes(block, words, lower=True)
    at = whole_windows(words, SHINGLE)
    keys = [words.rows[at].astype(np.uint64) << np.uint64(_BITS + 1)
            | window_hashes(hashes, SHINGLE)[at] >> np.uint64(64 - _BITS)]
    sizes = np.diff(words.borders)
    for k in range(1, SHINGLE):  # documents with fewer words than a shingle
        rows = np.flatnonzero(sizes == k)
        if len(rows):
            whole = mix(window_hashes(hashes, k)[words.borders[rows]] + np.uint64(k))
            keys.append(rows.astype(np.uint64) << np.uint64(_BITS + 1) | whole >> np.uint64(64 - _BITS))
    out = np.sort(np.concatenate(keys))
    return out[np.append(True, out[1:] != out[:-1])] if len(out) else out


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted keys, borders of each row in them) for each block of a column."""
    for block in text_blocks(texts, max_rows=_MAX_ROWS):
        keys = _shingle_keys(block)
        yield block.first, keys, np.searchsorted(
            keys, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(_BITS + 1))


def add_shingle_sets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without text, with ``n_shingles`` and ``set_id``, equal for equal sets."""
    fields = StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, ids = [], []
        for _, keys, borders in _sets(batch.column(batch.schema.get_field_index(text_col))):
            sums = np.append(np.uint64(0), np.cumsum(mix(keys & _MASK), dtype=np.uint64))
            sizes.append(np.diff(borders))
            ids.append(mix(sums[borders[1:]] - sums[borders[:-1]] + sizes[-1].astype(np.uint64)).view(np.int64))
        return [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids))]

    return append_columns(docs, fields, compute, drop=(text_col,))


# --- common shingles --------------------------------------------------------------

def _common_shingles(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int, float]:
    """Shingles that many documents have, how far they are cut, and the mean list length.

    Counts cover all documents, for the lower half of the hash range: a set finds its
    first shingles there unless most of it is common.  A batch writes each shingle
    once with its count, packed by range, so that counting moves a few bytes a shingle.
    """
    spark = docs.sparkSession
    range_bits = max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2)
    rest = _BITS - 1 - range_bits
    cut = max(0, rest - 32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k & _MASK for _, k, _ in _sets(batch.column(0))]
            found = [k[k < np.uint64(1 << (_BITS - 1))] >> np.uint64(cut) for k in found]
            if not sum(map(len, found)):
                continue
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            ranges = values >> np.uint64(rest - cut)
            starts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
            ends = np.append(starts[1:], len(values))
            low = (values & np.uint64((1 << (rest - cut)) - 1)).astype(np.uint32)
            few = np.minimum(counts, 65_535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([
                pa.array(ranges[starts].astype(np.int64)),
                pa.array([low[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([few[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["range", "low", "n"])

    def count(key: tuple[pa.Scalar, ...], packed: pa.Table) -> pa.Table:
        low = np.frombuffer(b"".join(packed["low"].to_pylist()), np.uint32)
        n = np.frombuffer(b"".join(packed["n"].to_pylist()), np.uint16)
        order = np.argsort(low)
        low, n = low[order], n[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        totals = np.add.reduceat(n, starts)
        common = totals > COMMON_DOCUMENTS
        values = (key[0].as_py() << (rest - cut)) + low[starts][common].astype(np.int64)
        light = totals[~common]
        return pa.table({"shingle": np.append(values, -1), "n": np.append(totals[common], light.sum()),
                         "lists": np.append(np.zeros(len(values), np.int64), len(light))})

    counted = docs.select(text_col).mapInArrow(freeing(pack), "range long, low binary, n binary") \
        .groupBy("range").applyInArrow(count, "shingle long, n long, lists long").checkpoint()
    total = counted.where("shingle < 0").agg(F.sum("n"), F.sum("lists")).first()
    sizes = {r.level: r["count"] for r in counted.where("shingle >= 0").groupBy(
        F.floor(F.log2("n")).cast("int").alias("level")).count().collect()}
    least, level = COMMON_DOCUMENTS, 0
    while sum(c for at, c in sizes.items() if at >= level) > MAX_COMMON:
        level += 1
        least = 1 << level
    rows = counted.where((F.col("shingle") >= 0) & (F.col("n") >= least)).select("shingle").toArrow()
    common = np.sort(rows["shingle"].to_numpy().astype(np.uint64))
    return common, cut, (total[0] or 0) / max(1, total[1] or 0)


# --- lists --------------------------------------------------------------------------

def _first_singles(n: np.ndarray | int):
    """How many leading shingles of a set must hold one of any similar set."""
    return n - (PERCENT * n + 99) // 100 + 1


def small_set_border(mean_list: float) -> int:
    """Largest size for which pairs cost less than single shingles and the tests they cause."""
    size = SHINGLE
    while (lead := _first_singles(size + 1)) and (lead + 1) * lead / 2 <= lead * (1 + (mean_list - 1) * TEST_COST):
        size += 1
    return size


def _list_entries(docs: DataFrame, text_col: str) -> DataFrame:
    """(entry, set_id, n): the lists in which each set is written.  Needs the sets' ids beside the text."""
    common, cut, mean_list = _common_shingles(docs, text_col)
    border = small_set_border(mean_list)
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def is_common(shingles: np.ndarray) -> np.ndarray:
        known = shared.value
        if not len(known):
            return np.zeros(len(shingles), bool)
        cuts = shingles >> np.uint64(cut)
        at = np.minimum(np.searchsorted(known, cuts), len(known) - 1)
        return known[at] == cuts

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, keys, borders in _sets(batch.column(0)):
                n = np.diff(borders)
                sums = np.append(np.uint64(0), np.cumsum(mix(keys & _MASK), dtype=np.uint64))
                ids = mix(sums[borders[1:]] - sums[borders[:-1]] + n.astype(np.uint64)).view(np.int64)
                keys = np.sort(keys | is_common(keys & _MASK).astype(np.uint64) << np.uint64(_BITS))
                rows = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(keys)) - borders[rows]
                size = n[rows]
                lead = _first_singles(size)
                shingles = mix(keys & _MASK)
                # Sets just below the border may resemble one above it.
                single = (place < lead) & (100 * size >= PERCENT * border) & (size > 3)
                out = [(shingles[single], rows[single])]
                for gap in range(1, int(_first_singles(border)) + 1):
                    first = np.flatnonzero((size <= border) & (size > 3) & (place + gap <= lead) & (place + gap < size))
                    out.append((mix(shingles[first] * np.uint64(3) + shingles[first + gap]), rows[first]))
                values, of = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(ids[of]), pa.array(n[of].astype(np.int32))],
                    ["entry", "set_id", "n"])

    return docs.select(text_col).mapInArrow(freeing(entries), "entry long, set_id long, n int")


# --- tests and components -----------------------------------------------------------

def _texts_of(sets: DataFrame, nodes: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """(set_id, _t): one text for each of ``sets``."""
    wanted = sets.join(nodes, "set_id").select("set_id", "_row").checkpoint()
    if wanted.count() <= MAX_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, "_row").select("set_id", F.col(text_col).alias("_t")).dropDuplicates(["set_id"])


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """The (a, b) of ``pairs`` whose sets reach the similarity, tested on whole texts."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), nodes, docs, text_col)
    both = pairs.join(texts.select(F.col("set_id").alias("b"), F.col("_t").alias("_tb")), "b") \
        .join(texts.select(F.col("set_id").alias("a"), F.col("_t").alias("_ta")), "a")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some.slice(i, TESTED_ROWS) for some in batches for i in range(0, some.num_rows, TESTED_ROWS)):
            sets = []
            for name in ("_ta", "_tb"):
                some = []
                for _, keys, borders in _sets(batch.column(batch.schema.get_field_index(name))):
                    keys = keys & _MASK
                    some += [keys[a:b] for a, b in zip(borders[:-1], borders[1:])]
                sets.append(some)
            keep = []
            for x, y in zip(*sets):
                merged = np.sort(np.concatenate([x, y]))
                inner = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(100 * inner >= PERCENT * (len(x) + len(y) - inner))
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(c)) for c in ("a", "b")],
                                             ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "_ta", "_tb").mapInArrow(freeing(test), "a long, b long")


def _open_families(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """(family, set_id) of lists too long for neighbours to cover and not yet in one component.

    Lists whose largest component is the same form one family, as all lists of a large
    group of near copies do.
    """
    placed = lists.join(groups, F.col("set_id") == F.col("node"), "left") \
        .select("entry", "set_id", F.coalesce("component", "set_id").alias("g"))
    mixed = placed.groupBy("entry", "g").count().groupBy("entry").agg(
        F.max_by("g", F.struct("count", "g")).alias("family"), F.sum("count").alias("_size"), F.count("*").alias("_groups")) \
        .where(f"_groups > 1 and _size > {NEIGHBOURS + 1}").select("entry", "family")
    return placed.join(mixed, "entry").select("family", "set_id").distinct()


def _linked_in_blocks(families: DataFrame, nodes: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Links that connect all similar sets of each family.

    A family is cut into blocks, and one group compares two blocks at once: a set is sent
    once per block, never once per partner, and a group returns at most one link per set.
    """
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("_blocks"))
    placed = families.join(blocks, "family").withColumn("_own", F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int"))
    texts = _texts_of(families.select("set_id").distinct(), nodes, docs, text_col)
    sent = placed.join(texts, "set_id").select("set_id", "_t", "family", "_own", F.explode(
        F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")).select(
        "family", F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"), "set_id", "_t")

    def connect(group: pa.Table) -> pa.Table:
        ids = group["set_id"].to_numpy()
        sizes, rows, shingles = [], [], []
        for first, keys, borders in _sets(group["_t"]):
            sizes.append(np.diff(borders))
            rows.append(np.repeat(np.arange(len(sizes[-1])) + first, sizes[-1]))
            shingles.append(keys & _MASK)
        n, row, shingle = (np.concatenate(x) for x in (sizes, rows, shingles))
        _, column, counts = np.unique(shingle, return_inverse=True, return_counts=True)
        common = counts[column] > 1  # the others are in no intersection
        _, column = np.unique(column[common], return_inverse=True)
        row = row[common]
        both = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):  # a strip of shingles at a time
            mine = (column >= start) & (column < start + 4096)
            strip = np.zeros((len(ids), 4096), np.float32)
            strip[row[mine], column[mine] - start] = 1
            both += strip @ strip.T
        linked = 100 * both >= PERCENT * (n[:, None] + n[None, :] - both)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(1))
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return sent.groupBy("family", "_low", "_high").applyInArrow(connect, "a long, b long").distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_row``, a key of id and text, beside the result of :func:`near_duplicates`."""
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.select(F.col(id_col), F.col(text_col), F.xxhash64(id_col, text_col).alias("_row"))
    with removing_shuffles(spark):
        sets = add_shingle_sets(docs, text_col).checkpoint()
        nodes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min(id_col).alias("_least"), F.min("_row").alias("_row"))

        path = new_run_dir(spark, "shingle-lists")
        entry = Window.partitionBy("entry")
        _list_entries(docs, text_col).repartition("entry").dropDuplicates(["entry", "set_id"]) \
            .withColumn("_size", F.count("*").over(entry)).where("_size > 1").drop("_size").write.parquet(path)
        lists = spark.read.parquet(path)

        following = entry.orderBy("n", "set_id").rowsBetween(1, NEIGHBOURS)
        near = lists.withColumn("_near", F.collect_list(F.struct(F.col("set_id").alias("b"), F.col("n").alias("n"))).over(following)) \
            .select(F.col("set_id").alias("a"), "n", F.explode("_near").alias("o")).where(100 * F.col("n") >= PERCENT * F.col("o.n"))
        pairs = near.select(F.least("a", "o.b").alias("a"), F.greatest("a", "o.b").alias("b")).distinct().checkpoint()
        links = _similar(pairs, nodes, docs, text_col).checkpoint()

        groups = components_of_links(links, "a", "b").checkpoint()
        families = _open_families(lists, groups).checkpoint()
        if not families.isEmpty():
            links = links.union(_linked_in_blocks(families, nodes, docs, text_col)).checkpoint()
            groups = components_of_links(links, "a", "b").checkpoint()

    named = nodes.join(groups, F.col("set_id") == F.col("node"), "left") \
        .select("set_id", "_least", F.coalesce("component", "set_id").alias("g"))
    least = named.groupBy("g").agg(F.min("_least").alias("component_id"))
    return sets.join(named.join(least, "g").select("set_id", "component_id"), "set_id", "left").select(
        "_row", id_col, "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(id_col)).alias("component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over links
    of similar sets.
    """
    return _grouped(docs, id_col, text_col).drop("_row")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the document of smallest id from each group of near copies."""
    groups = _grouped(docs, id_col, text_col).checkpoint()
    gone = groups.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select("_row").distinct().checkpoint()
    if gone.count() <= MAX_BROADCAST_ROWS:
        gone = F.broadcast(gone)
    kept = docs.withColumn("_row", F.xxhash64(id_col, text_col)).join(gone, "_row", "left_anti")
    if not groups.groupBy("_row").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_row"])  # the same row delivered twice
    return kept.drop("_row")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest id in its group of near copies."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
