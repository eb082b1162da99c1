import hashlib
import random

import pytest
from pyspark.sql import functions as F

from staylake.llm.merkle import check_copies, fold_proof, write_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, node int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """Root, and each node's siblings from below."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(under):
            for leaf in below:
                siblings[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], siblings


def plain_proofs(rows):
    """(id, leaf, subroot, root, siblings) of every row, from whole trees."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        mine = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[2] == lang))
        trees.append(([(i if has else None, leaf) for has, i, leaf in mine], *plain_tree([m[2] for m in mine])))
    root, above = plain_tree([t[1] for t in trees])
    return [(i, leaf, top, root, s + up) for (mine, top, siblings), up in zip(trees, above)
            for (i, leaf), s in zip(mine, siblings)]


def corpus(n, langs, seed=3):
    rng = random.Random(seed)
    rows = [(i * 7 % 1009, rng.choice(["web", None, "é"]), rng.choice(langs), rng.choice([None, i]),
             rng.choice([None, "", "text ü", "-", "x" * i]), "t", 1) for i in range(n)]
    return rows + [rows[0], (None, None, None, None, None, None, None), (None, "a", langs[0], 0, "", None, 0)]


@pytest.mark.parametrize("n, langs, every", [(300, ["de", "de", "de", "en", None], 2), (130, ["x", "", "=", "é", "Z"], 3), (70, ["de"], 8)])
def test_equals_whole_trees(spark, n, langs, every):
    rows = corpus(n, langs)
    proofs = write_manifest(spark.createDataFrame(rows, SCHEMA), every=every).proofs()
    got = proofs.withColumn("folded", fold_proof("leaf")).collect()
    assert all(r.folded == r.root for r in got)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [s.node for s in r.siblings if s.node]) for r in got]
    # Equal rows have equal leaves, but places of their own.
    assert sorted(found, key=str) == sorted(plain_proofs(rows), key=str)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame([(i, "s", "en", i, "t", "", 0) for i in range(50)], SCHEMA)
    leaf = write_manifest(docs).levels[0].select("doc_id", "node")
    docs = docs.join(leaf.withColumnRenamed("node", "copy"), "doc_id").withColumn(
        "copy", F.when(F.col("doc_id") % 9 == 4, F.sha2("copy", 256)).otherwise(F.col("copy")))
    checked = check_copies(write_manifest(docs, keep=("doc_id", "copy")).proofs(), "copy").collect()
    assert sorted(r.doc_id for r in checked if not r.verified) == [4, 13, 22, 31, 40, 49]


def test_one_row_and_none(spark):
    one = [(5, "s", None, 1, "t", "", 0)]
    row, = write_manifest(spark.createDataFrame(one, SCHEMA)).proofs().collect()
    assert row.leaf == row.subroot == row.root == plain_leaf(one[0]) and not row.siblings
    assert write_manifest(spark.createDataFrame([], SCHEMA)).proofs().count() == 0
