"""Generic operators against brute-force answers on small rows built here."""

import glob
import random
import time
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylake.operators.components import components_of_links, connected_components
from staylake.operators.median import exact_median
from staylake.operators.numbering import dense_number, row_position
from staylake.operators.ranking import rank_desc
from staylake.plans.analytics import _ntile


def brute_median(values):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    n = len(v)
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_median_by_group(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", "c", None]:
        n = rnd.randint(1, 400)
        for _ in range(n):
            rows.append((g, rnd.choice([None, float(rnd.randint(0, 50)), rnd.random() * 1000])))
    # a hot value holding a third of one group's rows
    rows += [("a", 7.0)] * 300
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "v", by=["g"]).collect()}
    expected = {g: brute_median([v for gg, v in rows if gg == g]) for g in {g for g, _ in rows}}
    expected = {g: m for g, m in expected.items() if m is not None}
    assert got.keys() == expected.keys()
    for g in expected:
        assert got[g] == pytest.approx(expected[g])


def test_exact_median_small_accuracy_still_exact(spark):
    rnd = random.Random(9)
    values = [rnd.randint(0, 10_000) / 100 for _ in range(5001)]
    df = spark.createDataFrame([(Decimal(f"{v:.2f}"),) for v in values], "v decimal(12,2)")
    got = exact_median(df, "v", accuracy=50).first().median
    assert float(got) == pytest.approx(brute_median(values))


def test_exact_median_empty_and_even(spark):
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_median(empty, "v").first().median is None
    even = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (10.0,)], "v double")
    assert exact_median(even, "v").first().median == 3.0


def test_dense_number_equals_global_dense_rank(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("xyz"), rnd.choice(["p", "q", None]), rnd.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c int")
    got = dense_number(df, ["a", "b", "c"], ["a"], "n").toPandas()
    keys = sorted({(a, b, c) for a, b, c in rows}, key=lambda t: (t[0], t[1] is not None, t[1] or "", t[2]))
    rank = {k: i + 1 for i, k in enumerate(keys)}
    for r in got.itertuples():
        b = None if pd.isna(r.b) else r.b
        assert r.n == rank[(r.a, b, r.c)]


def test_row_position_and_ntile(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["a", "b"]), rnd.choice([10, 20, 20, 30])) for i in range(1, 58)]
    rows += [(100 + i, "c", 5) for i in range(7)]  # fewer than ten members
    df = spark.createDataFrame(rows, "id int, g string, p int")
    placed = row_position(df, ["g"], ["p"], ["id"], "pos", size="n").select(
        "id", "g", "pos", "n", _ntile("pos", "n", 10).alias("tile")).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "p"]).sort_values(["g", "p", "id"])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    merged = placed.merge(pdf, on=["id", "g"], suffixes=("", "_x"))
    assert (merged.pos == merged.pos_x).all()
    for g, part in merged.groupby("g"):
        n = len(part)
        sizes = Counter(part.tile)
        q, rem = divmod(n, 10)
        want = [q + 1] * rem + [q] * (10 - rem)
        assert [sizes.get(t, 0) for t in range(1, 11)] == want


def test_rank_desc_matches_sql_rank(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice([None, *range(20)])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r.id: r.r for r in rank_desc(df, "v", "r", ranges=8).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "v"])
    pdf["r"] = pdf.v.rank(method="min", ascending=False)
    for r in pdf.itertuples():
        assert got[r.id] == (None if pd.isna(r.r) else int(r.r))


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    members = [(i, rnd.choice([None, f"k{rnd.randint(0, 60)}"])) for i in range(200)]
    members += [(i, f"k{rnd.randint(0, 60)}") for i in rnd.sample(range(200), 80)]
    parent = {i: i for i, _ in members}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for i, k in members:
        if k is not None:
            by_key.setdefault(k, []).append(i)
    for ids in by_key.values():
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame(members, "item long, key string")
    got = {r.item: r.component for r in connected_components(df, "item", "key").collect()}
    assert got == {i: find(i) for i in parent}


def test_connected_components_fold_long_chains(spark):
    """Each key links two items, so the items form two chains of several hundred links."""
    members = [(i, i // 2 * 2) for i in range(700)] + [(i, (i + 1) // 2 * 2 - 1) for i in range(1, 699) if i != 350 and i != 349]
    df = spark.createDataFrame(members + [(1000, None)], "item long, key long")
    got = {r.item: r.component for r in connected_components(df, "item", "key").collect()}
    assert got == {i: 0 if i < 350 else 350 for i in range(700)} | {1000: 1000}


def test_no_python_in_operator_plans(spark):
    df = spark.range(100).select(F.col("id").alias("v"), (F.col("id") % 3).alias("g"))
    plan = exact_median(df, "v", by=["g"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_components_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def files():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = files()
    links = spark.range(1, 60).select("id", (F.col("id") - 1).alias("to"))
    found = components_of_links(links, "id", "to")
    for _ in range(50):  # Spark removes them in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None) in (None, "false")
    for _ in range(2):
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(60)}
