import random
import re

import numpy as np
import pyarrow as pa

from staylake.llm.periods import WaveletTree, collapse_runs, find_runs, run_summary
from staylake.llm.textbatch import split_words, text_blocks, word_hashes

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words):
    """Every run, by trying all periods at all places."""
    found = set()
    n = len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            part = words[i:i + length]
            if length >= max(6, 4 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(rng, n):
    """Random words with cycles, nested cycles and cut-off repeats planted in them."""
    for _ in range(n):
        alphabet = [f"w{i}" for i in range(rng.choice([1, 2, 3, 30]))] + ["é", "Ü,"]
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choices(alphabet, k=rng.randint(0, 12))
            cycle = rng.choices(alphabet, k=rng.randint(1, 9))
            if rng.random() < 0.3:
                cycle = cycle * 4 + rng.choices(alphabet, k=1)
            words += (cycle * rng.randint(1, 7))[:-rng.randint(1, len(cycle))]
        yield rng.choice([" ", "\n", " \t "]).join(words) + rng.choice(["", " ", "\n"])


def test_equals_trying_all_periods(spark):
    rng = random.Random(5)
    rows = [(i, text, "x") for i, text in enumerate(made_up_texts(rng, 600))]
    rows += [(None, None, None), (7, "", ""), (7, " \n ", ""), (8, "a " * 5, ""), (9, "a " * 6, ""), (9, "a b " * 4, ""),
             (10, "a b " * 3 + "a", ""), rows[0], (11, "a " * 5000 + "b " * 3000 + "a b c " * 900, "")]
    got = collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for row, (_, text, _) in zip(got[:-1], rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert [tuple(r) for r in row.runs] == plain_runs(words), text
        assert row.collapsed == plain_collapsed(words, plain_runs(words))
    assert [tuple(r) for r in got[-1].runs] == [(0, 5000, 1), (5000, 3000, 1), (8000, 2700, 3)]
    assert got[-1].collapsed == "a b a b c"


def test_summary_picks_the_longest_run(spark):
    rows = [(1, "x " * 7 + "y z " * 4, ""), (2, "x " * 8 + "y z " * 4, ""), (3, None, "")]
    got = run_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[:6] for r in got] == [(1, 2, 7, 8, 2, 4000), (2, 2, 0, 8, 1, 8000), (3, 0, None, None, None, None)]
    assert got[2].runs_sha256 == got[2].collapsed_sha256


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wavelet_tree_equals_sorting():
    rng = np.random.default_rng(1)
    values = rng.permutation(500)
    tree = WaveletTree(values)
    lo = rng.integers(0, 499, 300)
    hi = lo + 1 + rng.integers(0, 500 - lo)
    nth = rng.integers(0, hi - lo)
    limit = rng.integers(0, 500, 300)
    want = [sorted(values[a:b])[k] for a, b, k in zip(lo, hi, nth)]
    assert tree.nth(lo, hi, nth).tolist() == want
    assert tree.count_below(lo, hi, limit).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(lo, hi, limit)]


def test_runs_never_cross_documents():
    block, = text_blocks(pa.array(["a a a", "a a a", "b"]))
    words = split_words(block)
    assert not len(find_runs(word_hashes(block, words), words))
