import random

import numpy as np
import pyarrow as pa

from staylake.llm import substrings
from staylake.llm.spots import widen
from staylake.llm.substrings import LENGTH, SuffixOrder, remove_repeated_strings
from staylake.llm.textbatch import same_stretches, text_blocks

SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    first = {}
    raw = [(r[1] or "").encode() for r in rows]
    for place, (row, data) in enumerate(zip(rows, raw)):
        doc = float("inf") if row[0] is None else row[0]
        for i in range(len(data) - LENGTH + 1):
            key = data[i:i + LENGTH]
            first[key] = min((doc, i), first.get(key, (doc, i)))
    out = []
    for row, data in zip(rows, raw):
        doc, gone = float("inf") if row[0] is None else row[0], np.zeros(len(data) + 1, bool)
        for i in range(len(data) - LENGTH + 1):
            if first[data[i:i + LENGTH]] < (doc, i):
                gone[i:i + LENGTH] = True
        gone = gone[:-1]
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((row[0], len(data), int(gone.sum()), spans, kept))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdeé ü\n", k=n))
    shared = [text(k) for k in (90, 99, 100, 101, 130, 400)]
    rows = []
    for i in range(150):
        parts = [text(rng.randint(0, 150))]
        for _ in range(rng.choice([0, 1, 1, 2])):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 4)
            parts += [passage[cut:], text(rng.randint(0, 30))]
        rows.append((1000 - i * 3, "".join(parts), "x"))
    base = text(600)
    for i in range(40):  # near copies with one changed character each
        at = rng.randrange(600)
        rows.append((5000 + i, base[:at] + "#" + base[at + 1:], ""))
    rows += [(2000 + i, base, "") for i in range(5)] + [(7000, "z" * 350, ""), (7001, "z" * 120, ""), (7002, "xy" * 90, "")]
    return rows + [(None, base, ""), (8000, None, ""), (8001, "", ""), rows[0]]


def test_equals_comparing_all_strings(spark):
    rows = corpus()
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == expected(rows)


def test_equals_comparing_all_strings_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(substrings, "FREQUENT", 1 << 30)
    monkeypatch.setattr(substrings, "BLOCK", 700)
    test_equals_comparing_all_strings(spark)


def test_a_passage_found_everywhere_is_sent_a_few_times_per_home(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = text(300)
    rows = [(i, text(120) + passage + text(120), "") for i in range(2000)]
    frequent = substrings.frequent_pieces(spark.createDataFrame(rows, SCHEMA))
    flags = substrings._is_frequent(frequent)

    def all_anchors(doc, tag):
        return np.unique(substrings._anchors(next(text_blocks(pa.array([rows[doc][1]]))), flags)[0])

    sent = np.zeros(256, np.int64)
    for home in range(4):
        docs, texts, _ = map(list, zip(*rows[home::4]))
        packed = substrings.pack_stretches(pa.table({"doc": docs, "tag": [0] * len(docs), "text": texts}), all_anchors, frequent, 8)
        for part, size in zip(packed["part"].to_pylist(), packed["size"].to_pylist()):
            if part >= 0:
                sent[part] += len(widen(pa.chunked_array([[size]]), np.int64))
    # Texts that go on alike for one or two characters still share the passage's anchors.
    assert sent.max() < len(rows) / 2


def test_suffixes_are_sorted_in_their_groups():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1500] = data[:500]
    starts = rng.integers(0, 2900, 700)
    groups = np.sort(rng.integers(0, 40, 700))
    order = SuffixOrder(data, starts).sort(groups)
    cut = lambda i: (groups[i], data[starts[i]:starts[i] + LENGTH].tobytes())
    assert [cut(i) for i in order] == sorted(map(cut, range(700)))


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stretches_are_compared_to_their_last_byte():
    rng = np.random.default_rng(2)
    for size in (8, 9, 100, 103, 176):
        one = rng.integers(0, 256, size).astype(np.uint8)
        other = np.tile(one, (size, 1))
        other[np.arange(size), np.arange(size)] ^= 1  # each differs in one byte
        data = np.concatenate([one, one, other.ravel()])
        begin = np.arange(1, size + 2) * size
        assert same_stretches(data, np.zeros_like(begin), begin, np.full(len(begin), size)).tolist() == [True] + [False] * size
