import random
import re

from staylake.llm import similar
from staylake.llm.similar import near_duplicates

SCHEMA = "doc_id long, text string, n_shingles string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Compare all pairs of documents and join their groups."""
    sets = [shingles(t) for _, t, *_ in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, row in enumerate(rows):
        if row[0] is not None:
            least[top(i)] = min(row[0], least.get(top(i), row[0]))
    return sorted(((r[0], len(s), least.get(top(i)) if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets))), key=str)


def corpus():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = []
    for size in [4, 5, 7, 8, 9, 10, 12, 20, 33, 60, 90, 150, 300, 700]:
        base = rng.choices(words, k=size)
        for edits in range(9):  # ever more words changed, around the limit
            copy = list(base)
            for _ in range(edits * max(1, size // 100)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
        texts += [" ".join(base).upper(), " ".join(base[:-1]), " ".join(base + [rng.choice(words)])]
    base = rng.choices(words, k=100)
    for _ in range(70):  # a large group of near copies
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(100)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(5, 60))) for _ in range(80)]
    texts += [None, "", " \n", "é ü", "É ü", "one", "One", "one two"]
    rng.shuffle(texts)
    return [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, texts[5], ""), (9, texts[3], ""), (0, texts[0], "")]


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    rows = corpus()
    want = expected(rows)
    for common, border in ((9, None), (5, 80)):
        monkeypatch.setattr(similar, "COMMON_DOCUMENTS", common)
        if border:
            monkeypatch.setattr(similar, "small_set_border", lambda mean_list: border)
            monkeypatch.setattr(similar, "NEIGHBOURS", 2)
            monkeypatch.setattr(similar, "BLOCK_SETS", 20)
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted((tuple(r) for r in got), key=str) == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
