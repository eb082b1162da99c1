import random
import re

from staylake.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def expected(rows):
    first = {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    order = [float("inf") if r[0] is None else r[0] for r in rows]
    for words, doc in zip(split, order):
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for words, doc, row in zip(split, order, rows):
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc for j in range(i, i + 13)}
        out.append((row[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)] + ["é", "ß,", "Ü"]
    shared = [rng.choices(words, k=k) for k in (12, 13, 14, 20, 60, 150)]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=rng.randint(0, 60))
        for _ in range(rng.choice([0, 1, 1, 2])):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 3)
            text += passage[cut:] + rng.choices(words, k=rng.randint(0, 9))
        rows.append((rng.randint(0, 10**6), rng.choice([" ", "\n", " \t "]).join(text), "x"))
    whole = " ".join(rng.choices(words, k=40))
    rows += [(2_000_000 + i, whole, "") for i in range(50)] + [(3, "a " * 50, ""), (4, "a " * 14, "")]
    return rows + [(None, whole, ""), (None, None, ""), (5, "", ""), rows[0], (rows[1][0], rows[2][1], "")]


def test_equals_comparing_all_windows(spark):
    rows = corpus()
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
