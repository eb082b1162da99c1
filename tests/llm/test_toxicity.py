import math
import random
import re
from collections import Counter

import numpy as np

from staylake.llm import toxicity
from staylake.llm.toxicity import NEIGHBOURS, ExampleIndex, labelled_examples, score_toxicity

# Made-up vocabulary for the test: "grub" words mark toxic texts.
CALM = [f"calm{i}" for i in range(60)]
HARSH = ["grubby", "grubbing", "snarlish", "snarling"]


def sample(rng, toxic):
    words = rng.choices(CALM, k=rng.randint(5, 40)) + (rng.choices(HARSH, k=rng.randint(2, 5)) if toxic else [])
    rng.shuffle(words)
    return " ".join(words)


def plain_weights(texts, labels):
    """Weight of every term, worked out one by one."""
    sets = [{t for w in re.findall(r"\w+", text) for t in (w, "^" + w[:4])} for text in texts]
    n, toxic = len(texts), sum(labels)
    weights = {}
    for term in set().union(*sets):
        a = sum(term in s for s, label in zip(sets, labels) if label)
        b = sum(term in s for s, label in zip(sets, labels) if not label)
        c, d = toxic - a, n - toxic - b
        chi = n * (a * d - b * c) ** 2 / max(1, (a + b) * (c + d) * (a + c) * (b + d))
        weights[term] = math.log(1 + n / (a + b)) * chi / (chi + 15)
    return weights


def plain_vector(text, weights):
    counts = Counter(t for w in re.findall(r"\w+", text) for t in (w, "^" + w[:4]) if t in weights)
    vector = {t: (1 + math.log(k)) * weights[t] for t, k in counts.items()}
    length = math.sqrt(sum(w * w for w in vector.values()))
    return {t: w / length for t, w in vector.items()} if length else {}


def test_nearest_equals_comparing_with_every_example(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    rng = random.Random(2)
    labels = [int(i % 3 == 0) for i in range(600)]
    texts = [sample(rng, label) + f" rare{i // 2}" for i, label in enumerate(labels)]
    index = ExampleIndex(list(range(600)), texts, labels, 0.3)
    weights = plain_weights(texts, labels)
    assert set(index.terms) == set(weights)
    vectors = {i: plain_vector(t, weights) for i, t in enumerate(texts)}
    queries = [sample(rng, i % 2) + f" rare{i} unseen" for i in range(50)] + ["", "unseen", texts[7]]
    for text, (best, got) in zip(queries, index.nearest([index.vector(t) for t in queries]), strict=True):
        query = plain_vector(text, weights)
        cosines = {i: sum(w * v.get(t, 0) for t, w in query.items()) for i, v in vectors.items()}
        want = sorted((c for c in cosines.values() if c > 0), reverse=True)[:NEIGHBOURS]
        assert np.allclose(got, want, atol=1e-5)
        assert np.allclose([cosines[i] for i in index.ids[best]], got, atol=1e-5)


def test_long_examples_are_scored_but_not_learned_from(spark):
    long = "calm1 " * 10_000
    docs = spark.createDataFrame([(1, long), (2, "calm2 calm3"), (3, "grubby calm2")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "doc_id long, toxic int")
    index = labelled_examples(docs, labels)
    assert sorted(index.ids) == [2, 3]
    assert score_toxicity(docs, index).count() == 3


def test_examples_without_words():
    index = ExampleIndex([1, 2], [None, ""], [1, 0], 0.25)
    assert list(index.score(["a b", None])) == [(0.25, []), (0.25, [])]


def test_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, sample(rng, i % 4 == 0), "clash") for i in range(900)] + [(None, None, ""), (2000, "", ""), (3, "x", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, TOXICITY string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)] + [(None, 1), (7, None), (9999, 1)],
                                   "doc_id long, toxic int")
    got = score_toxicity(docs, labelled_examples(docs, labels)).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.doc_id is not None and 500 <= r.doc_id < 900]
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in held) >= 0.98 * len(held)
    assert all(0 <= r.toxicity <= 1 and not math.isnan(r.toxicity) for r in got)
    assert all(r.toxicity < 0.5 for r in got if r.doc_id in (None, 2000))
    assert all(r.toxic_evidence for r in held if r.toxicity > 0.5)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.toxicity for r in score_toxicity(docs, labelled_examples(docs, none)).collect()] == [0.0, 0.0]
