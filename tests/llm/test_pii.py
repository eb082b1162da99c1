import hashlib
import re

import numpy as np

from staylake.llm.pii import LABELS, WordCrf, document_pii, find_pii, labelled_phrases, rule_spans

# Addresses, numbers and tokens in this file are made up for the tests.
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a.b@c.de@f.gh x@y z@@q.r.s @m.no ü@mail.example.com. 12@34.56.78.90",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4 999 10.0.0.1:80 1.2.3",
    "4111 1111 1111 1111 4111111111111112 4111-1111-1111-1111-00 5500000000000004!!",
    "+1 (212) 555-0199, +12 +123456789012345678 ++49 30 1234567 (",
    "é" * 30 + "🙂 john@example.org\n+44 20 7946 0958 8.8.8.8", "", "no data here", "1" * 3000, "a" * 20_000 + "@x.y",
]


def expected(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(s))) % 10 == 0

    fits = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
            "card": lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)),
            "phone": lambda s: 8 <= len(digits(s)) <= 15}
    return [(k, m.start(), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text) if fits[k](m[0])]


def test_rules_equal_their_patterns():
    for text in TEXTS:
        assert rule_spans(text) == expected(text), text[:60]


def test_labels_of_new_phrases():
    crf = WordCrf(labelled_phrases())
    right = total = 0
    for words, labels in labelled_phrases(200, seed=99):
        for run in crf._runs(words, labels):
            got = crf.label([f for f, _ in run], np.array([len(run)]))
            want = [label for _, label in run]
            right += sum(LABELS[g] == w for g, w in zip(got, want))
            total += len(run)
    assert right >= 0.97 * total


def test_spans_and_redaction(spark):
    texts = [None, *TEXTS, 'the token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b" ends', "call (212) 555-0199 now"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, PII_SPANS string")
    got = {r.doc_id: r.pii_spans for r in find_pii(docs).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[i] if s.by_rule] == expected(text or "")
        ruled = [(s.start, s.end) for s in got[i] if s.by_rule]
        assert all(s.by_rule or all(s.end <= a or b <= s.start for a, b in ruled) for s in got[i])
    clean = {r.doc_id: r.text for r in find_pii(docs, redact=True).collect()}
    assert clean[len(texts) - 2] == 'the token = "<secret>" ends'
    assert clean[len(texts) - 1] == "call <phone> now"
    assert clean[0] is None and clean[7] == "no data here"


def test_empty_table(spark):
    assert find_pii(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_with_counts_and_digest(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate([None, *TEXTS])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_pii(spark, str(tmp_path)).collect():
        want = expected(rows[r.doc_id][1] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in want) for kind in RULES]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
