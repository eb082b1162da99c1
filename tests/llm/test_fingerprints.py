import hashlib
import math
import random
import re

import xxhash

from staylake.llm.fingerprints import SUBSETS, band_lexicon, edit_stability

SCHEMA = "doc_id long, text string, fingerprint string"
BAND = {"min_share": 0.01, "max_share": 0.2}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def hashed(term):
    return signed(xxhash.xxh64_intdigest(term.encode(), 42))


def terms_of(text):
    return {t for t in re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower()) if t}


def plain_band(texts, min_share, max_share):
    counts = {}
    for text in texts:
        for term in terms_of(text):
            counts[term] = counts.get(term, 0) + 1
    return {t for t, n in counts.items() if min_share * len(texts) <= n <= max(max_share * len(texts), 2)}


def plain_fingerprint(text, band):
    terms = sorted(hashed(t) for t in terms_of(text) & band) or [hashed(text)]
    level = max(0, math.ceil(math.log2(len(terms) / SUBSETS)))
    out = f"{level:02d}"
    for thinned in (level, level + 1):
        kept = [t for t in terms if (t >> 8) % 2 ** thinned == 0]
        for part in range(SUBSETS):
            value = 42
            for t in kept:
                if t % SUBSETS == part:
                    value = xxhash.xxh64_intdigest(t.to_bytes(8, "little", signed=True), value)
            out += f"{value:04x}"[-4:]
    return out


def plain_likeness(a, b):
    if a == b:
        return 1.0
    levels = int(a[:2]), int(b[:2])
    if abs(levels[0] - levels[1]) > 1:
        return 0.0
    width = 4 * SUBSETS
    parts = []
    for text, own in ((a, levels[0]), (b, levels[1])):
        start = 2 + (width if max(levels) > own else 0)
        parts.append([text[i:i + 4] for i in range(start, start + width, 4)])
    used = [(x, y) for x, y in zip(*parts) if x != "002a" or y != "002a"]
    return sum(x == y for x, y in used) / len(used) if used else 0.0


def corpus():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)] + ["É", "ünd", "The"]
    rows = [(i * 3, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 80, 300]))) + rng.choice(["", ".", "\n"]), "x") for i in range(300)]
    return [*rows, (2000, None, ""), (2001, "", ""), (2002, "rare1 rare2", ""), (2003, rows[7][1], ""), (2004, "😀" * 9, "")]


def test_equals_a_plain_version(spark):
    rows = corpus()
    texts = [t or "" for _, t, _ in rows]
    band = plain_band(texts, **BAND)
    got = {r.doc_id: r for r in edit_stability(spark.createDataFrame(rows, SCHEMA), **BAND).collect()}
    assert len(got) == len(rows) and band
    prints = [plain_fingerprint(t, band) for t in texts]
    for i, (doc, *_) in enumerate(rows):
        text, after, r = texts[i], texts[(i + 1) % len(rows)], got[doc]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (prints[i], plain_fingerprint(edited, band))
        assert r.near_edited == plain_likeness(prints[i], r.edited_fingerprint)
        assert r.near_next == plain_likeness(prints[i], prints[(i + 1) % len(rows)])


def test_lexicon_holds_the_band_and_nothing_else(spark):
    texts = [t or "" for _, t, _ in corpus()]
    lexicon = band_lexicon(spark.createDataFrame([(t,) for t in texts], "text string"), **BAND).first().lexicon
    assert sorted(t for bucket in lexicon for t in bucket) == sorted(map(hashed, plain_band(texts, **BAND)))


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b", ""), (1, "a b", ""), (None, "c", ""), (None, None, "")]
    got = edit_stability(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 4 and len({tuple(r) for r in got if r.doc_id == 1}) == 1
    assert edit_stability(spark.createDataFrame([], SCHEMA)).count() == 0
