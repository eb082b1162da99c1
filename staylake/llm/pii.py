"""Personal data: exact rules, and a conditional random field for what they miss.

Rules find well-formed email and IP addresses, card numbers and phone numbers.  A
linear-chain CRF over word shapes adds data in other forms, such as access tokens
or phone numbers without a country code.  It is trained here from a small labelled
table and decoded by Viterbi over many word runs at once.

Only words with a digit or an ``@`` can be personal data; all others are fixed to
"outside", which cuts a text into short independent runs without changing the
best labelling.

Null and empty texts have no spans.  Positions count code points, ends are
exclusive.  Spans of one kind never overlap, and spans of the CRF never overlap
those of a rule.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from staylake.llm.textbatch import append_columns, per_row, split_words, text_blocks

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "secret")
LABELS = ("outside", *KINDS)
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                   StructField("end", IntegerType()), StructField("by_rule", BooleanType())])

_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the rules find, by kind and then position."""
    spans, last = [], 0
    for tail in _EMAIL_TAIL.finditer(text):
        start = tail.start()
        while start > last and text[start - 1] in _EMAIL_NAME:
            start -= 1
        if start < tail.start():
            spans.append(("email", start, tail.end()))
            last = tail.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


# --- the labelled table -------------------------------------------------------

def labelled_phrases(n: int = 900, seed: int = 5) -> list[tuple[list[str], list[str]]]:
    """Made-up phrases as (words, labels): personal data in many forms, and harmless numbers."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9)))
    card = lambda: digits(16) if rng.random() < 0.5 else rng.choice(" -").join(digits(4) for _ in range(4))
    phone = lambda: rng.choice(["(%s) %s-%s", "%s-%s-%s", "%s %s %s", "%s.%s.%s"]) % (
        digits(3), digits(3), digits(4))
    forms = [
        (["mail", "contact", ""], "email", lambda: f"{word()}{digits(2)}@{word()}"),
        (["host", "server", ""], "ip", lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)) + f":{digits(4)}"),
        (["card", "visa", "", ""], "card", card),
        (["call", "phone", "tel", "mobile"], "phone", phone),
        (["token =", "key =", "secret:", "password:"], "secret",
         lambda: '"%s"' % "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 40, 64])))),
        (["license", "version", "by-nc", ""], "outside", lambda: f"{rng.randint(0, 9)}.{rng.randint(0, 9)}"),
        (["in", "since", "", "for"], "outside", lambda: str(rng.randint(1, 2100))),
        (["costs", "about", ""], "outside", lambda: f"{rng.randint(1, 999)},{digits(3)}.{digits(2)}"),
        (["on", "at", ""], "outside", lambda: f"{digits(4)}-{digits(2)}-{digits(2)} {digits(2)}:{digits(2)}"),
        (["room", "file", ""], "outside", lambda: f"{word()[:3]}{digits(rng.randint(1, 3))}"),
        (["see", ""], "outside", lambda: f"@{word()}"),
    ]
    rows = []
    for _ in range(n):
        words, labels = [word()], ["outside"]
        for _ in range(rng.choice([1, 1, 1, 2])):
            cues, label, value = rng.choice(forms)
            cue, found = rng.choice(cues).split(), value().split(" ")
            found[-1] += rng.choice(["", "", "", ".", ",", "!!", "%%%"])
            words += [*cue, *found]
            labels += ["outside"] * len(cue) + [label] * len(found)
        rows.append((words + [word()], labels + ["outside"]))
    return rows


# --- the model ------------------------------------------------------------------

_DIGITS, _LETTERS = re.compile(r"[0-9]+"), re.compile(r"[^\W\d_]+")
_HEX = re.compile(r"[0-9a-fA-F]{16,}")


def can_be_private(word: str) -> bool:
    return any(c in "0123456789@" for c in word)


def word_features(word: str, before: str) -> list[str]:
    """Shape of a word: its runs of digits and letters by length, and the word before it."""
    core = word.strip(".,;:!?%&$#*|\"'")
    shape = "hex" if _HEX.fullmatch(core) and not core.isdigit() else _LETTERS.sub(
        "a", _DIGITS.sub(lambda m: "9" * min(len(m[0]), 17), core))[:40]
    n = sum(c.isdigit() for c in core)
    cue = before.lower().strip(".,:;") if not can_be_private(before) else "#"
    return ["bias", "shape " + shape, f"digits {min(n, 20)}", f"before {cue}", f"quoted {word[:1] == chr(34)}",
            f"at {'@' in core} {'.' in core}"]


class WordCrf:
    """Linear-chain CRF whose weights come from labelled phrases."""

    def __init__(self, phrases: Sequence[tuple[list[str], list[str]]], steps: int = 250, rate: float = 0.1,
                 decay: float = 2e-4):
        self.features: dict[str, int] = {}
        runs = [run for words, labels in phrases for run in self._runs(words, labels)]
        encoded = [[[self.features.setdefault(f, len(self.features)) for f in fs] for fs, _ in run] for run in runs]
        n_labels, longest = len(LABELS), max(map(len, runs))
        ids = np.full((len(runs), longest, 6), len(self.features))
        gold = np.zeros((len(runs), longest), int)
        mask = np.zeros((len(runs), longest), bool)
        for i, run in enumerate(runs):
            ids[i, :len(run)] = encoded[i]
            gold[i, :len(run)] = [LABELS.index(label) for _, label in run]
            mask[i, :len(run)] = True
        self.emit = np.zeros((len(self.features) + 1, n_labels))
        self.move = np.zeros((n_labels, n_labels))
        state = [np.zeros_like(self.emit), np.zeros_like(self.emit), np.zeros_like(self.move), np.zeros_like(self.move)]
        truth = np.eye(n_labels)[gold] * mask[..., None]
        pairs = mask[:, 1:, None, None]
        truth_moves = (truth[:, :-1, :, None] * truth[:, 1:, None, :] * pairs).sum((0, 1))
        for step in range(1, steps + 1):
            p, moves = self._marginals(self.emit[ids].sum(2), mask)
            slope = np.zeros_like(self.emit)
            np.add.at(slope, ids, np.broadcast_to((truth - p * mask[..., None])[:, :, None], (*ids.shape, n_labels)))
            for i, (weights, g) in enumerate(((self.emit, slope / len(runs)),
                                              (self.move, (truth_moves - moves) / len(runs)))):
                g = g - decay * weights  # Adam on the penalised likelihood
                state[2 * i] = 0.9 * state[2 * i] + 0.1 * g
                state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * g * g
                weights += rate * (state[2 * i] / (1 - 0.9 ** step)) / (
                    np.sqrt(state[2 * i + 1] / (1 - 0.99 ** step)) + 1e-8)
            self.emit[-1] = 0

    @staticmethod
    def _runs(words: list[str], labels: list[str]) -> Iterable[list[tuple[list[str], str]]]:
        run: list[tuple[list[str], str]] = []
        for i, word in enumerate(words):
            if can_be_private(word):
                run.append((word_features(word, words[i - 1] if i else ""), labels[i]))
            elif run:
                yield run
                run = []
        if run:
            yield run

    def _marginals(self, scores: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities per word, and expected label changes in total."""
        n, longest, k = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.move, axis=1)
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(self.move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(mask[:, t + 1, None], after, 0)
        last = mask.sum(1) - 1
        norm = np.logaddexp.reduce(ahead[np.arange(n), last], axis=1)
        p = np.exp(ahead + back - norm[:, None, None])
        moves = np.zeros((k, k))
        for t in range(1, longest):
            joint = ahead[:, t - 1, :, None] + self.move + (scores[:, t] + back[:, t])[:, None, :]
            moves += (np.exp(joint - norm[:, None, None]) * mask[:, t, None, None]).sum(0)
        return np.where(mask[..., None], p, 0), moves

    def label(self, features: list[list[str]], lengths: np.ndarray) -> np.ndarray:
        """Best labels of many runs at once; ``features`` lists the words of all runs in turn."""
        known = self.features
        scores = np.array([self.emit[[known[f] for f in fs if f in known]].sum(0) for fs in features])
        out = np.zeros(len(features), int)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        best, came = scores[starts], [np.zeros((len(starts), len(LABELS)), int)]
        finals = np.zeros(len(starts), int)
        alive = len(starts)
        for t in range(1, int(lengths[0]) + 1):
            going = int(np.searchsorted(-lengths, -t, "left"))  # runs with more than t words come first
            finals[going:alive] = best[going:alive].argmax(1)
            alive = going
            if not alive:
                break
            paths = best[:alive, :, None] + self.move
            came.append(paths.argmax(1))
            best = paths.max(1) + scores[starts[:alive] + t]
        state = finals
        for t in range(int(lengths[0]) - 1, -1, -1):
            n = int(np.searchsorted(-lengths, -t, "left"))
            out[starts[:n] + t] = state[:n]
            if t:
                state[:n] = came[t][np.arange(n), state[:n]]
        return out


_EDGE = re.compile(r"^[^\w+(@]+|[^\w]+$")
_HOT = np.zeros(256, bool)
_HOT[list(b"0123456789@")] = True


def _block_spans(block, texts: list[str | None], crf: WordCrf) -> list[list[tuple[str, int, int, bool]]]:
    words = split_words(block)
    marked = np.concatenate([[0], np.cumsum(_HOT[block.data])])
    hot = np.flatnonzero(marked[words.ends] > marked[words.starts])
    out: list[list[tuple[str, int, int, bool]]] = [[] for _ in range(len(block))]
    if not len(hot):
        return out
    for row in np.flatnonzero(per_row(_HOT[block.data], block.borders)):
        out[row] = [(*span, True) for span in rule_spans(texts[row])]

    raw = block.data.tobytes()
    read = lambda w: raw[words.starts[w]:words.ends[w]].decode()
    rows = words.rows[hot]
    breaks = np.flatnonzero(np.append(True, (np.diff(hot) > 1) | (np.diff(rows) > 0)))
    found = [read(w) for w in hot]
    features = [word_features(text, read(w - 1) if w > words.borders[r] else "")
                for text, w, r in zip(found, hot, rows)]
    labels = crf.label(features, np.diff(np.append(breaks, len(hot))))

    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    first = np.zeros(len(hot), bool)
    first[breaks] = True
    added: list[list] = []
    for i in np.flatnonzero(labels):
        row = int(rows[i])
        lead = _EDGE.match(found[i])
        at = int(points[words.starts[hot[i]]] - points[block.borders[row]])
        start = at + (lead.end() if lead and lead.start() == 0 and lead.end() < len(found[i]) else 0)
        end = at + len(found[i].rstrip(".,;:!?%&$#*|\"')<>")) or at + len(found[i])
        kind = LABELS[labels[i]]
        if added and not first[i] and added[-1][0] == (row, i - 1, kind):
            added[-1][0], added[-1][3] = (row, i, kind), end
        else:
            added.append([(row, i, kind), kind, start, end])
    for (row, _, _), kind, start, end in added:
        if start < end and all(end <= s or e <= start for _, s, e, by_rule in out[row] if by_rule):
            out[row].append((kind, start, end, False))
    for spans in out:
        spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return out


def find_pii(docs: DataFrame, crf: WordCrf | None = None, text_col: str = "text", redact: bool = False,
             keep_text: bool = True) -> DataFrame:
    """``docs`` with ``pii_spans``; with ``redact``, each span in the text becomes ``<kind>``."""
    shared = docs.sparkSession.sparkContext.broadcast(crf or WordCrf(labelled_phrases()))
    fields = [StructField("pii_spans", ArrayType(SPAN))]
    if redact:
        fields.append(StructField(text_col, StringType()))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(batch.schema.get_field_index(text_col))
        spans, texts = [], []
        for block in text_blocks(column):
            some = column.slice(block.first, len(block)).to_pylist()
            found = _block_spans(block, some, shared.value)
            spans += found
            if redact:
                texts += [_redacted(t, s) for t, s in zip(some, found)]
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("by_rule", pa.bool_())]))
        names = SPAN.fieldNames()
        arrays = [pa.array([[dict(zip(names, s)) for s in row] for row in spans], kinds)]
        return arrays + ([pa.array(texts, pa.string())] if redact else [])

    return append_columns(docs, StructType(fields), compute, drop=() if keep_text else (text_col,))


def _redacted(text: str | None, spans: list[tuple[str, int, int, bool]]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def document_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of spans per rule, a digest of those spans, and all spans, per document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("pii_spans")
    by_rule = F.filter(spans, lambda s: s.by_rule)
    return find_pii(docs, keep_text=False).select(
        "doc_id", *(_count(by_rule, kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(_listed(by_rule), 256).alias("base_sha256"), _listed(spans).alias("spans"))
