"""Identify the language of texts with error-correcting output codes.

Every language has a codeword of bits, any two of which differ in many places.  One binary
classifier per bit says from a text's byte n-grams whether the text belongs to the languages
that have a 1 there or to those that have a 0: a naive Bayes log-odds weight for each hashed
n-gram, with all languages of a side counting alike.  A text gets the language whose codeword
loses least against the classifiers' answers.  Losses are weighted by how often a bit was
right for that language among the examples, so a few wrong bits are outvoted.

Counts and reliabilities are learned from up to ``max_examples`` texts of each language (chosen
by a hash of the text), and every text is predicted whole.  Null texts and texts without a
letter are ``und``; so is everything if there are no examples.  A single known language is
always predicted.  Columns that the result names replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from staylake.llm.textbatch import append_columns, text_blocks
from staylake.session import new_run_dir

UNKNOWN = "und"
MAX_EXAMPLES = 20_000
GRAM_SIZES = (2, 3, 4)
TABLE_BITS = 16
#: Two languages whose scores are closer than this make a text ambiguous.
AMBIGUOUS = 0.2
#: Examples of a language are counted in so many groups.
SLICES = 16
_STEP_BYTES = 250_000

_FOLDED = np.full(256, 0x20, np.uint8)
_FOLDED[0x80:] = np.arange(0x80, 0x100)
_FOLDED[ord("a"):ord("z") + 1] = _FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _gram_codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hashed n-gram) of all n-grams, a bounded number at a time, rows ascending.

    Texts are framed by spaces; ASCII letters are folded, and other ASCII characters count as
    spaces, of which only the first of several in a row is kept.
    """
    edge, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    framed = pc.binary_join_element_wise(edge, pc.fill_null(texts.cast(pa.large_string()), ""), edge, space)
    for block in text_blocks(framed):
        folded = _FOLDED[block.data]
        kept = np.append(True, (folded[1:] != 0x20) | (folded[:-1] != 0x20))
        kept[block.borders[:-1]] = True
        rows = np.repeat(np.arange(block.first, block.first + len(block)), np.diff(block.borders))[kept]
        folded = folded[kept].astype(np.uint32)
        for size in GRAM_SIZES:
            for at in range(0, len(folded) - size + 1, _STEP_BYTES):
                end = min(at + _STEP_BYTES, len(folded) - size + 1)
                code = np.full(end - at, size, np.uint32)
                for i in range(size):
                    code = (code * np.uint32(0x01000193)) ^ folded[at + i:end + i]
                inside = rows[at:end] == rows[at + size - 1:end + size - 1]
                code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
                yield rows[at:end][inside], code[inside]


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 for each of ``n`` languages.

    Up to five languages use every way to split them in two; more use the best of many
    random codes, whose length grows with the logarithm of ``n``.
    """
    if n <= 5:
        splits = np.arange(2 ** max(n - 1, 0) - 1)
        return np.vstack([np.ones(len(splits), int), *[(splits >> i & 1) * 2 - 1 for i in range(n - 1)]])[:n]
    rng = np.random.default_rng(n)
    best, widest = None, -1
    for _ in range(200):
        code = rng.integers(0, 2, (n, int(np.ceil(10 * np.log2(n))))) * 2 - 1
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * code.shape[1]
        if apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass(frozen=True)
class LanguageCodes:
    """Known languages, their codewords, the n-gram weights of each bit and its reliability."""

    langs: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Each classifier's answer for every text: its log-odds over the square root of the n-grams."""
        sums = np.zeros((len(texts), self.code.shape[1]))
        grams = np.zeros(len(texts))
        for rows, codes in _gram_codes(texts):
            if len(rows):
                first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                sums[rows[first]] += np.add.reduceat(self.weights[codes], first, axis=0)
                grams[rows[first]] += np.diff(np.append(first, len(rows)))
        return sums / np.sqrt(np.maximum(grams, 1))[:, None]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score for every text and language; those of a text add up to 1."""
        margins = self.margins(texts)
        losses = np.stack([np.logaddexp(0, -margins * word) @ trust for word, trust in zip(self.code, self.trust)], axis=1)
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def _count_grams(examples: DataFrame) -> dict[str, np.ndarray]:
    """How often each hashed n-gram occurs in the examples of each language."""
    def count(table: pa.Table) -> pa.Table:
        counts = np.zeros(1 << TABLE_BITS, np.int64)
        for _, codes in _gram_codes(table["text"].combine_chunks()):
            counts += np.bincount(codes, minlength=len(counts))
        return pa.table({"lang": table["lang"][:1], "counts": pa.array([counts.tobytes()])})

    parts = examples.groupBy("lang", "slice").applyInArrow(count, "lang string, counts binary")
    totals: dict[str, np.ndarray] = {}
    for row in parts.toLocalIterator():  # SLICES short tables per language
        counts = np.frombuffer(row["counts"], np.int64)
        totals[row["lang"]] = totals[row["lang"]] + counts if row["lang"] in totals else counts
    return dict(sorted(totals.items()))


def _reliabilities(examples: DataFrame, model: LanguageCodes) -> np.ndarray:
    """The share of each language's examples for which each bit is right."""
    bits = model.code.shape[1]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.searchsorted(model.langs, batch.column("lang").to_pylist())
            right = model.margins(batch.column("text")) * model.code[lang] > 0
            for i in np.unique(lang):
                yield pa.RecordBatch.from_pydict({"lang": [int(i)] * bits, "bit": list(range(bits)),
                                                  "right": right[lang == i].sum(axis=0), "n": [int((lang == i).sum())] * bits})

    found = examples.select("lang", "text").mapInArrow(judge, "lang long, bit long, right long, n long") \
        .groupBy("lang", "bit").agg((F.sum("right") / F.sum("n")).alias("share")).collect()
    shares = np.zeros(model.code.shape)
    for row in found:
        shares[row["lang"], row["bit"]] = row["share"]
    return shares


def learn_languages(examples: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    max_examples: int = MAX_EXAMPLES) -> LanguageCodes:
    """Fit the classifiers on about ``max_examples`` texts of each language at most; nulls are left out."""
    rows = examples.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    large = {lang: n for lang, n in sizes.items() if n > max_examples}
    if large:  # a share of these languages' texts, as a literal: a join would move all texts
        share = F.coalesce(F.create_map(*[F.lit(x) for lang, n in large.items() for x in (lang, max_examples / n)])[F.col("lang")], F.lit(1.0))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    path = new_run_dir(rows.sparkSession, "language-examples")
    rows.select("lang", "text", F.pmod(F.hash("text"), F.lit(SLICES)).alias("slice")).write.parquet(path)
    chosen = rows.sparkSession.read.parquet(path)

    counts = _count_grams(chosen)
    code = codewords(len(counts))
    if not code.size:
        return LanguageCodes(list(counts), code, np.zeros((1 << TABLE_BITS, code.shape[1]), np.float32), np.ones(code.shape))
    shares = np.array([(c + 0.5) / (c.sum() + 0.5 * len(c)) for c in counts.values()])
    odds = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in code.T]
    model = LanguageCodes(list(counts), code, np.array(odds, np.float32).T.copy(), np.ones(code.shape))
    trust = _reliabilities(chosen, model) + 1e-9
    return LanguageCodes(model.langs, code, model.weights, trust / trust.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageCodes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``lang_score`` from 0 to 1, and ``lang_ambiguous``.

    ``und`` has a score of 0 and is not ambiguous.
    """
    fields = StructType([StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()),
                         StructField("lang_ambiguous", BooleanType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        texts = batch.column(batch.schema.get_field_index(text_col))
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not known.langs:
            has_letter[:] = False
        scores = known.scores(texts) if known.langs else np.zeros((len(texts), 1))
        ranked = np.sort(np.column_stack([np.zeros(len(texts)), scores]), axis=1)
        names = np.array([*known.langs, UNKNOWN], object)
        best = np.where(has_letter, scores.argmax(axis=1), len(known.langs))
        return [pa.array(names[best], pa.string()), pa.array(np.where(has_letter, ranked[:, -1], 0.0)),
                pa.array(has_letter & (ranked[:, -1] - ranked[:, -2] < AMBIGUOUS))]

    return append_columns(docs, fields, compute)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from learning to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous")
