"""Toxicity scores from the nearest labelled examples.

A bounded, seeded sample of labelled documents forms an inverted index over all
their words and beginnings of words.  Each document is compared with all examples
by TF-IDF cosine, in which a term weighs more the more clearly it goes with one of
the labels.  Terms that many examples share are multiplied as a matrix, for a batch of
texts at once.  For all others the index keeps posting lists and the largest weight per
term and block of examples, so blocks that cannot reach the best matches found so far
are skipped and the top matches stay exact.  Matches vote with their cosine, and a logistic curve fitted to
the examples' own votes, each left out of its own vote, turns votes into
probabilities.

Null and empty texts, and texts without a term of any example, get the probability
of an empty vote.  Repeated rows score alike.  Without examples of both labels every
score is the share of toxic labels, or 0 when there are none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from staylake.llm.textbatch import append_columns

MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 50_000  # longer texts are scored whole, but not learned from, which bounds the driver's memory
NEIGHBOURS = 25
BLOCK = 1024
BATCH = 64  # texts compared at once
COMMON = 1 / 16  # share of the examples from which a term is kept in the matrix
STEM = 4  # letters of a word's beginning, which inflected and compound forms share
HALF_WEIGHT = 15.0  # chi-square against the labels at which a term has half its full weight
DOUBT = 0.5  # weight of an empty vote, so that a few faint matches decide little
GRAIN = 2.0 ** 26  # weights are whole multiples of 1 / GRAIN, so cosines are exact sums in any order

_WORD = re.compile(r"\w+")


def _words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


def _terms_of(words: Counter) -> list[str]:
    """All words, then the beginning of each, marked as such."""
    return [*words, *("^" + w[:STEM] for w in words)]


class ExampleIndex:
    """Block-max inverted index over labelled texts, with its calibration."""

    def __init__(self, ids: list[int], texts: list[str], labels: list[int], toxic_share: float):
        # Examples of one label lie together, so that blocks differ in what they can reach.
        order = sorted(range(len(ids)), key=lambda i: (-labels[i], ids[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.labels = np.array([labels[i] for i in order], np.float64)
        self._curve = (0.0, 0.0)
        self._prior = toxic_share
        self.terms: dict[str, int] = {}
        n, n_toxic = len(ids), int(self.labels.sum())
        if not 0 < n_toxic < n:
            return

        counts = [_words(texts[i]) for i in order]
        seen = Counter(chain.from_iterable(set(_terms_of(words)) for words in counts))
        self.terms = {term: i for i, (term, _) in enumerate(seen.most_common())}
        found = [self._term_counts(words) for words in counts]
        terms = np.concatenate([t for t, _ in found])
        examples = np.repeat(np.arange(n), [len(t) for t, _ in found])
        self._importance = self._term_weights(terms, self.labels[examples], n, n_toxic)
        vectors = [self._weigh(*f) for f in found]
        self._store(terms, examples, np.concatenate([w for _, w in vectors]), sum(k > n * COMMON for k in seen.values()))

        nearest = chain.from_iterable(self.nearest(vectors[i:i + BATCH], leave_out=range(i, min(i + BATCH, n)))
                                      for i in range(0, n, BATCH))
        self._curve = self._fit(np.array([self._vote(*match) for match in nearest]), toxic_share)

    def _store(self, terms: np.ndarray, examples: np.ndarray, weights: np.ndarray, n_common: int) -> None:
        """Matrix of the first ``n_common`` terms, and posting lists of all others."""
        n_blocks = -(-len(self.ids) // BLOCK)
        common = terms < n_common
        self._common = np.zeros((n_common, n_blocks * BLOCK))
        self._common[terms[common], examples[common]] = weights[common]
        # Postings of term t in block b lie between _cuts[t, b] and _cuts[t, b + 1]; t counts from n_common.
        terms, examples, weights = terms[~common] - n_common, examples[~common], weights[~common]
        order = np.argsort(terms, kind="stable")
        self._examples, self._weights = examples[order].astype(np.int32), weights[order]
        cells = terms[order] * n_blocks + self._examples // BLOCK
        n_cells = (len(self.terms) - n_common) * n_blocks
        ends = np.cumsum(np.bincount(cells, minlength=n_cells)).reshape(-1, n_blocks)
        self._cuts = np.column_stack([np.append(0, ends[:, -1])[:-1], ends]).astype(np.int32)
        self._block_max = np.zeros(n_cells)
        np.maximum.at(self._block_max, cells, self._weights)
        self._block_max = self._block_max.reshape(-1, n_blocks)

    def _term_weights(self, terms: np.ndarray, labels: np.ndarray, n: int, n_toxic: int) -> np.ndarray:
        """Inverse document frequency of each term, times how clearly the term goes with a label (0 to 1)."""
        seen = np.bincount(terms, minlength=len(self.terms)).astype(np.float64)
        surplus = np.bincount(terms, weights=labels, minlength=len(self.terms)) - seen * n_toxic / n
        chi = surplus ** 2 * n ** 3 / np.maximum(1, seen * (n - seen) * n_toxic * (n - n_toxic))
        return np.log(1 + n / seen) * chi / (chi + HALF_WEIGHT)

    def _term_counts(self, words: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text, ascending, and how often each occurs."""
        found = np.array([self.terms.get(t, -1) for t in _terms_of(words)], np.int64)
        counts = np.tile(np.fromiter(words.values(), np.float64, len(words)), 2)
        terms, at = np.unique(found[found >= 0], return_inverse=True)
        return terms, np.bincount(at, counts[found >= 0], len(terms))

    def _weigh(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms with their TF-IDF weights, scaled to length one."""
        weights = (1 + np.log(counts)) * self._importance[terms]
        return terms, np.rint(weights * (GRAIN / max(float(np.linalg.norm(weights)), 1e-300))) / GRAIN

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a whole text that examples have, with their weights."""
        return self._weigh(*self._term_counts(_words(text)))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]],
                leave_out: Sequence[int] = ()) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector the ``NEIGHBOURS`` examples of highest cosine above zero, best first, and their cosines.

        ``leave_out`` names an example for each vector that is not to be its neighbour.
        """
        n_common = len(self._common)
        shared = np.zeros((len(vectors), n_common))
        splits = [int(np.searchsorted(terms, n_common)) for terms, _ in vectors]
        for row, split, (terms, weights) in zip(shared, splits, vectors):
            row[terms[:split]] = weights[:split]
        sums = (shared @ self._common).reshape(len(vectors), -1, BLOCK)
        for i, (split, (terms, weights)) in enumerate(zip(splits, vectors)):
            yield self._best(sums[i], terms[split:] - n_common, weights[split:], leave_out[i] if leave_out else -1)

    def _best(self, sums: np.ndarray, terms: np.ndarray, weights: np.ndarray,
              leave_out: int) -> tuple[np.ndarray, np.ndarray]:
        """Best matches, given each block's sums over common terms and a text's other terms."""
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        bounds = sums.max(axis=1) + weights @ self._block_max[terms]
        cuts = self._cuts[terms]
        for block in np.argsort(-bounds):
            least = scores[-1] if len(scores) == NEIGHBOURS else 0.0
            if bounds[block] <= 0 or bounds[block] < least:
                break
            starts, sizes = cuts[:, block], cuts[:, block + 1] - cuts[:, block]
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            cosines = sums[block] + np.bincount(self._examples[at] - block * BLOCK,
                                                np.repeat(weights, sizes) * self._weights[at], BLOCK)
            if leave_out // BLOCK == block:
                cosines[leave_out % BLOCK] = 0
            hits = np.flatnonzero((cosines > 0) & (cosines >= least))
            best, scores = np.append(best, hits + block * BLOCK), np.append(scores, cosines[hits])
            order = np.lexsort((best, -scores))[:NEIGHBOURS]
            best, scores = best[order], scores[order]
        return best, scores

    def _vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        return float(cosines @ self.labels[best] / (cosines.sum() + DOUBT))

    def _fit(self, votes: np.ndarray, share: float) -> tuple[float, float]:
        """Logistic curve over the votes; examples count as often as their label does among all labels."""
        y, toxic = self.labels, self.labels.mean()
        weight = np.where(y == 1, share / toxic, (1 - share) / (1 - toxic))
        x = np.stack([np.ones(len(votes)), votes], 1)
        beta = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ beta))
            slope = x.T @ (weight * (y - p)) - 0.01 * beta
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
            beta = beta + np.linalg.solve(bend, slope)
        return float(beta[0]), float(beta[1])

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """Probability that each text is toxic, and the ids of the toxic examples that speak for it."""
        if not self.terms:
            yield from ((self._prior, []) for _ in texts)
            return
        a, b = self._curve
        for best, cosines in self.nearest([self.vector(t) for t in texts]):
            evidence = self.ids[best[self.labels[best] == 1][:3]].tolist()
            yield float(1 / (1 + np.exp(-(a + b * self._vote(best, cosines))))), evidence


def labelled_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index of at most ``max_examples`` labelled documents, half of them toxic where there are enough.

    Texts of more than ``MAX_EXAMPLE_BYTES`` bytes are no examples.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")) \
        .where("_id is not null and _label in (0, 1)")
    counts = {r._label: r["count"] for r in known.groupBy("_label").count().collect()}
    order = F.xxhash64(F.lit(23), "_id")
    chosen = known.where("_label = 1").orderBy(order, "_id").limit(max_examples // 2).unionByName(
        known.where("_label = 0").orderBy(order, "_id").limit(max_examples // 2)).dropDuplicates(["_id"])
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")) \
        .join(F.broadcast(chosen), "_id").where(F.coalesce(F.octet_length("_text"), F.lit(0)) <= MAX_EXAMPLE_BYTES) \
        .dropDuplicates(["_id"]).orderBy("_id").limit(max_examples).collect()
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return ExampleIndex([r._id for r in rows], [r._text for r in rows], [r._label for r in rows], share)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_evidence``, ids of the closest toxic examples."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    fields = StructType([StructField("toxicity", DoubleType()), StructField("toxic_evidence", ArrayType(LongType()))])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text_col))
        scores, evidence = zip(*chain.from_iterable(
            shared.value.score(texts.slice(i, BATCH).to_pylist()) for i in range(0, len(texts), BATCH)))
        return [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]

    return append_columns(docs, fields, compute, drop=() if keep_text else (text_col,))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, whose labels only measure accuracy: a CRC-32 of 1 modulo 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    index = labelled_examples(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, index, keep_text=False).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_evidence")
