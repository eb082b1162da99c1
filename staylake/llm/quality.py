"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs ("at most one symbol in ten words") fit one kind of text and fail
the next.  Here every document gets a few shape ratios; mergeable quantile
sketches summarise each ratio per (language, source); and a document is dropped
when one of its ratios lies far outside what is usual there.  Sketches of groups
with few documents are merged with their whole language, and those of small
languages with the whole corpus, so thin groups borrow a stable limit.

Null and empty texts have no words and fail the base rule.  Null languages and
sources form groups of their own.  Repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylake.llm.textbatch import (
    append_columns,
    covered,
    per_row,
    prefix_hashes,
    repeated,
    split_words,
    stretch_hashes,
    text_blocks,
    whole_windows,
    window_hashes,
    word_hashes,
)
from staylake.session import work_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_exclamations")

#: ratio -> (numerator, denominator, least spread).  The spread keeps a group whose
#: documents are all alike from rejecting one that differs by a trifle.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words", 0.03),
    "chars_per_word": ("word_chars", "n_words", 0.5),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.05),
    "capitals_per_char": ("n_capitals", "word_chars", 0.03),
    "exclamations_per_word": ("n_exclamations", "n_words", 0.03),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _block_counts(block) -> np.ndarray:
    data, borders = block.data, block.borders
    words = split_words(block)
    in_word = covered(words.starts, words.ends, len(data))
    n_chars = per_row(in_word & ((data & 0xC0) != 0x80), borders)

    windows = whole_windows(words, REPEAT_WINDOW)
    keys = window_hashes(word_hashes(block, words), REPEAT_WINDOW)[windows] \
        + words.rows[windows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = windows[repeated(keys)]
    repeat_words = per_row(covered(again, again + REPEAT_WINDOW, len(words)), words.borders)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(borders[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    # A line ends before its line break; a row's last line has none.
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    spans = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[spans], line_ends[spans]
    line_rows = np.searchsorted(borders, line_starts, "right") - 1
    hashes = stretch_hashes(prefix_hashes(data), line_starts, line_ends)
    n_lines = np.bincount(line_rows, minlength=len(block))
    order = np.lexsort((hashes, line_rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (line_rows[order][1:] == line_rows[order][:-1])
    dup_lines = np.bincount(line_rows[order][1:][same], minlength=len(block))

    return np.stack([
        np.diff(words.borders), n_chars, per_row(_SYMBOL[data], borders), dup_lines, repeat_words,
        n_lines, per_row((data >= 65) & (data <= 90), borders), per_row(data == 33, borders)])


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts in :data:`COUNTS` in place of the text."""
    fields = StructType([StructField(name, LongType()) for name in COUNTS])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(batch.schema.get_field_index(text_col))
        counts = np.concatenate([_block_counts(b) for b in text_blocks(texts)], axis=1)
        return [pa.array(row.astype(np.int64)) for row in counts]

    return append_columns(docs, fields, compute, drop=(text_col,))


def _ratio(name: str):
    top, bottom, _ = RATIOS[name]
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(F.lit(0.0))


def adaptive_limits(counts: DataFrame, group_cols: tuple[str, str] = ("lang", "source"),
                    min_docs: int = 200, width: float = 8.0) -> DataFrame:
    """Upper limit of every ratio per (language, source).

    The limit is the median plus ``width`` times the distance from the 10th
    percentile to the median: junk stretches the upper tail, so only the lower
    half says how much documents of a group usually vary.
    """
    lang, source = group_cols
    sketches = counts.where(~F.col("base_failed")).groupBy(lang, source).agg(
        *(F.kll_sketch_agg_double(_ratio(r)).alias(r) for r in RATIOS), F.count("*").alias("n"))

    def merged(by: list[str], suffix: str) -> DataFrame:
        return sketches.groupBy(*by).agg(
            *(F.kll_merge_agg_double(r).alias(r + suffix) for r in RATIOS),
            F.sum("n").alias("n" + suffix))

    by_lang = merged([lang], "_lang").withColumnRenamed(lang, "_lang_key")
    joined = (sketches.join(by_lang, F.col(lang).eqNullSafe(F.col("_lang_key")))
              .join(F.broadcast(merged([], "_all"))))

    def limit(r: str):
        sketch = (F.when(F.col("n") >= min_docs, F.col(r))
                  .when(F.col("n_lang") >= min_docs, F.col(r + "_lang")).otherwise(F.col(r + "_all")))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.1))
        mid = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        return (mid + width * F.greatest(mid - low, F.lit(RATIOS[r][2]))).alias("max_" + r)

    return joined.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"),
                         *(limit(r) for r in RATIOS))


def judge_quality(docs: DataFrame, text_col: str = "text",
                  group_cols: tuple[str, str] = ("lang", "source"), **limits) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row, without its text.

    ``broken_rules`` names the ratios beyond their group's limit.
    """
    work_dir(docs.sparkSession)
    counts = text_counts(docs, text_col).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    # One row of numbers per document, read twice: once to sketch, once to judge.
    counts = counts.checkpoint()
    lang, source = group_cols
    bounds = adaptive_limits(counts, group_cols, **limits)
    judged = counts.join(bounds, F.col(lang).eqNullSafe(F.col("_lang"))
                         & F.col(source).eqNullSafe(F.col("_source")), "left")
    broken = F.filter(F.array(*(F.when(_ratio(r) > F.col("max_" + r), F.lit(r)) for r in RATIOS)),
                      lambda r: r.isNotNull())
    return (judged.withColumn("broken_rules", broken)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .drop("_lang", "_source", *("max_" + r for r in RATIOS)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and the adaptive verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules")
