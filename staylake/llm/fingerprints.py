"""I-Match document fingerprints over several randomised lexicons.

Terms that nearly every document has say nothing about a text, and terms that
only one has are mostly noise.  The lexicon keeps the band between, chosen by
document frequency over the whole corpus, and is split at random into
``SUBSETS`` parts.  Each part hashes the sorted distinct terms that a document
has in it.  Equal texts agree in all parts; an edited copy still agrees in every
part whose terms the edit left alone.

A long document would have many terms in each part and lose every one to a small
edit, so parts are thinned by halves until they hold about one term each.  A
fingerprint carries its own thinning level and the next, so that documents of
similar length compare at a common level.

The lexicon is one row that lists the hashes of all terms in the band, dealt to buckets.
Since a term needs a share of all documents to get there, their number is bounded by the
words of a mean document over that share, however large the corpus and its vocabulary are.

Null texts count as empty.  Texts without a term in the band are fingerprinted
as a whole.  Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.session import new_run_dir, work_dir

SUBSETS = 32
LEXICON_BUCKETS = 1 << 14
TERM_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# What a lexicon part without terms hashes to: the seed of xxhash64, 42.
_NONE = "002a"
_KEY = ["_id", "_hash"]


def _terms(text: Column) -> Column:
    return F.split(F.lower(text), TERM_BREAKS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` loops over it."""
    return F.transform(F.array(value), body)[0]


def band_lexicon(texts: DataFrame, text_col: str = "text", min_share: float = 0.001,
                 max_share: float = 0.02) -> DataFrame:
    """One row whose ``lexicon`` holds, by bucket, the terms found in that share of all documents."""
    n = texts.count()
    found = texts.select(F.explode(F.array_distinct(_terms(F.col(text_col)))).alias("t"))
    chosen = (found.where("t != ''").groupBy(F.xxhash64("t").alias("term")).count()
              .where(F.col("count").between(min_share * n, max(max_share * n, 2))))
    filled = chosen.groupBy(F.pmod("term", F.lit(LEXICON_BUCKETS)).alias("at")).agg(F.collect_list("term").alias("terms"))
    every = texts.sparkSession.range(LEXICON_BUCKETS).withColumnRenamed("id", "at")
    rows = every.join(filled, "at", "left").select("at", F.coalesce("terms", F.expr("CAST(array() AS array<bigint>)")).alias("terms"))
    return rows.agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "terms"))), lambda r: r.terms).alias("lexicon"))


def _part_hashes(terms: Column, level: Column) -> Column:
    """Four hex digits for the sorted terms in each lexicon part, halved ``level`` times."""
    thin = F.filter(terms, lambda t: F.pmod(F.shiftright(t, 8), F.pow(F.lit(2), level).cast("long")) == 0)
    return _let(thin, lambda kept: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.right(F.concat(F.lit("000"), F.lower(F.hex(
            F.xxhash64(F.filter(kept, lambda t: F.pmod(t, F.lit(SUBSETS)) == k))))), F.lit(4))), ""))


def fingerprint(text: Column, lexicon: Column) -> Column:
    """Thinning level, then each part's hash at that level and the next, as text."""
    def in_band(term: Column) -> Column:
        return F.array_contains(lexicon[F.pmod(term, F.lit(LEXICON_BUCKETS)).cast("int")], term)

    found = F.filter(F.transform(F.array_distinct(_terms(text)), lambda t: F.xxhash64(t)), in_band)
    terms = _let(F.sort_array(found), lambda t: F.when(F.size(t) > 0, t).otherwise(F.array(F.xxhash64(text))))

    def levelled(terms: Column) -> Column:
        level = F.greatest(F.lit(0), F.ceil(F.log2(F.size(terms) / F.lit(SUBSETS)))).cast("int")
        return F.concat(F.lpad(level.cast("string"), 2, "0"), _part_hashes(terms, level), _part_hashes(terms, level + 1))

    return _let(terms, levelled)


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicon parts, used by either fingerprint, in which both agree (0 to 1)."""
    level_a, level_b = F.left(a, F.lit(2)).cast("int"), F.left(b, F.lit(2)).cast("int")
    width = 4 * SUBSETS

    def at(fingerprint: Column, own: Column, other: Column) -> Column:
        return F.substring(fingerprint, F.lit(3) + F.when(other > own, F.lit(width)).otherwise(F.lit(0)), F.lit(width))

    x, y = at(a, level_a, level_b), at(b, level_b, level_a)
    places = F.sequence(F.lit(1), F.lit(width), F.lit(4))
    cut = lambda s, i: F.substring(s, i, F.lit(4))
    used = F.size(F.filter(places, lambda i: (cut(x, i) != _NONE) | (cut(y, i) != _NONE)))
    same = F.size(F.filter(places, lambda i: (cut(x, i) != _NONE) & (cut(x, i) == cut(y, i))))
    return (F.when(a == b, F.lit(1.0)).when(F.abs(level_a - level_b) > 1, F.lit(0.0))
            .when(used > 0, same / used).otherwise(F.lit(0.0)))


def following(ids: DataFrame) -> DataFrame:
    """Each distinct key with the next one in ascending order; the last is followed by the first.

    Keys are dealt out by range, so only one row per range meets in one task.
    """
    ranged = ids.repartitionByRange(*_KEY).withColumn("_part", F.spark_partition_id()).checkpoint()
    key = F.struct(*_KEY)
    ranges = Window.orderBy("_part")
    starts = ranged.groupBy("_part").agg(F.min(key).alias("_start"))
    starts = starts.select("_part", F.coalesce(
        F.lead("_start").over(ranges),
        F.first("_start").over(ranges.rowsBetween(Window.unboundedPreceding, 0))).alias("_after"))
    inside = Window.partitionBy("_part").orderBy(*_KEY)
    return (ranged.withColumn("_lead", F.lead(key).over(inside)).join(F.broadcast(starts), "_part")
            .withColumn("_next", F.coalesce("_lead", "_after"))
            .select(*_KEY, "_chars", F.col("_next._id").alias("_next_id"), F.col("_next._hash").alias("_next_hash")))


def edit_stability(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **band) -> DataFrame:
    """How well fingerprints survive an edit, and how well they tell neighbours apart.

    Every text is compared with an edited copy, whose last quarter is replaced by
    the beginning of the next document, and with the next document itself.
    """
    spark = docs.sparkSession
    work_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A null id comes before all others.
    keyed = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("_id"),
                        F.xxhash64(text).alias("_hash"), text.alias("_text"))
    unique = keyed.select(*_KEY, "_text").dropDuplicates(_KEY)
    order = following(keyed.select(*_KEY, F.char_length("_text").alias("_chars")).distinct()).checkpoint()

    wanted = order.select(F.col("_next_id").alias("_id"), F.col("_next_hash").alias("_hash"),
                          F.struct(*_KEY).alias("_for"), F.floor(F.col("_chars") / 4).cast("int").alias("_n"))
    pieces = unique.join(wanted, _KEY).select(
        F.col("_for._id").alias("_id"), F.col("_for._hash").alias("_hash"), "_n",
        F.left("_text", F.col("_n")).alias("_piece"))
    edited = F.concat(F.left("_text", F.char_length("_text") - F.col("_n")), "_piece")
    both = unique.join(pieces, _KEY).select(*_KEY, "_text", edited.alias("_edited"))
    path = new_run_dir(spark, "fingerprints")
    both.join(F.broadcast(band_lexicon(keyed, "_text", **band))).select(
        *_KEY, F.char_length("_text").cast("long").alias("n_chars"), F.sha2("_edited", 256).alias("edited_sha256"),
        fingerprint(F.col("_text"), F.col("lexicon")).alias("fingerprint"),
        fingerprint(F.col("_edited"), F.col("lexicon")).alias("edited_fingerprint")).write.parquet(path)
    marks = spark.read.parquet(path)

    next_marks = marks.select(F.col("_id").alias("_next_id"), F.col("_hash").alias("_next_hash"),
                              F.col("fingerprint").alias("_next_fingerprint"))
    compared = marks.join(order.drop("_chars"), _KEY).join(next_marks, ["_next_id", "_next_hash"])
    return keyed.select(id_col, *_KEY).join(compared, _KEY).select(
        id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, of its edited copy, and their likeness."""
    return edit_stability(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
