"""Mix sources to target weights under a token budget.

The budget flows down a tree such as domain > language > source.  Each node
splits its share among its children by weight.  A child that has too few tokens,
even when read ``max_epochs`` times, gives what it cannot use to its siblings;
only when a whole branch runs short does the rest go to the branches beside it.

A leaf then reads its documents in full for as many epochs as its share covers,
and for the rest takes the beginning of one more epoch in a seeded order.  That
beginning is found from token sums per slice of the order, so that a source with
most of the corpus is never sorted in one task.

Null levels form nodes of their own.  Texts that are null or empty have no
tokens and follow their leaf's order.  Rows with equal ids are selected together.
Results overwrite input columns named ``n_tokens`` or ``copies``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators.joins import join_null_safe
from staylake.session import work_dir

#: Share of the training mix per domain, language and source; 1 where none is given.
TARGET_WEIGHTS = {
    "domain": {"web": 5, "reference": 3, "community": 2},
    "lang": {"en": 6, "de": 2, "fr": 2, "es": 2},
}
SLICE_BITS = 12
#: Up to this many leaves, their cuts are sent to the documents instead of shuffling texts.
MAX_BROADCAST_LEAVES = 1_000_000


def word_tokens(text: Column) -> Column:
    """Number of words in a text, a cheap stand-in for its tokens."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")


def source_domain(source: Column) -> Column:
    """The domain that a numbered source delivers for."""
    number = F.regexp_extract(F.coalesce(source, F.lit("")), r"(\d+)$", 1).try_cast("long")
    return F.when(number < 8, "web").when(number < 14, "reference").otherwise("community")


def allocate(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
             budget: Column | float, max_epochs: int) -> DataFrame:
    """Tokens that each leaf contributes (``share``), for leaves with their ``tokens``.

    Within one parent, children get ``min(capacity, level * weight)``.  Sorted by
    capacity per weight, the level that spends the whole budget is the largest one
    that follows from taking all smaller children as used up.
    """
    levels = list(levels)
    nodes = leaves.withColumn("_capacity", F.col("tokens") * F.lit(max_epochs))
    above = nodes.agg(F.sum("_capacity").alias("_capacity")).select(F.least(F.col("_capacity"), F.lit(budget)).alias("share"))
    for depth, level in enumerate(levels, 1):
        parent, own = levels[:depth - 1], levels[:depth]
        here = nodes.groupBy(*own).agg(F.sum("_capacity").alias("_capacity"))
        here = join_null_safe(here, above, parent) if parent else here.crossJoin(F.broadcast(above))
        weight: Column = F.lit(1.0)
        for value, known in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(known))).otherwise(weight)
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        ordered = siblings.orderBy(F.col("_capacity") / F.col("_weight"), F.col(level))
        here = here.withColumn("_weight", weight).where("_weight > 0")
        used = F.coalesce(F.sum("_capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("_weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        here = here.withColumn("_level", (F.col("share") - used) / rest)
        above = here.select(*own, F.least(F.col("_capacity").cast("double"),
                                          F.max("_level").over(siblings) * F.col("_weight")).alias("share"))
    return join_null_safe(leaves, above, levels)


def mix_sources(docs: DataFrame, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 17,
                levels: Sequence[str] = ("domain", "lang", "source"),
                weights: Mapping[str, Mapping[str, float]] = TARGET_WEIGHTS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Selected rows of ``docs`` with ``copies``, how many times the mix reads each.

    The budget is ``budget_share`` of all tokens.  The last document of a leaf's
    selection is the last one that fits whole.
    """
    levels = list(levels)
    work_dir(docs.sparkSession)
    docs = docs.drop("n_tokens", "copies").withColumn("n_tokens", word_tokens(F.col(text_col)))
    # One narrow row per document serves all passes that find the cuts.
    sizes = docs.select(F.col(id_col).alias("_id"), *levels, "n_tokens").checkpoint()
    leaves = sizes.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = allocate(leaves, levels, weights, float(total) * budget_share, max_epochs).select(
        *levels, F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens") + F.lit(1e-9)))
        .otherwise(F.lit(1)).cast("int").alias("_epochs"), "share", "tokens")
    shares = shares.withColumn("_rest", F.col("share") - F.col("_epochs") * F.col("tokens")) \
        .drop("share", "tokens").checkpoint()

    def place(id_name: str) -> Column:  # every epoch has an order of its own
        return F.xxhash64(F.lit(seed), F.col("_epochs"), F.col(id_name))

    slice_of = F.shiftright("_place", 64 - SLICE_BITS)
    placed = join_null_safe(sizes, shares, levels).where("_rest > 0").withColumn("_place", place("_id")) \
        .withColumn("_slice", slice_of)
    in_order = Window.partitionBy(*levels).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(*levels, "_slice", "_rest").agg(F.sum("n_tokens").alias("_sum")) \
        .withColumn("_before", F.coalesce(F.sum("_sum").over(in_order), F.lit(0)))
    # The slice in which the selection ends, and what is left of the share there.
    last = slices.where("_before <= _rest and _rest < _before + _sum") \
        .select(*levels, F.col("_slice").alias("_cut"), (F.col("_rest") - F.col("_before")).alias("_left"))
    inside = join_null_safe(placed, last, levels).where("_slice = _cut")
    running = F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy("_place"))
    ends = inside.withColumn("_sum", running).groupBy(*levels, "_cut").agg(
        F.max(F.when(F.col("_sum") <= F.col("_left"), F.col("_place"))).alias("_end"))
    slice_start = F.shiftleft(F.col("_cut").cast("long"), 64 - SLICE_BITS)
    ends = ends.select(*levels, F.coalesce("_end", slice_start - 1).alias("_end"))
    plan = join_null_safe(shares, ends, levels, "left").checkpoint()
    if plan.count() <= MAX_BROADCAST_LEAVES:
        plan = F.broadcast(plan)
    copies = F.col("_epochs") + F.when(F.col("_rest") > 0, (place(id_col) <= F.col("_end")).cast("int")).otherwise(F.lit(0))
    return join_null_safe(docs, plan, levels).withColumn("copies", copies).where("copies > 0") \
        .drop("_epochs", "_rest", "_end")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that a training mix reads, with the number of copies of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("domain", source_domain(F.col("source")))
    return mix_sources(docs.select("doc_id", "text", "domain", "lang", "source")) \
        .select("doc_id", "domain", "lang", "source", "n_tokens", "copies")
