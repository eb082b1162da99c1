"""Global ranks without a single-task window.

``rank() OVER (ORDER BY v DESC)`` over a whole table sorts every row in one task.
Here the values are first reduced to a histogram (distinct value -> count, with
map-side partial aggregation, so a hot value is one row).  The histogram is split
into value ranges by an approximate quantile sketch; each range is ranked in its
own partition and shifted by the number of rows in the ranges above it (a running
sum over the small table of range totals).  The result equals SQL ``RANK``:
equal values share a rank and the next rank skips.  NULL values get a NULL rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def rank_desc(df: DataFrame, value: str, out: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``out``: SQL RANK of ``value`` in descending order over all rows of ``df``."""
    hist = (df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))
    probs = [i / ranges for i in range(1, ranges)]
    # One row: ascending cut points of the distinct values.
    cuts = hist.agg(F.percentile_approx("_v", probs, 1000).alias("_cuts"))
    bucketed = hist.crossJoin(F.broadcast(cuts)).select(
        "_v", "_c", F.size(F.filter("_cuts", lambda x: x < F.col("_v"))).alias("_r"))
    totals = bucketed.groupBy("_r").agg(F.sum("_c").alias("_t"))
    # Rows in the ranges above each range; the table has at most `ranges` rows.
    above = Window.orderBy(F.col("_r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_r", F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_r").orderBy(F.col("_v").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.join(F.broadcast(offsets), "_r")
              .select("_v", (F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0)) + 1)
                      .cast("int").alias(out)))
    return df.join(ranked, df[value] == ranked["_v"], "left").drop("_v")
