"""Exact medians with bounded memory per task.

Spark's exact ``percentile``/``median`` aggregate keeps a map of every distinct
value and merges all of them in one task, so its memory grows with the number of
distinct values (coordinates, for instance, are nearly unique per listing).

Here a mergeable quantile sketch (``percentile_approx``, fixed size) first brackets
the middle ranks of each group: its rank error is at most n / accuracy, so the
values at ranks ceil(n/2) and floor(n/2)+1 lie inside the band [lo, hi].  Only the
distinct values inside that narrow band are then counted and ordered exactly,
per group, and the two middle values are averaged.  Everything stays lazy and
distributed; a hot group is pre-aggregated map-side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import join_null_safe

DEFAULT_ACCURACY = 10_000


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), *, out: str = "median",
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact median of ``value`` (NULLs skipped) per group of ``by``, or overall.

    The median is the middle value, or the mean of the two middle values for an
    even count.  Without ``by`` the result has exactly one row (NULL median for no
    values); with ``by`` it has one row per group holding a non-NULL value.
    Decimal input stays decimal (exact mean of the two middle values).
    """
    by = list(by)
    vals = df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    margin = 4.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
    stats_agg = [
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_p, hi_p], accuracy).alias("_q"),
    ]
    stats = (vals.groupBy(*by).agg(*stats_agg) if by else vals.agg(*stats_agg))
    stats = stats.select(*by, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))

    # One pass over the values: everything below the band collapses into a single
    # NULL-valued row per group holding the count below; values above it are dropped.
    tagged = join_null_safe(vals, stats, by).where(F.col("_v") <= F.col("_hi"))
    banded = (tagged.select(*by, "_n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_b"))
              .groupBy(*by, "_n", "_b").agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(*by).orderBy(F.col("_b").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hi_rank = F.sum("_c").over(running)
    ranked = banded.select(*by, "_n", "_b", "_c", hi_rank.alias("_hr"))
    lo_rank = F.col("_hr") - F.col("_c") + 1
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    in_band = F.col("_b").isNotNull()
    picks = ranked.groupBy(*by).agg(
        F.max(F.when(in_band & (lo_rank <= k1) & (F.col("_hr") >= k1), F.col("_b"))).alias("_m1"),
        F.max(F.when(in_band & (lo_rank <= k2) & (F.col("_hr") >= k2), F.col("_b"))).alias("_m2"),
    )
    result = join_null_safe(stats.select(*by, "_n"), picks, by, "left")
    mid = (F.col("_m1") + F.col("_m2")) / 2
    checked = F.when((F.col("_n") == 0) | (F.col("_m1").isNotNull() & F.col("_m2").isNotNull()), mid) \
        .otherwise(F.raise_error(F.lit("exact_median: quantile band missed the middle ranks")))
    return result.select(*by, checked.alias(out))
