"""Dense, 1-based surrogate keys in a total order, computed without a global sort.

A window ordered over a whole table runs in a single task.  Instead the rows are
split by a prefix of the sort keys: each prefix group is numbered with
``dense_rank`` inside its own partition, and a per-prefix offset (a running sum
over the small table of distinct-value counts per prefix) makes the numbers
global.  The result equals a global dense rank over all sort keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import join_null_safe


def dense_number(df: DataFrame, order: Sequence[str], prefix: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the dense rank of each row's ``order`` values, 1, 2, 3, ...

    ``prefix`` must be the leading columns of ``order``.  Ascending order, NULLs
    first, text compared by code point (Spark's default collation).  Rows with
    equal ``order`` values get the same number.
    """
    order, prefix = list(order), list(prefix)
    if order[: len(prefix)] != prefix or not prefix:
        raise ValueError("prefix must be a non-empty leading part of order")
    rest = order[len(prefix):]
    counts = df.select(*order).distinct().groupBy(*prefix).agg(F.count(F.lit(1)).alias("_k"))
    # The offsets table has one row per distinct prefix, a small table.
    before = Window.orderBy(*[F.col(c).asc_nulls_first() for c in prefix]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*prefix, F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_off"))
    inner: Column
    if rest:
        inner = F.dense_rank().over(Window.partitionBy(*prefix)
                                    .orderBy(*[F.col(c).asc_nulls_first() for c in rest]))
    else:
        inner = F.lit(1)
    numbered = join_null_safe(df, offsets, prefix)
    return numbered.withColumn(out, (F.col("_off") + inner).cast("int")).drop("_off")


def row_position(df: DataFrame, by: Sequence[str], split: Sequence[str], rest: Sequence[str],
                 out: str, size: str | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within its ``by`` group, ordered by ``split`` then ``rest``.

    ``split + rest`` must order rows totally within a group.  A group is cut
    into sub-partitions by its ``split`` values; each is numbered on its own and
    shifted by the rows of the sub-partitions before it, so even a group holding
    most rows is sorted in many tasks.  With ``size``, also add the group's row
    count.
    """
    by, split, rest = list(by), list(split), list(rest)
    counts = df.groupBy(*by, *split).agg(F.count(F.lit(1)).alias("_k"))
    before = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_first() for c in split]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    cols = [*by, *split, F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_off")]
    if size:
        cols.append(F.sum("_k").over(Window.partitionBy(*by)).alias(size))
    offsets = counts.select(*cols)
    inner = F.row_number().over(Window.partitionBy(*by, *split)
                                .orderBy(*[F.col(c).asc_nulls_first() for c in rest]))
    numbered = join_null_safe(df, offsets, [*by, *split])
    return numbered.withColumn(out, F.col("_off") + inner).drop("_off")
