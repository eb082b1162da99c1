"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once.

    Spark plans ``<=>`` keys as an ordinary hash or sort-merge equi-join, so this
    costs the same as a plain join.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "rightouter"):
        for k in keys:
            joined = joined.withColumn(k, F.col(f"__r_{k}"))
    elif how in ("full", "outer", "full_outer", "fullouter"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])
