"""Tables stored by month: ordered writes, and replacing months so that a stop can be repaired."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from staylake.session import path_exists


def write_months(df: DataFrame, path: str, order: Sequence[str], options: Mapping[str, str] | None = None) -> None:
    """Replace the months in ``df`` (column ``year_month``), rows sorted by ``order`` in every file.

    Range partitioning gives each task a slice of one or more months, so a large month
    is written by many tasks; adaptive execution sets their number from the data.
    """
    (df.repartitionByRange("year_month", *order[:1]).sortWithinPartitions("year_month", *order)
     .write.mode("overwrite").options(**(options or {})).option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month").parquet(path))


def replace_months(spark: SparkSession, merge: Callable[[], DataFrame], stage: str, path: str,
                   order: Sequence[str]) -> None:
    """Merge into the table at ``path`` through ``stage``, once.

    The merged months are complete in ``stage`` before any month of the table is
    removed.  A repeated call finds them there and writes the same rows again, rather
    than merging with a table that a stop may have left without a month.
    """
    if not path_exists(spark, f"{stage}/_SUCCESS"):
        merge().write.mode("overwrite").parquet(stage)
    write_months(spark.read.parquet(stage), path, order)
