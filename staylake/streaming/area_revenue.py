"""Keep the revenue per neighbourhood group current while re-scraped nights arrive.

Spark's state store holds the newest observation of every listing night, so a batch only passes
on the nights that changed.  For these the report takes back what the stored fact counted so far,
whether that came from the calendar or from an older observation, and adds the new values; then
the nights replace their rows in the fact.  The work of a batch so follows its changed nights
and their months, not the warehouse.

Each batch writes a report of its own before it touches the fact.  A batch that is replayed after
a stop finds its report and only finishes the merge, so nothing is ever counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.plans.jobs import fact_month, newest_observations, observed_nights, upsert_fact, write_fact_layout
from staylake.plans.measures import NIGHT_TOTAL_COLUMNS, listing_count, listing_nights, night_totals, regroup_totals, revenue
from staylake.plans.warehouse import Warehouse
from staylake.session import path_exists
from staylake.sources.versions import names_in
from staylake.streaming.feed import read_feed_stream, state_settings

GROUP = "neighbourhood_group_cleansed"


def _report(path: str, number: int) -> str:
    return f"{path}/reports/{number:08d}"


def start_area_revenue(wh: Warehouse, path: str) -> None:
    """Store the fact by month, and the report before any feed row; does nothing if that is done."""
    spark = wh.raw.listings.sparkSession
    if not path_exists(spark, f"{_report(path, 0)}/_SUCCESS"):
        write_fact_layout(wh.fact, f"{path}/fact")
        listing_nights(wh).groupBy(GROUP).agg(listing_count(), *regroup_totals()).write.mode("overwrite").parquet(_report(path, 0))


def _changed_totals(wh: Warehouse, fact: DataFrame, rows: DataFrame) -> DataFrame:
    """What new fact rows change in each group's totals, against the rows of the same nights in ``fact``."""
    months = rows.select(fact_month().alias("year_month")).distinct()
    before = fact.join(F.broadcast(months), "year_month", "left_semi").join(rows, ["listing_id", "date_id"], "left_semi")
    taken_back = night_totals(before, ["listing_id"]).select("listing_id", *[(-F.col(c)).alias(c) for c in NIGHT_TOTAL_COLUMNS])
    groups = wh.listing_attributes.select("listing_id", GROUP)
    return night_totals(rows, ["listing_id"]).unionByName(taken_back).join(groups, "listing_id", "left") \
        .groupBy(GROUP).agg(*regroup_totals())


def merge_changed_nights(wh: Warehouse, path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings the report and the fact up to date with one batch.

    Only the batch itself is planned by the stream's session, which has no adaptive execution.
    """
    spark = wh.raw.listings.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        stage = f"{path}/batches/{batch_id:08d}"
        batch.write.mode("overwrite").parquet(f"{stage}/changed")
        rows = observed_nights(wh, spark.read.parquet(f"{stage}/changed"))
        report = _report(path, batch_id + 1)
        if not path_exists(spark, f"{report}/_SUCCESS"):
            change = _changed_totals(wh, spark.read.parquet(f"{path}/fact"), rows).withColumn("listing_count", F.lit(0))
            spark.read.parquet(_report(path, batch_id)).unionByName(change).groupBy(GROUP).agg(
                F.sum("listing_count").alias("listing_count"), *regroup_totals()).write.mode("overwrite").parquet(report)
        upsert_fact(spark, f"{path}/fact", rows, f"{stage}/merged")

    return merge


def run_area_revenue(wh: Warehouse, landing_dir: str, path: str, files_per_batch: int = 1,
                     partitions: int | None = None) -> StreamingQuery:
    """Process every feed file landed so far, then stop; a later call resumes from the checkpoint in ``path``."""
    spark = wh.raw.listings.sparkSession
    start_area_revenue(wh, path)
    with state_settings(spark, partitions):
        query = (newest_observations(read_feed_stream(spark, landing_dir, files_per_batch))
                 .writeStream.outputMode("update").foreachBatch(merge_changed_nights(wh, path))
                 .option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_area_revenue(spark: SparkSession, path: str) -> DataFrame:
    """The report after the last finished batch, with the columns of ``reports.revenue_by_area``."""
    last = next(n for n in reversed(names_in(spark, f"{path}/reports")) if path_exists(spark, f"{path}/reports/{n}/_SUCCESS"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return spark.read.parquet(f"{path}/reports/{last}").select(
        GROUP, none("listing_count"), none("nights"), none("booked_nights"),
        F.when(F.col("price_count") > 0, revenue()).alias("estimated_revenue"))
