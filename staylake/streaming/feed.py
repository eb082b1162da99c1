"""Structured Streaming jobs over the calendar re-scrape feed.

``latest_observations`` keeps, in Spark's state store, the newest observation
of every listing night (greatest scraped_at, then update_id).  The state is
a running maximum, so late rows win only if they were observed later and
repeated deliveries change nothing.  After each micro-batch the changed keys
are merged into a Parquet table partitioned by night month.  The batch is
staged once under its batch id, so a batch replayed after a failure rewrites
exactly the same rows: the output is exactly-once.

``hourly_volume`` counts observations per hour of scraping with a 72-hour
watermark on scraped_at: rows received more than 72 hours after they were
observed are dropped, copies of a delivery count once, and finished hours are appended through the file sink, whose commit log makes
the append exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.functions import fit_price, parse_day, parse_money
from staylake.schemas import raw_schema
from staylake.session import path_exists, session_settings
from staylake.sources.months import replace_months

LATEST_KEYS = ["listing_id", "night"]
LATEST_COLUMNS = ["listing_id", "night", "available", "price", "scraped_at", "update_id"]
LATENESS = "72 hours"
#: Groups of listings in which an hour's ids are collected.
LISTING_GROUPS = 16


#: State on local disk with a log of changes, so that it may outgrow memory and a batch stores only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


#: Without a count of all keys, storing a key needs no search for its old value.
UNCOUNTED_KEYS = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def state_settings(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions, in :data:`STATE_STORE`.

    Spark reads both when a query first starts and keeps them in the checkpoint, so
    restarts keep them whatever the session says.  The session's settings are restored
    afterwards.
    """
    wanted = STATE_STORE | ({"spark.sql.shuffle.partitions": str(partitions)} if partitions else {})
    return session_settings(spark, wanted)


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The feed's landing folder as a stream of Parquet files, oldest first."""
    return (spark.readStream.schema(raw_schema("calendar_updates"))
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def latest_observations(feed: DataFrame) -> DataFrame:
    """Newest observation per (listing, night) among rows with a valid night date."""
    parsed = feed.select("listing_id", parse_day("date").alias("night"), "available",
                         fit_price(parse_money("price")).alias("price"), "scraped_at", "update_id")
    winners = (parsed.where(F.col("night").isNotNull())
               .groupBy(*LATEST_KEYS)
               .agg(F.max(F.struct("scraped_at", "update_id", "available", "price")).alias("w")))
    return winners.select(*LATEST_KEYS, "w.available", "w.price", "w.scraped_at", "w.update_id")


def merge_into_latest(table_path: str, stage_root: str, session: SparkSession | None = None):
    """A ``foreachBatch`` function merging one batch's changed keys into the table.

    A stream's own session plans without adaptive execution and with the state's
    partitions; the merge runs in ``session``, where it is sized by its data.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = session or batch.sparkSession
        stage = f"{stage_root}/batch-{batch_id:08d}"
        batch.withColumn("year_month", F.date_format("night", "yyyy-MM")) \
            .write.mode("overwrite").parquet(f"{stage}/changed")
        changed = spark.read.parquet(f"{stage}/changed")
        if changed.isEmpty():
            return

        def merged() -> DataFrame:
            if not path_exists(spark, table_path):
                return changed
            months = changed.select("year_month").distinct()
            current = spark.read.parquet(table_path).join(F.broadcast(months), "year_month", "left_semi")
            return current.join(changed.select(*LATEST_KEYS), LATEST_KEYS, "left_anti") \
                .unionByName(changed.select(*current.columns))

        # A replayed batch reuses the months that it had merged before it was stopped.
        replace_months(spark, merged, f"{stage}/merged", table_path, LATEST_KEYS)
    return merge


def run_latest_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                      files_per_batch: int = 1, partitions: int | None = None) -> StreamingQuery:
    """Process every file landed so far, then stop; a later call resumes from the checkpoint."""
    with state_settings(spark, partitions), session_settings(spark, UNCOUNTED_KEYS):
        query = (latest_observations(read_feed_stream(spark, landing_dir, files_per_batch))
                 .writeStream.outputMode("update")
                 .foreachBatch(merge_into_latest(table_path, f"{checkpoint_dir}/_merge", spark))
                 .option("checkpointLocation", f"{checkpoint_dir}/state")
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    return query


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The current latest-observation table."""
    return spark.read.parquet(table_path).select(*LATEST_COLUMNS)


def hourly_volume(feed: DataFrame) -> DataFrame:
    """Observations, booked observations and distinct listings per hour of scraping.

    Two chained stateful aggregations: sets of ids per hour and group of listings, in
    which copies of a delivery meet, then the sums of their sizes per hour.  The groups
    spread an hour over tasks, and the state has a row for each rather than for every id.
    """
    counted = (feed.where(F.col("received_at") <= F.col("scraped_at") + F.expr(f"INTERVAL {LATENESS}"))
               .withWatermark("scraped_at", LATENESS))
    per_group = counted.groupBy(F.window("scraped_at", "1 hour").alias("w"),
                                F.pmod(F.hash("listing_id"), F.lit(LISTING_GROUPS)).alias("listing_group")).agg(
        F.size(F.collect_set("update_id")).alias("obs"),
        F.size(F.collect_set(F.when(F.col("available") == "f", F.col("update_id")))).alias("booked"),
        F.size(F.collect_set("listing_id")).alias("listings"))
    per_hour = per_group.groupBy(F.window(F.window_time("w"), "1 hour").alias("h")).agg(
        F.sum("obs").alias("observations"), F.sum("booked").alias("booked"), F.sum("listings").alias("listings"))
    return per_hour.select(F.col("h.start").alias("window_start"), "observations", "booked", "listings")


def run_hourly_volume(spark: SparkSession, landing_dir: str, output_path: str, checkpoint_dir: str,
                      files_per_batch: int = 1, partitions: int | None = None) -> StreamingQuery:
    """Append finished hours to ``output_path`` for every file landed so far, then stop."""
    with state_settings(spark, partitions):
        query = (hourly_volume(read_feed_stream(spark, landing_dir, files_per_batch))
                 .writeStream.outputMode("append").format("parquet")
                 .option("path", output_path)
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()
    return query
