"""Approximate aggregates for very large inputs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch (``percentile_approx``): both are fixed-size, mergeable
partial aggregates, so memory per task does not grow with the data and a hot
group costs no more than any other.  Heavy hitters are counted exactly with a
grouped count, which is itself a map-side combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions import parse_day
from staylake.plans.warehouse import Warehouse, warehouse_query
from staylake.sources.raw import read_raw

# Relative standard deviation of the distinct-count sketches (2^14 registers).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def listing_count_by_month_of(calendar: DataFrame) -> DataFrame:
    d = parse_day("date")
    valid = calendar.select("listing_id", d.alias("date")).where(F.col("date").isNotNull())
    return valid.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.approx_count_distinct("listing_id", DISTINCT_RSD).alias("approx_listings"))


def approx_listing_count_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct listings with calendar nights per month."""
    return listing_count_by_month_of(read_raw(spark, source_dir, "calendar"))


def reviewers_by_year_of(reviews: DataFrame) -> DataFrame:
    valid = reviews.select("reviewer_id", parse_day("date").alias("date")).where(F.col("date").isNotNull())
    return valid.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("reviewer_id", DISTINCT_RSD).alias("approx_reviewers"))


def approx_reviewers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct guests writing reviews per year."""
    return reviewers_by_year_of(read_raw(spark, source_dir, "reviews"))


@warehouse_query
def approx_price_quantiles(wh: Warehouse) -> DataFrame:
    """Approximate quartiles and 90th percentile of night prices per room type (known listings)."""
    rooms = wh.listing_attributes.select("listing_id", "room_type")
    nights = wh.fact.select("listing_id", "price").join(rooms, "listing_id")
    q = nights.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("nights"),
        F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return q.select("room_type", "nights",
                    *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q90"))])


def heavy_listings_of(updates: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Listings holding at least ``min_share`` of the feed's rows, with their row counts.

    The per-listing count is exact; the threshold is applied against the total
    through a one-row cross join.
    """
    per = updates.groupBy("listing_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = updates.agg(F.count(F.lit(1)).alias("_n"))
    joined = per.crossJoin(F.broadcast(total))
    return joined.where(F.col("approx_rows") >= F.col("_n") * min_share).select(
        "listing_id", "approx_rows", (F.col("approx_rows") / F.col("_n")).alias("share"))


def feed_heavy_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings that dominate the re-scrape feed (at least 1% of its rows each)."""
    return heavy_listings_of(read_raw(spark, source_dir, "calendar_updates"))


def latency_quantiles_of(updates: DataFrame) -> DataFrame:
    """Delivery delay quantiles per UTC day of observation, one row per delivery id."""
    deliveries = updates.dropDuplicates(["update_id"])
    delay = ((F.unix_micros("received_at") - F.unix_micros("scraped_at")) / 1e6).alias("delay")
    # The UTC day from epoch seconds, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    rows = deliveries.select(utc_day.alias("day"), delay)
    q = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return q.select("day", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def update_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile delivery delay of the re-scrape feed per day."""
    return latency_quantiles_of(read_raw(spark, source_dir, "calendar_updates"))


FEED_HEAVY_LISTINGS_SQL = """
WITH c AS (SELECT listing_id, count(*) AS n FROM calendar_updates GROUP BY 1),
t AS (SELECT count(*) AS total FROM calendar_updates)
SELECT listing_id, n AS approx_rows, CAST(n AS DOUBLE) / total AS share
FROM c, t WHERE n >= total * 0.01"""
