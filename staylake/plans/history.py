"""History of listing nights in the re-scrape feed, and what merging the feed changes.

A night is observed many times, late and repeated deliveries included.  The history
keeps every observation, stored by month, and derives from it the periods in which a
night's availability and price held.  A later part of the feed rewrites only the months
that it touches and leaves the table as one run over the whole feed would: a late
observation can split a period that was stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions import fit_price, parse_day, parse_money
from staylake.plans.cleaning import DAY_SQL, MONEY_SQL
from staylake.plans.jobs import CALENDAR_UPDATES_UPSERT_SQL, feed_winners
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse, warehouse_query
from staylake.session import new_run_dir, path_exists
from staylake.sources.months import replace_months
from staylake.sources.raw import read_raw

NIGHT = ["listing_id", "night"]
GROUP = "neighbourhood_group_cleansed"
HISTORY_COLUMNS = [*NIGHT, "valid_from", "valid_to", "available", "price", "observations"]


# ---------------------------------------------------------------- periods

def _one_per_moment(observations: DataFrame) -> DataFrame:
    """One observation per night and moment: the one with the greatest update_id."""
    return observations.groupBy(*NIGHT, "scraped_at").agg(
        F.max(F.struct("update_id", "available", "price")).alias("_last")).select(*NIGHT, "scraped_at", "_last.*")


def observations_of(updates: DataFrame) -> DataFrame:
    """Parsed feed rows with a valid night, one per night and moment."""
    return _one_per_moment(updates.select(
        "listing_id", parse_day("date").alias("night"), "scraped_at", "update_id", "available",
        fit_price(parse_money("price")).alias("price")).where("night is not null"))


def periods_of(observations: DataFrame) -> DataFrame:
    """Periods of unchanged availability and price per night, NULL being a value like any other."""
    by_time = Window.partitionBy(*NIGHT).orderBy("scraped_at")
    state = F.struct("available", "price")
    numbered = observations.withColumn("_n", F.row_number().over(by_time)) \
        .withColumn("_all", F.count(F.lit(1)).over(Window.partitionBy(*NIGHT))) \
        .withColumn("_same", F.lag(state).over(by_time).eqNullSafe(state))
    following = F.coalesce(F.lead("_n").over(by_time), F.col("_all") + 1)
    return numbered.where("not _same").select(
        *NIGHT, F.col("scraped_at").alias("valid_from"), F.lead("scraped_at").over(by_time).alias("valid_to"),
        "available", "price", (following - F.col("_n")).cast("bigint").alias("observations"))


def add_to_history(spark: SparkSession, updates: DataFrame, root: str, stage: str) -> None:
    """Add a part of the feed to the history stored under ``root``.

    Parts may overlap and come in any order.  ``stage`` is this part's own folder: a call
    that was stopped is repaired by calling it again with the same ``stage``.
    """
    month = F.date_format("night", "yyyy-MM")
    seen, periods = f"{root}/observations", f"{root}/periods"
    if not path_exists(spark, f"{stage}/new/_SUCCESS"):
        observations_of(updates).withColumn("year_month", month).write.mode("overwrite").parquet(f"{stage}/new")
    new = spark.read.parquet(f"{stage}/new")
    if new.isEmpty():
        return
    months = F.broadcast(new.select("year_month").distinct())

    def merged() -> DataFrame:
        if not path_exists(spark, seen):
            return new
        known = spark.read.parquet(seen).join(months, "year_month", "left_semi")
        return _one_per_moment(known.unionByName(new)).withColumn("year_month", month)

    def renewed() -> DataFrame:
        touched = spark.read.parquet(seen).join(months, "year_month", "left_semi")
        return periods_of(touched).withColumn("year_month", month)

    replace_months(spark, merged, f"{stage}/observations", seen, [*NIGHT, "scraped_at"])
    replace_months(spark, renewed, f"{stage}/periods", periods, [*NIGHT, "valid_from"])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored periods; filter on ``valid_from`` and ``valid_to`` for the calendar as of any moment."""
    return spark.read.parquet(f"{root}/periods").select(*HISTORY_COLUMNS)


def calendar_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when until when each availability and price of every listing night in the feed held."""
    root = new_run_dir(spark, "calendar-history")
    add_to_history(spark, read_raw(spark, source_dir, "calendar_updates"), root, new_run_dir(spark, "history-part"))
    return read_history(spark, root)


# ---------------------------------------------------------------- re-scraping

def superseded_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery delay in hours: observations, and how many a newer one replaced before the night.

    Many replaced but unchanged observations mean that a source is scraped more often than it changes.
    """
    by_time = Window.partitionBy(*NIGHT).orderBy("scraped_at", "update_id")
    hour = 3_600_000_000
    seen = read_raw(spark, source_dir, "calendar_updates").select(
        "listing_id", parse_day("date").alias("night"), "available", "scraped_at", "update_id",
        F.floor((F.unix_micros("received_at") - F.unix_micros("scraped_at")) / hour).alias("delay_hours")) \
        .where("night is not null")
    # Copies of a delivery are neighbours in this order, so they go without a shuffle of their own.
    once = seen.withColumn("_copy", F.lag("update_id").over(by_time).eqNullSafe(F.col("update_id"))).where("not _copy")
    newer = once.withColumn("_next", F.lead(F.struct("scraped_at", "available")).over(by_time))
    in_time = F.coalesce(F.unix_micros("_next.scraped_at") < F.unix_date("night").cast("bigint") * 24 * hour, F.lit(False))
    changed = in_time & ~F.col("_next.available").eqNullSafe(F.col("available"))
    return newer.groupBy("delay_hours").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(in_time).alias("superseded"),
        F.count_if(changed).alias("changed")) \
        .withColumn("superseded_share", F.col("superseded") / F.col("observations"))


# ---------------------------------------------------------------- revenue

@warehouse_query
def revenue_bridge(wh: Warehouse) -> DataFrame:
    """Revenue before and after merging the feed, per neighbourhood group and cause of the change.

    A night in the feed is ``added``, newly ``booked``, ``reopened``, ``repriced`` (booked before
    and after) or ``open`` (neither).  Nights of unknown listings form rows with a NULL group.
    """
    keys = ["listing_id", "date_id"]
    after = feed_winners(wh, wh.raw.calendar_updates).select(
        *keys, F.col("booked_flag").alias("_booked"), F.col("estimated_revenue").alias("_after"))
    before = wh.fact.where("date_id is not null").groupBy(*keys).agg(
        F.max("booked_flag").alias("_was_booked"), F.sum("estimated_revenue").alias("_before"))
    was, now = F.col("_was_booked") == 1, F.col("_booked") == 1
    cause = (F.when(F.col("_was_booked").isNull(), "added").when(was & now, "repriced").when(now, "booked")
             .when(was, "reopened").otherwise("open"))
    # Causes are summed per listing first, so that the listing's area joins few rows.
    per_listing = after.join(before, keys, "left").groupBy("listing_id", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("nights"), F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    areas = wh.dim_listing.join(F.broadcast(wh.dim_location), "location_id").select("listing_id", GROUP)

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")

    return per_listing.join(areas, "listing_id", "left").groupBy(GROUP, "cause").agg(
        F.sum("nights").alias("nights"), total("_before").alias("revenue_before"), total("_after").alias("revenue_after")) \
        .withColumn("revenue_change", (F.col("revenue_after") - F.col("revenue_before")).cast("decimal(22,2)"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

_SEEN_SQL = f"""seen AS (
  SELECT DISTINCT ON (update_id) update_id, listing_id, {DAY_SQL.format('date')} AS night, available,
         {MONEY_SQL.format('price')} AS price, scraped_at, received_at
  FROM calendar_updates
)"""

CALENDAR_HISTORY_SQL = f"""WITH {_SEEN_SQL},
moments AS (
  SELECT DISTINCT ON (listing_id, night, scraped_at) * FROM seen WHERE night IS NOT NULL
  ORDER BY listing_id, night, scraped_at, update_id DESC
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND available IS NOT DISTINCT FROM lag(available) OVER w
                  AND price IS NOT DISTINCT FROM lag(price) OVER w THEN 0 ELSE 1 END AS fresh
  FROM moments WINDOW w AS (PARTITION BY listing_id, night ORDER BY scraped_at)
),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY listing_id, night ORDER BY scraped_at) AS period FROM marked
),
periods AS (
  SELECT listing_id, night, period, min(scraped_at) AS valid_from, any_value(available) AS available,
         any_value(price) AS price, count(*) AS observations
  FROM numbered GROUP BY 1, 2, 3
)
SELECT listing_id, night, valid_from, lead(valid_from) OVER (PARTITION BY listing_id, night ORDER BY period) AS valid_to,
       available, price, observations
FROM periods"""

SUPERSEDED_OBSERVATIONS_SQL = f"""WITH {_SEEN_SQL},
paired AS (
  SELECT *, lead(scraped_at) OVER w AS next_at, lead(available) OVER w AS next_available
  FROM seen WHERE night IS NOT NULL WINDOW w AS (PARTITION BY listing_id, night ORDER BY scraped_at, update_id)
)
SELECT CAST(floor((epoch_us(received_at) - epoch_us(scraped_at)) / 3600000000) AS BIGINT) AS delay_hours,
       count(*) AS observations, count(*) FILTER (WHERE next_at < night) AS superseded,
       count(*) FILTER (WHERE next_at < night AND next_available IS DISTINCT FROM available) AS changed,
       CAST(count(*) FILTER (WHERE next_at < night) AS DOUBLE) / count(*) AS superseded_share
FROM paired GROUP BY 1"""

REVENUE_BRIDGE_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
merged AS ({CALENDAR_UPDATES_UPSERT_SQL}),
fed AS (
  SELECT DISTINCT listing_id, CAST(strftime(night, '%Y%m%d') AS INTEGER) AS date_id
  FROM (SELECT listing_id, {DAY_SQL.format('date')} AS night FROM calendar_updates) WHERE night IS NOT NULL
),
b AS (SELECT listing_id, date_id, max(booked_flag) AS booked, sum(estimated_revenue) AS revenue
      FROM fact_availability GROUP BY 1, 2),
a AS (SELECT listing_id, date_id, max(booked_flag) AS booked, sum(estimated_revenue) AS revenue FROM merged GROUP BY 1, 2),
judged AS (
  SELECT o.neighbourhood_group_cleansed, b.revenue AS was, a.revenue AS now,
         CASE WHEN b.booked IS NULL THEN 'added' WHEN b.booked = 1 AND a.booked = 1 THEN 'repriced'
              WHEN a.booked = 1 THEN 'booked' WHEN b.booked = 1 THEN 'reopened' ELSE 'open' END AS cause
  FROM fed JOIN a USING (listing_id, date_id) LEFT JOIN b USING (listing_id, date_id)
  LEFT JOIN dim_listing l USING (listing_id) LEFT JOIN dim_location o USING (location_id)
)
SELECT neighbourhood_group_cleansed, cause, count(*) AS nights,
       CAST(coalesce(sum(was), 0) AS DECIMAL(22,2)) AS revenue_before,
       CAST(coalesce(sum(now), 0) AS DECIMAL(22,2)) AS revenue_after,
       CAST(coalesce(sum(now), 0) - coalesce(sum(was), 0) AS DECIMAL(22,2)) AS revenue_change
FROM judged GROUP BY 1, 2"""
