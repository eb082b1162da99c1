"""Listings and nights by host, fee and review segments, area label checks, and booking behaviour."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions import blank_to_null, date_of_key, parse_day, parse_money, utc_day
from staylake.plans.measures import avg_daily_price, booking_rate, exact_mean, night_totals, regroup_totals, revenue
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse, warehouse_query
from staylake.sources.raw import read_raw


def _by_segment(wh: Warehouse, listings: DataFrame, by: list[str]) -> DataFrame:
    """Listing counts and prices, and night totals, per segment of ``listings`` (listing_id, price, ``by``)."""
    per = listings.join(night_totals(wh.fact, ["listing_id"]), "listing_id", "left")
    return per.groupBy(*by).agg(F.count(F.lit(1)).alias("listing_count"), exact_mean("price").alias("avg_listing_price"),
                                *regroup_totals())


@warehouse_query
def review_attribute_summary(wh: Warehouse) -> DataFrame:
    """Prices, booking rate and revenue by review score band and by number of counted reviews."""
    score, count = F.col("review_scores_rating"), F.col("actual_review_count")
    by_score = (F.when(score == 0, "unrated").when(score < 80, "below 80").when(score < 90, "80 to 89")
                .when(score < 95, "90 to 94").otherwise("95 and above"))
    by_count = F.when(count == 0, "0").when(count < 10, "1 to 9").when(count < 50, "10 to 49").otherwise("50 and above")
    bands = F.explode(F.array(F.struct(F.lit("review_score").alias("attribute"), by_score.alias("band")),
                              F.struct(F.lit("review_count").alias("attribute"), by_count.alias("band")))).alias("b")
    listings = wh.dim_listing.select("listing_id", "price", bands).select("listing_id", "price", "b.*")
    return _by_segment(wh, listings, ["attribute", "band"]).select(
        "attribute", "band", "listing_count", "avg_listing_price", avg_daily_price(), booking_rate(), revenue())


@warehouse_query
def host_tenure_summary(wh: Warehouse) -> DataFrame:
    """Prices and booking rates by the host's complete years at the scrape date, and by superhost flag."""
    since, scraped = parse_day("host_since"), parse_day("last_scraped")
    years = F.floor(F.months_between(F.trunc(scraped, "month"), F.trunc(since, "month")) / 12)
    early = (F.month(scraped) == F.month(since)) & (F.dayofmonth(scraped) < F.dayofmonth(since))
    tenure = F.when(since <= scraped, (years - early.cast("int")).cast("int"))
    hosts = wh.raw.listings.select(F.col("id").alias("listing_id"), tenure.alias("tenure_years"), "host_is_superhost")
    listings = hosts.join(wh.clean_listings.select(F.col("id").alias("listing_id"), "price"), "listing_id")
    return _by_segment(wh, listings, ["tenure_years", "host_is_superhost"]).select(
        "tenure_years", "host_is_superhost", "listing_count", "avg_listing_price", avg_daily_price(), booking_rate())


@warehouse_query
def cleaning_fee_effect(wh: Warehouse) -> DataFrame:
    """Night price and booking rate by cleaning-fee band of 50; listings without a fee are a band."""
    fee_from = (F.floor(parse_money("cleaning_fee") / 50) * 50).cast("bigint")
    listings = wh.raw.listings.select(F.col("id").alias("listing_id"), fee_from.alias("fee_from"),
                                      F.lit(None).cast("decimal(12,2)").alias("price"))
    return _by_segment(wh, listings, ["fee_from"]).select(
        "fee_from", "listing_count", F.coalesce("nights", F.lit(0)).alias("nights"),
        avg_daily_price().alias("avg_night_price"), booking_rate())


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """City values as stored, with a key that folds case, accents and white space, and its number of spellings."""
    cities = read_raw(spark, source_dir, "listings").groupBy(blank_to_null("city").alias("city")).agg(
        F.count(F.lit(1)).alias("listing_count")).where("city is not null")
    keyed = cities.withColumn("city_key", folded("city"))
    spellings = keyed.groupBy("city_key").agg(F.count(F.lit(1)).alias("spellings"))
    return keyed.join(spellings, "city_key").select("city_key", "city", "listing_count", "spellings")


def folded(text: str | Column) -> Column:
    """Lower case, no combining accents, single spaces; canonical Unicode forms throughout."""
    @F.pandas_udf("string")
    def without_accents(values: pd.Series) -> pd.Series:
        # Distinct values only; SQL has no Unicode decomposition.
        return values.map(lambda v: v if v is None else unicodedata.normalize("NFC", "".join(
            c for c in unicodedata.normalize("NFD", v) if not "̀" <= c <= "ͯ")))

    return F.trim(F.regexp_replace(without_accents(F.lower(text)), r"\p{IsWhite_Space}+", " "))


def neighbourhood_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of area name and group in the listings that the official list does not have."""
    name, group = "neighbourhood_cleansed", "neighbourhood_group_cleansed"
    pairs = read_raw(spark, source_dir, "listings").groupBy(
        blank_to_null(name).alias(name), blank_to_null(group).alias(group)).agg(F.count(F.lit(1)).alias("listing_count"))
    official = read_raw(spark, source_dir, "neighbourhoods").select(
        F.col("neighbourhood").alias("_name"), F.col("neighbourhood_group").alias("official_group"))
    known = official.groupBy("_name").agg(F.collect_set("official_group").alias("_groups"),
                                          F.min("official_group").alias("official_group"))
    issue = (F.when(F.col(name).isNull(), "missing_neighbourhood").when(F.col("_name").isNull(), "unknown_neighbourhood")
             .when(F.col(group).isNull(), "missing_group")
             .when(~F.array_contains("_groups", F.col(group)), "wrong_group"))
    return pairs.join(known, F.col(name) == F.col("_name"), "left").withColumn("issue", issue) \
        .where("issue is not null").select(name, group, "listing_count", "issue", "official_group")


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights newly booked or reopened, by month of the night and whole weeks ahead of it."""
    seen = read_raw(spark, source_dir, "calendar_updates").dropDuplicates(["update_id"]).select(
        "listing_id", parse_day("date").alias("night"), "available", "scraped_at", "update_id") \
        .where("night is not null and available in ('t', 'f')")
    before = F.lag("available").over(Window.partitionBy("listing_id", "night").orderBy("scraped_at", "update_id"))
    changes = seen.withColumn("_before", before).where("_before != available")
    lead = F.floor(F.datediff("night", utc_day("scraped_at")) / 7).cast("int")
    return changes.groupBy(F.year("night").alias("year"), F.month("night").alias("month"), lead.alias("lead_weeks")).agg(
        F.count_if(F.col("available") == "f").alias("booked"), F.count_if(F.col("available") == "t").alias("reopened")) \
        .withColumn("net_booked", F.col("booked") - F.col("reopened"))


@warehouse_query
def unsellable_gaps(wh: Warehouse) -> DataFrame:
    """Open nights between two bookings that are fewer than the listing's minimum stay."""
    stays = wh.clean_listings.select(F.col("id").alias("listing_id"), "minimum_nights")
    nights = wh.fact.where("date_id is not null").groupBy("listing_id", date_of_key("date_id").alias("night")).agg(
        F.max("booked_flag").alias("_booked"), F.max("available_flag").alias("_open"),
        F.sort_array(F.collect_set("price")).alias("_prices"))
    mean = F.aggregate("_prices", F.lit(0.0), lambda total, p: total + p.cast("double")) / F.size("_prices")
    state = F.when(F.col("_booked") == 1, "booked").when(F.col("_open") == 1, "open").otherwise("neither")
    by_night = Window.partitionBy("listing_id").orderBy("night")
    placed = nights.select("listing_id", "night", state.alias("_state"),
                           F.when(F.size("_prices") > 0, mean).alias("_price")) \
        .withColumn("_new", (~F.lag("_state").over(by_night).eqNullSafe(F.col("_state"))
                             | (F.datediff("night", F.lag("night").over(by_night)) != 1)).cast("int")) \
        .withColumn("_run", F.sum("_new").over(by_night))
    runs = placed.groupBy("listing_id", "_run", "_state").agg(
        F.min("night").alias("start_date"), F.max("night").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("nights"), F.sum("_price").alias("lost_revenue"))
    by_run = Window.partitionBy("listing_id").orderBy("_run")

    def booked_beside(shift, edge: str, days: int) -> Column:
        return (shift("_state").over(by_run) == "booked") & (F.datediff(F.col(edge), shift(
            "end_date" if days > 0 else "start_date").over(by_run)) == days)

    gaps = runs.withColumn("_between", booked_beside(F.lag, "start_date", 1) & booked_beside(F.lead, "end_date", -1)) \
        .where("_between and _state = 'open'")
    return gaps.join(stays, "listing_id").where("nights < minimum_nights").select(
        "listing_id", "start_date", "end_date", "nights", F.col("minimum_nights").cast("int"), "lost_revenue")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

_SEGMENT_MEASURES_SQL = """CAST(sum(f.price) AS DOUBLE) / nullif(count(f.price), 0) AS avg_daily_price,
       CAST(sum(f.booked_flag) AS DOUBLE) / nullif(count(f.listing_id), 0) AS booking_rate"""

REVIEW_ATTRIBUTE_SUMMARY_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
banded AS (
  SELECT 'review_score' AS attribute, CASE WHEN review_scores_rating = 0 THEN 'unrated'
         WHEN review_scores_rating < 80 THEN 'below 80' WHEN review_scores_rating < 90 THEN '80 to 89'
         WHEN review_scores_rating < 95 THEN '90 to 94' ELSE '95 and above' END AS band, listing_id, price FROM dim_listing
  UNION ALL
  SELECT 'review_count', CASE WHEN actual_review_count = 0 THEN '0' WHEN actual_review_count < 10 THEN '1 to 9'
         WHEN actual_review_count < 50 THEN '10 to 49' ELSE '50 and above' END, listing_id, price FROM dim_listing
),
l AS (SELECT attribute, band, count(*) AS listing_count, CAST(sum(price) AS DOUBLE) / count(price) AS avg_listing_price
      FROM banded GROUP BY 1, 2),
n AS (SELECT b.attribute, b.band, {_SEGMENT_MEASURES_SQL}, CAST(sum(f.estimated_revenue) AS DECIMAL(22,2)) AS estimated_revenue
      FROM banded b JOIN fact_availability f USING (listing_id) GROUP BY 1, 2)
SELECT * FROM l LEFT JOIN n USING (attribute, band)"""

BOOKING_PACE_SQL = """WITH seen AS (
  SELECT DISTINCT ON (update_id) update_id, listing_id, scraped_at, available,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS night
  FROM calendar_updates
),
c AS (
  SELECT *, lag(available) OVER (PARTITION BY listing_id, night ORDER BY scraped_at, update_id) AS earlier
  FROM seen WHERE night IS NOT NULL AND available IN ('t', 'f')
)
SELECT CAST(year(night) AS INTEGER) AS year, CAST(month(night) AS INTEGER) AS month,
       CAST(floor((night - CAST(scraped_at AS DATE)) / 7.0) AS INTEGER) AS lead_weeks,
       count(*) FILTER (WHERE available = 'f') AS booked, count(*) FILTER (WHERE available = 't') AS reopened,
       count(*) FILTER (WHERE available = 'f') - count(*) FILTER (WHERE available = 't') AS net_booked
FROM c WHERE earlier <> available GROUP BY 1, 2, 3"""
