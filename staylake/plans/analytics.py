"""Analytical queries over nights, prices and reviews.

Each query first reduces rows to one per listing and day (or per listing and
month) with map-side partial aggregation; windows are then partitioned by
listing over at most one row per calendar day, so even a listing holding a
large share of all rows is bounded by the calendar span.  Dates are derived
from the yyyymmdd key by arithmetic, with no join to the date dimension.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions import date_of_key, parse_day
from staylake.operators.joins import join_null_safe
from staylake.operators.median import exact_median
from staylake.operators.numbering import row_position
from staylake.plans.cleaning import DAY_SQL
from staylake.plans.measures import safe_ratio
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse, warehouse_query
from staylake.sources.raw import read_raw

GROUP = "neighbourhood_group_cleansed"


def _dated_fact(wh: Warehouse) -> DataFrame:
    return wh.fact.where(F.col("date_id").isNotNull()).withColumn("date", date_of_key("date_id"))


def _day_number(c: str = "date"):
    return F.unix_date(F.col(c))


@warehouse_query
def price_moving_average(wh: Warehouse) -> DataFrame:
    """Seven-night trailing mean price per listing night (missing days neither filled nor counted)."""
    daily = _dated_fact(wh).groupBy("listing_id", "date").agg(
        F.sum("price").alias("_ps"), F.count("price").alias("_pc"), F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("listing_id").orderBy(_day_number()).rangeBetween(-6, 0)
    return daily.select("listing_id", "date",
                        safe_ratio(F.sum("_ps").over(w), F.sum("_pc").over(w)).alias("price_7d"),
                        F.sum("_rows").over(w).cast("bigint").alias("nights_7d"))


def _ntile(position: str, size: str, tiles: int):
    """NTILE(tiles) from a 1-based position and the group size."""
    p, n = F.col(position), F.col(size)
    q, rem = F.floor(n / tiles), n % tiles
    big = rem * (q + 1)
    return F.when(p <= big, F.ceil(p / (q + 1))).otherwise(rem + F.ceil((p - big) / q)).cast("int")


@warehouse_query
def price_deciles_by_room_type(wh: Warehouse) -> DataFrame:
    """Ten advertised-price bands per room type (NTILE over price, then listing id)."""
    listings = wh.dim_listing.join(wh.dim_room_type, "room_type_id", "left").select("listing_id", "room_type", "price")
    placed = row_position(listings, ["room_type"], ["price"], ["listing_id"], "_pos", size="_n")
    return placed.select("listing_id", "room_type", "price", _ntile("_pos", "_n", 10).alias("price_decile"))


@warehouse_query
def booking_streaks(wh: Warehouse) -> DataFrame:
    """Maximal runs of consecutive booked nights per listing (gaps and islands)."""
    days = (_dated_fact(wh).groupBy("listing_id", "date").agg(F.max("booked_flag").alias("_b"))
            .where(F.col("_b") == 1))
    w = Window.partitionBy("listing_id").orderBy("date")
    islands = days.select("listing_id", "date", (_day_number() - F.row_number().over(w)).alias("_island"))
    runs = islands.groupBy("listing_id", "_island").agg(F.min("date").alias("start_date"),
                                                        F.max("date").alias("end_date"))
    return runs.select("listing_id", "start_date", "end_date",
                       (F.datediff("end_date", "start_date") + 1).cast("int").alias("nights"))


@warehouse_query
def calendar_coverage(wh: Warehouse) -> DataFrame:
    """Per listing: first and last night, distinct nights, repeated rows and missing nights."""
    per_day = (wh.clean_calendar.where(F.col("date").isNotNull())
               .groupBy("listing_id", "date").agg(F.count(F.lit(1)).alias("_rows")))
    g = per_day.groupBy("listing_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("distinct_nights"), F.sum("_rows").alias("_rows"))
    return g.select("listing_id", "first_date", "last_date", "distinct_nights",
                    (F.col("_rows") - F.col("distinct_nights")).cast("bigint").alias("repeated_rows"),
                    (F.datediff("last_date", "first_date") + 1 - F.col("distinct_nights"))
                    .cast("bigint").alias("missing_nights"))


@warehouse_query
def calendar_conflicts(wh: Warehouse) -> DataFrame:
    """Listing nights present more than once, and whether the copies disagree."""
    rows = wh.clean_calendar.where(F.col("date").isNotNull())
    g = rows.groupBy("listing_id", "date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("available").alias("availability_values"),
        F.count_distinct("price").alias("price_values"))
    return g.where(F.col("row_count") >= 2).select(
        "listing_id", "date", "row_count", "availability_values", "price_values",
        ((F.col("availability_values") > 1) | (F.col("price_values") > 1)).alias("conflicting"))


@warehouse_query
def price_change_events(wh: Warehouse) -> DataFrame:
    """Nights whose price differs from the same listing's price on the previous calendar day."""
    nightly = (wh.clean_calendar.where(F.col("date").isNotNull())
               .groupBy("listing_id", "date").agg(F.max("price").alias("price")))
    w = Window.partitionBy("listing_id").orderBy("date")
    prev = nightly.select("listing_id", "date", "price", F.lag("date").over(w).alias("_pd"),
                          F.lag("price").over(w).alias("previous_price"))
    changed = prev.where((F.datediff("date", "_pd") == 1) & F.col("previous_price").isNotNull()
                         & F.col("price").isNotNull() & (F.col("price") != F.col("previous_price")))
    pct = F.when(F.col("previous_price") != 0,
                 (F.col("price") - F.col("previous_price")).cast("double")
                 / F.col("previous_price").cast("double") * 100)
    return changed.select("listing_id", "date", "previous_price", "price", pct.alias("change_pct"))


def _listing_groups(wh: Warehouse) -> DataFrame:
    return wh.listing_attributes.select("listing_id", "room_type", GROUP)


@warehouse_query
def weekend_premium(wh: Warehouse) -> DataFrame:
    """Per neighbourhood group: mean night price on weekends against weekdays."""
    weekend = (F.weekday("date") >= 5).alias("_we")
    per = _dated_fact(wh).groupBy("listing_id", weekend).agg(
        F.sum("price").alias("_ps"), F.count("price").alias("_pc"))
    split = per.groupBy("listing_id").agg(
        F.sum(F.when(F.col("_we"), F.col("_ps"))).alias("_wes"), F.sum(F.when(F.col("_we"), F.col("_pc"))).alias("_wec"),
        F.sum(F.when(~F.col("_we"), F.col("_ps"))).alias("_wds"), F.sum(F.when(~F.col("_we"), F.col("_pc"))).alias("_wdc"))
    g = _listing_groups(wh).join(split, "listing_id", "left").groupBy(GROUP).agg(
        *[F.sum(c).alias(c) for c in ("_wes", "_wec", "_wds", "_wdc")])
    we, wd = safe_ratio(F.col("_wes"), F.col("_wec")), safe_ratio(F.col("_wds"), F.col("_wdc"))
    return g.select(GROUP, we.alias("weekend_price"), wd.alias("weekday_price"),
                    F.when(wd != 0, we / wd - 1).alias("premium"))


@warehouse_query
def seasonal_price_index(wh: Warehouse) -> DataFrame:
    """Monthly mean night price per room type relative to the room type's overall mean (x100)."""
    ym = F.floor(F.col("date_id") / 100)
    per = wh.fact.where(F.col("date_id").isNotNull()).groupBy(
        "listing_id", F.floor(ym / 100).cast("smallint").alias("year"), (ym % 100).cast("smallint").alias("month")
    ).agg(F.sum("price").alias("_ps"), F.count("price").alias("_pc"), F.count(F.lit(1)).alias("_rows"))
    g = (per.join(_listing_groups(wh), "listing_id")
         .groupBy("room_type", "year", "month").agg(F.sum("_ps").alias("_ps"), F.sum("_pc").alias("_pc")))
    room = Window.partitionBy("room_type")
    overall = safe_ratio(F.sum("_ps").over(room), F.sum("_pc").over(room))
    month_price = safe_ratio(F.col("_ps"), F.col("_pc"))
    return g.select("room_type", "year", "month", month_price.alias("month_price"),
                    F.when(overall != 0, month_price / overall * 100).alias("price_index"))


def review_gaps_of(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing: distinct review days, mean and longest gap, and days from the last review to the scrape.

    The scrape day is the listing's own; it is unknown for listings that are not in ``listings``.
    """
    days = (reviews.select("listing_id", parse_day("date").alias("date"))
            .where(F.col("listing_id").isNotNull() & F.col("date").isNotNull())
            .distinct())
    w = Window.partitionBy("listing_id").orderBy("date")
    gaps = days.select("listing_id", "date", F.datediff("date", F.lag("date").over(w)).alias("_gap"))
    g = gaps.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("review_days"), F.min("date").alias("_first"), F.max("date").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    mean_gap = F.when(F.col("review_days") > 1,
                      F.datediff("_last", "_first").cast("double") / (F.col("review_days") - 1))
    scraped = listings.select(F.col("id").alias("listing_id"), parse_day("last_scraped").alias("_scraped"))
    return g.join(scraped, "listing_id", "left").select(
        "listing_id", "review_days", mean_gap.alias("mean_gap_days"), "max_gap_days",
        F.datediff("_scraped", "_last").cast("int").alias("days_since_last_review"))


def review_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing review cadence and recency at the scrape date."""
    return review_gaps_of(read_raw(spark, source_dir, "reviews"), read_raw(spark, source_dir, "listings"))


def reviews_by_month_of(reviews: DataFrame) -> DataFrame:
    """Reviews and distinct reviewed listings per month, every month from first to last, with a running total."""
    valid = (reviews.where(F.col("id").isNotNull())
             .select("listing_id", parse_day("date").alias("date"))
             .where(F.col("date").isNotNull()))
    month = F.trunc("date", "month").alias("m")
    per_listing = valid.groupBy(month, "listing_id").agg(F.count(F.lit(1)).alias("_r"))
    per_month = per_listing.groupBy("m").agg(F.sum("_r").alias("reviews"),
                                             F.count("listing_id").alias("listings"))
    span = per_month.agg(F.min("m").alias("_a"), F.max("m").alias("_b"))
    months = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    filled = months.join(per_month, "m", "left")
    # One row per month of the review span: a small, bounded table.
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(F.year("m").alias("year"), F.month("m").alias("month"),
                         F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                         F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                         F.sum(F.coalesce("reviews", F.lit(0))).over(running).cast("bigint")
                         .alias("cumulative_reviews"))


def reviews_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews received per calendar month with the running total, as a demand trend."""
    return reviews_by_month_of(read_raw(spark, source_dir, "reviews"))


@warehouse_query
def price_outliers(wh: Warehouse) -> DataFrame:
    """Listings far from their peers' median price (same room type and group), by median absolute deviation."""
    peers = ["room_type", GROUP]
    listings = wh.listing_attributes.select("listing_id", *peers, "price")
    med = exact_median(listings, "price", by=peers, out="_m")
    dev = join_null_safe(listings, med, peers).withColumn("_dev", F.abs(F.col("price") - F.col("_m")))
    mad = exact_median(dev, "_dev", by=peers, out="_d")
    scored = join_null_safe(dev, mad, peers)
    out = scored.where((F.col("_d") > 0) & (F.col("_dev") > 3 * F.col("_d")))
    return out.select("listing_id", "room_type", GROUP, "price",
                      F.col("_m").cast("double").alias("peer_median"), F.col("_d").cast("double").alias("peer_mad"),
                      ((F.col("price") - F.col("_m")) / F.col("_d")).cast("double").alias("score"))


# ---------------------------------------------------------------- reference SQL

_DATED_FACT_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
df AS (SELECT f.*, d.date, d.year, d.month, d.is_weekend FROM fact_availability f JOIN dim_date d USING (date_id))"""

PRICE_MOVING_AVERAGE_SQL = _DATED_FACT_SQL + """,
k AS (SELECT DISTINCT listing_id, date FROM df)
SELECT k.listing_id, k.date, CAST(sum(x.price) AS DOUBLE) / nullif(count(x.price), 0) AS price_7d,
       count(*) AS nights_7d
FROM k JOIN df x ON x.listing_id = k.listing_id AND x.date BETWEEN k.date - 6 AND k.date
GROUP BY k.listing_id, k.date"""

PRICE_DECILES_BY_ROOM_TYPE_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT l.listing_id, r.room_type, l.price,
       CAST(ntile(10) OVER (PARTITION BY r.room_type ORDER BY l.price, l.listing_id) AS INTEGER) AS price_decile
FROM dim_listing l LEFT JOIN dim_room_type r USING (room_type_id)"""

BOOKING_STREAKS_SQL = _DATED_FACT_SQL + """,
b AS (SELECT listing_id, date FROM df GROUP BY 1, 2 HAVING max(booked_flag) = 1),
i AS (SELECT listing_id, date, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS g
      FROM b)
SELECT listing_id, min(date) AS start_date, max(date) AS end_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS nights
FROM i GROUP BY listing_id, g"""

CALENDAR_COVERAGE_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT listing_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS distinct_nights,
       count(*) - count(DISTINCT date) AS repeated_rows,
       (max(date) - min(date)) + 1 - count(DISTINCT date) AS missing_nights
FROM clean_calendar WHERE date IS NOT NULL GROUP BY listing_id"""

CALENDAR_CONFLICTS_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT listing_id, date, count(*) AS row_count, count(DISTINCT available) AS availability_values,
       count(DISTINCT price) AS price_values,
       count(DISTINCT available) > 1 OR count(DISTINCT price) > 1 AS conflicting
FROM clean_calendar WHERE date IS NOT NULL GROUP BY listing_id, date HAVING count(*) >= 2"""

PRICE_CHANGE_EVENTS_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
n AS (SELECT listing_id, date, max(price) AS price FROM clean_calendar WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT a.listing_id, a.date, p.price AS previous_price, a.price,
       CASE WHEN p.price <> 0 THEN CAST(a.price - p.price AS DOUBLE) / CAST(p.price AS DOUBLE) * 100 END
         AS change_pct
FROM n a JOIN n p ON p.listing_id = a.listing_id AND p.date = a.date - 1
WHERE a.price <> p.price"""

WEEKEND_PREMIUM_SQL = _DATED_FACT_SQL + """,
p AS (
  SELECT a.neighbourhood_group_cleansed AS g,
         CAST(sum(x.price) FILTER (WHERE x.is_weekend = 1) AS DOUBLE)
           / nullif(count(x.price) FILTER (WHERE x.is_weekend = 1), 0) AS weekend_price,
         CAST(sum(x.price) FILTER (WHERE x.is_weekend = 0) AS DOUBLE)
           / nullif(count(x.price) FILTER (WHERE x.is_weekend = 0), 0) AS weekday_price
  FROM df x JOIN listing_attributes a USING (listing_id) GROUP BY 1
),
g AS (SELECT DISTINCT neighbourhood_group_cleansed AS g FROM listing_attributes)
SELECT g AS neighbourhood_group_cleansed, weekend_price, weekday_price,
       CASE WHEN weekday_price <> 0 THEN weekend_price / weekday_price - 1 END AS premium
FROM g LEFT JOIN p USING (g)"""

SEASONAL_PRICE_INDEX_SQL = _DATED_FACT_SQL + """,
m AS (
  SELECT a.room_type, x.year, x.month, sum(x.price) AS ps, count(x.price) AS pc
  FROM df x JOIN listing_attributes a USING (listing_id) GROUP BY 1, 2, 3
)
SELECT room_type, year, month, CAST(ps AS DOUBLE) / nullif(pc, 0) AS month_price,
       (CAST(ps AS DOUBLE) / nullif(pc, 0))
         / nullif(CAST(sum(ps) OVER (PARTITION BY room_type) AS DOUBLE) / nullif(sum(pc) OVER (PARTITION BY room_type), 0), 0)
         * 100 AS price_index
FROM m"""

REVIEW_GAPS_SQL = f"""WITH d AS (
  SELECT DISTINCT listing_id, {DAY_SQL.format('date')} AS date FROM reviews WHERE listing_id IS NOT NULL
),
g AS (SELECT listing_id, date, date - lag(date) OVER (PARTITION BY listing_id ORDER BY date) AS gap
      FROM d WHERE date IS NOT NULL)
SELECT listing_id, count(*) AS review_days,
       CASE WHEN count(*) > 1 THEN CAST(max(date) - min(date) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(any_value({DAY_SQL.format('l.last_scraped')}) - max(date) AS INTEGER) AS days_since_last_review
FROM g LEFT JOIN listings l ON l.id = g.listing_id GROUP BY listing_id"""

REVIEWS_BY_MONTH_SQL = f"""WITH v AS (
  SELECT listing_id, date_trunc('month', {DAY_SQL.format('date')}) AS m FROM reviews WHERE id IS NOT NULL
),
c AS (SELECT m, count(*) AS reviews, count(DISTINCT listing_id) AS listings FROM v WHERE m IS NOT NULL GROUP BY m),
s AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM c)
SELECT CAST(year(s.m) AS INTEGER) AS year, CAST(month(s.m) AS INTEGER) AS month,
       coalesce(c.reviews, 0) AS reviews, coalesce(c.listings, 0) AS listings,
       CAST(sum(coalesce(c.reviews, 0)) OVER (ORDER BY s.m) AS BIGINT) AS cumulative_reviews
FROM s LEFT JOIN c USING (m)"""

PRICE_OUTLIERS_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
p AS (SELECT listing_id, room_type, neighbourhood_group_cleansed AS g, price FROM listing_attributes),
pr AS (SELECT *, row_number() OVER (PARTITION BY room_type, g ORDER BY price) AS rn,
              count(*) OVER (PARTITION BY room_type, g) AS n FROM p WHERE price IS NOT NULL),
m AS (SELECT room_type, g, (max(price) FILTER (WHERE rn = (n + 1) // 2) + max(price) FILTER (WHERE rn = n // 2 + 1)) * 0.5 AS m
      FROM pr GROUP BY ALL),
dv AS (SELECT p.*, m.m, abs(p.price - m.m) AS dev FROM p JOIN m ON m.room_type IS NOT DISTINCT FROM p.room_type
       AND m.g IS NOT DISTINCT FROM p.g),
dr AS (SELECT *, row_number() OVER (PARTITION BY room_type, g ORDER BY dev) AS rn,
              count(*) OVER (PARTITION BY room_type, g) AS n FROM dv WHERE dev IS NOT NULL),
d AS (SELECT room_type, g, (max(dev) FILTER (WHERE rn = (n + 1) // 2) + max(dev) FILTER (WHERE rn = n // 2 + 1)) * 0.5 AS d
      FROM dr GROUP BY ALL)
SELECT dv.listing_id, dv.room_type, dv.g AS neighbourhood_group_cleansed, dv.price,
       CAST(dv.m AS DOUBLE) AS peer_median, CAST(d.d AS DOUBLE) AS peer_mad,
       CAST((dv.price - dv.m) / d.d AS DOUBLE) AS score
FROM dv JOIN d ON d.room_type IS NOT DISTINCT FROM dv.room_type AND d.g IS NOT DISTINCT FROM dv.g
WHERE d.d > 0 AND dv.dev > 3 * d.d"""
