"""Cleaning of the raw listings and calendar.

Order matters: a night without a parsable price first takes its listing's parsed
(not yet filled) price, and only then the exact median of those night prices.  A
listing without a price takes that same night median, not the listings' own.
No row is dropped: repeated rows and rows of unknown listings stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions import availability_or_booked, blank_to_null, fit_price, parse_day, parse_money
from staylake.operators.median import exact_median

# Fill values for missing listing text.
TEXT_DEFAULTS: dict[str, str] = {
    "name": "Unknown listing",
    "host_name": "Unknown host",
    "city": "Seattle",
    "state": "WA",
    "country": "United States",
    "property_type": "Unknown",
    "room_type": "Unknown",
    "bed_type": "Unknown",
    "neighbourhood_cleansed": "Unknown",
    "neighbourhood_group_cleansed": "Unknown",
    "zipcode": "Unknown",
}

# Numeric listing columns filled with zero; unrated listings therefore rate 0.
ZERO_FILLED: tuple[str, ...] = (
    "host_id", "accommodates", "minimum_nights", "maximum_nights",
    "number_of_reviews", "review_scores_rating", "reviews_per_month",
)

# Numeric listing columns filled with their own exact median.
MEDIAN_FILLED: tuple[str, ...] = ("bathrooms", "bedrooms", "beds", "latitude", "longitude")

CLEAN_LISTING_COLUMNS: tuple[str, ...] = (
    "id", "name", "host_id", "host_name", "property_type", "room_type", "accommodates",
    "bathrooms", "bedrooms", "beds", "bed_type", "price", "minimum_nights", "maximum_nights",
    "number_of_reviews", "review_scores_rating", "reviews_per_month", "neighbourhood_cleansed",
    "neighbourhood_group_cleansed", "city", "state", "zipcode", "country", "latitude", "longitude",
)


def listing_price_lookup(listings: DataFrame) -> DataFrame:
    """``(id, listing_price)``: each listing's parsed advertised price, one row per id.

    Listing ids are unique; taking the greatest parsed price per id keeps the
    lookup one row per id even if a scrape repeats a listing, so the calendar
    join below can never multiply nights.
    """
    return (listings.select("id", parse_money("price").alias("listing_price"))
            .groupBy("id").agg(F.max("listing_price").alias("listing_price")))


def priced_nights(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Calendar rows with ``price`` = the night's parsed price, else its listing's.

    Only nights whose own price does not parse need the listing lookup, so only
    they take part in the join; nights with a price pass through without a
    shuffle.  When the lookup is small, adaptive execution broadcasts it.
    """
    nights = calendar.select("listing_id", "date", "available", parse_money("price").alias("price"))
    priced = nights.where(F.col("price").isNotNull())
    lookup = listing_price_lookup(listings)
    missing = nights.where(F.col("price").isNull())
    filled = missing.join(lookup, missing["listing_id"] == lookup["id"], "left").select(
        missing["listing_id"], missing["date"], missing["available"], F.col("listing_price").alias("price"))
    return priced.unionByName(filled)


def night_price_median_of(priced: DataFrame) -> DataFrame:
    """One row, ``median_price``: exact median of the looked-up night prices, in cents."""
    med = exact_median(priced, "price", out="_m")
    return med.select(fit_price(F.round(F.col("_m"), 2)).alias("median_price"))


def parsed_nights(priced: DataFrame) -> DataFrame:
    """Priced nights with parsed dates and missing availability filled."""
    return priced.select("listing_id", parse_day("date").alias("date"),
                         availability_or_booked("available").alias("available"), "price")


def clean_calendar_of(nights: DataFrame, median_price: Column, narrow: bool = True) -> DataFrame:
    """Fill nights still without a price with the night median.

    A price that is too large for the warehouse becomes NULL; with ``narrow`` off it
    stays for the column-type check.
    """
    price = F.coalesce(F.col("price"), median_price)
    return nights.select("listing_id", "date", "available", (fit_price(price) if narrow else price).alias("price"))


def listing_column_medians(listings: DataFrame) -> DataFrame:
    """One row with the exact median of each of ``MEDIAN_FILLED``, computed in one grouped pass."""
    long = listings.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in MEDIAN_FILLED
    ])).alias("kv")).select("kv.column", "kv.value")
    meds = exact_median(long, "value", by=["column"], out="median")
    return meds.agg(*[F.max(F.when(F.col("column") == c, F.col("median"))).alias(f"{c}_median")
                      for c in MEDIAN_FILLED])


def filled_text(c: str) -> Column:
    """A listing's text, or the column's default where it is missing."""
    return F.coalesce(blank_to_null(c), F.lit(TEXT_DEFAULTS[c])).alias(c)


def clean_listings_of(listings: DataFrame, median_price: Column, column_medians: dict[str, Column]) -> DataFrame:
    """Parse the advertised price and fill every missing value; one row per listing.

    ``column_medians`` maps each of ``MEDIAN_FILLED`` to its fill value.  The price
    keeps the wide type that it was parsed in.
    """
    exprs = {}
    for c in TEXT_DEFAULTS:
        exprs[c] = filled_text(c)
    for c in ZERO_FILLED:
        exprs[c] = F.coalesce(F.col(c), F.lit(0).cast(listings.schema[c].dataType))
    for c in MEDIAN_FILLED:
        exprs[c] = F.coalesce(F.col(c), column_medians[c])
    exprs["price"] = F.coalesce(parse_money("price"), median_price)
    exprs["id"] = F.col("id")
    return listings.select(*[exprs[c].alias(c) for c in CLEAN_LISTING_COLUMNS])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaning steps, used by the tests.  The raw
# tables are visible under their own names.  The common table expressions are
# shared by the warehouse SQL in ``staylake.plans.warehouse``.

MONEY_SQL = "TRY_CAST(replace(replace({0}, '$', ''), ',', '') AS DECIMAL(12,2))"
DAY_SQL = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
           "THEN CAST(try_strptime({0}, '%Y-%m-%d') AS DATE) END")


def _text_fill_sql(c: str, default: str) -> str:
    return f"coalesce(CASE WHEN {c} NOT IN ('', 'N/A') THEN {c} END, '{default}') AS {c}"


CLEANING_CTES_SQL = f"""
lookup AS (
  SELECT id, max({MONEY_SQL.format('price')}) AS listing_price FROM listings GROUP BY id
),
priced AS (
  SELECT c.listing_id, c.date AS raw_date, c.available AS raw_available,
         coalesce({MONEY_SQL.format('c.price')}, k.listing_price) AS price
  FROM calendar c LEFT JOIN lookup k ON k.id = c.listing_id
),
price_ranks AS (
  SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n
  FROM priced WHERE price IS NOT NULL
),
night_median AS (
  SELECT CAST(round((max(price) FILTER (WHERE rn = (n + 1) // 2)
                   + max(price) FILTER (WHERE rn = n // 2 + 1)) * 0.5, 2) AS DECIMAL(12,2)) AS median_price
  FROM price_ranks
),
clean_calendar AS (
  SELECT listing_id, {DAY_SQL.format('raw_date')} AS date, coalesce(raw_available, 'f') AS available,
         coalesce(price, (SELECT median_price FROM night_median)) AS price
  FROM priced
),
listing_long AS (
  UNPIVOT (SELECT CAST(bathrooms AS DOUBLE) AS bathrooms, CAST(bedrooms AS DOUBLE) AS bedrooms,
                  CAST(beds AS DOUBLE) AS beds, CAST(latitude AS DOUBLE) AS latitude,
                  CAST(longitude AS DOUBLE) AS longitude FROM listings)
  ON bathrooms, bedrooms, beds, latitude, longitude INTO NAME col VALUE v
),
listing_long_ranks AS (
  SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) AS rn, count(*) OVER (PARTITION BY col) AS n
  FROM listing_long
),
listing_medians AS (
  SELECT {", ".join(f"max(m) FILTER (WHERE col = '{c}') AS {c}_median" for c in MEDIAN_FILLED)}
  FROM (SELECT col, (max(v) FILTER (WHERE rn = (n + 1) // 2) + max(v) FILTER (WHERE rn = n // 2 + 1)) * 0.5 AS m
        FROM listing_long_ranks GROUP BY col)
),
clean_listings AS (
  SELECT id,
         {_text_fill_sql('name', TEXT_DEFAULTS['name'])},
         coalesce(host_id, 0) AS host_id,
         {_text_fill_sql('host_name', TEXT_DEFAULTS['host_name'])},
         {_text_fill_sql('property_type', 'Unknown')},
         {_text_fill_sql('room_type', 'Unknown')},
         coalesce(accommodates, 0) AS accommodates,
         coalesce(bathrooms, m.bathrooms_median) AS bathrooms,
         coalesce(bedrooms, m.bedrooms_median) AS bedrooms,
         coalesce(beds, m.beds_median) AS beds,
         {_text_fill_sql('bed_type', 'Unknown')},
         coalesce({MONEY_SQL.format('price')}, (SELECT median_price FROM night_median)) AS price,
         coalesce(minimum_nights, 0) AS minimum_nights,
         coalesce(maximum_nights, 0) AS maximum_nights,
         coalesce(number_of_reviews, 0) AS number_of_reviews,
         coalesce(review_scores_rating, 0) AS review_scores_rating,
         coalesce(reviews_per_month, 0) AS reviews_per_month,
         {_text_fill_sql('neighbourhood_cleansed', 'Unknown')},
         {_text_fill_sql('neighbourhood_group_cleansed', 'Unknown')},
         {_text_fill_sql('city', TEXT_DEFAULTS['city'])},
         {_text_fill_sql('state', TEXT_DEFAULTS['state'])},
         {_text_fill_sql('zipcode', 'Unknown')},
         {_text_fill_sql('country', TEXT_DEFAULTS['country'])},
         coalesce(latitude, m.latitude_median) AS latitude,
         coalesce(longitude, m.longitude_median) AS longitude
  FROM listings CROSS JOIN listing_medians m
)"""

CLEAN_LISTINGS_SQL = f"WITH {CLEANING_CTES_SQL}\nSELECT * FROM clean_listings"
CLEAN_CALENDAR_SQL = f"WITH {CLEANING_CTES_SQL}\nSELECT listing_id, date, available, price FROM clean_calendar"
NIGHT_PRICE_MEDIAN_SQL = f"WITH {CLEANING_CTES_SQL}\nSELECT median_price FROM night_median"
