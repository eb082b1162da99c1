"""The dimensional warehouse: four dimensions and the availability fact.

``dim_date <- fact_availability -> dim_listing -> dim_location``
``                                              -> dim_room_type``

``Warehouse`` builds every table lazily from the raw tables; each query uses
only the tables it needs and Catalyst prunes the rest.  Surrogate keys are dense
and follow a total order, so they are repeatable for the same input.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions import (
    available_flag,
    booked_flag,
    date_key,
    day_name,
    day_of_week,
    fit_price,
    iso_week,
    is_weekend,
    month_name,
    parse_day,
)
from staylake.functions.parsing import MONEY_TYPE, PRICE_TYPE
from staylake.operators.numbering import dense_number
from staylake.plans import cleaning
from staylake.plans.cleaning import CLEANING_CTES_SQL, DAY_SQL
from staylake.schemas import DIM_LISTING, DIM_LOCATION, DIM_ROOM_TYPE, RAW_SCHEMAS
from staylake.session import new_run_dir, work_dir
from staylake.sources.raw import RawTables

LOCATION_COLUMNS = (
    "neighbourhood_cleansed", "neighbourhood_group_cleansed", "city", "state",
    "zipcode", "country", "latitude", "longitude",
)
# Order in which location keys are assigned: by area first.
LOCATION_ORDER = (
    "neighbourhood_group_cleansed", "neighbourhood_cleansed", "zipcode", "city",
    "state", "country", "latitude", "longitude",
)


def build_dim_date(clean_calendar: DataFrame) -> DataFrame:
    """One row per distinct valid night; attributes derived once per date."""
    d = F.col("date")
    dates = clean_calendar.select("date").where(d.isNotNull()).distinct()
    return dates.select(
        date_key(d).alias("date_id"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        iso_week(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"),
    )


def build_dim_room_type(clean_listings: DataFrame) -> DataFrame:
    """Distinct room types numbered 1, 2, 3, ... in code point order."""
    rooms = clean_listings.select("room_type").distinct()
    return dense_number(rooms, ["room_type"], ["room_type"], "room_type_id").select(*DIM_ROOM_TYPE.names)


def locate_listings(clean_listings: DataFrame) -> DataFrame:
    """Clean listings with ``location_id``: the dense rank of their eight location values.

    Numbering the listings directly gives ``dim_location`` (its distinct rows)
    and ``dim_listing``'s foreign key in one pass, with no eight-column join.
    Work is split by group, neighbourhood and zipcode.
    """
    return dense_number(clean_listings, LOCATION_ORDER, LOCATION_ORDER[:3], "location_id")


def build_dim_location(located: DataFrame, narrow: bool = True) -> DataFrame:
    """Distinct locations; coordinates rounded half up to 6 decimals unless ``narrow`` is off.

    Each location id stands for one set of unrounded values, so rounding never
    merges rows.  Values that do not fit the column type become NULL here and
    are reported by the column-type check, which reads the unnarrowed values.
    """
    cols = [F.col(c).try_cast("decimal(10,6)").alias(c) if narrow and c in ("latitude", "longitude")
            else F.col(c) for c in LOCATION_COLUMNS]
    return located.select("location_id", *cols).distinct().select(*DIM_LOCATION.names)


def build_review_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewed listing: counted reviews (non-NULL id) and first and last valid date."""
    d = parse_day("date")
    return (reviews.where(F.col("listing_id").isNotNull())
            .groupBy("listing_id")
            .agg(F.count("id").alias("actual_review_count"),
                 F.min(d).alias("first_review_date"),
                 F.max(d).alias("last_review_date")))


def listing_rows(located: DataFrame, dim_room_type: DataFrame, review_summary: DataFrame,
                 narrow: bool = True) -> DataFrame:
    """One row per listing: dim_listing's columns plus its room type and area names.

    The area names are the listing's own cleaned values, which are exactly the
    values its location key stands for, so no join back to dim_location is needed.
    Counts and measures are narrowed to the warehouse types (rounded half up);
    with ``narrow`` off they keep their cleaned types for the column-type check.
    """
    def fit(c: str, type_: str):
        return (F.col(c).try_cast(type_) if narrow else F.col(c)).alias(c)

    rooms = dim_room_type.select("room_type", "room_type_id")
    with_room = located.join(rooms, "room_type", "left")
    summary = review_summary.withColumnRenamed("listing_id", "id")
    joined = with_room.join(summary, "id", "left")
    return joined.select(
        F.col("id").alias("listing_id"),
        F.col("name").alias("listing_name"),
        "host_id", "host_name", "property_type", "room_type_id", "location_id",
        fit("accommodates", "smallint"),
        fit("bathrooms", "decimal(5,2)"),
        fit("bedrooms", "decimal(5,2)"),
        fit("beds", "decimal(5,2)"),
        "bed_type", fit("price", PRICE_TYPE), "minimum_nights", "maximum_nights", "number_of_reviews",
        F.coalesce(F.col("actual_review_count"), F.lit(0)).cast("int").alias("actual_review_count"),
        "first_review_date", "last_review_date",
        fit("review_scores_rating", "decimal(5,2)"),
        fit("reviews_per_month", "decimal(8,2)"),
        "room_type", "neighbourhood_cleansed", "neighbourhood_group_cleansed",
    )


def build_dim_listing(located: DataFrame, dim_room_type: DataFrame, review_summary: DataFrame,
                      narrow: bool = True) -> DataFrame:
    """One row per listing with its keys, cleaned attributes and review summary."""
    return listing_rows(located, dim_room_type, review_summary, narrow).select(*DIM_LISTING.names)


def build_fact_availability(clean_calendar: DataFrame, narrow: bool = True) -> DataFrame:
    """One row per calendar row: date key, flags, price and estimated revenue.

    The date key is derived from the date itself, so no join to ``dim_date`` is
    needed.  Revenue is booked_flag x price: booked only means "not open".
    """
    booked = booked_flag("available")
    return clean_calendar.select(
        "listing_id",
        date_key("date").alias("date_id"),
        available_flag("available").alias("available_flag"),
        booked.alias("booked_flag"),
        "price",
        (booked * F.col("price")).cast(PRICE_TYPE if narrow else MONEY_TYPE).alias("estimated_revenue"),
    )


def source_fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """(path, size, modification time) of every file of the raw tables, through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for table in RAW_SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


_BUILT: dict[tuple, Warehouse] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Warehouse:
    """All warehouse tables of one set of raw tables, built lazily on first use."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, reuse: bool = True) -> Warehouse:
        """The warehouse of the raw tables in ``source_dir``.

        A warehouse is built once and queried many times: with ``reuse``, the
        session keeps one per source folder, and its statistics and numbered
        dimensions are computed once.  The key includes every raw file's path,
        size and modification time, so changed inputs give a fresh build.
        """
        if not reuse:
            return cls(RawTables.read(spark, source_dir))
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), source_fingerprint(spark, source_dir))
        built = _BUILT.get(key)
        if built is None:
            built = _BUILT[key] = cls(RawTables.read(spark, source_dir))
        return built

    @cached_property
    def nights(self) -> DataFrame:
        """Parsed calendar nights, stored once: the median and every query on nights read these."""
        parsed = cleaning.parsed_nights(cleaning.priced_nights(self.raw.calendar, self.raw.listings))
        path = new_run_dir(parsed.sparkSession, "nights")
        parsed.write.parquet(path)
        return parsed.sparkSession.read.parquet(path)

    @cached_property
    def night_price_median(self) -> DataFrame:
        return cleaning.night_price_median_of(self.nights)

    @cached_property
    def median_price(self) -> Column:
        """The night median as a literal: one scalar, computed once and inlined into
        every plan that fills prices (as Spark ML's Imputer does with its statistics)."""
        value = self.night_price_median.first()["median_price"]
        return F.lit(value).cast("decimal(12,2)")

    @cached_property
    def column_medians(self) -> dict[str, Column]:
        row = cleaning.listing_column_medians(self.raw.listings).first()
        return {c: F.lit(row[f"{c}_median"]).cast("double") for c in cleaning.MEDIAN_FILLED}

    @cached_property
    def clean_calendar(self) -> DataFrame:
        return cleaning.clean_calendar_of(self.nights, self.median_price)

    @cached_property
    def unnarrowed_listings(self) -> DataFrame:
        return cleaning.clean_listings_of(self.raw.listings, self.median_price, self.column_medians)

    @cached_property
    def clean_listings(self) -> DataFrame:
        return self.unnarrowed_listings.withColumn("price", fit_price("price"))

    @cached_property
    def located_listings(self) -> DataFrame:
        # Listing-sized and reused by several tables: materialised once in the
        # shared checkpoint folder, which also cuts its lineage.
        return materialize(locate_listings(self.unnarrowed_listings))

    @cached_property
    def dim_date(self) -> DataFrame:
        # One row per distinct night, read by most queries: computed once.
        return materialize(build_dim_date(self.clean_calendar))

    @cached_property
    def dim_room_type(self) -> DataFrame:
        return materialize(build_dim_room_type(self.raw.listings.select(cleaning.filled_text("room_type"))))

    @cached_property
    def dim_location(self) -> DataFrame:
        return materialize(build_dim_location(self.located_listings))

    @cached_property
    def review_summary(self) -> DataFrame:
        return build_review_summary(self.raw.reviews)

    @cached_property
    def dim_listing(self) -> DataFrame:
        return self.listing_attributes.select(*DIM_LISTING.names)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact_availability(self.clean_calendar)

    def unnarrowed_tables(self) -> dict[str, DataFrame]:
        """The five tables with values as cleaned, before casts to the warehouse types."""
        tables = self.tables()
        tables["dim_location"] = build_dim_location(self.located_listings, narrow=False)
        tables["dim_listing"] = build_dim_listing(self.located_listings, self.dim_room_type,
                                                  self.review_summary, narrow=False)
        nights = cleaning.clean_calendar_of(self.nights, self.median_price, narrow=False)
        tables["fact_availability"] = build_fact_availability(nights, narrow=False)
        return tables

    def tables(self) -> dict[str, DataFrame]:
        """The five warehouse tables by name, dimensions first."""
        return {
            "dim_date": self.dim_date,
            "dim_room_type": self.dim_room_type,
            "dim_location": self.dim_location,
            "dim_listing": self.dim_listing,
            "fact_availability": self.fact,
        }

    @cached_property
    def listing_attributes(self) -> DataFrame:
        """dim_listing rows with their room type and area names (the values their keys stand for).

        Listing-sized and read by most queries: computed once.
        """
        return materialize(listing_rows(self.located_listings, self.dim_room_type, self.review_summary))

    @cached_property
    def star(self) -> DataFrame:
        return build_star_join(self)


def build_star_join(wh: Warehouse) -> DataFrame:
    """Each fact row with date, listing, room-type and location attributes (left joins)."""
    dates = wh.dim_date.select("date_id", "date", "year", "month", "month_name", "day_name")
    listing = wh.listing_attributes.select("listing_id", "listing_name", "room_type",
                                           "neighbourhood_cleansed", "neighbourhood_group_cleansed")
    joined = wh.fact.join(dates, "date_id", "left").join(listing, "listing_id", "left")
    return joined.select(
        "listing_id", "date_id", "date", "year", "month", "month_name", "day_name", "listing_name",
        "room_type", "neighbourhood_cleansed", "neighbourhood_group_cleansed",
        "available_flag", "booked_flag", "price", "estimated_revenue",
    )


def warehouse_query(fn: Callable[[Warehouse], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a function of a ``Warehouse`` into a job of ``(spark, source_dir)``.

    The original stays reachable as ``.over`` for callers holding a warehouse.
    """
    @functools.wraps(fn)
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(Warehouse.from_source(spark, source_dir))

    job.over = fn
    return job


@warehouse_query
def clean_listings(wh: Warehouse) -> DataFrame:
    """Cleaned listings: parsed price, every missing value filled; one row per listing."""
    return wh.clean_listings


@warehouse_query
def clean_calendar(wh: Warehouse) -> DataFrame:
    """Cleaned calendar: parsed dates and prices, filled prices and availability."""
    return wh.clean_calendar


@warehouse_query
def night_price_median(wh: Warehouse) -> DataFrame:
    """The single fallback price: exact median of night prices after the listing fill."""
    return wh.night_price_median


@warehouse_query
def dim_date(wh: Warehouse) -> DataFrame:
    """Date dimension: one row per distinct valid night with calendar attributes."""
    return wh.dim_date


@warehouse_query
def dim_room_type(wh: Warehouse) -> DataFrame:
    """Room-type dimension numbered in code point order."""
    return wh.dim_room_type


@warehouse_query
def dim_location(wh: Warehouse) -> DataFrame:
    """Location dimension: distinct eight-part addresses numbered by area."""
    return wh.dim_location


@warehouse_query
def review_summary(wh: Warehouse) -> DataFrame:
    """Per reviewed listing: counted reviews and first and last review dates."""
    return wh.review_summary


@warehouse_query
def dim_listing(wh: Warehouse) -> DataFrame:
    """Listing dimension with keys, cleaned attributes and review summary."""
    return wh.dim_listing


@warehouse_query
def fact_availability(wh: Warehouse) -> DataFrame:
    """Availability fact: one row per calendar row."""
    return wh.fact


@warehouse_query
def star_join(wh: Warehouse) -> DataFrame:
    """Wide nights: fact rows with their dimension attributes."""
    return wh.star


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the warehouse tables.

def _dec_sql(expr: str, type_: str) -> str:
    """Round a double half up on its shortest decimal text, as Spark's cast does."""
    return f"CAST(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,17)) AS {type_})"


WAREHOUSE_CTES_SQL = CLEANING_CTES_SQL + f""",
dim_date AS (
  SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date,
         CAST(year(date) AS SMALLINT) AS year, CAST(quarter(date) AS SMALLINT) AS quarter,
         CAST(month(date) AS SMALLINT) AS month, monthname(date) AS month_name,
         CAST(day(date) AS SMALLINT) AS day, CAST(isodow(date) AS SMALLINT) AS day_of_week,
         dayname(date) AS day_name, CAST(week(date) AS SMALLINT) AS week_of_year,
         CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS SMALLINT) AS is_weekend
  FROM (SELECT DISTINCT date FROM clean_calendar WHERE date IS NOT NULL)
),
dim_room_type AS (
  SELECT CAST(row_number() OVER (ORDER BY room_type) AS INTEGER) AS room_type_id, room_type
  FROM (SELECT DISTINCT room_type FROM clean_listings)
),
located AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY neighbourhood_group_cleansed, neighbourhood_cleansed, zipcode,
                                   city, state, country, latitude, longitude) AS INTEGER) AS location_id
  FROM clean_listings
),
dim_location AS (
  SELECT DISTINCT location_id, neighbourhood_cleansed, neighbourhood_group_cleansed, city, state, zipcode,
         country, {_dec_sql('latitude', 'DECIMAL(10,6)')} AS latitude,
         {_dec_sql('longitude', 'DECIMAL(10,6)')} AS longitude
  FROM located
),
review_summary AS (
  SELECT listing_id, count(id) AS actual_review_count, min(d) AS first_review_date, max(d) AS last_review_date
  FROM (SELECT listing_id, id, {DAY_SQL.format('date')} AS d FROM reviews WHERE listing_id IS NOT NULL)
  GROUP BY listing_id
),
dim_listing AS (
  SELECT l.id AS listing_id, l.name AS listing_name, l.host_id, l.host_name, l.property_type,
         r.room_type_id, l.location_id, CAST(l.accommodates AS SMALLINT) AS accommodates,
         {_dec_sql('l.bathrooms', 'DECIMAL(5,2)')} AS bathrooms,
         {_dec_sql('l.bedrooms', 'DECIMAL(5,2)')} AS bedrooms,
         {_dec_sql('l.beds', 'DECIMAL(5,2)')} AS beds,
         l.bed_type, l.price, l.minimum_nights, l.maximum_nights, l.number_of_reviews,
         CAST(coalesce(s.actual_review_count, 0) AS INTEGER) AS actual_review_count,
         s.first_review_date, s.last_review_date,
         {_dec_sql('l.review_scores_rating', 'DECIMAL(5,2)')} AS review_scores_rating,
         {_dec_sql('l.reviews_per_month', 'DECIMAL(8,2)')} AS reviews_per_month
  FROM located l
  LEFT JOIN dim_room_type r ON r.room_type = l.room_type
  LEFT JOIN review_summary s ON s.listing_id = l.id
),
fact_availability AS (
  SELECT listing_id, CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id,
         CAST(CASE WHEN available = 't' THEN 1 ELSE 0 END AS SMALLINT) AS available_flag,
         CAST(CASE WHEN available = 'f' THEN 1 ELSE 0 END AS SMALLINT) AS booked_flag,
         price,
         CAST(CASE WHEN available = 'f' THEN 1 ELSE 0 END * price AS DECIMAL(12,2)) AS estimated_revenue
  FROM clean_calendar
),
listing_attributes AS (
  SELECT l.*, r.room_type, o.neighbourhood_cleansed, o.neighbourhood_group_cleansed
  FROM dim_listing l
  LEFT JOIN dim_room_type r ON r.room_type_id = l.room_type_id
  LEFT JOIN dim_location o ON o.location_id = l.location_id
),
star AS (
  SELECT f.listing_id, f.date_id, d.date, d.year, d.month, d.month_name, d.day_name, a.listing_name,
         a.room_type, a.neighbourhood_cleansed, a.neighbourhood_group_cleansed,
         f.available_flag, f.booked_flag, f.price, f.estimated_revenue
  FROM fact_availability f
  LEFT JOIN dim_date d ON d.date_id = f.date_id
  LEFT JOIN listing_attributes a ON a.listing_id = f.listing_id
)"""


def _over(table: str) -> str:
    return f"WITH {WAREHOUSE_CTES_SQL}\nSELECT * FROM {table}"


DIM_DATE_SQL = _over("dim_date")
DIM_ROOM_TYPE_SQL = _over("dim_room_type")
DIM_LOCATION_SQL = _over("dim_location")
REVIEW_SUMMARY_SQL = _over("review_summary")
DIM_LISTING_SQL = _over("dim_listing")
FACT_AVAILABILITY_SQL = _over("fact_availability")
STAR_JOIN_SQL = _over("star")
