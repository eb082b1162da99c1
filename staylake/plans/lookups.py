"""Find single dates, listings, room types and locations without reading the whole warehouse.

The fact is stored by month, its rows in the order of listings.  A date so opens one month's
folder, and a listing only those row groups whose range of ids and Bloom filter may hold it.
The listing dimension is stored in the order of room types and locations; what it finds is then
looked up in the fact like single listings, or joined with it if it is much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans.jobs import FACT_ORDER, fact_month
from staylake.plans.measures import night_totals, revenue
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse
from staylake.session import new_run_dir
from staylake.sources.months import write_months

ROW_GROUP_BYTES = 16 << 20
#: Up to so many listings are looked up by a pushed-down list of their ids; more are joined.
MAX_LISTED = 500


def _indexed(column: str, row_group_bytes: int) -> dict[str, str]:
    return {f"parquet.bloom.filter.enabled#{column}": "true", "parquet.block.size": str(row_group_bytes)}


def write_for_lookups(wh: Warehouse, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store the fact, the listings and the room types so that single ones are found fast."""
    write_months(wh.fact.withColumn("year_month", fact_month()), f"{path}/fact_availability", FACT_ORDER,
                 _indexed("listing_id", row_group_bytes))
    order = ["room_type_id", "location_id", "listing_id"]
    wh.dim_listing.repartitionByRange(*order).sortWithinPartitions(*order).write.options(
        **_indexed("location_id", row_group_bytes)).parquet(f"{path}/dim_listing")
    wh.dim_room_type.write.parquet(f"{path}/dim_room_type")


def nights_on(spark: SparkSession, path: str, date_id: int) -> DataFrame:
    """Fact rows of one date, read from its month alone."""
    month = f"{date_id // 10000:04d}-{date_id // 100 % 100:02d}"
    return spark.read.parquet(f"{path}/fact_availability").where((F.col("year_month") == month) & (F.col("date_id") == date_id))


def nights_of(spark: SparkSession, path: str, listings: DataFrame) -> DataFrame:
    """Fact rows of the given ``listing_id`` values."""
    fact = spark.read.parquet(f"{path}/fact_availability")
    ids = [r["listing_id"] for r in listings.select("listing_id").limit(MAX_LISTED + 1).collect()]
    return fact.where(F.col("listing_id").isin(ids)) if len(ids) <= MAX_LISTED else \
        fact.join(listings.select("listing_id"), "listing_id", "left_semi")


def listings_of_room_type(spark: SparkSession, path: str, room_type: str) -> DataFrame:
    found = spark.read.parquet(f"{path}/dim_room_type").where(F.col("room_type") == room_type).collect()
    return spark.read.parquet(f"{path}/dim_listing").where(F.col("room_type_id").isin([r["room_type_id"] for r in found]))


def listings_at(spark: SparkSession, path: str, location_id: int) -> DataFrame:
    return spark.read.parquet(f"{path}/dim_listing").where(F.col("location_id") == location_id)


def look_up(spark: SparkSession, path: str, date_id: int, listing_id: int, room_type: str, location_id: int) -> DataFrame:
    """Nights, booked nights and revenue of each listing that each of the four lookups finds."""
    one = spark.createDataFrame([(listing_id,)], "listing_id bigint")
    found = {"date": night_totals(nights_on(spark, path, date_id), ["listing_id"]),
             "listing": night_totals(nights_of(spark, path, one), ["listing_id"])}
    for lookup, listings in (("room_type", listings_of_room_type(spark, path, room_type)),
                             ("location", listings_at(spark, path, location_id))):
        nights = night_totals(nights_of(spark, path, listings), ["listing_id"])
        found[lookup] = listings.select("listing_id").join(nights, "listing_id", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return reduce(DataFrame.unionByName, [df.select(
        F.lit(lookup).alias("lookup"), "listing_id", count("nights"), count("booked_nights"), revenue())
        for lookup, df in found.items()])


# What the registered job looks up.
DATE_ID, LISTING_ID, ROOM_TYPE, LOCATION_ID = 20160704, 10000019, "Shared room", 1


def warehouse_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the warehouse for lookups, then find a date, a listing, a room type and a location."""
    path = new_run_dir(spark, "lookups")
    write_for_lookups(Warehouse.from_source(spark, source_dir), path)
    return look_up(spark, path, DATE_ID, LISTING_ID, ROOM_TYPE, LOCATION_ID)


WAREHOUSE_LOOKUPS_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
n AS (SELECT listing_id, count(*) AS nights, sum(booked_flag) AS booked, sum(estimated_revenue) AS revenue,
             date_id = {DATE_ID} AS on_date FROM fact_availability GROUP BY listing_id, date_id = {DATE_ID}),
f AS (
  SELECT 'date' AS lookup, listing_id, nights, booked, revenue FROM n WHERE on_date
  UNION ALL SELECT 'listing', listing_id, nights, booked, revenue FROM n WHERE listing_id = {LISTING_ID}
  UNION ALL SELECT 'room_type', listing_id, nights, booked, revenue FROM listing_attributes LEFT JOIN n USING (listing_id)
            WHERE room_type = '{ROOM_TYPE}'
  UNION ALL SELECT 'location', listing_id, nights, booked, revenue FROM dim_listing LEFT JOIN n USING (listing_id)
            WHERE location_id = {LOCATION_ID}
)
SELECT lookup, listing_id, CAST(coalesce(sum(nights), 0) AS BIGINT) AS nights,
       CAST(coalesce(sum(booked), 0) AS BIGINT) AS booked_nights, CAST(sum(revenue) AS DECIMAL(22,2)) AS estimated_revenue
FROM f GROUP BY 1, 2"""
