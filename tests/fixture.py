"""A four-listing, seven-night, five-review warehouse that separates the right
fill order and filter direction from plausible wrong ones."""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylake.plans.warehouse import Warehouse
from staylake.schemas import raw_schema
from staylake.sources.raw import RawTables

LISTINGS = [
    dict(id=1, room_type="Entire home/apt", price="$1,200.00", bathrooms=1.0, review_scores_rating=90.0,
         neighbourhood_group_cleansed="Downtown", neighbourhood_cleansed="Belltown", zipcode="98121",
         latitude=47.61, longitude=-122.35),
    dict(id=2, room_type="Private room", price="$50.00", bathrooms=2.0, review_scores_rating=None,
         neighbourhood_group_cleansed="Downtown", neighbourhood_cleansed="Belltown", zipcode="98121",
         latitude=47.61, longitude=-122.35),
    dict(id=3, review_scores_rating=80.0),
    dict(id=4, room_type="Private room", price="$70.00", review_scores_rating=100.0,
         neighbourhood_group_cleansed="Ballard", neighbourhood_cleansed="Adams", zipcode="98107",
         latitude=47.67, longitude=-122.39),
]

CALENDAR = [
    (1, "2016-12-31", "t", "$100.00"),
    (1, "2017-01-01", "f", None),
    (1, "2017-01-02", None, "ask"),
    (2, "2016-12-31", "f", "$40.00"),
    (2, "2017-01-01", "t", "$60.00"),
    (2, "2017-01-02", "t", "$61.00"),
    (3, "2016-12-31", "f", None),
]

# (id, listing_id, date)
REVIEWS = [(10, 1, "2015-05-01"), (11, 1, "not-a-date"), (None, 1, "2015-07-01"),
           (12, 2, "2014-01-01"), (13, 99, "2015-01-01")]


def raw_tables(spark: SparkSession, listings=None, calendar=None, reviews=None) -> RawTables:
    lschema = raw_schema("listings")
    rows = [tuple(row.get(f.name) for f in lschema.fields) for row in (listings or LISTINGS)]
    rev = [(lid, rid, d, 1000 + i, "Guest", "fine") for i, (rid, lid, d) in enumerate(reviews or REVIEWS)]
    return RawTables(
        listings=spark.createDataFrame(rows, lschema),
        calendar=spark.createDataFrame(calendar or CALENDAR, raw_schema("calendar")),
        reviews=spark.createDataFrame(rev, raw_schema("reviews")),
    )


def warehouse(spark: SparkSession, **kw) -> Warehouse:
    return Warehouse(raw_tables(spark, **kw))
