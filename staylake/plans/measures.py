"""Measures over the warehouse and the headline KPI queries.

Measures have a home table.  Listing counts, advertised prices, review scores
and counted reviews live on ``dim_listing``; nights, rates, night prices and
revenue live on the fact.  Filters on room type and area reach both, date
filters reach only the fact.  So each home table is aggregated on its own and
the results are joined; the fact is always reduced (to one row per listing or per
date) before it meets a dimension, which keeps joins at dimension size.

Ratios are recomputed from sums at every level and are NULL over no rows.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import join_null_safe
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse, warehouse_query
from staylake.schemas import DIM_LISTING

REVENUE_TYPE = "decimal(22,2)"

# Additive night totals: every fact measure is derived from these sums.
NIGHT_TOTAL_COLUMNS = ("nights", "booked_nights", "available_nights", "price_sum", "price_count", "revenue")


def night_totals(fact: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Fact rows reduced to additive totals per group (map-side partial aggregation)."""
    aggs = [
        F.count(F.lit(1)).alias("nights"),
        F.sum("booked_flag").alias("booked_nights"),
        F.sum("available_flag").alias("available_nights"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
        F.sum("estimated_revenue").alias("revenue"),
    ]
    return fact.groupBy(*by).agg(*aggs) if by else fact.agg(*aggs)


def regroup_totals() -> list[Column]:
    """Aggregations that add already-reduced night totals further up."""
    return [F.sum(c).alias(c) for c in NIGHT_TOTAL_COLUMNS]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL for a NULL or zero denominator."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def exact_mean(c: str) -> Column:
    """Mean of a decimal column as its exact sum over its count, as a double."""
    return safe_ratio(F.sum(c), F.count(c))


def avg_daily_price() -> Column:
    return safe_ratio(F.col("price_sum"), F.col("price_count")).alias("avg_daily_price")


def booking_rate() -> Column:
    return safe_ratio(F.col("booked_nights"), F.col("nights")).alias("booking_rate")


def availability_rate() -> Column:
    return safe_ratio(F.col("available_nights"), F.col("nights")).alias("availability_rate")


def revenue(name: str = "estimated_revenue") -> Column:
    return F.col("revenue").cast(REVENUE_TYPE).alias(name)


def listing_nights(wh: Warehouse, keep_unknown: bool = True) -> DataFrame:
    """Listing attributes beside each listing's night totals, at listing grain.

    ``_listing`` is 1 on dim_listing rows.  With ``keep_unknown``, nights of
    listing ids absent from dim_listing appear as rows with NULL attributes.
    """
    attrs = wh.listing_attributes.withColumn("_listing", F.lit(1))
    per_listing = night_totals(wh.fact, ["listing_id"])
    return attrs.join(per_listing, "listing_id", "full" if keep_unknown else "left")


def listing_count() -> Column:
    return F.count("_listing").alias("listing_count")


def date_nights(wh: Warehouse) -> DataFrame:
    """Night totals per valid date with the date's attributes (one row per dim_date date with nights)."""
    per_date = night_totals(wh.fact.where(F.col("date_id").isNotNull()), ["date_id"])
    return wh.dim_date.join(per_date, "date_id", "inner")


# ---------------------------------------------------------------- headline KPIs

@warehouse_query
def overview_kpis(wh: Warehouse) -> DataFrame:
    """Headline cards over the whole warehouse: listings, price, rates and revenue."""
    listings = wh.dim_listing.agg(F.count(F.lit(1)).alias("listing_count"))
    nights = night_totals(wh.fact)
    return listings.crossJoin(nights).select(
        "listing_count", avg_daily_price(), booking_rate(), availability_rate(), revenue())


@warehouse_query
def listing_kpis(wh: Warehouse) -> DataFrame:
    """Listing-side headline measures and revenue per listing."""
    listings = wh.dim_listing.agg(
        F.count(F.lit(1)).alias("listing_count"),
        exact_mean("price").alias("avg_listing_price"),
        exact_mean("review_scores_rating").alias("avg_review_score"),
        F.sum("actual_review_count").cast("bigint").alias("total_reviews"),
    )
    total = wh.fact.agg(F.sum("estimated_revenue").alias("revenue"))
    return listings.crossJoin(total).select(
        "listing_count", "avg_listing_price", "avg_review_score", "total_reviews",
        safe_ratio(F.col("revenue"), F.col("listing_count")).alias("revenue_per_listing"))


@dataclass(frozen=True)
class Slicers:
    """Optional dashboard filters: any listed value within one, and all of them together."""

    month_names: Sequence[str] | None = None
    room_types: Sequence[str] | None = None
    neighbourhood_groups: Sequence[str] | None = None


def in_scope(wh: Warehouse, slicers: Slicers) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(listings, dates, nights) that the slicers leave in.

    Room-type and group slicers reach listings and nights; a month slicer reaches
    only nights, so it never changes a listing count.  Dimension filters are
    applied to the small dimensions and reach the fact through semi joins.
    """
    listings, dates, fact = wh.listing_attributes, wh.dim_date, wh.fact
    if slicers.room_types is not None:
        listings = listings.where(F.col("room_type").isin(list(slicers.room_types)))
    if slicers.neighbourhood_groups is not None:
        listings = listings.where(F.col("neighbourhood_group_cleansed").isin(list(slicers.neighbourhood_groups)))
    if slicers.room_types is not None or slicers.neighbourhood_groups is not None:
        fact = fact.join(listings.select("listing_id"), "listing_id", "left_semi")
    if slicers.month_names is not None:
        dates = dates.where(F.col("month_name").isin(list(slicers.month_names)))
        fact = fact.join(dates.select("date_id"), "date_id", "left_semi")
    return listings, dates, fact


def sliced(wh: Warehouse, slicers: Slicers) -> Warehouse:
    """``wh`` as the slicers leave it: reports on the warehouse tables run on it with ``.over``.

    Listings, dates and nights are those of :func:`in_scope`; room types and locations are
    those of listings in scope.  Measures to date need :func:`revenue_to_date` instead, since
    a month slicer must not take earlier months out of their sums.
    """
    listings, dates, fact = in_scope(wh, slicers)
    view = copy.copy(wh)
    # These take the place of the tables that a warehouse otherwise builds on first use.
    vars(view).update(
        listing_attributes=listings, dim_listing=listings.select(*DIM_LISTING.names), dim_date=dates, fact=fact,
        dim_room_type=wh.dim_room_type.join(listings.select("room_type_id"), "room_type_id", "left_semi"),
        dim_location=wh.dim_location.join(listings.select("location_id"), "location_id", "left_semi"))
    return view


def sliced_kpis_of(wh: Warehouse, **slicers: Sequence[str] | None) -> DataFrame:
    """Headline measures under the given :class:`Slicers`."""
    return measures_by(wh, [], Slicers(**slicers))


def measures_by(wh: Warehouse, group_by: Sequence[str], slicers: Slicers = Slicers()) -> DataFrame:
    """Headline measures by any listing or date attributes, under slicers.

    Groups are those that listings or dates in scope have, with or without nights.
    Nights of unknown listings count unless a listing attribute is asked for, and
    undated nights unless a date attribute is.
    """
    listings, dates, fact = in_scope(wh, slicers)
    of_date = [c for c in group_by if c in dates.columns]
    of_listing = [c for c in group_by if c not in of_date]
    keys = [k for k, used in (("listing_id", of_listing), ("date_id", of_date)) if used]
    nights = night_totals(fact, keys)
    if of_listing:
        nights = nights.join(listings.select("listing_id", *of_listing), "listing_id")
    if of_date:
        nights = nights.join(dates.select("date_id", *of_date), "date_id")
    if group_by:
        nights = nights.groupBy(*group_by).agg(*regroup_totals())
    groups = listings.groupBy(*of_listing).agg(F.count(F.lit(1)).alias("listing_count"))
    if of_date:  # at most one row per date beside the listing groups
        groups = groups.crossJoin(F.broadcast(dates.select(*of_date).distinct()))
    return join_null_safe(groups, nights, list(group_by), "left").select(
        *group_by, "listing_count", avg_daily_price(), booking_rate(), availability_rate(), revenue())


#: Dashboard selections, and the groupings shown for each as (parent, value) attributes.
DASHBOARD_SELECTIONS = {
    "all": Slicers(),
    "summer": Slicers(month_names=("June", "July", "August")),
    "summer_private": Slicers(month_names=("June", "July", "August"), room_types=("Private room",)),
}
DASHBOARD_GROUPINGS = {
    "room_type": (None, "room_type"),
    "group": (None, "neighbourhood_group_cleansed"),
    "month": (None, "month_name"),
    "neighbourhood": ("neighbourhood_group_cleansed", "neighbourhood_cleansed"),
    "weekday": ("month_name", "day_name"),
}


@warehouse_query
def sliced_dashboard(wh: Warehouse) -> DataFrame:
    """The dashboard pages' figures for each selection of slicers."""
    pages = []
    for selection, slicers in DASHBOARD_SELECTIONS.items():
        for grouping, (parent, value) in DASHBOARD_GROUPINGS.items():
            page = measures_by(wh, [c for c in (parent, value) if c], slicers)
            pages.append(page.select(
                F.lit(selection).alias("selection"), F.lit(grouping).alias("grouping"),
                (F.col(parent) if parent else F.lit(None).cast("string")).alias("parent"), F.col(value).alias("value"),
                "listing_count", "avg_daily_price", "booking_rate", "availability_rate", "estimated_revenue"))
    return reduce(DataFrame.unionByName, pages)


def revenue_to_date(wh: Warehouse, slicers: Slicers = Slicers()) -> DataFrame:
    """Revenue of each date, and since the first day of its month, quarter and year.

    Room types and groups choose the nights that are summed.  Months only choose the dates
    that are shown, so a June total to date still holds January to May.
    """
    _, _, fact = in_scope(wh, replace(slicers, month_names=None))
    daily = fact.where("date_id is not null").groupBy("date_id").agg(F.sum("estimated_revenue").alias("_day"))
    dates = wh.dim_date.join(daily, "date_id", "left")

    def since(*period: str) -> Column:
        return F.sum("_day").over(Window.partitionBy(*period).orderBy("date")).cast(REVENUE_TYPE)

    totals = dates.select("date", "month_name", F.col("_day").cast(REVENUE_TYPE).alias("daily_revenue"),
                          since("year", "month").alias("mtd_revenue"), since("year", "quarter").alias("qtd_revenue"),
                          since("year").alias("ytd_revenue"))
    if slicers.month_names is not None:
        totals = totals.where(F.col("month_name").isin(list(slicers.month_names)))
    return totals.drop("month_name")


@warehouse_query
def sliced_running_totals(wh: Warehouse) -> DataFrame:
    """Revenue to date for each selection of slicers."""
    return reduce(DataFrame.unionByName, [revenue_to_date(wh, slicers).select(F.lit(name).alias("selection"), "*")
                                          for name, slicers in DASHBOARD_SELECTIONS.items()])


@warehouse_query
def sliced_kpis(wh: Warehouse) -> DataFrame:
    """Headline measures with no slicer set; see ``sliced_kpis_of`` for slicers."""
    return sliced_kpis_of(wh)


@warehouse_query
def revenue_per_listing(wh: Warehouse) -> DataFrame:
    """Revenue over listing count per room type, listings without nights counted."""
    per = listing_nights(wh, keep_unknown=False)
    grouped = per.groupBy("room_type").agg(listing_count(), F.sum("revenue").alias("revenue"))
    rooms = wh.dim_room_type.select("room_type")
    out = rooms.join(grouped, "room_type", "left")
    return out.select(
        "room_type",
        F.coalesce(F.col("listing_count"), F.lit(0)).cast("bigint").alias("listing_count"),
        revenue(),
        safe_ratio(F.col("revenue"), F.col("listing_count")).alias("revenue_per_listing"))


# ---------------------------------------------------------------- period to date

def room_type_daily_revenue(wh: Warehouse) -> DataFrame:
    """Every (room type group, dim_date date) with that day's revenue (NULL if no nights).

    Groups are the dim_room_type members plus a NULL group for nights of unknown
    listings.  The fact is reduced to room type and date before densifying, so
    the dense grid is groups x dates, never fact-sized.
    """
    rooms = wh.dim_listing.select("listing_id", "room_type_id").join(wh.dim_room_type, "room_type_id")
    dated = wh.fact.where(F.col("date_id").isNotNull()).select("listing_id", "date_id", "estimated_revenue")
    daily = (dated.join(rooms.select("listing_id", "room_type"), "listing_id", "left")
             .groupBy("room_type", "date_id").agg(F.sum("estimated_revenue").alias("daily_revenue")))
    groups = wh.dim_room_type.select("room_type").unionByName(
        daily.where(F.col("room_type").isNull()).select("room_type").distinct())
    grid = groups.crossJoin(wh.dim_date.select("date_id", "date", "year", "quarter", "month"))
    return join_null_safe(grid, daily, ["room_type", "date_id"], "left")


def _period_to_date(wh: Warehouse, period: Sequence[str], out: str) -> DataFrame:
    daily = room_type_daily_revenue(wh)
    w = (Window.partitionBy("room_type", *period).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "room_type", "date", "date_id", "year", "month",
        F.col("daily_revenue").cast(REVENUE_TYPE).alias("daily_revenue"),
        F.sum("daily_revenue").over(w).cast(REVENUE_TYPE).alias(out))


@warehouse_query
def revenue_ytd(wh: Warehouse) -> DataFrame:
    """Year-to-date revenue per room type for every date, carried over days without nights."""
    return _period_to_date(wh, ["year"], "ytd_revenue").select("room_type", "date", "daily_revenue", "ytd_revenue")


@warehouse_query
def revenue_qtd(wh: Warehouse) -> DataFrame:
    """Quarter-to-date revenue per room type for every date."""
    daily = room_type_daily_revenue(wh)
    w = (Window.partitionBy("room_type", "year", "quarter").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("room_type", "date",
                        F.col("daily_revenue").cast(REVENUE_TYPE).alias("daily_revenue"),
                        F.sum("daily_revenue").over(w).cast(REVENUE_TYPE).alias("qtd_revenue"))


@warehouse_query
def revenue_mtd(wh: Warehouse) -> DataFrame:
    """Month-to-date revenue per room type for every date, flagging each month's last date."""
    pt = _period_to_date(wh, ["year", "month"], "mtd_revenue")
    last = F.max("date").over(Window.partitionBy("room_type", "year", "month"))
    return pt.select("room_type", "date", "daily_revenue", "mtd_revenue",
                     (F.col("date") == last).alias("is_month_end"))


# ---------------------------------------------------------------- reference SQL

OVERVIEW_KPIS_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT (SELECT count(*) FROM dim_listing) AS listing_count,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_daily_price,
       CAST(sum(booked_flag) AS DOUBLE) / nullif(count(*), 0) AS booking_rate,
       CAST(sum(available_flag) AS DOUBLE) / nullif(count(*), 0) AS availability_rate,
       CAST(sum(estimated_revenue) AS DECIMAL(22,2)) AS estimated_revenue
FROM fact_availability"""

LISTING_KPIS_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT count(*) AS listing_count,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_listing_price,
       CAST(sum(review_scores_rating) AS DOUBLE) / nullif(count(review_scores_rating), 0) AS avg_review_score,
       CAST(sum(actual_review_count) AS BIGINT) AS total_reviews,
       CAST((SELECT sum(estimated_revenue) FROM fact_availability) AS DOUBLE) / nullif(count(*), 0)
         AS revenue_per_listing
FROM dim_listing"""

SLICED_KPIS_SQL = OVERVIEW_KPIS_SQL

REVENUE_PER_LISTING_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
lc AS (SELECT room_type, count(*) AS n FROM listing_attributes GROUP BY 1),
rv AS (SELECT a.room_type, sum(f.estimated_revenue) AS rev
       FROM fact_availability f JOIN listing_attributes a ON a.listing_id = f.listing_id GROUP BY 1)
SELECT r.room_type, CAST(coalesce(lc.n, 0) AS BIGINT) AS listing_count,
       CAST(rv.rev AS DECIMAL(22,2)) AS estimated_revenue,
       CAST(rv.rev AS DOUBLE) / nullif(lc.n, 0) AS revenue_per_listing
FROM dim_room_type r LEFT JOIN lc USING (room_type) LEFT JOIN rv USING (room_type)"""

_DAILY_ROOM_REVENUE_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
daily AS (
  SELECT a.room_type, f.date_id, sum(f.estimated_revenue) AS daily_revenue
  FROM fact_availability f LEFT JOIN listing_attributes a ON a.listing_id = f.listing_id
  WHERE f.date_id IS NOT NULL GROUP BY 1, 2
),
groups AS (SELECT room_type FROM dim_room_type UNION SELECT room_type FROM daily WHERE room_type IS NULL),
grid AS (
  SELECT g.room_type, d.date_id, d.date, d.year, d.quarter, d.month, x.daily_revenue
  FROM groups g CROSS JOIN dim_date d
  LEFT JOIN daily x ON x.room_type IS NOT DISTINCT FROM g.room_type AND x.date_id = d.date_id
)"""

REVENUE_YTD_SQL = _DAILY_ROOM_REVENUE_SQL + """
SELECT room_type, date, CAST(daily_revenue AS DECIMAL(22,2)) AS daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY room_type, year ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS ytd_revenue
FROM grid"""

REVENUE_QTD_SQL = _DAILY_ROOM_REVENUE_SQL + """
SELECT room_type, date, CAST(daily_revenue AS DECIMAL(22,2)) AS daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY room_type, year, quarter ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS qtd_revenue
FROM grid"""

REVENUE_MTD_SQL = _DAILY_ROOM_REVENUE_SQL + """
SELECT room_type, date, CAST(daily_revenue AS DECIMAL(22,2)) AS daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY room_type, year, month ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS mtd_revenue,
       date = max(date) OVER (PARTITION BY room_type, year, month) AS is_month_end
FROM grid"""


# The dashboard selections: which room types' nights count, and which months are shown.
_SELECTIONS_SQL = """(VALUES ('all', NULL, NULL), ('summer', ['June', 'July', 'August'], NULL),
  ('summer_private', ['June', 'July', 'August'], 'Private room')) AS s(selection, months, room)"""

SLICED_RUNNING_TOTALS_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
daily AS (
  SELECT s.selection, s.months, d.date, d.month_name, d.year, d.quarter, d.month, n.revenue
  FROM {_SELECTIONS_SQL} CROSS JOIN dim_date d
  LEFT JOIN (SELECT s.selection, f.date_id, sum(f.estimated_revenue) AS revenue
             FROM {_SELECTIONS_SQL} CROSS JOIN fact_availability f LEFT JOIN listing_attributes a USING (listing_id)
             WHERE s.room IS NULL OR a.room_type = s.room GROUP BY 1, 2) n
    ON n.selection = s.selection AND n.date_id = d.date_id
)
SELECT selection, date, daily_revenue, mtd_revenue, qtd_revenue, ytd_revenue
FROM (SELECT selection, date, months, month_name, CAST(revenue AS DECIMAL(22,2)) AS daily_revenue,
             CAST(sum(revenue) OVER (PARTITION BY selection, year, month ORDER BY date) AS DECIMAL(22,2)) AS mtd_revenue,
             CAST(sum(revenue) OVER (PARTITION BY selection, year, quarter ORDER BY date) AS DECIMAL(22,2)) AS qtd_revenue,
             CAST(sum(revenue) OVER (PARTITION BY selection, year ORDER BY date) AS DECIMAL(22,2)) AS ytd_revenue
      FROM daily)
WHERE months IS NULL OR list_contains(months, month_name)"""
