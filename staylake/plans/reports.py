"""Dashboard and business queries: the result tables behind the report visuals.

Every query reduces the fact first (per listing, per date or per listing-year)
and only then joins the dimension-sized results, so no fact-sized join happens
after the cleaning step.  Ranks over small dimension-level results use plain
windows; ranks over listing- or host-level results use ``rank_desc``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.ranking import rank_desc
from staylake.plans.measures import (
    DASHBOARD_SELECTIONS,
    availability_rate,
    avg_daily_price,
    booking_rate,
    date_nights,
    exact_mean,
    listing_count,
    listing_nights,
    night_totals,
    regroup_totals,
    revenue,
    safe_ratio,
    sliced,
)
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse, warehouse_query

GROUP = "neighbourhood_group_cleansed"
MONTH_COLUMNS = ("january", "february", "march", "april", "may", "june", "july",
                 "august", "september", "october", "november", "december")


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _rank_small(col: str, out: str):
    """RANK by ``col`` descending over a small dimension-level result; NULL stays NULL."""
    w = Window.orderBy(F.col(col).desc_nulls_last())
    return F.when(F.col(col).isNotNull(), F.rank().over(w)).cast("int").alias(out)


def _by_group(wh: Warehouse, keys: list[str], keep_unknown: bool) -> DataFrame:
    return listing_nights(wh, keep_unknown).groupBy(*keys).agg(listing_count(), *regroup_totals())


# ---------------------------------------------------------------- by area

@warehouse_query
def revenue_by_area(wh: Warehouse) -> DataFrame:
    """Estimated revenue per neighbourhood group with the listings, nights and bookings behind it.

    Nights of listing ids missing from the listing dimension form one extra row
    with a NULL group, so the revenue column adds up to the fact's total.
    """
    g = _by_group(wh, [GROUP], keep_unknown=True)
    return g.select(GROUP, F.col("listing_count").cast("bigint"), _zero("nights"), _zero("booked_nights"), revenue())


@warehouse_query
def price_by_area(wh: Warehouse) -> DataFrame:
    """Average daily price per neighbourhood group (unknown listings' nights as a NULL group)."""
    return _by_group(wh, [GROUP], keep_unknown=True).select(GROUP, avg_daily_price())


@warehouse_query
def booking_rate_by_area(wh: Warehouse) -> DataFrame:
    """Estimated occupancy per neighbourhood group (unknown listings' nights as a NULL group)."""
    return _by_group(wh, [GROUP], keep_unknown=True).select(GROUP, _zero("nights"), booking_rate())


@warehouse_query
def area_leaderboard(wh: Warehouse) -> DataFrame:
    """Neighbourhood groups ranked on average price, booked nights and revenue."""
    g = _by_group(wh, [GROUP], keep_unknown=False).select(
        GROUP, "listing_count", avg_daily_price(), _zero("booked_nights"), booking_rate(), revenue())
    return g.select("*", _rank_small("avg_daily_price", "price_rank"),
                    _rank_small("booked_nights", "booked_rank"),
                    _rank_small("estimated_revenue", "revenue_rank"))


@warehouse_query
def area_matrix(wh: Warehouse) -> DataFrame:
    """Group over neighbourhood matrix with group subtotals and a grand total.

    A rollup over listing-level totals: every level is recomputed from sums.
    """
    per = listing_nights(wh, keep_unknown=False)
    r = per.rollup(GROUP, "neighbourhood_cleansed").agg(
        listing_count(), *regroup_totals(), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "neighbourhood").when(F.col("_gid") == 1, "group")
             .otherwise("total"))
    return r.select(level.alias("level"), GROUP, "neighbourhood_cleansed",
                    F.col("listing_count").cast("bigint"), avg_daily_price(), booking_rate(), revenue())


@warehouse_query
def top_neighbourhoods_by_price(wh: Warehouse) -> DataFrame:
    """The ten dearest neighbourhoods by average daily price, ties at the boundary kept."""
    g = (_by_group(wh, ["neighbourhood_cleansed"], keep_unknown=False)
         .select("neighbourhood_cleansed", avg_daily_price())
         .where(F.col("avg_daily_price").isNotNull()))
    ranked = g.select("*", _rank_small("avg_daily_price", "price_rank"))
    return ranked.where(F.col("price_rank") <= 10)


@warehouse_query
def listing_map(wh: Warehouse) -> DataFrame:
    """Map points: listings, average price, booking rate and revenue per stored coordinate."""
    coords = wh.dim_location.select("location_id", "latitude", "longitude")
    per = (listing_nights(wh, keep_unknown=False).drop("latitude", "longitude")
           .join(coords, "location_id"))
    g = per.groupBy("latitude", "longitude").agg(listing_count(), *regroup_totals())
    return g.select("latitude", "longitude", F.col("listing_count").cast("bigint"),
                    avg_daily_price(), booking_rate(), revenue())


def _leaders(wh: Warehouse) -> list[DataFrame]:
    """(chart, item, place, figure) of the dashboard's top charts and area rankings."""
    areas = area_leaderboard.over(wh)
    charts = [("neighbourhood_price", top_neighbourhoods_by_price.over(wh), "neighbourhood_cleansed", "price_rank", "avg_daily_price"),
              ("listing_revenue", top_listings_by_revenue.over(wh), "listing_id", "revenue_rank", "estimated_revenue"),
              ("area_price", areas, GROUP, "price_rank", "avg_daily_price"),
              ("area_booked", areas, GROUP, "booked_rank", "booked_nights"),
              ("area_revenue", areas, GROUP, "revenue_rank", "estimated_revenue")]
    return [df.where(F.col(place).isNotNull()).select(
        F.lit(chart).alias("chart"), F.col(item).cast("string").alias("item"), F.col(place).cast("int").alias("place"),
        F.col(figure).cast("double").alias("figure")) for chart, df, item, place, figure in charts]


@warehouse_query
def sliced_leaders(wh: Warehouse) -> DataFrame:
    """Top charts and area rankings for each selection of slicers, ranked within the selection."""
    return reduce(DataFrame.unionByName, [
        chart.select(F.lit(selection).alias("selection"), "*")
        for selection, slicers in DASHBOARD_SELECTIONS.items() for chart in _leaders(sliced(wh, slicers))])


def official_area_coverage_of(wh: Warehouse, neighbourhoods: DataFrame) -> DataFrame:
    """Per official neighbourhood: listings, nights, booking rate and revenue.

    The official area list drives the rows, so areas without any listing show
    with a count of 0; listing areas are matched by exact name.
    """
    per = (listing_nights(wh, keep_unknown=False)
           .groupBy("neighbourhood_cleansed").agg(listing_count(), *regroup_totals()))
    official = neighbourhoods.select(F.col("neighbourhood").alias("neighbourhood_cleansed"),
                                     F.col("neighbourhood_group").alias("official_group"))
    return official.join(per, "neighbourhood_cleansed", "left").select(
        "official_group", "neighbourhood_cleansed", _zero("listing_count"), _zero("nights"),
        booking_rate(), revenue())


@warehouse_query
def official_area_coverage(wh: Warehouse) -> DataFrame:
    """Supply per official neighbourhood, including official areas without listings."""
    return official_area_coverage_of(wh, wh.raw.neighbourhoods)


# ---------------------------------------------------------------- by room type

def _room_types(wh: Warehouse) -> DataFrame:
    g = _by_group(wh, ["room_type"], keep_unknown=False)
    return wh.dim_room_type.select("room_type").join(g, "room_type", "left")


@warehouse_query
def room_type_scorecard(wh: Warehouse) -> DataFrame:
    """Per room type: listings, average price, booked nights, rates and revenue."""
    return _room_types(wh).select(
        "room_type", _zero("listing_count"), avg_daily_price(), _zero("booked_nights"),
        booking_rate(), availability_rate(), revenue())


@warehouse_query
def price_vs_booking_rate(wh: Warehouse) -> DataFrame:
    """Bubble data per room type: average daily price, booking rate and revenue."""
    return _room_types(wh).select("room_type", avg_daily_price(), booking_rate(), revenue())


@warehouse_query
def listings_by_room_type(wh: Warehouse) -> DataFrame:
    """Listing count, share and popularity rank per room type."""
    rooms = wh.listing_attributes.groupBy("room_type").agg(F.count(F.lit(1)).alias("listing_count"))
    total = F.sum("listing_count").over(Window.partitionBy())
    return rooms.select("room_type", "listing_count",
                        safe_ratio(F.col("listing_count"), total).alias("share"),
                        _rank_small("listing_count", "popularity_rank"))


@warehouse_query
def price_vs_review_score(wh: Warehouse) -> DataFrame:
    """Scatter data: each listing's advertised price against its review score."""
    return wh.dim_listing.join(wh.dim_room_type, "room_type_id", "left").select(
        "listing_id", "room_type", "price", "review_scores_rating")


# ---------------------------------------------------------------- by listing or host

@warehouse_query
def top_listings_by_revenue(wh: Warehouse) -> DataFrame:
    """The ten highest-earning listings, ties broken by listing id.

    A top-k (``TakeOrderedAndProject``): each partition keeps its own best ten.
    """
    per = night_totals(wh.fact, ["listing_id"])
    names = wh.dim_listing.select("listing_id", "listing_name")
    best = (per.join(names, "listing_id")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("listing_id").asc())
            .limit(10))
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("listing_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("revenue_rank"),
                       "listing_id", "listing_name", revenue())


@warehouse_query
def host_portfolio(wh: Warehouse) -> DataFrame:
    """Per host: listings, room types, nights, bookings and revenue, ranked by revenue."""
    per = listing_nights(wh, keep_unknown=False)
    hosts = per.groupBy("host_id").agg(
        listing_count(), F.count_distinct("room_type_id").alias("room_types"), *regroup_totals())
    hosts = hosts.select("host_id", F.col("listing_count").cast("bigint"),
                         F.col("room_types").cast("bigint"), _zero("nights"), _zero("booked_nights"), revenue())
    return rank_desc(hosts, "estimated_revenue", "revenue_rank")


@warehouse_query
def advertised_vs_nightly_price(wh: Warehouse) -> DataFrame:
    """Each listing's advertised price against the mean price of its nights."""
    per = night_totals(wh.fact, ["listing_id"])
    joined = wh.dim_listing.select("listing_id", "price").join(per, "listing_id")
    mean = avg_daily_price()
    return joined.select(
        "listing_id", F.col("price").alias("advertised_price"), _zero("nights"),
        mean.alias("mean_night_price"),
        F.when(F.col("price") != 0, mean / F.col("price").cast("double")).alias("price_ratio"))


@warehouse_query
def listing_attribute_summary(wh: Warehouse) -> DataFrame:
    """Listing and night measures by property type and by guest capacity."""
    per = listing_nights(wh, keep_unknown=False)
    pairs = F.explode(F.array(
        F.struct(F.lit("property_type").alias("attribute"), F.col("property_type").alias("value")),
        F.struct(F.lit("accommodates").alias("attribute"), F.col("accommodates").cast("string").alias("value")),
    )).alias("av")
    long = per.select("*", pairs).select("av.attribute", "av.value", "price", "review_scores_rating",
                                         "actual_review_count", "_listing", "nights", "booked_nights",
                                         "available_nights", "price_sum", "price_count", "revenue")
    g = long.groupBy("attribute", "value").agg(
        listing_count(), exact_mean("price").alias("avg_listing_price"),
        exact_mean("review_scores_rating").alias("avg_review_score"),
        F.sum("actual_review_count").cast("bigint").alias("total_reviews"), *regroup_totals())
    return g.select("attribute", "value", F.col("listing_count").cast("bigint"), "avg_listing_price",
                    "avg_review_score", "total_reviews", avg_daily_price(), booking_rate())


# ---------------------------------------------------------------- by date

@warehouse_query
def booking_rate_by_date(wh: Warehouse) -> DataFrame:
    """Estimated occupancy for each night of the date dimension."""
    return date_nights(wh).select("date", _zero("nights"), _zero("booked_nights"), booking_rate())


@warehouse_query
def rates_by_month(wh: Warehouse) -> DataFrame:
    """Booking and availability rate per month name, merging years."""
    g = date_nights(wh).groupBy("month", "month_name").agg(*regroup_totals())
    return g.select("month", "month_name", _zero("nights"), booking_rate(), availability_rate())


def _weekday_month(wh: Warehouse) -> DataFrame:
    return date_nights(wh).groupBy("day_of_week", "day_name", "month").agg(*regroup_totals())


def _pivot_months(cells: DataFrame, value: str, type_: str) -> DataFrame:
    p = cells.groupBy("day_of_week", "day_name").pivot("month", list(range(1, 13))).agg(F.first(value))
    return p.select("day_of_week", "day_name",
                    *[F.col(str(i + 1)).cast(type_).alias(m) for i, m in enumerate(MONTH_COLUMNS)])


@warehouse_query
def booked_nights_heatmap(wh: Warehouse) -> DataFrame:
    """Booked nights in a weekday by month grid."""
    return _pivot_months(_weekday_month(wh), "booked_nights", "bigint")


@warehouse_query
def booking_rate_heatmap(wh: Warehouse) -> DataFrame:
    """Booking rate in a weekday by month grid, each cell from its own rows."""
    cells = _weekday_month(wh).select("day_of_week", "day_name", "month", booking_rate())
    return _pivot_months(cells, "booking_rate", "double")


@warehouse_query
def revenue_by_weekday(wh: Warehouse) -> DataFrame:
    """Estimated revenue per day of the week."""
    g = date_nights(wh).groupBy("day_of_week", "day_name").agg(*regroup_totals())
    return g.select("day_of_week", "day_name", _zero("nights"), revenue())


@warehouse_query
def revenue_trend(wh: Warehouse) -> DataFrame:
    """Estimated revenue by calendar month, years kept apart; invalid dates as a NULL row."""
    per_date = night_totals(wh.fact, ["date_id"])
    dated = per_date.join(wh.dim_date.select("date_id", "year", "month", "month_name"), "date_id", "left")
    g = dated.groupBy("year", "month", "month_name").agg(*regroup_totals())
    return g.select("year", "month", "month_name", revenue(), _zero("nights"))


@warehouse_query
def time_grain_summary(wh: Warehouse) -> DataFrame:
    """Price, open and booked nights and revenue by day, ISO week, month, quarter and year.

    Daily totals are computed once and each date contributes one row per grain.
    """
    d = date_nights(wh)
    week_label = F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), "date"), F.col("week_of_year"))
    grains = F.explode(F.array(
        F.struct(F.lit("day").alias("grain"), F.date_format("date", "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("week").alias("grain"), week_label.alias("period")),
        F.struct(F.lit("month").alias("grain"), F.date_format("date", "yyyy-MM").alias("period")),
        F.struct(F.lit("quarter").alias("grain"),
                 F.format_string("%d-Q%d", F.col("year"), F.col("quarter")).alias("period")),
        F.struct(F.lit("year").alias("grain"), F.col("year").cast("string").alias("period")),
    )).alias("gp")
    long = d.select(grains, *[F.col(c) for c in ("nights", "booked_nights", "available_nights",
                                                 "price_sum", "price_count", "revenue")])
    g = long.groupBy("gp.grain", "gp.period").agg(*regroup_totals())
    return g.select("grain", "period", avg_daily_price(), _zero("available_nights"),
                    _zero("booked_nights"), revenue())


@warehouse_query
def revenue_cube(wh: Warehouse) -> DataFrame:
    """Revenue and nights for every combination of room type, group and year, with subtotals.

    The fact is first reduced to listing x year (year is date_id // 10000, no date
    join), then labelled with listing attributes and cubed.
    """
    year = F.floor(F.col("date_id") / 10000).cast("smallint").alias("year")
    per = wh.fact.groupBy("listing_id", year).agg(
        F.count(F.lit(1)).alias("nights"), F.sum("estimated_revenue").alias("revenue"))
    attrs = wh.listing_attributes.select("listing_id", "room_type", GROUP)
    c = per.join(attrs, "listing_id").cube("room_type", GROUP, "year").agg(
        F.sum("nights").alias("nights"), F.sum("revenue").alias("revenue"),
        F.grouping("room_type").alias("_gr"), F.grouping(GROUP).alias("_gg"), F.grouping("year").alias("_gy"))
    return c.select((F.col("_gr") == 0).alias("by_room_type"), (F.col("_gg") == 0).alias("by_group"),
                    (F.col("_gy") == 0).alias("by_year"), "room_type", GROUP, "year",
                    F.col("nights").cast("bigint"), revenue())


@warehouse_query
def occupancy_month_over_month(wh: Warehouse) -> DataFrame:
    """Each listing's monthly booking rate and revenue beside the previous calendar month's."""
    dated = wh.fact.where(F.col("date_id").isNotNull())
    ym = F.floor(F.col("date_id") / 100)
    per = dated.groupBy("listing_id", F.floor(ym / 100).cast("smallint").alias("year"),
                        (ym % 100).cast("smallint").alias("month")).agg(
        F.count(F.lit(1)).alias("nights"), F.sum("booked_flag").alias("booked_nights"),
        F.sum("estimated_revenue").alias("revenue"))
    per = per.select("listing_id", "year", "month", "nights", booking_rate(), revenue(),
                     (F.col("year") * 12 + F.col("month") - 1).alias("_mi"))
    w = Window.partitionBy("listing_id").orderBy("_mi")
    prev_is_adjacent = F.lag("_mi").over(w) == F.col("_mi") - 1
    out = per.select("listing_id", "year", "month", "nights", "booking_rate", "estimated_revenue",
                     F.when(prev_is_adjacent, F.lag("booking_rate").over(w)).alias("prev_booking_rate"),
                     F.when(prev_is_adjacent, F.lag("estimated_revenue").over(w)).alias("prev_revenue"))
    return out.withColumn("rate_change", F.col("booking_rate") - F.col("prev_booking_rate"))


# ---------------------------------------------------------------- reference SQL

_NIGHTS_BY_LISTING_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
nl AS (
  SELECT a.listing_id AS known_id, f.listing_id AS fact_id, a.room_type, a.neighbourhood_cleansed,
         a.neighbourhood_group_cleansed, f.booked_flag, f.available_flag, f.price, f.estimated_revenue
  FROM fact_availability f LEFT JOIN listing_attributes a ON a.listing_id = f.listing_id
),
lg AS (SELECT neighbourhood_group_cleansed AS g, count(*) AS listing_count FROM listing_attributes GROUP BY 1),
fg AS (
  SELECT neighbourhood_group_cleansed AS g, count(*) AS nights, sum(booked_flag) AS booked,
         sum(price) AS psum, count(price) AS pcnt, sum(estimated_revenue) AS rev
  FROM nl GROUP BY 1
)"""

REVENUE_BY_AREA_SQL = _NIGHTS_BY_LISTING_SQL + """
SELECT g AS neighbourhood_group_cleansed, CAST(coalesce(listing_count, 0) AS BIGINT) AS listing_count,
       CAST(coalesce(nights, 0) AS BIGINT) AS nights, CAST(coalesce(booked, 0) AS BIGINT) AS booked_nights,
       CAST(rev AS DECIMAL(22,2)) AS estimated_revenue
FROM lg FULL JOIN fg USING (g)"""

PRICE_BY_AREA_SQL = _NIGHTS_BY_LISTING_SQL + """
SELECT g AS neighbourhood_group_cleansed, CAST(psum AS DOUBLE) / nullif(pcnt, 0) AS avg_daily_price
FROM lg FULL JOIN fg USING (g)"""

BOOKING_RATE_BY_AREA_SQL = _NIGHTS_BY_LISTING_SQL + """
SELECT g AS neighbourhood_group_cleansed, CAST(coalesce(nights, 0) AS BIGINT) AS nights,
       CAST(booked AS DOUBLE) / nullif(nights, 0) AS booking_rate
FROM lg FULL JOIN fg USING (g)"""

AREA_LEADERBOARD_SQL = _NIGHTS_BY_LISTING_SQL + """,
b AS (
  SELECT g AS neighbourhood_group_cleansed, listing_count, CAST(psum AS DOUBLE) / nullif(pcnt, 0) AS avg_daily_price,
         CAST(coalesce(booked, 0) AS BIGINT) AS booked_nights, CAST(booked AS DOUBLE) / nullif(nights, 0) AS booking_rate,
         CAST(rev AS DECIMAL(22,2)) AS estimated_revenue
  FROM lg LEFT JOIN fg USING (g)
)
SELECT *,
  CASE WHEN avg_daily_price IS NOT NULL THEN rank() OVER (ORDER BY avg_daily_price DESC NULLS LAST) END AS price_rank,
  CASE WHEN booked_nights IS NOT NULL THEN rank() OVER (ORDER BY booked_nights DESC NULLS LAST) END AS booked_rank,
  CASE WHEN estimated_revenue IS NOT NULL THEN rank() OVER (ORDER BY estimated_revenue DESC NULLS LAST) END
    AS revenue_rank
FROM b"""

AREA_MATRIX_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
lc AS (
  SELECT neighbourhood_group_cleansed AS g, neighbourhood_cleansed AS n, grouping(neighbourhood_group_cleansed,
         neighbourhood_cleansed) AS gid, count(*) AS listing_count
  FROM listing_attributes GROUP BY ROLLUP (neighbourhood_group_cleansed, neighbourhood_cleansed)
),
fc AS (
  SELECT a.neighbourhood_group_cleansed AS g, a.neighbourhood_cleansed AS n,
         grouping(a.neighbourhood_group_cleansed, a.neighbourhood_cleansed) AS gid,
         count(*) AS nights, sum(f.booked_flag) AS booked, sum(f.price) AS psum, count(f.price) AS pcnt,
         sum(f.estimated_revenue) AS rev
  FROM fact_availability f JOIN listing_attributes a ON a.listing_id = f.listing_id
  GROUP BY ROLLUP (a.neighbourhood_group_cleansed, a.neighbourhood_cleansed)
)
SELECT CASE lc.gid WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       lc.g AS neighbourhood_group_cleansed, lc.n AS neighbourhood_cleansed, lc.listing_count,
       CAST(fc.psum AS DOUBLE) / nullif(fc.pcnt, 0) AS avg_daily_price,
       CAST(fc.booked AS DOUBLE) / nullif(fc.nights, 0) AS booking_rate,
       CAST(fc.rev AS DECIMAL(22,2)) AS estimated_revenue
FROM lc LEFT JOIN fc ON lc.gid = fc.gid AND lc.g IS NOT DISTINCT FROM fc.g AND lc.n IS NOT DISTINCT FROM fc.n"""

TOP_NEIGHBOURHOODS_BY_PRICE_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
p AS (
  SELECT a.neighbourhood_cleansed, CAST(sum(f.price) AS DOUBLE) / nullif(count(f.price), 0) AS avg_daily_price
  FROM fact_availability f JOIN listing_attributes a ON a.listing_id = f.listing_id GROUP BY 1
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY avg_daily_price DESC) AS INTEGER) AS price_rank
      FROM p WHERE avg_daily_price IS NOT NULL)
SELECT * FROM r WHERE price_rank <= 10"""

LISTING_MAP_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
lc AS (SELECT o.latitude, o.longitude, count(*) AS n FROM dim_listing l JOIN dim_location o USING (location_id) GROUP BY 1, 2),
fc AS (
  SELECT o.latitude, o.longitude, count(*) AS nights, sum(f.booked_flag) AS booked, sum(f.price) AS psum,
         count(f.price) AS pcnt, sum(f.estimated_revenue) AS rev
  FROM fact_availability f JOIN dim_listing l ON l.listing_id = f.listing_id JOIN dim_location o USING (location_id)
  GROUP BY 1, 2
)
SELECT latitude, longitude, n AS listing_count, CAST(psum AS DOUBLE) / nullif(pcnt, 0) AS avg_daily_price,
       CAST(booked AS DOUBLE) / nullif(nights, 0) AS booking_rate, CAST(rev AS DECIMAL(22,2)) AS estimated_revenue
FROM lc LEFT JOIN fc USING (latitude, longitude)"""

OFFICIAL_AREA_COVERAGE_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
lc AS (SELECT neighbourhood_cleansed, count(*) AS n FROM listing_attributes GROUP BY 1),
fc AS (
  SELECT a.neighbourhood_cleansed, count(*) AS nights, sum(f.booked_flag) AS booked, sum(f.estimated_revenue) AS rev
  FROM fact_availability f JOIN listing_attributes a USING (listing_id) GROUP BY 1
)
SELECT o.neighbourhood_group AS official_group, o.neighbourhood AS neighbourhood_cleansed,
       CAST(coalesce(lc.n, 0) AS BIGINT) AS listing_count, CAST(coalesce(fc.nights, 0) AS BIGINT) AS nights,
       CAST(fc.booked AS DOUBLE) / nullif(fc.nights, 0) AS booking_rate, CAST(fc.rev AS DECIMAL(22,2)) AS estimated_revenue
FROM neighbourhoods o
LEFT JOIN lc ON lc.neighbourhood_cleansed = o.neighbourhood
LEFT JOIN fc ON fc.neighbourhood_cleansed = o.neighbourhood"""

_ROOM_TYPES_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
lc AS (SELECT room_type, count(*) AS n FROM listing_attributes GROUP BY 1),
fc AS (
  SELECT a.room_type, count(*) AS nights, sum(f.booked_flag) AS booked, sum(f.available_flag) AS avail,
         sum(f.price) AS psum, count(f.price) AS pcnt, sum(f.estimated_revenue) AS rev
  FROM fact_availability f JOIN listing_attributes a ON a.listing_id = f.listing_id GROUP BY 1
),
rt AS (SELECT r.room_type, lc.n, fc.* EXCLUDE (room_type)
       FROM dim_room_type r LEFT JOIN lc USING (room_type) LEFT JOIN fc USING (room_type))"""

ROOM_TYPE_SCORECARD_SQL = _ROOM_TYPES_SQL + """
SELECT room_type, CAST(coalesce(n, 0) AS BIGINT) AS listing_count, CAST(psum AS DOUBLE) / nullif(pcnt, 0) AS avg_daily_price,
       CAST(coalesce(booked, 0) AS BIGINT) AS booked_nights, CAST(booked AS DOUBLE) / nullif(nights, 0) AS booking_rate,
       CAST(avail AS DOUBLE) / nullif(nights, 0) AS availability_rate, CAST(rev AS DECIMAL(22,2)) AS estimated_revenue
FROM rt"""

PRICE_VS_BOOKING_RATE_SQL = _ROOM_TYPES_SQL + """
SELECT room_type, CAST(psum AS DOUBLE) / nullif(pcnt, 0) AS avg_daily_price,
       CAST(booked AS DOUBLE) / nullif(nights, 0) AS booking_rate, CAST(rev AS DECIMAL(22,2)) AS estimated_revenue
FROM rt"""

LISTINGS_BY_ROOM_TYPE_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
c AS (SELECT r.room_type, count(l.listing_id) AS listing_count
      FROM dim_room_type r LEFT JOIN dim_listing l USING (room_type_id) GROUP BY 1)
SELECT room_type, listing_count, CAST(listing_count AS DOUBLE) / nullif(sum(listing_count) OVER (), 0) AS share,
       CAST(rank() OVER (ORDER BY listing_count DESC) AS INTEGER) AS popularity_rank
FROM c"""

PRICE_VS_REVIEW_SCORE_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT l.listing_id, r.room_type, l.price, l.review_scores_rating
FROM dim_listing l LEFT JOIN dim_room_type r USING (room_type_id)"""

TOP_LISTINGS_BY_REVENUE_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
r AS (SELECT l.listing_id, l.listing_name, sum(f.estimated_revenue) AS rev
      FROM fact_availability f JOIN dim_listing l USING (listing_id) GROUP BY 1, 2),
o AS (SELECT CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, listing_id) AS INTEGER) AS revenue_rank, * FROM r)
SELECT revenue_rank, listing_id, listing_name, CAST(rev AS DECIMAL(22,2)) AS estimated_revenue
FROM o WHERE revenue_rank <= 10"""

HOST_PORTFOLIO_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
h AS (SELECT host_id, count(*) AS listing_count, count(DISTINCT room_type_id) AS room_types
      FROM dim_listing GROUP BY 1),
n AS (SELECT l.host_id, count(*) AS nights, sum(f.booked_flag) AS booked, sum(f.estimated_revenue) AS rev
      FROM fact_availability f JOIN dim_listing l USING (listing_id) GROUP BY 1),
b AS (SELECT host_id, listing_count, room_types, CAST(coalesce(nights, 0) AS BIGINT) AS nights,
             CAST(coalesce(booked, 0) AS BIGINT) AS booked_nights, CAST(rev AS DECIMAL(22,2)) AS estimated_revenue
      FROM h LEFT JOIN n USING (host_id))
SELECT *, CAST(CASE WHEN estimated_revenue IS NOT NULL
                    THEN rank() OVER (ORDER BY estimated_revenue DESC NULLS LAST) END AS INTEGER) AS revenue_rank
FROM b"""

ADVERTISED_VS_NIGHTLY_PRICE_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
n AS (SELECT listing_id, count(*) AS nights, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS mean_night_price
      FROM fact_availability GROUP BY 1)
SELECT l.listing_id, l.price AS advertised_price, n.nights, n.mean_night_price,
       CASE WHEN l.price <> 0 THEN n.mean_night_price / CAST(l.price AS DOUBLE) END AS price_ratio
FROM dim_listing l JOIN n USING (listing_id)"""

LISTING_ATTRIBUTE_SUMMARY_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
la AS (
  SELECT 'property_type' AS attribute, property_type AS value, * EXCLUDE (property_type) FROM dim_listing
  UNION ALL
  SELECT 'accommodates', CAST(accommodates AS VARCHAR), * EXCLUDE (property_type) FROM dim_listing
),
lm AS (
  SELECT attribute, value, count(*) AS listing_count,
         CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_listing_price,
         CAST(sum(review_scores_rating) AS DOUBLE) / nullif(count(review_scores_rating), 0) AS avg_review_score,
         CAST(sum(actual_review_count) AS BIGINT) AS total_reviews
  FROM la GROUP BY 1, 2
),
nm AS (
  SELECT la.attribute, la.value, CAST(sum(f.price) AS DOUBLE) / nullif(count(f.price), 0) AS avg_daily_price,
         CAST(sum(f.booked_flag) AS DOUBLE) / nullif(count(*), 0) AS booking_rate
  FROM fact_availability f JOIN la USING (listing_id) GROUP BY 1, 2
)
SELECT * FROM lm LEFT JOIN nm USING (attribute, value)"""

_DATED_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
dn AS (SELECT d.*, f.booked_flag, f.available_flag, f.price, f.estimated_revenue
       FROM fact_availability f JOIN dim_date d USING (date_id))"""

BOOKING_RATE_BY_DATE_SQL = _DATED_SQL + """
SELECT date, count(*) AS nights, CAST(sum(booked_flag) AS BIGINT) AS booked_nights,
       CAST(sum(booked_flag) AS DOUBLE) / count(*) AS booking_rate
FROM dn GROUP BY date"""

RATES_BY_MONTH_SQL = _DATED_SQL + """
SELECT month, month_name, count(*) AS nights, CAST(sum(booked_flag) AS DOUBLE) / count(*) AS booking_rate,
       CAST(sum(available_flag) AS DOUBLE) / count(*) AS availability_rate
FROM dn GROUP BY month, month_name"""

def _months_pivot_sql(cell: str) -> str:
    """One column per month; ``cell`` is an aggregate with ``{f}`` where its FILTER goes."""
    return ", ".join(cell.format(f=f"FILTER (WHERE month = {i + 1})") + f" AS {m}"
                     for i, m in enumerate(MONTH_COLUMNS))


BOOKED_NIGHTS_HEATMAP_SQL = _DATED_SQL + f"""
SELECT day_of_week, day_name, {_months_pivot_sql('CAST(sum(booked_flag) {f} AS BIGINT)')}
FROM dn GROUP BY day_of_week, day_name"""

BOOKING_RATE_HEATMAP_SQL = _DATED_SQL + f"""
SELECT day_of_week, day_name,
       {_months_pivot_sql('CAST(sum(booked_flag) {f} AS DOUBLE) / nullif(count(*) {f}, 0)')}
FROM dn GROUP BY day_of_week, day_name"""

REVENUE_BY_WEEKDAY_SQL = _DATED_SQL + """
SELECT day_of_week, day_name, count(*) AS nights, CAST(sum(estimated_revenue) AS DECIMAL(22,2)) AS estimated_revenue
FROM dn GROUP BY day_of_week, day_name"""

REVENUE_TREND_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT d.year, d.month, d.month_name, CAST(sum(f.estimated_revenue) AS DECIMAL(22,2)) AS estimated_revenue,
       count(*) AS nights
FROM fact_availability f LEFT JOIN dim_date d USING (date_id)
GROUP BY 1, 2, 3"""

TIME_GRAIN_SUMMARY_SQL = _DATED_SQL + """,
g AS (
  SELECT 'day' AS grain, strftime(date, '%Y-%m-%d') AS period, * FROM dn
  UNION ALL SELECT 'week', printf('%d-W%02d', isoyear(date), week(date)), * FROM dn
  UNION ALL SELECT 'month', strftime(date, '%Y-%m'), * FROM dn
  UNION ALL SELECT 'quarter', printf('%d-Q%d', year, quarter), * FROM dn
  UNION ALL SELECT 'year', CAST(year AS VARCHAR), * FROM dn
)
SELECT grain, period, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_daily_price,
       CAST(sum(available_flag) AS BIGINT) AS available_nights, CAST(sum(booked_flag) AS BIGINT) AS booked_nights,
       CAST(sum(estimated_revenue) AS DECIMAL(22,2)) AS estimated_revenue
FROM g GROUP BY grain, period"""

REVENUE_CUBE_SQL = f"""WITH {WAREHOUSE_CTES_SQL}
SELECT grouping(room_type) = 0 AS by_room_type, grouping(neighbourhood_group_cleansed) = 0 AS by_group,
       grouping(year) = 0 AS by_year, room_type, neighbourhood_group_cleansed, year,
       count(*) AS nights, CAST(sum(estimated_revenue) AS DECIMAL(22,2)) AS estimated_revenue
FROM star WHERE listing_name IS NOT NULL OR room_type IS NOT NULL
GROUP BY CUBE (room_type, neighbourhood_group_cleansed, year)"""

OCCUPANCY_MONTH_OVER_MONTH_SQL = _DATED_SQL + """,
m AS (
  SELECT listing_id, year, month, count(*) AS nights, CAST(sum(booked_flag) AS DOUBLE) / count(*) AS booking_rate,
         CAST(sum(estimated_revenue) AS DECIMAL(22,2)) AS estimated_revenue, year * 12 + month - 1 AS mi
  FROM (SELECT f.listing_id, d.year, d.month, f.booked_flag, f.estimated_revenue
        FROM fact_availability f JOIN dim_date d USING (date_id))
  GROUP BY 1, 2, 3
)
SELECT a.listing_id, a.year, a.month, a.nights, a.booking_rate, a.estimated_revenue,
       p.booking_rate AS prev_booking_rate, p.estimated_revenue AS prev_revenue,
       a.booking_rate - p.booking_rate AS rate_change
FROM m a LEFT JOIN m p ON p.listing_id = a.listing_id AND p.mi = a.mi - 1"""
