"""Price guidance for hosts: comparable listings nearby and of the same host, and what amenities go with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import blank_to_null, fit_price, parse_money
from staylake.plans.cleaning import MONEY_SQL
from staylake.plans.measures import night_totals, safe_ratio
from staylake.plans.warehouse import WAREHOUSE_CTES_SQL, Warehouse, warehouse_query

EARTH_RADIUS = 6_371_000.0
WALKING_DISTANCE = 500.0
#: Distinct places and prices whose neighbours one task group looks for; a fuller cell is split.
GROUP_SIZE = 2_000
#: Distances that are held at once.
BLOCK = 2_000_000

_POINT = ["x", "y", "z", "cents", "n"]


def _positions(latitude: Column, longitude: Column) -> list[Column]:
    """Metres from the Earth's centre along three axes, so that cells have one size everywhere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon) * EARTH_RADIUS).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_RADIUS).alias("y"),
            (F.sin(lat) * EARTH_RADIUS).alias("z")]


def _neighbour_medians(key: tuple, wanted: pa.Table, near: pa.Table, reach: float) -> pa.Table:
    """Neighbours and twice their median price for each row of ``wanted``.

    The candidates are ordered by price once; the median is where the running count of those
    within reach passes the middle.  A row does not count itself.
    """
    near = near.sort_by("cents")
    cents, counts = near["cents"].to_numpy(), near["n"].to_numpy()
    there = np.stack([near[c].to_numpy() for c in "xyz"], axis=1)
    here = np.stack([wanted[c].to_numpy() for c in "xyz"], axis=1)
    own = wanted["cents"].to_numpy()
    step = max(1, BLOCK // max(1, len(near)))
    totals, middles = [], []
    for at in range(0, len(here), step):
        some = here[at:at + step]
        apart = sum((some[:, i, None] - there[None, :, i]) ** 2 for i in range(3))
        found = np.where(apart <= reach ** 2, counts, 0)
        found -= (apart == 0) & (cents == own[at:at + step, None])
        running = np.cumsum(found, axis=1)
        n = running[:, -1]
        low, high = ((running >= np.maximum(k, 1)[:, None]).argmax(axis=1) for k in ((n + 1) // 2, n // 2 + 1))
        totals.append(n)
        middles.append(cents[low] + cents[high])
    n = np.concatenate(totals)
    out = wanted.select(["room_type", "latitude", "longitude", "cents"])
    return out.append_column("neighbours", pa.array(n)).append_column("_twice", pa.array(np.concatenate(middles), mask=n == 0))


def nearby_prices(listings: DataFrame, distance: float = WALKING_DISTANCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Each listing's price beside the median price of listings of its room type within ``distance``.

    ``listings`` has (listing_id, room_type, latitude, longitude, price); all listings take part, those at
    the same coordinates too.  Listings that agree in place, room type and price have the same
    neighbours, so they are one point with a count.  A point is looked for in its own map
    cell, and sent as a candidate to all cells within reach.  The points of a crowded cell are
    dealt to several groups; no pair of listings is ever written.
    """
    side = 2 * distance
    listings = listings.withColumn("cents", (F.col("price") * 100).cast("long"))
    place = ["room_type", "latitude", "longitude", "cents"]
    points = listings.where("cents is not null").groupBy(*place).agg(F.count(F.lit(1)).alias("n")) \
        .select(*place, "n", *_positions(F.col("latitude"), F.col("longitude")))
    cell = [F.floor(F.col(c) / side).alias(f"c{c}") for c in "xyz"]
    cells = ["room_type", "cx", "cy", "cz"]
    placed = points.select("*", *cell)
    parts = placed.groupBy(*cells).agg(F.ceil(F.count(F.lit(1)) / group_size).cast("int").alias("parts"))
    wanted = placed.join(parts, cells).withColumn("part", F.pmod(F.xxhash64("latitude", "longitude", "cents"), F.col("parts")).cast("int"))
    near = points
    for c in "xyz":  # one cell or two along each axis
        low, high = (F.floor((F.col(c) + shift) / side) for shift in (-distance, distance))
        near = near.withColumn(f"c{c}", F.explode(F.sequence(low, high)))
    near = near.join(parts, cells).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    reach = 2 * EARTH_RADIUS * np.sin(distance / (2 * EARTH_RADIUS))  # the straight line below the arc
    group = [*cells, "part"]
    near = near.select(*group, *_POINT).toDF(*group, *_POINT)  # columns of its own, for both sides stem from the points
    medians = wanted.select(*group, "latitude", "longitude", *_POINT).groupBy(*group).cogroup(near.groupBy(*group)).applyInArrow(
        lambda key, left, right: _neighbour_medians(key, left, right, reach),
        "room_type string, latitude double, longitude double, cents long, neighbours long, _twice long")
    median = F.col("_twice") / 200
    return listings.join(medians, place, "left").select(
        "listing_id", "price", "neighbours", median.alias("neighbour_median_price"),
        safe_ratio(F.col("price"), median).alias("price_ratio"))


@warehouse_query
def nearby_price_comparison(wh: Warehouse) -> DataFrame:
    """Each listing's advertised price against comparable listings within 500 metres."""
    located = wh.raw.listings.where("latitude is not null and longitude is not null").select("id")
    return nearby_prices(wh.clean_listings.join(located, "id", "left_semi").select(
        F.col("id").alias("listing_id"), "room_type", "latitude", "longitude", "price"))


# ---------------------------------------------------------------- amenities

def amenity_list(c: str | Column) -> Column:
    """The distinct items of a brace list such as ``{TV,"Cable, HD"}``; NULL stays NULL.

    Items are separated by commas outside double quotes and lose quotes and outer spaces.
    """
    inner = F.regexp_replace(c, r"^\s*\{|\}\s*$", "")
    items = F.regexp_extract_all(inner, F.lit(r'(?:[^,"]++|"[^"]*+(?:"|$))++'), F.lit(0))
    return F.array_distinct(F.filter(F.transform(items, lambda i: F.trim(F.translate(i, '"', ""))), lambda i: i != ""))


@warehouse_query
def amenity_price_effect(wh: Warehouse) -> DataFrame:
    """Prices and booking rates of listings with and without each amenity, per room type.

    Listings are totalled with each amenity and over all; those without it are the difference,
    so a listing is never paired with the amenities that it lacks.
    """
    items = wh.raw.listings.where("amenities is not null").select(F.col("id").alias("listing_id"), amenity_list("amenities").alias("_items"))
    sums = [F.count(F.lit(1)).alias("listings"), F.sum("price").alias("price_sum"), F.count("price").alias("prices"),
            F.coalesce(F.sum("booked_nights"), F.lit(0)).alias("booked"), F.coalesce(F.sum("nights"), F.lit(0)).alias("nights")]
    per = items.join(wh.clean_listings.select(F.col("id").alias("listing_id"), "room_type", "price"), "listing_id") \
        .join(night_totals(wh.fact, ["listing_id"]).select("listing_id", "booked_nights", "nights"), "listing_id", "left")
    having = per.withColumn("amenity", F.explode("_items")).groupBy("room_type", "amenity").agg(*sums)
    overall = per.groupBy("room_type").agg(*sums)
    names = ("listings", "price_sum", "prices", "booked", "nights")
    both = having.join(overall.select("room_type", *[F.col(c).alias(f"all_{c}") for c in names]), "room_type")
    having_it = {c: F.col(c) for c in names}
    lacking = {c: F.col(f"all_{c}") - F.coalesce(F.col(c), F.lit(0)) for c in names}
    prices = [safe_ratio(of["price_sum"], of["prices"]) for of in (having_it, lacking)]
    rates = [safe_ratio(of["booked"], of["nights"]) for of in (having_it, lacking)]
    return both.select(
        "room_type", "amenity", F.col("listings").alias("listings_with"), lacking["listings"].alias("listings_without"),
        prices[0].alias("avg_price_with"), prices[1].alias("avg_price_without"),
        (safe_ratio(prices[0], prices[1]) - 1).alias("price_premium"),
        rates[0].alias("booking_rate_with"), rates[1].alias("booking_rate_without"))


# ---------------------------------------------------------------- prices of one host

@warehouse_query
def host_price_consistency(wh: Warehouse) -> DataFrame:
    """Spread of the advertised prices of each host's comparable listings.

    Listings compare when they share host, room type, guest capacity and neighbourhood group.
    The one farthest from the median holds the lowest or the highest price; it is named
    only if no other is as far.  Equal prices are counted first, so that a host of very many
    listings is a few rows.
    """
    alike = ["host_id", "room_type", "accommodates", "neighbourhood_group_cleansed"]
    known = wh.raw.listings.select("id", "host_id", blank_to_null("room_type").alias("room_type"), "accommodates",
                                   blank_to_null("neighbourhood_group_cleansed").alias("neighbourhood_group_cleansed"),
                                   fit_price(parse_money("price")).alias("price")).dropna(subset=[*alike, "price"])
    prices = known.groupBy(*alike, "price").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    upto = F.sum("n").over(Window.partitionBy(*alike).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy(*alike))
    ranked = prices.select("*", upto.alias("_upto"), total.alias("listing_count")).where("listing_count > 1")
    entry = F.struct("price", "n", "id")
    middle = [F.min(F.when(F.col("_upto") >= rank, F.col("price")))
              for rank in (F.floor((F.col("listing_count") + 1) / 2), F.floor(F.col("listing_count") / 2) + 1)]
    sets = ranked.groupBy(*alike, "listing_count").agg(
        F.min(entry).alias("_low"), F.max(entry).alias("_high"), (middle[0] + middle[1]).alias("_twice"))
    low, high, twice = F.col("_low.price"), F.col("_high.price"), F.col("_twice")
    below, above = twice - low * 2, high * 2 - twice
    median = twice.cast("double") / 2
    return sets.select(
        *alike, "listing_count", low.alias("min_price"), high.alias("max_price"), median.alias("median_price"),
        safe_ratio(high - low, median).alias("price_spread"),
        F.when((below > above) & (F.col("_low.n") == 1), F.col("_low.id"))
        .when((above > below) & (F.col("_high.n") == 1), F.col("_high.id")).alias("farthest_listing_id"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

NEARBY_PRICE_COMPARISON_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
p AS (SELECT c.id, c.room_type, c.price, radians(c.latitude) AS lat, radians(c.longitude) AS lon
      FROM clean_listings c JOIN listings l USING (id) WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL),
n AS (SELECT a.id, count(b.id) AS neighbours, median(CAST(b.price AS DOUBLE)) AS m
      FROM p a LEFT JOIN p b ON a.room_type = b.room_type AND a.id <> b.id AND 2 * {EARTH_RADIUS} * asin(sqrt(least(1,
        power(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((a.lon - b.lon) / 2), 2)))) <= {WALKING_DISTANCE}
      GROUP BY a.id)
SELECT p.id AS listing_id, p.price, neighbours, m AS neighbour_median_price, CAST(p.price AS DOUBLE) / nullif(m, 0) AS price_ratio
FROM p JOIN n USING (id)"""

AMENITY_PRICE_EFFECT_SQL = f"""WITH {WAREHOUSE_CTES_SQL},
items AS (
  SELECT id, list_distinct(list_filter(list_transform(
           regexp_extract_all(regexp_replace(amenities, '^\\s*\\{{|\\}}\\s*$', '', 'g'), '(?:[^,"]|"[^"]*(?:"|$))+'),
           lambda i: trim(replace(i, '"', ''))), lambda i: i <> '')) AS items
  FROM listings WHERE amenities IS NOT NULL
),
n AS (SELECT listing_id AS id, count(*) AS nights, sum(booked_flag) AS booked FROM fact_availability GROUP BY 1),
l AS (SELECT c.id, c.room_type, CAST(c.price AS DOUBLE) AS price, i.items, coalesce(n.nights, 0) AS nights, coalesce(n.booked, 0) AS booked
      FROM items i JOIN clean_listings c USING (id) LEFT JOIN n USING (id)),
a AS (SELECT DISTINCT room_type, unnest(items) AS amenity FROM l),
g AS (
  SELECT a.room_type, a.amenity, list_contains(l.items, a.amenity) AS has, count(*) AS listings, avg(l.price) AS price,
         CAST(sum(l.booked) AS DOUBLE) / nullif(sum(l.nights), 0) AS rate
  FROM a JOIN l USING (room_type) GROUP BY 1, 2, 3
)
SELECT w.room_type, w.amenity, w.listings AS listings_with, coalesce(o.listings, 0) AS listings_without,
       w.price AS avg_price_with, o.price AS avg_price_without, w.price / nullif(o.price, 0) - 1 AS price_premium,
       w.rate AS booking_rate_with, o.rate AS booking_rate_without
FROM g w LEFT JOIN g o ON o.room_type = w.room_type AND o.amenity = w.amenity AND NOT o.has WHERE w.has"""

HOST_PRICE_CONSISTENCY_SQL = f"""
WITH l AS (
  SELECT id, host_id, room_type, accommodates, neighbourhood_group_cleansed, {MONEY_SQL.format('price')} AS price FROM listings
  WHERE host_id IS NOT NULL AND accommodates IS NOT NULL AND room_type NOT IN ('', 'N/A')
    AND neighbourhood_group_cleansed NOT IN ('', 'N/A')
),
m AS (SELECT *, median(CAST(price AS DOUBLE)) OVER w AS median FROM l WHERE price IS NOT NULL
      WINDOW w AS (PARTITION BY host_id, room_type, accommodates, neighbourhood_group_cleansed)),
f AS (SELECT *, rank() OVER (PARTITION BY host_id, room_type, accommodates, neighbourhood_group_cleansed
                             ORDER BY round(abs(price - median), 3) DESC) AS far FROM m)
SELECT host_id, room_type, accommodates, neighbourhood_group_cleansed, count(*) AS listing_count,
       min(price) AS min_price, max(price) AS max_price, any_value(median) AS median_price,
       CAST(max(price) - min(price) AS DOUBLE) / nullif(any_value(median), 0) AS price_spread,
       CASE WHEN count(*) FILTER (WHERE far = 1) = 1 THEN min(id) FILTER (WHERE far = 1) END AS farthest_listing_id
FROM f GROUP BY ALL HAVING count(*) > 1"""
