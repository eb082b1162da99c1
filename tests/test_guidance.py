"""Nearby prices against all pairs, and amenity lists with quotes, repeats and gaps."""

import random
import statistics
from decimal import Decimal
from math import asin, cos, radians, sin, sqrt

import pytest
from fixture import LISTINGS, warehouse

from staylake.plans import guidance

SCHEMA = "listing_id long, room_type string, latitude double, longitude double, price decimal(12,2)"


def metres(a, b):
    lat_a, lon_a, lat_b, lon_b = (radians(x) for x in (*a[2:4], *b[2:4]))
    h = sin((lat_a - lat_b) / 2) ** 2 + cos(lat_a) * cos(lat_b) * sin((lon_a - lon_b) / 2) ** 2
    return 2 * guidance.EARTH_RADIUS * asin(sqrt(h))


@pytest.mark.parametrize("lat, lon", [(47.6, -122.3), (-16.5, 179.999), (89.995, 0.0)])
def test_equals_comparing_all_pairs(spark, lat, lon):
    """In a city, at the date line and at a pole."""
    rng = random.Random(3)
    rows = []
    for i in range(300):
        east = (lon + rng.uniform(-0.01, 0.01) / max(cos(radians(lat)), 1e-4) + 180) % 360 - 180
        rows.append((i, rng.choice("ab"), min(lat + rng.uniform(-0.01, 0.01), 90.0), east, Decimal(rng.randint(0, 12)) * 5))
    rows += [(1000 + i, "a", *rows[0][2:4], Decimal(i % 3)) for i in range(200)]
    got = {r.listing_id: r for r in guidance.nearby_prices(spark.createDataFrame(rows, SCHEMA), group_size=20).collect()}
    assert len(got) == len(rows)
    for row in rows:
        near = [float(o[4]) for o in rows if o[0] != row[0] and o[1] == row[1] and metres(row, o) <= 500]
        median = statistics.median(near) if near else None
        r = got[row[0]]
        assert (r.neighbours, r.neighbour_median_price) == (len(near), median)
        assert r.price_ratio == (float(row[4]) / median if median else None)


def test_thousands_of_listings_at_one_coordinate(spark):
    rows = [(i, "a", 47.6, -122.3, Decimal(i)) for i in range(6001)]
    got = {r.listing_id: r for r in guidance.nearby_prices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {r.neighbours for r in got.values()} == {6000}
    assert [got[i].neighbour_median_price for i in (0, 3000, 6000)] == [3000.5, 3000.0, 2999.5]


def test_amenity_lists(spark):
    texts = ['{TV,"Cable, HD","TV", Wifi ,,}', "{}", "{ }", None, '{"a ""b"""}', '{"open, quote}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(guidance.amenity_list("t")).collect()] == [
        ["TV", "Cable, HD", "Wifi"], [], [], None, ["a b"], ["open, quote"]]


def test_without_is_all_minus_with(spark):
    lists = ['{TV}', '{TV,"Pool, big"}', None, "{}"]
    rooms = [dict(row, room_type="Private room", amenities=a) for row, a in zip(LISTINGS, lists)]
    got = {r.amenity: r for r in guidance.amenity_price_effect.over(warehouse(spark, listings=rooms)).collect()}
    assert set(got) == {"TV", "Pool, big"}
    tv = got["TV"]
    assert (tv.listings_with, tv.listings_without, tv.avg_price_with, tv.avg_price_without) == (2, 1, 625.0, 70.0)
    assert tv.booking_rate_with == 0.5 and tv.booking_rate_without is None


def test_prices_of_one_host(spark):
    """The farthest listing is named only if it is alone; listings without a price or an area are left out."""
    alike = dict(room_type="Private room", accommodates=2, neighbourhood_group_cleansed="Ballard")
    prices = {1: ["$10", "$20", "$90"], 2: ["$10", "$20", "$30"], 3: ["$5", "$5"], 4: ["$1", "$50", "$50", "$51"],
              5: ["$10", "ask"], 6: ["$0", "$0", "$7"], 7: ["$9", "$9", "$2", "$2", "$2"]}
    rooms = [dict(alike, id=host * 10 + i, host_id=host, price=p) for host, own in prices.items() for i, p in enumerate(own)]
    rooms.append(dict(alike, id=99, host_id=5, price="$10", neighbourhood_group_cleansed="N/A"))
    got = {r.host_id: (r.listing_count, r.median_price, r.price_spread, r.farthest_listing_id)
           for r in guidance.host_price_consistency.over(warehouse(spark, listings=rooms)).collect()}
    assert got == {1: (3, 20.0, 4.0, 12), 2: (3, 20.0, 1.0, None), 3: (2, 5.0, 0.0, None), 4: (4, 50.0, 1.0, 40),
                   6: (3, 0.0, None, 62), 7: (5, 2.0, 3.5, None)}
