"""Invariants of the warehouse on the generated tables, and the parsers against plain Python."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from staylake.functions import parse_day, parse_money
from staylake.plans import measures, reports
from staylake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf_dir):
    return Warehouse.from_source(spark, sf_dir)


def test_one_fact_row_per_calendar_row(wh):
    assert wh.fact.count() == wh.raw.calendar.count()
    assert wh.dim_listing.count() == wh.raw.listings.count()


def test_surrogate_keys_are_dense(wh):
    for df, key in ((wh.dim_room_type, "room_type_id"), (wh.dim_location, "location_id")):
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_subtotals_add_up(wh):
    rows = reports.area_matrix.over(wh).collect()
    total = [r for r in rows if r.level == "total"][0]
    groups = [r for r in rows if r.level == "group"]
    assert sum(r.listing_count for r in groups) == total.listing_count
    assert sum(r.estimated_revenue or 0 for r in groups) == total.estimated_revenue
    for g in groups:
        kids = [r for r in rows if r.level == "neighbourhood" and r.neighbourhood_group_cleansed
                == g.neighbourhood_group_cleansed]
        assert sum(r.listing_count for r in kids) == g.listing_count


def test_area_revenue_adds_up_to_the_fact(wh):
    total = wh.fact.agg(F.sum("estimated_revenue")).first()[0]
    assert sum(r.estimated_revenue or 0 for r in reports.revenue_by_area.over(wh).collect()) == total


def test_year_end_ytd_is_the_year_revenue(wh):
    ytd = measures.revenue_ytd.over(wh)
    last = ytd.groupBy(F.year("date").alias("y")).agg(F.max("date").alias("d"))
    at_end = ytd.join(last, ytd["date"] == last["d"]).groupBy("y").agg(F.sum("ytd_revenue").alias("r"))
    by_year = {}
    for r in reports.revenue_trend.over(wh).collect():
        if r.year is not None and r.estimated_revenue is not None:
            by_year[r.year] = by_year.get(r.year, 0) + r.estimated_revenue
    for r in at_end.collect():
        assert r.r == by_year[r.y]


def test_rates_add_to_one_minus_invalid_flags(wh):
    o = measures.overview_kpis.over(wh).first()
    invalid = wh.fact.where(F.col("available_flag") + F.col("booked_flag") != 1).count()
    assert o.booking_rate + o.availability_rate == pytest.approx(1 - invalid / wh.fact.count())


def python_money(text):
    if text is None:
        return None
    cleaned = text.replace("$", "").replace(",", "").strip()
    try:
        value = Decimal(cleaned)
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    value = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP, context=Context(prec=60))
    return max(min(value, Decimal("9999999999999999.99")), Decimal("-9999999999999999.99"))


def python_day(text):
    if text is None:
        return None
    parts = text.split("-")
    if len(parts) != 3 or len(parts[0]) != 4 or not all(p.isdigit() and p.isascii() for p in parts) \
            or not all(1 <= len(p) <= 2 for p in parts[1:]):
        return None
    try:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def test_parsers_match_plain_python(spark):
    rnd = random.Random(11)
    money = [None, "", "ask", "($5.00)", "$ 85", "N/A", "$1,250.00", "1.234,56", "$0.005", "-$3", "$99,999,999,999.00", "1" + "0" * 30]
    money += [f"${rnd.randint(0, 99999):,}.{rnd.randint(0, 99):02d}" for _ in range(150)]
    money += [f"{rnd.random() * 1000:.3f}" for _ in range(50)]
    days = [None, "", "2016-02-30", "2015-02-29", "2016-02-29", "not-a-date", "04/01/2016", "2016-1-4",
            "2016-13-01", "16-01-04", "2016-01-04T00:00"]
    days += [f"{rnd.randint(1990, 2030)}-{rnd.randint(0, 13)}-{rnd.randint(0, 32):0{rnd.choice([1, 2])}d}"
             for _ in range(200)]
    df = spark.createDataFrame([(m, d) for m in money for d in days[:1]] + [(None, d) for d in days],
                               "m string, d string")
    got = df.select("m", "d", parse_money("m").alias("pm"), parse_day("d").alias("pd")).collect()
    for r in got:
        assert r.pm == python_money(r.m), r.m
        assert r.pd == python_day(r.d), r.d
