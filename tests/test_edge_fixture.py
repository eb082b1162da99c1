"""Expected values on the four-listing fixture."""

from decimal import Decimal

import pytest

from fixture import warehouse
from staylake.plans import measures, reports


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse(spark)


def test_median_is_taken_after_the_listing_fill(wh):
    # Before the listing fill it would be 60.50.
    assert wh.night_price_median.first()["median_price"] == Decimal("80.50")


def test_listing_without_price_takes_the_night_median(wh):
    row = wh.clean_listings.where("id = 3").first()
    assert row.price == Decimal("80.50")  # not the listings' own median of 70.00
    assert row.bathrooms == 1.5
    assert (row.latitude, row.longitude) == (47.61, -122.35)
    assert row.room_type == "Unknown" and row.city == "Seattle" and row.zipcode == "Unknown"


def test_dimensions(wh):
    assert wh.dim_location.count() == 3
    assert [r.room_type for r in wh.dim_room_type.orderBy("room_type_id").collect()] == [
        "Entire home/apt", "Private room", "Unknown"]
    listing = {r.listing_id: r for r in wh.dim_listing.collect()}
    assert [listing[i].actual_review_count for i in (1, 2, 3, 4)] == [2, 1, 0, 0]
    assert str(listing[1].first_review_date) == "2015-05-01"
    assert str(listing[1].last_review_date) == "2015-07-01"
    assert listing[3].first_review_date is None


def test_fact_prices_and_revenue(wh):
    got = {(r.listing_id, r.date_id): (r.price, r.estimated_revenue) for r in wh.fact.collect()}
    assert got[(1, 20161231)] == (Decimal("100.00"), Decimal("0.00"))
    assert got[(1, 20170101)] == (Decimal("1200.00"), Decimal("1200.00"))
    assert got[(1, 20170102)] == (Decimal("1200.00"), Decimal("1200.00"))
    assert got[(3, 20161231)] == (Decimal("80.50"), Decimal("80.50"))


def test_headline_measures(wh):
    o = measures.overview_kpis.over(wh).first()
    assert o.listing_count == 4
    assert o.booking_rate == pytest.approx(4 / 7)
    assert o.estimated_revenue == Decimal("2520.50")
    assert o.avg_daily_price == pytest.approx(2741.50 / 7)
    k = measures.listing_kpis.over(wh).first()
    assert k.revenue_per_listing == pytest.approx(630.125)
    assert k.avg_listing_price == pytest.approx(350.125)
    assert k.avg_review_score == pytest.approx(67.5)
    assert k.total_reviews == 3


def test_area_revenue_keeps_listings_without_nights(wh):
    rows = {r.neighbourhood_group_cleansed: r for r in reports.revenue_by_area.over(wh).collect()}
    assert rows["Ballard"].listing_count == 1 and rows["Ballard"].estimated_revenue is None
    assert rows["Downtown"].estimated_revenue == Decimal("2440.00")
    assert rows["Unknown"].estimated_revenue == Decimal("80.50")


def test_year_to_date_carries_and_restarts(wh):
    ytd = measures.revenue_ytd.over(wh).groupBy("date").agg({"ytd_revenue": "sum"}).collect()
    got = {str(r.date): r[1] for r in ytd}
    assert got == {"2016-12-31": Decimal("120.50"), "2017-01-01": Decimal("1200.00"),
                   "2017-01-02": Decimal("2400.00")}


def test_month_slicer_reaches_nights_not_listings(wh):
    r = measures.sliced_kpis_of(wh, month_names=["January"]).first()
    assert r.listing_count == 4
    assert r.estimated_revenue == Decimal("2400.00")
    r = measures.sliced_kpis_of(wh, room_types=["Private room"]).first()
    assert r.listing_count == 2 and r.estimated_revenue == Decimal("40.00")
    r = measures.sliced_kpis_of(wh, month_names=["March"]).first()
    assert r.listing_count == 4 and r.estimated_revenue is None and r.booking_rate is None


def test_ratios_add_up(wh):
    o = measures.overview_kpis.over(wh).first()
    assert o.booking_rate + o.availability_rate == pytest.approx(1.0)


def test_results_do_not_depend_on_partitioning(spark, wh):
    base = sorted(reports.area_matrix.over(wh).collect())
    spread = warehouse(spark)
    spread.raw = type(spread.raw)(listings=spread.raw.listings.repartition(3),
                                  calendar=spread.raw.calendar.repartition(5), reviews=spread.raw.reviews)
    assert sorted(reports.area_matrix.over(spread).collect()) == base
