"""Segment reports, area checks, booking gaps and slicers on small tables."""

from decimal import Decimal

import pytest
from fixture import CALENDAR, LISTINGS, REVIEWS, warehouse
from pyspark.sql import functions as F

from staylake.plans import analytics, measures, quality, reports, segments
from staylake.plans.measures import Slicers, measures_by


def test_month_slicer_changes_nights_but_not_listing_counts(spark):
    wh = warehouse(spark)
    whole = {r.room_type: r for r in measures_by(wh, ["room_type"]).collect()}
    january = {r.room_type: r for r in measures_by(wh, ["room_type"], Slicers(month_names=["January"])).collect()}
    assert {k: r.listing_count for k, r in whole.items()} == {k: r.listing_count for k, r in january.items()}
    assert any(whole[k].estimated_revenue != january[k].estimated_revenue for k in whole)
    by_month = {r.month_name: r.estimated_revenue for r in measures_by(wh, ["month_name"]).collect()}
    assert sum(by_month.values()) == wh.fact.agg(F.sum("estimated_revenue")).first()[0]


def test_dashboard_has_every_selection(spark):
    rows = measures.sliced_dashboard.over(warehouse(spark)).collect()
    assert {r.selection for r in rows} >= {"all", "summer"}
    assert all(r.value is not None for r in rows if r.grouping == "month")


def test_oversized_price_is_reported_and_not_replaced(spark):
    wh = warehouse(spark, calendar=[(1, "2016-12-31", "f", "$99,999,999,999.00"), (1, "2017-01-01", "t", "$50.00")])
    assert sorted((r.price for r in wh.clean_calendar.collect()), key=str) == [Decimal("50.00"), None]
    found = {(r.column_name, r.violations) for r in quality.check_column_types.over(wh).collect() if r.violations}
    assert found == {("price", 1), ("estimated_revenue", 1)}


def test_gap_shorter_than_minimum_stay(spark):
    listings = [dict(row, minimum_nights=3) for row in LISTINGS]
    nights = [(1, f"2016-03-{d:02d}", a, "$10.00") for d, a in enumerate("fttfttttfttf" "t", 1)]
    nights += [nights[1], (1, "2016-03-02", "t", "$30.00")]
    got = segments.unsellable_gaps.over(warehouse(spark, listings=listings, calendar=nights)).collect()
    assert sorted((str(r.start_date), str(r.end_date), r.nights, r.lost_revenue) for r in got) == [
        ("2016-03-02", "2016-03-03", 2, 30.0), ("2016-03-10", "2016-03-11", 2, 20.0)]


@pytest.mark.parametrize("since, scraped, years", [
    ("2010-02-15", "2016-02-14", 5), ("2010-02-15", "2016-02-15", 6), ("2010-2-1", "2016-1-31", 5),
    ("2016-05-01", "2016-04-30", None), ("junk", "2016-04-30", None)])
def test_tenure_in_complete_years(spark, since, scraped, years):
    wh = warehouse(spark, listings=[dict(row, host_since=since, last_scraped=scraped) for row in LISTINGS])
    assert {r.tenure_years for r in segments.host_tenure_summary.over(wh).collect()} == {years}


def test_counts_cover_all_listings(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/listings.parquet").count()
    for query in (segments.cleaning_fee_effect, segments.host_tenure_summary):
        assert query(spark, odd_dir).agg(F.sum("listing_count")).first()[0] == n
    cities = segments.city_spelling_variants(spark, odd_dir).collect()
    assert all(r.city_key == r.city_key.lower().strip() for r in cities) and any(r.spellings > 1 for r in cities)
    issues = {r.issue for r in segments.neighbourhood_conformance(spark, odd_dir).collect()}
    assert issues <= {"missing_neighbourhood", "unknown_neighbourhood", "missing_group", "wrong_group"}


def test_booking_pace_counts_utc_days_in_any_time_zone(spark, odd_dir):
    before = sorted(map(tuple, segments.booking_pace(spark, odd_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(tuple, segments.booking_pace(spark, odd_dir).collect())) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_review_recency_ends_at_each_listings_own_scrape(spark):
    listings = spark.createDataFrame([(1, "2016-02-01"), (2, "2015-01-01"), (3, "soon")], "id long, last_scraped string")
    reviews = spark.createDataFrame([(i, "2016-01-01") for i in (1, 2, 3, 4)], "listing_id long, date string")
    got = {r.listing_id: r.days_since_last_review for r in analytics.review_gaps_of(reviews, listings).collect()}
    assert got == {1: 31, 2: -365, 3: None, 4: None}


SLICED_REPORTS = [reports.listings_by_room_type, reports.listing_map, reports.area_matrix, reports.top_listings_by_revenue,
                  reports.top_neighbourhoods_by_price, reports.area_leaderboard, reports.listing_attribute_summary,
                  reports.room_type_scorecard, reports.revenue_by_area, reports.rates_by_month, measures.overview_kpis,
                  measures.revenue_per_listing, reports.price_vs_review_score]


@pytest.fixture(scope="module")
def sliced_and_small(spark):
    """A warehouse sliced by room type and area, and one built of only the chosen listings."""
    some = [row for row in LISTINGS if row.get("room_type") == "Private room"]
    ids = {row["id"] for row in some}
    nights = [n for n in CALENDAR if n[0] in ids]
    small = warehouse(spark, listings=some, calendar=nights, reviews=[r for r in REVIEWS if r[1] in ids])
    return measures.sliced(warehouse(spark), Slicers(room_types=["Private room"], neighbourhood_groups=["Downtown", "Ballard"])), small


@pytest.mark.parametrize("report", SLICED_REPORTS, ids=lambda r: r.__name__)
def test_sliced_report_equals_report_on_the_chosen_listings(sliced_and_small, report):
    sliced, small = sliced_and_small
    assert sorted(map(str, report.over(sliced).collect())) == sorted(map(str, report.over(small).collect()))


def test_leaders_without_slicers_equal_their_reports(spark, sf_dir):
    found = reports.sliced_leaders(spark, sf_dir).where("selection = 'all'").collect()
    top = reports.top_listings_by_revenue(spark, sf_dir).collect()
    assert {(r.item, r.figure) for r in found if r.chart == "listing_revenue"} == {
        (str(r.listing_id), float(r.estimated_revenue)) for r in top}
    areas = reports.area_leaderboard(spark, sf_dir).collect()
    assert {(r.item, r.place) for r in found if r.chart == "area_price"} == {
        (r.neighbourhood_group_cleansed, r.price_rank) for r in areas if r.price_rank}


def test_a_month_slicer_keeps_earlier_months_in_totals_to_date(spark):
    wh = warehouse(spark, calendar=[(1, "2016-01-31", "f", "$10.00"), (2, "2016-02-02", "f", "$5.00"), (1, "2016-02-01", "t", "$9.00")])
    rows = measures.revenue_to_date(wh, Slicers(month_names=["February"])).orderBy("date").collect()
    assert [(r.date.day, r.mtd_revenue, r.ytd_revenue) for r in rows] == [(1, 0, 10), (2, 5, 15)]
