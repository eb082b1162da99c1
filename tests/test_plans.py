"""Plan shape: no Python evaluation, pruned scans, and the fact reduced before it meets dimensions."""

import re

import pytest

from staylake.plans import analytics, measures, quality, reports, warehouse
from staylake.plans.cleaning import parsed_nights, priced_nights

QUERIES = [reports.revenue_by_area, reports.area_matrix, reports.host_portfolio, measures.revenue_ytd,
           reports.time_grain_summary, analytics.booking_streaks, quality.check_foreign_keys,
           warehouse.star_join, analytics.price_outliers]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", QUERIES, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    text = plan(job(spark, sf_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)


def scanned(text: str, table: str) -> list[set[str]]:
    """The columns of each scan of ``table`` in a plan."""
    found = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*" + table, text)
    assert found, table
    return [{re.sub(r"#\d+L?", "", c).strip() for c in cols.split(",")} for cols in found]


def test_scans_read_only_needed_columns(spark, sf_dir):
    """Queries read stored nights; the plan that stores them reads what it needs of the raw tables."""
    wh = warehouse.Warehouse.from_source(spark, sf_dir)
    stored, = scanned(plan(reports.revenue_by_area.over(wh)), "/nights-")
    assert stored == {"listing_id", "available", "price"}
    storing = plan(parsed_nights(priced_nights(wh.raw.calendar, wh.raw.listings)))
    assert all(c <= {"listing_id", "date", "available", "price"} for c in scanned(storing, r"calendar\.parquet"))
    assert all(c <= {"id", "price"} for c in scanned(storing, r"listings\.parquet"))


def test_review_filter_reaches_the_scan(spark, sf_dir):
    text = plan(analytics.review_gaps(spark, sf_dir))
    assert re.search(r"FileScan parquet[^\n]*reviews\.parquet[^\n]*PushedFilters: \[IsNotNull\(listing_id\)", text)


def test_fact_is_aggregated_before_the_listing_join(spark, sf_dir):
    df = reports.revenue_by_area(spark, sf_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # the calendar side reaches the full outer join only through an aggregate per listing
    join = text.index("FullOuter")
    assert "Aggregate [listing_id" in text[join:]
