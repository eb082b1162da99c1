"""Constraint checks find planted faults; loads refuse them; sinks round-trip text exactly."""

import os
import tempfile

import pytest

from fixture import CALENDAR, LISTINGS, warehouse
from staylake.plans import quality
from staylake.sources.csv import MissingInputError, require_folders


def violations(df, key_cols=("table_name",)):
    return {tuple(r[c] for c in key_cols): r.violations for r in df.collect() if r.violations}


def test_repeated_night_breaks_the_fact_key(spark):
    wh = warehouse(spark, calendar=CALENDAR + [CALENDAR[0]])
    assert violations(quality.check_primary_keys.over(wh)) == {("fact_availability",): 2}


def test_repeated_listing_breaks_the_listing_key(spark):
    wh = warehouse(spark, listings=LISTINGS + [LISTINGS[0]])
    assert violations(quality.check_primary_keys.over(wh))[("dim_listing",)] == 2


def test_unknown_listing_breaks_a_reference(spark):
    wh = warehouse(spark, calendar=CALENDAR + [(99, "2016-12-31", "t", "$10.00")])
    got = violations(quality.check_foreign_keys.over(wh), ("child_table", "child_column"))
    assert got == {("fact_availability", "listing_id"): 1}


def test_invalid_date_gives_a_null_key(spark):
    wh = warehouse(spark, calendar=CALENDAR + [(1, "2015-02-29", "t", "$10.00")])
    assert violations(quality.check_not_null.over(wh), ("table_name", "column_name")) == {
        ("fact_availability", "date_id"): 1}
    nulls = {(r.table_name, r.column_name): r.null_count for r in quality.dq_null_counts.over(wh).collect()}
    assert nulls[("fact_availability", "date_id")] == 1
    assert violations(quality.check_primary_keys.over(wh)) == {("fact_availability",): 1}


def test_unexpected_availability_token_breaks_row_rules(spark):
    wh = warehouse(spark, calendar=CALENDAR + [(2, "2017-01-03", "T", "$10.00")])
    assert violations(quality.check_row_rules.over(wh), ("rule",)) == {("flags_sum_to_1",): 1}
    assert quality.dq_invalid_flags.over(wh).first().invalid_flag_rows == 1


def test_all_prices_missing(spark):
    listings = [{**row, "price": None} for row in LISTINGS]
    calendar = [(lid, d, a, None) for lid, d, a, _ in CALENDAR]
    wh = warehouse(spark, listings=listings, calendar=calendar)
    assert quality.dq_missing_price.over(wh).first().missing_price_rows == len(CALENDAR)
    got = violations(quality.check_not_null.over(wh), ("table_name", "column_name"))
    assert got[("fact_availability", "price")] == len(CALENDAR)


def test_values_too_wide_for_their_types(spark):
    listings = [dict(LISTINGS[0], zipcode="9" * 31, accommodates=40000, bathrooms=1000.0), *LISTINGS[1:]]
    wh = warehouse(spark, listings=listings)
    got = violations(quality.check_column_types.over(wh), ("table_name", "column_name", "rule"))
    assert got == {("dim_location", "zipcode", "length"): 1, ("dim_listing", "accommodates", "range"): 1,
                   ("dim_listing", "bathrooms", "precision"): 1}


def test_missing_folders_are_all_named(spark, tmp_path):
    os.makedirs(tmp_path / "dim_date")
    folders = {name: str(tmp_path / name) for name in ("dim_date", "dim_listing", "fact_availability")}
    with pytest.raises(MissingInputError) as err:
        require_folders(spark, folders)
    assert "dim_listing" in str(err.value) and "fact_availability" in str(err.value)
    assert "dim_date" not in str(err.value)
