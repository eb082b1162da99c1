"""Lookups read a small part of the stored fact."""

import glob

import pyarrow.parquet as pq
import pytest

from staylake.plans import lookups
from staylake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def stored(spark, sf_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lookups") / "wh")
    wh = Warehouse.from_source(spark, sf_dir)
    lookups.write_for_lookups(wh, path, row_group_bytes=10_000)
    return wh, path


def rows_scanned(df):
    """(rows found, rows that the scan handed on): a row group that is skipped hands on none."""
    found = len(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return found, scan.metrics().apply("numOutputRows").value()


def test_one_listing_reads_few_row_groups(spark, stored):
    wh, path = stored
    files = glob.glob(f"{path}/fact_availability/*/*.parquet")
    groups = sum(pq.ParquetFile(f).metadata.num_row_groups for f in files)
    total = wh.fact.count()
    assert groups > 3 * len(files)
    listing = wh.dim_listing.orderBy("listing_id").limit(1)
    found, read = rows_scanned(lookups.nights_of(spark, path, listing))
    assert found == wh.fact.join(listing, "listing_id", "left_semi").count()
    assert found <= read < total / 3
    missing = spark.createDataFrame([(12345678987,)], "listing_id bigint")
    assert rows_scanned(lookups.nights_of(spark, path, missing))[0] == 0


def test_one_date_reads_its_month(spark, stored):
    wh, path = stored
    found, read = rows_scanned(lookups.nights_on(spark, path, 20160704))
    assert found == wh.fact.where("date_id = 20160704").count() and read < wh.fact.count() / 8
