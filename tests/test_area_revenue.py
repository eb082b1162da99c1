"""The live revenue report against the same report over the merged fact."""

import datetime as dt
import random

import pytest
from fixture import warehouse
from staylake.schemas import raw_schema
from staylake.streaming.area_revenue import read_area_revenue, run_area_revenue

START = dt.datetime(2016, 12, 1)
REPEATED = [(1, "2016-12-31", "f", "$100.00")] * 2 + [(4, "2017-01-01", "f", "$3.00"), (99, "2017-01-01", "f", "$2.00"),
                                                      (2, "2016-12-31", "f", None), (2, "no date", "f", "$9.00")]


def feed(n, seed=4):
    """Observations of known and unknown listings in no order, some late, some repeated."""
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 2, 3, 99, 98]), rng.choice(["2016-12-31", "2017-01-01", "2017-1-2", "2017-02-30"]),
             rng.choice(["t", "f", None, "T"]), rng.choice(["$20.00", None, "ask", f"${i}.50"]),
             START + dt.timedelta(hours=rng.randint(0, 30)), START + dt.timedelta(hours=40 + i)) for i in range(n)]
    return rows + rng.sample(rows, n // 5)


def found(spark, path):
    return sorted(map(str, read_area_revenue(spark, path).collect()))


def test_merges_are_planned_by_the_warehouse_session(spark, tmp_path, monkeypatch):
    planned = []
    monkeypatch.setattr("staylake.streaming.area_revenue.upsert_fact", lambda session, path, rows, stage: planned.extend(
        s.conf.get("spark.sql.adaptive.enabled") for s in (session, rows.sparkSession)))
    landing = str(tmp_path / "landing")
    spark.createDataFrame(feed(12), raw_schema("calendar_updates")).coalesce(1).write.parquet(landing)
    run_area_revenue(warehouse(spark, calendar=REPEATED), landing, str(tmp_path / "live"), partitions=2)
    assert planned == ["true", "true"]
