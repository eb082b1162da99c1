"""Stored order, repair of stopped merges, and the feed streams, on small tables."""

import datetime as dt
import glob
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
from staylake.schemas import raw_schema
from staylake.streaming import feed
from staylake.streaming.feed import (
    latest_observations,
    merge_into_latest,
    read_latest,
    run_hourly_volume,
    run_latest_stream,
)

START = dt.datetime(2016, 12, 1, 12)


def feed_rows(first, n):
    """Observations of 5 listings over two months; later ids are observed later."""
    return [(i, i % 5, f"2016-{11 + i % 2}-{1 + i % 28:02d}", "tf"[i % 3 == 0], f"${i}.00",
             START + dt.timedelta(hours=i), START + dt.timedelta(hours=i + 1)) for i in range(first, first + n)]


def newest(rows):
    best = {}
    for row in rows:
        key = (row[1], dt.date.fromisoformat(row[2]))
        best[key] = max(best.get(key, row), row, key=lambda r: (r[5], r[0]))
    return sorted((*k, r[3], Decimal(r[4][1:]), r[0]) for k, r in best.items())


def latest(spark, path):
    return sorted((r.listing_id, r.night, r.available, r.price, r.update_id) for r in read_latest(spark, path).collect())


def land(spark, rows, path):
    spark.createDataFrame(rows, raw_schema("calendar_updates")).coalesce(1).write.mode("append").parquet(path)


def in_order(path):
    for file in glob.glob(f"{path}/year_month=*/part-*.parquet"):
        rows = pq.read_table(file, columns=["listing_id", "date_id"], partitioning=None).to_pylist()
        keys = [(r["listing_id"], r["date_id"]) for r in rows]
        assert keys == sorted(keys)


def test_replayed_batch_restores_a_lost_month(spark, tmp_path):
    table = str(tmp_path / "latest")
    merge = merge_into_latest(table, str(tmp_path / "stage"))

    def batch(rows):
        return latest_observations(spark.createDataFrame(rows, raw_schema("calendar_updates")))

    merge(batch(feed_rows(0, 60)), 0)
    merge(batch(feed_rows(60, 20)), 1)
    assert latest(spark, table) == newest(feed_rows(0, 80))
    shutil.rmtree(f"{table}/year_month=2016-11")
    merge(batch(feed_rows(60, 20)), 1)
    assert latest(spark, table) == newest(feed_rows(0, 80))


def test_stream_resumes_with_files_waiting(spark, tmp_path):
    landing, table, state = (str(tmp_path / x) for x in ("landing", "latest", "state"))
    land(spark, feed_rows(0, 40), landing)
    run_latest_stream(spark, landing, table, state, partitions=2)
    land(spark, feed_rows(40, 30), landing)
    land(spark, feed_rows(20, 30), landing)  # redelivered rows
    run_latest_stream(spark, landing, table, state, partitions=2)
    assert latest(spark, table) == newest(feed_rows(0, 70))


def test_hourly_volume_closes_past_hours(spark, tmp_path):
    rows = feed_rows(0, 30)
    beat = [(999, 1, None, None, None, START + dt.timedelta(hours=200), START + dt.timedelta(hours=200))]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "hours")
    land(spark, rows + rows[:5], landing)
    land(spark, beat, landing)
    run_hourly_volume(spark, landing, out, str(tmp_path / "state"), partitions=2)
    got = spark.read.parquet(out).collect()
    assert len(got) == 30 and all((r.observations, r.listings) == (1, 1) for r in got)


def test_merges_are_planned_by_the_callers_session(spark, tmp_path, monkeypatch):
    planned = []
    replace = feed.replace_months
    monkeypatch.setattr(feed, "replace_months", lambda session, *rest: (
        planned.append(session.conf.get("spark.sql.adaptive.enabled")), replace(session, *rest)))
    landing, table = str(tmp_path / "landing"), str(tmp_path / "latest")
    land(spark, feed_rows(0, 40), landing)
    run_latest_stream(spark, landing, table, str(tmp_path / "state"), partitions=2)
    assert planned == ["true"]
    assert latest(spark, table) == newest(feed_rows(0, 40))


def test_hourly_volume_keeps_no_state_for_every_id(spark, tmp_path):
    rows = [(i, i % 150, "2016-12-24", "tf"[i % 4 == 0], None, START + dt.timedelta(seconds=i), START + dt.timedelta(minutes=20))
            for i in range(900)]
    beat = [(999, 1, "2016-12-24", None, None, START + dt.timedelta(hours=200), START + dt.timedelta(hours=200))]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "hours")
    land(spark, rows, landing)
    land(spark, rows[:90], landing)  # redelivered rows
    land(spark, beat, landing)
    query = run_hourly_volume(spark, landing, out, str(tmp_path / "state"), partitions=2)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(START, 900, 225, 150)]
    assert max(state.numRowsTotal for p in query.recentProgress for state in p.stateOperators) <= feed.LISTING_GROUPS + 1


def test_latest_stream_does_not_count_its_keys(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "latest")
    land(spark, feed_rows(0, 40), landing)
    query = run_latest_stream(spark, landing, table, str(tmp_path / "state"), partitions=2)
    states = [state for p in query.recentProgress for state in p.stateOperators]
    assert sum(s.numRowsUpdated for s in states) == len(newest(feed_rows(0, 40)))
    assert all(s.numRowsTotal <= 0 for s in states)
    assert latest(spark, table) == newest(feed_rows(0, 40))
