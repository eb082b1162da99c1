"""Approximate queries within their error bounds, listing groups against union-find,
and models against their held-out quality bars."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from fixture import warehouse

from staylake.plans import approximate, graph, models
from staylake.plans.warehouse import Warehouse


def sql(source_dir, query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("listings", "calendar", "reviews", "calendar_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    return con.execute(query).df()


VALID = "regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_listings_per_month_within_five_percent(spark, source):
    got = approximate.approx_listing_count_by_month(spark, source).toPandas()
    exact = sql(source, f"""SELECT year(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS year,
        month(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS month, count(DISTINCT listing_id) AS n
        FROM calendar WHERE {VALID} GROUP BY 1, 2""")
    m = exact.merge(got, on=["year", "month"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m.approx_listings - m.n).abs() <= 0.05 * m.n).all()


def test_distinct_reviewers_per_year_within_five_percent(spark, source):
    got = approximate.approx_reviewers_by_year(spark, source).toPandas()
    exact = sql(source, f"""SELECT year(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS year, count(*) AS r,
        count(DISTINCT reviewer_id) AS n FROM reviews WHERE {VALID} GROUP BY 1""")
    m = exact.merge(got, on="year")
    assert len(m) == len(exact) == len(got)
    assert (m.r == m.reviews).all()
    assert ((m.approx_reviewers - m.n).abs() <= 0.05 * m.n).all()


def _rank_ok(sorted_values, value, target_rank, tolerance):
    positions = np.nonzero(sorted_values == value)[0]
    return len(positions) > 0 and np.min(np.abs(positions + 1 - target_rank)) <= tolerance


def test_price_quantiles_within_rank_error(spark, source):
    wh = Warehouse.from_source(spark, source)
    got = approximate.approx_price_quantiles(spark, source).toPandas()
    prices = (wh.star.where("listing_name IS NOT NULL").select("room_type", "price").toPandas())
    assert set(got.room_type) == set(prices.room_type)
    for r in got.itertuples():
        v = np.sort(prices[prices.room_type == r.room_type].price.astype(float).to_numpy())
        assert r.nights == len(v)
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75), (r.q90, 0.9)):
            assert _rank_ok(v, float(q), p * len(v), 0.01 * len(v) + 1)


def test_latency_quantiles_within_rank_error(spark, source):
    got = approximate.update_latency_quantiles(spark, source).toPandas()
    rows = sql(source, """SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day,
        epoch_us(received_at) / 1e6 - epoch_us(scraped_at) / 1e6 AS delay
        FROM (SELECT DISTINCT ON (update_id) * FROM calendar_updates)""")
    rows["day"] = pd.to_datetime(rows.day).dt.date
    groups = {d: np.sort(g.delay.to_numpy()) for d, g in rows.groupby("day")}
    assert set(got.day) == set(groups)
    for r in got.itertuples():
        v = groups[r.day]
        assert r.rows == len(v)
        for q, p in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            close = np.abs(v - q) <= 1e-6
            assert close.any()
            ranks = np.nonzero(close)[0] + 1
            assert np.min(np.abs(ranks - p * len(v))) <= 0.01 * len(v) + 1


def test_heavy_listings(spark, source):
    got = approximate.feed_heavy_listings(spark, source).toPandas()
    exact = sql(source, "SELECT listing_id, count(*) AS n, (SELECT count(*) FROM calendar_updates) AS total "
                        "FROM calendar_updates GROUP BY 1")
    must = set(exact[exact.n >= 0.01 * exact.total].listing_id)
    never = set(exact[exact.n < 0.009 * exact.total].listing_id)
    assert must <= set(got.listing_id) and not (never & set(got.listing_id))
    m = got.merge(exact, on="listing_id")
    assert ((m.approx_rows - m.n).abs() <= 0.001 * m.total).all()


def test_shared_property_groups_match_union_find(spark, source):
    got = graph.shared_property_groups(spark, source).toPandas()
    raw = pd.read_parquet(os.path.join(source, "listings.parquet"))[["id", "host_id", "latitude", "longitude"]]
    parent = {i: i for i in raw.id}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def link(ids):
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)

    for _, g in raw.dropna(subset=["host_id"]).groupby("host_id"):
        link(list(g.id))
    for _, g in raw.dropna(subset=["latitude", "longitude"]).groupby(["latitude", "longitude"]):
        link(list(g.id))
    comp = {i: find(i) for i in raw.id}
    size = pd.Series(comp).value_counts()
    expected = {(i, c, size[c]) for i, c in comp.items()}
    assert {(r.listing_id, r.group_id, r.group_size) for r in got.itertuples()} == expected


def test_price_model_beats_the_median_by_a_fifth(spark, source):
    scored = models.listing_price_model(spark, source).toPandas()
    wh = Warehouse.from_source(spark, source)
    train = models.priced_listings(wh).where(~models.held_out()).toPandas()
    median = float(train.price.astype(float).median())
    actual = scored.actual_price.astype(float)
    assert len(scored) == len(models.priced_listings(wh).where(models.held_out()).toPandas())
    model_mae = (actual - scored.predicted_price).abs().mean()
    baseline_mae = (actual - median).abs().mean()
    assert model_mae <= 0.8 * baseline_mae


def test_location_clusters_assign_nearest_centre(spark, source):
    got = models.listing_location_clusters(spark, source).toPandas()
    unplaced = got.latitude.isna() | got.longitude.isna()
    assert (got.cluster_id.isna() == unplaced).all()
    got = got[~unplaced]
    centres = got.drop_duplicates("cluster_id")[["cluster_id", "center_latitude", "center_longitude"]]
    pts = got[["latitude", "longitude"]].to_numpy()
    c = centres[["center_latitude", "center_longitude"]].to_numpy()
    nearest = centres.cluster_id.to_numpy()[np.argmin(((pts[:, None, :] - c[None]) ** 2).sum(-1), axis=1)]
    assert (nearest == got.cluster_id.to_numpy()).mean() > 0.99
    assert got.groupby("cluster_id").size().to_dict() == got.drop_duplicates("cluster_id").set_index(
        "cluster_id").cluster_size.to_dict()


def test_booking_forecast_beats_the_base_rate_on_later_nights(spark, source):
    got = models.booking_propensity_model(spark, source).toPandas()
    weights = got.nights / got.nights.sum()
    model_error = (weights * (got.booking_rate - got.predicted_booking_rate) ** 2).sum()
    base_error = (weights * (got.booking_rate - got.training_booking_rate) ** 2).sum()
    assert model_error < 0.5 * base_error
    assert got.predicted_booking_rate.between(0, 1).all()


def test_price_model_takes_any_number_of_neighbourhoods(spark):
    listings = [dict(id=i, room_type="Private room", price=f"${50 + i % 500}.00", accommodates=1 + i % 5,
                     neighbourhood_cleansed=f"area {i % 500}", latitude=47.0, longitude=-122.0) for i in range(1500)]
    scored = models.listing_price_model.over(warehouse(spark, listings=listings)).collect()
    assert len(scored) == 300 and all(r.predicted_price > 0 for r in scored)


def test_listings_without_coordinates_stay_unclustered(spark):
    listings = [dict(id=i, latitude=47.0 + i / 10 if i else None, longitude=-122.0) for i in range(12)]
    got = {r.listing_id: r for r in models.listing_location_clusters.over(warehouse(spark, listings=listings)).collect()}
    assert len(got) == 12 and got[0].cluster_id is None
    assert all(got[i].cluster_id is not None for i in range(1, 12))
