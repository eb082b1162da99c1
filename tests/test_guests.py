"""Shared guests against counting all pairs, and telling words of small made-up reviews."""

import random
from collections import Counter
from itertools import permutations

import pytest

from staylake.plans import guests


@pytest.mark.parametrize("paired_listings", [1, 3, 8, 1000])
def test_equals_counting_all_pairs(spark, paired_listings):
    """Whatever number of listings makes a guest frequent, with one guest who was nearly everywhere."""
    rng = random.Random(5)
    stays = [(rng.randint(1, 40), int(rng.expovariate(0.1))) for _ in range(300)]
    stays += [(i, 900) for i in range(1, 38)] + stays[:20]
    stays += [(77, 901), (78, 902)]  # no guest in common with any other
    visited = {}
    for listing, guest in stays:
        visited.setdefault(guest, set()).add(listing)
    shared = Counter(pair for places in visited.values() for pair in permutations(places, 2))
    expected = set()
    for listing in {s[0] for s in stays}:
        own = len({g for place, g in stays if place == listing})
        ranked = sorted((-n, b) for (a, b), n in shared.items() if a == listing)[:5]
        expected |= {(listing, i + 1, b, -n, -n / own) for i, (n, b) in enumerate(ranked)}
    df = spark.createDataFrame(stays, "listing_id long, guest long")
    got = guests.shared_guests(df, paired_listings=paired_listings).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_telling_terms(spark):
    texts = [("a", "Ferry, FERRY view"), ("a", "ferry été"), ("a", None), ("a", "123 !"), ("b", "view park"), ("b", "park")]
    got = {(r.area, r.word): r for r in guests.telling_terms(spark.createDataFrame(texts, "area string, text string"), "area").collect()}
    assert set(got) == {("a", "ferry"), ("a", "été"), ("b", "park")}
    ferry = got["a", "ferry"]
    assert (ferry.review_count, ferry.share, ferry.share_elsewhere, ferry.score, ferry.place) == (2, 1.0, 0.0, 4.0, 1)
    assert got["a", "été"].place == 2


def test_one_group_has_no_telling_terms(spark):
    assert guests.telling_terms(spark.createDataFrame([("a", "ferry")], "area string, text string"), "area").count() == 0
