"""Stored history of listing nights, added to in parts, and the bridge between two revenue totals."""

import datetime as dt
import random
from dataclasses import replace
from decimal import Decimal

import pytest

from staylake.plans import history
from staylake.plans.warehouse import Warehouse
from staylake.schemas import raw_schema

START = dt.datetime(2016, 12, 1)


def feed(n, seed):
    """Made-up observations in no order: several per moment, late ones, repeats and invalid nights."""
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 2, 99]), rng.choice(["2016-12-31", "2017-01-01", "2017-1-1", "no date"]),
             rng.choice(["t", "f", None]), rng.choice(["$20.00", "$30.00", None, "ask"]),
             START + dt.timedelta(hours=rng.randint(0, 40)), START + dt.timedelta(hours=50 + i)) for i in range(n)]
    return rows + rng.sample(rows, n // 5)


def plain_history(rows):
    """Periods worked out night by night."""
    moments = {}
    for update, listing, night, available, price, seen, _ in sorted(rows):
        if night != "no date":
            day = dt.date(*map(int, night.split("-")))
            amount = Decimal(price[1:]) if price and price[0] == "$" else None
            moments.setdefault((listing, day), {})[seen] = (available, amount)
    out = []
    for (listing, day), states in moments.items():
        periods = []
        for seen, state in sorted(states.items()):
            if periods and periods[-1][1] == state:
                periods[-1][2] += 1
            else:
                periods.append([seen, state, 1])
        ends = [p[0] for p in periods[1:]] + [None]
        out += [(listing, day, seen, end, *state, n) for (seen, state, n), end in zip(periods, ends)]
    return sorted(map(str, out))


@pytest.mark.parametrize("seed", [1, 2])
def test_history_added_in_parts_equals_one_run(spark, tmp_path, seed):
    rows, root = feed(120, seed), str(tmp_path / "history")
    random.Random(seed).shuffle(rows)
    for i, part in enumerate([rows[:50], rows[40:90], [], rows[90:], rows[90:]]):
        updates = spark.createDataFrame(part, raw_schema("calendar_updates"))
        history.add_to_history(spark, updates, root, str(tmp_path / f"part{i}"))
    assert sorted(str(tuple(r)) for r in history.read_history(spark, root).collect()) == plain_history(rows)


def test_repeated_part_changes_nothing(spark, tmp_path):
    rows, root = feed(60, 3), str(tmp_path / "history")
    updates = spark.createDataFrame(rows, raw_schema("calendar_updates"))
    for _ in range(2):
        history.add_to_history(spark, updates, root, str(tmp_path / "part"))
    assert sorted(str(tuple(r)) for r in history.read_history(spark, root).collect()) == plain_history(rows)
