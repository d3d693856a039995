"""Attrition scores and behaviour groups. All customers and transactions are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product
from math import log1p
from statistics import fmean, pstdev

import pytest
from build import tables

from vaultlens.operators.attrition import attrition_scores
from vaultlens.operators.behaviour import behaviour_groups

CUTOFF = dt.date(2024, 10, 1)


def _feed(rng, customers):
    """Busy customers come every few days, quiet ones rarely; some transactions are booked weeks later."""
    rows = []
    for c in range(customers):
        day = dt.date(2023, 9, 1) + dt.timedelta(days=rng.randrange(60))
        while day < dt.date(2024, 12, 31):
            late = rng.choice((0, 0, 0, 40))
            booked = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=late)
            rows.append((f"T{len(rows)}", f"A{c}", day, 5.0, rng.choice(("deposit", "transfer", " FEE ")), booked))
            day += dt.timedelta(days=1 + int(rng.expovariate(1 / (10 if c % 2 else 120))))
    return rows


@pytest.fixture()
def ckpt(spark, scratch):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch)


def test_attrition_scores(spark, ckpt):
    rows = _feed(random.Random(2), 120)
    accounts = [(f"A{c}", f"C{c}", "checking", 0.0, 0.0) for c in range(120)]
    customers = [(f"C{c}", None, None, None) for c in range(119)]
    known = [r for r in rows if r[5] < dt.datetime(2024, 10, 1)]
    build = lambda feed, people: tables(spark, customers=people, accounts=accounts, transactions=feed)
    got = {r[0]: r[1] for r in attrition_scores(build(rows, customers)).collect()}
    active = {f"C{r[1][1:]}" for r in known if r[4] != " FEE " and CUTOFF - dt.timedelta(days=180) <= r[2] < CUTOFF}
    assert set(got) == active - {"C119"}
    quiet, busy = ([p for c, p in got.items() if int(c[1:]) % 2 == odd] for odd in (0, 1))
    assert fmean(quiet) > 0.25 > fmean(busy) and all(0 <= p <= 1 for p in got.values())

    again = {r[0]: r[1] for r in attrition_scores(build(known + known[::7], customers + customers[:9])).collect()}
    assert again == pytest.approx(got, abs=1e-6)
    recent = [r for r in known if r[2] >= dt.date(2024, 9, 1)]
    assert {r[1] for r in attrition_scores(build(recent, customers)).collect()} == {0.5}
    assert attrition_scores(build([], [])).count() == 0


def _spread(points, groups):
    """The total squared distance between points and their group's mean."""
    total = 0.0
    for g in set(groups):
        members = [p for p, at in zip(points, groups, strict=True) if at == g]
        total += sum((x - fmean(axis)) ** 2 for axis in zip(*members, strict=True) for x in axis)
    return total


def test_behaviour_groups_are_as_tight_as_any(spark, ckpt):
    rng = random.Random(5)
    n = 9
    customers = [(f"C{c}", None, None, None) for c in range(n)]
    accounts = [(f"A{c}", f"C{c}", "savings", rng.choice((-50.0, 10.0, 5e4)) * rng.uniform(1, 3), 0.0) for c in range(n - 1)]
    loans = [(f"L{c}", f"C{c}", None, rng.uniform(1e4, 1e5), 0.1, 0) for c in range(0, n, 2)]
    feed = [(f"T{i}", f"A{rng.randrange(n // 2)}", None, 1.0, "fee", dt.datetime(2024, 1, 1)) for i in range(40)]
    t = tables(spark, customers=customers + customers[:3], accounts=accounts, loans=loans + loans[:2], transactions=feed + feed[::5])
    got = behaviour_groups(t, k=3).collect()
    assert len(got) == n and sum(r["num_transactions"] for r in got) == 40

    logs = list(zip(*[[log1p(max(x, 0)) for x in r[1:4]] for r in got], strict=True))
    points = list(zip(*[[(x - fmean(axis)) / pstdev(axis) for x in axis] for axis in logs], strict=True))
    numbers = [r["group_no"] for r in got]
    assert _spread(points, numbers) <= 1.05 * min(_spread(points, g) for g in product(range(3), repeat=n))
    sizes = [numbers.count(g) for g in (1, 2, 3)]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0


def test_few_different_customers_are_groups_of_their_own(spark, ckpt):
    customers = [(f"C{c}", None, None, None) for c in range(6)]
    accounts = [(f"A{c}", f"C{c}", "savings", 1000.0 + c // 3 / 100, 0.0) for c in range(5)]
    got = {r["customer_id"]: r["group_no"] for r in behaviour_groups(tables(spark, customers=customers, accounts=accounts)).collect()}
    assert got["C0"] == got["C1"] == got["C2"] == 1 and got["C3"] == got["C4"] == 2 and got["C5"] == 3
    assert behaviour_groups(tables(spark)).count() == 0
