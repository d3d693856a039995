"""Review lists over the feed, against plain loops. All transactions are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from statistics import fmean, pstdev

from build import tables

from vaultlens.operators import cleaning
from vaultlens.operators.surveillance import dormant_accounts, structured_deposits, unusual_transactions

START = dt.date(2024, 1, 1)


def _day(n):
    return START + dt.timedelta(days=n)


def _feed(rows):
    """(account, day, amount, type) as rows of the feed, a tenth of them replayed."""
    feed = [(f"T{i}", account, None if day is None else _day(day), amount, kind, dt.datetime(2024, 6, 1)) for i, (account, day, amount, kind) in enumerate(rows)]
    return feed + feed[::10]


def test_unusual_transactions_match_a_plain_loop(spark):
    """One account has a third of the feed, one has large and nearly equal amounts."""
    rng = random.Random(4)
    rows = [("hot", rng.randrange(60), rng.gauss(0, 100) * (30 if rng.random() < 0.02 else 1), "fee") for _ in range(1500)]
    rows += [("even", d, 1e7 + rng.random() / 100 + (1 if d % 17 == 16 else 0), "deposit") for d in range(60)]
    rows += [(f"A{rng.randrange(40)}", rng.randrange(60), rng.lognormvariate(3, 1.5), None) for _ in range(1500)]
    rows += [("A1", None, 1e9, "fee"), (None, 3, 1e9, "fee"), ("A1", 50, None, "fee")]
    got = {r["transaction_id"]: r for r in unusual_transactions(tables(spark, transactions=_feed(rows))).collect()}
    expected = {}
    for i, (account, day, amount, _) in enumerate(rows):
        if None in (account, day, amount):
            continue
        earlier = [abs(a) for b, d, a, _ in rows if b == account and None not in (d, a) and d < day]
        if len(earlier) >= 10 and abs(amount) > fmean(earlier) + 4 * pstdev(earlier):
            expected[f"T{i}"] = (len(earlier), fmean(earlier) + 4 * pstdev(earlier))
    assert len(expected) > 20 and set(got) == set(expected)
    assert all(got[k]["history_count"] == n and abs(got[k]["size_limit"] - limit) < 1e-6 * limit for k, (n, limit) in expected.items())


def test_unusual_transactions_shuffle_the_feed_once(spark, monkeypatch):
    """Beside it, only days are shuffled: for the histories, and the unusual ones for the join."""
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    rows = [(f"A{i % 7}", i % 50, float(i % 13), "fee") for i in range(700)] + [("A1", 60, 1e6, "fee")]
    found = unusual_transactions(tables(spark, transactions=_feed(rows)))
    assert [r["amount"] for r in found.collect()] == [1e6]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.findall(r"- Exchange hashpartitioning\((\w+)#.*REPARTITION", plan) == ["account_id"]


def test_structured_deposits_match_a_plain_loop(spark):
    rng = random.Random(6)
    owners = {f"A{i}": f"C{i // 3}" for i in range(30)}
    kinds = ("deposit", " Deposit ", "fee")
    rows = [(f"A{rng.randrange(32)}", rng.randrange(40), round(rng.uniform(-500, 11_000) / rng.choice((1, 4)), 2), rng.choice(kinds)) for _ in range(500)]
    t = tables(spark, transactions=_feed(rows), accounts=[(a, c, "checking", 0.0, 0.0) for a, c in owners.items()])
    small = [(owners[a], a, d, x) for a, d, x, kind in rows if a in owners and 0 < x < 10_000 and kind != "fee"]
    expected = {}
    for customer, day in {(c, d) for c, _, d, _ in small}:
        window = [(a, x) for c, a, d, x in small if c == customer and day - 7 < d <= day]
        total = round(sum(x for _, x in window), 2)
        if total >= 10_000:
            expected[customer, _day(day)] = (len(window), len({a for a, _ in window}), total)
    got = {(r["customer_id"], r["window_end"]): (r["num_deposits"], r["num_accounts"], r["total_amount"]) for r in structured_deposits(t).collect()}
    assert expected and got == expected


def test_dormant_accounts(spark):
    """Exactly at the limit, woken up, still asleep, fees only, and never used."""
    rows = [("A", 0, 1.0, "deposit"), ("A", 180, 1.0, "transfer"), ("A", 359, 1.0, "deposit"), ("B", 10, 1.0, "deposit"), ("B", 300, -1.0, " FEE"), ("C", 5, 1.0, "interest")]
    rows += [("D", 400, None, "deposit"), ("loan", 0, 1.0, "deposit")]
    accounts = [(a, f"C{a}", "loan" if a == "loan" else "Savings ", 5.0, 0.0) for a in ("A", "B", "C", "D", "E", "loan")]
    got = {tuple(r) for r in dormant_accounts(tables(spark, transactions=_feed(rows), accounts=accounts)).collect()}
    assert got == {
        ("A", "CA", _day(0), _day(180), 180, 5.0),
        ("B", "CB", _day(10), None, 390, 5.0),
        ("C", "CC", None, None, None, 5.0),
        ("E", "CE", None, None, None, 5.0),
    }
