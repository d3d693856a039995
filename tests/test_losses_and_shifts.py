"""The loss distribution against exact small books, and level shifts against all possible cuts."""

from __future__ import annotations

from itertools import combinations, product
from math import log

import numpy as np
import pytest
from build import tables

from vaultlens.operators.losses import conditional_rates, credit_loss_distribution
from vaultlens.operators.shifts import stretches

ALLOWED = {"loss_p50": (0.5, 0.05), "loss_p95": (0.95, 0.02), "loss_p99": (0.99, 0.008)}


def _book(spark, amounts, defaulted):
    """Performing loans of one sector, and as many defaulted ones as set its rate."""
    loans = [(f"L{i}", "C", "Energy", float(a), 0.1, 0) for i, a in enumerate(amounts)]
    return tables(spark, loans=loans + [(f"D{i}", "C", "energy ", 1.0, 0.1, 1) for i in range(defaulted)])


def _exact(amounts, rate):
    """Every possible loss with its probability, averaged over the common cause."""
    cause = np.linspace(-6, 6, 1201)
    weight = np.exp(-(cause**2) / 2)
    chance = conditional_rates(np.array([rate]), cause, 0.15)[:, 0]
    found = {}
    for lost in product((0, 1), repeat=len(amounts)):
        k = sum(lost)
        p = float((weight * chance**k * (1 - chance) ** (len(amounts) - k)).sum() / weight.sum())
        loss = round(sum(a for a, out in zip(amounts, lost, strict=True) if out), 2)
        found[loss] = found.get(loss, 0.0) + p
    return found


@pytest.mark.parametrize("single", [512, 3])
def test_small_books_match_the_exact_distribution(spark, single):
    """With three single loans only, the other ones are lumped together, which blurs a small book."""
    amounts = [100.0, 100.0, 250.5, 40.0, 40.0, 40.0, 75.25, 900.0, 10.0, 10.0]
    row = credit_loss_distribution(_book(spark, amounts, 3), single_loans=single).first()
    rate = 3 / 13
    assert row["num_loans"] == 10 and row["exposure"] == pytest.approx(sum(amounts)) and row["expected_loss"] == pytest.approx(rate * sum(amounts))
    exact = _exact(amounts, rate)
    for name, (q, error) in ALLOWED.items():
        error += 0.1 if single == 3 else 0
        assert sum(p for loss, p in exact.items() if loss < row[name]) <= q + error
        assert sum(p for loss, p in exact.items() if loss <= row[name]) >= q - error


def test_large_book_of_equal_loans(spark):
    """The defaults of many equal loans follow the common cause: a share of them with a known quantile."""
    row = credit_loss_distribution(_book(spark, [10.0] * 3800, 200)).first()
    shares = conditional_rates(np.array([0.05]), np.array([0.0, 1.6449, 2.3263]), 0.15)[:, 0]
    assert [row[name] / 38_000 for name in ALLOWED] == pytest.approx(shares, rel=0.05)


def test_books_without_loans_or_defaults(spark):
    assert tuple(credit_loss_distribution(tables(spark)).first()) == (0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert tuple(credit_loss_distribution(_book(spark, [5.0, 7.0], 0)).first()) == (2, 12.0, 0.0, 0.0, 0.0, 0.0)


def _cost(values, cuts):
    n, edges = len(values), [0, *cuts, len(values)]
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:], strict=False)) / (2 * (n - 1))
    parts = [values[a:b] for a, b in zip(edges, edges[1:], strict=False)]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * log(n) * noise * len(cuts)


def test_cuts_cost_least_of_all():
    rng = np.random.default_rng(2)
    for n in (6, 9, 14):
        for jump in (0, 3, 50):
            values = rng.normal(size=n) + jump * (np.arange(n) >= n // 2)
            possible = [c for k in range(n // 3) for c in combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, n), strict=True))]
            found = [first for first, _ in stretches(values)][1:]
            assert _cost(values, found) == pytest.approx(min(_cost(values, c) for c in possible))


def test_planted_shift_and_flat_series():
    shifted = np.r_[np.full(10, 5.0), np.full(14, -20.0)] + np.tile([0.1, -0.1], 12)
    assert stretches(shifted) == [(0, 10), (10, 24)] and stretches(shifted + 1e6) == [(0, 10), (10, 24)]
    assert stretches(np.full(24, 3.0)) == [(0, 24)] and stretches(np.array([1.0, 9.0])) == [(0, 2)] and stretches(np.array([1.0])) == [(0, 1)]
