"""Credit losses of the loan book when one economic cause drives all defaults."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import erfc, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical_sector
from ..model import Tables
from .cleaning import distinct_loans
from .risk import sector_rows

#: Simulated years. The share of losses below any value is then off by less than 0.006, but for a
#: chance of 2 exp(-2 SCENARIOS 0.006 ** 2), about 1 in 6,000 (Dvoretzky-Kiefer-Wolfowitz).
SCENARIOS = 1 << 17
#: Scenarios with one seed, so that the result does not depend on how they are dealt to tasks.
BLOCK = 1 << 10
#: The largest loans, whose defaults are drawn one by one.
SINGLE_LOANS = 512
QUANTILES = {"loss_p50": 0.5, "loss_p95": 0.95, "loss_p99": 0.99}


def conditional_rates(rates: np.ndarray, cause: np.ndarray, correlation: float) -> np.ndarray:
    """Default probabilities (a row per scenario, a column per rate) given the common cause."""
    normal = NormalDist()
    found = np.zeros((len(cause), len(rates)))
    for i, rate in enumerate(rates):
        if rate >= 1:
            found[:, i] = 1
        elif rate > 0:
            reached = (normal.inv_cdf(rate) + sqrt(correlation) * cause) / sqrt(1 - correlation)
            found[:, i] = [erfc(-x / sqrt(2)) / 2 for x in reached]
    return found


def _simulation(single: np.ndarray, single_sector: np.ndarray, rest: np.ndarray, squares: np.ndarray, rates: np.ndarray, correlation: float, scenarios: int):
    """Losses of blocks of scenarios.

    The largest loans default one by one. The many others of a sector lose a normal amount with their
    true mean and variance given the cause.
    """

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        normal = NormalDist()
        for batch in batches:
            for block in batch["id"]:
                rng = np.random.default_rng([17, int(block)])
                # One scenario for each equal slice of the cause's distribution.
                places = (np.arange(block * BLOCK, (block + 1) * BLOCK) + 0.5) / scenarios
                chance = conditional_rates(rates, np.array([normal.inv_cdf(p) for p in places]), correlation)
                loss = (rng.random((BLOCK, len(single))) < chance[:, single_sector]) @ single
                others = chance @ rest + np.sqrt((chance * (1 - chance)) @ squares) * rng.standard_normal(BLOCK)
                yield pd.DataFrame({"loss": np.round(loss + np.clip(others, 0, rest.sum()), 2)})

    return simulate


def credit_loss_distribution(t: Tables, correlation: float = 0.15, single_loans: int = SINGLE_LOANS) -> DataFrame:
    """One row: size, expected loss and loss quantiles of the performing loan book over a year.

    A loan defaults with the default rate of its sector and then loses its whole amount. A common
    cause raises or lowers all rates at once: given its value z, a rate p becomes
    F((G(p) + sqrt(r) z) / sqrt(1 - r)), where r is ``correlation`` and F the normal distribution
    with its inverse G. So bad years are far worse than independent defaults would make them.

    The number of loans, their exposure and expected loss are exact; the quantiles come from
    SCENARIOS simulated years. What a year needs of the book is its largest loans and two sums per
    sector, however many loans there are. A book of up to ``single_loans`` loans is simulated exactly.
    """
    spark = t.loans.sparkSession
    loans = distinct_loans(t.loans, ["sector", "loan_amount", "default_flag"]).where("default_flag = 0 and loan_amount is not null")
    book = loans.select(canonical_sector("sector").alias("sector"), "loan_amount")
    amount = F.col("loan_amount")
    sums = book.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total"), F.sum(amount * amount).alias("squares"))
    rates = sector_rows(t.loans).select(F.col("sector").alias("_sector"), (F.col("default_rate") / 100).alias("rate"))
    sectors = sums.join(rates, F.col("sector").eqNullSafe(F.col("_sector"))).drop("_sector").collect()
    place = {row["sector"]: i for i, row in enumerate(sectors)}
    largest = book.orderBy(F.desc(amount), "sector").limit(single_loans).collect()

    single, of = np.array([row["loan_amount"] for row in largest], float), np.array([place[row["sector"]] for row in largest], int)
    sizes, total, squares, rate = (np.array([row[c] for row in sectors], float) for c in ("n", "total", "squares", "rate"))
    others = sizes > np.bincount(of, minlength=len(sectors))
    rest = np.where(others, total - np.bincount(of, single, len(sectors)), 0.0)
    rest_squares = np.where(others, np.maximum(squares - np.bincount(of, single * single, len(sectors)), 0), 0.0)

    exact = {"num_loans": int(sizes.sum()), "exposure": float(total.sum()), "expected_loss": float(total @ rate)}
    simulate: Callable = _simulation(single, of, rest, rest_squares, rate, correlation, SCENARIOS)
    losses = spark.range(SCENARIOS // BLOCK).mapInPandas(simulate, "loss double")
    found = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY loss)").alias(name) for name, q in QUANTILES.items()]
    return losses.agg(*found).select(*[F.lit(v).alias(c) for c, v in exact.items()], *QUANTILES)
