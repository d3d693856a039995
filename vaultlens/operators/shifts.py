"""Lasting changes in the level of a monthly series."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..model import Tables
from .transactions import monthly_flows_by_country_segment

#: Months that a stretch lasts at least.
SHORTEST = 3


def stretches(values: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Cut a series where its level changes: (first, end) of each stretch, the end not included.

    The cuts cost least in squared deviations from the stretches' means, plus a penalty for each
    cut: 3 ln n times the variance of the noise, which is taken from neighbouring months, where a
    change of level hardly counts. Found by dynamic programming over the place of the last cut.
    """
    n = len(values)
    noise = (np.diff(values) ** 2).sum() / (2 * (n - 1)) if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return [(0, n)]
    penalty = 3 * log(n) * noise
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    least, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    least[0] = -penalty
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        cost = least[first] + penalty + squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        cut[end] = int(cost.argmin())
        least[end] = cost[cut[end]]
    found, end = [], n
    while end:
        found.append((int(cut[end]), end))
        end = int(cut[end])
    return found[::-1]


def _levels(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    months, values = list(series["month"]), series["net_amount"].fillna(0.0).to_numpy(float)
    rows, before = [], None
    for first, end in stretches(values):
        mean = float(values[first:end].mean())
        rows.append((months[first], months[end - 1], end - first, mean, None if before is None else mean - before))
        before = mean
    found = pd.DataFrame(rows, columns=["first_month", "last_month", "num_months", "mean_net_amount", "change"])
    found.insert(0, "country", series["country"].iloc[0])
    found.insert(1, "segment", series["segment"].iloc[0])
    return found


def net_flow_shifts(t: Tables) -> DataFrame:
    """When the monthly net flow of a country and segment moved to a lastingly different level.

    One row per stretch of months with its mean flow and the change from the stretch before, which
    is null for the first. A series has one value per calendar month, so each fits in one task.
    """
    flows = monthly_flows_by_country_segment(t).select("country", "segment", "month", "net_amount")
    schema = "country string, segment string, first_month string, last_month string, num_months long, mean_net_amount double, change double"
    return flows.groupBy("country", "segment").applyInPandas(_levels, schema)
