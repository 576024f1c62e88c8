"""Days on which a rate changed for good: the best cut of a daily series into steady stretches."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors need not have this package installed: the helper's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Costs that differ by less are equal; the rest is rounding.
ROUNDING = 1e-9


def _entropy(rows: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """-k ln(k/n) - (n-k) ln((n-k)/n), where 0 ln 0 is 0."""

    def part(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, -x * np.log(np.maximum(x, 1) / np.maximum(rows, 1)), 0.0)

    return part(hits) + part(rows - hits)


def steady_stretches(rows: np.ndarray, hits: np.ndarray) -> list[int]:
    """Where each stretch of the cheapest cut begins.

    A stretch costs the entropy of its hits, and each one after the first 2 ln(all rows) more.
    On a tie the cut with fewer stretches wins, then the one with the earlier shift.
    """
    days = len(rows)
    n, k = (np.concatenate([[0], np.cumsum(x, dtype=np.float64)]) for x in (rows, hits))
    penalty = 2 * np.log(n[-1])
    cost, pieces, after = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    for i in range(days - 1, -1, -1):  # the best cut of day i and all later ones
        ends = np.arange(i + 1, days + 1)
        costs = _entropy(n[ends] - n[i], k[ends] - k[i]) + cost[ends] + np.where(ends < days, penalty, 0.0)
        cheapest = costs.min()
        tied = ends[costs <= cheapest + ROUNDING * (1 + abs(cheapest))]
        end = tied[np.argmin(pieces[tied])]
        cost[i], pieces[i], after[i] = costs[end - i - 1], pieces[end] + 1, end
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def quality_shifts(daily: DataFrame, group: str = "broker") -> DataFrame:
    """The stretches of days on which each group's reject rate was steady.

    Expects one row per group and day with rows and rejected; returns ``group``, first_day,
    last_day, rows, rejected and reject_rate per stretch. A group's series has a row per
    calendar day at most, however many rows lie behind it, so one task can hold it.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = steady_stretches(series["rows"].to_numpy(), series["rejected"].to_numpy())
        parts = [series.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
        out = [(p[group].iloc[0], p["day"].iloc[0], p["day"].iloc[-1], p["rows"].sum(), p["rejected"].sum()) for p in parts]
        return pd.DataFrame(out, columns=[group, "first_day", "last_day", "rows", "rejected"])

    stretches = daily.groupBy(group).applyInPandas(cut, f"{group} string, first_day date, last_day date, rows bigint, rejected bigint")
    return stretches.selectExpr("*", "rejected / rows AS reject_rate")
