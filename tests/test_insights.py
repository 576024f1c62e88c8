"""Jobs that find doubtful policies and quality changes, against SQL and brute force."""

import datetime
import math
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualiflow.functions.text import calendar_date
from qualiflow.operators.asof import as_of
from qualiflow.operators.cover import overlapping_periods
from qualiflow.operators.shifts import steady_stretches


def test_calendar_dates(spark):
    texts = ["2026-02-28", "2026-02-30", "28/02/2026", "31/04/2026", "0000-01-01", "01/01/0001", "2026-2-1", " 2026-02-01", "2026-02-01\n", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(calendar_date(F.col("t"))).collect()]
    fine = {"2026-02-28": datetime.date(2026, 2, 28), "28/02/2026": datetime.date(2026, 2, 28), "01/01/0001": datetime.date(1, 1, 1)}
    assert got == [fine.get(t) for t in texts]


def test_versions_in_force(spark):
    # Versions and events made up for the test: one key holds most rows, times tie, keys are missing.
    rng = np.random.default_rng(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    versions = [(keys[rng.integers(9)], int(rng.integers(40)), int(rng.integers(1000))) for _ in range(400)]
    events = [(keys[rng.integers(9)], int(rng.integers(-3, 45)), i % 90) for i in range(300)]
    v = spark.createDataFrame(versions, "k string, t int, x int")
    e = spark.createDataFrame(events, "k string, t int, i int")
    for inclusive in (True, False):
        got = as_of(e, v, F.col("k"), F.col("t"), F.struct("x"), "found", inclusive)
        want = [(k, t, i, max((x for kv, tv, x in versions if kv == k and k and (tv < t or inclusive and tv == t)), default=None)) for k, t, i in events]
        key = lambda r: tuple(map(str, r))
        assert sorted([(r.k, r.t, r.i, r.found and r.found.x) for r in got.collect()], key=key) == sorted(want, key=key)


def test_overlaps_of_a_plate_with_many_policies(spark, monkeypatch):
    monkeypatch.setattr("qualiflow.operators.cover.SHARE", 20)
    rng = np.random.default_rng(5)
    base = datetime.date(1969, 6, 1)
    rows = [("hot" if i % 4 else None if i % 8 else "b", f"p{i:03d}", base + datetime.timedelta(int(d))) for i, d in enumerate(rng.integers(0, 900, 200))]
    rows.append(("hot", "no start", None))
    df = spark.createDataFrame(rows, "plate string, policy string, start date")
    got = [tuple(r) for r in overlapping_periods(df, "plate", "policy", "start", 365).collect()]
    want = [
        (a[0], a[1], b[1], max(a[2], b[2]), 365 - abs((a[2] - b[2]).days))
        for a, b in combinations(sorted(rows[:-1], key=lambda r: r[1]), 2)
        if a[0] and a[0] == b[0] and abs((a[2] - b[2]).days) < 365
    ]
    assert sorted(got) == sorted(want) and len(got) > 1000


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) + 1 == len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    at = [i for i in range(len(a)) if len(a) == len(b) and a[i] != b[i]]
    swapped = len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    return len(at) == 1 or swapped


def _dependencies(rows, names):
    rows, held = sorted(set(rows), key=str), {}
    for size in range(len(names) + 1):
        level = {}
        for s in combinations(range(len(names)), size):
            if any(d is None and set(c) <= set(s) for c, d in held):
                continue
            groups = {}
            for r in rows:
                groups.setdefault(tuple(r[i] for i in s), []).append(r)
            level[(s, None)] = len(rows) - len(groups)
            if level[(s, None)] <= len(rows) / 100:
                continue
            for d in set(range(len(names))) - set(s):
                if not any(e == d and set(c) <= set(s) for c, e in held):
                    level[(s, d)] = len(rows) - sum(max(sum(x[d] == y[d] for y in g) for x in g) for g in groups.values())
        held |= {c: n for c, n in level.items() if n <= len(rows) / 100}
    return {(tuple(names[i] for i in s), None if d is None else names[d]): n for (s, d), n in held.items()}


def _cheapest(rows, hits):
    """All cuts of a short series, by cost, number of stretches and shifts."""

    def cost(n, k):
        return sum(-x * math.log(x / n) for x in (k, n - k) if x)

    days, best = len(rows), None
    for cut in (c for size in range(days) for c in combinations(range(1, days), size)):
        edges = [0, *cut, days]
        total = sum(cost(sum(rows[a:b]), sum(hits[a:b])) for a, b in zip(edges, edges[1:])) + len(cut) * 2 * math.log(sum(rows))
        candidate = (round(total, 7), len(cut), cut)
        best = min(best or candidate, candidate)
    return [0, *best[2]]


def test_shifts_to_the_day():
    rng = np.random.default_rng(11)
    for _ in range(40):
        rows = rng.integers(1, 80, 9)
        hits = np.minimum(rows, rng.binomial(rows, np.where(np.arange(9) < rng.integers(0, 9), 0.05, 0.6)))
        assert steady_stretches(rows, hits) == _cheapest(rows.tolist(), hits.tolist())
    assert steady_stretches(np.full(60, 500), np.full(60, 50)) == [0]
    assert steady_stretches(np.full(60, 500), np.where(np.arange(60) < 33, 50, 120)) == [0, 33]
