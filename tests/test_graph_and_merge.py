"""Connected components against a brute-force union-find; merge laws of the keyed table."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from qualiflow.operators.components import connected_components
from qualiflow.operators.merge import KeyedTable, latest_per_key


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def _components(spark, edges):
    df = spark.createDataFrame(edges, "u string, v string")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_long_chain_and_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"s{i:03d}") for i in range(50)]
    edges = chain + star + [("x", "y"), ("y", "x"), ("z", "z")]
    random.Random(1).shuffle(edges)
    got = _components(spark, edges)
    want = _union_find([e for e in edges if e[0] != e[1]])
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_matches_union_find(spark, pairs):
    edges = [(f"{a:02d}", f"{b:02d}") for a, b in pairs]
    assert _components(spark, edges) == _union_find([e for e in edges if e[0] != e[1]])


ROWS = "k string, t timestamp_ntz, v double"


def _batch(spark, rows):
    return spark.createDataFrame(rows, ROWS).select("k", "t", "v")


def test_latest_version_wins_and_laws_hold(spark, scratch):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    a = [("p1", t1, 1.0), ("p2", None, 5.0), (None, t2, 9.0)]
    b = [("p1", t2, 2.0), ("p2", None, float("nan")), ("p3", t1, 3.0)]
    orders = []
    for seq in ([a, b], [b, a], [a, b, b, a]):
        table = KeyedTable(spark, f"{scratch}/t{len(orders)}", "k", ["t", "v"])
        for rows in seq:
            out = table.merge(_batch(spark, rows))
        orders.append(sorted((r["k"], r["t"], str(r["v"])) for r in out.collect()))
    assert orders[0] == orders[1] == orders[2]
    got = {k: v for k, _, v in orders[0]}
    assert got == {"p1": "2.0", "p2": "nan", "p3": "3.0"}


def test_latest_per_key_keeps_columns(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", None, "z")], "k string, n int, s string")
    out = latest_per_key(df, "k", ["n"]).orderBy("k").collect()
    assert [tuple(r) for r in out] == [("a", 2, "y"), ("b", None, "z")]


def test_uncommitted_snapshot_is_skipped(spark, scratch):
    import datetime as dt
    import os

    table = KeyedTable(spark, f"{scratch}/t", "k", ["t", "v"])
    table.merge(_batch(spark, [("p1", dt.datetime(2026, 1, 1), 1.0)]))
    # A merge that died mid-write: a snapshot folder without its commit marker.
    os.makedirs(f"{scratch}/t/v=00000002")
    assert table.versions() == [1]
    out = table.merge(_batch(spark, [("p1", dt.datetime(2026, 1, 2), 2.0)]))
    assert table.versions() == [1, 3]
    assert [r["v"] for r in out.collect()] == [2.0]
