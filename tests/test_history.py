"""Changes between versions, missing deliveries, and stored rows under new rules."""

import os

import pytest

from qualiflow.operators.history import version_changes
from qualiflow.operators.validate import recheck
from qualiflow.plans import policy_sql as sql
from qualiflow.plans import store_queries as st
from qualiflow.sinks.writers import route_ok_ko
from qualiflow.spec import Rule

from .compare import assert_same

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_changes_between_versions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(st.policy_change_audit(spark, folder), sql.POLICY_CHANGE_AUDIT_SQL, folder, ["policy_records"])


def test_versions_are_followed_across_ranges(spark, monkeypatch):
    # Versions made up for the test: 40 of one policy, in which x changes at every fifth, spread over ranges.
    df = spark.createDataFrame([("p", i, i // 5) for i in range(40)] + [("q", 0, 0), (None, 1, 1)], "k string, t int, x int")
    monkeypatch.setattr(type(df), "repartitionByRange", lambda d, *by, spread=type(df).repartitionByRange: spread(d, 7, *by))
    shuffled = version_changes(df, "k", ["t", "x"], ["x"])
    assert sorted((r.k, r.previous.t, r.t, r.changed_fields) for r in shuffled.collect()) == [("p", i - 1, i, ["x"]) for i in range(5, 40, 5)]
    # Versions are compared where they were sorted, so they are not shuffled again by range.
    assert "hashpartitioning(_range" not in shuffled._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FOLDERS)
def test_delivery_gaps(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(st.delivery_gaps(spark, folder), sql.DELIVERY_GAPS_SQL, folder, ["policy_records"])


def test_rows_move_when_rules_change(spark):
    # Policies made up for the test.
    schema = "policy_number string, driver_age bigint, plate_number string"
    ok = spark.createDataFrame([("a", 20, "AB-1"), ("b", 17, "AB-2"), ("b", 17, "AB-2")], schema)
    ko = spark.createDataFrame([("c", 30, " ab-3 "), ("d", None, " ab-4 ")], schema)
    rules = [Rule("driver_age", "required"), Rule("driver_age", "between", min_text="18", max_text="100")]
    got = sorted(tuple(r) for r in recheck(ok, ko, rules).collect())
    too_young, missing = ["driver_age not in [18,100]"], ["driver_age is missing"]
    assert [r for r in got if r[0] != "d"] == [
        ("a", 20, "AB-1", "OK", [], "OK"),
        ("b", 17, "AB-2", "OK", too_young, "KO"),
        ("b", 17, "AB-2", "OK", too_young, "KO"),
        ("c", 30, "AB-3", "KO", [], "OK"),
    ]
    assert [r for r in got if r[0] == "d"] == [("d", None, " ab-4 ", "KO", missing, "KO")]


@pytest.mark.parametrize("name", FOLDERS)
def test_a_rule_change_keeps_every_row(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = st.apply_rule_change(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/policy_records.parquet").count()
    assert rows.where("(outcome = 'OK') <> (size(validation_errors) = 0)").isEmpty()


def test_rows_under_new_rules_are_written_without_a_sort(spark, data_root, monkeypatch):
    # Rows sorted by outcome for one write would be held by a task; each outcome is a write of its own.
    written = []
    monkeypatch.setattr(st, "route_ok_ko", lambda ok, ko, *paths: written.append(paths[:2]) or route_ok_ko(ok, ko, *paths))
    st.apply_rule_change(spark, os.path.join(data_root, "odd"))
    assert [[p.rsplit("/", 1)[1] for p in paths] for paths in written] == [["ok", "ko"], ["outcome=OK", "outcome=KO"]]
