"""Published runs: what readers see after failures, and days that are loaded again."""

import datetime
import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from qualiflow.plans.dataflow import prepare
from qualiflow.sinks.published import PublishedRuns
from qualiflow.spec import Flags, Rule

RULES = (Rule("age", "required"),)


def _run(spark, rows):
    df = spark.createDataFrame(rows, "day string, name string, age int")
    return prepare(df.withColumn("day", F.to_date("day")), RULES, Flags(), "2024-01-01 00:00:00")


def test_a_failed_run_stays_unseen(spark, scratch):
    store = PublishedRuns(spark, scratch + "/store")
    assert store.complete() == []
    first = store.publish(_run(spark, [("2024-01-01", "a", 1), ("2024-01-01", "b", None)]))
    bad = _run(spark, [("2024-01-01", "c", 1), ("2024-01-01", "d", None)])
    broken = type(bad)(bad.ok, bad.ko.where(F.raise_error(F.lit("made up for the test")).cast("boolean")), bad.checks, bad.run_date)
    with pytest.raises(PySparkException):
        store.publish(broken)
    assert store.complete() == [first]
    last = store.publish(_run(spark, [("2024-01-01", "e", 1)]))
    assert store.complete() == [first, last] and store.report(last).first()["records_loaded"] == 1


def test_a_day_loaded_again_replaces_both_sides(spark, scratch):
    store = PublishedRuns(spark, scratch + "/store")
    one = _run(spark, [("2024-01-01", "a", 1), ("2024-01-01", "b", None), ("2024-01-02", "c", None), ("2024-01-02", "c", None)])
    two = _run(spark, [("2024-01-01", "b", 2), ("2024-01-01", "b", 2)])
    expected = [("b", "OK"), ("b", "OK"), ("c", "KO"), ("c", "KO")]
    for run in (one, two, two):
        store.publish(run, by=["day"])
    rows = store.newest(one, "day").collect()
    assert sorted((r["name"], r["outcome"]) for r in rows) == expected
    assert {r["day"] for r in rows} == {datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)}


def test_published_rows_are_kept_small(spark, scratch):
    store = PublishedRuns(spark, scratch + "/store")
    # An ID for each row, as every run adds: hexadecimal digits that take half a byte each.
    rows = spark.range(20_000).select(F.to_date(F.lit("2024-01-01")).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("name"), F.lit(1).alias("age"))
    run = store.publish(prepare(rows, RULES, Flags(), "2024-01-01 00:00:00"))
    files = glob.glob(store.folder("ok", run) + "/*.parquet")
    assert files and sum(map(os.path.getsize, files)) < 20_000 * 48


def test_history_is_read_without_a_shuffle_of_its_rows(spark, scratch):
    store = PublishedRuns(spark, scratch + "/store")
    run = _run(spark, [("2024-01-01", "a", 1), ("2024-01-01", "b", None)])
    store.publish(run, by=["day"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.newest(run, "day")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
