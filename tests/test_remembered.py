"""Streams that remember: the same reports as one batch query, however the input arrives."""

import os

import pytest
from pyspark.sql import functions as F

from qualiflow.plans import insight_sql as sql
from qualiflow.streaming import remembered as r

from .compare import assert_same


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_match_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(r.overdue_broker_alerts(spark, folder), sql.OVERDUE_BROKER_ALERTS_SQL, folder, ["policy_records"])
    assert_same(r.announced_not_stored(spark, folder), sql.ANNOUNCED_NOT_STORED_SQL, folder, ["policy_records", "feed_lines"])


def _run_in_parts(spark, scratch, table, parts, step, schema):
    """The table lands in parts; the stream stops and starts again after each."""
    for part in parts:
        table.where(part).coalesce(1).write.mode("append").parquet(scratch + "/in")
        r.run_remembering(spark.readStream.schema(table.schema).parquet(scratch + "/in"), step, schema, scratch + "/memory")
    return r.batches(spark, schema, scratch + "/memory")


def test_alerts_come_once_and_during_the_silence(spark, scratch):
    # Deliveries made up for the test: x comes daily, then not for ten days; y keeps time going.
    rows = [("x", d) for d in (1, 2, 3, 13, 14)] + [("y", d) for d in range(1, 15)]
    df = spark.createDataFrame([(b, f"2026-01-{d:02d} 00:00:00", d) for b, d in rows * 2], "broker string, t string, d int")
    df = df.select("broker", F.col("t").cast("timestamp_ntz").alias("landed_at"), "d")
    out = _run_in_parts(spark, scratch, df, ["d <= 4", "d BETWEEN 5 AND 8", "d > 8"], r.overdue, r.RHYTHM).where("reported").collect()
    assert [(a.broker, a.last_landed_at.day, a.deliveries, a.due_at.day, a.batch_id) for a in out] == [("x", 3, 3, 5, 1)]


@pytest.mark.parametrize("parts", [["true"], ["day < 4", "day >= 4"], ["source = 'motor_feed'", "source <> 'motor_feed'"]])
def test_missing_arrivals_do_not_depend_on_the_parts(spark, scratch, parts):
    # Arrivals made up for the test; the store gets p1 after exactly 48 hours and p2 too late.
    rows = [("motor_feed", " p1 ", 1), ("policy_store", "p1", 3), ("motor_feed", "p2", 1), ("policy_store", "p2", 6), ("policy_store", "p3", 5), ("motor_feed", None, 2)]
    df = spark.createDataFrame([(s, p, f"2026-01-{d:02d} 00:00:00", d) for s, p, d in rows * 2], "source string, policy_number string, t string, day int")
    df = df.select("source", "policy_number", F.col("t").cast("timestamp_ntz").alias("landed_at"), "day")
    _run_in_parts(spark, scratch, df, parts, r.unmatched(48), r.ARRIVALS)
    got = sorted((x.source, x.policy_number, x.landed_at.day) for x in r.missing_arrivals(spark, scratch + "/memory").collect())
    assert got == [("motor_feed", "p2", 1), ("policy_store", "p2", 6), ("policy_store", "p3", 5)]
