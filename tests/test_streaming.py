"""Incremental ingestion: restarts read only new files and replays never duplicate rows."""

import os

from pyspark.sql import functions as F

from qualiflow.sources.readers import text_schema
from qualiflow.spec import Dataflow
from qualiflow.streaming.arrival import ingest_on_arrival, running_quality_report
from qualiflow.streaming.policy_streams import drop_redelivered, hourly_error_counts

from .golden import SECOND_SAMPLE, as_lines
from .test_dataflow import SAMPLE_LINES, SPEC

SCHEMA = text_schema("policy_number", "driver_age", "plate_number", corrupt=True)

SECOND_LINES = as_lines(SECOND_SAMPLE)


def _land(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def _read(spark, path):
    return spark.read.option("recursiveFileLookup", "true").option("columnNameOfCorruptRecord", "_x").json(path)


def test_files_are_ingested_once_across_restarts(spark, scratch):
    spec = Dataflow.from_json(SPEC)
    ckpt = scratch + "/_checkpoint"
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    ingest_on_arrival(spark, spec, SCHEMA, ckpt, root=scratch)
    _land(scratch, "landing/motor/d2/b.json", SECOND_LINES)
    ingest_on_arrival(spark, spec, SCHEMA, ckpt, root=scratch)
    # The first file lands again under the same name: it is not read again.
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    ingest_on_arrival(spark, spec, SCHEMA, ckpt, root=scratch)
    ok = _read(spark, scratch + "/lake/ok")
    ko = _read(spark, scratch + "/lake/ko")
    assert (ok.count(), ko.count()) == (3, 7)
    assert ok.select("policy_number").distinct().count() == 3
    reports = spark.read.option("recursiveFileLookup", "true").json(scratch + "/lake/report")
    assert reports.agg(F.sum("records_loaded")).first()[0] == 10


def test_running_report_totals_survive_restarts(spark, scratch):
    spec = Dataflow.from_json(SPEC)
    ckpt, out = scratch + "/_ckpt", scratch + "/_report"
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    running_quality_report(spark, spec, SCHEMA, ckpt, out, root=scratch)
    _land(scratch, "landing/motor/d2/b.json", SECOND_LINES)
    running_quality_report(spark, spec, SCHEMA, ckpt, out, root=scratch)
    r = spark.read.json(out).first()
    assert (r["records_loaded"], r["valid"], r["invalid"]) == (10, 3, 7)


def test_stream_dedup_and_hourly_windows(spark, scratch):
    rows = [
        ("1", 30, "AB-1", 1.0, "2026-01-01 10:15:00"),
        ("1", 30, "AB-1", 1.0, "2026-01-01 10:15:00"),
        ("2", None, "ab", float("nan"), "2026-01-01 10:59:59"),
        ("2", None, "ab", float("nan"), "2026-01-01 10:59:59"),
        ("3", 10, None, None, "2026-01-01 11:00:00"),
    ]
    src = scratch + "/src"
    spark.createDataFrame(rows, "policy_number string, driver_age bigint, plate_number string, premium double, t string").select(
        "*", F.to_timestamp_ntz("t").alias("landed_at")
    ).drop("t").write.parquet(src)
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).parquet(src)
    cols = ["policy_number", "driver_age", "plate_number", "premium", "landed_at"]
    q = drop_redelivered(stream, cols).writeStream.format("memory").queryName("dedup_t").start()
    q.processAllAvailable()
    q.stop()
    assert spark.table("dedup_t").count() == 3
    q = hourly_error_counts(spark.readStream.schema(schema).parquet(src)).writeStream.outputMode("complete").format(
        "memory"
    ).queryName("hourly_t").start()
    q.processAllAvailable()
    q.stop()
    got = {r["window_start"].hour: r["error_types"] for r in spark.table("hourly_t").collect()}
    assert got[10] == {"driver_age is missing": 2, "plate_number not match ^[A-Z0-9-]+$": 2}
    assert got[11] == {"driver_age not in [18,100]": 1, "plate_number is missing": 1, "plate_number is empty": 1}


def test_backlog_is_split_into_bounded_batches(spark, scratch):
    spec = Dataflow.from_json(SPEC)
    for i in range(3):
        _land(scratch, f"landing/motor/d{i}/f.json", SAMPLE_LINES)
    q = ingest_on_arrival(spark, spec, SCHEMA, scratch + "/_ckpt", root=scratch, max_files=1)
    assert q.lastProgress is not None
    batches = sorted(p for p in os.listdir(scratch + "/lake/ko") if p.startswith("batch_id="))
    assert len(batches) == 3
    assert _read(spark, scratch + "/lake/ko").count() == 12


def test_dedup_state_survives_restart(spark, scratch):
    from qualiflow.streaming.policy_streams import run_to_folder

    cols = "policy_number string, driver_age bigint, premium double"
    src, out, ckpt = scratch + "/src", scratch + "/out", scratch + "/ckpt"
    first = [("1", 30, 1.0), ("1", 30, 1.0), ("2", None, float("nan"))]
    spark.createDataFrame(first, cols).coalesce(1).write.mode("append").parquet(src)
    schema = spark.read.parquet(src).schema
    names = ["policy_number", "driver_age", "premium"]
    run_to_folder(drop_redelivered(spark.readStream.schema(schema).parquet(src), names), "append", out, ckpt)
    # A later delivery repeats both earlier rows and brings one new row.
    second = [("1", 30, 1.0), ("2", None, float("nan")), ("3", 40, -0.0)]
    spark.createDataFrame(second, cols).coalesce(1).write.mode("append").parquet(src)
    run_to_folder(drop_redelivered(spark.readStream.schema(schema).parquet(src), names), "append", out, ckpt)
    got = sorted((r[0], r[1]) for r in spark.read.parquet(out).collect())
    assert got == [("1", 30), ("2", None), ("3", 40)]


def test_hourly_windows_ignore_the_session_time_zone(spark):
    import datetime as dt

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2026-03-08 does not exist in New York local time; the feed's times carry no zone.
        df = spark.createDataFrame([("1", None, "AB-1", "2026-03-08 02:30:00")], "policy_number string, driver_age bigint, plate_number string, t string")
        df = df.select("*", F.to_timestamp_ntz("t").alias("landed_at"))
        got = hourly_error_counts(df).collect()
        assert got[0]["window_start"] == dt.datetime(2026, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_replayed_batch_leaves_no_duplicates(spark, scratch):
    spec = Dataflow.from_json(SPEC)
    ckpt = scratch + "/_ckpt"
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    ingest_on_arrival(spark, spec, SCHEMA, ckpt, root=scratch)
    # Forget that batch 0 finished, as after a crash between writing and committing:
    # the restart replays batch 0 with the same files and the same batch id.
    for name in ("0", ".0.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    ingest_on_arrival(spark, spec, SCHEMA, ckpt, root=scratch)
    assert os.path.exists(os.path.join(ckpt, "commits", "0"))
    ok, ko = _read(spark, scratch + "/lake/ok"), _read(spark, scratch + "/lake/ko")
    assert (ok.count(), ko.count()) == (1, 4)


def test_dedup_with_state_horizon(spark, scratch):
    from qualiflow.streaming.policy_streams import run_to_folder

    rows = [("1", "2026-01-01 10:00:00"), ("1", "2026-01-01 10:00:00"), ("2", "2026-01-03 10:00:00"), ("2", "2026-01-03 10:00:00")]
    src = scratch + "/src"
    spark.createDataFrame(rows, "policy_number string, t string").select("policy_number", F.to_timestamp_ntz("t").alias("landed_at")).write.parquet(src)
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).parquet(src)
    run_to_folder(drop_redelivered(stream, ["policy_number", "landed_at"], horizon="1 day"), "append", scratch + "/out", scratch + "/ckpt")
    assert sorted(r[0] for r in spark.read.parquet(scratch + "/out").collect()) == ["1", "2"]
