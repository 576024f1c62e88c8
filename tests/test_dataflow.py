"""End-to-end dataflow runs on small landed files, and the sources and sinks they use."""

import json
import os

import pytest
from pyspark.sql import functions as F

from qualiflow.operators.enrich import add_lineage, enrich
from qualiflow.operators.validate import validate
from qualiflow.plans.dataflow import run_all_dataflows, run_dataflow, uri_mapper
from qualiflow.sinks.writers import refuse_overlaps, write_rows
from qualiflow.sources.readers import as_declared, read_csv, read_json, read_source, text_schema
from qualiflow.spec import STANDARD_POLICY_RULES, Dataflow, Flags, SpecError

from .golden import FIRST_SAMPLE, as_lines

RUN = "2024-01-01 00:00:00"

SAMPLE_LINES = as_lines(FIRST_SAMPLE)

SPEC = {
    "name": "motor-ingestion",
    "sources": [{"name": "policy_inputs", "path": "file:///landing/motor/", "format": "json"}],
    "validations": [
        {"field": "driver_age", "rule": "required"},
        {"field": "driver_age", "rule": "type", "type": "int"},
        {"field": "driver_age", "rule": "between", "min": 18, "max": 100},
        {"field": "plate_number", "rule": "required"},
        {"field": "plate_number", "rule": "not_empty"},
        {"field": "plate_number", "rule": "regex", "pattern": "^[A-Z0-9-]+$"},
    ],
    "transformations": {
        "add_ingestion_dt": True,
        "standardize_plate": True,
        "add_age_bucket": True,
        "add_ingestion_id": True,
        "add_lineage": True,
    },
    "sinks": {"ok": "file:///lake/ok/", "ko": "file:///lake/ko/", "report": "file:///lake/report/"},
}


def _land(root, rel, lines):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def test_sample_run_end_to_end(spark, scratch):
    _land(scratch, "landing/motor/d1/motor_policy.json", SAMPLE_LINES)
    spec = Dataflow.from_json(SPEC)
    res = run_dataflow(spark, spec, RUN, root=scratch)
    rows = {r["policy_number"]: r for r in res.rows.collect()}
    ok = rows["54321"]
    assert ok["outcome"] == "OK" and ok["driver_age_bucket"] == "25-40" and ok["validation_errors"] == []
    assert ok["ingestion_dt"] == RUN
    assert ok["source_file"] == "file://" + scratch + "/landing/motor/d1/motor_policy.json"
    assert rows["88888"]["plate_number"] == " abc-123 " and rows["88888"]["driver_age_bucket"] is None
    assert rows["67890"]["validation_errors"] == ["driver_age is missing"]
    report = spark.read.json(scratch + "/lake/report").first()
    assert (report["records_loaded"], report["valid"], report["invalid"]) == (5, 1, 4)
    assert report["run_date"] == RUN
    ok_back = spark.read.json(scratch + "/lake/ok").first()
    assert ok_back["plate_number"] == "XYZ-789" and ok_back["driver_age_bucket"] == "25-40"
    ko_back = spark.read.json(scratch + "/lake/ko").collect()
    assert len(ko_back) == 4
    # A NULL field is left out of the written object.
    raw = [json.loads(x) for p in os.listdir(scratch + "/lake/ko") if p.endswith(".json") for x in open(scratch + "/lake/ko/" + p)]
    assert any("driver_age" not in r for r in raw)
    expected_id = rows["54321"]["ingestion_id"]
    import hashlib

    assert expected_id == hashlib.sha256(f"54321||{RUN}||{ok['source_file']}".encode()).hexdigest()


def test_overwrite_replaces_previous_rows(spark, scratch):
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    spec = Dataflow.from_json(SPEC)
    run_dataflow(spark, spec, RUN, root=scratch)
    run_dataflow(spark, spec, RUN, root=scratch)
    assert spark.read.json(scratch + "/lake/ko").count() == 4


def test_standardisation_fixes_plate_only_without_regex(spark, scratch):
    _land(scratch, "landing/motor/d1/a.json", ['{"policy_number": "1", "driver_age": 30, "plate_number": " abc-123 "}'])
    spec = Dataflow.from_json({**SPEC, "validations": SPEC["validations"][:5]})
    rows = run_dataflow(spark, spec, RUN, root=scratch).rows.collect()
    assert rows[0]["plate_number"] == "ABC-123" and rows[0]["outcome"] == "OK"


def test_id_without_time_flag_is_skipped_and_without_lineage_hashes_empty_file(spark):
    df = spark.createDataFrame([("P1",)], "policy_number string")
    v = validate(df, [])
    ok, _ = enrich(v.ok, v.ko, Flags(add_ingestion_id=True))
    assert "ingestion_id" not in ok.columns
    ok, _ = enrich(v.ok, v.ko, Flags(add_ingestion_dt=True, add_ingestion_id=True), RUN)
    import hashlib

    assert ok.first()["ingestion_id"] == hashlib.sha256(f"P1||{RUN}||".encode()).hexdigest()


def test_lineage_survives_caching_across_files(spark, scratch):
    _land(scratch, "in/a.json", ['{"k": 1}'])
    _land(scratch, "in/b.json", ['{"k": 2}'])
    df = read_json(spark, scratch + "/in", lineage=True).persist()
    try:
        got = {r["k"]: r["source_file"] for r in add_lineage(df.repartition(3)).collect()}
    finally:
        df.unpersist()
    assert got == {1: "file://" + scratch + "/in/a.json", 2: "file://" + scratch + "/in/b.json"}


def test_malformed_json_line_is_rejected_with_its_text(spark, scratch):
    # The truncated line is deliberately corrupted text, made up for the test.
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES[:1] + ['{"policy_number": "x", truncated'])
    spec = Dataflow.from_json(SPEC)
    rows = run_dataflow(spark, spec, RUN, root=scratch).rows.where(F.col("_corrupt_record").isNotNull()).collect()
    assert len(rows) == 1
    assert rows[0]["validation_errors"] == ["driver_age is missing", "plate_number is missing", "plate_number is empty"]


@pytest.mark.parametrize("fmt", ["csv", "CSV", "text"])
def test_csv_and_text_sources_read_strings_with_header(spark, scratch, fmt):
    _land(scratch, "in/x/a.csv", ["policy_number,driver_age,plate_number", '12345,45,""', "67890,,ABC-123", '54321,30,"XYZ 789"', "1,2"])
    df = read_source(spark, scratch + "/in", fmt)
    assert all(t == "string" for _, t in df.dtypes)
    rows = df.collect()
    assert rows[0]["plate_number"] is None and rows[1]["driver_age"] is None
    assert rows[2]["plate_number"] == "XYZ 789" and rows[3]["plate_number"] is None
    v = validate(df, STANDARD_POLICY_RULES)
    first = [r for r in v.ko.collect() if r["policy_number"] == "12345"][0]
    assert first["validation_errors"] == ["plate_number is missing", "plate_number is empty"]


def test_unknown_source_format_is_refused(spark, scratch):
    with pytest.raises(SpecError):
        read_source(spark, scratch, "xml")
    spec = Dataflow.from_json({**SPEC, "sources": [{"path": "file:///landing/motor/", "format": "xml"}]})
    with pytest.raises(SpecError):
        run_dataflow(spark, spec, RUN, root=scratch)


def test_overlapping_sinks_are_refused_before_writing(spark, scratch):
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    bad = {**SPEC, "sinks": {"ok": "file:///landing/motor/ok/", "ko": "file:///lake/ko/"}}
    with pytest.raises(SpecError):
        run_dataflow(spark, Dataflow.from_json(bad), RUN, root=scratch)
    assert not os.path.exists(scratch + "/lake")
    with pytest.raises(SpecError):
        refuse_overlaps({"ok": "/a/b", "ko": "/a/b/c"})
    refuse_overlaps({"ok": "/a/b", "ko": "/a/bc"})


def test_unknown_sink_format_falls_back_to_json(spark, scratch):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    write_rows(df, scratch + "/out", "csv")
    assert spark.read.json(scratch + "/out").collect()[0]["a"] == 1


def test_compaction_writes_exactly_n_files(spark, scratch):
    df = spark.range(100).repartition(5)
    write_rows(df, scratch + "/one", "json", files=1)
    files = [f for f in os.listdir(scratch + "/one") if not f.startswith(("_", "."))]
    assert len(files) == 1


def test_run_all_counts_each_spec_and_refuses_unsafe_ones(spark, scratch):
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    good = Dataflow.from_json(SPEC)
    nocheck = Dataflow("raw", "file:///landing/motor/", None, Flags(), "file:///lake/raw/ok/", "file:///lake/raw/ko/")
    bad = Dataflow("bad", "file:///landing/motor/", "xml", Flags(), "file:///lake/bad/ok/", "file:///lake/bad/ko/")
    out = {r["dataflow"]: r for r in run_all_dataflows(spark, [good, nocheck, bad], RUN, root=scratch).collect()}
    assert out["bad"]["status"] == "refused" and out["bad"]["records_loaded"] is None
    assert (out["raw"]["valid"], out["raw"]["invalid"], out["raw"]["error_types"]) == (5, 0, {})
    assert (out["motor-ingestion"]["valid"], out["motor-ingestion"]["invalid"]) == (1, 4)


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_empty_side_reads_back_as_no_rows(spark, scratch, fmt):
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    spec = Dataflow.from_json({**SPEC, "validations": [], "sinks": {**SPEC["sinks"], "format": fmt}})
    rows = run_dataflow(spark, spec, RUN, root=scratch).rows.collect()
    assert len(rows) == 5 and all(r["outcome"] == "OK" for r in rows)
    assert all(r["validation_errors"] == [] for r in rows)


def test_lines_with_anything_but_one_object_are_malformed(spark, scratch):
    # Malformed lines made up for the test.
    bad = ['{"a": 1} trailing', '{"a": 1', "{a: 1}", "   ", '{"a": 1}{"a": 2}', "[1]", '{"a": 1},', "7"]
    good = ['{"a": "x"}', '  {"a": 30.0, "a": 31}  ', '{"b": {"c": [1]}}']
    os.makedirs(scratch + "/in")
    with open(scratch + "/in/x.json", "w") as f:
        f.write("\n".join(bad + [""] + good) + "\n")
    rows = read_json(spark, scratch + "/in", schema=text_schema("a", "b", corrupt=True)).collect()
    assert sorted(r["_corrupt_record"] for r in rows if r["_corrupt_record"] is not None) == sorted(bad)
    assert len(rows) == len(bad) + len(good)
    assert all(r["a"] is None for r in rows if r["_corrupt_record"] is not None)


def test_csv_quotes_and_backslashes(spark, scratch):
    os.makedirs(scratch + "/in")
    with open(scratch + "/in/x.csv", "w") as f:
        f.write('a,b\n"AB ""X"" 1","A\\"\n')
    row = read_source(spark, scratch + "/in", "csv").first()
    assert (row["a"], row["b"]) == ('AB "X" 1', "A\\")


def test_partition_columns_of_a_parquet_source_are_kept(spark, scratch):
    spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(scratch + "/t")
    assert set(read_source(spark, scratch + "/t", "parquet").columns) == {"id", "day"}


def test_source_inside_a_sink_is_refused_untouched(spark, scratch):
    from qualiflow.plans.dataflow import run_dataflow
    from qualiflow.spec import Dataflow, SpecError

    spark.range(3).selectExpr("id AS source_file").write.parquet(scratch + "/ok/old")
    spec = Dataflow(name="x", source_path=scratch + "/in", source_format="parquet", ok_sink=f"file://{scratch}/ok/", ko_sink=scratch + "/ko", report_sink=scratch + "/report", flags=Flags(), rules=())
    with pytest.raises(SpecError):
        run_dataflow(spark, spec, source=f"file:{scratch}/ok/old")
    assert spark.read.parquet(scratch + "/ok/old").count() == 3 and not os.path.exists(scratch + "/report")


def test_a_failed_run_leaves_no_report_and_counts_replaced_columns(spark, scratch):
    from pyspark.sql import functions as F

    from qualiflow.plans.dataflow import run_dataflow
    from qualiflow.spec import Dataflow, Flags, Rule

    rule = Rule("source_file", "required", None, None, None, None, 0)
    spec = Dataflow(name="x", source_path=scratch + "/in", source_format="parquet", ok_sink=scratch + "/ok", ko_sink=scratch + "/ko", report_sink=scratch + "/report", flags=Flags(add_lineage=True), rules=(rule,))
    rows = spark.range(3).selectExpr("id", "cast(null as string) AS source_file")
    rows.write.parquet(scratch + "/in")
    assert run_dataflow(spark, spec).report.first()["error_types"] == {"source_file is missing": 3}
    assert spark.read.json(scratch + "/report").count() == 1
    failing = rows.withColumn("id", F.raise_error(F.lit("stopped for the test")).cast("long"))
    with pytest.raises(Exception, match="stopped for the test"):
        run_dataflow(spark, spec, source=failing)
    assert spark.read.text(scratch + "/report").count() == 0


def test_quoted_line_break_stays_in_its_field(spark, scratch):
    # A plate with a line break inside its quotes, made up for the test.
    path = _land(scratch, "in/a.csv", ["policy_number,plate_number", '1,"AB-1\n"', "2,CD-2"])
    assert sorted(map(tuple, read_csv(spark, path).collect())) == [("1", "AB-1\n"), ("2", "CD-2")]
    assert read_csv(spark, path, line_breaks=False).count() == 3


def test_declared_columns_whatever_the_files_hold(spark):
    df = spark.createDataFrame([("12.5", ("A", "1999")), ("x", None)], "premium string, vehicle struct<make: string, year: string>")
    out = as_declared(df, "notes string, premium double, vehicle struct<year: bigint, make: string, colour: string>")
    assert [tuple(r) for r in out.collect()] == [(None, 12.5, (1999, "A", None)), (None, None, None)]


def test_sinks_of_any_scheme_are_moved_under_a_root():
    where = uri_mapper("/scratch/")
    for uri in ("file:///lake/ok/", "file:/lake/ok/", "/lake/ok/", "s3://lake/ok/", "hdfs://lake/ok/"):
        assert where(uri) == "/scratch/lake/ok/"
    assert uri_mapper(None)("s3://lake/ok/") == "s3://lake/ok/"


def test_compacted_rows_read_back_as_written(spark, scratch):
    df = spark.range(100).selectExpr("id", "if(id % 3 = 0, NULL, 'x') AS `a.b`", "timestamp_ntz'2024-01-01 00:00:00.000001' AS t")
    write_rows(df.repartition(7), scratch + "/one", "json", files=1)
    assert len([n for n in os.listdir(scratch + "/one") if not n.startswith(("_", "."))]) == 1
    back = spark.read.schema(df.schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(scratch + "/one")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_the_task_that_writes_one_file_reads_compressed_blocks(spark, scratch, monkeypatch):
    df = spark.range(5000).selectExpr("id", "'a text that every line repeats' AS t").repartition(3)
    dealt = []
    deal = type(df).repartition
    monkeypatch.setattr(type(df), "repartition", lambda d, *by: dealt.append(d) or deal(d, *by))
    write_rows(df, scratch + "/four", "json", files=4)
    assert len([n for n in os.listdir(scratch + "/four") if not n.startswith(("_", "."))]) == 4
    assert spark.read.json(scratch + "/four").distinct().count() == 5000
    sent = sum(len(r["block"]) for r in dealt[0].collect())
    assert sent < 5000 * len('{"id":1000,"t":"a text that every line repeats"}') / 5
