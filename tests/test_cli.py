"""The command line runs a reference-style JSON spec end to end."""

import json
import os

from qualiflow.__main__ import main
from qualiflow.session import RECOMMENDED_SETTINGS, apply_missing

from .test_dataflow import SAMPLE_LINES, SPEC, _land


def test_cli_runs_first_dataflow(spark, scratch, capsys):
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    spec_path = os.path.join(scratch, "metadata.json")
    with open(spec_path, "w") as f:
        json.dump({"dataflows": [SPEC]}, f)
    # The command line stops the session it used; this test keeps using the shared one.
    stop = spark.stop
    spark.stop = lambda: None
    try:
        assert main(["run", spec_path, "--root", scratch]) == 0
    finally:
        spark.stop = stop
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (report["records_loaded"], report["valid"], report["invalid"]) == (5, 1, 4)


def test_launch_settings_win(spark):
    applied = apply_missing(spark)
    assert "spark.sql.shuffle.partitions" not in applied
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert set(applied) <= set(RECOMMENDED_SETTINGS)


def _keep_session(spark):
    stop = spark.stop
    spark.stop = lambda: None
    return stop


def test_cli_run_all_and_lint(spark, scratch, capsys, data_root):
    _land(scratch, "landing/motor/d1/a.json", SAMPLE_LINES)
    bad = {**SPEC, "name": "bad", "sources": [{"path": "file:///landing/motor/", "format": "xml"}]}
    spec_path = os.path.join(scratch, "metadata.json")
    with open(spec_path, "w") as f:
        json.dump({"dataflows": [SPEC, bad]}, f)
    stop = _keep_session(spark)
    try:
        assert main(["run-all", spec_path, "--root", scratch]) == 0
        lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines() if x.startswith("{")]
        assert {r["dataflow"]: r["status"] for r in lines} == {"motor-ingestion": "done", "bad": "refused"}
        folder = os.path.join(data_root, "sf0.001")
        assert main(["lint", f"{folder}/dataflows.parquet", f"{folder}/dataflow_rules.parquet"]) == 0
        problems = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines() if x.startswith("{")]
        assert any(p["problem"] == "unknown_source_format" for p in problems)
    finally:
        spark.stop = stop
