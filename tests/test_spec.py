"""Spec parsing: formats, flags, bounds, overlaps and loading from spec tables."""

import pytest

from qualiflow.spec import (
    DEFAULT_REPORT_SINK,
    Dataflow,
    Flags,
    Rule,
    SpecError,
    dataflow_from_tables,
    dataflows_from_tables,
    paths_overlap,
)


def test_paths_overlap_by_segment():
    assert paths_overlap("file:///a/b/", "file:///a/b")
    assert paths_overlap("file:///a/b/c/", "file:///a/b/")
    assert not paths_overlap("file:///a/bc/", "file:///a/b/")


def test_formats_and_defaults():
    d = Dataflow("x", "file:///in/", None, Flags(), "file:///ok/", "file:///ko/", sink_format="PARQUET")
    assert d.reader_format == "json" and d.writer_format == "parquet" and d.report_path == DEFAULT_REPORT_SINK
    assert Dataflow("x", "p", "TEXT", Flags(), "o", "k", sink_format="csv").writer_format == "json"
    with pytest.raises(SpecError):
        _ = Dataflow("x", "p", "xml", Flags(), "o", "k").reader_format


def test_report_sink_inside_source_is_refused():
    d = Dataflow("x", "file:///in/", "json", Flags(), "file:///ok/", "file:///ko/", report_sink="file:///in/report/")
    assert d.overlapping_paths() == [("report_sink", "source_path")]
    with pytest.raises(SpecError):
        d.check_runnable()


def test_json_spec_bounds_print_as_written_and_flags():
    spec = {
        "name": "n",
        "sources": [{"path": "p"}, {"path": "ignored"}],
        "validations": [{"field": "a", "rule": "between", "min": 18, "max": 100.0}, {"field": "b", "rule": "unique"}],
        "transformations": {"add_lineage": True, "mask_plate": True},
        "sinks": {"ok": "o", "ko": "k"},
    }
    d = Dataflow.from_json(spec)
    assert d.source_path == "p" and d.source_format is None
    assert d.rules[0].message == "a not in [18,100.0]" and d.rules[1].passthrough
    assert d.flags.add_lineage and not d.flags.add_ingestion_dt and d.flags.unknown == ("mask_plate",)
    assert Rule("a", "between", max_text="5").message == "a not in [None,5]"


SPECS = (
    "dataflow string, source_path string, source_format string, add_ingestion_dt boolean, add_lineage boolean, "
    "add_ingestion_id boolean, standardize_plate boolean, add_age_bucket boolean, other_flags array<string>, "
    "ok_sink string, ko_sink string, report_sink string, sink_format string"
)
RULES = "dataflow string, rule_no int, field string, rule string, rule_type string, min_text string, max_text string, pattern string"


def test_spec_tables_with_copied_rule_rows(spark):
    specs = spark.createDataFrame(
        [("b", "file:///in/", None, True, None, None, None, None, ["x"], "file:///o/", "file:///k/", None, None)], SPECS
    )
    rules = spark.createDataFrame(
        [("b", 1, "y", "regex", None, None, None, "^Y$"), ("b", 0, "x", "required", None, None, None, None),
         ("b", 0, "x", "required", None, None, None, None), ("other", 0, "z", "required", None, None, None, None)],
        RULES,
    )
    [d] = dataflows_from_tables(specs, rules)
    assert [r.rule_no for r in d.rules] == [0, 1]
    assert d.flags == Flags(add_ingestion_dt=True, unknown=("x",))
    with pytest.raises(SpecError):
        dataflow_from_tables(specs, rules, "missing")
