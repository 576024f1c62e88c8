"""Strict JSON line checks, schema drift, spec lint and rule learning."""

import json

from pyspark.sql import functions as F
from qualiflow.operators.inference import shape_regex
from qualiflow.sources.readers import allow_repeated_keys, is_json_object


# Lines made up for the test, most of them deliberately corrupted.
ODD_LINES = [
    "{}", ' {"a": 1} ', '\t{"a":1}\r', '\r{"a":1}', '{"a":1,"a":2}', '{"a":1E400}', '{"":1}', '{"a":"\\ud800"}', '{"a":-0}',
    '{"a": 1} trailing', "{a: 1}", "{'a': 1}", '{"a": NaN}', '{"a": -Infinity}', '{"a": 1', "[1]", "   ", '{"a":1}{"b":2}',
    '{"a":1},{"b":2}', '{"a":1},"b":{"c":1}', '{"a":1}],[{"b":1}', '{"a":01}', '{"a":1.}', '{"a":.5}', '{"a":+1}', '{"a":"\\x"}',
    '{"a":"tab\there"}', '{"a":"line\nbreak"}', '{"a":1,}', '{"a":[1,]}', '{"a":tru}', '{"a" 1}', "null", '"x"', "1",
    '\u00a0{"a":1}', '\ufeff{"a":1}', '{"a":/*c*/1}', '{"a":1}//x', '{"a":1}]', '{"a":1}}', '\x0b{"a":1}',
]


def _strict(text):
    def refuse(name):
        raise ValueError(name)

    try:
        return isinstance(json.loads(text, parse_constant=refuse), dict)
    except ValueError:
        return False


def test_valid_lines_are_those_of_the_json_grammar(spark):
    allow_repeated_keys(spark)
    df = spark.createDataFrame([(x,) for x in ODD_LINES], "t string")
    got = {r["t"]: r["fine"] for r in df.select("t", is_json_object(F.col("t")).alias("fine")).collect()}
    assert got == {x: _strict(x) for x in ODD_LINES}


LINES = "line_id bigint, feed_file string, file_format string, line_no int, line_text string"


SPECS = (
    "dataflow string, source_path string, source_format string, add_ingestion_dt boolean, add_lineage boolean, "
    "add_ingestion_id boolean, standardize_plate boolean, add_age_bucket boolean, other_flags array<string>, "
    "ok_sink string, ko_sink string, report_sink string, sink_format string"
)
RULES = "dataflow string, rule_no int, field string, rule string, rule_type string, min_text string, max_text string, pattern string"


def test_shape_regex():
    assert shape_regex("AA-999-AA") == "[A-Z]{2}\\-[0-9]{3}\\-[A-Z]{2}"


def test_rule_candidates_from_accepted_rows(spark):
    import re

    from qualiflow.operators.inference import infer_rule_candidates

    # Accepted policies made up for the test: ages 20..59, two plate shapes, one odd plate.
    rows = [(f"{i:010d}", 20 + i % 40, f"AB-{i % 900 + 100}-CD" if i % 3 else f"{i % 9000 + 1000}-XYZ") for i in range(1, 601)]
    rows.append(("0000000601", 30, "odd plate"))
    df = spark.createDataFrame(rows, "policy_number string, driver_age bigint, plate_number string")
    spec = spark.createDataFrame([("driver_age", "required")], "field string, rule string")
    got = {(r["field"], r["rule"]): r for r in infer_rule_candidates(spark, df, spec).collect()}
    assert got[("driver_age", "required")]["in_spec"] is True
    assert got[("policy_number", "type")]["rule_type"] == "int"
    between = got[("driver_age", "between")]
    assert 20 <= int(between["min_text"]) <= 21 and 58 <= int(between["max_text"]) <= 59
    regex = got[("plate_number", "regex")]
    pattern = re.compile(regex["pattern"])
    assert all(pattern.search(p) for _, _, p in rows[:-1]) and not pattern.search("odd plate")
    assert abs(regex["support"] - 600 / 601) < 1e-9
