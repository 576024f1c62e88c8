"""Rule semantics on single values, with ANSI mode on and off."""

import pytest
from pyspark.sql import functions as F

from qualiflow.functions.buckets import band_of
from qualiflow.functions.hashing import ingestion_id
from qualiflow.functions.text import plate_shape, standardize_text
from qualiflow.operators.validate import collect_errors, validate
from qualiflow.spec import STANDARD_POLICY_RULES, Rule

# value, required, not_empty, int, between 18..100, regex, band  (True = fails)
EDGE_CASES = [
    (None, True, True, False, False, False, "unknown"),
    ("", False, True, True, False, True, "unknown"),
    (" ", False, False, True, False, True, "unknown"),
    ("abc", False, False, True, False, True, "unknown"),
    ("-5", False, False, True, True, False, "<25"),
    ("17", False, False, False, True, False, "<25"),
    ("018", False, False, False, False, False, "<25"),
    ("25", False, False, False, False, False, "25-40"),
    (" 30 ", False, False, True, False, True, "25-40"),
    ("30.0", False, False, True, False, True, "25-40"),
    ("30\n", False, False, True, False, False, "25-40"),
    ("40", False, False, False, False, False, "25-40"),
    ("40.5", False, False, True, False, True, "41-60"),
    ("60", False, False, False, False, False, "41-60"),
    ("100", False, False, False, False, False, "60+"),
    ("101", False, False, False, True, False, "60+"),
    ("NaN", False, False, True, True, True, "60+"),
]

RULES = [
    Rule("x", "required"),
    Rule("x", "not_empty"),
    Rule("x", "type", rule_type="int"),
    Rule("x", "between", min_text="18", max_text="100"),
    Rule("x", "regex", pattern="^[A-Z0-9-]+$"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_values(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(EDGE_CASES)], "i int, x string")
        out = collect_errors(df, RULES).withColumn("band", band_of(F.col("x"))).orderBy("i").collect()
        for row, (value, *fails, band) in zip(out, EDGE_CASES):
            expected = [r.message for r, failed in zip(RULES, fails) if failed]
            assert row["validation_errors"] == expected, (value, row["validation_errors"])
            assert row["band"] == band, (value, row["band"])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_ingestion_id_vectors(spark):
    df = spark.createDataFrame(
        [("P1", "file:///in/a.json"), (None, "file:///in/a.json"), ("P1", None)], "k string, f string"
    )
    got = [r[0] for r in df.select(ingestion_id(F.col("k"), F.lit("2024-01-01 00:00:00"), F.col("f"))).collect()]
    assert got == [
        "a24887d1983117840e146e4632c9e0a1be4d09fc4a3c09e383d9d541ac87dbc2",
        "88d85b1d3665db343fada7265c44f2e4c71a9e361e26ef3708bc295d0c1edf22",
        "0cf88723caae690c5c2826c295684314d70da334b0e1d28a275921b4582bbb1b",
    ]


def test_standardize_is_idempotent_and_keeps_other_blanks(spark):
    values = [None, "", "   ", " abc-123 ", "straße", "\tab ", "ab ", "ä-1", "ab\n"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    once = df.select(standardize_text(F.col("p")).alias("s"))
    rows = [r[0] for r in once.collect()]
    assert rows == [None, "", "", "ABC-123", "STRASSE", "\tAB", "AB ", "Ä-1", "AB\n"]
    twice = [r[0] for r in once.select(standardize_text(F.col("s"))).collect()]
    assert twice == rows


def test_plate_shape(spark):
    df = spark.createDataFrame([("AB-123-cd",), ("Ä 9_x",), (None,)], "p string")
    assert [r[0] for r in df.select(plate_shape(F.col("p"))).collect()] == ["AA-999-aa", "Ä 9_a", None]


def test_one_sided_range_and_nan(spark):
    df = spark.createDataFrame([(17.0,), (500.0,), (float("nan"),), (None,)], "x double")
    out = collect_errors(df, [Rule("x", "between", min_text="18")]).collect()
    assert [r["validation_errors"] for r in out] == [["x not in [18,None]"], [], [], []]
    out = collect_errors(df, [Rule("x", "between", max_text="100")]).collect()
    assert [r["validation_errors"] for r in out] == [[], ["x not in [None,100]"], ["x not in [None,100]"], []]


def test_passthrough_rules_never_fail(spark):
    df = spark.createDataFrame([(None,), ("",)], "x string")
    rules = [
        Rule("x", "unique"),
        Rule("x", None),
        Rule("x", "type", rule_type="date"),
        Rule("x", "regex"),
        Rule("x", "between"),
        Rule("x", "Required"),
    ]
    assert all(r.passthrough for r in rules)
    v = validate(df, rules)
    assert v.ko.count() == 0 and v.ok.count() == 2


def test_same_rule_twice_keeps_both_messages(spark):
    df = spark.createDataFrame([(None,)], "x string")
    out = collect_errors(df, [Rule("x", "required"), Rule("x", "required")]).first()
    assert out["validation_errors"] == ["x is missing", "x is missing"]


def test_no_rules_gives_typed_empty_lists(spark):
    df = spark.createDataFrame([("a",)], "x string")
    v = validate(df, [])
    assert dict(v.ok.dtypes)["validation_errors"] == "array<string>"
    assert v.ok.first()["validation_errors"] == [] and v.ko.count() == 0


def test_numeric_column_with_text_rules_does_not_crash_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([(5,), (None,), (30,)], "driver_age bigint")
    out = collect_errors(df, STANDARD_POLICY_RULES[:3]).collect()
    assert [r["validation_errors"] for r in out] == [
        ["driver_age not in [18,100]"],
        ["driver_age is missing"],
        [],
    ]
