"""Backfill, field resolution, the OK/KO split as a multiset, and the plan shape."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from qualiflow.operators.report import error_histogram, quality_report, record_counts
from qualiflow.operators.validate import backfill_missing_fields, collect_errors, validate
from qualiflow.spec import STANDARD_POLICY_RULES, Rule

from .golden import FIRST_SAMPLE, SECOND_SAMPLE

POLICIES = "policy_number string, driver_age bigint, plate_number string"


def _sample(spark):
    return spark.createDataFrame([r[:3] for r in FIRST_SAMPLE], POLICIES)


def test_sample_split_and_report(spark):
    v = validate(_sample(spark), STANDARD_POLICY_RULES)
    assert [r["policy_number"] for r in v.ok.collect()] == ["54321"]
    ko = {r["policy_number"]: r["validation_errors"] for r in v.ko.collect()}
    assert ko == {r[0]: r[3] for r in FIRST_SAMPLE if r[3]}
    rep = quality_report(_sample(spark), STANDARD_POLICY_RULES, "2024-01-01 00:00:00").first()
    assert (rep["records_loaded"], rep["valid"], rep["invalid"]) == (5, 1, 4)
    assert rep["error_types"] == {
        "driver_age is missing": 1,
        "driver_age not in [18,100]": 1,
        "plate_number is empty": 1,
        "plate_number not match ^[A-Z0-9-]+$": 3,
    }


def test_second_sample_report(spark):
    df = spark.createDataFrame([r[:3] for r in SECOND_SAMPLE], POLICIES)
    r = record_counts(df, STANDARD_POLICY_RULES).first()
    assert (r["records_loaded"], r["valid"], r["invalid"]) == (5, 2, 3)
    hist = {x["error"]: x["count"] for x in error_histogram(df, STANDARD_POLICY_RULES).collect()}
    assert hist == {
        "driver_age not in [18,100]": 1,
        "plate_number is missing": 1,
        "plate_number is empty": 2,
        "plate_number not match ^[A-Z0-9-]+$": 1,
    }


def test_empty_input_gives_zero_counts_and_empty_map(spark):
    df = spark.createDataFrame([], POLICIES)
    rep = quality_report(df, STANDARD_POLICY_RULES).first()
    assert (rep["records_loaded"], rep["valid"], rep["invalid"], rep["error_types"]) == (0, 0, 0, {})


def test_backfill_adds_missing_fields_once_in_order(spark):
    df = spark.createDataFrame([(1, "x")], "Qty int, plate_number string")
    out = backfill_missing_fields(df, ["qty", "Plate_Number", "holder", "ref", "holder", "HOLDER"])
    assert out.columns == ["Qty", "plate_number", "holder", "ref"]
    assert dict(out.dtypes)["holder"] == "string"
    assert out.first()["Qty"] == 1


def test_required_on_absent_column_rejects_every_row(spark):
    v = validate(_sample(spark), [Rule("policy_holder", "required")])
    assert v.ok.count() == 0 and v.ko.count() == 5
    assert "policy_holder" in v.ko.columns


def test_nested_field_is_checked_in_place(spark):
    df = spark.createDataFrame([((1949,),), ((2000,),), (None,)], "vehicle struct<year: bigint>")
    out = collect_errors(df, [Rule("Vehicle.Year", "between", min_text="1950", max_text="2027")])
    assert out.columns == ["vehicle", "validation_errors"]
    assert [r["validation_errors"] for r in out.collect()] == [["Vehicle.Year not in [1950,2027]"], [], []]


def test_field_in_other_case_checks_real_values(spark):
    df = spark.createDataFrame([("A-1",), ("bad plate",)], "Plate_Number string")
    out = collect_errors(df, [Rule("plate_number", "regex", pattern="^[A-Z0-9-]+$")])
    assert out.columns == ["Plate_Number", "validation_errors"]
    assert [len(r["validation_errors"]) for r in out.collect()] == [0, 1]


plates = st.one_of(st.none(), st.sampled_from(["", " ", "AB-1", "ab-1", " AB-1 ", "A#1", "ß", "AB-1\n"]))
ages = st.one_of(st.none(), st.integers(min_value=-5, max_value=130))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "", None]), ages, plates), max_size=30))
def test_split_is_a_partition_of_the_input(spark, rows):
    df = spark.createDataFrame(rows, POLICIES)
    v = validate(df, STANDARD_POLICY_RULES)
    ok = [tuple(r[:3]) for r in v.ok.collect()]
    ko = v.ko.collect()
    assert Counter(ok) + Counter(tuple(r[:3]) for r in ko) == Counter(rows)
    assert all(r["validation_errors"] for r in ko)
    total = sum(len(r["validation_errors"]) for r in ko)
    hist = error_histogram(df, STANDARD_POLICY_RULES).collect()
    assert sum(r["count"] for r in hist) == total


def test_rule_order_changes_only_message_order(spark):
    df = _sample(spark)
    a = {r["policy_number"]: sorted(r["validation_errors"]) for r in collect_errors(df, STANDARD_POLICY_RULES).collect()}
    b = {r["policy_number"]: sorted(r["validation_errors"]) for r in collect_errors(df, STANDARD_POLICY_RULES[::-1]).collect()}
    assert a == b


def test_partitioning_changes_nothing(spark):
    df = _sample(spark)
    one = sorted(map(tuple, validate(df.repartition(1), STANDARD_POLICY_RULES).ko.collect()))
    many = sorted(map(tuple, validate(df.repartition(7), STANDARD_POLICY_RULES).ko.collect()))
    assert one == many


def test_validation_plan_has_no_python_or_exchange(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/policy_records.parquet")
    v = validate(df, STANDARD_POLICY_RULES)
    for side in (v.ok, v.ko):
        plan = side._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_counts_use_one_aggregate_without_keyed_shuffle(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/policy_records.parquet")
    plan = quality_report(df, STANDARD_POLICY_RULES)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
