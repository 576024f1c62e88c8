"""Quality reports computed in one aggregate.

Instead of exploding error lists and grouping by message (a keyed shuffle), every report
counts the boolean rule predicates with ``count_if`` in the same aggregate as the row
counts. Partial aggregation runs before any shuffle, so a global report moves one small
row per task, and a grouped report (per file, day or broker) moves one row per group and
task, however skewed the groups are. Messages shared by several rules are summed before
the message-to-count map is built, and zero entries are dropped from the map.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from ..spec import Rule
from .enrich import format_run_time
from .validate import Check, any_failed, compile_checks, errors_column



def empty_map() -> Column:
    """A typed empty message-to-count map."""
    return F.create_map().cast("map<string,bigint>")


REPORT_SCHEMA = StructType(
    [
        StructField("run_date", StringType()),
        StructField("records_loaded", LongType()),
        StructField("valid", LongType()),
        StructField("invalid", LongType()),
        StructField("error_types", MapType(StringType(), LongType())),
    ]
)


def messages(checks: Sequence[Check]) -> list[str]:
    """Distinct messages in order of first rule."""
    out: list[str] = []
    for c in checks:
        if c.message not in out:
            out.append(c.message)
    return out


def _fail_alias(i: int) -> str:
    return f"_fails_{i}"


def count_columns(checks: Sequence[Check]) -> list[Column]:
    """Aggregates: loaded, valid and invalid rows, then failures per rule."""
    failed = any_failed(checks)
    return [
        F.count(F.lit(1)).alias("records_loaded"),
        F.count_if(~failed).alias("valid"),
        F.count_if(failed).alias("invalid"),
        *[F.count_if(c.failed).alias(_fail_alias(i)) for i, c in enumerate(checks)],
    ]


def message_counts(checks: Sequence[Check]) -> list[tuple[str, Column]]:
    """Per distinct message, the summed failure counts of its rules (after ``count_columns``)."""
    out = []
    for m in messages(checks):
        cols = [F.col(_fail_alias(i)) for i, c in enumerate(checks) if c.message == m]
        total = cols[0]
        for c in cols[1:]:
            total = total + c
        out.append((m, total))
    return out


def error_map(checks: Sequence[Check]) -> Column:
    """Message-to-occurrences map with zero entries dropped ({} when nothing fails)."""
    pairs = message_counts(checks)
    if not pairs:
        return empty_map()
    m = F.map_from_arrays(F.array(*[F.lit(k) for k, _ in pairs]), F.array(*[v.cast("bigint") for _, v in pairs]))
    return F.map_filter(m, lambda k, v: v > 0)


def quality_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[Column | str] = ()) -> DataFrame:
    """records_loaded, valid, invalid and error_types, globally or per group of ``by``."""
    checked, checks = compile_checks(df, rules)
    aggs = count_columns(checks)
    grouped = checked.groupBy(*by).agg(*aggs) if by else checked.agg(*aggs)
    keys = [c for c in grouped.columns if c not in {"records_loaded", "valid", "invalid"} and not c.startswith("_fails_")]
    return grouped.select(*keys, "records_loaded", "valid", "invalid", error_map(checks).alias("error_types"))


def record_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: all rows, valid rows and invalid rows (zeros for an empty input)."""
    return quality_counts(df, rules).select("records_loaded", "valid", "invalid")


def quality_report(df: DataFrame, rules: Sequence[Rule], run_time: datetime | str | None = None) -> DataFrame:
    """The run's report: run_date, loaded, valid and invalid counts and the message map."""
    run_date = format_run_time(run_time)
    return quality_counts(df, rules).select(F.lit(run_date).alias("run_date"), "*")


def error_histogram(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per message that fires: the message and its occurrences over all rows."""
    return quality_counts(df, rules).select(F.explode("error_types").alias("error", "count"))


def rule_failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, even if it never fails: rule_no, message, failed_rows, failure_rate."""
    checked, checks = compile_checks(df, rules)
    agg = checked.agg(*count_columns(checks))
    per_rule = F.array(
        *[
            F.struct(
                F.lit(c.rule.rule_no if c.rule.rule_no is not None else i).cast("int").alias("rule_no"),
                F.lit(c.message).alias("message"),
                F.col(_fail_alias(i)).alias("failed_rows"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return agg.select("records_loaded", F.inline(per_rule)).select(
        "rule_no",
        "message",
        "failed_rows",
        F.when(F.col("records_loaded") > 0, F.col("failed_rows") / F.col("records_loaded")).alias("failure_rate"),
    )


def error_combinations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rejected rows counted by their exact list of failed messages."""
    checked, checks = compile_checks(df, rules)
    return (
        checked.where(any_failed(checks))
        .select(errors_column(checks).alias("errors"))
        .groupBy("errors")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def report_from_counts(
    spark: SparkSession,
    run_date: str,
    valid: int,
    invalid: int,
    failures: dict[str, int],
) -> DataFrame:
    """A one-row report from counts already gathered (for example as write metrics)."""
    error_types = {k: int(v) for k, v in failures.items() if v}
    row = (run_date, int(valid) + int(invalid), int(valid), int(invalid), error_types)
    return spark.createDataFrame([row], REPORT_SCHEMA)
