"""Ready-made jobs over a data folder holding the policy feed and the spec tables.

Each function takes a Spark session and the folder holding ``policy_records.parquet``,
``dataflows.parquet`` and ``dataflow_rules.parquet`` and returns a lazy DataFrame over
the whole tables. Jobs that stamp a run time use ``FIXED_RUN_TIME`` so that the same
input always gives the same output; pass ``run_time`` to use another.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import AGE_BANDS
from ..functions.text import standardize_text
from ..operators import approx, profile, report, trends
from ..operators.enrich import add_bucket, add_ingestion_dt, add_ingestion_id, enrich_checked
from ..operators.validate import any_failed, backfill_missing_fields, collect_errors, compile_checks, validate
from ..spec import STANDARD_POLICY_RULES, Rule, dataflow_from_tables
from .dataflow import OUTCOME
from .tables import POLICY_COLUMNS, policy_records, table

FIXED_RUN_TIME = "2024-01-01 00:00:00"
FIXED_SOURCE_FILE = "file:///in/a.json"

RULES = STANDARD_POLICY_RULES


def _policies(spark: SparkSession, folder: str) -> DataFrame:
    return policy_records(spark, folder)


# --- single rules -------------------------------------------------------------------


def _single_rule(spark: SparkSession, folder: str, rule: Rule, keep: tuple[str, ...]) -> DataFrame:
    checked, checks = compile_checks(_policies(spark, folder).select(*keep), [rule])
    return checked.select(*keep, F.when(checks[0].failed, F.lit(checks[0].message)).alias("error"))


def rule_required(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows whose plate_number is missing (the required rule)."""
    return _single_rule(spark, folder, Rule("plate_number", "required"), ("policy_number", "plate_number"))


def rule_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows whose plate_number is NULL or "" (the not_empty rule)."""
    return _single_rule(spark, folder, Rule("plate_number", "not_empty"), ("policy_number", "plate_number"))


def rule_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows whose plate_number does not match the standard plate pattern."""
    return _single_rule(spark, folder, RULES[5], ("policy_number", "plate_number"))


def rule_type_int(spark: SparkSession, folder: str) -> DataFrame:
    """Check that driver_age and policy_number are written as unsigned integers."""
    rules = [Rule("driver_age", "type", rule_type="int"), Rule("policy_number", "type", rule_type="int")]
    df = _policies(spark, folder).select("driver_age", "policy_number")
    return collect_errors(df, rules).withColumnRenamed("validation_errors", "errors")


def rule_between(spark: SparkSession, folder: str) -> DataFrame:
    """driver_age within 18..100 and premium at least 0.0 with no upper bound."""
    rules = [Rule("driver_age", "between", min_text="18", max_text="100"), Rule("premium", "between", min_text="0.0")]
    df = _policies(spark, folder).select("driver_age", "premium")
    return collect_errors(df, rules).withColumnRenamed("validation_errors", "errors")


def backfill_missing_fields_query(spark: SparkSession, folder: str) -> DataFrame:
    """Add rule fields the feed lacks as NULL text columns; existing ones match ignoring case."""
    fields = ["driver_age", "Plate_Number", "policy_holder", "broker_ref", "policy_holder"]
    return backfill_missing_fields(_policies(spark, folder), fields)


def collect_errors_query(spark: SparkSession, folder: str) -> DataFrame:
    """All failure messages of the six standard rules, in rule order, for every row."""
    df = _policies(spark, folder).select("policy_number", "driver_age", "plate_number")
    return collect_errors(df, RULES)


def split_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing all six standard rules, unchanged, with an empty error list."""
    return validate(_policies(spark, folder), RULES).ok


def split_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing any standard rule, unchanged, with their failure messages."""
    return validate(_policies(spark, folder), RULES).ko


# --- enrichment ---------------------------------------------------------------------


def add_ingestion_dt_query(spark: SparkSession, folder: str, run_time: datetime | str = FIXED_RUN_TIME) -> DataFrame:
    """Every row stamped with one run time as UTC text to the second."""
    return add_ingestion_dt(_policies(spark, folder), run_time)


def add_ingestion_id_query(
    spark: SparkSession, folder: str, ingestion_dt: str = FIXED_RUN_TIME, source_file: str = FIXED_SOURCE_FILE
) -> DataFrame:
    """Every row's reproducible ingestion ID for one run time and source file."""
    df = _policies(spark, folder).select(
        "policy_number", F.lit(ingestion_dt).alias("ingestion_dt"), F.lit(source_file).alias("source_file")
    )
    return add_ingestion_id(df).select("policy_number", "ingestion_id")


def standardize_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Plate numbers trimmed of outer spaces and upper-cased, next to the value as read."""
    df = _policies(spark, folder)
    return df.select("plate_number", standardize_text(F.col("plate_number")).alias("standardized_plate"))


def add_bucket_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver age with its age band."""
    return add_bucket(_policies(spark, folder).select("driver_age"))


def enrich_by_flags_query(spark: SparkSession, folder: str, run_time: datetime | str = FIXED_RUN_TIME) -> DataFrame:
    """The fleet_ingestion spec's flags applied to validated policy rows, in fixed order."""
    spec = dataflow_from_tables(table(spark, folder, "dataflows"), table(spark, folder, "dataflow_rules"), "fleet_ingestion")
    enriched = enrich_checked(collect_errors(_policies(spark, folder), RULES), spec.flags, run_time)
    return enriched.withColumn(OUTCOME, F.when(F.size("validation_errors") == 0, "OK").otherwise("KO"))


def duplicate_ingestion_ids(spark: SparkSession, folder: str) -> DataFrame:
    """IDs shared by several rows of one run: the ID cannot serve as a row key."""
    return profile.duplicate_ingestion_ids(_policies(spark, folder), FIXED_RUN_TIME, FIXED_SOURCE_FILE)


def repairable_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows that would pass if the plate were standardised before validation.

    One pass: the rules are evaluated twice in the same projection, once on the plate as
    read and once on the standardised plate.
    """
    df = _policies(spark, folder)
    as_read = "_plate_as_read"
    probe = df.select(
        *[F.col(c) for c in POLICY_COLUMNS if c != "plate_number"],
        F.col("plate_number").alias(as_read),
        standardize_text(F.col("plate_number")).alias("plate_number"),
    )
    read_rules = [replace(r, field=as_read) if r.field == "plate_number" else r for r in RULES]
    _, read_checks = compile_checks(probe, read_rules)
    _, std_checks = compile_checks(probe, RULES)
    return probe.where(any_failed(read_checks) & ~any_failed(std_checks)).select(
        *[F.col(as_read).alias(c) if c == "plate_number" else F.col(c) for c in POLICY_COLUMNS],
        F.col("plate_number").alias("standardized_plate"),
    )


# --- reports ------------------------------------------------------------------------


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, valid and invalid under the standard rules."""
    return report.record_counts(_policies(spark, folder), RULES)


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Why policies were rejected and how often: occurrences of each failure message."""
    return report.error_histogram(_policies(spark, folder), RULES)


def quality_report(spark: SparkSession, folder: str, run_time: datetime | str = FIXED_RUN_TIME) -> DataFrame:
    """The run's quality report: run time, counts and the message-to-count map."""
    return report.quality_report(_policies(spark, folder), RULES, run_time)


def rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each standard rule fails, including rules that never fail."""
    return report.rule_failure_counts(_policies(spark, folder), RULES)


def error_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows counted by their exact combination of failure messages."""
    return report.error_combinations(_policies(spark, folder), RULES)


def top_offending_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per failure message, the five most frequent values that caused it."""
    return profile.top_offending_values(_policies(spark, folder), RULES, 5)


def age_bucket_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted policies per driver age band; all four bands, zeros included."""
    ok = validate(_policies(spark, folder).select("driver_age", "plate_number"), RULES).ok
    counts = add_bucket(ok).groupBy("driver_age_bucket").agg(F.count(F.lit(1)).alias("rows"))
    bands = spark.createDataFrame([(b.label,) for b in AGE_BANDS], "driver_age_bucket string")
    return bands.join(counts, "driver_age_bucket", "left").select(
        "driver_age_bucket", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, valid, invalid and the message map."""
    return trends.quality_by_file(_policies(spark, folder), RULES)


def quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: rows, valid, invalid and reject rate."""
    return trends.quality_by_day(_policies(spark, folder), RULES)


def quality_by_broker(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker: files, rows, invalid rows, reject rate and placeholder use."""
    return trends.quality_by_broker(_policies(spark, folder), RULES)


def worst_files_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten landed files with the highest reject rate."""
    return trends.worst_files(_policies(spark, folder), RULES, 10)


def reject_rate_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reject rate smoothed over a trailing seven-day window."""
    return trends.reject_rate_moving_average(_policies(spark, folder), RULES, 7)


def broker_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each broker's daily reject rate against its own rate over the seven days before."""
    return trends.broker_quality_trend(_policies(spark, folder), RULES, 7)


def anomalous_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose reject rate is more than three standard deviations above the mean."""
    return trends.anomalous_files(_policies(spark, folder), RULES, 3.0)


# --- profiles -----------------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empties, distinct values and text lengths of every column of the feed."""
    return profile.column_profile(_policies(spark, folder))


def plate_pattern_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most common plate shapes."""
    return profile.plate_pattern_profile(_policies(spark, folder), 20)


def duplicate_policy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Policy numbers arriving in more than one row, with how details and timing vary."""
    return profile.duplicate_keys(_policies(spark, folder), "policy_number")


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once with identical content in every column."""
    return profile.exact_duplicates(_policies(spark, folder))


def late_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day, the share of rows emitted more than 48 hours before they landed."""
    return profile.late_share_by_day(_policies(spark, folder), 48)


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Files holding rows emitted more than 48 hours before the file landed."""
    return profile.late_records(_policies(spark, folder), 48)


# --- estimates ----------------------------------------------------------------------


def approx_distinct_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct standardised plates per broker."""
    return approx.distinct_plates_by_broker(_policies(spark, folder))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated driver age percentiles 1, 25, 50, 75 and 99."""
    return approx.quantiles(_policies(spark, folder), "driver_age", [0.01, 0.25, 0.5, 0.75, 0.99])


def approx_frequent_plate_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Plate shapes making up at least one percent of plates."""
    return approx.frequent_shapes(_policies(spark, folder), 0.01)


def approx_distinct_policies_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct policy numbers per landing day."""
    return approx.distinct_policies_by_day(_policies(spark, folder))


def sample_rejects(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent Bernoulli sample of rejected rows for manual review.

    A row is picked by a hash of its place in its file, so the same seed and input give the
    same rows however the scan is split.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    rows = _policies(spark, folder).select("*", (F.pmod(place, F.lit(1_000_000)) < fraction * 1_000_000).alias("_picked"))
    return validate(rows, RULES).ko.where("_picked").drop("_picked")
