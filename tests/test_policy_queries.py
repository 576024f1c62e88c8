"""Each policy feed job against its reference SQL, on the scaled and the odd tables."""

import os

import pytest

from qualiflow.plans import policy_queries as q
from qualiflow.plans import policy_sql as sql

from .compare import assert_same

CASES = [
    (q.collect_errors_query, sql.COLLECT_ERRORS_SQL),
    (q.split_valid, sql.SPLIT_VALID_SQL),
    (q.split_invalid, sql.SPLIT_INVALID_SQL),
    (q.record_counts, sql.RECORD_COUNTS_SQL),
    (q.error_histogram, sql.ERROR_HISTOGRAM_SQL),
    (q.quality_report, sql.QUALITY_REPORT_SQL),
    (q.rule_failure_counts, sql.RULE_FAILURE_COUNTS_SQL),
    (q.error_combinations, sql.ERROR_COMBINATIONS_SQL),
    (q.rule_required, sql.RULE_REQUIRED_SQL),
    (q.rule_not_empty, sql.RULE_NOT_EMPTY_SQL),
    (q.rule_regex, sql.RULE_REGEX_SQL),
    (q.rule_type_int, sql.RULE_TYPE_INT_SQL),
    (q.rule_between, sql.RULE_BETWEEN_SQL),
    (q.add_bucket_query, sql.ADD_BUCKET_SQL),
    (q.add_ingestion_dt_query, sql.ADD_INGESTION_DT_SQL),
    (q.add_ingestion_id_query, sql.ADD_INGESTION_ID_SQL),
    (q.duplicate_ingestion_ids, sql.DUPLICATE_INGESTION_IDS_SQL),
    (q.standardize_text_query, sql.STANDARDIZE_TEXT_SQL),
    (q.backfill_missing_fields_query, sql.BACKFILL_MISSING_FIELDS_SQL),
    (q.repairable_rejects, sql.REPAIRABLE_REJECTS_SQL),
    (q.age_bucket_distribution, sql.AGE_BUCKET_DISTRIBUTION_SQL),
    (q.quality_by_day, sql.QUALITY_BY_DAY_SQL),
    (q.quality_by_broker, sql.QUALITY_BY_BROKER_SQL),
    (q.worst_files_top_k, sql.WORST_FILES_TOP_K_SQL),
    (q.anomalous_files, sql.ANOMALOUS_FILES_SQL),
    (q.reject_rate_moving_average, sql.REJECT_RATE_MOVING_AVERAGE_SQL),
    (q.plate_pattern_profile, sql.PLATE_PATTERN_PROFILE_SQL),
    (q.approx_frequent_plate_patterns, sql.APPROX_FREQUENT_PLATE_PATTERNS_SQL),
    (q.duplicate_policy_records, sql.DUPLICATE_POLICY_RECORDS_SQL),
    (q.exact_duplicate_rows, sql.EXACT_DUPLICATE_ROWS_SQL),
    (q.late_records, sql.LATE_RECORDS_SQL),
    (q.top_offending_values, sql.TOP_OFFENDING_VALUES_SQL),
    (q.column_profile, sql.COLUMN_PROFILE_SQL),
    (q.quality_by_file, sql.QUALITY_BY_FILE_SQL),
    (q.broker_quality_trend, sql.BROKER_QUALITY_TREND_SQL),
    (q.late_share_by_day, sql.LATE_SHARE_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, reference):
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), reference, folder, ["policy_records"])


SETTING_CASES = [
    (q.collect_errors_query, sql.COLLECT_ERRORS_SQL),
    (q.rule_between, sql.RULE_BETWEEN_SQL),
    (q.quality_by_day, sql.QUALITY_BY_DAY_SQL),
    (q.late_records, sql.LATE_RECORDS_SQL),
    (q.reject_rate_moving_average, sql.REJECT_RATE_MOVING_AVERAGE_SQL),
    (q.add_bucket_query, sql.ADD_BUCKET_SQL),
]


@pytest.mark.parametrize("setting,value", [("spark.sql.ansi.enabled", "false"), ("spark.sql.session.timeZone", "America/New_York")])
def test_results_do_not_depend_on_session_settings(spark, data_root, setting, value):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        for job, reference in SETTING_CASES:
            assert_same(job(spark, folder), reference, folder, ["policy_records"])
    finally:
        spark.conf.set(setting, before)
