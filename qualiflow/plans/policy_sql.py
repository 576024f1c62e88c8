"""Reference SQL for the policy feed jobs, in the DuckDB dialect.

Each constant states in plain SQL what one job in ``policy_queries`` returns, over the
tables registered as views under their own names. The tests run both and compare. Two
dialect gaps are bridged by hand: a regular expression's "$" also matches before one final
newline in Spark (hence ``\\n?`` before "$"), and Spark upper-cases "ß" to "SS".
"""

# The six standard rules as boolean failure flags f0..f5, over every policy row.
POLICY_RULE_FLAGS = r"""
SELECT *,
  driver_age IS NULL AS f0,
  driver_age IS NOT NULL AND NOT regexp_matches(CAST(driver_age AS VARCHAR), '^[0-9]+$') AS f1,
  driver_age IS NOT NULL AND coalesce(TRY_CAST(driver_age AS DOUBLE) < 18 OR TRY_CAST(driver_age AS DOUBLE) > 100, false) AS f2,
  plate_number IS NULL AS f3,
  plate_number IS NULL OR length(plate_number) = 0 AS f4,
  plate_number IS NOT NULL AND NOT regexp_matches(plate_number, '^[A-Z0-9-]+\n?$') AS f5
FROM policy_records
"""

# The failure messages of each row, in rule order.
POLICY_ERRORS = f"""
SELECT *, list_filter([
    CASE WHEN f0 THEN 'driver_age is missing' END,
    CASE WHEN f1 THEN 'driver_age not int' END,
    CASE WHEN f2 THEN 'driver_age not in [18,100]' END,
    CASE WHEN f3 THEN 'plate_number is missing' END,
    CASE WHEN f4 THEN 'plate_number is empty' END,
    CASE WHEN f5 THEN 'plate_number not match ^[A-Z0-9-]+$' END
  ], lambda x: x IS NOT NULL) AS validation_errors,
  f0 OR f1 OR f2 OR f3 OR f4 OR f5 AS failed
FROM ({POLICY_RULE_FLAGS})
"""

POLICY_COLUMNS_SQL = "policy_number, driver_age, plate_number, start_date, premium, feed_file, landed_at, emitted_at"

COLLECT_ERRORS_SQL = f"SELECT policy_number, driver_age, plate_number, validation_errors FROM ({POLICY_ERRORS})"

SPLIT_VALID_SQL = f"SELECT {POLICY_COLUMNS_SQL}, validation_errors FROM ({POLICY_ERRORS}) WHERE NOT failed"

SPLIT_INVALID_SQL = f"SELECT {POLICY_COLUMNS_SQL}, validation_errors FROM ({POLICY_ERRORS}) WHERE failed"

RECORD_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS records_loaded,
       CAST(count_if(NOT failed) AS BIGINT) AS valid,
       CAST(count_if(failed) AS BIGINT) AS invalid
FROM ({POLICY_ERRORS})
"""

ERROR_HISTOGRAM_SQL = f"""
SELECT error, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(validation_errors) AS error FROM ({POLICY_ERRORS}))
GROUP BY error
"""

QUALITY_REPORT_SQL = f"""
SELECT '2024-01-01 00:00:00' AS run_date, c.records_loaded, c.valid, c.invalid,
       (SELECT coalesce(map(list(error), list(count)), map([], [])) FROM ({ERROR_HISTOGRAM_SQL})) AS error_types
FROM ({RECORD_COUNTS_SQL}) c
"""

RULE_FAILURE_COUNTS_SQL = f"""
WITH t AS (SELECT * FROM ({POLICY_RULE_FLAGS})), n AS (SELECT count(*) AS n FROM t)
SELECT * FROM (
  SELECT 0 AS rule_no, 'driver_age is missing' AS message, CAST(count_if(f0) AS BIGINT) AS failed_rows FROM t
  UNION ALL SELECT 1, 'driver_age not int', CAST(count_if(f1) AS BIGINT) FROM t
  UNION ALL SELECT 2, 'driver_age not in [18,100]', CAST(count_if(f2) AS BIGINT) FROM t
  UNION ALL SELECT 3, 'plate_number is missing', CAST(count_if(f3) AS BIGINT) FROM t
  UNION ALL SELECT 4, 'plate_number is empty', CAST(count_if(f4) AS BIGINT) FROM t
  UNION ALL SELECT 5, 'plate_number not match ^[A-Z0-9-]+$', CAST(count_if(f5) AS BIGINT) FROM t
) r, n
"""
RULE_FAILURE_COUNTS_SQL = f"""
SELECT CAST(rule_no AS INTEGER) AS rule_no, message, failed_rows,
       CASE WHEN n > 0 THEN failed_rows / n END AS failure_rate
FROM ({RULE_FAILURE_COUNTS_SQL})
"""

ERROR_COMBINATIONS_SQL = f"""
SELECT validation_errors AS errors, CAST(count(*) AS BIGINT) AS rows
FROM ({POLICY_ERRORS}) WHERE failed GROUP BY validation_errors
"""

RULE_REQUIRED_SQL = """
SELECT policy_number, plate_number, CASE WHEN plate_number IS NULL THEN 'plate_number is missing' END AS error
FROM policy_records
"""

RULE_NOT_EMPTY_SQL = """
SELECT policy_number, plate_number,
       CASE WHEN plate_number IS NULL OR length(plate_number) = 0 THEN 'plate_number is empty' END AS error
FROM policy_records
"""

RULE_REGEX_SQL = r"""
SELECT policy_number, plate_number,
       CASE WHEN plate_number IS NOT NULL AND NOT regexp_matches(plate_number, '^[A-Z0-9-]+\n?$')
            THEN 'plate_number not match ^[A-Z0-9-]+$' END AS error
FROM policy_records
"""

RULE_TYPE_INT_SQL = """
SELECT driver_age, policy_number, list_filter([
    CASE WHEN driver_age IS NOT NULL AND NOT regexp_matches(CAST(driver_age AS VARCHAR), '^[0-9]+$') THEN 'driver_age not int' END,
    CASE WHEN policy_number IS NOT NULL AND NOT regexp_matches(policy_number, '^[0-9]+\\n?$') THEN 'policy_number not int' END
  ], lambda x: x IS NOT NULL) AS errors
FROM policy_records
"""

RULE_BETWEEN_SQL = """
SELECT driver_age, premium, list_filter([
    CASE WHEN driver_age < 18 OR driver_age > 100 THEN 'driver_age not in [18,100]' END,
    CASE WHEN premium < 0.0 THEN 'premium not in [0.0,None]' END
  ], lambda x: x IS NOT NULL) AS errors
FROM policy_records
"""

AGE_BAND_SQL = """CASE WHEN driver_age IS NULL THEN 'unknown' WHEN driver_age < 25 THEN '<25'
  WHEN driver_age <= 40 THEN '25-40' WHEN driver_age <= 60 THEN '41-60' ELSE '60+' END"""

ADD_BUCKET_SQL = f"SELECT driver_age, {AGE_BAND_SQL} AS driver_age_bucket FROM policy_records"

ADD_INGESTION_DT_SQL = f"SELECT {POLICY_COLUMNS_SQL}, '2024-01-01 00:00:00' AS ingestion_dt FROM policy_records"

INGESTION_ID_SQL = "sha256(coalesce(policy_number, '') || '||2024-01-01 00:00:00||file:///in/a.json')"

ADD_INGESTION_ID_SQL = f"SELECT policy_number, {INGESTION_ID_SQL} AS ingestion_id FROM policy_records"

DUPLICATE_INGESTION_IDS_SQL = f"""
SELECT {INGESTION_ID_SQL} AS ingestion_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT policy_number) + max(CASE WHEN policy_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS policy_values
FROM policy_records GROUP BY 1 HAVING count(*) >= 2
"""

STANDARDIZED_PLATE_SQL = "upper(replace(trim(plate_number, ' '), 'ß', 'ss'))"

STANDARDIZE_TEXT_SQL = f"SELECT plate_number, {STANDARDIZED_PLATE_SQL} AS standardized_plate FROM policy_records"

BACKFILL_MISSING_FIELDS_SQL = f"""
SELECT {POLICY_COLUMNS_SQL}, CAST(NULL AS VARCHAR) AS policy_holder, CAST(NULL AS VARCHAR) AS broker_ref
FROM policy_records
"""

REPAIRABLE_REJECTS_SQL = rf"""
WITH s AS (SELECT *, {STANDARDIZED_PLATE_SQL} AS standardized_plate FROM ({POLICY_ERRORS}))
SELECT {POLICY_COLUMNS_SQL}, standardized_plate FROM s
WHERE failed AND NOT f0 AND NOT f1 AND NOT f2
  AND standardized_plate IS NOT NULL AND length(standardized_plate) > 0
  AND regexp_matches(standardized_plate, '^[A-Z0-9-]+\n?$')
"""

AGE_BUCKET_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT * FROM (VALUES ('<25'), ('25-40'), ('41-60'), ('60+')) v(driver_age_bucket)),
     c AS (SELECT {AGE_BAND_SQL} AS driver_age_bucket, count(*) AS rows FROM ({POLICY_ERRORS}) WHERE NOT failed GROUP BY 1)
SELECT b.driver_age_bucket, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows FROM b LEFT JOIN c USING (driver_age_bucket)
"""

QUALITY_BY_DAY_SQL = f"""
SELECT CAST(landed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS records_loaded,
       CAST(count_if(NOT failed) AS BIGINT) AS valid, CAST(count_if(failed) AS BIGINT) AS invalid,
       count_if(failed) / count(*) AS reject_rate
FROM ({POLICY_ERRORS}) GROUP BY 1
"""

QUALITY_BY_BROKER_SQL = f"""
SELECT nullif(regexp_extract(feed_file, '/landing/brokers/([^/]+)/', 1), '') AS broker,
       CAST(count(DISTINCT feed_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS records_loaded,
       CAST(count_if(failed) AS BIGINT) AS invalid, count_if(failed) / count(*) AS reject_rate,
       CAST(count_if(policy_number = '0000000000') AS BIGINT) AS placeholder_rows
FROM ({POLICY_ERRORS}) GROUP BY 1
"""

FILE_RATES_SQL = f"""
SELECT feed_file, CAST(count(*) AS BIGINT) AS records_loaded, CAST(count_if(failed) AS BIGINT) AS invalid,
       count_if(failed) / count(*) AS reject_rate
FROM ({POLICY_ERRORS}) GROUP BY 1
"""

WORST_FILES_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reject_rate DESC, invalid DESC, feed_file) AS INTEGER) AS rank,
       feed_file, records_loaded, invalid, reject_rate
FROM ({FILE_RATES_SQL}) QUALIFY rank <= 10
"""

ANOMALOUS_FILES_SQL = f"""
WITH r AS ({FILE_RATES_SQL}), s AS (SELECT avg(reject_rate) AS m, stddev_pop(reject_rate) AS sd FROM r)
SELECT feed_file, records_loaded, reject_rate, (reject_rate - m) / sd AS z
FROM r, s WHERE sd > 0 AND reject_rate > m + 3 * sd
"""

REJECT_RATE_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT CAST(landed_at AS DATE) AS day, count(*) AS n, count_if(failed) AS bad FROM ({POLICY_ERRORS}) GROUP BY 1),
     cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS loaded_7d,
       CAST(coalesce(sum(d.bad), 0) AS BIGINT) AS invalid_7d,
       CASE WHEN coalesce(sum(d.n), 0) > 0 THEN sum(d.bad) / sum(d.n) END AS reject_rate_7d
FROM cal LEFT JOIN d ON d.day BETWEEN cal.day - 6 AND cal.day
GROUP BY cal.day
"""

PLATE_SHAPE_SQL = (
    "translate(plate_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789', "
    "'AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa9999999999')"
)

PLATE_PATTERN_PROFILE_SQL = f"""
WITH s AS (SELECT {PLATE_SHAPE_SQL} AS shape, count(*) AS rows FROM policy_records WHERE plate_number IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, shape) AS INTEGER) AS rank, shape, CAST(rows AS BIGINT) AS rows,
       rows / (SELECT sum(rows) FROM s) AS share
FROM s QUALIFY rank <= 20
"""

APPROX_FREQUENT_PLATE_PATTERNS_SQL = f"""
WITH s AS (SELECT {PLATE_SHAPE_SQL} AS shape, count(*) AS rows FROM policy_records WHERE plate_number IS NOT NULL GROUP BY 1)
SELECT shape, CAST(rows AS BIGINT) AS rows_estimate FROM s WHERE rows >= 0.01 * (SELECT sum(rows) FROM s)
"""

DUPLICATE_POLICY_RECORDS_SQL = """
SELECT policy_number, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT plate_number) AS BIGINT) AS distinct_plates,
       CAST(count(DISTINCT feed_file) AS BIGINT) AS files, min(emitted_at) AS first_emitted_at, max(emitted_at) AS last_emitted_at
FROM policy_records WHERE policy_number IS NOT NULL GROUP BY policy_number HAVING count(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {POLICY_COLUMNS_SQL}, CAST(count(*) AS BIGINT) AS copies
FROM policy_records GROUP BY ALL HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = """
SELECT feed_file, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(emitted_at IS NOT NULL AND date_diff('microsecond', emitted_at, landed_at) > CAST(172800000000 AS BIGINT)) AS BIGINT) AS late_rows,
       CAST(max(CASE WHEN emitted_at IS NOT NULL AND date_diff('microsecond', emitted_at, landed_at) > CAST(172800000000 AS BIGINT)
                     THEN floor(date_diff('microsecond', emitted_at, landed_at) / 1000000) END) AS BIGINT) AS max_lateness_seconds
FROM policy_records GROUP BY feed_file HAVING late_rows > 0
"""

TOP_OFFENDING_VALUES_SQL = f"""
WITH e AS (
  SELECT 'driver_age is missing' AS error, CAST(driver_age AS VARCHAR) AS value FROM ({POLICY_RULE_FLAGS}) WHERE f0
  UNION ALL SELECT 'driver_age not int', CAST(driver_age AS VARCHAR) FROM ({POLICY_RULE_FLAGS}) WHERE f1
  UNION ALL SELECT 'driver_age not in [18,100]', CAST(driver_age AS VARCHAR) FROM ({POLICY_RULE_FLAGS}) WHERE f2
  UNION ALL SELECT 'plate_number is missing', plate_number FROM ({POLICY_RULE_FLAGS}) WHERE f3
  UNION ALL SELECT 'plate_number is empty', plate_number FROM ({POLICY_RULE_FLAGS}) WHERE f4
  UNION ALL SELECT 'plate_number not match ^[A-Z0-9-]+$', plate_number FROM ({POLICY_RULE_FLAGS}) WHERE f5
), c AS (SELECT error, value, count(*) AS rows FROM e GROUP BY ALL)
SELECT error, CAST(row_number() OVER (PARTITION BY error ORDER BY rows DESC, value ASC NULLS FIRST) AS INTEGER) AS rank,
       value, CAST(rows AS BIGINT) AS rows
FROM c QUALIFY rank <= 5
"""

COLUMN_PROFILE_SQL = """
SELECT 'policy_number' AS column_name, count(policy_number) AS non_null, count(*) - count(policy_number) AS nulls,
       count(DISTINCT policy_number) AS distinct_values, count_if(policy_number = '') AS empty_strings,
       min(length(policy_number)) AS min_length, max(length(policy_number)) AS max_length FROM policy_records
UNION ALL SELECT 'driver_age', count(driver_age), count(*) - count(driver_age), count(DISTINCT driver_age), NULL, NULL, NULL FROM policy_records
UNION ALL SELECT 'plate_number', count(plate_number), count(*) - count(plate_number), count(DISTINCT plate_number),
       count_if(plate_number = ''), min(length(plate_number)), max(length(plate_number)) FROM policy_records
UNION ALL SELECT 'start_date', count(start_date), count(*) - count(start_date), count(DISTINCT start_date),
       count_if(start_date = ''), min(length(start_date)), max(length(start_date)) FROM policy_records
UNION ALL SELECT 'premium', count(premium), count(*) - count(premium), count(DISTINCT premium), NULL, NULL, NULL FROM policy_records
UNION ALL SELECT 'feed_file', count(feed_file), count(*) - count(feed_file), count(DISTINCT feed_file),
       count_if(feed_file = ''), min(length(feed_file)), max(length(feed_file)) FROM policy_records
UNION ALL SELECT 'landed_at', count(landed_at), count(*) - count(landed_at), count(DISTINCT landed_at), NULL, NULL, NULL FROM policy_records
UNION ALL SELECT 'emitted_at', count(emitted_at), count(*) - count(emitted_at), count(DISTINCT emitted_at), NULL, NULL, NULL FROM policy_records
"""
COLUMN_PROFILE_SQL = f"""
SELECT column_name, CAST(non_null AS BIGINT) AS non_null, CAST(nulls AS BIGINT) AS nulls,
       CAST(distinct_values AS BIGINT) AS distinct_values, CAST(empty_strings AS BIGINT) AS empty_strings,
       CAST(min_length AS INTEGER) AS min_length, CAST(max_length AS INTEGER) AS max_length
FROM ({COLUMN_PROFILE_SQL})
"""

SOURCE_PARQUET_SQL = f"SELECT {POLICY_COLUMNS_SQL} FROM policy_records"

QUALITY_BY_FILE_SQL = f"""
WITH r AS (SELECT * FROM ({POLICY_ERRORS})),
     f AS (SELECT feed_file, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS records_loaded,
                  CAST(count_if(NOT failed) AS BIGINT) AS valid, CAST(count_if(failed) AS BIGINT) AS invalid
           FROM r GROUP BY feed_file),
     e AS (SELECT feed_file, error, CAST(count(*) AS BIGINT) AS n
           FROM (SELECT feed_file, unnest(validation_errors) AS error FROM r) GROUP BY ALL),
     m AS (SELECT feed_file, map(list(error), list(n)) AS error_types FROM e GROUP BY feed_file)
SELECT f.*, coalesce(m.error_types, map([], [])) AS error_types FROM f LEFT JOIN m USING (feed_file)
"""

# Rows accepted by the policy store spec (the six standard rules and a premium within
# 0..100000, NaN failing), plates standardised, reduced to the latest version of each policy.
UPSERT_VALID_POLICIES_SQL = f"""
WITH ok AS (
  SELECT policy_number, driver_age, {STANDARDIZED_PLATE_SQL} AS plate_number, start_date, premium,
         feed_file, landed_at, emitted_at
  FROM ({POLICY_ERRORS})
  WHERE NOT failed AND policy_number IS NOT NULL AND NOT coalesce(isnan(premium) OR premium < 0.0 OR premium > 100000, false))
SELECT * FROM ok
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY emitted_at DESC NULLS LAST, landed_at DESC NULLS LAST,
  feed_file DESC NULLS LAST, plate_number DESC NULLS LAST, driver_age DESC NULLS LAST, start_date DESC NULLS LAST,
  premium DESC NULLS LAST) = 1
"""

ENRICH_BY_FLAGS_SQL = f"""
SELECT policy_number, driver_age,
       CASE WHEN failed THEN plate_number ELSE {STANDARDIZED_PLATE_SQL} END AS plate_number,
       start_date, premium, feed_file, landed_at, emitted_at, validation_errors,
       '2024-01-01 00:00:00' AS ingestion_dt,
       sha256(coalesce(policy_number, '') || '||2024-01-01 00:00:00||') AS ingestion_id,
       CASE WHEN failed THEN NULL ELSE {AGE_BAND_SQL} END AS driver_age_bucket,
       CASE WHEN failed THEN 'KO' ELSE 'OK' END AS outcome
FROM ({POLICY_ERRORS})
"""

BROKER_QUALITY_TREND_SQL = f"""
WITH d AS (
  SELECT nullif(regexp_extract(feed_file, '/landing/brokers/([^/]+)/', 1), '') AS broker,
         CAST(landed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS records_loaded,
         CAST(count_if(failed) AS BIGINT) AS invalid
  FROM ({POLICY_ERRORS}) GROUP BY 1, 2),
t AS (
  SELECT a.broker, a.day, a.records_loaded, a.invalid, sum(b.records_loaded) AS nb, sum(b.invalid) AS ib
  FROM d a LEFT JOIN d b
    ON b.broker IS NOT DISTINCT FROM a.broker AND b.day >= a.day - 7 AND b.day < a.day
  GROUP BY 1, 2, 3, 4)
SELECT broker, day, records_loaded, invalid, invalid / records_loaded AS reject_rate,
       CASE WHEN nb > 0 THEN ib / nb END AS trailing_reject_rate,
       invalid / records_loaded - CASE WHEN nb > 0 THEN ib / nb END AS rate_change
FROM t
"""

LATE_SHARE_BY_DAY_SQL = """
SELECT CAST(landed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(emitted_at IS NOT NULL
                     AND date_diff('microsecond', emitted_at, landed_at) > CAST(172800000000 AS BIGINT)) AS BIGINT) AS late_rows,
       count_if(emitted_at IS NOT NULL
                AND date_diff('microsecond', emitted_at, landed_at) > CAST(172800000000 AS BIGINT)) / count(*) AS late_share
FROM policy_records GROUP BY 1
"""

# Failure messages per landing hour, as the streaming job reports them once all rows arrived.
STREAMING_HOURLY_ERRORS_SQL = f"""
SELECT date_trunc('hour', landed_at) AS window_start, error, CAST(count(*) AS BIGINT) AS count
FROM (SELECT landed_at, unnest(validation_errors) AS error FROM ({POLICY_ERRORS}))
GROUP BY 1, 2
"""

# Each distinct row once, as the streaming de-duplication leaves them once all rows arrived.
STREAMING_DEDUP_RECORDS_SQL = f"SELECT DISTINCT {POLICY_COLUMNS_SQL} FROM policy_records"

# Days without a delivery, numbered per broker: neighbouring days keep the same distance
# from their number and form one gap.
DELIVERY_GAPS_SQL = """
WITH sent AS (
  SELECT DISTINCT regexp_extract(feed_file, '/landing/brokers/([^/]+)/', 1) AS broker, CAST(landed_at AS DATE) AS day
  FROM policy_records),
calendar AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM sent),
missing AS (
  SELECT b.broker, c.day FROM (SELECT DISTINCT broker FROM sent WHERE broker <> '') b, calendar c
  WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.broker = b.broker AND s.day = c.day)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY broker ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT broker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days FROM runs GROUP BY broker, run
"""

# Each policy version beside the one before it, where a detail differs.
POLICY_CHANGE_AUDIT_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY emitted_at NULLS FIRST, landed_at NULLS FIRST,
    feed_file NULLS FIRST, plate_number NULLS FIRST, driver_age NULLS FIRST, start_date NULLS FIRST, premium NULLS FIRST) AS n
  FROM policy_records WHERE policy_number IS NOT NULL),
pairs AS (
  SELECT b.policy_number, a.emitted_at AS previous_emitted_at, b.emitted_at, b.feed_file,
    list_filter([
      CASE WHEN a.driver_age IS DISTINCT FROM b.driver_age THEN 'driver_age' END,
      CASE WHEN a.plate_number IS DISTINCT FROM b.plate_number THEN 'plate_number' END,
      CASE WHEN a.start_date IS DISTINCT FROM b.start_date THEN 'start_date' END,
      CASE WHEN a.premium IS DISTINCT FROM b.premium THEN 'premium' END], lambda x: x IS NOT NULL) AS changed_fields,
    a.driver_age AS old_driver_age, b.driver_age AS new_driver_age, a.plate_number AS old_plate_number, b.plate_number AS new_plate_number,
    a.start_date AS old_start_date, b.start_date AS new_start_date, a.premium AS old_premium, b.premium AS new_premium
  FROM v a JOIN v b ON a.policy_number = b.policy_number AND b.n = a.n + 1)
SELECT * FROM pairs WHERE len(changed_fields) > 0
"""
