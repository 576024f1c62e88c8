"""Reference SQL (DuckDB dialect) for the spec-table and raw-line jobs; tests compare."""

# Whether each rule can never fail a row.
RULE_PASSTHROUGH_SQL = """
SELECT DISTINCT dataflow, rule_no, field, rule,
  (rule IS NULL OR rule NOT IN ('required', 'not_empty', 'type', 'between', 'regex')
   OR (rule = 'type' AND coalesce(rule_type <> 'int', true))
   OR (rule = 'regex' AND pattern IS NULL)
   OR (rule = 'between' AND min_text IS NULL AND max_text IS NULL)) AS passthrough
FROM dataflow_rules
"""

LINT_DATAFLOW_SPECS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM dataflow_rules),
sinks AS (
  SELECT dataflow, source_path, unnest([ok_sink, ko_sink, report_sink]) AS sink FROM dataflows)
SELECT dataflow, 'unknown_source_format' AS problem, CAST(NULL AS INTEGER) AS rule_no, source_format AS detail
FROM dataflows WHERE lower(source_format) NOT IN ('json', 'parquet', 'csv', 'text')
UNION ALL
SELECT dataflow, 'sink_overlaps_source', NULL, sink FROM sinks
WHERE sink IS NOT NULL AND (starts_with(rtrim(sink, '/') || '/', rtrim(source_path, '/') || '/')
                            OR starts_with(rtrim(source_path, '/') || '/', rtrim(sink, '/') || '/'))
UNION ALL
SELECT dataflow, 'unknown_flag', NULL, unnest(other_flags) FROM dataflows
UNION ALL
SELECT dataflow, 'unknown_sink_format', NULL, sink_format FROM dataflows
WHERE lower(sink_format) NOT IN ('json', 'parquet')
UNION ALL
SELECT dataflow, 'passthrough_rule', rule_no, field FROM ({RULE_PASSTHROUGH_SQL}) p
JOIN r USING (dataflow, rule_no, field) WHERE passthrough
UNION ALL
SELECT dataflow, 'duplicate_rule', rule_no, field FROM r
QUALIFY row_number() OVER (PARTITION BY dataflow, field, rule, rule_type, min_text, max_text, pattern ORDER BY rule_no) > 1
"""

# Non-empty JSON lines that are not exactly one JSON object.
CORRUPT_LINE_QUARANTINE_SQL = """
SELECT feed_file, line_no, line_text FROM feed_lines
WHERE file_format = 'json' AND length(line_text) > 0
  AND NOT CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' ELSE false END
"""

# Top-level keys per JSON file against the keys its feed is expected to send.
SCHEMA_DRIFT_BY_FILE_SQL = """
WITH k AS (
  SELECT feed_file,
         CASE WHEN length(line_text) > 0 AND json_valid(line_text)
              THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN json_keys(line_text) END END AS keys
  FROM feed_lines WHERE file_format = 'json'),
per_file AS (
  SELECT feed_file, list_sort(list_distinct(flatten(list(coalesce(keys, []))))) AS keys FROM k GROUP BY feed_file),
e AS (
  SELECT *, CASE
    WHEN starts_with(feed_file, 'file:///landing/fleet/')
      THEN ['policy_number', 'driver_age', 'plate_number', 'start_date', 'premium', 'broker_ref', 'vehicle']
    WHEN starts_with(feed_file, 'file:///landing/motor/') THEN ['policy_number', 'driver_age', 'plate_number']
    ELSE CAST([] AS VARCHAR[]) END AS expected
  FROM per_file)
SELECT feed_file, keys,
       list_sort(list_filter(keys, lambda x: NOT list_contains(expected, x))) AS extra_keys,
       list_sort(list_filter(expected, lambda x: NOT list_contains(keys, x))) AS missing_keys
FROM e
"""

# Policy numbers on one side only: valid motor JSON lines or the policy store.
FEED_RECONCILIATION_SQL = """
WITH feed AS (
  SELECT DISTINCT CASE WHEN length(line_text) > 0 AND json_valid(line_text)
                       THEN CASE WHEN json_type(line_text) = 'OBJECT'
                                 THEN json_extract_string(line_text, '$.policy_number') END END AS policy_number
  FROM feed_lines WHERE starts_with(feed_file, 'file:///landing/motor/')),
store AS (SELECT DISTINCT policy_number FROM policy_records WHERE policy_number IS NOT NULL)
SELECT coalesce(f.policy_number, s.policy_number) AS policy_number,
       f.policy_number IS NOT NULL AS in_feed, s.policy_number IS NOT NULL AS in_store
FROM (SELECT * FROM feed WHERE policy_number IS NOT NULL) f
FULL OUTER JOIN store s ON f.policy_number = s.policy_number
WHERE f.policy_number IS NULL OR s.policy_number IS NULL
"""
