"""Reference SQL for the jobs in ``insight_queries``, in the DuckDB dialect."""

from .policy_sql import AGE_BAND_SQL, POLICY_ERRORS, STANDARDIZED_PLATE_SQL, UPSERT_VALID_POLICIES_SQL

BROKER_SQL = "regexp_extract(feed_file, '/landing/brokers/([^/]+)/', 1)"
# A real date written as yyyy-MM-dd or dd/MM/yyyy, from year 1 on.
CALENDAR_DATE_SQL = r"""
CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT starts_with(start_date, '0000')
     THEN TRY_CAST(start_date AS DATE)
     WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND NOT ends_with(start_date, '0000')
     THEN TRY_CAST(start_date[7:10] || '-' || start_date[4:5] || '-' || start_date[1:2] AS DATE) END
"""
NO_POLICY = "('', '0000000000')"

# The rows that the policy_store spec accepts or rejects: the standard rules and a premium range.
PREMIUM_FAILS_SQL = "coalesce(isnan(premium) OR premium < 0.0 OR premium > 100000, false)"

# The stored version that was in force when a motor line landed.
POLICY_AS_OF_LANDING_SQL = f"""
WITH lines AS (
  SELECT line_id, landed_at,
         CASE WHEN json_valid(line_text) THEN CASE WHEN json_type(line_text) = 'OBJECT'
              THEN json_extract_string(line_text, '$.policy_number') END END AS policy_number
  FROM feed_lines WHERE starts_with(feed_file, 'file:///landing/motor/') AND length(line_text) > 0),
ok AS (
  SELECT policy_number, driver_age, {STANDARDIZED_PLATE_SQL} AS plate_number, start_date, premium, feed_file, landed_at, emitted_at
  FROM ({POLICY_ERRORS}) WHERE NOT failed AND NOT {PREMIUM_FAILS_SQL}),
asked AS (SELECT DISTINCT policy_number, landed_at FROM lines),
found AS (
  SELECT a.policy_number, a.landed_at AS at, ok.* EXCLUDE (policy_number)
  FROM asked a JOIN ok ON ok.policy_number = a.policy_number AND ok.landed_at <= a.landed_at
  QUALIFY row_number() OVER (PARTITION BY a.policy_number, a.landed_at ORDER BY ok.emitted_at DESC NULLS LAST,
    ok.landed_at DESC, ok.feed_file DESC, ok.plate_number DESC NULLS LAST, ok.driver_age DESC NULLS LAST,
    ok.start_date DESC NULLS LAST, ok.premium DESC NULLS LAST) = 1)
SELECT l.line_id, l.policy_number, l.landed_at, f.feed_file AS stored_file, f.landed_at AS stored_at, f.emitted_at,
       f.driver_age, f.plate_number, f.start_date, f.premium
FROM lines l LEFT JOIN found f ON f.policy_number = l.policy_number AND f.at = l.landed_at
"""

# Rejected rows with the first accepted row of their policy that landed later.
FOLLOW_UP_REJECTS_SQL = f"""
WITH judged AS (
  SELECT policy_number, feed_file, landed_at, failed OR {PREMIUM_FAILS_SQL} AS ko,
         CASE WHEN {PREMIUM_FAILS_SQL} THEN list_append(validation_errors, 'premium not in [0.0,100000]') ELSE validation_errors END AS validation_errors,
         CASE WHEN trim(policy_number, ' ') NOT IN {NO_POLICY} THEN trim(policy_number, ' ') END AS named
  FROM ({POLICY_ERRORS})),
ok AS (SELECT named, landed_at, min(feed_file) AS feed_file FROM judged WHERE NOT ko GROUP BY ALL),
last AS (SELECT max(landed_at) AS t FROM policy_records),
found AS (
  SELECT k.*, (SELECT min(o.landed_at) FROM ok o WHERE o.named = k.named AND o.landed_at > k.landed_at) AS corrected_at
  FROM judged k WHERE ko)
SELECT f.policy_number, f.feed_file, f.landed_at, f.validation_errors, f.corrected_at, o.feed_file AS corrected_by,
       CAST(floor(epoch_us(coalesce(f.corrected_at, t) - f.landed_at) / 1000000) AS BIGINT) AS open_seconds
FROM last, found f LEFT JOIN ok o ON o.named = f.named AND o.landed_at = f.corrected_at
"""

# Two current policies that insure one vehicle for the same days.
OVERLAPPING_COVER_SQL = f"""
WITH c AS (SELECT policy_number, plate_number, {CALENDAR_DATE_SQL} AS s FROM ({UPSERT_VALID_POLICIES_SQL}))
SELECT a.plate_number, a.policy_number AS policy_a, b.policy_number AS policy_b, greatest(a.s, b.s) AS overlap_start,
       CAST(365 - abs(a.s - b.s) AS BIGINT) AS overlap_days
FROM c a JOIN c b ON a.plate_number = b.plate_number AND a.policy_number < b.policy_number AND abs(a.s - b.s) < 365
"""

# Slices by broker, plate shape and age band that are rejected at least twice as often as all rows.
REJECT_SLICES_SQL = f"""
WITH r AS (
  SELECT {BROKER_SQL} AS broker, {AGE_BAND_SQL} AS age_band, failed,
         coalesce(regexp_replace(regexp_replace(regexp_replace(plate_number, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'), '[0-9]', '9', 'g'), '') AS plate_shape
  FROM ({POLICY_ERRORS})),
c AS (SELECT broker, plate_shape, age_band, count(*) AS n, count_if(failed) AS k, count_if(failed) / count(*) AS rate
      FROM r GROUP BY CUBE (broker, plate_shape, age_band)),
t AS (SELECT n, rate FROM c WHERE broker IS NULL AND plate_shape IS NULL AND age_band IS NULL)
SELECT c.broker, c.plate_shape, c.age_band, CAST(c.n AS BIGINT) AS rows, CAST(c.k AS BIGINT) AS rejected, c.rate AS reject_rate,
       (SELECT max(p.rate) FROM c p
        WHERE (p.broker IS NULL OR p.broker = c.broker) AND (p.plate_shape IS NULL OR p.plate_shape = c.plate_shape)
          AND (p.age_band IS NULL OR p.age_band = c.age_band)
          AND (p.broker IS NULL)::INT + (p.plate_shape IS NULL)::INT + (p.age_band IS NULL)::INT
            = (c.broker IS NULL)::INT + (c.plate_shape IS NULL)::INT + (c.age_band IS NULL)::INT + 1) AS broader_reject_rate
FROM c, t WHERE c.n * 1000 >= t.n AND c.k > 0 AND c.rate >= 2 * t.rate
  AND NOT (c.broker IS NULL AND c.plate_shape IS NULL AND c.age_band IS NULL)
"""

# Deliveries after which a broker was silent for over twice its usual interval.
OVERDUE_BROKER_ALERTS_SQL = f"""
WITH d AS (SELECT DISTINCT {BROKER_SQL} AS broker, landed_at FROM policy_records),
n AS (
  SELECT broker, landed_at, row_number() OVER w AS deliveries, min(landed_at) OVER w AS first_at, lead(landed_at) OVER w AS next_at
  FROM d WHERE broker <> '' WINDOW w AS (PARTITION BY broker ORDER BY landed_at)),
due AS (
  SELECT *, make_timestamp(epoch_us(landed_at) + 2 * (epoch_us(landed_at) - epoch_us(first_at)) // (deliveries - 1)) AS due_at
  FROM n WHERE deliveries > 1)
SELECT broker, landed_at AS last_landed_at, CAST(deliveries AS BIGINT) AS deliveries, due_at
FROM due WHERE coalesce(next_at, (SELECT max(landed_at) FROM policy_records)) > due_at
"""

# Arrivals of a policy that the other source did not match within 48 hours.
ANNOUNCED_NOT_STORED_SQL = """
WITH a AS (
  SELECT 'motor_feed' AS source, trim(CASE WHEN json_valid(line_text) THEN CASE WHEN json_type(line_text) = 'OBJECT'
           THEN json_extract_string(line_text, '$.policy_number') END END, ' ') AS policy_number, landed_at
  FROM feed_lines WHERE starts_with(feed_file, 'file:///landing/motor/') AND length(line_text) > 0
  UNION SELECT 'policy_store', trim(policy_number, ' '), landed_at FROM policy_records)
SELECT source, policy_number, landed_at FROM a
WHERE policy_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM a b WHERE b.source <> a.source AND b.policy_number = a.policy_number
    AND b.landed_at BETWEEN a.landed_at - INTERVAL 48 HOUR AND a.landed_at + INTERVAL 48 HOUR)
"""
