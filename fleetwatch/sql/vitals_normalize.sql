-- Tracker rows typed: device id, measurement instant and split blood pressure.
WITH t AS (
  SELECT *,
    regexp_replace(device_id, '^\s+|\s+$', '', 'g') AS d,
    regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS ts,
    regexp_replace(regexp_replace(regexp_replace(blood_pressure, '^\s+|\s+$', '', 'g'), '(?i)mmhg$', ''), '^\s+|\s+$', '', 'g') AS bp
  FROM vitals_feed
)
SELECT
  CASE WHEN regexp_full_match(d, '(?i)device_\d+') THEN TRY_CAST(regexp_extract(d, '(?i)device_(\d+)', 1) AS BIGINT) END AS device_id,
  CASE
    WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})') THEN TRY_CAST(ts AS TIMESTAMPTZ)
    WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(ts || '+00:00' AS TIMESTAMPTZ)
    WHEN regexp_full_match(ts, '\d+') AND length(ts) <= 12 AND CAST(ts AS BIGINT) <= 253402300799 THEN to_timestamp(CAST(ts AS BIGINT))
  END AS measured_at,
  heart_rate,
  CASE WHEN regexp_full_match(bp, '\d+\s*/\s*\d+') THEN TRY_CAST(regexp_extract(bp, '^(\d+)', 1) AS INTEGER)
       WHEN regexp_full_match(bp, '\d+') THEN TRY_CAST(bp AS INTEGER) END AS systolic,
  CASE WHEN regexp_full_match(bp, '\d+\s*/\s*\d+') THEN TRY_CAST(regexp_extract(bp, '(\d+)$', 1) AS INTEGER) END AS diastolic,
  temperature, source_app, fetched_at
FROM t
