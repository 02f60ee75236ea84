"""Independent SQL statements (DuckDB) of what the OCR-reply jobs return."""

from __future__ import annotations

from jornada.plans.punch_sql import DAYS_CTE, WEEK_LABEL, WORK_DATE, _clock, _hours

# Replies with their recognised text ('' unless the body is a JSON object with a
# present, non-true error flag and a non-empty results array whose first text is a string).
TEXT_CTE = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM ocr_replies
), probed AS (
  SELECT *,
    coalesce(json_type(js) = 'OBJECT', false) AS is_object,
    json_type(js, '$.IsErroredOnProcessing') IS NOT NULL AS has_flag,
    coalesce(json_type(js, '$.IsErroredOnProcessing') = 'BOOLEAN'
             AND CAST(json_extract(js, '$.IsErroredOnProcessing') AS BOOLEAN), false) AS errored,
    json_type(js, '$.ParsedResults[0]') IS NOT NULL AS has_results,
    coalesce(json_type(js, '$.ParsedResults[0].ParsedText') = 'VARCHAR', false) AS text_is_string,
    json_extract_string(js, '$.ParsedResults[0].ParsedText') AS first_text
  FROM j
), texts AS (
  SELECT request_id, source, requested_at, body,
    CASE WHEN is_object AND has_flag AND NOT errored AND has_results AND text_is_string
         THEN first_text ELSE '' END AS text,
    CASE WHEN NOT is_object THEN 'not json'
         WHEN NOT has_flag THEN 'no status'
         WHEN errored THEN 'errored'
         WHEN NOT has_results THEN 'no results'
         WHEN NOT text_is_string OR first_text = '' THEN 'empty text' END AS reason
  FROM probed
), tokens AS (
  SELECT *, regexp_extract_all(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AS dates,
            regexp_extract_all(text, '[0-9]{1,2}:[0-9]{2}') AS times
  FROM texts
), pairs AS (
  SELECT request_id, source, CAST(i AS BIGINT) AS row_no, dates[i] AS date_raw,
         times[4 * i - 3] AS clock_in, times[4 * i - 2] AS break_start,
         times[4 * i - 1] AS break_end, times[4 * i] AS clock_out,
         len(times) = 4 * len(dates) AS aligned
  FROM (SELECT *, unnest(generate_series(1, len(dates))) AS i FROM tokens)
  WHERE len(times) >= 4 * i
), latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY requested_at DESC, request_id DESC) AS rk
    FROM texts WHERE text <> '') WHERE rk = 1
), latest_pairs AS (
  SELECT p.* FROM pairs p JOIN latest l ON p.request_id = l.request_id
)"""

OCR_RESPONSE_TEXT_SQL = TEXT_CTE + """
SELECT request_id, source, text FROM texts"""

OCR_TEXT_TOKENS_SQL = TEXT_CTE + """
SELECT request_id, source, dates, times FROM tokens"""

OCR_PUNCH_ROWS_SQL = TEXT_CTE + """
SELECT * FROM pairs"""

MISALIGNED_OCR_REPLIES_SQL = TEXT_CTE + """
SELECT request_id, source, CAST(len(dates) AS INTEGER) AS n_dates, CAST(len(times) AS INTEGER) AS n_times,
       CAST(least(len(dates), len(times) // 4) AS INTEGER) AS n_paired
FROM tokens WHERE len(dates) > 0 AND len(times) <> 4 * len(dates)"""

OCR_FAILURES_TO_RETRY_SQL = TEXT_CTE + """
SELECT source, count(*) AS n_replies, max(requested_at) AS last_requested_at
FROM texts GROUP BY source HAVING count(*) FILTER (WHERE text <> '') = 0"""

QUARANTINE_MALFORMED_REPLIES_SQL = TEXT_CTE + """
SELECT request_id, source, reason FROM texts WHERE text = ''"""

OCR_TRANSCRIPT_AGREEMENT_SQL = TEXT_CTE + """
, rec AS (SELECT source, count(*) AS n FROM latest_pairs GROUP BY source)
SELECT t.source, count(*) AS n_lines, coalesce(any_value(rec.n), 0) AS n_recognised,
       count(*) FILTER (WHERE p.row_no IS NOT NULL AND t.date_raw = p.date_raw AND t.clock_in = p.clock_in
                        AND t.break_start = p.break_start AND t.break_end = p.break_end
                        AND t.clock_out = p.clock_out) AS n_exact
FROM form_transcripts t
LEFT JOIN latest_pairs p ON t.source = p.source AND t.line_no = p.row_no
LEFT JOIN rec ON rec.source = t.source
GROUP BY t.source"""

OCR_REPLIES_TO_REPORT_SQL = TEXT_CTE + f"""
, parsed AS (
  SELECT *, {WORK_DATE} AS work_date, {_clock('clock_in')} AS in_min, {_clock('break_start')} AS break_start_min,
         {_clock('break_end')} AS break_end_min, {_clock('clock_out')} AS out_min
  FROM latest_pairs
), dated AS (
  SELECT *, CAST(date_trunc('week', work_date) AS DATE) AS week_start FROM parsed WHERE work_date IS NOT NULL
)
SELECT source, row_no, work_date, clock_in, break_start, break_end, clock_out,
       {_hours(2)} AS hours, {WEEK_LABEL} AS week_label
FROM dated"""

FORM_HOURS_AGAINST_RECORDS_SQL = TEXT_CTE + "," + DAYS_CTE.replace("WITH", "", 1) + f"""
, form_parsed AS (
  SELECT source, {WORK_DATE} AS work_date, {_clock('clock_in')} AS in_min, {_clock('break_start')} AS break_start_min,
         {_clock('break_end')} AS break_end_min, {_clock('clock_out')} AS out_min
  FROM latest_pairs
), form AS (
  SELECT f.source, m.employee_id, f.work_date, {_hours(2)} AS hours
  FROM form_parsed f JOIN file_manifest m ON m.source = f.source
  WHERE f.work_date IS NOT NULL AND m.employee_id IS NOT NULL
), met AS (
  SELECT *, (SELECT count(*) FROM days d WHERE d.employee_id = form.employee_id AND d.work_date = form.work_date) AS n
  FROM form
), both_sides AS (
  SELECT source, employee_id, count(DISTINCT work_date) AS n_days,
         count(DISTINCT work_date) FILTER (WHERE n > 0) AS n_recorded,
         round(coalesce(sum(hours) FILTER (WHERE n > 0), 0), 2) AS form_hours
  FROM met GROUP BY 1, 2
), recorded AS (
  SELECT f.source, sum(d.app_hours) AS hours
  FROM (SELECT DISTINCT source, employee_id, work_date FROM form) f
  JOIN days d ON d.employee_id = f.employee_id AND d.work_date = f.work_date GROUP BY 1
)
SELECT b.source, employee_id, n_days, n_recorded, form_hours, round(coalesce(hours, 0), 2) AS record_hours
FROM both_sides b LEFT JOIN recorded r ON r.source = b.source"""
