"""Independent SQL statements of what the punch-record jobs return.

Written for DuckDB over the same tables (registered as views under their
table names) and used by the test-suite to check the Spark jobs. They follow
the plain definitions — row_number for current rows, ``round(m / 60, 2)`` on
doubles for hours — rather than the Spark jobs' integer formulation, so the
two can disagree only if one of them is wrong.
"""

from __future__ import annotations


def _clock(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]') "
        f"THEN CAST(split_part({col}, ':', 1) AS INTEGER) * 60 + CAST(split_part({col}, ':', 2) AS INTEGER) END"
    )


def _hours(k: int) -> str:
    return (
        "CASE WHEN in_min IS NULL OR out_min IS NULL THEN 0.0 ELSE "
        f"greatest(0.0, round((out_min - in_min - {k} * coalesce(break_end_min - break_start_min, 0)) / 60.0, 2)) END"
    )


WORK_DATE = (
    "CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(date_raw, '%d/%m/%Y') AS DATE) END"
)

PARSED_COLUMNS = f"""
    {WORK_DATE} AS work_date,
    {_clock('clock_in')} AS in_min,
    {_clock('break_start')} AS break_start_min,
    {_clock('break_end')} AS break_end_min,
    {_clock('clock_out')} AS out_min"""

# Current rows (latest load per file and row), parsed, with both hours formulas.
DAYS_CTE = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, row_no ORDER BY loaded_at DESC) AS rn
    FROM punch_records) WHERE rn = 1
), parsed AS (
  SELECT *, {PARSED_COLUMNS}
  FROM cur
), days_all AS (
  SELECT *, {_hours(1)} AS net_hours, {_hours(2)} AS app_hours,
         CAST(date_trunc('week', work_date) AS DATE) AS week_start,
         strftime(work_date, '%Y-%m') AS month_label
  FROM parsed
), days AS (
  SELECT * FROM days_all WHERE work_date IS NOT NULL
)"""

# Every load once (copies of a load collapse), parsed.
VERSIONS_CTE = f"""
WITH versions AS (
  SELECT DISTINCT source, row_no, loaded_at, date_raw, clock_in, break_start, break_end, clock_out
  FROM punch_records
), vparsed AS (
  SELECT *, {PARSED_COLUMNS} FROM versions
)"""

WEEK_LABEL = "strftime(week_start, '%Y-%m-%d') || '/' || strftime(week_start + 6, '%Y-%m-%d')"

PARSE_CLOCK_TIMES_SQL = VERSIONS_CTE + """
SELECT source, row_no, loaded_at, in_min, break_start_min, break_end_min, out_min FROM vparsed"""

PARSE_WORK_DATES_SQL = VERSIONS_CTE + """
SELECT source, row_no, loaded_at, work_date FROM vparsed"""

HOURS_NET_PER_ROW_SQL = VERSIONS_CTE + f"""
SELECT source, row_no, loaded_at, {_hours(1)} AS hours FROM vparsed"""

HOURS_APP_PER_ROW_SQL = VERSIONS_CTE + f"""
SELECT source, row_no, loaded_at, {_hours(2)} AS hours FROM vparsed"""

DAY_OFF_ROWS_SQL = VERSIONS_CTE + """
SELECT source, row_no, loaded_at,
       (clock_in IS NULL OR clock_in = '' OR clock_in = 'Feriado') AS day_off
FROM vparsed"""

REQUIRE_CLOCK_PUNCHES_SQL = """
SELECT * FROM punch_records
WHERE clock_in IS NOT NULL AND clock_in NOT IN ('', 'nan')
  AND clock_out IS NOT NULL AND clock_out NOT IN ('', 'nan')"""

WEEK_BUCKETS_SQL = f"""
WITH d AS (SELECT DISTINCT {WORK_DATE} AS work_date FROM punch_records),
w AS (SELECT work_date, CAST(date_trunc('week', work_date) AS DATE) AS week_start FROM d WHERE work_date IS NOT NULL)
SELECT work_date, week_start, {WEEK_LABEL} AS week_label FROM w"""

MONTH_BUCKETS_SQL = f"""
WITH d AS (SELECT DISTINCT {WORK_DATE} AS work_date FROM punch_records)
SELECT work_date, strftime(work_date, '%Y-%m') AS month_label FROM d WHERE work_date IS NOT NULL"""

INVALID_DATE_ROWS_SQL = DAYS_CTE + """
SELECT source, row_no, employee_id, date_raw FROM days_all WHERE work_date IS NULL"""

DETAIL_ROWS_APP_SQL = DAYS_CTE + f"""
SELECT employee_id, source, row_no, strftime(work_date, '%d/%m/%Y') AS data,
       clock_in, break_start, break_end, clock_out, app_hours AS hours, {WEEK_LABEL} AS semana
FROM days"""

SOURCE_TOTALS_SQL = DAYS_CTE + """
SELECT source, sum(app_hours) AS total_hours, count(*) AS n_rows FROM days_all GROUP BY source"""

GRAND_TOTAL_SQL = DAYS_CTE + """
SELECT employee_id, sum(app_hours) AS total_all,
       coalesce(sum(app_hours) FILTER (WHERE work_date IS NOT NULL), 0) AS total_dated
FROM days_all GROUP BY employee_id"""

DAILY_MEAN_SQL = DAYS_CTE + """
SELECT employee_id, avg(app_hours) AS mean_hours, count(*) AS n_rows FROM days GROUP BY employee_id"""

DAILY_STDDEV_SQL = DAYS_CTE + """
SELECT employee_id, stddev_samp(app_hours) AS stddev_hours FROM days GROUP BY employee_id"""

_MODE_CTE = """, counts AS (
  SELECT employee_id, app_hours, count(*) AS n FROM days GROUP BY employee_id, app_hours
), modes AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY n DESC, app_hours) AS rk FROM counts)
  WHERE rk = 1
)"""

DAILY_MODE_SQL = DAYS_CTE + _MODE_CTE + """
SELECT employee_id, app_hours AS mode_hours, n AS n_mode FROM modes"""

_WEEKS_CTE = """, weeks AS (
  SELECT employee_id, week_start, sum(app_hours) AS total_hours, count(*) AS n_rows
  FROM days GROUP BY employee_id, week_start
)"""

WEEKLY_TOTALS_SQL = DAYS_CTE + _WEEKS_CTE + f"""
SELECT employee_id, week_start, {WEEK_LABEL} AS week_label, total_hours FROM weeks"""

WEEKLY_STATS_SQL = DAYS_CTE + _WEEKS_CTE + """
SELECT employee_id, count(*) AS n_weeks, avg(total_hours) AS weekly_mean,
       stddev_samp(total_hours) AS weekly_stddev
FROM weeks GROUP BY employee_id"""

MONTHLY_TOTALS_SQL = DAYS_CTE + """
SELECT employee_id, month_label, sum(app_hours) AS total_hours FROM days GROUP BY employee_id, month_label"""

DAYS_WORKED_SQL = DAYS_CTE + """
SELECT employee_id, count(*) FILTER (WHERE net_hours > 0) AS days_worked FROM days GROUP BY employee_id"""

COVERED_PERIOD_SQL = DAYS_CTE + """
SELECT employee_id, min(work_date) AS first_date, max(work_date) AS last_date,
       strftime(min(work_date), '%d/%m/%Y') || ' a ' || strftime(max(work_date), '%d/%m/%Y') AS period
FROM days GROUP BY employee_id"""

COVERED_PERIOD_COMPAT_SQL = DAYS_CTE + """
SELECT employee_id,
       min(strftime(work_date, '%d/%m/%Y') COLLATE "C") || ' a ' || max(strftime(work_date, '%d/%m/%Y') COLLATE "C") AS period
FROM days GROUP BY employee_id"""


def _histogram(group: str) -> str:
    keys = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    return DAYS_CTE + f"""
, c AS (
  SELECT {keys}CAST(round(app_hours * 100) AS BIGINT) AS c FROM days
), b AS (
  SELECT {keys}c, min(c) OVER ({part}) AS lo_c, max(c) OVER ({part}) AS hi_c FROM c
), binned AS (
  SELECT {keys}lo_c, hi_c,
         CASE WHEN hi_c = lo_c THEN 0 ELSE least(14, CAST(floor((c - lo_c) * 15.0 / (hi_c - lo_c)) AS INTEGER)) END AS bin
  FROM b
)
SELECT {keys}bin, (lo_c + bin * (hi_c - lo_c) / 15.0) / 100.0 AS lo,
       (lo_c + bin * (hi_c - lo_c) / 15.0) / 100.0 + (hi_c - lo_c) / 15.0 / 100.0 AS hi,
       count(*) AS n_days
FROM binned GROUP BY {keys}bin, lo_c, hi_c"""


HOURS_HISTOGRAM_SQL = _histogram("employee_id")
OVERALL_HOURS_HISTOGRAM_SQL = _histogram("")

SIGMA_BAND_SQL = DAYS_CTE + _MODE_CTE + """, base AS (
  SELECT employee_id, avg(app_hours) AS mean_hours, stddev_samp(app_hours) AS stddev_hours
  FROM days GROUP BY employee_id
)
SELECT b.employee_id, mean_hours, m.app_hours AS mode_hours, stddev_hours,
       mean_hours - stddev_hours AS band_low, mean_hours + stddev_hours AS band_high
FROM base b JOIN modes m ON b.employee_id IS NOT DISTINCT FROM m.employee_id"""

_RATING = """CASE WHEN stddev_hours <= 1 THEN 'consistent' WHEN stddev_hours <= 2 THEN 'moderate'
            WHEN stddev_hours IS NOT NULL THEN 'variable' END"""

CONSISTENCY_CLASS_SQL = DAYS_CTE + f""", s AS (
  SELECT employee_id, month_label, stddev_samp(app_hours) AS stddev_hours
  FROM days GROUP BY employee_id, month_label
)
SELECT employee_id, month_label, stddev_hours, {_RATING} AS rating FROM s"""

EMPLOYEE_MONTH_REPORT_SQL = DAYS_CTE + f""", s AS (
  SELECT employee_id, month_label, sum(app_hours) AS total_hours, count(*) AS n_rows,
         count(*) FILTER (WHERE app_hours > 0) AS days_worked, avg(app_hours) AS mean_hours,
         stddev_samp(app_hours) AS stddev_hours
  FROM days GROUP BY employee_id, month_label
)
SELECT *, {_RATING} AS rating FROM s"""

FORMULA_GAP_BY_EMPLOYEE_SQL = DAYS_CTE + """
SELECT employee_id, month_label, sum(net_hours) AS net_total, sum(app_hours) AS app_total,
       sum(net_hours) - sum(app_hours) AS gap, count(*) FILTER (WHERE net_hours <> app_hours) AS n_differing
FROM days GROUP BY employee_id, month_label"""


def _summary_app(group: str) -> str:
    keys = f"{group}, " if group else ""
    gb = f"GROUP BY {group}" if group else ""
    on = f"ON t.{group} IS NOT DISTINCT FROM x.{group}" if group else "ON TRUE"
    sel = f"t.{group}, " if group else ""

    def j(alias):
        return on.replace("x.", f"{alias}.")
    return DAYS_CTE + f""", t AS (
  SELECT {keys}sum(app_hours) AS total FROM days_all {gb}
), d AS (
  SELECT {keys}avg(app_hours) AS mean, stddev_samp(app_hours) AS sd FROM days {gb}
), counts AS (
  SELECT {keys}app_hours, count(*) AS n FROM days GROUP BY {keys}app_hours
), m AS (
  SELECT {keys}arg_min(app_hours, [-n, app_hours]) AS mode FROM counts {gb}
), wk AS (
  SELECT {keys}week_start, sum(app_hours) AS total_hours FROM days GROUP BY {keys}week_start
), w AS (
  SELECT {keys}avg(total_hours) AS wmean, stddev_samp(total_hours) AS wsd FROM wk {gb}
), wide AS (
  SELECT {sel}t.total, d.mean, d.sd, coalesce(m.mode, 0) AS mode, w.wmean, w.wsd
  FROM t LEFT JOIN d {j('d')} LEFT JOIN m {j('m')} LEFT JOIN w {j('w')}
)
SELECT {keys}s.ord, s.statistic, s.value FROM wide, LATERAL (VALUES
  (1, 'Total Geral', printf('%.2f', total)),
  (2, 'Média Diária', CASE WHEN mean IS NOT NULL THEN printf('%.2f', mean) END),
  (3, 'Moda Diária', printf('%.2f', mode)),
  (4, 'Desvio Padrão Diário', CASE WHEN sd IS NOT NULL THEN printf('%.2f', sd) END),
  (5, 'Média Semanal', CASE WHEN wmean IS NOT NULL THEN printf('%.2f', wmean) END),
  (6, 'Desvio Padrão Semanal', CASE WHEN wsd IS NOT NULL THEN printf('%.2f', wsd) END)
) AS s(ord, statistic, value)"""


SUMMARY_TABLE_APP_SQL = _summary_app("employee_id")
OVERALL_SUMMARY_APP_SQL = _summary_app("")

SUMMARY_TABLE_SCRIPT_SQL = DAYS_CTE + """, wide AS (
  SELECT employee_id, sum(net_hours) AS total, avg(net_hours) AS mean,
         count(*) FILTER (WHERE net_hours > 0) AS worked, min(work_date) AS f, max(work_date) AS l
  FROM days GROUP BY employee_id
)
SELECT employee_id, s.ord, s.statistic, s.value FROM wide, LATERAL (VALUES
  (1, 'Total de Horas', printf('%.2f', total)),
  (2, 'Média Diária', printf('%.2f', mean)),
  (3, 'Dias Trabalhados', CAST(worked AS VARCHAR)),
  (4, 'Período', strftime(f, '%d/%m/%Y') || ' a ' || strftime(l, '%d/%m/%Y'))
) AS s(ord, statistic, value)"""

DAILY_SERIES_SQL = DAYS_CTE + _MODE_CTE + """, mean AS (
  SELECT employee_id, avg(app_hours) AS daily_mean FROM days GROUP BY employee_id
)
SELECT d.employee_id, d.source, d.row_no, d.work_date, d.app_hours AS hours, mean.daily_mean,
       modes.app_hours AS daily_mode
FROM days d
JOIN mean ON d.employee_id IS NOT DISTINCT FROM mean.employee_id
JOIN modes ON d.employee_id IS NOT DISTINCT FROM modes.employee_id"""

WEEKLY_SERIES_SQL = DAYS_CTE + _WEEKS_CTE + f"""
SELECT employee_id, week_start, {WEEK_LABEL} AS week_label, total_hours,
       avg(total_hours) OVER (PARTITION BY employee_id) AS weekly_mean
FROM weeks"""

DAYS_IN_DATE_ORDER_SQL = DAYS_CTE + """
SELECT row_number() OVER (ORDER BY work_date, source COLLATE "C", row_no) AS seq,
       source, row_no, employee_id, work_date
FROM days"""

EARLIEST_DAYS_SQL = DAYS_CTE + """
SELECT * FROM (
  SELECT employee_id,
         CAST(row_number() OVER (PARTITION BY employee_id ORDER BY work_date, source COLLATE "C", row_no) AS INTEGER) AS rank_no,
         source, row_no, work_date, date_raw
  FROM days) WHERE rank_no <= 10"""

SOURCE_QUALITY_PROFILE_SQL = DAYS_CTE + """, f AS (
  SELECT *, (clock_in IS NULL OR clock_in = '' OR clock_in = 'Feriado') AS off FROM days_all
)
SELECT source, count(*) AS n_rows,
  count(*) FILTER (WHERE work_date IS NULL) AS bad_date,
  count(*) FILTER (WHERE off) AS day_off,
  count(*) FILTER (WHERE in_min IS NULL AND NOT off) AS bad_in,
  count(*) FILTER (WHERE out_min IS NULL) AS bad_out,
  count(*) FILTER (WHERE (break_start_min IS NULL) <> (break_end_min IS NULL)) AS half_break,
  count(*) FILTER (WHERE out_min < in_min) AS overnight,
  count(*) FILTER (WHERE break_end_min < break_start_min) AS reversed_break
FROM f GROUP BY source"""

PUNCH_ORDER_ANOMALIES_SQL = DAYS_CTE + """, f AS (
  SELECT source, row_no, employee_id, work_date,
    coalesce(out_min < in_min, false) AS overnight,
    coalesce(break_end_min < break_start_min, false) AS reversed_break,
    coalesce(least(break_start_min, break_end_min) < in_min OR greatest(break_start_min, break_end_min) > out_min, false)
      AND in_min IS NOT NULL AND out_min IS NOT NULL AND break_start_min IS NOT NULL AND break_end_min IS NOT NULL
      AS break_outside
  FROM days
)
SELECT * FROM f WHERE overnight OR reversed_break OR break_outside"""

REPEATED_WORK_DATES_SQL = DAYS_CTE + """
SELECT employee_id, work_date, count(*) AS n_rows, list_sort(list_distinct(list(source))) AS sources
FROM days WHERE employee_id IS NOT NULL
GROUP BY employee_id, work_date HAVING count(*) >= 2"""

RECORD_CORRECTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT source, row_no, loaded_at, employee_id, date_raw, clock_in, break_start, break_end, clock_out, note
  FROM punch_records
), k AS (
  SELECT source, row_no, count(*) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         arg_min_null(clock_out, loaded_at) AS first_clock_out, arg_max_null(clock_out, loaded_at) AS last_clock_out,
         count(DISTINCT (employee_id, date_raw, clock_in, break_start, break_end, clock_out, note)) AS n_contents
  FROM v GROUP BY source, row_no
)
SELECT source, row_no, n_versions, first_loaded_at, last_loaded_at, first_clock_out, last_clock_out
FROM k WHERE n_contents > 1"""

OVERALL_WEEKLY_TOTALS_SQL = DAYS_CTE + f"""
SELECT week_start, {WEEK_LABEL} AS week_label, sum(net_hours) AS total_hours, count(*) AS n_rows
FROM days GROUP BY week_start"""

OVERALL_MONTHLY_TOTALS_SQL = DAYS_CTE + """
SELECT month_label, round(sum(app_hours), 2) AS total_hours, count(*) AS n_rows FROM days GROUP BY month_label"""

UNION_TIMESHEETS_SQL = """
SELECT source, row_no, date_raw, clock_in, break_start, break_end, clock_out, 'records' AS origin FROM punch_records
UNION ALL
SELECT source, CAST(line_no AS BIGINT), date_raw, clock_in, break_start, break_end, clock_out, 'transcript' FROM form_transcripts"""

_SITE_DAYS = DAYS_CTE + """, sited AS (
  SELECT d.*, e.site_code FROM days d LEFT JOIN employees e ON d.employee_id = e.employee_id
)"""

SITE_MONTHLY_TOTALS_SQL = _SITE_DAYS + """
SELECT s.site_code, s.month_label, sites.site_name, s.total_hours, s.n_employees FROM (
  SELECT site_code, month_label, sum(app_hours) AS total_hours, count(DISTINCT employee_id) AS n_employees
  FROM sited GROUP BY site_code, month_label) s
LEFT JOIN sites ON s.site_code = sites.site_code"""

WEEKLY_TOTALS_BY_SITE_SQL = _SITE_DAYS + """
SELECT site_code, week_start, sum(app_hours) AS total_hours, count(*) AS n_rows
FROM sited GROUP BY site_code, week_start"""

TOP_EMPLOYEES_BY_MONTH_SQL = DAYS_CTE + """, t AS (
  SELECT e.site_code, d.month_label, d.employee_id, sum(d.app_hours) AS total_hours
  FROM days d JOIN employees e ON d.employee_id = e.employee_id
  GROUP BY e.site_code, d.month_label, d.employee_id
)
SELECT * FROM (
  SELECT site_code, month_label,
         CAST(row_number() OVER (PARTITION BY site_code, month_label ORDER BY total_hours DESC, employee_id) AS INTEGER) AS rank_no,
         employee_id, total_hours
  FROM t) WHERE rank_no <= 10"""

LOAD_PUNCH_RECORDS_SQL = DAYS_CTE + """
SELECT source, row_no, employee_id, work_date, in_min, break_start_min, break_end_min, out_min,
       net_hours, app_hours, week_start, month_label, loaded_at
FROM days"""

UPSERT_PUNCH_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source, row_no ORDER BY loaded_at DESC) AS rn FROM punch_records)
WHERE rn = 1"""

PUNCH_RECORD_HISTORY_SQL = """
WITH loads AS (SELECT DISTINCT * FROM punch_records),
marked AS (
  SELECT *, lag(loaded_at) OVER w IS NULL
            OR employee_id IS DISTINCT FROM lag(employee_id) OVER w OR date_raw IS DISTINCT FROM lag(date_raw) OVER w
            OR clock_in IS DISTINCT FROM lag(clock_in) OVER w OR break_start IS DISTINCT FROM lag(break_start) OVER w
            OR break_end IS DISTINCT FROM lag(break_end) OVER w OR clock_out IS DISTINCT FROM lag(clock_out) OVER w
            OR note IS DISTINCT FROM lag(note) OVER w AS changed
  FROM loads WINDOW w AS (PARTITION BY source, row_no ORDER BY loaded_at))
SELECT source, row_no, employee_id, date_raw, clock_in, break_start, break_end, clock_out, note,
       loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY source, row_no ORDER BY loaded_at) AS valid_to
FROM marked WHERE changed"""

INCREMENTAL_MONTHLY_TOTALS_SQL = DAYS_CTE + """
SELECT employee_id, month_label, sum(net_hours) AS total_hours, count(*) AS n_rows
FROM days GROUP BY employee_id, month_label"""

RECORDS_TO_WORKBOOK_SQL = DAYS_CTE + """
SELECT employee_id, source, row_no, strftime(work_date, '%d/%m/%Y') AS data,
       clock_in, break_start, break_end, clock_out, net_hours AS hours
FROM days"""

EXPORT_REPORT_DATASETS_SQL = DAYS_CTE + """
SELECT 'detail' AS dataset, employee_id, count(*) AS n_rows FROM days GROUP BY employee_id
UNION ALL
SELECT 'summary', employee_id, 6 FROM days_all GROUP BY employee_id
UNION ALL
SELECT 'weekly', employee_id, count(DISTINCT week_start) FROM days GROUP BY employee_id
UNION ALL
SELECT 'monthly', employee_id, count(DISTINCT month_label) FROM days GROUP BY employee_id"""

_OVERALL_MODE = """, counts AS (
  SELECT app_hours, count(*) AS n FROM days GROUP BY app_hours
), mode AS (
  SELECT app_hours AS mode_hours FROM counts ORDER BY n DESC, app_hours LIMIT 1
)"""

OVERALL_DAILY_SERIES_SQL = DAYS_CTE + _OVERALL_MODE + """
SELECT source, row_no, work_date, app_hours AS hours, avg(app_hours) OVER () AS daily_mean,
       (SELECT mode_hours FROM mode) AS daily_mode
FROM days"""

OVERALL_WEEKLY_SERIES_SQL = DAYS_CTE + f""", w AS (
  SELECT week_start, sum(app_hours) AS total_hours FROM days GROUP BY week_start
)
SELECT week_start, {WEEK_LABEL} AS week_label, total_hours, avg(total_hours) OVER () AS weekly_mean FROM w"""

OVERALL_SIGMA_BAND_SQL = DAYS_CTE + _OVERALL_MODE + """
SELECT avg(app_hours) AS mean_hours, (SELECT mode_hours FROM mode) AS mode_hours,
       stddev_samp(app_hours) AS stddev_hours,
       avg(app_hours) - stddev_samp(app_hours) AS band_low, avg(app_hours) + stddev_samp(app_hours) AS band_high
FROM days HAVING count(*) > 0"""

OVERALL_CONSISTENCY_CLASS_SQL = DAYS_CTE + f""", s AS (
  SELECT stddev_samp(app_hours) AS stddev_hours FROM days HAVING count(*) > 0
)
SELECT stddev_hours, {_RATING} AS rating FROM s"""

OVERALL_SUMMARY_SCRIPT_SQL = DAYS_CTE + """, wide AS (
  SELECT sum(net_hours) AS total, avg(net_hours) AS mean,
         count(*) FILTER (WHERE net_hours > 0) AS worked, min(work_date) AS f, max(work_date) AS l
  FROM days HAVING count(*) > 0
)
SELECT s.ord, s.statistic, s.value FROM wide, LATERAL (VALUES
  (1, 'Total de Horas', printf('%.2f', total)),
  (2, 'Média Diária', printf('%.2f', mean)),
  (3, 'Dias Trabalhados', CAST(worked AS VARCHAR)),
  (4, 'Período', strftime(f, '%d/%m/%Y') || ' a ' || strftime(l, '%d/%m/%Y'))
) AS s(ord, statistic, value)"""

STREAM_WEEKLY_TOTALS_SQL = DAYS_CTE + """
SELECT employee_id, week_start, sum(app_hours) AS total_hours, count(*) AS n_rows
FROM days GROUP BY employee_id, week_start"""

EMPLOYEE_WEEK_REPORT_SQL = DAYS_CTE + f"""
SELECT employee_id, week_start, {WEEK_LABEL} AS week_label, sum(app_hours) AS total_hours, count(*) AS n_rows,
       count(*) FILTER (WHERE app_hours > 0) AS days_worked, avg(app_hours) AS mean_hours,
       stddev_samp(app_hours) AS stddev_hours
FROM days GROUP BY employee_id, week_start"""

SCAN_FORM_IMAGES_SQL = """
SELECT path AS source, CAST(octet_length(content) AS BIGINT) AS n_bytes
FROM form_images WHERE regexp_matches(lower(path), '\\.(jpg|jpeg|png)$')"""

UNRECORDED_WEEKDAYS_SQL = DAYS_CTE + """
, seen AS (SELECT DISTINCT employee_id, work_date FROM days WHERE employee_id IS NOT NULL),
span AS (SELECT employee_id, min(work_date) AS lo, max(work_date) AS hi FROM seen GROUP BY 1),
due AS (
  SELECT employee_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), weekdays AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY d) AS n FROM due WHERE isodow(d) <= 5
), missing AS (
  SELECT *, n - row_number() OVER (PARTITION BY employee_id ORDER BY d) AS run
  FROM weekdays w WHERE NOT EXISTS (
    SELECT 1 FROM seen s WHERE s.employee_id = w.employee_id AND s.work_date = w.d))
SELECT employee_id, min(d) AS first_day, max(d) AS last_day, count(*) AS n_weekdays
FROM missing GROUP BY employee_id, run"""

HOURS_LAST_28_DAYS_SQL = DAYS_CTE + """
, own AS (SELECT employee_id, work_date, app_hours FROM days WHERE employee_id IS NOT NULL)
SELECT a.employee_id, a.work_date, round(sum(b.app_hours), 2) AS hours_28d,
       count(DISTINCT b.work_date) FILTER (WHERE b.app_hours > 0) AS days_28d
FROM (SELECT DISTINCT employee_id, work_date FROM own) a
JOIN own b ON a.employee_id = b.employee_id AND b.work_date BETWEEN a.work_date - 27 AND a.work_date
GROUP BY 1, 2"""

# Splits are ranked by squared gap of the sums over the product of row counts, in exact whole numbers.
ROUTINE_CHANGES_SQL = DAYS_CTE + """
, daily AS (
  SELECT employee_id, work_date, count(*) AS n, sum(CAST(round(app_hours * 100) AS BIGINT)) AS c
  FROM days WHERE employee_id IS NOT NULL GROUP BY 1, 2
), sums AS (
  SELECT *, sum(n) OVER w - n AS n1, sum(c) OVER w - c AS c1, sum(n) OVER all_rows AS nn, sum(c) OVER all_rows AS cc
  FROM daily WINDOW w AS (PARTITION BY employee_id ORDER BY work_date), all_rows AS (PARTITION BY employee_id)
), splits AS (
  SELECT employee_id, work_date, n1, nn - n1 AS n2, c1, cc - c1 AS c2,
         CAST((nn - n1) * c1 - n1 * (cc - c1) AS HUGEINT) AS gap
  FROM sums WHERE n1 >= 20 AND nn - n1 >= 20
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY employee_id ORDER BY gap * gap * 1000000000000 // (n1 * n2) DESC, work_date) AS place
  FROM splits)
SELECT employee_id, work_date AS change_date, CAST(n1 AS BIGINT) AS n_before, CAST(n2 AS BIGINT) AS n_after,
       c1 / n1 / 100.0 AS mean_before, c2 / n2 / 100.0 AS mean_after
FROM ranked WHERE place = 1 AND abs(gap) > 100 * n1 * n2"""

RESTATED_MONTHLY_TOTALS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, row_no ORDER BY loaded_at) AS up,
         row_number() OVER (PARTITION BY source, row_no ORDER BY loaded_at DESC) AS down
  FROM punch_records
), parsed AS (SELECT *, {PARSED_COLUMNS} FROM ranked WHERE up = 1 OR down = 1),
hours AS (SELECT *, {_hours(2)} AS h, strftime(work_date, '%Y-%m') AS month_label FROM parsed WHERE work_date IS NOT NULL),
totals AS (
  SELECT employee_id, month_label, round(coalesce(sum(h) FILTER (WHERE up = 1), 0), 2) AS first_hours,
         round(coalesce(sum(h) FILTER (WHERE down = 1), 0), 2) AS current_hours
  FROM hours GROUP BY 1, 2)
SELECT * FROM totals WHERE first_hours <> current_hours"""

FORMS_SCANNED_TWICE_SQL = f"""
WITH parsed AS (SELECT *, {PARSED_COLUMNS} FROM scanned_days),
shown AS (
  SELECT DISTINCT source, concat_ws('|', work_date, in_min, coalesce(break_start_min, -1), coalesce(break_end_min, -1), out_min) AS d
  FROM parsed WHERE work_date IS NOT NULL AND in_min IS NOT NULL AND out_min IS NOT NULL
), sizes AS (SELECT source, count(*) AS n FROM shown GROUP BY 1),
shared AS (
  SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared
  FROM shown a JOIN shown b ON a.d = b.d AND a.source < b.source GROUP BY 1, 2
)
SELECT source_a, source_b, n_shared, a.n + b.n - n_shared AS n_either
FROM shared JOIN sizes a ON a.source = source_a JOIN sizes b ON b.source = source_b
WHERE 5 * n_shared >= 4 * (a.n + b.n - n_shared)"""
