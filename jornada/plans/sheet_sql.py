"""Independent SQL statements (DuckDB) of what the spreadsheet jobs return.

Header roles are computed relationally here (one row per header and alias),
unlike the Spark jobs' per-row array functions.
"""

from __future__ import annotations

from jornada.operators.layouts import ROLE_ALIASES
from jornada.plans.punch_sql import WORK_DATE, _clock, _hours

_ALIAS_ROWS = ",\n    ".join(
    f"('{role}', '{alias}')" for role, aliases in ROLE_ALIASES.items() for alias in aliases
)
_ROLE_PIVOT = ",\n  ".join(
    f"CAST(max(pos) FILTER (WHERE role = '{r}') AS INTEGER) AS {r}_pos" for r in ROLE_ALIASES
)


def _norm(col: str) -> str:
    s = f"strip_accents(lower({col}))"
    s = f"replace({s}, '_', ' ')"
    s = f"regexp_replace({s}, '\\b(horario|de|do)\\b', ' ', 'g')"
    return f"trim(regexp_replace({s}, '\\s+', ' ', 'g'))"


_HEADERS_CTE = f"""
WITH src AS (
  SELECT DISTINCT source, headers FROM sheet_rows WHERE headers IS NOT NULL
), h AS (
  SELECT source, unnest(headers) AS name, unnest(generate_series(0, len(headers) - 1)) AS pos FROM src
), aliases(role, alias) AS (
  VALUES
    {_ALIAS_ROWS}
)"""

COMPAT_ROLES_CTE = _HEADERS_CTE + """
, matches AS (
  SELECT h.source, a.role, min(h.pos) AS pos
  FROM h JOIN aliases a ON contains(lower(h.name), lower(a.alias))
  GROUP BY h.source, a.role
), roles AS (
  SELECT src.source, CAST(len(src.headers) AS INTEGER) AS n_cols, """ + _ROLE_PIVOT.replace("max(pos)", "max(m.pos)").replace("role =", "m.role =") + """
  FROM src LEFT JOIN matches m ON src.source = m.source
  GROUP BY src.source, src.headers
)"""

FOLDED_ROLES_CTE = _HEADERS_CTE + f"""
, hn AS (SELECT *, {_norm('name')} AS nname FROM h),
an AS (SELECT role, {_norm('alias')} AS nalias FROM aliases),
exact AS (
  SELECT hn.source, an.role, min(hn.pos) AS pos FROM hn JOIN an ON hn.nname = an.nalias GROUP BY ALL
), taken AS (
  SELECT DISTINCT source, pos FROM exact
), loose AS (
  SELECT hn.source, an.role, min(hn.pos) AS pos
  FROM hn JOIN an ON contains(hn.nname, an.nalias)
  WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.source = hn.source AND t.pos = hn.pos)
  GROUP BY ALL
), matches AS (
  SELECT * FROM exact
  UNION ALL
  SELECT * FROM loose l WHERE NOT EXISTS (SELECT 1 FROM exact e WHERE e.source = l.source AND e.role = l.role)
), roles AS (
  SELECT src.source, CAST(len(src.headers) AS INTEGER) AS n_cols, """ + _ROLE_PIVOT.replace("max(pos)", "max(m.pos)").replace("role =", "m.role =") + """
  FROM src LEFT JOIN matches m ON src.source = m.source
  GROUP BY src.source, src.headers
)"""

_ROLE_LIST = ", ".join(f"{r}_pos" for r in ROLE_ALIASES)

RESOLVE_SHEET_HEADERS_COMPAT_SQL = COMPAT_ROLES_CTE + f"""
SELECT source, n_cols, {_ROLE_LIST} FROM roles"""

RESOLVE_SHEET_HEADERS_SQL = FOLDED_ROLES_CTE + f"""
SELECT source, n_cols, {_ROLE_LIST} FROM roles"""

_BOUND = " + ".join(f"CAST({r}_pos IS NOT NULL AS INTEGER)" for r in ROLE_ALIASES)

LAYOUT_CTE = COMPAT_ROLES_CTE + f"""
, lay AS (
  SELECT *, CASE WHEN in1_pos IS NOT NULL AND out2_pos IS NOT NULL THEN 'split'
                 WHEN ({_BOUND}) < 3 AND n_cols >= 3 THEN 'positional'
                 ELSE 'named' END AS layout
  FROM roles
), layout AS (
  SELECT source, n_cols, layout,
    CAST(CASE layout WHEN 'split' THEN NULL WHEN 'positional' THEN CASE WHEN n_cols >= 5 THEN 0 END ELSE date_pos END AS INTEGER) AS date_pos,
    CAST(CASE layout WHEN 'split' THEN in1_pos WHEN 'positional' THEN CASE WHEN n_cols >= 5 THEN 1 ELSE 0 END ELSE in_pos END AS INTEGER) AS in_pos,
    CAST(CASE layout WHEN 'split' THEN out1_pos WHEN 'positional' THEN CASE WHEN n_cols >= 5 THEN 2 END ELSE break_start_pos END AS INTEGER) AS break_start_pos,
    CAST(CASE layout WHEN 'split' THEN in2_pos WHEN 'positional' THEN CASE WHEN n_cols >= 5 THEN 3 END ELSE break_end_pos END AS INTEGER) AS break_end_pos,
    CAST(CASE layout WHEN 'split' THEN out2_pos WHEN 'positional' THEN n_cols - 1 ELSE out_pos END AS INTEGER) AS out_pos
  FROM lay
)"""

DETECT_SHEET_LAYOUT_SQL = LAYOUT_CTE + """
SELECT * FROM layout"""

_STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"


def _cell(pos: str) -> str:
    return f"CASE WHEN l.{pos} IS NOT NULL THEN r.cells[l.{pos} + 1] END"


def _strip(x: str) -> str:
    return _STRIP.format(x)


SPLIT_CTE = LAYOUT_CTE + f"""
, split_cells AS (
  SELECT r.source, r.row_no,
    coalesce({_strip(_cell('in_pos'))}, '') AS c_in,
    coalesce({_strip(_cell('break_start_pos'))}, '') AS c_bs,
    coalesce({_strip(_cell('break_end_pos'))}, '') AS c_be,
    coalesce({_strip(_cell('out_pos'))}, '') AS c_out
  FROM sheet_rows r JOIN layout l ON r.source = l.source
  WHERE l.layout = 'split' AND r.cells IS NOT NULL
), split_rows AS (
  SELECT source, row_no, printf('%02d/12/2024', row_no) AS date_raw, c_in AS clock_in,
    CASE WHEN c_bs IN ('', 'nan') THEN '' ELSE c_bs END AS break_start,
    CASE WHEN c_be IN ('', 'nan') THEN '' ELSE c_be END AS break_end,
    c_out AS clock_out
  FROM split_cells WHERE c_in NOT IN ('', 'nan') AND c_out NOT IN ('', 'nan')
), named_cells AS (
  SELECT r.source, r.row_no,
    CASE WHEN l.date_pos IS NOT NULL THEN {_cell('date_pos')} ELSE printf('%02d/12/2024', r.row_no) END AS date_raw,
    CASE WHEN l.in_pos IS NULL THEN '' ELSE {_cell('in_pos')} END AS clock_in,
    CASE WHEN l.break_start_pos IS NULL THEN '' ELSE {_cell('break_start_pos')} END AS break_start,
    CASE WHEN l.break_end_pos IS NULL THEN '' ELSE {_cell('break_end_pos')} END AS break_end,
    CASE WHEN l.out_pos IS NULL THEN '' ELSE {_cell('out_pos')} END AS clock_out
  FROM sheet_rows r JOIN layout l ON r.source = l.source
  WHERE l.layout IN ('named', 'positional') AND r.cells IS NOT NULL
), named_rows AS (
  SELECT * FROM named_cells
  WHERE clock_in IS NOT NULL AND clock_in NOT IN ('', 'nan') AND clock_out IS NOT NULL AND clock_out NOT IN ('', 'nan')
)"""

NORMALIZE_SPLIT_SHEETS_SQL = SPLIT_CTE + """
SELECT * FROM split_rows"""

NORMALIZE_NAMED_SHEETS_SQL = SPLIT_CTE + """
SELECT * FROM named_rows"""

WORKBOOK_PUNCH_HOURS_COMPAT_SQL = SPLIT_CTE + f"""
, both_rows AS (SELECT * FROM split_rows UNION ALL SELECT * FROM named_rows),
parsed AS (
  SELECT *, {WORK_DATE} AS work_date, {_clock('clock_in')} AS in_min, {_clock('break_start')} AS break_start_min,
         {_clock('break_end')} AS break_end_min, {_clock('clock_out')} AS out_min
  FROM both_rows
)
SELECT source, row_no, date_raw, clock_in, break_start, break_end, clock_out, work_date, {_hours(2)} AS hours
FROM parsed WHERE work_date IS NOT NULL"""

FILL_MISSING_DATES_SQL = FOLDED_ROLES_CTE + f"""
SELECT r.source, r.row_no,
  CASE WHEN f.date_pos IS NOT NULL THEN {_strip('r.cells[f.date_pos + 1]')} ELSE printf('%02d/12/2024', r.row_no) END AS date_raw
FROM sheet_rows r JOIN roles f ON r.source = f.source
WHERE r.cells IS NOT NULL"""

EMPTY_SOURCES_SQL = """
WITH j AS (
  SELECT source, CASE WHEN json_valid(body) THEN body END AS js FROM ocr_replies
), t AS (
  SELECT source, CASE WHEN coalesce(json_type(js) = 'OBJECT', false)
      AND json_type(js, '$.IsErroredOnProcessing') IS NOT NULL
      AND NOT coalesce(json_type(js, '$.IsErroredOnProcessing') = 'BOOLEAN'
                       AND CAST(json_extract(js, '$.IsErroredOnProcessing') AS BOOLEAN), false)
      AND json_type(js, '$.ParsedResults[0]') IS NOT NULL
      AND coalesce(json_type(js, '$.ParsedResults[0].ParsedText') = 'VARCHAR', false)
    THEN json_extract_string(js, '$.ParsedResults[0].ParsedText') ELSE '' END AS text
  FROM j
), tok AS (
  SELECT source, len(regexp_extract_all(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AS nd,
         len(regexp_extract_all(text, '[0-9]{1,2}:[0-9]{2}')) AS nt FROM t
), foto AS (
  SELECT source, bool_or(nd >= 1 AND nt >= 4) AS paired FROM tok GROUP BY source
), sheet AS (
  SELECT source, max(read_error) AS err, count(*) FILTER (WHERE cells IS NOT NULL) AS n_cells
  FROM sheet_rows GROUP BY source
), rec AS (SELECT DISTINCT source FROM punch_records)
SELECT m.source, m.kind,
  CASE WHEN m.kind = 'registros' AND rec.source IS NULL THEN 'no rows'
       WHEN m.kind = 'planilha' AND sheet.err IS NOT NULL THEN sheet.err
       WHEN m.kind = 'planilha' AND coalesce(sheet.n_cells, 0) = 0 THEN 'no rows'
       WHEN m.kind = 'foto' AND foto.source IS NULL THEN 'not recognised'
       WHEN m.kind = 'foto' AND NOT foto.paired THEN 'no rows' END AS reason
FROM file_manifest m
LEFT JOIN rec ON rec.source = m.source
LEFT JOIN sheet ON sheet.source = m.source
LEFT JOIN foto ON foto.source = m.source
WHERE reason IS NOT NULL"""
