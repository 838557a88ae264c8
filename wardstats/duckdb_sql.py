"""The result of each job stated as DuckDB SQL over the raw extract tables.

The statements read three views, ``rum_stays``, ``rum_diagnoses`` and
``rum_procedures``, holding the extracts as delivered (text dates, decimal
comma durations), and use default parameters. They are a second, independent
statement of what each job returns: the tests run both and compare. They
are written for clarity, not speed, and are not used by the Spark jobs.
"""

from __future__ import annotations

# Cell texts read as missing (the usual spreadsheet/CSV null markers).
_MARKERS = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', "
    "'#NA', '<NA>', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)

_TIME = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"
_DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + "$"
_YEAR_FIRST = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})" + _TIME + "$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _present(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_MARKERS}) THEN NULL ELSE {x} END)"


def _stamp(t: str, pattern: str, y: int, m: int, d: int) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({t}, '{pattern}', {i})"

    def opt(i: int) -> str:
        return f"coalesce(nullif({g(i)}, '')::INT, 0)"

    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', {g(y)}::INT, {g(m)}::INT, {g(d)}::INT, "
        f"{opt(4)}, {opt(5)}, {opt(6)})"
    )
    ok = f"regexp_matches({t}, '{pattern}') AND {opt(4)} < 24 AND {opt(5)} < 60 AND {opt(6)} < 60"
    return f"(CASE WHEN {ok} THEN TRY_CAST({text} AS TIMESTAMP) END)"


def _date(x: str) -> str:
    t = f"replace({_present(x)}, '-', '/')"
    return f"coalesce({_stamp(t, _DAY_FIRST, 3, 2, 1)}, {_stamp(t, _YEAR_FIRST, 1, 2, 3)})"


def _decimal(x: str) -> str:
    t = f"replace({_present(x)}, ',', '.')"
    return f"(CASE WHEN regexp_matches({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _pct(a: str, b: str, d: int) -> str:
    """a * 100 / b rounded half to even to d decimals, exactly, on whole numbers; null when b is 0."""
    scaled = f"(({a})::BIGINT * {100 * 10 ** d})"
    den = f"(({b})::BIGINT)"
    q = f"({scaled} // {den})"
    r2 = f"(2 * ({scaled} % {den}))"
    rounded = f"({q} + CASE WHEN {r2} > {den} THEN 1 WHEN {r2} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END)"
    value = f"{rounded}::BIGINT" if d == 0 else f"({rounded}::DOUBLE / {10 ** d})"
    return f"(CASE WHEN {den} > 0 THEN {value} END)"


def _day(ts: str) -> str:
    return f"strftime({ts}, '%d-%m-%Y')"


# Typed extracts, the cohort, the stacked codes and every per-unit measure, as
# one chain of common table expressions that each statement below starts with.
BASE = f"""
WITH s AS (
  SELECT pmr_id::BIGINT AS pmr_id, {_present('pmr_um')} AS pmr_um,
         {_date('pmr_startdate')} AS pmr_startdate, {_date('pmr_enddate')} AS pmr_enddate,
         {_decimal('pmr_duration')} AS pmr_duration, {_present('ghm')} AS ghm
  FROM rum_stays
), d AS (
  SELECT prd_id::BIGINT AS prd_id, pmsi_rum_pmr_id::BIGINT AS pmsi_rum_pmr_id,
         {_present('prd_type')} AS prd_type, {_present('prd_code')} AS prd_code
  FROM rum_diagnoses
), p AS (
  SELECT pra_id::BIGINT AS pra_id, pmsi_rum_pmr_id::BIGINT AS pmsi_rum_pmr_id, {_present('pra_ccam')} AS pra_ccam
  FROM rum_procedures
), dk AS (
  SELECT prd_id, pmsi_rum_pmr_id,
         CASE substr(prd_type, 1, 1) WHEN 'p' THEN 'dp' WHEN 'r' THEN 'dr' WHEN 'a' THEN 'das' END AS kind,
         prd_code
  FROM d WHERE prd_code IS NOT NULL AND substr(prd_type, 1, 1) IN ('p', 'r', 'a')
), dp_ids AS (
  SELECT DISTINCT pmsi_rum_pmr_id AS id FROM dk WHERE kind = 'dp' AND pmsi_rum_pmr_id IS NOT NULL
), cohort AS (
  SELECT pmr_id, coalesce(pmr_um, 'nan') AS unit, pmr_startdate, pmr_enddate, pmr_duration, ghm
  FROM s WHERE pmr_id IS NOT NULL AND pmr_id IN (SELECT id FROM dp_ids)
), codes AS (
  SELECT c.pmr_id, c.unit, dk.kind, dk.prd_code AS code FROM cohort c JOIN dk ON dk.pmsi_rum_pmr_id = c.pmr_id
  UNION ALL
  SELECT c.pmr_id, c.unit, 'act' AS kind, p.pra_ccam AS code
  FROM cohort c JOIN p ON p.pmsi_rum_pmr_id = c.pmr_id WHERE p.pra_ccam IS NOT NULL
), counts AS (
  SELECT unit, kind, code, count(*)::BIGINT AS n FROM codes GROUP BY unit, kind, code
), us AS (
  SELECT unit, count(*)::BIGINT AS n_stays, min(pmr_startdate) AS first_start, max(pmr_enddate) AS last_end,
         quantile_cont(pmr_duration, 0.5) AS median_duration,
         count(*) FILTER (WHERE starts_with(ghm, '28'))::BIGINT AS n_sessions,
         round_even(avg(pmr_duration), 2) AS duration_mean, min(pmr_duration) AS duration_min,
         quantile_cont(pmr_duration, 0.25) AS duration_q1, quantile_cont(pmr_duration, 0.75) AS duration_q3,
         max(pmr_duration) AS duration_max
  FROM cohort GROUP BY unit
), total AS (
  SELECT count(*)::BIGINT AS total_stays FROM cohort
), km AS (
  SELECT unit, kind, count(*)::BIGINT AS n_distinct, sum(n)::BIGINT AS n_rows, max(n)::BIGINT AS top_count,
         min(n)::BIGINT AS min_count, count(*) FILTER (WHERE n <= 1)::BIGINT AS n_rare
  FROM counts GROUP BY unit, kind
), top1 AS (
  SELECT unit, kind, code AS top_code FROM (
    SELECT unit, kind, code, row_number() OVER (PARTITION BY unit, kind ORDER BY n DESC, code) AS rk FROM counts
  ) WHERE rk = 1
), ks AS (
  SELECT unit, kind, count(DISTINCT pmr_id)::BIGINT AS n_kind_stays FROM codes GROUP BY unit, kind
), k AS (
  SELECT km.*, top1.top_code, ks.n_kind_stays FROM km
  JOIN top1 USING (unit, kind) JOIN ks USING (unit, kind)
), wide AS (
  SELECT us.*, {_pct('us.n_stays', 'total.total_stays', 1)} AS activity_pct,
         {_pct('us.n_sessions', 'us.n_stays', 1)} AS session_pct,
         kp.n_distinct AS dp_distinct, kp.top_code AS dp_top_code, kp.top_count AS dp_top_count,
         kp.min_count AS dp_min_count, kp.n_rare AS dp_n_rare,
         coalesce(kr.n_rows, 0)::BIGINT AS dr_rows, coalesce(kr.n_distinct, 0)::BIGINT AS dr_distinct,
         coalesce(kr.top_code, 'Aucun DR') AS dr_top_code, coalesce(kr.top_count, 0)::BIGINT AS dr_top_count,
         coalesce(ka.n_kind_stays, 0)::BIGINT AS das_stays, coalesce(ka.n_distinct, 0)::BIGINT AS das_distinct,
         coalesce(ka.top_code, 'Aucun DAS') AS das_top_code, coalesce(ka.top_count, 0)::BIGINT AS das_top_count,
         coalesce(kx.n_kind_stays, 0)::BIGINT AS act_stays, coalesce(kx.n_distinct, 0)::BIGINT AS act_distinct,
         coalesce(kx.top_code, 'Aucun Acte') AS act_top_code, coalesce(kx.top_count, 0)::BIGINT AS act_top_count,
         coalesce(kx.n_rare, 0)::BIGINT AS act_n_rare
  FROM us CROSS JOIN total
  LEFT JOIN (SELECT * FROM k WHERE kind = 'dp') kp USING (unit)
  LEFT JOIN (SELECT * FROM k WHERE kind = 'dr') kr USING (unit)
  LEFT JOIN (SELECT * FROM k WHERE kind = 'das') ka USING (unit)
  LEFT JOIN (SELECT * FROM k WHERE kind = 'act') kx USING (unit)
), summary AS (
  SELECT unit, first_start, last_end, n_stays, median_duration, activity_pct, n_sessions, session_pct,
         dp_distinct, dp_top_code, {_pct('dp_top_count', 'n_stays', 1)} AS dp_top_pct,
         {_pct('dp_n_rare', 'n_stays', 1)} AS dp_rare_pct,
         dr_rows, {_pct('dr_rows', 'n_stays', 1)} AS dr_pct, dr_distinct, dr_top_code,
         {_pct('dr_top_count', 'n_stays', 1)} AS dr_top_pct,
         das_stays, {_pct('das_stays', 'n_stays', 1)} AS das_pct, das_distinct, das_top_code,
         {_pct('das_top_count', 'n_stays', 1)} AS das_top_pct,
         act_stays, {_pct('act_stays', 'n_stays', 1)} AS act_pct, act_distinct, act_top_code,
         {_pct('act_top_count', 'n_stays', 1)} AS act_top_pct,
         duration_mean, duration_min, duration_q1, duration_q3, duration_max,
         dp_top_count, dp_min_count, dr_top_count, das_top_count, act_top_count,
         {_pct('act_n_rare', 'n_stays', 1)} AS act_rare_pct
  FROM wide
), ranked AS (
  SELECT c.unit, c.kind, c.code, c.n, c.rk::INT AS rank, {_pct('c.n', 'us.n_stays', 2)} AS pct
  FROM (SELECT *, row_number() OVER (PARTITION BY unit, kind ORDER BY n DESC, code) AS rk FROM counts) c
  JOIN us USING (unit) WHERE c.rk <= 10
), pairs AS (
  SELECT a.pmr_id, a.unit, a.code AS dp, b.code AS dr
  FROM (SELECT * FROM codes WHERE kind = 'dp') a
  LEFT JOIN (SELECT * FROM codes WHERE kind = 'dr') b ON a.pmr_id = b.pmr_id AND a.unit = b.unit
), top_pairs AS (
  SELECT x.unit, x.rk::INT AS rank, x.dp, x.dr, x.n, {_pct('x.n', 'w.dr_rows', 0)} AS pct
  FROM (
    SELECT unit, dp, dr, n, row_number() OVER (PARTITION BY unit ORDER BY n DESC, dp, dr) AS rk
    FROM (SELECT unit, dp, dr, count(*)::BIGINT AS n FROM pairs WHERE dr IS NOT NULL GROUP BY unit, dp, dr)
  ) x JOIN wide w USING (unit) WHERE x.rk <= 3
)
"""

SUMMARY_COLUMNS = (
    "unit, first_start, last_end, n_stays, median_duration, activity_pct, n_sessions, session_pct, "
    "dp_distinct, dp_top_code, dp_top_pct, dp_rare_pct, dr_rows, dr_pct, dr_distinct, dr_top_code, dr_top_pct, "
    "das_stays, das_pct, das_distinct, das_top_code, das_top_pct, act_stays, act_pct, act_distinct, "
    "act_top_code, act_top_pct"
)

_CODE_LIST = "STRUCT(rank INT, code VARCHAR, n BIGINT, pct DOUBLE)[]"
_PAIR_LIST = "STRUCT(rank INT, dp VARCHAR, dr VARCHAR, n BIGINT, pct BIGINT)[]"


def _code_list(kind: str) -> str:
    return (
        f"coalesce((SELECT list(struct_pack(rank := r.rank, code := r.code, n := r.n, pct := r.pct) ORDER BY r.rank) "
        f"FROM ranked r WHERE r.unit = summary.unit AND r.kind = '{kind}'), []::{_CODE_LIST}) AS top_{kind}"
    )


_PAIR_LIST_EXPR = (
    "coalesce((SELECT list(struct_pack(rank := t.rank, dp := t.dp, dr := t.dr, n := t.n, pct := t.pct) "
    f"ORDER BY t.rank) FROM top_pairs t WHERE t.unit = summary.unit), []::{_PAIR_LIST}) AS top_pairs"
)

READ_STAYS_SQL = BASE + "SELECT * FROM s"
READ_DIAGNOSES_SQL = BASE + "SELECT * FROM d"
READ_PROCEDURES_SQL = BASE + "SELECT * FROM p"

STAY_PARSE_REJECTS_SQL = (
    BASE
    + f"""
SELECT pmr_id::BIGINT AS pmr_id, 'pmr_startdate' AS "column", pmr_startdate AS value FROM rum_stays
WHERE {_present('pmr_startdate')} IS NOT NULL AND {_date('pmr_startdate')} IS NULL
UNION ALL
SELECT pmr_id::BIGINT, 'pmr_enddate', pmr_enddate FROM rum_stays
WHERE {_present('pmr_enddate')} IS NOT NULL AND {_date('pmr_enddate')} IS NULL
UNION ALL
SELECT pmr_id::BIGINT, 'pmr_duration', pmr_duration FROM rum_stays
WHERE {_present('pmr_duration')} IS NOT NULL AND {_decimal('pmr_duration')} IS NULL
"""
)

ORPHAN_CHILD_ROWS_SQL = """
SELECT 'diagnoses' AS source, prd_id::BIGINT AS row_id, pmsi_rum_pmr_id::BIGINT AS pmsi_rum_pmr_id
FROM rum_diagnoses x
WHERE x.pmsi_rum_pmr_id IS NULL OR NOT EXISTS (SELECT 1 FROM rum_stays s WHERE s.pmr_id = x.pmsi_rum_pmr_id)
UNION ALL
SELECT 'procedures', pra_id::BIGINT, pmsi_rum_pmr_id::BIGINT
FROM rum_procedures x
WHERE x.pmsi_rum_pmr_id IS NULL OR NOT EXISTS (SELECT 1 FROM rum_stays s WHERE s.pmr_id = x.pmsi_rum_pmr_id)
"""

NORMALIZE_UNIT_SQL = BASE + "SELECT pmr_id, coalesce(pmr_um, 'nan') AS unit FROM s"
NORMALIZE_DIAGNOSIS_TYPE_SQL = (
    BASE
    + """
SELECT prd_id, substr(prd_type, 1, 1) AS type_letter,
       CASE substr(prd_type, 1, 1) WHEN 'p' THEN 'dp' WHEN 'r' THEN 'dr' WHEN 'a' THEN 'das' END AS kind
FROM d
"""
)
PARSE_STAY_DATES_SQL = BASE + "SELECT pmr_id, pmr_startdate, pmr_enddate FROM s"
SESSION_STAYS_SQL = BASE + "SELECT pmr_id, ghm, coalesce(starts_with(ghm, '28'), false) AS is_session FROM s"
CODED_DIAGNOSES_SQL = BASE + "SELECT * FROM d WHERE prd_code IS NOT NULL"
CODED_PROCEDURES_SQL = BASE + "SELECT * FROM p WHERE pra_ccam IS NOT NULL"
DIAGNOSES_BY_KIND_SQL = BASE + "SELECT prd_id, pmsi_rum_pmr_id, kind, prd_code FROM dk"
STAYS_FROM_SQL = BASE + "SELECT * FROM s"
STAYS_UNTIL_SQL = BASE + "SELECT * FROM s"
COHORT_STAYS_SQL = BASE + "SELECT * FROM cohort"
COHORT_DIAGNOSES_SQL = (
    BASE + "SELECT * FROM d WHERE prd_code IS NOT NULL AND pmsi_rum_pmr_id IN (SELECT id FROM dp_ids)"
)
COHORT_PROCEDURES_SQL = BASE + "SELECT * FROM p WHERE pmsi_rum_pmr_id IN (SELECT id FROM dp_ids)"
PERIOD_DIAGNOSES_SQL = (
    BASE
    + "SELECT * FROM d WHERE prd_code IS NOT NULL AND pmsi_rum_pmr_id IN (SELECT id FROM dp_ids) "
    + "AND pmsi_rum_pmr_id IN (SELECT pmr_id FROM cohort)"
)
PERIOD_PROCEDURES_SQL = (
    BASE
    + "SELECT * FROM p WHERE pmsi_rum_pmr_id IN (SELECT id FROM dp_ids) "
    + "AND pmsi_rum_pmr_id IN (SELECT pmr_id FROM cohort)"
)
STAY_DIAGNOSES_SQL = (
    BASE
    + """
SELECT c.pmr_id, c.unit, x.prd_id, x.prd_type, x.prd_code FROM cohort c
LEFT JOIN (SELECT * FROM d WHERE prd_code IS NOT NULL AND pmsi_rum_pmr_id IN (SELECT pmr_id FROM cohort)) x
ON x.pmsi_rum_pmr_id = c.pmr_id
"""
)
STAY_PROCEDURES_SQL = (
    BASE
    + """
SELECT c.pmr_id, c.unit, x.pra_id, x.pra_ccam FROM cohort c
LEFT JOIN (SELECT * FROM p WHERE pmsi_rum_pmr_id IN (SELECT pmr_id FROM cohort)) x
ON x.pmsi_rum_pmr_id = c.pmr_id
"""
)
CODE_COUNTS_SQL = BASE + "SELECT unit, kind, code, n FROM counts"
DP_DR_PAIRS_SQL = BASE + "SELECT pmr_id, unit, dp, dr FROM pairs"

UNIT_DATE_SPAN_SQL = BASE + "SELECT unit, first_start, last_end FROM us"
UNIT_STAY_COUNT_SQL = BASE + "SELECT unit, n_stays FROM us"
UNIT_MEDIAN_DURATION_SQL = BASE + "SELECT unit, median_duration FROM us"
UNIT_DURATION_PROFILE_SQL = (
    BASE
    + "SELECT unit, duration_mean, duration_min, duration_q1, median_duration AS duration_median, "
    + "duration_q3, duration_max FROM us"
)
UNIT_SESSION_COUNT_SQL = BASE + "SELECT unit, n_sessions FROM us"
UNIT_SESSION_SHARE_SQL = BASE + "SELECT unit, session_pct FROM wide"
UNIT_ACTIVITY_SHARE_SQL = BASE + "SELECT unit, activity_pct FROM wide"
NEGLIGIBLE_UNITS_SQL = BASE + "SELECT count(*) FILTER (WHERE n_stays <= 15)::BIGINT AS n_negligible FROM us"

_TOTALS = f"""
totals AS (
  SELECT count(DISTINCT unit)::BIGINT AS n_units, count(*)::BIGINT AS n_stays,
         (count(*) FILTER (WHERE starts_with(ghm, '28')))::BIGINT AS n_sessions,
         min(pmr_startdate) AS first_start, max(pmr_enddate) AS last_end
  FROM cohort
)"""
COHORT_TOTALS_SQL = (
    BASE
    + f""", {_TOTALS}
SELECT n_units, n_stays, {_pct('n_stays', '100000', 1)} AS n_stays_k, n_sessions,
       {_pct('n_sessions', '100000', 1)} AS n_sessions_k, {_pct('n_sessions', 'n_stays', 1)} AS session_pct
FROM totals
"""
)
COHORT_DATE_SPAN_SQL = BASE + f", {_TOTALS} SELECT first_start, last_end FROM totals"
PERIOD_LABEL_SQL = (
    BASE
    + f", {_TOTALS} SELECT 'du ' || {_day('first_start')} || ' au ' || {_day('last_end')} AS period FROM totals"
)
OVERVIEW_SQL = (
    BASE
    + f""", {_TOTALS}
SELECT NULL::VARCHAR AS label, 'du ' || {_day('first_start')} || ' au ' || {_day('last_end')} AS period,
       first_start, last_end, n_units, n_stays, {_pct('n_stays', '100000', 1)} AS n_stays_k, n_sessions,
       {_pct('n_sessions', '100000', 1)} AS n_sessions_k, {_pct('n_sessions', 'n_stays', 1)} AS session_pct,
       (SELECT count(*) FILTER (WHERE n_stays <= 15) FROM us)::BIGINT AS n_negligible
FROM totals
"""
)

_MEASURES = (
    "dp_distinct", "dp_top_code", "dp_top_count", "dp_top_pct", "dp_min_count", "dp_rare_pct",
    "dr_rows", "dr_pct", "dr_distinct", "dr_top_code", "dr_top_count", "dr_top_pct",
    "das_stays", "das_pct", "das_distinct", "das_top_code", "das_top_count", "das_top_pct",
    "act_stays", "act_pct", "act_distinct", "act_top_code", "act_top_count", "act_top_pct", "act_rare_pct",
)

UNIT_SUMMARY_SQL = BASE + f"SELECT {SUMMARY_COLUMNS} FROM summary"

# French headings of the summary columns, in column order.
_LABELS = (
    "UM", "Début", "Fin", "Nombre de RUM", "Durée Mediane", "Part Activité", "Nombre Séances",
    "Pourcentage Séances", "Nombre DP Différents", "DP fréquent", "Fréquence Dp Fréquent", "Fréquence DP rare",
    "Nombre RUM Avec DR", "% RUM Avec DR", "Nombre DR différents", "DR Fréquent", "Fréquence DR Fréquent",
    "Nombre RUM Avec DAS", "% RUM Avec DAS", "Nombre DAS Différents", "DAS Fréquent", "Fréquence DAS Fréquent",
    "Nombre RUM Avec Actes", "% RUM Avec Acte", "Nombre ACTE Différents", "Acte Fréquent", "Fréquence Acte Fréquent",
)
LABELLED_SUMMARY_SQL = (
    BASE
    + "SELECT "
    + ", ".join(f'{c} AS "{label}"' for c, label in zip(SUMMARY_COLUMNS.split(", "), _LABELS))
    + " FROM summary"
)
SORTED_SUMMARY_SQL = (
    BASE + f"SELECT {SUMMARY_COLUMNS}, (row_number() OVER (ORDER BY unit))::INT AS position FROM summary"
)
UNIT_DETAIL_SQL = (
    BASE
    + f"""
SELECT {SUMMARY_COLUMNS}, duration_mean, duration_min, duration_q1, duration_q3, duration_max,
       dp_top_count, dp_min_count, dr_top_count, das_top_count, act_top_count, act_rare_pct,
       {_code_list('dp')}, {_code_list('dr')}, {_code_list('das')}, {_code_list('act')}, {_PAIR_LIST_EXPR}
FROM summary
"""
)

UNIT_DETAIL_FLAT_SQL = (
    BASE
    + """
SELECT unit, kind AS list, rank, code, NULL::VARCHAR AS dp, NULL::VARCHAR AS dr, n, pct FROM ranked
UNION ALL
SELECT unit, 'pairs' AS list, rank, NULL::VARCHAR AS code, dp, dr, n, pct FROM top_pairs
"""
)

_VIEWS = {
    "view_activity": "unit, first_start, last_end, n_stays, median_duration, activity_pct, n_sessions, session_pct",
    "view_dp": "unit, activity_pct, n_sessions, dp_distinct, dp_top_code, dp_top_pct, dp_rare_pct",
    "view_dr": "unit, activity_pct, n_sessions, dr_rows, dr_pct, dr_distinct, dr_top_code, dr_top_pct",
    "view_das": "unit, activity_pct, n_sessions, das_stays, das_pct, das_distinct, das_top_code, das_top_pct",
    "view_act": "unit, activity_pct, n_sessions, act_stays, act_pct, act_distinct, act_top_code, act_top_pct",
}


def _top(kind: str) -> str:
    return BASE + f"SELECT unit, rank, code, n, pct FROM ranked WHERE kind = '{kind}'"


# Stay rows with their episode and sex, typed.
_EPISODES = f""", r AS (
  SELECT pmr_id::BIGINT AS pmr_id, rss_id::BIGINT AS rss_id, {_present('pmr_um')} AS unit, {_present('pmr_sex')} AS sex,
         {_date('pmr_startdate')} AS a, {_date('pmr_enddate')} AS b, {_decimal('pmr_duration')} AS duration
  FROM rum_stays
)"""

EXPOSURE_CONTACTS_SQL = BASE + _EPISODES + """, sick AS (
  SELECT DISTINCT pmsi_rum_pmr_id AS id FROM d WHERE regexp_matches(upper(prd_code), '^[\\s\\x{00A0}]*A1[5-9]')
), present AS (
  SELECT DISTINCT pmr_id, rss_id, unit, a::DATE AS a, b::DATE AS b, pmr_id IN (SELECT id FROM sick WHERE id IS NOT NULL) AS carrier
  FROM r WHERE unit IS NOT NULL AND a::DATE <= b::DATE
), met AS (
  SELECT x.pmr_id, x.unit, x.carrier, y.pmr_id AS source, unnest(generate_series(greatest(x.a, y.a), least(x.b, y.b), INTERVAL 1 DAY))::DATE AS day
  FROM present x JOIN present y ON y.carrier AND x.unit = y.unit AND x.a <= y.b AND y.a <= x.b
    AND x.pmr_id <> y.pmr_id AND (x.rss_id = y.rss_id) IS NOT TRUE
)
SELECT pmr_id, unit, carrier, count(DISTINCT source)::BIGINT AS n_sources, min(day) AS first_contact, count(DISTINCT day)::BIGINT AS n_days
FROM met GROUP BY pmr_id, unit, carrier"""

STAY_CONFLICTS_SQL = BASE + _EPISODES + """, codes_of AS (
  SELECT pmsi_rum_pmr_id AS pmr_id, regexp_replace(upper(prd_code), '[.\\s\\x{00A0}]', '', 'g') AS code FROM dk WHERE kind = 'dp'
)
SELECT pmr_id::BIGINT AS pmr_id, 'reused_id' AS conflict FROM (SELECT DISTINCT * FROM rum_stays) GROUP BY pmr_id HAVING count(*) > 1
UNION SELECT pmr_id, 'reversed_dates' FROM r WHERE b < a
UNION SELECT pmr_id, 'duration' FROM r WHERE b >= a AND abs(duration - (b::DATE - a::DATE)) >= 1
UNION SELECT pmr_id, 'several_dp' FROM codes_of WHERE pmr_id IN (SELECT pmr_id FROM r) GROUP BY pmr_id HAVING count(DISTINCT code) > 1
UNION SELECT x.pmr_id, 'overlap' FROM r x JOIN r y ON x.rss_id = y.rss_id AND x.pmr_id <> y.pmr_id
  AND x.a::DATE < x.b::DATE AND y.a::DATE < y.b::DATE AND x.a::DATE < y.b::DATE AND y.a::DATE < x.b::DATE
UNION SELECT x.pmr_id, 'sex' FROM r x JOIN r y ON x.rss_id = y.rss_id AND x.sex <> y.sex"""


def _repairs(source: str, codes: str, column: str, valid: str) -> str:
    return f"""
SELECT '{source}' AS source, i.code, i.n, CASE WHEN i.ok THEN i.plain ELSE m.known END AS repaired, CASE WHEN i.ok THEN 0 ELSE m.edits END::INTEGER AS edits
FROM (
  SELECT code, n, plain, regexp_matches(plain, '{valid}') AS ok
  FROM (SELECT {column} AS code, count(*)::BIGINT AS n, regexp_replace(upper(split_part({column}, ' - ', 1)), '[.\\s\\x{{00A0}}]', '', 'g') AS plain
        FROM {codes} WHERE {column} IS NOT NULL AND NOT regexp_matches({column}, '{valid}') GROUP BY 1)
) i LEFT JOIN LATERAL (
  SELECT k.code AS known, levenshtein(i.plain, k.code) AS edits
  FROM (SELECT {column} AS code, count(*) AS n FROM {codes} WHERE regexp_matches({column}, '{valid}') GROUP BY 1) k
  WHERE NOT i.ok AND levenshtein(i.plain, k.code) <= 1 ORDER BY edits, k.n DESC, k.code LIMIT 1
) m ON true"""


CODE_REPAIR_SQL = BASE + _repairs("diagnoses", "d", "prd_code", "^[A-Z][0-9]{2,3}$") + "\nUNION ALL" + _repairs("procedures", "p", "pra_ccam", "^[A-Z]{4}[0-9]{3}$")

# Every closed set of codes is what some stays have in common, so intersecting sets with stays until nothing new comes up finds them all. Meant for small tables.
FREQUENT_CODE_SETS_SQL = BASE + """, stay_sets AS (
  SELECT list_sort(list(DISTINCT code)) AS stay FROM codes GROUP BY pmr_id HAVING count(DISTINCT code) > 2
), closed AS (
  WITH RECURSIVE shared AS (
    SELECT DISTINCT stay AS codes FROM stay_sets
    UNION SELECT list_sort(list_intersect(codes, stay)) FROM shared JOIN (SELECT DISTINCT stay FROM stay_sets) ON len(list_intersect(codes, stay)) > 2
  ) SELECT codes FROM shared
), all_stays AS (
  SELECT count(DISTINCT pmr_id) AS n FROM cohort
)
SELECT codes, count(*)::BIGINT AS n_stays, count(*) / any_value(all_stays.n) AS share
FROM closed JOIN stay_sets ON list_has_all(stay, codes) CROSS JOIN all_stays
GROUP BY codes HAVING count(*) >= 2 AND count(*) * 10000 >= any_value(all_stays.n)"""


def statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every job whose default result SQL can state."""
    out = {
        "read_stays": READ_STAYS_SQL,
        "read_diagnoses": READ_DIAGNOSES_SQL,
        "read_procedures": READ_PROCEDURES_SQL,
        "stay_parse_rejects": STAY_PARSE_REJECTS_SQL,
        "orphan_child_rows": ORPHAN_CHILD_ROWS_SQL,
        "normalize_unit": NORMALIZE_UNIT_SQL,
        "normalize_diagnosis_type": NORMALIZE_DIAGNOSIS_TYPE_SQL,
        "parse_stay_dates": PARSE_STAY_DATES_SQL,
        "session_stays": SESSION_STAYS_SQL,
        "coded_diagnoses": CODED_DIAGNOSES_SQL,
        "coded_procedures": CODED_PROCEDURES_SQL,
        "diagnoses_by_kind": DIAGNOSES_BY_KIND_SQL,
        "stays_from": STAYS_FROM_SQL,
        "stays_until": STAYS_UNTIL_SQL,
        "cohort_stays": COHORT_STAYS_SQL,
        "cohort_diagnoses": COHORT_DIAGNOSES_SQL,
        "cohort_procedures": COHORT_PROCEDURES_SQL,
        "period_diagnoses": PERIOD_DIAGNOSES_SQL,
        "period_procedures": PERIOD_PROCEDURES_SQL,
        "stay_diagnoses": STAY_DIAGNOSES_SQL,
        "stay_procedures": STAY_PROCEDURES_SQL,
        "code_counts": CODE_COUNTS_SQL,
        "dp_dr_pairs": DP_DR_PAIRS_SQL,
        "unit_date_span": UNIT_DATE_SPAN_SQL,
        "unit_stay_count": UNIT_STAY_COUNT_SQL,
        "unit_median_duration": UNIT_MEDIAN_DURATION_SQL,
        "unit_duration_profile": UNIT_DURATION_PROFILE_SQL,
        "unit_session_count": UNIT_SESSION_COUNT_SQL,
        "unit_session_share": UNIT_SESSION_SHARE_SQL,
        "unit_activity_share": UNIT_ACTIVITY_SHARE_SQL,
        "negligible_units": NEGLIGIBLE_UNITS_SQL,
        "cohort_totals": COHORT_TOTALS_SQL,
        "cohort_date_span": COHORT_DATE_SPAN_SQL,
        "period_label": PERIOD_LABEL_SQL,
        "top_dp": _top("dp"),
        "top_dr": _top("dr"),
        "top_das": _top("das"),
        "top_act": _top("act"),
        "top_dp_dr_pairs": BASE + "SELECT unit, rank, dp, dr, n, pct FROM top_pairs",
        "unit_summary": UNIT_SUMMARY_SQL,
        "labelled_summary": LABELLED_SUMMARY_SQL,
        "select_units": UNIT_SUMMARY_SQL,
        "selected_period_summary": UNIT_SUMMARY_SQL,
        "sorted_summary": SORTED_SUMMARY_SQL,
        "overview": OVERVIEW_SQL,
        "unit_detail": UNIT_DETAIL_SQL,
        "unit_detail_flat": UNIT_DETAIL_FLAT_SQL,
        "write_summary": UNIT_SUMMARY_SQL,
        "write_unit_reports": UNIT_DETAIL_SQL,
        "discharge_report": UNIT_SUMMARY_SQL,
        "incremental_summary": UNIT_SUMMARY_SQL,
        "exposure_contacts": EXPOSURE_CONTACTS_SQL,
        "stay_conflicts": STAY_CONFLICTS_SQL,
        "code_repair": CODE_REPAIR_SQL,
    }
    for measure in _MEASURES:
        out[measure] = BASE + f"SELECT unit, {measure} FROM summary"
    for name, columns in _VIEWS.items():
        out[name] = BASE + f"SELECT {columns} FROM summary"
    return out
