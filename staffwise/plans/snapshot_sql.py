"""Plain SQL statements of the extract jobs, for checking the Spark jobs against.

Each constant is one self-contained statement over the tables ``provider_extracts``
(and the curated rows it derives), written in portable SQL with regular expressions,
so an independent engine can evaluate the same rules. Tests run them and compare.
"""

from __future__ import annotations

# Whole-field texts that mean "missing", besides the empty field.
_TOKENS = (
    "'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
# White space removed from both ends of names and states.
_WS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = rf"\A{_WS}+|{_WS}+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^(?i)[+-]?(inf|infinity)$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"
_NAMED = r"(?i)_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*[_-]?([0-9]{4})"
_NUMBERED = r"_(20[0-9]{2})[_-]?(0[1-9]|1[0-2])"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ('', {_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '{_STRIP}', '', 'g')"


def _measure(c: str) -> str:
    s = _strip(_nt(c))
    return (
        f"CASE WHEN regexp_matches({s}, '{_DECIMAL}') OR regexp_matches({s}, '{_INFINITY}') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _pad(c: str) -> str:
    return (
        f"CASE WHEN length({c}) >= 6 THEN {c} "
        f"WHEN left({c}, 1) IN ('+', '-') THEN left({c}, 1) || lpad(substr({c}, 2), 5, '0') "
        f"ELSE lpad({c}, 6, '0') END"
    )


def _timestamp(c: str) -> str:
    s = _strip(_nt(c))
    iso = (
        f"TRY_CAST(regexp_extract({s}, '{_ISO}', 1) || '-' || regexp_extract({s}, '{_ISO}', 2) || '-' "
        f"|| regexp_extract({s}, '{_ISO}', 3) || ' ' || coalesce(nullif(regexp_extract({s}, '{_ISO}', 4), ''), '00') "
        f"|| ':' || coalesce(nullif(regexp_extract({s}, '{_ISO}', 5), ''), '00') || ':' "
        f"|| coalesce(nullif(regexp_extract({s}, '{_ISO}', 6), ''), '00') AS TIMESTAMP)"
    )
    us = (
        f"TRY_CAST(regexp_extract({s}, '{_US}', 3) || '-' || lpad(regexp_extract({s}, '{_US}', 1), 2, '0') || '-' "
        f"|| lpad(regexp_extract({s}, '{_US}', 2), 2, '0') AS DATE)::TIMESTAMP"
    )
    compact = (
        f"TRY_CAST(regexp_extract({s}, '{_COMPACT}', 1) || '-' || regexp_extract({s}, '{_COMPACT}', 2) || '-' "
        f"|| regexp_extract({s}, '{_COMPACT}', 3) AS DATE)::TIMESTAMP"
    )
    return (
        f"CASE WHEN regexp_matches({s}, '{_ISO}') THEN {iso} "
        f"WHEN regexp_matches({s}, '{_US}') THEN {us} "
        f"WHEN regexp_matches({s}, '{_COMPACT}') THEN {compact} END"
    )


_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _name_month(c: str) -> str:
    named = (
        f"regexp_extract({c}, '{_NAMED}', 2) || '-' || "
        f"lpad(CAST(list_position({_MONTHS}, lower(regexp_extract({c}, '{_NAMED}', 1))) AS VARCHAR), 2, '0')"
    )
    numbered = f"regexp_extract({c}, '{_NUMBERED}', 1) || '-' || regexp_extract({c}, '{_NUMBERED}', 2)"
    return (
        f"CASE WHEN regexp_matches({c}, '{_NAMED}') THEN {named} "
        f"WHEN regexp_matches({c}, '{_NUMBERED}') THEN {numbered} ELSE 'ALL' END"
    )


_PARSED = f"""
parsed AS (
  SELECT source_file, line_no,
    {_pad(f"regexp_replace({_nt('ccn')}, '\\.0$', '')")} AS PROVNUM,
    {_strip(_nt('provider_name'))} AS PROVNAME,
    {_strip(f"upper({_nt('provider_state')})")} AS STATE,
    {_timestamp('processing_date')} AS PROCESSING_DATE,
    {_measure('reported_rn_hprd')} AS RN_HPRD,
    {_measure('reported_lpn_hprd')} AS LPN_HPRD,
    {_measure('reported_cna_hprd')} AS CNA_HPRD,
    {_measure('casemix_rn_hprd')} AS RN_HPRD_ADJ,
    {_measure('casemix_lpn_hprd')} AS LPN_HPRD_ADJ,
    {_measure('casemix_cna_hprd')} AS CNA_HPRD_ADJ,
    {_nt('provider_city')} AS provider_city,
    {_nt('ownership_type')} AS ownership_type,
    {_nt('certified_beds')} AS certified_beds,
    {_nt('avg_residents_per_day')} AS avg_residents_per_day,
    {_nt('overall_rating')} AS overall_rating,
    {_nt('staffing_note')} AS staffing_note
  FROM provider_extracts
),
dated AS (
  SELECT *, strftime(PROCESSING_DATE, '%Y-%m') AS date_month,
    bool_or(PROCESSING_DATE IS NOT NULL) OVER (PARTITION BY source_file) AS file_has_dates,
    {_name_month('source_file')} AS name_month
  FROM parsed
),
curated AS (
  SELECT source_file, line_no, PROVNUM, PROVNAME, STATE, PROCESSING_DATE,
    CASE WHEN file_has_dates THEN date_month WHEN name_month <> 'ALL' THEN name_month ELSE '2024-10' END AS month,
    RN_HPRD, LPN_HPRD, CNA_HPRD, RN_HPRD_ADJ, LPN_HPRD_ADJ, CNA_HPRD_ADJ,
    RN_HPRD + LPN_HPRD + CNA_HPRD AS TOTAL_HPRD_REPORTED,
    RN_HPRD_ADJ + LPN_HPRD_ADJ + CNA_HPRD_ADJ AS TOTAL_HPRD_ADJ,
    CASE WHEN RN_HPRD IS NOT NULL OR LPN_HPRD IS NOT NULL OR CNA_HPRD IS NOT NULL
      THEN RN_HPRD + LPN_HPRD + CNA_HPRD ELSE RN_HPRD_ADJ + LPN_HPRD_ADJ + CNA_HPRD_ADJ END AS TOTAL_HPRD,
    provider_city, ownership_type, certified_beds, avg_residents_per_day, overall_rating, staffing_note
  FROM dated
)"""

_BASE = (
    _PARSED
    + """,
base AS (
  SELECT source_file, line_no,
    coalesce(PROVNUM, CAST(row_number() OVER (ORDER BY source_file, line_no) AS VARCHAR)) AS PROVNUM,
    coalesce(PROVNAME, 'UNKNOWN') AS PROVNAME, coalesce(STATE, 'UNK') AS STATE, coalesce(month, 'ALL') AS month,
    coalesce(TOTAL_HPRD, 0.0) AS TOTAL_HPRD, coalesce(RN_HPRD, 0.0) AS RN_HPRD,
    coalesce(LPN_HPRD, 0.0) AS LPN_HPRD, coalesce(CNA_HPRD, 0.0) AS CNA_HPRD
  FROM curated
),
hours AS (
  SELECT PROVNUM, PROVNAME, STATE, month, avg(TOTAL_HPRD) AS total_hours FROM base GROUP BY ALL
),
top10 AS (
  SELECT PROVNUM, PROVNAME, STATE, avg(TOTAL_HPRD) AS avg_total_hprd FROM base GROUP BY ALL
  ORDER BY avg_total_hprd DESC, PROVNUM, PROVNAME, STATE LIMIT 10
)"""
)

CLEAN_PROVIDER_KEYS_SQL = "WITH" + _PARSED + "\nSELECT source_file, line_no, PROVNUM, PROVNAME, STATE FROM parsed"

PARSE_PROCESSING_MONTH_SQL = (
    "WITH" + _PARSED + "\nSELECT source_file, line_no, PROCESSING_DATE, strftime(PROCESSING_DATE, '%Y-%m') AS date_month "
    "FROM parsed"
)

MONTH_FROM_FILENAME_SQL = (
    f"SELECT source_file, {_name_month('source_file')} AS month FROM (SELECT DISTINCT source_file FROM provider_extracts)"
)

RESOLVE_MONTH_SQL = "WITH" + _PARSED + "\nSELECT source_file, line_no, month FROM curated"

COERCE_MEASURES_SQL = (
    "WITH" + _PARSED + "\nSELECT source_file, line_no, RN_HPRD, LPN_HPRD, CNA_HPRD, RN_HPRD_ADJ, LPN_HPRD_ADJ, "
    "CNA_HPRD_ADJ FROM parsed"
)

HPRD_TOTALS_SQL = (
    "WITH" + _PARSED + "\nSELECT source_file, line_no, TOTAL_HPRD_REPORTED, TOTAL_HPRD_ADJ, TOTAL_HPRD FROM curated"
)

CURATED_SNAPSHOT_SQL = "WITH" + _PARSED + "\nSELECT * FROM curated"

STAFFING_BY_RATING_SQL = (
    "WITH" + _PARSED + "\nSELECT STATE, overall_rating, count(DISTINCT PROVNUM) AS providers, count(*) AS rows,"
    " avg(TOTAL_HPRD) AS avg_total_hprd FROM curated GROUP BY ALL"
)

INCREMENTAL_CURATED_SQL = (
    "WITH" + _PARSED + "\nSELECT source_file, line_no, PROVNUM, PROVNAME, STATE, PROCESSING_DATE, month,"
    " TOTAL_HPRD_REPORTED, TOTAL_HPRD_ADJ, TOTAL_HPRD FROM curated"
)

FILLED_PROVIDER_ID_SQL = "WITH" + _BASE + "\nSELECT source_file, line_no, PROVNUM FROM base"

BASE_ROWS_SQL = "WITH" + _BASE + "\nSELECT * FROM base"

CURATED_PREVIEW_SQL = (
    "WITH" + _PARSED + "\nSELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS INTEGER) AS rank, "
    "PROVNUM, PROVNAME, STATE, month, RN_HPRD, LPN_HPRD, CNA_HPRD, TOTAL_HPRD FROM curated "
    "ORDER BY source_file, line_no LIMIT 5"
)

HOURS_BY_ORG_SQL = "WITH" + _BASE + "\nSELECT * FROM hours"

ROLE_MIX_SQL = (
    "WITH" + _BASE + "\nSELECT PROVNUM, PROVNAME, STATE, month, avg(RN_HPRD) AS rn_hprd, avg(LPN_HPRD) AS lpn_hprd, "
    "avg(CNA_HPRD) AS cna_hprd, avg(TOTAL_HPRD) AS total_hprd FROM base GROUP BY ALL"
)

NURSE_PATIENT_RATIO_MART_SQL = (
    "WITH" + _BASE + "\nSELECT PROVNUM, PROVNAME, STATE, month, total_hours AS nurse_hours, "
    "CAST(NULL AS DOUBLE) AS census, CAST(NULL AS DOUBLE) AS nurse_hours_per_patient FROM hours"
)

OVERTIME_PCT_MART_SQL = (
    "WITH" + _BASE + "\nSELECT PROVNUM, PROVNAME, STATE, month, 0.0::DOUBLE AS overtime_hours, "
    "CAST(NULL AS DOUBLE) AS base_hours, CAST(NULL AS DOUBLE) AS overtime_pct FROM base"
)

TOP_STAFFING_SQL = (
    "WITH" + _BASE + "\nSELECT CAST(row_number() OVER (ORDER BY avg_total_hprd DESC, PROVNUM, PROVNAME, STATE) AS INTEGER) "
    "AS rank, PROVNUM, PROVNAME, STATE, avg_total_hprd FROM top10"
)

TOP_OVERTIME_MART_SQL = (
    "WITH" + _BASE + "\nSELECT PROVNUM, PROVNAME, STATE, CAST(NULL AS DOUBLE) AS avg_overtime_pct, avg_total_hprd "
    "FROM top10"
)

STATE_OPTIONS_SQL = (
    "WITH" + _BASE + "\nSELECT CAST(row_number() OVER (ORDER BY g, state) AS INTEGER) AS position, state FROM ("
    "SELECT 0 AS g, 'ALL' AS state UNION ALL SELECT DISTINCT 1, STATE FROM hours WHERE STATE IS NOT NULL)"
)

FACILITIES_IN_VIEW_SQL = "WITH" + _BASE + "\nSELECT 'ALL' AS view_state, count(DISTINCT PROVNUM) AS facilities FROM hours"

AVG_HPRD_IN_VIEW_SQL = (
    "WITH" + _BASE + "\nSELECT 'ALL' AS view_state, coalesce(avg(total_hours), 0.0) AS avg_hprd FROM hours"
)

STATES_IN_VIEW_SQL = (
    "WITH" + _BASE + "\nSELECT 'ALL' AS view_state, count(DISTINCT STATE) AS states_in_view FROM hours"
)

MONTHLY_TREND_SQL = (
    "WITH" + _BASE + "\nSELECT month, avg(total_hours) AS avg_hprd FROM hours "
    "WHERE month IS NOT NULL AND upper(month) <> 'ALL' GROUP BY month ORDER BY month"
)

STATE_MONTHLY_TRENDS_SQL = (
    "WITH" + _BASE + "\nSELECT 'ALL' AS view_state, month, avg(total_hours) AS avg_hprd FROM hours "
    "WHERE month IS NOT NULL AND upper(month) <> 'ALL' GROUP BY month "
    "UNION ALL SELECT STATE, month, avg(total_hours) FROM hours "
    "WHERE STATE IS NOT NULL AND month IS NOT NULL AND upper(month) <> 'ALL' GROUP BY STATE, month"
)

LEADERBOARD_RECOMPUTED_SQL = (
    "WITH" + _BASE + "\nSELECT CAST(row_number() OVER (ORDER BY HPRD DESC, PROVNUM, PROVNAME, STATE) AS INTEGER) AS rank, "
    "PROVNAME, STATE, HPRD FROM (SELECT PROVNUM, PROVNAME, STATE, avg(total_hours) AS HPRD FROM hours GROUP BY ALL) "
    "ORDER BY rank LIMIT 10"
)

STATE_LEADERBOARDS_SQL = (
    "WITH" + _BASE + ",\nper_org AS (SELECT PROVNUM, PROVNAME, STATE, avg(total_hours) AS HPRD FROM hours GROUP BY ALL),\n"
    "tagged AS (SELECT 'ALL' AS view_state, * FROM per_org UNION ALL "
    "SELECT STATE, * FROM per_org WHERE STATE IS NOT NULL)\n"
    "SELECT view_state, rank, PROVNUM, PROVNAME, STATE, HPRD FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY view_state ORDER BY HPRD DESC, PROVNUM, PROVNAME, STATE) AS INTEGER) "
    "AS rank FROM tagged) WHERE rank <= 10"
)

LEADERBOARD_FROM_TOP_SQL = (
    "WITH" + _BASE + "\nSELECT CAST(row_number() OVER (ORDER BY avg_total_hprd DESC, PROVNUM, PROVNAME, STATE) AS INTEGER) "
    "AS rank, PROVNAME, STATE, avg_total_hprd AS HPRD FROM top10"
)

PROVIDER_DIMENSION_HISTORY_SQL = (
    "WITH" + _PARSED + """,
rows_ AS (
  SELECT PROVNUM, month, coalesce(PROVNAME, 'UNKNOWN') AS PROVNAME, coalesce(STATE, 'UNK') AS STATE FROM curated
  WHERE PROVNUM IS NOT NULL AND month IS NOT NULL AND upper(month) <> 'ALL'
),
counted AS (SELECT PROVNUM, month, PROVNAME, STATE, count(*) AS n FROM rows_ GROUP BY ALL),
picked AS (
  SELECT PROVNUM, month, PROVNAME, STATE FROM (
    SELECT *, row_number() OVER (PARTITION BY PROVNUM, month ORDER BY n DESC, PROVNAME, STATE) AS r FROM counted
  ) WHERE r = 1
),
flagged AS (
  SELECT *, CASE WHEN lag(PROVNAME) OVER w IS NULL OR lag(PROVNAME) OVER w <> PROVNAME OR lag(STATE) OVER w <> STATE
    THEN 1 ELSE 0 END AS s FROM picked WINDOW w AS (PARTITION BY PROVNUM ORDER BY month)
),
versioned AS (SELECT *, sum(s) OVER (PARTITION BY PROVNUM ORDER BY month) AS v FROM flagged),
versions AS (
  SELECT PROVNUM, v, PROVNAME, STATE, min(month) AS valid_from, max(month) AS valid_to, count(*) AS months
  FROM versioned GROUP BY ALL
)
SELECT PROVNUM, valid_from, valid_to, PROVNAME, STATE, months, v = max(v) OVER (PARTITION BY PROVNUM) AS is_current
FROM versions"""
)

PROFILE_PROVIDER_EXTRACTS_SQL = f"""
WITH t AS (
  SELECT source_file, {', '.join(_nt(c) + ' AS ' + c for c in (
      'ccn', 'provider_name', 'provider_state', 'processing_date', 'reported_rn_hprd', 'reported_lpn_hprd',
      'reported_cna_hprd', 'casemix_rn_hprd', 'casemix_lpn_hprd', 'casemix_cna_hprd', 'provider_city',
      'ownership_type', 'certified_beds', 'avg_residents_per_day', 'overall_rating', 'staffing_note'))}
  FROM provider_extracts
),
g AS (
  SELECT source_file, count(*) AS copies,
    any_value((ccn IS NULL)::INT + (provider_name IS NULL)::INT + (provider_state IS NULL)::INT
      + (processing_date IS NULL)::INT + (reported_rn_hprd IS NULL)::INT + (reported_lpn_hprd IS NULL)::INT
      + (reported_cna_hprd IS NULL)::INT + (casemix_rn_hprd IS NULL)::INT + (casemix_lpn_hprd IS NULL)::INT
      + (casemix_cna_hprd IS NULL)::INT + (provider_city IS NULL)::INT + (ownership_type IS NULL)::INT
      + (certified_beds IS NULL)::INT + (avg_residents_per_day IS NULL)::INT + (overall_rating IS NULL)::INT
      + (staffing_note IS NULL)::INT) AS missing
  FROM t GROUP BY source_file, ccn, provider_name, provider_state, processing_date, reported_rn_hprd,
    reported_lpn_hprd, reported_cna_hprd, casemix_rn_hprd, casemix_lpn_hprd, casemix_cna_hprd, provider_city,
    ownership_type, certified_beds, avg_residents_per_day, overall_rating, staffing_note
)
SELECT source_file, sum(copies)::BIGINT AS rows, 16::BIGINT AS cols, sum(missing * copies)::BIGINT AS missing_cells,
  sum(copies - 1)::BIGINT AS dup_rows
FROM g GROUP BY source_file
"""

APPROX_HPRD_QUANTILES_SQL = (
    "WITH" + _BASE + "\nSELECT STATE, count(*) AS rows, quantile_disc(total_hours, 0.5) AS median_hprd, "
    "quantile_disc(total_hours, 0.9) AS p90_hprd FROM hours GROUP BY STATE"
)

QUERY_SQL = {
    "clean_provider_keys": CLEAN_PROVIDER_KEYS_SQL,
    "parse_processing_month": PARSE_PROCESSING_MONTH_SQL,
    "month_from_filename": MONTH_FROM_FILENAME_SQL,
    "resolve_month": RESOLVE_MONTH_SQL,
    "coerce_measures": COERCE_MEASURES_SQL,
    "hprd_totals": HPRD_TOTALS_SQL,
    "curate_provider_snapshot": CURATED_SNAPSHOT_SQL,
    "incremental_curate_by_file": INCREMENTAL_CURATED_SQL,
    "staffing_by_rating": STAFFING_BY_RATING_SQL,
    "fill_null_provider_id": FILLED_PROVIDER_ID_SQL,
    "base_fill": BASE_ROWS_SQL,
    "curated_preview": CURATED_PREVIEW_SQL,
    "hours_by_org": HOURS_BY_ORG_SQL,
    "role_mix": ROLE_MIX_SQL,
    "nurse_patient_ratio_mart": NURSE_PATIENT_RATIO_MART_SQL,
    "overtime_pct_mart": OVERTIME_PCT_MART_SQL,
    "top_staffing": TOP_STAFFING_SQL,
    "top_overtime_mart": TOP_OVERTIME_MART_SQL,
    "state_options": STATE_OPTIONS_SQL,
    "kpi_facilities": FACILITIES_IN_VIEW_SQL,
    "kpi_avg_hprd": AVG_HPRD_IN_VIEW_SQL,
    "kpi_states_in_view": STATES_IN_VIEW_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "state_monthly_trends": STATE_MONTHLY_TRENDS_SQL,
    "leaderboard_recomputed": LEADERBOARD_RECOMPUTED_SQL,
    "leaderboard_from_top": LEADERBOARD_FROM_TOP_SQL,
    "state_leaderboards": STATE_LEADERBOARDS_SQL,
    "provider_dimension_history": PROVIDER_DIMENSION_HISTORY_SQL,
}
