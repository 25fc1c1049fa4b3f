"""Plain SQL statements of the daily staffing jobs, for checking the Spark jobs against.

Each constant is one self-contained statement over ``daily_staffing`` (and, for the
reconciliation, ``provider_extracts``); tests run them with another engine and compare.
"""

from __future__ import annotations

from staffwise.plans.snapshot_sql import _PARSED, _STRIP

HOURS = (
    "coalesce(hrs_rn_emp, 0) + coalesce(hrs_rn_ctr, 0) + coalesce(hrs_rn_admin, 0) + coalesce(hrs_lpn_emp, 0) "
    "+ coalesce(hrs_lpn_ctr, 0) + coalesce(hrs_lpn_admin, 0) + coalesce(hrs_cna_emp, 0) + coalesce(hrs_cna_ctr, 0)"
)
_CONTRACT = "coalesce(hrs_rn_ctr, 0) + coalesce(hrs_lpn_ctr, 0) + coalesce(hrs_cna_ctr, 0)"

CURRENT_DAYS = """
current_days AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY provnum, workdate ORDER BY submitted_at DESC NULLS LAST,
      mdscensus DESC NULLS LAST, hrs_rn_emp DESC NULLS LAST, hrs_rn_ctr DESC NULLS LAST,
      hrs_rn_admin DESC NULLS LAST, hrs_lpn_emp DESC NULLS LAST, hrs_lpn_ctr DESC NULLS LAST,
      hrs_lpn_admin DESC NULLS LAST, hrs_cna_emp DESC NULLS LAST, hrs_cna_ctr DESC NULLS LAST,
      provname DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, county_name DESC NULLS LAST,
      county_fips DESC NULLS LAST, cy_qtr DESC NULLS LAST) AS r
    FROM daily_staffing
  ) WHERE r = 1
)"""

_MONTHLY = (
    CURRENT_DAYS
    + f""",
monthly AS (
  SELECT provnum AS PROVNUM, provname AS PROVNAME, state AS STATE, strftime(workdate, '%Y-%m') AS month,
    sum({HOURS}) AS total_hours, sum({_CONTRACT}) AS overtime_hours,
    CAST(sum(coalesce(mdscensus, 0)) AS DOUBLE) AS census
  FROM current_days GROUP BY ALL
)"""
)

_BY_ROLE = (
    CURRENT_DAYS
    + """,
by_role AS (
  SELECT provnum, strftime(workdate, '%Y-%m') AS month, CAST(sum(coalesce(mdscensus, 0)) AS BIGINT) AS census_days,
    sum(coalesce(hrs_rn_emp, 0) + coalesce(hrs_rn_ctr, 0) + coalesce(hrs_rn_admin, 0))
      / nullif(sum(coalesce(mdscensus, 0)), 0) AS rn_hprd,
    sum(coalesce(hrs_lpn_emp, 0) + coalesce(hrs_lpn_ctr, 0) + coalesce(hrs_lpn_admin, 0))
      / nullif(sum(coalesce(mdscensus, 0)), 0) AS lpn_hprd,
    sum(coalesce(hrs_cna_emp, 0) + coalesce(hrs_cna_ctr, 0)) / nullif(sum(coalesce(mdscensus, 0)), 0) AS cna_hprd,
    sum("""
    + HOURS
    + """) / nullif(sum(coalesce(mdscensus, 0)), 0) AS total_hprd
  FROM current_days GROUP BY ALL
)"""
)

CURRENT_PROVIDER_DAYS_SQL = "WITH" + CURRENT_DAYS + "\nSELECT * FROM current_days"

TOTAL_NURSE_HOURS_SQL = "WITH" + _MONTHLY + "\nSELECT PROVNUM, PROVNAME, STATE, month, total_hours FROM monthly"

CONTRACT_OVERTIME_PCT_SQL = (
    "WITH" + _MONTHLY + "\nSELECT PROVNUM, PROVNAME, STATE, month, overtime_hours, total_hours AS base_hours, "
    "overtime_hours / nullif(total_hours, 0) AS overtime_pct FROM monthly"
)

DAILY_NURSE_HOURS_PER_PATIENT_SQL = (
    "WITH" + _MONTHLY + "\nSELECT PROVNUM, PROVNAME, STATE, month, total_hours AS nurse_hours, census, "
    "total_hours / nullif(census, 0) AS nurse_hours_per_patient FROM monthly"
)

TOP_OVERTIME_FACILITIES_SQL = (
    "WITH" + _MONTHLY + ",\nper_org AS (SELECT PROVNUM, PROVNAME, STATE, avg(overtime_hours / nullif(total_hours, 0)) "
    "AS avg_overtime_pct FROM monthly GROUP BY ALL)\n"
    "SELECT CAST(row_number() OVER (ORDER BY avg_overtime_pct DESC NULLS LAST, PROVNUM NULLS FIRST, "
    "PROVNAME NULLS FIRST, STATE NULLS FIRST) AS INTEGER) AS rank, PROVNUM, PROVNAME, STATE, avg_overtime_pct "
    "FROM per_org ORDER BY rank LIMIT 10"
)

DAILY_HPRD_BY_ROLE_SQL = "WITH" + _BY_ROLE + "\nSELECT * FROM by_role"

STATE_MONTHLY_NURSE_HOURS_SQL = (
    "WITH"
    + CURRENT_DAYS
    + f""",
s AS (
  SELECT regexp_replace(upper(state), '{_STRIP}', '', 'g') AS STATE, strftime(workdate, '%Y-%m') AS month,
    provnum, """
    + HOURS
    + """ AS h, coalesce(mdscensus, 0) AS c FROM current_days
)
SELECT STATE, month, count(DISTINCT provnum) AS facilities, sum(h) AS total_hours,
  CAST(sum(c) AS BIGINT) AS census_days, sum(h) / nullif(sum(c), 0) AS hprd
FROM s GROUP BY STATE, month"""
)

HPRD_RECONCILIATION_SQL = (
    "WITH"
    + _PARSED
    + ",\n"
    + _BY_ROLE
    + """,
reported AS (
  SELECT PROVNUM, month, avg(TOTAL_HPRD) AS reported_hprd FROM curated
  WHERE PROVNUM IS NOT NULL AND TOTAL_HPRD IS NOT NULL AND month IS NOT NULL AND month <> 'ALL' GROUP BY ALL
)
SELECT r.PROVNUM, r.month, reported_hprd, total_hprd AS daily_hprd, reported_hprd - total_hprd AS difference
FROM reported r JOIN by_role d ON d.provnum = r.PROVNUM AND d.month = r.month WHERE d.total_hprd IS NOT NULL"""
)

PROFILE_DAILY_STAFFING_SQL = """
WITH g AS (
  SELECT cy_qtr, count(*) AS copies,
    any_value((provnum IS NULL)::INT + (provname IS NULL)::INT + (city IS NULL)::INT + (state IS NULL)::INT
      + (county_name IS NULL)::INT + (county_fips IS NULL)::INT + (cy_qtr IS NULL)::INT + (workdate IS NULL)::INT
      + (mdscensus IS NULL)::INT + (hrs_rn_emp IS NULL)::INT + (hrs_rn_ctr IS NULL)::INT
      + (hrs_rn_admin IS NULL)::INT + (hrs_lpn_emp IS NULL)::INT + (hrs_lpn_ctr IS NULL)::INT
      + (hrs_lpn_admin IS NULL)::INT + (hrs_cna_emp IS NULL)::INT + (hrs_cna_ctr IS NULL)::INT
      + (submitted_at IS NULL)::INT) AS missing
  FROM daily_staffing
  GROUP BY cy_qtr, provnum, provname, city, state, county_name, county_fips, workdate, mdscensus, hrs_rn_emp,
    hrs_rn_ctr, hrs_rn_admin, hrs_lpn_emp, hrs_lpn_ctr, hrs_lpn_admin, hrs_cna_emp, hrs_cna_ctr, submitted_at
),
c AS (
  SELECT cy_qtr, count(*) FILTER (WHERE n > 1) AS corrected_days FROM (
    SELECT cy_qtr, provnum, workdate, count(DISTINCT submitted_at) AS n FROM daily_staffing GROUP BY ALL
  ) GROUP BY cy_qtr
)
SELECT g.cy_qtr, sum(copies)::BIGINT AS rows, sum(missing * copies)::BIGINT AS missing_cells,
  sum(copies - 1)::BIGINT AS dup_rows, coalesce(any_value(c.corrected_days), 0)::BIGINT AS corrected_days
FROM g LEFT JOIN c ON g.cy_qtr = c.cy_qtr GROUP BY g.cy_qtr
"""

WEEKEND_STAFFING_GAP_SQL = (
    "WITH"
    + CURRENT_DAYS
    + f""",
flagged AS (
  SELECT provnum AS PROVNUM, provname AS PROVNAME, state AS STATE, strftime(workdate, '%Y-%m') AS month,
    dayofweek(workdate) IN (0, 6) AS weekend, {HOURS} AS hours, CAST(coalesce(mdscensus, 0) AS DOUBLE) AS census
  FROM current_days
),
sums AS (
  SELECT PROVNUM, PROVNAME, STATE, month,
    count(*) FILTER (WHERE NOT weekend) AS weekday_days, count(*) FILTER (WHERE weekend) AS weekend_days,
    sum(hours) FILTER (WHERE NOT weekend) / nullif(sum(census) FILTER (WHERE NOT weekend), 0) AS weekday_hprd,
    sum(hours) FILTER (WHERE weekend) / nullif(sum(census) FILTER (WHERE weekend), 0) AS weekend_hprd
  FROM flagged GROUP BY ALL
)
SELECT *, weekday_hprd - weekend_hprd AS weekend_gap FROM sums"""
)

CONTRACT_SHARE_BY_STATE_SQL = (
    "WITH"
    + CURRENT_DAYS
    + f""",
s AS (
  SELECT regexp_replace(upper(state), '{_STRIP}', '', 'g') AS STATE, strftime(workdate, '%Y-%m') AS month,
    provnum, {HOURS} AS h, {_CONTRACT} AS k FROM current_days
)
SELECT STATE, month, count(DISTINCT provnum) AS facilities, sum(h) AS total_hours, sum(k) AS contract_hours,
  sum(k) / nullif(sum(h), 0) AS contract_share
FROM s GROUP BY STATE, month"""
)

LOW_STAFFING_DAYS_SQL = (
    "WITH"
    + CURRENT_DAYS
    + f""",
levels AS (
  SELECT provnum AS PROVNUM, provname AS PROVNAME, state AS STATE, strftime(workdate, '%Y-%m') AS month,
    ({HOURS}) / nullif(coalesce(mdscensus, 0), 0) AS level
  FROM current_days
),
sums AS (
  SELECT PROVNUM, PROVNAME, STATE, month, count(level) AS days_with_census,
    count(*) FILTER (WHERE level IS NULL) AS days_without_census,
    count(*) FILTER (WHERE level < 3.48) AS days_below_floor
  FROM levels GROUP BY ALL
)
SELECT *, days_below_floor / nullif(days_with_census, 0) AS share_below_floor FROM sums"""
)

PROVIDER_MONTH_OUTLIERS_SQL = (
    "WITH"
    + CURRENT_DAYS
    + f""",
levels AS (
  SELECT regexp_replace(upper(state), '{_STRIP}', '', 'g') AS STATE, strftime(workdate, '%Y-%m') AS month, provnum,
    CAST(sum(coalesce(mdscensus, 0)) AS BIGINT) AS census_days,
    sum({HOURS}) / nullif(sum(coalesce(mdscensus, 0)), 0) AS hprd
  FROM current_days GROUP BY ALL
),
centred AS (
  SELECT *, median(hprd) OVER (PARTITION BY STATE, month) AS state_median_hprd FROM levels WHERE hprd IS NOT NULL
),
scaled AS (
  SELECT *, median(abs(hprd - state_median_hprd)) OVER (PARTITION BY STATE, month) AS state_mad FROM centred
),
scored AS (
  SELECT *, 0.6745 * (hprd - state_median_hprd) / nullif(state_mad, 0) AS robust_z FROM scaled
)
SELECT STATE, month, provnum, census_days, hprd, state_median_hprd, state_mad, robust_z
FROM scored WHERE abs(robust_z) > 3.5"""
)

QUERY_SQL = {
    "stream_daily_staffing": CURRENT_PROVIDER_DAYS_SQL,
    "stream_daily_nurse_hours": TOTAL_NURSE_HOURS_SQL,
}
