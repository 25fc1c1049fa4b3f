"""Plain SQL statements of the jobs on submission quality, for checking the Spark jobs against."""

from __future__ import annotations

from staffwise.plans.daily_sql import CURRENT_DAYS, HOURS

_QUARTER = "year({0})::VARCHAR || 'Q' || quarter({0})::VARCHAR"
_HOUR_COLUMNS = (
    "hrs_rn_emp", "hrs_rn_ctr", "hrs_rn_admin", "hrs_lpn_emp", "hrs_lpn_ctr", "hrs_lpn_admin", "hrs_cna_emp", "hrs_cna_ctr",
)
_GOOD_HOURS = " AND ".join(f"coalesce(isfinite({c}) AND {c} >= 0, false)" for c in _HOUR_COLUMNS)

VALIDATE_DAILY_STAFFING_SQL = f"""
WITH checked AS (
  SELECT cy_qtr, {{
    'quarter': cy_qtr = {_QUARTER.format('workdate')},
    'state': regexp_full_match(upper(trim(state, ' \t\n\r')), '[A-Z][A-Z]'),
    'census': mdscensus >= 1,
    'hours': {_GOOD_HOURS},
    'submitted': submitted_at >= workdate::TIMESTAMP
  }} AS kept FROM daily_staffing
)
""" + "\nUNION ALL ".join(
    f"SELECT cy_qtr, '{rule}' AS rule, count(*) AS rows, count(*) FILTER (NOT coalesce(kept['{rule}'], false)) AS failed_rows "
    "FROM checked GROUP BY cy_qtr"
    for rule in ("quarter", "state", "census", "hours", "submitted")
)

RESTATED_QUARTERS_SQL = (
    "WITH"
    + CURRENT_DAYS
    + f""",
first_days AS (
  SELECT provnum, workdate, {HOURS} AS hours, coalesce(mdscensus, 0) AS census FROM daily_staffing
  QUALIFY row_number() OVER (PARTITION BY provnum, workdate ORDER BY submitted_at, mdscensus DESC NULLS LAST,
    {', '.join(f'{c} DESC NULLS LAST' for c in _HOUR_COLUMNS)}) = 1
),
times AS (SELECT provnum, workdate, count(DISTINCT submitted_at) AS times FROM daily_staffing GROUP BY ALL),
sums AS (
  SELECT provnum, {_QUARTER.format('workdate')} AS quarter, count(*) FILTER (times > 1) AS restated_days,
    sum(f.hours) AS first_hours, sum({HOURS}) AS current_hours,
    sum(f.census) AS first_census, sum(coalesce(mdscensus, 0)) AS current_census
  FROM current_days JOIN first_days f USING (provnum, workdate) JOIN times USING (provnum, workdate) GROUP BY ALL
)
SELECT provnum, quarter, restated_days, first_hours, current_hours,
  first_hours / nullif(first_census, 0) AS first_hprd, current_hours / nullif(current_census, 0) AS current_hprd
FROM sums WHERE restated_days > 0"""
)

QUARTER_REPORTING_GAPS_SQL = f"""
WITH spans AS (SELECT provnum, min(workdate) AS a, max(workdate) AS b FROM daily_staffing GROUP BY provnum),
expected AS (SELECT provnum, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS workdate FROM spans),
days AS (
  SELECT provnum, workdate, {_QUARTER.format('workdate')} AS quarter, r.provnum IS NULL AS missing
  FROM expected e LEFT JOIN (SELECT DISTINCT provnum, workdate FROM daily_staffing) r USING (provnum, workdate)
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY provnum, quarter ORDER BY workdate)
    - row_number() OVER (PARTITION BY provnum, quarter, missing ORDER BY workdate) AS run FROM days
),
lengths AS (SELECT provnum, quarter, missing, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT provnum, quarter, sum(n)::BIGINT AS expected_days, coalesce(sum(n) FILTER (NOT missing), 0)::BIGINT AS reported_days,
  coalesce(sum(n) FILTER (missing), 0)::BIGINT AS missing_days, coalesce(max(n) FILTER (missing), 0) AS longest_gap
FROM lengths GROUP BY provnum, quarter"""

SUBMISSION_ARRIVAL_CURVE_SQL = f"""
WITH days AS (SELECT provnum, workdate, min(submitted_at)::DATE AS arrival FROM daily_staffing GROUP BY ALL),
late AS (
  SELECT {_QUARTER.format('workdate')} AS quarter,
    date_diff('day', (date_trunc('quarter', workdate) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE, arrival)::INTEGER AS days_after_end
  FROM days
)
SELECT DISTINCT quarter, days_after_end, count(*) OVER (PARTITION BY quarter, days_after_end) AS arrived,
  count(*) OVER (PARTITION BY quarter ORDER BY days_after_end) AS arrived_so_far,
  count(*) OVER (PARTITION BY quarter ORDER BY days_after_end) / count(*) OVER (PARTITION BY quarter) AS share_so_far
FROM late"""

INCOMPLETE_QUARTER_ALERTS_SQL = f"""
WITH days AS (SELECT provnum, workdate, submitted_at::DATE AS received, date_trunc('quarter', workdate) AS start FROM daily_staffing),
watched AS (
  SELECT provnum, workdate, received, start FROM days
  UNION ALL SELECT provnum, NULL, received, start + INTERVAL 3 MONTH FROM days
),
in_time AS (
  SELECT *, (start + INTERVAL 3 MONTH - INTERVAL 1 DAY + INTERVAL 45 DAY)::DATE AS due_date,
    date_diff('day', start, start + INTERVAL 3 MONTH) AS quarter_days FROM watched WHERE received <= due_date
)
SELECT provnum, {_QUARTER.format('start')} AS quarter, due_date, count(DISTINCT workdate) AS received_days,
  quarter_days - count(DISTINCT workdate) AS missing_days
FROM in_time WHERE due_date < (SELECT max(submitted_at)::DATE FROM daily_staffing)
GROUP BY provnum, start, due_date, quarter_days HAVING count(DISTINCT workdate) < quarter_days"""

QUERY_SQL = {
    "incomplete_quarter_alerts": INCOMPLETE_QUARTER_ALERTS_SQL,
}
