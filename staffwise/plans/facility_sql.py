"""Plain SQL statements of the jobs that follow facilities over time, for checking the Spark jobs against."""

from __future__ import annotations

from staffwise.plans.daily_sql import _CONTRACT, CURRENT_DAYS, HOURS
from staffwise.plans.snapshot_sql import _PARSED, _STRIP

_NEWEST_FIRST = CURRENT_DAYS[CURRENT_DAYS.index("submitted_at DESC") : CURRENT_DAYS.index(") AS r")]

MART_CHANGES_SQL = f"""
WITH newest AS (
  SELECT *, submitted_at::DATE AS batch_date FROM daily_staffing
  QUALIFY row_number() OVER (PARTITION BY provnum, workdate, submitted_at::DATE ORDER BY {_NEWEST_FIRST}) = 1
),
steps AS (SELECT *, lead(batch_date) OVER (PARTITION BY provnum, workdate ORDER BY batch_date) AS replaced_on FROM newest),
moves AS (
  SELECT batch_date AS on_date, 1 AS sign, * FROM steps
  UNION ALL SELECT replaced_on, -1, * FROM steps WHERE replaced_on IS NOT NULL
)
SELECT on_date AS batch_date, provnum AS PROVNUM, provname AS PROVNAME, state AS STATE, strftime(workdate, '%Y-%m') AS month,
  count(*) FILTER (sign = 1) AS gained_days, count(*) FILTER (sign = -1) AS lost_days,
  round(sum(sign * ({HOURS})), 6) AS hours_change, round(sum(sign * ({_CONTRACT})), 6) AS contract_hours_change,
  sum(sign * coalesce(mdscensus, 0))::BIGINT AS census_change
FROM moves GROUP BY ALL"""

FACILITY_IDENTITIES_SQL = (
    "WITH RECURSIVE"
    + _PARSED
    + f""",
cleaned AS (
  SELECT regexp_replace(PROVNUM, '{_STRIP}', '', 'g') AS number, nullif(month, 'ALL') AS month, STATE AS state,
    lower(regexp_replace(provider_city, '{_STRIP}', '', 'g')) AS city, lower(regexp_replace(PROVNAME, '{_STRIP}', '', 'g')) AS name
  FROM curated
),
used AS (SELECT DISTINCT * FROM cleaned WHERE number <> ''),
named AS (SELECT DISTINCT number, state, city, name FROM used WHERE state <> '' AND city <> '' AND name <> ''),
near AS (
  SELECT DISTINCT a.number AS a, b.number AS b FROM named a JOIN named b USING (state, city)
  WHERE a.number <> b.number AND levenshtein(a.name, b.name) <= 2
),
matches AS (
  SELECT a, b FROM near WHERE NOT EXISTS (SELECT 1 FROM used x JOIN used y USING (month) WHERE x.number = a AND y.number = b)
),
reached AS (
  SELECT DISTINCT number AS a, number AS b FROM used
  UNION SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a
),
facility AS (SELECT a AS PROVNUM, min(b) AS facility_id FROM reached GROUP BY a)
SELECT PROVNUM, facility_id, count(*) OVER (PARTITION BY facility_id) AS numbers FROM facility"""
)

FACILITIES_BY_SPAN_SQL = (
    "WITH"
    + CURRENT_DAYS
    + f""",
reported AS (
  SELECT DISTINCT regexp_replace(upper(state), '{_STRIP}', '', 'g') AS STATE, strftime(workdate, '%Y-%m') AS month, provnum FROM current_days
),
months AS (SELECT DISTINCT STATE, month FROM reported)
SELECT a.STATE, a.month AS from_month, b.month AS to_month, count(DISTINCT provnum) AS facilities
FROM months a JOIN months b ON a.STATE = b.STATE AND a.month <= b.month
JOIN reported r ON r.STATE = a.STATE AND r.month BETWEEN a.month AND b.month GROUP BY ALL"""
)

QUERY_SQL = {
    "refresh_marts_from_changes": MART_CHANGES_SQL,
    "link_facility_identities": FACILITY_IDENTITIES_SQL,
}
