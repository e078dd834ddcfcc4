"""Shared DuckDB fragments for the SQL statements kept beside each job.

Each `<NAME>_SQL` constant states what the job `<name>_job` returns for the
default run day, in plain SQL over the input tables registered as views. Tests
run it with DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

import datetime as dt

from cohortcast.config import DEFAULT_AS_OF, MISSING_MARKERS, OFFER_SHEET, STAGE_DAYS

AS_OF = f"DATE '{DEFAULT_AS_OF.isoformat()}'"


def midnight(days: int) -> str:
    return f"TIMESTAMP '{(DEFAULT_AS_OF - dt.timedelta(days=days)).isoformat()} 00:00:00'"


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


MARKERS = _quoted(MISSING_MARKERS)
STAGE_LABELS = _quoted(f"{d} день" for d in STAGE_DAYS)
SHEET = "'" + OFFER_SHEET + "'"

AUDIENCE = "CAST(((push_id % 5) + 5) % 5 + 1 AS INTEGER)"
CALENDAR_AGE = f"CAST({AS_OF} - CAST(createdate AS DATE) AS INTEGER)"
ELAPSED_AGE = (
    f"CAST(floor(epoch(CAST({AS_OF} AS TIMESTAMP) - createdate) / 86400.0) AS INTEGER)"
)
MILESTONE = (
    "CASE WHEN age_days = 1 OR (age_days BETWEEN 3 AND 60 AND age_days % 3 = 0) "
    "THEN age_days END"
)
STRETCHED = (
    "CASE WHEN age_days BETWEEN 6 AND 120 AND age_days % 6 = 0 "
    "THEN CAST(age_days / 2 AS INTEGER) END"
)
PERIOD = (
    "CASE WHEN age_days = 1 THEN 1 "
    "WHEN age_days BETWEEN 2 AND 60 THEN CAST(ceil(age_days / 3.0) * 3 AS INTEGER) END"
)

BUYERS = """
buyers AS (
  SELECT DISTINCT c.push_id
  FROM client_cards c
  JOIN receipts r ON c.card_number = r.card_number
  JOIN online_sales s ON r.id_check = s.id_check
)"""

BUYER_CHECKS = """
bc AS (
  SELECT c.push_id, c.createdate, r.id_check
  FROM client_cards c
  JOIN receipts r ON c.card_number = r.card_number
  JOIN online_sales s ON r.id_check = s.id_check
)"""

RECENT = f"""
recent AS (
  SELECT DISTINCT push_id, createdate FROM client_cards
  WHERE createdate > {midnight(61)}
    AND push_id NOT IN (SELECT push_id FROM buyers)
)"""

AGED = f"""
aged AS (
  SELECT DISTINCT push_id, createdate FROM client_cards
  WHERE createdate > {midnight(120)} AND createdate < {midnight(60)}
    AND push_id NOT IN (SELECT push_id FROM buyers)
)"""

FIRST_COHORT = f"""
first_aged AS (
  SELECT push_id, createdate, {CALENDAR_AGE} AS age_days FROM recent
),
first_enrolled AS (
  SELECT push_id FROM push_registry
  UNION ALL SELECT push_id FROM first_aged WHERE age_days = 1
),
first_cohort AS (
  SELECT push_id, createdate, age_days, {AUDIENCE} AS audience FROM first_aged
  WHERE age_days <> 0 AND push_id IN (SELECT push_id FROM first_enrolled)
)"""

SECOND_COHORT = f"""
second_cohort AS (
  SELECT push_id, createdate, {ELAPSED_AGE} AS age_days, {AUDIENCE} AS audience FROM aged
  WHERE push_id IN (SELECT push_id FROM push_registry)
)"""

# Round 2 of a day run sees the registry after round 1 enrolled its newcomers.
SECOND_COHORT_AFTER_ENROLMENT = SECOND_COHORT.replace(
    "WHERE push_id IN (SELECT push_id FROM push_registry)",
    "WHERE push_id IN (SELECT push_id FROM first_enrolled)",
)


def offers_cte(name: str, header_row: int) -> str:
    return f"""
{name}_stage_cols AS (
  SELECT col_no, CAST(regexp_extract(value, '^([0-9]+) день$', 1) AS INTEGER) AS stage_day
  FROM offer_grid
  WHERE sheet = {SHEET} AND row_no = {header_row} AND value IN ({STAGE_LABELS})
),
{name}_cells AS (
  SELECT CAST(row_no - {header_row} AS INTEGER) AS audience, col_no, value FROM offer_grid
  WHERE sheet = {SHEET} AND row_no BETWEEN {header_row + 1} AND {header_row + 5}
),
{name} AS (
  SELECT a.audience, s.stage_day,
         CASE WHEN c.value IN ({MARKERS}) THEN NULL ELSE c.value END AS offer
  FROM (SELECT range AS audience FROM range(1, 6)) a
  CROSS JOIN (SELECT unnest([{", ".join(str(d) for d in STAGE_DAYS)}]) AS stage_day) s
  LEFT JOIN {name}_stage_cols sc ON sc.stage_day = s.stage_day
  LEFT JOIN {name}_cells c ON c.col_no = sc.col_no AND c.audience = a.audience
)"""


OFFERS1 = offers_cte("offers1", 3)
OFFERS2 = offers_cte("offers2", 14)

ROUND1 = f"""
round1 AS (
  SELECT f.push_id, f.createdate, f.age_days, f.audience, f.stage_day, o.offer
  FROM (SELECT *, {MILESTONE} AS stage_day FROM first_cohort) f
  JOIN offers1 o ON o.audience = f.audience AND o.stage_day = f.stage_day
  WHERE o.offer IS NOT NULL
)"""

ROUND2 = f"""
round2 AS (
  SELECT f.push_id, f.createdate, f.age_days, f.audience, f.stage_day, o.offer
  FROM (SELECT *, {STRETCHED} AS stage_day FROM second_cohort) f
  JOIN offers2 o ON o.audience = f.audience AND o.stage_day = f.stage_day
  WHERE o.offer IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
