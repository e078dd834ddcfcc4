"""Jobs: backfilling missed first-round days and rebuilding the registry from history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortcast.jobs._sql import AUDIENCE, BUYERS, MILESTONE, OFFERS1, with_ctes
from cohortcast.jobs._workspace import open_workspace
from cohortcast.plans.history import backfill_round1, rebuilt_registry, write_rebuilt_registry

BACKFILL_START = dt.date(2024, 5, 25)
BACKFILL_END = dt.date(2024, 6, 1)
REBUILD_START = dt.date(2023, 12, 20)
REBUILD_END = dt.date(2024, 6, 1)


def campaign_backfill_job(spark: SparkSession, tables_dir: str, start: dt.date | str = BACKFILL_START, end: dt.date | str = BACKFILL_END, state_dir: str | None = None) -> DataFrame:
    """Replays round 1 for 2024-05-25 .. 2024-06-01, carrying the registry day to day."""
    ws = open_workspace(spark, tables_dir, "backfill", state_dir)
    return backfill_round1(ws.tables, ws.registry, ws.path("backfill_results"), start, end)


_BACKFILL_DAYS = f"""
days AS (
  SELECT CAST(range AS DATE) AS run_date
  FROM range(DATE '{BACKFILL_START}', DATE '{BACKFILL_END}' + 1, INTERVAL 1 DAY)
)"""

CAMPAIGN_BACKFILL_SQL = with_ctes(BUYERS, OFFERS1, _BACKFILL_DAYS) + f""",
nb AS (
  SELECT DISTINCT push_id, createdate FROM client_cards
  WHERE createdate IS NOT NULL AND push_id NOT IN (SELECT push_id FROM buyers)
),
aged AS (
  SELECT d.run_date, nb.push_id, nb.createdate,
         CAST(d.run_date - CAST(nb.createdate AS DATE) AS INTEGER) AS age_days
  FROM days d JOIN nb ON nb.createdate > CAST(d.run_date - 61 AS TIMESTAMP)
),
enrolled AS (
  SELECT d.run_date, r.push_id FROM days d CROSS JOIN push_registry r
  UNION ALL
  SELECT d.run_date, nb.push_id FROM days d JOIN nb
    ON CAST(nb.createdate AS DATE) BETWEEN DATE '{BACKFILL_START}' - 1 AND d.run_date - 1
),
coh AS (
  SELECT a.*, {AUDIENCE} AS audience FROM aged a
  WHERE age_days <> 0
    AND EXISTS (SELECT 1 FROM enrolled e WHERE e.run_date = a.run_date AND e.push_id = a.push_id)
)
SELECT c.run_date, c.push_id, c.createdate, c.age_days, c.audience, c.stage_day, o.offer
FROM (SELECT *, {MILESTONE} AS stage_day FROM coh) c
JOIN offers1 o ON o.audience = c.audience AND o.stage_day = c.stage_day
WHERE o.offer IS NOT NULL
"""


def registry_rebuild_from_history_job(spark: SparkSession, tables_dir: str, start: dt.date | str = REBUILD_START, end: dt.date | str = REBUILD_END, state_dir: str | None = None) -> DataFrame:
    """Rebuilds the registry from scratch over 2023-12-20 .. 2024-06-01 into a new table."""
    ws = open_workspace(spark, tables_dir, "rebuild", state_dir, seed_registry=False)
    path = write_rebuilt_registry(
        rebuilt_registry(ws.tables, start, end), ws.path("rebuilt_registry")
    )
    return spark.read.parquet(path)


REGISTRY_REBUILD_FROM_HISTORY_SQL = with_ctes(BUYERS) + f"""
SELECT push_id, CAST(min(CAST(createdate AS DATE)) + 1 AS DATE) AS enrolled_on
FROM client_cards
WHERE CAST(createdate AS DATE) BETWEEN DATE '{REBUILD_START}' - 1 AND DATE '{REBUILD_END}' - 1
  AND push_id NOT IN (SELECT push_id FROM buyers) AND push_id IS NOT NULL
GROUP BY push_id
"""
