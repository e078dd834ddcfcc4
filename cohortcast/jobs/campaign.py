"""Jobs: end-to-end daily runs and the exports they publish."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT_AS_OF
from cohortcast.jobs._sql import (
    AGED,
    BUYERS,
    FIRST_COHORT,
    OFFERS1,
    OFFERS2,
    RECENT,
    ROUND1,
    ROUND2,
    SECOND_COHORT,
    SECOND_COHORT_AFTER_ENROLMENT,
    with_ctes,
)
from cohortcast.jobs._workspace import open_workspace
from cohortcast.plans.campaign import run_day, run_days, run_round1, run_round2
from cohortcast.plans.history import days_between
from cohortcast.plans.rounds import round1_recipients, round2_recipients
from cohortcast.sinks.exports import (
    audience_rows_folder,
    publish_audience_rows,
    publish_stage_lists,
    read_audience_rows,
    read_stage_lists,
    stage_list_folder,
)
from cohortcast.sources.tables import CampaignTables

AS_OF = DEFAULT_AS_OF
FIRST_DAY = dt.date(2024, 5, 31)
WEEK_START = dt.date(2024, 5, 26)

_R1 = with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1)
_R2 = with_ctes(BUYERS, AGED, SECOND_COHORT, OFFERS2, ROUND2)


def stage_audience_export_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Writes first-round recipients as one id list per stage and audience; returns them read back."""
    ws = open_workspace(spark, tables_dir, "stage-export", state_dir, seed_registry=False)
    folder = stage_list_folder(spark, ws.path("round1_lists"))
    return read_stage_lists(folder, publish_stage_lists(round1_recipients(ws.tables, as_of), folder, as_of))


STAGE_AUDIENCE_EXPORT_SQL = _R1 + "SELECT stage_day, audience, push_id FROM round1"


def export_snapshot_overwrite_job(spark: SparkSession, tables_dir: str, first_day: dt.date | str = FIRST_DAY, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Publishes yesterday's lists, then today's, and returns what is current afterwards."""
    ws = open_workspace(spark, tables_dir, "snapshot", state_dir, seed_registry=False)
    folder = stage_list_folder(spark, ws.path("round1_lists"))
    for day in (first_day, as_of):
        publish_stage_lists(round1_recipients(ws.tables, day), folder, day)
    return read_stage_lists(folder)


EXPORT_SNAPSHOT_OVERWRITE_SQL = STAGE_AUDIENCE_EXPORT_SQL


def round2_audience_export_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Writes second-round recipients' full rows, one output per audience; returns them read back."""
    ws = open_workspace(spark, tables_dir, "round2-export", state_dir, seed_registry=False)
    folder = audience_rows_folder(spark, ws.path("round2_rows"))
    path = publish_audience_rows(round2_recipients(ws.tables, as_of), folder, as_of)
    return read_audience_rows(folder, path).select(
        "push_id", "createdate", "age_days", "audience", "stage_day", "offer"
    )


ROUND2_AUDIENCE_EXPORT_SQL = _R2 + "SELECT * FROM round2"


def round1_campaign_run_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """The daily first-round job: enrol, pick recipients, publish the lists."""
    ws = open_workspace(spark, tables_dir, "round1-run", state_dir)
    return run_round1(ws.tables, ws.registry, ws.path("round1_lists"), as_of).recipients


ROUND1_CAMPAIGN_RUN_SQL = _R1 + "SELECT * FROM round1"


def round2_campaign_run_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """The second-round job: pick recipients against the registry, publish rows per audience."""
    ws = open_workspace(spark, tables_dir, "round2-run", state_dir)
    return run_round2(ws.tables, ws.registry, ws.path("round2_rows"), as_of).recipients


ROUND2_CAMPAIGN_RUN_SQL = _R2 + "SELECT * FROM round2"


def campaign_day_run_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Both rounds for one day, first round enrolling; every notification due, by round."""
    ws = open_workspace(spark, tables_dir, "day-run", state_dir)
    return run_day(ws.tables, ws.registry, ws.path("round1_lists"), ws.path("round2_rows"), as_of)


CAMPAIGN_DAY_RUN_SQL = with_ctes(
    BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1, AGED, SECOND_COHORT_AFTER_ENROLMENT, OFFERS2, ROUND2
) + "SELECT 1 AS round_no, * FROM round1 UNION ALL SELECT 2, * FROM round2"


def campaign_daily_operation_job(spark: SparkSession, tables_dir: str, first_day: dt.date | str = WEEK_START, last_day: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Both rounds on each day of a week, every run knowing only the sale lines that had arrived by then."""
    ws = open_workspace(spark, tables_dir, "daily-operation", state_dir)
    return run_days(ws.tables, ws.registry, ws.path("round1_lists"), ws.path("round2_rows"), first_day, last_day)


def _day_sql(day: dt.date) -> str:
    """What the run of one day returns; its registry holds the newcomers of all runs up to it."""
    newcomers = " UNION ALL ".join(
        f"SELECT push_id FROM client_cards WHERE CAST(createdate AS DATE) = DATE '{d}' - 1 AND push_id NOT IN "
        f"(SELECT push_id FROM arrivals WHERE loaded_at < DATE '{d}')"
        for d in days_between(WEEK_START, day)
    )
    ctes = with_ctes(RECENT, AGED, FIRST_COHORT, SECOND_COHORT_AFTER_ENROLMENT, ROUND1, ROUND2).removeprefix("WITH ")
    moved = re.sub(r"(?<=')\d{4}-\d{2}-\d{2}", lambda m: str(dt.date.fromisoformat(m[0]) - (AS_OF - day)), ctes)
    return f"""SELECT DATE '{day}' AS run_date, * FROM (
WITH enrolled AS (SELECT push_id FROM push_registry UNION ALL {newcomers}),
buyers AS (SELECT push_id FROM arrivals WHERE loaded_at < DATE '{day}'),
{moved.replace("push_registry", "enrolled")}
SELECT 1 AS round_no, * FROM round1 UNION ALL SELECT 2, * FROM round2)"""


CAMPAIGN_DAILY_OPERATION_SQL = with_ctes(OFFERS1, OFFERS2, """
arrivals AS (
  SELECT c.push_id, min(s.loaded_at) AS loaded_at FROM client_cards c
  JOIN receipts r ON c.card_number = r.card_number JOIN online_sales s ON r.id_check = s.id_check GROUP BY c.push_id
)""") + " UNION ALL ".join(map(_day_sql, days_between(WEEK_START, AS_OF)))


def export_manifest_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """First-round export groups with their sizes."""
    recipients = round1_recipients(CampaignTables.load(spark, tables_dir), as_of)
    return recipients.groupBy("stage_day", "audience").agg(
        F.count(F.lit(1)).alias("recipients"), F.count_distinct("push_id").alias("distinct_ids")
    )


EXPORT_MANIFEST_SQL = _R1 + """
SELECT stage_day, audience, count(*) AS recipients, count(DISTINCT push_id) AS distinct_ids
FROM round1 GROUP BY stage_day, audience
"""
