"""Jobs: the enrolment registry, read, grown and audited."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT_AS_OF, ROUND1
from cohortcast.functions.dates import calendar_age
from cohortcast.jobs._sql import BUYERS, CALENDAR_AGE, RECENT, with_ctes
from cohortcast.jobs._workspace import open_workspace
from cohortcast.operators.buyers import distinct_buyers, exclude_buyers
from cohortcast.operators.windows import aged_window
from cohortcast.operators.cohorts import candidates_from_tables, newcomer_ids, newcomer_rows, registry_filter
from cohortcast.plans.campaign import enrol_newcomers
from cohortcast.sources.tables import CampaignTables, read_table

AS_OF = DEFAULT_AS_OF

_NEWCOMERS = f"""
newcomers AS (
  SELECT push_id FROM recent WHERE CAST(createdate AS DATE) = DATE '{AS_OF}' - 1
)"""


def registry_read_job(spark: SparkSession, tables_dir: str, missing_ok: bool = True, state_dir: str | None = None) -> DataFrame:
    """The stored registry as a typed id list, repeats kept."""
    ws = open_workspace(spark, tables_dir, "registry-read", state_dir)
    return ws.registry.read(missing_ok=missing_ok)


REGISTRY_READ_SQL = "SELECT CAST(push_id AS BIGINT) AS push_id FROM push_registry"


def registry_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per enrolled id."""
    return read_table(spark, tables_dir, "push_registry").select("push_id").dropDuplicates(["push_id"])


REGISTRY_DEDUP_SQL = "SELECT DISTINCT push_id FROM push_registry"


def registry_union_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Stored registry rows plus one row per newcomer registration, nothing deduplicated."""
    t = CampaignTables.load(spark, tables_dir)
    rows = newcomer_rows(candidates_from_tables(t, ROUND1, as_of), as_of)
    return t.push_registry.select("push_id").unionByName(rows)


REGISTRY_UNION_SQL = with_ctes(BUYERS, RECENT, _NEWCOMERS) + (
    "SELECT push_id FROM push_registry UNION ALL SELECT push_id FROM newcomers"
)


def registry_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration rows of enrolled ids, client repeats kept."""
    t = CampaignTables.load(spark, tables_dir)
    return registry_filter(t.client_cards, t.push_registry)


REGISTRY_MEMBERS_SQL = "SELECT * FROM client_cards WHERE push_id IN (SELECT push_id FROM push_registry)"


def newcomer_ids_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """The ids to enrol today: candidates registered yesterday."""
    t = CampaignTables.load(spark, tables_dir)
    return newcomer_ids(candidates_from_tables(t, ROUND1, as_of), as_of)


NEWCOMER_IDS_SQL = with_ctes(BUYERS, RECENT, _NEWCOMERS) + "SELECT DISTINCT push_id FROM newcomers"


def missed_enrolment_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Candidates lost for good: older than a day and never enrolled."""
    t = CampaignTables.load(spark, tables_dir)
    c = candidates_from_tables(t, ROUND1, as_of).where(calendar_age("createdate", as_of) >= 2)
    return (
        c.join(t.push_registry.select("push_id"), "push_id", "left_anti")
        .groupBy("push_id")
        .agg(F.min("createdate").alias("first_createdate"))
        .select("push_id", "first_createdate", calendar_age("first_createdate", as_of).alias("age_days"))
    )


MISSED_ENROLMENT_SQL = with_ctes(BUYERS, RECENT) + f"""
SELECT push_id, first_createdate, CAST(DATE '{AS_OF}' - CAST(first_createdate AS DATE) AS INTEGER) AS age_days
FROM (SELECT push_id, min(createdate) AS first_createdate FROM recent
      WHERE {CALENDAR_AGE} >= 2 AND push_id NOT IN (SELECT push_id FROM push_registry)
      GROUP BY push_id)
"""


def registry_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled ids that no registration row explains, with their registry row count."""
    t = CampaignTables.load(spark, tables_dir)
    return (
        t.push_registry.select("push_id")
        .join(t.client_cards.select("push_id"), "push_id", "left_anti")
        .groupBy("push_id")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


REGISTRY_ORPHANS_SQL = """
SELECT push_id, count(*) AS entries FROM push_registry
WHERE push_id NOT IN (SELECT push_id FROM client_cards WHERE push_id IS NOT NULL)
GROUP BY push_id
"""


def registry_append_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Appends today's new ids to the registry and returns exactly those."""
    ws = open_workspace(spark, tables_dir, "registry-append", state_dir)
    _, written = enrol_newcomers(ws.tables, ws.registry, as_of)
    return written


REGISTRY_APPEND_SQL = with_ctes(BUYERS, RECENT, _NEWCOMERS) + (
    "SELECT DISTINCT push_id FROM newcomers WHERE push_id NOT IN (SELECT push_id FROM push_registry)"
)


def registry_enrolment_run_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Enrols today's newcomers, idempotently, and returns the registry afterwards (distinct ids)."""
    ws = open_workspace(spark, tables_dir, "registry-enrolment", state_dir)
    enrol_newcomers(ws.tables, ws.registry, as_of)
    return ws.registry.read(missing_ok=False).distinct()


REGISTRY_ENROLMENT_RUN_SQL = with_ctes(BUYERS, RECENT, _NEWCOMERS) + (
    "SELECT push_id FROM push_registry UNION SELECT push_id FROM newcomers"
)


def registry_coverage_by_day_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per registration day of the last 120 days: non-buying clients and how many are enrolled.

    A day with low coverage is a day whose enrolment run did not happen; its
    clients never enter the first-round chain.
    """
    t = CampaignTables.load(spark, tables_dir)
    regs = aged_window(t.client_cards.select("push_id", "createdate"), as_of, 0, 120)
    pairs = exclude_buyers(
        regs.select("push_id", F.to_date("createdate").alias("reg_date")).distinct(),
        distinct_buyers(t.client_cards, t.receipts, t.online_sales),
    )
    enrolled = t.push_registry.select("push_id").where(F.col("push_id").isNotNull()).distinct()
    return (
        pairs.join(enrolled.withColumn("_enrolled", F.lit(1)), "push_id", "left")
        .groupBy("reg_date")
        .agg(F.count(F.lit(1)).alias("non_buyers"), F.count("_enrolled").alias("enrolled"))
        .withColumn("coverage", F.col("enrolled") / F.col("non_buyers"))
    )


REGISTRY_COVERAGE_BY_DAY_SQL = with_ctes(BUYERS) + f"""
SELECT reg_date, count(*) AS non_buyers,
       count(*) FILTER (WHERE push_id IN (SELECT push_id FROM push_registry)) AS enrolled,
       count(*) FILTER (WHERE push_id IN (SELECT push_id FROM push_registry)) / count(*) AS coverage
FROM (SELECT DISTINCT push_id, CAST(createdate AS DATE) AS reg_date FROM client_cards
      WHERE createdate > TIMESTAMP '{AS_OF - dt.timedelta(days=120)} 00:00:00'
        AND createdate < TIMESTAMP '{AS_OF} 00:00:00'
        AND push_id NOT IN (SELECT push_id FROM buyers))
GROUP BY reg_date
"""


def registry_enrolment_history_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """After today's enrolment run, the day each registry id was enrolled (NULL if before the store)."""
    ws = open_workspace(spark, tables_dir, "registry-history", state_dir)
    enrol_newcomers(ws.tables, ws.registry, as_of)
    return ws.registry.enrolment_days()


REGISTRY_ENROLMENT_HISTORY_SQL = with_ctes(BUYERS, RECENT, _NEWCOMERS) + f"""
SELECT push_id, CAST(NULL AS DATE) AS enrolled_on FROM push_registry WHERE push_id IS NOT NULL
GROUP BY push_id
UNION ALL
SELECT DISTINCT push_id, DATE '{AS_OF}' FROM newcomers
WHERE push_id NOT IN (SELECT push_id FROM push_registry WHERE push_id IS NOT NULL)
"""
