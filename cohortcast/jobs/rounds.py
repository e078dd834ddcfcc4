"""Jobs: the recipients of each round and the steps leading to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT_AS_OF, ROUND1, ROUND2
from cohortcast.jobs._sql import (
    AGED,
    BUYERS,
    FIRST_COHORT,
    OFFERS1,
    OFFERS2,
    PERIOD,
    RECENT,
    ROUND1 as ROUND1_CTE,
    ROUND2 as ROUND2_CTE,
    SECOND_COHORT,
    with_ctes,
)
from cohortcast.operators.cohorts import (
    candidates_from_tables,
    cohort,
    drop_same_day,
    with_age,
)
from cohortcast.plans.rounds import (
    first_round_lookup,
    round1_recipients,
    round1_recipients_by_period,
    round2_recipients,
)
from cohortcast.sources.tables import CampaignTables

AS_OF = DEFAULT_AS_OF


def recent_non_buyers_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """First-round candidates: registered within 61 days, never bought online."""
    return candidates_from_tables(CampaignTables.load(spark, tables_dir), ROUND1, as_of)


RECENT_NON_BUYERS_SQL = with_ctes(BUYERS, RECENT) + "SELECT push_id, createdate FROM recent"


def aged_non_buyers_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Second-round candidates: registered 60 to 120 days ago, never bought online."""
    return candidates_from_tables(CampaignTables.load(spark, tables_dir), ROUND2, as_of)


AGED_NON_BUYERS_SQL = with_ctes(BUYERS, AGED) + "SELECT push_id, createdate FROM aged"


def drop_same_day_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """First-round candidates aged in calendar days, without those registered today."""
    t = CampaignTables.load(spark, tables_dir)
    return drop_same_day(with_age(candidates_from_tables(t, ROUND1, as_of), ROUND1, as_of))


DROP_SAME_DAY_SQL = with_ctes(BUYERS, RECENT) + (
    "SELECT push_id, createdate, age_days FROM "
    f"(SELECT push_id, createdate, CAST(DATE '{AS_OF}' - CAST(createdate AS DATE) AS INTEGER)"
    " AS age_days FROM recent) WHERE age_days <> 0"
)


def first_cohort_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Aged, enrolled and bucketed first-round candidates, before any offer."""
    t = CampaignTables.load(spark, tables_dir)
    return cohort(candidates_from_tables(t, ROUND1, as_of), t.push_registry, ROUND1, as_of)


FIRST_COHORT_SQL = with_ctes(BUYERS, RECENT, FIRST_COHORT) + "SELECT * FROM first_cohort"


def second_cohort_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Aged and bucketed second-round candidates already in the registry."""
    t = CampaignTables.load(spark, tables_dir)
    return cohort(candidates_from_tables(t, ROUND2, as_of), t.push_registry, ROUND2, as_of)


SECOND_COHORT_SQL = with_ctes(BUYERS, AGED, SECOND_COHORT) + "SELECT * FROM second_cohort"


def round1_recipients_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Who gets which first-round offer on the run day (nothing is written)."""
    return round1_recipients(CampaignTables.load(spark, tables_dir), as_of)


ROUND1_RECIPIENTS_SQL = (
    with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1_CTE) + "SELECT * FROM round1"
)


def round2_recipients_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Who gets which second-round offer on the run day (nothing is written)."""
    return round2_recipients(CampaignTables.load(spark, tables_dir), as_of)


ROUND2_RECIPIENTS_SQL = (
    with_ctes(BUYERS, AGED, SECOND_COHORT, OFFERS2, ROUND2_CTE) + "SELECT * FROM round2"
)


def round1_recipients_by_period_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """First-round recipients under the period rule (next milestone at or above the age)."""
    return round1_recipients_by_period(CampaignTables.load(spark, tables_dir), as_of)


ROUND1_RECIPIENTS_BY_PERIOD_SQL = with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1) + f"""
SELECT f.push_id, f.createdate, f.age_days, f.audience, f.stage_day, o.offer
FROM (SELECT *, {PERIOD} AS stage_day FROM first_cohort) f
JOIN offers1 o ON o.audience = f.audience AND o.stage_day = f.stage_day
WHERE o.offer IS NOT NULL
"""


def offer_lookup_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every enrolled first-round candidate with stage and offer, NULL where none applies."""
    return first_round_lookup(CampaignTables.load(spark, tables_dir), as_of)


OFFER_LOOKUP_SQL = with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1) + """
SELECT f.push_id, f.createdate, f.age_days, f.audience, f.stage_day, o.offer
FROM (SELECT *, CASE WHEN age_days = 1 OR (age_days BETWEEN 3 AND 60 AND age_days % 3 = 0)
                     THEN age_days END AS stage_day FROM first_cohort) f
LEFT JOIN offers1 o ON o.audience = f.audience AND o.stage_day = f.stage_day
"""


def audience_slice_job(spark: SparkSession, tables_dir: str, n: int = 1, as_of: dt.date | str = AS_OF) -> DataFrame:
    """One audience's first-round recipients, as for a single-audience send."""
    return round1_recipients(CampaignTables.load(spark, tables_dir), as_of).where(
        F.col("audience") == n
    )


AUDIENCE_SLICE_SQL = (
    with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1_CTE)
    + "SELECT * FROM round1 WHERE audience = 1"
)

