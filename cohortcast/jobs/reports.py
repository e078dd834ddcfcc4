"""Jobs: run reports, estimates and samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT_AS_OF, ROUNDS
from cohortcast.jobs._sql import (
    AGED,
    BUYERS,
    CALENDAR_AGE,
    FIRST_COHORT,
    MILESTONE,
    OFFERS1,
    OFFERS2,
    RECENT,
    ROUND1,
    ROUND2,
    SECOND_COHORT,
    SECOND_COHORT_AFTER_ENROLMENT,
    STRETCHED,
    midnight,
    with_ctes,
)
from cohortcast.operators.buyers import online_cards
from cohortcast.operators.cohorts import candidates_from_tables, cohort
from cohortcast.operators.estimates import approx_distinct, approx_quantiles, hash_sample
from cohortcast.plans import reports as R
from cohortcast.plans.rounds import round1_recipients
from cohortcast.sources.tables import CampaignTables

AS_OF = DEFAULT_AS_OF


def campaign_funnel_counts_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per round, rows surviving each step from window to final recipients."""
    return R.funnel_counts(CampaignTables.load(spark, tables_dir), as_of)


CAMPAIGN_FUNNEL_COUNTS_SQL = with_ctes(
    BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1, AGED, SECOND_COHORT, OFFERS2, ROUND2
) + f"""
SELECT 1 AS round_no,
  (SELECT count(*) FROM client_cards WHERE createdate > {midnight(61)}) AS in_window,
  (SELECT count(*) FROM recent) AS candidates,
  (SELECT count(*) FROM recent WHERE {CALENDAR_AGE} <> 0) AS aged,
  (SELECT count(*) FROM first_cohort) AS enrolled,
  (SELECT count(*) FROM first_cohort WHERE ({MILESTONE}) IS NOT NULL) AS at_stage,
  (SELECT count(*) FROM round1) AS recipients
UNION ALL
SELECT 2,
  (SELECT count(*) FROM client_cards WHERE createdate > {midnight(120)} AND createdate < {midnight(60)}),
  (SELECT count(*) FROM aged),
  (SELECT count(*) FROM aged),
  (SELECT count(*) FROM second_cohort),
  (SELECT count(*) FROM second_cohort WHERE ({STRETCHED}) IS NOT NULL),
  (SELECT count(*) FROM round2)
"""


def audience_balance_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Sizes of the five test audiences within each round's enrolled cohort."""
    return R.audience_balance(CampaignTables.load(spark, tables_dir), as_of)


_MEMBERS = """
members AS (
  SELECT 1 AS round_no, audience, count(DISTINCT push_id) AS members FROM first_cohort GROUP BY audience
  UNION ALL
  SELECT 2, audience, count(DISTINCT push_id) FROM second_cohort GROUP BY audience
)"""

AUDIENCE_BALANCE_SQL = with_ctes(BUYERS, RECENT, FIRST_COHORT, AGED, SECOND_COHORT, _MEMBERS) + """
SELECT round_no, audience, members,
       members / sum(members) OVER (PARTITION BY round_no) AS share
FROM members
"""


def offer_coverage_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every offer cell of both rounds with the number of today's recipients it reaches."""
    return R.offer_coverage(CampaignTables.load(spark, tables_dir), as_of)


OFFER_COVERAGE_SQL = with_ctes(
    BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1, AGED, SECOND_COHORT, OFFERS2, ROUND2
) + """
SELECT 1 AS round_no, o.audience, o.stage_day, o.offer,
       (SELECT count(*) FROM round1 r WHERE r.audience = o.audience AND r.stage_day = o.stage_day) AS recipients
FROM offers1 o
UNION ALL
SELECT 2, o.audience, o.stage_day, o.offer,
       (SELECT count(*) FROM round2 r WHERE r.audience = o.audience AND r.stage_day = o.stage_day)
FROM offers2 o
"""


def round_overlap_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Ids notified by both rounds on the same day."""
    return R.round_overlap(R.day_recipients(CampaignTables.load(spark, tables_dir), as_of))


ROUND_OVERLAP_SQL = with_ctes(
    BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1, AGED, SECOND_COHORT_AFTER_ENROLMENT, OFFERS2, ROUND2
) + """
SELECT a.push_id, a.stage_round1, b.stage_round2
FROM (SELECT push_id, min(stage_day) AS stage_round1 FROM round1 GROUP BY push_id) a
JOIN (SELECT push_id, min(stage_day) AS stage_round2 FROM round2 GROUP BY push_id) b USING (push_id)
"""


def cohort_buyer_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration day, clients registered and how many of them have bought online."""
    return R.cohort_buyer_share(CampaignTables.load(spark, tables_dir))


COHORT_BUYER_SHARE_SQL = with_ctes(BUYERS) + """
SELECT reg_date, count(*) AS clients, count(b.push_id) AS buyers, count(b.push_id) / count(*) AS buyer_share
FROM (SELECT push_id, CAST(min(createdate) AS DATE) AS reg_date FROM client_cards
      WHERE createdate IS NOT NULL AND push_id IS NOT NULL GROUP BY push_id) f
LEFT JOIN buyers b USING (push_id)
GROUP BY reg_date
"""


def approx_buyer_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct clients who ever bought online, in one sketch pass."""
    t = CampaignTables.load(spark, tables_dir)
    ids = t.client_cards.select("push_id", "card_number").join(
        online_cards(t.receipts, t.online_sales), "card_number", "left_semi"
    )
    return ids.agg(approx_distinct("push_id").alias("buyers_estimate"))


def approx_audience_sizes_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Estimated distinct first-round recipients per stage and audience."""
    r = round1_recipients(CampaignTables.load(spark, tables_dir), as_of)
    return r.groupBy("stage_day", "audience").agg(approx_distinct("push_id").alias("ids_estimate"))


def candidate_age_quantiles_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Approximate age percentiles (10, 25, 50, 75, 90) of each round's enrolled cohort."""
    t = CampaignTables.load(spark, tables_dir)
    parts = []
    for spec in ROUNDS.values():
        c = cohort(candidates_from_tables(t, spec, as_of), t.push_registry, spec, as_of)
        parts.append(c.select(F.lit(spec.round_no).cast("int").alias("round_no"), "age_days"))
    return approx_quantiles(
        parts[0].unionByName(parts[1]),
        "age_days",
        [0.1, 0.25, 0.5, 0.75, 0.9],
        ["round_no"],
        ["p10", "p25", "p50", "p75", "p90"],
    )


def recipient_sample_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7, as_of: dt.date | str = AS_OF) -> DataFrame:
    """A reproducible one-percent sample of first-round recipients for manual checks."""
    r = round1_recipients(CampaignTables.load(spark, tables_dir), as_of)
    return hash_sample(r, ["push_id", "createdate"], fraction, seed)


def round1_send_forecast_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Expected first-round sends per day, stage and audience for the week after the run day."""
    return R.round1_send_forecast(CampaignTables.load(spark, tables_dir), as_of, 7)


_FORECAST_DAYS = f"""
days AS (
  SELECT CAST(range AS DATE) AS send_date
  FROM range(DATE '{AS_OF}' + 1, DATE '{AS_OF}' + 8, INTERVAL 1 DAY)
)"""

ROUND1_SEND_FORECAST_SQL = with_ctes(BUYERS, OFFERS1, _FORECAST_DAYS) + f""",
nb AS (
  SELECT DISTINCT push_id, createdate FROM client_cards
  WHERE createdate > TIMESTAMP '{AS_OF}' + INTERVAL 1 DAY - INTERVAL 61 DAY
    AND push_id NOT IN (SELECT push_id FROM buyers)
),
per_day AS (
  SELECT d.send_date, nb.push_id, nb.createdate,
         CAST(d.send_date - CAST(nb.createdate AS DATE) AS INTEGER) AS age_days
  FROM days d JOIN nb ON nb.createdate > CAST(d.send_date - 61 AS TIMESTAMP)
),
first_enrol AS (
  SELECT push_id, min(CAST(createdate AS DATE)) + 1 AS first_day FROM nb
  WHERE CAST(createdate AS DATE) >= DATE '{AS_OF}' - 1 GROUP BY push_id
),
due AS (
  SELECT p.send_date, p.push_id, CAST(((p.push_id % 5) + 5) % 5 + 1 AS INTEGER) AS audience,
         CASE WHEN p.age_days = 1 OR (p.age_days BETWEEN 3 AND 60 AND p.age_days % 3 = 0)
              THEN p.age_days END AS stage_day
  FROM per_day p LEFT JOIN first_enrol f ON f.push_id = p.push_id
  WHERE p.age_days <> 0
    AND (p.push_id IN (SELECT push_id FROM push_registry) OR f.first_day <= p.send_date)
)
SELECT due.send_date, due.stage_day, due.audience, count(*) AS recipients
FROM due JOIN offers1 o ON o.audience = due.audience AND o.stage_day = due.stage_day
WHERE o.offer IS NOT NULL
GROUP BY due.send_date, due.stage_day, due.audience
"""
