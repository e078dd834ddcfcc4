"""The two campaign rounds as lazy DataFrame plans (nothing is written here).

round_recipients(tables, ROUND1, as_of) answers "who gets which first-round
offer today": windowed non-buyers -> aged -> enrolled (the registry plus today's
newcomers) -> bucketed -> staged -> offer looked up -> blanks dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import RECIPIENT_COLUMNS, ROUND1, ROUND2, RoundSpec
from cohortcast.functions.stages import stage_by_rule
from cohortcast.operators.cohorts import candidates_from_tables, cohort
from cohortcast.operators.offers import drop_blank_offers, offer_lookup, offer_table
from cohortcast.sources.tables import CampaignTables


def staged_cohort(
    candidates: DataFrame,
    registry: DataFrame,
    spec: RoundSpec,
    as_of: dt.date | str,
    stage_rule: str | None = None,
    newcomers_stored: bool = False,
) -> DataFrame:
    """Cohort rows with stage_day by the round's (or the given) stage rule; NULL when none."""
    return cohort(candidates, registry, spec, as_of, newcomers_stored).withColumn(
        "stage_day", stage_by_rule("age_days", stage_rule or spec.stage_rule)
    )


def recipients_from(
    candidates: DataFrame,
    registry: DataFrame,
    offers: DataFrame,
    spec: RoundSpec,
    as_of: dt.date | str,
    stage_rule: str | None = None,
    newcomers_stored: bool = False,
) -> DataFrame:
    """Recipients from precomputed candidates, a registry and a validated offer table."""
    staged = staged_cohort(candidates, registry, spec, as_of, stage_rule, newcomers_stored).where(
        F.col("stage_day").isNotNull()
    )
    return drop_blank_offers(offer_lookup(staged, offers, spec.round_no)).select(
        *RECIPIENT_COLUMNS
    )


def round_recipients(
    tables: CampaignTables,
    spec: RoundSpec,
    as_of: dt.date | str,
    stage_rule: str | None = None,
) -> DataFrame:
    """Recipients of one round on as_of: push_id, createdate, age_days, audience, stage_day, offer."""
    offers = offer_table(tables.offer_grid, spec)
    candidates = candidates_from_tables(tables, spec, as_of)
    return recipients_from(candidates, tables.push_registry, offers, spec, as_of, stage_rule)


def round1_recipients(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    return round_recipients(tables, ROUND1, as_of)


def round2_recipients(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    return round_recipients(tables, ROUND2, as_of)


def round1_recipients_by_period(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    """Round 1 under the period rule: between milestones a client gets the next one's offer."""
    return round_recipients(tables, ROUND1, as_of, stage_rule="period")


def first_round_lookup(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    """Every enrolled first-round candidate with its stage and offer, NULL where none applies."""
    offers = offer_table(tables.offer_grid, ROUND1)
    candidates = candidates_from_tables(tables, ROUND1, as_of)
    staged = staged_cohort(candidates, tables.push_registry, ROUND1, as_of)
    return offer_lookup(staged, offers, ROUND1.round_no).select(*RECIPIENT_COLUMNS)
