"""Candidates and cohorts: windowed non-buyers, aged, enrolled and bucketed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import ROUND1, ROUND2, RoundSpec
from cohortcast.functions.dates import age_by_rule, calendar_age
from cohortcast.functions.stages import audience_bucket
from cohortcast.operators.buyers import distinct_buyers, exclude_buyers
from cohortcast.operators.windows import round_window


def dedup_candidates(df: DataFrame) -> DataFrame:
    """One row per distinct (push_id, createdate): repeated rows and several cards
    registered at the same time collapse; different times of one id stay apart."""
    return df.select("push_id", "createdate").distinct()


def audience_filter(df: DataFrame, n: int) -> DataFrame:
    """Rows of one test audience."""
    return df.where(F.col("audience") == n)


def non_buyer_candidates(
    client_cards: DataFrame,
    buyers: DataFrame,
    spec: RoundSpec,
    as_of: dt.date | str,
) -> DataFrame:
    """Distinct (push_id, createdate) of windowed registrations whose id never bought online.

    Deduplication works on the raw timestamp: two registrations of one id on the
    same day at different times stay two candidates.
    """
    windowed = round_window(client_cards.select("push_id", "createdate"), spec, as_of)
    # Exclusion is per id, so it commutes with deduplication; excluding first
    # lets the deduplication reuse the anti join's partitioning by push_id.
    return dedup_candidates(exclude_buyers(windowed, buyers))


def candidates_from_tables(tables, spec: RoundSpec, as_of: dt.date | str) -> DataFrame:
    """Round candidates from the raw tables (buyers over all history)."""
    buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales)
    return non_buyer_candidates(tables.client_cards, buyers, spec, as_of)


def with_age(candidates: DataFrame, spec: RoundSpec, as_of: dt.date | str) -> DataFrame:
    """Adds age_days by the round's age rule."""
    return candidates.withColumn("age_days", age_by_rule("createdate", as_of, spec.age_rule))


def drop_same_day(aged: DataFrame) -> DataFrame:
    """Drops registrations of the run day itself (age 0); negative ages stay."""
    return aged.where(F.col("age_days") != 0)


def newcomer_rows(candidates: DataFrame, as_of: dt.date | str, enrol_day: int = 1) -> DataFrame:
    """Candidate rows registered `enrol_day` calendar days before the run, one per row."""
    return candidates.where(calendar_age("createdate", as_of) == enrol_day).select("push_id")


def newcomer_ids(candidates: DataFrame, as_of: dt.date | str, enrol_day: int = 1) -> DataFrame:
    """Distinct ids to enrol on the run day."""
    return newcomer_rows(candidates, as_of, enrol_day).distinct()


def registry_filter(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keeps rows whose id is enrolled; left repeats stay, NULL ids drop out."""
    return df.join(registry.select("push_id"), "push_id", "left_semi")


def cohort(
    candidates: DataFrame,
    registry: DataFrame,
    spec: RoundSpec,
    as_of: dt.date | str,
    newcomers_stored: bool = False,
) -> DataFrame:
    """Ages, (for an enrolling round) enrols, buckets and keeps enrolled candidates.

    An enrolling round treats the registry as already holding today's newcomers,
    so they are served on the day they are enrolled. With newcomers_stored it
    really holds them; joining it alone then needs no shuffle of the registry.
    Output: push_id, createdate, age_days, audience.
    """
    aged = with_age(candidates, spec, as_of)
    enrolled = registry.select("push_id")
    if spec.enrols:
        aged = drop_same_day(aged)
        if not newcomers_stored:
            enrolled = enrolled.unionByName(newcomer_rows(candidates, as_of))
    return registry_filter(aged, enrolled).select(
        "push_id", "createdate", "age_days", audience_bucket("push_id").alias("audience")
    )


def first_cohort(candidates: DataFrame, registry: DataFrame, as_of: dt.date | str) -> DataFrame:
    return cohort(candidates, registry, ROUND1, as_of)


def second_cohort(candidates: DataFrame, registry: DataFrame, as_of: dt.date | str) -> DataFrame:
    return cohort(candidates, registry, ROUND2, as_of)
