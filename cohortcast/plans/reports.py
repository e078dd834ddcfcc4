"""Run reports: funnel counts, audience balance, offer coverage and overlaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.config import ROUND1, ROUND2, ROUNDS, as_date
from cohortcast.functions.stages import audience_bucket, stage_by_rule
from cohortcast.operators.buyers import distinct_buyers
from cohortcast.operators.cohorts import (
    candidates_from_tables,
    cohort,
    newcomer_rows,
    non_buyer_candidates,
    with_age,
)
from cohortcast.operators.offers import load_offers, offer_table
from cohortcast.operators.windows import round_window
from cohortcast.plans.rounds import recipients_from
from cohortcast.sources.tables import CampaignTables

FUNNEL_STEPS = ["in_window", "candidates", "aged", "enrolled", "at_stage", "recipients"]


def funnel_counts(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    """Rows surviving each step of both rounds, one row per round.

    Each round is one pass over its candidates: every candidate row is annotated
    with its age, whether its id is enrolled, its stage and its offer, and the
    step counts are conditional counts of one aggregate. The window count is a
    second aggregate over the raw registration rows.
    """
    as_of = as_date(as_of)
    buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales)
    parts = []
    for spec in ROUNDS.values():
        offers = offer_table(tables.offer_grid, spec).select("audience", "stage_day", "offer")
        cands = non_buyer_candidates(tables.client_cards, buyers, spec, as_of)
        aged = with_age(cands, spec, as_of)
        enrolled_ids = tables.push_registry.select("push_id")
        if spec.enrols:
            enrolled_ids = enrolled_ids.unionByName(newcomer_rows(cands, as_of))
        flags = enrolled_ids.where(F.col("push_id").isNotNull()).distinct().withColumn("_enrolled", F.lit(True))
        annotated = (
            aged.join(flags, "push_id", "left")
            .withColumn("audience", audience_bucket("push_id"))
            .withColumn("stage_day", stage_by_rule("age_days", spec.stage_rule))
            .join(F.broadcast(offers), ["audience", "stage_day"], "left")
        )
        kept = (F.col("age_days") != 0) if spec.enrols else F.lit(True)
        enrolled = kept & F.col("_enrolled").isNotNull()
        staged = enrolled & F.col("stage_day").isNotNull()
        counts = annotated.agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count(F.when(kept, 1)).alias("aged"),
            F.count(F.when(enrolled, 1)).alias("enrolled"),
            F.count(F.when(staged, 1)).alias("at_stage"),
            F.count(F.when(staged & F.col("offer").isNotNull(), 1)).alias("recipients"),
        )
        in_window = round_window(tables.client_cards.select("createdate"), spec, as_of).agg(
            F.count(F.lit(1)).alias("in_window")
        )
        # Both aggregates are global, one row each.
        parts.append(
            in_window.withColumn("_one", F.lit(1))
            .join(F.broadcast(counts.withColumn("_one", F.lit(1))), "_one")
            .select(F.lit(spec.round_no).cast("int").alias("round_no"), *FUNNEL_STEPS)
        )
    return parts[0].unionByName(parts[1])


def audience_balance(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    """Distinct ids per audience within each round's cohort, and their share of it."""
    parts = []
    for spec in ROUNDS.values():
        c = cohort(candidates_from_tables(tables, spec, as_of), tables.push_registry, spec, as_of)
        parts.append(
            c.select("push_id", "audience").distinct()
            .groupBy("audience")
            .agg(F.count(F.lit(1)).alias("members"))
            .select(F.lit(spec.round_no).cast("int").alias("round_no"), "audience", "members")
        )
    out = parts[0].unionByName(parts[1])
    # Audiences are a function of the id, so the cohort's distinct ids are the
    # sum over its audiences (at most five rows per round).
    total = F.sum("members").over(Window.partitionBy("round_no"))
    return out.select("round_no", "audience", "members", (F.col("members") / total).alias("share"))


def day_recipients(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    """Both rounds' recipients of one day as a day run returns them, tagged by round_no.

    Round 2 sees the registry after round 1 enrolled yesterday's newcomers.
    """
    as_of = as_date(as_of)
    buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales)
    c1 = non_buyer_candidates(tables.client_cards, buyers, ROUND1, as_of)
    c2 = non_buyer_candidates(tables.client_cards, buyers, ROUND2, as_of)
    r1 = recipients_from(c1, tables.push_registry, offer_table(tables.offer_grid, ROUND1), ROUND1, as_of)
    registry_after = tables.push_registry.select("push_id").unionByName(newcomer_rows(c1, as_of))
    r2 = recipients_from(c2, registry_after, offer_table(tables.offer_grid, ROUND2), ROUND2, as_of)
    return r1.select(F.lit(1).alias("round_no"), "*").unionByName(
        r2.select(F.lit(2).alias("round_no"), "*")
    )


def round_overlap(day: DataFrame) -> DataFrame:
    """Ids notified by both rounds on the same day, with each round's smallest stage."""
    return (
        day.groupBy("push_id")
        .agg(
            F.min(F.when(F.col("round_no") == 1, F.col("stage_day"))).alias("stage_round1"),
            F.min(F.when(F.col("round_no") == 2, F.col("stage_day"))).alias("stage_round2"),
        )
        .where(F.col("stage_round1").isNotNull() & F.col("stage_round2").isNotNull())
    )


def offer_coverage(tables: CampaignTables, as_of: dt.date | str) -> DataFrame:
    """Every offer cell of both rounds with how many of today's recipients it reaches."""
    offers = load_offers(tables.offer_grid)
    reached = []
    for spec in ROUNDS.values():
        r = recipients_from(
            candidates_from_tables(tables, spec, as_of),
            tables.push_registry,
            offers,
            spec,
            as_of,
        )
        reached.append(
            r.groupBy("audience", "stage_day")
            .agg(F.count(F.lit(1)).alias("recipients"))
            .select(F.lit(spec.round_no).cast("int").alias("round_no"), "audience", "stage_day", "recipients")
        )
    counts = reached[0].unionByName(reached[1])
    return offers.join(counts, ["round_no", "audience", "stage_day"], "left").select(
        "round_no",
        "audience",
        "stage_day",
        "offer",
        F.coalesce("recipients", F.lit(0)).cast("long").alias("recipients"),
    )


def cohort_buyer_share(tables: CampaignTables) -> DataFrame:
    """Per first-registration day: clients placed there, how many are buyers, and the share."""
    first = (
        tables.client_cards.where(F.col("createdate").isNotNull() & F.col("push_id").isNotNull())
        .groupBy("push_id")
        .agg(F.min("createdate").alias("first_createdate"))
    )
    buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales).where(
        F.col("push_id").isNotNull()
    ).select("push_id", F.lit(1).alias("_buyer"))
    return (
        first.join(buyers, "push_id", "left")
        .groupBy(F.to_date("first_createdate").alias("reg_date"))
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.count("_buyer").alias("buyers"),
        )
        .withColumn("buyer_share", F.col("buyers") / F.col("clients"))
    )


def round1_send_forecast(tables: CampaignTables, as_of: dt.date | str, horizon: int = 7) -> DataFrame:
    """First-round sends expected on each of the next `horizon` days, per stage and audience.

    Assumes the tables as they stand: no new purchases or registrations, and a
    run every day. On day d the registry then holds the stored ids plus every
    non-buyer registered on as_of - 1 .. d - 1 (each run enrols the day before
    it). Each candidate row is expanded over the horizon (a fixed number of
    days per row), aged for each day, and the usual stage, registry and offer
    rules applied, in one pass.
    """
    as_of = as_date(as_of)
    buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales)
    earliest_window = as_of + dt.timedelta(days=1)
    cands = non_buyer_candidates(tables.client_cards, buyers, ROUND1, earliest_window)
    days = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon)))
    per_day = cands.withColumn("send_date", F.explode(days)).where(
        F.col("createdate") > F.date_sub("send_date", ROUND1.window_days[1]).cast("timestamp_ntz")
    ).withColumn("age_days", F.datediff("send_date", F.to_date("createdate")))
    first_enrol = (
        cands.where(F.to_date("createdate") >= F.lit(as_of - dt.timedelta(days=1)))
        .groupBy("push_id")
        .agg(F.date_add(F.min(F.to_date("createdate")), 1).alias("_first_enrol"))
    )
    stored = tables.push_registry.select("push_id").where(F.col("push_id").isNotNull()).distinct()
    offers = offer_table(tables.offer_grid, ROUND1).select("audience", "stage_day", "offer")
    due = (
        per_day.where(F.col("age_days") != 0)
        .withColumn("stage_day", stage_by_rule("age_days", ROUND1.stage_rule))
        .where(F.col("stage_day").isNotNull())
        .join(stored.withColumn("_stored", F.lit(True)), "push_id", "left")
        .join(first_enrol, "push_id", "left")
        .where(F.col("_stored").isNotNull() | (F.col("_first_enrol") <= F.col("send_date")))
        .withColumn("audience", audience_bucket("push_id"))
        .join(F.broadcast(offers), ["audience", "stage_day"], "inner")
        .where(F.col("offer").isNotNull())
    )
    return due.groupBy("send_date", "stage_day", "audience").agg(F.count(F.lit(1)).alias("recipients"))
