"""End-to-end campaign runs that write: enrolment, recipient lists, exports.

Write order of round 1: validate the offer block -> enrol newcomers (append
only, under the registry lock) -> compute recipients against the registry as it
now stands -> replace the stage/audience lists. Candidates are checkpointed once
so both writes see the same rows. A rerun of the same day, also after a stop
between the writes, appends no id and publishes the same lists again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import ROUND1, ROUND2, as_date
from cohortcast.functions.dates import midnight_before
from cohortcast.operators.buyers import distinct_buyers, first_online_sale
from cohortcast.operators.cohorts import candidates_from_tables, newcomer_ids, non_buyer_candidates
from cohortcast.operators.offers import offer_table
from cohortcast.plans.history import days_between
from cohortcast.plans.rounds import recipients_from
from cohortcast.sinks.exports import (
    audience_rows_folder,
    publish_audience_rows,
    publish_stage_lists,
    stage_list_folder,
)
from cohortcast.sources.registry import RegistryStore
from cohortcast.sources.tables import CampaignTables


@dataclass(frozen=True)
class RunResult:
    recipients: DataFrame
    export_path: str
    enrolled_batch: str | None = None


def enrol_newcomers(tables: CampaignTables, registry: RegistryStore, as_of) -> tuple[str, DataFrame]:
    """Appends today's newcomers (non-buyers registered yesterday) not yet enrolled."""
    as_of = as_date(as_of)
    candidates = candidates_from_tables(tables, ROUND1, as_of)
    return registry.enrol(newcomer_ids(candidates, as_of), label=f"enrol-{as_of.isoformat()}")


def _candidates(tables: CampaignTables, spec, as_of: dt.date, buyers: DataFrame | None) -> DataFrame:
    if buyers is None:
        return candidates_from_tables(tables, spec, as_of)
    return non_buyer_candidates(tables.client_cards, buyers, spec, as_of)


def run_round1(
    tables: CampaignTables,
    registry: RegistryStore,
    export_root: str,
    as_of: dt.date | str,
    buyers: DataFrame | None = None,
) -> RunResult:
    """Round 1 for one day: enrol, select recipients, publish one id list per stage and audience.

    `buyers` may pass a buyer set already computed for the day (see run_day).
    """
    as_of = as_date(as_of)
    offers = offer_table(tables.offer_grid, ROUND1)
    candidates = _candidates(tables, ROUND1, as_of, buyers).checkpoint(eager=True)
    batch, _ = registry.enrol(newcomer_ids(candidates, as_of), label=f"enrol-{as_of.isoformat()}")
    recipients = recipients_from(
        candidates, registry.read(missing_ok=False), offers, ROUND1, as_of, newcomers_stored=True
    ).checkpoint(eager=True)
    folder = stage_list_folder(tables.client_cards.sparkSession, export_root)
    return RunResult(recipients, publish_stage_lists(recipients, folder, as_of), batch)


def run_round2(
    tables: CampaignTables,
    registry: RegistryStore,
    export_root: str,
    as_of: dt.date | str,
    buyers: DataFrame | None = None,
) -> RunResult:
    """Round 2 for one day: read-only registry, full rows published per audience.

    Fails before writing anything when the registry is missing or the round-2
    offer block lacks a reachable stage.
    """
    as_of = as_date(as_of)
    enrolled = registry.read(missing_ok=False)
    offers = offer_table(tables.offer_grid, ROUND2)
    candidates = _candidates(tables, ROUND2, as_of, buyers)
    recipients = recipients_from(candidates, enrolled, offers, ROUND2, as_of).checkpoint(eager=True)
    folder = audience_rows_folder(tables.client_cards.sparkSession, export_root)
    return RunResult(recipients, publish_audience_rows(recipients, folder, as_of))


def run_day(
    tables: CampaignTables,
    registry: RegistryStore,
    round1_export: str,
    round2_export: str,
    as_of: dt.date | str,
    buyers: DataFrame | None = None,
) -> DataFrame:
    """Both rounds in order (round 1 enrols first); every notification due, tagged by round.

    The buyer set, the costliest part (it reads all receipts), does not depend
    on the round, so it is computed once and checkpointed for both. A buyer set
    kept current by the streaming job (streaming.jobs.read_buyer_set) can be
    passed instead.
    """
    if buyers is None:
        buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales)
    buyers = buyers.select("push_id").checkpoint(eager=True)
    r1 = run_round1(tables, registry, round1_export, as_of, buyers)
    r2 = run_round2(tables, registry, round2_export, as_of, buyers)
    return r1.recipients.select(F.lit(1).alias("round_no"), "*").unionByName(
        r2.recipients.select(F.lit(2).alias("round_no"), "*")
    )


def run_days(
    tables: CampaignTables,
    registry: RegistryStore,
    round1_export: str,
    round2_export: str,
    first_day: dt.date | str,
    last_day: dt.date | str,
) -> DataFrame:
    """One run for each day, in order, as if it had run on that day's morning.

    A run takes for buyers only clients whose sale lines had arrived before its
    day began, and knows earlier runs by what they left in the registry. The
    first arrival of each buyer is worked out once for all days.
    """
    arrivals = first_online_sale(tables.client_cards, tables.receipts, tables.online_sales, "loaded_at").checkpoint(eager=True)
    due = []
    for day in days_between(as_date(first_day), as_date(last_day)):
        known = arrivals.where(F.col("loaded_at") < midnight_before(day, 0))
        sent = run_day(tables, registry, round1_export, round2_export, day, known)
        due.append(sent.select(F.lit(day).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, due)
