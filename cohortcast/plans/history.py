"""Multi-day replays: backfilling missed first-round runs and rebuilding the registry."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.config import ROUND1, as_date
from cohortcast.functions.dates import registration_day
from cohortcast.operators.buyers import distinct_buyers, exclude_buyers
from cohortcast.operators.cohorts import newcomer_ids, non_buyer_candidates
from cohortcast.operators.offers import offer_table
from cohortcast.operators.windows import recent_window
from cohortcast.plans.rounds import recipients_from
from cohortcast.sinks.ledger import Ledger
from cohortcast.sources.registry import RegistryStore
from cohortcast.sources.tables import CampaignTables

BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("push_id", T.LongType()),
        T.StructField("createdate", T.TimestampNTZType()),
        T.StructField("age_days", T.IntegerType()),
        T.StructField("audience", T.IntegerType()),
        T.StructField("stage_day", T.IntegerType()),
        T.StructField("offer", T.StringType()),
    ]
)


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def backfill_round1(
    tables: CampaignTables,
    registry: RegistryStore,
    results_root: str,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """Replays round 1 day by day from start to end, carrying the registry forward.

    Each day enrols its newcomers (append only) and then selects that day's
    recipients against the registry as it stands, and its rows are committed to
    the results ledger under the day's key. Days already committed are skipped,
    so a stopped replay resumes at the first day not completed; a day stopped
    halfway is redone, and its enrolment is idempotent. The candidates of all
    remaining days are computed and checkpointed once.
    """
    spark = tables.client_cards.sparkSession
    start, end = as_date(start), as_date(end)
    ledger = Ledger(spark, results_root)
    done = ledger.committed_keys()
    offers = offer_table(tables.offer_grid, ROUND1)
    pool = None
    for day in days_between(start, end):
        key = f"round1-{day.isoformat()}"
        if key in done:
            continue
        if pool is None:
            # Candidates of every remaining day at once: the first day's window
            # contains all later ones (no upper bound), and buyers and
            # deduplication do not depend on the day. Checkpointed once.
            buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales)
            pool = non_buyer_candidates(tables.client_cards, buyers, ROUND1, day).checkpoint(eager=True)
        candidates = recent_window(pool, day, ROUND1.window_days[1])
        registry.enrol(newcomer_ids(candidates, day), label=f"enrol-{day.isoformat()}")
        recipients = recipients_from(candidates, registry.read(missing_ok=False), offers, ROUND1, day, newcomers_stored=True)
        batch = ledger.new_batch(key)
        ledger.write(recipients.select(F.lit(day).alias("run_date"), "*"), batch)
        ledger.commit(batch, key)
    return ledger.read_committed(BACKFILL_SCHEMA).where(
        F.col("run_date").between(F.lit(start), F.lit(end))
    ).drop("batch")


def rebuilt_registry(tables: CampaignTables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every id daily enrolment would have added from start to end, with its first enrolment day.

    Day d enrols the non-buyers registered on d - 1, so the whole replay is one
    pass: non-buyer registrations dated start - 1 .. end - 1, grouped by id, and
    enrolled on the day after the earliest of them.
    """
    start, end = as_date(start), as_date(end)
    buyers = distinct_buyers(tables.client_cards, tables.receipts, tables.online_sales)
    regs = tables.client_cards.select("push_id", "createdate").where(
        registration_day("createdate").between(
            F.lit(start - dt.timedelta(days=1)), F.lit(end - dt.timedelta(days=1))
        )
    )
    return (
        exclude_buyers(regs, buyers)
        .where(F.col("push_id").isNotNull())
        .groupBy("push_id")
        .agg(F.date_add(F.min(registration_day("createdate")), 1).alias("enrolled_on"))
    )


def write_rebuilt_registry(rebuilt: DataFrame, root: str) -> str:
    """Writes a rebuilt registry as a new registry table at `root` (never over a live one)."""
    path = f"{root.rstrip('/')}/batch=rebuild-{uuid.uuid4().hex[:8]}"
    rebuilt.write.mode("errorifexists").parquet(path)
    return path
