"""Jobs: the offer workbook, its validation, and how offers meet candidates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT_AS_OF, OFFERS_SCHEMA, ROUND2, ROUNDS
from cohortcast.functions.labels import audience_label, stage_label
from cohortcast.jobs._sql import (
    AGED,
    BUYERS,
    FIRST_COHORT,
    MARKERS,
    MILESTONE,
    OFFERS1,
    OFFERS2,
    RECENT,
    SHEET,
    SECOND_COHORT,
    STAGE_LABELS,
    STRETCHED,
    with_ctes,
)
from cohortcast.operators import offers as O
from cohortcast.operators.cohorts import candidates_from_tables
from cohortcast.operators.offers import offer_lookup
from cohortcast.plans.rounds import first_round_lookup, staged_cohort
from cohortcast.sinks.exports import publish_offer_table
from cohortcast.sinks.fs import new_workspace
from cohortcast.sinks.ledger import Ledger
from cohortcast.sources.tables import CampaignTables, read_table

AS_OF = DEFAULT_AS_OF


def _grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_grid")


def offer_sheet_load_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Both offer blocks as a validated long table keyed by round, audience and stage.

    The table is validated, written as the current offer snapshot, and returned
    as read back.
    """
    offers = O.load_offers(_grid(spark, tables_dir))
    ledger = Ledger(spark, f"{new_workspace(spark, 'offer-sheet')}/offers")
    batch = publish_offer_table(offers, ledger, key=f"offers-{as_of}")
    return ledger.read_batch(batch, OFFERS_SCHEMA)


OFFER_SHEET_LOAD_SQL = with_ctes(OFFERS1, OFFERS2) + """
SELECT 1 AS round_no, audience, stage_day, offer FROM offers1
UNION ALL SELECT 2, audience, stage_day, offer FROM offers2
"""


def offer_block_cells_job(spark: SparkSession, tables_dir: str, round_no: int = 1) -> DataFrame:
    """One round's block: its header row and the five audience rows below it."""
    return O.block_cells(_grid(spark, tables_dir), ROUNDS[round_no].header_row)


OFFER_BLOCK_CELLS_SQL = f"""
SELECT row_no, col_no, value FROM offer_grid
WHERE sheet = {SHEET} AND row_no BETWEEN 3 AND 8
"""


def offer_header_promote_job(spark: SparkSession, tables_dir: str, round_no: int = 1) -> DataFrame:
    """Body cells of a block labelled with their column's header text."""
    return O.promote_header(_grid(spark, tables_dir), ROUNDS[round_no].header_row)


OFFER_HEADER_PROMOTE_SQL = f"""
SELECT b.row_no, b.col_no, h.value AS header, b.value
FROM (SELECT * FROM offer_grid WHERE sheet = {SHEET} AND row_no BETWEEN 4 AND 8) b
LEFT JOIN (SELECT * FROM offer_grid WHERE sheet = {SHEET} AND row_no = 3) h ON h.col_no = b.col_no
"""


def offer_audience_numbering_job(spark: SparkSession, tables_dir: str, round_no: int = 1) -> DataFrame:
    """A block's five body rows numbered 1 to 5 by position, with their captions."""
    return O.number_audiences(_grid(spark, tables_dir), ROUNDS[round_no].header_row)


OFFER_AUDIENCE_NUMBERING_SQL = f"""
SELECT CAST(a.range AS INTEGER) AS audience, CAST(a.range + 3 AS INTEGER) AS row_no, g.value AS caption
FROM range(1, 6) a
LEFT JOIN (SELECT * FROM offer_grid WHERE sheet = {SHEET} AND col_no = 1) g ON g.row_no = a.range + 3
"""


def offer_unpivot_job(spark: SparkSession, tables_dir: str, round_no: int = 1) -> DataFrame:
    """A round's wide offer matrix as one row per audience and header label."""
    return O.unpivot_block(_grid(spark, tables_dir), ROUNDS[round_no].header_row)


OFFER_UNPIVOT_SQL = f"""
SELECT CAST(a.range AS INTEGER) AS audience, h.value AS label,
       CASE WHEN regexp_matches(h.value, '^[0-9]+ день$')
             AND CAST(TRY_CAST(regexp_extract(h.value, '^([0-9]+)', 1) AS INTEGER) AS VARCHAR) || ' день' = h.value
            THEN TRY_CAST(regexp_extract(h.value, '^([0-9]+)', 1) AS INTEGER) END AS stage_day,
       b.value
FROM range(1, 6) a
CROSS JOIN (SELECT * FROM offer_grid WHERE sheet = {SHEET} AND row_no = 3 AND value IS NOT NULL) h
LEFT JOIN (SELECT * FROM offer_grid WHERE sheet = {SHEET} AND row_no BETWEEN 4 AND 8) b
  ON b.row_no = a.range + 3 AND b.col_no = h.col_no
"""


def offer_grid_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round and stage: does its column exist once, and how many audience cells are blank."""
    return O.grid_validation(_grid(spark, tables_dir))


def _validation_sql() -> str:
    parts = []
    for spec in ROUNDS.values():
        hr = spec.header_row
        reach = ", ".join(str(d) for d in spec.reachable)
        parts.append(f"""
SELECT {spec.round_no} AS round_no, s.stage_day,
       CAST(count(DISTINCT h.col_no) AS INTEGER) AS header_columns,
       CAST(CASE WHEN count(DISTINCT h.col_no) = 0 THEN 5
            ELSE 5 - count(DISTINCT CASE WHEN b.value IS NOT NULL AND b.value NOT IN ({MARKERS})
                                         THEN b.row_no END) END AS INTEGER) AS blank_cells,
       CASE WHEN count(DISTINCT h.col_no) = 0 THEN 'missing'
            WHEN count(DISTINCT h.col_no) > 1 THEN 'duplicate' ELSE 'ok' END AS status,
       s.stage_day IN ({reach}) AS reachable
FROM (SELECT unnest([1, 3, 6, 9, 12, 15, 18, 21, 24, 27, 30, 33, 36, 39, 42, 45, 48, 51, 54, 57, 60]) AS stage_day) s
LEFT JOIN (SELECT * FROM offer_grid WHERE sheet = {SHEET} AND row_no = {hr}
             AND value IN ({STAGE_LABELS})) h ON h.value = CAST(s.stage_day AS VARCHAR) || ' день'
LEFT JOIN (SELECT * FROM offer_grid WHERE sheet = {SHEET} AND row_no BETWEEN {hr + 1} AND {hr + 5}) b
  ON b.col_no = h.col_no
GROUP BY s.stage_day""")
    return "\nUNION ALL\n".join(parts)


OFFER_GRID_VALIDATION_SQL = _validation_sql()


def distinct_offers_assigned_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Distinct offers met by enrolled first-round candidates, blanks included, as a run summary."""
    return first_round_lookup(CampaignTables.load(spark, tables_dir), as_of).select("offer").distinct()


_LOOKUP = f"""
lookup AS (
  SELECT f.push_id, f.createdate, f.age_days, f.audience, f.stage_day, o.offer
  FROM (SELECT *, {MILESTONE} AS stage_day FROM first_cohort) f
  LEFT JOIN offers1 o ON o.audience = f.audience AND o.stage_day = f.stage_day
)"""

DISTINCT_OFFERS_ASSIGNED_SQL = (
    with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, _LOOKUP) + "SELECT DISTINCT offer FROM lookup"
)


def stage_audience_labels_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Display labels of each enrolled first-round candidate's stage and audience."""
    lookup = first_round_lookup(CampaignTables.load(spark, tables_dir), as_of)
    return lookup.select(
        "push_id",
        "createdate",
        "stage_day",
        stage_label("stage_day").alias("stage_label"),
        "audience",
        audience_label("audience").alias("audience_label"),
    )


STAGE_AUDIENCE_LABELS_SQL = with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, _LOOKUP) + """
SELECT push_id, createdate, stage_day, CAST(stage_day AS VARCHAR) || ' день' AS stage_label,
       audience, 'Аудитория ' || CAST(audience AS VARCHAR) AS audience_label
FROM lookup
"""


def blank_offer_holds_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Enrolled clients at a milestone who get nothing today because the offer cell is blank."""
    lookup = first_round_lookup(CampaignTables.load(spark, tables_dir), as_of)
    return (
        lookup.where(F.col("stage_day").isNotNull() & F.col("offer").isNull())
        .groupBy("stage_day", "audience")
        .agg(F.count(F.lit(1)).alias("held"))
    )


BLANK_OFFER_HOLDS_SQL = with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, _LOOKUP) + """
SELECT stage_day, audience, count(*) AS held FROM lookup
WHERE stage_day IS NOT NULL AND offer IS NULL GROUP BY stage_day, audience
"""


def round2_blank_offer_holds_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Enrolled second-round clients at a stage who get nothing today because the cell is blank."""
    t = CampaignTables.load(spark, tables_dir)
    staged = staged_cohort(candidates_from_tables(t, ROUND2, as_of), t.push_registry, ROUND2, as_of)
    looked = offer_lookup(staged.where(F.col("stage_day").isNotNull()), O.offer_table(t.offer_grid, ROUND2), 2)
    return (
        looked.where(F.col("offer").isNull())
        .groupBy("stage_day", "audience")
        .agg(F.count(F.lit(1)).alias("held"))
    )


ROUND2_BLANK_OFFER_HOLDS_SQL = with_ctes(BUYERS, AGED, SECOND_COHORT, OFFERS2) + f"""
SELECT f.stage_day, f.audience, count(*) AS held
FROM (SELECT *, {STRETCHED} AS stage_day FROM second_cohort) f
LEFT JOIN offers2 o ON o.audience = f.audience AND o.stage_day = f.stage_day
WHERE f.stage_day IS NOT NULL AND o.offer IS NULL
GROUP BY f.stage_day, f.audience
"""
