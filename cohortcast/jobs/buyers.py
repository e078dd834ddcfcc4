"""Jobs: online buyers, their receipts, and card-level checks on the inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT_AS_OF
from cohortcast.jobs._sql import (
    BUYER_CHECKS,
    BUYERS,
    FIRST_COHORT,
    OFFERS1,
    RECENT,
    ROUND1,
    with_ctes,
)
from cohortcast.functions.dates import midnight_before
from cohortcast.jobs._workspace import open_workspace
from cohortcast.operators import buyers as B
from cohortcast.operators import cards as C
from cohortcast.plans.buyer_table import BuyerTable
from cohortcast.plans.rounds import round1_recipients
from cohortcast.sources.tables import CampaignTables, read_table

AS_OF = DEFAULT_AS_OF


def _three(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "client_cards"),
        read_table(spark, tables_dir, "receipts"),
        read_table(spark, tables_dir, "online_sales"),
    )


def buyer_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client row x receipt x online sale line chain (push_id, createdate, id_check)."""
    return B.buyer_checks(*_three(spark, tables_dir))


BUYER_CHECKS_SQL = """
SELECT c.push_id, c.createdate, r.id_check
FROM client_cards c
JOIN receipts r ON c.card_number = r.card_number
JOIN online_sales s ON r.id_check = s.id_check
"""


def distinct_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids that ever bought online through any of their cards."""
    return B.distinct_buyers(*_three(spark, tables_dir))


DISTINCT_BUYERS_SQL = with_ctes(BUYERS) + "SELECT push_id FROM buyers"


def exclude_buyers_job(spark: SparkSession, tables_dir: str, null_aware: bool = True) -> DataFrame:
    """Every registration row of a non-buyer, with SQL NOT IN handling of NULL ids."""
    clients, receipts, sales = _three(spark, tables_dir)
    return B.exclude_buyers(clients, B.distinct_buyers(clients, receipts, sales), null_aware)


EXCLUDE_BUYERS_SQL = with_ctes(BUYERS) + (
    "SELECT * FROM client_cards WHERE push_id NOT IN (SELECT push_id FROM buyers)"
)


def client_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registration row with each receipt of its card; clients without receipts kept."""
    clients, receipts, _ = _three(spark, tables_dir)
    return B.client_checks(clients, receipts)


CLIENT_CHECKS_SQL = """
SELECT c.push_id, c.card_number, c.createdate, r.id_check, r.check_time
FROM client_cards c LEFT JOIN receipts r ON c.card_number = r.card_number
"""


def buyer_overlap_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration rows of ids with online purchases, with the buyer rows behind them."""
    clients, receipts, sales = _three(spark, tables_dir)
    return B.buyer_overlap_audit(clients, B.buyer_checks(clients, receipts, sales))


BUYER_OVERLAP_AUDIT_SQL = with_ctes(BUYER_CHECKS) + """
SELECT k.push_id, k.createdate, bc.createdate AS buyer_createdate, bc.id_check
FROM client_cards k JOIN bc ON k.push_id = bc.push_id
"""


def recipient_buyer_audit_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """First-round recipients who are buyers; empty when the recipient list is right."""
    t = CampaignTables.load(spark, tables_dir)
    checks = B.buyer_checks(t.client_cards, t.receipts, t.online_sales)
    return B.buyer_overlap_audit(round1_recipients(t, as_of), checks)


RECIPIENT_BUYER_AUDIT_SQL = with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1, BUYER_CHECKS) + """
SELECT k.push_id, k.createdate, bc.createdate AS buyer_createdate, bc.id_check
FROM round1 k JOIN bc ON k.push_id = bc.push_id
"""


def orphan_online_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online sale lines whose receipt is not (yet) in the receipt table."""
    _, receipts, sales = _three(spark, tables_dir)
    return C.orphan_online_sales(receipts, sales)


ORPHAN_ONLINE_SALES_SQL = """
SELECT id_check, count(*) AS lines, min(loaded_at) AS first_loaded_at
FROM online_sales
WHERE id_check NOT IN (SELECT id_check FROM receipts)
GROUP BY id_check
"""


def shared_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty cards registered to more than one client id."""
    return C.shared_cards(read_table(spark, tables_dir, "client_cards"))


SHARED_CARDS_SQL = """
SELECT card_number, count(DISTINCT push_id) AS clients FROM client_cards
WHERE card_number IS NOT NULL GROUP BY card_number HAVING count(DISTINCT push_id) >= 2
"""


def multi_card_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client ids with several registrations."""
    return C.multi_card_clients(read_table(spark, tables_dir, "client_cards"))


MULTI_CARD_CLIENTS_SQL = """
SELECT push_id, count(DISTINCT card_number) AS cards, count(DISTINCT createdate) AS registrations,
       min(createdate) AS first_createdate, max(createdate) AS last_createdate
FROM client_cards GROUP BY push_id HAVING count(DISTINCT createdate) >= 2
"""


def hot_cards_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 cards by number of receipts, exposing shared till cards."""
    return C.hot_cards(read_table(spark, tables_dir, "receipts"), 20)


HOT_CARDS_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY receipts DESC, card_number) AS INTEGER) AS rank,
       card_number, receipts, receipts / (SELECT count(*) FROM receipts) AS share
FROM (SELECT card_number, count(*) AS receipts FROM receipts
      WHERE card_number IS NOT NULL GROUP BY card_number
      ORDER BY receipts DESC, card_number LIMIT 20)
"""


def enrolled_buyers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled ids that have since bought online, with their online receipts."""
    t = CampaignTables.load(spark, tables_dir)
    links = C.buyer_receipts(t.client_cards, t.receipts, t.online_sales)
    return (
        links.join(t.push_registry.select("push_id"), "push_id", "left_semi")
        .groupBy("push_id")
        .agg(F.count(F.lit(1)).alias("online_checks"))
    )


ENROLLED_BUYERS_SQL = """
SELECT c.push_id, count(DISTINCT r.id_check) AS online_checks
FROM client_cards c
JOIN receipts r ON c.card_number = r.card_number
JOIN online_sales s ON r.id_check = s.id_check
WHERE c.push_id IN (SELECT push_id FROM push_registry)
GROUP BY c.push_id
"""


def buyer_table_upkeep_job(spark: SparkSession, tables_dir: str, first_day: dt.date | str | None = None, last_day: dt.date | str | None = None, state_dir: str | None = None) -> DataFrame:
    """Adds the rows delivered from first_day to last_day to a lasting table of buyers; returns the table.

    Registrations are delivered on the day of their createdate (without one, with
    the table's first delivery), receipts on that of check_time, sale lines on that
    of loaded_at. Without days, everything is delivered at once.
    """
    ws = open_workspace(spark, tables_dir, "buyer-table", state_dir, seed_registry=False)
    table = BuyerTable(spark, ws.path("buyer_table"))

    def delivered(rows: DataFrame, time: str) -> DataFrame:
        if first_day is not None:
            rows = rows.where(F.col(time) >= midnight_before(first_day, 0))
        if last_day is not None:
            rows = rows.where(F.col(time) < midnight_before(last_day, -1))
        return rows.withColumn("day", F.to_date(time))

    t = ws.tables
    cards = delivered(t.client_cards.where(F.col("createdate").isNotNull()), "createdate")
    if not table.cards.exists():
        undated = t.client_cards.where(F.col("createdate").isNull())
        cards = cards.unionByName(undated.withColumn("day", F.lit(dt.date(1900, 1, 1))))
    table.add(cards, delivered(t.receipts, "check_time"), delivered(t.online_sales, "loaded_at"))
    return table.read()


BUYER_TABLE_UPKEEP_SQL = """
SELECT c.push_id, min(greatest(coalesce(CAST(c.createdate AS DATE), DATE '1900-01-01'), CAST(r.check_time AS DATE), CAST(s.loaded_at AS DATE))) AS known_on
FROM client_cards c JOIN receipts r ON c.card_number = r.card_number JOIN online_sales s ON r.id_check = s.id_check
GROUP BY c.push_id
"""
