"""Jobs: streaming over the online sale lines, run until caught up, results read back.

Each job reads `online_sales.parquet` as a stream source (in a landing-folder
deployment, the folder the warehouse appends sale-line files to), keeps its
progress and tables in a fresh workspace, and returns the final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT_AS_OF, SALE_LINES_SCHEMA
from cohortcast.jobs._sql import BUYERS, FIRST_COHORT, OFFERS1, RECENT, ROUND1, with_ctes
from cohortcast.jobs._workspace import Workspace, open_workspace
from cohortcast.plans.rounds import round1_recipients
from cohortcast.sources.tables import table_path
from cohortcast.streaming import jobs as S
from cohortcast.streaming.sends import SendResults
from cohortcast.streaming.sources import published_list_stream, sale_line_stream

AS_OF = DEFAULT_AS_OF


def _setup(spark: SparkSession, tables_dir: str, name: str, state_dir: str | None) -> tuple[Workspace, DataFrame, S.StreamPaths]:
    ws = open_workspace(spark, tables_dir, name, state_dir, seed_registry=False)
    stream = sale_line_stream(spark, table_path(tables_dir, "online_sales"))
    return ws, stream, S.StreamPaths(ws.path(f"{name}/checkpoint"), ws.path(f"{name}/output"))


def online_sales_ingest_stream_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Arriving sale lines appended once each to a clean sale-line table."""
    ws, stream, paths = _setup(spark, tables_dir, "ingest-stream", state_dir)
    S.ingest_sale_lines(stream, paths)
    return S.read_clean_sale_lines(spark, paths.output)


ONLINE_SALES_INGEST_STREAM_SQL = "SELECT DISTINCT * FROM online_sales"


def buyer_set_stream_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The set of online buyers, kept current as sale lines arrive."""
    ws, stream, paths = _setup(spark, tables_dir, "buyer-stream", state_dir)
    S.record_online_receipts(stream, paths)
    return S.read_buyer_set(spark, paths.output, ws.tables.client_cards, ws.tables.receipts)


BUYER_SET_STREAM_SQL = """
SELECT c.push_id, min(s.loaded_at) AS first_loaded_at
FROM client_cards c
JOIN receipts r ON c.card_number = r.card_number
JOIN online_sales s ON r.id_check = s.id_check
GROUP BY c.push_id
"""


def daily_online_buyers_stream_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per sale day, distinct online buyers and linked lines, updated as lines arrive."""
    ws, stream, paths = _setup(spark, tables_dir, "daily-buyers-stream", state_dir)
    S.record_online_receipts(stream, paths)
    return S.read_daily_buyers(spark, paths.output, ws.tables.client_cards, ws.tables.receipts)


DAILY_ONLINE_BUYERS_STREAM_SQL = """
WITH owners AS (
  SELECT DISTINCT r.id_check, c.push_id FROM receipts r JOIN client_cards c ON c.card_number = r.card_number
),
b AS (
  SELECT CAST(s.sale_time AS DATE) AS sale_date, count(DISTINCT o.push_id) AS buyers
  FROM online_sales s JOIN owners o ON o.id_check = s.id_check GROUP BY 1
),
l AS (
  SELECT CAST(sale_time AS DATE) AS sale_date, count(*) AS lines
  FROM online_sales WHERE id_check IN (SELECT id_check FROM owners) GROUP BY 1
)
SELECT sale_date, buyers, lines FROM b JOIN l USING (sale_date)
"""


def late_arrivals_stream_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per sale day, how late sale lines arrive."""
    ws, stream, paths = _setup(spark, tables_dir, "lateness-stream", state_dir)
    S.monitor_lateness(stream, paths)
    return S.read_lateness(spark, paths.output)


LATE_ARRIVALS_STREAM_SQL = """
SELECT CAST(sale_time AS DATE) AS sale_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(sale_time) > 86400000000) AS late_lines,
       max((epoch_us(loaded_at) - epoch_us(sale_time)) / 3600000000.0) AS max_delay_hours
FROM online_sales GROUP BY CAST(sale_time AS DATE)
"""


def recipient_exclusion_stream_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF, state_dir: str | None = None) -> DataFrame:
    """Today's first-round list, withdrawing clients as their online purchases arrive."""
    ws, stream, paths = _setup(spark, tables_dir, "exclusion-stream", state_dir)
    no_sales = ws.tables.with_online_sales(spark.createDataFrame([], SALE_LINES_SCHEMA))
    start_list = round1_recipients(no_sales, as_of).checkpoint(eager=True)
    S.record_online_receipts(stream, paths)
    buyers = S.read_buyer_set(spark, paths.output, ws.tables.client_cards, ws.tables.receipts)
    return S.current_recipients(start_list, buyers)


RECIPIENT_EXCLUSION_STREAM_SQL = (
    with_ctes(BUYERS, RECENT, FIRST_COHORT, OFFERS1, ROUND1) + "SELECT * FROM round1"
)


def live_send_results_job(spark: SparkSession, tables_dir: str, days: int = 3, state_dir: str | None = None) -> DataFrame:
    """How many clients on every published list have bought online within `days` days, kept current as lists and sale lines arrive."""
    ws, sale_lines, paths = _setup(spark, tables_dir, "send-results-stream", state_dir)
    results = SendResults(spark, paths, days)
    results.follow(published_list_stream(spark, table_path(tables_dir, "published_lists")), sale_lines, ws.tables.client_cards, ws.tables.receipts)
    return results.read()


LIVE_SEND_RESULTS_SQL = """
WITH reached AS (
  SELECT run_day, stage_day, audience, push_id, min(published_at) AS reached_at FROM published_lists GROUP BY ALL
),
purchases AS (
  SELECT DISTINCT c.push_id, s.sale_time FROM client_cards c
  JOIN receipts r ON c.card_number = r.card_number JOIN online_sales s ON r.id_check = s.id_check
),
buyers AS (
  SELECT DISTINCT l.* FROM reached l JOIN purchases p
    ON p.push_id = l.push_id AND p.sale_time >= l.reached_at AND p.sale_time < l.reached_at + INTERVAL 3 DAY
)
SELECT run_day, stage_day, audience, count(*) AS recipients, count(b.push_id) AS buyers
FROM reached LEFT JOIN buyers b USING (run_day, stage_day, audience, push_id) GROUP BY ALL
"""
