"""Jobs: quarantine reports of the input tables and sale-line cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT_AS_OF
from cohortcast.jobs._sql import midnight
from cohortcast.operators.quality import (
    client_table_issues,
    dedup_sale_lines,
    receipt_table_issues,
    sale_line_issues,
)
from cohortcast.sinks.exports import write_quarantine
from cohortcast.sinks.fs import new_workspace
from cohortcast.sinks.ledger import Ledger
from cohortcast.sources.tables import read_table

AS_OF = DEFAULT_AS_OF


def client_table_validation_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Flags repeated, incomplete, future-dated and test-id registration rows into quarantine."""
    issues = client_table_issues(read_table(spark, tables_dir, "client_cards"), as_of)
    ledger = Ledger(spark, new_workspace(spark, "client-quarantine"))
    batch = write_quarantine(issues, ledger, key=f"client_cards-{as_of}")
    return ledger.read_batch(batch, issues.schema)


CLIENT_TABLE_VALIDATION_SQL = f"""
WITH d AS (
  SELECT push_id, card_number, createdate, count(*) AS copies
  FROM client_cards GROUP BY ALL
)
SELECT push_id, card_number, createdate, 'repeated' AS reason, copies FROM d WHERE copies > 1
UNION ALL SELECT push_id, card_number, createdate, 'null_card', copies FROM d WHERE card_number IS NULL
UNION ALL SELECT push_id, card_number, createdate, 'null_createdate', copies FROM d WHERE createdate IS NULL
UNION ALL SELECT push_id, card_number, createdate, 'future', copies FROM d WHERE createdate >= {midnight(-1)}
UNION ALL SELECT push_id, card_number, createdate, 'negative_id', copies FROM d WHERE push_id < 0
"""


def receipt_table_validation_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Flags repeated, anonymous, unknown-card and future receipts into quarantine."""
    issues = receipt_table_issues(
        read_table(spark, tables_dir, "receipts"), read_table(spark, tables_dir, "client_cards"), as_of
    )
    ledger = Ledger(spark, new_workspace(spark, "receipt-quarantine"))
    batch = write_quarantine(issues, ledger, key=f"receipts-{as_of}")
    return ledger.read_batch(batch, issues.schema)


RECEIPT_TABLE_VALIDATION_SQL = f"""
WITH r AS (
  SELECT id_check, count(*) AS rows, max(CASE WHEN card_number IS NULL THEN 1 ELSE 0 END) AS null_card,
         max(card_number) AS card_number, max(check_time) AS check_time
  FROM receipts GROUP BY id_check
)
SELECT id_check, 'repeated' AS reason, rows FROM r WHERE rows > 1
UNION ALL SELECT id_check, 'null_card', rows FROM r WHERE null_card = 1
UNION ALL SELECT id_check, 'unknown_card', rows FROM r
  WHERE card_number IS NOT NULL
    AND card_number NOT IN (SELECT card_number FROM client_cards WHERE card_number IS NOT NULL)
UNION ALL SELECT id_check, 'future', rows FROM r WHERE check_time >= {midnight(-1)}
"""


def online_sales_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines without re-delivered copies, one row per receipt line."""
    return dedup_sale_lines(read_table(spark, tables_dir, "online_sales"))


ONLINE_SALES_DEDUP_SQL = "SELECT DISTINCT * FROM online_sales"


def sale_line_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issues of the online sale-line feed: sku spelling, repeated deliveries, late arrivals."""
    return sale_line_issues(read_table(spark, tables_dir, "online_sales"))


SALE_LINE_QUALITY_SQL = """
WITH r AS (
  SELECT s.*, count(*) OVER (PARTITION BY id_check, line_no) AS copies FROM online_sales s
),
flags AS (
  SELECT id_check, 'null_sku' AS reason FROM r WHERE sku IS NULL
  UNION ALL SELECT id_check, 'lower_case_sku' FROM r WHERE sku <> upper(sku)
  UNION ALL SELECT id_check, 'padded_sku' FROM r WHERE sku <> trim(sku)
  UNION ALL SELECT id_check, 'repeated_line' FROM r WHERE copies > 1
  UNION ALL SELECT id_check, 'late_line' FROM r
    WHERE epoch_us(loaded_at) - epoch_us(sale_time) > 86400000000
)
SELECT reason, count(*) AS lines, count(DISTINCT id_check) AS receipts FROM flags GROUP BY reason
"""
