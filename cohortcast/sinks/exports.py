"""Published exports of recipients, and reports kept as ledgers.

* Round 1: one id list per (stage_day, audience) that has recipients, as CSV
  with the importer's single header column.
* Round 2: full recipient rows, one output per audience that has recipients.
* Quarantine reports of the table checks, and the validated offer table.

An export folder holds the lists of the latest run day only, so yesterday's
disappear as a whole and an empty stage or audience has no list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.config import EXPORT_HEADER
from cohortcast.sinks.folder import ExportFolder
from cohortcast.sinks.ledger import Ledger

STAGE_LIST_SCHEMA = T.StructType(
    [
        T.StructField(EXPORT_HEADER, T.LongType()),
        T.StructField("stage_day", T.IntegerType()),
        T.StructField("audience", T.IntegerType()),
    ]
)
AUDIENCE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("push_id", T.LongType()),
        T.StructField("createdate", T.TimestampNTZType()),
        T.StructField("age_days", T.IntegerType()),
        T.StructField("stage_day", T.IntegerType()),
        T.StructField("offer", T.StringType()),
        T.StructField("audience", T.IntegerType()),
    ]
)
# CSV as the importer reads it: a header line, and quotes inside a quoted
# field doubled rather than backslash-escaped.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def stage_list_folder(spark: SparkSession, root: str) -> ExportFolder:
    return ExportFolder(spark, root, fmt="csv", options=CSV_OPTIONS)


def audience_rows_folder(spark: SparkSession, root: str, fmt: str = "parquet") -> ExportFolder:
    """Folder for full-row exports, as Parquet or as CSV with a header."""
    return ExportFolder(spark, root, fmt=fmt, options=CSV_OPTIONS if fmt == "csv" else {})


def export_projection(recipients: DataFrame, header: str = EXPORT_HEADER, keys=("stage_day", "audience")) -> DataFrame:
    """The id under the importer's header column, plus the list keys."""
    return recipients.select(F.col("push_id").alias(header), *keys)


def publish_stage_lists(recipients: DataFrame, folder: ExportFolder, run_day: dt.date | str, full_rows: bool = False) -> str:
    """Replaces the export by one list per non-empty (stage_day, audience); returns its path.

    By default a list holds only the id under the importer's header; with
    full_rows=True it holds every recipient column instead.
    Rows are rebalanced on the list keys: each list normally lands in one file,
    and adaptive execution splits a list that is much larger than the others.
    """
    lists = recipients if full_rows else export_projection(recipients)
    return folder.publish(lists.hint("rebalance", "stage_day", "audience"), run_day, ("stage_day", "audience"))


def read_stage_lists(folder: ExportFolder, path: str | None = None) -> DataFrame:
    """The lists to send (or those at `path`) as (stage_day, audience, push_id)."""
    return folder.read(STAGE_LIST_SCHEMA, path).select("stage_day", "audience", F.col(f"`{EXPORT_HEADER}`").alias("push_id"))


def publish_audience_rows(recipients: DataFrame, folder: ExportFolder, run_day: dt.date | str) -> str:
    """Replaces the export by full recipient rows, one output per non-empty audience; returns its path."""
    rows = recipients.select(*[f.name for f in AUDIENCE_ROWS_SCHEMA.fields]).hint("rebalance", "audience")
    return folder.publish(rows, run_day, ("audience",))


def read_audience_rows(folder: ExportFolder, path: str | None = None) -> DataFrame:
    return folder.read(AUDIENCE_ROWS_SCHEMA, path)


def write_quarantine(flagged: DataFrame, ledger: Ledger, key: str) -> str:
    """Appends flagged rows to a quarantine ledger (the checked table stays as it is)."""
    batch = ledger.new_batch(key)
    ledger.write(flagged, batch)
    ledger.commit(batch, key)
    return batch


def publish_offer_table(offers: DataFrame, ledger: Ledger, key: str) -> str:
    """Writes a validated long offer table (210 rows) as the current offer snapshot.

    Validation happens when the table is built, so a sheet with a missing or
    repeated stage fails before anything is written.
    """
    batch = ledger.new_batch(key)
    ledger.write(offers.coalesce(1), batch)
    ledger.commit(batch, key)
    ledger.discard_own_superseded()
    return batch
