"""Structured Streaming jobs over online sale lines.

Each job reads the sale-line stream and writes through foreachBatch into
append-only ledgers (see cohortcast.sinks.ledger). A micro-batch commits under
its epoch key; a replayed epoch that already committed is skipped, and one that
wrote without committing is invisible to readers and written again. Together
with the stream checkpoint this gives exactly-once tables across restarts,
without deleting anything. Results are read from the ledgers once the stream
has caught up.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.config import SALE_LINES_SCHEMA
from cohortcast.operators.buyers import exclude_buyers
from cohortcast.sinks.ledger import Ledger

_DAY_MICROS = 24 * 3600 * 1_000_000
_HOUR_MICROS = 3600 * 1_000_000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and output."""

    checkpoint: str
    output: str


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Processes everything available now, in micro-batches, then stops."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _already_committed(ledger: Ledger, key: str) -> bool:
    return ledger.is_committed(key)


# -- clean sale-line table -------------------------------------------------

CLEAN_LINES_SCHEMA = T.StructType(
    list(SALE_LINES_SCHEMA.fields) + [T.StructField("sale_month", T.DateType())]
)


def _sale_month(c: str = "sale_time"):
    """First day of the sale's month: the partition of the stored lines.

    Copies of a line share its sale time, so a copy is always looked up in the
    partition of its first delivery; months keep partitions large and few.
    """
    return F.trunc(F.to_date(c), "month")


def stored_months(ledger: Ledger, months: list[dt.date | None]) -> DataFrame:
    """Stored lines of the given sale months."""
    known = F.col("sale_month").isin([m for m in months if m is not None])
    return ledger.read_committed(CLEAN_LINES_SCHEMA).where(known | F.col("sale_month").isNull() if None in months else known)


def ingest_sale_lines(stream: DataFrame, paths: StreamPaths) -> None:
    """Appends each arriving line once to the clean sale-line table at paths.output.

    Copies inside a micro-batch are dropped by key; copies of lines already
    stored are found by an anti join against the stored lines of the same sale
    months only: the batch's few months are filter values, so the scan prunes to
    their partitions. Nothing is dropped for lateness.
    """
    spark = stream.sparkSession
    ledger = Ledger(spark, paths.output)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        key = f"epoch-{epoch}"
        if _already_committed(ledger, key):
            return
        lines = batch.dropDuplicates(["id_check", "line_no"]).withColumn("sale_month", _sale_month())
        stored = stored_months(ledger, [r[0] for r in lines.select("sale_month").distinct().collect()])
        fresh = lines.join(stored.select("id_check", "line_no"), ["id_check", "line_no"], "left_anti")
        b = ledger.new_batch(key)
        ledger.write(fresh, b, partition_by=("sale_month",))
        ledger.commit(b, key)

    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), paths.checkpoint)


def read_clean_sale_lines(spark: SparkSession, output: str) -> DataFrame:
    return Ledger(spark, output).read_committed(CLEAN_LINES_SCHEMA).select(
        *[f.name for f in SALE_LINES_SCHEMA.fields]
    )


# -- online receipts, and what they make of clients ------------------------

ONLINE_RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("id_check", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("first_loaded_at", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
    ]
)


def record_online_receipts(stream: DataFrame, paths: StreamPaths) -> None:
    """Keeps which receipts have online sale lines, and from when.

    Only facts of the sale lines are stored. Who the buyers are is worked out
    when the set is read, since a card may be registered after its purchase and
    a receipt may arrive after its sale lines.
    """
    ledger = Ledger(stream.sparkSession, paths.output)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        key = f"epoch-{epoch}"
        if _already_committed(ledger, key):
            return
        found = batch.groupBy("id_check", F.to_date("sale_time").alias("sale_date")).agg(
            F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("lines")
        )
        b = ledger.new_batch(key)
        ledger.write(found, b)
        ledger.commit(b, key)

    run_until_caught_up(stream.writeStream.foreachBatch(write_batch), paths.checkpoint)


def _online_cards(spark: SparkSession, output: str, receipts: DataFrame) -> DataFrame:
    """Recorded online receipts with their cards: (id_check, sale_date, first_loaded_at, lines, card_number)."""
    online = Ledger(spark, output).read_committed(ONLINE_RECEIPTS_SCHEMA).drop("batch")
    cards = receipts.select("id_check", "card_number").where(F.col("card_number").isNotNull())
    return online.join(cards.join(online, "id_check", "left_semi").distinct(), "id_check")


def _known_cards(client_cards: DataFrame) -> DataFrame:
    return client_cards.select("card_number", "push_id").where(F.col("card_number").isNotNull()).distinct()


def read_buyer_set(spark: SparkSession, output: str, client_cards: DataFrame, receipts: DataFrame) -> DataFrame:
    """(push_id, first_loaded_at): online buyers by the cards and receipts known now."""
    cards = _online_cards(spark, output, receipts).groupBy("card_number").agg(F.min("first_loaded_at").alias("first_loaded_at"))
    return (
        _known_cards(client_cards)
        .join(cards, "card_number")
        .groupBy("push_id")
        .agg(F.min("first_loaded_at").alias("first_loaded_at"))
    )


def read_daily_buyers(spark: SparkSession, output: str, client_cards: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per sale day: distinct buyers and the lines of their receipts, late lines counted on their sale day."""
    found, known = _online_cards(spark, output, receipts), _known_cards(client_cards)
    buyers = (
        found.select("sale_date", "card_number")
        .distinct()
        .join(known, "card_number")
        .groupBy("sale_date")
        .agg(F.count_distinct("push_id").alias("buyers"))
    )
    linked = found.join(known, "card_number", "left_semi").select("id_check").distinct()
    online = Ledger(spark, output).read_committed(ONLINE_RECEIPTS_SCHEMA)
    lines = online.join(linked, "id_check", "left_semi").groupBy("sale_date").agg(F.sum("lines").alias("lines"))
    return buyers.join(lines, "sale_date").select("sale_date", "buyers", "lines")


def current_recipients(start_list: DataFrame, buyers: DataFrame) -> DataFrame:
    """The starting list without the rows of clients who have bought since, by the rule of the daily lists."""
    return exclude_buyers(start_list, buyers.select("push_id"))


# -- arrival lateness ------------------------------------------------------

LATENESS_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("late_lines", T.LongType()),
        T.StructField("max_delay_hours", T.DoubleType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def monitor_lateness(stream: DataFrame, paths: StreamPaths) -> None:
    """Per sale day: lines, lines loaded more than 24 hours after the sale, and the largest delay.

    A streaming aggregation (state: one row per sale day) in update mode; each
    micro-batch appends the days whose figures changed, tagged with the epoch.
    """
    spark = stream.sparkSession
    ledger = Ledger(spark, paths.output)
    delay = F.timestamp_diff("MICROSECOND", F.col("sale_time"), F.col("loaded_at"))
    per_day = stream.groupBy(F.to_date("sale_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((delay > F.lit(_DAY_MICROS)).cast("long")).alias("late_lines"),
        F.max(delay / F.lit(float(_HOUR_MICROS))).alias("max_delay_hours"),
    )

    def write_batch(batch: DataFrame, epoch: int) -> None:
        key = f"epoch-{epoch}"
        if _already_committed(ledger, key):
            return
        b = ledger.new_batch(key)
        ledger.write(batch.withColumn("epoch", F.lit(epoch).cast("long")), b)
        ledger.commit(b, key)

    run_until_caught_up(
        per_day.writeStream.outputMode("update").foreachBatch(write_batch), paths.checkpoint
    )


def read_lateness(spark: SparkSession, output: str) -> DataFrame:
    """The latest figures of each sale day."""
    rows = Ledger(spark, output).read_committed(LATENESS_SCHEMA)
    latest = rows.groupBy("sale_date").agg(F.max("epoch").alias("epoch"))
    return rows.join(latest, ["sale_date", "epoch"], "left_semi").select(
        "sale_date", "lines", "late_lines", "max_delay_hours"
    )
