"""Results of sends while they run: who on each published list buys online soon after.

Lists and sale lines arrive in one stream query, in any order. Each micro-batch
stores its new facts, then works out anew the lists of just those run days whose
figures it can change: the days it brings lists for, and those with lists
published up to `days` days before one of its sales. Figures are replaced, never
added to, so a batch that runs again after a stop counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.config import PUBLISHED_LISTS_SCHEMA
from cohortcast.sinks.ledger import Ledger
from cohortcast.streaming.jobs import StreamPaths, run_until_caught_up

ENTRIES_SCHEMA = T.StructType([*PUBLISHED_LISTS_SCHEMA.fields, T.StructField("published_on", T.DateType())])
SALES_SCHEMA = T.StructType(
    [
        T.StructField("id_check", T.LongType()),
        T.StructField("first_sale", T.TimestampNTZType()),
        T.StructField("last_sale", T.TimestampNTZType()),
        T.StructField("sale_date", T.DateType()),
    ]
)
RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("run_day", T.DateType()),
        T.StructField("stage_day", T.IntegerType()),
        T.StructField("audience", T.IntegerType()),
        T.StructField("recipients", T.LongType()),
        T.StructField("buyers", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def send_results(entries: DataFrame, sales: DataFrame, client_cards: DataFrame, receipts: DataFrame, days: int) -> DataFrame:
    """Recipients and buyers of each list.

    sales: (id_check, sale_date, first_sale, last_sale). The time in which a
    purchase counts starts on one date and ends on a later one, so the first and last
    sale of each date tell whether any sale falls into it. A card or client with
    very many purchases is thus one row a date before it meets the lists.
    """
    span = F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale")
    cards = receipts.select("id_check", "card_number").where(F.col("card_number").isNotNull())
    by_card = sales.join(cards, "id_check").groupBy("card_number", "sale_date").agg(*span)
    owners = client_cards.select("card_number", "push_id").distinct()
    bought = by_card.join(owners, "card_number").groupBy("push_id", "sale_date").agg(*span)
    reached = entries.groupBy("run_day", "stage_day", "audience", "push_id").agg(F.min("published_at").alias("reached_at"))
    until = F.col("reached_at") + F.make_dt_interval(days=F.lit(days))
    soon = (reached["push_id"] == bought["push_id"]) & (F.col("last_sale") >= F.col("reached_at")) & (F.col("first_sale") < until)
    within = F.col("sale_date").between(F.to_date("reached_at"), F.to_date(until))
    buyers = reached.join(bought, soon & within, "left_semi").withColumn("_buys", F.lit(1))
    others = reached.withColumn("_buys", F.lit(0))
    lists = others.unionByName(buyers).groupBy("run_day", "stage_day", "audience")
    return lists.agg(F.count_if(F.col("_buys") == 0).alias("recipients"), F.count_if(F.col("_buys") == 1).alias("buyers"))


class SendResults:
    """Tables under `paths.output`: list entries, sales by receipt and date, and the results of every list."""

    def __init__(self, spark: SparkSession, paths: StreamPaths, days: int = 3):
        if days < 1:
            raise ValueError("days must be 1 or more")
        self.paths, self.days = paths, days
        self.entries, self.sales, self.results = (Ledger(spark, f"{paths.output}/{name}") for name in ("entries", "sales", "results"))

    def follow(self, lists: DataFrame, sale_lines: DataFrame, client_cards: DataFrame, receipts: DataFrame) -> None:
        """Takes in all lists and sale lines that have arrived; results are current after each micro-batch."""
        both = lists.unionByName(sale_lines.select("id_check", "sale_time"), allowMissingColumns=True)

        def write_batch(batch: DataFrame, epoch: int) -> None:
            key = f"epoch-{epoch}"
            if self.results.is_committed(key):
                return
            entries = batch.where("push_id IS NOT NULL").select(*PUBLISHED_LISTS_SCHEMA.names, F.to_date("published_at").alias("published_on"))
            sales = batch.where("id_check IS NOT NULL").groupBy("id_check", F.to_date("sale_time").alias("sale_date"))
            sales = sales.agg(F.min("sale_time").alias("first_sale"), F.max("sale_time").alias("last_sale"))
            # few files: whole lists of a day lie together, and sales are found by the dates that their files span
            self._store(self.entries, entries.distinct().hint("rebalance", "run_day"), key, ("run_day", "published_on"))
            self._store(self.sales, sales.hint("rebalance"), key)
            changed = batch.select("run_day", F.to_date("sale_time").alias("sale_date")).distinct().collect()  # calendar days
            results = self._anew({r.run_day for r in changed} - {None}, {r.sale_date for r in changed} - {None}, client_cards, receipts)
            self._store(self.results, results.withColumn("epoch", F.lit(epoch).cast("long")), key)

        run_until_caught_up(both.writeStream.foreachBatch(write_batch), self.paths.checkpoint)

    @staticmethod
    def _store(ledger: Ledger, rows: DataFrame, key: str, partition_by: tuple[str, ...] = ()) -> None:
        """Facts that a stopped run of the same batch has committed are there already."""
        if not ledger.is_committed(key):
            batch = ledger.new_batch(key)
            ledger.write(rows, batch, partition_by)
            ledger.commit(batch, key)

    def _anew(self, run_days: set[dt.date], sale_dates: set[dt.date], client_cards: DataFrame, receipts: DataFrame) -> DataFrame:
        """Results of the run days given and of those that sales on these dates can change."""
        entries = self.entries.read_committed(ENTRIES_SCHEMA)
        stored = entries.select("run_day", "published_on").distinct().collect()  # partitions, so no column is read
        back = [dt.timedelta(n) for n in range(self.days + 1)]
        run_days = run_days | {r.run_day for r in stored if any(r.published_on + n in sale_dates for n in back)}
        dates = {r.published_on + n for r in stored if r.run_day in run_days for n in back}
        sales = self.sales.read_committed(SALES_SCHEMA).where(F.col("sale_date").isin(sorted(dates)))
        return send_results(entries.where(F.col("run_day").isin(sorted(run_days))), sales, client_cards, receipts, self.days)

    def read(self) -> DataFrame:
        """(run_day, stage_day, audience, recipients, buyers): the latest results of every list."""
        rows = self.results.read_committed(RESULTS_SCHEMA)
        last = F.max_by(F.struct("recipients", "buyers"), "epoch").alias("last")
        return rows.groupBy("run_day", "stage_day", "audience").agg(last).select("run_day", "stage_day", "audience", "last.*")
