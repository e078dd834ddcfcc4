"""A lasting table of online buyers, kept current from each day's new rows alone.

A client is a buyer once a sale line, its receipt and a registration of the
receipt's card have all been delivered, in whatever order and however far apart.
Each delivery is joined with what earlier ones stored, first lines with receipts
(which gives cards used online), then those cards with registrations. Stored rows
are in buckets by the key they are joined on, so only the delivery is shuffled,
and sorted by it, so files without matching keys are skipped.

Every table keeps the earliest day of each key. A row delivered again changes
nothing, days may come in any order, and after a stop the same delivery is simply
added once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.sources.bucketed import BucketedTable


def key_ranges(rows: DataFrame, key: str, most: int = 32) -> list[tuple[int, int]]:
    """At most `most` ranges that hold all keys of some rows, and few others where keys come in clumps."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    slot = F.floor((F.col(key) - low) / F.lit(max(1, -(-(high - low + 1) // most))))
    return [(r[1], r[2]) for r in rows.groupBy(slot).agg(F.min(key), F.max(key)).collect()]


class BuyerTable:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        def table(name: str, columns: str) -> BucketedTable:
            return BucketedTable(spark, f"{root.rstrip('/')}/{name}", columns, columns.split()[0], buckets)

        self.lines = table("sale_receipts", "id_check BIGINT, day DATE")
        self.receipts = table("receipt_cards", "id_check BIGINT, card_number BIGINT, day DATE")
        self.cards = table("card_owners", "card_number BIGINT, push_id BIGINT, day DATE")
        self.online_cards = table("online_cards", "card_number BIGINT, day DATE")
        self.buyers = table("buyers", "push_id BIGINT, day DATE")

    def read(self) -> DataFrame:
        """(push_id, known_on): every buyer and the day its first trio of rows was complete."""
        return self.buyers.read().groupBy("push_id").agg(F.min("day").alias("known_on"))

    def add(self, client_cards: DataFrame, receipts: DataFrame, online_sales: DataFrame) -> None:
        """Adds one delivery; each row has the `day` it was delivered on."""
        lines = self._earliest(online_sales, "id_check")
        receipts = self._earliest(receipts, "id_check", "card_number")
        owners = self._earliest(client_cards, "card_number", "push_id")
        online = self._joined(lines, self.lines, receipts, self.receipts, "id_check", "card_number")
        buyers = self._joined(online, self.online_cards, owners, self.cards, "card_number", "push_id")
        # what was derived is stored first: rows that are stored have had their effect
        for table, rows in ((self.buyers, buyers), (self.online_cards, online), (self.cards, owners), (self.receipts, receipts), (self.lines, lines)):
            self._store(table, rows)

    @staticmethod
    def _earliest(rows: DataFrame, key: str, *others: str) -> DataFrame:
        found = rows.where(F.col(key).isNotNull())
        for other in others:
            if other == "card_number":
                found = found.where(F.col(other).isNotNull())
        return found.groupBy(key, *others).agg(F.min("day").alias("day")).checkpoint(eager=True)

    def _joined(self, left: DataFrame, stored_left: BucketedTable, right: DataFrame, stored_right: BucketedTable, key: str, found: str) -> DataFrame:
        """Earliest day per `found` of all pairs with equal `key` in which at least one side is new."""
        pairs = (left, right), (left, self._near(stored_right, left)), (self._near(stored_left, right), right)
        days = [
            a.select(key, F.col("day").alias("_day")).join(b, key).select(found, F.greatest("_day", "day").alias("day"))
            for a, b in pairs
        ]
        return reduce(DataFrame.unionByName, days).groupBy(found).agg(F.min("day").alias("day")).checkpoint(eager=True)

    @staticmethod
    def _near(table: BucketedTable, rows: DataFrame) -> DataFrame:
        """Stored rows within the ranges of the new rows' keys, a filter that Parquet files can be skipped by."""
        ranges = [F.col(table.key).between(a, b) for a, b in key_ranges(rows, table.key)]
        return table.read().where(reduce(lambda a, b: a | b, ranges, F.lit(False)))

    def _store(self, table: BucketedTable, rows: DataFrame) -> None:
        """Appends rows that aren't stored with the same or an earlier day."""
        keys = [c for c in rows.columns if c != "day"]
        known = self._near(table, rows).groupBy(*keys).agg(F.min("day").alias("_day"))
        new = rows.join(known, keys, "left").where(F.col("_day").isNull() | (F.col("_day") > F.col("day"))).drop("_day")
        table.append(new.checkpoint(eager=True))
