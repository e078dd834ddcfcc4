"""Append-only ledger of batches with commit records.

Every write lands in its own batch folder `<root>/batch=<id>/...` and becomes
visible only once a commit row for it is appended to `<root>/_commits`. Nothing
is ever deleted or overwritten:

* a table is replaced by committing a newer batch, and a run stopped halfway
  leaves the previous one current;
* a batch replayed after a failure (same logical key, new batch id) is
  committed at most once per key, so readers count it once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.sinks.fs import path_exists, remove_tree

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
    ]
)


class Ledger:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self._written: list[str] = []

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def new_batch(self, key: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{key}-{stamp}-{uuid.uuid4().hex[:8]}"

    def batch_path(self, batch: str) -> str:
        return f"{self.root}/batch={batch}"

    def write(self, df: DataFrame, batch: str, partition_by: tuple[str, ...] = ()) -> None:
        """Writes one batch; it stays invisible to committed reads until commit()."""
        writer = df.write.mode("append").format(self.fmt).options(**self.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.append(batch)
        writer.save(self.batch_path(batch))

    def commit(self, batch: str, key: str, rows: int | None = None) -> None:
        """Appends the commit row under `_commits/key=<key>/`, so whether a key has
        committed is one folder lookup, however long the ledger grows."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(batch, key, now, rows)], COMMITS_SCHEMA)
        row.coalesce(1).write.mode("append").partitionBy("key").parquet(self.commits_path)

    def is_committed(self, key: str) -> bool:
        return path_exists(self.spark, f"{self.commits_path}/key={key}")

    def commits(self) -> DataFrame:
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMITS_SCHEMA)
        return self.spark.read.schema(COMMITS_SCHEMA).parquet(self.commits_path)

    def committed_keys(self) -> set[str]:
        """Keys with a commit; the list is as long as the number of batches, not rows."""
        return {r["key"] for r in self.commits().select("key").distinct().collect()}

    def first_commit_per_key(self) -> DataFrame:
        w = Window.partitionBy("key").orderBy("committed_at", "batch")
        return (
            self.commits()
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1)
            .select("batch", "key", "committed_at")
        )

    def latest_batch(self) -> str | None:
        row = self.commits().orderBy(F.desc("committed_at"), F.desc("batch")).select("batch").first()
        return None if row is None else row["batch"]

    def discard_own_superseded(self) -> list[str]:
        """Deletes batches this ledger object wrote earlier in this run and that are
        no longer the latest commit. Batches written by other runs are never touched;
        they stay superseded (invisible to current reads) until retention removes them.
        """
        latest = self.latest_batch()
        gone = [b for b in self._written if b != latest]
        for b in gone:
            remove_tree(self.spark, self.batch_path(b))
        self._written = [b for b in self._written if b == latest]
        return gone

    def read_batch(self, batch: str, schema: T.StructType) -> DataFrame:
        """One batch with the given schema (data plus partition columns).

        A batch that wrote no rows has no folder; it reads as an empty frame.
        """
        path = self.batch_path(batch)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.format(self.fmt)
            .options(**self.options)
            .schema(schema)
            .option("basePath", path)
            .load(path)
        )

    def read_committed(self, schema: T.StructType) -> DataFrame:
        """All batches, each logical key counted once (its first commit), with a `batch` column.

        The batch folders are partitions of one dataset; the semi join with the
        commit list lets dynamic partition pruning skip uncommitted or replayed
        batches instead of reading them.
        """
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        data = (
            self.spark.read.format(self.fmt)
            .options(**self.options)
            .schema(full)
            .option("basePath", self.root)
            .load(self.root)
        )
        return data.join(self.first_commit_per_key().select("batch"), "batch", "left_semi")
