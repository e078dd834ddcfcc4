"""Append-only tables stored in buckets by one key, so joins on it don't shuffle them.

Spark knows a table's buckets only through its catalog, so each session
registers the folder under a name made from its path. Nothing in the catalog has
to last: the number of buckets is part of the folder's name.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.sinks.fs import any_path, matching_paths


class BucketedTable:
    """Rows of `columns` (SQL column definitions) under `<root>/buckets=<n>/`, sorted by `key` in each file."""

    def __init__(self, spark: SparkSession, root: str, columns: str, key: str, buckets: int | None = None):
        self.spark, self.root, self.columns, self.key = spark, root.rstrip("/"), columns, key
        self._new_buckets = buckets

    @property
    def buckets(self) -> int:
        """Of a stored table what it has; of a new one what was asked for, or the session's shuffle partitions."""
        stored = matching_paths(self.spark, f"{self.root}/buckets=*")
        if stored:
            return int(re.search(r"buckets=(\d+)$", stored[0])[1])
        return self._new_buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def exists(self) -> bool:
        """Whether rows were ever appended (maybe none)."""
        return any_path(self.spark, f"{self.root}/buckets=*/_SUCCESS")

    def _registered(self) -> str:
        buckets = self.buckets
        path = f"{self.root}/buckets={buckets}"
        name = f"bucketed_{hashlib.md5(path.encode()).hexdigest()}"
        location = path.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.columns}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        self.spark.catalog.refreshTable(name)  # another session may have appended
        return name

    def read(self) -> DataFrame:
        return self.spark.table(self._registered())

    def append(self, rows: DataFrame) -> None:
        """Adds rows with the table's columns, as one file for each bucket that gets any."""
        name = self._registered()
        columns = self.spark.table(name).columns
        rows.select(*columns).repartition(self.buckets, F.col(self.key)).write.insertInto(name)
