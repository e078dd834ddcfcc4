"""The persistent enrolment registry: an append-only table of enrolled ids.

It is stored in buckets by id, so enrolling and keeping enrolled clients shuffle
only the day's rows, however long the registry is. Each enrolment run adds a
batch, named in a column. Ids are only ever added. The registry is never
rewritten from a lazy read of itself: new ids are computed against the current
contents, materialised, and appended, under a lock file that admits one writer
at a time.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import REGISTRY_SCHEMA
from cohortcast.sinks.fs import create_marker, path_exists, remove_marker
from cohortcast.sources.bucketed import BucketedTable


class RegistryMissing(FileNotFoundError):
    """The registry does not exist and the job may not treat it as empty."""


class RegistryBusy(RuntimeError):
    """Another writer holds the registry lock."""


def read_registry_csv(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """A registry kept as CSV with a `push_id` header (for importing an existing list).

    A missing file is an empty registry when missing_ok, else an error.
    """
    if not path_exists(spark, path):
        if missing_ok:
            return spark.createDataFrame([], REGISTRY_SCHEMA)
        raise RegistryMissing(f"no enrolment registry at {path}")
    return spark.read.schema(REGISTRY_SCHEMA).option("header", "true").csv(path)


class RegistryStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = BucketedTable(spark, self.root, "push_id BIGINT, batch STRING", "push_id", buckets)

    @property
    def lock_path(self) -> str:
        return f"{self.root}/_writer.lock"

    def exists(self) -> bool:
        """Whether a batch was ever written; a lock file alone is no registry."""
        return self.table.exists()

    def read(self, missing_ok: bool = True) -> DataFrame:
        """Stored rows as push_id BIGINT, repeats kept; a missing registry is empty or an error."""
        if not self.exists():
            if missing_ok:
                return self.spark.createDataFrame([], REGISTRY_SCHEMA)
            raise RegistryMissing(f"no enrolment registry at {self.root}")
        return self.table.read().select("push_id")

    def enrolment_days(self) -> DataFrame:
        """Per enrolled id, the first day an enrolment run added it.

        Enrolment batches are labelled `enrol-<run day>-...`; ids that only
        arrived with a copied registry have no known day (NULL).
        """
        if not self.exists():
            return self.spark.createDataFrame([], "push_id bigint, enrolled_on date")
        day = F.regexp_extract("batch", r"^enrol-(\d{4}-\d{2}-\d{2})-", 1)
        return (
            self.table.read().where(F.col("push_id").isNotNull())
            .select("push_id", F.when(day != "", F.to_date(day)).alias("_day"))
            .groupBy("push_id")
            .agg(F.min("_day").alias("enrolled_on"))
        )

    def read_batch(self, batch: str) -> DataFrame:
        """The ids of one batch; files of other batches are skipped by their statistics."""
        return self.table.read().where(F.col("batch") == batch).select("push_id")

    @contextlib.contextmanager
    def lock(self):
        """One writer at a time: an atomically created marker file.

        The marker is removed when the writer finishes, also on errors. If a
        writer's driver dies outright the marker stays and later writers fail
        with RegistryBusy; an operator removes it once no writer is running.
        """
        if not create_marker(self.spark, self.lock_path):
            raise RegistryBusy(
                f"registry {self.root} is locked by another writer; if none is running, "
                f"remove {self.lock_path}"
            )
        try:
            yield self
        finally:
            remove_marker(self.spark, self.lock_path)

    def append(self, ids: DataFrame, label: str) -> str:
        """Appends the given ids as a new batch and returns its name. Call under lock()."""
        batch = f"{label}-{uuid.uuid4().hex[:8]}"
        self.table.append(ids.select(F.col("push_id").cast("long"), F.lit(batch).alias("batch")))
        return batch

    def enrol(self, newcomers: DataFrame, label: str) -> tuple[str | None, DataFrame]:
        """Appends the newcomers not yet enrolled; returns (batch, the ids written).

        The new ids are checkpointed before the write, so the append never reads
        the files it is writing, and a rerun that finds no new id adds no batch.
        """
        with self.lock():
            current = self.read(missing_ok=True)
            fresh = (
                newcomers.select("push_id")
                .where(F.col("push_id").isNotNull())
                .distinct()
                .join(current, "push_id", "left_anti")
                .checkpoint(eager=True)
            )
            if self.exists() and fresh.isEmpty():
                return None, fresh
            batch = self.append(fresh, label)
        return batch, self.read_batch(batch)

    def seed_from(self, table: DataFrame, label: str = "seed") -> str:
        """Copies an existing registry table into this store (as its first batch)."""
        with self.lock():
            return self.append(table, label)
