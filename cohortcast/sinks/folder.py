"""An export folder that holds the lists of one run day and nothing else.

Whatever picks the lists up needs no log and no library: every file under the
folder belongs to the latest run day. New lists are written beside the folder
and moved in once they are complete; the lists that they replace are moved to
`<folder>_replaced`, from where a retention job may remove them.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortcast.config import as_date
from cohortcast.sinks.fs import matching_paths, move


@dataclass
class ExportFolder:
    """Layout: `<root>/run_day=<day>/<list keys>/part-*`, with exactly one run_day."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    def shown(self) -> str | None:
        """Path of the lists to send.

        After a stop between the two moves of `publish` nothing is in the
        folder; the lists that were about to move in are complete, and count.
        """
        found = matching_paths(self.spark, f"{self.root}/run_day=*") or self._complete()
        return found[-1] if found else None

    def run_day(self) -> dt.date | None:
        """The day that the lists to send were made for."""
        path = self.shown()
        return None if path is None else dt.date.fromisoformat(re.search(r"run_day=([\d-]+)", path)[1])

    def publish(self, lists: DataFrame, run_day: dt.date | str, partition_by: tuple[str, ...]) -> str:
        """Replaces all lists in the folder by these and returns where they are.

        Lists for an earlier day than those in the folder don't replace them;
        they are kept with the replaced ones.
        """
        self._finish_stopped_publish()
        run_day, shown = as_date(run_day), self.run_day()
        attempt = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        name = f"run_day={run_day.isoformat()}"
        # a leading underscore hides the unfinished write from readers of the replaced lists
        new = f"{self.root}_replaced/_new/{attempt}/{name}"
        lists.write.format(self.fmt).options(**self.options).partitionBy(*partition_by).save(new)
        if shown is not None and shown > run_day:
            target = f"{self.root}_replaced/{attempt}/{name}"
        else:
            target = f"{self.root}/{name}"
            for old in matching_paths(self.spark, f"{self.root}/run_day=*"):
                move(self.spark, old, f"{self.root}_replaced/{attempt}/{old.rsplit('/', 1)[1]}")
        move(self.spark, new, target)
        return target

    def read(self, schema: T.StructType, path: str | None = None) -> DataFrame:
        """The lists to send (or those at `path`), with a fixed schema; none published reads as empty."""
        path = path or self.shown()
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).options(**self.options).schema(schema).option("basePath", path).load(path)

    def _complete(self) -> list[str]:
        done = matching_paths(self.spark, f"{self.root}_replaced/_new/*/run_day=*/_SUCCESS")
        return [p.rsplit("/", 1)[0] for p in done]

    def _finish_stopped_publish(self) -> None:
        if not matching_paths(self.spark, f"{self.root}/run_day=*") and (done := self._complete()):
            move(self.spark, done[-1], f"{self.root}/{done[-1].rsplit('/', 1)[1]}")
