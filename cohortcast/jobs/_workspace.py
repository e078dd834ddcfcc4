"""Where a writing job keeps its registry, exports and stream progress.

Given a state folder, jobs go on from what earlier runs left there. Without one,
each run works in a fresh folder under the session's checkpoint directory. Input
tables are read-only, so a new state folder starts with a copy of the stored
registry, if there is one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cohortcast.sinks.fs import checkpoint_root, new_workspace, path_exists
from cohortcast.sources.registry import RegistryStore
from cohortcast.sources.tables import CampaignTables, table_path


@dataclass(frozen=True)
class Workspace:
    root: str
    tables: CampaignTables
    registry: RegistryStore

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def open_workspace(
    spark: SparkSession, tables_dir: str, name: str, state_dir: str | None = None, seed_registry: bool = True
) -> Workspace:
    root = state_dir.rstrip("/") if state_dir else new_workspace(spark, name)
    checkpoint_root(spark)
    tables = CampaignTables.load(spark, tables_dir)
    registry = RegistryStore(spark, f"{root}/registry")
    if seed_registry and not registry.exists() and path_exists(spark, table_path(tables_dir, "push_registry")):
        registry.seed_from(tables.push_registry)
    return Workspace(root, tables, registry)
