"""Typed readers for the campaign's input tables.

Every table is read with a fixed schema, so a drifting file fails loudly instead
of changing types downstream, and Parquet column pruning and filter pushdown work
against the declared columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast.config import (
    CLIENT_CARDS_SCHEMA,
    OFFER_GRID_SCHEMA,
    RECEIPTS_SCHEMA,
    REGISTRY_SCHEMA,
    SALE_LINES_SCHEMA,
)
from cohortcast.sinks.fs import path_exists

TABLE_SCHEMAS: dict[str, StructType] = {
    "client_cards": CLIENT_CARDS_SCHEMA,
    "receipts": RECEIPTS_SCHEMA,
    "online_sales": SALE_LINES_SCHEMA,
    "push_registry": REGISTRY_SCHEMA,
    "offer_grid": OFFER_GRID_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table `<tables_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class CampaignTables:
    """The five inputs of a campaign run, as lazy DataFrames."""

    client_cards: DataFrame
    receipts: DataFrame
    online_sales: DataFrame
    push_registry: DataFrame
    offer_grid: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "CampaignTables":
        """A missing registry counts as empty, as before the first enrolment."""
        found = {name: read_table(spark, tables_dir, name) for name in TABLE_SCHEMAS if name != "push_registry"}
        if path_exists(spark, table_path(tables_dir, "push_registry")):
            return cls(**found, push_registry=read_table(spark, tables_dir, "push_registry"))
        return cls(**found, push_registry=spark.createDataFrame([], REGISTRY_SCHEMA))

    def with_registry(self, registry: DataFrame) -> "CampaignTables":
        return CampaignTables(
            self.client_cards, self.receipts, self.online_sales, registry, self.offer_grid
        )

    def with_online_sales(self, online_sales: DataFrame) -> "CampaignTables":
        return CampaignTables(
            self.client_cards, self.receipts, online_sales, self.push_registry, self.offer_grid
        )


def tables_size(spark: SparkSession, tables_dir: str) -> int:
    """Bytes of the input tables, from file-system metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in TABLE_SCHEMAS:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return int(total)
