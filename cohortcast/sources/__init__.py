"""Readers: input tables, the stored registry, the offer sheet and JDBC."""

from cohortcast.sources.tables import CampaignTables, read_table, table_path

__all__ = ["CampaignTables", "read_table", "table_path"]
