"""Client registrations that arrive as text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import CLIENT_CARDS_SCHEMA
from cohortcast.functions.dates import parse_createdate

CREATEDATE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def typed_createdate(text: str) -> Column:
    """Date with or without a time as TIMESTAMP_NTZ; empty is NULL, anything else fails the job."""
    value = F.col(text)
    unreadable = F.raise_error(F.concat(F.lit("unreadable createdate: "), value)).cast("timestamp_ntz")
    parsed = F.coalesce(parse_createdate(value), unreadable)
    return F.when(value.isNull() | (value == ""), F.lit(None)).when(value.rlike(CREATEDATE), parsed).otherwise(unreadable)


def load_registrations(spark: SparkSession, text_path: str, table_path: str) -> DataFrame:
    """Reads lines of push_id,card_number,createdate and writes them as the typed client table.

    An empty field is NULL, and a date alone is its midnight. A number or
    createdate that can't be read fails the load.
    """
    lines = spark.read.schema("push_id long, card_number long, createdate string").option("mode", "FAILFAST").csv(text_path)
    typed = lines.select("push_id", "card_number", typed_createdate("createdate").alias("createdate"))
    typed.write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(CLIENT_CARDS_SCHEMA).parquet(table_path)
