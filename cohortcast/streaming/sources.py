"""Streaming sources of tables that arrive file by file, oldest first, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast.config import PUBLISHED_LISTS_SCHEMA, SALE_LINES_SCHEMA


def _fs_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows as they land in `source` (a landing folder, or a single Parquet file).

    Files are taken oldest first. The file source needs a folder as its base, so
    a single file is addressed through a one-character glob that matches only it.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source.rstrip("/")
    if _fs_is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def sale_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, SALE_LINES_SCHEMA, max_files_per_trigger)


def published_list_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, PUBLISHED_LISTS_SCHEMA, max_files_per_trigger)
