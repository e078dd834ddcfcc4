"""Prepares a corpus for language-model training, stage by stage.

Toxic and poor texts go first, then near-duplicates and repeated passages, and
what is left is packed into training sequences. Each stage is a function of
(spark, docs, tables_dir); its result is written and read again as the next
one's documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.grades import grade_documents
from cohortcast.llm.jobs import labels, vocabulary_file
from cohortcast.llm.near_duplicates import near_duplicate_groups
from cohortcast.llm.packing import pack_documents
from cohortcast.llm.substrings import drop_repeated_passages
from cohortcast.llm.tables import settled
from cohortcast.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; null and empty texts hold nothing toxic and stay."""
    return score_toxicity(docs, labels(spark, tables_dir), into="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that have the best quality grade with a chance of at least one half; null texts are graded as empty ones."""
    graded = grade_documents(docs, labels(spark, tables_dir), into="_grade")
    best = F.coalesce(F.try_element_at("_grade.above", F.lit(-1)), F.lit(1.0))
    return graded.where(best >= 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id."""
    gone = near_duplicate_groups(docs).where("component <> doc").select(F.col("doc").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that stand earlier; other texts stay as they are."""
    cut = drop_repeated_passages(docs, into="_cut")
    changed = F.col("_cut.n_removed") > 0
    text = F.when(changed, F.col("_cut.kept")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.when(changed, F.length("_cut.kept")).otherwise(F.col("n_chars"))}
    return cut.select(*(new[c].cast(t).alias(c) if c in new else F.col(c) for c, t in docs.dtypes))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's token pieces in sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every stage to the documents table; returns the packed pieces.

    The result of each stage stays under spark.checkpoint.dir.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(partial(stage, spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
