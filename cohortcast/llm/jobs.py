"""One job per operator, over the corpus tables in a folder.

Each takes (spark, tables_dir) and returns one row per document (or piece, or
vector) with its id and a digest of the operator's output, so that results of
two runs or versions can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.alignment import align_tokens
from cohortcast.llm.contamination import remove_test_items
from cohortcast.llm.embeddings import link_vectors
from cohortcast.llm.grades import grade_documents
from cohortcast.llm.manifest import digest, fold, prove
from cohortcast.llm.near_duplicates import near_duplicate_groups
from cohortcast.llm.packing import pack_documents
from cohortcast.llm.pieces import encode_and_decode
from cohortcast.llm.rules import apply_quality_rules
from cohortcast.llm.sharding import shard_by_size
from cohortcast.llm.substrings import drop_repeated_passages
from cohortcast.llm.suffixes import drop_shared_strings
from cohortcast.llm.toxicity import score_toxicity


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*(columns or ("doc_id", "text")))


def vocabulary_file(name: str) -> str:
    """A file in the folder of public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document before and after passages of 20 words seen earlier are cut."""
    out = drop_repeated_passages(documents(spark, tables_dir), words=20)
    kept = F.sha2(F.coalesce("passages.kept", F.lit("")), 256)
    return out.select("doc_id", "passages.n_words", "passages.n_removed", kept.alias("kept_sha256"))


def shared_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document before and after strings of 50 bytes from earlier documents are cut."""
    out = drop_shared_strings(documents(spark, tables_dir), length=50)
    cut = ("strings.n_bytes", "strings.n_removed", "strings.n_spans")
    return out.select("doc_id", *cut, F.sha2("strings.kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, tables_dir), vocabulary_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and digest of the text decoded from them."""
    out = encode_and_decode(documents(spark, tables_dir), vocabulary_file("piece_bpe_32k.model"))
    ids = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def size_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt into 24 shards of near equal size in bytes; copies of a text stay together."""
    out = shard_by_size(documents(spark, tables_dir), shards=24)
    law = F.lit("bytes").alias("law")
    return out.select("doc_id", "size", "text_crc32", law, "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of each document, the chance of the best grade, and whether it is kept."""
    out = grade_documents(documents(spark, tables_dir), labels(spark, tables_dir))
    best = F.coalesce(F.try_element_at("grade.above", F.lit(-1)), F.lit(1.0))
    return out.select("doc_id", F.col("grade.expected").alias("expected_grade"), best.alias("p_best"), (best >= 0.5).alias("kept"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the ids is never learned from, so that its labels can test the score."""
    def fifth(doc_id: str):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5

    out = score_toxicity(documents(spark, tables_dir), labels(spark, tables_dir), train=fifth("_id") != 0)
    return out.select("doc_id", (fifth("doc_id") == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and the verdict of the base and learned quality rules."""
    out = apply_quality_rules(documents(spark, tables_dir), labels(spark, tables_dir))
    first = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return out.select("doc_id", *(f"rules.{c}" for c in first))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document is in; the least id of a group is kept."""
    out = near_duplicate_groups(documents(spark, tables_dir))
    return out.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates of each embedding at cosine 0.95, and the group that they lead to."""
    out = link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), cosine=0.95)
    return out.select(F.col("vec").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("vec") == F.col("component")).alias("kept"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in each document."""
    out, _ = align_tokens(documents(spark, tables_dir), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def proved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's digest and proof in the dataset's manifest, tried on rows of which some were tampered with."""
    docs = documents(spark, tables_dir, "doc_id", "source", "lang", "n_chars", "text")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    own = digest("doc_id", "source", "lang", "n_chars", "text")
    leaves = docs.select("doc_id", "lang", own.alias("leaf"), F.when(tampered, digest("doc_id", "source", "lang", n_chars, "text")).alias("found"))
    proved = prove(leaves, "lang", ["doc_id"]).withColumn("folded_root", fold(F.coalesce("found", "leaf"), "proof"))
    siblings = F.translate(F.concat_ws("", "proof"), "*", "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and those items."""
    out = remove_test_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), words=10)
    items = F.col("tests.items")
    return out.select("doc_id", "tests.n_words", "tests.n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("tests.n_hit") > 0).alias("contaminated"))
