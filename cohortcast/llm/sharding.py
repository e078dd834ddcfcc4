"""Deals documents into shards of near equal size, by sampled splitters.

Texts are laid out by a hash, cut into many ranges at quantiles of a sample in
which each text counts by its size, and whole ranges are dealt to shards. Copies
of a text thus share a shard; only the range of a text whose copies would fill
over half a shard is subdivided. Ranges of very many rows, such as copies of an
empty text, stay whole in their shard but are numbered in several shares.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.tables import stored

SAMPLES_PER_RANGE = 40


def shard_by_size(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", per_row: int = 8) -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot.

    size: UTF-8 bytes of the text plus `per_row`; null texts count as empty.
    Shards have near equal sums of sizes. slot numbers a shard's rows from 0
    without gaps. Repeated ids are rows of their own; a null id is kept.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(
        documents.select(
            F.col(id_col),
            (F.octet_length(text).cast("long") + per_row).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_place"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "sizes",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = max(1, total // shards)
    least_ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(32 * shards, least_ranges)

    # texts whose copies make up over half a shard: fewer than two for each shard
    heavy = rows.groupBy("_place").agg(F.sum("size").alias("size")).where(F.col("size") > share // 2).collect()
    heavy = sorted((r["_place"], -(-2 * r["size"] // share)) for r in heavy)
    heavy_at, parts = (np.array(v, np.int64) for v in zip(*heavy)) if heavy else (np.empty(0, np.int64),) * 2
    first_part = ranges + np.cumsum(parts) - parts

    # a row enters the sample with a chance in proportion to its size, by a hash that any retry repeats
    chance = F.col("size") * (SAMPLES_PER_RANGE * ranges / max(1, total))
    drawn = (F.xxhash64(F.lit("drawn"), F.col(id_col), F.col("_place")) / F.lit(2.0**64) + 0.5) < chance
    sample = np.sort(rows.where(drawn).select("_place").toPandas()["_place"].to_numpy(np.int64))
    sample = sample[~np.isin(sample, heavy_at)]
    splitters = np.unique(sample[(np.arange(1, ranges) * len(sample)) // ranges]) if len(sample) else sample

    @F.arrow_udf("int")
    def range_of(place: pa.Array, salt: pa.Array) -> pa.Array:
        p = place.to_numpy()
        out = np.searchsorted(splitters, p, "right")
        if len(heavy_at):
            i = np.minimum(np.searchsorted(heavy_at, p), len(heavy_at) - 1)
            hot = heavy_at[i] == p
            out[hot] = (first_part[i] + salt.to_numpy() % parts[i])[hot]
        return pa.array(out.astype(np.int32))

    salt = F.xxhash64(F.col(id_col), F.lit("part")).bitwiseAND(F.lit(2**62 - 1))
    dealt = rows.withColumn("_range", range_of("_place", salt))
    sizes = dealt.groupBy("_range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # one row per range

    # rows of a crowded range are numbered in shares, counted first, so that no range meets in one task
    fair = max(1, count // least_ranges)
    shares = np.ones(ranges + int(parts.sum()), np.int64)
    for r in sizes:
        if r["n"] > 2 * fair:
            shares[r["_range"]] = -(-r["n"] // fair)

    @F.arrow_udf("int")
    def share_of(own: pa.Array, row: pa.Array) -> pa.Array:
        return pa.array((row.to_numpy() % shares[own.to_numpy()]).astype(np.int32))

    counts = {r["_range"]: [(0, r["n"])] for r in sizes}
    if (shares > 1).any():
        dealt = dealt.withColumn("_share", share_of("_range", "_row"))
        counts = defaultdict(list)
        for r in dealt.groupBy("_range", "_share").agg(F.count("*").alias("n")).collect():  # a few for each shuffle partition
            counts[r["_range"]].append((r["_share"], r["n"]))
    else:
        dealt = dealt.withColumn("_share", F.lit(0))

    # largest range first, to the shard with the least so far
    loads, place = [(0, s, 0) for s in range(shards)], []
    for r in sorted(sizes, key=lambda r: (-r["size"], r["_range"])):
        load, shard, slot = heapq.heappop(loads)
        for part, n in sorted(counts[r["_range"]]):
            place.append((r["_range"], part, shard, slot))
            slot += n
        heapq.heappush(loads, (load + r["size"], shard, slot))
    table = spark.createDataFrame(place, "_range int, _share int, shard int, _first long")
    own = Window.partitionBy("_range", "_share").orderBy("_place", id_col)
    numbered = dealt.withColumn("_slot", F.row_number().over(own) - 1)
    joined = numbered.join(F.broadcast(table), ["_range", "_share"])  # at most a few shares for each shuffle partition
    return joined.select(id_col, "size", "text_crc32", "shard", (F.col("_first") + F.col("_slot")).alias("slot"))
