"""Links within groups of rows, and the components that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.tables import stored

#: Rows that meet in one comparison come from at most two blocks of about this many.
BLOCK = 1000


def in_blocks(rows: DataFrame, item: str) -> DataFrame:
    """Rows plus `pair`: groups of over BLOCK rows are split, and every two blocks meet under one pair number.

    Column n has the size of each row's group, and is dropped. A block also meets
    itself alone, and column `block` tells the two of a pair apart, so that no two
    rows need be compared twice.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(item), F.greatest(blocks, F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)
    # blocks i <= j meet under i * blocks + j
    pair = F.transform(others, lambda o: F.least(own, o) * blocks + F.greatest(own, o))
    return rows.withColumn("block", own).withColumn("pair", F.explode(pair)).drop("n")


def links_in_groups(members: DataFrame, key: str, content: DataFrame, compare: Callable) -> DataFrame:
    """Links (a, b) between the members of each group, enough for all that are linked to end in one component.

    members: key, doc, weight; content: doc and the column to compare by. compare:
    for `mapInArrow`, turns rows (key, part, doc, content) sorted by the first three
    into links of each document with the least that it reaches. A group heavier than
    BLOCK is dealt into blocks that all hold its first document; most members of a
    group of near copies are linked to it there. Only the others are then brought
    together with every other block.
    """
    (column,) = set(content.columns) - {"doc"}
    sizes = members.groupBy(key).agg(F.ceil(F.sum("weight") / BLOCK).alias("blocks"), F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes.where("n > 1").drop("n"), "group_sizes")
    block = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)

    def linked(parts: DataFrame, name: str) -> DataFrame:
        # stored, so that its size is known before the join: while it is small, what is compared stays where it is
        rows = stored(parts.select(key, "part", "doc"), name).join(content, "doc").select(key, "part", "doc", column)
        return rows.repartition(key, "part").sortWithinPartitions(key, "part", "doc").mapInArrow(compare, "a long, b long")

    sized = members.join(sizes, key)
    parts = F.when(F.col("doc") == F.col("first"), every).otherwise(F.array(block))
    found = linked(sized.withColumn("part", F.explode(parts)), "parts")
    if sizes.where("blocks > 1").isEmpty():
        return found
    found, large = stored(found, "group_links"), sized.where("blocks > 1")
    with_first = found.select(F.col("a").alias("doc"), F.col("b").alias("first"))
    left = stored(large.where(F.col("doc") != F.col("first")).join(with_first, ["doc", "first"], "left_anti"), "unlinked")
    if left.isEmpty():
        return found
    shares = left.groupBy(key).agg(F.ceil(F.sum("weight") / BLOCK).alias("shares"))
    share = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("shares"))
    guests = left.join(shares, key).withColumn("block", F.explode(F.array_remove(every, block))).withColumn("part", F.col("block") * F.col("shares") + share)
    hosts = large.join(shares, key).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    hosts = hosts.withColumn("part", block * F.col("shares") + F.col("share"))
    return found.unionByName(linked(guests.select(key, "part", "doc").unionByName(hosts.select(key, "part", "doc")), "parts"))


def each_group(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Groups of rows with equal first `keys` columns, from rows sorted by them."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for i in range(keys):
            v = batch.column(i).to_numpy()
            new[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(new).tolist()]
        for i, j in zip(cuts, cuts[1:]):
            yield batch.slice(i, j - i)
        rest = batch.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def least_reached(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For rows 0..n-1, the least row that links lead to. near(i, others) tells which of `others` are linked to i.

    Each row is compared only with rows that nothing has reached yet, so a
    group of mutually similar rows costs about one comparison for each.
    """
    label, left = np.arange(n), np.arange(n)
    while len(left):
        queue, root, left = [left[0]], left[0], left[1:]
        while queue and len(left):
            found = near(queue.pop(), left)
            label[left[found]] = root
            queue += left[found].tolist()
            left = left[~found]
    return label


def components(links: DataFrame) -> DataFrame:
    """(a, b) links -> (node, component): the least node that links lead to, for every node with one.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its least one, then its smaller neighbours and itself.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, last = stored(edges, "links"), None
    while True:
        count, total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == last or not count:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        last = (count, total)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
        edges = larger.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a")
        edges = stored(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
