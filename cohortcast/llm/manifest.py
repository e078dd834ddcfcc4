"""Merkle manifest of a dataset: one root digest, and for each row a proof that leads to it.

Rows are leaves of one tree per group, ordered within it; the groups' roots are
leaves of the last tree. Every level is joined with itself on the computed index
of each node's siblings, and the first node of every run emits their parent. Going
back down, each node takes over its parent's proof. Leaves are numbered by range
partitions, so no group has to meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.tables import stored


def digest(*values: str | Column) -> Column:
    """SHA-256 (lowercase hex) of values: `-` for null, else their length in UTF-8 bytes, `:` and the value."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """Root digest that a leaf and its proof lead to. In each step of a proof, `*` marks the place of what is proved."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.replace(step, F.lit("*"), own), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Stored rows plus i, their place in their group (from 0), and n, the group's size."""
    in_order = rows.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    in_order = stored(in_order.withColumn("_at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_at", 33).alias("_part")
    by_part = Window.partitionBy("_group").orderBy("_part")
    parts = in_order.groupBy("_group", part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        "_group", "_part", "_first",
        (F.sum("_rows").over(by_part) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(Window.partitionBy("_group")).alias("n"),
    )
    found = in_order.withColumn("_part", part).join(parts, ["_group", "_part"])
    return found.withColumn("i", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes plus `step`: the digests of their run in order, with `*` in the node's own place."""
    others = nodes.select("_group", F.col("i").alias("_i"), F.col("digest").alias("_digest"))
    slot = F.col("i") % arity
    run = [F.struct(slot.alias("slot"), F.lit("*").alias("digest"))]
    for shift in range(1, arity):
        other = F.col("i").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("i") - slot + (slot + shift) % arity
        sibling = others.select(F.col("_group").alias("_g"), F.col("_i").alias(f"_i{shift}"), F.col("_digest").alias(f"_d{shift}"))
        nodes = nodes.join(sibling, (F.col("_group") == F.col("_g")) & (other == F.col(f"_i{shift}")), "left").drop("_g")
        run.append(F.struct((F.col(f"_i{shift}") % arity).alias("slot"), F.col(f"_d{shift}").alias("digest")))
    inside = F.filter(F.array_sort(F.array(*run)), lambda x: x["digest"].isNotNull())
    step = F.concat_ws("", F.transform(inside, lambda x: x["digest"]))
    return nodes.withColumn("step", step).drop(*(f"_{c}{s}" for c in "id" for s in range(1, arity)))


def _levels(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level below the roots, and (_group, digest, height) of the roots."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    levels, roots, nodes = [], [], leaves
    while True:
        roots.append(nodes.where("n = 1").select("_group", "digest", F.lit(len(levels)).alias("height")))
        if most <= 1:
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(stored(_with_siblings(nodes.where("n > 1"), arity), "level"))
        own = levels[-1].where(F.col("i") % arity == 0)
        up = lambda c: F.floor((F.col(c) + (arity - 1 if c == "n" else 0)) / arity).cast("long").alias(c)
        nodes = own.select("_group", up("i"), up("n"), F.sha2(F.replace("step", F.lit("*"), F.col("digest")), 256).alias("digest"))
        most = -(-most // arity)


def _proofs(levels: list[DataFrame], roots: DataFrame, leaves: DataFrame, arity: int) -> DataFrame:
    """Leaves with the columns of their group's root, whose `proof` is continued down to them."""
    carried = [c for c in roots.columns if c not in ("_group", "height", "proof")]
    above = None
    for height in range(len(levels), -1, -1):
        start = roots.where(F.col("height") == height).select("_group", F.lit(0).cast("long").alias("_i"), *carried, "proof")
        if height < len(levels):
            parents = above.select(F.col("_group").alias("_g"), F.col("_i").alias("_up"), *carried, F.col("proof").alias("_proof"))
            nodes = levels[height] if height else levels[0].select("*", F.struct(*leaves.columns).alias("_leaf"))
            on = (F.col("_group") == F.col("_g")) & (F.floor(F.col("i") / arity).cast("long") == F.col("_up"))
            own = ["_leaf"] if not height else []
            below = nodes.join(parents, on).select("_group", F.col("i").alias("_i"), *carried, F.concat(F.array("step"), "_proof").alias("proof"), *own)
        else:
            below = None
        if height == 0:
            alone = leaves.where("n = 1").select("_group", F.struct(*leaves.columns).alias("_leaf")).join(start, "_group")
            every = alone if below is None else alone.unionByName(below)
            return every.select("_leaf.*", *carried, "proof")
        above = start if below is None else start.unionByName(below)


def prove(leaves: DataFrame, group_col: str, order: list[str], leaf_col: str = "leaf", arity: int = 2) -> DataFrame:
    """Rows plus subroot, root and proof (array<string>, see `fold`), for rows that have a digest in `leaf_col`.

    Each group's leaves are ordered by `order`, and rows equal in it by digest;
    every `arity` consecutive nodes have one parent, the last run maybe fewer, until
    one is left: the subroot. Subroots are leaves of the last tree, ordered by
    group, null first. Null values of `order` come first. Other columns are returned
    as they are, but for any named as the new ones, which are replaced. Without rows
    there is no root, and the result is empty.
    """
    group = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))  # null sorts first
    leaves = leaves.drop("subroot", "root", "proof")
    rows = leaves.select(F.struct("*").alias("_row"), group.alias("_group"), F.col(leaf_col).alias("digest"), *(F.col(c).alias(f"_by{k}") for k, c in enumerate(order)))
    numbered = _numbered(stored(rows, "digests"), [*(f"_by{k}" for k in range(len(order))), "digest"])
    numbered = stored(numbered.select("_group", "i", "n", "digest", "_row"), "numbered")
    levels, roots = _levels(numbered, arity)
    subroots = stored(roots, "subroots")
    tops = _numbered(subroots.select(F.lit("").alias("_group"), F.col("_group").alias("_of"), "digest", "height"), ["_of"])
    tops = stored(tops.select("_group", "i", "n", "digest", F.struct("_of", "height").alias("_row")), "numbered")
    top_levels, top = _levels(tops, arity)
    top = top.select("_group", "height", F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    ends = _proofs(top_levels, top, tops, arity)
    ends = stored(ends.select(F.col("_row._of").alias("_group"), "_row.height", F.col("digest").alias("subroot"), "root", "proof"), "subroots")
    return _proofs(levels, ends, numbered, arity).select("_row.*", "subroot", "root", "proof")
