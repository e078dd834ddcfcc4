"""The manifest against a tree built in plain Python, and what tampering does to it."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import jobs
from cohortcast.llm.manifest import digest, fold, prove


def plain_digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def plain_tree(level, arity):
    """(root, function from a leaf's place to the siblings on its way up)."""
    levels = [level]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + arity]).encode()).hexdigest() for i in range(0, len(last), arity)])

    def siblings(i):
        out = ""
        for nodes in levels[:-1]:
            run = i // arity * arity
            out += "".join(x for j, x in enumerate(nodes[run : run + arity], run) if j != i)
            i //= arity
        return out

    return levels[-1][0], siblings


@pytest.mark.parametrize("arity", [2, 3])
def test_roots_and_proofs(spark, arity):
    # one group of a single row, one without a name, and ids that are null or repeated
    langs = ["solo"] + [[None, "de", "en", "fr", "", "é"][min(i % 7, 5)] for i in range(1, 50)]
    rows = [(None if i == 8 else i - i % 9 // 8, lang, f"text {i}") for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    table = table.withColumns({"leaf": digest("doc_id", "lang", "text"), "root": F.lit("old"), "i": F.lit(3), "_group": F.lit("x"), "digest": F.lit(0)})
    found = prove(table, "lang", ["doc_id"], arity=arity).withColumn("folded", fold("leaf", "proof"))
    assert found.columns == ["doc_id", "lang", "text", "leaf", "i", "_group", "digest", "subroot", "root", "proof", "folded"]
    got = {r.text: r for r in found.collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, plain_digest(*row), row[2]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])], arity) for g in order}
    root, above = plain_tree([trees[g][0] for g in order], arity)
    for g in order:
        for i, (_, _, leaf, text) in enumerate(sorted(groups[g])):
            r = got[text]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, trees[g][0], root, root)
            assert "".join(r.proof).replace("*", "") == trees[g][1](i) + above(order.index(g))


def test_empty_and_single_tables(spark):
    table = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string").withColumn("leaf", digest("doc_id", "lang", "text"))
    assert prove(table.limit(0), "lang", ["doc_id"]).count() == 0
    (only,) = prove(table, "lang", ["doc_id"]).collect()
    assert only.leaf == only.subroot == only.root == plain_digest(1, None, None) and only.proof == []


def test_only_tampered_documents_fail(spark, odd_dir):
    from zlib import crc32

    rows = jobs.proved_documents(spark, odd_dir)
    assert rows.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    n_chars = {r.doc_id: r.n_chars for r in jobs.documents(spark, odd_dir, "doc_id", "n_chars").collect()}
    for r in rows.collect():
        assert r.verified == (crc32(str(r.doc_id).encode()) % 7 != 0 or n_chars[r.doc_id] is None)
