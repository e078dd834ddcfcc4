import random
import re

import numpy as np
import pytest

from cohortcast.llm import repeats
from cohortcast.llm.names import word_symbols
from cohortcast.llm.substrings import drop_repeated_passages
from cohortcast.llm.suffixes import drop_shared_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(docs, n):
    """Brute force: words left when windows of n words that start earlier are cut."""
    seen, out = set(), {}
    for d, text in sorted((r for r in docs if r[0] is not None), key=lambda r: r[0]):
        w = WORD.findall(text or "")
        gone = set()
        for i in range(len(w) - n + 1):
            key = tuple(w[i : i + n])
            if key in seen:
                gone.update(range(i, i + n))
            seen.add(key)
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def kept_bytes(docs, n):
    seen, out = set(), {}
    for d, text in sorted(docs, key=lambda r: r[0]):
        b = (text or "").encode()
        own = [b[i : i + n] for i in range(len(b) - n + 1)]
        gone = sorted({j for i, s in enumerate(own) if s in seen for j in range(i, i + n)})
        seen.update(own)
        runs = sum(1 for i, j in enumerate(gone) if not i or gone[i - 1] != j - 1)
        out[d] = (len(b), len(gone), runs, bytes(x for i, x in enumerate(b) if i not in set(gone)))
    return out


def corpus(seed, size=60):
    """Made-up texts: random words, shared passages, copies, runs of one word, and odd rows."""
    rng = random.Random(seed)
    words = ["ab", "é", "the", "Of", "x1", " y", "long" * 9, "q"]
    passage = [" ".join(rng.choices(words, k=k)) for k in (6, 14, 40)]
    docs = [(0, None), (1, ""), (2, " \n\t "), (3, "the " * 90), (4, "the " * 40 + "end"), (5, "ab " * 3)]
    for i in range(6, size):
        parts = [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(4), rng.choice(passage))
        docs.append((i, rng.choice(("\n", " ", "  ")).join(parts)))
    docs += [(size + i, docs[rng.randrange(3, size)][1]) for i in range(12)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("seed,piece,many", [(1, 1 << 18, 64), (2, 37, 64), (3, 64, 1)])
def test_cuts_equal_brute_force(spark, monkeypatch, seed, piece, many):
    monkeypatch.setattr(repeats, "PIECE", piece)
    monkeypatch.setattr(repeats, "MANY_BLOCKS", many)
    docs = corpus(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r[0]: tuple(r[1]) for r in drop_repeated_passages(df, words=8).select("doc_id", "passages").collect()}
    want = kept_words(docs, 8)
    assert {d: (n, gone, text or "") for d, (text, n, gone) in got.items()} == want
    got = {r[0]: tuple(r[1]) for r in drop_shared_strings(df, length=20).select("doc_id", "strings").collect()}
    assert {d: (n, gone, runs, bytes(b)) for d, (b, n, gone, runs) in got.items()} == kept_bytes(docs, 20)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "a b c d e f", 1), (7, "a b c d e f", 2), (7, "a b c d e f", 3), (8, "a b c d e f", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int").withColumnRenamed("spans", "k")
    got = drop_repeated_passages(df, words=4).select("k", "passages.n_removed").collect()
    assert {r[0]: r[1] for r in got}[1] == 0 and {r[0]: r[1] for r in got}[4] == 6
    assert drop_repeated_passages(df.limit(0)).count() == 0
    assert drop_shared_strings(df.limit(0)).count() == 0


def test_words_keep_their_names_beside_long_words():
    def names(text, **how):
        data = np.frombuffer(text.encode(), np.uint8)
        return word_symbols(data, np.array([0, len(data)]), **how)[0].tolist()

    long = "ab" * 40
    plain = names("the cat sat")
    assert names(f"the cat sat {long}")[:3] == plain
    assert names(f"{long} the cat sat", piece=90)[1:] == plain
    assert len({*names(f"{long} {long[:64]} {long[:65]} {'b' + long[1:]} {long[:64] + 'b' + long[65:]}")}) == 5


def test_passage_repeats_across_batches_with_a_long_word_in_one(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, passage), (2, passage + " " + "x" * 70)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert df.rdd.getNumPartitions() == 2
    got = drop_repeated_passages(df, words=8).select("doc_id", "passages.n_removed").collect()
    assert dict(map(tuple, got)) == {1: 0, 2: 12}
