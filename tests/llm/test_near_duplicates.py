import random

import pytest

from cohortcast.llm import groups
from cohortcast.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()


def brute_force(docs):
    sets = {d: shingles(t) for d, t in docs if d is not None}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                r = sorted((find(a), find(b)))
                root[r[1]] = r[0]
    return {d: (len(sets[d]), find(d)) for d in ids}


def corpus(seed):
    """Made-up texts: families of edited copies, short texts, exact copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    docs = ["", None, " \n", "One two", "one TWO", "one two three four five"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randrange(20, 250))
        for _ in range(rng.choice((1, 2, 12))):
            own = list(base)
            for _ in range(rng.randrange(0, 1 + len(own) // 25)):
                own[rng.randrange(len(own))] = rng.choice(words)
            docs.append(" ".join(own))
    docs += rng.choices(docs, k=20)
    rng.shuffle(docs)
    return list(enumerate(docs, 10))


@pytest.mark.parametrize("seed,block", [(1, 1000), (2, 4)])
def test_components_equal_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(groups, "BLOCK", block)
    docs = corpus(seed)
    df = spark.createDataFrame([*docs, (None, "one two")], "doc_id long, text string").repartition(4)
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(df).collect() if r[0] is not None}
    assert got == brute_force(docs)


def test_large_group_of_near_copies_sends_few_rows(spark, monkeypatch):
    """Most members are settled beside the first document, so rows don't grow with the square of the group."""
    monkeypatch.setattr(groups, "BLOCK", 10)
    sent, real = [], groups.stored
    monkeypatch.setattr(groups, "stored", lambda df, name: (out := real(df, name), name == "parts" and sent.append(out.count()))[0])
    base = [f"w{i}" for i in range(100)]
    docs = [(i, " ".join([*base, f"end{i}"])) for i in range(400)]
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.component for r in got.collect()} == {0}
    assert sent[-1] < 2 * len(docs)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
