"""Removal of test items against a search for every window in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from cohortcast.llm import contamination, jobs
from cohortcast.llm.contamination import remove_test_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(docs, items, words):
    windows = defaultdict(set)
    for item, text in items:
        own = words_of(text)
        for i in range(max(len(own) - words, 0) + 1 if own else 0):
            windows[tuple(own[i : i + words])].add(item)
    out = {}
    for doc, text in docs:
        own, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if items_ := windows.get(tuple(own[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_
        out[doc] = (len(own), len(hit), sorted(str(i) for i in found if i is not None))
    return out


@pytest.mark.parametrize("block,words,sizes", [(1 << 20, 10, (0, 1, 4, 5, 11, 14)), (200, 10, (0, 4, 5, 11, 14)), (300, 6, (11, 14, 20))])
def test_equals_a_search_for_every_window(spark, monkeypatch, block, words, sizes):
    monkeypatch.setattr(contamination, "BLOCK", block)  # small blocks: several automata
    r = random.Random(5)
    made = lambda size, mark: mark.join(r.choice("abÉ") * r.choice((1, 1, 2)) for _ in range(size))
    docs = [(i, None if i == 3 else made(r.choice((0, 3, 30, 300)), " ")) for i in range(60)]
    items = [(i // 2 if i else None, None if i == 2 else made(r.choice(sizes), "-").upper()) for i in range(14)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS tests", "'x' AS items", "2 AS item")
    found = remove_test_items(table, spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 AS item"), words)
    expected = searched(docs, items, words)
    got = {x.doc_id: x.tests for x in found.collect()}
    assert {d: (t.n_words, t.n_hit, list(t["items"])) for d, t in got.items()} == expected
    for doc, text in docs:
        kept = got[doc].kept
        assert (kept is None) == (expected[doc][1] == 0)
        if kept is not None:
            assert len(words_of(kept)) == expected[doc][0] - expected[doc][1]


def test_cut_passage_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before, ONE two; {item[8:]}! After."), (2, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([("q1", item)], "item_id string, text string")
    assert [x.tests.kept for x in remove_test_items(docs, items).orderBy("doc_id").collect()] == ["Before, ! After.", None]
    assert [x.tests.n_hit for x in remove_test_items(docs, items.limit(0)).collect()] == [0, 0]
    assert remove_test_items(docs.limit(0), items).count() == 0


def test_job_columns(spark, odd_dir):
    out = jobs.contaminated_documents(spark, odd_dir)
    assert out.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert out.count() == jobs.documents(spark, odd_dir).count()
