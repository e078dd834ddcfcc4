import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortcast.llm.packing import best_fit, dominant_sets, pack_documents
from cohortcast.llm.pieces import MergeVocabulary, encode_and_decode
from cohortcast.llm.sharding import shard_by_size

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up texts with white space, marks and scripts that tokenizers treat apart
ODD = [None, "", " ", "a", " a", "a ", "a  b", "a \n b", "\n\n x\t y  z", "don't we'll 1234 !?", "<|endoftext|> <s> ▁x", "hello <|endoftext|> world", "日本 語😀", "x" * 5000, "é ﬁ Ａ", "\x00 \x1f b", "the\r\nend  ", "Ab " * 3000]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_holds_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=31).astype(np.int64)
    left = counts.copy()
    plan = dominant_sets(left, 30) + best_fit(left, 30)
    held = np.zeros(31, np.int64)
    for pattern, n in plan:
        assert n > 0 and sum(pattern) <= 30
        for x in pattern:
            held[x] += n
    assert (held == counts).all()
    assert sum(n for _, n in plan) <= 1.23 * -(-sum(lengths) // 30) + 1 + sum(x > 15 for x in lengths)


def test_packed_documents(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, "a"), (None, "q"), (99, "the cat sat " * 700)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    out = pack_documents(df, path, capacity=64, end_id=2).collect()
    library = Tokenizer.from_file(path)
    assert len(library.encode("hello <|endoftext|> world", add_special_tokens=False).ids) == 4
    want = sorted((str(d), zlib.crc32(np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")[:1].tobytes())) for d, t in rows)
    assert len({d for d, _ in want}) == len({str(r["doc_id"]) for r in out})
    for d, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        own = sorted((r["start"], r["piece"], r["length"], r["ids_crc32"]) for r in out if r["doc_id"] == d)
        if d == 3:
            own = own[::2]
        assert sum(r[2] for r in own) == len(ids) and [r[1] for r in own] == list(range(len(own)))
        assert all(c == zlib.crc32(np.array(ids[s : s + n], "<u4").tobytes()) for s, _, n, c in own)
    sequences = defaultdict(list)
    for r in out:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= 64
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    assert pack_documents(df.limit(0), path).count() == 0


def test_pieces_equal_the_library(spark):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for r in encode_and_decode(df, path).collect():
        ids = library.encode(ODD[r["doc_id"]] or "")
        assert (r["ids"], r["decoded"]) == (ids, library.decode(ids) if ids else "")


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("abthe ing▁ .,é日\n01A"), max_size=40))
def test_merges_equal_the_library(text):
    vocabulary = _vocabulary()
    before = vocabulary.differed
    vocabulary.encode_batch([text])
    assert vocabulary.differed == before
    assert vocabulary.merge("▁" + text.replace(" ", "▁")) == vocabulary.library.encode(text) or not text
    assert vocabulary.encode_batch([text])[0].tolist() == vocabulary.library.encode(text)


def _vocabulary(held=[]):
    if not held:
        held.append(MergeVocabulary(os.path.join(FOLDER, "piece_bpe_32k.model")))
    return held[0]


@pytest.mark.parametrize("hot", [0, 900])
def test_shards_are_even_and_keep_copies_together(spark, hot):
    rows = [(i, f"text {i} " * (1 + i % 40)) for i in range(3000)] + [(5000 + i, "copied text") for i in range(30)]
    rows += [(9000 + i, "hot " * 100) for i in range(hot)] + [(None, None), (1, None), (1, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = shard_by_size(df, shards=6).collect()
    sizes, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in out:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        where[r["text_crc32"]].add(r["shard"])
    assert len(out) == len(rows) and len(sizes) == 6
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert all(len(v) == 1 for k, v in where.items() if k != zlib.crc32(b"hot " * 100))
    assert shard_by_size(df.limit(0), shards=6).count() == 0


def test_many_short_copies_are_numbered_in_several_tasks(spark):
    rows = [(i, f"text {i} " * 20) for i in range(2000)] + [(None, None)] * 600 + [(5000 + i, "") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        out = shard_by_size(df, shards=4).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(merging)
    tasks, slots = defaultdict(int), defaultdict(list)
    for r in out:
        tasks[r["task"]] += 1
        slots[r["shard"]].append(r["slot"])
    assert len(out) == len(rows) and max(tasks.values()) < 2 * len(rows) / 8
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert len({r["shard"] for r in out if r["text_crc32"] == 0}) == 1
