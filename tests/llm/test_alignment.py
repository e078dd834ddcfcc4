"""Token alignment against the two libraries and a count of every pair in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from cohortcast.llm import jobs
from cohortcast.llm.alignment import align_tokens

ODD = [None, "", " ", "a  b", "hello <|endoftext|> world", "hello <|endoftext|> world", " x", "x ", "a▁b", "naïve ́ café\n\n x\ty", "日本語 テスト", "\x00 \x01", "ﬁn ² x", "</s> <s> a", "a \n b", "x" * 300 + " 😀😀"]


def aligned(docs):
    a_lib = Tokenizer.from_file(jobs.vocabulary_file("byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_file=jobs.vocabulary_file("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a_bytes = lambda i: bytes(byte[c] for c in a_lib.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_lib.id_to_piece(i)[1:-1], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode()
    counts, found = Counter(), {}
    for doc, text in docs:
        a = a_lib.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        if not text or {b"".join(map(a_bytes, a)), b"".join(map(b_bytes, b))} != {(" " + text).encode()}:
            continue
        ends = [list(accumulate(len(f(i)) for i in ids)) for f, ids in ((a_bytes, a), (b_bytes, b))]
        cuts, groups = sorted({*ends[0]} & {*ends[1]}), []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, own) if low < e <= high) for ids, own in zip((a, b), ends)))
        there = defaultdict(list)
        for x, e in zip(a, ends[0]):
            there[e].append(x)
        links = [(x, y) for y, e in zip(b, ends[1]) for x in there[e]]
        counts.update(links)
        found[doc] = (len(a), len(b), len(cuts), links, sha256(";".join(groups).encode()).hexdigest())
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = {doc: (0, 0, 0, 0, 0, 0, "") for doc, _ in docs}
    for doc, (n_a, n_b, n, links, groups) in found.items():
        out[doc] = (n_a, n_b, n, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
    return out, counts


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_odd_texts(spark):
    docs = list(enumerate(ODD))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS copies", "3 AS pairs")
    files = (jobs.vocabulary_file("byte_bpe_50k.json"), jobs.vocabulary_file("piece_bpe_32k.model"))
    out, pairs = align_tokens(table, *files)
    expected, counts = aligned(docs)
    assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in out.collect()} == expected
    assert {(r.a, r.b): r.links for r in pairs.collect()} == counts
    out, pairs = align_tokens(table.limit(0), *files)
    assert out.count() == pairs.count() == 0


def test_whole_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = jobs.aligned_tokens(spark, folder)
    assert out.columns == ["doc_id", *COLUMNS]
    docs = [tuple(r) for r in jobs.documents(spark, folder).collect()]
    assert {r.doc_id: tuple(r)[1:] for r in out.collect()} == aligned(docs)[0]
