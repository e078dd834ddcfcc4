"""Aligns the tokens of two vocabularies on the same texts, each different text once.

Texts are shuffled by their whole text, so copies meet and one of them is encoded;
what is counted in it counts as often as it has copies. Byte offsets at which
tokens of both vocabularies end cut a text into groups, and link the two tokens
that end there. The shorter of two linked tokens is an ending of the longer, so
there are at most as many different pairs as both vocabularies have bytes: their
counts are small for any corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.names import in_parts
from cohortcast.llm.tables import stored
from cohortcast.llm.tokens import ByteBpe, KnownWords, _ranks

SPACE = "▁"


class Aligner:
    """Groups of a byte-level vocabulary's tokens (A) and a SentencePiece vocabulary's (B), as bytes like `12,7|5;8|3_44;`.

    In a group, `,` parts ids of A and `_` those of B, so that tokens of both can be
    counted in the groups of a whole text. Both vocabularies begin a new token at
    each space before a word, so words are aligned once and kept.
    """

    def __init__(self, byte_file: str, piece_file: str):
        self.a = ByteBpe(byte_file, plain=True)
        length_a = {i: len(token) for token, i in _ranks(byte_file).items()}
        length_a |= {i: len(token.content.encode()) for i, token in self.a.tokenizer.get_added_tokens_decoder().items()}
        self.length_a = np.array([length_a.get(i, 0) for i in range(max(length_a) + 1)])
        self.b = lib = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [lib.id_to_piece(i) for i in range(len(lib))]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if lib.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.length_b = np.array([len(x) for x in self.bytes_b])
        #: Ids as written within a group and at its end, for A and B.
        self.written = [np.array([b"%d%s" % (i, mark) for i in range(n)], object) for n, marks in ((len(self.length_a), (b",", b"|")), (len(pieces), (b"_", b";"))) for mark in marks]
        self.cuttable = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.groups = KnownWords(self._words)
        self.links = KnownWords(lambda words: [self.ends.get(w) or links(self.groups.now[w]) for w in words])
        self.ends: dict[str, bytes] = {}  # links of the words aligned last

    def _words(self, words: list[str]) -> list[bytes | None]:
        """Groups of words after a space; None for those that can't stand alone or aren't spelt by the tokens of B."""
        usable = [w for w in words if w and not w[0].isspace()]
        texts = [" " + w for w in usable]
        found = self._groups(texts, list(map(self.a.fast.encode_ordinary, texts)), self.b.encode(usable, num_threads=1))
        self.ends = {w: pairs for w, (_, pairs) in zip(usable, found)}
        groups = {w: own for w, (own, _) in zip(usable, found)}
        return [groups.get(w) for w in words]

    def _groups(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[tuple[bytes | None, bytes]]:
        """(groups, links) of several texts at once, given their ids."""
        spell = self.bytes_b.__getitem__
        if b"".join(map(spell, chain.from_iterable(b))) != "".join(texts).encode():
            spelt = [b"".join(map(spell, ids)) == text.encode() for text, ids in zip(texts, b)]
            good = iter(self._groups(*([x for x, ok in zip(of, spelt) if ok] for of in (texts, a, b))) if any(spelt) else ())
            return [next(good) if ok else (None, b"") for ok in spelt]
        if not texts:
            return []
        ids = [np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b)]
        ends = [np.cumsum(length[x]) for length, x in zip((self.length_a, self.length_b), ids)]
        # texts are as long in both vocabularies, so their last tokens end together, too
        last = [own == other[np.minimum(np.searchsorted(other, own), len(other) - 1)] for own, other in (ends, ends[::-1])]
        size_a, size_b = (np.diff(np.r_[0, np.flatnonzero(x) + 1]) for x in last)
        # tokens of A come first in each group
        place_a = np.arange(len(ids[0])) + np.repeat(np.cumsum(size_b) - size_b, size_a)
        place_b = np.arange(len(ids[1])) + np.repeat(np.cumsum(size_a), size_b)
        written = np.empty(len(place_a) + len(place_b), object)
        for place, own, end, (inner, final) in zip((place_a, place_b), ids, last, (self.written[:2], self.written[2:])):
            written[place] = np.where(end, final[own], inner[own])
        pairs = (ids[0][last[0]] << 32 | ids[1][last[1]]).tobytes()
        tokens = np.cumsum([0, *map(len, a)]), np.cumsum([0, *map(len, b)])
        cuts, linked = (tokens[0] + tokens[1]).tolist(), (8 * np.r_[0, np.cumsum(last[0])][tokens[0]]).tolist()
        written = written.tolist()
        return [(b"".join(written[i:j]), pairs[k:m]) for i, j, k, m in zip(cuts, cuts[1:], linked, linked[1:])]

    def cut(self, text: str) -> list[str]:
        """Words that can be aligned one by one; none if the text has to be aligned as a whole."""
        plain = self.cuttable and text and "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " "
        return text.split(" ") if plain else []

    def align(self, text: str) -> tuple[bytes, bytes]:
        """(groups, links) of a text; links are 64-bit pairs of ids, A's in the upper half. Empty if it can't be spelt."""
        if not text:
            return b"", b""
        if words := self.cut(text):
            try:
                return self.groups.joined(words), self.links.joined(words)
            except TypeError:  # a word that has no groups of its own
                pass
        whole = " " + text
        ((groups, pairs),) = self._groups([whole], [self.a.tokenizer.encode(whole, add_special_tokens=False).ids], [self.b.encode(text)])
        return groups or b"", pairs

    def learn(self, words: list[str]) -> None:
        """Aligns new words together, which is faster than text by text."""
        different = list(dict.fromkeys(words))
        self.groups.learn(different)
        self.links.learn([w for w in different if self.groups.now[w] is not None])


def links(groups: bytes) -> bytes:
    """The last two tokens of each group end together."""
    pairs = [g.split(b"|") for g in groups.split(b";")[:-1]]
    return np.array([int(a[a.rfind(b",") + 1 :]) << 32 | int(b[b.rfind(b"_") + 1 :]) for a, b in pairs], np.int64).tobytes()


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One pair of vocabularies for all tasks of a Python worker."""
    return Aligner(byte_file, piece_file)


def _aligned(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_file, piece_file)
        for whole in batches:
            for batch in in_parts(whole, text=2, size=2 << 20):
                numbers, digests, pairs, times = [], [], [], []
                every = [text or "" for text in batch.column(2).to_pylist()]
                own.learn([w for text in every for w in own.cut(text)])
                for text in every:
                    groups, linked = own.align(text)
                    n = groups.count(b";")
                    numbers.append((n + groups.count(b","), n + groups.count(b"_"), n))
                    digests.append(hashlib.sha256(groups[:-1].replace(b"_", b",")).hexdigest() if groups else "")
                    pair, count = np.unique(np.frombuffer(linked, np.int64), return_counts=True)
                    pairs.append(pair)
                    times.append(count.astype(np.int32))
                offsets = pa.array(np.cumsum([0, *map(len, pairs)], dtype=np.int32))
                columns = [pa.array(list(c), pa.int64()) for c in zip(*numbers)]
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns, pa.array(digests), *lists], ["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return run


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two vocabularies go together: (one row per document, one row per pair of linked ids).

    byte_file: a byte-level BPE vocabulary (A), which reads a space and the text;
    piece_file: a SentencePiece model (B), which adds that space itself.

    Documents: id, n_a, n_b, n_groups, n_links, groups_sha256, n_best (links whose
    pair is linked most often in the corpus among the pairs of its B id, ties
    included) and count_sum (over the links, how often their pair is linked). A text
    that is null, empty or not spelt by its tokens (the model may normalise
    characters) has no tokens: zeros and an empty digest. Pairs: a, b, links, best.
    Rows that share an id are documents of their own.
    """
    key = F.sha2(text_col, 256).alias("key")
    texts = documents.where(F.octet_length(text_col) > 0).groupBy(F.col(text_col).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    schema = "key string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"
    texts = stored(texts.select(F.sha2("text", 256).alias("key"), "copies", "text").mapInArrow(_aligned(byte_file, piece_file), schema), "aligned")

    every = texts.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("of"))
    counts = every.groupBy(F.col("of.pairs").alias("pair")).agg(F.sum(F.col("of.times") * F.col("copies")).alias("links"))
    counts = stored(counts, "token_pairs")
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(b.alias("b")).agg(F.max("links").alias("most"))
    pairs = counts.withColumn("b", b).join(most, "b").select("pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("b").cast("int").alias("b"), "links", (F.col("links") == F.col("most")).alias("best"))

    table = pairs.select("pair", "links", "best").orderBy("pair").toArrow()  # bounded by the vocabularies, see above
    shared = documents.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "links", "best")])

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def measures(pairs: pa.Array, times: pa.Array) -> pa.Array:
        pair, links, best = shared.value
        own, n = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(np.r_[0, pairs.value_lengths().to_numpy()])
        sums = [np.r_[0, np.cumsum(n * weight)] for weight in (1, best[own], links[own])] if len(n) else [np.zeros(1, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums], ["n_links", "n_best", "count_sum"])

    found = texts.withColumn("of", measures("pairs", "times")).select("key", "n_a", "n_b", "n_groups", "of.n_links", "of.n_best", "of.count_sum", "groups_sha256")
    ids = documents.select(F.col(id_col).alias(id_col), F.octet_length(text_col).alias("_size"), key)
    with_text = ids.where("_size > 0").join(found, "key").drop("key", "_size")
    without = ids.where("_size IS NULL OR _size = 0").select(id_col, *(F.lit(0).cast("long").alias(c) for c in found.columns[1:-1]), F.lit("").alias("groups_sha256"))
    return with_text.unionByName(without), pairs.drop("pair")
