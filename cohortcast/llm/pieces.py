"""Encodes texts with a merge-type SentencePiece vocabulary, by an agenda of adjacent symbol pairs.

The best-scoring pair of neighbours that forms a vocabulary piece is joined
first (of equals, the leftmost), until no pair does. New words of an Arrow batch
go through their agendas side by side, one join in each word at a time, and are
checked against the library.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.tokens import KnownWords

SPACE = "▁"
NONE = np.int64(2**62)
#: Longer strings have an agenda of their own.
LONG = 60


class MergeVocabulary:
    def __init__(self, path: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(len(lib)) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        pieces = {lib.id_to_piece(i): i for i in usable}
        self.score = {p: (-lib.get_score(i), i) for p, i in pieces.items()}
        self.byte = {int(lib.id_to_piece(i)[1:-1], 16): i for i in range(len(lib)) if lib.is_byte(i)}
        # texts can be cut before a space mark only if no piece has one after another character
        self.cuttable = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.words = KnownWords(self.encode_words)
        self.differed = 0
        # every pair of pieces that joins to a piece: rank by score, then the piece
        order = sorted(pieces, key=lambda p: self.score[p])
        rank = {p: r for r, p in enumerate(order)}
        pairs = sorted((pieces[p[:i]] << 32 | pieces[p[i:]], rank[p]) for p in order for i in range(1, len(p)) if p[:i] in pieces and p[i:] in pieces)
        self.pairs, self.ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.joined = np.array([pieces[p] for p in order], np.int64)
        self.single = np.full(0x110000, -1, np.int32)
        for p, i in pieces.items():
            if len(p) == 1:
                self.single[ord(p)] = i

    def merge(self, text: str) -> list[int]:
        """Ids of one normalised string."""
        score = self.score.get
        parts: list[str | None] = list(text)
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(s[0], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (s := score(a + b))]
        heapq.heapify(agenda)
        while agenda:
            _, i, joined = heapq.heappop(agenda)
            j = after[i] if parts[i] else n
            if j >= n or len(parts[i]) + len(parts[j]) != len(joined) or parts[i] + parts[j] != joined:
                continue  # one of the two has been joined to another
            parts[i], parts[j] = joined, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if s := score(joined + parts[k]):
                    heapq.heappush(agenda, (s[0], i, joined + parts[k]))
            h = before[i]
            if h >= 0 and (s := score(parts[h] + joined)):
                heapq.heappush(agenda, (s[0], h, parts[h] + joined))
        return [x for p in parts if p for x in ([self.score[p][1]] if p in self.score else self._unknown(p))]

    def _unknown(self, character: str) -> list[int]:
        return [self.byte[b] for b in character.encode()] if self.byte else [self.library.unk_id()]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        i = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[i] == key) & (left >= 0), self.ranks[i], NONE >> 32)

    def merge_words(self, words: list[str]) -> list[list[int]]:
        """Ids of many short normalised strings."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol = self.single[code].astype(np.int64)
        symbol[symbol < 0] = -1 - code[symbol < 0].astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbol, done_word = [], []
        rank = np.full(len(code), NONE >> 32)
        rank[:-1] = np.where(word[1:] == word[:-1], self._rank(symbol[:-1], symbol[1:]), NONE >> 32)
        while len(word):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            best = np.minimum.reduceat((rank << 32) | np.arange(len(word)), first)
            over = best >= NONE >> 32 << 32
            if over.any():
                out = np.repeat(over, size)
                done_symbol.append(symbol[out])
                done_word.append(word[out])
                symbol, word, rank = symbol[~out], word[~out], rank[~out]
                shift = np.cumsum(np.where(over, size, 0))
                best = (best - shift)[~over]
                if not len(word):
                    break
            at = best & 0xFFFFFFFF
            symbol[at] = self.joined[best >> 32]
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            at -= np.arange(len(at))  # one symbol went from each word before
            for i in (at, at[at > 0] - 1):
                next_one = np.minimum(i + 1, len(word) - 1)
                same = (word[i] == word[next_one]) & (next_one > i)
                rank[i] = np.where(same, self._rank(symbol[i], symbol[next_one]), NONE >> 32)
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        symbol, cuts = symbol[order], np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
        unknown = np.flatnonzero(symbol < 0)
        symbol = symbol.tolist()
        out = [symbol[i:j] for i, j in zip(cuts, cuts[1:])]
        for w in np.unique(word[order][unknown]).tolist():
            out[w] = [y for x in out[w] for y in ([x] if x >= 0 else self._unknown(chr(-1 - x)))]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encodes words that follow a space; where the library differs (it may normalise characters), its ids count."""
        marked = [SPACE + w.replace(" ", SPACE) for w in words]
        short = [w for w in marked if len(w) <= LONG]
        found = iter(self.merge_words(short) if short else ())
        own = [next(found) if len(w) <= LONG else self.merge(w) for w in marked]
        library = self.library.encode(words, num_threads=1)
        for i, (a, b) in enumerate(zip(own, library)):
            if a != b:
                own[i] = b
                self.differed += bool(b)
        return [np.array(a, np.int32).tobytes() for a in own]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with the space mark that the library puts before it."""
        out, cut = [], []
        for t in texts:
            # runs of spaces and space marks can form pieces of their own: such texts are encoded in one go
            plain = self.cuttable and "  " not in t and SPACE not in t and t[-1:] != " " and t[:1] != " "
            cut.append(t.split(" ") if plain and t else None)
        self.words.learn([w for words in cut if words for w in words])
        for t, words in zip(texts, cut):
            joined = self.words.joined(words) if words else self.encode_words([t])[0] if t else b""
            out.append(np.frombuffer(joined, np.int32))
        return out


@lru_cache(maxsize=2)
def merge_vocabulary(path: str) -> MergeVocabulary:
    """One vocabulary for all tasks of a Python worker."""
    return MergeVocabulary(path)


def encode_and_decode(documents: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ids (array<int>) and decoded, the text that the library makes of them.

    No begin or end ids. Null and empty texts have no ids and decode to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = merge_vocabulary(model_file)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = vocabulary.encode_batch([t or "" for t in batch.column(1).to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                decoded = [vocabulary.library.decode(x.tolist()) if len(x) else "" for x in ids]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(decoded, pa.string())], [id_col, "ids", "decoded"])

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, f"`{id_col}` long, ids array<int>, decoded string")
