"""Finds and removes passages of test items in training texts, with a suffix automaton of the items.

The automaton holds every run of words of every item. Reading a text word by
word, it tells how long a run of item words ends at each of them. Runs that reach
the length limit, or cover a whole shorter item, are removed. Stretches of text
that can't hold such a run, because too few neighbouring words are neighbours in
an item, are skipped before.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.names import U, mix, text_bytes, word_bounds, word_symbols
from cohortcast.llm.tables import stored

#: Bytes of item text in one automaton; more items are searched for one block after another.
BLOCK = 1 << 20
#: Letters and digits stay, A-Z as a-z, and other characters up to U+007F part words.
_WORD = np.full(256, 32, np.uint8)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_WORD[65:91] = range(97, 123)


class ItemAutomaton:
    """Suffix automaton over the word names of several items.

    A state stands for runs of words with the same ends; `longest` is the length of
    its longest run and `shorter` the state of the longest run that isn't in it.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], words: int):
        self.words = words
        self.next: list[dict[int, int]] = [{}]
        self.longest, self.shorter = [0], [-1]
        items = [(item, names.tolist()) for item, names in items if len(names)]
        for _, names in items:
            last = 0
            for name in names:
                last = self._extend(last, name)
        #: Items that hold the last `words` words of a state's runs; and by state, whole items shorter than that.
        self.holders: dict[int, set] = defaultdict(set)
        self.whole: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, names in items:
            state = 0
            for n, name in enumerate(names, 1):
                state = self.next[state][name]
                if n >= words:
                    self.holders[self.window(state)].add(item)
            if len(names) < words:
                self.whole[state][len(names)].add(item)
        self.holders, self.whole = dict(self.holders), {s: dict(v) for s, v in self.whole.items()}
        pairs = [mix(np.array(names[:-1], U), np.array(names[1:], U)) for _, names in items if len(names) > 1]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, U)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.pairs >> U(44)] = True
        self.single = np.unique(np.array([names[0] for _, names in items if len(names) == 1], U))
        self.least = min((min(len(names), words) for _, names in items), default=words)

    def _state(self, longest: int, shorter: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.longest.append(longest)
        self.shorter.append(shorter)
        return len(self.next) - 1

    def _extend(self, last: int, name: int) -> int:
        """The state of the run of `last` and one more word, added where it is new."""
        known = self.next[last].get(name)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, name, known)
        new = self._state(self.longest[last] + 1, 0, {})
        while last >= 0 and name not in self.next[last]:
            self.next[last][name] = new
            last = self.shorter[last]
        if last >= 0:
            known = self.next[last][name]
            self.shorter[new] = known if self.longest[known] == self.longest[last] + 1 else self._split(last, name, known)
        return new

    def _split(self, before: int, name: int, state: int) -> int:
        """Gives the runs of `state` that also end elsewhere a state of their own."""
        part = self._state(self.longest[before] + 1, self.shorter[state], dict(self.next[state]))
        self.shorter[state] = part
        while before >= 0 and self.next[before].get(name) == state:
            self.next[before][name] = part
            before = self.shorter[before]
        return part

    def window(self, state: int) -> int:
        """The state that holds the last `words` words of a longer run."""
        while self.longest[self.shorter[state]] >= self.words:
            state = self.shorter[state]
        return state

    def read(self, names: list[int], hit: np.ndarray) -> set:
        """Marks the words that test items cover and returns the items that hold them."""
        state = length = 0
        items: set = set()
        for i, name in enumerate(names, 1):
            while name not in self.next[state]:
                state = self.shorter[state]
                if state < 0:
                    break
                length = self.longest[state]
            if state < 0:
                state = length = 0
                continue
            state, length = self.next[state][name], length + 1
            if length >= self.words:
                hit[i - length : i] = True
                items |= self.holders[self.window(state)]
            if self.whole:
                end = state
                while end > 0:
                    for n, found in self.whole.get(end, {}).items():
                        if n <= length:
                            hit[i - n : i] = True
                            items |= found
                    end = self.shorter[end]
        return items

    def stretches(self, names: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(start, stop) of the stretches of words, within one text each, that may hold a run to remove."""
        if not len(names):
            return np.empty((0, 2), np.int64)
        pair = mix(names[:-1], names[1:])
        near = self.seen[pair >> U(44)]
        if len(self.pairs):
            at = np.flatnonzero(near)
            near[at] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair[at]), len(self.pairs) - 1)] == pair[at]
        inner = first[(first > 0) & (first < len(names))]
        near[inner - 1] = False
        start = np.flatnonzero(np.r_[True, ~near])
        stop = np.r_[start[1:], len(names)]
        keep = stop - start >= self.least
        if self.least == 1:
            keep &= (stop - start > 1) | np.isin(names[start], self.single)
        return np.c_[start, stop][keep]


def remove_test_items(
    documents: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", into: str = "tests"
) -> DataFrame:
    """Documents plus a struct column `into`: n_words, n_hit, items (sorted ids) and kept.

    A word is hit if it lies in a run of `words` words that an item also has, or in
    a whole shorter item. kept is the text without each run of hit words, cut from
    its first to its last letter, and null if nothing is cut. Case of A-Z and marks
    between words don't matter. A null text has no words, a null item text none to
    look for; items without an id are removed too but not listed. A column named
    `into` is replaced.
    """
    spark = documents.sparkSession
    rows = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where(F.col("text").isNotNull())
    blocks = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK)
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    found = documents.withColumn(into, none)
    for block in range(max(blocks, 1)):
        own = rows.where(F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1))) == block).toArrow()  # about BLOCK bytes
        names, first = _names(own.column("text").combine_chunks())
        automaton = spark.sparkContext.broadcast(
            ItemAutomaton([(item, names[a:b]) for item, a, b in zip(own.column("item").to_pylist(), first.tolist(), first[1:].tolist())], words)
        )
        found = (stored(found, "test_items") if block else found).withColumn(into, _search(automaton)(text_col, f"{into}.spans", f"{into}.items"))
    return found.withColumn(into, _cut(text_col, into))


def _names(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return word_symbols(_WORD[data], offsets)


def _search(automaton):
    @F.arrow_udf("n_words long, spans array<int>, items array<string>")
    def search(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        """Adds the (start, stop) word spans and items that one automaton finds to those found before."""
        own, out = automaton.value, []
        names, first = _names(texts)
        for start, stop in own.stretches(names, first).tolist():
            hit = np.zeros(stop - start, bool)
            listed = own.read(names[start:stop].tolist(), hit)
            if hit.any():
                edges = np.flatnonzero(np.diff(np.r_[False, hit, False])) + start
                out.append((int(np.searchsorted(first, start, "right")) - 1, edges, listed))
        more = defaultdict(lambda: ([], set()))
        for text, edges, listed in out:
            more[text][0].extend((edges - first[text]).tolist())
            more[text][1].update(listed - {None})
        if more or len(spans.flatten()):
            spans, items = spans.to_pylist(), items.to_pylist()
            for text, (edges, listed) in more.items():
                spans[text] = spans[text] + edges
                items[text] = sorted({*items[text], *listed})
        columns = [pa.array(np.diff(first)), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    return search


def _cut(text_col: str, into: str):
    @F.arrow_udf("n_hit long, kept string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        n_hit, kept = np.zeros(len(texts), np.int64), [None] * len(texts)
        for i in np.flatnonzero(np.diff(spans.offsets.to_numpy())).tolist():
            data, offsets = text_bytes(texts.slice(i, 1))
            starts, stops, _ = word_bounds(_WORD[data], offsets)
            hit = np.zeros(len(starts), bool)
            for a, b in spans[i].values.to_numpy().reshape(-1, 2).tolist():
                hit[a:b] = True
            edges = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
            n_hit[i] = hit.sum()
            cuts = np.r_[0, np.c_[starts[edges[:, 0]], stops[edges[:, 1] - 1]].ravel(), len(data)].reshape(-1, 2)
            kept[i] = b"".join(data[a:b].tobytes() for a, b in cuts.tolist()).decode()
        return pa.StructArray.from_arrays([pa.array(n_hit), pa.array(kept, pa.string())], ["n_hit", "kept"])

    done = cut(text_col, f"{into}.spans")
    return F.struct(F.col(f"{into}.n_words").alias("n_words"), done["n_hit"].alias("n_hit"), F.col(f"{into}.items").alias("items"), done["kept"].alias("kept"))
