"""Finds windows of a fixed length that also stand earlier in a corpus, by doubling.

Windows are compared at a part of their length first, and only where that part
is repeated at full length:

1. Every window is represented by the shorter window inside it whose name is
   smallest (its anchor). Equal windows choose equal anchors, so the texts need
   to send only their anchors, each with a name for the block of windows that
   it represents.
2. Spark sorts the anchors by name. An anchor that occurs once is dropped with
   its windows. Of equal blocks, all but the earliest are repeats as a whole.
   Blocks that share an anchor but differ are kept for the next step.
3. The kept blocks are extended to full-length windows, named by pairs of
   shorter windows' names; Spark sorts these pairs, and all but the earliest of
   each are repeats.

Each batch of texts settles its own copies before it sends anything, so a group
of copies or a passage that very many texts hold reaches a task as a few rows
from each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.names import U, byte_symbols, in_parts, mix, slices, text_bytes, window_names, word_bounds, word_symbols

PIECE = 1 << 18
#: An anchor that stands before this many different blocks in one batch sends them on without comparing them.
MANY_BLOCKS = 64
ROW = "k long, c long, doc long, span long, state int"
#: States of a row: a block or window to compare, a known repeat, a block to extend, a sign that an anchor has several blocks.
COMPARE, REPEAT, EXTEND, SEVERAL = 0, 1, 2, 3


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat: `length` symbols that also start earlier in the corpus.

    unit: "byte" or "word". anchor: length of the windows compared first, at
    most half of `length`. within: whether an earlier start in the same
    document counts, or only one in a document with a smaller id.
    """

    unit: str
    length: int
    anchor: int
    within: bool

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        return word_symbols(data, offsets) if self.unit == "word" else (data, offsets)

    def names(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """(names of anchor length, names of the longest length reached by doubling below `length`, that length)."""
        r = h = window_names(byte_symbols(x) if self.unit == "byte" else x, self.anchor)
        size = self.anchor
        while size * 2 < self.length:
            r, size = mix(r[: max(0, len(r) - size)], r[size:]), size * 2
        return h, r, size


def pack(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    return (at.astype(np.int64) << 32) | n


def _smallest(v: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbours."""
    size, n = 1, len(v) - width + 1
    while size * 2 <= width:
        v = np.minimum(v[:-size], v[size:])
        size *= 2
    return np.minimum(v[:n], v[width - size : width - size + n])


def _anchor_places(h: np.ndarray, rule: Rule) -> np.ndarray:
    """Where each window's anchor starts: at the leftmost of the smallest names in it."""
    low = U((1 << 24) - 1)
    ranked = (h & ~low) | np.arange(len(h), dtype=U)
    return (_smallest(ranked, rule.length - rule.anchor + 1) & low).astype(np.int64)


def _blocks(x: np.ndarray, ends: np.ndarray, rule: Rule):
    """Blocks of a piece: anchor name, block name, first window, number of windows."""
    total = rule.length
    p = np.flatnonzero(np.arange(total, len(x) + 1) <= ends[: len(x) - total + 1])
    if not len(p):
        return None
    h, r, size = rule.names(x)
    a = _anchor_places(h, rule)[p]
    cut = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
    count = np.diff(np.r_[cut, len(p)])
    lo, a = p[cut], a[cut]
    hi, rest = lo + count - 1, total - size
    whole = mix(mix(r[lo], r[lo + rest]), mix(r[hi], r[hi + rest]))
    return h[a], mix(whole, (a - lo).astype(U) * U(1 << 20) + count.astype(U)), lo, count


def _settle(k, c, doc, span, rule: Rule):
    """Rows of one batch -> (order, group start mask, repeats mask), sorted by name and place."""
    order = np.lexsort((span, doc, c, k))
    k, c, doc = k[order], c[order], doc[order]
    first = np.r_[True, (k[1:] != k[:-1]) | (c[1:] != c[:-1])] if len(k) else np.empty(0, bool)
    if rule.within:
        return order, first, ~first
    least = doc[np.flatnonzero(first)][np.cumsum(first) - 1] if len(k) else doc
    return order, first, doc > least


def _merged(doc: np.ndarray, span: np.ndarray):
    """Known repeats as rows; runs of neighbouring blocks become one span."""
    if not len(doc):
        return doc, span
    order = np.lexsort((span, doc))
    doc, span = doc[order], span[order]
    at, n = span >> 32, span & 0xFFFFFFFF
    new = np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + n[:-1])]
    i = np.flatnonzero(new)
    return doc[i], pack(at[i], np.add.reduceat(n, i))


def _rows(k, c, doc, span, state) -> pa.RecordBatch:
    k, c = (np.ascontiguousarray(v).view(np.int64) for v in (k, c))
    return pa.RecordBatch.from_arrays(
        [pa.array(v) for v in (k, c, doc, span, np.broadcast_to(np.asarray(state, np.int32), len(doc)))],
        ["k", "c", "doc", "span", "state"],
    )


def _dealt(rows: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """Rows that go to the same of `parts` shares under one key, compressed byte by byte column.

    Only the upper bytes of the names travel: 48 bits to meet, 104 to be equal.
    """
    k, c, doc, span, state = (v.to_numpy() for v in rows.columns)
    k, c = k & ~0xFFFF, c & ~0xFF
    share = (k.view(U) >> U(16)) % U(parts)
    order = np.lexsort((span, doc, share))
    columns = [v[order] for v in (k, c, doc, span, state.astype(np.int64))]
    share = share[order]
    cuts = np.flatnonzero(np.r_[True, share[1:] != share[:-1], True]) if len(share) else np.zeros(1, int)
    pack_up = zstandard.ZstdCompressor(level=1).compress
    held = []
    for i, j in zip(cuts[:-1], cuts[1:]):
        own = [v[i:j] for v in columns]
        own[2] = np.diff(own[2], prepend=0)
        held.append(pack_up(b"".join(v.view(np.uint8).reshape(-1, 8).T.tobytes() for v in own)))
    return pa.RecordBatch.from_arrays([pa.array(share[cuts[:-1]].astype(np.int64)), pa.array(held, pa.binary())], ["share", "held"])


def _undealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for held in batch.column(1):
            planes = np.frombuffer(unpack(held.as_py()), np.uint8).reshape(5, 8, -1)
            k, c, doc, span, state = (np.ascontiguousarray(v.T).view(np.int64).ravel() for v in planes)
            yield _rows(k, c, np.cumsum(doc), span, state)


def _known(doc, span) -> pa.RecordBatch:
    """Known repeats travel under names of their own, spread evenly."""
    doc, span = _merged(doc, span)
    return _rows(mix(doc.astype(U), span.astype(U)), np.zeros(len(doc), U), doc, span, REPEAT)


def _anchors(rule: Rule, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in found(batches):
            if rows.num_rows:
                yield _dealt(rows, parts)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            x, offsets = rule.symbols(batch.column(1))
            blocks = []
            for i, j, start, stop in slices(offsets, PIECE, rule.length - 1):
                if stop - start < rule.length:
                    continue
                bounds = np.clip(offsets[i : j + 1], start, stop) - start
                owner = np.repeat(np.arange(i, j), np.diff(bounds))
                found = _blocks(x[start:stop], bounds[1:][owner - i], rule)
                if found:
                    k, c, lo, count = found
                    d = owner[lo]
                    blocks.append((k, c, ids[d], pack(lo + start - offsets[d], count)))
            if not blocks:
                continue
            k, c, doc, span = (np.concatenate(v) for v in zip(*blocks))
            order, first, repeat = _settle(k, c, doc, span, rule)
            k, c, doc, span = k[order], c[order], doc[order], span[order]
            yield _known(doc[repeat], span[repeat])
            own = np.cumsum(np.r_[True, k[1:] != k[:-1]]) - 1
            many = (np.bincount(own, weights=first) > MANY_BLOCKS)[own] & ~repeat
            if many.any():
                yield _rows(c[many], c[many], doc[many], span[many], EXTEND)
                i = np.flatnonzero(many)[np.unique(own[many], return_index=True)[1]]
                yield _rows(k[i], np.zeros(len(i), U), doc[i], span[i], SEVERAL)
            keep = ~repeat & ~many
            yield _rows(k[keep], c[keep], doc[keep], span[keep], COMPARE)

    return run


def _compare(rule: Rule, extend: bool) -> Callable:
    """Reads rows sorted by name and place; yields repeats and, with `extend`, blocks to compare further.

    Only the last name of a batch is carried over, with its earliest rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_k = last_c = last_doc = None
        several, waiting = False, []
        for batch in batches:
            if not batch.num_rows:
                continue
            k, c, doc, span, state = (v.to_numpy() for v in batch.columns)
            settled = (state == REPEAT) | (state == EXTEND)
            if settled.any():
                yield pa.RecordBatch.from_arrays([pa.array(v[settled]) for v in (doc, span, state)], ["doc", "span", "state"])
                k, c, doc, span, state = (v[~settled] for v in (k, c, doc, span, state))
            if not len(k):
                continue
            new_k = np.r_[k[0] != last_k, k[1:] != k[:-1]]
            new_c = new_k | np.r_[c[0] != last_c, c[1:] != c[:-1]]
            group = np.cumsum(new_c)
            least = np.r_[last_doc if last_doc is not None else doc[0], doc[new_c]][group]
            repeat = (~new_c if rule.within else doc > least) & (state == COMPARE)
            out_doc, out_span, out_state = [doc[repeat]], [span[repeat]], [np.full(repeat.sum(), REPEAT, np.int32)]
            if extend:
                run_of = np.cumsum(new_k)
                blocks = np.bincount(run_of, weights=new_c, minlength=run_of[-1] + 1)
                if not new_k[0]:
                    blocks[0] += 2 if several else 1
                left = ~repeat & (state == COMPARE)
                more = left & (blocks > 1)[run_of]
                if waiting and not new_k[0] and blocks[0] > 1:
                    out_doc += [w[0] for w in waiting]
                    out_span += [w[1] for w in waiting]
                    waiting = []
                out_doc.append(doc[more])
                out_span.append(span[more])
                out_state.append(np.full(sum(map(len, out_doc[1:])), EXTEND, np.int32))
                tail = run_of == run_of[-1]
                if run_of[-1]:
                    waiting = []
                several = blocks[-1] > 1
                if not several:
                    waiting.append((doc[tail & left], span[tail & left]))
            last_k, last_c, last_doc = k[-1], c[-1], least[-1]
            columns = [np.concatenate(v) for v in (out_doc, out_span, out_state)]
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], ["doc", "span", "state"])

    return run


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the ranges [start, start + count)."""
    begin = np.cumsum(counts) - counts
    return np.repeat(starts - begin, counts) + np.arange(int(counts.sum()))


def _left_blocks(rule: Rule) -> Callable:
    """Blocks to extend, each with the text of its windows, after this batch's own copies are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = rule.length
        for batch in (part for whole in batches for part in in_parts(whole.filter(whole.column(2).is_valid()))):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            spans, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(ids)), sizes)
            known = spans >= 0
            doc, span = _merged(ids[owner[known]], spans[known])
            yield _texts(mix(doc.astype(U), span.astype(U)), doc, span, [None] * len(doc))
            spans, owner = ~spans[~known], owner[~known]
            x, offsets = rule.symbols(batch.column(1))
            # rows that share an id may be shorter than a span says
            counts = np.minimum(spans & 0xFFFFFFFF, np.diff(offsets)[owner] - total + 1 - (spans >> 32))
            owner, spans, counts = (v[counts > 0] for v in (owner, spans, counts))
            p = (spans >> 32) + offsets[owner]
            order = np.argsort(p, kind="stable")
            p, owner, counts = p[order], owner[order], counts[order]
            names = []
            for s in range(0, int(offsets[-1]), PIECE):
                i, j = np.searchsorted(p, (s, s + PIECE))
                if j > i:
                    h, r, size = rule.names(x[s : s + PIECE + 2 * total])
                    w = spread(p[i:j] - s, counts[i:j])
                    k = h[_anchor_places(h, rule)[p[i:j] - s]]
                    names.append((np.repeat(k, counts[i:j]), r[w], r[w + total - size], w + s))
            if not names:
                continue
            k, a, b, w = (np.concatenate(v) for v in zip(*names))
            owner = np.repeat(owner, counts)
            doc, span = ids[owner], pack(w - offsets[owner], np.ones(len(w), np.int64))
            order, _, repeat = _settle(a, b, doc, span, rule)
            d, n = _merged(doc[order][repeat], span[order][repeat])
            yield _texts(mix(d.astype(U), n.astype(U)), d, n, [None] * len(d))
            left = np.sort(order[~repeat])
            if not len(left):
                continue
            k, w, owner = k[left], w[left], owner[left]
            new = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]) | (w[1:] != w[:-1] + 1) | (owner[1:] != owner[:-1])])
            count = np.diff(np.r_[new, len(w)])
            first, last = w[new], w[new] + count + total - 2
            data, places = text_bytes(batch.column(1))
            if rule.unit == "word":
                starts, stops, _ = word_bounds(data, places)
                first, last = starts[first], stops[last] - 1
            held = [data[i:j].tobytes() for i, j in zip(first.tolist(), (last + 1).tolist())]
            yield _texts(k[new], ids[owner[new]], pack(w[new] - offsets[owner[new]], count), held)

    return run


def _texts(k, doc, span, held) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(k).view(np.int64)), pa.array(doc), pa.array(span), pa.array(held, pa.binary())],
        ["k", "doc", "span", "held"],
    )


def _windows(rule: Rule) -> Callable:
    """Extends blocks to their windows of full length, named by pairs of shorter windows' names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 4096):
                batch = whole.slice(at, 4096)
                known = batch.filter(batch.column(3).is_null())
                yield _rows(*(known.column(i).to_numpy() for i in (0, 0, 1, 2)), REPEAT)
                batch = batch.filter(batch.column(3).is_valid())
                if not batch.num_rows:
                    continue
                doc, span = batch.column(1).to_numpy(), batch.column(2).to_numpy()
                x, offsets = rule.symbols(batch.column(3))
                count = span & 0xFFFFFFFF
                w = spread(offsets[:-1], count)
                _, r, size = rule.names(x)
                place = spread(span >> 32, count)
                yield _rows(r[w], r[w + rule.length - size], np.repeat(doc, count), pack(place, np.ones(len(w), np.int64)), COMPARE)

    return run


def repeated_windows(texts: DataFrame, rule: Rule) -> DataFrame:
    """(id, text) rows -> (doc, spans): the windows of each document that are repeats.

    A span packs the first window's place in its upper 32 bits and the number
    of windows in its lower. Rows without an id, and documents without
    repeats, have no row.
    """
    key, text = texts.columns
    found = "doc long, span long, state int"

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    by_name = ("k", "c", "doc", "span")
    anchors = texts.where(F.col(key).isNotNull()).mapInArrow(_anchors(rule, parts), "share long, held binary")
    met = anchors.repartition("share").mapInArrow(_undealt, ROW).sortWithinPartitions(*by_name)
    blocks = met.mapInArrow(_compare(rule, True), found)
    # blocks to extend are marked by the complement, which is negative
    marked = F.when(F.col("state") == EXTEND, F.bitwise_not("span")).otherwise(F.col("span"))
    lists = blocks.groupBy("doc").agg(F.collect_list(marked).alias("spans"))
    held = texts.join(lists, texts[key] == lists["doc"], "left").select(key, text, "spans")
    left = held.mapInArrow(_left_blocks(rule), "k long, doc long, span long, held binary").repartition("k")
    windows = left.mapInArrow(_windows(rule), ROW).sortWithinPartitions(*by_name).mapInArrow(_compare(rule, False), found)
    return windows.groupBy("doc").agg(F.collect_list("span").alias("spans"))


def covered(spans: np.ndarray | None, length: int, n: int) -> np.ndarray:
    """Marks the symbols, of n, that the windows of the spans cover."""
    if spans is None or not len(spans):
        return np.zeros(n, bool)
    spans = np.asarray(spans, np.int64)
    at = np.minimum(spans >> 32, n)
    stop = np.minimum((spans >> 32) + (spans & 0xFFFFFFFF) + length - 1, n)
    edge = np.bincount(at, minlength=n + 1) - np.bincount(stop, minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def with_repeats(documents: DataFrame, id_col: str, text_col: str, rule: Rule, cut: Column | Callable, name: str) -> DataFrame:
    """Documents plus column `name`: cut(text, spans) of each row's repeats."""
    found = repeated_windows(documents.select(F.col(id_col).cast("long").alias(id_col), text_col), rule)
    found = found.select(F.col("doc").alias(f"_{name}_doc"), F.col("spans").alias(f"_{name}_spans"))
    joined = documents.join(found, documents[id_col] == found[f"_{name}_doc"], "left")
    return joined.withColumn(name, cut(documents[text_col], found[f"_{name}_spans"])).drop(*found.columns)
