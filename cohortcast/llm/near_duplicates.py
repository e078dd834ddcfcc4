"""Groups near-duplicate texts: MinHash bands propose, odd sketches sift, full shingle sets confirm.

1. Texts with equal shingle sets are represented by the one with the least id.
2. Each set has 200 MinHash samples, in 40 bands of 5. Sets that share a band
   are compared by odd sketches: bitmaps into which the samples are folded by
   parity, so that the bits in which two differ tell how many samples do.
3. What the sketches link is compared again on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.groups import components, each_group, least_reached, links_in_groups
from cohortcast.llm.names import U, mix, window_names, text_bytes, word_symbols
from cohortcast.llm.tables import given_back, stored

BANDS, ROWS, SKETCH_BITS = 40, 5, 1024
#: Sketches may put a similarity this much too low (four standard deviations of 200 samples and 1024 bits).
SLACK = 0.14
#: A text of so many shingles weighs as much as one row of a block, a longer one more.
SHINGLES = 1000
_RANDOM = np.random.default_rng(7)
_FACTORS = (_RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1), _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32))


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted names of each text's distinct shingles; with fewer words than a shingle has, all words are one."""
    data, offsets = text_bytes(column)
    names, first = word_symbols(data, offsets, lower=True)
    every, out = window_names(names, words), []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        own = every[a : b - words + 1] if b - a >= words else mix(window_names(names[a:b], b - a), U(b - a)) if b > a else names[:0]
        out.append(np.unique(own))
    return out


def minhash(shingles: np.ndarray) -> np.ndarray:
    x, least = (shingles >> U(32)).astype(np.uint32), np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 512):
        h = x[i : i + 512] * _FACTORS[0]
        h += _FACTORS[1]
        np.minimum(least, h.min(axis=1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """(sets, samples) -> (sets, bits / 64) bitmaps; a bit tells whether an odd number of samples fell on it."""
    bit = mix(samples.astype(U), np.arange(samples.shape[1], dtype=U)) >> U(54)
    row = np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount((row + bit.astype(np.int64)).ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(U)


def most_bits_apart(similarity: float) -> int:
    """Expected differing bits of two odd sketches at this similarity."""
    apart = 2 * BANDS * ROWS * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS)))


def _sketched(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in given_back(batches):
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = shingle_sets(batch.column(1), words)
                samples = np.array([minhash(s) for s in sets]).reshape(-1, BANDS * ROWS)
                band = np.zeros((len(sets), BANDS), U) + np.arange(BANDS, dtype=U)
                for r in range(ROWS):
                    band = mix(band, samples[:, r::ROWS].astype(U))
                name = [np.array([np.bitwise_xor.reduce(s) if len(s) else 0, mix(s, U(3)).sum() if len(s) else 0], U) for s in sets]
                name = np.array(name, U).reshape(-1, 2).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(name[:, 0]),
                        pa.array(name[:, 1]),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(band.view(np.int64).ravel())),
                        pa.array([s.tobytes() for s in odd_sketches(samples)], pa.binary()),
                    ],
                    ["doc", "n_shingles", "name1", "name2", "bands", "sketch"],
                )

    return run


def _sift(most: int):
    """Rows (band, part, doc, sketch) -> links of each document with the least that it reaches in its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in each_group(batches, 2):
            if len(group) > 1:
                doc = group.column(2).to_numpy()
                sketch = np.frombuffer(b"".join(group.column(3).to_pylist()), U).reshape(len(doc), -1)
                if len(doc) == 2:
                    label = np.array([0, 0 if np.bitwise_count(sketch[0] ^ sketch[1]).sum() <= most else 1])
                else:
                    label = least_reached(len(doc), lambda i, others: np.bitwise_count(sketch[others] ^ sketch[i]).sum(1) <= most)
                a.append(doc)
                b.append(doc[label])
            if len(a) >= 10_000:
                yield _links(a, b)
                a, b = [], []
        yield _links(a, b)

    return run


def _links(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate(v) if v else np.empty(0, np.int64) for v in (a, b))
    return pa.RecordBatch.from_arrays([pa.array(v[a != b]) for v in (a, b)], ["a", "b"])


def _confirm(words: int, percent: int):
    """Rows (component, part, doc, text) -> links confirmed on full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in given_back(each_group(batches, 2)):
            sets = shingle_sets(group.column(3), words)
            sizes = np.array([len(s) for s in sets])
            every, place = np.unique(np.concatenate(sets), return_inverse=True)
            first = np.cumsum(sizes) - sizes
            held = np.zeros(len(every), np.int64)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                held[place[first[i] : first[i] + sizes[i]]] = 1
                n = sizes[others]
                begin = np.cumsum(n) - n
                own = np.repeat(first[others] - begin, n) + np.arange(int(n.sum()))
                shared = np.add.reduceat(held[place[own]], begin)
                held[place[first[i] : first[i] + sizes[i]]] = 0
                return 100 * shared >= percent * (n + sizes[i] - shared)

            doc = group.column(2).to_numpy()
            yield _links([doc], [doc[least_reached(len(doc), near)]])

    return run


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """(doc, n_shingles, component): the least id that near-duplicate links reach, for every document.

    A text's set holds its distinct shingles of `words` words, A-Z taken as
    a-z; a shorter text is one shingle. Two texts are linked if they share at
    least `percent` percent of the shingles that either has. Null texts and
    texts without words are linked with nothing, as are rows with a null id.
    Rows that share an id count as one document.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    schema = "doc long, n_shingles long, name1 long, name2 long, bands array<long>, sketch binary"
    sets = stored(texts.mapInArrow(_sketched(words), schema), "sketches")
    # one row for each different set, under its least id; equal sets have equal bands and sketches
    same = ("name1", "name2", "n_shingles")
    firsts = [F.first(c).alias(c) for c in ("bands", "sketch")]
    own = stored(sets.where("n_shingles > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("least"), *firsts), "sets")
    copies = sets.where("n_shingles > 0").join(own.select(*same, "least"), list(same)).select(F.col("doc").alias("a"), F.col("least").alias("b"))

    # sets that share a band, by their sketches
    sketches = own.select(F.col("least").alias("doc"), "sketch")
    bands = own.select(F.col("least").alias("doc"), F.lit(1).alias("weight"), F.explode("bands").alias("band"))
    likely = components(links_in_groups(bands, "band", sketches, _sift(most_bits_apart(percent / 100 - SLACK))))

    # full sets of the documents that have a likely partner; blocks are bounded by their shingles, too
    weights = own.select(F.col("least").alias("doc"), F.greatest(F.lit(1.0), F.col("n_shingles") / SHINGLES).alias("weight"))
    members = stored(likely.select(F.col("node").alias("doc"), "component").join(weights, "doc"), "likely")
    links = links_in_groups(members, "component", texts, _confirm(words, percent))
    found = components(links.unionByName(copies.where("a is not null")))
    every = sets.select("doc", "n_shingles")
    return every.join(found, every["doc"] == found["node"], "left").select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
