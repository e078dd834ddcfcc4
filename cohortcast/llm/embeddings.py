"""Links near-duplicate vectors by counting collisions of one-dimensional projections.

Tables of projections cut at zero deal the vectors to small cells. In a cell,
every vector is a query: on each of many projections, vectors within a window
around it collide with it. Pairs with as many collisions as nearly all pairs at
the wanted cosine have are verified by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.groups import components, each_group, in_blocks, least_reached
from cohortcast.llm.names import U, mix
from cohortcast.llm.tables import stored

PROJECTIONS = 32
CELL = 64
#: Share of pairs at the threshold that the tables, and then the counts, may miss.
MISSED_BY_TABLES, MISSED_BY_COUNTS = 1e-3, 1e-4


def table_sizes(vectors: int, cosine: float) -> tuple[int, int]:
    """(cuts in a table, tables): cells of about CELL vectors, and tables enough for pairs at the threshold to share one."""
    cuts = max(1, round(math.log2(max(2.0, vectors / CELL))))
    agree = (1 - math.acos(cosine) / math.pi) ** cuts
    return cuts, math.ceil(math.log(MISSED_BY_TABLES) / math.log(1 - agree))


def window_and_count(cosine: float, width: int) -> tuple[float, int]:
    """Half width of a window, and the least collisions that pairs at the threshold have with the wanted recall."""
    spread = math.sqrt(2 * (1 - cosine) / width)  # of a pair's difference on one projection
    hit, below, k = math.erf(1.6 / math.sqrt(2)), 0.0, 0
    while below + (chance := math.comb(PROJECTIONS, k) * hit**k * (1 - hit) ** (PROJECTIONS - k)) <= MISSED_BY_COUNTS:
        below, k = below + chance, k + 1
    return 1.6 * spread, k


def _directions(width: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, width]).standard_normal((width, count)).astype(np.float32)


def _cells(x: np.ndarray, cuts: int, tables: int) -> np.ndarray:
    """(vectors, tables) names of the cells that unit vectors fall into."""
    above = (x.astype(np.float32) @ _directions(x.shape[1], cuts * tables, 1) > 0).reshape(len(x), tables, cuts)
    cell = (above * (U(1) << np.arange(cuts, dtype=U))).sum(2, dtype=U)
    return mix(cell, np.arange(tables, dtype=U) + U(x.shape[1] << 20))


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _deal(cuts: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column(2).offsets.to_numpy())
            for width in np.unique(widths).tolist():
                own = batch.filter(pa.array(widths == width))
                cells = _cells(_unit(own.column(2)), cuts, tables).view(np.int64)
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays([pa.array(cells[:, t]), *own.columns], ["cell", "vec", "copies", "embedding"])

    return run


def _linked(cosine: float, cuts: int, tables: int):
    """Rows (cell, pair, vec, block, copies, embedding) -> (a, n, b): vectors linked to a, and the least that it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in each_group(batches, 2):
            if len(group) < 2:
                continue
            x, vec, block, copies = _unit(group.column(5)), *(group.column(i).to_numpy() for i in (2, 3, 4))
            half, least = window_and_count(cosine, x.shape[1])
            at = x.astype(np.float32) @ np.linalg.qr(_directions(x.shape[1], min(PROJECTIONS, x.shape[1]), 2))[0]
            hits = np.zeros((len(x), len(x)), np.uint8)
            for line in at.T:
                hits += np.abs(line[:, None] - line) <= half
            i, j = np.nonzero(np.triu(hits >= least - max(0, PROJECTIONS - x.shape[1]), 1))
            if block[0] != block[-1] or (block != block[0]).any():
                i, j = (v[block[i] != block[j]] for v in (i, j))
            near = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            i, j = i[near], j[near]
            if not len(i):
                continue
            # a pair counts in the first of the tables whose cells hold both
            cells, own = _cells(x, cuts, tables), group.column(0)[0].as_py()
            same = cells[i] == cells[j]
            first = cells[i, same.argmax(1)].view(np.int64) == own
            i, j = i[first], j[first]
            n = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
            linked = np.zeros((len(x), len(x)), bool)
            linked[i, j] = linked[j, i] = True
            label = least_reached(len(x), lambda q, others: linked[q, others])
            out = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(vec[out]), pa.array(n[out].astype(np.int64)), pa.array(vec[label][out])], ["a", "n", "b"])

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec, n_links, component) for every row: other vectors at this cosine or above, and the least id they lead to.

    Equal vectors are compared once and count as links of each other. Vectors
    that are null, empty or zero, or hold a null or a value that isn't finite,
    link with nothing, as do rows with a null id. Vectors of different lengths
    aren't compared.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).cast("array<float>").alias("embedding"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("vec").isNotNull() & F.coalesce(~bad & F.exists("embedding", lambda v: v != 0), F.lit(False))
    good = rows.where(usable)
    distinct = stored(good.groupBy("embedding").agg(F.min("vec").alias("vec"), F.count("*").alias("copies")), "vectors").select("vec", "copies", "embedding")
    cuts, tables = table_sizes(distinct.count(), cosine)
    dealt = distinct.mapInArrow(_deal(cuts, tables), "cell long, vec long, copies long, embedding array<float>")
    sizes = distinct.select("vec", "copies", "embedding").mapInArrow(_deal(cuts, tables), dealt.schema).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    met = in_blocks(dealt.join(sizes, "cell"), "vec").select("cell", "pair", "vec", "block", "copies", "embedding")
    found = met.repartition("cell", "pair").sortWithinPartitions("cell", "pair", "vec").mapInArrow(_linked(cosine, cuts, tables), "a long, n long, b long")
    found = stored(found, "vector_links")
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    ends = components(found.select("a", "b"))
    each = distinct.join(counts, distinct["vec"] == counts["a"], "left").join(ends, distinct["vec"] == ends["node"], "left")
    each = each.select("embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "vec").alias("component"))
    linked = good.join(each, "embedding").select("vec", "n_links", "component")
    return linked.unionByName(rows.where(~usable).select("vec", F.lit(0).cast("long").alias("n_links"), F.col("vec").alias("component")))
