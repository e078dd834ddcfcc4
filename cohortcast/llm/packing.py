"""Packs token pieces into sequences of a fixed capacity, by best fit after a dominance reduction.

Pieces of equal length are interchangeable, so sequences are planned on the
counts per length, which are as many for any corpus. The plan is a list of
patterns (lengths that share a sequence) with the number of sequences of each;
Spark then numbers the pieces of every length and looks their places up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.tables import given_back, stored
from cohortcast.llm.tokens import byte_bpe

Pattern = tuple[int, ...]


def dominant_sets(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Takes out of `counts` (by length) the sets that some best packing surely holds.

    From the longest piece down (Martello and Toth): a piece that nothing fits
    beside stands alone; a partner that fills the sequence exactly, or the
    longest partner where no two pieces fit beside it, is as good as any other
    choice.
    """
    fixed = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            others = counts.copy()
            others[length] -= 1
            fits = np.flatnonzero(others[: capacity - length + 1])
            if not len(fits):
                fixed.append(((length,), int(counts[length])))
                counts[length] = 0
                break
            partner, least = int(fits[-1]), int(fits[0])
            others[least] -= 1
            rest = np.flatnonzero(others)
            two_fit = len(rest) and length + least + int(rest[0]) <= capacity
            if two_fit and length + partner < capacity:
                break
            n = int(counts[length] // 2 if partner == length else min(counts[length], counts[partner]))
            fixed.append(((length, partner), n))
            counts[length] -= n
            counts[partner] -= n
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Longest pieces first, each into the fullest sequence with room for it; equal steps are taken at once."""
    room: dict[int, dict[Pattern, int]] = defaultdict(dict)
    for length in range(capacity, 0, -1):
        left, free = int(counts[length]), length
        while left and free <= capacity:
            if not room.get(free):
                free += 1
                continue
            pattern, n = room[free].popitem()
            take = min(n, left)
            if n > take:
                room[free][pattern] = n - take
            grown = room[free - length]
            grown[pattern + (length,)] = grown.get(pattern + (length,), 0) + take
            left -= take
            free = max(length, free - length)
        each = capacity // length
        for size, n in ((each, left // each), (left % each, 1)):
            if size and n:
                new = room[capacity - size * length]
                new[(length,) * size] = new.get((length,) * size, 0) + n
    return [(p, n) for patterns in room.values() for p, n in patterns.items()]


def pack_lengths(pieces: DataFrame, key: list[str], capacity: int, length_col: str = "length") -> DataFrame:
    """Pieces plus sequence_id and offset: their sequence and place in it.

    pieces: a stored table, since it is read twice; `key` names the columns that
    tell its rows apart. Lengths are 1 to `capacity`. Offsets in a sequence run
    from 0 without gaps. Rows that are equal in `key` are packed as rows of their own.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy(length_col).count().collect():  # at most `capacity` rows
        counts[length] = n
    plan = dominant_sets(counts, capacity) + best_fit(counts, capacity)

    # places[length]: runs of that length's pieces that have the same place in neighbouring sequences
    runs, given, base = [], defaultdict(int), 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            runs.append((length, given[length], base, offset))
            given[length] += n
            offset += length
        base += n
    table = np.array(sorted(runs) or [(0, 0, 0, 0)], np.int64)
    starts = (table[:, 0] << 48) + table[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy(zero_copy_only=False)
        own = table[np.searchsorted(starts, (length.to_numpy(zero_copy_only=False).astype(np.int64) << 48) + number, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(own[:, 2] + number - own[:, 1]), pa.array(own[:, 3])], ["sequence_id", "offset"])

    # numbers within a length: shares of each length are counted first, so no length meets in one task
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(*key), F.lit(shares)))
    before = Window.partitionBy(length_col).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy(length_col, "_share").count()
    firsts = firsts.select(length_col, "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy(length_col, "_share").orderBy(*key)
    numbered = dealt.withColumn("_number", F.row_number().over(own) - 1).join(firsts, [length_col, "_share"])
    placed = numbered.withColumn("_place", place(length_col, F.col("_first") + F.col("_number")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col="doc_id", text_col="text") -> DataFrame:
    """Token pieces of every document: id, piece, start, length, ids_crc32.

    A text's ids are followed by `end_id`; a null or empty text is that id
    alone. Only documents of more than `capacity` ids are cut, the shorter piece
    first. ids_crc32 is the unsigned CRC-32 of the piece's little-endian
    32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(tokenizer_file), int(end_id).to_bytes(4, "little")
        for batch in given_back(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = bpe.ids(text.as_py() or "") + end
                n = len(ids) // 4
                stop = n % capacity or min(n, capacity)
                start = piece = 0
                while start < n:
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    schema = f"`{id_col}` long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per piece of a document with the sequence and offset it is packed at.

    Null and empty texts are packed as `end_id` alone. Pieces of equal length are
    interchangeable: they take their places in the order of a hash of their ids.
    """
    pieces = stored(token_pieces(documents, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    return pack_lengths(pieces, [id_col, "piece", "ids_crc32"], capacity)
