"""Removes passages that repeat earlier ones, by level-wise doubling over words.

Windows of half the length are compared first; only those that are repeated are
extended to twice that length (see `repeats`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.names import text_bytes, word_bounds
from cohortcast.llm.repeats import Rule, covered, with_repeats


def drop_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 20, into: str = "passages"
) -> DataFrame:
    """Documents plus a struct column `into` (one of that name is replaced): kept text, n_words, n_removed.

    A word goes if it lies in a window of `words` consecutive words of its
    document whose word sequence also starts earlier: in a document with a
    smaller id, or earlier in the same one. Windows are judged on the input.
    Words are runs of characters other than space and tab to carriage return;
    kept words are joined by one space.

    A null text has no words and keeps a null text; an empty one stays empty.
    A row with a null id is kept as it is. Rows that share an id count as one
    document's copies: each loses what is repeated in either.
    """
    rule = Rule("word", words, anchor=words // 2, within=True)

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        # some texts at a time, since every word's place is held
        parts = [some(texts.slice(i, 1000), spans.slice(i, 1000)) for i in range(0, max(1, len(texts)), 1000)]
        return pa.concat_arrays(parts)

    def some(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        starts, stops, first = word_bounds(data, offsets)
        kept, removed = [], []
        valid = texts.is_valid().to_pylist()
        for i, own in enumerate(spans):
            a, b = first[i], first[i + 1]
            gone = covered(own.values.to_numpy() if own.is_valid else None, words, b - a)
            removed.append(int(gone.sum()))
            whole = data[offsets[i] : offsets[i + 1]].tobytes()
            if removed[-1]:
                left = np.flatnonzero(~gone) + a
                s, e = (starts[left] - offsets[i]).tolist(), (stops[left] - offsets[i]).tolist()
                words_left = [whole[x:y] for x, y in zip(s, e)]
            else:
                words_left = whole.split()  # bytes.split() parts at the same six characters
            kept.append(b" ".join(words_left) if valid[i] else None)
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(first)), pa.array(removed, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["kept", "n_words", "n_removed"])

    return with_repeats(documents, id_col, text_col, rule, cut, into)
