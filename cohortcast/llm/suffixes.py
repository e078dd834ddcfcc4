"""Removes byte strings that documents with smaller ids also hold.

Strings are compared at two fifths of the threshold first: each stretch of text
sends Spark only its anchors, the smallest-named short strings in it. Where an
anchor recurs, the strings around it are compared once more at full length, by
their hashed names (see `repeats`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.names import text_bytes
from cohortcast.llm.repeats import Rule, covered, with_repeats


def drop_shared_strings(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, into: str = "strings"
) -> DataFrame:
    """Documents plus a struct column `into` (one of that name is replaced): kept bytes, n_bytes, n_removed, n_spans.

    A byte of the UTF-8 text goes if it lies in a string of `length` bytes that
    also starts in a document with a smaller id. Strings are judged on the
    input and never cross documents. What is kept is binary, since a cut may
    part a character. n_spans counts the maximal removed runs.

    Null and empty texts have no bytes and keep none. A row with a null id is
    kept as it is. Rows that share an id count as one document's copies.
    """
    rule = Rule("byte", length, anchor=length * 2 // 5, within=False)

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        kept, removed, runs = [], [], []
        for i, own in enumerate(spans):
            x = data[offsets[i] : offsets[i + 1]]
            if own.is_valid:
                gone = covered(own.values.to_numpy(), length, len(x))
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
                x = x[~gone]
            else:
                removed.append(0)
                runs.append(0)
            kept.append(x.tobytes())
        columns = [pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])

    return with_repeats(documents, id_col, text_col, rule, cut, into)
