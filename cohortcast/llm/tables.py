"""Small intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from pyspark.sql import DataFrame

from cohortcast.sinks.fs import new_workspace, remove_tree

#: Folders that `stored` has written in this run, in order.
_written: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df to a fresh folder under spark.checkpoint.dir and reads it back.

    Costly steps then run once, and a lost executor costs no more than reading
    the table again.
    """
    path = new_workspace(df.sparkSession, name)
    _written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stores what `build` returns and removes the tables that were stored on the way to it."""
    first = len(_written)
    out = stored(build(), name)
    for path in _written[first:-1]:
        remove_tree(out.sparkSession, path)
    del _written[first:]
    return out


def given_back(batches: Iterable) -> Iterator:
    """The batches; after the last, the worker's free memory goes back to the system.

    Python workers outlive their tasks, and what one has freed counts as the
    executor's memory for as long as it is kept for later.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
