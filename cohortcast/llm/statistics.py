"""Plain statistics of whole texts, computed on Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.llm.names import U, mix, text_bytes, window_names, word_bounds, word_symbols

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Counts used only by learned rules.
MORE = ("n_upper", "n_marks", "n_digits", "n_same_as_last", "n_distinct_words", "n_lines")
_KINDS = {"n_symbols": b"#*$%&|<>", "n_upper": bytes(range(65, 91)), "n_marks": b"!?.,;:|", "n_digits": b"0123456789"}
_LETTER_START = np.arange(256) & 0xC0 != 0x80


def _table(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(marked, dtype=np.int64)][offsets])


def repeated_words(names: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Marks words in windows of `window` words that the same text holds twice or more."""
    n = len(names)
    out = np.zeros(n + 1, np.int64)
    if n < window:
        return out[:n] > 0
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    p = np.flatnonzero(text[: n - window + 1] == text[window - 1 :])
    key = mix(window_names(names, window)[p], text[p].astype(U))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = p[order[np.r_[False, same] | np.r_[same, False]]] if len(p) else p
    np.add.at(out, again, 1)
    np.subtract.at(out, again + window, 1)
    return np.cumsum(out)[:n] > 0


def _dup_lines(text: str) -> int:
    seen, n = set(), 0
    for line in text.split("\n"):
        if line in seen:
            n += bool(line.strip(" \t\r\x0b\x0c"))
        seen.add(line)
    return n


def _statistics(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, stops, first = word_bounds(data, offsets)
    names, _ = word_symbols(data, offsets)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[stops] -= 1
    in_word = np.cumsum(in_word, dtype=np.int8)[:-1].astype(bool)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    last = np.r_[False, (names[1:] == names[:-1]) & (text[1:] == text[:-1])] if len(names) else np.empty(0, bool)
    distinct = np.unique(mix(names, text.astype(U)), return_index=True)[1]
    out = {k: _per_text(_table(v)[data], offsets) for k, v in _KINDS.items()}
    return out | {
        "n_words": np.diff(first),
        "word_chars": _per_text(in_word & _LETTER_START[data], offsets),
        "n_dup_lines": np.array([_dup_lines(t) if t and "\n" in t else 0 for t in column.to_pylist()], np.int64),
        "n_repeat_words": _per_text(repeated_words(names, first, 5), first),
        "n_same_as_last": _per_text(last, first),
        "n_distinct_words": np.bincount(text[distinct], minlength=len(column)),
        "n_lines": _per_text(data == 10, offsets) + 1,
    }


def _structs(column: pa.Array) -> pa.Array:
    parts = []
    for at in range(0, len(column), 500):
        found = _statistics(column.slice(at, 500))
        parts.append([pa.array(found[c].astype(np.int64)) for c in COUNTS + MORE])
    columns = [pa.concat_arrays(v) for v in zip(*parts)] if parts else [pa.array([], pa.int64()) for _ in COUNTS + MORE]
    return pa.StructArray.from_arrays(columns, list(COUNTS + MORE))


def text_statistics(text: str) -> Column:
    """Counts of each text of a column as a struct; null texts count as empty."""
    return F.arrow_udf(_structs, ", ".join(f"{c} long" for c in COUNTS + MORE))(text)
