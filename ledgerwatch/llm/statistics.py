"""Plain statistics of whole texts for models of text quality."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.columns import TEXT, with_computed
from ledgerwatch.llm.words import located_words, text_bytes

STATISTICS = ["n_words", "word_length", "distinct_words", "top_word", "distinct_lines", "line_words", "letters", "capitals",
              "digits", "symbols", "bars", "stops"]
"""Count of words, then means and shares: bytes a word; distinct words; the commonest word; distinct lines; words a
line; and among bytes that are not white space: letters, capitals, digits, symbols other than stops, bars, stops."""


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in chars]] = True
    return out


_CAPITAL = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _table("0123456789")
_BAR = _table("|")
_STOP = _table(".,;:")
_LETTER = _CAPITAL | _table("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0x80)
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | (np.arange(256) <= 0x20))
_LINE_END = _table("\n")


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per owner: its number of distinct values, and how often its commonest value occurs."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.concatenate([[True], (v[1:] != v[:-1]) | (o[1:] != o[:-1])])[:len(v)]
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(v)))
    top = np.zeros(n, np.int64)
    np.maximum.at(top, o[first], runs)
    return np.bincount(o[first], minlength=n), top


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` a text; all zero for a text without words."""
    data, bounds = text_bytes(column)
    n = len(bounds) - 1
    hashes, starts, lengths = located_words(data, bounds)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    words = np.bincount(owner, minlength=n).astype(float)
    distinct, top = _distinct(hashes, owner, n)
    ends = np.cumsum(_LINE_END[data]) if len(data) else np.zeros(0, np.int64)
    line = ends[starts] + owner if len(starts) else starts
    new_line = np.concatenate([[True], line[1:] != line[:-1]])[:len(line)]
    at = np.flatnonzero(new_line)
    n_lines = np.bincount(owner[at], minlength=n)
    place = np.arange(len(line)) - np.repeat(at, np.diff(np.append(at, len(line))))
    sums = np.add.reduceat(hashes * (2 * place + 1).astype(np.uint64), at) if len(at) else hashes
    distinct_lines, _ = _distinct(sums, owner[at], n)

    def count(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data])])
        return np.diff(total[bounds])

    filled = np.maximum(np.bincount(owner, weights=lengths, minlength=n), 1)
    some = np.maximum(words, 1)
    return np.column_stack([
        words, np.bincount(owner, weights=lengths, minlength=n) / some, distinct / some, top / some,
        distinct_lines / np.maximum(n_lines, 1), words / np.maximum(n_lines, 1),
        *[count(t) / filled for t in (_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _BAR, _STOP)]])


def with_statistics(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and the ``STATISTICS`` of each row's ``text`` (null: as empty)."""
    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(x) for x in text_statistics(rows.column(TEXT)).T]

    return with_computed(documents, keep, ", ".join(f"{s} double" for s in STATISTICS), compute)
