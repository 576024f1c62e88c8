"""Counts over whole texts that quality rules are built on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .textarrays import BLANK, byte_arrays, pair, runs, slices, span_hashes, window_hashes, words

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _per_row(total: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of true values between the bounds."""
    cumulative = np.concatenate([[0], np.cumsum(total)])
    return cumulative[bounds[1:]] - cumulative[bounds[:-1]]


def _row_of(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _distinct(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many different keys each row has."""
    _, at = np.unique(pair(keys, row.astype(np.uint64)), return_index=True)
    return np.bincount(row[at], minlength=rows)


def repeated_words(hashes: np.ndarray, row: np.ndarray, rows: int, window: int = 5) -> np.ndarray:
    """Words of each row that lie in a window of words found twice or more in that row."""
    names = window_hashes(hashes, window)
    n = len(names)
    whole = row[:n] == row[window - 1 :] if n else np.zeros(0, bool)
    _, which, count = np.unique(pair(names, row[:n].astype(np.uint64)), return_inverse=True, return_counts=True)
    # Windows over the end of a row never count: the row's number is only that of their first word.
    valid = np.bincount(which[whole], minlength=len(count))
    repeated = whole & (valid[which] > 1) if n else whole
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:n] += repeated
    edges[window : window + n] -= repeated
    return np.bincount(row[np.cumsum(edges[:-1]) > 0], minlength=rows)


def count_batch(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of every row."""
    rows = len(bounds) - 1
    starts, ends, first = words(data, bounds)
    row = _row_of(first)
    line_starts, line_ends = runs(data != 0x0A, bounds)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_first = np.searchsorted(line_starts, bounds)
    lines = np.diff(line_first)
    return {
        "n_words": np.diff(first),
        "word_chars": _per_row(~BLANK[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_row(SYMBOLS[data], bounds),
        "n_dup_lines": lines - _distinct(span_hashes(data, line_starts, line_ends), _row_of(line_first), rows),
        "n_repeat_words": repeated_words(span_hashes(data, starts, ends), row, rows),
        "n_lines": lines,
    }


def text_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and the counts of each row's text; null counts as empty.

    n_words: runs of anything but ASCII blanks. word_chars: characters in them. n_symbols:
    characters that prose has few of. n_lines: lines with a word. n_dup_lines: those equal
    to an earlier one. n_repeat_words: words in a run of five that the text repeats.
    """
    rows = docs.select(*keep, docs[text_col].cast("string").alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = count_batch(*byte_arrays(part.column("_text")))
                yield pa.record_batch([*(part.column(c) for c in keep), *(pa.array(found[c]) for c in COUNTS)], names=[*keep, *COUNTS])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(count, ", ".join([*kinds, *(f"{c} long" for c in COUNTS)]))
