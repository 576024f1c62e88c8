"""Remove passages that repeat: runs of sentences that stood somewhere before.

Every run of three consecutive sentences is hashed and matched across the corpus. Long
sentences are cut into parts at words that their surroundings pick, and runs of 24 words are
matched from there too, so that shared passages are found wherever they begin. Of a repeated
run, the first occurrence stays; sentences and parts that any other occurrence covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import kept, known_id
from .textarrays import LOWER, byte_arrays, gather, list_array, slices, span_hashes, window_hashes, words
from .textarrays import runs as maximal_runs

RUN = 3
#: Repeated sentences in a row with fewer words are no passage; greetings and headings
#: repeat by chance.
LEAST_WORDS = 12
#: A sentence of more words is cut, into parts of at most as many.
LONG_SENTENCE = 8
#: Words that are matched from the start of a part. Any shared passage of this and
#: LONG_SENTENCE together holds such a start and all words from there, or three sentences.
RUN_WORDS = 24

_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?")] = True


def sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin, their names, the first word of each part, whether a sentence
    begins there, and each text's first part.

    A sentence ends with a word that ends in a full stop, exclamation or question mark, or
    before a line break. A word's name is the same in any case. Of any LONG_SENTENCE words
    in a row at which no sentence begins, a part begins at the one with the smallest name.
    """
    starts, ends, first = words(data, bounds)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts, np.zeros(0, bool), np.zeros(len(bounds), np.int64)
    names = span_hashes(LOWER[data], starts, ends)
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    whole = np.ones(len(starts), bool)
    whole[1:] = _STOP[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    whole[first[:-1][first[1:] > first[:-1]]] = True
    opens = whole.copy()
    if len(names) >= LONG_SENTENCE:
        near = np.lib.stride_tricks.sliding_window_view(np.where(whole, np.uint64(0), names), LONG_SENTENCE)
        opens[near.argmin(axis=1) + np.arange(len(near))] = True
    opening = np.flatnonzero(opens)
    return starts, names, opening, whole[opening], np.searchsorted(opening, first)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, names, opening, whole, first = sentences(*byte_arrays(part.column("text")))
            edges = np.append(opening, len(names))
            row = np.repeat(np.arange(part.num_rows), np.diff(first))
            # Three sentences.
            begin = np.append(np.flatnonzero(whole), len(opening))
            run = window_hashes(span_hashes(names, edges[begin[:-1]], edges[begin[1:]]), RUN)
            at, to = begin[: len(run)], begin[RUN:]
            inside = to <= first[row[at] + 1]
            run, at, to = run[inside], at[inside], to[inside]
            # Words from the start of a part, unless they are short sentences only, which the others cover.
            long = np.flatnonzero(opening + RUN_WORDS <= edges[first[row + 1]])
            until = np.searchsorted(edges, opening[long] + RUN_WORDS, side="right") - 1
            beyond = np.searchsorted(edges, opening[long] + RUN_WORDS)
            total = np.concatenate([[0], np.cumsum(whole)])
            n_whole = total[beyond] - total[long]
            needed = (n_whole < beyond - long) | (n_whole < RUN + 2)
            long, until = long[needed], until[needed]
            run = np.concatenate([run, span_hashes(names, opening[long], opening[long] + RUN_WORDS)])
            at, to = np.concatenate([at, long]), np.concatenate([to, until])
            yield pa.record_batch(
                [pa.array(run.view(np.int64)), part.column("id").take(pa.array(row[at])), pa.array((at - first[row[at]]).astype(np.int32)), pa.array((to - at).astype(np.int32))],
                names=["run", "id", "at", "size"],
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = byte_arrays(part.column("text"))
            starts, _, opening, _, first = sentences(data, bounds)
            begin = starts[opening]
            places = part.column("places")
            row = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False))
            at, size = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
            # Rows that share an id can be shorter than the text that had the run.
            at, to = (np.minimum(first[row] + x, first[row + 1]) for x in (at, at + size))
            change = np.bincount(at, minlength=len(begin) + 1) - np.bincount(to, minlength=len(begin) + 1)
            gone = np.cumsum(change)[:-1] > 0
            start, end = maximal_runs(gone, first)
            word = np.append(opening, len(starts))
            short = word[end] - word[start] < LEAST_WORDS
            for a, b in zip(start[short], end[short], strict=True):
                gone[a:b] = False
            # A sentence reaches to the next one; blanks before the first belong to none.
            edges = np.union1d(begin, bounds)
            stays = np.ones(len(edges) - 1, bool)
            stays[np.searchsorted(edges, begin[gone])] = False
            text = gather(data, edges[:-1][stays], np.diff(edges)[stays])
            size = np.concatenate([[0], np.cumsum(np.diff(edges) * stays)])[np.searchsorted(edges, bounds)]
            total = np.concatenate([[0], np.cumsum(gone)])
            clean = pa.Array.from_buffers(pa.string(), part.num_rows, [None, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(text))])
            removed = np.flatnonzero(gone)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(total[first[1:]] - total[first[:-1]]), list_array((removed - np.repeat(first[:-1], np.diff(total[first]))).astype(np.int32), total[first]), clean],
                names=["doc_id", "n_sentences", "n_removed", "removed", "text"],
            )


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts without repeated passages.

    Returns a row per input row: doc_id, n_sentences, n_removed, removed (the places of the
    sentences that went, from 0) and text (what is left). Each part of a long sentence counts
    as one. First is what has the smallest doc_id, and within a document what comes first.
    Runs also repeat within a document; what repeats must come to 12 words in a row. Passages of 32 or more shared words are always found.

    A null text counts as empty; texts of fewer than three sentences and 24 words lose nothing. Rows
    that share an id lose what any of them would. Rows without an id come after all
    others. Other columns are not carried.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), known_id(id_col).alias("id"), docs[text_col].cast("string").alias("text"))
    runs = kept(texts.select("id", "text").mapInArrow(_runs, "run long, id long, at int, size int"), "runs")
    # Joined as tables of their own, adaptive execution can split a run that many documents share.
    repeated = kept(runs.groupBy("run").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("run"), "run-names")
    runs = kept(runs.join(repeated, "run"), "repeated-runs", instead_of=runs)
    first = kept(runs.groupBy("run").agg(F.min(F.struct("id", "at")).alias("_first")), "first-runs")
    later = runs.join(first, "run").where(F.struct("id", "at") != F.col("_first"))
    places = later.groupBy("id").agg(F.collect_set(F.struct("at", "size")).alias("places"))
    return texts.join(places, "id", "left").select("doc_id", "text", "places").mapInArrow(
        _remove, "doc_id long, n_sentences long, n_removed long, removed array<int>, text string"
    )
