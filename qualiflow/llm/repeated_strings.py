"""Remove byte strings that repeat anywhere in a corpus, by prefix doubling.

The name of a string of doubled length is the pair of its halves' names, so the names of
all strings of the threshold's length in a text take a few passes. Sorting the names of all
positions of a corpus would cost many times its size. Instead each position is represented
by an anchor, a place that the text right behind it picks, so that equal strings pick the
same one. Spark groups anchors by the name of what every string of theirs shares, and drops
those that are unique; then by all that their strings cover; only where that decides
nothing, by the names of single positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import map_groups
from .staging import kept
from .textarrays import BYTE_NAMES, binary_array, byte_arrays, pair, runs, slices

#: Texts are named in slices of this size, which keeps a slice's names in the processor's cache.
SLICE = 1 << 17
#: Cells of an anchor's group that a task compares at most, give or take the hash that deals them.
GROUP = 5_000


def doubled(data: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """Names of the strings of each length that begin at each position, by doubling.

    A length between two powers of two is the pair of the two longest halves that overlap.
    """
    names, size, out = BYTE_NAMES[data], 1, {}
    for length in sorted(lengths):
        while 2 * size <= length:
            names = pair(names[: max(0, len(names) - size)], names[size:])
            size *= 2
        n = max(0, len(data) - length + 1)
        out[length] = names[:n] if length == size else pair(names[:n], names[length - size : length - size + n])
    return out


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the place of the least one, the first if equal."""
    places = (values & ~np.uint64(0xFFFFFFFF)) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        places = np.minimum(places[: max(0, len(places) - size)], places[size:])
        size *= 2
    n = max(0, len(values) - width + 1)
    return (np.minimum(places[:n], places[width - size : width - size + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cells(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of positions with the same anchor: first, last, the name of what their strings
    share, and of all that they cover."""
    width = length // 2
    core = length - width + 1
    names = doubled(data, [8, core, length])
    starts = np.flatnonzero(inside(bounds, length))
    if not len(starts):
        return (starts, starts, names[8][:0], names[8][:0])
    anchor = least_places(names[8], width)[starts]
    new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
    first = starts[new]
    last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1])
    at = anchor[new]
    shape = ((last - first) << 32) + (at - first)
    return first, last, names[core][at], pair(pair(names[length][first], names[length][last]), shape.astype(np.uint64))


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a string of that length lies within one text."""
    edges = np.zeros(bounds[-1] + 1, np.int64)
    long = np.diff(bounds) >= length
    np.add.at(edges, bounds[:-1][long], 1)
    np.add.at(edges, bounds[1:][long] - length + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _runs(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive places in ascending order."""
    breaks = np.flatnonzero(np.diff(spans) != 1)
    return spans[np.concatenate([[0], breaks + 1])], spans[np.concatenate([breaks, [len(spans) - 1]])]


def remove_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts without any byte of a ``length``-byte string that also starts elsewhere.

    Elsewhere is any other place of the corpus, in the same text or another; strings lie
    within one text and are judged as the texts came. Returns a row per input row: doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes), removed (their starts and ends)
    and kept (what is left, as UTF-8 bytes; a cut can divide a character).

    A null text counts as empty; a text shorter than ``length`` loses nothing. Repeated rows
    repeat each other. Null ids are allowed, and other columns are not carried.
    """
    if length < 32:
        raise ValueError("anchors need strings of at least 32 bytes")
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, bounds = byte_arrays(part.column("text"))
                first, last, core, whole = cells(data, bounds, length)
                row = np.searchsorted(bounds, first, side="right") - 1
                yield pa.record_batch(
                    [part.column("row").take(pa.array(row)), pa.array((first - bounds[row]).astype(np.int32)), pa.array((last - bounds[row]).astype(np.int32)), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                    names=["row", "first", "last", "core", "whole"],
                )

    found = kept(texts.select("row", "text").mapInArrow(find_cells, "row long, first int, last int, core long, whole long"), "cells")
    # Joined as a table of its own, adaptive execution can split a string that stands in many places.
    repeated = kept(found.groupBy("core").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("core"), "repeated-cores")
    alike = kept(found.join(repeated, "core"), "repeated-cells", instead_of=found)
    # Cells that cover the same string are one; only what stands alone in its group is undecided.
    strings = alike.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
    strings = kept(strings, "strings")
    decided = alike.join(strings.where("n > 1").select("core", "whole"), ["core", "whole"]).select("row", "first", "last")
    groups = strings.groupBy("core").agg(F.count(F.lit(1)).alias("_strings"), F.count_if(F.col("n") == 1).alias("_alone")).where("_strings > 1 AND _alone > 0")
    open_cells = strings.join(groups.select("core", F.ceil(F.col("_strings") / GROUP).cast("int").alias("parts")), "core")
    by_row = open_cells.groupBy(F.col("one.row").alias("row")).agg(F.collect_list(F.struct("one.first", "one.last", "core", "parts", (F.col("n") == 1).alias("alone"))).alias("cells"))

    def name_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, bounds = byte_arrays(part.column("text"))
                names = doubled(data, [length])[length]
                out: list[tuple] = []
                for row, start, listed in zip(part.column("row").to_pylist(), bounds[:-1].tolist(), part.column("cells").to_pylist(), strict=True):
                    for c in listed:
                        places = np.arange(c["first"], c["last"] + 1, dtype=np.int32)
                        own = names[start + places]
                        for k in range(c["parts"]):
                            mine = own % np.uint64(c["parts"]) == k
                            out.append((row, c["core"], k, c["alone"], places[mine], own[mine]))
                if out:
                    row, core, k, alone, places, own = zip(*out, strict=True)
                    ends = np.concatenate([[0], np.cumsum([len(x) for x in own])])
                    yield pa.record_batch(
                        [pa.array(row, pa.int64()), pa.array(core, pa.int64()), pa.array(k, pa.int32()), pa.array(alone), binary_array(np.concatenate(places), ends), binary_array(np.concatenate(own), ends)],
                        names=["row", "core", "part", "alone", "places", "names"],
                    )

    def match_places(group: pa.Table) -> pa.RecordBatch | None:
        names = [np.frombuffer(x, np.uint64) for x in group.column("names").to_pylist()]
        _, which, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        shared, at, out = count[which] > 1, 0, []
        for row, alone, places, own in zip(group.column("row").to_pylist(), group.column("alone").to_pylist(), group.column("places").to_pylist(), names, strict=True):
            if alone and (hit := np.frombuffer(places, np.int32)[shared[at : at + len(own)]]).size:
                out.extend((row, a, b) for a, b in zip(*map(np.ndarray.tolist, _runs(hit)), strict=True))
            at += len(own)
        columns = zip(*out, strict=True)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["row", "first", "last"]) if out else None

    places = texts.join(by_row, "row").dropDuplicates(["row"]).select("row", "text", "cells").mapInArrow(name_places, "row long, core long, part int, alone boolean, places binary, names binary")
    matched = map_groups(places, ["core", "part"], match_places, "row long, first int, last int")
    spans = decided.unionByName(matched).groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = byte_arrays(part.column("text"))
                edges = np.zeros(len(data) + 1, np.int64)
                for column, step, shift in (("first", 1, 0), ("last", -1, length)):
                    lists = part.column(column)
                    sizes = np.nan_to_num(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)
                    np.add.at(edges, np.repeat(bounds[:-1], sizes) + lists.flatten().to_numpy() + shift, step)
                gone = np.cumsum(edges[:-1]) > 0
                start, end = runs(gone, bounds)
                ranges = np.searchsorted(start, bounds)
                row = np.repeat(np.arange(part.num_rows), np.diff(ranges))
                left = np.concatenate([[0], np.cumsum(~gone)])[bounds]
                pairs = pa.StructArray.from_arrays([pa.array(start - bounds[row]), pa.array(end - bounds[row])], names=["start", "end"])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(left)), pa.array(np.diff(ranges)), pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pairs), binary_array(data[~gone], left)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "removed", "kept"],
                )

    return texts.join(spans, "row", "left").select("doc_id", "text", "first", "last").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, removed array<struct<start: long, end: long>>, kept binary"
    )
