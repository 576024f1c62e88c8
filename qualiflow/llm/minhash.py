"""Near-duplicate documents by MinHash, with every link confirmed on whole shingle sets.

Texts with equal sets are one class from the start. Bands of universal hash minima bring
classes together that may be alike; signatures tell apart most that are not; what is left
forms small candidate groups, in which whole sets decide. Groups yield only the links that
connect them, never all pairs. Large ones are worked on in blocks, across which only what is not
yet connected is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import group_components, spanning_links
from .staging import kept, known_id, shown_id
from .textarrays import LOWER, binary_array, byte_arrays, mix, pair, slices, span_hashes, window_hashes, words

SHINGLE = 5
#: At a similarity of 0.8, 24 bands of 5 minima miss a pair once in 13,000 times.
BANDS, ROWS = 24, 5
MINIMA = BANDS * ROWS
#: Signatures rule a pair out this far below the threshold: over four standard errors.
MARGIN = 0.16
#: Members and shingles that a block has at most.
BLOCK_MEMBERS, BLOCK_SHINGLES = 2_000, 500_000

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of each text's distinct shingles, sorted, and the bounds of its set.

    Words are compared with A-Z in lower case. A text of fewer than five words has its
    whole sequence as the only shingle; one without words has none.
    """
    starts, ends, first = words(data, bounds)
    names = span_hashes(LOWER[data], starts, ends)
    windows = window_hashes(names, SHINGLE)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            sets.append(np.unique(windows[a : b - SHINGLE + 1]))
        else:
            sets.append(window_hashes(names[a:b], b - a) if b > a else names[:0])
    flat = np.concatenate(sets) if sets else names[:0]
    return flat, np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def set_names(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit sums for each set; equal for equal sets, whatever their order."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(flat ^ np.uint64(salt)))]) for salt in (1, 2)]
    return np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)


def minima(flat: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of universal hash minima for each set; no set is empty."""
    short = (flat >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first), MINIMA), np.uint32)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], first)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            flat, bounds = shingle_sets(*byte_arrays(part.column("text")))
            full = np.diff(bounds) > 0
            signature = np.zeros((len(full), MINIMA), np.uint8)
            bands = np.zeros((len(full), BANDS), np.uint64)
            if full.any():
                low = minima(flat, bounds[:-1][full])
                signature[full] = low.astype(np.uint8)
                name = np.tile(np.arange(BANDS, dtype=np.uint64), (len(low), 1))
                for r in range(ROWS):
                    name = pair(name, low[:, r::ROWS].astype(np.uint64))
                bands[full] = name
            rows = np.arange(len(full) + 1)
            yield pa.record_batch(
                [
                    part.column("id"), pa.array(np.diff(bounds)), binary_array(set_names(flat, bounds).ravel(), rows * 2),
                    pa.ListArray.from_arrays(pa.array((rows * BANDS).astype(np.int32)), pa.array(bands.view(np.int64).ravel())),
                    binary_array(signature.ravel(), rows * MINIMA),
                ],
                names=["id", "n", "set", "bands", "signature"],
            )


def _signature_links(similarity: float):
    least = (similarity - MARGIN) * MINIMA

    def links(group: pa.Table) -> pa.RecordBatch | None:
        raw = np.concatenate([np.frombuffer(x, np.uint8) for x in group.column("signature").to_pylist()]).reshape(-1, MINIMA)
        return spanning_links(group.column("id").to_numpy(), lambda i, others: (raw[others] == raw[i]).sum(axis=1) >= least)

    return links


def _set_links(percent: int):
    def links(group: pa.Table) -> pa.RecordBatch | None:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        values, place = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        inside = np.zeros(len(values), bool)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            inside[:] = False
            inside[place[ends[i] - sizes[i] : ends[i]]] = True
            total = np.concatenate([[0], np.cumsum(inside[place])])
            common = total[ends[others]] - total[ends[others] - sizes[others]]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return spanning_links(group.column("id").to_numpy(), alike)

    return links


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            flat, bounds = shingle_sets(*byte_arrays(part.column("text")))
            same = binary_array(set_names(flat, bounds).ravel(), np.arange(len(bounds)) * 2)
            rows = pa.table([part.column("id"), part.column("candidates"), part.column("set"), same, pa.array(np.diff(bounds)), binary_array(flat, bounds)], names=["id", "candidates", "set", "_own", "n", "shingles"])
            # Rows that share an id can have other texts than the one that stands for the class.
            rows = rows.filter(pa.compute.equal(rows.column("set"), rows.column("_own"))).drop_columns(["set", "_own"])
            yield from rows.to_batches()


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when the sets of their five-word shingles have at least
    ``percent`` % of their union in common. Returns a row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id that links reach) and kept (whether that
    is the document itself).

    Null and blank texts have no shingles and link with nothing. Rows that share an id are
    one document. Rows without an id come after all others. Other columns are not carried.
    """
    texts = docs.select(known_id(id_col).alias("id"), docs[text_col].cast("string").alias("text"))
    sketches = kept(texts.mapInArrow(_sketch, "id long, n long, set binary, bands array<long>, signature binary"), "sketches")
    full = sketches.where("n > 0")
    classes = kept(full.groupBy("set").agg(F.min("id").alias("id")), "classes")
    first = full.join(classes, ["set", "id"]).dropDuplicates(["set", "id"])
    banded = first.select("id", F.explode("bands").alias("band"))
    groups = group_components(banded, "band", BLOCK_MEMBERS, _signature_links(percent / 100), carried=first.select("id", "signature"))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    candidates = groups.select(F.col("node").alias("id"), F.col("component").alias("candidates")).join(classes, "id")
    sets = texts.join(candidates, "id").mapInArrow(_with_sets, "id long, candidates long, n long, shingles binary")
    sets = kept(sets, "shingle-sets")
    components = group_components(sets, "candidates", BLOCK_SHINGLES, _set_links(percent), weight="n")
    found = classes.join(components, classes["id"] == components["node"], "left").select("set", F.coalesce("component", "id").alias("component"))
    out = sketches.select("id", "n", "set").join(found, "set", "left").withColumn("component", F.coalesce("component", "id"))
    return out.select(shown_id("id").alias("doc_id"), F.col("n").alias("n_shingles"), shown_id("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
