"""Pack documents into fixed-length token sequences along a space-filling curve.

Each document's words are hashed and projected to a few dimensions; the cell of that
point on a Hilbert curve is the sort key. Documents that share vocabulary lie close on the
curve, so neighbours in a sequence are alike. Ranges of the curve are packed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import kept
from .textarrays import LOWER, binary_array, byte_arrays, gather, slices, span_hashes, words
from .tokens import encoder

DIMENSIONS = 4
BITS = 12


def project(hashes: np.ndarray, first: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A unit vector for each document: its words' hashes give the signs that are summed.

    ``first`` holds each document's first word, and one more for the end. A document
    without words is at the origin.
    """
    points = np.zeros((len(first) - 1, dimensions))
    for d in range(dimensions):
        signs = ((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1
        total = np.concatenate([[0], np.cumsum(signs)])
        points[:, d] = total[first[1:]] - total[first[:-1]]
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The position on a Hilbert curve of points in [-1, 1]**d, by Skilling's transform."""
    side = 1 << bits
    x = np.clip(((points + 1) / 2 * side).astype(np.int64), 0, side - 1).T.copy()
    dimensions = len(x)
    q = side >> 1
    while q > 1:
        for d in range(dimensions):
            swap = np.where(x[d] & q, 0, (x[0] ^ x[d]) & (q - 1))
            x[0] ^= np.where(x[d] & q, q - 1, swap)
            x[d] ^= swap
        q >>= 1
    for d in range(1, dimensions):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    q = side >> 1
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dimensions):
            key = (key << 1) | ((x[d] >> bit) & 1)
    return key


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str, window: Column) -> DataFrame:
    """doc_id, window, curve_key and the token ids (two bytes each where the vocabulary allows)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = byte_arrays(part.column("text"))
                starts, ends, first = words(data, bounds)
                key = hilbert_keys(project(span_hashes(LOWER[data], starts, ends), first))
                ids, at = tokens.encode(data, bounds)
                ids = np.insert(ids, at[1:], end_id).astype(tokens.id_type)
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("window"), pa.array(key), binary_array(ids, at + np.arange(len(at)))],
                    names=["doc_id", "window", "curve_key", "ids"],
                )

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), window.cast("long").alias("window"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, window long, curve_key long, ids binary")


def _cut(docs: pa.Table, bounds: np.ndarray, ids: np.ndarray, cuts: np.ndarray, first_id: int) -> pa.RecordBatch:
    """The pieces between consecutive ``cuts``, each from one document, in sequence order."""
    edges = np.union1d(bounds[bounds < cuts[-1]], cuts)
    start, length = edges[:-1], np.diff(edges)
    doc = np.searchsorted(bounds, start, side="right") - 1
    sequence = np.searchsorted(cuts, start, side="right") - 1
    columns = [
        docs.column("doc_id").take(pa.array(doc)),
        pa.array(docs.column("start").to_numpy()[doc] + start - bounds[doc]),
        pa.array(length),
        docs.column("doc_tokens").take(pa.array(doc)),
        pa.array(first_id + sequence),
        pa.array(start - cuts[sequence]),
        binary_array(ids[: cuts[-1]].astype("<u4"), edges),
    ]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.record_batch([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], names=names)


def _powers_of_two(n: int) -> list[int]:
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", window: Column | None = None) -> DataFrame:
    """Every document's ids, with ``end_id`` after them, laid out in sequences.

    Returns a row per piece: doc_id, start (ids of the document before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence) and ids (little-endian, four bytes
    each). A document goes on in the next sequence where one is full. What is left at the
    end of a curve range fills sequences whose lengths are powers of two, so that nothing
    is padded. Sequence ids are unique and ascend along the curve, with gaps.

    With ``window``, documents are ordered by this number first and along the curve within
    each window, so that an order given to them is kept from window to window.

    Null texts count as empty, and an empty document is its end id alone. Repeated rows are
    packed each, null ids stay null, and other columns are not carried.
    """
    encoded = kept(encoded_documents(docs, tokenizer, end_id, id_col, text_col, F.lit(0) if window is None else window), "encoded")

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = encoder(tokenizer).id_type
        sequence = TaskContext.get().partitionId() << 33
        rest = pa.table({"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int64()), "doc_tokens": pa.array([], pa.int64())})
        rest_ids, rest_bounds = np.zeros(0, width), np.zeros(1, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                raw, at = byte_arrays(part.column("ids"))
                new, at = raw.view(width), at // np.dtype(width).itemsize
                ids = np.concatenate([rest_ids, new])
                bounds = np.concatenate([rest_bounds, rest_bounds[-1] + at[1:]])
                rows = pa.table({"doc_id": part.column("doc_id"), "start": pa.array(np.zeros(len(at) - 1, np.int64)), "doc_tokens": pa.array(np.diff(at))})
                rows = pa.concat_tables([rest, rows])
                full = len(ids) // length * length
                if full:
                    yield _cut(rows, bounds, ids, np.arange(0, full + 1, length), sequence)
                    sequence += full // length
                doc = max(0, int(np.searchsorted(bounds, full, side="right")) - 1)
                rest, rest_ids = rows.slice(doc), ids[full:]
                if rest.num_rows:
                    start = rest.column("start").to_numpy().copy()
                    start[0] += full - bounds[doc]
                    rest = rest.set_column(1, "start", pa.array(start))
                rest_bounds = np.maximum(bounds[doc:] - full, 0)
        if len(rest_ids):
            cuts = np.concatenate([[0], np.cumsum(_powers_of_two(len(rest_ids)))])
            yield _cut(rest, rest_bounds, rest_ids, cuts, sequence)

    along = encoded.repartitionByRange("window", "curve_key", "doc_id").sortWithinPartitions("window", "curve_key", "doc_id", "ids")
    return along.drop("window", "curve_key").mapInArrow(
        lay, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
