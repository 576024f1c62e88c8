"""Token sequences of equal length in Arrow files, read in place.

A shard is a pair of Arrow IPC files. ``tokens-N.arrow`` has fixed-size lists: ``ids`` and
``mask`` (a bit each, false where the shard's last sequence is padded), so sequence ``i`` of a record
batch lies at a known place of a memory-mapped file and is used without a copy.
``documents-N.arrow`` says where in the shard's stream of ids each document begins.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import filesystem, kept
from .textarrays import byte_arrays, slices
from .tokens import encoder

DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
#: Sequences in a record batch.
BATCH = 512


def _sequences(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """The ids as rows of ``length``; the last row is padded with zeros."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    return pa.record_batch(
        [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, mask)], names=["ids", "mask"]
    )


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents' ids in ascending id order; return the shards.

    The result has a row per shard: shard, n_documents, n_tokens and start, the ids in the
    shards before. A task writes under temporary names and renames when both files are
    whole, so a repeated task leaves no half-written shard. Null texts count as empty,
    rows without an id come first, repeated rows are written each, and other columns are
    not carried.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        shard = TaskContext.get().partitionId()
        finals = [f"{root}/{kind}-{shard:06d}.arrow" for kind in ("tokens", "documents")]
        drafts = [f"{x}.{uuid.uuid4().hex}.tmp" for x in finals]
        lists = _sequences(np.zeros(0, tokens.id_type), length).schema
        total = count = 0
        rest = np.zeros(0, tokens.id_type)
        with (
            fs.open_output_stream(drafts[0]) as a, pa.ipc.new_file(a, lists) as sequences,
            fs.open_output_stream(drafts[1]) as b, pa.ipc.new_file(b, DOCUMENTS) as documents,
        ):
            for batch in batches:
                for part in slices(batch, "text"):
                    ids, at = tokens.encode(*byte_arrays(part.column("text")))
                    ids = np.insert(ids, at[1:], end_id).astype(tokens.id_type)
                    at = at + np.arange(len(at))
                    documents.write_batch(pa.record_batch([part.column("doc_id"), pa.array(total + at[:-1]), pa.array(np.diff(at))], schema=DOCUMENTS))
                    total, count, rest = total + len(ids), count + part.num_rows, np.concatenate([rest, ids])
                    while len(rest) >= length * BATCH:
                        sequences.write_batch(_sequences(rest[: length * BATCH], length))
                        rest = rest[length * BATCH :]
            if len(rest):
                sequences.write_batch(_sequences(rest, length))
        if count:
            for draft, final in zip(drafts, finals, strict=True):
                fs.move(draft, final)
            yield pa.record_batch([[shard], [count], [total]], names=["shard", "n_documents", "n_tokens"])
        else:
            for draft in drafts:
                fs.delete_file(draft)

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = kept(ordered.mapInArrow(write, "shard long, n_documents long, n_tokens long"), "shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def open_shard(folder: str, shard: int) -> tuple[pa.ipc.RecordBatchFileReader, pa.ipc.RecordBatchFileReader]:
    """Readers of a shard's sequences and documents; local files are memory-mapped."""
    fs, root = filesystem(folder)
    names = [f"{root}/{kind}-{shard:06d}.arrow" for kind in ("tokens", "documents")]
    local = fs.type_name == "local"
    a, b = (pa.ipc.open_file(pa.memory_map(x) if local else fs.open_input_file(x)) for x in names)
    return a, b


def documents_of(folder: str, shard: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a shard: its id, where it begins in the shard, and its ids."""
    sequences, documents = open_shard(folder, shard)
    held, at, batch = np.zeros(0, np.uint16), 0, 0  # ids from place ``at`` of the shard on
    for k in range(documents.num_record_batches):
        rows = documents.get_batch(k).to_pydict()
        for doc_id, start, n in zip(rows["doc_id"], rows["start"], rows["n_tokens"], strict=True):
            parts = [held[start - at :]]
            at, have = start, len(parts[0])
            while have < n:
                column = sequences.get_batch(batch)
                new = column.column("ids").flatten().to_numpy()
                if batch == sequences.num_record_batches - 1:
                    new = new[: np.count_nonzero(column.column("mask").flatten().to_numpy(zero_copy_only=False))]
                parts.append(new)
                have, batch = have + len(new), batch + 1
            held = np.concatenate(parts) if len(parts) > 1 else parts[0]
            yield doc_id, start, held[:n]


def read_documents(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """A row per document from the files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out: list[tuple] = []
                for doc_id, start, ids in documents_of(folder, row["shard"]):
                    out.append((doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                columns = list(zip(*out, strict=True))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = shards.select("shard", "start").repartition(max(1, shards.count()))
    return tasks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
