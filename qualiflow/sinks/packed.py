"""Lines packed into compressed blocks, for the few tasks that write them to a fixed number of files."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors need not have this package installed: the helper's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def dealt_lines(lines: DataFrame, files: int) -> DataFrame:
    """``lines`` (one text column, value) in ``files`` partitions, many lines to a row.

    Text from many tasks that a single one writes is mostly repetition, which compresses far
    better in blocks than row by row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(0).to_pylist()
            # At least a block for each file, so that none is left empty.
            blocks = ["\n".join(held[i::files]).encode() for i in range(min(files, len(held)))]
            packed = [pa.Codec("zstd", 9).compress(b, asbytes=True) for b in blocks]
            yield pa.record_batch([pa.array([len(b) for b in blocks], pa.int64()), pa.array(packed, pa.binary())], names=["size", "block"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, block in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch([pa.array([pa.decompress(block, size, "zstd", asbytes=True).decode()], pa.string())], names=["value"])

    return lines.mapInArrow(pack, "size bigint, block binary").repartition(files).mapInArrow(unpack, "value string")
