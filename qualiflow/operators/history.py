"""What happened over time: changes between versions of a record, and missing deliveries."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ..functions.text import broker_of
from ..workspace import new_folder

# Executors need not have this package installed: the helper's code travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE, BEFORE, LAST = "_range", "_before", "_last"


def _with_previous(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a sorted partition with the row before it and whether it is the last."""

    def paired(batch: pa.RecordBatch, before: pa.RecordBatch | None, ends: bool) -> pa.RecordBatch:
        n = batch.num_rows
        ahead = [pa.nulls(1, c.type) for c in batch.columns] if before is None else before.columns
        shifted = [pa.concat_arrays([a, c.slice(0, n - 1)]) for a, c in zip(ahead, batch.columns)]
        place = np.arange(n)
        first, last = (place == 0) & (before is None), (place == n - 1) & ends
        previous = pa.StructArray.from_arrays(shifted, names=batch.schema.names, mask=pa.array(first))
        return pa.record_batch([*batch.columns, previous, pa.array(last)], names=[*batch.schema.names, "previous", LAST])

    held = before = None
    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield paired(held, before, False)
                before = held.slice(held.num_rows - 1)
            held = batch
    if held is not None:
        yield paired(held, before, True)


def version_changes(df: DataFrame, key: str, order: Sequence[str], details: Sequence[str]) -> DataFrame:
    """One row for each version whose ``details`` differ from the version before.

    Returns ``key``, ``previous`` (a struct of the ``order`` columns of the version before),
    the ``order`` columns of this one, and changed_fields. Rows without a key are left out.

    Rows are range-sorted by key and version, so a key that a third of all rows share is
    spread over many tasks; the last row of each range is passed on to the next. Only changes
    and the ends of ranges are written.
    """
    rows = df.where(F.col(key).isNotNull()).select(key, *order)
    schema = StructType()
    for f in rows.schema:
        schema.add(f.name, f.dataType)
    paired = StructType(list(schema)).add("previous", schema).add(LAST, BooleanType())
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in details]))
    changes = (F.col(f"previous.{key}") == F.col(key)) & (F.size(changed) > 0)
    folder = new_folder(df.sparkSession, "versions")
    # Ranges are drawn from a sample, so what is needed of them is written once.
    ranged = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).mapInArrow(_with_previous, paired)
    ends = ranged.where(F.col("previous").isNull() | F.col(LAST) | changes).withColumn(RANGE, F.spark_partition_id())
    ends.write.option("compression", "zstd").parquet(folder)
    kept = df.sparkSession.read.schema(ends.schema).parquet(folder)
    last = kept.where(LAST).select(RANGE, F.struct(key, *order).alias(BEFORE))
    carried = last.select(RANGE, F.lag(BEFORE).over(Window.orderBy(RANGE)).alias(BEFORE))
    followed = kept.join(F.broadcast(carried), RANGE).withColumn("previous", F.coalesce("previous", BEFORE))  # one row for each range
    return followed.where(changes).select(key, "previous", *order, changed.alias("changed_fields"))


def delivery_gaps(df: DataFrame, sender: Column | None = None) -> DataFrame:
    """Each sender's unbroken runs of days without a delivery, as long as they can be.

    The days run from the first to the last landing day of all senders. A sender's days are
    a set of calendar dates, so what is held for each does not grow with its rows.
    """
    sender = broker_of(F.col("feed_file")) if sender is None else sender
    days = df.groupBy(sender.alias("broker")).agg(F.array_sort(F.collect_set(F.to_date("landed_at"))).alias("days"))
    everyone = Window.partitionBy()  # over one row for each sender
    first, last = F.min(F.array_min("days")).over(everyone), F.max(F.array_max("days")).over(everyone)
    edges = days.select("broker", F.concat(F.array(F.date_sub(first, 1)), "days", F.array(F.date_add(last, 1))).alias("d"))
    gaps = F.transform(
        F.slice("d", 2, F.size("d") - 1),
        lambda day, i: F.struct(F.date_add(F.get("d", i), 1).alias("gap_start"), F.date_sub(day, 1).alias("gap_end")),
    )
    return (
        edges.where(F.col("broker").isNotNull())
        .select("broker", F.inline(gaps))
        .where("gap_start <= gap_end")
        .withColumn("gap_days", (F.date_diff("gap_end", "gap_start") + 1).cast("bigint"))
    )
