"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import local_path, new_folder

LARGEST_ID = 2**63 - 1


def kept(df: DataFrame, label: str, instead_of: DataFrame | None = None) -> DataFrame:
    """``df`` written as a new Parquet table and read again.

    This cuts the lineage: what an executor loses later is read from the table. A table
    that an earlier call made, and that nothing else reads any more, can be given up for it.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    table.kept_in = folder
    if instead_of is not None:
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(instead_of.kept_in)
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    return table


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a shared folder, for code that runs in tasks."""
    return pafs.FileSystem.from_uri(local_path(uri))


def known_id(name: str) -> Column:
    """The id, or the largest long for null, so that rows without an id keep a place in joins."""
    return F.coalesce(F.col(name).cast("long"), F.lit(LARGEST_ID))


def shown_id(name: str) -> Column:
    """Undo :func:`known_id`."""
    return F.nullif(F.col(name), F.lit(LARGEST_ID))


def running_totals(df: DataFrame, order: list[str], value: str, before: str, then: dict[str, Column] | None = None) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are range-sorted and summed within their range; only one total per range is
    shared between tasks. Every plan step is a DataFrame operation. Rows that are equal in
    ``order`` take their places in any order. ``then`` adds columns after the sort, so that
    costly ones, ``value`` too, are computed once.
    """
    part = "_range"
    ranged = kept(df.repartitionByRange(*order).withColumns({part: F.spark_partition_id()} | (then or {})), "ranges")
    totals = ranged.groupBy(part).agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(starts), part)  # one row for each range
        .withColumn(before, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop(part, "_start")
    )


def row_places(table: DataFrame, place: str) -> DataFrame:
    """Add the place of each row (from 0) in a Parquet table that was written in order.

    Files carry the number of the task that wrote them, and a sorted table's tasks hold
    consecutive ranges; only one count per file is shared between tasks.
    """
    name = F.col("_metadata.file_name")
    file = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("int").alias("task"), name.alias("name"))
    rows = table.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(starts), "_file").withColumn(place, F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")
