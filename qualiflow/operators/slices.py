"""Slices of a table that are rejected unusually often."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import checkpoint_root


def rejected_slices(rows: DataFrame, by: Sequence[str], rejected: str, support: int = 1000, times: float = 2.0) -> DataFrame:
    """Combinations of values of the ``by`` columns whose reject rate is at least ``times``
    that of all rows, among those that hold at least one row in ``support``.

    ``rejected`` is a boolean column. Returns the ``by`` columns (NULL where a slice leaves a
    column open), rows, rejected, reject_rate and broader_reject_rate: the highest rate among
    the slices that leave one more column open. Expects no NULL in ``by``.

    Rows are counted per combination once; the grouping sets run over those counts. At most
    ``support`` slices of each set hold enough rows, so what is compared stays small.
    """
    checkpoint_root(rows.sparkSession)
    cells = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(rejected)).alias("k")).checkpoint()
    sums = (F.sum("n").alias("n"), F.sum("k").alias("k"))
    everything = cells.agg(*sums)
    total, overall = everything.select("n").scalar(), everything.select(F.col("k") / F.col("n")).scalar()
    large = cells.cube(*by).agg(*sums).where(F.col("n") * support >= total)
    slices = large.select(*by, "n", "k", (F.col("k") / F.col("n")).alias("rate"))
    # A slice's broader ones hold all its rows, so none of them was left out above.
    opened = [slices.where(F.col(c).isNotNull()).withColumn("_open", F.lit(c)) for c in by]
    narrow = reduce(DataFrame.unionByName, opened)
    asked = narrow.select("*", *[F.when(F.col("_open") != c, F.col(c)).alias(f"_{c}") for c in by])
    broad = slices.select(*[F.col(c).alias(f"_b_{c}") for c in by], F.col("rate").alias("broader"))
    same = reduce(lambda x, y: x & y, [F.col(f"_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in by])
    found = asked.join(broad, same).groupBy(*by).agg(*[F.max(c).alias(c) for c in ("n", "k", "broader")])
    rate = F.col("k") / F.col("n")
    return (
        found.where((F.col("k") > 0) & (rate >= overall * times))
        .select(*by, F.col("n").alias("rows"), F.col("k").alias("rejected"), rate.alias("reject_rate"), F.col("broader").alias("broader_reject_rate"))
    )
