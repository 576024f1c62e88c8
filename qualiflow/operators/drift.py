"""Quantiles of any period from stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that a summary keeps per level; the rank of an estimate is off by far less than 1 %
#: of the values, and up to this many values are kept as they are.
PRECISION = 2_000


def daily_summaries(rows: DataFrame, group: Column, time: str, value: str, precision: int = PRECISION) -> DataFrame:
    """One mergeable summary of ``value`` per ``group`` and calendar day of ``time``.

    Columns: group, day, n (values, exact) and summary (a quantile sketch). NULL and NaN are
    left out. Tasks summarise their own rows first, so a large group costs no more than a
    small one to shuffle.
    """
    known = rows.where(F.col(value).isNotNull() & ~F.isnan(value))
    return known.groupBy(group.alias("group"), F.to_date(time).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(value, precision).alias("summary")
    )


def period_quantiles(summaries: DataFrame, period: Column, shares: Sequence[float], precision: int = PRECISION) -> DataFrame:
    """The quantiles of each group in each ``period``, any expression over ``day``.

    Columns: group, period, n, p and quantile. Days whose period is NULL are left out.
    """
    merged = (
        summaries.select("group", period.alias("period"), "n", "summary")
        .where(F.col("period").isNotNull())
        .groupBy("group", "period")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("summary", precision).alias("summary"))
    )
    points = [F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_double("summary", F.lit(p)).alias("quantile")) for p in map(float, shares)]
    return merged.select("group", "period", "n", F.inline(F.array(*points)))


def quantile_changes(quantiles: DataFrame) -> DataFrame:
    """How each quantile moved between any two periods of a group: group, from_period,
    to_period, p, from_n, to_n, from_quantile, to_quantile and change."""
    a = quantiles.select("group", "p", *[F.col(c).alias(f"from_{c}") for c in ("period", "n", "quantile")])
    b = quantiles.select("group", "p", *[F.col(c).alias(f"to_{c}") for c in ("period", "n", "quantile")])
    pairs = a.join(b, ["group", "p"]).where("from_period < to_period")
    return pairs.withColumn("change", F.col("to_quantile") - F.col("from_quantile"))
