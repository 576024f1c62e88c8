"""Estimates in bounded memory: distinct counts, quantiles and frequent values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import broker_of, plate_shape, standardize_text

# HyperLogLog++ relative standard deviation; estimates land well inside 5% of the truth.
DISTINCT_RSD = 0.01


def distinct_plates_by_broker(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per broker, the estimated number of distinct standardised plates (NULL and "" ignored)."""
    plate = standardize_text(F.col("plate_number"))
    return (
        df.select(broker_of(F.col("feed_file")).alias("broker"), F.nullif(plate, F.lit("")).alias("plate"))
        .groupBy("broker")
        .agg(F.approx_count_distinct("plate", rsd).alias("distinct_plates"))
    )


def distinct_policies_by_day(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per landing day, the estimated number of distinct policy numbers ("" counts)."""
    return df.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.approx_count_distinct("policy_number", rsd).alias("distinct_policies")
    )


def quantiles(df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability p: a value of the column whose rank is within n/accuracy
    of ceil(p n) (Greenwald-Khanna summaries merged across tasks)."""
    ps = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(column, ps, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", column)).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"), F.col(column)
    )


def frequent_shapes(df: DataFrame, min_share: float = 0.01, column: str = "plate_number") -> DataFrame:
    """Plate shapes that make up at least ``min_share`` of non-NULL plates, with estimated counts.

    A sketch of the most frequent shapes merges across tasks, so memory does not grow with
    the number of shapes. Estimates are off by at most 4 % of ``min_share``; the limit is
    set that much lower, so no shape is missed.
    """
    tracked = math.ceil(100 / min_share)
    top = F.call_function("approx_top_k", plate_shape(F.col(column)), F.lit(math.ceil(2 / min_share)), F.lit(tracked))
    counted = df.where(F.col(column).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return (
        counted.select("n", F.inline("top").alias("shape", "rows_estimate"))
        .where(F.col("rows_estimate") >= 0.96 * min_share * F.col("n"))
        .select("shape", "rows_estimate")
    )
